"""Near-duplicate detection using a Chosen Path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen (ICDE 2018). Each run starts with all shingle sets in one
bucket. A bucket samples a few MinHash tokens and is recursively split by their values until it is
small enough for brute-force comparison. Similar sets are likely to collide along some path, and
independent runs raise that probability to the target recall. All runs are processed together, one
level per pass.

Candidate pairs are never materialised. Identical sets are deduplicated before the join. The
brute-force step compares sketches and returns candidate clusters, which are then verified exactly
in partitions of bounded size. Each pair of sets maps to one pair of partitions, however many runs
found it, so links can be counted during verification without double counting.
"""

from __future__ import annotations

from functools import partial
from math import ceil, comb
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wagemill.llm import shingle_sets
from wagemill.llm.passes import passes_over
from wagemill.llm.selection import KeyFilter
from wagemill.llm.shingle_sets import NUM_MINHASHES
from wagemill.llm.tasks import map_each_group, map_texts, map_group_batches
from wagemill.relational.components import find_component_roots
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.sources.scratch import materialize

# Minimum expected number of child buckets in which a pair at the similarity threshold collides.
PATH_BRANCHING_FACTOR = 1.6

# Approximate number of sets sampled to estimate the mean similarity within a large bucket.
DENSITY_SAMPLE_SIZE = 32

# Approximate upper bound on the shingles per partition during exact verification.
SHINGLES_PER_PART = 400_000


class SearchPlan(NamedTuple):
    """Tokens sampled per bucket, independent runs, and minimum matching tokens for a candidate."""

    branches: int
    runs: int
    least_agreement: int


def plan_search(threshold: float, target_recall: float) -> SearchPlan:
    """Return a plan with enough runs to reach ``target_recall`` for pairs at the threshold.

    The bound holds at any bucket depth, and recall is higher for more similar pairs.
    """
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError("threshold must be in (0, 1] and target_recall in (0, 1)")
    branches = ceil(PATH_BRANCHING_FACTOR / threshold)
    match_counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array([float(comb(NUM_MINHASHES, k)) for k in match_counts])
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASHES - match_counts)
    )
    # Allocate a tenth of the false-negative budget to the sketch comparison.
    min_matches = int(np.searchsorted(np.cumsum(match_pmf), (1 - target_recall) / 10))

    survival_prob = np.ones(NUM_MINHASHES + 1)
    for _ in range(200):
        survival_prob = (
            1 - (1 - survival_prob * match_counts / NUM_MINHASHES) ** branches
        )
    for runs in range(1, 1000):
        if (match_pmf * (1 - (1 - survival_prob) ** runs))[
            min_matches:
        ].sum() >= target_recall:
            return SearchPlan(branches, runs, min_matches)
    raise ValueError(
        f"a recall of {target_recall} is out of reach at a threshold of {threshold}"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.99999,
    bucket_sets: int = 512,
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``class_id`` (the lowest id in its connected component),
    ``n_links`` (the number of other documents linked to it directly) and ``kept`` (whether it has
    the lowest id in its cluster).

    Words are not normalised. A text shorter than a shingle counts as one shingle. Null and blank
    texts never match. Rows that share an id are treated as one document, represented by one of
    their texts, chosen deterministically. Rows with a null id collapse into a single kept row with
    a null ``class_id`` and no links. Columns other than ``doc_id`` and ``text`` are ignored, and
    empty input produces empty output.
    """
    plan = plan_search(threshold, target_recall)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "if(doc_id IS NULL, '', text) AS text"
    )
    with passes_over(docs) as persist_result:
        signatures = materialize(
            map_texts(
                texts,
                partial(shingle_sets.signatures, shingle_words),
                "doc_id long, fingerprint binary, size long, tokens array<int>, sketch binary",
            )
        )
        doc_fingerprints = summarize(
            signatures, ["doc_id"], "min(fingerprint) AS fingerprint"
        )
        copy_counts = summarize(
            doc_fingerprints,
            ["fingerprint"],
            "min(doc_id) AS set_id",
            "count(*) AS copies",
        )
        distinct_signatures = signatures.drop("doc_id").dropDuplicates(["fingerprint"])
        sets = materialize(distinct_signatures.join(copy_counts, "fingerprint"))

        clusters = _cluster_candidates(
            _build_leaf_buckets(sets, plan, bucket_sets), sets, plan, bucket_sets
        )
        comparisons = materialize(_plan_comparisons(clusters, bucket_sets))
        links = materialize(
            _verify_candidates(comparisons, sets, texts, threshold, shingle_words)
        )
        return persist_result(_classes(doc_fingerprints, sets, links))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the lowest id in each ``cluster_near_duplicates`` cluster, unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    near_duplicate_ids = (
        cluster_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    repeated_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    retained_docs = KeyFilter(near_duplicate_ids, "doc_id").outside(docs)
    return KeyFilter(materialize(repeated_ids.select("doc_id")), "doc_id").once_each(
        retained_docs
    )


def _build_leaf_buckets(
    sets: DataFrame, plan: SearchPlan, bucket_sets: int
) -> DataFrame:
    """Return a row per ``set_id`` and leaf bucket, with the bucket's ``path`` and size (``load``)."""
    child_paths_expr = ", ".join(
        f"xxhash64(path, {branch}, tokens[int(pmod(xxhash64(path, {branch}), {NUM_MINHASHES}))])"
        for branch in range(plan.branches)
    )
    frontier = sets.selectExpr(
        "set_id", "tokens", f"explode(sequence(1L, {plan.runs}L)) AS path"
    )
    leaf_buckets = []
    while True:
        assignments = frontier.selectExpr(
            "set_id", f"explode(array({child_paths_expr})) AS path"
        )
        bucket_sizes = summarize(assignments, ["path"], "count(*) AS load").filter(
            "load > 1"
        )
        assignments = materialize(lookup(assignments, bucket_sizes, ["path"], "inner"))
        leaf_buckets.append(assignments.filter(f"load <= {bucket_sets}"))
        large_buckets = assignments.filter(f"load > {bucket_sets}")
        if large_buckets.isEmpty():
            break
        tokens = sets.select("set_id", "tokens")
        large_buckets = materialize(
            lookup(
                large_buckets,
                _detect_dense_buckets(large_buckets, tokens, plan),
                ["path"],
            )
        )
        leaf_buckets.append(large_buckets.filter("is_dense").drop("is_dense"))
        sparse_buckets = large_buckets.filter("is_dense IS NOT TRUE")
        if sparse_buckets.isEmpty():
            break
        frontier = sparse_buckets.join(tokens, "set_id")
    return union_all(leaf_buckets)


def _detect_dense_buckets(
    large_buckets: DataFrame, tokens: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Flag buckets whose sets are so similar that splitting would not reduce the number of pairs."""
    with_sample_key = large_buckets.selectExpr(
        "*", "pmod(xxhash64(set_id, path), load) AS lot"
    )
    sample = with_sample_key.filter(f"lot < {DENSITY_SAMPLE_SIZE}").join(
        tokens, "set_id"
    )
    bucket_samples = summarize(
        sample, ["path"], "sort_array(collect_list(struct(lot, tokens))) AS drawn"
    )
    match_count_expr = """aggregate(sequence(1, size(drawn) - 1), 0, (total, i) -> total + size(
        filter(zip_with(drawn[i - 1].tokens, drawn[i].tokens, (a, b) -> a = b), same -> same)))"""
    return bucket_samples.filter("size(drawn) > 1").selectExpr(
        "path",
        f"{match_count_expr} * {plan.branches} >= (size(drawn) - 1) * {NUM_MINHASHES} AS is_dense",
    )


def _cluster_candidates(
    buckets: DataFrame, sets: DataFrame, plan: SearchPlan, bucket_sets: int
) -> DataFrame:
    """Cluster candidates by sketch. Dense buckets are split into partitions, compared pairwise."""
    num_partitions_expr = f"ceil(load / {bucket_sets})"
    tiles = (
        buckets.join(sets.select("set_id", "size", "sketch"), "set_id")
        .selectExpr("*", f"pmod(xxhash64(set_id), {num_partitions_expr}) AS part")
        .selectExpr("*", f"explode(sequence(0L, {num_partitions_expr} - 1)) AS other")
        .selectExpr(
            "*", "xxhash64(path, least(part, other), greatest(part, other)) AS group"
        )
    )
    return materialize(
        map_group_batches(
            tiles.drop("path", "load"),
            partial(shingle_sets.compare_sketches, plan.least_agreement),
            "cluster long, leader long, set_id long, size long",
        )
    )


def _plan_comparisons(clusters: DataFrame, bucket_sets: int) -> DataFrame:
    """Assign each candidate to one partition (``part``), co-located with similar sets.

    Returns a row for each partition (``other``) that the candidate must be compared against.
    """
    set_leaders = summarize(
        clusters, ["set_id"], "min(leader) AS leader", "max(size) AS size"
    )
    num_partitions_expr = f"ceil(greatest(count(*) / {bucket_sets}, sum(size) / {SHINGLES_PER_PART})) AS parts"
    set_partitions = lookup(
        set_leaders, summarize(set_leaders, ["leader"], num_partitions_expr), ["leader"]
    ).selectExpr("set_id", "xxhash64(leader, pmod(xxhash64(set_id), parts)) AS part")
    cluster_partitions = summarize(
        clusters.join(set_partitions, "set_id"),
        ["cluster"],
        "collect_set(struct(set_id, part)) AS members",
        "sort_array(collect_set(part)) AS others",
    )
    comparison_targets = cluster_partitions.selectExpr(
        "inline(members)", "others"
    ).distinct()
    return comparison_targets.selectExpr(
        "set_id", "part", "explode(others) AS other"
    ).distinct()


def _verify_candidates(
    comparisons: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    candidate_filter = KeyFilter(
        comparisons.filter("part = other").select("set_id"), "doc_id"
    )
    shingles = map_texts(
        candidate_filter.inside(texts),
        partial(shingle_sets.whole_sets, shingle_words),
        "fingerprint binary, shingles binary",
    )
    tiles = (
        comparisons.join(sets.select("set_id", "fingerprint", "copies"), "set_id")
        .join(shingles.dropDuplicates(["fingerprint"]), "fingerprint")
        .selectExpr("*", "xxhash64(least(part, other), greatest(part, other)) AS group")
    )
    return map_each_group(
        tiles.drop("fingerprint"),
        "set_id",
        partial(shingle_sets.compare_sets, threshold),
        "set_id long, links long, root long",
    )


def _classes(
    doc_fingerprints: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    roots = find_component_roots(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    set_stats = (
        sets.select("fingerprint", "set_id", "copies")
        .join(summarize(links, ["set_id"], "sum(links) AS links"), "set_id", "left")
        .join(roots, "set_id", "left")
    )
    doc_clusters = lookup(doc_fingerprints, set_stats, ["fingerprint"]).selectExpr(
        "doc_id",
        "coalesce(root, set_id, doc_id) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
    )
    return doc_clusters.selectExpr("*", "doc_id <=> class_id AS kept")
