"""Near-duplicate detection for embeddings, using a proximity graph with robust pruning.

The vectors of each label are clustered into overlapping shards, and a graph is built per shard.
Each vector's adjacency lists are merged across shards. Each shard then searches the merged graph
for all its members, starting from its medoid, and verifies candidates in double precision. Recall
is estimated against a brute-force search for a sample of vectors, and the search is widened until
it meets the target.

Pairs are never materialized as rows. Identical vectors are deduplicated before the search. Each
pair is assigned to the lowest shard containing both vectors, which counts it and emits only the
edges needed to compute connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wagemill.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    list_element_indices,
    label_connected_components,
)
from wagemill.llm.cluster_shards import assign_overlapping_shards
from wagemill.llm.passes import passes_over
from wagemill.llm.pruned_graph import build_graph, range_search, pair_similarities
from wagemill.llm.tasks import map_batches, map_each_group, create_small_dataframe
from wagemill.relational.components import find_component_roots
from wagemill.relational.keyed import lookup, summarize
from wagemill.sources.scratch import materialize

# Maximum number of retries, each of which doubles the shard overlap and beam width.
WIDENINGS = 3

# Tolerance subtracted from the threshold, because the search runs in single precision.
_ROUNDING = 1e-4

_IS_USABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> abs(x) < double('infinity'))"""


class RecallNotReachedError(RuntimeError):
    """Raised when recall on the audit sample is still below the target after the last retry."""


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.97,
    audited: int = 1024,
    shard_size: int = 1024,
    overlap: int = 3,
    degree: int = 16,
    beam: int = 24,
    min_linked: int = 100,
) -> DataFrame:
    """Cluster vectors by linking those with the same ``label`` and cosine >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of directly linked vectors),
    ``component_id`` (lowest id in its connected component), ``kept`` (whether it has that lowest
    id) and ``audited_recall``.

    Recall is measured on a hash-based sample compared against all rows, and is the lower of the
    micro-averaged (per link) and macro-averaged (per vector) recall. Vectors are sampled in batches
    of ``audited`` until ``min_linked`` of them have a link or none remain. Recall is therefore null
    only if no two distinct vectors are linked, and detecting that case takes quadratic time.

    A vector has no links if its label is null, if it is null or zero, or if it has a null or
    non-finite element. Vectors of different dimensions are never compared. Rows are deduplicated by
    id, keeping the minimum valid row. Rows with a null id collapse into a single row with a null
    component, which is kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    with passes_over(embeddings) as materialize_result:
        vectors = materialize(_prepare_vectors(embeddings))
        points = materialize(
            summarize(
                vectors.filter("unit IS NOT NULL"),
                ["cell", "unit"],
                "min(vec_id) AS vec_id",
                "count(*) AS copies",
            )
        )
        ground_truth = _compute_ground_truth(points, threshold, audited, min_linked)
        for attempt in range(WIDENINGS + 1):
            shards = assign_overlapping_shards(
                points, threshold, shard_size, overlap << attempt
            )
            links = materialize(
                _search(points, shards, threshold, degree, beam << attempt)
            )
            link_counts = summarize(links, ["vec_id"], "sum(links) AS links")
            recall = _estimate_recall(ground_truth, link_counts)
            if recall is None or recall >= target_recall:
                return materialize_result(
                    _classes(
                        vectors,
                        points.join(link_counts, "vec_id", "left"),
                        links,
                        recall,
                    )
                )
    raise RecallNotReachedError(f"the recall is {recall:.3f}, below {target_recall}")


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each id's ``unit`` vector and ``cell`` (hash of label and dimension); null if invalid."""
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "cast(embedding AS array<double>) AS vector",
    )
    valid_point_expr = (
        f"if({_IS_USABLE}, struct(xxhash64(label, size(vector)) AS cell, vector), NULL)"
    )
    # hypot avoids the overflow and underflow that a sum of squares is prone to.
    normalize_expr = "aggregate(vector, 0D, (n, x) -> hypot(n, x), n -> transform(vector, x -> x / n))"
    deduplicated = summarize(
        typed, ["vec_id"], f"min({valid_point_expr}) AS point"
    ).select("vec_id", "point.*")
    return deduplicated.selectExpr("vec_id", "cell", f"{normalize_expr} AS unit")


def _search(
    points: DataFrame, shards: DataFrame, threshold: float, degree: int, beam: int
) -> DataFrame:
    adjacency_lists = map_each_group(
        shards.join(points.select("vec_id", "unit"), "vec_id"),
        "vec_id",
        partial(_build_shard_graph, degree, beam),
        "vec_id long, shard long, neighbours array<long>",
    )
    graph = summarize(
        adjacency_lists,
        ["vec_id"],
        "collect_list(shard) AS shards",
        "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours",
    )
    nodes = graph.join(points, "vec_id").selectExpr("*", "explode(shards) AS group")
    lower_shards_expr = "filter(shards, shard -> shard < group) AS lower_shards"
    return map_each_group(
        nodes.selectExpr(
            "group", "vec_id", "copies", "unit", "neighbours", lower_shards_expr
        ),
        "vec_id",
        partial(_search_shard, threshold, beam),
        "vec_id long, links long, root long",
    )


def _build_shard_graph(degree: int, beam: int, rows: pa.RecordBatch) -> list:
    graph = build_graph(
        list_array_to_matrix(rows["unit"]).astype(np.float32), degree, beam
    )
    return [
        rows["vec_id"],
        rows["group"],
        matrix_to_list_array(rows["vec_id"].to_numpy()[graph]),
    ]


def _search_shard(threshold: float, beam: int, rows: pa.RecordBatch) -> list:
    """Return the id, link count and component root of each vector with a link this shard owns."""
    ids = rows["vec_id"].to_numpy()
    vectors = list_array_to_matrix(rows["unit"])
    graph = _induced_subgraph(ids, rows["neighbours"])
    is_candidate = range_search(
        vectors.astype(np.float32), graph, threshold - _ROUNDING, beam
    )
    left, right = np.nonzero(
        np.triu(is_candidate & ~_pairwise_overlap_mask(rows["lower_shards"]))
    )
    is_match = pair_similarities(vectors, left, right) >= threshold
    left, right = left[is_match], right[is_match]

    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = label_connected_components(len(ids), left, right)
    return [
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        ids[roots[link_counts > 0]],
    ]


def _induced_subgraph(ids: np.ndarray, neighbours: pa.Array) -> np.ndarray:
    """Return the subgraph induced by the ascending ``ids``, with nodes numbered by position."""
    sources = pc.list_parent_indices(neighbours).to_numpy()
    neighbour_ids = neighbours.flatten().to_numpy()
    targets = np.searchsorted(ids, neighbour_ids)
    in_subgraph = ids.take(targets, mode="clip") == neighbour_ids
    degrees = np.bincount(sources[in_subgraph], minlength=len(ids))
    graph = np.repeat(np.arange(len(ids))[:, None], max(degrees.max(), 1), axis=1)
    graph[list_element_indices(degrees)] = targets[in_subgraph]
    return graph


def _pairwise_overlap_mask(lists: pa.Array) -> np.ndarray:
    values, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(lists), len(values)), np.float32)
    membership[pc.list_parent_indices(lists).to_numpy(), columns] = 1
    return membership @ membership.T > 0


def _compute_ground_truth(
    points: DataFrame, threshold: float, audited: int, min_linked: int
) -> DataFrame:
    """Return the exact link count, ``expected``, of each sampled vector with at least one link."""
    hashed_points = points.selectExpr(
        "xxhash64(vec_id) AS lot", "vec_id", "cell", "unit"
    )
    remaining, linked_rows = hashed_points, []
    while len(linked_rows) < min_linked:
        queries = (
            remaining.orderBy("lot", "vec_id").limit(audited).toArrow().combine_chunks()
        )
        if not queries.num_rows:
            break
        linked_rows += _count_links_brute_force(points, threshold, queries).collect()
        last_hash = queries["lot"][-1].as_py()
        last_id = queries["vec_id"][-1].as_py()
        remaining = hashed_points.filter(
            f"lot > {last_hash} OR lot = {last_hash} AND vec_id > {last_id}"
        )
    return create_small_dataframe(
        points.sparkSession, linked_rows, "vec_id long, expected long"
    )


def _count_links_brute_force(
    points: DataFrame, threshold: float, queries: pa.Table
) -> DataFrame:
    """Count each query vector's links among all ``points``, omitting queries with no links."""

    def count_batch_links(rows: pa.RecordBatch) -> list:
        link_counts = np.zeros(queries.num_rows, np.int64)
        query_cells = queries["cell"].to_numpy()
        cells = rows["cell"].to_numpy()
        for cell in np.intersect1d(query_cells, cells):
            cell_queries = queries.filter(query_cells == cell)
            cell_rows = rows.filter(cells == cell)
            cosines = (
                list_array_to_matrix(cell_queries["unit"].combine_chunks())
                @ list_array_to_matrix(cell_rows["unit"]).T
            )
            is_not_self = (
                cell_queries["vec_id"].to_numpy()[:, None]
                != cell_rows["vec_id"].to_numpy()
            )
            link_counts[query_cells == cell] = (
                (cosines >= threshold) & is_not_self
            ) @ cell_rows["copies"]
        return [
            queries["vec_id"].to_numpy()[link_counts > 0],
            link_counts[link_counts > 0],
        ]

    partial_counts = map_batches(points, count_batch_links, "vec_id long, links long")
    return summarize(partial_counts, ["vec_id"], "sum(links) AS expected")


def _estimate_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float | None:
    joined = ground_truth.join(link_counts, "vec_id", "left").fillna({"links": 0})
    return joined.selectExpr(
        "least(sum(links) / sum(expected), avg(links / expected))"
    ).first()[0]


def _classes(
    vectors: DataFrame, points: DataFrame, links: DataFrame, recall: float | None
) -> DataFrame:
    roots = find_component_roots(links.select("vec_id", "root")).withColumnRenamed(
        "node", "vec_id"
    )
    point_components = points.join(roots, "vec_id", "left").selectExpr(
        "cell",
        "unit",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, vec_id) AS root",
    )
    clusters = lookup(vectors, point_components, ["cell", "unit"]).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
    )
    kept_expr = "vec_id <=> component_id AS kept"
    recall_col = lit(recall).cast("double")
    return clusters.selectExpr("*", kept_expr).withColumn("audited_recall", recall_col)
