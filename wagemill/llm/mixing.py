"""Mix sources to target weights, in equal-sized shards that approximate a global shuffle.

Each source's documents are concatenated in hash order into a word stream. The stream is repeated
as needed, truncated exactly at the source's target, and split into blocks of equal word count.

A binary tree then distributes the per-source block quotas across shards. Each node samples its left
child's blocks from its own without replacement (a multivariate hypergeometric draw). This gives the
shards the same count distribution as shuffling all blocks, while operating on counts only.
Each shard takes its blocks from a disjoint range of a permutation of each source's blocks, so no
block is sampled twice, and then shuffles its documents locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from wagemill.llm.arrays import GOLDEN_RATIO_64, list_element_indices, mix_hash64
from wagemill.llm.passes import passes_over
from wagemill.llm.selection import KeyFilter
from wagemill.llm.tasks import map_each_group, create_small_dataframe
from wagemill.llm.text import WORDS_EXPR
from wagemill.relational.keyed import lookup, summarize
from wagemill.sources.scratch import materialize

Source = str | None

# Weights are configured per source. This limits the size of the broadcast source table.
MAX_SOURCES = 100_000

# NumPy cannot sample from a much larger population, so the block size grows to stay within this.
MAX_BLOCKS = 900_000_000

# Word offsets are computed in parallel slices: target documents per slice, and maximum slice count.
DOCUMENTS_PER_SLICE = 64
MAX_SLICES = 500_000

# Number of tree levels a task expands before the nodes are redistributed across tasks.
LEVELS_PER_TASK = 6

# Duplicate rows match on both fields. A struct works as a join key even when the id is null.
_DOCUMENT_KEY = """named_struct(
    'doc_id', bigint(doc_id), 'version', xxhash64(source, source IS NULL, text))"""
_NODE_SCHEMA = "group long, shards long, quotas array<long>, firsts array<long>"


class CorpusInventory(NamedTuple):
    """Distinct ``documents`` with ``size`` and ``copies``, plus word and row counts per source."""

    documents: DataFrame
    words: dict[Source, int]
    counts: dict[Source, int]


def build_inventory(docs: DataFrame) -> CorpusInventory:
    """Count the words in each document. Sources are sorted by code point, with nulls last.

    A null text has zero words. Rows with the same id, source and text are duplicates (``copies``),
    and all of them count towards the totals.
    """
    word_counts = docs.selectExpr(
        f"{_DOCUMENT_KEY} AS document",
        "string(source) AS source",
        f"bigint(size({WORDS_EXPR})) AS size",
    )
    documents = materialize(
        summarize(word_counts, word_counts.columns, "count(*) AS copies")
    )
    totals = summarize(
        documents, ["source"], "sum(size * copies) AS words", "sum(copies) AS rows"
    )
    source_rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    words = {row.source: row.words for row in source_rows}
    return CorpusInventory(
        documents, words, {row.source: row.rows for row in source_rows}
    )


def explode_copies(documents: DataFrame) -> DataFrame:
    """Explode inventory documents into one row per duplicate, with a zero-based ``copy`` index."""
    chunks = documents.selectExpr(
        "*", "explode(sequence(0L, copies - 1, 65536L)) AS first"
    )
    copy_expr = "explode(sequence(first, least(first + 65536, copies) - 1)) AS copy"
    return chunks.selectExpr(*documents.columns, copy_expr)


def allocate_word_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_repeats: float,
) -> dict[Source, float]:
    """Allocate ``total_words`` across sources by weight. Sources without a weight get zero.

    Each source is capped at ``max_repeats`` times its size; the excess goes to the other sources.
    """
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total_words)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_words * positive_weights[source] / remaining_weight
        allocated = min(share, Fraction(max_repeats) * sizes[source])
        targets[source] = float(allocated)
        remaining_words = remaining_words - allocated
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def sample_mix(
    inventory: CorpusInventory,
    targets: Mapping[Source, float],
    block_words: int = 2048,
    shard_blocks: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Sample documents and assign them to shards so that each source meets its rounded target.

    Returns one row per sample, with ``document``, ``copy``, ``epoch``, ``size``, ``taken`` and
    ``shard``. A document is only repeated once its whole source has been sampled, and belongs to
    the block it starts in. ``taken`` is the number of words counted towards the target: the full
    size, unless the word stream is truncated within the document. Documents without words are
    never sampled. The result depends only on the input rows and the ``seed``.
    """
    spark = inventory.documents.sparkSession
    quotas = {
        s: round(targets.get(s, 0)) if size else 0
        for s, size in inventory.words.items()
    }
    block_words = max(block_words, ceil(sum(quotas.values()) / MAX_BLOCKS))
    source_rows = [
        (
            source,
            source_id,
            inventory.words[source],
            quota,
            _num_slices(inventory.counts[source]),
        )
        for source_id, (source, quota) in enumerate(quotas.items())
    ]
    sources = create_small_dataframe(
        spark,
        source_rows,
        "name string, number long, words long, quota long, slices long",
    )
    documents = inventory.documents.join(
        sources.hint("broadcast"), expr("source <=> name")
    )
    with passes_over(documents) as persist_result:
        samples = (
            _add_word_offsets(documents.filter("size > 0"), seed)
            .filter("start < quota")
            .selectExpr(
                "*", "explode(sequence(0L, (quota - start - 1) DIV words)) AS epoch"
            )
            .selectExpr(
                "document",
                "copy",
                "epoch",
                "size",
                "least(size, quota - start - epoch * words) AS taken",
                "number",
                f"(start + epoch * words) DIV {block_words} AS block",
            )
        )
        blocks = np.array(
            [ceil(quota / block_words) for quota in quotas.values()], np.int64
        )
        assignments = _assign_blocks_to_shards(spark, blocks, shard_blocks, seed)
        return persist_result(
            samples.join(assignments, ["number", "block"]).drop("number", "block")
        )


def materialize_mix(
    docs: DataFrame, inventory: CorpusInventory, samples: DataFrame, seed: int = 0
) -> DataFrame:
    """Join each sample to its row in ``docs``, adding ``shard``, ``position`` and ``epoch``.

    Each shard is in a single partition, sorted by position. Texts are never truncated, so a source
    exceeds its target by the remainder of the last document in its word stream. Existing columns
    with the three new names are replaced. If duplicates differ in other columns, one of the rows
    is used for all of them.
    """
    duplicate_filter = KeyFilter(
        inventory.documents.filter("copies > 1").select("document"), _DOCUMENT_KEY
    )
    deduplicated = duplicate_filter.once_each(docs.drop("shard", "position", "epoch"))
    sampled = deduplicated.selectExpr(
        f"{_DOCUMENT_KEY} AS document", "struct(*) AS row"
    ).join(samples, "document")

    order_by = f"xxhash64({seed}, document, copy, epoch), document, copy, epoch"
    position = expr(f"row_number() OVER (PARTITION BY shard ORDER BY {order_by}) - 1")
    with_position = sampled.select("row", "shard", position.alias("position"), "epoch")
    return with_position.select("row.*", "shard", "position", "epoch")


def _num_slices(num_documents: int) -> int:
    return min(ceil(num_documents / DOCUMENTS_PER_SLICE), MAX_SLICES)


def _add_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the offset of each document ``copy`` in its source's word stream."""
    sliced = materialize(
        explode_copies(documents)
        .selectExpr("*", f"xxhash64({seed}, document, copy) AS lot")
        .selectExpr("*", "pmod(lot, slices) AS slice")
    )
    slice_start = "sum(sum(size)) OVER (PARTITION BY number ORDER BY slice) - sum(size) AS slice_start"
    offset_in_slice = "sum(size) OVER (PARTITION BY number, slice ORDER BY lot, document, copy) - size"
    join_keys = ["number", "slice"]
    return lookup(
        sliced, summarize(sliced, join_keys, slice_start), join_keys
    ).selectExpr("*", f"slice_start + {offset_in_slice} AS start")


def _assign_blocks_to_shards(
    spark: SparkSession, blocks: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for each source ``number`` and ``block``."""
    num_shards = max(1, ceil(blocks.sum() / shard_blocks))
    nodes = create_small_dataframe(
        spark, [(0, num_shards, blocks.tolist(), [0] * len(blocks))], _NODE_SCHEMA
    )
    for _ in range(ceil((num_shards - 1).bit_length() / LEVELS_PER_TASK) - 1):
        nodes = map_each_group(
            nodes, "shards", partial(_expand_node, seed), _NODE_SCHEMA
        )
    schema = "number long, block long, shard long"
    return map_each_group(
        nodes, "shards", partial(_sample_blocks, blocks, seed), schema
    )


def iter_descendants(node: tuple, levels: int, seed: int) -> Iterator[tuple]:
    """Yield the nodes ``levels`` below ``node``, stopping early at leaves. A node is a tuple of its
    first shard, shard count, per-source quotas, and their offsets in each source's permutation.
    """
    first_shard, num_shards, quotas, offsets = node
    if num_shards == 1 or levels == 0:
        yield node
        return
    left_shards = num_shards // 2
    rng = np.random.default_rng([seed, first_shard, num_shards])
    left_quotas = rng.multivariate_hypergeometric(
        quotas, int(quotas.sum()) * left_shards // num_shards
    )
    yield from iter_descendants(
        (first_shard, left_shards, left_quotas, offsets), levels - 1, seed
    )
    right_child = (
        first_shard + left_shards,
        num_shards - left_shards,
        quotas - left_quotas,
        offsets + left_quotas,
    )
    yield from iter_descendants(right_child, levels - 1, seed)


def _expand_node(seed: int, rows: pa.RecordBatch) -> list:
    first_shard, num_shards, quotas, offsets = rows.to_pylist()[0].values()
    node = (
        first_shard,
        num_shards,
        np.array(quotas, np.int64),
        np.array(offsets, np.int64),
    )
    return [
        list(column) for column in zip(*iter_descendants(node, LEVELS_PER_TASK, seed))
    ]


def _sample_blocks(blocks: np.ndarray, seed: int, rows: pa.RecordBatch) -> list:
    shard_ids, _, quotas, offsets = map(np.array, _expand_node(seed, rows))
    flat_indices, positions = list_element_indices(quotas.ravel())
    leaf_indices, source_ids = np.unravel_index(flat_indices, quotas.shape)
    indices = offsets.ravel()[flat_indices] + positions
    return [
        source_ids,
        permute_indices(indices, blocks[source_ids], source_ids + (seed << 32)),
        shard_ids[leaf_indices],
    ]


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` given by its key.

    Uses a Feistel network over a domain up to four times as large, with cycle walking until the
    value is back in range.
    """
    half_bits = np.ceil(np.log2(np.maximum(counts, 2)) / 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    keys = mix_hash64(keys.astype(np.uint64) + GOLDEN_RATIO_64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << half_bits[pending]) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = (
                right,
                left ^ mix_hash64(keys[pending] + right * 4 + round_index) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)
