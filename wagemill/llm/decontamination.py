"""Detect benchmark contamination: documents with exact or approximate matches of benchmark items.

The benchmark index is broadcast, so the corpus is scanned without a shuffle. Item-length windows
are embedded with random walks and hashed, and each collision is verified by exact edit distance
(see ``edit_search``). A large benchmark is split into shards, with one corpus scan per shard.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wagemill.llm.edit_search import BenchmarkIndex
from wagemill.llm.selection import TEXT_VERSION, KeyFilter
from wagemill.llm.tasks import map_texts
from wagemill.relational.keyed import summarize, union_all
from wagemill.sources.scratch import materialize

# Per-item overhead: even the shortest item's hash keys cost as much as this many bytes of a long one.
_ITEM_OVERHEAD_BYTES = 200


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    min_words: int = 5,
    target_recall: float = 0.99,
    share_bytes: int = 4 << 20,
) -> DataFrame:
    """Find (document, item) pairs where a span of the document approximately matches the item.

    A match allows at most ``edit_share`` insertions, deletions or substitutions per word of the
    item, ignoring case and punctuation. Exact matches are always found; recall at the maximum edit
    distance is about ``target_recall``. About ``share_bytes`` of items are broadcast at a time.

    Items over 64 words are split evenly into chunks of at most 64. Matching one complete chunk also
    counts as matching the item; that chunk's match is reported unless the full item matches.

    Returns ``doc_id``, ``version`` (the ``xxhash64`` of the text), ``item_id``, ``edits`` and
    ``end_word``, the exclusive end offset of the best match, in words.

    Null items are ignored, as are items under ``min_words`` words, which are too short to indicate
    contamination. Duplicate items are reported under their lowest id. Null texts never match. Rows
    are evaluated independently, regardless of id. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if not (0 <= edit_share < 0.5 and 0 < target_recall <= 1):
        raise ValueError("edit_share must be in [0, 0.5) and target_recall in (0, 1]")
    sc = docs.sparkSession.sparkContext
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_VERSION} AS version", "text"
    )
    non_null_items = benchmark.filter("text IS NOT NULL")
    items = materialize(
        summarize(non_null_items, ["text"], "bigint(min(item_id)) AS item_id")
    )
    total_bytes = (
        items.selectExpr(f"sum(octet_length(text) + {_ITEM_OVERHEAD_BYTES})").first()[0]
        or 1
    )
    num_shards = ceil(total_bytes / share_bytes)

    match_dfs = []
    for shard_id in range(num_shards):
        shard = items.filter(
            f"pmod(xxhash64(text), {num_shards}) = {shard_id}"
        ).toArrow()
        index = None
        if shard.num_rows:
            index = BenchmarkIndex(
                shard["text"].combine_chunks(), edit_share, min_words, target_recall
            )
        broadcast_index = sc.broadcast((index, shard["item_id"].combine_chunks()))
        schema = "doc_id long, version long, item_id long, edits long, end_word long"
        match_dfs.append(
            materialize(map_texts(texts, partial(_search, broadcast_index), schema))
        )
        broadcast_index.destroy()
    return union_all(match_dfs)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` (items matched) and ``least_edits`` for each ``doc_id``.

    Rows with the same id, including null, are aggregated together. See ``find_benchmark_matches``.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    min_edits_per_item = summarize(
        matches, ["doc_id", "item_id"], "min(edits) AS edits"
    )
    return summarize(
        union_all([docs.selectExpr("bigint(doc_id) AS doc_id"), min_edits_per_item]),
        ["doc_id"],
        "count(edits) > 0 AS contaminated",
        "count(edits) AS n_items",
        "min(edits) AS least_edits",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_matches`` finds no match."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, **options)
        .select("doc_id", "version")
        .distinct()
    )
    return KeyFilter(materialize(contaminated_keys), "doc_id", TEXT_VERSION).outside(
        docs
    )


def _search(sent: Broadcast, rows: pa.RecordBatch) -> list:
    index, item_ids = sent.value
    matches = list(index.quotations(rows["text"])) if index else []
    row_indices, item_indices, edits, end_words = (
        np.array(matches, np.int64).reshape(-1, 4).T
    )
    key_columns = [rows[name].take(row_indices) for name in ("doc_id", "version")]
    return [*key_columns, item_ids.take(item_indices), edits, end_words]
