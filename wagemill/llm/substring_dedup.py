"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is routed first.
The anchor (minimizer) of a window of words is the minimum hash of its n-grams. Equal windows have
equal anchors, so it is enough to route all text with a given anchor to one shard: that of the
first document containing it. Adjacent windows are then shuffled together as one passage, and text
whose anchors occur in no other document is not shuffled at all.

A hot anchor would skew its shard. Exact duplicates of the text around it are therefore salted
across as many shards as needed, with the first occurrence replicated to each. Distinct texts are
rerouted by longer, more selective anchors, and finally by whole windows. The longer anchors avoid
the most frequent n-grams, as weighted minimizers do (Jain et al., Bioinformatics 2020), so a
window that extends beyond a common passage is anchored on its distinctive part.

Hashes are used only for routing. Removal is decided on the actual words: each shard indexes the
earlier passages, queries the index with the later ones, and reports matches of at least a window.
"""

from __future__ import annotations

import re
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wagemill.llm.arrays import (
    to_list_array,
    list_element_indices,
    ngram_hashes,
    sliding_window_reduce,
)
from wagemill.llm.fm_index import FMIndex
from wagemill.llm.passes import passes_over
from wagemill.llm.selection import KeyFilter
from wagemill.llm.tasks import map_each_group, map_texts
from wagemill.llm.text import WORDS_EXPR, split_words
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.sources.scratch import materialize

# Texts are shuffled in blocks of this many windows, which also bounds the steps of a search.
BLOCK_WINDOWS = 256

# Anchor length per pass, as a fraction of the window. Short anchors are fewer but skew more often.
ANCHOR_SHARES = (0.4, 0.8, 1.0)

# Maximum number of frequent n-grams to avoid as anchors. Any others only cost one more pass.
AVOIDED_GRAMS = 100_000

# Distinguishes texts that share an id.
_VERSION = "hash(text)"
_TEXT_KEY = ["doc_id", "version"]

_RUN = "anchor long, content long, doc_id long, version int, start int, end int"
_POSITION = "struct(doc_id, version, start, end)"

# Runs of windows in the same block of a text are merged into one covering passage.
_BLOCK_KEY = [*_TEXT_KEY, f"int(start DIV {BLOCK_WINDOWS}) AS block"]
_COVER = ("min(start) AS start", "max(end) AS end")

# Merge adjacent runs into intervals. Each starts where no run ends, and ends where none starts.
_EDGES = (
    "sort_array(array_except(collect_set(start), collect_set(end))) AS start",
    "sort_array(array_except(collect_set(end), collect_set(start))) AS end",
)

_WORD_WITH_SPACE = re.compile(r"\S+\s*", re.ASCII)


def find_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 400_000,
    anchor_holders: int = 128,
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur under a lower ``doc_id``.

    Returns one row per affected text: ``doc_id``, ``version`` (the ``hash`` of the text) and sorted
    ``spans`` of zero-based word indices, which are end-exclusive and may overlap.
    ``shard_words`` is the target shard size. Anchors with more than ``anchor_holders`` occurrences
    are treated as hot keys and spread across shards.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    spark = docs.sparkSession
    texts = _select_versioned_texts(docs).filter("doc_id IS NOT NULL")
    with passes_over(docs) as persist_result:
        passages = _route_passages(texts, window, anchor_holders)
        total_words = (
            passages.selectExpr(f"sum(end - start + {window})").first()[0] or 0
        )
        num_shards = max(
            total_words // shard_words + 1, spark.sparkContext.defaultParallelism
        )
        sharded = passages.selectExpr(
            "* EXCEPT (place)", f"pmod(place, {num_shards}) AS group"
        )
        matches = map_each_group(
            _with_passage_text(sharded, texts, window),
            "doc_id",
            partial(_find_matches_in_shard, window),
            "doc_id long, version int, start int, end int",
        )
        spans_expr = "sort_array(collect_set(struct(start, end))) AS spans"
        return persist_result(summarize(matches, _TEXT_KEY, spans_expr))


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """Remove the words found by ``find_repeated_spans``, along with their trailing whitespace.

    Returns ``doc_id``, the remaining ``text`` and the word count ``n_removed`` for every row.
    Windows are matched against the original input, so the first document containing a passage keeps
    all its occurrences. A null text becomes empty. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Other columns are
    ignored, and empty input gives empty output.
    """
    spans = find_repeated_spans(docs, **options)
    texts = _select_versioned_texts(docs)
    affected = KeyFilter(spans.select(_TEXT_KEY), *_TEXT_KEY)
    deduped = map_texts(
        affected.inside(texts).join(spans, _TEXT_KEY),
        _remove_spans,
        "doc_id long, text string, n_removed long",
    )
    return deduped.union(
        affected.outside(texts).selectExpr("doc_id", "coalesce(text, '')", "0L")
    )


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{_VERSION} AS version", "text")


def _route_passages(texts: DataFrame, window: int, anchor_holders: int) -> DataFrame:
    """Assign shard keys so each repeated window shares a ``place`` with an earlier occurrence."""
    routed = []
    unrouted = texts.selectExpr("*", "0 AS start")
    with passes_over(texts) as persist_result:
        for fraction in ANCHOR_SHARES:
            anchor_words, avoided = ceil(window * fraction), np.zeros(0, np.uint64)
            if routed and anchor_words < window:
                unrouted = materialize(unrouted)
                avoided = _find_frequent_ngrams(unrouted, anchor_words, anchor_holders)
            split_runs = partial(
                _split_into_anchored_runs, window, anchor_words, avoided
            )
            runs = materialize(map_texts(unrouted, split_runs, _RUN))
            anchors = _aggregate_runs_by_key(runs, "anchor").filter(
                "home.doc_id < last_id"
            )
            candidates = materialize(lookup(runs, anchors, ["anchor"], "inner"))
            routed.append(
                _route_to_anchor_shards(
                    candidates.filter(f"holders <= {anchor_holders}")
                )
            )
            skewed_runs = candidates.filter(f"holders > {anchor_holders}")
            if skewed_runs.isEmpty():
                break

            content_stats = _aggregate_runs_by_key(skewed_runs, "content").selectExpr(
                "content", "holders AS copies", "home AS original"
            )
            skewed_runs = lookup(
                skewed_runs, materialize(content_stats), ["content"], "inner"
            )
            routed.append(_salt_duplicate_runs(skewed_runs, anchor_holders))
            originals = skewed_runs.filter("doc_id = original.doc_id")
            if fraction == 1:
                # Runs of an identical window can differ only in length, so few are distinct.
                routed.append(_route_to_anchor_shards(originals))
            else:
                intervals = summarize(originals, _BLOCK_KEY, *_EDGES).selectExpr(
                    *_TEXT_KEY, "block", "inline(arrays_zip(start, end))"
                )
                unrouted = _with_passage_text(materialize(intervals), texts, window)
        flags = [f"any({flag}) AS {flag}" for flag in ("is_indexed", "is_streamed")]
        return persist_result(
            summarize(union_all(routed), [*_BLOCK_KEY, "place"], *_COVER, *flags)
        )


def _find_frequent_ngrams(
    passages: DataFrame, anchor_words: int, anchor_holders: int
) -> np.ndarray:
    """Return the hashes of the most frequent n-grams, which would cause skew as anchors."""
    batch_counts = map_texts(
        passages,
        partial(_count_repeated_ngrams, anchor_words),
        "gram long, holders long",
    )
    counts = summarize(batch_counts, ["gram"], "sum(holders) AS holders")
    frequent = counts.filter(f"holders > {anchor_holders}").orderBy(
        desc("holders"), "gram"
    )
    return np.array(
        [ngram for ngram, _ in frequent.take(AVOIDED_GRAMS)], np.int64
    ).view(np.uint64)


def _aggregate_runs_by_key(runs: DataFrame, key: str) -> DataFrame:
    """Return the run count, first occurrence (``home``) and highest ``doc_id`` per ``key``."""
    min_max_exprs = f"min({_POSITION}) AS home", "max(doc_id) AS last_id"
    return summarize(runs, [key], "count(*) AS holders", *min_max_exprs)


def _shard_key_expr(position_col: str, salt: str) -> str:
    return f"xxhash64({position_col}.doc_id, {position_col}.start DIV {BLOCK_WINDOWS}, {salt}) AS place"


def _route_to_anchor_shards(runs: DataFrame) -> DataFrame:
    flags = "doc_id < last_id AS is_indexed", "doc_id > home.doc_id AS is_streamed"
    return runs.selectExpr(
        *_TEXT_KEY, "start", "end", *flags, _shard_key_expr("home", "0L")
    )


def _salt_duplicate_runs(runs: DataFrame, copies_per_salt: int) -> DataFrame:
    """Salt a run's duplicates in later documents and replicate the original to each salted key."""
    # Round up to a power of two so that adjacent runs mostly use the same number of salts.
    num_salts = (
        f"shiftleft(1L, int(greatest(ceil(log2(copies / {copies_per_salt})), 0)))"
    )
    salted = runs.filter("doc_id > original.doc_id").selectExpr(
        f"{_POSITION} AS own",
        "original",
        _shard_key_expr("original", f"pmod(xxhash64(doc_id), {num_salts})"),
    )
    return salted.selectExpr(
        "own.*", "false AS is_indexed", "true AS is_streamed", "place"
    ).union(salted.selectExpr("original.*", "true", "false", "place"))


def _with_passage_text(passages: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add a ``text`` column with each passage's words joined by single spaces."""
    doc_filter = KeyFilter(materialize(passages.select("doc_id").distinct()), "doc_id")
    last_block = f"int(greatest(size(words) - {window}, 0) DIV {BLOCK_WINDOWS})"
    block_words = (
        f"slice(words, block * {BLOCK_WINDOWS} + 1, {BLOCK_WINDOWS + window - 1})"
    )
    key = [*_TEXT_KEY, "block"]
    blocks = (
        doc_filter.inside(texts)
        .selectExpr(*_TEXT_KEY, f"{WORDS_EXPR} AS words")
        .selectExpr("*", f"explode(sequence(0, {last_block})) AS block")
        .selectExpr(*key, f"array_join({block_words}, ' ') AS text")
        .dropDuplicates(key)
    )
    block_prefix = (
        f"substring_index(text, ' ', end - block * {BLOCK_WINDOWS} + {window - 1})"
    )
    return lookup(passages, blocks, key, "inner").selectExpr(
        "* EXCEPT (block, end, text)",
        f"substring_index({block_prefix}, ' ', start - end - {window - 1}) AS text",
    )


def _count_repeated_ngrams(anchor_words: int, rows: pa.RecordBatch) -> list:
    """Return the hashes and counts of the ``anchor_words``-grams that repeat within the batch."""
    words = split_words(rows["text"])
    text_indices, positions = list_element_indices(
        np.maximum(words.counts - anchor_words + 1, 0)
    )
    ngrams = ngram_hashes(words.hashes(), anchor_words)[
        words.bounds[text_indices] + positions
    ]
    ngrams, counts = np.unique(ngrams, return_counts=True)
    return [ngrams[counts > 1].view(np.int64), counts[counts > 1]]


def _split_into_anchored_runs(
    window: int, anchor_words: int, avoided: np.ndarray, rows: pa.RecordBatch
) -> list:
    """Split each text's windows into runs that share an anchor and stay within one block.

    A hash in ``avoided`` becomes the anchor only if the window has no alternative.
    """
    words = split_words(rows["text"])
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, anchor_words)
    if len(avoided):
        ngrams = ngrams >> 1 | np.isin(ngrams, avoided).astype(np.uint64) << 63
    text_indices, positions = list_element_indices(
        np.maximum(words.counts - window + 1, 0)
    )
    anchors = sliding_window_reduce(ngrams, window - anchor_words + 1, np.minimum)[
        words.bounds[text_indices] + positions
    ]
    doc_positions = rows["start"].to_numpy()[text_indices] + positions
    is_run_start = (
        (positions == 0)
        | (doc_positions % BLOCK_WINDOWS == 0)
        | (anchors != np.roll(anchors, 1))
    )
    run_starts = np.flatnonzero(is_run_start)
    keys = [rows[name].take(text_indices[run_starts]) for name in _TEXT_KEY]
    run_lengths = np.diff(run_starts, append=len(anchors))
    word_offsets = words.bounds[text_indices[run_starts]] + positions[run_starts]
    spans = map(
        slice, word_offsets.tolist(), (word_offsets + run_lengths + window - 1).tolist()
    )
    content_hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(hashes[span]) for span in spans), np.uint64
    )
    hash_columns = anchors[run_starts].view(np.int64), content_hashes.view(np.int64)
    return [
        *hash_columns,
        *keys,
        doc_positions[run_starts],
        doc_positions[run_starts] + run_lengths,
    ]


def _find_matches_in_shard(window: int, rows: pa.RecordBatch) -> list:
    """Find spans of at least ``window`` words that match a passage with a lower id.

    Rows must be sorted by id. Identical passages are indexed once, under their lowest id. Copies
    with a higher id all have the same matches, so they are also queried only once.
    """
    passages = rows["text"].dictionary_encode()
    words = pc.split_pattern(passages.dictionary, " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    sequences = to_list_array(symbols, words.offsets)
    content_ids = passages.indices.to_numpy()
    _, doc_ranks = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)

    def build_index_inputs(
        row_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        selected = sequences.take(content_ids[row_indices])
        return (
            selected.flatten().to_numpy(),
            selected.offsets.to_numpy().astype(np.int64),
            doc_ranks[row_indices],
        )

    indexed, streamed = (
        np.flatnonzero(rows[flag]) for flag in ("is_indexed", "is_streamed")
    )
    indexed = indexed[np.unique(content_ids[indexed], return_index=True)[1]]
    min_ranks = np.full(len(sequences), len(doc_ranks))
    min_ranks[content_ids[indexed]] = doc_ranks[indexed]
    query_keys = np.where(
        doc_ranks > min_ranks[content_ids], content_ids, ~np.arange(len(doc_ranks))
    )[streamed]
    _, unique_indices, query_ids = np.unique(
        query_keys, return_index=True, return_inverse=True
    )

    index = FMIndex(*build_index_inputs(indexed), highest=int(symbols.max()))
    query_symbols, query_offsets, query_ranks = build_index_inputs(
        streamed[unique_indices]
    )
    match_starts, lengths = _merge_match_intervals(
        index.matching_statistics(query_symbols, query_offsets, query_ranks), window
    )

    match_offsets = np.searchsorted(match_starts, query_offsets)
    passage_indices, positions = list_element_indices(np.diff(match_offsets)[query_ids])
    match_indices = match_offsets[query_ids[passage_indices]] + positions
    matched = rows.select([*_TEXT_KEY, "start"]).take(streamed[passage_indices])
    starts = (
        matched["start"].to_numpy()
        + match_starts[match_indices]
        - query_offsets[query_ids[passage_indices]]
    )
    return [
        matched["doc_id"],
        matched["version"],
        starts,
        starts + lengths[match_indices],
    ]


def _merge_match_intervals(
    match_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping matches of at least ``window`` words and return the starts and lengths."""
    starts = np.flatnonzero(match_lengths >= window)
    # Match ends are non-decreasing: a match never ends before one that starts earlier.
    ends = np.concatenate([[0], starts + match_lengths[starts]])
    first_indices = np.flatnonzero(starts >= ends[:-1])
    return (
        starts[first_indices],
        ends[np.append(first_indices, len(starts))[1:]] - starts[first_indices],
    )


def _remove_spans(rows: pa.RecordBatch) -> list:
    texts, removed_counts = [], []
    for text, spans in zip(rows["text"].to_pylist(), rows["spans"].to_pylist()):
        words = _WORD_WITH_SPACE.findall(text)
        leading_whitespace = text[: text.index(words[0])]
        for span in spans:
            words[span["start"] : span["end"]] = [""] * (span["end"] - span["start"])
        texts.append(leading_whitespace + "".join(words))
        removed_counts.append(words.count(""))
    return [rows["doc_id"], texts, removed_counts]
