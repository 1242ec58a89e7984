"""Jobs that run each corpus operator on a full table and return one report row per input row.

The data directory contains ``NAME.parquet`` for ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, octet_length

from wagemill.llm import mixing, personal_data, token_counts
from wagemill.llm.decontamination import build_contamination_report
from wagemill.llm.embedding_dedup import cluster_embeddings
from wagemill.llm.html_extraction import extract_main_text
from wagemill.llm.jaccard_join import cluster_near_duplicates
from wagemill.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from wagemill.llm.quality import score_quality, train_quality_model
from wagemill.llm.substring_dedup import remove_repeated_passages
from wagemill.llm.tasks import create_small_dataframe
from wagemill.llm.text import WORDS_EXPR
from wagemill.relational.keyed import summarize

# Default data mix: weights cycled over the sources in order, the mix size as a multiple of the
# corpus size, and the maximum number of times a document may appear.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_FACTOR = 1.5
MAX_REPEATS = 2

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

QUALITY_THRESHOLD = 0.3

# Predicates that select the documents held out of training to evaluate each classifier.
_LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
_QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_default_targets(
    inventory: mixing.CorpusInventory,
) -> dict[mixing.Source, float]:
    """Return each source's target word count in the default mix."""
    weights = dict(zip(inventory.words, cycle(SOURCE_WEIGHTS)))
    word_budget = MIX_SIZE_FACTOR * sum(inventory.words.values())
    return mixing.allocate_word_budget(
        inventory.words, weights, word_budget, MAX_REPEATS
    )


def train_default_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return train_language_model(docs.filter(f"NOT ({_LANGUAGE_HOLDOUT_FILTER})"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards in the default mix."""
    inventory = mixing.build_inventory(read_table(spark, data_dir, "documents"))
    targets = compute_default_targets(inventory)
    sampled_counts = summarize(
        mixing.sample_mix(inventory, targets),
        ["document", "copy"],
        "sum(taken) AS taken",
        "array_join(sort_array(collect_list(shard)), ',') AS shards",
    )
    sources = create_small_dataframe(
        spark,
        [
            (source, word_count, targets[source])
            for source, word_count in inventory.words.items()
        ],
        "name string, source_size long, target double",
    )
    return (
        mixing.explode_copies(inventory.documents)
        .join(sources.hint("broadcast"), expr("source <=> name"))
        .join(sampled_counts, ["document", "copy"], "left")
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "shards",
        )
        .fillna({"taken": 0, "shards": ""})
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit the context window.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    prefix_counts = token_counts.compute_prefix_token_counts(
        read_table(spark, data_dir, "documents"), model_path
    )
    return prefix_counts.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the remaining text.

    Words are removed if they fall in a 50-word window that also appears in an earlier document.
    """
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr("*", f"{WORDS_EXPR} AS kept").selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, a hash of the PII spans, and all spans to redact."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [pii_type.name for pii_type in personal_data.PII_TYPES] + [
        personal_data.TERM_KIND
    ]
    *pii_count_exprs, term_count_expr = (
        f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}" for k in kinds
    )
    pii_spans_expr = f"filter(spans, s -> s.kind <> '{personal_data.TERM_KIND}')"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.sanitise(docs).selectExpr(
        "original.doc_id",
        *pii_count_exprs,
        f"sha2({format_spans(pii_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        term_count_expr,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, train_default_language_model(docs)).selectExpr(
        "doc_id",
        f"({_LANGUAGE_HOLDOUT_FILTER}) IS TRUE AS held_out",
        "lang_pred",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label, and its link count."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({_QUALITY_HOLDOUT_FILTER})"
    )
    return score_quality(docs, train_quality_model(docs, labels)).selectExpr(
        "doc_id",
        f"({_QUALITY_HOLDOUT_FILTER}) IS TRUE AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")
