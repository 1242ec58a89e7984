"""Exact token counts for every prefix of a text.

``compute_prefix_token_counts`` computes the counts in one pass without a shuffle. Length,
truncation and token budget queries are then native Spark expressions that need no re-tokenization.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from wagemill.llm.prefix_counter import PrefixTokenCounter
from wagemill.llm.tasks import map_texts

# Maximum size of a tokenizer model sent to the executors.
MAX_MODEL_BYTES = 32 << 20


def compute_prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` for every row.

    Element ``n`` (zero-based) of ``prefix_tokens`` is the token count of the first ``n`` code
    points, excluding BOS and EOS tokens. ``model_path`` must be a local SentencePiece BPE model
    with byte fallback and no text normalization; other models are rejected.

    A null text is treated as empty and has the counts ``[0]``. Rows are counted independently,
    regardless of id. Other columns are ignored, and empty input gives empty output.
    """
    with open(model_path, "rb") as file:
        model = file.read(MAX_MODEL_BYTES + 1)
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is larger than {MAX_MODEL_BYTES} bytes")
    _get_prefix_counter(model)

    def count_prefixes(batch: pa.RecordBatch) -> list:
        counts = _get_prefix_counter(model).prefix_counts(batch["text"].to_pylist())
        return [batch["doc_id"], batch["text"], counts]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_texts(
        texts, count_prefixes, "doc_id long, text string, prefix_tokens array<int>"
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_tokens", -1).cast("long")


def count_prefix_tokens(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` code points, or the text if shorter."""
    return get("prefix_tokens", least(lit(num_chars), size("prefix_tokens") - 1))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix that encodes to at most ``budget`` tokens.

    Counts can decrease when a word is completed, so this may lie past the first prefix over budget.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda tokens, length: when(tokens <= budget, length)
    )
    text_length = size("prefix_tokens") - 1
    return when(total_tokens() <= budget, text_length).otherwise(
        array_max(valid_lengths)
    )


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return left("text", max_prefix_length(budget))


@lru_cache(maxsize=1)
def _get_prefix_counter(model: bytes) -> PrefixTokenCounter:
    return PrefixTokenCounter(model)
