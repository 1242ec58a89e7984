"""Helpers for building small test corpora. All text is synthetic, made of random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wagemill.llm.tasks import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th he ing er an wh ou ed ly sh",
    "de": "sch ein ung ch keit ver ge ü ß tz",
    "fr": "eau ou é ai que ment oi è eux ç",
    "es": "ción ll os ue ñ ado rr as ez ja",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "group version size start end spans digest row original document shard copy _0 score"


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions applied."""
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[pos : pos + num_removed] = [f"x{rng.randrange(10**6)}"] * num_added
    return " ".join(tokens)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions, padding missing trailing values with nulls."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS.split())
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (minimum ID in its connected component, node degree)."""
    adjacency = {node: set() for node in ids}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    roots: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack.extend(adjacency[node])
    return {
        node: (roots[node], len(neighbours)) for node, neighbours in adjacency.items()
    }
