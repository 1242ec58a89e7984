"""Partitioning by row count, so that rows per task stay bounded as the input grows.

Adaptive query execution sizes tasks by compressed bytes. Narrow rows of ids and amounts compress
so well that one task can get many millions of them, and an aggregation then needs gigabytes of
memory for its groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagemill.relational.keyed import lookup, lookup_with_nulls, summarize, union_all
from wagemill.sources.scratch import materialize

# Approximate maximum number of rows that one task aggregates or sorts.
PART_ROWS = 500_000

# Approximate row count at which a key is hot. Such a key appears dozens of times in the sample.
HOT_ROWS = 50_000
_SIGHTINGS = 50


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Count the rows and return the number of partitions they need, at least one per core."""
    row_count = union_all(df.select() for df in dfs).count()
    return max(
        row_count // PART_ROWS + 1, dfs[0].sparkSession.sparkContext.defaultParallelism
    )


def preaggregate_hot_keys(
    rows: DataFrame, key: Sequence[str], *amount_cols: str
) -> DataFrame:
    """Pre-aggregate hot keys to reduce skew when ``rows`` is repartitioned by ``key``.

    Rows of a hot key that match on all other columns are summed map-side, which preserves the
    totals of ``amount_cols``.
    """
    if (hot_keys := _detect_hot_keys(rows, key)) is None:
        return rows
    group_cols = [column for column in rows.columns if column not in amount_cols]
    sum_exprs = (f"sum({column}) AS {column}" for column in amount_cols)
    aggregated = summarize(
        lookup_with_nulls(rows, hot_keys, key, "left_semi"), group_cols, *sum_exprs
    )
    return lookup_with_nulls(rows, hot_keys, key, "left_anti").unionByName(aggregated)


def lookup_partitioned(
    rows: DataFrame, facts: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Inner join ``rows`` to ``facts`` already partitioned by ``key`` into ``num_partitions``.

    ``facts`` is not reshuffled unless ``rows`` has a hot key that needs to be split.
    """
    if _detect_hot_keys(rows, key) is None:
        return rows.repartition(num_partitions, *key).join(facts, list(key))
    return lookup(rows, facts, key, "inner")


def _detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the hot keys found by sampling, or None. They affect the plan, never the result."""
    sample = rows.select(*key).sample(_SIGHTINGS / HOT_ROWS, seed=0)
    hot_keys = (
        sample.groupBy(*key).count().filter(f"count >= {_SIGHTINGS}").drop("count")
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)
