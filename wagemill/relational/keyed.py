"""Skew-resistant joins and per-key aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from wagemill.functions.logic import all_of, to_columns

# A short list of ids, or a single-column DataFrame for any number of ids.
Ids = Sequence[int] | DataFrame

# Maximum size of a broadcast chosen by row count. Callers only pass DataFrames with a few
# fixed-width columns, so this amounts to tens of megabytes.
BROADCAST_ROWS = 500_000

# Approximate number of rows per side in each tile of a salted many-to-many join.
TILE_ROWS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_label_rows(
    spark: SparkSession, column: str, labels: Iterable[str]
) -> DataFrame:
    """Create one row per label. Union them into an aggregation's input to keep empty groups."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(repr, labels))})) AS {column}"
    )


def summarize(rows: DataFrame, key: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by the ``key`` expressions and compute the ``aggregates``."""
    return rows.groupBy(*to_columns(*key)).agg(*to_columns(*aggregates))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str, *value_cols: str
) -> DataFrame:
    """Return the lowest ``order`` per key and that row's ``value_cols``, including nulls.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before
    the shuffle.
    """
    value_exprs = [f"min_by({column}, {order}) AS {column}" for column in value_cols]
    return summarize(rows, key, f"min({order}) AS {order}", *value_exprs)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: str, *value_cols: str
) -> DataFrame:
    """Return the highest ``order`` per key and that row's ``value_cols``, including nulls."""
    value_exprs = [f"max_by({column}, {order}) AS {column}" for column in value_cols]
    return summarize(rows, key, f"max({order}) AS {order}", *value_exprs)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the measured ``row_count`` is at most ``BROADCAST_ROWS``."""
    return rows.hint("broadcast") if row_count <= BROADCAST_ROWS else rows


def cross_join_shared(
    rows: DataFrame, shared_df: DataFrame, max_shared_rows: int
) -> DataFrame:
    """Cross join ``rows`` with ``shared_df``, given a measured upper bound on its row count.

    The shared rows are sent to every task as one array, or as several if one would be too large.
    """
    num_chunks = max_shared_rows // BROADCAST_ROWS + 1
    chunks = (
        shared_df.filter(f"pmod(hash(*), {num_chunks}) = {index}")
        for index in range(num_chunks)
    )
    chunk_arrays = (
        chunk.selectExpr("collect_list(struct(*))").scalar() for chunk in chunks
    )
    return union_all(
        rows.select("*", inline(chunk_array)) for chunk_array in chunk_arrays
    )


def enable_skew_join(facts: DataFrame, key: str) -> DataFrame:
    """Force ``facts`` to shuffle in a join, so that a hot ``key`` on the other side can be split.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle. If ``facts`` was just grouped by the key, it would skip that shuffle and leave
    the hot key in one task. Wrapping the key in ``greatest`` forces it without changing any value.
    """
    return facts.withColumn(key, expr(f"greatest({key}, {key})"))


def lookup(
    rows: DataFrame, facts: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to ``facts`` that were computed per key."""
    return rows.join(enable_skew_join(facts, key[0]), list(key), how)


def lookup_with_nulls(
    rows: DataFrame, facts: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup``, but with null-safe equality on the join key."""
    right_keys = {column: f"_their_{column}" for column in key}
    join_condition = all_of(
        f"{column} <=> {alias}" for column, alias in right_keys.items()
    )
    return rows.join(
        facts.withColumnsRenamed(right_keys), expr(join_condition), how
    ).drop(*right_keys.values())


def with_match_flag(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``: true if the row matches ``keys``, else null. ``keys`` must be distinct."""
    return lookup(rows, keys.selectExpr("*", f"true AS {flag_col}"), keys.columns)


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key occurs in ``other_df``. Either side may be skewed."""
    return lookup(rows, other_df.selectExpr(*key).distinct(), key, "left_semi")


def filter_by_ids(rows: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """Return the ``rows`` whose ``column`` is in ``ids``, or all rows if ``ids`` is None."""
    if isinstance(ids, DataFrame):
        return semi_join(rows, ids.toDF(column), [column])
    return rows if ids is None else rows.filter(col(column).isin(list(ids)))


def anti_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key does not occur in ``other_df``, preserving column order."""
    unmatched = lookup(rows, other_df.selectExpr(*key).distinct(), key, "left_anti")
    return unmatched.selectExpr(*rows.columns)


def fan_out_join(rows: DataFrame, readers: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join ``rows`` to ``readers`` many-to-many, with null-safe equality on ``key``.

    A hot key produces far more output than input, which AQE cannot detect. Both sides of such a
    key are therefore salted into buckets, and each pair of buckets is joined as a separate tile.
    """
    sides = {"rows": rows, "readers": readers}
    tagged_keys = union_all(
        df.selectExpr(*key, f"1 AS {name}") for name, df in sides.items()
    )
    bucket_counts = [f"ceil(count({name}) / {TILE_ROWS}) AS _{name}" for name in sides]
    hot_keys = summarize(tagged_keys, key, *bucket_counts).filter(
        "_rows * _readers > 1"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_side(side: str, other_side: str) -> DataFrame:
        salt = f"pmod(xxhash64(*), coalesce(_{side}, 1)) AS _part_of_{side}"
        other_salts = f"explode(sequence(0, coalesce(_{other_side}, 1) - 1)) AS _part_of_{other_side}"
        tile_key = f"struct({', '.join(key)}, _part_of_rows, _part_of_readers) AS _tile"
        salted = lookup_with_nulls(sides[side], hot_keys, key).selectExpr(
            "*", salt, other_salts
        )
        return salted.selectExpr(*sides[side].columns, tile_key).repartition(
            num_partitions, "_tile"
        )

    return (
        salt_side("rows", "readers")
        .join(salt_side("readers", "rows").drop(*key), "_tile")
        .drop("_tile")
    )
