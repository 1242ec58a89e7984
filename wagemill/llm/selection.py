"""Filter rows by key without adding helper columns, which avoids column name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from wagemill.relational.keyed import broadcast_if_small

# Distinguishes texts with a duplicate or null id.
TEXT_VERSION = "xxhash64(text)"


class KeyFilter:
    """Filter rows against fixed-width ``keys``, using ``expressions`` to compute each row's key.

    The keys are counted up front. A small key table is broadcast to avoid shuffling the texts;
    otherwise both sides are shuffled. Key comparison is null-safe.
    """

    def __init__(self, keys: DataFrame, *expressions: str):
        self.count = keys.count()
        self._keys = keys
        self._expressions = expressions

    def inside(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi") if self.count else df.filter("false")

    def outside(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti") if self.count else df

    def once_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate matching rows by key, keeping the lowest text. Other rows pass through."""
        if not self.count:
            return df
        grouped = self.inside(df).groupBy(*map(F.expr, self._expressions))
        deduped_df = grouped.agg(min_by(struct("*"), struct("text")).alias("row"))
        return self.outside(df).union(deduped_df.select("row.*"))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        prefix = "_" * max(map(len, df.columns))
        key_cols = [f"{prefix}{i}" for i in range(len(self._expressions))]
        conditions = [
            F.expr(f"{expr} <=> {col}")
            for expr, col in zip(self._expressions, key_cols)
        ]
        return df.join(
            broadcast_if_small(self._keys.toDF(*key_cols), self.count), conditions, how
        )
