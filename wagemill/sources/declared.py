"""Validate external input files against the declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from wagemill.functions.values import identity_mapping, build_row_exprs
from wagemill.relational.keyed import union_all
from wagemill.schema import STORED_TABLES, Table, Tables
from wagemill.session import run_in_parallel
from wagemill.sources.dataset import Dataset
from wagemill.sources.extracts import read_paths, stored_at


class SchemaMismatch(Exception):
    """The input is missing a required column, or a column does not have its declared type."""


def require_columns(table: Table, columns: Collection[str]) -> None:
    missing = [
        field.name
        for field in table.fields
        if field.required and field.name not in columns
    ]
    if missing:
        raise SchemaMismatch(
            f"{table.name} lacks the required column {', '.join(missing)}"
        )


def read_checked(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Read Parquet as ``table``, failing on a type mismatch or a missing required column.

    Missing optional columns are filled with their default. Nulls in existing columns are preserved.
    """
    dfs = []
    # A table's month partitions share a schema if one job wrote them, so check one file per group.
    for _, path_group in groupby(paths, lambda path: path.partition("/month=")[0]):
        files = list(path_group)
        first_df = spark.read.parquet(stored_at(files[0]))
        actual_types = {field.name: field.dataType for field in first_df.schema}
        require_columns(table, actual_types)
        for field in table.fields:
            if actual_types.get(field.name, field.type) != field.type:
                actual = actual_types[field.name].simpleString()
                raise SchemaMismatch(
                    f"{table.name}.{field.name} is {actual}, not {field.sql_type}"
                )
        df = read_paths(spark, table.struct, files)
        dfs.append(
            df.selectExpr(
                *build_row_exprs(table, identity_mapping(*actual_types), as_of)
            )
        )
    return union_all(dfs or [spark.read.schema(table.struct).parquet()])


def read_all_checked(dataset: Dataset, as_of: datetime | None = None) -> Tables:
    """Read and validate every stored table in a dataset with ``read_checked``."""
    reads = [
        partial(read_checked, dataset.spark, table, dataset.paths(name), as_of)
        for name, table in STORED_TABLES.items()
    ]
    return dict(zip(STORED_TABLES, run_in_parallel(dataset.spark, reads)))
