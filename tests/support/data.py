"""Helpers for writing small test datasets and reading published ones without Spark."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from wagemill.schema import TEXT, TIME, Field
from wagemill.sources.dataset import DECLARED_TABLES, MANIFEST

DEFAULT_TIMESTAMP = datetime(2026, 5, 1, 9)

Rows = Iterable[Mapping[str, object]]


def _resolve_field_value(
    field: Field, row: Mapping[str, object], row_number: int, is_id: bool
) -> object:
    if field.name in row:
        value = row[field.name]
    elif is_id:
        value = row_number
    elif field.required:
        value = {TEXT: "x", TIME: DEFAULT_TIMESTAMP}.get(field.type, 1)
    else:
        value = None
    is_decimal = isinstance(field.type, DecimalType) and value is not None
    return Decimal(str(value)) if is_decimal else value


def fill_defaults(table_name: str, rows: Rows) -> list[dict]:
    """Fill in missing columns. IDs start at 1, and required fields get a placeholder value."""
    table = DECLARED_TABLES[table_name]
    rows = list(rows)
    assert {column for row in rows for column in row} <= set(table.columns)
    return [
        {
            field.name: _resolve_field_value(
                field, row, row_number, field.name == table.id
            )
            for field in table.fields
        }
        for row_number, row in enumerate(rows, 1)
    ]


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    schema = to_arrow_schema(DECLARED_TABLES[table_name].struct)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(fill_defaults(table_name, rows), schema), path)


def write_dataset(data_dir: Path, **tables: Rows) -> str:
    """Write the given rows as a dataset with no manifest. All other tables are written empty."""
    assert set(tables) <= set(DECLARED_TABLES)
    for name in DECLARED_TABLES:
        write_table(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, ())
        )
    return str(data_dir)


def connect_duckdb(
    data_dir: str | Path, before: str | None = None
) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per table and report. Views of ``before`` are named ``old_NAME``."""
    connection = duckdb.connect(config={"threads": 2})
    for prefix, source in (("", data_dir), ("old_", before)):
        for name, paths in _list_table_files(source).items():
            files = [
                path if Path(path).is_file() else f"{path}/*.parquet" for path in paths
            ]
            scan = f"read_parquet({files}, hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {prefix}{name} AS FROM {scan}")
    return connection


def _list_table_files(data_dir: str | Path | None) -> dict[str, list[str]]:
    if data_dir is None:
        return {}
    data_dir = Path(str(data_dir).removeprefix("file:"))
    if not (data_dir / MANIFEST).exists():
        return {name: [f"{data_dir}/{name}.parquet"] for name in DECLARED_TABLES}
    manifest = json.loads((data_dir / MANIFEST).read_text())
    uris_by_name = {
        **manifest["tables"],
        **{name: [uri] for name, uri in manifest["reports"].items()},
    }
    return {
        name: [uri.removeprefix("file:") for uri in uris]
        for name, uris in uris_by_name.items()
    }


def collect_dicts(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif not isinstance(result, pa.Table):
        result = result.to_arrow_table()
    return result.to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [
        tuple(row[column] for column in columns or row) for row in collect_dicts(df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order. Column order and decimal scale must also match."""
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    unexpected = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}\nmissing {missing[:3]}"


def assert_queries_match(
    connection: duckdb.DuckDBPyConnection, actual_sql: str, expected_sql: str
) -> None:
    """Assert that two queries return the same non-empty result, ignoring row order."""
    actual, expected = (
        Counter(connection.sql(query).fetchall())
        for query in (actual_sql, expected_sql)
    )
    assert expected, "an empty result proves nothing"
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:3]}\nmissing {list(expected - actual)[:3]}"
