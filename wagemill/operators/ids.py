"""Sequential surrogate keys for generated rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from wagemill.functions.values import build_row_exprs
from wagemill.relational.ordered import with_position
from wagemill.schema import Table, Tables
from wagemill.session import run_in_parallel

# Stores each table's id high-water mark, so incremental jobs can resume the sequence.
ISSUED_IDS_TABLE = "issued_ids"


def next_id(tables: Tables, table: Table) -> int:
    """Return the highest stored or issued id plus one, or the table's first id if there is none.

    Only ids above the high-water mark are scanned, so predicate pushdown can skip older data.
    """
    ids = tables[table.name].select(table.id)
    high_water_mark = None
    if ISSUED_IDS_TABLE in tables:
        issued = tables[ISSUED_IDS_TABLE].filter(f"table_name = '{table.name}'")
        high_water_mark = issued.selectExpr("max(highest_id)").first()[0]
    if high_water_mark is not None:
        ids = ids.filter(f"{table.id} > {high_water_mark}")
    max_id = ids.select(coalesce(F.max(table.id), lit(high_water_mark))).first()[0]
    return table.first_id if max_id is None else max_id + 1


def issued_ids(tables: Tables, table: Table, new_rows: DataFrame) -> Tables:
    """Return the high-water mark to append, so no stored or new id is reused after a delete."""
    max_id_expr = (
        f"greatest(max({table.id}), {next_id(tables, table) - 1}L) AS highest_id"
    )
    return {
        ISSUED_IDS_TABLE: new_rows.selectExpr(
            f"'{table.name}' AS table_name", max_id_expr
        )
    }


def with_new_ids(
    df: DataFrame, tables: Tables, table: Table, order_by: Sequence[str], step: int = 1
) -> DataFrame:
    """Assign the next ids of ``table`` to ``df`` in ``order_by`` order, incrementing by ``step``."""
    start_id, numbered = run_in_parallel(
        df.sparkSession,
        [
            partial(next_id, tables, table),
            partial(with_position, df, order_by, table.id),
        ],
    )
    return numbered.withColumn(table.id, expr(f"{table.id} * {step} + {start_id}"))


def generate_rows(
    source: DataFrame,
    tables: Tables,
    table: Table,
    values: Mapping[str, str],
    order_by: Sequence[str] = ("request_seq",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one row of ``table`` per ``source`` row, with sequential ids in ``order_by`` order.

    Columns missing from ``values`` get their default. ``keep`` lists the ``order_by`` columns to
    include in the output.
    """
    df = source.selectExpr(*order_by, *build_row_exprs(table, values)[1:])
    return with_new_ids(df, tables, table, order_by).selectExpr(*keep, *table.columns)
