"""Physical table layout: partitioning and sort order.

Fact tables are partitioned by month and sorted by company and employee. A change to one month then
only touches that partition, and Parquet statistics enable data skipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import to_columns
from wagemill.schema import ALLOWANCES, ATTENDANCE, DEDUCTIONS, LOGS, PAYROLLS, Table
from wagemill.sources.files import list_input_files
from wagemill.sources.scratch import write_unmarked

_YEAR_AND_MONTH = {
    ATTENDANCE.name: ("record_year", "record_month"),
    PAYROLLS.name: ("period_year", "period_month"),
    ALLOWANCES.name: ("year(payment_date)", "month(payment_date)"),
    DEDUCTIONS.name: ("year(deduction_date)", "month(deduction_date)"),
    LOGS.name: ("year(action_timestamp)", "month(action_timestamp)"),
}
MONTHLY_TABLES = tuple(_YEAR_AND_MONTH)

_OWNER_COLUMNS = ("kind", "fk_company_id", "fk_employee_id", "fk_payroll_id")


def cluster_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Sort rows globally. The id is the last sort key so the largest tenant can span partitions."""
    month_exprs = (
        [month_partition_expr(table.name)] if table.name in MONTHLY_TABLES else []
    )
    return rows.orderBy(*to_columns(*month_exprs, *_owners(rows), table.id))


def write_table(name: str, rows: DataFrame, folder: str) -> list[str]:
    """Write a table's rows to a new directory and return the file paths (always at least one)."""
    spark, schema = rows.sparkSession, rows.schema
    if name in MONTHLY_TABLES:
        with_month_df = rows.selectExpr("*", f"{month_partition_expr(name)} AS month")
        write_unmarked(
            with_month_df.sortWithinPartitions("month", *_owners(rows)), folder, "month"
        )
        if files := list_input_files(spark.read.schema(schema).parquet(folder)):
            return files
        rows, folder = rows.limit(0), f"{folder}/month=0"
    write_unmarked(rows, folder)
    return list_input_files(spark.read.schema(schema).parquet(folder))


def month_partition_expr(name: str) -> str:
    """Return SQL for the yyyyMM partition value, e.g. 202410. Null or invalid months map to 0."""
    year, month = _YEAR_AND_MONTH[name]
    is_valid = f"{year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12"
    return f"if({is_valid}, {year} * 100 + {month}, 0)"


def _owners(rows: DataFrame) -> list[str]:
    return [column for column in _OWNER_COLUMNS if column in rows.columns]
