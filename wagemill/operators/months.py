"""Monthly views of stored records: period validation, deduplication and period filters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row

from wagemill.functions.logic import any_of
from wagemill.functions.periods import (
    MAX_MONTH_NUMBER,
    MONTH_NUMBER,
    VALID_PERIOD,
    is_in_month,
    to_month_number,
    month_number_to_period,
)
from wagemill.relational.keyed import first_per_key
from wagemill.schema import ATTENDANCE, CONTRACTS, PAYROLLS, PERIOD, Tables

MAX_PUSHDOWN_MONTHS = 60


def get_stored_payrolls(tables: Tables) -> DataFrame:
    """Return all payrolls, with foreign keys renamed to ``employee_id`` and ``company_id``."""
    column_mapping = {"fk_employee_id": "employee_id", "fk_company_id": "company_id"}
    return tables[PAYROLLS.name].withColumnsRenamed(column_mapping)


def get_valid_payrolls(tables: Tables) -> DataFrame:
    """Return the payrolls whose period is a valid calendar month."""
    return get_stored_payrolls(tables).filter(VALID_PERIOD)


def get_payrolls_with_month(tables: Tables) -> DataFrame:
    """Return ``get_valid_payrolls`` with the month number added as ``month``."""
    return get_valid_payrolls(tables).selectExpr("*", f"{MONTH_NUMBER} AS month")


def get_deduplicated_payrolls(tables: Tables, *columns: str) -> DataFrame:
    """Deduplicate payrolls by employee and valid period, keeping the lowest id."""
    return first_per_key(
        get_valid_payrolls(tables), ["employee_id", *PERIOD], "payroll_id", *columns
    )


def get_valid_attendance(tables: Tables, *columns: str) -> DataFrame:
    """Return attendance records with a valid period, with key columns aliased to match payrolls."""
    key_exprs = (
        "fk_employee_id AS employee_id",
        "record_year AS period_year",
        "record_month AS period_month",
    )
    return tables[ATTENDANCE.name].selectExpr(*key_exprs, *columns).filter(VALID_PERIOD)


def get_deduplicated_attendance(tables: Tables) -> DataFrame:
    """Return worked days and overtime per employee and valid period, keeping the lowest id."""
    value_columns = "worked_days", "overtime_hours"
    attendance_df = get_valid_attendance(tables, "attendance_id", *value_columns)
    return first_per_key(
        attendance_df, ["employee_id", *PERIOD], "attendance_id", *value_columns
    )


def get_contract_spans(tables: Tables) -> DataFrame:
    """Return active and inactive contracts with the ``first_month`` and ``last_month`` they cover.

    Contracts that end before they start are excluded.
    """
    valid_df = tables[CONTRACTS.name].filter(
        "(contract_end_date < contract_start_date) IS NOT TRUE"
    )
    return valid_df.selectExpr(
        "*",
        "fk_employee_id AS employee_id",
        f"{to_month_number('contract_start_date')} AS first_month",
        f"coalesce({to_month_number('contract_end_date')}, {MAX_MONTH_NUMBER}) AS last_month",
    )


def _collect_distinct_months(
    df: DataFrame, period_columns: Sequence[str]
) -> list[Row] | None:
    periods = (
        df.select(*period_columns).dropna().distinct().take(MAX_PUSHDOWN_MONTHS + 1)
    )
    return sorted(periods) if len(periods) <= MAX_PUSHDOWN_MONTHS else None


def build_period_filter(df: DataFrame, period_columns: Sequence[str] = PERIOD) -> str:
    """Build a predicate matching the periods in ``df`` that can be pushed down to Parquet scans.

    The predicate lists the months of each year, or is ``true`` if there are too many to list.
    """
    if (periods := _collect_distinct_months(df, period_columns)) is None:
        return "true"
    year_column, month_column = period_columns
    return any_of(
        f"{year_column} = {year} AND {month_column} IN ({', '.join(str(row[1]) for row in months)})"
        for year, months in groupby(periods, lambda row: row[0])
    )


def build_date_filter(df: DataFrame, date_column: str) -> str:
    """Like ``build_period_filter``, but for ``date_column``. Periods in ``df`` must be valid."""
    if (periods := _collect_distinct_months(df, PERIOD)) is None:
        return "true"
    return any_of(is_in_month(date_column, year, month) for year, month in periods)


def explode_by_month(
    df: DataFrame, months_df: DataFrame, condition: str = "true"
) -> DataFrame:
    """Repeat each row for every distinct ``month`` in ``months_df`` that satisfies ``condition``.

    The result also includes that month's period columns. The month numbers are sent to every task
    as a single array, whose size is bounded by the number of calendar months.
    """
    month_array = (
        months_df.select("month").distinct().selectExpr("collect_list(month)").scalar()
    )
    return (
        df.withColumn("_months", month_array)
        .selectExpr(
            "* EXCEPT (_months)",
            f"explode(filter(_months, month -> {condition})) AS month",
        )
        .selectExpr("*", *month_number_to_period("month"))
    )
