"""Deduplication jobs. Each publishes the removed rows separately as ``removed_TABLE``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import duplicates
from wagemill.plans.runner import apply_to_tables
from wagemill.schema import (
    ATTENDANCE,
    COMPANIES,
    CONTRACTS,
    DEFINITIONS,
    EMPLOYEES,
    LOGS,
    Table,
)


def dedupe_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    kind: str | None = None,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Deduplicate a table, or a single definition kind, by business key."""
    options = {"table_name": table, "kind": kind, "as_of": as_of}
    return apply_to_tables(duplicates.dedupe_table, spark, data_dir, out_dir, **options)


def _dedupe(
    table: Table,
    shown: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
) -> DataFrame:
    deduped_df = dedupe_table(spark, data_dir, table.name, out_dir=out_dir)
    return deduped_df.selectExpr(table.id, *shown, "removed")


def dedupe_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate companies by tax number, keeping all companies that have no tax number."""
    output_columns = "company_name", "tax_number", "tax_office"
    return _dedupe(COMPANIES, output_columns, spark, data_dir, out_dir)


def dedupe_definitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate users, departments, job titles and pay item types by tenant and name."""
    output_columns = *DEFINITIONS.business_key, "min_base_salary", "is_taxable"
    return _dedupe(DEFINITIONS, output_columns, spark, data_dir, out_dir)


def dedupe_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate employees by tenant and national id, treating null ids as equal."""
    output_columns = *EMPLOYEES.business_key, "first_name", "last_name"
    return _dedupe(EMPLOYEES, output_columns, spark, data_dir, out_dir)


def dedupe_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate contracts by employee and start date, regardless of active status."""
    output_columns = *CONTRACTS.business_key, "salary_multiplier", "is_active"
    return _dedupe(CONTRACTS, output_columns, spark, data_dir, out_dir)


def dedupe_pay_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate tax slabs by tenant and bounds, and statutory rates by tenant, name and date."""
    return apply_to_tables(duplicates.dedupe_pay_rules, spark, data_dir, out_dir)


def dedupe_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate attendance records by employee and month."""
    output_columns = *ATTENDANCE.business_key, "worked_days", "overtime_hours"
    return _dedupe(ATTENDANCE, output_columns, spark, data_dir, out_dir)


def dedupe_ledgers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate allowances and deductions by employee, type and date."""
    return apply_to_tables(duplicates.dedupe_ledgers, spark, data_dir, out_dir)


def dedupe_payrolls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Deduplicate payrolls by employee and month, writing an audit log entry for each removal."""
    return apply_to_tables(
        duplicates.dedupe_payrolls, spark, data_dir, out_dir, as_of=as_of
    )


def dedupe_payroll_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate audit log entries by payroll, user, action and timestamp."""
    return _dedupe(LOGS, LOGS.business_key, spark, data_dir, out_dir)


def remove_all_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Atomically deduplicate every table after a migration and return row counts per entity.

    If any duplicate still has child rows, no table is modified: the result contains error code
    -20010, and the ``blocking_rows`` report lists the duplicates that are still referenced.
    """
    return apply_to_tables(
        duplicates.remove_all_duplicates, spark, data_dir, out_dir, as_of=as_of
    )


def merge_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Repair a migration by remapping foreign keys to surviving rows, then removing duplicates.

    Returns the mapping from removed ids to kept ids, which is also published as ``id_map``.
    """
    return apply_to_tables(
        duplicates.merge_duplicates, spark, data_dir, out_dir, as_of=as_of
    )
