"""Jobs that update, delete or erase records, or replay mixed requests in sequence order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import attendance, deletes, erasure, purges, updates
from wagemill.operators.replay.feed import replay_feed
from wagemill.operators.replay.payrolls import replay_payroll_changes
from wagemill.plans.runner import apply_requests, apply_to_tables
from wagemill.sources.dataset import Dataset


def update_employee_jobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Update employees' departments and job titles. Return all employees after the update."""
    return apply_requests(
        updates.update_employee_jobs, spark, data_dir, out_dir, strict
    )


def update_contract_salaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Update active contracts' multiplier and fixed salary. Return all contracts after the update."""
    return apply_requests(
        updates.update_contract_salaries, spark, data_dir, out_dir, strict
    )


def promotion_and_raise(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply promotions and raises together. Return each affected salary before and after."""
    return apply_requests(updates.promote_and_raise, spark, data_dir, out_dir, strict)


def correct_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Correct days and overtime on existing attendance records. Return all records afterwards."""
    return apply_requests(updates.correct_attendance, spark, data_dir, out_dir, strict)


def upsert_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert submitted days and overtime into the monthly attendance records."""
    return apply_requests(
        attendance.upsert_attendance, spark, data_dir, out_dir, strict
    )


def amend_payrolls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the amounts or status of stored payrolls, with an audit log entry per amendment."""
    return apply_requests(updates.amend_payrolls, spark, data_dir, out_dir, strict)


def delete_allowances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Delete the requesting tenant's incorrect allowances. Return each request's outcome."""
    return apply_requests(deletes.delete_allowances, spark, data_dir, out_dir, strict)


def delete_payrolls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Delete payrolls and their existing logs, writing one deletion log entry per payroll."""
    return apply_requests(deletes.delete_payrolls, spark, data_dir, out_dir, strict)


def purge_payrolls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge the payrolls listed in the feed without cascading. Missing payrolls are not errors."""
    return apply_requests(purges.purge_payrolls, spark, data_dir, out_dir)


def purge_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    ids: Sequence[int] | None = None,
    id_range: Sequence[int] | None = None,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Purge rows from any table by id list or inclusive id range, skipping those with child rows."""
    options = {"table_name": table, "ids": ids, "id_range": id_range, "as_of": as_of}
    return apply_to_tables(purges.purge_rows, spark, data_dir, out_dir, **options)


def employee_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Erase employees along with their contracts, attendance, pay items, payrolls and logs."""
    return apply_requests(erasure.erase_employees, spark, data_dir, out_dir, strict)


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the updates and deletes that match no row in their tenant, with error codes."""
    dataset = Dataset(spark, data_dir)
    return deletes.unmatched_requests(dataset, dataset.feed)


def payroll_change_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Replay payroll inserts, amendments, deletes and re-inserts in sequence order."""
    return apply_requests(replay_payroll_changes, spark, data_dir, out_dir, strict)


def request_feed_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    until_seq: int | None = None,
) -> DataFrame:
    """Replay the entire mixed feed in sequence order, enforcing constraints and writing audit logs.

    Return each request's outcome. To resume after ``until_seq`` or process newly arrived requests,
    run the job on its own output: previously processed requests are skipped.
    """
    return apply_requests(
        replay_feed, spark, data_dir, out_dir, strict, until_seq=until_seq
    )
