"""Streaming job definitions and entry points.

Each job processes the available files in its source table and returns its current result. Rerun it
with the same ``out_dir`` to ingest new files, resume after an interruption, or pick up a version
that a batch job has since published. ``files_per_batch`` limits the micro-batch size and does not
affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators.attendance import TIME_WORKED, reported_hires
from wagemill.operators.audit import reported_changes
from wagemill.operators.ids import ISSUED_IDS_TABLE
from wagemill.operators.requests import get_raw_requests
from wagemill.operators.updates import ATTENDANCE_CORRECTION
from wagemill.request_types import REQUESTS
from wagemill.schema import (
    ALLOWANCES,
    ATTENDANCE,
    CONTRACTS,
    DEFINITIONS,
    EMPLOYEES,
    LOGS,
    RATES,
    SLABS,
)
from wagemill.streaming import steps
from wagemill.streaming.change_capture import follow_versions
from wagemill.streaming.runner import StreamJob, run_stream

OPEN_ATTENDANCE = StreamJob(
    "open_attendance",
    REQUESTS,
    reported_hires,
    steps.open_attendance,
    keeps=(steps.OPENED_ATTENDANCE,),
    writes=(ATTENDANCE.name, ISSUED_IDS_TABLE),
)
PAYROLL_AUDIT = StreamJob(
    "payroll_audit",
    REQUESTS,
    reported_changes,
    steps.log_changes,
    keeps=(steps.LOGGED_CHANGES,),
    writes=(LOGS.name, ISSUED_IDS_TABLE),
)
ATTENDANCE_CORRECTIONS = StreamJob(
    "attendance_corrections",
    REQUESTS,
    lambda requests_df: get_raw_requests(requests_df, ATTENDANCE_CORRECTION),
    steps.correct_attendance,
    keeps=(steps.APPLIED_CORRECTIONS, steps.UNMATCHED_CORRECTIONS),
    writes=(ATTENDANCE.name,),
)
PAYSLIP_PREVIEW = StreamJob(
    "payslip_preview",
    REQUESTS,
    lambda requests_df: get_raw_requests(requests_df, "run_payroll"),
    steps.preview_payslips,
    keeps=(steps.PAYSLIP_PREVIEWS,),
    reads=tuple(
        table.name for table in (EMPLOYEES, DEFINITIONS, CONTRACTS, SLABS, RATES)
    ),
)
ALLOWANCE_TOTALS = StreamJob(
    "allowance_totals",
    ALLOWANCES,
    lambda df: df.drop("fk_employee_id"),
    steps.total_allowances,
    keeps=(steps.ALLOWANCE_TOTALS, steps.COUNTED_ALLOWANCES),
    reads=(DEFINITIONS.name,),
)
EDIT_BURSTS = StreamJob(
    "edit_bursts",
    LOGS,
    steps.timed_edits,
    steps.track_edit_bursts,
    keeps=(steps.EDIT_BURSTS, steps.EDIT_SESSIONS, steps.COUNTED_EDITS),
)


def stream_open_attendance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create an empty attendance record for each new hire and return all those created so far."""
    tables = run_stream(OPEN_ATTENDANCE, spark, data_dir, out_dir, files_per_batch)
    return tables[steps.OPENED_ATTENDANCE].drop("request_seq")


def stream_payroll_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log each incoming payroll change exactly once and return these logs with their requests."""
    tables = run_stream(PAYROLL_AUDIT, spark, data_dir, out_dir, files_per_batch)
    return tables[steps.LOGGED_CHANGES]


def stream_attendance_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply attendance corrections, which may arrive out of order. Return the corrected records."""
    tables = run_stream(
        ATTENDANCE_CORRECTIONS, spark, data_dir, out_dir, files_per_batch
    )
    applied_df = tables[steps.APPLIED_CORRECTIONS]
    return applied_df.selectExpr(
        "attendance_id", *TIME_WORKED, "request_seq AS applied_seq"
    )


def stream_payslip_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Calculate incoming payroll requests so tenants see pay and errors before payroll close."""
    tables = run_stream(PAYSLIP_PREVIEW, spark, data_dir, out_dir, files_per_batch)
    return tables[steps.PAYSLIP_PREVIEWS]


def stream_allowance_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each tenant's monthly allowance totals as ledger rows arrive."""
    tables = run_stream(ALLOWANCE_TOTALS, spark, data_dir, out_dir, files_per_batch)
    return tables[steps.ALLOWANCE_TOTALS]


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize payroll edits with a 30-minute gap and return sessions of at least three edits."""
    return run_stream(EDIT_BURSTS, spark, data_dir, out_dir, files_per_batch)[
        steps.EDIT_BURSTS
    ]


def stream_row_history(
    spark: SparkSession, data_dir: str, versions_dir: str, out_dir: str
) -> DataFrame:
    """Capture the change history of employees, contracts and payrolls across published versions.

    The versions of ``data_dir`` are the numbered subdirectories of ``versions_dir``.
    """
    return follow_versions(spark, data_dir, versions_dir, out_dir)
