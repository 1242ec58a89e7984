"""Attendance records: days worked and overtime per employee-month. They never affect pay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wagemill.change import Change, TableEdit
from wagemill.functions.periods import VALID_PERIOD
from wagemill.functions.values import identity_mapping
from wagemill.operators.ids import generate_rows
from wagemill.operators.months import build_period_filter
from wagemill.operators.requests import (
    is_request_type,
    reject,
    get_unique_requests,
    finalize_decisions,
)
from wagemill.operators.salaries import reject_unknown_employees
from wagemill.relational.keyed import (
    semi_join,
    first_per_key,
    lookup,
    anti_join,
    summarize,
)
from wagemill.schema import ATTENDANCE, Tables

EMPLOYEE_MONTH = ATTENDANCE.business_key
TIME_WORKED = ("worked_days", "overtime_hours")
RECORD_PERIOD = ("record_year", "record_month")

# Maps request columns to attendance table columns.
ATTENDANCE_COLUMN_MAP = {
    "employee_id": "fk_employee_id",
    "company_id": "fk_company_id",
    "period_year": "record_year",
    "period_month": "record_month",
}


def reported_hires(feed: DataFrame) -> DataFrame:
    """Return the feed's hires, assumed already applied. Redeliveries are not deduplicated."""
    is_hire = f"{is_request_type('add_employee')} AND employee_id IS NOT NULL AND company_id IS NOT NULL"
    return feed.filter(is_hire).selectExpr(
        "request_seq", "requested_at", "employee_id", "company_id"
    )


def get_hire_months(hires: DataFrame) -> DataFrame:
    """Return each employee-month with a hire request, with its first request and company."""
    employee_months = hires.selectExpr(
        "request_seq",
        "employee_id AS fk_employee_id",
        "company_id AS fk_company_id",
        "year(requested_at) AS record_year",
        "month(requested_at) AS record_month",
    )
    return first_per_key(
        employee_months, EMPLOYEE_MONTH, "request_seq", "fk_company_id"
    )


def build_attendance_records(
    tables: Tables, employee_months: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one attendance record per employee-month, assigning ids in ``request_seq`` order."""
    return generate_rows(
        employee_months,
        tables,
        ATTENDANCE,
        identity_mapping(*employee_months.columns),
        keep=keep,
    )


def find_months_without_attendance(
    tables: Tables, employee_months: DataFrame, period_filter: str | None = None
) -> DataFrame:
    """Return the employee-months with no attendance record, scanning only their periods."""
    records = tables[ATTENDANCE.name].filter(
        period_filter or build_period_filter(employee_months, RECORD_PERIOD)
    )
    return anti_join(
        employee_months,
        semi_join(records, employee_months, EMPLOYEE_MONTH),
        EMPLOYEE_MONTH,
    )


def open_attendance(tables: Tables, feed: DataFrame) -> Change:
    """Create a zero-day record for each hire in the month of the request, unless one exists."""
    new_records = build_attendance_records(
        tables,
        find_months_without_attendance(tables, get_hire_months(reported_hires(feed))),
    )
    return Change(result=new_records, appended={ATTENDANCE.name: new_records})


def merge_attendance(tables: Tables, submissions: DataFrame) -> Change:
    """Upsert submitted days and overtime. The result lists all records with their ``merge_action``.

    The latest submission per employee-month is used. It updates every matching record, regardless
    of company, or inserts one if there is no match.
    """
    submissions = submissions.withColumnsRenamed(ATTENDANCE_COLUMN_MAP)
    period_filter = build_period_filter(submissions, RECORD_PERIOD)
    latest_submissions = summarize(
        submissions,
        EMPLOYEE_MONTH,
        "min(request_seq) AS request_seq",
        "min_by(fk_company_id, request_seq) AS fk_company_id",
        *(f"max_by({column}, request_seq) AS {column}" for column in TIME_WORKED),
    )
    updates = latest_submissions.selectExpr(
        *EMPLOYEE_MONTH, "struct(worked_days, overtime_hours) AS new"
    )

    def apply_updates(records: DataFrame, *extra_exprs: str) -> DataFrame:
        column_exprs = [
            (
                f"if(new IS NULL, {name}, new.{name}) AS {name}"
                if name in TIME_WORKED
                else name
            )
            for name in ATTENDANCE.columns
        ]
        return lookup(records, updates, EMPLOYEE_MONTH).selectExpr(
            *column_exprs, *extra_exprs
        )

    existing = apply_updates(
        tables[ATTENDANCE.name], "if(new IS NULL, 'KEPT', 'UPDATED') AS merge_action"
    )
    inserted = build_attendance_records(
        tables,
        find_months_without_attendance(tables, latest_submissions, period_filter),
    )
    return Change(
        result=existing.unionByName(
            inserted.selectExpr("*", "'INSERTED' AS merge_action")
        ),
        shows_whole_table=True,
        edited={
            ATTENDANCE.name: TableEdit(
                apply_updates, [submissions.select(*EMPLOYEE_MONTH)], period_filter
            )
        },
        appended={ATTENDANCE.name: inserted},
    )


def upsert_attendance(tables: Tables, feed: DataFrame) -> Change:
    """Upsert days and overtime from payroll requests, whether or not they can be paid."""
    requests = reject(
        get_unique_requests(feed, "run_payroll"), INVALID_PERIOD=f"NOT {VALID_PERIOD}"
    )
    decisions = finalize_decisions(reject_unknown_employees(tables, requests), "MERGED")
    return replace(
        merge_attendance(tables, decisions.accepted), rejects=decisions.rejects
    )
