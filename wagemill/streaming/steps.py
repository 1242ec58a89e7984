"""Micro-batch handlers for the streaming jobs. Each expects a batch with no duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagemill.change import Change, merge_changes, delete_by_keys
from wagemill.functions.money import total
from wagemill.functions.periods import timestamp_to_period
from wagemill.operators import audit
from wagemill.operators.attendance import (
    EMPLOYEE_MONTH,
    TIME_WORKED,
    get_hire_months,
    build_attendance_records,
    find_months_without_attendance,
)
from wagemill.operators.gross_to_net import compute_request_pay
from wagemill.operators.ids import issued_ids
from wagemill.operators.ledgers import with_taxability
from wagemill.operators.requests import get_unique_requests
from wagemill.operators.updates import (
    ATTENDANCE_CORRECTION,
    build_update_edits,
    vet_updates,
)
from wagemill.relational.keyed import (
    semi_join,
    last_per_key,
    anti_join,
    summarize,
    union_all,
)
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import ALLOWANCES, ATTENDANCE, PAY_COLUMNS, LOGS, PERIOD, Tables
from wagemill.sources.scratch import materialize
from wagemill.streaming.runner import filter_unseen_rows

# State and output tables that the streaming jobs maintain alongside the base tables.
OPENED_ATTENDANCE = "opened_attendance"
LOGGED_CHANGES = "logged_changes"
APPLIED_CORRECTIONS = "applied_corrections"
UNMATCHED_CORRECTIONS = "unmatched_corrections"
PAYSLIP_PREVIEWS = "payslip_previews"
COUNTED_ALLOWANCES = "counted_allowances"
ALLOWANCE_TOTALS = "allowance_totals"
COUNTED_EDITS = "counted_edits"
EDIT_SESSIONS = "edit_series"
EDIT_BURSTS = "edit_bursts"

# Edits at most BURST_GAP_MINUTES apart form a session; one with BURST_EDITS or more is a burst.
BURST_GAP_MINUTES = 30
BURST_EDITS = 3


def _union_with_existing(
    tables: Tables, table_name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union ``df`` with the table's existing rows that match it on ``key``."""
    return (
        union_all([semi_join(tables[table_name], df, key), df])
        if table_name in tables
        else df
    )


def _upsert(
    tables: Tables, table_name: str, df: DataFrame, keys_df: DataFrame
) -> Change:
    """Build a change set that deletes the table's rows matching ``keys_df`` and appends ``df``."""
    return Change(
        edited={table_name: delete_by_keys(keys_df)} if table_name in tables else {},
        appended={table_name: df},
    )


def open_attendance(tables: Tables, hires: DataFrame) -> Change:
    """Create attendance records for hire months that have none.

    A late-arriving hire with a lower ``request_seq`` supersedes the one that created the record.
    """
    months_df = get_hire_months(hires)
    if OPENED_ATTENDANCE not in tables:
        return _build_attendance_change(tables, months_df)
    opened_df = tables[OPENED_ATTENDANCE].withColumnRenamed("request_seq", "opened_by")
    conflicts_df = materialize(
        opened_df.drop("fk_company_id").join(months_df, list(EMPLOYEE_MONTH))
    )
    changes = [
        _build_attendance_change(
            tables, anti_join(months_df, conflicts_df, EMPLOYEE_MONTH)
        )
    ]
    overrides_df = conflicts_df.filter("request_seq < opened_by")
    if not overrides_df.isEmpty():
        for table_name in (OPENED_ATTENDANCE, ATTENDANCE.name):
            existing_df = materialize(
                semi_join(tables[table_name], overrides_df, [ATTENDANCE.id])
            )
            updates_df = semi_join(overrides_df, existing_df, [ATTENDANCE.id]).select(
                tables[table_name].columns
            )
            changes.append(
                _upsert(
                    tables, table_name, updates_df, existing_df.select(ATTENDANCE.id)
                )
            )
    return merge_changes(*changes)


def _build_attendance_change(tables: Tables, months_df: DataFrame) -> Change:
    records_df = build_attendance_records(
        tables, find_months_without_attendance(tables, months_df), keep=["request_seq"]
    )
    appended = {
        OPENED_ATTENDANCE: records_df,
        ATTENDANCE.name: records_df.drop("request_seq"),
    }
    return Change(appended={**appended, **issued_ids(tables, ATTENDANCE, records_df)})


def log_changes(tables: Tables, changes: DataFrame) -> Change:
    """Append audit log entries for payroll changes that have not been logged yet."""
    unseen_df = filter_unseen_rows(tables, changes, LOGGED_CHANGES, "request_seq")
    logs = audit.logs_for(tables, unseen_df, keep=["request_seq"])
    appended = {LOGGED_CHANGES: logs, LOGS.name: logs.drop("request_seq")}
    return Change(appended={**appended, **issued_ids(tables, LOGS, logs)})


def correct_attendance(tables: Tables, requests: DataFrame) -> Change:
    """Apply the latest attendance correction per key, unless it or a later one is already applied."""
    unseen_df = filter_unseen_rows(
        tables, requests, UNMATCHED_CORRECTIONS, "request_seq"
    )
    decisions = vet_updates(tables, unseen_df, ATTENDANCE_CORRECTION)
    key = REQUEST_TYPES[ATTENDANCE_CORRECTION].match
    latest_df = last_per_key(decisions.accepted, key, "request_seq", *TIME_WORKED)
    if APPLIED_CORRECTIONS in tables:
        applied_df = semi_join(tables[APPLIED_CORRECTIONS], decisions.accepted, key)
        joined_df = latest_df.join(
            applied_df.selectExpr(*key, "request_seq AS applied"), list(key), "left"
        )
        latest_df = joined_df.filter("(applied >= request_seq) IS NOT TRUE").drop(
            "applied"
        )
    latest_df = materialize(latest_df)
    return merge_changes(
        Change(
            edited=build_update_edits(latest_df, ATTENDANCE_CORRECTION),
            appended={UNMATCHED_CORRECTIONS: decisions.rejects},
        ),
        _upsert(tables, APPLIED_CORRECTIONS, latest_df, latest_df.select(*key)),
    )


def preview_payslips(tables: Tables, requests: DataFrame) -> Change:
    """Compute pay independently for each payroll request that has no preview yet."""
    unseen_df = filter_unseen_rows(tables, requests, PAYSLIP_PREVIEWS, "request_seq")
    previews_df = compute_request_pay(
        tables, get_unique_requests(unseen_df, "run_payroll")
    ).selectExpr(
        "request_seq",
        "employee_id",
        "coalesce(outcome, 'PRICED') AS outcome",
        *PAY_COLUMNS,
    )
    return Change(appended={PAYSLIP_PREVIEWS: previews_df})


def total_allowances(tables: Tables, allowances: DataFrame) -> Change:
    """Add allowances that have not been counted yet to each tenant's monthly totals."""
    unseen_df = filter_unseen_rows(
        tables, allowances, COUNTED_ALLOWANCES, ALLOWANCES.id
    )
    increments_df = with_taxability(tables, unseen_df).selectExpr(
        "fk_company_id AS company_id",
        *timestamp_to_period("payment_date"),
        "1L AS entries",
        "if(is_taxed, amount, 0) AS taxable_total",
        "if(is_taxed, 0, amount) AS untaxed_total",
    )
    key = ["company_id", *PERIOD]
    amount_exprs = [
        f"{total(col_name)} AS {col_name}"
        for col_name in ("taxable_total", "untaxed_total")
    ]
    agg_exprs = "sum(entries) AS entries", *amount_exprs
    batch_totals_df = materialize(summarize(increments_df, key, *agg_exprs))
    totals_df = summarize(
        _union_with_existing(tables, ALLOWANCE_TOTALS, batch_totals_df, key),
        key,
        *agg_exprs,
    )
    return merge_changes(
        Change(appended={COUNTED_ALLOWANCES: unseen_df.select(ALLOWANCES.id)}),
        _upsert(tables, ALLOWANCE_TOTALS, totals_df, batch_totals_df.select(key)),
    )


def timed_edits(logs: DataFrame) -> DataFrame:
    """Return the update log entries that have a non-null timestamp."""
    edits = logs.filter(f"{audit.IS_UPDATE} AND action_timestamp IS NOT NULL")
    return edits.selectExpr(
        "log_id",
        "fk_payroll_id AS payroll_id",
        "action_timestamp AS time",
        "fk_user_id",
    )


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each payroll's edit intervals that are at most ``BURST_GAP_MINUTES`` apart."""
    order_cols = "first_edit", "last_edit"
    intervals_df = with_running_aggregates(
        intervals_df,
        ["payroll_id"],
        order_cols,
        {"reach": RunningAggregate("max", "last_edit")},
    )
    is_same_session = f"first_edit <= reach + INTERVAL {BURST_GAP_MINUTES} MINUTES"
    intervals_df = materialize(
        intervals_df.selectExpr(
            "*", f"if({is_same_session}, NULL, first_edit) AS start"
        )
    )
    session_start_aggs = {"earlier_start": RunningAggregate("max", "start")}
    intervals_df = with_running_aggregates(
        intervals_df, ["payroll_id"], [*order_cols, "start IS NULL"], session_start_aggs
    )
    return summarize(
        intervals_df,
        ["payroll_id", "coalesce(start, earlier_start) AS first_edit"],
        "max(last_edit) AS last_edit",
        "sum(edits) AS edits",
        "sum(unsigned_edits) AS unsigned_edits",
    )


def track_edit_bursts(tables: Tables, edits: DataFrame) -> Change:
    """Sessionize new edits per payroll and update the detected bursts.

    A late-arriving edit can merge existing sessions.
    """
    unseen_df = filter_unseen_rows(tables, edits, COUNTED_EDITS, "log_id")
    # Edits in the same tumbling window always share a session, so pre-aggregate them.
    window_expr = f"struct(date(time), (hour(time) * 60 + minute(time)) div {BURST_GAP_MINUTES}) AS slot"
    intervals_df = summarize(
        unseen_df,
        ["payroll_id", window_expr],
        "min(time) AS first_edit",
        "max(time) AS last_edit",
        "count(*) AS edits",
        "count_if(fk_user_id IS NULL) AS unsigned_edits",
    ).drop("slot")
    sessions_df = materialize(
        _merge_sessions(
            _union_with_existing(tables, EDIT_SESSIONS, intervals_df, ["payroll_id"])
        )
    )
    affected_keys_df = sessions_df.select("payroll_id")
    bursts_df = sessions_df.filter(f"edits >= {BURST_EDITS}")
    return merge_changes(
        Change(appended={COUNTED_EDITS: unseen_df.select("log_id")}),
        _upsert(tables, EDIT_SESSIONS, sessions_df, affected_keys_df),
        _upsert(tables, EDIT_BURSTS, bursts_df, affected_keys_df),
    )
