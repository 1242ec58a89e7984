"""Replay changes to attendance and ledger rows. Ids are never reused, even by a later batch.

Each replay function returns the table's change set, with any validated requests as its result.
``paid`` holds the applied payroll requests, which carry the employee's lifetime as ``employer``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagemill.change import Change, TableEdit, delete_by_keys
from wagemill.functions.periods import timestamp_to_period
from wagemill.functions.values import identity_mapping
from wagemill.operators.attendance import (
    ATTENDANCE_COLUMN_MAP,
    EMPLOYEE_MONTH,
    RECORD_PERIOD,
    TIME_WORKED,
)
from wagemill.operators.ids import generate_rows, issued_ids
from wagemill.operators.ledgers import (
    ALLOWANCE_LEDGER,
    DEDUCTION_LEDGER,
    Ledger,
    postings,
)
from wagemill.operators.months import build_period_filter
from wagemill.operators.replay.lives import (
    IS_CURRENT,
    build_added_lifetimes,
    build_stored_lifetimes,
)
from wagemill.operators.requests import (
    is_request_type,
    get_matched_rows,
    reject,
    finalize_decisions,
    filter_pending,
)
from wagemill.operators.updates import ATTENDANCE_CORRECTION, apply_updates
from wagemill.relational.keyed import (
    semi_join,
    first_per_key,
    last_per_key,
    lookup,
    anti_join,
    summarize,
    union_all,
)
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import ALLOWANCES, ATTENDANCE, DEDUCTIONS, PERIOD, Table, Tables
from wagemill.sources.scratch import materialize


def _reject_missing_targets(
    requests: DataFrame, type_name: str, lifetimes: DataFrame
) -> DataFrame:
    """Return the requests of one type, rejecting those whose target row does not exist at request time."""
    spec = REQUEST_TYPES[type_name]
    requests = requests.filter(is_request_type(type_name))
    keys = materialize(requests.select(*spec.match))
    targets = get_matched_rows(
        {spec.table.name: lifetimes}, keys, type_name, "since", "until"
    ).distinct()
    is_missing = "(request_seq BETWEEN since AND until) IS NOT TRUE"
    return reject(lookup(requests, targets, spec.match), NOT_FOUND=is_missing).drop(
        "since", "until"
    )


def _build_attendance_lifetimes(
    tables: Tables, hires: DataFrame, paid: DataFrame, erasures: DataFrame, busiest: int
) -> DataFrame:
    """Create an attendance record, with its lifetime, for each hire and each run whose month has none."""
    event_columns = "employee_id", "company_id", "request_seq AS since"
    hire_months = hires.selectExpr(
        *event_columns, *timestamp_to_period("requested_at"), "true AS is_hire"
    )
    events = hire_months.union(paid.selectExpr(*event_columns, *PERIOD, "false"))
    events = build_added_lifetimes(
        events.withColumnsRenamed(ATTENDANCE_COLUMN_MAP), erasures, busiest=busiest
    )
    # Only erasures delete records, so a request matches exactly those with the same `until` (next erasure).
    key = *EMPLOYEE_MONTH, "until"
    first_events = materialize(
        first_per_key(events, key, "since", "fk_company_id", "is_hire")
    )
    runs = first_events.filter("NOT is_hire")
    stored = tables[ATTENDANCE.name].filter(build_period_filter(runs, RECORD_PERIOD))
    existing = semi_join(build_stored_lifetimes(stored, erasures), runs, key)
    to_insert = first_events.filter("is_hire").union(anti_join(runs, existing, key))
    column_exprs = identity_mapping(*to_insert.columns)
    lifetime_columns = ("since", "until")
    return generate_rows(
        to_insert,
        tables,
        ATTENDANCE,
        column_exprs,
        lifetime_columns,
        keep=lifetime_columns,
    )


def _build_record_changes(
    tables: Tables,
    table: Table,
    new_lifetimes: DataFrame,
    erasures: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    keys: Sequence[DataFrame] = (),
) -> Change:
    """Build the change set that drops erased rows, stored or new, and applies ``transform`` to the rest.

    ``transform`` may only change rows that match one of ``keys``.
    """

    def finalize_rows(lifetimes: DataFrame) -> DataFrame:
        return transform(lifetimes.filter(IS_CURRENT)).selectExpr(*table.columns)

    affected_keys = [erasures.select("fk_employee_id"), *keys]
    return Change(
        edited={
            table.name: TableEdit(
                lambda stored: finalize_rows(build_stored_lifetimes(stored, erasures)),
                affected_keys,
            )
        },
        appended={
            table.name: finalize_rows(new_lifetimes),
            **issued_ids(tables, table, new_lifetimes),
        },
    )


def replay_attendance(
    tables: Tables,
    hires: DataFrame,
    paid: DataFrame,
    requests: DataFrame,
    erasures: DataFrame,
    busiest: int,
) -> Change:
    """Replay attendance. The latest write wins, whether a run for the record's month or a correction by id."""
    new_records = _build_attendance_lifetimes(tables, hires, paid, erasures, busiest)
    lifetimes = build_stored_lifetimes(tables[ATTENDANCE.name], erasures).unionByName(
        new_records
    )
    corrections = finalize_decisions(
        _reject_missing_targets(requests, ATTENDANCE_CORRECTION, lifetimes), "APPLIED"
    )

    runs = paid.filter(f"employer.{IS_CURRENT}").withColumnsRenamed(
        ATTENDANCE_COLUMN_MAP
    )
    latest_runs = last_per_key(runs, EMPLOYEE_MONTH, "request_seq", *TIME_WORKED)
    latest_runs = latest_runs.selectExpr(
        *EMPLOYEE_MONTH, "struct(request_seq, worked_days, overtime_hours) AS run"
    )
    in_paid_month = build_period_filter(runs, RECORD_PERIOD)

    def apply_latest_writes(records: DataFrame) -> DataFrame:
        run_values = {
            name: expr(f"if(run IS NULL, {name}, run.{name})") for name in TIME_WORKED
        }
        paid_month_records = lookup(
            records.filter(in_paid_month), latest_runs, EMPLOYEE_MONTH
        )
        other_records = records.filter(f"{in_paid_month} IS NOT TRUE")
        records = union_all([paid_month_records, other_records]).withColumns(run_values)
        last_write_seq = "coalesce(run.request_seq, since)"
        return apply_updates(
            records, corrections.accepted, ATTENDANCE_CORRECTION, last_write_seq
        )

    keys = runs.select(*EMPLOYEE_MONTH), corrections.accepted.select(ATTENDANCE.id)
    change = _build_record_changes(
        tables, ATTENDANCE, new_records, erasures, apply_latest_writes, keys
    )
    return replace(change, result=corrections.rows)


def _build_ledger_lifetimes(
    tables: Tables, paid: DataFrame, ledger: Ledger
) -> DataFrame:
    new_entries = postings(tables, paid, ledger, keep=["request_seq"])
    new_entries = new_entries.join(
        paid.selectExpr("request_seq", "employer.until"), "request_seq"
    )
    return new_entries.withColumnRenamed("request_seq", "since")


def replay_allowances(
    tables: Tables, paid: DataFrame, requests: DataFrame, erasures: DataFrame
) -> Change:
    """Replay allowances. Each is removed by its employee's erasure or by the first request to delete it."""
    new_entries = _build_ledger_lifetimes(tables, paid, ALLOWANCE_LEDGER)
    key = [ALLOWANCES.id]
    lifetimes = build_stored_lifetimes(tables[ALLOWANCES.name], erasures).unionByName(
        new_entries
    )
    deletions = materialize(
        _reject_missing_targets(requests, "delete_allowance", lifetimes)
    )
    first_deletions = summarize(
        filter_pending(deletions), key, "min(request_seq) AS first_seq"
    )
    delete_edit = delete_by_keys(first_deletions.select(key))
    change = _build_record_changes(
        tables, ALLOWANCES, new_entries, erasures, delete_edit.apply, delete_edit.keys
    )
    validated = reject(
        lookup(deletions, first_deletions, key), NOT_FOUND="first_seq < request_seq"
    )
    return replace(change, result=validated)


def replay_deductions(tables: Tables, paid: DataFrame, erasures: DataFrame) -> Change:
    """Replay deductions. Each is removed only by its employee's erasure."""
    new_entries = _build_ledger_lifetimes(tables, paid, DEDUCTION_LEDGER)
    return _build_record_changes(tables, DEDUCTIONS, new_entries, erasures)
