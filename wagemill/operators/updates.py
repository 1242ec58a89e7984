"""Bulk updates. Each produces the next version of its table; the last accepted request wins."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wagemill.change import Change, TableEdit
from wagemill.functions.values import identity_mapping, build_row_exprs
from wagemill.operators.attendance import TIME_WORKED
from wagemill.operators.audit import logs_for
from wagemill.operators.definitions import get_definitions
from wagemill.operators.requests import (
    BEFORE_FEED_SEQ,
    Decisions,
    is_oversized,
    is_request_type,
    reject,
    reject_unless_in,
    reject_unmatched,
    get_unique_requests,
    finalize_decisions,
)
from wagemill.operators.salaries import CONTRACT_TERMS, compute_salaries, staff
from wagemill.relational.keyed import last_per_key, lookup, summarize, union_all
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import CONTRACTS, PAY_COLUMNS, LOGS, PAYROLLS, Tables
from wagemill.session import run_in_parallel

JOB_CHANGE = "update_employee_job"
SALARY_CHANGE = "update_contract_salary"
ATTENDANCE_CORRECTION = "update_attendance"
AMENDMENT = "amend_payroll"

AMENDABLE_COLUMNS = (*PAY_COLUMNS, "payment_status")


def vet_job_changes(tables: Tables, feed: DataFrame) -> Decisions:
    """Validate job changes.

    The employee must belong to the requesting tenant. The department and job title must exist,
    but may belong to any tenant.
    """
    requests = reject_unmatched(
        tables, get_unique_requests(feed, JOB_CHANGE), JOB_CHANGE
    )
    for kind in ("department", "job_title"):
        known_ids = get_definitions(tables, kind, f"{kind}_id")
        requests = reject_unless_in(requests, known_ids, "UNKNOWN_PARENT")
    return finalize_decisions(requests, "APPLIED")


def vet_updates(tables: Tables, feed: DataFrame, name: str) -> Decisions:
    """Validate plain value updates: each must match a row, and its values must fit their columns."""
    requests = reject_unmatched(tables, get_unique_requests(feed, name), name)
    return finalize_decisions(reject(requests, TOO_LARGE=is_oversized(name)), "APPLIED")


def apply_updates(
    df: DataFrame, accepted: DataFrame, name: str, after_seq: str = BEFORE_FEED_SEQ
) -> DataFrame:
    """Overwrite each matched row of ``df`` with the values of its latest update, including nulls.

    Only requests later than a row's ``after_seq`` apply to it. ``applied_seq`` identifies the
    request that set the row's values, and is null for rows that were not updated.
    """
    spec = REQUEST_TYPES[name]
    key_mapping = {spec.target(argument).name: argument for argument in spec.match}
    value_mapping = {spec.target(argument).name: argument for argument in spec.optional}
    updates = accepted.selectExpr(
        "request_seq",
        *(f"{argument} AS {column}" for column, argument in key_mapping.items()),
        *(f"{argument} AS new_{column}" for column, argument in value_mapping.items()),
    )
    latest_updates = last_per_key(
        updates,
        list(key_mapping),
        "request_seq",
        *(f"new_{column}" for column in value_mapping),
    )

    should_update = f"request_seq > {after_seq}" + (
        " AND is_active = 1" if spec.table is CONTRACTS else ""
    )
    values = identity_mapping(*spec.table.columns)
    values.update(
        {
            column: f"if({should_update}, new_{column}, {column})"
            for column in value_mapping
        }
    )
    return lookup(df, latest_updates, list(key_mapping)).selectExpr(
        *build_row_exprs(spec.table, values),
        f"if({should_update}, request_seq, NULL) AS applied_seq",
    )


def get_target_keys(accepted: DataFrame, name: str) -> DataFrame:
    """Return the keys targeted by updates or deletes, aliased to the table's column names."""
    spec = REQUEST_TYPES[name]
    return accepted.selectExpr(
        *(f"{key} AS {spec.target(key).name}" for key in spec.match)
    )


def build_update_edits(accepted: DataFrame, name: str) -> dict[str, TableEdit]:
    """Build the edit that applies the accepted updates of one request type, keyed by table name."""
    keys = [get_target_keys(accepted, name)]
    edit = TableEdit(
        lambda df: apply_updates(df, accepted, name).drop("applied_seq"), keys
    )
    return {REQUEST_TYPES[name].table.name: edit}


def _apply(
    tables: Tables, decisions: Decisions, name: str, *result_columns: str
) -> Change:
    table = REQUEST_TYPES[name].table
    updated_rows = apply_updates(tables[table.name], decisions.accepted, name)
    return Change(
        result=updated_rows.selectExpr(table.id, *result_columns, "applied_seq"),
        shows_whole_table=True,
        edited=build_update_edits(decisions.accepted, name),
        rejects=decisions.rejects,
    )


def update_employee_jobs(tables: Tables, feed: DataFrame) -> Change:
    """Update employees' departments and job titles."""
    result_columns = "fk_company_id", "fk_department_id", "fk_job_title_id"
    return _apply(tables, vet_job_changes(tables, feed), JOB_CHANGE, *result_columns)


def update_contract_salaries(tables: Tables, feed: DataFrame) -> Change:
    """Overwrite the multiplier and fixed salary of matching active contracts. No history is kept."""
    result_columns = "fk_employee_id", *CONTRACT_TERMS, "is_active"
    return _apply(
        tables, vet_updates(tables, feed, SALARY_CHANGE), SALARY_CHANGE, *result_columns
    )


def correct_attendance(tables: Tables, feed: DataFrame) -> Change:
    """Overwrite days and overtime of existing attendance records. Stored pay is not recomputed."""
    result_columns = "fk_employee_id", *TIME_WORKED
    return _apply(
        tables,
        vet_updates(tables, feed, ATTENDANCE_CORRECTION),
        ATTENDANCE_CORRECTION,
        *result_columns,
    )


def promote_and_raise(tables: Tables, feed: DataFrame) -> Change:
    """Apply job and salary changes together, and report each affected salary before and after."""
    job_changes, salary_changes = run_in_parallel(
        feed.sparkSession,
        [
            partial(vet_job_changes, tables, feed),
            partial(vet_updates, tables, feed, SALARY_CHANGE),
        ],
    )
    change_set = Change(
        edited={
            **build_update_edits(job_changes.accepted, JOB_CHANGE),
            **build_update_edits(salary_changes.accepted, SALARY_CHANGE),
        },
        rejects=union_all([job_changes.rejects, salary_changes.rejects]),
    )
    updated_tables = change_set.applied_to(tables)
    affected_employees = summarize(
        union_all([job_changes.accepted, salary_changes.accepted]),
        ["employee_id"],
        f"count_if({is_request_type(JOB_CHANGE)}) AS job_changes",
        f"count_if({is_request_type(SALARY_CHANGE)}) AS salary_changes",
    )
    employee_jobs = staff(
        updated_tables,
        "fk_department_id AS department_id",
        "fk_job_title_id AS job_title_id",
    )
    result = affected_employees.join(employee_jobs.drop("company_id"), "employee_id")
    for alias, snapshot in (("old_salary", tables), ("new_salary", updated_tables)):
        salaries = compute_salaries(snapshot).selectExpr(
            "employee_id", f"contract_salary AS {alias}"
        )
        result = result.join(salaries, "employee_id")
    return replace(change_set, result=result)


def amended(payrolls: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply accepted ``amendments`` to ``payrolls`` and add each payroll's amendment count.

    Each column takes its latest non-null amended value. Nothing else is recomputed.
    """
    latest_value_exprs = [
        f"max_by({column}, if({column} IS NULL, NULL, request_seq)) AS new_{column}"
        for column in AMENDABLE_COLUMNS
    ]
    latest_values = summarize(
        amendments, ["payroll_id"], "count(*) AS amendments", *latest_value_exprs
    )
    values = identity_mapping(*PAYROLLS.columns)
    values.update(
        {column: f"coalesce(new_{column}, {column})" for column in AMENDABLE_COLUMNS}
    )
    return payrolls.join(latest_values, "payroll_id", "left").selectExpr(
        *build_row_exprs(PAYROLLS, values), "coalesce(amendments, 0) AS amendments"
    )


def amend_payrolls(tables: Tables, feed: DataFrame) -> Change:
    """Overwrite the amounts or status of stored payrolls, and log every amendment."""
    decisions = vet_updates(tables, feed, AMENDMENT)
    payrolls = amended(tables[PAYROLLS.name], decisions.accepted)
    # Requests from any tenant are accepted, but are logged under the company that owns the payroll.
    payroll_companies = tables[PAYROLLS.name].selectExpr(
        "payroll_id", "fk_company_id AS company_id"
    )
    requests_to_log = decisions.accepted.drop("company_id").join(
        payroll_companies, "payroll_id"
    )
    keys = [decisions.accepted.select("payroll_id")]
    edit = TableEdit(
        lambda df: amended(df, decisions.accepted).drop("amendments"), keys
    )
    return Change(
        result=payrolls.selectExpr("payroll_id", *AMENDABLE_COLUMNS, "amendments"),
        shows_whole_table=True,
        edited={PAYROLLS.name: edit},
        appended={LOGS.name: logs_for(tables, requests_to_log)},
        rejects=decisions.rejects,
    )
