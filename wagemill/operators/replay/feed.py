"""Replay a mixed request feed with the same result as applying each request sequentially.

Companies, definitions and rules are never deleted, so they are resolved first. Employees,
contracts and payrolls come next, followed by attendance, the ledgers and the audit log.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wagemill.change import Change, merge_changes
from wagemill.functions.logic import any_null
from wagemill.operators.entry import (
    build_table_history,
    validate_inserts,
    reject_unknown_parent,
)
from wagemill.operators.erasure import ERASURE_REQUEST
from wagemill.operators.gross_to_net import IS_INCOMPLETE_RUN
from wagemill.operators.ledgers import LEDGERS
from wagemill.operators.replay import records
from wagemill.operators.replay.course import (
    RUN_REQUEST,
    ReplayState,
    get_applied_erasures,
    replay_until_consistent,
)
from wagemill.operators.replay.lives import IS_CURRENT, estimate_max_group_size
from wagemill.operators.replay.payrolls import (
    EDIT_TYPES,
    validate_payroll_requests,
    build_payroll_changes,
)
from wagemill.operators.requests import (
    ERROR_CODE,
    is_incomplete,
    is_oversized,
    is_request_type,
    reject,
    get_unique_requests,
    filter_pending,
)
from wagemill.operators.updates import (
    ATTENDANCE_CORRECTION,
    JOB_CHANGE,
    SALARY_CHANGE,
    apply_updates,
)
from wagemill.relational.keyed import anti_join, union_all
from wagemill.request_types import ADD_TYPES
from wagemill.schema import (
    COMPANIES,
    CONTRACTS,
    DEFINITIONS,
    EMPLOYEES,
    FOREIGN_KEYS,
    Tables,
)
from wagemill.session import run_in_parallel
from wagemill.sources.scratch import materialize

JOURNAL_TABLE = "request_outcomes"

_STAFF_ADDS = ("add_employee", "add_contract", "add_payroll")
_REFERENCE_DATA_ADDS = tuple(
    spec.name for spec in ADD_TYPES if spec.name not in _STAFF_ADDS
)
_CHANGE_TYPES = (
    JOB_CHANGE,
    SALARY_CHANGE,
    ATTENDANCE_CORRECTION,
    *EDIT_TYPES,
    ERASURE_REQUEST,
    "delete_allowance",
)


def _prevalidate_requests(feed: DataFrame, histories: Tables) -> DataFrame:
    """Run the checks on staff and pay requests that do not depend on other such requests."""
    checked_types = *_STAFF_ADDS, *_CHANGE_TYPES
    type_fks = {
        name: FOREIGN_KEYS[ledger.type_column]
        for ledger in LEDGERS
        for name in ledger.type_arguments
    }
    is_missing_job = (
        f"{is_request_type(JOB_CHANGE)} AND {any_null('department_id', 'job_title_id')}"
    )
    requests = reject(
        get_unique_requests(feed, *checked_types, RUN_REQUEST),
        MISSING_VALUE=f"{is_incomplete(*checked_types)} OR {is_missing_job}",
        TOO_LARGE=is_oversized(*checked_types),
        INVALID=f"{is_request_type(RUN_REQUEST)} AND ({IS_INCOMPLETE_RUN} OR {any_null(*type_fks)})",
    )

    # company_id is a foreign key only for inserts. Other requests use it to look up their target row.
    requests = requests.selectExpr(
        "*", f"if({is_request_type(*_STAFF_ADDS)}, company_id, NULL) AS linked"
    )
    companies = histories[COMPANIES.name]
    definitions = histories[DEFINITIONS.name]
    requests = reject_unknown_parent(
        requests, companies, FOREIGN_KEYS["fk_company_id"], "linked"
    )
    for column in ("fk_department_id", "fk_job_title_id"):
        requests = reject_unknown_parent(requests, definitions, FOREIGN_KEYS[column])
    for argument, foreign_key in type_fks.items():
        requests = reject_unknown_parent(
            requests, definitions, foreign_key, argument, "INVALID"
        )
    return materialize(requests.drop("linked"))


def _build_staff_changes(course: ReplayState) -> Change:
    job_changes = filter_pending(course.about_staff, JOB_CHANGE)
    salary_changes = filter_pending(course.raises)
    employees = apply_updates(
        course.employees.lives.filter(IS_CURRENT), job_changes, JOB_CHANGE, "since"
    )
    contracts = apply_updates(
        course.contracts.lives.filter(IS_CURRENT),
        salary_changes,
        SALARY_CHANGE,
        "since",
    )
    other_requests = course.about_staff.filter(
        is_request_type(JOB_CHANGE, ERASURE_REQUEST)
    )
    return Change(
        result=union_all(
            [
                course.employees.adds,
                course.contracts.adds,
                course.raises,
                other_requests,
            ]
        ),
        replaced={
            EMPLOYEES.name: employees.drop("applied_seq"),
            CONTRACTS.name: contracts.drop("applied_seq"),
        },
    )


def _build_pay_changes(
    tables: Tables, course: ReplayState, requests: DataFrame, busiest: int
) -> Change:
    edits = requests.filter(is_request_type(*EDIT_TYPES))
    decisions = validate_payroll_requests(course.payrolls, edits, busiest)
    erasures = filter_pending(course.about_staff, ERASURE_REQUEST)
    change = build_payroll_changes(tables, course.payrolls, decisions, erasures)
    return replace(change, result=decisions.rows)


def _build_journal(changes: list[Change]) -> Change:
    outcome_expr = "coalesce(nullif(outcome, 'ADDED'), 'APPLIED') AS outcome"
    entries = union_all(
        change.result.selectExpr(
            "request_seq", "request_type", outcome_expr, ERROR_CODE
        )
        for change in changes
        if change.result is not None
    )
    journal = materialize(entries)
    rejects = journal.filter("outcome <> 'APPLIED'")
    return Change(result=journal, appended={JOURNAL_TABLE: journal}, rejects=rejects)


def replay_feed(
    tables: Tables, feed: DataFrame, until_seq: int | None = None
) -> Change:
    """Apply all inserts, payroll runs, updates and deletes in request order, up to ``until_seq`` if given.

    The result holds each request's outcome, which is also appended to ``request_outcomes``.
    Requests already in that table are skipped, so a long feed can be applied incrementally.
    """
    if until_seq is not None:
        feed = feed.filter(col("request_seq") <= until_seq)
    if JOURNAL_TABLE in tables:
        feed = materialize(anti_join(feed, tables[JOURNAL_TABLE], ["request_seq"]))

    reference_inserts = validate_inserts(tables, feed, *_REFERENCE_DATA_ADDS)
    histories = {
        name: build_table_history(tables, reference_inserts, name)
        for name in reference_inserts
    }
    requests = _prevalidate_requests(feed, histories)
    max_group_size = estimate_max_group_size(
        requests, "employee_id", "national_id", "contract_id", "payroll_id"
    )
    state = replay_until_consistent(tables, histories, requests, max_group_size)

    erasures = get_applied_erasures(state.about_staff)
    hires = filter_pending(state.employees.adds)
    applied_runs = materialize(filter_pending(state.payrolls.adds, RUN_REQUEST))
    changes = run_in_parallel(
        feed.sparkSession,
        [
            partial(_build_staff_changes, state),
            partial(_build_pay_changes, tables, state, requests, max_group_size),
            partial(
                records.replay_attendance,
                tables,
                hires,
                applied_runs,
                requests,
                erasures,
                max_group_size,
            ),
            partial(
                records.replay_allowances, tables, applied_runs, requests, erasures
            ),
            partial(records.replay_deductions, tables, applied_runs, erasures),
        ],
    )
    for name, inserts in reference_inserts.items():
        changes.append(
            Change(result=inserts.decisions.rows, appended={name: inserts.rows()})
        )
    return merge_changes(_build_journal(changes), *changes)
