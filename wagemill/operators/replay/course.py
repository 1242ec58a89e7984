"""Replay a feed to build the history of employees, contracts and payrolls.

Contracts depend on employees, and payrolls on both. There is one circular dependency: an erasure
is blocked while the employee has a record under another company. It is resolved by fixed-point
iteration: predict the blocked erasures, replay everything, and correct the prediction until it
matches the result. Everything before the earliest misprediction is correct, so each iteration
fixes at least that one in every connected component of employees. Only components with a
misprediction are replayed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wagemill.operators.entry import get_insert_values, get_unique_keys
from wagemill.operators.erasure import ERASURE_REQUEST
from wagemill.operators.pay_run import PAID
from wagemill.operators.replay.circles import (
    ConnectedComponents,
    find_connected_components,
)
from wagemill.operators.replay.lives import (
    TableHistory,
    build_stored_lifetimes,
    replay_inserts,
)
from wagemill.operators.replay.payrolls import build_payroll_history
from wagemill.operators.replay.pricing import SalaryHistory, compute_pay_as_of
from wagemill.operators.requests import (
    AFTER_FEED_SEQ,
    HEADER_COLUMNS,
    is_request_type,
    reject,
    filter_pending,
)
from wagemill.operators.updates import JOB_CHANGE, SALARY_CHANGE
from wagemill.relational.keyed import semi_join, anti_join, summarize, union_all
from wagemill.relational.timeline import as_of
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import (
    ALLOWANCES,
    ATTENDANCE,
    DEDUCTIONS,
    EMPLOYEE_CHILD_TABLES,
    EMPLOYEES,
    PAYROLLS,
    Tables,
)
from wagemill.sources.scratch import materialize

RUN_REQUEST = "run_payroll"

_OWNER_KEY = ("fk_employee_id", "fk_company_id")
_OWNER_KEY_ALIASES = ("employee_id AS fk_employee_id", "company_id AS fk_company_id")


@dataclass(frozen=True)
class ReplayState:
    """The three table histories and the validated requests. Requests not rejected are applied.

    ``about_staff`` holds the requests that require an existing employee.
    """

    employees: TableHistory
    contracts: TableHistory
    payrolls: TableHistory
    about_staff: DataFrame
    raises: DataFrame


def get_applied_erasures(requests_df: DataFrame) -> DataFrame:
    """Return the applied erasures as deletions of all rows that belong to the employee."""
    return materialize(
        filter_pending(requests_df, ERASURE_REQUEST).selectExpr(
            _OWNER_KEY_ALIASES[0], "request_seq"
        )
    )


def _validate_employee_requests(
    requests_df: DataFrame, employees: TableHistory, max_rows_per_key: int
) -> DataFrame:
    """Validate requests that require an employee against its as-of lifetime (``employer``)."""
    is_child_insert = is_request_type("add_contract", "add_payroll")
    requests_df = requests_df.filter(
        f"{is_child_insert} OR {is_request_type(RUN_REQUEST, JOB_CHANGE, ERASURE_REQUEST)}"
    )
    lifetime_expr = "struct(since, until, fk_company_id, fk_job_title_id) AS employer"
    lifetimes_df = employees.lives.selectExpr(
        "employee_id", "since AS request_seq", lifetime_expr
    )
    is_missing = "(employer.until >= request_seq) IS NOT TRUE"
    is_missing_in_tenant = (
        f"({is_missing} OR NOT employer.fk_company_id <=> company_id)"
    )
    validated_df = reject(
        as_of(requests_df, lifetimes_df, largest_group=max_rows_per_key),
        UNKNOWN_PARENT=f"{is_child_insert} AND {is_missing}",
        UNKNOWN_EMPLOYEE=f"{is_request_type(RUN_REQUEST)} AND {is_missing_in_tenant}",
        NOT_FOUND=f"NOT {is_child_insert} AND {is_missing_in_tenant}",
        BLOCKED=f"{is_request_type(ERASURE_REQUEST)} AND employer.until > request_seq",
    )
    return materialize(validated_df)


def _validate_salary_changes(
    requests_df: DataFrame, contracts: TableHistory, max_rows_per_key: int
) -> DataFrame:
    active_contracts_df = summarize(
        contracts.lives.filter("is_active = 1"),
        [
            "fk_employee_id AS employee_id",
            "fk_company_id AS company_id",
            "since AS request_seq",
        ],
        "max(until) AS until",
    )
    joined_df = as_of(
        requests_df.filter(is_request_type(SALARY_CHANGE)),
        active_contracts_df,
        largest_group=max_rows_per_key,
    )
    return materialize(
        reject(joined_df, NOT_FOUND="(until > request_seq) IS NOT TRUE").drop("until")
    )


def _replay_add_requests(
    tables: Tables,
    requests_df: DataFrame,
    request_type: str,
    deletions_df: DataFrame,
    max_rows_per_key: int,
) -> TableHistory:
    table = REQUEST_TYPES[request_type].table
    inserts_df = requests_df.filter(is_request_type(request_type))
    insert_values = get_insert_values(request_type)
    unique_keys = get_unique_keys(table)
    return replay_inserts(
        table,
        tables[table.name],
        inserts_df,
        insert_values,
        unique_keys,
        [deletions_df],
        max_rows_per_key,
    )


def _replay_assuming_blocked(
    blocked_df: DataFrame,
    tables: Tables,
    reference_tables: Tables,
    requests_df: DataFrame,
    max_rows_per_key: int,
) -> ReplayState:
    unblocked_df = filter_pending(requests_df, ERASURE_REQUEST).join(
        blocked_df, "request_seq", "left_anti"
    )
    deletions_df = materialize(
        unblocked_df.selectExpr("employee_id", _OWNER_KEY_ALIASES[1], "request_seq")
    )
    employees = _replay_add_requests(
        tables, requests_df, "add_employee", deletions_df, max_rows_per_key
    )
    employee_requests_df = _validate_employee_requests(
        requests_df, employees, max_rows_per_key
    )
    erasures_df = get_applied_erasures(employee_requests_df)
    contracts = _replay_add_requests(
        tables, employee_requests_df, "add_contract", erasures_df, max_rows_per_key
    )
    salary_changes_df = _validate_salary_changes(
        requests_df, contracts, max_rows_per_key
    )

    salary_history = SalaryHistory(
        contracts.lives,
        filter_pending(employee_requests_df, JOB_CHANGE),
        filter_pending(salary_changes_df),
    )
    runs_df = employee_requests_df.filter(is_request_type(RUN_REQUEST)).selectExpr(
        *HEADER_COLUMNS,
        *REQUEST_TYPES[RUN_REQUEST].arguments,
        "outcome",
        "employer",
        f"'{PAID}' AS payment_status",
    )
    computed_df = compute_pay_as_of(
        runs_df, reference_tables, salary_history, max_rows_per_key
    )
    inserts_df = materialize(
        union_all(
            [employee_requests_df.filter(is_request_type("add_payroll")), computed_df]
        )
    )
    payrolls = build_payroll_history(
        tables,
        inserts_df,
        requests_df,
        get_unique_keys(PAYROLLS),
        [erasures_df],
        max_rows_per_key,
    )
    return ReplayState(
        employees, contracts, payrolls, employee_requests_df, salary_changes_df
    )


def _estimate_blocked_erasures(tables: Tables, requests_df: DataFrame) -> DataFrame:
    """Return the erasures that would be blocked if every insert succeeded and nothing were deleted.

    No others can be blocked. New attendance and ledger rows always have the employee's company.
    """
    erasures_df = materialize(
        filter_pending(requests_df, ERASURE_REQUEST).selectExpr(
            "request_seq", *_OWNER_KEY_ALIASES
        )
    )
    inserts_df = filter_pending(requests_df, "add_contract", "add_payroll")
    new_lifetimes_df = inserts_df.selectExpr(
        *_OWNER_KEY_ALIASES, "request_seq AS since", f"{AFTER_FEED_SEQ} AS until"
    )
    stored_lifetime_dfs = [
        build_stored_lifetimes(tables[table.name]) for table in EMPLOYEE_CHILD_TABLES
    ]
    return _find_cross_tenant_erasures(
        erasures_df, [new_lifetimes_df, *stored_lifetime_dfs]
    )


def _confirm_blocked_erasures(
    candidates_df: DataFrame, tables: Tables, requests_df: DataFrame, state: ReplayState
) -> DataFrame:
    erasures_df = get_applied_erasures(state.about_staff)
    deletions_df = filter_pending(requests_df, "delete_allowance")
    deletions_df = materialize(
        deletions_df.selectExpr(ALLOWANCES.id, _OWNER_KEY_ALIASES[1], "request_seq")
    )
    lifetime_dfs = [
        state.contracts.lives,
        state.payrolls.lives,
        build_stored_lifetimes(tables[ATTENDANCE.name], erasures_df),
        build_stored_lifetimes(tables[DEDUCTIONS.name], erasures_df),
        build_stored_lifetimes(tables[ALLOWANCES.name], erasures_df, deletions_df),
    ]
    return _find_cross_tenant_erasures(candidates_df, lifetime_dfs)


def _find_cross_tenant_erasures(
    erasures_df: DataFrame, lifetime_dfs: list[DataFrame]
) -> DataFrame:
    """Find erasures whose employee has records under another company as of that request."""
    records_df = union_all(
        df.selectExpr(*_OWNER_KEY, "since", "until") for df in lifetime_dfs
    )
    # ``until`` is inclusive: a record is still visible to the request that deletes it.
    exclusive_end = f"nullif(until, {AFTER_FEED_SEQ}) + 1"
    delta_expr = f"stack(2, since, 1, {exclusive_end}, -1) AS (request_seq, step)"
    deltas_df = (
        semi_join(records_df, erasures_df, _OWNER_KEY[:1])
        .selectExpr(*_OWNER_KEY, delta_expr)
        .dropna()
    )
    deltas_df = materialize(
        summarize(deltas_df, [*_OWNER_KEY, "request_seq"], "sum(step) AS own")
    )
    counts_df = as_of(
        erasures_df,
        deltas_df.selectExpr(_OWNER_KEY[0], "request_seq", "own AS records"),
        "sum",
    )
    counts_df = as_of(counts_df, deltas_df, "sum")
    return materialize(
        counts_df.filter("records > coalesce(own, 0)").selectExpr(*erasures_df.columns)
    )


def _find_mispredicted_erasures(state: ReplayState, blocked_df: DataFrame) -> DataFrame:
    erasures_df = state.about_staff.filter(
        f"{is_request_type(ERASURE_REQUEST)} AND NOT outcome <=> 'NOT_FOUND'"
    )
    expected_df = blocked_df.selectExpr("request_seq", "'BLOCKED' AS follows")
    return erasures_df.join(expected_df, "request_seq", "left").filter(
        "NOT outcome <=> follows"
    )


def _owners(
    components: ConnectedComponents, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the components' employee ids, aliased to the column ``df`` uses, and the join key."""
    key_column = _OWNER_KEY[0] if _OWNER_KEY[0] in df.columns else "employee_id"
    return components.employees.selectExpr(f"employee_id AS {key_column}"), [key_column]


def _merge_replayed_components(
    state: ReplayState, partial_state: ReplayState, components: ConnectedComponents
) -> ReplayState:
    """Return ``state`` with all rows for ``components`` replaced by those in ``partial_state``."""

    def merge_requests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return anti_join(old_df, components.requests, ["request_seq"]).unionByName(
            new_df
        )

    def merge_history(old: TableHistory, new: TableHistory) -> TableHistory:
        unaffected_df = anti_join(old.lives, *_owners(components, old.lives))
        return TableHistory(
            merge_requests(old.adds, new.adds), unaffected_df.unionByName(new.lives)
        )

    return ReplayState(
        merge_history(state.employees, partial_state.employees),
        merge_history(state.contracts, partial_state.contracts),
        merge_history(state.payrolls, partial_state.payrolls),
        merge_requests(state.about_staff, partial_state.about_staff),
        merge_requests(state.raises, partial_state.raises),
    )


def replay_until_consistent(
    tables: Tables,
    reference_tables: Tables,
    requests_df: DataFrame,
    max_rows_per_key: int,
) -> ReplayState:
    """Iterate to the unique fixed point. ``reference_tables`` holds definition and rule history."""
    candidates_df = _estimate_blocked_erasures(tables, requests_df)
    state = partial_state = _replay_assuming_blocked(
        candidates_df, tables, reference_tables, requests_df, max_rows_per_key
    )
    components = None
    while not candidates_df.isEmpty():
        blocked_df = _confirm_blocked_erasures(
            candidates_df, tables, requests_df, partial_state
        )
        mispredicted_df = _find_mispredicted_erasures(partial_state, blocked_df)
        if mispredicted_df.isEmpty():
            break
        components = (
            components or find_connected_components(tables, requests_df)
        ).around(mispredicted_df)
        employee_tables = {
            table.name: tables[table.name]
            for table in (EMPLOYEES, *EMPLOYEE_CHILD_TABLES)
        }
        tables = {
            name: materialize(semi_join(df, *_owners(components, df)))
            for name, df in employee_tables.items()
        }
        candidates_df = materialize(
            semi_join(candidates_df, components.requests, ["request_seq"])
        )
        component_requests_df = materialize(
            semi_join(requests_df, components.requests, ["request_seq"])
        )
        partial_state = _replay_assuming_blocked(
            blocked_df,
            tables,
            reference_tables,
            component_requests_df,
            max_rows_per_key,
        )
        state = _merge_replayed_components(state, partial_state, components)
    return state
