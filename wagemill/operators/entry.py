"""Validated bulk inserts of companies, definitions, pay rules, employees, contracts and payrolls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from wagemill.change import Change
from wagemill.functions.logic import map_values
from wagemill.functions.periods import truncate_to_seconds
from wagemill.functions.values import cast_to_field, build_row_exprs
from wagemill.operators.attendance import get_hire_months, build_attendance_records
from wagemill.operators.audit import logs_for
from wagemill.operators.links import filter_eligible_parents
from wagemill.operators.requests import (
    BEFORE_FEED_SEQ,
    Decisions,
    is_incomplete,
    is_oversized,
    is_request_type,
    reject,
    reject_key_conflicts,
    get_unique_requests,
    finalize_decisions,
)
from wagemill.relational.keyed import union_all
from wagemill.request_types import ADD_TYPES, REQUEST_TYPES
from wagemill.schema import (
    ATTENDANCE,
    CONTRACTS,
    DEFINITIONS,
    EMPLOYEES,
    PAY_COLUMNS,
    DEPENDENCY_LEVELS,
    LOGS,
    PAYROLLS,
    RATES,
    SLABS,
    UNIQUE_CONSTRAINTS,
    ForeignKey,
    Table,
    Tables,
)
from wagemill.session import run_in_parallel
from wagemill.sources.scratch import materialize

# Defaults for new rows: the prefix of generated employee codes and a new user's password.
EMPLOYEE_CODE_PREFIX = "EMP"
PASSWORD_PLACEHOLDER = "HASHED_PWD"

ONBOARDING_TYPES = (
    "add_company",
    "add_department",
    "add_job_title",
    "add_user",
    "add_employee",
    "add_contract",
)
PAY_RULE_TYPES = (
    "add_tax_slab",
    "add_statutory_parameter",
    "add_allowance_type",
    "add_deduction_type",
)


@dataclass(frozen=True)
class ValidatedInserts:
    """Validation results for one table's add requests, and the column ``values`` to insert."""

    table: Table
    values: Mapping[str, str]
    decisions: Decisions

    def rows(self, *extra_exprs: str) -> DataFrame:
        """Return the rows to insert, plus any ``extra_exprs`` evaluated on their requests."""
        return self.decisions.accepted.selectExpr(
            *build_row_exprs(self.table, self.values), *extra_exprs
        )

    def stored(self, column: str) -> str:
        """Return an expression for the value stored in ``column``, null for rejected requests."""
        return cast_to_field(
            self.decisions.if_accepted(self.values[column]), self.table.field(column)
        )

    def outcomes(self, *extra_exprs: str) -> DataFrame:
        """Return one row per request, with the requested id and the outcome."""
        return self.decisions.rows.selectExpr(
            "request_seq",
            "request_type",
            f"{self.table.id} AS row_id",
            "outcome",
            *extra_exprs,
        )


def get_insert_values(*names: str) -> dict[str, str]:
    """Map target columns to SQL expressions for add request types that share a table."""
    request_types = [REQUEST_TYPES[name] for name in names]
    table = request_types[0].table
    values = {
        spec.target(name).name: name
        for spec in request_types
        for name in spec.arguments
    }
    request_time = truncate_to_seconds("requested_at")
    if table is DEFINITIONS:
        taxable_flag = "coalesce(is_taxable, 1)" if "is_taxable" in values else "NULL"
        values["kind"] = map_values(
            "request_type", {spec.name: spec.kind for spec in request_types}
        )
        values["is_taxable"] = (
            f"if({is_request_type('add_allowance_type')}, {taxable_flag}, NULL)"
        )
        values["password_hash"] = (
            f"if({is_request_type('add_user')}, '{PASSWORD_PLACEHOLDER}', NULL)"
        )
    elif table is EMPLOYEES:
        values["employee_code"] = f"concat('{EMPLOYEE_CODE_PREFIX}', employee_id)"
        values["hire_date"] = request_time
    elif table is CONTRACTS:
        values["contract_start_date"] = request_time
    elif table is PAYROLLS:
        values["payment_date"] = request_time
    return values


def build_table_history(
    tables: Tables, added: Mapping[str, ValidatedInserts], name: str
) -> DataFrame:
    """Union a table's stored and new rows. ``since`` is the ``request_seq`` a row exists from."""
    stored = tables[name].selectExpr("*", f"{BEFORE_FEED_SEQ} AS since")
    return (
        stored.unionByName(added[name].rows("request_seq AS since"))
        if name in added
        else stored
    )


def reject_unknown_parent(
    requests: DataFrame,
    parents: DataFrame,
    fk: ForeignKey,
    argument: str | None = None,
    outcome: str = "UNKNOWN_PARENT",
) -> DataFrame:
    """Reject requests that reference a parent which does not exist as of their ``request_seq``."""
    argument = argument or fk.column.removeprefix("fk_")
    parent_keys = filter_eligible_parents(parents, fk).selectExpr(
        f"{fk.parent_id} AS {argument}", "since"
    )
    is_unknown = f"NOT coalesce(since <= request_seq, {argument} IS NULL)"
    return reject(
        requests.join(parent_keys, argument, "left"), **{outcome: is_unknown}
    ).drop("since")


def validate_arguments(feed: DataFrame, *names: str) -> DataFrame:
    """Return requests of the given types, marking those with missing or oversized values rejected."""
    requests = get_unique_requests(feed, *names)
    return reject(
        requests, MISSING_VALUE=is_incomplete(*names), TOO_LARGE=is_oversized(*names)
    )


def get_unique_keys(table: Table) -> dict[str, list[Sequence[str]]]:
    """Return the table's unique keys, grouped by rejection outcome, in the order they are checked."""
    id_check = {"DUPLICATE_ID": [[table.id]]}
    unique_keys = [
        columns
        for key_table, columns in UNIQUE_CONSTRAINTS.values()
        if key_table is table
    ]
    if table is PAYROLLS:
        return {"DUPLICATE_PERIOD": unique_keys, **id_check}
    return {**id_check, "DUPLICATE_KEY": unique_keys} if unique_keys else id_check


def _validate_table_inserts(
    tables: Tables,
    feed: DataFrame,
    added: Mapping[str, ValidatedInserts],
    names: Sequence[str],
) -> ValidatedInserts:
    table = REQUEST_TYPES[names[0]].table
    requests = validate_arguments(feed, *names)
    for fk in table.links:
        requests = reject_unknown_parent(
            requests, build_table_history(tables, added, fk.parent), fk
        )
    values = get_insert_values(*names)
    checks = get_unique_keys(table)
    for outcome, keys in checks.items():
        # Each key check reads its input three times, so truncate the lineage between checks.
        requests = materialize(requests) if len(checks) > 1 else requests
        key_exprs = [{column: values[column] for column in key} for key in keys]
        requests = reject_key_conflicts(
            requests, outcome, tables[table.name], *key_exprs
        )
    return ValidatedInserts(table, values, finalize_decisions(requests, "ADDED"))


def validate_inserts(
    tables: Tables, feed: DataFrame, *names: str
) -> dict[str, ValidatedInserts]:
    """Validate add requests of the given types per table, parent tables first.

    A request may reference a stored parent or one added by an earlier request in the same batch.
    """
    unknown = set(names) - {spec.name for spec in ADD_TYPES}
    if unknown:
        raise ValueError(f"not add requests: {', '.join(sorted(unknown))}")
    added: dict[str, ValidatedInserts] = {}
    for level in DEPENDENCY_LEVELS:
        tasks = [
            partial(_validate_table_inserts, tables, feed, dict(added), type_names)
            for table in level
            if (
                type_names := [
                    name for name in names if REQUEST_TYPES[name].table is table
                ]
            )
        ]
        for inserts in run_in_parallel(feed.sparkSession, tasks):
            added[inserts.table.name] = inserts
    return added


def _apply_inserts(
    tables: Tables, added: Mapping[str, ValidatedInserts], result: DataFrame | None
) -> Change:
    """Append the accepted rows, plus attendance records for hires and audit logs for payrolls."""
    appended = {name: inserts.rows() for name, inserts in added.items()}
    if EMPLOYEES.name in added:
        hires = added[EMPLOYEES.name].decisions.accepted
        appended[ATTENDANCE.name] = build_attendance_records(
            tables, get_hire_months(hires)
        )
    if PAYROLLS.name in added:
        appended[LOGS.name] = logs_for(tables, added[PAYROLLS.name].decisions.accepted)
    rejects = union_all(inserts.decisions.rejects for inserts in added.values())
    return Change(result=result, appended=appended, rejects=rejects)


def enter(tables: Tables, feed: DataFrame, names: Sequence[str]) -> Change:
    """Apply add requests of the given types as one batch. The result holds each request's outcome."""
    added = validate_inserts(tables, feed, *names)
    return _apply_inserts(
        tables, added, union_all(inserts.outcomes() for inserts in added.values())
    )


def onboard_tenants(tables: Tables, feed: DataFrame) -> Change:
    """Insert companies with their departments, job titles, users, employees and contracts."""
    return enter(tables, feed, ONBOARDING_TYPES)


def load_pay_rules(tables: Tables, feed: DataFrame) -> Change:
    """Insert tax slabs, statutory rates and pay item types, reporting the stored rate or flag."""
    added = validate_inserts(tables, feed, *PAY_RULE_TYPES)
    value_columns = {
        SLABS.name: "tax_rate",
        RATES.name: "rate",
        DEFINITIONS.name: "is_taxable",
    }
    result = union_all(
        inserts.outcomes(
            f"CAST({inserts.stored(value_columns[name])} AS decimal(7,4)) AS stored_value"
        )
        for name, inserts in added.items()
    )
    return _apply_inserts(tables, added, result)


def hire_employees(tables: Tables, feed: DataFrame) -> Change:
    """Insert employees for existing tenants. The result holds the new employees."""
    change = enter(tables, feed, ["add_employee"])
    new_employees = change.appended[EMPLOYEES.name].drop("birth_date", "marital_status")
    return replace(change, result=new_employees)


def add_contracts(tables: Tables, feed: DataFrame) -> Change:
    """Insert and report active contracts for existing employees. Earlier contracts are unchanged."""
    change = enter(tables, feed, ["add_contract"])
    return replace(change, result=change.appended[CONTRACTS.name])


def add_payrolls(tables: Tables, feed: DataFrame) -> Change:
    """Insert externally calculated payrolls without verifying their arithmetic."""
    added = validate_inserts(tables, feed, "add_payroll")
    inserts = added[PAYROLLS.name]
    output_columns = *PAY_COLUMNS, "payment_status", "payment_date"
    stored_exprs = [
        f"{inserts.stored(column)} AS {column}" for column in output_columns
    ]
    result = inserts.decisions.rows.selectExpr(
        "request_seq", "payroll_id", "outcome", *stored_exprs
    )
    return _apply_inserts(tables, added, result)
