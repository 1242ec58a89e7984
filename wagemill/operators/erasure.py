"""Erasure of employees, cascading to all their records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.change import Change, delete_by_keys
from wagemill.operators.audit import DELETED, logs_for
from wagemill.operators.deletes import (
    TARGET_NOT_FOUND,
    build_delete_results,
    with_targets,
)
from wagemill.operators.requests import (
    get_matched_rows,
    reject,
    get_unique_requests,
    finalize_decisions,
)
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.schema import (
    ALLOWANCES,
    ATTENDANCE,
    CONTRACTS,
    DEDUCTIONS,
    EMPLOYEE_CHILD_TABLES,
    EMPLOYEES,
    LOGS,
    PAYROLLS,
    Tables,
)
from wagemill.sources.scratch import materialize

ERASURE_REQUEST = "delete_employee"

# Maps each table to the result column that holds its deleted row count.
ERASED_COUNT_COLUMNS = {
    CONTRACTS.name: "contracts",
    ATTENDANCE.name: "attendance_rows",
    ALLOWANCES.name: "allowances",
    DEDUCTIONS.name: "deductions",
    PAYROLLS.name: "payrolls",
    LOGS.name: "logs",
}


def _count_employee_records(tables: Tables, employees: DataFrame) -> DataFrame:
    """Count each employee's rows per table, and flag whether any belong to another company."""
    employee_keys = employees.withColumnRenamed("employee_id", "fk_employee_id")
    records = {
        table.name: tables[table.name].join(employee_keys, "fk_employee_id")
        for table in EMPLOYEE_CHILD_TABLES
    }
    # A log is deleted with its payroll regardless of its own company, so use the payroll's company.
    logs = tables[LOGS.name].selectExpr("fk_payroll_id AS payroll_id")
    records[LOGS.name] = lookup(logs, records[PAYROLLS.name], ["payroll_id"], "inner")
    tagged_dfs = [
        df.selectExpr(
            "fk_employee_id", "company_id", "fk_company_id", f"'{name}' AS table_name"
        )
        for name, df in records.items()
    ]
    return summarize(
        union_all([employee_keys, *tagged_dfs]),
        ["fk_employee_id AS employee_id", "company_id"],
        "any(fk_company_id <> company_id) AS has_foreign_rows",
        *(
            f"count_if(table_name = '{name}') AS {column}"
            for name, column in ERASED_COUNT_COLUMNS.items()
        ),
    )


def erase_employees(tables: Tables, feed: DataFrame) -> Change:
    """Delete employees and all their records, and write one DELETE log per deleted payroll.

    A tenant may only delete its own rows. An employee with a record under another company is
    therefore BLOCKED, as deleting them would orphan that record.
    """
    requests = get_unique_requests(feed, ERASURE_REQUEST)
    matched_employees = materialize(get_matched_rows(tables, requests, ERASURE_REQUEST))
    requests = with_targets(
        requests, ERASURE_REQUEST, _count_employee_records(tables, matched_employees)
    )
    requests = reject(requests, BLOCKED="has_foreign_rows", NOT_FOUND=TARGET_NOT_FOUND)
    decisions = finalize_decisions(requests, "ERASED")

    erased = decisions.accepted.selectExpr(
        "request_seq",
        "requested_at",
        "company_id",
        "employee_id",
        "employee_id AS fk_employee_id",
    )
    payrolls = tables[PAYROLLS.name].selectExpr(
        "fk_employee_id", "payroll_id", "payroll_id AS fk_payroll_id"
    )
    payrolls = materialize(payrolls.join(erased, "fk_employee_id"))
    deletes = {
        EMPLOYEES.name: delete_by_keys(erased.select("employee_id")),
        LOGS.name: delete_by_keys(payrolls.select("fk_payroll_id")),
        **{
            table.name: delete_by_keys(erased.select("fk_employee_id"))
            for table in EMPLOYEE_CHILD_TABLES
        },
    }
    logs = logs_for(
        tables, payrolls, repr(DELETED), order=["request_seq", "payroll_id"]
    )
    return Change(
        result=build_delete_results(
            decisions,
            "employee_id",
            **dict.fromkeys(ERASED_COUNT_COLUMNS.values(), "0"),
        ),
        edited=deletes,
        appended={LOGS.name: logs},
        rejects=decisions.rejects,
    )
