"""Denormalized payroll facts used as input to the scoring models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.periods import to_month_number
from wagemill.operators.ledgers import ledger_month_totals
from wagemill.operators.months import (
    get_deduplicated_attendance,
    get_payrolls_with_month,
)
from wagemill.relational.keyed import lookup
from wagemill.schema import EMPLOYEES, PERIOD, Tables


def build_payroll_facts(tables: Tables) -> DataFrame:
    """Join each payroll with a valid period to its month's attendance and ledger totals.

    ``hire_month`` and ``fk_job_title_id`` come from the employee. Unmatched columns are null.
    """
    join_key = "employee_id", *PERIOD
    hire_month_expr = f"{to_month_number('hire_date')} AS hire_month"
    facts = lookup(
        get_payrolls_with_month(tables), get_deduplicated_attendance(tables), join_key
    )
    facts = lookup(facts, ledger_month_totals(tables), join_key)
    employees = tables[EMPLOYEES.name].selectExpr(
        "employee_id", hire_month_expr, "fk_job_title_id"
    )
    return facts.join(employees, "employee_id", "left")
