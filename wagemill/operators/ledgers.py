"""Posting and aggregation for the two pay item ledgers, allowances and deductions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wagemill.change import Change
from wagemill.functions.logic import any_null
from wagemill.functions.money import total
from wagemill.functions.periods import (
    MID_MONTH,
    VALID_PERIOD,
    to_month_number,
    timestamp_to_period,
)
from wagemill.operators.definitions import get_definitions
from wagemill.operators.ids import generate_rows
from wagemill.operators.requests import (
    reject,
    reject_unless_in,
    get_unique_requests,
    finalize_decisions,
)
from wagemill.operators.salaries import reject_unknown_employees
from wagemill.relational.keyed import summarize, union_all
from wagemill.schema import ALLOWANCES, DEDUCTIONS, PERIOD, Table, Tables


class Ledger(NamedTuple):
    """A ledger table, the payroll request ``items`` posted to it, and the condition for posting."""

    name: str
    table: Table
    date_column: str
    items: tuple[str, ...]
    posted_when: str

    @property
    def type_kind(self) -> str:
        return f"{self.name}_type"

    @property
    def type_column(self) -> str:
        return f"fk_{self.name}_type_id"

    @property
    def type_arguments(self) -> list[str]:
        return [f"{item}_type_id" for item in self.items]


ALLOWANCE_LEDGER = Ledger(
    "allowance", ALLOWANCES, "payment_date", ("meal", "bonus"), "true"
)
DEDUCTION_LEDGER = Ledger(
    "deduction", DEDUCTIONS, "deduction_date", ("deduction",), "deduction_amount > 0"
)
LEDGERS = (ALLOWANCE_LEDGER, DEDUCTION_LEDGER)


def reject_unknown_types(
    tables: Tables, requests: DataFrame, ledger: Ledger, outcome: str
) -> DataFrame:
    """Reject payroll requests that reference a ``ledger`` item type not defined by any tenant."""
    for argument in ledger.type_arguments:
        types = get_definitions(tables, ledger.type_kind, argument)
        requests = reject_unless_in(requests, types, outcome)
    return requests


def postings(
    tables: Tables, requests: DataFrame, ledger: Ledger, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ledger rows for accepted payroll requests, dated mid-month, with ids in request order."""
    stack_args = ", ".join(
        f"{position}, {item}_type_id, {item}_amount"
        for position, item in enumerate(ledger.items)
    )
    unpivoted = requests.filter(ledger.posted_when).selectExpr(
        "*", f"stack({len(ledger.items)}, {stack_args}) AS (place, type_id, amount)"
    )
    values = {
        "fk_employee_id": "employee_id",
        "fk_company_id": "company_id",
        ledger.type_column: "type_id",
        "amount": "amount",
        ledger.date_column: MID_MONTH,
    }
    return generate_rows(
        unpivoted, tables, ledger.table, values, ["request_seq", "place"], keep
    )


def _post_to_ledger(tables: Tables, feed: DataFrame, ledger: Ledger) -> Change:
    requests = reject(
        get_unique_requests(feed, "run_payroll").filter(ledger.posted_when),
        MISSING_VALUE=any_null(*(f"{item}_amount" for item in ledger.items)),
        INVALID_PERIOD=f"NOT {VALID_PERIOD}",
    )
    requests = reject_unknown_employees(tables, requests)
    decisions = finalize_decisions(
        reject_unknown_types(tables, requests, ledger, "UNKNOWN_TYPE"), "POSTED"
    )
    entries = postings(tables, decisions.accepted, ledger)
    return Change(
        result=entries, appended={ledger.table.name: entries}, rejects=decisions.rejects
    )


def post_allowances(tables: Tables, feed: DataFrame) -> Change:
    """Post the meal and bonus allowances of payroll requests, including zero and negative amounts."""
    return _post_to_ledger(tables, feed, ALLOWANCE_LEDGER)


def post_deductions(tables: Tables, feed: DataFrame) -> Change:
    """Post the deductions of payroll requests. Only positive amounts are posted."""
    return _post_to_ledger(tables, feed, DEDUCTION_LEDGER)


def with_taxability(tables: Tables, allowances: DataFrame) -> DataFrame:
    """Add ``is_taxed``, true only if the allowance type exists and ``is_taxable`` is exactly 1."""
    types = get_definitions(
        tables, "allowance_type", "fk_allowance_type_id", "is_taxable"
    )
    return allowances.join(types, "fk_allowance_type_id", "left").selectExpr(
        "* EXCEPT (is_taxable)", "is_taxable <=> 1 AS is_taxed"
    )


def ledger_month_totals(tables: Tables) -> DataFrame:
    """Sum taxable allowances, untaxed allowances and deductions per employee and calendar month."""
    allowances = with_taxability(tables, tables[ALLOWANCES.name]).selectExpr(
        "fk_employee_id", *timestamp_to_period("payment_date"), "amount", "is_taxed"
    )
    deductions = tables[DEDUCTIONS.name].selectExpr(
        "fk_employee_id", *timestamp_to_period("deduction_date"), "amount"
    )
    return summarize(
        union_all([allowances, deductions]),
        ["fk_employee_id AS employee_id", *PERIOD],
        f"{total('amount', 'is_taxed')} AS taxable_allowances",
        f"{total('amount', 'NOT is_taxed')} AS untaxed_allowances",
        f"{total('amount', 'is_taxed IS NULL')} AS deductions",
    )


def get_ledger_entries(tables: Tables) -> DataFrame:
    """Union both ledgers, with each row's month, ledger name (``kind``) and ``type_id``."""
    return union_all(
        tables[ledger.table.name].selectExpr(
            "fk_employee_id AS employee_id",
            *timestamp_to_period(ledger.date_column),
            f"{to_month_number(ledger.date_column)} AS month",
            f"'{ledger.name}' AS kind",
            f"{ledger.type_column} AS type_id",
            "amount",
        )
        for ledger in LEDGERS
    )
