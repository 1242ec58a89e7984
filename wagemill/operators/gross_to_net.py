"""Gross-to-net pay calculation.

    gross     = contract salary + taxable allowances
    total tax = gross * (slab percent / 100 + statutory rate)
    net       = gross - total tax - deductions + untaxed allowances

A single slab's rate applies to the whole gross. Only the three final amounts are rounded, each
independently, so they can disagree by a cent. Attendance and contract dates are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import any_null
from wagemill.functions.money import (
    EXACT_AMOUNT_TYPE,
    STORED_AMOUNT_TYPE,
    WITHHOLDING_RATE,
)
from wagemill.functions.periods import VALID_PERIOD
from wagemill.operators.ledgers import (
    LEDGERS,
    ledger_month_totals,
    reject_unknown_types,
)
from wagemill.operators.pay_rules import with_statutory_rate, with_tax_slab
from wagemill.operators.requests import reject, get_unique_requests
from wagemill.operators.salaries import compute_salaries
from wagemill.relational.keyed import lookup
from wagemill.schema import PAY_COLUMNS, PERIOD, RATES, SLABS, Tables

# Maps each pay item in the formula to the payroll request argument that supplies it.
PAY_ITEMS = {
    "taxable_allowances": "bonus_amount",
    "untaxed_allowances": "meal_amount",
    "deductions": "deduction_amount",
}
IS_INCOMPLETE_RUN = (
    f"({any_null('payroll_id', *PAY_ITEMS.values())} OR NOT {VALID_PERIOD})"
)

# A gross that overflows its type becomes null. It would not match any tax slab anyway.
GROSS = (
    f"try_cast(contract_salary + taxable_allowances AS {EXACT_AMOUNT_TYPE}) AS gross"
)
_EXACT_TAX_TYPE = "decimal(35,10)"
_TAX = f"gross * {WITHHOLDING_RATE}"
_NET = f"gross - {_TAX} + (untaxed_allowances - deductions)"


def with_pay_figures(df: DataFrame) -> DataFrame:
    """Add rounded gross, tax and net pay from ``gross``, the two rates and the other pay items.

    Rows whose pay cannot be calculated are rejected. All rejected rows, including those rejected
    upstream, get null amounts.
    """
    temp_columns = {
        f"_{name}": expr for name, expr in zip(PAY_COLUMNS, ("gross", _TAX, _NET))
    }
    casts = [
        f"try_cast({expr} AS {STORED_AMOUNT_TYPE}) AS {name}"
        for name, expr in temp_columns.items()
    ]
    validated = reject(
        df.selectExpr("*", *casts),
        NO_ACTIVE_CONTRACT="contract_id IS NULL",
        NO_TAX_SLAB="tax_rate IS NULL",
        TOO_LARGE=any_null(*temp_columns),
    )
    pay_exprs = [
        f"if(outcome IS NULL, _{name}, NULL) AS {name}" for name in PAY_COLUMNS
    ]
    return validated.selectExpr(f"* EXCEPT ({', '.join(temp_columns)})", *pay_exprs)


def _compute_pay(tables: Tables, df: DataFrame) -> DataFrame:
    df = with_statutory_rate(df, tables[RATES.name]).selectExpr("*", GROSS)
    return with_pay_figures(with_tax_slab(df, tables[SLABS.name], "gross"))


def with_requested_pay_items(requests: DataFrame) -> DataFrame:
    """Add pay item columns from the payroll request arguments, and reject incomplete requests."""
    item_exprs = [f"{argument} AS {item}" for item, argument in PAY_ITEMS.items()]
    return reject(requests, INVALID=IS_INCOMPLETE_RUN).selectExpr("*", *item_exprs)


def compute_request_pay(tables: Tables, requests: DataFrame) -> DataFrame:
    """Compute pay for each payroll request independently, from its own meal, bonus and deduction."""
    df = with_requested_pay_items(requests)
    for ledger in LEDGERS:
        df = reject_unknown_types(tables, df, ledger, "INVALID")
    salaries = compute_salaries(tables).withColumnRenamed("company_id", "employer_id")
    df = lookup(df, salaries, ["employee_id"])
    return _compute_pay(
        tables, reject(df, UNKNOWN_EMPLOYEE="(employer_id = company_id) IS NOT TRUE")
    )


def compute_payslip_breakdown(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return every step of the pay calculation for each valid payroll request."""
    valid_pay = compute_request_pay(
        tables, get_unique_requests(feed, "run_payroll")
    ).filter("outcome IS NULL")
    return valid_pay.selectExpr(
        *("request_seq", "employee_id", *PERIOD),
        *(
            "base_salary",
            "contract_id",
            "contract_salary",
            "taxable_allowances",
            "gross_salary",
        ),
        *(
            "slab_id",
            "tax_rate",
            f"CAST(gross * tax_rate * 0.01 AS {_EXACT_TAX_TYPE}) AS income_tax",
        ),
        *(
            "statutory_rate",
            f"CAST(gross * statutory_rate AS {_EXACT_TAX_TYPE}) AS contribution",
        ),
        *("total_tax", "deductions", "untaxed_allowances", "net_salary"),
    )


def compute_monthly_pay(tables: Tables, employee_months: DataFrame) -> DataFrame:
    """Compute pay from the ledger totals. Expects distinct employee-months with valid periods."""
    df = (
        employee_months.join(
            ledger_month_totals(tables), ["employee_id", *PERIOD], "left"
        )
        .join(compute_salaries(tables), "employee_id", "left")
        .selectExpr(
            f"* EXCEPT ({', '.join(PAY_ITEMS)})",
            *(f"coalesce({item}, 0) AS {item}" for item in PAY_ITEMS),
            "if(company_id IS NULL, 'UNKNOWN_EMPLOYEE', NULL) AS outcome",
        )
    )
    return _compute_pay(tables, df)
