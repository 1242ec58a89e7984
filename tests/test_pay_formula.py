"""Test edge cases of the pay formula. Each case uses one employee in a separate company."""

from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.data import collect_dicts, write_dataset
from wagemill.plans.payroll import payroll_backfill

GLOBAL_SLABS = [
    (0, 70000, 15),
    (70001, 150000, 20),
    (150001, 370000, 27),
    (370001, None, 35),
]
JANUARY = datetime(2026, 1, 1)
LAST_DAY = datetime(2026, 5, 31)
MEAL = 901
BONUS = 902
ODD_FLAG = 903
UNKNOWN = 904


@dataclass
class PayCase:
    salary: object
    expected: str
    contracts: list = field(default_factory=lambda: [{}])
    slabs: list = field(default_factory=list)
    rates: list = field(default_factory=list)
    allowances: list = field(default_factory=list)
    deduction: int = 0


CASES = {
    "top of the first slab": PayCase(70000, "49000"),
    "one rate applies to the whole gross": PayCase(70001, "45500.65"),
    "third slab": PayCase(200000, "116000"),
    "slab without a maximum": PayCase(500000, "250000"),
    "between two whole-number edges": PayCase("70000.50", "NO_TAX_SLAB"),
    "the unrounded gross decides the slab": PayCase(
        "69993.01",
        "NO_TAX_SLAB",
        [{"salary_multiplier": "1.0001", "additional_fixed_salary": "0.99"}],
    ),
    "negative gross": PayCase(-1, "NO_TAX_SLAB"),
    "no base salary": PayCase(None, "NO_TAX_SLAB"),
    "beyond the open slab": PayCase("99999999999.01", "NO_TAX_SLAB"),
    "figures are rounded separately, half away from zero": PayCase(
        "50000.05", "35000.04"
    ),
    "no contract": PayCase(1000, "NO_ACTIVE_CONTRACT", []),
    "only the flag 1 is active": PayCase(
        1000, "NO_ACTIVE_CONTRACT", [{"is_active": 5}, {"is_active": None}]
    ),
    "the lowest active contract pays": PayCase(
        1000, "700", [{}, {"salary_multiplier": 2}]
    ),
    "an ended contract still pays": PayCase(
        1000, "700", [{"contract_end_date": JANUARY}]
    ),
    "the tenant's slab goes first, then the lowest id": PayCase(
        1000, "800", slabs=[(0, 5000, 5), (0, 2000, 1)]
    ),
    "the global slab fills the tenant's gap": PayCase(
        1000, "700", slabs=[(2000, 5000, 5)]
    ),
    "a new version of a rate adds to the old": PayCase(
        1000, "550", rates=[("0.15", datetime(2026, 3, 1))]
    ),
    "a rate counts from 00:00 on the last day, not later": PayCase(
        1000,
        "690",
        rates=[("0.01", LAST_DAY), ("0.5", LAST_DAY.replace(microsecond=1))],
    ),
    "only the month's own bonuses count": PayCase(
        1000,
        "910",
        allowances=[
            (BONUS, 100, datetime(2026, 5, 1)),
            (BONUS, 200, datetime(2026, 5, 31, 23, 59, 59)),
            (BONUS, 400, datetime(2026, 6, 1)),
        ],
    ),
    "all other allowances are untaxed": PayCase(
        1000,
        "730",
        allowances=[(type_id, 10, LAST_DAY) for type_id in (MEAL, ODD_FLAG, UNKNOWN)],
    ),
    "net may be negative": PayCase(1000, "-300", deduction=1000),
    "a net that cannot be stored": PayCase(
        1000, "TOO_LARGE", allowances=[(MEAL, "9999999999999.99", LAST_DAY)]
    ),
}


def generate_case_rows(case_id: int, case: PayCase):
    company_key = {"fk_company_id": case_id}
    foreign_keys = {**company_key, "fk_employee_id": case_id}
    yield (
        "tenant_definitions",
        {"definition_id": case_id, "kind": "job_title", "min_base_salary": case.salary},
    )
    yield "employees", {
        **company_key,
        "employee_id": case_id,
        "fk_job_title_id": case_id,
    }
    yield "attendance_records", {
        **foreign_keys,
        "record_year": 2026,
        "record_month": 5,
        "worked_days": 0,
    }
    yield "employee_deductions", {**foreign_keys, "amount": case.deduction}
    for contract in case.contracts:
        yield "employee_contracts", {
            **foreign_keys,
            "salary_multiplier": 1,
            "is_active": 1,
            **contract,
        }
    for type_id, amount, payment_date in case.allowances:
        yield (
            "employee_allowances",
            {
                **foreign_keys,
                "fk_allowance_type_id": type_id,
                "amount": amount,
                "payment_date": payment_date,
            },
        )
    yield from generate_rule_rows(case_id, case.slabs, case.rates)


def generate_rule_rows(company_id: int | None, slabs: list, rates: list):
    for min_income, max_income, tax_rate in slabs:
        yield (
            "tax_slabs",
            {
                "fk_company_id": company_id,
                "min_income": min_income,
                "max_income": max_income,
                "tax_rate": tax_rate,
            },
        )
    for rate, effective_date in rates:
        yield (
            "statutory_parameters",
            {
                "fk_company_id": company_id,
                "rate": rate,
                "effective_date": effective_date,
            },
        )


@pytest.fixture(scope="module")
def payslips(spark, tmp_path_factory) -> dict[str, dict]:
    taxable_flags = {MEAL: 0, BONUS: 1, ODD_FLAG: 5}
    allowance_types = [
        {"definition_id": type_id, "kind": "allowance_type", "is_taxable": flag}
        for type_id, flag in taxable_flags.items()
    ]
    tables = {"tenant_definitions": allowance_types}
    case_rows = [
        row
        for case_id, case in enumerate(CASES.values())
        for row in generate_case_rows(case_id, case)
    ]
    for table, row in [
        *generate_rule_rows(None, GLOBAL_SLABS, [("0.14", JANUARY), ("0.01", JANUARY)]),
        *case_rows,
    ]:
        tables.setdefault(table, []).append(row)
    payroll_rows = collect_dicts(
        payroll_backfill(
            spark, write_dataset(tmp_path_factory.mktemp("cases"), **tables)
        )
    )
    return {list(CASES)[row["employee_id"]]: row for row in payroll_rows}


@pytest.mark.parametrize("name", CASES)
def test_returns_expected_net_salary_or_failure_outcome(payslips, name):
    payslip = payslips[name]
    expected = CASES[name].expected
    if expected[0].isalpha():
        assert (payslip["outcome"], payslip["gross_salary"]) == (expected, None)
    else:
        assert (payslip["outcome"], payslip["net_salary"]) == (
            "COMPUTED",
            Decimal(expected),
        )


def test_independent_rounding_can_cause_one_cent_discrepancy(payslips):
    payslip = payslips["figures are rounded separately, half away from zero"]
    assert payslip["total_tax"] + payslip["net_salary"] - payslip[
        "gross_salary"
    ] == Decimal("0.01")
