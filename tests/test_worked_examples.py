"""Check job results on two small datasets against values calculated by hand from the job rules."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.data import write_dataset
from tests.support.runs import ConcurrentJobRunner


def table(columns: str, *rows: tuple, **common_values) -> list[dict]:
    return [{**dict(zip(columns.split(), row)), **common_values} for row in rows]


def make_timestamp(
    month: int, day_of_month: int = 1, *time_parts: int, year: int = 2024
) -> datetime:
    return datetime(year, month, day_of_month, *time_parts)


def call(request_type: str, **fields) -> dict:
    return {"request_type": request_type, **fields}


def make_net_payroll_request(payroll_id: int, company_id: int, net_salary: int) -> dict:
    amounts = {"gross_salary": 1, "total_tax": 1, "net_salary": net_salary}
    ids = {"payroll_id": payroll_id, "employee_id": 1, "company_id": company_id}
    return call("add_payroll", **ids, period_year=2024, period_month=1, **amounts)


# Ada earns 1100 and Bo 1000, both in company 1; Cy in company 2 has no active contract.
# The tax rate is 10% up to 1000 and 30% from 1001; company 2 has a flat rate of 20%.
# The statutory rate is 10%, rising to 15% for company 1 from February.
CLEAN_TABLES = {
    "companies": [{}, {}],
    "tenant_definitions": table(
        "kind entry_name min_base_salary is_taxable",
        ("department", "Sales"),
        ("job_title", "Clerk", 1000),
        ("allowance_type", "Meal", None, 0),
        ("allowance_type", "Bonus", None, 1),
        ("deduction_type", "Loan"),
    ),
    "employees": table(
        "first_name fk_company_id", ("Ada", 1), ("Bo", 1), ("Cy", 2), fk_job_title_id=2
    ),
    "employee_contracts": table(
        "fk_employee_id salary_multiplier additional_fixed_salary is_active contract_start_date"
        " contract_end_date",
        (1, 1, 100, 1, make_timestamp(6, year=2023)),
        (2, 1, None, 1, make_timestamp(2, 29), make_timestamp(2, 29)),
        (1, 2, 0, 1, make_timestamp(2, 10)),
        (3, 1, 0, 0, make_timestamp(1, 31), make_timestamp(2, 1)),
    ),
    "tax_slabs": table(
        "fk_company_id min_income max_income tax_rate",
        (None, 0, 1000, 10),
        (None, 1001, None, 30),
        (2, 0, None, 20),
    ),
    "statutory_parameters": table(
        "fk_company_id rate effective_date",
        (None, "0.1", make_timestamp(1, 31)),
        (1, "0.05", make_timestamp(1, 31, 9)),
        param_name="Pension",
    ),
    "attendance_records": table(
        "fk_employee_id record_month worked_days overtime_hours",
        (1, 1, 20, 3),
        (1, 2, 19, None),
        (2, 3, 5, 0),
        (2, 3, 6, 0),
        record_year=2024,
    ),
    "employee_allowances": table(
        "fk_allowance_type_id amount payment_date",
        (3, 50, make_timestamp(1, 15)),
        (4, 200, make_timestamp(1, 31, 23, 59, 59)),
        (99, 7, make_timestamp(2, 1)),
    ),
    "employee_deductions": table(
        "fk_employee_id amount",
        *((1, 30), (1, 40), (2, 5)),
        fk_deduction_type_id=5,
        deduction_date=make_timestamp(1, 9),
    ),
    "payroll_summary": table(
        "fk_employee_id fk_company_id period_month gross_salary total_tax net_salary",
        (1, 1, 1, 1100, 440, 640),
        (1, 1, 2, 2000, 900, 1000),
        (2, 1, 2, "1000.50", 0, "1000.51"),
        (3, 2, 1, 500, 150, 350),
        period_year=2024,
    ),
    "payroll_logs": table("fk_payroll_id", (1,), (1,), (77,)),
    "tenant_requests": [
        call("get_employee_report", company_id=1),
        call("get_employee_report", company_id=1, department_id=9),
        call(
            "get_monthly_payroll",
            company_id=1,
            period_year=2024,
            period_month=2,
            employee_id=2,
        ),
        make_net_payroll_request(11, 1, 800),
        make_net_payroll_request(12, 1, 801),
        make_net_payroll_request(13, 2, 100),
        make_net_payroll_request(14, 1, 10**12),
        call("add_tax_slab", slab_id=4, company_id=1, min_income=1050, tax_rate=20),
        call("delete_employee", employee_id=1, company_id=2),
        call("update_contract_salary", employee_id=3, company_id=1),
        call("delete_payroll", payroll_id=4, company_id=2),
    ],
}

EXPECTED_ON_CLEAN = {
    "contract_salaries": [
        (1, 1, 1000, 1, 1100, "OK"),
        (2, 1, 1000, 2, 1000, "OK"),
        (3, 2, 1000, None, None, "NO_ACTIVE_CONTRACT"),
    ],
    "ledger_month_totals": [
        (1, 2024, 1, 200, 50, 70),
        (1, 2024, 2, 0, 7, 0),
        (2, 2024, 1, 0, 0, 5),
    ],
    # Recalculated monthly net pay: Ada 1300 - 520 - 70 + 50 and 1100 - 495 + 7; Bo 1000 - 250.
    "back_pay": [
        (1, 2, 0, -700, -325, -268),
        (2, 1, 0, -0.5, 250, -250.51),
        (3, 0, 1, 0, 0, 0),
    ],
    "income_tax_lookup": [
        (1, "global", 2, 30, 330),
        (2, "global", 2, 30, 600),
        (3, "none", None, None, None),
        (4, "tenant", 3, 20, 100),
    ],
    "statutory_contributions": [
        (1, 2024, 1, 1, 0.1, 1100, 110),
        (1, 2024, 2, 2, 0.15, 3000.5, 450.08),
        (2, 2024, 1, 1, 0.1, 500, 50),
    ],
    "statutory_rates_in_force": [
        (1, 2024, 1, "Pension", 1, 0.1, 0, 0),
        (1, 2024, 2, "Pension", 2, 0.05, 1, 0.1),
        (2, 2024, 1, "Pension", 1, 0.1, 0, 0),
    ],
    # The new slab reduces Ada's tax from 495 to 385. Bo's stays at 250.
    "rule_change_impact": [(1, 2, 0, 745, 635, 0, 1)],
    # A gross salary of 1100 nets 660, whereas 1000 would net 800.
    "tax_cliff_losses": [(1, 1100, 1000, 140)],
    "net_to_gross": [
        (4, 800, 1000, 1),
        (5, 801, 1335, 2),
        (6, 100, 142.86, 3),
        (7, 10**12, None, None),
    ],
    "unmatched_requests": [
        (9, "delete_employee", 2, -20004),
        (10, "update_contract_salary", 1, -20002),
    ],
    "employee_roster": [
        (1, 1, 1, None, None, "Ada", "x", "Sales", "Clerk", 1),
        (1, 3, 2, None, None, "Ada", "x", "Sales", "Clerk", 2),
        (1, 2, 3, None, None, "Bo", "x", "Sales", "Clerk", 1),
    ],
    "monthly_payroll_report": [(3, 3, "Bo x", 1000.5, 0, 1000.51, None)],
    "pay_item_breakdown": [
        (1, 2024, 1, "Ada x", 50, 200, 0, 70),
        (1, 2024, 2, "Ada x", 0, 0, 7, 0),
        (2, 2024, 1, "Bo x", 0, 0, 0, 5),
        (2, 2024, 2, "Bo x", 0, 0, 0, 0),
        (3, 2024, 1, "Cy x", 0, 0, 0, 0),
        (3, 2024, 2, "Cy x", 0, 0, 0, 0),
    ],
    "activity_counts": [
        *(
            ("employee", employee_id, row_count)
            for employee_id, row_count in enumerate((2, 2, 0), 1)
        ),
        *(
            ("payroll", payroll_id, row_count)
            for payroll_id, row_count in enumerate((2, 0, 0, 0), 1)
        ),
    ],
    "year_to_date_earnings": [
        (1, 2024, 1, 1100, 440, 640, 1100, 440, 640),
        (1, 2024, 2, 2000, 900, 1000, 3100, 1340, 1640),
        (2, 2024, 2, 1000.5, 0, 1000.51, 1000.5, 0, 1000.51),
        (3, 2024, 1, 500, 150, 350, 500, 150, 350),
    ],
    "department_costs": [
        (1, 2024, 1, 1, "Sales", 1, 1100, 20, 3),
        (1, 2024, 2, 1, "Sales", 2, 3000.5, 19, 0),
        (2, 2024, 1, 1, "Sales", 1, 500, 0, 0),
    ],
    # Ada's second deduction duplicates the date and type of the first.
    "deduction_remittance": [(1, 5, 2024, 1, "Loan", 2, 2, 35)],
    "headcount_movement": [
        (1, 2024, 1, 1, 0, 0),
        (1, 2024, 2, 2, 1, 1),
        (2, 2024, 1, 1, 1, 0),
        (2, 2024, 2, 1, 0, 1),
    ],
    "reconcile_payrolls": [(2, 1, 1000, 1107, -107)],
    "missing_payrolls": [
        (2, 2024, 2, "NO_ATTENDANCE", 3, 1),
        (2, 2024, 3, "NOT_PAID", 3, 2),
        (3, 2024, 1, "NO_ATTENDANCE", 4, 1),
    ],
    "payroll_contract_match": [(1, 1, 1, 1), (2, 2, 3, 2), (3, 1, 2, 1), (4, 1, 4, 1)],
    "pay_variance_review": [(2, 1, 2024, 2, 640, 1000, 360)],
    "check_active_contracts": [(1, 1, 2, 2, "SEVERAL"), (3, 2, 0, 1, "NONE")],
}

DIRTY_TABLES = {
    "companies": table(
        "tax_number tax_office", ("7", "North"), ("7", "South"), (None,), (None,)
    ),
    "tenant_definitions": table(
        "kind is_taxable",
        ("department",),
        ("job_title",),
        ("allowance_type", 5),
        ("department",),
    ),
    "employees": table(
        "fk_company_id national_id first_name birth_date fk_department_id",
        (1, "12345678901", "Ada", None, 1),
        (2, "12345678901", "Eve", make_timestamp(1), 1),
        (2, "123", " EVE ", make_timestamp(1), 2),
        (1, "00000000000", "Bo", None, 4),
        (3, "00000000000", "Bo", None, 4),
        fk_job_title_id=2,
    ),
    "tax_slabs": table(
        "fk_company_id min_income max_income tax_rate",
        (None, 0, 100, 1),
        (None, "100.01", 500, 1),
        (None, 200, 300, -1),
        (None, 501, None, 1),
        (1, 10, 20, 1),
        (1, 9, 8, 1),
    ),
    "attendance_records": table(
        "fk_employee_id record_month worked_days", (1, 13, 31), (1, 13, 32), (9, 12, 0)
    ),
    "payroll_summary": [{}, {}],
    "payroll_logs": table(
        "log_id fk_payroll_id action_type action_timestamp",
        (1, 1, "INSERT a", make_timestamp(1)),
        (1, 1, "INSERT a", make_timestamp(1)),
        (2, 1, "DELETE b", None),
        (3, 2, "DELETE c", make_timestamp(1)),
        (4, 8, "UPDATE d", make_timestamp(1)),
        (5, 9, "DELETE e", make_timestamp(1)),
    ),
    "tenant_requests": [
        call("add_company", company_id=1, entry_name=""),
        call("add_department", company_id=1, entry_name="é" * 101),
        call("update_contract_salary", salary_multiplier="9.99995"),
        call("update_contract_salary", salary_multiplier="9.99994"),
    ],
}

EXPECTED_ON_DIRTY = {
    "person_clusters": [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
    ],
    "check_primary_keys": [
        ("companies", 1, "REPEATED_ID", 1, 1),
        ("payroll_logs", 1, "REPEATED_ID", 2, 0),
        ("tenant_definitions", None, "NULL_ID", 0, 1),
    ],
    "check_foreign_keys": [
        ("attendance_records", 3, "fk_employee_id", 9),
        ("employees", 3, "fk_department_id", 2),
    ],
    "check_required_columns": [
        (1, "add_company", "entry_name"),
        (2, "add_department", "definition_id"),
    ],
    "check_value_limits": [
        (2, "add_department", "entry_name", "TOO_LONG"),
        (3, "update_contract_salary", "salary_multiplier", "TOO_LARGE"),
    ],
    "check_delete_restrictions": [
        ("companies", 2, "employees", 2),
        ("tenant_definitions", 4, "employees", 2),
    ],
    "check_domains": [
        ("attendance_records", 1, "record_month"),
        ("attendance_records", 2, "record_month"),
        ("attendance_records", 2, "worked_days"),
        ("employees", 3, "national_id"),
        ("tax_slabs", 3, "tax_rate"),
        ("tenant_definitions", 3, "is_taxable"),
    ],
    "check_functional_dependencies": [
        ("tax_office", 1, 1, 2, False),
        ("person", 5, 0, 0, True),
        ("department_tenant", 3, 2, 4, False),
        ("attendance", 2, 1, 2, False),
        ("payroll", 1, 0, 0, True),
    ],
    "check_tax_slabs": [
        (3, None, "OVERLAP", 200, 300),
        (4, None, "GAP", 500.01, 500.99),
        (5, 1, "GAP", 0, 9.99),
        (6, 1, "INVERTED", None, None),
    ],
    "check_audit_completeness": [
        (2, "NO_INSERT_LOG", 1),
        (2, "DELETED_BUT_STORED", 1),
        (8, "GONE_WITHOUT_DELETE", 1),
    ],
}

EXPECTED = {
    **{(job, "tidy"): rows for job, rows in EXPECTED_ON_CLEAN.items()},
    **{(job, "faulty"): rows for job, rows in EXPECTED_ON_DIRTY.items()},
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    data_dirs = {
        "tidy": write_dataset(base_dir / "tidy", **CLEAN_TABLES),
        "faulty": write_dataset(base_dir / "faulty", **DIRTY_TABLES),
    }
    with ConcurrentJobRunner(spark, data_dirs, base_dir) as runner:
        runner.start(EXPECTED)
        yield runner


@pytest.mark.parametrize(("job", "data"), EXPECTED)
def test_result_matches_hand_calculated_rows(worked, job, data):
    actual = [tuple(row.values()) for row in worked(job, data).rows]
    expected = [
        tuple(
            Decimal(str(value)) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[job, data]
    ]
    assert set(actual) == set(expected) and len(actual) == len(expected)
