"""End-to-end scenarios for four tenants, from onboarding to month-end payroll close.

Expected values are calculated by hand. All people, logins and numbers are synthetic.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.data import (
    DEFAULT_TIMESTAMP,
    collect_dicts,
    collect_sorted_tuples,
    write_dataset,
)
from wagemill.change import RequestsRejected
from wagemill.operators import (
    duplicates,
    entry,
    erasure,
    links,
    pay_run,
    purges,
    reports,
    updates,
)
from wagemill.operators.audit import DELETED, INSERT_ACTION, UPDATE_ACTION
from wagemill.operators.definitions import STANDARD_DEPARTMENTS, STANDARD_JOB_TITLES
from wagemill.operators.gross_to_net import compute_payslip_breakdown
from wagemill.operators.requests import build_feed
from wagemill.plans.loading import entry_load
from wagemill.sources.dataset import Dataset, publish

SLABS = [(0, 70000, 15), (70001, 150000, 20), (150001, 370000, 27), (370001, None, 35)]


def tenant_requests(company_id: int):
    def make_add_request(entity: str, **fields) -> dict:
        return {"request_type": f"add_{entity}", "company_id": company_id, **fields}

    def generate_hire_requests(
        employee_id: int,
        department_id: int,
        title_id: int,
        name: str,
        contract_id: int,
        multiplier,
    ):
        person = {
            "first_name": name,
            "last_name": f"Surname{employee_id}",
            "national_id": f"1{employee_id:010d}",
        }
        yield make_add_request(
            "employee",
            employee_id=employee_id,
            department_id=department_id,
            job_title_id=title_id,
            **person,
        )
        yield make_add_request(
            "contract",
            contract_id=contract_id,
            employee_id=employee_id,
            salary_multiplier=multiplier,
        )

    board_id = company_id
    ceo_title_id = 10 + company_id
    user_id = 20 + company_id
    first_department_id = 90 + 10 * company_id
    first_title_id = 190 + 10 * company_id
    yield make_add_request(
        "company",
        entry_name=f"Company{company_id}",
        email=f"admin{company_id}@example.com",
    )
    yield make_add_request(
        "user",
        definition_id=user_id,
        entry_name=f"admin{company_id}",
        user_role="Admin",
    )
    yield make_add_request(
        "department", definition_id=board_id, entry_name="Executive Board"
    )
    yield make_add_request(
        "job_title",
        definition_id=ceo_title_id,
        entry_name="CEO",
        min_base_salary=500000,
    )
    for definition_id, name in enumerate(STANDARD_DEPARTMENTS, first_department_id):
        yield make_add_request(
            "department", definition_id=definition_id, entry_name=name
        )
    for definition_id, (name, salary) in enumerate(
        STANDARD_JOB_TITLES.items(), first_title_id
    ):
        yield make_add_request(
            "job_title",
            definition_id=definition_id,
            entry_name=name,
            min_base_salary=salary,
        )
    yield from generate_hire_requests(
        company_id, board_id, ceo_title_id, f"Chief{company_id}", company_id, 1
    )
    for i, employee_id in enumerate(
        range(270 + 30 * company_id, 300 + 30 * company_id), 1
    ):
        assignment = first_department_id + i % 3, first_title_id + i % 6
        yield from generate_hire_requests(
            employee_id,
            *assignment,
            f"Person{employee_id}",
            employee_id + 100,
            f"1.{i % 3}",
        )


def generate_rule_requests():
    def make_add_request(entity: str, **fields) -> dict:
        return {
            "request_type": f"add_{entity}",
            "company_id": 1,
            "entry_name": entity,
            **fields,
        }

    for slab_id, (low, high, percent) in enumerate(SLABS, 6001):
        yield make_add_request(
            "tax_slab",
            slab_id=slab_id,
            min_income=low,
            max_income=high,
            tax_rate=percent,
        )
    for param_id, (name, rate) in enumerate(
        {"social security": "0.14", "unemployment": "0.01"}.items(), 5001
    ):
        rate_fields = {
            "entry_name": name,
            "rate": rate,
            "effective_date": datetime(2026, 1, 1),
        }
        yield make_add_request("statutory_parameter", param_id=param_id, **rate_fields)
    yield make_add_request(
        "allowance_type", definition_id=1001, entry_name="meal", is_taxable=0
    )
    yield make_add_request("allowance_type", definition_id=1002, entry_name="bonus")
    yield make_add_request("deduction_type", definition_id=2001)


def make_payroll_request(
    employee_id, payroll_id, days, overtime, meal, bonus, deduction, month=5
) -> dict:
    return {
        "request_type": "run_payroll",
        **{"company_id": 1, "employee_id": employee_id, "payroll_id": payroll_id},
        **{
            "period_year": 2026,
            "period_month": month,
            "worked_days": days,
            "overtime_hours": overtime,
        },
        **{"meal_amount": meal, "bonus_amount": bonus, "deduction_amount": deduction},
        **{"meal_type_id": 1001, "bonus_type_id": 1002, "deduction_type_id": 2001},
    }


MAY_PAYROLL_REQUESTS = [
    make_payroll_request(301, 7001, 22, 0, 3000, 8000, 2000),
    make_payroll_request(305, 7002, 22, 10, 3000, 10000, 0),
    make_payroll_request(310, 7003, 20, 5, 2500, 2000, 500),
]


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory) -> Dataset:
    base_dir = tmp_path_factory.mktemp("seed")
    feed = [
        *(
            request
            for company_id in range(1, 5)
            for request in tenant_requests(company_id)
        ),
        *generate_rule_requests(),
    ]
    data_dir = write_dataset(base_dir / "empty", tenant_requests=feed)
    request_types = *entry.ONBOARDING_TYPES, *entry.PAY_RULE_TYPES
    entry_load(spark, data_dir, request_types, str(base_dir / "seeded"), strict=True)
    return Dataset(spark, str(base_dir / "seeded"))


@pytest.fixture
def feed_of(make_dataset):
    return lambda *requests: make_dataset(tenant_requests=requests).feed


def test_every_hire_has_an_empty_attendance_record(seed):
    assert seed["employees"].count() == seed["employee_contracts"].count() == 124
    records = collect_sorted_tuples(
        seed["attendance_records"], "attendance_id", "record_month", "worked_days"
    )
    assert records == [(attendance_id, 5, 0) for attendance_id in range(10000, 10124)]


def test_payslip_breakdown_matches_expected_amounts(seed, feed_of):
    columns = (
        "employee_id",
        "contract_salary",
        "gross_salary",
        "income_tax",
        "contribution",
        "net_salary",
    )
    assert collect_sorted_tuples(
        compute_payslip_breakdown(seed, feed_of(*MAY_PAYROLL_REQUESTS)), *columns
    ) == [
        (301, 102000, 110000, 22000, 16500, 72500),
        (305, 120000, 130000, 26000, 19500, 87500),
        (310, 48000, 50000, 7500, 7500, 37000),
    ]


def test_close_months_commits_valid_month_and_rolls_back_invalid_month(seed, feed_of):
    june_requests = [
        make_payroll_request(employee_id, 7004 + employee_id, 20, 0, 1, 1, 1, month=6)
        for employee_id in (301, 999)
    ]
    change = pay_run.close_months(seed, feed_of(*MAY_PAYROLL_REQUESTS, *june_requests))
    published = publish(change, seed, None, "close")

    assert collect_sorted_tuples(
        change.result, "period_month", "outcome", "first_error", "net_total"
    ) == [
        (5, "COMMITTED", None, 197000),
        (6, "ROLLED_BACK", "UNKNOWN_EMPLOYEE", 0),
    ]
    assert collect_sorted_tuples(published.report("rejects"), "outcome") == [
        ("ROLLED_BACK",),
        ("UNKNOWN_EMPLOYEE",),
    ]
    assert collect_sorted_tuples(published.report("register")) == [
        (7001, 301, "Person301 Surname301", "5/2026", 110000, 38500, 72500, "PAID"),
        (7002, 305, "Person305 Surname305", "5/2026", 130000, 45500, 87500, "PAID"),
        (7003, 310, "Person310 Surname310", "5/2026", 50000, 15000, 37000, "PAID"),
    ]
    expected_logs = [
        (1000 + i, 7001 + i, INSERT_ACTION, "2026-05-01 09:00:00", 1) for i in range(3)
    ]
    assert collect_sorted_tuples(published.report("audit_trail")) == expected_logs
    pay_items = collect_sorted_tuples(
        published.report("pay_items"),
        "employee_id",
        "meal_total",
        "bonus_total",
        "deduction_total",
    )
    assert pay_items == [
        (301, 3000, 8000, 2000),
        (305, 3000, 10000, 0),
        (310, 2500, 2000, 500),
    ]

    allowances = collect_sorted_tuples(
        published["employee_allowances"], "emp_allowance_id", "amount"
    )
    assert allowances == list(enumerate([3000, 8000, 3000, 10000, 2500, 2000], 8001))
    deductions = collect_sorted_tuples(
        published["employee_deductions"], "emp_deduction_id", "fk_employee_id"
    )
    assert deductions == [(9001, 301), (9002, 310)]
    assert [
        published[name].count()
        for name in ("attendance_records", "payroll_summary", "payroll_logs")
    ] == [124, 3, 3]

    assert reports.get_company_payrolls(published, 1, 2026, 5).count() == 3
    assert collect_sorted_tuples(
        reports.get_company_payrolls(published, 1, 2026, 5, 305), "payroll_id"
    ) == [(7002,)]
    assert reports.get_company_payrolls(published, 2, 2026, 5).count() == 0

    resubmitted = pay_run.validate_payroll_runs(
        published, feed_of(*MAY_PAYROLL_REQUESTS)
    )
    assert (
        collect_sorted_tuples(resubmitted.rows, "outcome")
        == [("DUPLICATE_PERIOD",)] * 3
    )


def test_payroll_is_logged_when_added_amended_and_purged(spark, seed):
    def build_single_request_feed(request_type: str, columns_sql: str):
        return build_feed(
            spark.sql(f"SELECT 9999 AS payroll_id, {columns_sql}"),
            request_type,
            DEFAULT_TIMESTAMP,
        )

    amounts_sql = "120000 AS gross_salary, 95000 AS net_salary, 25000 AS total_tax"
    keys_sql = (
        "300 AS employee_id, 1 AS company_id, 2026 AS period_year, 5 AS period_month"
    )
    tables = entry.add_payrolls(
        seed, build_single_request_feed("add_payroll", f"{keys_sql}, {amounts_sql}")
    ).applied_to(seed)
    amendment = build_single_request_feed("amend_payroll", "100000 AS net_salary")
    tables = updates.amend_payrolls(tables, amendment).applied_to(tables)
    assert collect_sorted_tuples(
        tables["payroll_summary"], "gross_salary", "net_salary"
    ) == [(120000, 100000)]

    tables = purges.purge_rows(tables, "payroll_summary", ids=[9999]).applied_to(tables)
    assert tables["payroll_summary"].isEmpty()
    logs = collect_sorted_tuples(tables["payroll_logs"], "log_id", "action_type")
    assert logs == [(1000, INSERT_ACTION), (1001, UPDATE_ACTION), (1002, DELETED)]


def test_job_update_allows_cross_tenant_department(seed, feed_of):
    ceo_keys = {"employee_id": 1, "company_id": 1}
    job_update = {
        "request_type": "update_employee_job",
        "department_id": 2,
        "job_title_id": 12,
    }
    salary_terms = {"salary_multiplier": "1.5", "additional_fixed_salary": 10000}
    feed = feed_of(
        {**ceo_keys, **job_update},
        {**ceo_keys, "request_type": "update_contract_salary", **salary_terms},
    )
    change = updates.promote_and_raise(seed, feed)
    published = publish(change, seed, None, "promotion")

    assert collect_sorted_tuples(change.result, "old_salary", "new_salary") == [
        (500000, 760000)
    ]
    assert reports.company_roster(published, 1).count() == 31
    cross_tenant_links = collect_sorted_tuples(
        links.find_cross_tenant_links(published), "row_id", "column_name"
    )
    assert cross_tenant_links == [(1, "fk_department_id"), (1, "fk_job_title_id")]


def test_only_owning_tenant_can_erase_employee(seed, feed_of):
    requests = [
        {"request_type": "delete_employee", "employee_id": 300, "company_id": c}
        for c in (2, 1)
    ]
    change = erasure.erase_employees(seed, feed_of(*requests))
    for name in ("employees", "employee_contracts", "attendance_records"):
        assert change.applied_to(seed)[name].count() == 123
    with pytest.raises(RequestsRejected) as exc_info:
        change.raise_on_rejects()
    assert (exc_info.value.request_seq, exc_info.value.error_code) == (1, -20004)


def test_roster_is_sorted_by_name_and_can_be_filtered(seed):
    rows = collect_dicts(reports.company_roster(seed, 1))
    assert [row["first_name"] for row in rows] == [
        "Chief1",
        *(f"Person{n}" for n in range(300, 330)),
    ]
    assert rows[1]["salary_multiplier"] == Decimal("1.1")
    filtered = collect_sorted_tuples(
        reports.company_roster(seed, 1, 100, 200), "employee_code"
    )
    assert filtered == [
        (f"EMP{employee_id}",) for employee_id in (305, 311, 317, 323, 329)
    ]
    assert reports.company_roster(seed, 1, department_id=0).isEmpty()


def test_deduplication_removes_no_rows_from_clean_dataset(seed):
    counts = collect_dicts(duplicates.remove_all_duplicates(seed).result)
    assert len(counts) == 15
    assert all(
        row["rows_after"] == row["rows_before"] and row["error_code"] is None
        for row in counts
    )
