"""Test that reports and integrity checks keep partition sizes bounded as their input grows."""

import re
from datetime import datetime

import pytest

from tests.support.data import collect_sorted_tuples
from wagemill.operators import reports
from wagemill.operators.integrity import find_primary_key_violations
from wagemill.relational import parts
from wagemill.relational.ordered import get_max_group_size
from wagemill.sources.dataset import Dataset

PART_ROWS = 100


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", PART_ROWS)
    monkeypatch.setattr(parts, "HOT_ROWS", PART_ROWS)


def max_partition_size(df) -> int:
    return get_max_group_size(
        df.selectExpr("*", "spark_partition_id() AS task"), ["task"]
    )


def test_preaggregates_only_hot_keys_including_null(spark):
    key_expr = "CASE WHEN id < 500 THEN NULL WHEN id < 1000 THEN 1 ELSE 2 END AS key"
    skewed_df = spark.range(1002).selectExpr(key_expr, "3L AS amount")
    result_df = parts.preaggregate_hot_keys(skewed_df, ["key"], "amount")
    assert collect_sorted_tuples(result_df) == [(1, 1500), (2, 3), (2, 3), (None, 1500)]


def test_pay_item_aggregation_has_bounded_partition_size(make_dataset):
    ids = range(1, 301)
    january = datetime(2024, 1, 5)
    february = datetime(2024, 2, 5)
    meal_allowances = [
        {"fk_employee_id": n, "amount": n, "payment_date": january} for n in ids
    ]
    tables = make_dataset(
        tenant_definitions=[{"kind": "allowance_type", "is_taxable": 0}],
        employees=[{} for _ in ids],
        employee_allowances=meal_allowances + meal_allowances[:1] * 500,
        employee_deductions=[
            {"fk_employee_id": n, "deduction_date": february} for n in ids
        ],
    )
    breakdown_df = reports.pay_item_breakdown(tables)
    assert collect_sorted_tuples(
        breakdown_df, "employee_id", "period_month", "meal_total", "deduction_total"
    ) == [row for n in ids for row in [(n, 1, 501 if n == 1 else n, 0), (n, 2, 0, 1)]]
    assert dict(breakdown_df.dtypes)["meal_total"] == "decimal(25,2)"
    assert max_partition_size(breakdown_df) <= PART_ROWS


def test_primary_key_check_has_bounded_partition_size(make_dataset):
    ids = range(1, 401)
    hire_request = {"request_seq": 1, "request_type": "add_employee", "employee_id": 1}
    tables = make_dataset(
        employees=[{}, {}],
        payroll_logs=[{"log_id": n} for n in [*ids, *ids, *[None] * 500]],
        tenant_requests=[hire_request, hire_request],
    )
    violations_df = find_primary_key_violations(tables, tables.feed)
    assert collect_sorted_tuples(violations_df) == [
        ("employees", 1, "REPEATED_ID", 1, 1),
        *(("payroll_logs", n, "REPEATED_ID", 2, 0) for n in ids),
        ("payroll_logs", None, "NULL_ID", 500, 0),
    ]
    assert max_partition_size(violations_df) <= PART_ROWS


@pytest.mark.parametrize("copies", [1, 500])
def test_payslip_lines_are_shuffled_only_when_employee_key_is_skewed(
    make_dataset, capsys, copies
):
    may_period = {"period_year": 2026, "period_month": 5}
    invalid_period = {"period_year": 2025, "period_month": 17}
    tables = make_dataset(
        tenant_definitions=[{"kind": "allowance_type", "entry_name": "Meal"}],
        employees=[{}, {}],
        employee_allowances=[{"amount": 2}] * copies,
        employee_deductions=[{"amount": 3}, {"deduction_date": None}],
        payroll_summary=[
            invalid_period,
            {**may_period, "fk_employee_id": 2},
            *[may_period] * copies,
        ],
    )
    session = tables.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    payslips_df = reports.payslips(Dataset(session, tables.folder))
    payslips_df.explain("formatted")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\n(Input .*)", capsys.readouterr().out)
    )
    assert ("lines" in shuffle_inputs) == (copies > PART_ROWS)

    expected_lines = [
        {"kind": "allowance", "type_id": 1, "type_name": "Meal", "amount": 2 * copies},
        {"kind": "deduction", "type_id": 1, "type_name": None, "amount": 3},
    ]
    rows_with_lines = [(3 + n, expected_lines) for n in range(copies)]
    assert collect_sorted_tuples(payslips_df, "payroll_id", "pay_lines") == [
        (1, []),
        (2, []),
        *rows_with_lines,
    ]
