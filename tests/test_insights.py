"""Test approximations against exact results, and models on holdout data and injected anomalies."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support.data import connect_duckdb, collect_dicts, collect_sorted_tuples
from wagemill.models.amendments import amendment_risk
from wagemill.models.anomalies import compute_anomaly_scores
from wagemill.models.cost_forecast import forecast_costs
from wagemill.models.pay_equity import fit_multipliers, solve_linear_system
from wagemill.operators.people import distinct_people_paid
from wagemill.operators.rollups import PERCENTILES, pay_percentiles
from wagemill.plans.shared_sql import VALID_PERIOD
from wagemill.sources.dataset import Dataset

MONTH = "period_year * 12 + period_month"
LATEST_MONTH = f"(SELECT max({MONTH}) FROM payroll_summary WHERE {VALID_PERIOD})"


@pytest.fixture(scope="module")
def large(spark, sample_dir) -> Dataset:
    return Dataset(spark, str(sample_dir / "sf0.1"))


@pytest.fixture(params=["large", "tangled"])
def dataset(request, spark, large, runs) -> Dataset:
    return (
        large if request.param == "large" else Dataset(spark, runs.data_dirs["tangled"])
    )


def run_query(dataset: Dataset, sql: str) -> list[tuple]:
    return connect_duckdb(dataset.folder).sql(sql).fetchall()


def test_percentiles_are_input_values_within_half_percent_rank_error(dataset):
    groups = defaultdict(list)
    for company, year, gross in run_query(
        dataset, "SELECT fk_company_id, period_year, gross_salary FROM payroll_summary"
    ):
        groups[company, year].append(gross)
        groups[None, year].append(gross)
    rows = collect_dicts(pay_percentiles(dataset))
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(groups[row["company_id"], row["period_year"]])
        assert row["payrolls"] == len(amounts)
        for name, quantile in PERCENTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(amounts)))
            assert (
                row[name]
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )


def test_distinct_people_estimate_is_within_five_percent(dataset):
    expected = run_query(
        dataset,
        f"""SELECT period_year, period_month, count(*), count(DISTINCT national_id)
        FROM payroll_summary JOIN employees ON employee_id = fk_employee_id
        WHERE national_id IS NOT NULL AND {VALID_PERIOD}
        GROUP BY ROLLUP (period_year, period_month) ORDER BY ALL""",
    )
    actual = collect_sorted_tuples(
        distinct_people_paid(dataset),
        "period_year",
        "period_month",
        "payrolls",
        "people",
        "grain",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (year, month, _, estimate, grain), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        assert grain == (
            "all" if year is None else "year" if month is None else "month"
        )


def test_distinct_people_estimate_ignores_duplicates_and_row_order(large):
    payrolls_df = large["payroll_summary"]
    duplicated = {
        **large,
        "payroll_summary": payrolls_df.union(payrolls_df).repartition(5),
    }
    columns = "period_year", "period_month", "people"
    assert collect_sorted_tuples(
        distinct_people_paid(duplicated), *columns
    ) == collect_sorted_tuples(distinct_people_paid(large), *columns)


def test_forecast_beats_previous_month_baseline_without_target_leakage(large):
    costs_sql = f"""SELECT fk_company_id, count(DISTINCT {MONTH}) FILTER ({MONTH} < {LATEST_MONTH}),
            coalesce(sum(gross_salary) FILTER ({MONTH} = {LATEST_MONTH}), 0),
            sum(gross_salary) FILTER ({MONTH} = {LATEST_MONTH} - 1) AS previous
        FROM payroll_summary WHERE {VALID_PERIOD}
        GROUP BY 1 HAVING previous IS NOT NULL ORDER BY 1"""
    expected = run_query(large, costs_sql)
    forecasts = collect_sorted_tuples(forecast_costs(large))
    assert [row[:3] for row in forecasts] == [row[:3] for row in expected]
    error = sum(abs(float(actual) - forecast) for *_, actual, forecast in forecasts)
    assert error < 0.8 * float(
        sum(abs(actual - previous) for *_, actual, previous in expected)
    )

    ((latest_month,),) = run_query(large, LATEST_MONTH)
    masked_gross = expr(f"if({MONTH} = {latest_month}, 1, gross_salary)")
    masked_tables = {
        "payroll_summary": large["payroll_summary"].withColumn(
            "gross_salary", masked_gross
        )
    }
    assert [row[3] for row in collect_sorted_tuples(forecast_costs(masked_tables))] == [
        row[3] for row in forecasts
    ]


@pytest.fixture(scope="module")
def backtests(large):
    """Return forecasts keyed by cutoff month, for February through September 2024."""

    def run_backtest(month: int) -> list[tuple]:
        cutoff_filter = f"(period_year, period_month) <= (2024, {month})"
        payrolls_df = large["payroll_summary"].filter(cutoff_filter)
        return collect_sorted_tuples(forecast_costs({"payroll_summary": payrolls_df}))

    with ThreadPoolExecutor(3) as pool:
        return dict(zip(range(2, 10), pool.map(run_backtest, range(2, 10))))


@pytest.mark.parametrize("month", range(2, 10))
def test_forecast_beats_previous_month_baseline_in_every_backtest(
    large, backtests, month
):
    costs_sql = "SELECT fk_company_id, sum(gross_salary) FROM payroll_summary WHERE period_year = 2024"
    baseline = dict(
        run_query(large, f"{costs_sql} AND period_month = {month - 1} GROUP BY 1")
    )
    error = sum(
        abs(float(actual) - forecast) for *_, actual, forecast in backtests[month]
    )
    assert error < sum(
        abs(actual - baseline[tenant]) for tenant, _, actual, _ in backtests[month]
    )


def test_forecast_equals_previous_cost_with_one_month_of_history(make_dataset):
    payrolls = [
        {
            "fk_company_id": company,
            "period_year": 2024,
            "period_month": month,
            "gross_salary": gross,
        }
        for company, month, gross in [
            (1, 1, 100),
            (2, 1, 0),
            (3, 1, -5),
            (1, 2, 900),
            (1, 13, 7),
        ]
    ]
    forecasts = collect_sorted_tuples(
        forecast_costs(make_dataset(payroll_summary=payrolls))
    )
    assert forecasts == [(1, 1, 900, 100), (2, 1, 0, 0), (3, 1, 0, -5)]


def test_amendment_risk_ranks_latest_month_without_label_leakage(large):
    labels = run_query(
        large,
        f"""SELECT payroll_id,
            payroll_id IN (SELECT fk_payroll_id FROM payroll_logs WHERE action_type LIKE 'UPDATE%')
        FROM payroll_summary WHERE {VALID_PERIOD} AND {MONTH} = {LATEST_MONTH} ORDER BY 1""",
    )
    risk_df = amendment_risk(large)
    scored_rows = collect_sorted_tuples(risk_df)
    assert [row[:2] for row in scored_rows] == labels

    _, amended, risk = map(pd.Series, zip(*scored_rows))
    roc_auc = (risk.rank()[amended].mean() - (amended.sum() + 1) / 2) / (~amended).sum()
    assert risk.between(0, 1).all() and roc_auc > 0.7

    holdout_ids_df = risk_df.selectExpr("payroll_id AS fk_payroll_id")
    masked_tables = {
        **large,
        "payroll_logs": large["payroll_logs"].join(
            holdout_ids_df, "fk_payroll_id", "left_anti"
        ),
    }
    assert [
        row[2] for row in collect_sorted_tuples(amendment_risk(masked_tables))
    ] == list(risk)


def test_amendment_risk_is_low_but_not_null_without_positive_labels(make_dataset):
    payrolls = [{"period_year": 2024, "period_month": month} for month in (1, 1, 2)]
    assert collect_sorted_tuples(
        amendment_risk(make_dataset(payroll_summary=payrolls))
    ) == [(3, False, 0.25)]


def test_pay_equity_coefficients_match_numpy_least_squares(dataset):
    observations_sql = """
        SELECT 1, ((SELECT max(hire_date) FROM employees)::DATE - hire_date::DATE) / 365.25,
            (hire_date::DATE - birth_date::DATE) / 365.25, coalesce(children_count, 0),
            coalesce(lower(trim(marital_status)) = 'married', false)::INT, salary_multiplier
        FROM employees JOIN employee_contracts ON fk_employee_id = employee_id AND is_active = 1
        QUALIFY contract_id = min(contract_id) OVER (PARTITION BY employee_id)
            AND birth_date IS NOT NULL AND salary_multiplier IS NOT NULL"""
    matrix = np.array(run_query(dataset, observations_sql), dtype=float)
    expected, *_ = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])
    rows = collect_dicts(fit_multipliers(dataset))
    assert [row["term"] for row in rows] == [
        "intercept",
        "tenure",
        "age_at_hire",
        "children",
        "married",
    ]
    assert [row["coefficient"] for row in rows] == pytest.approx(expected, rel=1e-8)
    assert {row["observations"] for row in rows} == {len(matrix)}


def test_solver_returns_none_only_for_singular_system():
    assert solve_linear_system([[0, 2, 4], [3, 1, 5]]) == [1, 2]
    assert solve_linear_system([[1, 2, 3], [2, 4, 6]]) is None


def test_flags_injected_anomalies_but_not_normal_variation(make_dataset):
    def make_payslip(employee: int, month: int) -> dict:
        gross = (
            500_000
            if (employee, month) == (1, 4)
            else 5000 + 100 * month + 600 * (month % 3 == 0)
        )
        period = {"period_year": 2024, "period_month": month}
        return {
            "fk_employee_id": employee,
            **period,
            "gross_salary": gross,
            "net_salary": 3500,
        }

    meal_allowances = [
        {
            "fk_employee_id": 2,
            "amount": 30_000 if month == 7 else 300,
            "payment_date": datetime(2024, month, 9),
        }
        for month in range(1, 10)
    ]
    dataset = make_dataset(
        employees=[{"hire_date": datetime(2024, month, 20)} for month in (1, 1, 2)],
        payroll_summary=[
            make_payslip(9, 1),
            *(make_payslip(e, month) for e in (1, 2, 3) for month in range(1, 10)),
        ],
        employee_allowances=meal_allowances,
        attendance_records=[
            {
                "fk_employee_id": 3,
                "record_year": 2024,
                "record_month": 5,
                "overtime_hours": 400,
            }
        ],
    )
    scores_df = compute_anomaly_scores(dataset)
    assert scores_df.filter("score >= 0").count() == 28
    assert collect_sorted_tuples(
        scores_df.dropna(), "employee_id", "period_month", "alert"
    ) == [
        (1, 4, "UNUSUAL_AMOUNT"),
        (2, 7, "UNUSUAL_AMOUNT"),
        (3, 1, "PAID_BEFORE_HIRE"),
        (3, 5, "UNUSUAL_AMOUNT"),
        (9, 1, "UNKNOWN_EMPLOYEE"),
    ]
    outliers = collect_sorted_tuples(
        scores_df.filter("alert = 'UNUSUAL_AMOUNT'"), "measure", "observed"
    )
    assert outliers == [("allowances", 30_000), ("gross", 500_000), ("overtime", 400)]


def test_flags_early_anomalies_and_scores_do_not_depend_on_later_months(make_dataset):
    def make_payslip(employee: int, month: int, gross: int = 5000) -> dict:
        period = {"period_year": 2024, "period_month": month}
        return {
            "fk_employee_id": employee,
            **period,
            "gross_salary": gross,
            "net_salary": 3500,
        }

    early_rows = [
        make_payslip(1, 1),
        make_payslip(2, 1, 500_000),
        make_payslip(3, 1, 6000),
        make_payslip(4, 1, 4000),
    ]
    early_rows += [
        make_payslip(1, 2, 500_000),
        make_payslip(2, 2),
        make_payslip(3, 2, 6000),
        make_payslip(3, 2, 6000),
    ]
    later_rows = [
        make_payslip(employee, month, 900_000)
        for employee in (1, 2, 4)
        for month in (3, 4, 5)
    ]
    employees = [{"hire_date": datetime(2024, 1, 1)}] * 4
    early_scores, all_scores = (
        collect_sorted_tuples(
            compute_anomaly_scores(
                make_dataset(employees=employees, payroll_summary=payslips)
            )
        )
        for payslips in (early_rows, early_rows + later_rows)
    )
    alerts = {row[0]: row[-1] for row in early_scores if row[-1]}
    assert alerts == {2: "UNUSUAL_AMOUNT", 5: "UNUSUAL_AMOUNT", 8: "PAID_TWICE"}
    assert all_scores[: len(early_scores)] == early_scores


def test_jobs_succeed_without_estimates_on_empty_tables(runs):
    empty_result_jobs = (
        "pay_percentiles",
        "payroll_cost_forecast",
        "amendment_risk",
        "payslip_anomaly_scores",
    )
    runs.start(
        (job, "empty")
        for job in (*empty_result_jobs, "distinct_people_paid", "pay_equity_regression")
    )
    assert not any(runs(job, "empty").rows for job in empty_result_jobs)
    (grand_total,) = runs("distinct_people_paid", "empty").rows
    assert list(grand_total.values()) == ["all", None, None, 0, 0]
    assert [
        row["coefficient"] for row in runs("pay_equity_regression", "empty").rows
    ] == [None] * 5
