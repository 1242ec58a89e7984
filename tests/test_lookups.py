"""Test the lookup reports and their predicate pushdown to the Parquet scan."""

from datetime import datetime

from tests.support.data import collect_dicts, collect_sorted_tuples, write_dataset
from wagemill.plans import reports


def get_pushed_filters(df, capsys) -> str:
    df.explain("formatted")
    return " ".join(
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )


def test_employee_pay_items_pushes_down_month_filter(spark, tmp_path, capsys):
    allowances_by_date = {
        datetime(2023, 11, 30, 23, 59, 59): (7, 1),
        datetime(2023, 12, 1): (7, 10),
        datetime(2023, 12, 15): (9, 20),
        datetime(2023, 12, 31, 23, 59, 59): (8, 40),
        datetime(2024, 1, 1): (8, 80),
    }
    allowances = [
        {
            "payment_date": payment_date,
            "fk_allowance_type_id": type_id,
            "amount": amount,
        }
        for payment_date, (type_id, amount) in allowances_by_date.items()
    ]
    data_dir = write_dataset(
        tmp_path, employees=[{}, {}, {}], employee_allowances=allowances
    )
    totals_df = reports.employee_pay_items(spark, data_dir, [2, 1, 99], 2023, 12, 7, 8)

    assert "GreaterThanOrEqual(payment_date,2023-12-01" in get_pushed_filters(
        totals_df, capsys
    )
    assert collect_sorted_tuples(totals_df) == [
        (1, 2023, 12, "x x", 10, 40, 20, 0),
        (2, 2023, 12, "x x", 0, 0, 0, 0),
    ]


def test_company_reports_push_down_filters(spark, tmp_path, capsys):
    data_dir = write_dataset(tmp_path)
    payroll_filters = get_pushed_filters(
        reports.company_payrolls(spark, data_dir, 7, 2024, 3), capsys
    )
    assert (
        "EqualTo(fk_company_id,7)" in payroll_filters
        and "EqualTo(period_month,3)" in payroll_filters
    )
    roster_filters = get_pushed_filters(
        reports.company_roster(spark, data_dir, 7, job_title_id=5), capsys
    )
    assert (
        "EqualTo(fk_company_id,7)" in roster_filters
        and "EqualTo(fk_job_title_id,5)" in roster_filters
    )


def test_register_and_audit_trail_filter_by_payroll_id(spark, tmp_path):
    timestamps = [None, datetime(2024, 1, 2), datetime(2024, 1, 1)]
    logs = [*({"fk_payroll_id": 2, "action_timestamp": ts} for ts in timestamps), {}]
    data_dir = write_dataset(
        tmp_path, employees=[{}], payroll_summary=[{}, {}], payroll_logs=logs
    )

    assert collect_sorted_tuples(
        reports.payroll_register(spark, data_dir, [2]), "payroll_id"
    ) == [(2,)]
    audit_rows = collect_dicts(reports.audit_trail(spark, data_dir, [2], by_time=True))
    assert [(row["log_id"], row["step_no"]) for row in audit_rows] == [
        (3, 1),
        (2, 2),
        (1, 3),
    ]
