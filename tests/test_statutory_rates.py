"""Tests for monthly statutory rate lookups at effective-date and calendar boundaries."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.data import collect_sorted_tuples
from wagemill.functions.periods import MAX_MONTH_NUMBER
from wagemill.operators.pay_rules import with_statutory_rate

# Each distinct rate uses a different decimal place, so a sum shows which rates it includes.
RATES = [
    (None, datetime(1999, 12, 31), "0.1"),
    (None, datetime(9999, 12, 31, 12), "0.01"),
    (1, datetime(2024, 2, 29), "0.001"),
    (1, datetime(2024, 2, 1), "0.001"),
    (1, datetime(2024, 2, 29, 0, 0, 1), "0.0001"),
]


@pytest.fixture
def rates(make_dataset):
    rows = [
        {"fk_company_id": company_id, "effective_date": date, "rate": Decimal(rate)}
        for company_id, date, rate in RATES
    ]
    return make_dataset(statutory_parameters=rows)["statutory_parameters"]


def test_rates_accumulate_from_their_effective_month(spark, rates):
    expected = {
        (1, 1999, 11): (0, "0"),
        (1, 1999, 12): (1, "0.1"),
        (1, 2000, 1): (1, "0.1"),
        (1, 2024, 2): (3, "0.102"),
        (1, 2024, 3): (4, "0.1021"),
        (1, 2024, 13): (0, "0"),
        (1, 9999, 12): (4, "0.1021"),
        (2, 2024, 3): (1, "0.1"),
    }
    values_sql = ", ".join(map(str, expected))
    months_df = spark.sql(
        f"VALUES {values_sql} AS months(company_id, period_year, period_month)"
    )
    assert collect_sorted_tuples(with_statutory_rate(months_df, rates)) == [
        (*company_month, count, Decimal(rate))
        for company_month, (count, rate) in expected.items()
    ]


def test_all_rates_apply_at_max_month_number(spark, rates):
    companies_df = spark.range(1, 3).toDF("company_id")
    result_df = with_statutory_rate(companies_df, rates, month=str(MAX_MONTH_NUMBER))
    assert collect_sorted_tuples(result_df) == [
        (1, 5, Decimal("0.1121")),
        (2, 2, Decimal("0.11")),
    ]


def test_physical_plan_has_no_interpreted_lambda_functions(spark, rates, capsys):
    with_statutory_rate(
        spark.range(9).toDF("company_id"), rates, month="24290"
    ).explain()
    assert "lambdafunction" not in capsys.readouterr().out
