"""One-month-ahead forecast of each tenant's gross payroll.

The forecast is the last month's cost, corrected for effects specific to that month: duplicate or
missed payments, outlier amounts and seasonality. A single regression pooled across all tenants
fits a weight for each correction. It minimises the absolute error and uses a separate intercept
per month, so that a general raise is not attributed to one of the corrections. With fewer training
months, the forecast is shrunk more strongly towards the last month's cost.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from wagemill.functions.money import total
from wagemill.operators.months import get_payrolls_with_month
from wagemill.relational.keyed import lookup, summarize
from wagemill.schema import Tables
from wagemill.sources.scratch import materialize

# A month-over-month change in an employee's pay beyond this fraction is treated as an outlier.
TYPICAL_RELATIVE_CHANGE = 0.3

# Shrink a tenant's mean pay increase as if this many additional employees had no increase.
SHRINKAGE_EMPLOYEES = 20

# The prior weights in CORRECTIONS count as this many months of training data.
SHRINKAGE_MONTHS = 3
TRAINING_MONTHS = 36
IRLS_ITERATIONS = 5

SEASON_LENGTHS = (3, 6, 12)


def _lag_months_expr(measure: str, offset: int, key: str = "company_id") -> str:
    """Lag ``measure`` by ``offset`` months. One row per key and month bounds the window size."""
    frame = f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"
    return f"max({measure}) OVER (PARTITION BY {key} ORDER BY month {frame})"


def _seasonal_change_expr(season_length: int) -> str:
    """Estimate next month's seasonal change: the smaller of the last two cycles, if signs agree."""
    last_cycle, prior_cycle = (
        f"coalesce({_lag_months_expr('wide_rise', n * season_length - 1)}, 0)"
        for n in (1, 2)
    )
    return f"single * (greatest(least({last_cycle}, {prior_cycle}), 0) + least(greatest({last_cycle}, {prior_cycle}), 0))"


# Maps each correction to its SQL expression and prior weight.
CORRECTIONS = {
    "paid_twice": ("single - cost", 0.5),
    "not_paid": (f"coalesce({_lag_months_expr('single', 1)}, 0) - earlier_pay", 0),
    "out_of_line": ("-excess", 0),
    "by_chance": ("(common_rise * earlier_pay - usual_change) * (1 - evidence)", 0),
    **{
        f"season_{length}": (_seasonal_change_expr(length), 0)
        for length in SEASON_LENGTHS
    },
}


def _build_tenant_month_features(tables: Tables) -> DataFrame:
    """Return each tenant-month's corrections as of month end, and the ``next_cost`` target."""
    employee_months = summarize(
        get_payrolls_with_month(tables),
        ["company_id", "employee_id", "month"],
        "sum(gross_salary) AS cost",
        "double(avg(gross_salary)) AS pay",
    ).selectExpr(
        "*", f"{_lag_months_expr('pay', 1, 'company_id, employee_id')} AS before"
    )
    clipped_change = f"if(before > 0, greatest(-{TYPICAL_RELATIVE_CHANGE}, least({TYPICAL_RELATIVE_CHANGE}, pay / before - 1)), 0)"
    excess = f"greatest(pay - before - {TYPICAL_RELATIVE_CHANGE} * abs(before), 0)"
    tenant_months = materialize(
        summarize(
            employee_months,
            ["company_id", "month"],
            f"{total('cost')} AS cost",
            "sum(pay) AS single",
            "count(before) AS stayed",
            "coalesce(sum(before), 0) AS earlier_pay",
            f"sum({clipped_change}) AS rises",
            f"sum({excess}) AS excess",
            f"coalesce(sum(pay - before - {excess}), 0) AS usual_change",
        )
    )
    global_changes = summarize(
        tenant_months, ["month"], "sum(rises) / greatest(sum(stayed), 1) AS common_rise"
    )
    return (
        lookup(tenant_months, global_changes, ["month"])
        .selectExpr(
            "*",
            f"stayed / (stayed + {SHRINKAGE_EMPLOYEES}) AS evidence",
            f"rises / (stayed + {SHRINKAGE_EMPLOYEES}) AS wide_rise",
        )
        .selectExpr(
            *("company_id", "month", "cost"),
            "count(*) OVER (PARTITION BY company_id ORDER BY month) AS history_months",
            f"coalesce({_lag_months_expr('cost', -1)}, 0) AS next_cost",
            *(f"{expr} AS {name}" for name, (expr, _) in CORRECTIONS.items()),
        )
    )


def _weighted_correction_expr(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.6f}D * {name}" for name, weight in zip(CORRECTIONS, weights)
    )


def _fit_correction_weights(training_df: DataFrame) -> np.ndarray:
    """Fit least absolute deviations using IRLS. Each iteration collects one row per month."""
    terms = [*CORRECTIONS, "double(cost)", "double(next_cost - cost)"]
    cross_products = [f"sum({a} * {b} / miss)" for a, b in product(terms[:-1], terms)]
    num_corrections = len(CORRECTIONS)
    solution = np.zeros(num_corrections + TRAINING_MONTHS)
    for _ in range(IRLS_ITERATIONS):
        intercept = f"array({', '.join(f'{value:.6f}D' for value in solution[num_corrections:])})[age]"
        residual = f"next_cost - cost * (1 + {intercept}) - ({_weighted_correction_expr(solution)})"
        weighted_df = training_df.selectExpr(
            "*", f"greatest(abs({residual}), 0.005 * abs(cost), 1) AS miss"
        )
        monthly_sums = sorted(
            summarize(weighted_df, ["age"], *cross_products).collect()
        )
        equations = np.zeros((len(solution), len(solution) + 1))
        for age, *sums in monthly_sums:
            indices = [*range(num_corrections), num_corrections + age]
            equations[np.ix_(indices, [*indices, -1])] += np.reshape(
                sums, (len(indices), -1)
            )
        solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1])[0]

    priors = np.array([weight for _, weight in CORRECTIONS.values()])
    credibility = (
        (np.diag(equations)[:num_corrections] > 0)
        * len(monthly_sums)
        / (len(monthly_sums) + SHRINKAGE_MONTHS)
    )
    return (
        priors + credibility * (solution[:num_corrections].clip(0, 1) - priors)
    ).round(3)


def forecast_costs(tables: Tables, held_out: bool = True) -> DataFrame:
    """Forecast the latest month from earlier ones, for tenants with payroll in the month before.

    ``actual_gross`` is included for comparison only. If ``held_out`` is false, the model trains on
    all months and forecasts the following month.
    """
    features = materialize(_build_tenant_month_features(tables))
    latest_month = features.selectExpr("max(month)").first()[0] or 0
    origin_month = latest_month - 1 if held_out else latest_month
    with_age = features.selectExpr("*", f"{origin_month - 1} - month AS age")
    weights = _fit_correction_weights(
        with_age.filter(f"age >= 0 AND age < {TRAINING_MONTHS}")
    )
    return features.filter(f"month = {origin_month}").selectExpr(
        "company_id",
        "history_months",
        "next_cost AS actual_gross",
        f"round(cost + {_weighted_correction_expr(weights)}, 2) AS forecast_gross",
    )
