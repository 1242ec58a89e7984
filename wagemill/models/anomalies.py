"""Anomaly scoring for payslips, based on their deviation from a historical baseline.

The baseline of a measure is its median over the employee's earlier months, and its spread is
derived from the median absolute deviation (MAD). An employee's first payslip is compared with a
peer group instead. A baseline never includes the payslip itself or any later month, so scores can
be computed before payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import first_matching_label
from wagemill.models.facts import build_payroll_facts
from wagemill.relational.keyed import (
    first_per_key,
    lookup,
    lookup_with_nulls,
    summarize,
)
from wagemill.schema import PERIOD, Tables
from wagemill.sources.scratch import materialize

# Payslips scoring at or above this threshold are flagged to be held.
ANOMALY_SCORE_THRESHOLD = 10

# Baselines use at most HISTORY_MONTHS months. With fewer than MIN_HISTORY_MONTHS, one of them may
# itself be a data entry error, so the minimum is the baseline and only upward deviations count.
HISTORY_MONTHS = 12
MIN_HISTORY_MONTHS = 3

# Lower bounds on an amount's spread, as a fraction of baseline gross. Constant pay has zero spread,
# yet bonuses are normal, and pay varies more across peers than across one employee's months.
MIN_OWN_SPREAD = 0.05
PEER_SPREAD_FACTOR = 1.0
MIN_OVERTIME_SPREAD = 10

# Peer groups in fallback order. A first payslip uses the first group that has another payslip.
PEER_GROUP_KEYS = {
    "title": ("company_id", "fk_job_title_id"),
    "tenant": ("company_id",),
    "all": (),
}

MEASURES = {
    "gross": "gross_salary",
    "net": "net_salary",
    "allowances": "taxable_allowances + untaxed_allowances",
    "deductions": "deductions",
    "overtime": "overtime_hours",
}

_KEY_COLUMNS = ("payroll_id", "employee_id", *PERIOD)

# Converts a MAD to a standard deviation, assuming normally distributed values.
_MAD_SCALE_FACTOR = 1.4826

# Peer gross uses a geometric mean. Logarithms are scaled to integer millionths to keep sums exact.
_LOG_GROSS = "bigint(1e6 * ln(greatest(gross, 1)))"


def _compute_payslip_measures(tables: Tables) -> DataFrame:
    measures = [
        f"double(coalesce({expr}, 0)) AS {name}" for name, expr in MEASURES.items()
    ]
    context_columns = "month", "hire_month", "company_id", "fk_job_title_id"
    return build_payroll_facts(tables).selectExpr(
        *_KEY_COLUMNS, *context_columns, *measures
    )


def _lower_median_expr(array_expr: str) -> str:
    return f"get(sort_array({array_expr}), int((size({array_expr}) - 1) DIV 2))"


def _compute_employee_baselines(payslips: DataFrame) -> DataFrame:
    """Return each employee-month's first payroll id and the medians and MADs of earlier months."""
    # Only one payslip per month is used, so the number of months bounds each window partition.
    key = ["employee_id", "month"]
    frame = f"ROWS BETWEEN {HISTORY_MONTHS} PRECEDING AND 1 PRECEDING"
    history_window = f"OVER (PARTITION BY employee_id ORDER BY month {frame})"
    deviations = {
        name: f"transform({name}, it -> abs(it - usual_{name}))" for name in MEASURES
    }
    return (
        first_per_key(payslips, key, "payroll_id", *MEASURES)
        .selectExpr(
            *key,
            "payroll_id AS first_id",
            *(f"collect_list({name}) {history_window} AS {name}" for name in MEASURES),
        )
        .selectExpr(
            "*", *(f"{_lower_median_expr(name)} AS usual_{name}" for name in MEASURES)
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(MEASURES)})",
            "bigint(size(gross)) AS history_months",
            *(
                f"{_lower_median_expr(expr)} AS deviation_{name}"
                for name, expr in deviations.items()
            ),
        )
    )


def _with_peer_baseline(first_payslips: DataFrame, payslips: DataFrame) -> DataFrame:
    """Add the ``baseline`` peer group and the geometric mean gross of its other payslips to date."""
    log_aggs = "count(*) AS payslips", f"sum({_LOG_GROSS}) AS logs"
    title_totals = materialize(
        summarize(payslips, [*PEER_GROUP_KEYS["title"], "month"], *log_aggs)
    )
    for name, key in PEER_GROUP_KEYS.items():
        running_window = (
            f"OVER (PARTITION BY {', '.join(key) or 'month IS NULL'} ORDER BY month)"
        )
        running_sums = [
            f"sum(sum({column})) {running_window} AS {column}"
            for column in ("payslips", "logs")
        ]
        peer_totals = summarize(title_totals, [*key, "month"], *running_sums)
        peer_mean = (
            f"exp(try_divide(logs - {_LOG_GROSS}, payslips - 1) / 1e6) AS of_{name}"
        )
        first_payslips = lookup_with_nulls(first_payslips, peer_totals, [*key, "month"])
        first_payslips = first_payslips.selectExpr(
            "* EXCEPT (payslips, logs)", peer_mean
        )
    peer_gross = f"round(coalesce({', '.join(f'of_{name}' for name in PEER_GROUP_KEYS)}, gross), 2)"
    peer_group = first_matching_label(
        {name: f"of_{name} IS NOT NULL" for name in PEER_GROUP_KEYS}, "none"
    )
    baselines = {
        name: peer_gross if name in ("gross", "net") else "0D" for name in MEASURES
    }
    return first_payslips.drop(*(f"usual_{name}" for name in MEASURES)).selectExpr(
        f"* EXCEPT ({', '.join(f'of_{name}' for name in PEER_GROUP_KEYS)})",
        f"{peer_group} AS baseline",
        *(f"{expr} AS usual_{name}" for name, expr in baselines.items()),
    )


def _deviation_score_expr(name: str) -> str:
    spread_factor = f"if(history_months > 0, {MIN_OWN_SPREAD}, {PEER_SPREAD_FACTOR})"
    min_spread = (
        MIN_OVERTIME_SPREAD
        if name == "overtime"
        else f"{spread_factor} * abs(usual_gross)"
    )
    spread = f"greatest({_MAD_SCALE_FACTOR} * deviation_{name}, {min_spread}, 1)"
    shortfall = f"if(history_months >= {MIN_HISTORY_MONTHS}, usual_{name} - {name}, 0)"
    score = f"greatest({name} - usual_{name}, {shortfall}) / {spread} AS score"
    return f"struct({score}, '{name}' AS measure, {name} AS observed, usual_{name} AS usual)"


def compute_anomaly_scores(tables: Tables) -> DataFrame:
    """Return the measure with the highest robust z-score for each payroll with a valid period.

    ``baseline`` identifies the comparison group. ``alert`` is the reason to hold the payslip, or
    null if there is none.
    """
    payslips = materialize(_compute_payslip_measures(tables))
    with_baselines = materialize(
        lookup(
            payslips, _compute_employee_baselines(payslips), ["employee_id", "month"]
        )
    )
    with_history = with_baselines.filter("history_months > 0").selectExpr(
        "*", "'own' AS baseline"
    )
    alert_rules = {
        "UNKNOWN_EMPLOYEE": "hire_month IS NULL",
        "PAID_BEFORE_HIRE": "month < hire_month",
        "PAID_TWICE": "payroll_id > first_id",
        "UNUSUAL_AMOUNT": f"furthest.score >= {ANOMALY_SCORE_THRESHOLD}",
    }
    output_columns = (
        "history_months",
        "baseline",
        "furthest.*",
        f"{first_matching_label(alert_rules)} AS alert",
    )
    return (
        with_history.unionByName(
            _with_peer_baseline(with_baselines.filter("history_months = 0"), payslips)
        )
        .selectExpr(
            "*",
            f"greatest({', '.join(map(_deviation_score_expr, MEASURES))}) AS furthest",
        )
        .selectExpr(*_KEY_COLUMNS, *output_columns)
    )
