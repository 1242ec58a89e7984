"""Predict which payrolls are likely to be amended, so that they can be reviewed first.

All features have low cardinality, so Spark can aggregate any number of payrolls into a weighted
table with one row per combination. The logistic regression is trained on that table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wagemill.models.facts import build_payroll_facts
from wagemill.operators.audit import IS_UPDATE
from wagemill.relational.keyed import summarize, with_match_flag
from wagemill.schema import LOGS, Tables
from wagemill.sources.scratch import materialize

REGULARIZATION = 1e-3
ITERATIONS = 25

_INDICATOR_CONDITIONS = {
    "is_first_month": "hire_month >= month",
    "is_unknown_employee": "hire_month IS NULL",
    "lacks_attendance": "attendance_id IS NULL",
    "has_deductions": "deductions <> 0",
    **{
        f"bonus_over_{percent}_percent": f"taxable_allowances * 100 > gross_salary * {percent}"
        for percent in (5, 10, 20)
    },
}
FEATURES = {
    "overtime_level": "least(12, greatest(0, int(ceil(overtime_hours / 5))))",
    **{
        name: f"int(({condition}) IS TRUE)"
        for name, condition in _INDICATOR_CONDITIONS.items()
    },
}


def _build_labelled_payrolls(tables: Tables) -> DataFrame:
    updates = (
        tables[LOGS.name].filter(IS_UPDATE).selectExpr("fk_payroll_id AS payroll_id")
    )
    return with_match_flag(
        build_payroll_facts(tables), updates.distinct(), "amended"
    ).selectExpr(
        "payroll_id",
        "month",
        "amended IS NOT NULL AS was_amended",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def amendment_risk(tables: Tables) -> DataFrame:
    """Return the amendment probability and actual outcome of each payroll in the latest month.

    The model is trained only on earlier months. If those do not contain both classes, every
    risk falls back to their Laplace-smoothed amendment rate.
    """
    payrolls = materialize(_build_labelled_payrolls(tables))
    latest_month = payrolls.selectExpr("max(month)").first()[0] or 0
    latest_df = payrolls.filter(f"month = {latest_month}")

    # At most 13 * 2**8 combinations. A single sorted partition makes the fit deterministic.
    group_cols = *FEATURES, "int(was_amended) AS label"
    train_df = summarize(
        payrolls.filter(f"month < {latest_month}"), group_cols, "count(*) AS weight"
    )
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions(train_df.columns)
    )
    num_amended, num_total = (
        count or 0
        for count in train_df.selectExpr("sum(label * weight)", "sum(weight)").first()
    )
    if num_amended in (0, num_total):
        return latest_df.select(
            "payroll_id",
            "was_amended",
            lit((num_amended + 1) / (num_total + 2)).alias("risk"),
        )

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, maxIter=ITERATIONS
    )
    scored_df = regression.fit(assembler.transform(train_df)).transform(
        assembler.transform(latest_df)
    )
    return scored_df.select(
        "payroll_id", "was_amended", vector_to_array("probability")[1].alias("risk")
    )
