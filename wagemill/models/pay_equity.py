"""Pay equity analysis: OLS regression of the contract multiplier on employee attributes.

Days, child counts and multipliers can all be expressed as integers, so a single Spark aggregation
yields the exact normal equations. Solving them with rational arithmetic determines whether the
solution is unique, which a floating-point solver cannot do reliably.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from wagemill.functions.text import normalize_text
from wagemill.operators.salaries import get_effective_contracts
from wagemill.schema import EMPLOYEES, Tables

DAYS_PER_YEAR = Fraction("365.25")
MULTIPLIER_SCALE = 10_000

# Maps each term to an integer SQL expression and the scale factor for its reporting unit.
REGRESSION_TERMS = {
    "intercept": ("1", 1),
    "tenure": ("datediff(latest_hire, hire_date)", DAYS_PER_YEAR),
    "age_at_hire": ("datediff(hire_date, birth_date)", DAYS_PER_YEAR),
    "children": ("coalesce(children_count, 0)", 1),
    "married": (f"int({normalize_text('marital_status')} <=> 'married')", 1),
}


def solve_linear_system(
    augmented_matrix: Sequence[Sequence[int]],
) -> list[Fraction] | None:
    """Solve a linear system by Gauss-Jordan elimination. Return None if it is singular."""
    rows = [[Fraction(value) for value in equation] for equation in augmented_matrix]
    for column in range(len(rows)):
        pivot_index = next(
            (i for i in range(column, len(rows)) if rows[i][column]), None
        )
        if pivot_index is None:
            return None
        pivot_row = rows.pop(pivot_index)
        normalized_row = [value / pivot_row[column] for value in pivot_row]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, normalized_row)
            ]
            for row in rows
        ]
        rows.insert(column, normalized_row)
    return [row[-1] for row in rows]


def fit_multipliers(tables: Tables) -> DataFrame:
    """Fit one coefficient per term, over employees with a birth date and effective multiplier."""
    employees = tables[EMPLOYEES.name]
    variables = {name: expr for name, (expr, _) in REGRESSION_TERMS.items()}
    variables["multiplier"] = f"salary_multiplier * {MULTIPLIER_SCALE}"
    observations = (
        employees.withColumn(
            "latest_hire", employees.selectExpr("max(hire_date)").scalar()
        )
        .join(get_effective_contracts(tables), "employee_id")
        .filter("birth_date IS NOT NULL AND salary_multiplier IS NOT NULL")
        .selectExpr(*(f"bigint({expr}) AS {name}" for name, expr in variables.items()))
    )
    cross_products = [
        [
            f"coalesce(sum(CAST({term} * {variable} AS decimal(20,0))), 0)"
            for variable in variables
        ]
        for term in REGRESSION_TERMS
    ]
    equations = observations.selectExpr(
        *(f"array({', '.join(row)})" for row in cross_products)
    ).first()

    solution = solve_linear_system(equations) or [None] * len(REGRESSION_TERMS)
    rows = [
        struct(
            lit(term).alias("term"),
            lit(
                None
                if coefficient is None
                else float(coefficient * scale / MULTIPLIER_SCALE)
            )
            .cast("double")
            .alias("coefficient"),
            lit(int(equations[0][0])).cast("bigint").alias("observations"),
        )
        for (term, (_, scale)), coefficient in zip(REGRESSION_TERMS.items(), solution)
    ]
    return employees.sparkSession.range(1, numPartitions=1).select(inline(array(*rows)))
