"""Entity resolution and distinct counts of people, who may be employees of several tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import to_columns, first_matching_label
from wagemill.functions.text import VALID_NATIONAL_ID, normalize_text
from wagemill.operators.months import get_valid_payrolls
from wagemill.operators.salaries import staff
from wagemill.relational.components import find_component_roots
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.schema import EMPLOYEES, PERIOD, Tables
from wagemill.sources.scratch import materialize

# Records that match on any of these keys belong to the same person. Null keys never match.
IDENTITY_KEYS = {
    "by_number": f"if({VALID_NATIONAL_ID} AND national_id RLIKE '[1-9]', national_id, NULL)",
    "by_name": f"""if(birth_date IS NULL, NULL,
        struct(birth_date, {normalize_text("first_name")} AS given, {normalize_text("last_name")} AS family))""",
}

# A theta sketch keeps the 2**14 lowest hashes, regardless of row order. It is exact up to that
# many people, and has a standard error of about 0.8 percent beyond.
SKETCH_BITS = 14


def person_clusters(tables: Tables) -> DataFrame:
    """Cluster employee records into persons by transitive matches on ``IDENTITY_KEYS``.

    Each record is linked only to the lowest employee id with the same key, not to every match.
    """
    employees_df = staff(
        tables,
        *(f"{key_expr} AS {key_name}" for key_name, key_expr in IDENTITY_KEYS.items()),
    )
    linked_df = employees_df
    for key_name in IDENTITY_KEYS:
        first_id_expr = f"if(count(*) > 1, min(employee_id), NULL) AS first_{key_name}"
        linked_df = lookup(
            linked_df,
            summarize(employees_df, [key_name], first_id_expr).dropna(),
            [key_name],
        )
    linked_df = materialize(
        linked_df.selectExpr(
            "employee_id",
            "company_id",
            "coalesce(first_by_number, first_by_name, employee_id) AS node",
            "first_by_name",
        )
    )
    roots_df = find_component_roots(linked_df.select("node", "first_by_name"))
    members_df = linked_df.join(roots_df, "node", "left").selectExpr(
        "*", "coalesce(root, node) AS person_id"
    )
    count_exprs = "count(*) AS records", "count(DISTINCT company_id) AS tenants"
    clusters_df = lookup(
        members_df, summarize(members_df, ["person_id"], *count_exprs), ["person_id"]
    )
    return clusters_df.selectExpr("employee_id", "person_id", "records", "tenants")


def distinct_people_paid(tables: Tables) -> DataFrame:
    """Estimate the number of distinct national ids paid per month, per year and overall.

    Payrolls are scanned once to build monthly sketches, which are merged for the other totals.
    """
    employees_df = tables[EMPLOYEES.name].filter("national_id IS NOT NULL")
    people_df = employees_df.selectExpr(
        "employee_id", "xxhash64(national_id) AS person"
    )
    monthly_sketches_df = summarize(
        get_valid_payrolls(tables).join(people_df, "employee_id"),
        PERIOD,
        "count(*) AS payrolls",
        f"theta_sketch_agg(person, {SKETCH_BITS}) AS sketch",
    )
    agg_exprs = (
        "coalesce(sum(payrolls), 0) AS payrolls",
        f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_BITS})) AS people",
    )
    rollup_df = monthly_sketches_df.groupingSets([PERIOD, PERIOD[:1]], *PERIOD).agg(
        *to_columns(*agg_exprs)
    )
    grain_conditions = {"all": "period_year IS NULL", "year": "period_month IS NULL"}
    grain_expr = f"{first_matching_label(grain_conditions, 'month')} AS grain"
    return union_all(
        [rollup_df, monthly_sketches_df.selectExpr(*agg_exprs)]
    ).selectExpr(grain_expr, "*")
