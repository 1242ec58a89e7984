"""Tax and contribution reports based on stored and pending pay rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.money import (
    EXACT_AMOUNT_TYPE,
    TOTAL_AMOUNT_TYPE,
    WITHHOLDING_RATE,
    total,
)
from wagemill.functions.periods import MAX_MONTH_NUMBER, first_effective_month
from wagemill.operators.entry import build_table_history, validate_inserts
from wagemill.operators.months import (
    explode_by_month,
    get_payrolls_with_month,
    get_stored_payrolls,
    get_valid_payrolls,
)
from wagemill.operators.pay_rules import with_statutory_rate, with_tax_slab
from wagemill.operators.salaries import compute_salaries
from wagemill.relational.keyed import semi_join, lookup, summarize
from wagemill.schema import PERIOD, RATES, SLABS, Tables
from wagemill.sources.scratch import materialize

_REPORTED_RATE_TYPE = "decimal(15,4)"


def income_tax(tables: Tables) -> DataFrame:
    """Return each stored payroll's slab and unrounded tax, at a flat rate on its entire gross."""
    payrolls = with_tax_slab(
        get_stored_payrolls(tables), tables[SLABS.name], "gross_salary"
    )
    tax_expr = (
        f"CAST(gross_salary * tax_rate * 0.01 AS {EXACT_AMOUNT_TYPE}) AS income_tax"
    )
    return payrolls.selectExpr(
        "payroll_id", "slab_scope", "slab_id", "tax_rate", tax_expr
    )


def statutory_contributions(tables: Tables) -> DataFrame:
    """Return each tenant-month's statutory rate and the contribution due on its gross pay."""
    gross_expr = f"{total('gross_salary')} AS gross_total"
    monthly_gross = summarize(
        get_valid_payrolls(tables), ["company_id", *PERIOD], gross_expr
    )
    return with_statutory_rate(monthly_gross, tables[RATES.name]).selectExpr(
        "company_id",
        *PERIOD,
        "rates_applied",
        f"CAST(statutory_rate AS {_REPORTED_RATE_TYPE}) AS total_rate",
        "gross_total",
        f"CAST(gross_total * statutory_rate AS {TOTAL_AMOUNT_TYPE}) AS contribution",
    )


def get_effective_rates(tables: Tables) -> DataFrame:
    """Return the intended version of each rate per tenant-month, and the excess from the others.

    Tenant versions take precedence over global ones. Ties are broken by the latest effective date,
    then the lowest id.
    """
    months = materialize(
        get_payrolls_with_month(tables).select("company_id", "month").distinct()
    )
    is_effective = f"month >= {first_effective_month('effective_date')}"
    precedence = (
        "fk_company_id IS NOT NULL AS is_own, effective_date, ~param_id AS seniority"
    )
    versions = summarize(
        explode_by_month(tables[RATES.name], months, is_effective),
        ["fk_company_id AS company_id", "month", *PERIOD, "param_name"],
        f"max(struct({precedence}, param_id, rate)) AS best",
        "count(*) AS versions",
        "sum(rate) AS charged",
    )
    tenant_versions = semi_join(versions, months, ["company_id", "month"])
    global_versions = lookup(
        months,
        versions.filter("company_id IS NULL").drop("company_id"),
        ["month"],
        "inner",
    )
    return summarize(
        tenant_versions.unionByName(global_versions),
        ["company_id", *PERIOD, "param_name"],
        "max(best).param_id AS param_id",
        "max(best).rate AS rate",
        "sum(versions) - 1 AS superseded",
        f"CAST(sum(charged) - max(best).rate AS {_REPORTED_RATE_TYPE}) AS excess_rate",
    )


def _with_monthly_tax(
    df: DataFrame, slabs: DataFrame, rates: DataFrame, output_column: str
) -> DataFrame:
    """Add the rounded tax on ``contract_salary``, assuming all ``rates`` are in effect."""
    df_with_rate = with_statutory_rate(df, rates, month=str(MAX_MONTH_NUMBER))
    tax_expr = f"CAST(contract_salary * {WITHHOLDING_RATE} AS {TOTAL_AMOUNT_TYPE}) AS {output_column}"
    return with_tax_slab(df_with_rate, slabs, "contract_salary").selectExpr(
        *df.columns, tax_expr
    )


def rule_change_impact(tables: Tables, feed: DataFrame) -> DataFrame:
    """Compare each company's tax on contract salaries before and after loading the pending rules."""
    pending_rules = validate_inserts(
        tables, feed, "add_tax_slab", "add_statutory_parameter"
    )
    rule_tables = SLABS.name, RATES.name
    salaries = compute_salaries(tables).filter("contract_salary IS NOT NULL")
    salaries = _with_monthly_tax(
        salaries, *(tables[name] for name in rule_tables), "old"
    )
    salaries = _with_monthly_tax(
        salaries,
        *(build_table_history(tables, pending_rules, name) for name in rule_tables),
        "new",
    )
    is_comparable = "old IS NOT NULL AND new IS NOT NULL"
    return summarize(
        salaries,
        ["company_id"],
        f"count_if({is_comparable}) AS compared",
        f"count_if(NOT ({is_comparable})) AS unpriced",
        f"{total('old', is_comparable)} AS old_tax",
        f"{total('new', is_comparable)} AS new_tax",
        "count_if(new > old) AS paying_more",
        "count_if(new < old) AS paying_less",
    )
