"""Tax slab and statutory rate lookups for pay rows.

A rule belongs to one tenant, or is global if its company is null. Rules are consolidated first so
that each pay row matches at most one tenant row and one global row. The joins therefore never fan
out or need re-aggregation, regardless of how many rules a tenant has.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagemill.functions.logic import first_matching_label
from wagemill.functions.money import RATE_SUM_TYPE, to_half_cents
from wagemill.functions.periods import MONTH_NUMBER, first_effective_month
from wagemill.relational.keyed import enable_skew_join, summarize
from wagemill.relational.ranges import Ranges, flatten, lookup_range

# Inclusive upper bound of a slab's income range. Defaults to 99999999999 if there is no maximum.
INCOME_UPPER_BOUND = "coalesce(max_income, 99999999999.00)"

_MAGNITUDE_BUCKETS = 64

# The number of the month after the last valid period.
_MAX_MONTH_INDEX = 10_000 * 12


class SlabCounts(NamedTuple):
    of_tenants: int
    of_largest_tenant: int
    global_slabs: int


def count_slabs(slabs_df: DataFrame) -> SlabCounts:
    """Count the slabs to choose a lookup strategy and decide whether they can be broadcast."""
    sizes_df = summarize(slabs_df, ["fk_company_id"], "count(*) AS size")
    tenant_size = "if(fk_company_id IS NULL, 0, size)"
    global_size = "if(fk_company_id IS NULL, size, 0)"
    counts = sizes_df.selectExpr(
        f"sum({tenant_size})", f"max({tenant_size})", f"sum({global_size})"
    ).first()
    return SlabCounts(*(count or 0 for count in counts))


def build_slab_intervals(
    slabs_df: DataFrame, owner: str = "fk_company_id"
) -> DataFrame:
    """Convert slabs to half-open intervals in half cents, keeping both slab bounds inclusive.

    ``claim`` sorts by priority: tenant slabs before global slabs, then lowest id first.
    """
    return slabs_df.selectExpr(
        f"{owner} AS owner",
        f"{to_half_cents('min_income')} AS low",
        f"{to_half_cents(INCOME_UPPER_BOUND)} + 1 AS high",
        "struct(fk_company_id IS NULL AS is_global, slab_id, tax_rate) AS claim",
    )


def _magnitude_bucket_expr(value: str) -> str:
    return f"floor(log2(greatest({value}, 1)))"


def with_tax_slab(
    df: DataFrame, slabs_df: DataFrame, amount: str, counts: SlabCounts | None = None
) -> DataFrame:
    """Add ``slab_scope``, ``slab_id`` and ``tax_rate`` for an unrounded monthly ``amount``.

    Slabs of the row's ``company_id`` take precedence over global ones, and ties go to the lowest
    id. Slabs may have gaps, so an amount may match no slab, in which case its scope is 'none'.
    """
    counts = counts or count_slabs(slabs_df)
    intervals_df = build_slab_intervals(slabs_df)
    tenant_ranges = flatten(
        intervals_df.filter("owner IS NOT NULL"), counts.of_largest_tenant
    )
    tenant_ranges = replace(tenant_ranges, most_rows=2 * counts.of_tenants)

    # Global ranges have no tenant join key, so explode them into the log2 buckets they overlap.
    global_ranges = flatten(intervals_df.filter("owner IS NULL"), counts.global_slabs)
    bucket_expr = f"explode(sequence({_magnitude_bucket_expr('low')}, {_magnitude_bucket_expr('high')})) AS owner"
    bucketed_df = global_ranges.rows.selectExpr(
        bucket_expr, "position", "low", "high", "claim AS fallback"
    )
    global_ranges = Ranges(
        bucketed_df,
        global_ranges.longest,
        most_rows=global_ranges.longest + _MAGNITUDE_BUCKETS,
    )

    df = df.selectExpr("*", f"{to_half_cents(amount)} AS _amount")
    df = lookup_range(df, tenant_ranges, "company_id", "_amount")
    df = lookup_range(df, global_ranges, _magnitude_bucket_expr("_amount"), "_amount")
    scope_conditions = {"tenant": "claim IS NOT NULL", "global": "fallback IS NOT NULL"}
    return df.selectExpr(
        "* EXCEPT (_amount, claim, fallback)",
        f"{first_matching_label(scope_conditions, 'none')} AS slab_scope",
        "coalesce(claim, fallback).slab_id AS slab_id",
        "coalesce(claim, fallback).tax_rate AS tax_rate",
    )


def with_statutory_rate(
    df: DataFrame, rates_df: DataFrame, month: str = MONTH_NUMBER
) -> DataFrame:
    """Add the count (``rates_applied``) and sum (``statutory_rate``) of rates for each row's period.

    All global rates and all rates of the row's ``company_id`` in effect by that period apply.
    Rates are therefore cumulative: a new version adds to the old one instead of replacing it.
    """
    intervals_df = _build_rate_intervals(rates_df)
    tenant_rates_df = enable_skew_join(
        intervals_df.filter("_owner IS NOT NULL"), "_owner"
    )
    join_condition = expr(
        "company_id = _owner AND _month >= _low AND (_month < _high) IS NOT FALSE"
    )

    # Global rates have no tenant join key. Send them to every task as an array with one entry per
    # month from their first change to their last, so its size is bounded by the calendar range.
    month_expr = "explode(sequence(_low, coalesce(_high - 1, _low))) AS month"
    monthly_rates_df = intervals_df.filter("_owner IS NULL").selectExpr(
        month_expr, "_own.*"
    )
    global_rates = monthly_rates_df.selectExpr(
        "sort_array(collect_list(struct(*)))"
    ).scalar()
    offset = "_month - get(_global, 0).month"
    global_entry = (
        f"get(_global, if({offset} >= size(_global), size(_global) - 1, {offset}))"
    )

    def build_total_expr(field: str) -> str:
        return f"coalesce(_own.{field}, 0) + coalesce({global_entry}.{field}, 0)"

    df = df.withColumn("_month", expr(month)).join(
        tenant_rates_df, join_condition, "left"
    )
    return df.withColumn("_global", global_rates).selectExpr(
        "* EXCEPT (_month, _owner, _low, _high, _own, _global)",
        f"{build_total_expr('rates')} AS rates_applied",
        f"CAST(({build_total_expr('points')}) * 0.0001 AS {RATE_SUM_TYPE}) AS statutory_rate",
    )


def _build_rate_intervals(rates_df: DataFrame) -> DataFrame:
    """Return cumulative rates per owner, valid from each month with a change to the next, if any."""
    first_month = f"least(greatest({first_effective_month('effective_date')}, 0), {_MAX_MONTH_INDEX})"
    # Pre-aggregate by first effective month so each window partition has at most one row per month.
    rate_changes_df = summarize(
        rates_df.filter("effective_date IS NOT NULL"),
        ["fk_company_id AS _owner", f"{first_month} AS _low"],
        "count(*) AS rates",
        "sum(bigint(rate * 10000)) AS points",
    )
    window = "OVER (PARTITION BY _owner ORDER BY _low)"
    return rate_changes_df.selectExpr(
        "_owner",
        "_low",
        f"lead(_low) {window} AS _high",
        f"struct(sum(rates) {window} AS rates, sum(points) {window} AS points) AS _own",
    )
