"""Analysis of take-home pay, which can decrease when gross pay moves into a higher tax slab.

Take-home pay depends only on the slabs and the statutory rate, together called a regime. Tenants
without their own slabs share the regimes with a null ``company_id``. Results are precomputed once
per regime as ranges, so each row needs only a single range lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.money import (
    STORED_AMOUNT_TYPE,
    TOTAL_AMOUNT_TYPE,
    WITHHOLDING_RATE,
    to_half_cents,
)
from wagemill.functions.periods import VALID_PERIOD
from wagemill.operators.months import get_valid_payrolls
from wagemill.operators.pay_rules import (
    SlabCounts,
    count_slabs,
    build_slab_intervals,
    with_statutory_rate,
    with_tax_slab,
)
from wagemill.operators.requests import get_unique_requests
from wagemill.relational.keyed import (
    semi_join,
    lookup,
    lookup_with_nulls,
    union_all,
    cross_join_shared,
)
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates
from wagemill.relational.ranges import Ranges, flatten, lookup_range
from wagemill.schema import PERIOD, RATES, SLABS, Tables
from wagemill.sources.scratch import materialize

_TAKE_HOME_SHARE = f"(1 - {WITHHOLDING_RATE})"
_REGIME_KEY = "struct(company_id, statutory_rate)"
_SCHEDULE_REGIME_KEY = "struct(schedule AS company_id, statutory_rate)"
_AMOUNT_UPPER_BOUND = 10**16


def _with_tax_schedule(df: DataFrame, slabs: DataFrame) -> DataFrame:
    """Add a ``schedule`` column: the company id if the company has its own slabs, otherwise null."""
    tenant_schedules = slabs.selectExpr(
        "fk_company_id AS company_id", "fk_company_id AS schedule"
    )
    return lookup(df, tenant_schedules.distinct(), ["company_id"])


def _get_distinct_regimes(df: DataFrame) -> DataFrame:
    return df.selectExpr("schedule AS company_id", "statutory_rate").distinct()


def _union_global_rows(
    tenant_rows: DataFrame,
    global_rows: DataFrame,
    regimes: DataFrame,
    slab_counts: SlabCounts,
) -> DataFrame:
    """For each schedule in ``regimes``, union its ``tenant_rows`` with all ``global_rows``."""
    companies = regimes.select("company_id").distinct()
    tenant_rows = semi_join(
        tenant_rows.selectExpr("*", "fk_company_id AS company_id"),
        companies,
        ["company_id"],
    )
    return union_all(
        [
            tenant_rows,
            cross_join_shared(companies, global_rows, slab_counts.global_slabs),
        ]
    )


def _find_best_lower_slab_bounds(
    slabs: DataFrame, regimes: DataFrame, slab_counts: SlabCounts
) -> Ranges:
    """For each regime and gross range, find the slab maximum below it with the highest take-home."""
    global_bounds = (
        slabs.filter("fk_company_id IS NULL").select("max_income").distinct()
    )
    # A null edge represents the open-ended range above a company's highest slab bound.
    bounds = _union_global_rows(slabs, global_bounds, regimes, slab_counts).selectExpr(
        "company_id", "explode(array(max_income, NULL)) AS edge"
    )
    bounds_with_slab = with_tax_slab(bounds.distinct(), slabs, "edge", slab_counts)
    candidates = lookup_with_nulls(
        bounds_with_slab, regimes, ["company_id"], "inner"
    ).selectExpr(
        f"{_REGIME_KEY} AS owner",
        f"coalesce({to_half_cents('edge')} + 1, {_AMOUNT_UPPER_BOUND}) AS high",
        f"struct(edge * {_TAKE_HOME_SHARE} AS take_home, -edge AS lowness, edge) AS option",
    )
    max_group_size = slab_counts.of_largest_tenant + slab_counts.global_slabs + 1
    running_aggs = {
        "low": RunningAggregate("max", "high"),
        "position": RunningAggregate("sum", "1"),
        "best": RunningAggregate("max", "option"),
    }
    ranges = with_running_aggregates(
        candidates, ["owner"], ["high"], running_aggs, max_group_size
    ).drop("option")
    return Ranges(
        materialize(ranges.filter("best.take_home IS NOT NULL")), max_group_size
    )


def tax_cliff_losses(tables: Tables) -> DataFrame:
    """Return payrolls whose take-home pay would be higher with a lower gross at a slab maximum."""
    slabs = tables[SLABS.name]
    slab_counts = count_slabs(slabs)
    payrolls = get_valid_payrolls(tables)
    join_keys = ["company_id", *PERIOD]
    months = with_statutory_rate(
        payrolls.select(join_keys).distinct(), tables[RATES.name]
    )
    months = materialize(_with_tax_schedule(months, slabs))

    payrolls = with_tax_slab(
        payrolls.join(months, join_keys), slabs, "gross_salary", slab_counts
    )
    best_bounds = _find_best_lower_slab_bounds(
        slabs, _get_distinct_regimes(months), slab_counts
    )
    loss = f"best.take_home - gross_salary * {_TAKE_HOME_SHARE}"
    payrolls = payrolls.selectExpr("*", f"{to_half_cents('gross_salary')} AS level")
    return (
        lookup_range(payrolls, best_bounds, _SCHEDULE_REGIME_KEY, "level")
        .filter(f"{loss} > 0")
        .selectExpr(
            "payroll_id",
            "gross_salary",
            "best.edge AS better_gross",
            f"CAST({loss} AS {TOTAL_AMOUNT_TYPE}) AS loss",
        )
    )


def _find_lowest_feasible_bands(slabs: DataFrame, regimes: DataFrame) -> Ranges:
    """For each regime, map ranges of net pay to the lowest gross band that can produce them.

    Each band covers the net amounts above the maximum of all lower bands, up to its own maximum.
    Ranges exclude their upper bound, so they are defined on the negated net pay.
    """
    slab_counts = count_slabs(slabs)
    # Skip global slabs that are fully shadowed by others, to avoid replicating them per company.
    global_slabs = slabs.filter("fk_company_id IS NULL")
    effective_ids = flatten(
        build_slab_intervals(global_slabs), slab_counts.global_slabs
    ).rows.select("claim.slab_id")
    applicable_slabs = _union_global_rows(
        slabs, semi_join(global_slabs, effective_ids, ["slab_id"]), regimes, slab_counts
    )
    intervals = build_slab_intervals(applicable_slabs, owner="company_id")
    schedules = flatten(
        intervals, slab_counts.of_largest_tenant + slab_counts.global_slabs
    )
    # Convert each half-cent range back to the non-negative whole-cent amounts it contains.
    bands = schedules.rows.selectExpr(
        "owner AS company_id",
        "position",
        "claim.slab_id",
        "claim.tax_rate",
        f"try_cast(shiftright(greatest(low, 0) + 1, 1) * 0.01 AS {STORED_AMOUNT_TYPE}) AS least_gross",
        f"try_cast(shiftright(high - 1, 1) * 0.01 AS {STORED_AMOUNT_TYPE}) AS most_gross",
    ).filter("least_gross <= most_gross")
    band_net_limits = lookup_with_nulls(
        bands, regimes, ["company_id"], "inner"
    ).selectExpr(
        f"{_REGIME_KEY} AS owner",
        "position",
        "slab_id",
        "least_gross",
        f"{_TAKE_HOME_SHARE} AS kept",
        f"-greatest(least_gross * {_TAKE_HOME_SHARE}, most_gross * {_TAKE_HOME_SHARE}) AS low",
    )
    running_aggs = {"reached": RunningAggregate("min", "low")}
    ranges = with_running_aggregates(
        band_net_limits, ["owner"], ["position"], running_aggs, schedules.longest
    )
    upper_bound = f"coalesce(reached, {_AMOUNT_UPPER_BOUND}) AS high"
    ranges = ranges.selectExpr("* EXCEPT (reached)", upper_bound)
    return Ranges(ranges.filter("low < high"), schedules.longest)


def net_to_gross(tables: Tables, feed: DataFrame) -> DataFrame:
    """Find the smallest whole-cent gross that yields at least each add_payroll request's net pay."""
    is_complete = (
        f"company_id IS NOT NULL AND net_salary IS NOT NULL AND {VALID_PERIOD}"
    )
    requests = get_unique_requests(feed, "add_payroll").filter(is_complete)
    slabs = tables[SLABS.name]
    targets = materialize(
        with_statutory_rate(
            _with_tax_schedule(requests, slabs), tables[RATES.name]
        ).selectExpr(
            "request_seq", "schedule", "statutory_rate", "net_salary AS target_net"
        )
    )
    bands = _find_lowest_feasible_bands(slabs, _get_distinct_regimes(targets))

    # Both operands have four decimal places, so this integer division gives the exact ceiling.
    gross_cents = "(target_net * 100 + kept - 0.0001) div kept"
    needed_gross = (
        f"if(least_gross * kept >= target_net, least_gross, ({gross_cents}) * 0.01)"
    )
    return lookup_range(targets, bands, _SCHEDULE_REGIME_KEY, "-target_net").selectExpr(
        "request_seq",
        "target_net",
        f"CAST({needed_gross} AS {STORED_AMOUNT_TYPE}) AS needed_gross",
        "slab_id",
    )
