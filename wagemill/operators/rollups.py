"""Per-tenant aggregates: stored rollups and reports on cost, withholdings and headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.change import Change, delete_by_keys
from wagemill.functions.logic import to_columns
from wagemill.functions.money import STORED_AMOUNT_TYPE, total
from wagemill.functions.periods import timestamp_to_period
from wagemill.operators.definitions import get_definitions
from wagemill.operators.months import (
    get_contract_spans,
    get_deduplicated_attendance,
    get_deduplicated_payrolls,
    explode_by_month,
    build_period_filter,
    get_payrolls_with_month,
    get_stored_payrolls,
)
from wagemill.operators.requests import get_raw_requests
from wagemill.operators.salaries import staff
from wagemill.operators.updates import AMENDMENT, amended, vet_updates
from wagemill.relational.keyed import (
    semi_join,
    first_per_key,
    anti_join,
    summarize,
    union_all,
    with_match_flag,
)
from wagemill.schema import (
    DEDUCTIONS,
    PAY_COLUMNS,
    PAYROLLS,
    PERIOD,
    TOTAL_COLUMNS,
    Tables,
)
from wagemill.sources.scratch import materialize

ROLLUP_TABLE = "payroll_rollup"
MONTHLY_TOTALS_TABLE = "monthly_totals"
MONTHLY_IDS_TABLE = "monthly_payroll_ids"
TENANT_MONTH = ("company_id", *PERIOD)

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000


def _figure_sum_exprs(condition: str | None = None) -> list[str]:
    return [
        f"{total(column, condition)} AS {alias}"
        for column, alias in zip(PAY_COLUMNS, TOTAL_COLUMNS)
    ]


def payroll_rollup(tables: Tables) -> DataFrame:
    """Aggregate payroll counts, employee counts and pay totals per company, by month and by year."""
    grouping_sets = [TENANT_MONTH, TENANT_MONTH[:-1]]
    measures = (
        "count(*) AS payrolls",
        "count(DISTINCT employee_id) AS employees",
        *_figure_sum_exprs(),
    )
    grain = "if(grouping(period_month) = 1, 'year', 'month') AS grain"
    totals = (
        get_stored_payrolls(tables)
        .groupingSets(grouping_sets, *TENANT_MONTH)
        .agg(*to_columns(grain, *measures))
    )
    return totals.selectExpr(
        "company_id", "grain", *PERIOD, "payrolls", "employees", *TOTAL_COLUMNS
    )


def _aggregate_tenant_months(
    payrolls: DataFrame, condition: str = "true", *extra_measures: str
) -> DataFrame:
    id_bounds = [
        f"{agg}(if({condition}, payroll_id, NULL)) AS {agg}_id"
        for agg in ("min", "max")
    ]
    measures = (
        f"count_if({condition}) AS payrolls",
        *_figure_sum_exprs(condition),
        *id_bounds,
        *extra_measures,
    )
    return materialize(summarize(payrolls, TENANT_MONTH, *measures))


def _build_monthly_tables(aggregates: DataFrame) -> Tables:
    return {
        MONTHLY_TOTALS_TABLE: aggregates.drop("min_id", "max_id"),
        MONTHLY_IDS_TABLE: aggregates.select(*TENANT_MONTH, "min_id", "max_id"),
    }


def monthly_totals(tables: Tables) -> Change:
    """Rebuild the stored payroll count, pay totals and payroll id range per tenant-month."""
    return Change(
        replaced=_build_monthly_tables(
            _aggregate_tenant_months(get_stored_payrolls(tables))
        )
    )


def _find_months_to_refresh(
    tables: Tables, amendments: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Return the tenant-months of targeted payrolls, using id ranges for those already deleted."""
    payrolls = get_stored_payrolls(tables)
    requests = union_all([amendments, deletions])
    payroll_months = payrolls.select("payroll_id", *TENANT_MONTH)
    matched = materialize(semi_join(payroll_months, requests, ["payroll_id"]))
    unmatched_deletions = anti_join(deletions, matched, ["payroll_id"])
    candidates = unmatched_deletions.join(tables[MONTHLY_IDS_TABLE], "company_id")
    month_dfs = matched, candidates.filter("payroll_id BETWEEN min_id AND max_id")
    return materialize(
        union_all(df.select(*TENANT_MONTH) for df in month_dfs).distinct()
    )


def refresh_monthly_totals(tables: Tables, feed: DataFrame) -> Change:
    """Merge the feed's amendments and deletions into the stored monthly totals.

    Works whether or not they have already been applied to the payrolls. Only affected months are
    recomputed, each from scratch, so the refresh is idempotent. The result lists the affected
    months; those left empty are dropped from the table.
    """
    amendments = vet_updates(tables, feed, AMENDMENT).accepted
    deletions = (
        get_raw_requests(feed, "delete_payroll")
        .select("payroll_id", "company_id")
        .distinct()
    )
    months = _find_months_to_refresh(tables, amendments, deletions)
    month_keys = months.withColumnRenamed("company_id", "fk_company_id")
    stored = semi_join(
        tables[PAYROLLS.name].filter(build_period_filter(months)),
        month_keys,
        month_keys.columns,
    )
    payrolls = get_stored_payrolls({PAYROLLS.name: amended(stored, amendments)})
    payrolls = with_match_flag(payrolls, deletions, "deleted")
    new_totals = _aggregate_tenant_months(
        union_all([payrolls, months]),
        "payroll_id IS NOT NULL AND deleted IS NULL",
        "any(deleted OR amendments > 0) AS is_named",
    )

    old_totals = tables[MONTHLY_TOTALS_TABLE].selectExpr(
        *TENANT_MONTH, "payrolls AS payrolls_before", "net_total AS net_before"
    )
    net_change = (
        "CAST(net_total - coalesce(net_before, 0) AS decimal(25,2)) AS net_change"
    )
    result = (
        new_totals.join(old_totals, list(TENANT_MONTH), "left")
        .filter("is_named OR payrolls <> payrolls_before OR net_total <> net_before")
        .selectExpr(*TENANT_MONTH, "payrolls", *TOTAL_COLUMNS, net_change)
    )
    refreshed = _build_monthly_tables(
        new_totals.filter("payrolls > 0").drop("is_named")
    )
    return Change(
        result=result,
        edited=dict.fromkeys(refreshed, delete_by_keys(months)),
        appended=refreshed,
    )


def department_costs(tables: Tables) -> DataFrame:
    """Sum gross pay, days and overtime per company, month and the employees' current department."""
    employee_departments = staff(tables, "fk_department_id AS department_id").drop(
        "company_id"
    )
    payrolls = (
        get_deduplicated_payrolls(tables, "company_id", "gross_salary")
        .join(get_deduplicated_attendance(tables), ["employee_id", *PERIOD], "left")
        .join(employee_departments, "employee_id", "left")
    )
    measures = {
        "payrolls": "count(*)",
        "gross_total": total("gross_salary"),
        "days_total": "CAST(coalesce(sum(worked_days), 0) AS decimal(15,1))",
        "overtime_total": "CAST(coalesce(sum(overtime_hours), 0) AS decimal(15,1))",
    }
    group_keys = *TENANT_MONTH, "department_id"
    costs = summarize(
        payrolls,
        group_keys,
        *(f"{expr} AS {alias}" for alias, expr in measures.items()),
    )
    department_names = get_definitions(
        tables, "department", "department_id", "entry_name AS department_name"
    )
    return costs.join(department_names, "department_id", "left").selectExpr(
        *group_keys, "department_name", *measures
    )


def deduction_remittance(tables: Tables) -> DataFrame:
    """Sum the amounts withheld per company, deduction type and month, after deduplication."""
    deduplicated = first_per_key(
        tables[DEDUCTIONS.name],
        DEDUCTIONS.business_key,
        DEDUCTIONS.id,
        "fk_company_id",
        "amount",
    )
    withheld = summarize(
        deduplicated,
        [
            "fk_company_id AS company_id",
            "fk_deduction_type_id AS type_id",
            *timestamp_to_period("deduction_date"),
        ],
        "count(*) AS entries",
        "count(DISTINCT fk_employee_id) AS employees",
        f"{total('amount')} AS amount_total",
    )
    type_names = get_definitions(
        tables, "deduction_type", "type_id", "entry_name AS type_name"
    )
    return withheld.join(type_names, "type_id", "left").selectExpr(
        "company_id",
        "type_id",
        *PERIOD,
        "type_name",
        "entries",
        "employees",
        "amount_total",
    )


def _build_employment_spells(tables: Tables) -> DataFrame:
    """Merge each employee's contracts into ranges of consecutive months (gaps and islands)."""
    # Keep one row per employee and start month, so the number of months bounds each window partition.
    spans = summarize(
        get_contract_spans(tables),
        ["employee_id", "first_month"],
        "max(last_month) AS last_month",
    )
    window_spec = "PARTITION BY employee_id ORDER BY first_month"
    max_prior_end = f"max(last_month) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered_spans = spans.selectExpr(
        "*", f"first_month > {max_prior_end} + 1 AS follows_gap"
    ).selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS spell")
    bounds = "min(first_month) AS first_month", "max(last_month) AS last_month"
    return summarize(numbered_spans, ["employee_id", "spell"], *bounds)


def headcount_movement(tables: Tables) -> DataFrame:
    """Count employees under contract, joiners and leavers per company for each month with payrolls."""
    spells = _build_employment_spells(tables).join(staff(tables), "employee_id")
    return summarize(
        explode_by_month(
            spells,
            get_payrolls_with_month(tables),
            "month BETWEEN first_month AND last_month",
        ),
        TENANT_MONTH,
        "count(*) AS headcount",
        "count_if(month = first_month) AS joiners",
        "count_if(month = last_month) AS leavers",
    )


def pay_percentiles(tables: Tables) -> DataFrame:
    """Compute approximate gross pay percentiles per year, by company and across all companies."""
    # approx_percentile uses doubles, which represent any stored amount exactly in whole cents.
    fractions = ", ".join(map(str, PERCENTILES.values()))
    percentile_expr = f"approx_percentile(bigint(gross_salary * 100), array({fractions}), {PERCENTILE_ACCURACY})"
    group_keys = "company_id", "period_year"
    grouped = get_stored_payrolls(tables).groupingSets(
        [group_keys, group_keys[1:]], *group_keys
    )
    amount_exprs = [
        f"CAST(cents[{index}] * 0.01 AS {STORED_AMOUNT_TYPE}) AS {name}"
        for index, name in enumerate(PERCENTILES)
    ]
    aggregated = grouped.agg(
        *to_columns("count(*) AS payrolls", f"{percentile_expr} AS cents")
    )
    return aggregated.selectExpr(*group_keys, "payrolls", *amount_exprs)
