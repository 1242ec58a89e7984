"""Reconcile stored payrolls against ledgers, logs, attendance, contracts and earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import all_matching_labels
from wagemill.functions.money import TOTAL_AMOUNT_TYPE
from wagemill.functions.periods import MONTH_NUMBER
from wagemill.operators.audit import IS_DELETE, IS_INSERT
from wagemill.operators.ledgers import ledger_month_totals
from wagemill.operators.months import (
    get_contract_spans,
    get_deduplicated_payrolls,
    explode_by_month,
    get_payrolls_with_month,
    get_stored_payrolls,
)
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.schema import ATTENDANCE, LOGS, PAYROLLS, PERIOD, Tables

# Gross, tax and net are rounded separately, so they may be off by this much.
ROUNDING_TOLERANCE = "0.01"

# Maximum change in net pay, as a fraction of the previous month's, that is not flagged.
NET_CHANGE_THRESHOLD = "0.2"


def find_net_discrepancies(tables: Tables) -> DataFrame:
    """Find payrolls whose net pay does not reconcile with gross, tax and monthly ledger totals."""
    expected_net = (
        "gross_salary - total_tax + coalesce(untaxed_allowances - deductions, 0)"
    )
    return (
        lookup(
            get_stored_payrolls(tables),
            ledger_month_totals(tables),
            ["employee_id", *PERIOD],
        )
        .selectExpr(
            "payroll_id",
            "employee_id",
            "net_salary",
            f"CAST({expected_net} AS {TOTAL_AMOUNT_TYPE}) AS expected_net",
            f"CAST(net_salary - ({expected_net}) AS {TOTAL_AMOUNT_TYPE}) AS difference",
        )
        .filter(f"abs(difference) > {ROUNDING_TOLERANCE}")
    )


def find_audit_gaps(tables: Tables) -> DataFrame:
    """Find payroll ids whose audit logs are inconsistent with the payroll table."""
    logs_df = tables[LOGS.name].selectExpr(
        "fk_payroll_id AS payroll_id",
        "log_id",
        "action_timestamp",
        f"{IS_INSERT} AS is_insert",
        f"{IS_DELETE} AS is_delete",
    )
    # Each stored payroll is unioned in as a row with null log columns, which sorts before any log.
    log_summary_df = summarize(
        union_all([logs_df.distinct(), tables[PAYROLLS.name].select("payroll_id")]),
        ["payroll_id"],
        "count(log_id) AS logs",
        "any(log_id IS NULL) AS is_stored",
        "any(is_insert IS TRUE) AS was_inserted",
        "max(struct(action_timestamp, log_id, is_delete)).is_delete AS was_deleted",
    )
    finding_conditions = {
        "NO_INSERT_LOG": "is_stored AND NOT was_inserted",
        "DELETED_BUT_STORED": "is_stored AND was_deleted",
        "GONE_WITHOUT_DELETE": "NOT is_stored AND NOT was_deleted",
    }
    return log_summary_df.selectExpr(
        "payroll_id",
        f"explode({all_matching_labels(finding_conditions)}) AS finding",
        "logs",
    )


def find_unmatched_months(tables: Tables) -> DataFrame:
    """Find employee-months that have attendance but no payroll, or vice versa."""
    key = "employee_id", *PERIOD
    combined_df = union_all(
        tables[table.name]
        .selectExpr(*table.business_key, table.id, str(table is PAYROLLS))
        .toDF(*key, "row_id", "is_payroll")
        for table in (ATTENDANCE, PAYROLLS)
    )
    agg_exprs = (
        "count_if(is_payroll) AS payrolls",
        "min(row_id) AS first_id",
        "count(*) AS row_count",
    )
    finding_expr = "if(payrolls = 0, 'NOT_PAID', 'NO_ATTENDANCE') AS finding"
    unmatched_df = summarize(combined_df, key, *agg_exprs).filter(
        "payrolls IN (0, row_count)"
    )
    return unmatched_df.selectExpr(*key, finding_expr, "first_id", "row_count")


def covering_contracts(tables: Tables) -> DataFrame:
    """Count the contracts whose dates cover each payroll's month, and return the latest one."""
    contract_months_df = explode_by_month(
        get_contract_spans(tables),
        get_payrolls_with_month(tables),
        "month BETWEEN first_month AND last_month",
    )
    sort_key = "struct(contract_start_date, ~contract_id)"
    coverage_df = summarize(
        contract_months_df,
        ["employee_id", "month"],
        "count(*) AS contracts",
        f"max_by(struct(contract_id, salary_multiplier), {sort_key}) AS chosen",
    )
    return lookup(
        get_payrolls_with_month(tables), coverage_df, ["employee_id", "month"]
    ).selectExpr(
        "payroll_id", "coalesce(contracts, 0) AS covering_contracts", "chosen.*"
    )


def find_large_net_changes(tables: Tables) -> DataFrame:
    """Find payrolls whose net pay changed by more than 20% from the previous calendar month."""
    payrolls_df = get_deduplicated_payrolls(tables, "net_salary").selectExpr(
        "*", f"{MONTH_NUMBER} AS month"
    )
    # Payrolls are deduplicated, so each window partition has at most one row per month.
    window = "OVER (PARTITION BY employee_id ORDER BY month)"
    previous_net = (
        f"if(lag(month) {window} = month - 1, lag(net_salary) {window}, NULL)"
    )
    return (
        payrolls_df.selectExpr(
            "payroll_id",
            "employee_id",
            *PERIOD,
            f"{previous_net} AS previous_net",
            "net_salary",
        )
        .selectExpr("*", "net_salary - previous_net AS net_change")
        .filter(f"abs(net_change) > {NET_CHANGE_THRESHOLD} * abs(previous_net)")
    )
