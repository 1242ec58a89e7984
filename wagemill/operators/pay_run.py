"""Payroll processing: pay runs, month-end close, reruns, backfills and back pay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wagemill.change import Change, TableEdit, delete_by_keys
from wagemill.functions.logic import any_null
from wagemill.functions.money import total
from wagemill.functions.periods import VALID_PERIOD, timestamp_to_period
from wagemill.functions.values import build_row_exprs
from wagemill.operators import audit, reports
from wagemill.operators.attendance import merge_attendance
from wagemill.operators.entry import get_insert_values
from wagemill.operators.gross_to_net import compute_monthly_pay, compute_request_pay
from wagemill.operators.ledgers import (
    ALLOWANCE_LEDGER,
    DEDUCTION_LEDGER,
    LEDGERS,
    Ledger,
    postings,
)
from wagemill.operators.months import (
    get_valid_attendance,
    get_deduplicated_payrolls,
    build_date_filter,
    build_period_filter,
    get_stored_payrolls,
)
from wagemill.operators.requests import (
    Decisions,
    get_raw_requests,
    reject,
    reject_unless_in,
    get_unique_requests,
    finalize_decisions,
    filter_pending,
)
from wagemill.relational.keyed import (
    semi_join,
    first_per_key,
    lookup,
    anti_join,
    summarize,
    union_all,
)
from wagemill.schema import (
    ALLOWANCES,
    DEDUCTIONS,
    PAY_COLUMNS,
    LOGS,
    PAYROLLS,
    PERIOD,
    TOTAL_COLUMNS,
    Tables,
)
from wagemill.session import run_in_parallel
from wagemill.sources.scratch import materialize

PAID = "PAID"
BACKFILL_TABLE = "computed_payrolls"

# A computed payroll is stored with the same values as an add_payroll request, but marked as paid.
PAID_PAYROLL_VALUES = {**get_insert_values("add_payroll"), "payment_status": repr(PAID)}


def _with_computed_pay(tables: Tables, requests_df: DataFrame) -> DataFrame:
    return compute_request_pay(tables, requests_df).selectExpr(
        *requests_df.columns, *PAY_COLUMNS
    )


def validate_payroll_runs(tables: Tables, feed: DataFrame) -> Decisions:
    """Compute pay for every payroll request, rejecting duplicate employee-months and payroll ids."""
    computed_df, period_filter = run_in_parallel(
        feed.sparkSession,
        [
            lambda: materialize(
                _with_computed_pay(tables, get_unique_requests(feed, "run_payroll"))
            ),
            lambda: build_period_filter(
                get_raw_requests(feed, "run_payroll").filter(VALID_PERIOD)
            ),
        ],
    )
    # Requests whose amounts overflow are still included in the duplicate checks.
    requests_df = computed_df.selectExpr(
        "* EXCEPT (outcome)", "nullif(outcome, 'TOO_LARGE') AS outcome"
    )
    pending_df = filter_pending(requests_df)
    stored_df = get_stored_payrolls(tables)
    unique_df = pending_df.selectExpr(
        "request_seq", "employee_id", *PERIOD, "payroll_id"
    )
    duplicate_checks = {
        "DUPLICATE_PERIOD": (
            stored_df.filter(period_filter),
            ["employee_id", *PERIOD],
            "payroll_id",
        ),
        "DUPLICATE_ID": (stored_df, ["payroll_id"]),
    }
    for outcome, (payrolls_df, key, *extra_columns) in duplicate_checks.items():
        earliest_df = first_per_key(unique_df, key, "request_seq", *extra_columns)
        unique_df = anti_join(earliest_df, semi_join(payrolls_df, pending_df, key), key)
        requests_df = reject_unless_in(
            requests_df, unique_df.select("request_seq"), outcome
        )
    return finalize_decisions(
        reject(requests_df, TOO_LARGE=any_null(*PAY_COLUMNS)), PAID
    )


def _record_paid_runs(
    tables: Tables, paid_df: DataFrame, actions: Sequence[str] = (audit.INSERT_ACTION,)
) -> Change:
    """Build the changes for paid requests: attendance, pay items, payrolls and a log per action."""
    action_literals = ", ".join(map(repr, actions))
    audit_events_df = paid_df.selectExpr(
        "*", f"posexplode(array({action_literals})) AS (place, action)"
    )
    attendance_changes, allowances_df, deductions_df, logs_df = run_in_parallel(
        paid_df.sparkSession,
        [
            partial(merge_attendance, tables, paid_df),
            partial(postings, tables, paid_df, ALLOWANCE_LEDGER),
            partial(postings, tables, paid_df, DEDUCTION_LEDGER),
            partial(
                audit.logs_for,
                tables,
                audit_events_df,
                "action",
                ["request_seq", "place"],
            ),
        ],
    )
    return Change(
        edited=attendance_changes.edited,
        appended={
            **attendance_changes.appended,
            ALLOWANCES.name: allowances_df,
            DEDUCTIONS.name: deductions_df,
            PAYROLLS.name: paid_df.selectExpr(
                *build_row_exprs(PAYROLLS, PAID_PAYROLL_VALUES)
            ),
            LOGS.name: logs_df,
        },
    )


def run_payroll(tables: Tables, feed: DataFrame) -> Change:
    """Pay every valid payroll request. Rejected requests make no changes."""
    decisions = validate_payroll_runs(tables, feed)
    pay_exprs = [
        f"{decisions.if_accepted(column)} AS {column}" for column in PAY_COLUMNS
    ]
    result_df = decisions.rows.selectExpr(
        "request_seq", "payroll_id", "employee_id", "company_id", "outcome", *pay_exprs
    )
    return replace(
        _record_paid_runs(tables, decisions.accepted),
        result=result_df,
        rejects=decisions.rejects,
    )


def close_months(tables: Tables, feed: DataFrame) -> Change:
    """Commit each tenant's month only if all its requests are valid, and report on what was paid."""
    requests_df = validate_payroll_runs(tables, feed).rows
    key = "company_id", *PERIOD
    rejected_count = f"count_if(outcome <> '{PAID}')"
    aggregations = {
        **{name: total(column) for column, name in zip(PAY_COLUMNS, TOTAL_COLUMNS)},
        "allowances_posted": f"{len(ALLOWANCE_LEDGER.items)} * count(*)",
        "deductions_posted": f"count_if({DEDUCTION_LEDGER.posted_when})",
    }
    month_summary_df = summarize(
        requests_df,
        key,
        "count(*) AS requests",
        f"{rejected_count} AS rejected",
        f"if({rejected_count} = 0, 'COMMITTED', 'ROLLED_BACK') AS outcome",
        f"min_by(outcome, if(outcome <> '{PAID}', request_seq, NULL)) AS first_error",
        *(
            f"if({rejected_count} = 0, {agg_expr}, 0) AS {name}"
            for name, agg_expr in aggregations.items()
        ),
    )
    # Requests with a null join key are already rejected, so they do not need their month's outcome.
    outcomes_df = lookup(
        requests_df, month_summary_df.selectExpr(*key, "outcome AS of_month"), key
    ).selectExpr(
        "* EXCEPT (outcome, of_month)",
        f"if(outcome = '{PAID}', of_month, outcome) AS outcome",
    )
    decisions = finalize_decisions(outcomes_df, "COMMITTED")

    change_set = _record_paid_runs(tables, decisions.accepted)
    closing_reports = _build_closing_reports(
        change_set.applied_to(tables), decisions.accepted
    )
    return replace(
        change_set,
        result=month_summary_df,
        rejects=decisions.rejects,
        reports=closing_reports,
    )


def _build_closing_reports(tables: Tables, paid_df: DataFrame) -> Tables:
    item_types_df = paid_df.selectExpr(
        "employee_id", *PERIOD, *ALLOWANCE_LEDGER.type_arguments
    )
    ledger_entries = {
        ledger.table.name: tables[ledger.table.name].filter(
            build_date_filter(paid_df, ledger.date_column)
        )
        for ledger in LEDGERS
    }
    return {
        "register": reports.payroll_register(tables, paid_df.select("payroll_id")),
        "audit_trail": reports.audit_trail(tables, paid_df.select("payroll_id")),
        "pay_items": reports.sum_pay_items(
            ledger_entries, reports.with_full_name(tables, paid_df), item_types_df
        ),
    }


def _get_latest_reruns(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return the latest request matching each stored payroll's id, employee, company and period."""
    join_key = ["payroll_id", "employee_id", "company_id", *PERIOD]
    stored_df = get_stored_payrolls(tables).selectExpr(
        *join_key, "net_salary AS old_net_salary"
    )
    reruns_df = get_unique_requests(feed, "run_payroll").join(stored_df, join_key)
    latest_df = summarize(
        reruns_df, ["payroll_id"], "max_by(struct(*), request_seq) AS request"
    )
    return latest_df.select("request.*")


def _exclude_pay_items(
    ledger: Ledger, items: DataFrame, entries: DataFrame
) -> DataFrame:
    with_period_df = entries.selectExpr("*", *timestamp_to_period(ledger.date_column))
    return anti_join(with_period_df, items, items.columns).drop(*PERIOD)


def _purge_for_rerun(
    tables: Tables, reruns_df: DataFrame
) -> tuple[dict[str, TableEdit], DataFrame]:
    """Return edits that delete the rows replaced by reruns, and deleted row counts per payroll."""
    log_keys_df = reruns_df.selectExpr("payroll_id AS fk_payroll_id")
    edits = {
        PAYROLLS.name: delete_by_keys(reruns_df.select("payroll_id")),
        LOGS.name: delete_by_keys(log_keys_df),
    }
    logs_df = semi_join(tables[LOGS.name], log_keys_df, ["fk_payroll_id"])
    purge_count_dfs = [logs_df.selectExpr("fk_payroll_id AS payroll_id", "1L AS logs")]
    for ledger in LEDGERS:
        key = "fk_employee_id", *PERIOD, ledger.type_column
        type_expr = (
            f"explode(array_distinct(array({', '.join(ledger.type_arguments)})))"
        )
        items_df = reruns_df.selectExpr(
            "payroll_id",
            "employee_id AS fk_employee_id",
            *PERIOD,
            f"{type_expr} AS {ledger.type_column}",
        )
        entries_df = tables[ledger.table.name].selectExpr(
            "*", *timestamp_to_period(ledger.date_column)
        )
        affected_dates_df = semi_join(entries_df, items_df, key).select(
            "fk_employee_id", ledger.date_column
        )
        purge_fn = partial(_exclude_pay_items, ledger, items_df.select(*key))
        edits[ledger.table.name] = TableEdit(purge_fn, [affected_dates_df])
        counts_df = summarize(
            semi_join(entries_df, items_df, key), key, "count(*) AS items"
        )
        purge_count_dfs.append(
            lookup(items_df, counts_df, key, "inner").select("payroll_id", "items")
        )
    agg_exprs = "sum(logs) AS logs", "sum(items) AS items"
    return edits, summarize(union_all(purge_count_dfs), ["payroll_id"], *agg_exprs)


def rerun_payrolls(tables: Tables, feed: DataFrame) -> Change:
    """Rerun stored payrolls: purge each with its logs and pay items, then insert the new one."""
    decisions = finalize_decisions(
        _with_computed_pay(tables, _get_latest_reruns(tables, feed)), "REPLACED"
    )
    purge_edits, purge_counts_df = _purge_for_rerun(tables, decisions.accepted)
    result_df = decisions.rows.join(purge_counts_df, "payroll_id", "left").selectExpr(
        *("payroll_id", "request_seq", "outcome", "old_net_salary", *PAY_COLUMNS),
        "coalesce(logs, 0) AS logs_purged",
        "coalesce(items, 0) AS items_purged",
    )
    change_set = _record_paid_runs(
        tables, decisions.accepted, actions=(audit.DELETED, audit.INSERT_ACTION)
    )
    edits = {**change_set.edited, **purge_edits}
    return replace(
        change_set, result=result_df, edited=edits, rejects=decisions.rejects
    )


def backfill(tables: Tables) -> Change:
    """Compute pay for every month with attendance, into a table separate from stored payrolls."""
    computed_df = compute_monthly_pay(tables, get_valid_attendance(tables).distinct())
    decisions = finalize_decisions(
        computed_df.selectExpr("employee_id", *PERIOD, "outcome", *PAY_COLUMNS),
        "COMPUTED",
    )
    return Change(
        result=decisions.rows,
        replaced={BACKFILL_TABLE: decisions.accepted.drop("outcome")},
        reports={
            "rejects": decisions.rows.filter(f"NOT {decisions.is_accepted}").drop(
                *PAY_COLUMNS
            )
        },
    )


def back_pay(tables: Tables) -> DataFrame:
    """Compute back pay per employee for stored months, using current contracts, ledgers and rules."""
    paid_columns = {column: f"paid_{column}" for column in PAY_COLUMNS}
    recomputed_df = compute_monthly_pay(
        tables,
        get_deduplicated_payrolls(tables, *PAY_COLUMNS).withColumnsRenamed(
            paid_columns
        ),
    )
    due_columns = zip(paid_columns.items(), ("gross_due", "tax_due", "net_due"))
    return summarize(
        recomputed_df,
        ["employee_id"],
        "count_if(outcome IS NULL) AS months_compared",
        "count(outcome) AS months_skipped",
        *(
            f"{total(f'{recomputed} - {paid}')} AS {name}"
            for (recomputed, paid), name in due_columns
        ),
    )
