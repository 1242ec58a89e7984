"""Tenant requests to delete allowances and payrolls. Only the first delete of a row is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.change import Change, delete_by_keys
from wagemill.functions.money import total
from wagemill.operators.audit import get_payroll_logs, logs_for
from wagemill.operators.requests import (
    ERROR_CODE,
    Decisions,
    get_matched_rows,
    reject,
    reject_unmatched,
    get_unique_requests,
    finalize_decisions,
)
from wagemill.relational.keyed import semi_join, lookup, summarize, union_all
from wagemill.request_types import REQUEST_TYPES, SCOPED_TYPES
from wagemill.schema import ALLOWANCES, LOGS, PAYROLLS, Tables

# True for a request from ``with_targets`` that has no target or is not the first for its target.
TARGET_NOT_FOUND = "NOT request_seq <=> first_seq"


def unmatched_requests(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return updates and deletes that match no row of their tenant, each checked independently."""
    validated = union_all(
        reject_unmatched(
            tables, get_unique_requests(feed, request_type.name), request_type.name
        )
        for request_type in SCOPED_TYPES
    )
    unmatched = validated.filter("outcome IS NOT NULL")
    return unmatched.selectExpr("request_seq", "request_type", "company_id", ERROR_CODE)


def with_targets(
    requests: DataFrame, request_type: str, targets: DataFrame
) -> DataFrame:
    """Join each request to its target and add ``first_seq``, the first request for that target."""
    join_key = list(REQUEST_TYPES[request_type].match)
    first_requests = summarize(requests, join_key, "min(request_seq) AS first_seq")
    return lookup(requests, first_requests.join(targets, join_key), join_key)


def build_delete_results(
    decisions: Decisions, id_column: str, **metric_defaults: str
) -> DataFrame:
    """Return each delete's outcome and metrics, using ``metric_defaults`` for rejected requests."""
    metric_exprs = [
        f"{decisions.if_accepted(name, default)} AS {name}"
        for name, default in metric_defaults.items()
    ]
    return decisions.rows.selectExpr(
        "request_seq", id_column, "outcome", ERROR_CODE, *metric_exprs
    )


def delete_allowances(tables: Tables, feed: DataFrame) -> Change:
    """Delete allowances, including exact duplicates. Stored payrolls are not recomputed."""
    request_type = "delete_allowance"
    requests = get_unique_requests(feed, request_type)
    targets = summarize(
        get_matched_rows(tables, requests, request_type, "amount"),
        REQUEST_TYPES[request_type].match,
        "count(*) AS rows_removed",
        f"{total('amount')} AS amount_removed",
    )
    requests = reject(
        with_targets(requests, request_type, targets), NOT_FOUND=TARGET_NOT_FOUND
    )
    decisions = finalize_decisions(requests, "DELETED")
    return Change(
        result=build_delete_results(
            decisions, ALLOWANCES.id, rows_removed="0", amount_removed="0"
        ),
        edited={
            ALLOWANCES.name: delete_by_keys(decisions.accepted.select(ALLOWANCES.id))
        },
        rejects=decisions.rejects,
    )


def delete_payrolls(tables: Tables, feed: DataFrame) -> Change:
    """Delete payrolls and the tenant's existing logs for them, then append one DELETE log each."""
    request_type = "delete_payroll"
    match_key = REQUEST_TYPES[request_type].match
    requests = get_unique_requests(feed, request_type)
    logs = get_payroll_logs(tables)
    matched_logs = semi_join(logs, requests, ["payroll_id"])
    log_counts = summarize(
        matched_logs, ["payroll_id", "fk_company_id"], "count(*) AS logs"
    )
    targets = summarize(
        get_matched_rows(tables, requests, request_type).join(
            log_counts, "payroll_id", "left"
        ),
        match_key,
        "sum(if(fk_company_id = company_id, logs, 0)) AS logs_removed",
        "sum(if(fk_company_id <> company_id, logs, 0)) + 1 AS logs_left",
    )
    requests = reject(
        with_targets(requests, request_type, targets), NOT_FOUND=TARGET_NOT_FOUND
    )
    decisions = finalize_decisions(requests, "DELETED")
    deleted = decisions.accepted
    tenant_log_keys = deleted.selectExpr(
        "payroll_id AS fk_payroll_id", "company_id AS fk_company_id"
    )
    return Change(
        result=build_delete_results(
            decisions, "payroll_id", logs_removed="0", logs_left="NULL"
        ),
        edited={
            PAYROLLS.name: delete_by_keys(deleted.select("payroll_id")),
            LOGS.name: delete_by_keys(tenant_log_keys),
        },
        appended={LOGS.name: logs_for(tables, deleted)},
        rejects=decisions.rejects,
    )
