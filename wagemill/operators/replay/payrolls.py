"""Replay payroll inserts, amendments, deletes and re-inserts, keeping the audit log in sync."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wagemill.change import Change, TableEdit, merge_changes
from wagemill.operators import audit
from wagemill.operators.entry import get_insert_values, validate_arguments
from wagemill.operators.ids import issued_ids
from wagemill.operators.replay.lives import (
    IS_CURRENT,
    TableHistory,
    estimate_max_group_size,
    replay_inserts,
)
from wagemill.operators.requests import (
    BEFORE_FEED_SEQ,
    Decisions,
    is_request_type,
    reject,
    finalize_decisions,
)
from wagemill.operators.updates import AMENDABLE_COLUMNS, AMENDMENT, amended
from wagemill.relational.keyed import semi_join, lookup, anti_join, summarize, union_all
from wagemill.relational.timeline import as_of
from wagemill.schema import LOGS, PAYROLLS, Tables
from wagemill.sources.scratch import materialize

EDIT_TYPES = (AMENDMENT, "delete_payroll", "purge_payroll")


def build_payroll_history(
    tables: Tables,
    inserts: DataFrame,
    edits: DataFrame,
    unique_keys: Mapping[str, Sequence[Sequence[str]]],
    other_removals: Sequence[DataFrame] = (),
    busiest: int | None = None,
) -> TableHistory:
    """Build the payroll history. A payroll exists until it is purged, or deleted by its own company."""
    purges = edits.filter(is_request_type("purge_payroll")).selectExpr(
        "payroll_id", "request_seq"
    )
    deletes = edits.filter(is_request_type("delete_payroll")).selectExpr(
        "payroll_id", "company_id AS fk_company_id", "request_seq"
    )
    removals = [materialize(purges), materialize(deletes), *other_removals]
    column_exprs = get_insert_values("add_payroll")
    return replay_inserts(
        PAYROLLS,
        tables[PAYROLLS.name],
        inserts,
        column_exprs,
        unique_keys,
        removals,
        busiest,
    )


def validate_payroll_requests(
    history: TableHistory, edits: DataFrame, busiest: int | None = None
) -> Decisions:
    """Return the decisions for inserts and edits, with each edit's matching payroll lifetime as ``life``.

    A delete or purge is accepted only if it is the request that ends that lifetime.
    """
    edited_ids = materialize(edits.select("payroll_id"))
    lifetimes = semi_join(history.lives, edited_ids, ["payroll_id"]).selectExpr(
        "payroll_id",
        "since AS request_seq",
        "struct(since, until, fk_company_id) AS life",
    )
    is_applicable = f"if({is_request_type(AMENDMENT)}, life.until > request_seq, life.until = request_seq)"
    edits = reject(
        as_of(edits, lifetimes, largest_group=busiest),
        NOT_FOUND=f"{is_applicable} IS NOT TRUE",
    )
    return finalize_decisions(union_all([history.adds, edits]), "APPLIED")


def _filter_surviving_logs(
    logs: DataFrame, log_deletions: Sequence[DataFrame]
) -> DataFrame:
    """Keep the logs written at or after the latest deletion for their key, if there is one."""
    for deletion in log_deletions:
        key = deletion.columns[:-1]
        logs = lookup(logs, summarize(deletion, key, "max(request_seq) AS wiped"), key)
        logs = logs.filter("wiped IS NULL OR request_seq >= wiped").drop("wiped")
    return logs.selectExpr(*LOGS.columns)


def _build_log_changes(
    tables: Tables, lifetimes: DataFrame, applied: DataFrame, erasures: DataFrame | None
) -> Change:
    """Build the change set that removes deleted logs and appends the new logs that survive.

    Every applied request writes a log. A delete first removes its company's logs for the payroll.
    An erasure removes all logs for the employee's payrolls, then writes one log per payroll.
    """
    event_columns = "request_seq", "requested_at", "payroll_id"
    company_expr = "coalesce(life.fk_company_id, company_id) AS company_id"
    events = applied.selectExpr(
        *event_columns, company_expr, f"{audit.REQUESTED_ACTION} AS action"
    )
    deletes = applied.filter(is_request_type("delete_payroll"))
    payroll_fk = "payroll_id AS fk_payroll_id"
    log_deletions = [
        deletes.selectExpr(payroll_fk, "company_id AS fk_company_id", "request_seq")
    ]
    if erasures is not None:
        erasure_events = erasures.selectExpr(
            "request_seq", "requested_at", "request_seq AS until"
        )
        erased = lifetimes.filter(f"NOT {IS_CURRENT}").join(erasure_events, "until")
        events = events.union(
            erased.selectExpr(*event_columns, "fk_company_id", repr(audit.DELETED))
        )
        log_deletions.append(erased.selectExpr(payroll_fk, "request_seq"))
    log_deletions = [materialize(deletion) for deletion in log_deletions]

    def drop_deleted_logs(stored: DataFrame) -> DataFrame:
        return _filter_surviving_logs(
            stored.selectExpr("*", f"{BEFORE_FEED_SEQ} AS request_seq"), log_deletions
        )

    log_order = "request_seq", "payroll_id"
    new_logs = audit.logs_for(
        tables, events, "action", order=log_order, keep=["request_seq"]
    )
    return Change(
        edited={
            LOGS.name: TableEdit(
                drop_deleted_logs, [union_all(log_deletions).select("fk_payroll_id")]
            )
        },
        appended={
            LOGS.name: _filter_surviving_logs(new_logs, log_deletions),
            **issued_ids(tables, LOGS, new_logs),
        },
    )


def build_payroll_changes(
    tables: Tables,
    history: TableHistory,
    decisions: Decisions,
    erasures: DataFrame | None = None,
) -> Change:
    """Build the net changes to payrolls and logs. ``erasures`` are the applied employee erasure requests."""
    amendments = decisions.accepted.filter(
        f"{is_request_type(AMENDMENT)} AND life.{IS_CURRENT}"
    )
    amendments = materialize(
        amendments.select("payroll_id", "request_seq", *AMENDABLE_COLUMNS)
    )
    added_or_removed = materialize(
        history.lives.filter(f"since > {BEFORE_FEED_SEQ} OR NOT {IS_CURRENT}")
    )
    removed_ids = materialize(
        added_or_removed.filter(f"since = {BEFORE_FEED_SEQ}").select("payroll_id")
    )

    def apply_edits(stored: DataFrame) -> DataFrame:
        return amended(anti_join(stored, removed_ids, ["payroll_id"]), amendments).drop(
            "amendments"
        )

    new_payrolls = amended(added_or_removed.filter(IS_CURRENT), amendments).drop(
        "amendments"
    )
    affected_ids = union_all(
        df.select("payroll_id") for df in (removed_ids, amendments)
    )
    change = Change(
        edited={PAYROLLS.name: TableEdit(apply_edits, [affected_ids])},
        appended={PAYROLLS.name: new_payrolls},
        rejects=decisions.rejects.drop("life"),
    )
    return merge_changes(
        change,
        _build_log_changes(tables, added_or_removed, decisions.accepted, erasures),
    )


def replay_payroll_changes(tables: Tables, feed: DataFrame) -> Change:
    """Apply payroll inserts, amendments, deletes and purges in request order.

    An insert only needs an unused id; foreign keys and pay periods are not checked. The result
    holds the final state of each payroll referenced by a request.
    """
    requests = materialize(validate_arguments(feed, "add_payroll", *EDIT_TYPES))
    max_group_size = estimate_max_group_size(requests, "payroll_id")
    inserts = requests.filter(is_request_type("add_payroll"))
    edits = requests.filter(is_request_type(*EDIT_TYPES))
    unique_keys = {"DUPLICATE_ID": [["payroll_id"]]}
    history = build_payroll_history(
        tables, inserts, edits, unique_keys, busiest=max_group_size
    )
    decisions = validate_payroll_requests(history, edits, max_group_size)
    change = build_payroll_changes(tables, history, decisions)

    updated_tables = change.applied_to(tables)
    request_counts = summarize(
        decisions.rows.filter("payroll_id IS NOT NULL"),
        ["payroll_id"],
        f"count_if({decisions.is_accepted}) AS applied",
        f"count_if(NOT {decisions.is_accepted}) AS refused",
    )
    logs = semi_join(audit.get_payroll_logs(updated_tables), requests, ["payroll_id"])
    result = (
        request_counts.join(
            semi_join(updated_tables[PAYROLLS.name], requests, ["payroll_id"]),
            "payroll_id",
            "left",
        )
        .join(summarize(logs, ["payroll_id"], "count(*) AS logs"), "payroll_id", "left")
        .selectExpr(
            *request_counts.columns,
            "fk_company_id IS NOT NULL AS is_present",
            *AMENDABLE_COLUMNS,
            "coalesce(logs, 0) AS log_count",
        )
    )
    return replace(change, result=result)
