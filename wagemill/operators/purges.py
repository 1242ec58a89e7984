"""Purge rows by id before a rerun. Deletes do not cascade, and unmatched ids are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wagemill.change import Change, delete_by_keys
from wagemill.operators.audit import (
    DELETED,
    get_payroll_logs,
    logs_for,
    build_delete_logs,
)
from wagemill.operators.links import count_child_rows
from wagemill.operators.months import get_stored_payrolls
from wagemill.operators.requests import get_raw_requests
from wagemill.relational.keyed import (
    Ids,
    semi_join,
    first_per_key,
    summarize,
    filter_by_ids,
    with_match_flag,
)
from wagemill.schema import LOGS, PARENT_TABLES, PAYROLLS, STORED_TABLES, Table, Tables
from wagemill.sources.scratch import materialize


def purge_payrolls(tables: Tables, feed: DataFrame) -> Change:
    """Delete requested payrolls by id alone, keeping their logs and adding a DELETE log for each."""
    requests_df = get_raw_requests(feed, "purge_payroll")
    earliest_df = first_per_key(
        requests_df, ["payroll_id"], "request_seq", "requested_at"
    )
    stored_df = get_stored_payrolls(tables).selectExpr(
        "payroll_id", "company_id", "net_salary"
    )
    purged_df = materialize(stored_df.join(earliest_df, "payroll_id"))

    logs_df = semi_join(get_payroll_logs(tables), purged_df, ["payroll_id"])
    log_counts_df = summarize(logs_df, ["payroll_id"], "count(*) AS logs")
    result_exprs = "requested_at AS purged_at", "coalesce(logs, 0) + 1 AS logs_after"
    return Change(
        result=purged_df.join(log_counts_df, "payroll_id", "left").selectExpr(
            *stored_df.columns, *result_exprs
        ),
        edited={PAYROLLS.name: delete_by_keys(purged_df.select("payroll_id"))},
        appended={LOGS.name: logs_for(tables, purged_df, repr(DELETED))},
    )


def _compute_purge_outcomes(
    tables: Tables, table: Table, matched_df: DataFrame
) -> DataFrame:
    ids_df = matched_df.select(table.id).distinct()
    if table not in PARENT_TABLES:
        return ids_df.selectExpr("*", "'PURGED' AS outcome")
    parent_ids_df = count_child_rows(tables, table, matched_df).selectExpr(
        f"parent_id AS {table.id}"
    )
    flagged_df = with_match_flag(ids_df, parent_ids_df.distinct(), "is_parent")
    return flagged_df.selectExpr(
        table.id, "if(is_parent, 'HAS_CHILDREN', 'PURGED') AS outcome"
    )


def purge_rows(
    tables: Tables,
    table_name: str,
    ids: Ids | None = None,
    id_range: Sequence[int] | None = None,
    as_of: datetime | None = None,
) -> Change:
    """Delete rows from any table whose id is in ``ids`` or within the inclusive ``id_range``.

    Rows referenced by a foreign key are kept, with the outcome HAS_CHILDREN. A purged payroll
    keeps its logs and gets a DELETE log with the timestamp ``as_of``.
    """
    if (ids is None) == (id_range is None):
        raise ValueError("give either ids or id_range")
    table = STORED_TABLES[table_name]
    df = tables[table_name]
    matched_df = filter_by_ids(df, table.id, ids)
    if id_range is not None:
        matched_df = matched_df.filter(col(table.id).between(*id_range))

    outcomes_df = materialize(_compute_purge_outcomes(tables, table, matched_df))
    return Change(
        result=outcomes_df.withColumnRenamed(table.id, "row_id"),
        edited={
            table_name: delete_by_keys(
                outcomes_df.filter("outcome = 'PURGED'").select(table.id)
            )
        },
        appended=(
            {LOGS.name: build_delete_logs(tables, matched_df, as_of)}
            if table is PAYROLLS
            else {}
        ),
    )
