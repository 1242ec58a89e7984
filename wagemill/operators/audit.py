"""The audit log: one row for every payroll that is inserted, updated or deleted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wagemill.change import Change
from wagemill.functions.logic import map_values
from wagemill.functions.periods import resolve_as_of
from wagemill.operators.ids import generate_rows
from wagemill.operators.requests import HEADER_COLUMNS, is_request_type
from wagemill.schema import LOGS, Tables

# The ``action_type`` labels stored in the audit log for inserts, updates and deletes.
INSERT_ACTION = "INSERT - YENI BORDRO HESAPLANDI"
UPDATE_ACTION = "UPDATE - BORDRO RAKAMLARI DEGISTIRILDI"
DELETED = "DELETE - BORDRO IPTAL EDILDI"

ACTIONS_BY_REQUEST_TYPE = {
    "add_payroll": INSERT_ACTION,
    "amend_payroll": UPDATE_ACTION,
    "delete_payroll": DELETED,
    "purge_payroll": DELETED,
}
REQUESTED_ACTION = map_values(
    "request_type", {**ACTIONS_BY_REQUEST_TYPE, "run_payroll": INSERT_ACTION}
)

# Match on the prefix, because stored labels are free text after the first word.
IS_INSERT = "startswith(action_type, 'INSERT')"
IS_UPDATE = "startswith(action_type, 'UPDATE')"
IS_DELETE = "startswith(action_type, 'DELETE')"


def get_payroll_logs(tables: Tables) -> DataFrame:
    """Return the audit log with ``payroll_id`` and ``company_id`` added as request join keys."""
    join_keys = "fk_payroll_id AS payroll_id", "fk_company_id AS company_id"
    return tables[LOGS.name].selectExpr("*", *join_keys)


def logs_for(
    tables: Tables,
    requests: DataFrame,
    action: str = REQUESTED_ACTION,
    order: Sequence[str] = ("request_seq",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one log row per applied payroll request, using the request's company and timestamp.

    Jobs do not run on behalf of a user, so the user column is null.
    """
    column_exprs = {
        "fk_payroll_id": "payroll_id",
        "fk_company_id": "company_id",
        "action_type": action,
        "action_timestamp": "requested_at",
    }
    return generate_rows(requests, tables, LOGS, column_exprs, order, keep)


def build_delete_logs(
    tables: Tables, payrolls: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Build one DELETE log row, timestamped ``as_of``, per payroll removed by maintenance."""
    delete_requests = payrolls.selectExpr(
        "payroll_id",
        "fk_company_id AS company_id",
        f"{resolve_as_of(as_of)} AS requested_at",
    )
    return logs_for(tables, delete_requests, repr(DELETED), order=["payroll_id"])


def reported_changes(feed: DataFrame) -> DataFrame:
    """Return the feed's payroll changes, assumed already applied, including any redeliveries."""
    is_change = f"{is_request_type(*ACTIONS_BY_REQUEST_TYPE)} AND payroll_id IS NOT NULL AND company_id IS NOT NULL"
    return feed.filter(is_change).selectExpr(
        *HEADER_COLUMNS, "payroll_id", "company_id"
    )


def audit_payroll_changes(tables: Tables, feed: DataFrame) -> Change:
    """Log each distinct change in a feed of payroll changes that were applied upstream."""
    logs = logs_for(tables, reported_changes(feed).distinct())
    return Change(result=logs, appended={LOGS.name: logs})
