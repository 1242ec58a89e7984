"""Read requests from the feed and validate them in bulk.

During validation, each request has an ``outcome`` column that is null while it is pending.
Each check sets the outcome of the requests it rejects and preserves earlier rejections.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagemill.functions.logic import any_of, first_matching_label, is_in, map_values
from wagemill.functions.periods import resolve_as_of
from wagemill.functions.text import empty_as_null
from wagemill.functions.values import (
    exceeds_field_limit,
    identity_mapping,
    build_row_exprs,
)
from wagemill.relational.keyed import semi_join, lookup, summarize, with_match_flag
from wagemill.relational.ordered import with_position
from wagemill.request_types import REQUEST_TYPES, REQUESTS, SCOPED_TYPES
from wagemill.schema import CONTRACTS, ID, TEXT, TIME, Tables
from wagemill.sources.scratch import materialize

HEADER_COLUMNS = ("request_seq", "requested_at", "request_type")
NOT_FOUND = "NOT_FOUND"

# Sentinel sequence numbers for the start of stored rows and the end of rows that are never deleted.
# Both values are reserved and cannot be used as a request_seq.
BEFORE_FEED_SEQ = f"{-(2**63)}L"
AFTER_FEED_SEQ = f"{2**63 - 1}L"

_ERROR_CODES = map_values(
    "request_type", {spec.name: spec.error_code for spec in SCOPED_TYPES}
)
ERROR_CODE = f"if(outcome = '{NOT_FOUND}', {_ERROR_CODES}, NULL) AS error_code"


def build_feed(
    arguments: DataFrame, request_type: str, as_of: datetime | None = None
) -> DataFrame:
    """Build a feed of one request type from rows of arguments, for callers without a feed.

    If the ``requested_at`` column is missing, it defaults to ``as_of``. If ``request_seq`` is
    missing, it is assigned by sorting the rows on all columns.
    """
    unknown_columns = set(arguments.columns) - {
        *HEADER_COLUMNS,
        *REQUEST_TYPES[request_type].arguments,
    }
    if unknown_columns:
        raise ValueError(
            f"{request_type} takes no argument {', '.join(sorted(unknown_columns))}"
        )
    if "request_seq" not in arguments.columns:
        arguments = with_position(arguments, arguments.columns, "request_seq")
    provided = identity_mapping(*arguments.columns)
    values = {
        "requested_at": resolve_as_of(as_of),
        **provided,
        "request_type": repr(request_type),
    }
    return arguments.selectExpr(*build_row_exprs(REQUESTS, values))


def is_request_type(*type_names: str) -> str:
    return is_in("request_type", type_names)


def get_raw_requests(feed: DataFrame, *type_names: str) -> DataFrame:
    """Return requests of the given types, including duplicate deliveries. Supports streaming.

    Only the arguments used by a row's request type are kept, and empty strings become null.
    """
    types_by_argument = defaultdict(list)
    for type_name in type_names:
        for argument in REQUEST_TYPES[type_name].arguments:
            types_by_argument[argument].append(type_name)

    def build_argument_expr(argument: str) -> str:
        value = (
            empty_as_null(argument)
            if REQUESTS.field(argument).type == TEXT
            else argument
        )
        if len(types_by_argument[argument]) < len(type_names):
            value = (
                f"if({is_request_type(*types_by_argument[argument])}, {value}, NULL)"
            )
        return f"{value} AS {argument}"

    return feed.filter(is_request_type(*type_names)).selectExpr(
        *HEADER_COLUMNS, *map(build_argument_expr, types_by_argument)
    )


def get_unique_requests(feed: DataFrame, *type_names: str) -> DataFrame:
    """Return deduplicated requests of the given types, each with a null (pending) ``outcome``."""
    return (
        get_raw_requests(feed, *type_names)
        .distinct()
        .selectExpr("*", "string(NULL) AS outcome")
    )


def missing_argument_conditions(*type_names: str) -> dict[str, str]:
    """Map each required argument to a SQL condition: the request's type requires it and it is null."""
    required_by = defaultdict(list)
    for type_name in type_names:
        for argument in REQUEST_TYPES[type_name].required:
            required_by[argument].append(type_name)
    return {
        argument: f"{is_request_type(*types)} AND {argument} IS NULL"
        for argument, types in required_by.items()
    }


def oversized_argument_conditions(*type_names: str) -> dict[str, str]:
    """Map each argument to a SQL condition: its value exceeds the limit of its target column."""
    overflow_checks = defaultdict(list)
    for type_name in type_names:
        for argument in REQUEST_TYPES[type_name].arguments:
            field = REQUEST_TYPES[type_name].target(argument)
            if field.type not in (ID, TIME):
                overflow_checks[argument].append(
                    f"{is_request_type(type_name)} AND {exceeds_field_limit(argument, field)}"
                )
    return {
        argument: any_of(conditions) for argument, conditions in overflow_checks.items()
    }


def is_incomplete(*type_names: str) -> str:
    return any_of(missing_argument_conditions(*type_names).values())


def is_oversized(*type_names: str) -> str:
    return any_of(oversized_argument_conditions(*type_names).values())


def reject(requests: DataFrame, **conditions: str) -> DataFrame:
    """Set each pending request's outcome to the name of the first condition it matches."""
    outcome = f"coalesce(outcome, {first_matching_label(conditions)})"
    return requests.withColumn("outcome", expr(outcome))


def filter_pending(requests: DataFrame, *type_names: str) -> DataFrame:
    """Return the requests not yet rejected, optionally restricted to the given types."""
    return requests.filter(
        f"outcome IS NULL AND {is_request_type(*type_names) if type_names else 'true'}"
    )


def reject_unless_in(requests: DataFrame, keys: DataFrame, outcome: str) -> DataFrame:
    """Reject requests whose arguments have no match in ``keys``, which must be distinct."""
    flagged = with_match_flag(requests, keys, "_found")
    return reject(flagged, **{outcome: "_found IS NULL"}).drop("_found")


def reject_key_conflicts(
    requests: DataFrame,
    outcome: str,
    existing_rows: DataFrame,
    *keys: Mapping[str, str],
) -> DataFrame:
    """Reject requests whose key already exists or is used by an earlier pending request.

    Each key maps columns of ``existing_rows`` to the values a request would write. Keys containing
    a null never conflict. The first use of a key is found by aggregation, so any number of
    requests can share the same key.
    """
    pending = filter_pending(requests)
    for key in keys:
        key_columns = [f"_key_{index}" for index in range(len(key))]
        request_exprs = [
            f"{value} AS {alias}" for value, alias in zip(key.values(), key_columns)
        ]
        existing_exprs = [
            f"{column} AS {alias}" for column, alias in zip(key, key_columns)
        ]
        key_uses = pending.selectExpr(*request_exprs, "request_seq")
        key_uses = key_uses.union(
            semi_join(
                existing_rows.selectExpr(*existing_exprs, BEFORE_FEED_SEQ),
                key_uses,
                key_columns,
            )
        )
        first_uses = summarize(
            key_uses, key_columns, "if(count(*) > 1, min(request_seq), NULL) AS _holder"
        )
        requests = lookup(
            requests.selectExpr("*", *request_exprs), first_uses.dropna(), key_columns
        )
        requests = reject(requests, **{outcome: "_holder < request_seq"}).drop(
            *key_columns, "_holder"
        )
    return requests


def get_target_key_columns(type_name: str) -> list[str]:
    """Return the key columns an update or delete matches on, aliased to their argument names."""
    spec = REQUEST_TYPES[type_name]
    return [f"{spec.target(argument).name} AS {argument}" for argument in spec.match]


def get_matched_rows(
    tables: Tables, requests: DataFrame, type_name: str, *columns: str
) -> DataFrame:
    """Return the stored rows matched by any request. Inactive contracts never match."""
    spec = REQUEST_TYPES[type_name]
    rows = tables[spec.table.name]
    if spec.table is CONTRACTS:
        rows = rows.filter("is_active = 1")
    return semi_join(
        rows.selectExpr(*get_target_key_columns(type_name), *columns),
        requests,
        spec.match,
    )


def reject_unmatched(tables: Tables, requests: DataFrame, type_name: str) -> DataFrame:
    """Reject as NOT_FOUND the updates or deletes that match no row they are allowed to modify."""
    return reject_unless_in(
        requests, get_matched_rows(tables, requests, type_name).distinct(), NOT_FOUND
    )


@dataclass
class Decisions:
    """Requests with their final outcome, which equals ``success`` for accepted requests."""

    rows: DataFrame
    success: str

    @property
    def is_accepted(self) -> str:
        return f"outcome = '{self.success}'"

    @cached_property
    def accepted(self) -> DataFrame:
        return self.rows.filter(self.is_accepted)

    @cached_property
    def rejects(self) -> DataFrame:
        return self.rows.filter(f"NOT {self.is_accepted}").selectExpr("*", ERROR_CODE)

    def if_accepted(self, value: str, otherwise: str = "NULL") -> str:
        return f"if({self.is_accepted}, {value}, {otherwise})"


def finalize_decisions(requests: DataFrame, success_outcome: str) -> Decisions:
    """Accept all pending requests and materialize the decisions for reuse by downstream steps."""
    outcome = expr(f"coalesce(outcome, '{success_outcome}')")
    return Decisions(
        materialize(requests.withColumn("outcome", outcome)), success_outcome
    )
