"""Compute row lifetimes: the ``since``/``until`` range of request sequence numbers in which a row exists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wagemill.functions.logic import map_values
from wagemill.functions.values import build_row_exprs
from wagemill.operators.requests import AFTER_FEED_SEQ, BEFORE_FEED_SEQ, filter_pending
from wagemill.relational.admission import find_rejections
from wagemill.relational.keyed import lookup, summarize
from wagemill.relational.ordered import get_max_group_size
from wagemill.relational.timeline import as_of
from wagemill.schema import Table
from wagemill.sources.scratch import materialize

IS_CURRENT = f"until = {AFTER_FEED_SEQ}"


@dataclass(frozen=True)
class TableHistory:
    """A table's insert requests with their outcomes (``adds``) and all its row lifetimes (``lives``)."""

    adds: DataFrame
    lives: DataFrame


def estimate_max_group_size(requests: DataFrame, *keys: str) -> int:
    """Return an upper bound on the number of requests and lifetimes sharing a value of any of ``keys``.

    Computing it once saves each later step from running its own skew detection. Nulls are
    ignored because no step groups rows with a null key.
    """
    key_exprs = ", ".join(f"'{key}=' || {key}" for key in keys)
    key_values = requests.selectExpr(
        f"explode(array_compact(array({key_exprs}))) AS value"
    )
    return 2 * get_max_group_size(key_values, ["value"]) + 1


def _with_earliest_end(df: DataFrame, num_ends: int) -> DataFrame:
    end_columns = [f"_end_{index}" for index in range(num_ends)]
    earliest_end = (
        f"least({', '.join(end_columns)}, {AFTER_FEED_SEQ})"
        if end_columns
        else AFTER_FEED_SEQ
    )
    return df.selectExpr("*", f"{earliest_end} AS until").drop(*end_columns)


def build_stored_lifetimes(stored: DataFrame, *removals: DataFrame) -> DataFrame:
    """Add lifetimes to stored rows. Each of ``removals`` has key columns followed by ``request_seq``."""
    df = stored.selectExpr("*", f"{BEFORE_FEED_SEQ} AS since")
    for index, removal in enumerate(removals):
        key = removal.columns[:-1]
        df = lookup(
            df, summarize(removal, key, f"min(request_seq) AS _end_{index}"), key
        )
    return _with_earliest_end(df, len(removals))


def build_added_lifetimes(
    df: DataFrame, *removals: DataFrame, busiest: int | None = None
) -> DataFrame:
    """Set ``until`` on each new row to the first removal after its ``since``."""
    for index, removal in enumerate(removals):
        key = removal.columns[:-1]
        end_events = removal.selectExpr(
            *key, "request_seq AS since", f"request_seq AS _end_{index}"
        )
        df = as_of(df, end_events, "min", later=True, largest_group=busiest)
    return _with_earliest_end(df, len(removals))


def replay_inserts(
    table: Table,
    stored: DataFrame,
    inserts: DataFrame,
    column_exprs: Mapping[str, str],
    unique_keys: Mapping[str, Sequence[Sequence[str]]],
    removals: Sequence[DataFrame],
    busiest: int | None = None,
) -> TableHistory:
    """Accept the pending ``inserts`` that violate none of ``unique_keys`` as of their ``request_seq``."""
    candidates = filter_pending(inserts).selectExpr(
        *build_row_exprs(table, column_exprs), "request_seq AS since"
    )
    candidates = materialize(
        build_added_lifetimes(candidates, *removals, busiest=busiest)
    )
    existing = build_stored_lifetimes(stored, *removals)

    outcomes, keys = zip(
        *((outcome, key) for outcome, keys in unique_keys.items() for key in keys)
    )
    rejections = find_rejections(candidates, existing, keys, busiest)
    rejection_reason = map_values("rule", dict(enumerate(outcomes)))
    validated = inserts.join(
        rejections.withColumnRenamed("since", "request_seq"), "request_seq", "left"
    )
    return TableHistory(
        adds=validated.selectExpr(
            "* EXCEPT (outcome, rule)",
            f"coalesce(outcome, {rejection_reason}) AS outcome",
        ),
        lives=existing.unionByName(candidates.join(rejections, "since", "left_anti")),
    )
