"""As-of join: aggregate the events for each row's key as of that row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import any_null
from wagemill.relational.keyed import union_all
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates


def as_of(
    rows: DataFrame,
    events: DataFrame,
    agg_function: str = "max",
    later: bool = False,
    largest_group: int | None = None,
) -> DataFrame:
    """Add an aggregate of the events with each row's key, at or before the row's time.

    If ``later`` is true, aggregate the events at or after the row's time instead.

    ``events`` must have the key columns, an integer time column and a value column, in that order.
    ``rows`` must use the same key and time column names. The result is named after the value
    column. Both inputs are unioned and sorted, which avoids joining a row to all events of its key.
    """
    *key, time_col, value_col = events.columns
    # Rows with a null key match no events. Group them by time so that null is not a hot key.
    probe_rows = rows.selectExpr(
        "*", "true AS _asks", f"if({any_null(*key)}, {time_col}, NULL) AS _apart"
    )
    combined = union_all([probe_rows, events.dropna(subset=key)])
    group_cols = [*key, "_apart"]
    order = f"~{time_col}" if later else time_col, "_asks"
    aggregated = with_running_aggregates(
        combined,
        group_cols,
        order,
        {"_found": RunningAggregate(agg_function, value_col)},
        largest_group,
    )
    return aggregated.filter("_asks").selectExpr(
        *rows.columns, f"_found AS {value_col}"
    )
