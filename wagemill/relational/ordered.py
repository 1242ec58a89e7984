"""Row numbers and running aggregates that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagemill.relational.keyed import lookup_with_nulls, summarize
from wagemill.sources.scratch import materialize

# Maximum group size processed as a single window partition.
WINDOW_ROWS = 100_000

# Number of low bits in which monotonically_increasing_id() stores a row's index in its partition.
_PLACE_BITS = 33

# SQL templates that merge two partial aggregates, either of which may be null.
_COMBINED = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """The ``sum``, ``max`` or ``min`` of an expression."""

    function: str
    value: str


def _preceding_window(group_cols: Sequence[str], order: Sequence[str]) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)} {frame})"


def get_max_group_size(rows: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*group_cols).count().selectExpr("max(count)").first()[0] or 0


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    largest_group: int | None = None,
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows of the group (null if there are none).

    Rows are sorted ascending by the ``order`` expressions. Group sizes are counted first, unless
    ``largest_group`` gives an upper bound of at most ``WINDOW_ROWS``. Groups too large for one
    task are range-partitioned into slices and processed in parallel.
    """
    if largest_group is None or largest_group > WINDOW_ROWS:
        hot_keys = (
            rows.groupBy(*group_cols)
            .count()
            .filter(f"count > {WINDOW_ROWS}")
            .drop("count")
        )
        if not hot_keys.isEmpty():
            return _with_sliced_running_aggregates(
                rows, materialize(hot_keys), order, measures
            )
    window = _preceding_window(group_cols, order)
    running_exprs = [
        f"{m.function}({m.value}) {window} AS {name}" for name, m in measures.items()
    ]
    return rows.selectExpr("*", *running_exprs)


def _with_sliced_running_aggregates(
    rows: DataFrame,
    hot: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    group_cols = hot.columns
    slice_key = [*group_cols, "_slice"]
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced = materialize(
        lookup_with_nulls(rows, hot, group_cols, "left_semi")
        .repartitionByRange(*map(expr, [*group_cols, *order]))
        .selectExpr("*", "spark_partition_id() AS _slice")
    )
    unsliced = lookup_with_nulls(rows, hot, group_cols, "left_anti").selectExpr(
        "*", "0 AS _slice"
    )

    prefix_exprs, running_exprs = [], []
    for name, (function, value) in measures.items():
        prior_slices_agg = f"{function}({function}({value})) {_preceding_window(group_cols, ['_slice'])}"
        current_slice_agg = f"{function}({value}) {_preceding_window(slice_key, order)}"
        prefix_exprs.append(f"{prior_slices_agg} AS _before_{name}")
        running_exprs.append(
            f"{_COMBINED[function].format(f'_before_{name}', current_slice_agg)} AS {name}"
        )
    return (
        lookup_with_nulls(
            sliced, summarize(sliced, slice_key, *prefix_exprs), slice_key
        )
        .unionByName(unsliced, allowMissingColumns=True)
        .selectExpr(*rows.columns, *running_exprs)
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    name: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. ``order`` must be unique within each group."""
    with_counts = with_running_aggregates(
        rows, group_cols, order, {name: RunningAggregate("sum", "1")}, largest_group
    )
    return with_counts.withColumn(name, expr(f"coalesce({name}, 0) + 1"))


def with_position(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a contiguous, 0-based global row index, sorted ascending by the ``order`` columns.

    The rows are sorted across the cluster and materialized. Only per-partition row counts are
    collected to the driver, to compute each partition's starting offset.
    """
    indexed = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr("*", f"monotonically_increasing_id() AS {name}")
    )
    partition_id = f"int(shiftright({name}, {_PLACE_BITS}))"
    counts = dict(summarize(indexed, [partition_id], "count(*)").collect())
    sizes = [counts.get(index, 0) for index in range(max(counts, default=0))]
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    local_index = f"({name} & {2**_PLACE_BITS - 1})"
    return indexed.withColumn(
        name, expr(f"array({offsets})[{partition_id}] + {local_index}")
    )
