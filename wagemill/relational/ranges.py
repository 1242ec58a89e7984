"""Range joins whose per-row cost stays low regardless of the number of ranges per owner.

Ranges are half-open intervals ``[low, high)`` keyed by ``owner``. With few ranges per owner, a
lookup is an equi-join on the owner plus a range predicate. Above ``FAN_OUT`` ranges, comparing
every row with every range is too costly, so adjacent ranges are grouped into a hierarchy of
blocks. A lookup then descends the hierarchy with one join per level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wagemill.relational.keyed import broadcast_if_small, enable_skew_join, summarize
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates
from wagemill.sources.scratch import materialize

FAN_OUT = 64

_BLOCK = {"owner": "_owner", "position": "_block", "low": "_low", "high": "_high"}
_OVERLAPS = "low < _high AND high > _low"
_COVERS = "low <= _low AND high >= _high"


@dataclass(frozen=True)
class Ranges:
    """Ranges that do not overlap within an owner.

    ``rows`` has ``owner``, ``low``, ``high``, any payload columns, and a ``position`` in
    ``[0, longest)`` that sorts each owner's ranges in ascending or descending order.
    ``most_rows`` is a measured upper bound on the row count, if known.
    """

    rows: DataFrame
    longest: int
    most_rows: int | None = None

    def levels(self) -> list[DataFrame]:
        """Return the block hierarchy, from the coarsest level down to the individual ranges."""
        rows = materialize(self.rows) if self.longest > FAN_OUT else self.rows
        levels = [rows.withColumnsRenamed(_BLOCK)]
        while FAN_OUT ** len(levels) < self.longest:
            parent_key = "_owner", f"_block div {FAN_OUT} AS _block"
            levels.insert(
                0,
                summarize(
                    levels[0], parent_key, "min(_low) AS _low", "max(_high) AS _high"
                ),
            )
        levels = [enable_skew_join(level, "_owner") for level in levels]
        if self.most_rows is None:
            return levels
        return [broadcast_if_small(level, self.most_rows) for level in levels]


def _within_parent_block(condition: str, depth: int) -> Column:
    return expr(
        f"{condition} AND _within = _block div {FAN_OUT}" if depth else condition
    )


def lookup_range(rows: DataFrame, ranges: Ranges, owner: str, value: str) -> DataFrame:
    """Add the payload columns of the owner's range containing ``value``, or nulls if none does."""
    contains_value = f"{owner} = _owner AND {value} >= _low AND {value} < _high"
    for depth, blocks in enumerate(ranges.levels()):
        if depth:
            rows = rows.withColumn("_within", col("_block")).drop(*_BLOCK.values())
        rows = rows.join(blocks, _within_parent_block(contains_value, depth), "left")
    return rows.drop("_within", *_BLOCK.values())


def flatten(intervals: DataFrame, max_per_owner: int) -> Ranges:
    """Split overlapping intervals into disjoint ranges, each with the lowest covering ``claim``.

    ``intervals`` has ``owner``, ``low``, ``high`` and ``claim``. A null owner is treated as a
    regular key. ``max_per_owner`` is the measured maximum number of intervals per owner.
    """
    max_ranges = 2 * max_per_owner
    intervals = intervals.filter("low < high")
    if max_ranges <= FAN_OUT:
        return Ranges(_flatten_as_lists(intervals), max_ranges)
    return Ranges(_flatten_by_blocks(intervals, max_ranges), max_ranges)


def _flatten_as_lists(intervals: DataFrame) -> DataFrame:
    per_owner = summarize(
        intervals,
        ["owner"],
        "collect_list(struct(claim, low, high)) AS intervals",
        "sort_array(array_union(collect_list(low), collect_list(high))) AS edges",
    )
    segments = per_owner.selectExpr(
        "*", "posexplode(slice(edges, 2, size(edges))) AS (position, high)"
    )
    covering_intervals = "filter(intervals, it -> it.low < high AND it.high >= high)"
    return segments.selectExpr(
        "owner",
        "position",
        "edges[position] AS low",
        "high",
        f"array_min({covering_intervals}).claim AS claim",
    ).filter("claim IS NOT NULL")


def _flatten_by_blocks(intervals: DataFrame, max_ranges: int) -> DataFrame:
    """Push the intervals down a block hierarchy built on the segments between adjacent endpoints.

    Of the intervals that fully cover a block, only the lowest ``claim`` moves to the next level,
    and an interval partially covers at most two blocks. This avoids a quadratic join on nested
    intervals.
    """
    endpoints = intervals.selectExpr(
        "owner", "explode(array(low, high)) AS high"
    ).distinct()
    measures = {
        "low": RunningAggregate("max", "high"),
        "position": RunningAggregate("sum", "1"),
    }
    segments = with_running_aggregates(
        endpoints, ["owner"], ["high"], measures, max_ranges
    ).filter("low IS NOT NULL")

    block_key = "owner", "_block", "_low AS low", "_high AS high"
    for depth, blocks in enumerate(Ranges(segments, max_ranges).levels()):
        overlaps = intervals.join(
            blocks, _within_parent_block(f"owner <=> _owner AND {_OVERLAPS}", depth)
        )
        covered_blocks = summarize(
            overlaps.filter(_COVERS), block_key, "min(claim) AS claim"
        )
        partial_overlaps = overlaps.filter(f"NOT ({_COVERS})").select(
            covered_blocks.columns
        )
        intervals = materialize(
            covered_blocks.union(partial_overlaps).withColumnRenamed(
                "_block", "_within"
            )
        )
    return intervals.withColumnRenamed("_within", "position")
