"""Compare relational primitives with plain Python on code paths normally used for large inputs."""

import random
from contextlib import contextmanager

import pyarrow as pa
import pytest

from tests.support.data import assert_same_rows, collect_dicts, collect_sorted_tuples
from wagemill.cli import JOBS
from wagemill.operators import duplicates
from wagemill.relational import admission, keyed, ordered, ranges
from wagemill.relational.components import find_component_roots
from wagemill.relational.keyed import fan_out_join, lookup, lookup_with_nulls, summarize
from wagemill.relational.ordered import (
    RunningAggregate,
    with_position,
    with_running_aggregates,
)
from wagemill.relational.timeline import as_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def create_df(spark, rows: list[tuple], column_names: str):
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=column_names.split()))


@pytest.mark.parametrize("window_rows", [1000, 30])
def test_running_aggregates_are_unchanged_when_skewed_groups_are_split(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(ordered, "WINDOW_ROWS", window_rows)
    rng = random.Random(1)
    rows = [
        (
            position,
            rng.choice([0, 0, 0, None, None, position]),
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for position in range(400)
    ]
    expected = []
    for position, group, value in rows:
        preceding = [
            v for p, g, v in rows if g == group and p < position and v is not None
        ]
        expected.append(
            (
                position,
                group,
                value,
                *(f(preceding) if preceding else None for f in (sum, max, min)),
            )
        )

    aggregates = {
        function: RunningAggregate(function, "value")
        for function in ("sum", "max", "min")
    }
    with settings(spark, NO_COALESCE_CONF):
        result_df = with_running_aggregates(
            create_df(spark, rows, "place team value"), ["team"], ["place"], aggregates
        )
        assert collect_sorted_tuples(result_df) == expected


def test_positions_are_consecutive_across_partitions(spark):
    keys = [-(2**63), *range(0, 900, 3), 2**40, 2**63 - 1]
    shuffled_keys = random.Random(2).sample(keys, len(keys))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_position(
            create_df(spark, [(key,) for key in shuffled_keys], "key"), ["key"], "place"
        )
        assert len(numbered_df.inputFiles()) > 1
        assert collect_sorted_tuples(numbered_df, "place", "key") == list(
            enumerate(keys)
        )


@pytest.mark.parametrize("fan_out", [200, 6])
def test_range_lookup_returns_min_matching_claim_at_any_depth(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(ranges, "FAN_OUT", fan_out)
    rng = random.Random(3)
    intervals = [
        (
            rng.choice([1, 1, 1, 2]),
            low := rng.randrange(400),
            low + rng.choice([-3, 0, 1, 5, 20, 90]),
            claim,
        )
        for claim in range(80)
    ]
    points = [(owner, value) for owner in (1, 2, 3) for value in range(-2, 500)]
    expected = [
        (
            owner,
            value,
            min(
                (
                    c
                    for o, low, high, c in intervals
                    if o == owner and low <= value < high
                ),
                default=None,
            ),
        )
        for owner, value in points
    ]
    flat_ranges = ranges.flatten(
        create_df(spark, intervals, "owner low high claim"), len(intervals)
    )
    assert (
        collect_sorted_tuples(
            ranges.lookup_range(
                create_df(spark, points, "who value"), flat_ranges, "who", "value"
            )
        )
        == expected
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = random.Random(4).sample(range(1000), 300)
    chain = nodes[:120]
    star = nodes[120:298]
    pair = nodes[298:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        tuple(pair),
        (1001, None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(
        find_component_roots(create_df(spark, edges, "a b"))
    ) == sorted(expected)


def test_as_of_join_includes_equal_timestamps_backward_and_forward(spark):
    df = create_df(spark, [(1, 5), (1, 10), (1, 15), (2, 10), (None, 10)], "key time")
    events_df = create_df(
        spark, [(1, 10, 100), (1, 12, 7), (None, 10, 1)], "key time value"
    )
    assert [row[2] for row in collect_sorted_tuples(as_of(df, events_df, "sum"))] == [
        None,
        100,
        107,
        None,
        None,
    ]
    assert [
        row[2] for row in collect_sorted_tuples(as_of(df, events_df, "min", later=True))
    ] == [7, 7, None, None, None]


def tangled_candidates(draw: random.Random) -> list[tuple]:
    """Generate eight independent groups of candidates that conflict on two keys."""
    return [
        (
            since % 8 * 10 + draw.randrange(3),
            draw.choice([None, *range(since % 8 * 10, since % 8 * 10 + 3)]),
            since + draw.randrange(1, 80),
            since,
        )
        for since in range(300)
    ]


def chained_candidates(draw: random.Random) -> list[tuple]:
    """Generate candidates that share one hot key, each overlapping the next few in time."""
    return [(0, since, since + draw.randrange(2, 5), since) for since in range(300)]


@pytest.mark.parametrize(
    ("make_candidates", "passes"),
    [(tangled_candidates, 1), (tangled_candidates, 3), (chained_candidates, 1)],
)
def test_key_conflict_rejections_match_sequential_processing(
    spark, monkeypatch, make_candidates, passes
):
    monkeypatch.setattr(admission, "PLAIN_PASSES", passes)
    existing_rows = [(0, None, 12), (0, 1, 30)]
    candidates = make_candidates(random.Random(5))
    accepted_rows, expected = list(existing_rows), []
    for *keys, until, since in candidates:
        violated_rules = [
            rule
            for rule, key in enumerate(keys)
            if key is not None
            and any(other[rule] == key and other[2] > since for other in accepted_rows)
        ]
        if violated_rules:
            expected.append((since, violated_rules[0]))
        else:
            accepted_rows.append((*keys, until))
    rejections_df = admission.find_rejections(
        create_df(spark, candidates, "a b until since"),
        create_df(spark, existing_rows, "a b until"),
        [["a"], ["b"]],
    )
    assert collect_sorted_tuples(rejections_df) == expected


@pytest.mark.parametrize("join", [lookup, lookup_with_nulls])
def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, join):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        joined_df = join(df, summarize(df, ["key"], "count(*) AS size"), ["key"])
        partition_stats_df = summarize(
            joined_df.selectExpr("*", "spark_partition_id() AS task"),
            ["task"],
            "count(size)",
            "sum(id)",
        )
        assert (
            max(size for _, size, _ in collect_sorted_tuples(partition_stats_df))
            < 10_000
        )


@pytest.mark.parametrize(
    ("lines", "requests"), [(20_000, 10), (10, 20_000), (1500, 1500)]
)
def test_fan_out_join_spreads_single_key_across_partitions(spark, lines, requests):
    # Always null, but written so that the optimizer cannot constant-fold it.
    key_expr = "if(id < 0, id, NULL) AS key"
    lines_df = spark.range(lines, numPartitions=1).selectExpr("id", key_expr)
    requests_df = spark.range(requests, numPartitions=1).selectExpr(
        "id AS reader", key_expr
    )
    joined_df = fan_out_join(lines_df, requests_df, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_sorted_tuples(joined_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == lines * requests and max(
        partition_sizes
    ) < 0.3 * sum(partition_sizes)


def test_as_of_join_spreads_null_keys_across_partitions(spark):
    df = spark.range(4000).selectExpr("if(id < 0, id, NULL) AS key", "id AS time")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = as_of(
            df, create_df(spark, [(1, 1, 1)], "key time value"), largest_group=3
        )
        partition_stats_df = summarize(
            joined_df, ["spark_partition_id()"], "count_if(value IS NULL)"
        )
        assert max(size for _, size in collect_sorted_tuples(partition_stats_df)) < 1000


@pytest.mark.parametrize(
    "job", ["income_tax_lookup", "tax_cliff_losses", "dedupe_attendance"]
)
def test_results_are_unchanged_when_inputs_exceed_broadcast_threshold(
    spark, runs, monkeypatch, job
):
    baseline_run = runs(job)
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(duplicates, "BROADCAST_ROWS", 0)
    assert_same_rows(
        collect_dicts(JOBS[job](spark, baseline_run.data_dir)), baseline_run.rows
    )
