"""First-come, first-served enforcement of unique keys that can later be released.

Whether a candidate is admitted depends on which earlier candidates were. Each pass admits the
candidates with no possible earlier conflict and rejects those that conflict with an admitted one.
Only the undecided candidates and the holders of their keys enter the next pass. Two or three
passes are normally enough.

What remains are long dependency chains, which would advance by only one candidate per pass. These
are split into independent conflict groups and resolved in parallel. A group that contends for a
single key takes a logarithmic number of joins, however hot the key is. A group that spans several
keys has no such optimization and is streamed sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagemill.relational.components import find_component_roots
from wagemill.relational.keyed import semi_join, lookup, anti_join, summarize, union_all
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates
from wagemill.relational.timeline import as_of
from wagemill.sources.scratch import materialize, temporary_intermediates

PLAIN_PASSES = 4

# A claim is one (candidate, key) pair. Its ``obstacle`` column identifies the candidate's first
# key with a definite or possible conflict, and is null once the candidate is admitted.
_UNDECIDED = "NOT obstacle.certain"
_KEY = ["rule", "key"]
_HELD = {"held": RunningAggregate("max", "if(admitted, until, NULL)")}


def find_rejections(
    candidates: DataFrame,
    holders: DataFrame,
    keys: Sequence[Sequence[str]],
    largest_group: int | None = None,
) -> DataFrame:
    """Return each rejected candidate's ``since`` and ``rule`` (its first conflicting key's index).

    Each candidate has a unique arrival time, ``since``. If admitted, it holds all its ``keys`` up
    to the later time ``until``. ``holders`` hold their keys from the start, also up to ``until``.
    Keys that contain a null are ignored.
    """
    claims = union_all(
        _build_claims(candidates, holders, rule, key) for rule, key in enumerate(keys)
    )
    rejections = []
    for _ in range(PLAIN_PASSES):
        checked = materialize(_with_first_conflict(claims, largest_group))
        rejections.append(checked.filter("obstacle.certain AND obstacle.rule = rule"))
        undecided = checked.filter(_UNDECIDED)
        if undecided.isEmpty():
            break
        admitted = semi_join(checked.filter("obstacle IS NULL"), undecided, _KEY)
        claims = undecided.unionByName(admitted).selectExpr(
            *_KEY, "since", "until", "obstacle IS NULL AS admitted"
        )
    else:
        with temporary_intermediates(claims.sparkSession) as persist_result:
            rejections.append(
                persist_result(
                    _resolve_chained_rejections(materialize(claims), largest_group)
                )
            )
    return union_all(rejections).select("since", "rule")


def _build_claims(
    candidates: DataFrame, holders: DataFrame, rule: int, key: Sequence[str]
) -> DataFrame:
    claim_exprs = (
        f"{rule} AS rule",
        f"to_json(struct({', '.join(key)})) AS key",
        "until",
    )
    keyed_candidates = candidates.dropna(subset=list(key))
    held_keys = summarize(
        semi_join(holders, keyed_candidates, key), key, "max(until) AS until"
    )
    holder_claims = held_keys.selectExpr(*claim_exprs, "true AS admitted")
    return union_all(
        [
            keyed_candidates.selectExpr(*claim_exprs, "since", "false AS admitted"),
            holder_claims,
        ]
    )


def _with_first_conflict(claims: DataFrame, largest_group: int | None) -> DataFrame:
    end_measures = {**_HELD, "wanted": RunningAggregate("max", "until")}
    with_prior_ends = with_running_aggregates(
        claims, _KEY, ["since"], end_measures, largest_group
    )
    is_held = "(held > since) IS TRUE"
    conflict = (
        f"if(NOT admitted AND wanted > since, struct(rule, {is_held} AS certain), NULL)"
    )
    # A candidate has one claim per key. Holders have a null ``since``, so partition them by key.
    first_conflict = f"min({conflict}) OVER (PARTITION BY since, if(since IS NULL, key, NULL)) AS obstacle"
    return with_prior_ends.selectExpr(*claims.columns, first_conflict)


def _resolve_chained_rejections(
    claims: DataFrame, largest_group: int | None
) -> DataFrame:
    """Determine the admitted candidates, then reject the rest on their first conflicting key."""
    pending = anti_join(
        claims.filter("NOT admitted"),
        _find_blocked_claims(claims, largest_group),
        ["since"],
    )
    pending = materialize(_with_conflict_groups(pending, largest_group))
    key_counts = summarize(pending, ["rivalry", *_KEY], "count(*) AS claimants")
    keys_expr = "collect_list(rule || key) AS keys"
    candidates = summarize(pending, ["rivalry", "since", "until"], keys_expr)
    group_sizes = summarize(candidates, ["rivalry"], "count(*) AS claimants")
    single_key_groups = materialize(
        semi_join(group_sizes, key_counts, group_sizes.columns)
    )

    admitted = _resolve_by_pointer_jumping(
        materialize(semi_join(candidates, single_key_groups, ["rivalry"]))
    ).union(
        _resolve_sequentially(anti_join(candidates, single_key_groups, ["rivalry"]))
    )
    resolved = claims.join(
        admitted.selectExpr("since", "true AS has_won"), "since", "left"
    )
    resolved = materialize(
        resolved.withColumn("admitted", expr("admitted OR has_won IS TRUE"))
    )
    return summarize(
        _find_blocked_claims(resolved, largest_group), ["since"], "min(rule) AS rule"
    )


def _find_blocked_claims(claims: DataFrame, largest_group: int | None) -> DataFrame:
    """Return the claims whose key is still held by an admitted claim when they arrive."""
    with_prior_ends = with_running_aggregates(
        claims, _KEY, ["since"], _HELD, largest_group
    )
    return with_prior_ends.filter("NOT admitted AND held > since")


def _with_conflict_groups(claims: DataFrame, largest_group: int | None) -> DataFrame:
    """Add ``rivalry``, a group id shared by candidates connected by claims that overlap in time."""
    end_measure = {"wanted": RunningAggregate("max", "until")}
    claims = materialize(
        with_running_aggregates(claims, _KEY, ["since"], end_measure, largest_group)
    )
    chain_start_measure = {
        "opener": RunningAggregate("max", "if(wanted > since, NULL, since)")
    }
    with_chain_start = with_running_aggregates(
        claims, _KEY, ["since"], chain_start_measure, largest_group
    )
    roots = find_component_roots(
        with_chain_start.filter("wanted > since").select("since", "opener")
    )
    with_roots = claims.join(roots.withColumnRenamed("node", "since"), "since", "left")
    return with_roots.selectExpr(
        "coalesce(root, since) AS rivalry", *_KEY, "since", "until"
    )


def _resolve_by_pointer_jumping(candidates: DataFrame) -> DataFrame:
    """Return the admitted candidates of single-key conflict groups.

    The earliest candidate is admitted, then the first to arrive once it releases the key, and so
    on. Each pass follows the pointers from all candidates admitted so far, then doubles the
    distance that the pointers span.
    """
    admitted = summarize(candidates, ["rivalry"], "min(since) AS since").select("since")
    releases = candidates.selectExpr("since", "rivalry", "until AS time")
    arrivals = candidates.selectExpr("rivalry", "since AS time", "since AS next")
    pointers = (
        as_of(releases, arrivals, "min", later=True).select("since", "next").dropna()
    )
    while not (pointers := materialize(pointers)).isEmpty():
        admitted = materialize(
            admitted.union(pointers.join(admitted, "since").select("next"))
        )
        next_pointers = pointers.selectExpr("since AS next", "next AS beyond")
        pointers = lookup(pointers, next_pointers, ["next"], "inner").selectExpr(
            "since", "beyond AS next"
        )
    return admitted


def _resolve_sequentially(candidates: DataFrame) -> DataFrame:
    """Return the admitted candidates of arbitrary conflict groups, scanning in arrival order.

    Expired keys are evicted periodically, so task state stays close to the keys currently held.
    """

    def filter_admitted(batches):
        held_until, size_after_eviction = {}, 0

        def try_admit(group_id, since, until, keys):
            nonlocal held_until, size_after_eviction
            if len(held_until) > 2 * size_after_eviction + 1000:
                group_entries = (
                    (key, end) for key, end in held_until.items() if key[0] == group_id
                )
                held_until = {key: end for key, end in group_entries if end > since}
                size_after_eviction = len(held_until)
            if any(held_until.get((group_id, key), since) > since for key in keys):
                return False
            held_until.update(((group_id, key), until) for key in keys)
            return True

        for batch in batches:
            yield batch.loc[
                [try_admit(*row) for row in batch.itertuples(index=False)], ["since"]
            ]

    sorted_candidates = candidates.repartition("rivalry").sortWithinPartitions(
        "rivalry", "since"
    )
    return sorted_candidates.mapInPandas(filter_admitted, "since bigint")
