"""Shared run-and-publish logic for jobs that modify tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wagemill.change import Change
from wagemill.sources.dataset import Dataset, Publication

# Name of the report that stores a job's result in the published version.
RESULT = "result"


def apply_requests(
    operator: Callable[..., Change],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    strict: bool = False,
    **options: object,
) -> DataFrame:
    """Run ``operator`` on a dataset and its feed, publish the change set and return its result."""
    dataset = Dataset(spark, data_dir)
    publication = Publication(dataset, out_dir, operator.__name__, **options)
    if (
        publication.finished is not None
        and RESULT in publication.finished.manifest["reports"]
    ):
        if strict:
            Change(rejects=publication.finished.report("rejects")).raise_on_rejects()
        return publication.finished.report(RESULT)
    change = operator(dataset, dataset.feed, **options)
    if strict:
        change.raise_on_rejects()
    return _publish_with_result(change, publication, out_dir)


def apply_to_tables(
    operator: Callable[..., Change],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    **options: object,
) -> DataFrame:
    """Run an ``operator`` that needs no requests, publish the change set and return its result."""
    dataset = Dataset(spark, data_dir)
    publication = Publication(dataset, out_dir, operator.__name__, **options)
    if (
        publication.finished is not None
        and RESULT in publication.finished.manifest["reports"]
    ):
        return publication.finished.report(RESULT)
    return _publish_with_result(operator(dataset, **options), publication, out_dir)


def _publish_with_result(
    change: Change, publication: Publication, out_dir: str | None
) -> DataFrame:
    """Publish the change set with its result, so a rerun with the same ``out_dir`` is a no-op.

    A full-table result is not stored; a rerun recomputes it from input verified to be identical.
    """
    if out_dir is None or change.shows_whole_table:
        publication.publish(change)
        return change.result
    reports = {**change.reports, RESULT: change.result}
    return publication.publish(replace(change, reports=reports)).report(RESULT)
