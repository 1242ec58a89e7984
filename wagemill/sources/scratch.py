"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wagemill.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories are tracked by the innermost temporary_intermediates block, else process-wide.
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("intermediates")
_process_scratch_dirs: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wagemill-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/wagemill-{app_id}/{label}-{uuid4().hex}"


def write_unmarked(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Parquet to a new directory without a ``_SUCCESS`` marker.

    The directory must not be read until the write has returned.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, partitionBy=partition_by)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``spark`` session if given.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it supports
    column pruning and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(
        _scoped_scratch_dirs.get(_process_scratch_dirs), rows, spark
    )


@contextmanager
def temporary_intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything ``materialize`` writes inside this block when the block exits.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    materialize_outer = partial(
        _materialize_to_parquet, _scoped_scratch_dirs.get(_process_scratch_dirs)
    )
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield materialize_outer
    finally:
        _scoped_scratch_dirs.reset(token)
        _remove_folders(spark, scratch_dirs)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete only the directories that ``materialize`` created in this process.

    DataFrames returned by jobs may read from them, so call this after consuming those results.
    Published datasets never depend on them.
    """
    _remove_folders(spark, _process_scratch_dirs)


def _materialize_to_parquet(
    folders: list[str], rows: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    spark = spark or rows.sparkSession
    scratch_dir = fresh_folder(spark, "step")
    write_unmarked(rows, scratch_dir)
    folders.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def _remove_folders(spark: SparkSession, folders: list[str]) -> None:
    while folders:
        Location(spark, folders.pop()).remove()
