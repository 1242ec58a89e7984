"""Run a streaming job over a table and publish one dataset version per micro-batch.

Payroll input can arrive months late or be duplicated and must never be dropped, so no watermark
could safely evict state from a state store. Each job keeps its state in its own tables instead,
which are published in the same commit as its output. Processing is idempotent, whether a batch is
replayed after a restart or another job has copied the same rows into new files.

A stream can be resumed on a later version of its dataset. It continues from its checkpoint if its
results are still valid for that version, and otherwise reprocesses that version's source in full.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wagemill.change import Change, TableEdit
from wagemill.functions.logic import any_of
from wagemill.relational.keyed import summarize, union_all
from wagemill.schema import Table, Tables
from wagemill.sources.dataset import Dataset, publish
from wagemill.sources.extracts import own_rows, stored_at
from wagemill.sources.files import Location
from wagemill.sources.scratch import fresh_folder, materialize, temporary_intermediates

# Every MERGE_EVERY versions, compact the stream's output files smaller than SMALL_FILE_BYTES.
MERGE_EVERY = 32
SMALL_FILE_BYTES = 8 << 20

# Limits the number of range predicates used to look up a batch's IDs.
ID_RANGES = 32


@dataclass(frozen=True)
class StreamJob:
    """Definition of a streaming job.

    ``select`` filters and projects the source stream, and ``apply`` processes one micro-batch.
    ``keeps`` lists the job's own state and output tables. ``reads`` lists the base tables it only
    reads, and ``writes`` those it also modifies.
    """

    name: str
    source: Table
    select: Callable[[DataFrame], DataFrame]
    apply: Callable[[Tables, DataFrame], Change]
    keeps: tuple[str, ...]
    reads: tuple[str, ...] = ()
    writes: tuple[str, ...] = ()


def read_stream(
    dataset: Dataset, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream using its declared schema.

    Paths on the same file system are combined into one glob pattern. They remain a single source
    as paths are added, and Spark's checkpoint identifies new files by name.
    """
    paths_by_root = defaultdict(list)
    for path in dataset.paths(table.name):
        root, relative_path = re.fullmatch(
            r"([^/]*(?://[^/]*)?/)(.*)", stored_at(path)
        ).groups()
        paths_by_root[root].append(re.sub(r"[,{}]", r"\\\g<0>", relative_path))
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = dataset.spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    patterns = (
        f"{root}{{{','.join(paths)}}}" for root, paths in sorted(paths_by_root.items())
    )
    return own_rows(
        lambda schema: union_all(map(reader.schema(schema).parquet, patterns)),
        table.struct,
        dataset.paths(table.name),
    )


def filter_unseen_rows(
    tables: Tables, batch_df: DataFrame, seen_table: str, id_col: str
) -> DataFrame:
    """Return the rows of a batch whose ID is not yet in ``seen_table``.

    Only the ID ranges present in the batch are scanned, so Parquet predicate pushdown can skip
    the history between a late-arriving row and the recent ones.
    """
    if seen_table not in tables:
        return batch_df
    min_max_exprs = f"min({id_col}) AS low", f"max({id_col}) AS high"
    min_id, max_id = batch_df.selectExpr(*min_max_exprs).first()
    range_width = ((max_id or 0) - (min_id or 0)) // ID_RANGES + 1
    id_ranges = (
        summarize(batch_df, [f"{id_col} DIV {range_width} AS part"], *min_max_exprs)
        .dropna()
        .collect()
    )
    range_filter = any_of(
        f"{id_col} BETWEEN {low} AND {high}" for _, low, high in id_ranges
    )
    return batch_df.join(tables[seen_table].filter(range_filter), id_col, "left_anti")


def current_version(spark: SparkSession, out_dir: str) -> Dataset | None:
    """Return the latest version a stream has published in ``out_dir``, or None if there is none."""
    versions_dir = Location(spark, out_dir) / "versions"
    candidates = (
        Dataset(spark, f"{versions_dir.uri}/{name}")
        for name in reversed(versions_dir.children())
    )
    return next((dataset for dataset in candidates if dataset.is_published), None)


def run_stream(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> Tables:
    """Process the files that have arrived since the last run with the same ``out_dir``.

    Returns the updated tables.
    """
    base_dataset = Dataset(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, job.name)
    latest_dataset = current_version(spark, out_dir)
    next_version = (
        0
        if latest_dataset is None
        else int(latest_dataset.folder.rpartition("/")[2]) + 1
    )
    tables = (
        None
        if latest_dataset is None
        else _resume_dataset(job, base_dataset, latest_dataset)
    )
    if tables is None:
        # A job that writes to base tables retains its state, which tracks what they contain.
        retained_tables = [
            name for name in base_dataset if job.writes or name not in job.keeps
        ]
        tables = base_dataset.relisted(base_dataset.listing(retained_tables))
        checkpoint_name = f"from-{next_version}-{base_dataset.fingerprint(job.reads + job.writes)[:12]}"
    else:
        checkpoint_name = latest_dataset.manifest["origin"]["options"]["checkpoint"]
    resume_metadata = {
        "checkpoint": checkpoint_name,
        "sources": base_dataset.paths(job.source.name),
        "basis": base_dataset.fingerprint(job.reads + job.writes),
    }

    def publish_next_version(change: Change) -> None:
        nonlocal tables, next_version
        tables = publish(
            change,
            tables,
            f"{out_dir}/versions/{next_version:012d}",
            job.name,
            **resume_metadata,
        )
        next_version += 1

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_intermediates(spark):
            publish_next_version(
                job.apply(tables, materialize(batch_df.distinct(), spark))
            )
        if next_version % MERGE_EVERY == 0:
            is_small_file = f"_metadata.file_size < {SMALL_FILE_BYTES}"
            compaction = TableEdit(lambda df: df.hint("rebalance"), where=is_small_file)
            output_tables = tables.listing(job.keeps + job.writes)
            publish_next_version(
                Change(edited=dict.fromkeys(output_tables, compaction))
            )

    stream_df = job.select(read_stream(base_dataset, job.source, files_per_batch))
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(
        checkpointLocation=f"{out_dir}/checkpoints/{checkpoint_name}"
    ).awaitTermination()

    if job.keeps[0] not in tables:
        return job.apply(
            tables, spark.createDataFrame([], stream_df.schema)
        ).applied_to(tables)
    return tables


def _resume_dataset(
    job: StreamJob, base_dataset: Dataset, latest_dataset: Dataset
) -> Dataset | None:
    """Return ``base_dataset`` with the stream's results so far, or None if they are stale."""
    output_tables = job.keeps + job.writes
    resume_metadata = latest_dataset.manifest["origin"]["options"]
    if job.writes and base_dataset.listing(job.keeps) == latest_dataset.listing(
        job.keeps
    ):
        return base_dataset
    is_append_only = set(resume_metadata["sources"]) <= set(
        base_dataset.paths(job.source.name)
    )
    if is_append_only and resume_metadata["basis"] == base_dataset.fingerprint(
        job.reads + job.writes
    ):
        return base_dataset.relisted(
            base_dataset.listing(base_dataset) | latest_dataset.listing(output_tables)
        )
    return None
