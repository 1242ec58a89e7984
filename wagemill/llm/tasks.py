"""Running array code inside Spark tasks, on pieces of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagemill.llm.arrays import run_offsets
from wagemill.sources.files import Location
from wagemill.sources.scratch import fresh_folder

# Takes a piece of the input, and returns the columns of its output in the order of the schema.
BatchTransform = Callable[[pa.RecordBatch], Sequence]

# Texts are handled about a megabyte at a time, so that their arrays stay in the processor's cache.
# Every row is charged a kilobyte on top, which bounds the number of rows in a piece as well.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 1 << 10

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A few rows of settings. Passed through Arrow, they need no Python worker to be read."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, fields))


def map_batches(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """Apply ``step`` to the batches of ``rows`` as Spark delivers them."""
    return _map_chunks(rows, iter, step, schema)


def map_texts(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """Apply ``step`` to small pieces of ``rows``. No ``text`` is cut, and a null one is empty."""
    return _map_chunks(rows.fillna({"text": ""}), _text_pieces, step, schema)


def map_group_batches(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """Apply ``step`` to pieces that hold many groups, each whole, sorted by the long ``group``.

    The caller has to bound the size of a group.
    """
    grouped = rows.repartition("group").sortWithinPartitions("group")
    return _map_chunks(grouped, _whole_groups, step, schema)


def map_each_group(
    rows: DataFrame, order: str, step: BatchTransform, schema: str
) -> DataFrame:
    """Like ``map_whole_groups``, but one group at a time, sorted by the column ``order``."""
    grouped = rows.repartition("group").sortWithinPartitions("group", order)
    return _map_chunks(grouped, _single_groups, step, schema)


def _map_chunks(
    rows: DataFrame, cut: Callable, step: BatchTransform, schema: str
) -> DataFrame:
    _ship_package(rows.sparkSession)
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in cut(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(step(piece)), schema=fields)
        pa.default_memory_pool().release_unused()

    # Plans show the name of the function.
    run.__name__ = getattr(step, "func", step).__name__
    return rows.mapInArrow(run, declared)


def _text_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // CHUNK_BYTES)):
            yield batch[start:end]


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unfinished = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        last_start = run_offsets(rows["group"].to_numpy())[-2]
        if last_start:
            yield rows[:last_start]
        unfinished = [rows[last_start:]]
    yield from unfinished


def _single_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches):
        for start, end in pairwise(run_offsets(rows["group"].to_numpy())):
            yield rows[start:end]


def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this package, through an archive in the shared folder."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).resolve().parents[1]
        content = io.BytesIO()
        with zipfile.ZipFile(
            content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as packed:
            for module in sorted(package.rglob("*.py")):
                packed.write(module, module.relative_to(package.parent))
        archive = Location(spark, f"{fresh_folder(spark, 'package')}.zip")
        archive.create_with_bytes(content.getvalue())
        context.addPyFile(archive.uri)
        _shipped_app_ids.add(context.applicationId)
