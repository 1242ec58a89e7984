"""Change data capture (CDC): record row-level history from the versions batch jobs publish.

The stream reads version manifests. Only files that differ between a version and its source dataset
are compared, so the cost is proportional to the size of the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagemill.change import Change
from wagemill.functions.logic import all_matching_labels, first_matching_label
from wagemill.relational.keyed import union_all
from wagemill.schema import CONTRACTS, EMPLOYEES, PAYROLLS, Table
from wagemill.sources.dataset import MANIFEST, Dataset, publish
from wagemill.sources.files import path_of
from wagemill.streaming.runner import current_version

HISTORY = "row_history"
CAPTURED_TABLES = (EMPLOYEES, CONTRACTS, PAYROLLS)
VERSIONS_PER_BATCH = 16

_JSON_TIMESTAMP_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def diff_versions(before: Dataset, after: Dataset, version: int) -> DataFrame:
    """Return one row per changed employee, contract or payroll, with old and new values as JSON."""
    changes_df = union_all(
        _diff_table(table, before, after) for table in CAPTURED_TABLES
    )
    return changes_df.selectExpr(f"{version} AS version", "*")


def follow_versions(
    spark: SparkSession, data_dir: str, versions_dir: str, out_dir: str
) -> DataFrame:
    """Append changes from versions published since the last run and return the full history.

    Versions are the numbered subdirectories of ``versions_dir`` and derive from ``data_dir``. Each
    is diffed against the source dataset of the job that published it.
    """
    base = Dataset(spark, data_dir)

    def process_batch(manifests_df: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/versions/{batch_id:012d}"
        if Dataset(spark, target).is_published:
            return
        diffs = []
        for (uri,) in manifests_df.collect():
            after = Dataset(spark, path_of(uri).removesuffix(f"/{MANIFEST}"))
            before = Dataset(spark, after.manifest["origin"]["source"])
            diffs.append(
                diff_versions(before, after, int(after.folder.rpartition("/")[2]))
            )
        current = current_version(spark, out_dir) or base.relisted({})
        publish(
            Change(appended={HISTORY: union_all(diffs)}),
            current,
            target,
            "change_capture",
        )

    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=VERSIONS_PER_BATCH
    )
    manifest_stream = reader.text(f"{versions_dir}/[0-9]*/{MANIFEST}", wholetext=True)
    writer = manifest_stream.select("_metadata.file_path").writeStream.foreachBatch(
        process_batch
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{out_dir}/checkpoint"
    )
    query.awaitTermination()
    latest = current_version(spark, out_dir)
    return diff_versions(base, base, 0) if latest is None else latest[HISTORY]


def _diff_table(table: Table, before: Dataset, after: Dataset) -> DataFrame:
    old_files, new_files = (
        set(version.files(table.name)) for version in (before, after)
    )
    row_id_expr = f"{table.id} AS row_id"
    old_df, new_df = (
        after.read(table.name, sorted(files)).selectExpr(
            row_id_expr, f"struct(*) AS {side}"
        )
        for side, files in (
            ("old", old_files - new_files),
            ("new", new_files - old_files),
        )
    )
    change_type = first_matching_label(
        {"INSERT": "old IS NULL", "DELETE": "new IS NULL"}, "UPDATE"
    )
    change_predicates = {
        column: f"old IS NOT NULL AND new IS NOT NULL AND NOT old.{column} <=> new.{column}"
        for column in sorted(table.columns)
    }
    net_delta = "coalesce(new.net_salary, 0) - coalesce(old.net_salary, 0)"
    return (
        old_df.join(new_df, "row_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "row_id",
            f"{change_type} AS change_type",
            "coalesce(new, old).fk_company_id AS company_id",
            f"{all_matching_labels(change_predicates)} AS changed_columns",
            f"CAST({net_delta if table is PAYROLLS else 'NULL'} AS decimal(16,2)) AS net_change",
            *(
                f"to_json({side}, {_JSON_TIMESTAMP_OPTIONS}) AS {side}_row"
                for side in ("old", "new")
            ),
        )
    )
