"""Read datasets and atomically publish new versions.

A dataset is a directory in one of three layouts. A plain dataset has ``NAME.parquet`` for each
table. A tenant extract has ``table=NAME``; in a multi-tenant export, a ``tenant=ID`` suffix selects
one tenant's slice. A published dataset has a manifest listing each table's Parquet files. Updates
are copy-on-write: a job writes only new rows and modified files, and references its input for the
rest. The manifest is written last, so no output is visible until the job commits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from copy import copy
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wagemill.change import Change, TableEdit
from wagemill.relational.keyed import semi_join, union_all
from wagemill.request_types import REQUESTS
from wagemill.schema import COMPANIES, STORED_TABLES
from wagemill.session import apply_runtime_settings, run_in_parallel
from wagemill.sources.extracts import is_stretch, read_paths, split_tenant, stored_at
from wagemill.sources.files import Location, list_input_files, path_of
from wagemill.sources.layout import write_table
from wagemill.sources.scratch import fresh_folder, write_unmarked

DECLARED_TABLES = {**STORED_TABLES, REQUESTS.name: REQUESTS}
MANIFEST = "manifest.json"
# Legacy manifest name. The underscore hides it from Spark's readers, including streaming sources.
_HIDDEN_MANIFEST = "_manifest.json"
ATTEMPT_PREFIX = "attempt-"


class FolderInUse(Exception):
    """The output directory already contains something other than this job's output."""


class Dataset(Mapping[str, DataFrame]):
    """The tables in ``folder``, keyed by name. Declared tables use their declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        apply_runtime_settings(spark)
        location = Location(spark, folder)
        self.spark = spark
        self.folder = location.uri
        self._opened: dict[str, DataFrame] = {}
        entries = location.children()
        if manifests := [
            name for name in (MANIFEST, _HIDDEN_MANIFEST) if name in entries
        ]:
            self.manifest = json.loads((location / manifests[0]).read_text())
            return
        root, tenant = (self.folder, None) if entries else split_tenant(self.folder)
        tenant_suffix = self.folder.removeprefix(root)
        if tenant is not None:
            entries = Location(spark, root).children()
        is_extract = tenant is not None or any(
            child.startswith("table=") for child in entries
        )
        tables = {}
        for name in DECLARED_TABLES:
            child = f"table={name}" if is_extract else f"{name}.parquet"
            is_missing = is_extract and child not in entries
            tables[name] = [] if is_missing else [f"{root}/{child}{tenant_suffix}"]
        self.manifest = {"origin": None, "tables": tables, "reports": {}}
        if tenant is not None and self[COMPANIES.name].isEmpty():
            raise FileNotFoundError(f"{root} holds no extract of tenant {tenant}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.read(name, self.paths(name))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self.manifest["tables"])

    def __len__(self) -> int:
        return len(self.manifest["tables"])

    @property
    def is_published(self) -> bool:
        return self.manifest["origin"] is not None

    @property
    def feed(self) -> DataFrame:
        """The dataset's requests table."""
        return self[REQUESTS.name]

    def paths(self, name: str) -> list[str]:
        """Return the Parquet files or directories that make up a table."""
        return self.manifest["tables"][name]

    def files(self, name: str) -> list[str]:
        """List a table's data files. A tenant's slice of an export counts as one file."""
        paths = self.paths(name)
        tenant_slices = list(filter(is_stretch, paths))
        df = (
            self.read(name, sorted({*paths} - {*tenant_slices}))
            if tenant_slices
            else self[name]
        )
        return [*tenant_slices, *list_input_files(df)]

    def listing(self, names: Iterable[str]) -> dict[str, list[str]]:
        """Map each named table to its paths, skipping tables that are not in the dataset."""
        return {name: self.paths(name) for name in names if name in self}

    def relisted(self, table_paths: Mapping[str, list[str]]) -> Dataset:
        """Return an in-memory copy with only the tables and paths in ``table_paths``."""
        clone = copy(self)
        clone.manifest, clone._opened = {
            **self.manifest,
            "tables": dict(table_paths),
        }, {}
        return clone

    def read(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a table's rows from the given paths only."""
        if name in DECLARED_TABLES:
            return read_paths(self.spark, DECLARED_TABLES[name].struct, paths)
        return self.spark.read.parquet(*paths)

    def report(self, name: str) -> DataFrame:
        """Read a report, such as ``rejects``, written by the job that published this version."""
        return self.spark.read.parquet(self.manifest["reports"][name])

    def fingerprint(self, names: Iterable[str]) -> str:
        """Hash the named tables' file metadata to detect added, removed or overwritten files."""
        digest = sha256()
        for name, paths in sorted(self.listing(names).items()):
            for path in paths:
                # Published files are immutable and uniquely named, so hashing the path is enough.
                is_immutable = f"/{ATTEMPT_PREFIX}" in path
                stats = (
                    []
                    if is_immutable
                    else Location(self.spark, stored_at(path)).stamps()
                )
                digest.update(repr((name, path, stats)).encode())
        return digest.hexdigest()


class Publication:
    """A new version of ``source``, written to ``out_dir`` by ``job`` with the given ``options``.

    ``finished`` holds that version if a previous run already published it from identical files.
    Any other content in ``out_dir``, except leftovers of interrupted runs, raises ``FolderInUse``.
    If ``out_dir`` is not set, the version goes to a new directory under the checkpoint directory.
    """

    def __init__(
        self, source: Dataset, out_dir: str | None, job: str, /, **options: object
    ):
        self.finished: Dataset | None = None
        self._source = source
        self._target = Location(
            source.spark, out_dir or fresh_folder(source.spark, job)
        )
        self.attempt = f"{self._target.uri}/{ATTEMPT_PREFIX}{uuid4().hex}"
        self._origin = {
            "job": job,
            "source": source.folder,
            "files": source.fingerprint(source) if out_dir else None,
            "options": json.loads(json.dumps(options, default=repr)),
        }
        entries = self._target.children()
        if MANIFEST in entries:
            self.finished = Dataset(source.spark, self._target.uri)
            if self.finished.manifest["origin"] != self._origin:
                raise FolderInUse(
                    f"{self._target.uri} was published by another job or input"
                )
        elif not all(name.startswith((ATTEMPT_PREFIX, MANIFEST)) for name in entries):
            raise FolderInUse(f"{self._target.uri} is not empty")

    def publish(self, change: Change, **extra_reports: str) -> Dataset:
        """Commit the change unless already published. Each ``attempt`` has its own subdirectory.

        ``extra_reports`` are the paths of additional reports the caller has already written there.
        """
        if self.finished is not None:
            return self.finished
        source, attempt = self._source, self.attempt
        writes = [
            (
                name,
                partial(write, name, table_change, f"{attempt}/{change_type}/{name}"),
            )
            for change_type, write, table_changes in [
                ("replaced", write_table, change.replaced),
                ("edited", partial(_rewrite_affected_files, source), change.edited),
                ("appended", write_table, change.appended),
            ]
            for name, table_change in table_changes.items()
        ]
        report_dfs = dict(change.reports)
        if change.rejects is not None:
            report_dfs["rejects"] = change.rejects
        reports = {name: f"{attempt}/reports/{name}" for name in report_dfs}
        report_jobs = [
            partial(write_unmarked, report_dfs[name], reports[name]) for name in reports
        ]
        results = run_in_parallel(
            source.spark, [*(write for _, write in writes), *report_jobs]
        )

        tables = source.listing(source) | dict.fromkeys(
            [*change.replaced, *change.edited], []
        )
        for (name, _), paths in zip(writes, results):
            tables[name] = [*tables.get(name, []), *paths]
        manifest = {
            "origin": self._origin,
            "tables": tables,
            "reports": reports | extra_reports,
        }
        (self._target / MANIFEST).create_with_text(json.dumps(manifest, indent=2))
        return Dataset(source.spark, self._target.uri)


def publish(
    change: Change, source: Dataset, out_dir: str | None, job: str, /, **options: object
) -> Dataset:
    """Apply ``change`` to ``source`` and publish it as a new dataset; see ``Publication``."""
    return Publication(source, out_dir, job, **options).publish(change)


def _rewrite_affected_files(
    source: Dataset, name: str, edit: TableEdit, folder: str
) -> list[str]:
    """Rewrite the files containing rows the edit may change, and return the table's paths."""
    df = source[name]
    files = affected_files = source.files(name)
    if len(files) > 1 and not any(map(is_stretch, files)):
        filtered_df = df.filter(edit.where).selectExpr(
            "*", "_metadata.file_path AS _file"
        )
        match_dfs = [
            semi_join(filtered_df, keys, keys.columns) for keys in edit.keys
        ] or [filtered_df]
        file_uris_df = union_all(
            match_df.select("_file") for match_df in match_dfs
        ).distinct()
        affected_files = sorted(path_of(uri) for (uri,) in file_uris_df.collect())
        if not affected_files:
            return source.paths(name)
        df = source.read(name, affected_files)
    return [
        *sorted(set(files) - set(affected_files)),
        *write_table(name, edit.apply(df), folder),
    ]
