"""Run each job once per dataset and cache the result for reuse across tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.data import collect_dicts
from wagemill.cli import JOBS


@dataclass(frozen=True)
class JobResult:
    data_dir: str
    out_dir: str
    rows: list[dict]


class ConcurrentJobRunner:
    """Run jobs concurrently, since query planning dominates their runtime on small data."""

    def __init__(
        self, spark: SparkSession, data_dirs: Mapping[str, str], output_root: Path
    ):
        self.data_dirs = data_dirs
        self._spark = spark
        self._folder = output_root
        self._pool = ThreadPoolExecutor(6)
        self._started: dict[tuple[str, str], Future[JobResult]] = {}

    def __enter__(self) -> ConcurrentJobRunner:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start(self, job_dataset_pairs: Iterable[tuple[str, str]]) -> None:
        for job, dataset in job_dataset_pairs:
            if (job, dataset) not in self._started:
                self._started[job, dataset] = self._pool.submit(self._run, job, dataset)

    def __call__(self, job: str, dataset: str = "tangled") -> JobResult:
        self.start([(job, dataset)])
        return self._started[job, dataset].result()

    def _run(self, job: str, dataset: str) -> JobResult:
        out_dir = str(self._folder / f"{job}-on-{dataset}")
        options = {"out_dir": out_dir} if "out_dir" in JOBS[job].__annotations__ else {}
        result_df = JOBS[job](self._spark, self.data_dirs[dataset], **options)
        return JobResult(self.data_dirs[dataset], out_dir, collect_dicts(result_df))
