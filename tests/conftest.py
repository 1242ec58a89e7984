from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.data import write_dataset
from tests.support.runs import ConcurrentJobRunner
from tests.support.tangled import generate_overlapping_slabs, generate_edge_case_tables
from wagemill.session import build_session
from wagemill.sources.dataset import Dataset
from wagemill.sources.scratch import remove_intermediates


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Fail any test that runs an implicit Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    remove_intermediates(session)


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def runs(
    spark, sample_dir, tangled_rows, tmp_path_factory
) -> Iterator[ConcurrentJobRunner]:
    base_dir = tmp_path_factory.mktemp("runs")
    overlapping_slab_tables = {
        **tangled_rows,
        "tax_slabs": generate_overlapping_slabs(seed=1),
    }
    data_dirs = {
        "sample": str(sample_dir / "sf0.001"),
        "tangled": write_dataset(base_dir / "tangled", **tangled_rows),
        "crowded": write_dataset(base_dir / "crowded", **overlapping_slab_tables),
        "empty": write_dataset(base_dir / "empty"),
    }
    with ConcurrentJobRunner(spark, data_dirs, base_dir) as runner:
        yield runner


@pytest.fixture
def make_dataset(spark, tmp_path_factory):
    """Return a factory that builds a Dataset from lists of rows keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("data"), **tables)
    )
