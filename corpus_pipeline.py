"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
All stages except the last preserve the input columns. See the individual operators for how nulls
and duplicate rows are handled; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagemill.llm import jobs, mixing
from wagemill.llm.decontamination import drop_contaminated
from wagemill.llm.jaccard_join import drop_near_duplicates
from wagemill.llm.language_id import drop_unidentified
from wagemill.llm.personal_data import sanitise_documents
from wagemill.sources.scratch import temporary_intermediates


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    return drop_unidentified(docs, jobs.train_default_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match an item in the benchmark table under ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and terms that could re-identify it. No documents are dropped."""
    return sanitise_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mix: one row per sample, with ``shard``, ``position`` and ``epoch``."""
    inventory = mixing.build_inventory(docs)
    samples = mixing.sample_mix(inventory, jobs.compute_default_targets(inventory))
    return mixing.materialize_mix(docs, inventory, samples)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last stage's materialized output, deleting its intermediate input once written."""
    if not stages:
        return jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with temporary_intermediates(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )
