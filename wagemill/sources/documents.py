"""Export rows as JSON documents for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_documents(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to a new directory as JSON Lines and read it back.

    Amounts keep their exact precision. Nulls are written, so every document has every field.
    """
    df.write.json(output_dir, ignoreNullFields=False)
    return df.sparkSession.read.json(output_dir, df.schema, mode="FAILFAST")
