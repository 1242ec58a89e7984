"""Read and write tables as UTF-8 CSV with a header row and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagemill.schema import TEXT, Table
from wagemill.sources.declared import SchemaMismatch, require_columns

UNREADABLE_LINE = "unreadable_line"

# Whitespace and line breaks inside values are significant, so nothing is trimmed or normalized.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text_dump(df: DataFrame, output_dir: str, **dialect: str) -> None:
    """Write ``df`` as CSV to a new directory. ``dialect`` overrides options such as ``sep``."""
    options = {
        **_CSV_OPTIONS,
        "quoteAll": True,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    df.write.options(**{**options, **dialect}).csv(output_dir)


def read_text_dump(
    spark: SparkSession, input_dir: str, table: Table, **dialect: str
) -> DataFrame:
    """Read a CSV dump of ``table`` using its declared types and the header's column names.

    The line separator is detected from the header. The raw text of each malformed record is stored
    in the ``UNREADABLE_LINE`` column.
    """

    def build_reader():
        return spark.read.options(**{**_CSV_OPTIONS, "multiLine": True, **dialect})

    header = build_reader().csv(input_dir).columns
    if "lineSep" not in dialect and header and "\r" in "".join(header):
        return read_text_dump(spark, input_dir, table, **dialect, lineSep="\r\n")
    unknown_columns = [column for column in header if column not in table.columns]
    if unknown_columns:
        raise SchemaMismatch(
            f"{table.name} has no column {', '.join(map(repr, unknown_columns))}"
        )
    require_columns(table, header)
    schema = StructType([table.struct[column] for column in header]).add(
        UNREADABLE_LINE, TEXT
    )
    return build_reader().csv(
        input_dir,
        schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=UNREADABLE_LINE,
    )
