"""Taking in migrated data, and setting aside the rows that cannot be stored."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wagemill.change import Change
from wagemill.functions.logic import all_matching_labels, any_of, first_matching_label
from wagemill.functions.text import empty_as_null
from wagemill.functions.values import exceeds_field_limit, build_row_exprs
from wagemill.operators.links import is_broken, with_parent_companies
from wagemill.relational.keyed import create_label_rows, anti_join, summarize, union_all
from wagemill.schema import (
    COMPANIES,
    DEPENDENCY_LEVELS,
    STORED_TABLES,
    TEXT,
    Table,
    Tables,
)
from wagemill.session import run_in_parallel
from wagemill.sources.declared import require_columns
from wagemill.sources.layout import cluster_rows
from wagemill.sources.scratch import materialize
from wagemill.sources.text_dump import UNREADABLE_LINE


def quarantine_report_name(table_name: str) -> str:
    """Return the name of the report that holds a table's quarantined rows."""
    return f"quarantined_{table_name}"


def conform_rows(
    rows: DataFrame, table: Table, as_of: datetime | None = None
) -> Change:
    """Cast raw rows to the schema of ``table``, filling missing columns with their defaults.

    Empty strings become null. Rows with a value that is missing or does not fit are quarantined
    with a ``reason``. Foreign keys and duplicates are not checked.
    """
    require_columns(table, rows.columns)
    present_fields = [field for field in table.fields if field.name in rows.columns]
    values = {
        f.name: empty_as_null(f.name) if f.type == TEXT else f.name
        for f in present_fields
    }
    conditions = {}
    if UNREADABLE_LINE in rows.columns:
        conditions["UNREADABLE"] = f"{UNREADABLE_LINE} IS NOT NULL"
    for field in present_fields:
        if field.required:
            conditions[f"MISSING_VALUE {field.name}"] = f"{values[field.name]} IS NULL"
        conditions[f"DOES_NOT_FIT {field.name}"] = exceeds_field_limit(
            values[field.name], field
        )
    validated = materialize(
        rows.selectExpr("*", f"{first_matching_label(conditions)} AS reason")
    )
    conformed = validated.filter("reason IS NULL").selectExpr(
        *build_row_exprs(table, values, as_of)
    )
    return Change(
        result=conformed,
        replaced={table.name: conformed},
        reports={
            quarantine_report_name(table.name): validated.filter("reason IS NOT NULL")
        },
    )


def _find_orphan_rows(table: Table, rows: DataFrame, parents: Tables) -> DataFrame:
    """Return distinct rows that reference a row missing from ``parents``, with ``broken_links``."""
    conditions = {fk.column: is_broken(fk) for fk in table.links}
    orphans = with_parent_companies(parents, rows, table.links).filter(
        any_of(conditions.values())
    )
    orphans = orphans.selectExpr(
        *table.columns, f"{all_matching_labels(conditions)} AS broken_links"
    )
    return materialize(orphans.distinct() if table.holds_copies else orphans)


def quarantine_orphans(tables: Tables) -> Change:
    """Deduplicate rows and quarantine orphans, cascading to the children of quarantined rows."""
    valid_tables = {COMPANIES.name: tables[COMPANIES.name]}
    quarantined = {}
    spark = valid_tables[COMPANIES.name].sparkSession
    for level in DEPENDENCY_LEVELS[1:]:
        tasks = [
            partial(_find_orphan_rows, table, tables[table.name], valid_tables)
            for table in level
        ]
        for table, orphans in zip(level, run_in_parallel(spark, tasks)):
            rows = anti_join(tables[table.name], orphans, [table.id])
            valid_tables[table.name] = rows.distinct() if table.holds_copies else rows
            quarantined[quarantine_report_name(table.name)] = orphans
    return Change(replaced=valid_tables, reports=quarantined)


def compact(tables: Tables) -> Change:
    """Rewrite every table and the feed, clustering the stored tables and reporting their row counts."""
    rewritten = {name: tables[name] for name in tables}
    for name, table in STORED_TABLES.items():
        rewritten[name] = cluster_rows(table, tables[name])
    counts = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in STORED_TABLES
    )
    return Change(result=counts, replaced=rewritten)


def build_load_summary(
    source: Tables, quarantined: Tables, published: Tables
) -> DataFrame:
    """Reconcile each table's source row count against the rows the load actually wrote."""
    tagged_dfs = [
        create_label_rows(
            source[COMPANIES.name].sparkSession, "table_name", STORED_TABLES
        )
    ]
    for name in STORED_TABLES:
        rows_by_status = {"read": source[name], "published": published[name]}
        if quarantine_report_name(name) in quarantined:
            rows_by_status["quarantined"] = quarantined[quarantine_report_name(name)]
        for status, rows in rows_by_status.items():
            tagged_dfs.append(
                rows.selectExpr(f"'{name}' AS table_name", f"true AS {status}")
            )
    return summarize(
        union_all(tagged_dfs),
        ["table_name"],
        "count(read) AS rows_read",
        "count(read) - count(quarantined) - count(published) AS rows_repeated",
        "count(quarantined) AS rows_quarantined",
        "count(published) AS rows_published",
    )
