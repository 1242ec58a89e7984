"""Foreign key operations: parent lookups, referential integrity checks and child row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wagemill.functions.logic import any_of
from wagemill.relational.keyed import lookup, summarize, union_all
from wagemill.schema import (
    COMPANIES,
    DEFINITIONS,
    STORED_TABLES,
    ForeignKey,
    Table,
    Tables,
)


def filter_eligible_parents(parents: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the rows of the parent table that ``fk`` may reference."""
    return parents if fk.kind is None else parents.filter(f"kind = '{fk.kind}'")


def parent_company_column(fk: ForeignKey) -> str:
    """Return the name of the column that ``with_parent_companies`` adds for ``fk``."""
    return f"_company_of_{fk.column}"


def is_broken(fk: ForeignKey) -> str:
    """Return a predicate on ``with_parent_companies`` output: ``fk`` is non-null but has no parent."""
    return f"{fk.column} IS NOT NULL AND {parent_company_column(fk)} IS NULL"


def with_parent_companies(
    tables: Tables, df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add the parent's company id for each foreign key, or null if the parent is not in ``tables``."""
    for fk in foreign_keys:
        parents = filter_eligible_parents(tables[fk.parent], fk)
        company_column = (
            COMPANIES.id if fk.parent == COMPANIES.name else "fk_company_id"
        )
        parent_exprs = (
            f"{fk.parent_id} AS {fk.column}",
            f"{company_column} AS {parent_company_column(fk)}",
        )
        df = lookup(df, parents.selectExpr(*parent_exprs), [fk.column])
    return df


def _find_foreign_key_violations(
    tables: Tables, table: Table, conditions: dict[ForeignKey, str]
) -> DataFrame:
    """Return one row per row id and foreign key that matches its condition, in a single scan."""
    stack_args = ", ".join(
        f"'{fk.column}', {fk.column}, {parent_company_column(fk)}, {condition}"
        for fk, condition in conditions.items()
    )
    violations = (
        with_parent_companies(tables, tables[table.name], list(conditions))
        .filter(any_of(conditions.values()))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            "fk_company_id AS company_id",
            f"stack({len(conditions)}, {stack_args}) AS (column_name, target, parent_company_id, faulty)",
        )
        .filter("faulty")
    )
    return violations.distinct() if table.holds_copies else violations


def find_orphans(tables: Tables) -> DataFrame:
    """Find foreign key values that reference a missing parent."""
    violations = union_all(
        _find_foreign_key_violations(
            tables, table, {fk: is_broken(fk) for fk in table.links}
        )
        for table in STORED_TABLES.values()
        if table.links
    )
    return violations.selectExpr(
        "table_name", "row_id", "column_name", "target AS missing_id"
    )


def find_cross_tenant_links(tables: Tables) -> DataFrame:
    """Find foreign key values whose parent exists but belongs to a different company."""
    violations = []
    for table in STORED_TABLES.values():
        non_company_fks = [fk for fk in table.links if fk.parent != COMPANIES.name]
        if non_company_fks:
            conditions = {
                fk: f"{parent_company_column(fk)} <> fk_company_id"
                for fk in non_company_fks
            }
            violations.append(_find_foreign_key_violations(tables, table, conditions))
    output_columns = (
        "table_name",
        "row_id",
        "column_name",
        "company_id",
        "parent_company_id",
    )
    return union_all(violations).selectExpr(*output_columns)


def count_child_rows(
    tables: Tables, parent: Table, parent_rows: DataFrame
) -> DataFrame:
    """Count the rows in each child table that reference each of the given ``parent_rows``."""
    references = union_all(
        tables[child.name]
        .selectExpr(f"{fk.column} AS parent_id", f"'{child.name}' AS child_table")
        .withColumn("kind", lit(fk.kind))
        for child in STORED_TABLES.values()
        for fk in child.links
        if fk.parent == parent.name
    )
    join_key = ["parent_id", "kind"] if parent is DEFINITIONS else ["parent_id"]
    parent_keys = parent_rows.withColumnRenamed(parent.id, "parent_id").selectExpr(
        *join_key
    )
    # Aggregate before joining, so there is one row per parent and child table regardless of skew.
    counts = summarize(references, [*join_key, "child_table"], "count(*) AS child_rows")
    matched_counts = counts.join(parent_keys, join_key).drop("kind")
    return matched_counts.selectExpr(f"'{parent.name}' AS parent_table", "*")
