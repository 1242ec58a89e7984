"""Splitting of the multi-tenant tables into isolated per-tenant extracts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wagemill.functions.logic import all_matching_labels, any_of
from wagemill.operators.links import parent_company_column, with_parent_companies
from wagemill.relational.keyed import anti_join, summarize, union_all, cross_join_shared
from wagemill.schema import COMPANIES, DEPENDENCY_LEVELS, RATES, SLABS, Table, Tables
from wagemill.session import run_in_parallel
from wagemill.sources.scratch import materialize


class TenantExtracts(NamedTuple):
    """The ``exported`` and ``withheld`` rows of each table, with a ``tenant`` column."""

    exported: Tables
    withheld: Tables

    def counts(self) -> DataFrame:
        tagged_dfs = (
            rows.selectExpr(
                "tenant AS company_id", f"'{name}' AS table_name", f"true AS {status}"
            )
            for status, tables in self._asdict().items()
            for name, rows in tables.items()
        )
        count_exprs = (f"count({status}) AS rows_{status}" for status in self._fields)
        return summarize(
            union_all(tagged_dfs), ["company_id", "table_name"], *count_exprs
        )


def _find_rows_to_withhold(
    table: Table, rows: DataFrame, exported: Tables
) -> DataFrame:
    """Return distinct rows with a parent outside their tenant's extract, with ``offending_links``."""
    conditions = {
        fk.column: f"{fk.column} IS NOT NULL AND NOT {parent_company_column(fk)} <=> tenant"
        for fk in table.links
    }
    violations = with_parent_companies(exported, rows, table.links).filter(
        any_of(conditions.values())
    )
    offending_links = f"{all_matching_labels(conditions)} AS offending_links"
    return materialize(violations.selectExpr(*rows.columns, offending_links).distinct())


def split_by_tenant(tables: Tables, company_id: int | None = None) -> TenantExtracts:
    """Build extracts for one or all tenants. Each gets its own copy of the global pay rules.

    A row is withheld unless all its parents are in the same extract, so withholding cascades.
    """
    tenant_filter = (
        "tenant IS NOT NULL" if company_id is None else f"tenant = {company_id:d}"
    )
    companies = (
        tables[COMPANIES.name]
        .selectExpr("*", "company_id AS tenant")
        .filter(tenant_filter)
    )
    exported = {COMPANIES.name: companies}
    withheld = {}
    for level in DEPENDENCY_LEVELS[1:]:
        tenant_rows = {
            table: tables[table.name]
            .selectExpr("*", "fk_company_id AS tenant")
            .filter(tenant_filter)
            for table in level
        }
        tasks = [
            partial(_find_rows_to_withhold, table, rows, exported)
            for table, rows in tenant_rows.items()
        ]
        for table, withheld_rows in zip(
            tenant_rows, run_in_parallel(companies.sparkSession, tasks)
        ):
            rows = anti_join(tenant_rows[table], withheld_rows, [table.id])
            exported[table.name] = rows.distinct() if table.holds_copies else rows
            withheld[table.name] = withheld_rows
    for table in (SLABS, RATES):
        global_rules = tables[table.name].filter("fk_company_id IS NULL")
        tenant_copies = cross_join_shared(
            companies.select("tenant"), global_rules, global_rules.count()
        )
        exported[table.name] = exported[table.name].unionByName(tenant_copies)
    return TenantExtracts(exported, withheld)
