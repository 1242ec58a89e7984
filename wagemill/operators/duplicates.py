"""Post-migration deduplication: keep the row with the lowest id for each business key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from wagemill.change import Change, TableEdit, merge_changes
from wagemill.functions.logic import is_in
from wagemill.functions.money import total
from wagemill.functions.values import identity_mapping, build_row_exprs
from wagemill.operators.audit import build_delete_logs
from wagemill.operators.ledgers import LEDGERS
from wagemill.operators.links import count_child_rows, filter_eligible_parents
from wagemill.relational.keyed import (
    BROADCAST_ROWS,
    create_label_rows,
    lookup_with_nulls,
    summarize,
    union_all,
)
from wagemill.schema import (
    COMPANIES,
    DEFINITION_KINDS,
    DEFINITIONS,
    DEPENDENCY_LEVELS,
    LOGS,
    PARENT_TABLES,
    PAYROLLS,
    PERIOD,
    RATES,
    SLABS,
    STORED_TABLES,
    Table,
    Tables,
)
from wagemill.session import run_in_parallel
from wagemill.sources.scratch import materialize

# The service's error code for an aborted cleanup.
CLEANUP_FAILED = -20010

_KNOWN_KIND = is_in("kind", DEFINITION_KINDS)


def _has_business_key(table: Table) -> str:
    """Return a predicate excluding companies with no tax number. Other null keys compare equal."""
    return "tax_number IS NOT NULL" if table is COMPANIES else "true"


def _find_duplicate_groups(
    table: Table, rows: DataFrame, scope: str = "true"
) -> DataFrame:
    """Return each duplicated business key with its ``kept_id`` and ``removed`` row count."""
    candidates = rows.filter(f"{_has_business_key(table)} AND {scope}")
    agg_exprs = f"min({table.id}) AS kept_id", "count(*) - 1 AS removed"
    return summarize(candidates, table.business_key, *agg_exprs).filter("removed > 0")


class TableDeduplication:
    """Splits a table into surviving and removed rows. Rows outside ``scope`` are always kept.

    Only keys and ids are shuffled to find duplicate groups, and map-side aggregation reduces skewed
    keys first. Pass ``groups`` to reuse duplicate groups that are already materialized.
    """

    def __init__(
        self,
        table: Table,
        rows: DataFrame,
        scope: str = "true",
        groups: DataFrame | None = None,
    ):
        if groups is None:
            groups = materialize(_find_duplicate_groups(table, rows, scope))
        self.table, self.groups = table, groups
        joined = lookup_with_nulls(rows, groups, table.business_key)
        if groups.count() > BROADCAST_ROWS:
            # This join shuffles the table, so materialize it instead of recomputing it per output.
            joined = materialize(joined)
        self._alone = joined.filter("kept_id IS NULL")
        copies_expr = f"count(*) - int(kept_id = {table.id}) AS copies"
        self._grouped = materialize(
            summarize(joined.filter("removed > 0"), joined.columns, copies_expr)
        )

    @cached_property
    def survivors(self) -> DataFrame:
        """The retained rows, each with the number of duplicates ``removed`` from its group."""
        retained = union_all(
            [self._alone, self._grouped.filter(f"kept_id = {self.table.id}")]
        )
        return retained.selectExpr(
            *self.table.columns, "coalesce(removed, 0) AS removed"
        )

    @cached_property
    def change(self) -> Change:
        """A change set that deletes all rows in duplicate groups and re-appends the survivors."""
        key = self.table.business_key
        drop_duplicate_groups = partial(
            lookup_with_nulls, facts=self.groups, key=key, how="left_anti"
        )
        retained = self._grouped.filter(f"kept_id = {self.table.id}").select(
            *self.table.columns
        )
        edit = TableEdit(drop_duplicate_groups, [self._grouped.select(self.table.id)])
        return Change(
            edited={self.table.name: edit}, appended={self.table.name: retained}
        )

    @cached_property
    def removed(self) -> DataFrame:
        """Each distinct removed row, with its ``kept_id`` and the number of ``copies`` removed."""
        return self._grouped.filter("copies > 0").drop("removed")

    @cached_property
    def id_map(self) -> DataFrame:
        """The removed rows whose id no longer exists, with ``table_name`` and ``removed_id``."""
        mapping_exprs = (
            f"'{self.table.name}' AS table_name",
            f"{self.table.id} AS removed_id",
        )
        return self._grouped.selectExpr("*", *mapping_exprs).filter(
            "removed_id <> kept_id"
        )


def _deduplicate_tables(
    tables: Tables,
    target_tables: Iterable[Table],
    groups: Tables | None = None,
    **scopes: str,
) -> dict[str, TableDeduplication]:
    dfs, groups = {table: tables[table.name] for table in target_tables}, groups or {}
    spark = next(iter(dfs.values())).sparkSession
    tasks = [
        partial(
            TableDeduplication,
            t,
            dfs[t],
            scopes.get(t.name, "true"),
            groups.get(t.name),
        )
        for t in dfs
    ]
    return {dedup.table.name: dedup for dedup in run_in_parallel(spark, tasks)}


def _archive_removed_rows(
    tables: Tables, dedups: Mapping[str, TableDeduplication], as_of: datetime | None
) -> Change:
    """Archive the removed rows as reports and append a DELETE log for each removed payroll."""
    appended = {}
    if PAYROLLS.name in dedups:
        appended[LOGS.name] = build_delete_logs(
            tables, dedups[PAYROLLS.name].removed, as_of
        )
    reports = {f"removed_{name}": dedup.removed for name, dedup in dedups.items()}
    return Change(appended=appended, reports=reports)


def _build_dedup_change(
    tables: Tables,
    dedups: Mapping[str, TableDeduplication],
    result: DataFrame,
    as_of: datetime | None = None,
    shows_whole_table: bool = True,
) -> Change:
    change = merge_changes(
        _archive_removed_rows(tables, dedups, as_of),
        *(d.change for d in dedups.values()),
    )
    return replace(change, result=result, shows_whole_table=shows_whole_table)


def dedupe_table(
    tables: Tables,
    table_name: str,
    kind: str | None = None,
    as_of: datetime | None = None,
) -> Change:
    """Deduplicate one table, or one ``kind`` of definitions. Referencing rows are not checked."""
    if kind is not None and (
        table_name != DEFINITIONS.name or kind not in DEFINITION_KINDS
    ):
        raise ValueError(f"{table_name} has no kind {kind!r}")
    scopes = {} if kind is None else {table_name: is_in("kind", [kind])}
    dedups = _deduplicate_tables(tables, [STORED_TABLES[table_name]], **scopes)
    return _build_dedup_change(tables, dedups, dedups[table_name].survivors, as_of)


def dedupe_pay_rules(tables: Tables) -> Change:
    """Deduplicate tax slabs and statutory rates, keeping the lowest id even if the rates differ."""
    dedups = _deduplicate_tables(tables, [SLABS, RATES])
    result = union_all(
        dedups[table.name].survivors.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS rule_id",
            "fk_company_id",
            f"CAST({rate_column} AS decimal(7,4)) AS kept_rate",
            "removed",
        )
        for table, rate_column in ((SLABS, "tax_rate"), (RATES, "rate"))
    )
    return _build_dedup_change(tables, dedups, result)


def dedupe_ledgers(tables: Tables) -> Change:
    """Deduplicate both ledgers. Each survivor keeps its own amount; amounts are not summed."""
    dedups = _deduplicate_tables(tables, [ledger.table for ledger in LEDGERS])
    result = union_all(
        dedups[ledger.table.name].survivors.selectExpr(
            f"'{ledger.name}' AS ledger",
            f"{ledger.table.id} AS entry_id",
            "fk_employee_id",
            f"{ledger.type_column} AS type_id",
            f"{ledger.date_column} AS entry_date",
            "amount",
            "removed",
        )
        for ledger in LEDGERS
    )
    return _build_dedup_change(tables, dedups, result)


def dedupe_payrolls(tables: Tables, as_of: datetime | None = None) -> Change:
    """Deduplicate payrolls and report the net pay of each survivor's removed duplicates."""
    dedups = _deduplicate_tables(tables, [PAYROLLS])
    dedup = dedups[PAYROLLS.name]
    removed_net = summarize(
        dedup.removed, ["kept_id AS payroll_id"], f"{total('net_salary')} AS net"
    )
    result = dedup.survivors.join(removed_net, "payroll_id", "left").selectExpr(
        *(
            "payroll_id",
            "fk_employee_id",
            *PERIOD,
            "net_salary",
            "payment_status",
            "removed",
        ),
        "coalesce(net, 0) AS removed_net",
    )
    return _build_dedup_change(tables, dedups, result, as_of)


def find_duplicates_with_children(
    tables: Tables, groups: Tables | None = None
) -> DataFrame:
    """Return duplicate companies, definitions and employees that still have child rows, by table."""
    groups = groups or _find_duplicate_groups_by_table(tables, PARENT_TABLES)
    child_counts = []
    for table in PARENT_TABLES:
        rows, key = tables[table.name], table.business_key
        group_members = lookup_with_nulls(rows, groups[table.name], key, "inner")
        child_counts.append(
            count_child_rows(
                tables, table, group_members.filter(f"kept_id <> {table.id}")
            )
        )
    return union_all(child_counts)


def _find_duplicate_groups_by_table(
    tables: Tables, target_tables: Iterable[Table]
) -> dict[str, DataFrame]:
    return {
        table.name: _find_duplicate_groups(table, tables[table.name])
        for table in target_tables
    }


def _count_duplicates(
    tables: Tables, groups: Tables, blocking_rows: DataFrame
) -> DataFrame:
    """Count rows, duplicates and blocked duplicates per table, or per kind for definitions."""
    entities = [
        *DEFINITION_KINDS,
        *(name for name in STORED_TABLES if name != DEFINITIONS.name),
    ]
    count_dfs = [create_label_rows(blocking_rows.sparkSession, "entity", entities)]
    for table in STORED_TABLES.values():
        rows = tables[table.name]
        entity_expr = (
            "kind AS entity" if table is DEFINITIONS else f"'{table.name}' AS entity"
        )
        count_dfs.append(rows.selectExpr(entity_expr, "1L AS rows_before"))
        count_dfs.append(
            groups[table.name].selectExpr(entity_expr, "removed AS duplicates")
        )
        if table in PARENT_TABLES:
            blocked_ids = blocking_rows.filter(
                f"parent_table = '{table.name}'"
            ).selectExpr(f"parent_id AS {table.id}")
            count_dfs.append(
                rows.join(blocked_ids, table.id, "left_semi").selectExpr(
                    entity_expr, "1L AS blocked"
                )
            )
    agg_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("rows_before", "duplicates", "blocked")
    ]
    return summarize(
        union_all(count_dfs).filter(is_in("entity", entities)), ["entity"], *agg_exprs
    )


def remove_all_duplicates(tables: Tables, as_of: datetime | None = None) -> Change:
    """Deduplicate all tables, or none if any duplicate has child rows. Report counts per entity."""
    groups = _find_duplicate_groups_by_table(tables, STORED_TABLES.values())
    groups[DEFINITIONS.name] = groups[DEFINITIONS.name].filter(_KNOWN_KIND)
    tasks = {
        table.name: partial(materialize, groups[table.name]) for table in PARENT_TABLES
    }
    parent_groups = dict(
        zip(tasks, run_in_parallel(tables[COMPANIES.name].sparkSession, tasks.values()))
    )
    blocking_rows = materialize(find_duplicates_with_children(tables, parent_groups))
    if not blocking_rows.isEmpty():
        failure_result = _count_duplicates(
            tables, groups | parent_groups, blocking_rows
        ).selectExpr(
            "*", "rows_before AS rows_after", f"{CLEANUP_FAILED} AS error_code"
        )
        return Change(result=failure_result, reports={"blocking_rows": blocking_rows})

    dedups = _deduplicate_tables(tables, STORED_TABLES.values(), parent_groups)
    counts = _count_duplicates(
        tables, {name: d.groups for name, d in dedups.items()}, blocking_rows
    )
    new_log_count = (
        f"if(entity = '{LOGS.name}', {dedups[PAYROLLS.name].removed.count()}, 0)"
    )
    rows_after = f"rows_before - duplicates + {new_log_count} AS rows_after"
    result = counts.selectExpr("*", rows_after, "int(NULL) AS error_code")
    return _build_dedup_change(tables, dedups, result, as_of, shows_whole_table=False)


def _remap_and_deduplicate(
    table: Table, rows: DataFrame, parents: Mapping[str, TableDeduplication]
) -> TableDeduplication:
    """Remap foreign keys to the surviving parent rows, then deduplicate."""
    column_exprs = identity_mapping(*table.columns)
    for foreign_key in table.links:
        id_map = filter_eligible_parents(
            parents[foreign_key.parent].id_map, foreign_key
        )
        id_map = id_map.selectExpr(
            f"removed_id AS {foreign_key.column}",
            f"kept_id AS new_{foreign_key.column}",
        )
        rows = rows.join(id_map, foreign_key.column, "left")
        column_exprs[foreign_key.column] = (
            f"coalesce(new_{foreign_key.column}, {foreign_key.column})"
        )
    return TableDeduplication(
        table, rows.selectExpr(*build_row_exprs(table, column_exprs))
    )


def merge_duplicates(tables: Tables, as_of: datetime | None = None) -> Change:
    """Deduplicate all tables in dependency order, remapping child rows to the surviving parents.

    Merges can cascade: merging two companies can create duplicate employees, which in turn can
    create duplicate monthly records.
    """
    spark = tables[COMPANIES.name].sparkSession
    dedups: dict[str, TableDeduplication] = {}
    for level in DEPENDENCY_LEVELS:
        tasks = [
            partial(_remap_and_deduplicate, table, tables[table.name], dedups)
            for table in level
        ]
        dedups.update(
            {dedup.table.name: dedup for dedup in run_in_parallel(spark, tasks)}
        )
    id_map_columns = "table_name", "removed_id", "kept_id"
    id_map = union_all(
        dedup.id_map.selectExpr(*id_map_columns) for dedup in dedups.values()
    )
    change = _archive_removed_rows(tables, dedups, as_of)
    return replace(
        change,
        result=id_map,
        replaced={
            name: dedup.survivors.drop("removed") for name, dedup in dedups.items()
        },
        reports={**change.reports, "id_map": id_map},
    )
