"""Data quality checks for constraints that Parquet cannot enforce. Each returns its findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagemill.functions.logic import (
    all_matching_labels,
    any_of,
    first_matching_label,
    is_in,
    map_values,
)
from wagemill.functions.money import STORED_AMOUNT_TYPE
from wagemill.functions.text import VALID_NATIONAL_ID
from wagemill.operators.pay_rules import INCOME_UPPER_BOUND
from wagemill.operators.requests import (
    get_raw_requests,
    is_request_type,
    missing_argument_conditions,
    oversized_argument_conditions,
)
from wagemill.operators.salaries import staff
from wagemill.relational.keyed import lookup_with_nulls, summarize, union_all
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates
from wagemill.relational.parts import preaggregate_hot_keys, estimate_partition_count
from wagemill.request_types import ADD_TYPES, REQUESTS
from wagemill.schema import (
    ATTENDANCE,
    COMPANIES,
    CONTRACTS,
    DEFINITIONS,
    EMPLOYEES,
    PAY_COLUMNS,
    PAYROLLS,
    RATES,
    SLABS,
    STORED_TABLES,
    TEXT,
    UNIQUE_CONSTRAINTS,
    Tables,
)

ADD_TYPE_NAMES = tuple(spec.name for spec in ADD_TYPES)

# The valid values for each column. Nulls always pass.
DOMAIN_CONSTRAINTS = {
    DEFINITIONS: {"is_taxable": "is_taxable IN (0, 1)"},
    EMPLOYEES: {"national_id": VALID_NATIONAL_ID},
    CONTRACTS: {
        "is_active": "is_active IN (0, 1)",
        "salary_multiplier": "salary_multiplier >= 0",
    },
    SLABS: {"tax_rate": "tax_rate >= 0"},
    RATES: {"rate": "rate >= 0"},
    ATTENDANCE: {
        "record_month": "record_month BETWEEN 1 AND 12",
        "worked_days": "worked_days BETWEEN 0 AND 31",
        "overtime_hours": "overtime_hours >= 0",
    },
    PAYROLLS: {"period_month": "period_month BETWEEN 1 AND 12"},
}

# Dependencies the data model assumes, as (table, determinant columns, dependent columns).
FUNCTIONAL_DEPENDENCIES = {
    "tax_office": (COMPANIES, COMPANIES.business_key, ["tax_office"]),
    "person": (
        EMPLOYEES,
        EMPLOYEES.business_key,
        ["first_name", "last_name", "birth_date"],
    ),
    "department_tenant": (EMPLOYEES, ["fk_department_id"], ["fk_company_id"]),
    "attendance": (
        ATTENDANCE,
        ATTENDANCE.business_key,
        ["worked_days", "overtime_hours"],
    ),
    "payroll": (PAYROLLS, PAYROLLS.business_key, PAY_COLUMNS),
}


def find_primary_key_violations(tables: Tables, feed: DataFrame) -> DataFrame:
    """Find null or duplicate ids across each table's stored rows and pending add requests."""
    table_numbers = {name: number for number, name in enumerate(STORED_TABLES)}
    stored_ids = (
        tables[name].selectExpr(
            f"{table_numbers[name]} AS table_no", f"{table.id} AS row_id"
        )
        for name, table in STORED_TABLES.items()
    )
    table_no_expr = map_values(
        "request_type",
        {spec.name: table_numbers[spec.table.name] for spec in ADD_TYPES},
    )
    id_cases = " ".join(
        f"WHEN '{spec.name}' THEN {spec.table.id}" for spec in ADD_TYPES
    )
    requested_ids = feed.filter(is_request_type(*ADD_TYPE_NAMES)).selectExpr(
        f"{table_no_expr} AS table_no",
        f"CASE request_type {id_cases} END AS row_id",
        "request_seq",
    )
    key = ["table_no", "row_id"]
    ids = union_all([*stored_ids, requested_ids.distinct()]).selectExpr(
        *key, "request_seq IS NOT NULL AS is_requested", "1L AS found"
    )
    counts = summarize(
        preaggregate_hot_keys(ids, key, "found").repartition(
            estimate_partition_count(ids), *key
        ),
        key,
        "sum(found) AS found",
        "sum(if(is_requested, found, 0)) AS requested_rows",
    )
    return counts.filter("row_id IS NULL OR found > 1").selectExpr(
        f"{map_values('table_no', dict(enumerate(STORED_TABLES)))} AS table_name",
        "row_id",
        "if(row_id IS NULL, 'NULL_ID', 'REPEATED_ID') AS violation",
        "found - requested_rows AS stored_rows",
        "requested_rows",
    )


def find_unique_key_violations(
    tables: Tables, nulls_distinct: bool = True
) -> DataFrame:
    """Find all rows that violate a unique constraint, including the first of each duplicate group.

    Keys containing a null never conflict, unless ``nulls_distinct`` is false.
    """
    violations = []
    for name, (table, key) in UNIQUE_CONSTRAINTS.items():
        df = tables[table.name].selectExpr(f"{table.id} AS row_id", *key)
        df = df.dropna() if nulls_distinct else df
        groups = summarize(df, key, "min(row_id) AS first_id", "count(*) AS group_size")
        duplicates = lookup_with_nulls(
            df, groups.filter("group_size > 1"), key, "inner"
        )
        violations.append(
            duplicates.selectExpr(
                f"'{name}' AS rule_name", "row_id", "first_id", "group_size"
            )
        )
    return union_all(violations)


def _find_invalid_arguments(
    feed: DataFrame, names: Sequence[str], conditions: dict[str, str]
) -> DataFrame:
    argument_expr = f"explode({all_matching_labels(conditions)}) AS argument_name"
    invalid_requests = get_raw_requests(feed, *names).filter(
        any_of(conditions.values())
    )
    return invalid_requests.selectExpr(
        "request_seq", "request_type", argument_expr
    ).distinct()


def find_missing_values(feed: DataFrame) -> DataFrame:
    """Find required arguments that are null or empty in add requests."""
    return _find_invalid_arguments(
        feed, ADD_TYPE_NAMES, missing_argument_conditions(*ADD_TYPE_NAMES)
    )


def find_oversized_values(feed: DataFrame) -> DataFrame:
    """Find arguments of add, salary update and amendment requests that do not fit their column."""
    names = *ADD_TYPE_NAMES, "update_contract_salary", "amend_payroll"
    is_text = is_in(
        "argument_name", [field.name for field in REQUESTS.fields if field.type == TEXT]
    )
    violations = _find_invalid_arguments(
        feed, names, oversized_argument_conditions(*names)
    )
    return violations.selectExpr(
        "*", f"if({is_text}, 'TOO_LONG', 'TOO_LARGE') AS violation"
    )


def find_domain_violations(tables: Tables) -> DataFrame:
    """Find stored values that violate ``DOMAIN_CONSTRAINTS``."""
    violations = []
    for table, rules in DOMAIN_CONSTRAINTS.items():
        conditions = {column: f"NOT ({rule})" for column, rule in rules.items()}
        column_expr = f"explode({all_matching_labels(conditions)}) AS column_name"
        invalid_rows = tables[table.name].filter(any_of(conditions.values()))
        violations.append(
            invalid_rows.selectExpr(
                f"'{table.name}' AS table_name", f"{table.id} AS row_id", column_expr
            )
        )
    return union_all(violations)


def check_dependency(
    df: DataFrame, determinant: Sequence[str], dependent: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of whether ``determinant`` functionally determines ``dependent``.

    Rows with a null determinant column are excluded. A null dependent column counts as a value.
    """
    variants = summarize(
        df.dropna(subset=list(determinant)),
        [*determinant, *dependent],
        "count(*) AS size",
    )
    groups = summarize(
        variants, determinant, "count(*) > 1 AS is_broken", "sum(size) AS size"
    )
    return groups.selectExpr(
        "count(*) AS key_groups",
        "count_if(is_broken) AS broken_groups",
        "coalesce(sum(if(is_broken, size, 0)), 0) AS broken_rows",
        "count_if(is_broken) = 0 AS holds",
    )


def check_all_dependencies(tables: Tables) -> DataFrame:
    """Run ``check_dependency`` for each entry in ``FUNCTIONAL_DEPENDENCIES``."""
    return union_all(
        check_dependency(tables[table.name], *column_sets).selectExpr(
            f"'{name}' AS dependency", "*"
        )
        for name, (table, *column_sets) in FUNCTIONAL_DEPENDENCIES.items()
    )


def find_active_contract_violations(tables: Tables) -> DataFrame:
    """Find employees who do not have exactly one active contract."""
    counts = summarize(
        tables[CONTRACTS.name],
        ["fk_employee_id AS employee_id"],
        "count_if(is_active = 1) AS active_contracts",
        "count(*) AS all_contracts",
    )
    return (
        staff(tables)
        .join(counts, "employee_id", "left")
        .fillna(0, ["active_contracts", "all_contracts"])
        .filter("active_contracts <> 1")
        .selectExpr("*", "if(active_contracts = 0, 'NONE', 'SEVERAL') AS finding")
    )


def find_tax_slab_violations(tables: Tables) -> DataFrame:
    """Find inverted slabs, and overlaps or gaps in each company's own tax schedule."""
    slabs = tables[SLABS.name].selectExpr(
        "slab_id",
        "fk_company_id AS company_id",
        "min_income AS low",
        f"{INCOME_UPPER_BOUND} AS high",
    )
    running_max = {"reach": RunningAggregate("max", "if(high < low, NULL, high)")}
    conditions = {
        "INVERTED": "high < low",
        "OVERLAP": "low <= reach",
        "GAP": "low > coalesce(reach + 0.01, 0)",
    }
    bounds = {
        "from_income": ("low", "coalesce(reach + 0.01, 0)"),
        "to_income": ("least(reach, high)", "low - 0.01"),
    }
    bound_exprs = [
        f"CAST(decode(finding, 'OVERLAP', {overlap}, 'GAP', {gap}) AS {STORED_AMOUNT_TYPE}) AS {name}"
        for name, (overlap, gap) in bounds.items()
    ]
    return (
        with_running_aggregates(slabs, ["company_id"], ["low", "slab_id"], running_max)
        .selectExpr("*", f"{first_matching_label(conditions)} AS finding")
        .filter("finding IS NOT NULL")
        .selectExpr("slab_id", "company_id", "finding", *bound_exprs)
    )
