"""DuckDB SQL reference queries for the deduplication jobs."""

from wagemill.plans.shared_sql import BUSINESS_KEYS, ID_COLUMNS, FOREIGN_KEYS, union

_KINDS = ("department", "job_title", "allowance_type", "deduction_type", "user")


def rank_duplicates(table: str, source_sql: str | None = None) -> str:
    """Build a subquery that ranks a table's rows by id within each business key.

    Adds ``kept_id`` (the group's lowest id), ``removed`` (its duplicate count) and ``survives``
    (whether the row is kept).
    """
    id_column = ID_COLUMNS[table]
    business_key = BUSINESS_KEYS[table]
    return f"""(SELECT *, min({id_column}) OVER (PARTITION BY {business_key}) AS kept_id,
        count(*) OVER (PARTITION BY {business_key}) - 1 AS removed,
        row_number() OVER (PARTITION BY {business_key} ORDER BY {id_column}) = 1 AS survives
    FROM {source_sql or table})"""


def _dedupe_query(table: str, columns: str) -> str:
    return f"SELECT {columns}, removed FROM {rank_duplicates(table)} WHERE survives"


DEDUPE_COMPANIES = _dedupe_query(
    "companies", "company_id, company_name, tax_number, tax_office"
)

DEDUPE_DEFINITIONS = _dedupe_query(
    "tenant_definitions",
    "definition_id, kind, fk_company_id, entry_name, min_base_salary, is_taxable",
)

DEDUPE_EMPLOYEES = _dedupe_query(
    "employees", "employee_id, fk_company_id, national_id, first_name, last_name"
)

DEDUPE_CONTRACTS = _dedupe_query(
    "employee_contracts",
    "contract_id, fk_employee_id, contract_start_date, salary_multiplier, is_active",
)

DEDUPE_ATTENDANCE = _dedupe_query(
    "attendance_records",
    "attendance_id, fk_employee_id, record_year, record_month, worked_days, overtime_hours",
)

DEDUPE_PAYROLL_LOGS = _dedupe_query(
    "payroll_logs", "log_id, fk_payroll_id, fk_user_id, action_type, action_timestamp"
)

DEDUPE_PAY_RULES = union(
    _dedupe_query(
        table,
        f"""'{table}' AS table_name, {ID_COLUMNS[table]} AS rule_id, fk_company_id,
        {rate_column}::DECIMAL(7,4) AS kept_rate""",
    )
    for table, rate_column in (
        ("tax_slabs", "tax_rate"),
        ("statutory_parameters", "rate"),
    )
)

DEDUPE_LEDGERS = union(
    _dedupe_query(
        f"employee_{ledger}s",
        f"""'{ledger}' AS ledger, emp_{ledger}_id AS entry_id, fk_employee_id,
        fk_{ledger}_type_id AS type_id, {date_column} AS entry_date, amount""",
    )
    for ledger, date_column in (
        ("allowance", "payment_date"),
        ("deduction", "deduction_date"),
    )
)

DEDUPE_PAYROLLS = f"""
SELECT payroll_id, fk_employee_id, period_year, period_month, net_salary, payment_status, removed,
    (sum(net_salary) OVER (PARTITION BY kept_id) - net_salary)::DECIMAL(25,2) AS removed_net
FROM {rank_duplicates("payroll_summary")}
QUALIFY survives
"""


def _duplicate_counts_query(entity: str, table: str, where: str = "true") -> str:
    child_exists_conditions = [
        f"({parent_filter} AND EXISTS (FROM {child} c WHERE c.{column} = p.{ID_COLUMNS[table]}))"
        for child, column, parent, parent_filter in FOREIGN_KEYS
        if parent == table
    ]
    return f"""SELECT '{entity}' AS entity, count(*) AS rows_before,
        count(*) FILTER (NOT survives) AS duplicates,
        count(*) FILTER (NOT survives AND ({" OR ".join(["false", *child_exists_conditions])})) AS blocked
    FROM {rank_duplicates(table)} p WHERE {where}"""


_ENTITY_COUNT_QUERIES = [
    *(
        _duplicate_counts_query(kind, "tenant_definitions", f"kind = '{kind}'")
        for kind in _KINDS
    ),
    *(
        _duplicate_counts_query(table, table)
        for table in ID_COLUMNS
        if table != "tenant_definitions"
    ),
]

REMOVE_ALL_DUPLICATES = f"""
WITH counts AS ({union(_ENTITY_COUNT_QUERIES)})
SELECT *,
    CASE WHEN max(blocked) OVER () > 0 THEN rows_before
        WHEN entity = 'payroll_logs' THEN rows_before - duplicates
            + (SELECT duplicates FROM counts WHERE entity = 'payroll_summary')
        ELSE rows_before - duplicates END AS rows_after,
    CASE WHEN max(blocked) OVER () > 0 THEN -20010 END AS error_code
FROM counts
"""


def _merged_cte(table: str) -> str:
    remapped_fks = [
        f"""coalesce((SELECT p.kept_id FROM merged_{parent} p
            WHERE p.{ID_COLUMNS[parent]} = c.{column} AND {parent_filter}), c.{column}) AS {column}"""
        for child, column, parent, parent_filter in FOREIGN_KEYS
        if child == table
    ]
    source_sql = (
        f"(SELECT c.* REPLACE ({', '.join(remapped_fks)}) FROM {table} c)"
        if remapped_fks
        else table
    )
    return f"merged_{table} AS {rank_duplicates(table, source_sql)}"


_REMOVED_IDS = union(
    f"""SELECT DISTINCT '{table}' AS table_name, {id_column} AS removed_id, kept_id
    FROM merged_{table} WHERE {id_column} <> kept_id"""
    for table, id_column in ID_COLUMNS.items()
)

MERGE_DUPLICATES = (
    f"WITH {', '.join(map(_merged_cte, ID_COLUMNS))} SELECT * FROM ({_REMOVED_IDS})"
)
