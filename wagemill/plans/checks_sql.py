"""DuckDB SQL reference queries for the data quality checks."""

from wagemill.plans.cleaning_sql import rank_duplicates
from wagemill.plans.reports_sql import contract_overlaps_month
from wagemill.plans.shared_sql import (
    BUSINESS_KEYS,
    DEDUPED_PAYROLLS,
    ID_COLUMNS,
    LEDGER_TOTALS,
    FOREIGN_KEYS,
    PAYROLLS,
    VALID_PERIOD,
    requests,
    exceeds_precision,
    exceeds_length,
    union,
)

_DEFINITION_SPEC = "tenant_definitions", "definition_id company_id entry_name"

# Target table and required arguments for each add request type.
_ADD_REQUEST_SPECS = {
    "add_company": ("companies", "company_id entry_name"),
    "add_department": _DEFINITION_SPEC,
    "add_job_title": _DEFINITION_SPEC,
    "add_user": _DEFINITION_SPEC,
    "add_allowance_type": _DEFINITION_SPEC,
    "add_deduction_type": _DEFINITION_SPEC,
    "add_employee": (
        "employees",
        "employee_id company_id department_id job_title_id first_name last_name",
    ),
    "add_contract": ("employee_contracts", "contract_id employee_id company_id"),
    "add_tax_slab": ("tax_slabs", "slab_id min_income tax_rate"),
    "add_statutory_parameter": (
        "statutory_parameters",
        "param_id entry_name rate effective_date",
    ),
    "add_payroll": (
        "payroll_summary",
        """payroll_id employee_id company_id period_month period_year
        gross_salary net_salary total_tax""",
    ),
}

# Argument limits: maximum length for strings, (precision, scale) for numbers.
_MONEY_PRECISION_SCALE = (15, 2)
_PAYROLL_LIMITS = {
    "gross_salary": _MONEY_PRECISION_SCALE,
    "net_salary": _MONEY_PRECISION_SCALE,
    "total_tax": _MONEY_PRECISION_SCALE,
    "payment_status": 30,
}
_ARGUMENT_LIMITS = {
    "add_company": {"entry_name": 150, "email": 100},
    "add_department": {"entry_name": 100},
    "add_job_title": {"entry_name": 100, "min_base_salary": _MONEY_PRECISION_SCALE},
    "add_user": {"entry_name": 50, "email": 100, "user_role": 30},
    "add_allowance_type": {"entry_name": 100, "is_taxable": (1, 0)},
    "add_deduction_type": {"entry_name": 100},
    "add_employee": {"first_name": 50, "last_name": 50, "national_id": 11},
    "add_contract": {"salary_multiplier": (5, 4)},
    "add_tax_slab": {
        "min_income": _MONEY_PRECISION_SCALE,
        "max_income": _MONEY_PRECISION_SCALE,
        "tax_rate": (5, 2),
    },
    "add_statutory_parameter": {"entry_name": 100, "rate": (5, 4)},
    "add_payroll": {**_PAYROLL_LIMITS, "period_month": (2, 0), "period_year": (4, 0)},
    "update_contract_salary": {
        "salary_multiplier": (5, 4),
        "additional_fixed_salary": _MONEY_PRECISION_SCALE,
    },
    "amend_payroll": _PAYROLL_LIMITS,
}

_ALL_IDS = [
    *(
        f"SELECT '{table}', {id_column}, true FROM {table}"
        for table, id_column in ID_COLUMNS.items()
    ),
    *(
        f"SELECT '{table}', {ID_COLUMNS[table]}, false FROM {requests(request_type)}"
        for request_type, (table, _) in _ADD_REQUEST_SPECS.items()
    ),
]

CHECK_PRIMARY_KEYS = f"""
SELECT table_name, row_id,
    CASE WHEN row_id IS NULL THEN 'NULL_ID' ELSE 'REPEATED_ID' END AS violation,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS requested_rows
FROM ({union(_ALL_IDS)}) AS ids(table_name, row_id, is_stored)
GROUP BY table_name, row_id
HAVING row_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = union(
    f"""SELECT DISTINCT '{child}' AS table_name, {ID_COLUMNS[child]} AS row_id,
        '{column}' AS column_name, {column} AS missing_id
    FROM {child} c
    WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent} p
        WHERE p.{ID_COLUMNS[parent]} = c.{column} AND {parent_filter})"""
    for child, column, parent, parent_filter in FOREIGN_KEYS
)

CHECK_UNIQUE_KEYS = union(
    f"""SELECT '{rule}' AS rule_name, {ID_COLUMNS[table]} AS row_id,
        min({ID_COLUMNS[table]}) OVER same_key AS first_id, count(*) OVER same_key AS group_size
    FROM {table} WHERE {key.split()[-1]} IS NOT NULL
    WINDOW same_key AS (PARTITION BY {key})
    QUALIFY group_size > 1"""
    for rule, table, key in (
        ("national_id", "employees", "fk_company_id, national_id"),
        ("employee_code", "employees", "fk_company_id, employee_code"),
        (
            "attendance_period",
            "attendance_records",
            BUSINESS_KEYS["attendance_records"],
        ),
        ("payroll_period", "payroll_summary", BUSINESS_KEYS["payroll_summary"]),
    )
)

CHECK_REQUIRED_COLUMNS = union(
    f"""SELECT DISTINCT request_seq, request_type, '{argument}' AS argument_name
    FROM tenant_requests WHERE request_type = '{request_type}' AND nullif({argument}::TEXT, '') IS NULL"""
    for request_type, (_, required_args) in _ADD_REQUEST_SPECS.items()
    for argument in required_args.split()
)


def _exceeds_limit(argument: str, limit: int | tuple[int, int]) -> str:
    return (
        exceeds_length(argument, limit)
        if isinstance(limit, int)
        else exceeds_precision(argument, *limit)
    )


CHECK_VALUE_LIMITS = union(
    f"""SELECT DISTINCT request_seq, request_type, '{argument}' AS argument_name,
        '{"TOO_LONG" if isinstance(limit, int) else "TOO_LARGE"}' AS violation
    FROM tenant_requests
    WHERE request_type = '{request_type}'
        AND {_exceeds_limit(argument, limit)}"""
    for request_type, limits in _ARGUMENT_LIMITS.items()
    for argument, limit in limits.items()
)

CHECK_DELETE_RESTRICTIONS = union(
    f"""SELECT '{parent}' AS parent_table, p.{ID_COLUMNS[parent]} AS parent_id,
        '{child}' AS child_table, count(*) AS child_rows
    FROM {rank_duplicates(parent)} p JOIN {child} c ON c.{column} = p.{ID_COLUMNS[parent]}
    WHERE NOT p.survives AND {parent_filter}
    GROUP BY parent_id""" for child, column, parent, parent_filter in FOREIGN_KEYS
)

CHECK_TENANT_CONSISTENCY = union(
    f"""SELECT DISTINCT '{child}' AS table_name, c.{ID_COLUMNS[child]} AS row_id,
        '{column}' AS column_name, c.fk_company_id AS company_id,
        p.fk_company_id AS parent_company_id
    FROM {child} c JOIN {parent} p ON c.{column} = p.{ID_COLUMNS[parent]} AND {parent_filter}
    WHERE c.fk_company_id <> p.fk_company_id"""
    for child, column, parent, parent_filter in FOREIGN_KEYS
    if parent != "companies"
)

CHECK_DOMAINS = union(
    f"""SELECT '{table}' AS table_name, {ID_COLUMNS[table]} AS row_id, '{column}' AS column_name
    FROM {table} WHERE {column} {violation_condition}"""
    for table, column, violation_condition in (
        ("attendance_records", "record_month", "NOT BETWEEN 1 AND 12"),
        ("payroll_summary", "period_month", "NOT BETWEEN 1 AND 12"),
        ("attendance_records", "worked_days", "NOT BETWEEN 0 AND 31"),
        ("employee_contracts", "is_active", "NOT IN (0, 1)"),
        ("tenant_definitions", "is_taxable", "NOT IN (0, 1)"),
        ("attendance_records", "overtime_hours", "< 0"),
        ("employee_contracts", "salary_multiplier", "< 0"),
        ("tax_slabs", "tax_rate", "< 0"),
        ("statutory_parameters", "rate", "< 0"),
        ("employees", "national_id", "NOT SIMILAR TO '[0-9]{11}'"),
    )
)

CHECK_FUNCTIONAL_DEPENDENCIES = union(
    f"""SELECT '{name}' AS dependency, count(*) AS key_groups,
        count(*) FILTER (variants > 1) AS broken_groups,
        coalesce(sum(members) FILTER (variants > 1), 0)::BIGINT AS broken_rows,
        count(*) FILTER (variants > 1) = 0 AS holds
    FROM (
        SELECT count(DISTINCT struct_pack({dependent_columns})) AS variants, count(*) AS members
        FROM {table} WHERE {determinant_columns.split()[-1]} IS NOT NULL GROUP BY {determinant_columns}
    )"""
    for name, table, determinant_columns, dependent_columns in (
        ("tax_office", "companies", "tax_number", "tax_office"),
        (
            "person",
            "employees",
            "fk_company_id, national_id",
            "first_name, last_name, birth_date",
        ),
        ("department_tenant", "employees", "fk_department_id", "fk_company_id"),
        (
            "attendance",
            "attendance_records",
            BUSINESS_KEYS["attendance_records"],
            "worked_days, overtime_hours",
        ),
        (
            "payroll",
            "payroll_summary",
            BUSINESS_KEYS["payroll_summary"],
            "gross_salary, net_salary, total_tax",
        ),
    )
)

CHECK_ACTIVE_CONTRACTS = """
SELECT *, CASE WHEN active_contracts = 0 THEN 'NONE' ELSE 'SEVERAL' END AS finding
FROM (
    SELECT employee_id, e.fk_company_id AS company_id,
        count(*) FILTER (is_active = 1) AS active_contracts, count(contract_id) AS all_contracts
    FROM employees e LEFT JOIN employee_contracts ON fk_employee_id = employee_id
    GROUP BY ALL
)
WHERE active_contracts <> 1
"""

CHECK_TAX_SLABS = """
WITH slabs AS (
    SELECT slab_id, fk_company_id AS company_id, min_income AS low,
        coalesce(max_income, 99999999999) AS high
    FROM tax_slabs
),
sound AS (
    SELECT s.*, (SELECT max(e.high) FROM slabs e
        WHERE e.company_id IS NOT DISTINCT FROM s.company_id AND e.high >= e.low
            AND (e.low < s.low OR (e.low = s.low AND e.slab_id < s.slab_id))) AS reach
    FROM slabs s WHERE high >= low
)
SELECT slab_id, company_id, finding, low::DECIMAL(15,2) AS from_income,
    high::DECIMAL(15,2) AS to_income
FROM (
    SELECT slab_id, company_id, 'OVERLAP' AS finding, low, least(reach, high) AS high
    FROM sound WHERE low <= reach
    UNION ALL
    SELECT slab_id, company_id, 'GAP', reach + 0.01, low - 0.01 FROM sound WHERE low > reach + 0.01
    UNION ALL
    SELECT slab_id, company_id, 'GAP', 0, low - 0.01 FROM sound WHERE reach IS NULL AND low > 0
    UNION ALL
    SELECT slab_id, company_id, 'INVERTED', NULL, NULL FROM slabs WHERE high < low
)
"""

CHECK_AUDIT_COMPLETENESS = """
WITH histories AS (
    SELECT fk_payroll_id AS payroll_id, count(DISTINCT log_id) AS logs,
        bool_or(action_type LIKE 'INSERT%') AS has_insert,
        last(action_type ORDER BY action_timestamp NULLS FIRST, log_id) LIKE 'DELETE%' AS is_deleted
    FROM payroll_logs GROUP BY fk_payroll_id
)
SELECT payroll_id, 'NO_INSERT_LOG' AS finding, coalesce(logs, 0) AS logs
FROM payroll_summary LEFT JOIN histories USING (payroll_id) WHERE has_insert IS NOT TRUE
UNION ALL
SELECT payroll_id, 'DELETED_BUT_STORED', logs
FROM histories SEMI JOIN payroll_summary USING (payroll_id) WHERE is_deleted
UNION ALL
SELECT payroll_id, 'GONE_WITHOUT_DELETE', logs
FROM histories ANTI JOIN payroll_summary USING (payroll_id) WHERE NOT is_deleted
"""

RECONCILE_PAYROLLS = f"""
SELECT *, (net_salary - expected_net)::DECIMAL(25,2) AS difference
FROM (
    SELECT payroll_id, employee_id, net_salary,
        (gross_salary - total_tax - coalesce(deductions, 0)
            + coalesce(untaxed_allowances, 0))::DECIMAL(25,2) AS expected_net
    FROM {PAYROLLS} LEFT JOIN {LEDGER_TOTALS} USING (employee_id, period_year, period_month)
)
WHERE abs(net_salary - expected_net) > 0.01
"""

MISSING_PAYROLLS = f"""
WITH attended AS (
    SELECT fk_employee_id AS employee_id, record_year AS period_year, record_month AS period_month,
        'NOT_PAID' AS finding, min(attendance_id) AS first_id, count(*) AS row_count
    FROM attendance_records GROUP BY ALL
),
paid AS (
    SELECT employee_id, period_year, period_month, 'NO_ATTENDANCE', min(payroll_id), count(*)
    FROM {PAYROLLS} GROUP BY ALL
)
SELECT * FROM attended ANTI JOIN paid USING (employee_id, period_year, period_month)
UNION ALL
SELECT * FROM paid ANTI JOIN attended USING (employee_id, period_year, period_month)
"""

PAYROLL_CONTRACT_MATCH = f"""
SELECT payroll_id, count(contract_id) OVER (PARTITION BY payroll_id) AS covering_contracts,
    contract_id, salary_multiplier
FROM (SELECT * FROM payroll_summary WHERE {VALID_PERIOD})
LEFT JOIN (
    SELECT payroll_id, c.* FROM payroll_summary JOIN employee_contracts c USING (fk_employee_id)
    WHERE {contract_overlaps_month("try(make_date(period_year, period_month, 1))")}
) USING (payroll_id)
QUALIFY row_number()
    OVER (PARTITION BY payroll_id ORDER BY contract_start_date DESC, contract_id) = 1
"""

PAY_VARIANCE_REVIEW = f"""
SELECT p.payroll_id, p.employee_id, p.period_year, p.period_month, b.net_salary AS previous_net,
    p.net_salary, (p.net_salary - b.net_salary)::DECIMAL(16,2) AS net_change
FROM {DEDUPED_PAYROLLS} p
JOIN {DEDUPED_PAYROLLS} b ON b.employee_id = p.employee_id
    AND b.period_year * 12 + b.period_month + 1 = p.period_year * 12 + p.period_month
WHERE 5 * abs(p.net_salary - b.net_salary) > abs(b.net_salary)
"""
