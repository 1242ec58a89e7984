"""DuckDB SQL equivalents of the loading jobs."""

from wagemill.plans.shared_sql import (
    FIGURES_TOO_LARGE,
    ID_COLUMNS,
    EMPLOYEE_BELONGS_TO_COMPANY,
    FOREIGN_KEYS,
    PAYROLL_VALUE_MISSING,
    PERIOD_TOO_LARGE,
    VALID_PERIOD,
    has_earlier_duplicate,
    is_definition,
    is_stored,
    add_rejection_rule,
    requests,
    exceeds_precision,
    exceeds_length,
    union,
)


def _published_cte(table: str) -> str:
    fk_checks = [
        f"""(c.{column} IS NULL OR EXISTS (FROM published_{parent} p
            WHERE p.{ID_COLUMNS[parent]} = c.{column} AND {is_eligible}))"""
        for child, column, parent, is_eligible in FOREIGN_KEYS
        if child == table
    ]
    where = " AND ".join(["true", *fk_checks])
    return f"published_{table} AS (SELECT DISTINCT * FROM {table} c WHERE {where})"


def _load_counts_query(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS different,
        (SELECT count(*) FROM published_{table}) AS rows_published"""


DATASET_LOAD = f"""
WITH {", ".join(map(_published_cte, ID_COLUMNS))}
SELECT table_name, rows_read, rows_read - different AS rows_repeated,
    different - rows_published AS rows_quarantined, rows_published
FROM ({union(map(_load_counts_query, ID_COLUMNS))})
"""

DATASET_COMPACTION = union(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ID_COLUMNS
)


def _control_totals_query(table: str, year: str, month: str, amount: str) -> str:
    return f"""SELECT '{table}' AS table_name,
        (CASE WHEN {VALID_PERIOD} THEN period_year END)::INT AS period_year,
        (CASE WHEN {VALID_PERIOD} THEN period_month END)::INT AS period_month,
        count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
        count(DISTINCT fk_company_id) AS tenants, sum(amount)::DECIMAL(25,2) AS amount_total
    FROM (
        SELECT {ID_COLUMNS[table]} AS id, fk_company_id, {year} AS period_year,
            {month} AS period_month, {amount}::DECIMAL(15,2) AS amount
        FROM {table}
    ) GROUP BY 2, 3"""


PUBLISH_BY_MONTH = union(
    _control_totals_query(*table_spec)
    for table_spec in [
        ("attendance_records", "record_year", "record_month", "NULL"),
        ("employee_allowances", "year(payment_date)", "month(payment_date)", "amount"),
        (
            "employee_deductions",
            "year(deduction_date)",
            "month(deduction_date)",
            "amount",
        ),
        ("payroll_summary", "period_year", "period_month", "net_salary"),
        ("payroll_logs", "year(action_timestamp)", "month(action_timestamp)", "NULL"),
    ]
)


def _export_ctes(table: str) -> str:
    tenant_column = "company_id" if table == "companies" else "fk_company_id"
    same_tenant_fk_checks = [
        f"""(c.{column} IS NULL OR EXISTS (FROM exported_{parent} p
            WHERE p.{ID_COLUMNS[parent]} = c.{column} AND p.tenant = c.tenant AND {is_eligible}))"""
        for child, column, parent, is_eligible in FOREIGN_KEYS
        if child == table
    ]
    where = " AND ".join(["tenant IS NOT NULL", *same_tenant_fk_checks])
    return f"""owned_{table} AS (SELECT DISTINCT *, {tenant_column} AS tenant FROM {table}),
        exported_{table} AS (FROM owned_{table} c WHERE {where})"""


def _export_flags_query(table: str) -> str:
    return f"""SELECT tenant, '{table}' AS table_name, exported, withheld FROM (
        SELECT tenant, 0 AS exported, 1 AS withheld FROM owned_{table} WHERE tenant IS NOT NULL
        UNION ALL SELECT tenant, 1, -1 FROM exported_{table}
        UNION ALL SELECT c.company_id, 1, 0 FROM companies c, owned_{table} WHERE tenant IS NULL)"""


TENANT_EXPORT = f"""
WITH {", ".join(map(_export_ctes, ID_COLUMNS))}
SELECT tenant AS company_id, table_name, sum(exported)::BIGINT AS rows_exported,
    sum(withheld)::BIGINT AS rows_withheld
FROM ({union(map(_export_flags_query, ID_COLUMNS))}) GROUP BY ALL
"""


def _validate_requests(
    request_types: tuple[str, ...], is_missing: str, is_too_large: str, has_parents: str
) -> str:
    return f"""(SELECT r.*, CASE
        WHEN {is_missing} THEN 'MISSING_VALUE'
        WHEN {is_too_large} THEN 'TOO_LARGE'
        WHEN NOT ({has_parents}) THEN 'UNKNOWN_PARENT' END AS outcome
    FROM {requests(*request_types)} r)"""


def _reject_duplicate_ids(validated: str, table: str) -> str:
    row_id = f"r.{ID_COLUMNS[table]}"
    is_duplicate_id = f"{is_stored(row_id, table)} OR {has_earlier_duplicate(row_id)}"
    return f"({add_rejection_rule(validated, 'DUPLICATE_ID', is_duplicate_id)})"


def _was_added(validated: str, condition: str) -> str:
    return f"""EXISTS (FROM {validated} a
        WHERE a.outcome IS NULL AND a.request_seq < r.request_seq AND {condition})"""


def _validate_hires(has_parents: str) -> str:
    validated = _validate_requests(
        ("add_employee",),
        """r.employee_id IS NULL OR r.company_id IS NULL OR r.department_id IS NULL
        OR r.job_title_id IS NULL OR nullif(r.first_name, '') IS NULL
        OR nullif(r.last_name, '') IS NULL""",
        f"""{exceeds_length("r.first_name", 50)} OR {exceeds_length("r.last_name", 50)}
        OR {exceeds_length("r.national_id", 11)}""",
        has_parents,
    )
    is_duplicate_key = f"""
        EXISTS (FROM employees e WHERE e.fk_company_id = r.company_id
            AND e.employee_code = 'EMP' || r.employee_id)
        OR (r.national_id <> '' AND ({has_earlier_duplicate("r.company_id, r.national_id")}
            OR EXISTS (FROM employees e
                WHERE e.fk_company_id = r.company_id AND e.national_id = r.national_id)))"""
    return f"({add_rejection_rule(_reject_duplicate_ids(validated, 'employees'), 'DUPLICATE_KEY', is_duplicate_key)})"


def _validate_contracts(has_parents: str) -> str:
    is_missing = (
        "r.contract_id IS NULL OR r.employee_id IS NULL OR r.company_id IS NULL"
    )
    validated = _validate_requests(
        ("add_contract",),
        is_missing,
        exceeds_precision("r.salary_multiplier", 5, 4),
        has_parents,
    )
    return _reject_duplicate_ids(validated, "employee_contracts")


def _validate_definitions(request_types: tuple[str, ...], has_company: str) -> str:
    validated = _validate_requests(
        request_types,
        "r.definition_id IS NULL OR r.company_id IS NULL OR nullif(r.entry_name, '') IS NULL",
        f"""{exceeds_length("r.entry_name", 100)} OR CASE r.request_type
            WHEN 'add_user' THEN {exceeds_length("r.entry_name", 50)} OR {exceeds_length("r.email", 100)}
                OR {exceeds_length("r.user_role", 30)}
            WHEN 'add_job_title' THEN {exceeds_precision("r.min_base_salary")}
            WHEN 'add_allowance_type' THEN {exceeds_precision("r.is_taxable", 1, 0)} END""",
        has_company,
    )
    return _reject_duplicate_ids(validated, "tenant_definitions")


_COMPANY_IS_STORED = is_stored("r.company_id", "companies")
_EMPLOYEE_IS_STORED = is_stored("r.employee_id", "employees")
_COMPANY_EXISTS = f"({_COMPANY_IS_STORED} OR {_was_added('new_companies', 'a.company_id = r.company_id')})"
_EMPLOYEE_EXISTS = f"({_EMPLOYEE_IS_STORED} OR {_was_added('new_employees', 'a.employee_id = r.employee_id')})"


def _definition_exists(kind: str) -> str:
    condition = f"a.request_type = 'add_{kind}' AND a.definition_id = r.{kind}_id"
    return f"({is_definition(f'r.{kind}_id', kind)} OR {_was_added('new_definitions', condition)})"


_VALIDATED_COMPANIES = _validate_requests(
    ("add_company",),
    "r.company_id IS NULL OR nullif(r.entry_name, '') IS NULL",
    f"{exceeds_length('r.entry_name', 150)} OR {exceeds_length('r.email', 100)}",
    "true",
)
_OUTCOME = "coalesce(outcome, 'ADDED') AS outcome"
_DEPARTMENT_AND_TITLE_EXIST = (
    f"{_definition_exists('department')} AND {_definition_exists('job_title')}"
)

TENANT_ONBOARDING = f"""
WITH new_companies AS {_reject_duplicate_ids(_VALIDATED_COMPANIES, "companies")},
new_definitions AS
    {_validate_definitions(("add_department", "add_job_title", "add_user"), _COMPANY_EXISTS)},
new_employees AS {_validate_hires(f"{_COMPANY_EXISTS} AND {_DEPARTMENT_AND_TITLE_EXIST}")},
new_contracts AS {_validate_contracts(f"{_COMPANY_EXISTS} AND {_EMPLOYEE_EXISTS}")}
SELECT request_seq, request_type, company_id AS row_id, {_OUTCOME} FROM new_companies
UNION ALL SELECT request_seq, request_type, definition_id, {_OUTCOME} FROM new_definitions
UNION ALL SELECT request_seq, request_type, employee_id, {_OUTCOME} FROM new_employees
UNION ALL SELECT request_seq, request_type, contract_id, {_OUTCOME} FROM new_contracts
"""

VALIDATED_SLABS = _reject_duplicate_ids(
    _validate_requests(
        ("add_tax_slab",),
        "r.slab_id IS NULL OR r.min_income IS NULL OR r.tax_rate IS NULL",
        f"""{exceeds_precision("r.min_income")} OR {exceeds_precision("r.max_income")}
        OR {exceeds_precision("r.tax_rate", 5, 2)}""",
        f"r.company_id IS NULL OR {_COMPANY_IS_STORED}",
    ),
    "tax_slabs",
)
VALIDATED_RATES = _reject_duplicate_ids(
    _validate_requests(
        ("add_statutory_parameter",),
        """r.param_id IS NULL OR nullif(r.entry_name, '') IS NULL OR r.rate IS NULL
        OR r.effective_date IS NULL""",
        f"{exceeds_length('r.entry_name', 100)} OR {exceeds_precision('r.rate', 5, 4)}",
        f"r.company_id IS NULL OR {_COMPANY_IS_STORED}",
    ),
    "statutory_parameters",
)

PAY_RULES_LOAD = f"""
SELECT request_seq, request_type, row_id, {_OUTCOME},
    (CASE WHEN j.outcome IS NULL THEN given END)::DECIMAL(7,4) AS stored_value
FROM (
    SELECT request_seq, request_type, slab_id AS row_id, outcome,
        round(tax_rate, 2)::DECIMAL(20,4) AS given
    FROM {VALIDATED_SLABS}
    UNION ALL
    SELECT request_seq, request_type, param_id, outcome, round(rate, 4) FROM {VALIDATED_RATES}
    UNION ALL
    SELECT request_seq, request_type, definition_id, outcome,
        CASE WHEN request_type = 'add_allowance_type' THEN coalesce(is_taxable, 1) END
    FROM {_validate_definitions(("add_allowance_type", "add_deduction_type"), _COMPANY_IS_STORED)}
) j
"""

_HIRE_PARENTS_ARE_STORED = f"""{_COMPANY_IS_STORED}
    AND {is_definition("r.department_id", "department")}
    AND {is_definition("r.job_title_id", "job_title")}"""

HIRE_EMPLOYEES = f"""
SELECT employee_id, company_id AS fk_company_id, department_id AS fk_department_id,
    job_title_id AS fk_job_title_id, 'EMP' || employee_id AS employee_code,
    nullif(national_id, '') AS national_id, first_name, last_name, 0 AS children_count,
    date_trunc('second', requested_at) AS hire_date
FROM {_validate_hires(_HIRE_PARENTS_ARE_STORED)} WHERE outcome IS NULL
"""

ADD_CONTRACTS = f"""
SELECT contract_id, employee_id AS fk_employee_id, company_id AS fk_company_id,
    salary_multiplier::DECIMAL(5,4) AS salary_multiplier,
    0::DECIMAL(15,2) AS additional_fixed_salary,
    date_trunc('second', requested_at) AS contract_start_date,
    NULL::TIMESTAMP AS contract_end_date, 1 AS is_active
FROM {_validate_contracts(f"{_COMPANY_IS_STORED} AND {_EMPLOYEE_IS_STORED}")} WHERE outcome IS NULL
"""


def reject_duplicate_payrolls(validated: str) -> str:
    """Reject payroll requests with a duplicate employee-month, then those with a duplicate id."""
    is_duplicate_period = f"""{has_earlier_duplicate("r.employee_id, r.period_year, r.period_month")}
        OR EXISTS (FROM payroll_summary p WHERE p.fk_employee_id = r.employee_id
            AND p.period_year = r.period_year AND p.period_month = r.period_month)"""
    period_checked = add_rejection_rule(
        validated, "DUPLICATE_PERIOD", is_duplicate_period
    )
    return _reject_duplicate_ids(f"({period_checked})", "payroll_summary")


_VALIDATED_PAYROLLS = _validate_requests(
    ("add_payroll",),
    PAYROLL_VALUE_MISSING,
    f"{FIGURES_TOO_LARGE} OR {PERIOD_TOO_LARGE}",
    f"{_COMPANY_IS_STORED} AND {_EMPLOYEE_IS_STORED}",
)

ADD_PAYROLLS = f"""
WITH vetted AS {reject_duplicate_payrolls(_VALIDATED_PAYROLLS)}
SELECT j.request_seq, j.payroll_id, coalesce(j.outcome, 'ADDED') AS outcome,
    a.gross_salary::DECIMAL(15,2) AS gross_salary, a.total_tax::DECIMAL(15,2) AS total_tax,
    a.net_salary::DECIMAL(15,2) AS net_salary, nullif(a.payment_status, '') AS payment_status,
    date_trunc('second', a.requested_at) AS payment_date
FROM vetted j LEFT JOIN vetted a ON a.request_seq = j.request_seq AND a.outcome IS NULL
"""

# The VALUES list holds the default departments and the default job titles with their base salaries.
PROVISION_TENANTS = """
SELECT (SELECT coalesce(max(definition_id) + 1, 100) FROM tenant_definitions)
        + 10 * (dense_rank() OVER (ORDER BY company_id) - 1) + place AS definition_id,
    kind, company_id AS fk_company_id, entry_name, salary::DECIMAL(15,2) AS min_base_salary
FROM companies, (VALUES
    (0, 'department', 'Engineering', NULL),
    (1, 'department', 'Human Resources', NULL),
    (2, 'department', 'Sales', NULL),
    (3, 'job_title', 'Senior Software Engineer', 120000),
    (4, 'job_title', 'Junior Software Engineer', 60000),
    (5, 'job_title', 'HR Manager', 85000),
    (6, 'job_title', 'HR Specialist', 45000),
    (7, 'job_title', 'Sales Director', 100000),
    (8, 'job_title', 'Sales Representative', 40000)
) AS standard(place, kind, entry_name, salary)
"""


def next_id_expr(table: str, first_id: int, order_by: str) -> str:
    """Return SQL for sequential ids after the table's max id, or from ``first_id`` if empty."""
    max_id = f"(SELECT coalesce(max({ID_COLUMNS[table]}), {first_id} - 1) FROM {table})"
    return f"{max_id} + row_number() OVER (ORDER BY {order_by}) AS {ID_COLUMNS[table]}"


POST_ALLOWANCES = f"""
WITH posted AS (
    SELECT r.* FROM {requests("run_payroll")} r
    WHERE meal_amount IS NOT NULL AND bonus_amount IS NOT NULL AND {VALID_PERIOD}
        AND {EMPLOYEE_BELONGS_TO_COMPANY} AND {is_definition("r.meal_type_id", "allowance_type")}
        AND {is_definition("r.bonus_type_id", "allowance_type")}
)
SELECT {next_id_expr("employee_allowances", 8001, "request_seq, place")},
    employee_id AS fk_employee_id, company_id AS fk_company_id, type_id AS fk_allowance_type_id,
    amount, make_date(period_year, period_month, 15)::TIMESTAMP AS payment_date
FROM (
    SELECT *, 1 AS place, meal_type_id AS type_id, meal_amount AS amount FROM posted
    UNION ALL SELECT *, 2, bonus_type_id, bonus_amount FROM posted
)
"""

POST_DEDUCTIONS = f"""
SELECT {next_id_expr("employee_deductions", 9001, "request_seq")},
    employee_id AS fk_employee_id, company_id AS fk_company_id,
    deduction_type_id AS fk_deduction_type_id, deduction_amount AS amount,
    make_date(period_year, period_month, 15)::TIMESTAMP AS deduction_date
FROM {requests("run_payroll")} r
WHERE deduction_amount > 0 AND {VALID_PERIOD} AND {EMPLOYEE_BELONGS_TO_COMPANY}
    AND {is_definition("r.deduction_type_id", "deduction_type")}
"""

OPEN_ATTENDANCE = f"""
WITH hires AS (
    SELECT employee_id AS fk_employee_id, month(requested_at)::INT AS record_month,
        year(requested_at)::INT AS record_year, min(request_seq) AS first_seq,
        first(company_id ORDER BY request_seq) AS fk_company_id
    FROM {requests("add_employee")}
    WHERE employee_id IS NOT NULL AND company_id IS NOT NULL
    GROUP BY ALL
)
SELECT {next_id_expr("attendance_records", 10000, "first_seq")}, fk_employee_id, fk_company_id,
    record_month, record_year, 0::DECIMAL(4,1) AS worked_days, 0::DECIMAL(5,1) AS overtime_hours
FROM hires ANTI JOIN attendance_records USING (fk_employee_id, record_year, record_month)
"""

# The three CASE results are the action labels stored in the audit log.
LOGGED_CHANGES = f"""
SELECT request_seq, {next_id_expr("payroll_logs", 1000, "request_seq")}, payroll_id AS fk_payroll_id,
    company_id AS fk_company_id, NULL::BIGINT AS fk_user_id,
    CASE request_type
        WHEN 'add_payroll' THEN 'INSERT - YENI BORDRO HESAPLANDI'
        WHEN 'amend_payroll' THEN 'UPDATE - BORDRO RAKAMLARI DEGISTIRILDI'
        ELSE 'DELETE - BORDRO IPTAL EDILDI' END AS action_type,
    requested_at AS action_timestamp
FROM {requests("add_payroll", "amend_payroll", "delete_payroll", "purge_payroll")}
WHERE payroll_id IS NOT NULL AND company_id IS NOT NULL
"""

AUDIT_PAYROLL_CHANGES = f"SELECT * EXCLUDE (request_seq) FROM ({LOGGED_CHANGES})"
