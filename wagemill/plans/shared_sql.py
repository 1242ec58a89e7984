"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These modules are reference implementations of each job, written for clarity rather than scale,
over views named after the tables. They share no code with the Spark jobs, so tests can compare
the results of the two.
"""

VALID_PERIOD = (
    "coalesce(period_month BETWEEN 1 AND 12 AND period_year BETWEEN 1 AND 9999, false)"
)

ID_COLUMNS = {
    "companies": "company_id",
    "tenant_definitions": "definition_id",
    "tax_slabs": "slab_id",
    "statutory_parameters": "param_id",
    "employees": "employee_id",
    "employee_contracts": "contract_id",
    "attendance_records": "attendance_id",
    "employee_allowances": "emp_allowance_id",
    "employee_deductions": "emp_deduction_id",
    "payroll_summary": "payroll_id",
    "payroll_logs": "log_id",
}

BUSINESS_KEYS = {
    "companies": "tax_number, CASE WHEN tax_number IS NULL THEN company_id END",
    "tenant_definitions": "kind, fk_company_id, entry_name",
    "tax_slabs": "fk_company_id, min_income, max_income",
    "statutory_parameters": "fk_company_id, param_name, effective_date",
    "employees": "fk_company_id, national_id",
    "employee_contracts": "fk_employee_id, contract_start_date",
    "attendance_records": "fk_employee_id, record_year, record_month",
    "employee_allowances": "fk_employee_id, fk_allowance_type_id, payment_date",
    "employee_deductions": "fk_employee_id, fk_deduction_type_id, deduction_date",
    "payroll_summary": "fk_employee_id, period_year, period_month",
    "payroll_logs": "fk_payroll_id, fk_user_id, action_type, action_timestamp",
}

EMPLOYEE_TABLES = (
    "employee_contracts",
    "attendance_records",
    "employee_allowances",
    "employee_deductions",
    "payroll_summary",
)

# Each entry is (child table, column, parent table, predicate on the referenced parent row ``p``).
FOREIGN_KEYS = [
    *((table, "fk_company_id", "companies", "true") for table in list(ID_COLUMNS)[1:]),
    *((table, "fk_employee_id", "employees", "true") for table in EMPLOYEE_TABLES),
    *(
        (table, f"fk_{kind}_id", "tenant_definitions", f"p.kind = '{kind}'")
        for table, kind in (
            ("employees", "department"),
            ("employees", "job_title"),
            ("employee_allowances", "allowance_type"),
            ("employee_deductions", "deduction_type"),
            ("payroll_logs", "user"),
        )
    ),
]


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def requests(*request_types: str) -> str:
    """Return a subquery for the deduplicated requests of the given types."""
    type_list = ", ".join(map(repr, request_types))
    return (
        f"(SELECT DISTINCT * FROM tenant_requests WHERE request_type IN ({type_list}))"
    )


def is_definition(id_expr: str, kind: str) -> str:
    return f"""EXISTS (FROM tenant_definitions d
        WHERE d.definition_id = {id_expr} AND d.kind = '{kind}')"""


def is_stored(id_expr: str, table: str) -> str:
    return f"EXISTS (FROM {table} x WHERE x.{ID_COLUMNS[table]} = {id_expr})"


def exceeds_precision(value: str, precision: int = 15, scale: int = 2) -> str:
    """Return a predicate for whether ``value`` overflows a decimal column after rounding."""
    rounded = f"round({value}::DECIMAL(30,6), {scale})"
    return f"coalesce(abs({rounded}) >= {10 ** (precision - scale)}, false)"


def exceeds_length(text: str, limit: int) -> str:
    return f"coalesce(length({text}) > {limit}, false)"


def money_sum(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(25,2)"


def add_rejection_rule(source: str, outcome: str, condition: str) -> str:
    """Return a query that rejects the requests ``r`` in ``source`` that match ``condition``.

    Requests that already have an outcome keep it.
    """
    return f"""SELECT r.* REPLACE (
        coalesce(r.outcome, CASE WHEN {condition} THEN '{outcome}' END) AS outcome)
    FROM {source} r"""


def has_earlier_duplicate(key: str) -> str:
    """Return a predicate for whether an earlier, non-rejected request has the same key."""
    return f"""min(CASE WHEN r.outcome IS NULL THEN r.request_seq END)
        OVER (PARTITION BY {key}) < r.request_seq"""


def lookup_tax_slab(
    company_id: str, amount: str, column: str = "tax_rate", slabs: str = "tax_slabs"
) -> str:
    """Return a scalar subquery for ``column`` of the tax slab that applies to ``amount``."""
    return f"""(SELECT s.{column} FROM {slabs} s
        WHERE (s.fk_company_id = {company_id} OR s.fk_company_id IS NULL)
          AND {amount} BETWEEN s.min_income AND coalesce(s.max_income, 99999999999)
        ORDER BY s.fk_company_id IS NULL, s.slab_id LIMIT 1)"""


def is_in_force(alias: str) -> str:
    """Return a predicate matching statutory rate ``s`` to the company and period of ``alias``."""
    first_day = f"try(make_date({alias}.period_year, {alias}.period_month, 1))"
    return f"""(s.fk_company_id = {alias}.company_id OR s.fk_company_id IS NULL)
        AND s.effective_date <= last_day({first_day})::TIMESTAMP"""


def total_statutory_rate(alias: str) -> str:
    return f"""(SELECT coalesce(sum(s.rate), 0)::DECIMAL(12,4)
        FROM statutory_parameters s WHERE {is_in_force(alias)})"""


EMPLOYEE_BELONGS_TO_COMPANY = """EXISTS (FROM employees e
    WHERE e.employee_id = r.employee_id AND e.fk_company_id = r.company_id)"""

FIGURES_TOO_LARGE = f"""({exceeds_precision("r.gross_salary")} OR {exceeds_precision("r.total_tax")}
    OR {exceeds_precision("r.net_salary")} OR {exceeds_length("r.payment_status", 30)})"""

PAYROLL_VALUE_MISSING = """(r.payroll_id IS NULL OR r.employee_id IS NULL OR r.company_id IS NULL
    OR r.period_month IS NULL OR r.period_year IS NULL
    OR r.gross_salary IS NULL OR r.total_tax IS NULL OR r.net_salary IS NULL)"""

PERIOD_TOO_LARGE = f"({exceeds_precision('r.period_month', 2, 0)} OR {exceeds_precision('r.period_year', 4, 0)})"

PAYROLLS = """(SELECT *, fk_employee_id AS employee_id, fk_company_id AS company_id
    FROM payroll_summary)"""

DEDUPED_PAYROLLS = f"""(SELECT * FROM {PAYROLLS} WHERE {VALID_PERIOD}
    QUALIFY payroll_id
        = min(payroll_id) OVER (PARTITION BY employee_id, period_year, period_month))"""


def salaries_query(
    employees: str = "employees", contracts: str = "employee_contracts"
) -> str:
    """Return a subquery for each employee's salary from job title and lowest-id active contract."""
    return f"""(
    SELECT e.employee_id, e.fk_company_id AS company_id, t.min_base_salary AS base_salary,
        c.contract_id,
        (t.min_base_salary::DECIMAL(20,2) * c.salary_multiplier
            + coalesce(c.additional_fixed_salary, 0))::DECIMAL(22,6) AS contract_salary
    FROM {employees} e
    LEFT JOIN tenant_definitions t ON t.definition_id = e.fk_job_title_id AND t.kind = 'job_title'
    LEFT JOIN (
        SELECT * FROM {contracts} WHERE is_active = 1
        QUALIFY contract_id = min(contract_id) OVER (PARTITION BY fk_employee_id)
    ) c ON c.fk_employee_id = e.employee_id)"""


LEDGER_ROWS = """(
    SELECT 'allowance' AS kind, fk_employee_id AS employee_id,
        year(payment_date)::INT AS period_year, month(payment_date)::INT AS period_month,
        fk_allowance_type_id AS type_id, amount,
        fk_allowance_type_id IN (SELECT definition_id FROM tenant_definitions
            WHERE kind = 'allowance_type' AND is_taxable = 1) AS is_taxed
    FROM employee_allowances
    UNION ALL
    SELECT 'deduction', fk_employee_id, year(deduction_date)::INT, month(deduction_date)::INT,
        fk_deduction_type_id, amount, NULL
    FROM employee_deductions)"""

LEDGER_TOTALS = f"""(
    SELECT employee_id, period_year, period_month,
        {money_sum("amount", "kind = 'allowance' AND is_taxed")} AS taxable_allowances,
        {money_sum("amount", "kind = 'allowance' AND NOT is_taxed")} AS untaxed_allowances,
        {money_sum("amount", "kind = 'deduction'")} AS deductions
    FROM {LEDGER_ROWS} GROUP BY ALL)"""

ACCEPTED_AMENDMENTS = f"""(SELECT r.* FROM {requests("amend_payroll")} r
    WHERE {is_stored("r.payroll_id", "payroll_summary")} AND NOT {FIGURES_TOO_LARGE})"""

AMENDED_PAYROLLS = f"""(
    SELECT p.* REPLACE (
            coalesce(a.gross, p.gross_salary)::DECIMAL(15,2) AS gross_salary,
            coalesce(a.tax, p.total_tax)::DECIMAL(15,2) AS total_tax,
            coalesce(a.net, p.net_salary)::DECIMAL(15,2) AS net_salary,
            coalesce(a.status, p.payment_status) AS payment_status),
        p.net_salary AS stored_net, coalesce(a.amendments, 0) AS amendments
    FROM {PAYROLLS} p
    LEFT JOIN (
        SELECT payroll_id, count(*) AS amendments,
            last(gross_salary ORDER BY request_seq) FILTER (gross_salary IS NOT NULL) AS gross,
            last(total_tax ORDER BY request_seq) FILTER (total_tax IS NOT NULL) AS tax,
            last(net_salary ORDER BY request_seq) FILTER (net_salary IS NOT NULL) AS net,
            last(payment_status ORDER BY request_seq) FILTER (payment_status <> '') AS status
        FROM {ACCEPTED_AMENDMENTS} GROUP BY payroll_id
    ) a USING (payroll_id))"""
