"""DuckDB SQL equivalents of the report jobs."""

from wagemill.plans.shared_sql import (
    AMENDED_PAYROLLS,
    DEDUPED_PAYROLLS,
    LEDGER_ROWS,
    PAYROLLS,
    VALID_PERIOD,
    money_sum,
    requests,
)

_FULL_NAME = "e.first_name || ' ' || e.last_name AS full_name"

EMPLOYEE_ROSTER = f"""
SELECT request_seq, c.contract_id,
    row_number() OVER (PARTITION BY request_seq ORDER BY e.first_name, e.last_name, c.contract_id)
        AS line_no,
    e.employee_code, e.national_id, e.first_name, e.last_name, d.entry_name AS department_name,
    t.entry_name AS title_name, c.salary_multiplier
FROM {requests("get_employee_report")} r
JOIN employees e ON e.fk_company_id = r.company_id
JOIN employee_contracts c ON c.fk_employee_id = e.employee_id AND c.is_active = 1
JOIN tenant_definitions d ON d.definition_id = e.fk_department_id AND d.kind = 'department'
JOIN tenant_definitions t ON t.definition_id = e.fk_job_title_id AND t.kind = 'job_title'
WHERE coalesce(r.department_id = e.fk_department_id, true)
    AND coalesce(r.job_title_id = e.fk_job_title_id, true)
"""

MONTHLY_PAYROLL_REPORT = f"""
SELECT request_seq, p.payroll_id, {_FULL_NAME}, p.gross_salary, p.total_tax, p.net_salary,
    p.payment_status
FROM {requests("get_monthly_payroll")} r
JOIN {PAYROLLS} p USING (company_id, period_year, period_month)
JOIN employees e ON e.employee_id = p.employee_id
WHERE coalesce(r.employee_id = p.employee_id, true)
"""

PAYROLL_REGISTER = f"""
SELECT payroll_id, employee_id, {_FULL_NAME}, period_month || '/' || period_year AS period_label,
    gross_salary, total_tax, net_salary, payment_status
FROM {PAYROLLS} JOIN employees e USING (employee_id)
ORDER BY payroll_id
"""

AUDIT_TRAIL = """
SELECT log_id, fk_payroll_id AS payroll_id, action_type,
    strftime(action_timestamp, '%Y-%m-%d %H:%M:%S') AS logged_at,
    row_number() OVER (PARTITION BY fk_payroll_id ORDER BY action_timestamp NULLS LAST, log_id)
        AS step_no
FROM (SELECT DISTINCT * FROM payroll_logs)
ORDER BY log_id
"""


def _first_allowance_type_id(is_taxable: int) -> str:
    return f"""(SELECT min(definition_id) FROM tenant_definitions d
        WHERE d.kind = 'allowance_type' AND d.fk_company_id = e.fk_company_id
            AND d.is_taxable = {is_taxable})"""


PAY_ITEM_BREAKDOWN = f"""
WITH grid AS (
    SELECT employee_id, period_year, period_month, {_FULL_NAME},
        {_first_allowance_type_id(0)} AS meal_type, {_first_allowance_type_id(1)} AS bonus_type
    FROM employees e, (SELECT DISTINCT period_year, period_month FROM {LEDGER_ROWS})
),
items AS (
    SELECT *, CASE WHEN kind = 'deduction' THEN kind WHEN type_id = meal_type THEN 'meal'
        WHEN type_id = bonus_type THEN 'bonus' ELSE 'other' END AS item
    FROM grid LEFT JOIN {LEDGER_ROWS} USING (employee_id, period_year, period_month)
)
SELECT employee_id, period_year, period_month, full_name,
    {money_sum("amount", "item = 'meal'")} AS meal_total,
    {money_sum("amount", "item = 'bonus'")} AS bonus_total,
    {money_sum("amount", "item = 'other'")} AS other_total,
    {money_sum("amount", "item = 'deduction'")} AS deduction_total
FROM items GROUP BY ALL
"""

ACTIVITY_COUNTS = """
SELECT 'employee' AS subject, employee_id AS subject_id,
    (SELECT count(*) FROM attendance_records WHERE fk_employee_id = employee_id) AS row_count
FROM employees
UNION ALL
SELECT 'payroll', payroll_id, (SELECT count(*) FROM payroll_logs WHERE fk_payroll_id = payroll_id)
FROM payroll_summary
"""


def _payroll_totals(where: str = "true") -> str:
    return f"""{money_sum("gross_salary", where)} AS gross_total,
    {money_sum("total_tax", where)} AS tax_total, {money_sum("net_salary", where)} AS net_total"""


_ROLLUP_AGGREGATES = f"count(*) AS payrolls, count(DISTINCT employee_id) AS employees, {_payroll_totals()}"

PAYROLL_ROLLUP = f"""
SELECT company_id, 'month' AS grain, period_year, period_month, {_ROLLUP_AGGREGATES}
FROM {PAYROLLS} GROUP BY company_id, period_year, period_month
UNION ALL
SELECT company_id, 'year', period_year, NULL, {_ROLLUP_AGGREGATES}
FROM {PAYROLLS} GROUP BY company_id, period_year
"""

PAYROLL_ROLLUP_REFRESH = f"""
SELECT company_id, period_year, period_month, count(*) FILTER (stays) AS payrolls,
    {_payroll_totals("stays")},
    ({money_sum("net_salary", "stays")} - sum(stored_net))::DECIMAL(25,2) AS net_change
FROM (
    SELECT p.*, NOT EXISTS (FROM {requests("delete_payroll")} r
        WHERE r.payroll_id = p.payroll_id AND r.company_id = p.company_id) AS stays
    FROM {AMENDED_PAYROLLS} p
)
GROUP BY company_id, period_year, period_month
HAVING bool_or(amendments > 0 OR NOT stays)
"""

PAYSLIP_DOCUMENTS = f"""
WITH items AS (
    SELECT employee_id, period_year, period_month, l.kind, type_id, entry_name AS type_name,
        {money_sum("amount")} AS amount
    FROM {LEDGER_ROWS} l
    LEFT JOIN tenant_definitions d ON d.definition_id = l.type_id AND d.kind = l.kind || '_type'
    GROUP BY ALL
),
lines AS (
    SELECT employee_id, period_year, period_month,
        list(struct_pack(kind, type_id, type_name, amount) ORDER BY kind, type_id) AS pay_lines
    FROM items GROUP BY ALL
)
SELECT payroll_id, company_id, {_FULL_NAME}, gross_salary, total_tax, net_salary,
    coalesce(pay_lines, []) AS pay_lines
FROM {PAYROLLS} JOIN employees e USING (employee_id)
LEFT JOIN lines USING (employee_id, period_year, period_month)
"""

YEAR_TO_DATE_EARNINGS = f"""
SELECT employee_id, period_year, p.period_month, p.gross_salary, p.total_tax, p.net_salary,
    {money_sum("earlier.gross_salary")} AS ytd_gross, {money_sum("earlier.total_tax")} AS ytd_tax,
    {money_sum("earlier.net_salary")} AS ytd_net
FROM {DEDUPED_PAYROLLS} p JOIN {DEDUPED_PAYROLLS} earlier USING (employee_id, period_year)
WHERE earlier.period_month <= p.period_month
GROUP BY ALL
"""

DEPARTMENT_COSTS = f"""
SELECT company_id, period_year, period_month, e.fk_department_id AS department_id,
    d.entry_name AS department_name, count(*) AS payrolls,
    {money_sum("gross_salary")} AS gross_total,
    coalesce(sum(worked_days), 0)::DECIMAL(15,1) AS days_total,
    coalesce(sum(overtime_hours), 0)::DECIMAL(15,1) AS overtime_total
FROM {DEDUPED_PAYROLLS} p
LEFT JOIN employees e ON e.employee_id = p.employee_id
LEFT JOIN tenant_definitions d ON d.definition_id = e.fk_department_id AND d.kind = 'department'
LEFT JOIN (
    SELECT * FROM attendance_records
    QUALIFY attendance_id
        = min(attendance_id) OVER (PARTITION BY fk_employee_id, record_year, record_month)
) a ON a.fk_employee_id = p.employee_id
    AND record_year = period_year AND record_month = period_month
GROUP BY ALL
"""

DEDUCTION_REMITTANCE = f"""
SELECT k.fk_company_id AS company_id, fk_deduction_type_id AS type_id,
    year(deduction_date)::INT AS period_year, month(deduction_date)::INT AS period_month,
    entry_name AS type_name, count(*) AS entries, count(DISTINCT fk_employee_id) AS employees,
    {money_sum("amount")} AS amount_total
FROM (
    SELECT * FROM employee_deductions
    QUALIFY row_number() OVER (PARTITION BY fk_employee_id, fk_deduction_type_id, deduction_date
        ORDER BY emp_deduction_id) = 1
) k
LEFT JOIN tenant_definitions d ON d.definition_id = fk_deduction_type_id AND kind = 'deduction_type'
GROUP BY ALL
"""


def contract_overlaps_month(month_start: str) -> str:
    """Return a predicate for whether contract ``c`` overlaps the month starting ``month_start``."""
    return f"""c.contract_start_date < {month_start} + INTERVAL 1 MONTH
        AND (c.contract_end_date IS NULL
            OR c.contract_end_date >= greatest({month_start}, c.contract_start_date))"""


def _is_employed(month_offset: int) -> str:
    return f"bool_or({contract_overlaps_month(f'(first_day + INTERVAL ({month_offset}) MONTH)')})"


HEADCOUNT_MOVEMENT = f"""
WITH months AS (
    SELECT DISTINCT period_year, period_month, make_date(period_year, period_month, 1) AS first_day
    FROM payroll_summary WHERE {VALID_PERIOD}
),
employed AS (
    SELECT e.fk_company_id AS company_id, employee_id, period_year, period_month,
        {_is_employed(-1)} AS last_month, {_is_employed(0)} AS this_month,
        {_is_employed(1)} AS next_month
    FROM months, employees e JOIN employee_contracts c ON c.fk_employee_id = e.employee_id
    GROUP BY ALL
)
SELECT company_id, period_year, period_month, count(*) AS headcount,
    count(*) FILTER (NOT last_month) AS joiners, count(*) FILTER (NOT next_month) AS leavers
FROM employed WHERE this_month GROUP BY ALL
"""
