"""DuckDB SQL reference queries for the update and delete jobs."""

from wagemill.plans.loading_sql import next_id_expr
from wagemill.plans.shared_sql import (
    AMENDED_PAYROLLS,
    EMPLOYEE_TABLES,
    FIGURES_TOO_LARGE,
    EMPLOYEE_BELONGS_TO_COMPANY,
    PAYROLL_VALUE_MISSING,
    PAYROLLS,
    PERIOD_TOO_LARGE,
    VALID_PERIOD,
    is_definition,
    money_sum,
    requests,
    salaries_query,
    exceeds_precision,
    union,
)

_CONTRACT_JOIN_CONDITION = """c.fk_employee_id = r.employee_id AND c.fk_company_id = r.company_id
    AND c.is_active = 1"""
_ATTENDANCE_JOIN_CONDITION = """a.attendance_id = r.attendance_id AND a.fk_employee_id = r.employee_id
    AND a.fk_company_id = r.company_id"""
_ALLOWANCE_JOIN_CONDITION = (
    "a.emp_allowance_id = r.emp_allowance_id AND a.fk_company_id = r.company_id"
)
_PAYROLL_JOIN_CONDITION = (
    "p.payroll_id = r.payroll_id AND p.fk_company_id = r.company_id"
)

_VALID_JOB_CHANGES = f"""(SELECT r.* FROM {requests("update_employee_job")} r
    WHERE {EMPLOYEE_BELONGS_TO_COMPANY} AND {is_definition("r.department_id", "department")}
        AND {is_definition("r.job_title_id", "job_title")})"""

_VALID_SALARY_CHANGES = f"""(SELECT r.* FROM {requests("update_contract_salary")} r
    WHERE EXISTS (FROM employee_contracts c WHERE {_CONTRACT_JOIN_CONDITION})
        AND NOT {exceeds_precision("r.salary_multiplier", 5, 4)}
        AND NOT {exceeds_precision("r.additional_fixed_salary")})"""

UPDATE_EMPLOYEE_JOBS = f"""
SELECT e.employee_id, e.fk_company_id,
    coalesce(r.department_id, e.fk_department_id) AS fk_department_id,
    coalesce(r.job_title_id, e.fk_job_title_id) AS fk_job_title_id, r.request_seq AS applied_seq
FROM employees e LEFT JOIN {_VALID_JOB_CHANGES} r ON r.employee_id = e.employee_id
QUALIFY row_number() OVER (PARTITION BY e.employee_id ORDER BY r.request_seq DESC) = 1
"""


def _updated_column_sql(table_alias: str, column: str, sql_type: str) -> str:
    value = f"CASE WHEN r.request_seq IS NULL THEN {table_alias}.{column} ELSE r.{column} END"
    return f"({value})::{sql_type} AS {column}"


UPDATE_CONTRACT_SALARIES = f"""
SELECT c.contract_id, c.fk_employee_id, {_updated_column_sql("c", "salary_multiplier", "DECIMAL(5,4)")},
    {_updated_column_sql("c", "additional_fixed_salary", "DECIMAL(15,2)")}, c.is_active,
    r.request_seq AS applied_seq
FROM employee_contracts c LEFT JOIN {_VALID_SALARY_CHANGES} r ON {_CONTRACT_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY c.contract_id ORDER BY r.request_seq DESC) = 1
"""

PROMOTION_AND_RAISE = f"""
WITH moved AS ({UPDATE_EMPLOYEE_JOBS}), raised AS ({UPDATE_CONTRACT_SALARIES})
SELECT * FROM (
    SELECT m.employee_id,
        (SELECT count(*) FROM {_VALID_JOB_CHANGES} x WHERE x.employee_id = m.employee_id) AS job_changes,
        (SELECT count(*) FROM {_VALID_SALARY_CHANGES} x WHERE x.employee_id = m.employee_id) AS salary_changes,
        fk_department_id AS department_id, fk_job_title_id AS job_title_id,
        earlier.contract_salary AS old_salary, later.contract_salary AS new_salary
    FROM moved m
    JOIN {salaries_query()} earlier USING (employee_id)
    JOIN {salaries_query("moved", "raised")} later USING (employee_id)
) WHERE job_changes + salary_changes > 0
"""

_TIME_WORKED = f"""{_updated_column_sql("a", "worked_days", "DECIMAL(4,1)")},
    {_updated_column_sql("a", "overtime_hours", "DECIMAL(5,1)")}"""

CORRECT_ATTENDANCE = f"""
SELECT a.attendance_id, a.fk_employee_id, {_TIME_WORKED}, r.request_seq AS applied_seq
FROM attendance_records a LEFT JOIN {requests("update_attendance")} r ON {_ATTENDANCE_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY a.attendance_id ORDER BY r.request_seq DESC) = 1
"""

_EMPLOYEE_MONTH_JOIN_CONDITION = """a.fk_employee_id = r.employee_id AND a.record_year = r.period_year
    AND a.record_month = r.period_month"""

UPSERT_ATTENDANCE = f"""
WITH submitted AS (
    SELECT r.*, min(request_seq) OVER same_month AS first_seq
    FROM {requests("run_payroll")} r WHERE {EMPLOYEE_BELONGS_TO_COMPANY} AND {VALID_PERIOD}
    WINDOW same_month AS (PARTITION BY employee_id, period_year, period_month)
    QUALIFY request_seq = max(request_seq) OVER same_month
)
SELECT a.attendance_id, fk_employee_id, fk_company_id, record_month, record_year, {_TIME_WORKED},
    CASE WHEN r.request_seq IS NULL THEN 'KEPT' ELSE 'UPDATED' END AS merge_action
FROM attendance_records a LEFT JOIN submitted r ON {_EMPLOYEE_MONTH_JOIN_CONDITION}
UNION ALL
SELECT {next_id_expr("attendance_records", 10000, "first_seq")}, employee_id, company_id,
    period_month, period_year, worked_days, overtime_hours, 'INSERTED'
FROM submitted r ANTI JOIN attendance_records a ON {_EMPLOYEE_MONTH_JOIN_CONDITION}
"""

AMEND_PAYROLLS = f"""
SELECT payroll_id, gross_salary, total_tax, net_salary, payment_status, amendments
FROM {AMENDED_PAYROLLS}
"""


def _delete_requests_sql(request_type: str, id_column: str, matching_rows: str) -> str:
    return f"""(SELECT r.*, EXISTS (FROM {matching_rows})
        AND request_seq = min(request_seq) OVER (PARTITION BY {id_column}, company_id) AS done
    FROM {requests(request_type)} r)"""


def _delete_outcome_sql(error_code: int) -> str:
    return f"""CASE WHEN done THEN 'DELETED' ELSE 'NOT_FOUND' END AS outcome,
    CASE WHEN NOT done THEN {error_code} END AS error_code"""


_ALLOWANCE_ROWS = f"employee_allowances a WHERE {_ALLOWANCE_JOIN_CONDITION}"
_PAYROLL_ROWS = f"payroll_summary p WHERE {_PAYROLL_JOIN_CONDITION}"

DELETE_ALLOWANCES = f"""
SELECT request_seq, emp_allowance_id, {_delete_outcome_sql(-20005)},
    (SELECT count(*) FROM {_ALLOWANCE_ROWS} AND done) AS rows_removed,
    (SELECT {money_sum("amount")} FROM {_ALLOWANCE_ROWS} AND done) AS amount_removed
FROM {_delete_requests_sql("delete_allowance", "emp_allowance_id", _ALLOWANCE_ROWS)} r
"""

_LOG_COUNT = "SELECT count(*) FROM payroll_logs l WHERE l.fk_payroll_id = r.payroll_id"

DELETE_PAYROLLS = f"""
SELECT request_seq, payroll_id, {_delete_outcome_sql(-20006)},
    ({_LOG_COUNT} AND l.fk_company_id = r.company_id AND done) AS logs_removed,
    CASE WHEN done THEN 1 + ({_LOG_COUNT} AND l.fk_company_id <> r.company_id) END AS logs_left
FROM {_delete_requests_sql("delete_payroll", "payroll_id", _PAYROLL_ROWS)} r
"""

PURGE_PAYROLLS = f"""
SELECT p.payroll_id, p.company_id, p.net_salary, requested_at AS purged_at,
    1 + ({_LOG_COUNT}) AS logs_after
FROM {PAYROLLS} p JOIN {requests("purge_payroll")} r ON r.payroll_id = p.payroll_id
QUALIFY request_seq = min(request_seq) OVER (PARTITION BY p.payroll_id)
"""

_EMPLOYEE_RECORDS = union(
    f"SELECT '{table}' AS source, fk_employee_id, fk_company_id FROM {table}"
    for table in EMPLOYEE_TABLES
)


def _erased_count_sql(source_table: str) -> str:
    return f"""(SELECT count(*) FROM records
        WHERE source = '{source_table}' AND fk_employee_id = j.employee_id AND j.outcome = 'ERASED')"""


EMPLOYEE_ERASURE = f"""
WITH records AS (
    {_EMPLOYEE_RECORDS}
    UNION ALL
    SELECT 'payroll_logs', fk_employee_id, NULL
    FROM payroll_logs JOIN payroll_summary ON fk_payroll_id = payroll_id
),
vetted AS (
    SELECT request_seq, employee_id, CASE
        WHEN NOT {EMPLOYEE_BELONGS_TO_COMPANY} THEN 'NOT_FOUND'
        WHEN EXISTS (FROM records
            WHERE fk_employee_id = r.employee_id AND fk_company_id <> r.company_id) THEN 'BLOCKED'
        WHEN request_seq > min(request_seq) OVER (PARTITION BY employee_id, company_id)
            THEN 'NOT_FOUND'
        ELSE 'ERASED' END AS outcome
    FROM {requests("delete_employee")} r
)
SELECT j.*, CASE WHEN outcome = 'NOT_FOUND' THEN -20004 END AS error_code,
    {_erased_count_sql("employee_contracts")} AS contracts,
    {_erased_count_sql("attendance_records")} AS attendance_rows,
    {_erased_count_sql("employee_allowances")} AS allowances,
    {_erased_count_sql("employee_deductions")} AS deductions,
    {_erased_count_sql("payroll_summary")} AS payrolls,
    {_erased_count_sql("payroll_logs")} AS logs
FROM vetted j
"""

_MATCH_RULES = {
    "update_employee_job": (-20001, EMPLOYEE_BELONGS_TO_COMPANY),
    "update_contract_salary": (
        -20002,
        f"EXISTS (FROM employee_contracts c WHERE {_CONTRACT_JOIN_CONDITION})",
    ),
    "update_attendance": (
        -20003,
        f"EXISTS (FROM attendance_records a WHERE {_ATTENDANCE_JOIN_CONDITION})",
    ),
    "delete_employee": (-20004, EMPLOYEE_BELONGS_TO_COMPANY),
    "delete_allowance": (-20005, f"EXISTS (FROM {_ALLOWANCE_ROWS})"),
    "delete_payroll": (-20006, f"EXISTS (FROM {_PAYROLL_ROWS})"),
}

UNMATCHED_REQUESTS = union(
    f"""SELECT request_seq, request_type, company_id, {error_code} AS error_code
    FROM {requests(request_type)} r WHERE NOT {match_condition}"""
    for request_type, (error_code, match_condition) in _MATCH_RULES.items()
)

# Replay each payroll's requests in order. The state is null while the payroll does not exist.
PAYROLL_CHANGE_REPLAY = f"""
WITH RECURSIVE calls AS (
    SELECT r.*, row_number() OVER (PARTITION BY payroll_id ORDER BY request_seq) AS turn
    FROM {requests("add_payroll", "amend_payroll", "delete_payroll", "purge_payroll")} r
    WHERE payroll_id IS NOT NULL
),
walk AS (
    SELECT payroll_id, 0::BIGINT AS turn, NULL::BOOLEAN AS applied, false AS wipes,
        NULL::BIGINT AS log_company,
        CASE WHEN p.company_id IS NOT NULL THEN struct_pack(
            company := p.company_id, gross := p.gross_salary, tax := p.total_tax,
            net := p.net_salary, status := p.payment_status) END AS state
    FROM (SELECT DISTINCT payroll_id FROM calls) LEFT JOIN {PAYROLLS} p USING (payroll_id)
    UNION ALL
    SELECT payroll_id, turn, takes_effect, takes_effect AND request_type = 'delete_payroll',
        coalesce(state.company, company_id),
        CASE WHEN NOT takes_effect THEN state
        WHEN request_type IN ('add_payroll', 'amend_payroll') THEN struct_pack(
            company := coalesce(state.company, company_id),
            gross := coalesce(gross_salary::DECIMAL(15,2), state.gross),
            tax := coalesce(total_tax::DECIMAL(15,2), state.tax),
            net := coalesce(net_salary::DECIMAL(15,2), state.net),
            status := coalesce(nullif(payment_status, ''), state.status)) END
    FROM (
        SELECT r.*, w.state, CASE request_type
            WHEN 'add_payroll' THEN w.state IS NULL AND NOT {PAYROLL_VALUE_MISSING}
                AND NOT {FIGURES_TOO_LARGE} AND NOT {PERIOD_TOO_LARGE}
            WHEN 'amend_payroll' THEN w.state IS NOT NULL AND NOT {FIGURES_TOO_LARGE}
            WHEN 'delete_payroll' THEN coalesce(w.state.company = r.company_id, false)
            ELSE w.state IS NOT NULL END AS takes_effect
        FROM walk w JOIN calls r ON r.payroll_id = w.payroll_id AND r.turn = w.turn + 1
    )
),
logs AS (
    SELECT * FROM (
        SELECT fk_payroll_id AS payroll_id, fk_company_id AS log_company, 0 AS turn
        FROM payroll_logs
        UNION ALL SELECT payroll_id, log_company, turn FROM walk WHERE applied
    ) l
    WHERE NOT EXISTS (FROM walk w WHERE w.wipes AND w.payroll_id = l.payroll_id
        AND w.log_company = l.log_company AND w.turn > l.turn)
)
SELECT payroll_id, count(*) FILTER (w.applied) OVER history AS applied,
    count(*) FILTER (NOT w.applied) OVER history AS refused, state IS NOT NULL AS is_present,
    state.gross AS gross_salary, state.tax AS total_tax, state.net AS net_salary,
    state.status AS payment_status,
    (SELECT count(*) FROM logs WHERE logs.payroll_id = w.payroll_id) AS log_count
FROM walk w
WINDOW history AS (PARTITION BY payroll_id)
QUALIFY turn = max(turn) OVER history
"""
