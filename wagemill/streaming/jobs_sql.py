"""DuckDB SQL reference queries for the final results of the streaming jobs.

Generated ids depend on micro-batch boundaries. These queries assume a single batch.
"""

from wagemill.plans.changes_sql import CORRECT_ATTENDANCE
from wagemill.plans.loading_sql import LOGGED_CHANGES, OPEN_ATTENDANCE
from wagemill.plans.payroll_sql import CALCULATED_REQUESTS, figures
from wagemill.plans.shared_sql import money_sum

STREAM_OPEN_ATTENDANCE = OPEN_ATTENDANCE

STREAM_PAYROLL_AUDIT = LOGGED_CHANGES

STREAM_ATTENDANCE_CORRECTIONS = f"""
SELECT * EXCLUDE (fk_employee_id) FROM ({CORRECT_ATTENDANCE}) WHERE applied_seq IS NOT NULL
"""

STREAM_PAYSLIP_PREVIEW = f"""
SELECT request_seq, employee_id, {figures("PRICED")} FROM {CALCULATED_REQUESTS} j
"""

STREAM_ALLOWANCE_TOTALS = f"""
SELECT a.fk_company_id AS company_id, year(payment_date)::INT AS period_year,
    month(payment_date)::INT AS period_month, count(*) AS entries,
    {money_sum("amount", "is_taxable = 1")} AS taxable_total,
    {money_sum("amount", "is_taxable IS DISTINCT FROM 1")} AS untaxed_total
FROM (SELECT DISTINCT * FROM employee_allowances) a
LEFT JOIN tenant_definitions ON definition_id = fk_allowance_type_id AND kind = 'allowance_type'
GROUP BY ALL
"""

STREAM_EDIT_BURSTS = """
WITH edits AS (
    SELECT *, action_timestamp > lag(action_timestamp) OVER in_time + INTERVAL 30 MINUTE AS restarts
    FROM (SELECT DISTINCT * FROM payroll_logs)
    WHERE action_type LIKE 'UPDATE%' AND action_timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY fk_payroll_id ORDER BY action_timestamp, log_id)
),
numbered AS (
    SELECT *, count(*) FILTER (restarts)
        OVER (PARTITION BY fk_payroll_id ORDER BY action_timestamp, log_id) AS burst
    FROM edits
)
SELECT fk_payroll_id AS payroll_id, min(action_timestamp) AS first_edit,
    max(action_timestamp) AS last_edit, count(*) AS edits,
    count(*) FILTER (fk_user_id IS NULL) AS unsigned_edits
FROM numbered GROUP BY fk_payroll_id, burst HAVING count(*) >= 3
"""
