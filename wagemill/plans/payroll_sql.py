"""DuckDB SQL equivalents of the payroll jobs."""

from wagemill.plans.loading_sql import (
    VALIDATED_RATES,
    VALIDATED_SLABS,
    reject_duplicate_payrolls,
)
from wagemill.plans.shared_sql import (
    DEDUPED_PAYROLLS,
    EMPLOYEE_BELONGS_TO_COMPANY,
    LEDGER_ROWS,
    LEDGER_TOTALS,
    PAYROLLS,
    VALID_PERIOD,
    is_definition,
    is_in_force,
    money_sum,
    total_statutory_rate,
    requests,
    salaries_query,
    lookup_tax_slab,
    exceeds_precision,
)

_WITHHOLDING_RATE = "(slab_rate * 0.01 + statutory_rate)"


def _calculate_pay(input_query: str) -> str:
    """Add unrounded pay and an outcome to rows with salary, pay items and a nullable ``fault``."""
    return f"""(
    WITH grossed AS (SELECT *, (contract_salary + taxed)::DECIMAL(24,6) AS gross FROM ({input_query})),
    rated AS (
        SELECT g.*, {lookup_tax_slab("g.company_id", "g.gross")} AS slab_rate,
            {total_statutory_rate("g")} AS statutory_rate
        FROM grossed g
    ),
    exact AS (
        SELECT *, gross * {_WITHHOLDING_RATE} AS tax,
            gross - gross * {_WITHHOLDING_RATE} - withheld + untaxed AS net
        FROM rated
    )
    SELECT *, coalesce(fault, CASE
        WHEN paying_contract IS NULL THEN 'NO_ACTIVE_CONTRACT'
        WHEN slab_rate IS NULL THEN 'NO_TAX_SLAB'
        WHEN {exceeds_precision("tax")} OR {exceeds_precision("net")} THEN 'TOO_LARGE' END) AS outcome
    FROM exact)"""


def figures(success_outcome: str) -> str:
    """Return the select list for the outcome and rounded amounts of calculated rows ``j``."""
    return f"""coalesce(j.outcome, '{success_outcome}') AS outcome,
    (CASE WHEN j.outcome IS NULL THEN gross END)::DECIMAL(15,2) AS gross_salary,
    (CASE WHEN j.outcome IS NULL THEN tax END)::DECIMAL(15,2) AS total_tax,
    (CASE WHEN j.outcome IS NULL THEN net END)::DECIMAL(15,2) AS net_salary"""


CALCULATED_REQUESTS = _calculate_pay(
    f"""
    SELECT r.*, s.base_salary, s.contract_salary, s.contract_id AS paying_contract,
        bonus_amount AS taxed, meal_amount AS untaxed, deduction_amount AS withheld,
        CASE WHEN r.payroll_id IS NULL OR meal_amount IS NULL OR bonus_amount IS NULL
            OR deduction_amount IS NULL OR NOT {VALID_PERIOD}
            OR NOT {is_definition("r.meal_type_id", "allowance_type")}
            OR NOT {is_definition("r.bonus_type_id", "allowance_type")}
            OR NOT {is_definition("r.deduction_type_id", "deduction_type")} THEN 'INVALID'
        WHEN NOT {EMPLOYEE_BELONGS_TO_COMPANY} THEN 'UNKNOWN_EMPLOYEE' END AS fault
    FROM {requests("run_payroll")} r LEFT JOIN {salaries_query()} s ON s.employee_id = r.employee_id"""
)


def _calculate_monthly_pay(months_query: str) -> str:
    return _calculate_pay(f"""
    SELECT m.*, s.company_id, s.contract_salary, s.contract_id AS paying_contract,
        coalesce(taxable_allowances, 0) AS taxed, coalesce(untaxed_allowances, 0) AS untaxed,
        coalesce(deductions, 0) AS withheld,
        CASE WHEN s.employee_id IS NULL THEN 'UNKNOWN_EMPLOYEE' END AS fault
    FROM ({months_query}) m
    LEFT JOIN {LEDGER_TOTALS} USING (employee_id, period_year, period_month)
    LEFT JOIN {salaries_query()} s ON s.employee_id = m.employee_id""")


# Amounts that overflow their precision are rejected only after both duplicate checks.
_CANDIDATE_RUNS = f"(SELECT * REPLACE (nullif(outcome, 'TOO_LARGE') AS outcome) FROM {CALCULATED_REQUESTS})"
_VALIDATED_RUNS = f"""(
    SELECT request_seq, payroll_id, employee_id, company_id, {figures("PAID")},
        period_year, period_month, deduction_amount
    FROM (
        SELECT * REPLACE (coalesce(outcome,
            CASE WHEN {exceeds_precision("tax")} OR {exceeds_precision("net")} THEN 'TOO_LARGE' END) AS outcome)
        FROM {reject_duplicate_payrolls(_CANDIDATE_RUNS)}
    ) j)"""

PAYROLL_RUN = f"SELECT * EXCLUDE (period_year, period_month, deduction_amount) FROM {_VALIDATED_RUNS}"

PAYROLL_MONTH_CLOSE = f"""
SELECT company_id, period_year, period_month, count(*) AS requests,
    count(*) FILTER (j.outcome <> 'PAID') AS rejected,
    CASE WHEN bool_and(all_paid) THEN 'COMMITTED' ELSE 'ROLLED_BACK' END AS outcome,
    first(j.outcome ORDER BY request_seq) FILTER (j.outcome <> 'PAID') AS first_error,
    {money_sum("gross_salary", "all_paid")} AS gross_total,
    {money_sum("total_tax", "all_paid")} AS tax_total,
    {money_sum("net_salary", "all_paid")} AS net_total,
    2 * count(*) FILTER (all_paid) AS allowances_posted,
    count(*) FILTER (all_paid AND deduction_amount > 0) AS deductions_posted
FROM (
    SELECT *, bool_and(outcome = 'PAID') OVER (PARTITION BY company_id, period_year, period_month)
        AS all_paid
    FROM {_VALIDATED_RUNS}
) j
GROUP BY company_id, period_year, period_month
"""

PAYROLL_RERUN = f"""
WITH reruns AS (
    SELECT r.*, p.net_salary AS old_net_salary
    FROM {CALCULATED_REQUESTS} r
    JOIN {PAYROLLS} p USING (payroll_id, employee_id, company_id, period_year, period_month)
    QUALIFY request_seq = max(request_seq) OVER (PARTITION BY r.payroll_id)
)
SELECT payroll_id, request_seq, outcome, old_net_salary, gross_salary, total_tax, net_salary,
    logs_purged, items_purged
FROM (
    SELECT payroll_id, request_seq, old_net_salary, {figures("REPLACED")},
        (SELECT count(*) FROM payroll_logs
            WHERE fk_payroll_id = j.payroll_id AND j.outcome IS NULL) AS logs_purged,
        (SELECT count(*) FROM {LEDGER_ROWS} l
            WHERE l.employee_id = j.employee_id AND l.period_year = j.period_year
                AND l.period_month = j.period_month AND j.outcome IS NULL
                AND CASE kind WHEN 'allowance' THEN type_id IN (j.meal_type_id, j.bonus_type_id)
                    ELSE type_id = j.deduction_type_id END) AS items_purged
    FROM reruns j
)
"""

PAYSLIP_STEPS = f"""
SELECT request_seq, employee_id, period_year, period_month, base_salary,
    paying_contract AS contract_id, contract_salary, taxed AS taxable_allowances,
    gross::DECIMAL(15,2) AS gross_salary,
    {lookup_tax_slab("j.company_id", "j.gross", "slab_id")} AS slab_id, slab_rate AS tax_rate,
    (gross * slab_rate * 0.01)::DECIMAL(35,10) AS income_tax, statutory_rate,
    (gross * statutory_rate)::DECIMAL(35,10) AS contribution, tax::DECIMAL(15,2) AS total_tax,
    withheld AS deductions, untaxed AS untaxed_allowances, net::DECIMAL(15,2) AS net_salary
FROM {CALCULATED_REQUESTS} j WHERE outcome IS NULL
"""

_ATTENDED_MONTHS = f"""
    SELECT DISTINCT fk_employee_id AS employee_id, record_year AS period_year,
        record_month AS period_month
    FROM attendance_records WHERE {VALID_PERIOD}"""

PAYROLL_BACKFILL = f"""
SELECT employee_id, period_year, period_month, {figures("COMPUTED")}
FROM {_calculate_monthly_pay(_ATTENDED_MONTHS)} j
"""

_PAID_MONTHS = f"SELECT employee_id, period_year, period_month FROM {DEDUPED_PAYROLLS}"

BACK_PAY = f"""
SELECT employee_id, count(*) FILTER (outcome = 'COMPUTED') AS months_compared,
    count(*) FILTER (outcome <> 'COMPUTED') AS months_skipped,
    {money_sum("due.gross_salary - paid.gross_salary")} AS gross_due,
    {money_sum("due.total_tax - paid.total_tax")} AS tax_due,
    {money_sum("due.net_salary - paid.net_salary")} AS net_due
FROM {DEDUPED_PAYROLLS} paid
JOIN (
    SELECT employee_id, period_year, period_month, {figures("COMPUTED")}
    FROM {_calculate_monthly_pay(_PAID_MONTHS)} j
) due USING (employee_id, period_year, period_month)
GROUP BY employee_id
"""

CONTRACT_SALARIES = f"""
SELECT *, CASE WHEN contract_id IS NULL THEN 'NO_ACTIVE_CONTRACT'
    WHEN contract_salary IS NULL THEN 'NO_SALARY' ELSE 'OK' END AS outcome
FROM {salaries_query()}
"""

LEDGER_MONTH_TOTALS = f"SELECT * FROM {LEDGER_TOTALS}"

INCOME_TAX_LOOKUP = f"""
SELECT payroll_id,
    CASE WHEN slab_id IS NULL THEN 'none' WHEN t.fk_company_id IS NULL THEN 'global'
        ELSE 'tenant' END AS slab_scope,
    slab_id, tax_rate, (gross_salary::DECIMAL(20,2) * tax_rate * 0.01)::DECIMAL(22,6) AS income_tax
FROM (
    SELECT p.*, {lookup_tax_slab("p.company_id", "p.gross_salary", "slab_id")} AS slab_id FROM {PAYROLLS} p
) LEFT JOIN tax_slabs t USING (slab_id)
"""

_TENANT_MONTHS = f"""(
    SELECT company_id, period_year, period_month, {money_sum("gross_salary")} AS gross_total
    FROM {PAYROLLS} WHERE {VALID_PERIOD} GROUP BY ALL)"""

STATUTORY_CONTRIBUTIONS = f"""
SELECT *, (gross_total * total_rate)::DECIMAL(25,2) AS contribution
FROM (
    SELECT company_id, period_year, period_month,
        (SELECT count(*) FROM statutory_parameters s WHERE {is_in_force("m")}) AS rates_applied,
        {total_statutory_rate("m")}::DECIMAL(15,4) AS total_rate, gross_total
    FROM {_TENANT_MONTHS} m
)
"""

STATUTORY_RATES_IN_FORCE = f"""
SELECT company_id, period_year, period_month, param_name, param_id, rate,
    count(*) OVER versions - 1 AS superseded,
    (sum(rate) OVER versions - rate)::DECIMAL(15,4) AS excess_rate
FROM {_TENANT_MONTHS} m JOIN statutory_parameters s ON {is_in_force("m")}
WINDOW versions AS (PARTITION BY company_id, period_year, period_month, param_name)
QUALIFY row_number()
    OVER (versions ORDER BY fk_company_id IS NULL, effective_date DESC, param_id) = 1
"""


def _monthly_tax(slabs_table: str, rates_table: str) -> str:
    statutory_rate = f"""(SELECT coalesce(sum(rate), 0)::DECIMAL(12,4) FROM {rates_table} s
        WHERE s.fk_company_id = e.company_id OR s.fk_company_id IS NULL)"""
    slab_rate = lookup_tax_slab("e.company_id", "e.contract_salary", slabs=slabs_table)
    return f"(contract_salary * ({slab_rate} * 0.01 + {statutory_rate}))::DECIMAL(25,2)"


RULE_CHANGE_IMPACT = f"""
WITH all_slabs AS (
    SELECT * FROM tax_slabs
    UNION ALL
    SELECT slab_id, company_id, min_income::DECIMAL(15,2), max_income::DECIMAL(15,2),
        tax_rate::DECIMAL(5,2)
    FROM {VALIDATED_SLABS} WHERE outcome IS NULL
),
all_rates AS (
    SELECT fk_company_id, rate FROM statutory_parameters
    UNION ALL SELECT company_id, rate::DECIMAL(5,4) FROM {VALIDATED_RATES} WHERE outcome IS NULL
),
taxed AS (
    SELECT company_id, {_monthly_tax("tax_slabs", "statutory_parameters")} AS tax_before,
        {_monthly_tax("all_slabs", "all_rates")} AS tax_after
    FROM {salaries_query()} e WHERE contract_salary IS NOT NULL
)
SELECT company_id, count(tax_before + tax_after) AS compared,
    count(*) - count(tax_before + tax_after) AS unpriced,
    {money_sum("tax_before", "tax_after IS NOT NULL")} AS old_tax,
    {money_sum("tax_after", "tax_before IS NOT NULL")} AS new_tax,
    count(*) FILTER (tax_after > tax_before) AS paying_more,
    count(*) FILTER (tax_after < tax_before) AS paying_less
FROM taxed GROUP BY company_id
"""


def _net_pay(alias: str, gross_column: str) -> str:
    slab_rate = lookup_tax_slab(f"{alias}.company_id", f"{alias}.{gross_column}")
    return f"{alias}.{gross_column}::DECIMAL(22,2) * (1 - {slab_rate} * 0.01 - {alias}.statutory_rate)"


TAX_CLIFF_LOSSES = f"""
WITH candidates AS (
    SELECT p.payroll_id, p.company_id, p.gross_salary, t.max_income AS better_gross,
        {total_statutory_rate("p")} AS statutory_rate
    FROM {PAYROLLS} p
    JOIN tax_slabs t ON (t.fk_company_id = p.company_id OR t.fk_company_id IS NULL)
        AND t.max_income < p.gross_salary
    WHERE {VALID_PERIOD}
),
compared AS (
    SELECT c.*, {_net_pay("c", "better_gross")} - {_net_pay("c", "gross_salary")} AS gain
    FROM candidates c
)
SELECT payroll_id, gross_salary, better_gross, gain::DECIMAL(25,2) AS loss
FROM compared WHERE gain > 0
QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY gain DESC, better_gross) = 1
"""

# The minimum gross is zero, a slab boundary, or the amount that nets the target at a slab's rate.
NET_TO_GROSS = f"""
WITH targets AS (
    SELECT request_seq, company_id, net_salary AS target_net, {total_statutory_rate("r")} AS statutory_rate
    FROM {requests("add_payroll")} r
    WHERE company_id IS NOT NULL AND net_salary IS NOT NULL AND {VALID_PERIOD}
),
slabs AS (
    SELECT r.*, min_income, coalesce(max_income, 99999999999) AS max_income,
        (target_net::DECIMAL(30,4) * 1000000)::HUGEINT
            // nullif(((1 - tax_rate * 0.01 - statutory_rate) * 10000)::HUGEINT, 0) AS cents
    FROM targets r JOIN tax_slabs t ON t.fk_company_id = r.company_id OR t.fk_company_id IS NULL
),
candidates AS (
    SELECT request_seq, company_id, target_net, statutory_rate,
        unnest([0, min_income, max_income + 0.01, cents::DECIMAL(24,0) * 0.01,
            (cents + 1)::DECIMAL(24,0) * 0.01]) AS amount
    FROM slabs
),
needed AS (
    SELECT request_seq, company_id, min(amount)::DECIMAL(15,2) AS needed_gross
    FROM candidates c WHERE amount >= 0 AND {_net_pay("c", "amount")} >= target_net
    GROUP BY ALL
)
SELECT request_seq, target_net, needed_gross,
    {lookup_tax_slab("n.company_id", "n.needed_gross", "slab_id")} AS slab_id
FROM targets LEFT JOIN needed n USING (request_seq)
"""
