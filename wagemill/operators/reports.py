"""Tenant-facing reports: rosters, payroll lists, audit trails and payslips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wagemill.functions.logic import to_columns
from wagemill.functions.money import TOTAL_AMOUNT_TYPE, total
from wagemill.functions.periods import MONTH_NUMBER, PERIOD_LABEL, is_in_month
from wagemill.functions.text import FULL_NAME
from wagemill.operators.definitions import get_definitions
from wagemill.operators.ledgers import LEDGERS, get_ledger_entries
from wagemill.operators.months import (
    get_deduplicated_payrolls,
    explode_by_month,
    get_stored_payrolls,
)
from wagemill.operators.requests import get_raw_requests
from wagemill.operators.salaries import staff
from wagemill.relational.keyed import (
    Ids,
    semi_join,
    fan_out_join,
    lookup,
    lookup_with_nulls,
    summarize,
    union_all,
    filter_by_ids,
)
from wagemill.relational.ordered import get_max_group_size, with_row_number
from wagemill.relational.parts import (
    preaggregate_hot_keys,
    lookup_partitioned,
    estimate_partition_count,
)
from wagemill.request_types import REQUEST_TYPES, RequestType
from wagemill.schema import (
    ATTENDANCE,
    CONTRACTS,
    EMPLOYEES,
    PAY_COLUMNS,
    LOGS,
    PAYROLLS,
    PERIOD,
    Tables,
)
from wagemill.sources.scratch import materialize

PERSON_COLUMNS = ("employee_code", "national_id", "first_name", "last_name")
ROSTER_COLUMNS = (*PERSON_COLUMNS, "department_name", "title_name", "salary_multiplier")
ROSTER_ORDER = ("first_name", "last_name", "contract_id")
PAYROLL_COLUMNS = ("payroll_id", "full_name", *PAY_COLUMNS, "payment_status")


def _filter_equal(rows: DataFrame, **wanted: int | None) -> DataFrame:
    for column, value in wanted.items():
        rows = rows.filter(col(column) == lit(value))
    return rows


def _apply_optional_filters(rows: DataFrame, **filters: int | None) -> DataFrame:
    active_filters = {
        column: value for column, value in filters.items() if value is not None
    }
    return _filter_equal(rows, **active_filters)


def _get_report_requests(feed: DataFrame, spec: RequestType) -> DataFrame:
    return (
        get_raw_requests(feed, spec.name)
        .selectExpr("request_seq", *spec.arguments)
        .distinct()
    )


def _explode_by_request_filter(
    rows: DataFrame, requests: DataFrame, spec: RequestType
) -> DataFrame:
    """Return one copy of each row per distinct request filter that matches it.

    Each optional argument is exploded into the row's own value and null, which acts as a
    wildcard. This turns optional filters into an equi-join and lets identical requests share work.
    """
    for argument in spec.optional:
        rows = rows.withColumn(argument, expr(f"explode(array({argument}, NULL))"))
    filters = requests.drop("request_seq").distinct()
    return materialize(lookup_with_nulls(rows, filters, spec.arguments, "left_semi"))


def _build_roster_rows(tables: Tables) -> DataFrame:
    """Return one row per active contract, for employees whose department and job title exist."""
    job_columns = "fk_department_id AS department_id", "fk_job_title_id AS job_title_id"
    active_contracts = tables[CONTRACTS.name].filter("is_active = 1")
    contracts = active_contracts.selectExpr(
        "fk_employee_id AS employee_id", "contract_id", "salary_multiplier"
    )
    departments = get_definitions(
        tables, "department", "department_id", "entry_name AS department_name"
    )
    titles = get_definitions(
        tables, "job_title", "job_title_id", "entry_name AS title_name"
    )
    return (
        staff(tables, *job_columns, *PERSON_COLUMNS)
        .join(departments, "department_id")
        .join(titles, "job_title_id")
        .join(contracts, "employee_id")
    )


def company_roster(
    tables: Tables,
    company_id: int,
    department_id: int | None = None,
    job_title_id: int | None = None,
) -> DataFrame:
    """Return a company's staff sorted by name, optionally filtered by department or job title."""
    roster = _filter_equal(_build_roster_rows(tables), company_id=company_id)
    roster = _apply_optional_filters(
        roster, department_id=department_id, job_title_id=job_title_id
    )
    return roster.orderBy(*ROSTER_ORDER).selectExpr(*ROSTER_COLUMNS)


def build_requested_rosters(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return the roster for each employee report request, with rows numbered in name order."""
    spec = REQUEST_TYPES["get_employee_report"]
    requests = _get_report_requests(feed, spec)
    matched = _explode_by_request_filter(
        semi_join(_build_roster_rows(tables), requests, spec.match), requests, spec
    )
    numbered = with_row_number(matched, spec.arguments, ROSTER_ORDER, "line_no")
    results = fan_out_join(numbered, requests, spec.arguments)
    return results.selectExpr("request_seq", "contract_id", "line_no", *ROSTER_COLUMNS)


def with_full_name(tables: Tables, rows: DataFrame) -> DataFrame:
    """Add the employee's ``full_name`` to ``rows``, dropping rows with no matching employee."""
    return rows.join(
        tables[EMPLOYEES.name].selectExpr("employee_id", FULL_NAME), "employee_id"
    )


def get_company_payrolls(
    tables: Tables,
    company_id: int,
    year: int,
    month: int,
    employee_id: int | None = None,
) -> DataFrame:
    """Return the payrolls stored under a company for one month, optionally filtered by employee."""
    payrolls = get_stored_payrolls(tables)
    payrolls = _filter_equal(
        payrolls, company_id=company_id, period_year=year, period_month=month
    )
    payrolls = _apply_optional_filters(payrolls, employee_id=employee_id)
    return with_full_name(tables, payrolls).selectExpr(*PAYROLL_COLUMNS)


def get_requested_payrolls(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return the matching payrolls for each monthly payroll request."""
    spec = REQUEST_TYPES["get_monthly_payroll"]
    requests = _get_report_requests(feed, spec)
    requested_payrolls = semi_join(get_stored_payrolls(tables), requests, spec.match)
    matched = _explode_by_request_filter(
        with_full_name(tables, requested_payrolls), requests, spec
    )
    results = fan_out_join(matched, requests, spec.arguments)
    return results.selectExpr("request_seq", *PAYROLL_COLUMNS)


def payroll_register(tables: Tables, payroll_ids: Ids | None = None) -> DataFrame:
    """Return all payrolls, or only ``payroll_ids``, with employee name and period label, sorted by id."""
    payrolls = with_full_name(
        tables, filter_by_ids(get_stored_payrolls(tables), "payroll_id", payroll_ids)
    )
    period_label_expr = f"{PERIOD_LABEL} AS period_label"
    return payrolls.selectExpr(
        "payroll_id",
        "employee_id",
        "full_name",
        period_label_expr,
        *PAY_COLUMNS,
        "payment_status",
    ).orderBy("payroll_id")


def audit_trail(
    tables: Tables, payroll_ids: Ids | None = None, by_time: bool = False
) -> DataFrame:
    """Return the logs for all payrolls, or only ``payroll_ids``, sorted by log id or ``by_time``.

    ``step_no`` numbers each payroll's logs chronologically, regardless of the sort order.
    """
    logs = tables[LOGS.name].selectExpr(
        "log_id", "fk_payroll_id AS payroll_id", "action_type", "action_timestamp"
    )
    time_order = "action_timestamp IS NULL", "action_timestamp", "log_id"
    logs = filter_by_ids(logs, "payroll_id", payroll_ids)
    max_group_size = get_max_group_size(logs, ["payroll_id"])
    numbered = with_row_number(
        logs.distinct(), ["payroll_id"], time_order, "step_no", max_group_size
    )
    logged_at = "substring_index(string(action_timestamp), '.', 1) AS logged_at"
    sorted_logs = numbered.orderBy(to_columns(*time_order) if by_time else "log_id")
    return sorted_logs.selectExpr(
        "log_id", "payroll_id", "action_type", logged_at, "step_no"
    )


def sum_pay_items(
    tables: Tables, employee_months: DataFrame, type_ids: DataFrame
) -> DataFrame:
    """Sum meals, bonuses, other allowances and deductions for distinct ``employee_months``.

    ``type_ids`` provides ``meal_type_id`` and ``bonus_type_id``, per employee or per employee-month.
    """
    is_meal = "type_id <=> meal_type_id"
    is_bonus = "type_id <=> bonus_type_id"
    conditions = {
        "meal_total": f"kind = 'allowance' AND {is_meal}",
        "bonus_total": f"kind = 'allowance' AND {is_bonus}",
        "other_total": f"kind = 'allowance' AND NOT ({is_meal} OR {is_bonus})",
        "deduction_total": "kind = 'deduction'",
    }
    key = ["employee_id", *PERIOD]
    join_key = [column for column in key if column in type_ids.columns]
    entries = get_ledger_entries(tables)
    num_partitions = estimate_partition_count(entries, employee_months)
    # Co-partition on the join key so the type join and the aggregation run in the same task.
    partitioned = preaggregate_hot_keys(entries, join_key, "amount").repartition(
        num_partitions, *join_key
    )
    with_types = partitioned.join(
        type_ids.repartition(num_partitions, *join_key), join_key
    )
    sum_exprs = [
        f"sum(if({condition}, amount, NULL)) AS {name}"
        for name, condition in conditions.items()
    ]
    total_exprs = [
        f"CAST(coalesce({name}, 0) AS {TOTAL_AMOUNT_TYPE}) AS {name}"
        for name in conditions
    ]
    aggregated = summarize(with_types, key, *sum_exprs).repartition(
        num_partitions, *key
    )
    joined = employee_months.repartition(num_partitions, *key).join(
        aggregated, key, "left"
    )
    return joined.selectExpr(*key, "full_name", *total_exprs)


def get_employee_pay_items(
    tables: Tables,
    employee_ids: Ids,
    year: int,
    month: int,
    meal_type_id: int,
    bonus_type_id: int,
) -> DataFrame:
    """Return ``sum_pay_items`` totals for the given employees and month, sorted by employee."""
    month_ledgers = {
        ledger.table.name: tables[ledger.table.name].filter(
            is_in_month(ledger.date_column, year, month)
        )
        for ledger in LEDGERS
    }
    employees = filter_by_ids(staff(tables, FULL_NAME), "employee_id", employee_ids)
    employee_months = employees.withColumns(
        {"period_year": lit(year), "period_month": lit(month)}
    )
    type_columns = {
        "meal_type_id": lit(meal_type_id),
        "bonus_type_id": lit(bonus_type_id),
    }
    return sum_pay_items(
        month_ledgers, employee_months, employees.withColumns(type_columns)
    ).orderBy("employee_id")


def pay_item_breakdown(tables: Tables) -> DataFrame:
    """Return ``sum_pay_items`` totals for every employee and every month present in the ledgers.

    A company's meal type is its lowest-id untaxed allowance type; its bonus type is the lowest-id taxable one.
    """
    default_types = summarize(
        get_definitions(
            tables, "allowance_type", "type_id", "fk_company_id", "is_taxable"
        ),
        ["fk_company_id AS company_id"],
        "min(if(is_taxable = 0, type_id, NULL)) AS meal_type_id",
        "min(if(is_taxable = 1, type_id, NULL)) AS bonus_type_id",
    )
    type_ids = lookup(staff(tables), default_types, ["company_id"])
    employee_months = explode_by_month(
        staff(tables, FULL_NAME), get_ledger_entries(tables)
    )
    return sum_pay_items(tables, employee_months, type_ids)


def activity_counts(tables: Tables) -> DataFrame:
    """Count attendance rows per employee and log rows per payroll, including zero counts."""
    subjects = {
        "employee": (EMPLOYEES, ATTENDANCE, "fk_employee_id"),
        "payroll": (PAYROLLS, LOGS, "fk_payroll_id"),
    }
    subject_counts = []
    for subject, (parent, child, foreign_key) in subjects.items():
        counts = summarize(
            tables[child.name], [f"{foreign_key} AS {parent.id}"], "count(*) AS found"
        )
        joined = tables[parent.name].join(counts, parent.id, "left")
        columns = f"'{subject}' AS subject", f"{parent.id} AS subject_id"
        subject_counts.append(
            joined.selectExpr(*columns, "coalesce(found, 0) AS row_count")
        )
    return union_all(subject_counts)


def payslips(tables: Tables) -> DataFrame:
    """Return one payslip per payroll of an existing employee, with a line per pay item type in that month."""
    type_names = union_all(
        get_definitions(
            tables,
            ledger.type_kind,
            "type_id",
            f"'{ledger.name}' AS kind",
            "entry_name AS type_name",
        )
        for ledger in LEDGERS
    )
    entries = get_ledger_entries(tables).drop(*PERIOD)
    payrolls = get_stored_payrolls(tables)
    employee_key = ["employee_id"]
    num_partitions = estimate_partition_count(entries, payrolls)
    # Partition all inputs by employee once, so the collected pay lines are never shuffled.
    dated_entries = preaggregate_hot_keys(entries, employee_key, "amount").filter(
        "month IS NOT NULL"
    )
    named_entries = lookup(dated_entries, type_names.distinct(), ["type_id", "kind"])
    # Aggregate per type before collect_list, so array size does not grow with the ledger.
    item_key = *employee_key, "month", "kind", "type_id", "type_name"
    items = summarize(
        named_entries.repartition(num_partitions, *employee_key),
        item_key,
        f"{total('amount')} AS amount",
    )
    pay_lines = summarize(
        items,
        [*employee_key, "month"],
        "sort_array(collect_list(struct(kind, type_id, type_name, amount))) AS pay_lines",
    )
    month_map_expr = (
        "map_from_entries(collect_list(struct(month, pay_lines))) AS lines_by_month"
    )
    employees = (
        staff(tables, FULL_NAME)
        .drop("company_id")
        .repartition(num_partitions, *employee_key)
    )
    employees = employees.join(
        summarize(pay_lines, employee_key, month_map_expr), employee_key, "left"
    )
    return lookup_partitioned(
        payrolls, employees, employee_key, num_partitions
    ).selectExpr(
        "payroll_id",
        "company_id",
        "full_name",
        *PAY_COLUMNS,
        f"coalesce(try_element_at(lines_by_month, {MONTH_NUMBER}), array()) AS pay_lines",
    )


def year_to_date_earnings(tables: Tables) -> DataFrame:
    """Return the pay amounts for each employee-month with their year-to-date totals."""
    # Payrolls are deduplicated to one per month, so a window partition has at most twelve rows.
    ytd_window = "OVER (PARTITION BY employee_id, period_year ORDER BY period_month)"
    ytd_exprs = [
        f"CAST(sum({column}) {ytd_window} AS {TOTAL_AMOUNT_TYPE}) AS {alias}"
        for column, alias in zip(PAY_COLUMNS, ("ytd_gross", "ytd_tax", "ytd_net"))
    ]
    return get_deduplicated_payrolls(tables, *PAY_COLUMNS).selectExpr(
        "employee_id", *PERIOD, *PAY_COLUMNS, *ytd_exprs
    )
