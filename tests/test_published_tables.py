"""Check published job output with DuckDB. ``old_`` views expose the tables before the job ran."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.data import (
    assert_same_rows,
    assert_queries_match,
    connect_duckdb,
    collect_dicts,
)
from wagemill.cli import JOBS
from wagemill.operators.audit import DELETED, INSERT_ACTION, UPDATE_ACTION
from wagemill.plans import checks_sql, cleaning_sql, shared_sql
from wagemill.schema import STORED_TABLES


@pytest.fixture
def after(runs):
    """Return a factory for DuckDB connections to a job's output tables and ``result``.

    If the result has per-request outcomes, the ``decided`` view joins them to the requests.
    """

    def connect(job: str, subfolder: str = ""):
        run = runs(job)
        connection = connect_duckdb(Path(run.out_dir, subfolder), before=run.data_dir)
        connection.register("result", pa.Table.from_pylist(run.rows))
        connection.execute(
            "CREATE VIEW requests AS SELECT DISTINCT * FROM old_tenant_requests"
        )
        if {"request_seq", "outcome"} <= run.rows[0].keys():
            outcomes_sql = (
                "SELECT r.*, outcome FROM requests r JOIN result USING (request_seq)"
            )
            connection.execute(f"CREATE VIEW decided AS {outcomes_sql}")
        return connection

    return connect


def new(table: str) -> str:
    return f"(FROM {table} EXCEPT ALL FROM old_{table})"


def removed_rows_sql(table: str) -> str:
    return f"(FROM old_{table} EXCEPT ALL FROM {table})"


def count(connection, relation: str) -> int:
    return connection.sql(f"SELECT count(*) FROM {relation}").fetchall()[0][0]


def find_changed_tables(connection) -> set[str]:
    return {
        name
        for name in STORED_TABLES
        if count(connection, new(name)) + count(connection, removed_rows_sql(name))
    }


def find_foreign_key_violations(data_dir: str) -> set[tuple]:
    return set(connect_duckdb(data_dir).sql(checks_sql.CHECK_FOREIGN_KEYS).fetchall())


EMPLOYEE_TABLES = "employees employee_contracts"
PAYROLL_TABLES = "attendance_records employee_allowances employee_deductions payroll_summary payroll_logs"
MODIFIED_TABLES_BY_JOB = {
    "tenant_onboarding": f"companies tenant_definitions {EMPLOYEE_TABLES} attendance_records",
    "pay_rules_load": "tenant_definitions tax_slabs statutory_parameters",
    "hire_employees": "employees attendance_records",
    "add_contracts": "employee_contracts",
    "add_payrolls": "payroll_summary payroll_logs",
    "provision_tenants": "tenant_definitions",
    "post_allowances": "employee_allowances",
    "post_deductions": "employee_deductions",
    "open_attendance": "attendance_records",
    "audit_payroll_changes": "payroll_logs",
    "payroll_run": PAYROLL_TABLES,
    "payroll_rerun": PAYROLL_TABLES,
    "payroll_backfill": "",
    "dataset_compaction": "",
    "update_employee_jobs": "employees",
    "update_contract_salaries": "employee_contracts",
    "promotion_and_raise": EMPLOYEE_TABLES,
    "correct_attendance": "attendance_records",
    "upsert_attendance": "attendance_records",
    "amend_payrolls": "payroll_summary payroll_logs",
    "delete_allowances": "employee_allowances",
    "delete_payrolls": "payroll_summary payroll_logs",
    "purge_payrolls": "payroll_summary payroll_logs",
    "employee_erasure": f"{EMPLOYEE_TABLES} {PAYROLL_TABLES}",
    "payroll_change_replay": "payroll_summary payroll_logs",
    "dedupe_payrolls": "payroll_summary payroll_logs",
}


@pytest.mark.parametrize("job", MODIFIED_TABLES_BY_JOB)
def test_job_modifies_only_expected_tables_and_preserves_schemas_and_unique_ids(
    after, job
):
    db = after(job)
    assert find_changed_tables(db) == set(MODIFIED_TABLES_BY_JOB[job].split())
    for name, table in STORED_TABLES.items():
        assert (
            db.sql(f"FROM {name}").description == db.sql(f"FROM old_{name}").description
        )
        assert count(db, f"(SELECT DISTINCT {table.id} FROM {name})") == count(
            db, f"(SELECT DISTINCT * FROM {name})" if table.holds_copies else name
        )


@pytest.mark.parametrize(
    ("job", "success"),
    [
        ("tenant_onboarding", "ADDED"),
        ("pay_rules_load", "ADDED"),
        ("add_payrolls", "ADDED"),
        ("payroll_run", "PAID"),
        ("payroll_rerun", "REPLACED"),
        ("delete_allowances", "DELETED"),
        ("delete_payrolls", "DELETED"),
        ("employee_erasure", "ERASED"),
    ],
)
def test_rejects_are_published_with_their_outcome(after, job, success):
    expected_sql = (
        f"SELECT request_seq, outcome FROM result WHERE outcome <> '{success}'"
    )
    assert_queries_match(
        after(job), "SELECT request_seq, outcome FROM rejects", expected_sql
    )


@pytest.mark.parametrize(
    ("job", "codes"),
    [
        ("promotion_and_raise", "(-20001), (-20002)"),
        ("correct_attendance", "(-20003)"),
        ("employee_erasure", "(-20004)"),
        ("delete_allowances", "(-20005)"),
        ("delete_payrolls", "(-20006)"),
    ],
)
def test_unmatched_requests_have_expected_error_code(after, job, codes):
    actual_sql = "SELECT DISTINCT error_code FROM rejects WHERE outcome = 'NOT_FOUND'"
    assert_queries_match(after(job), actual_sql, f"VALUES {codes}")


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("hire_employees", new("employees")),
        ("add_contracts", new("employee_contracts")),
        ("provision_tenants", new("tenant_definitions")),
        ("post_allowances", new("employee_allowances")),
        ("post_deductions", new("employee_deductions")),
        ("open_attendance", new("attendance_records")),
        ("audit_payroll_changes", new("payroll_logs")),
        ("stream_open_attendance", new("attendance_records")),
        ("stream_payroll_audit", new("payroll_logs")),
        ("update_employee_jobs", "employees"),
        ("update_contract_salaries", "employee_contracts"),
        ("correct_attendance", "attendance_records"),
        ("upsert_attendance", "attendance_records"),
        ("amend_payrolls", "payroll_summary"),
        ("payroll_rollup", "payroll_rollup"),
        ("merge_duplicates", "id_map"),
    ],
)
def test_result_matches_published_rows(after, job, rows):
    db = after(job, f"versions/{0:012d}" if job.startswith("stream_") else "")
    common_cols = ", ".join(
        set(db.sql("FROM result").columns) & set(db.sql(f"FROM {rows}").columns)
    )
    assert_queries_match(
        db, f"SELECT {common_cols} FROM {rows}", f"SELECT {common_cols} FROM result"
    )


NEW_LOGS_SQL = f"SELECT fk_payroll_id, fk_company_id, action_type, action_timestamp FROM {new('payroll_logs')}"


def expected_logs_sql(requests: str, action: str) -> str:
    return f"SELECT payroll_id, company_id, '{action}', requested_at FROM {requests}"


def assert_pay_is_recorded(db, paid_sql: str) -> None:
    key_cols = "employee_id, company_id"
    date_expr = "make_date(period_year, period_month, 15)::TIMESTAMP"
    assert_queries_match(
        db,
        f"SELECT * EXCLUDE (emp_allowance_id) FROM {new('employee_allowances')}",
        f"""SELECT {key_cols}, meal_type_id, meal_amount, {date_expr} FROM {paid_sql}
        UNION ALL SELECT {key_cols}, bonus_type_id, bonus_amount, {date_expr} FROM {paid_sql}""",
    )
    assert_queries_match(
        db,
        f"SELECT * EXCLUDE (emp_deduction_id) FROM {new('employee_deductions')}",
        f"""SELECT {key_cols}, deduction_type_id, deduction_amount, {date_expr}
        FROM {paid_sql} WHERE deduction_amount > 0""",
    )
    assert_queries_match(
        db,
        f"FROM {new('payroll_summary')}",
        f"""SELECT p.payroll_id, p.employee_id, p.company_id, period_month, period_year,
            r.gross_salary, r.net_salary, r.total_tax, 'PAID', date_trunc('second', requested_at)
        FROM {paid_sql} p JOIN result r USING (request_seq)""",
    )
    submitted_sql = f"""SELECT employee_id, period_year, period_month, worked_days, overtime_hours
        FROM {paid_sql}
        QUALIFY request_seq
            = max(request_seq) OVER (PARTITION BY employee_id, period_year, period_month)"""
    recorded_sql = f"""
        SELECT DISTINCT fk_employee_id, record_year, record_month, worked_days, overtime_hours
        FROM attendance_records SEMI JOIN {paid_sql} ON fk_employee_id = employee_id
            AND record_year = period_year AND record_month = period_month"""
    assert_queries_match(db, recorded_sql, submitted_sql)


def test_payroll_run_records_only_paid_requests(after):
    db = after("payroll_run")
    paid_sql = "(FROM decided WHERE outcome = 'PAID')"
    assert_pay_is_recorded(db, paid_sql)
    assert_queries_match(db, NEW_LOGS_SQL, expected_logs_sql(paid_sql, INSERT_ACTION))


def test_payroll_rerun_logs_delete_then_insert(after):
    db = after("payroll_rerun")
    replaced_sql = "(FROM decided WHERE outcome = 'REPLACED')"
    assert_pay_is_recorded(db, replaced_sql)
    assert_queries_match(
        db,
        f"""SELECT fk_payroll_id, string_agg(action_type, '|' ORDER BY log_id)
        FROM payroll_logs SEMI JOIN {replaced_sql} ON fk_payroll_id = payroll_id GROUP BY ALL""",
        f"SELECT payroll_id, '{DELETED}|{INSERT_ACTION}' FROM {replaced_sql}",
    )


def test_second_rerun_preserves_amounts_without_duplicating_pay_items(
    spark, runs, tmp_path
):
    first_run = runs("payroll_rerun")
    JOBS["payroll_rerun"](spark, first_run.out_dir, str(tmp_path))
    db = connect_duckdb(tmp_path, before=first_run.out_dir)
    assert_queries_match(db, "FROM payroll_summary", "FROM old_payroll_summary")
    for ledger in ("allowance", "deduction"):
        select_sql = f"SELECT * EXCLUDE (emp_{ledger}_id) FROM"
        assert_queries_match(
            db,
            f"{select_sql} employee_{ledger}s",
            f"{select_sql} old_employee_{ledger}s",
        )


def test_onboarding_fills_defaults_for_missing_fields(after):
    db = after("tenant_onboarding")
    added_sql = "FROM decided WHERE outcome = 'ADDED' AND request_type ="
    assert_queries_match(
        db,
        f"FROM {new('companies')}",
        f"""SELECT company_id, entry_name, NULL, NULL, NULL, NULL, nullif(email, ''), NULL
        {added_sql} 'add_company'""",
    )
    assert_queries_match(
        db,
        f"FROM {new('tenant_definitions')} WHERE kind = 'user'",
        f"""SELECT definition_id, 'user', company_id, entry_name, NULL, NULL, 'HASHED_PWD',
            nullif(email, ''), user_role {added_sql} 'add_user'""",
    )
    assert_queries_match(
        db,
        f"SELECT * EXCLUDE (attendance_id) FROM {new('attendance_records')}",
        f"""SELECT employee_id, company_id, month(requested_at), year(requested_at), 0, 0
        {added_sql} 'add_employee'""",
    )


@pytest.mark.parametrize(
    "job", ["tenant_onboarding", "employee_erasure", "merge_duplicates"]
)
def test_job_adds_no_foreign_key_violations(runs, job):
    run = runs(job)
    assert find_foreign_key_violations(run.out_dir) <= find_foreign_key_violations(
        run.data_dir
    )


@pytest.mark.parametrize(
    ("job", "success", "action"),
    [("add_payrolls", "ADDED", INSERT_ACTION), ("delete_payrolls", "DELETED", DELETED)],
)
def test_each_applied_payroll_request_is_logged(after, job, success, action):
    assert_queries_match(
        after(job),
        NEW_LOGS_SQL,
        expected_logs_sql(f"decided WHERE outcome = '{success}'", action),
    )


def test_amendments_are_logged_with_payroll_company_id(after):
    accepted_sql = """(SELECT payroll_id, fk_company_id AS company_id, requested_at
        FROM requests ANTI JOIN rejects USING (request_seq) JOIN payroll_summary USING (payroll_id)
        WHERE request_type = 'amend_payroll')"""
    assert_queries_match(
        after("amend_payrolls"),
        NEW_LOGS_SQL,
        expected_logs_sql(accepted_sql, UPDATE_ACTION),
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("delete_payrolls", "logs_left"),
        ("purge_payrolls", "logs_after"),
        ("payroll_change_replay", "log_count"),
    ],
)
def test_reported_log_counts_match_published_logs(after, job, column):
    log_count_sql = (
        "(SELECT count(*) FROM payroll_logs WHERE fk_payroll_id = payroll_id)"
    )
    reported_sql = f"FROM result WHERE {column} IS NOT NULL"
    assert_queries_match(
        after(job),
        f"SELECT payroll_id, {log_count_sql} {reported_sql}",
        f"SELECT payroll_id, {column} {reported_sql}",
    )


def test_delete_allowances_removes_only_rows_reported_as_deleted(after):
    deleted_sql = """FROM old_employee_allowances
        SEMI JOIN (FROM result WHERE outcome = 'DELETED') USING (emp_allowance_id)"""
    assert_queries_match(
        after("delete_allowances"),
        f"FROM {removed_rows_sql('employee_allowances')}",
        deleted_sql,
    )


def test_erasure_deletes_only_erased_employee_rows_and_leaves_one_log_per_payroll(
    after,
):
    db = after("employee_erasure")
    erased_sql = "(FROM decided WHERE outcome = 'ERASED')"
    for table in shared_sql.EMPLOYEE_TABLES:
        employee_rows_sql = (
            f"FROM old_{table} SEMI JOIN {erased_sql} ON fk_employee_id = employee_id"
        )
        assert_queries_match(db, f"FROM {removed_rows_sql(table)}", employee_rows_sql)
    payrolls_sql = f"""(SELECT p.payroll_id, company_id, requested_at
        FROM old_payroll_summary p JOIN {erased_sql} ON fk_employee_id = employee_id)"""
    remaining_logs_sql = f"""SELECT fk_payroll_id, fk_company_id, action_type, action_timestamp
        FROM payroll_logs SEMI JOIN {payrolls_sql} ON fk_payroll_id = payroll_id"""
    assert_queries_match(
        db, remaining_logs_sql, expected_logs_sql(payrolls_sql, DELETED)
    )


def test_backfill_publishes_computed_payrolls_and_rejects_separately(after):
    db = after("payroll_backfill")
    computed_sql = "SELECT * EXCLUDE (outcome) FROM result WHERE outcome = 'COMPUTED'"
    assert_queries_match(db, "FROM computed_payrolls", computed_sql)
    assert count(db, "computed_payrolls") + count(db, "rejects") == count(db, "result")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("dedupe_companies", "companies"),
        ("dedupe_definitions", "tenant_definitions"),
        ("dedupe_employees", "employees"),
        ("dedupe_contracts", "employee_contracts"),
        ("dedupe_pay_rules", "tax_slabs"),
        ("dedupe_pay_rules", "statutory_parameters"),
        ("dedupe_attendance", "attendance_records"),
        ("dedupe_ledgers", "employee_allowances"),
        ("dedupe_ledgers", "employee_deductions"),
        ("dedupe_payrolls", "payroll_summary"),
        ("dedupe_payroll_logs", "payroll_logs"),
    ],
)
def test_union_of_retained_and_removed_rows_equals_input(after, job, table):
    removed_sql = (
        f"SELECT r.* EXCLUDE (kept_id, copies) FROM removed_{table} r, range(r.copies)"
    )
    assert_queries_match(
        after(job), f"FROM {table} UNION ALL {removed_sql}", f"FROM old_{table}"
    )


@pytest.mark.parametrize("job", ["dedupe_payrolls", "merge_duplicates"])
def test_each_removed_payroll_is_logged(after, job):
    logs_sql = """SELECT fk_payroll_id, fk_company_id, action_type FROM payroll_logs
        WHERE log_id > (SELECT max(log_id) FROM old_payroll_logs)"""
    removed_sql = (
        f"SELECT payroll_id, fk_company_id, '{DELETED}' FROM removed_payroll_summary"
    )
    assert_queries_match(after(job), logs_sql, removed_sql)


def test_no_duplicates_remain_after_merge(after):
    assert count(after("merge_duplicates"), f"({cleaning_sql.MERGE_DUPLICATES})") == 0


def test_blocked_deduplication_changes_nothing_and_reports_blocking_rows(after):
    db = after("remove_all_duplicates")
    assert not find_changed_tables(db)
    assert_queries_match(db, "FROM blocking_rows", checks_sql.CHECK_DELETE_RESTRICTIONS)


def test_loaded_snapshot_has_no_orphans_and_reloads_without_dropping_rows(
    spark, runs, after
):
    run = runs("dataset_load")
    assert find_foreign_key_violations(
        run.data_dir
    ) and not find_foreign_key_violations(run.out_dir)
    assert_queries_match(
        after("dataset_load"),
        """FROM employee_allowances UNION ALL
        SELECT * EXCLUDE (broken_links) FROM quarantined_employee_allowances
        WHERE len(broken_links) > 0""",
        "SELECT DISTINCT * FROM old_employee_allowances",
    )
    reload_counts = collect_dicts(JOBS["dataset_load"](spark, run.out_dir))
    assert all(row["rows_read"] == row["rows_published"] for row in reload_counts)


def test_incremental_refresh_matches_full_recompute(spark, runs, after, tmp_path):
    recompute_sql = f"""
        SELECT company_id, period_year, period_month, count(*), sum(gross_salary), sum(total_tax),
            sum(net_salary)
        FROM {shared_sql.AMENDED_PAYROLLS}
        ANTI JOIN {shared_sql.requests("delete_payroll")} USING (payroll_id, company_id)
        GROUP BY ALL"""
    assert_queries_match(
        after("payroll_rollup_refresh", "refreshed"),
        "FROM monthly_totals",
        recompute_sql,
    )

    refreshed_dir = f"{runs('payroll_rollup_refresh').out_dir}/refreshed"
    rerun_rows = collect_dicts(
        JOBS["payroll_rollup_refresh"](spark, refreshed_dir, str(tmp_path))
    )
    assert {row["net_change"] for row in rerun_rows} == {0}
    assert_queries_match(
        connect_duckdb(tmp_path / "refreshed"), "FROM monthly_totals", recompute_sql
    )


def test_payslip_documents_preserve_amounts_and_names(runs):
    run = runs("payslip_documents")
    lines = [
        line
        for path in Path(run.out_dir).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert_same_rows(
        [json.loads(line, parse_float=Decimal) for line in lines], run.rows
    )


@pytest.mark.parametrize(
    ("job", "column"), [("payroll_register", "payroll_id"), ("audit_trail", "log_id")]
)
def test_reports_are_sorted_by_id(runs, job, column):
    ids = [row[column] for row in runs(job, "sample").rows]
    assert ids == sorted(ids)


@pytest.mark.parametrize(
    "job",
    [
        "update_employee_jobs",
        "update_contract_salaries",
        "correct_attendance",
        "upsert_attendance",
        "open_attendance",
        "purge_payrolls",
        "employee_erasure",
        "dedupe_ledgers",
        "dedupe_payrolls",
    ],
)
def test_job_is_idempotent(spark, runs, tmp_path, job):
    first_run = runs(job)
    JOBS[job](spark, first_run.out_dir, str(tmp_path))
    assert not find_changed_tables(connect_duckdb(tmp_path, before=first_run.out_dir))
