"""Compare batch replay of the request feed with a sequential reference implementation."""

import pytest

from tests.support.data import (
    assert_same_rows,
    fill_defaults,
    connect_duckdb,
    collect_dicts,
    write_dataset,
)
from tests.support.sequential import ReferenceService
from wagemill.operators.replay.feed import replay_feed
from wagemill.plans.changes import request_feed_replay
from wagemill.schema import STORED_TABLES
from wagemill.sources.dataset import DECLARED_TABLES, Dataset

FEEDS = ("tangled", "sample")


@pytest.fixture(scope="module", autouse=True)
def start_long_replays(runs):
    runs.start(("request_feed_replay", data) for data in FEEDS)


def assert_replay_matches_reference(data_dir: str, out_dir: str) -> ReferenceService:
    input_db = connect_duckdb(data_dir)
    output_db = connect_duckdb(out_dir)
    service = ReferenceService(
        {name: collect_dicts(input_db.sql(f"FROM {name}")) for name in DECLARED_TABLES}
    )
    outcomes = output_db.sql(
        "SELECT request_seq, outcome FROM request_outcomes ORDER BY ALL"
    ).fetchall()
    assert outcomes == sorted(service.outcomes.items())
    for name in STORED_TABLES:
        assert_same_rows(
            collect_dicts(output_db.sql(f"FROM {name}")), service.tables[name]
        )
    return service


def call(request_type: str, employee: int = 7, company: int = 1, **arguments) -> dict:
    return {
        "request_type": request_type,
        "employee_id": employee,
        "company_id": company,
        **arguments,
    }


def pay(request_type: str, payroll_id: int, month: int, **overrides) -> dict:
    item_amounts = {"meal_amount": 10, "bonus_amount": 0, "deduction_amount": 5}
    type_ids = {"meal_type_id": 4, "bonus_type_id": 4, "deduction_type_id": 5}
    totals = {"gross_salary": 1, "total_tax": 1, "net_salary": 1}
    period = {"period_year": 2026, "period_month": month}
    return call(
        request_type,
        payroll_id=payroll_id,
        **item_amounts,
        **type_ids,
        **totals,
        **period,
        **overrides,
    )


NEW_EMPLOYEE_FIELDS = {
    "department_id": 1,
    "job_title_id": 2,
    "first_name": "a",
    "last_name": "b",
    "national_id": "1",
}

# Order matters: each request's outcome depends on the outcomes of earlier requests.
REQUESTS_WITH_OUTCOMES = [
    (pay("run_payroll", 1, 1), "UNKNOWN_EMPLOYEE"),
    (call("add_employee", **NEW_EMPLOYEE_FIELDS), "APPLIED"),
    (call("add_employee", employee=8, **NEW_EMPLOYEE_FIELDS), "DUPLICATE_KEY"),
    (pay("run_payroll", 1, 1), "NO_ACTIVE_CONTRACT"),
    (call("add_contract", contract_id=5, salary_multiplier=1), "APPLIED"),
    (pay("run_payroll", 1, 1), "NO_TAX_SLAB"),
    (
        call("add_tax_slab", company=None, slab_id=9, min_income=0, tax_rate=10),
        "APPLIED",
    ),
    (pay("run_payroll", 1, 1), "APPLIED"),
    (call("update_attendance", attendance_id=10001, worked_days=3), "APPLIED"),
    (call("delete_allowance", emp_allowance_id=8001), "APPLIED"),
    (call("delete_allowance", emp_allowance_id=8003), "NOT_FOUND"),
    (pay("add_payroll", 2, 2, company=2), "APPLIED"),
    (call("delete_employee"), "BLOCKED"),
    (call("purge_payroll", payroll_id=2), "APPLIED"),
    (call("delete_employee"), "APPLIED"),
    (call("update_contract_salary", salary_multiplier=3), "NOT_FOUND"),
    (call("add_employee", employee=8, **NEW_EMPLOYEE_FIELDS), "APPLIED"),
    (call("add_contract", employee=8, contract_id=5, salary_multiplier=1), "APPLIED"),
    (pay("run_payroll", 1, 1, employee=8), "APPLIED"),
    (call("update_contract_salary", employee=8, salary_multiplier=2), "APPLIED"),
    (pay("run_payroll", 2, 2, employee=8), "APPLIED"),
    (
        call("update_employee_job", employee=8, department_id=1, job_title_id=3),
        "APPLIED",
    ),
    (call("add_tax_slab", slab_id=10, min_income=0, tax_rate=50), "APPLIED"),
    (pay("run_payroll", 3, 3, employee=8), "APPLIED"),
    (call("add_contract", employee=8, contract_id=4, salary_multiplier=1), "APPLIED"),
    (pay("run_payroll", 4, 4, employee=8), "APPLIED"),
    (pay("run_payroll", 5, 4, employee=8), "DUPLICATE_PERIOD"),
]


def test_incremental_replay_applies_each_request_once_in_order(spark, tmp_path):
    kinds = "department", "job_title", "job_title", "allowance_type", "deduction_type"
    salaries = None, 1000, 3000, None, None
    feed = fill_defaults(
        "tenant_requests", [request for request, _ in REQUESTS_WITH_OUTCOMES]
    )
    data_dir = write_dataset(
        tmp_path / "data",
        companies=[{}, {}],
        tenant_definitions=[
            {"kind": k, "min_base_salary": s} for k, s in zip(kinds, salaries)
        ],
        tenant_requests=[*reversed(feed), *feed],
    )
    first_batch_df = request_feed_replay(
        spark, data_dir, str(tmp_path / "first"), until_seq=10
    )
    second_batch_df = request_feed_replay(
        spark, str(tmp_path / "first"), str(tmp_path / "rest")
    )

    assert (first_batch_df.count(), second_batch_df.count()) == (
        10,
        len(REQUESTS_WITH_OUTCOMES) - 10,
    )
    service = assert_replay_matches_reference(data_dir, str(tmp_path / "rest"))
    assert list(service.outcomes.values()) == [
        outcome for _, outcome in REQUESTS_WITH_OUTCOMES
    ]
    gross_and_tax = [
        (row["gross_salary"], row["total_tax"])
        for row in service.tables["payroll_summary"]
    ]
    assert gross_and_tax == [(1000, 100), (2000, 200), (6000, 3000), (3000, 1500)]


@pytest.mark.parametrize("data", FEEDS)
def test_outcomes_and_tables_match_sequential_reference(runs, data):
    run = runs("request_feed_replay", data)
    service = assert_replay_matches_reference(run.data_dir, run.out_dir)
    assert {row["request_seq"]: row["outcome"] for row in run.rows} == service.outcomes


def test_deleted_id_is_not_reused_by_next_batch(spark, tmp_path):
    kinds = "department", "job_title", "job_title", "allowance_type", "deduction_type"
    delete_request = call("delete_allowance", emp_allowance_id=8002)
    data_dir = write_dataset(
        tmp_path / "data",
        tenant_definitions=[{"kind": kind, "min_base_salary": 1000} for kind in kinds],
        employees=[{"employee_id": 7, "fk_job_title_id": 2}],
        employee_contracts=[
            {"fk_employee_id": 7, "salary_multiplier": 1, "is_active": 1}
        ],
        tax_slabs=[{"min_income": 0}],
        tenant_requests=[
            pay("run_payroll", 1, 1),
            delete_request,
            pay("run_payroll", 2, 2),
            delete_request,
        ],
    )
    request_feed_replay(spark, data_dir, str(tmp_path / "first"), until_seq=2)
    request_feed_replay(spark, str(tmp_path / "first"), str(tmp_path / "rest"))
    allowances = assert_replay_matches_reference(
        data_dir, str(tmp_path / "rest")
    ).tables["employee_allowances"]
    assert [row["emp_allowance_id"] for row in allowances] == [8001, 8003, 8004]


def test_few_deletes_in_large_feed_do_not_shuffle_stored_tables(
    spark, tmp_path, capsys
):
    unknown_employee_requests = [
        pay("run_payroll", n, 1, employee=n, company=n) for n in range(100, 30_000)
    ]
    data_dir = write_dataset(
        tmp_path,
        employees=[{"employee_id": 7}, {"employee_id": 8}],
        employee_deductions=[{"fk_employee_id": 7}, {"fk_employee_id": 8}],
        tenant_requests=[call("delete_employee"), *unknown_employee_requests],
    )
    session = spark.newSession()
    # The deletes fit under this broadcast threshold, but the full feed does not.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    tables = Dataset(session, data_dir)
    edits = replay_feed(tables, tables.feed).edited
    updated_tables = {name: edit.apply(tables[name]) for name, edit in edits.items()}
    for name, df in updated_tables.items():
        df.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out, name
    assert [
        row["fk_employee_id"]
        for row in collect_dicts(updated_tables["employee_deductions"])
    ] == [8]
