"""Dataset versioning across jobs and streams: file rewrites, file reuse and persisted state."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.data import (
    assert_same_rows,
    assert_queries_match,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
    write_dataset,
    write_table,
)
from wagemill.cli import JOBS
from wagemill.operators.attendance import find_months_without_attendance
from wagemill.plans import changes, loading, payroll, reports
from wagemill.schema import STORED_TABLES
from wagemill.sources import scratch
from wagemill.sources.dataset import Dataset, FolderInUse
from wagemill.streaming import jobs_sql, runner

MONTHS = (1, 2, 3)


def run(request_seq: int, payroll_id: int, month: int, **overrides) -> dict:
    base_request = call(request_seq, "run_payroll", employee_id=1)
    amounts = {
        "meal_amount": 10,
        "bonus_amount": 0,
        "deduction_amount": 0,
        "worked_days": 7,
    }
    type_ids = {"meal_type_id": 3, "bonus_type_id": 3, "deduction_type_id": 4}
    period = {"payroll_id": payroll_id, "period_year": 2024, "period_month": month}
    return {**base_request, **amounts, **type_ids, **period, **overrides}


def call(request_seq: int, request_type: str, **fields) -> dict:
    return {
        "request_seq": request_seq,
        "request_type": request_type,
        "company_id": 1,
        **fields,
    }


def tenant(data_dir: Path, *requests: dict, **table_overrides: list[dict]) -> str:
    """Write a single-tenant dataset where row n of each fact table is for employee n in month n."""
    kinds = "department", "job_title", "allowance_type", "deduction_type"
    tables = {
        "companies": [{}],
        "tenant_definitions": [
            {"kind": kind, "min_base_salary": 1000} for kind in kinds
        ],
        "employees": [{"fk_job_title_id": 2} for _ in MONTHS],
        "employee_contracts": [{"salary_multiplier": 1, "is_active": 1}],
        "tax_slabs": [{"min_income": 0, "tax_rate": 10}],
        "attendance_records": [
            {"fk_employee_id": n, "record_year": 2024, "record_month": n}
            for n in MONTHS
        ],
        "employee_allowances": [
            {"fk_employee_id": n, "payment_date": datetime(2024, n, 5)} for n in MONTHS
        ],
        "payroll_summary": [
            {"fk_employee_id": n, "period_year": 2024, "period_month": n}
            for n in MONTHS
        ],
        "payroll_logs": [
            {"fk_payroll_id": n, "action_timestamp": datetime(2024, n, 5)}
            for n in MONTHS
        ],
    }
    return write_dataset(
        data_dir, **{**tables, "tenant_requests": requests, **table_overrides}
    )


def append_requests(data_dir: str, *requests: dict) -> None:
    file_name = f"late-{requests[0]['request_seq']}.parquet"
    write_table(
        Path(data_dir, "tenant_requests.parquet", file_name),
        "tenant_requests",
        requests,
    )


def get_rewritten_months(before: Dataset, after: Dataset) -> set[int]:
    removed_paths = {
        path
        for name in before
        for path in set(before.paths(name)) - set(after.paths(name))
    }
    return {
        int(Path(path).parent.name[-2:])
        for path in removed_paths
        if "/month=2024" in path
    }


SMALL_CHANGES = {
    "delete_allowances": (call(1, "delete_allowance", emp_allowance_id=2), {2}),
    "delete_payrolls": (call(2, "delete_payroll", payroll_id=2), {2}),
    "purge_payrolls": (call(3, "purge_payroll", payroll_id=2), {2}),
    "amend_payrolls": (call(4, "amend_payroll", payroll_id=1, net_salary=5), {1}),
    "correct_attendance": (
        call(5, "update_attendance", attendance_id=2, employee_id=2),
        {2},
    ),
    "employee_erasure": (call(6, "delete_employee", employee_id=2), {2}),
    "payroll_rerun": (run(7, 1, 1), {1}),
    "payroll_run": (run(8, 9, 4), set()),
    "upsert_attendance": (run(7, 1, 1), {1}),
    "payroll_change_replay": (run(7, 1, 1), {1, 2}),
    "request_feed_replay": (run(7, 1, 1), {1, 2}),
}


@pytest.fixture(scope="module")
def small_changes(spark, tmp_path_factory):
    """The month-partitioned dataset, and each job's output for unpartitioned and partitioned input."""
    base_dir = tmp_path_factory.mktemp("changes") / "with space"
    unpartitioned_dir = tenant(
        base_dir / "plain", *(request for request, _ in SMALL_CHANGES.values())
    )
    loading.publish_by_month(
        spark, unpartitioned_dir, partitioned_dir := str(base_dir / "monthly")
    )

    def run_job(job: str, data_dir: str) -> Dataset:
        JOBS[job](spark, data_dir, f"{data_dir}-{job}")
        return Dataset(spark, f"{data_dir}-{job}")

    with ThreadPoolExecutor(6) as pool:
        return Dataset(spark, partitioned_dir), {
            job: [
                pool.submit(run_job, job, data_dir)
                for data_dir in (unpartitioned_dir, partitioned_dir)
            ]
            for job in reversed(SMALL_CHANGES)
        }


@pytest.mark.parametrize("job", SMALL_CHANGES)
def test_rewrites_only_files_with_changed_rows(small_changes, job):
    partitioned_input, futures_by_job = small_changes
    unpartitioned_output, partitioned_output = (
        future.result() for future in futures_by_job[job]
    )
    assert (
        get_rewritten_months(partitioned_input, partitioned_output)
        == SMALL_CHANGES[job][1]
    )
    db = connect_duckdb(partitioned_output.folder, before=unpartitioned_output.folder)
    for name in STORED_TABLES:
        assert_same_rows(
            collect_dicts(db.sql(f"FROM {name}")),
            collect_dicts(db.sql(f"FROM old_{name}")),
        )


def test_month_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    months_df = spark.sql(
        "SELECT 1L AS fk_employee_id, 2024 AS record_year, 2 AS record_month"
    )
    find_months_without_attendance(Dataset(spark, tenant(tmp_path)), months_df).explain(
        "formatted"
    )
    assert (
        "EqualTo(record_year,2024), EqualTo(record_month,2)" in capsys.readouterr().out
    )


def test_completed_run_returns_stored_result_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    oversized_amount = {"meal_amount": "9999999999999.99"}
    requests = (
        run(1, 11, 4),
        run(2, 12, 1, **oversized_amount),
        run(3, 13, 5, **oversized_amount),
        run(4, 14, 5),
    )
    data_dir = tenant(tmp_path / "data", *requests)
    out_dir = str(tmp_path / "out")
    first_result = collect_sorted_tuples(payroll.payroll_run(spark, data_dir, out_dir))
    outcomes = [row[4] for row in first_result]
    assert outcomes == ["PAID", "DUPLICATE_PERIOD", "TOO_LARGE", "DUPLICATE_PERIOD"]

    monkeypatch.delattr(scratch, "fresh_folder")
    assert (
        collect_sorted_tuples(payroll.payroll_run(spark, data_dir, out_dir))
        == first_result
    )
    append_requests(data_dir, run(5, 15, 6))
    with pytest.raises(FolderInUse):
        payroll.payroll_run(spark, data_dir, out_dir)


def test_hire_creates_attendance_despite_orphan_record_in_same_month(spark, tmp_path):
    employee_fields = {
        "department_id": 1,
        "job_title_id": 2,
        "first_name": "a",
        "last_name": "b",
    }
    orphan = {
        "fk_employee_id": 9,
        "fk_company_id": 2,
        "record_year": 2026,
        "record_month": 5,
    }
    hire = call(1, "add_employee", employee_id=9, **employee_fields)
    data_dir = tenant(
        tmp_path / "data", hire, attendance_records=[{**orphan, "worked_days": 20}]
    )
    loading.hire_employees(spark, data_dir, str(tmp_path / "out"))
    attendance_df = Dataset(spark, str(tmp_path / "out"))["attendance_records"]
    assert collect_sorted_tuples(attendance_df, "fk_company_id", "worked_days") == [
        (1, 0),
        (2, 20),
    ]


def test_rollup_refresh_matches_before_and_after_delete_is_applied(spark, tmp_path):
    data_dir = tenant(tmp_path / "data")
    assert reports.payroll_rollup_refresh(
        spark, data_dir, str(tmp_path / "built")
    ).isEmpty()
    append_requests(
        data_dir,
        *(
            call(payroll_id, "delete_payroll", payroll_id=payroll_id)
            for payroll_id in (2, 8)
        ),
    )
    changes.delete_payrolls(
        spark, str(tmp_path / "built/refreshed"), str(tmp_path / "deleted")
    )
    for source in ("built/refreshed", "deleted"):
        out_dir = tmp_path / f"from-{Path(source).name}"
        refreshed_df = reports.payroll_rollup_refresh(
            spark, str(tmp_path / source), str(out_dir)
        )
        assert collect_sorted_tuples(refreshed_df) == [(1, 2024, 2, 0, 0, 0, 0, -1)]
        totals_query = "SELECT period_month, payrolls FROM monthly_totals"
        assert_queries_match(
            connect_duckdb(out_dir / "refreshed"), totals_query, "VALUES (1, 1), (3, 1)"
        )


# For each stream, the batch jobs that publish successive versions while it is stopped.
INTERLEAVED_JOBS = {
    "stream_open_attendance": ("upsert_attendance",),
    "stream_payroll_audit": ("payroll_run",),
    "stream_attendance_corrections": ("upsert_attendance",),
    "stream_payslip_preview": ("update_contract_salaries",),
    "stream_allowance_totals": ("post_allowances", "delete_allowances"),
    "stream_edit_bursts": ("amend_payrolls",),
}
STREAM_BY_GENERATED_ID = {
    "attendance_id": "stream_open_attendance",
    "log_id": "stream_payroll_audit",
}


def make_mixed_requests(start_seq: int) -> list[dict]:
    return [
        run(start_seq, start_seq, start_seq // 10 + 4),
        call(start_seq + 1, "add_employee", employee_id=start_seq),
        call(
            start_seq + 2,
            "update_attendance",
            attendance_id=2,
            employee_id=2,
            worked_days=start_seq,
        ),
        call(
            start_seq + 3, "update_contract_salary", employee_id=1, salary_multiplier=2
        ),
        call(start_seq + 4, "delete_allowance", emp_allowance_id=1),
        *(
            call(start_seq + 5 + n, "amend_payroll", payroll_id=1, net_salary=n)
            for n in range(3)
        ),
    ]


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Each stream's actual and expected rows after resuming on each batch job's output version."""

    def resume_after_each_job(stream: str, base_dir: Path) -> dict[str, list[dict]]:
        data_dir = source_dir = tenant(base_dir / "data", *make_mixed_requests(10))
        JOBS[stream](spark, data_dir, out_dir := str(base_dir / "out"))
        results = {}
        for run_number, job in enumerate(INTERLEAVED_JOBS[stream], 2):
            JOBS[job](spark, source_dir, source_dir := str(base_dir / job))
            append_requests(data_dir, *make_mixed_requests(10 * run_number))
            actual = collect_dicts(JOBS[stream](spark, source_dir, out_dir))
            results[job] = actual, collect_dicts(
                connect_duckdb(source_dir).sql(getattr(jobs_sql, stream.upper()))
            )
        return results

    with ThreadPoolExecutor(len(INTERLEAVED_JOBS)) as pool:
        return {
            job: pool.submit(resume_after_each_job, job, tmp_path_factory.mktemp(job))
            for job in INTERLEAVED_JOBS
        }


@pytest.mark.parametrize("stream", INTERLEAVED_JOBS)
def test_stream_resumed_on_later_version_matches_batch_result(resumed, stream):
    id_mask = {
        column: None
        for column, id_stream in STREAM_BY_GENERATED_ID.items()
        if id_stream == stream
    }
    for actual, expected in resumed[stream].result().values():
        assert expected
        assert_same_rows(
            [row | id_mask for row in actual], [row | id_mask for row in expected]
        )


def test_stream_resumed_on_descendant_version_writes_no_duplicate_logs(spark, tmp_path):
    data_dir = tenant(tmp_path / "data", *make_mixed_requests(10))
    out_dir = str(tmp_path / "out")
    JOBS["stream_payroll_audit"](spark, data_dir, out_dir)
    payroll_dir = str(tmp_path / "paid")
    payroll.payroll_run(
        spark, runner.current_version(spark, out_dir).folder, payroll_dir
    )
    append_requests(data_dir, *make_mixed_requests(20), *make_mixed_requests(10))
    assert JOBS["stream_payroll_audit"](spark, payroll_dir, out_dir).count() == 6
    logs_df = runner.current_version(spark, out_dir)["payroll_logs"]
    assert collect_sorted_tuples(logs_df, "log_id") == [
        (log_id,) for log_id in range(1, 11)
    ]


def test_small_batch_rewrites_one_partition_and_removes_scratch_files(
    spark, tmp_path, monkeypatch
):
    def make_correction(request_seq: int, n: int) -> dict:
        return call(
            request_seq,
            "update_attendance",
            attendance_id=n,
            employee_id=n,
            worked_days=n,
        )

    unpartitioned_dir = tenant(tmp_path / "plain", make_correction(1, 2))
    partitioned_dir = str(tmp_path / "monthly")
    loading.publish_by_month(spark, unpartitioned_dir, partitioned_dir)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    monkeypatch.setattr(runner, "MERGE_EVERY", 2)
    run_stream = JOBS["stream_attendance_corrections"]
    out_dir = str(tmp_path / "out")

    run_stream(spark, partitioned_dir, out_dir)
    assert get_rewritten_months(
        Dataset(spark, partitioned_dir), runner.current_version(spark, out_dir)
    ) == {2}
    append_requests(unpartitioned_dir, make_correction(2, 3))
    assert collect_sorted_tuples(run_stream(spark, partitioned_dir, out_dir)) == [
        (2, 2, None, 1),
        (3, 3, None, 2),
    ]
    assert len(runner.current_version(spark, out_dir).paths("applied_corrections")) == 1
    assert (tmp_path / "scratch").exists() and not list(tmp_path.glob("scratch/*/*"))


def test_period_read_and_replace_skip_other_partitions(spark, tmp_path):
    partitioned_dir = str(tmp_path / "monthly")
    loading.publish_by_month(spark, tenant(tmp_path / "plain"), partitioned_dir)
    table_name = "payroll_summary"
    before = Dataset(spark, partitioned_dir)
    assert (
        len(
            loading.read_period_rows(
                spark, partitioned_dir, table_name, 2024, 2
            ).inputFiles()
        )
        == 1
    )

    replacement_path = tmp_path / "new.parquet"
    write_table(
        replacement_path,
        table_name,
        [{"payroll_id": 8, "period_year": 2024, "period_month": 2}],
    )
    for rows_dir, expected_ids in [
        (str(replacement_path), [(1,), (3,), (8,)]),
        (None, [(1,), (3,)]),
    ]:
        for data_dir in (str(tmp_path / "plain"), partitioned_dir):
            out_dir = f"{data_dir}-{len(expected_ids)}"
            loading.period_replace(
                spark, data_dir, table_name, 2024, 2, rows_dir, out_dir
            )
            assert (
                collect_sorted_tuples(Dataset(spark, out_dir)[table_name], "payroll_id")
                == expected_ids
            )
        assert get_rewritten_months(before, Dataset(spark, out_dir)) == {2}
    with pytest.raises(ValueError, match="another period"):
        loading.period_replace(
            spark, partitioned_dir, table_name, 2024, 3, str(replacement_path)
        )


def test_tenant_export_is_loadable_without_orphans_or_other_tenants(spark, runs):
    export = runs("tenant_export")
    tenant_rows = [row for row in export.rows if row["company_id"] == 1]
    exported_counts = {row["table_name"]: row["rows_exported"] for row in tenant_rows}
    extract_dir = (
        f"{Dataset(spark, export.out_dir).manifest['reports']['extracts']}/tenant=1"
    )
    for row in collect_dicts(loading.dataset_load(spark, extract_dir)):
        assert (
            row["rows_read"]
            == row["rows_published"]
            == exported_counts.get(row["table_name"], 0)
        )
    assert collect_sorted_tuples(
        Dataset(spark, extract_dir)["companies"], "company_id"
    ) == [(1,)]


def test_row_history_records_each_change_exactly_once_across_restarts(spark, tmp_path):
    requests = [
        run(1, 9, 4),
        call(2, "amend_payroll", payroll_id=1, net_salary=5, payment_status="HELD"),
        call(3, "amend_payroll", payroll_id=3, net_salary=1),
        call(4, "delete_employee", employee_id=2),
    ]
    data_dir = source_dir = tenant(tmp_path / "data", *requests)
    for version, job in enumerate(
        ["payroll_run", "amend_payrolls", "employee_erasure"], 1
    ):
        JOBS[job](
            spark, source_dir, source_dir := str(tmp_path / f"versions/{version}")
        )
        if version != 2:
            # Simulate a crash after the batch is published but before the checkpoint commit.
            for commit_file in list(tmp_path.glob("out/checkpoint/commits/*")):
                commit_file.unlink()
            stream_dirs = data_dir, str(tmp_path / "versions"), str(tmp_path / "out")
            history = collect_sorted_tuples(
                JOBS["stream_row_history"](spark, *stream_dirs)
            )
    assert [row[:-2] for row in history] == [
        (1, "payroll_summary", 9, "INSERT", 1, [], 910),
        (2, "payroll_summary", 1, "UPDATE", 1, ["net_salary", "payment_status"], 4),
        (3, "employees", 2, "DELETE", 1, [], None),
        (3, "payroll_summary", 2, "DELETE", 1, [], -1),
    ]
    assert [json.loads(row_image)["net_salary"] for row_image in history[1][-2:]] == [
        1,
        5,
    ]
