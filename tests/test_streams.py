"""Streams match the batch result with split, duplicated or late input, and across restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.data import (
    assert_same_rows,
    assert_queries_match,
    connect_duckdb,
    collect_dicts,
    write_dataset,
    write_table,
)
from wagemill.cli import JOBS
from wagemill.plans.changes_sql import CORRECT_ATTENDANCE, UNMATCHED_REQUESTS
from wagemill.sources.dataset import DECLARED_TABLES
from wagemill.streaming import jobs_sql
from wagemill.streaming.runner import current_version

SOURCE_TABLE_BY_STREAM = {
    "stream_open_attendance": "tenant_requests",
    "stream_payroll_audit": "tenant_requests",
    "stream_attendance_corrections": "tenant_requests",
    "stream_payslip_preview": "tenant_requests",
    "stream_allowance_totals": "employee_allowances",
    "stream_edit_bursts": "payroll_logs",
}
GENERATED_ID_TABLES = {
    "stream_open_attendance": "attendance_records",
    "stream_payroll_audit": "payroll_logs",
}


def make_conflicting_requests(attendance: dict) -> list[dict]:
    """Build two hires for the same month and two corrections of the same attendance record.

    The earlier request of each pair has an odd ``request_seq``, so it arrives late.
    """
    employee_keys = {
        "employee_id": attendance["fk_employee_id"],
        "company_id": attendance["fk_company_id"],
    }
    correction = {
        "request_type": "update_attendance",
        "attendance_id": attendance["attendance_id"],
        **employee_keys,
    }
    hire = {"request_type": "add_employee", "employee_id": 777}
    return [
        {**hire, "request_seq": 90001, "company_id": 1},
        {**hire, "request_seq": 90002, "company_id": 2},
        {**correction, "request_seq": 90003, "worked_days": 1},
        {**correction, "request_seq": 90004, "worked_days": 2},
    ]


@pytest.fixture(scope="module")
def interrupted(spark, tangled_rows, tmp_path_factory):
    """Each stream's data directory, final version directory and result after a crash and restart."""
    requests = [
        *tangled_rows["tenant_requests"],
        *make_conflicting_requests(tangled_rows["attendance_records"][0]),
    ]
    tables = {**tangled_rows, "tenant_requests": requests}

    def run_with_restart(job: str, base_dir: Path):
        source_table = SOURCE_TABLE_BY_STREAM[job]
        out_dir = base_dir / "out"
        initial_rows = [
            row
            for row in tables[source_table]
            if row[DECLARED_TABLES[source_table].id] % 2 == 0
        ]
        data_dir = write_dataset(
            base_dir / "data", **{**tables, source_table: initial_rows}
        )
        JOBS[job](spark, data_dir, str(out_dir))

        # Simulate a crash after the batch is published but before the checkpoint commit.
        for commit_file in list(out_dir.glob("checkpoints/*/commits/*")):
            commit_file.unlink()
        for name, rows in {
            "everything": tables[source_table],
            "again": initial_rows,
        }.items():
            write_table(
                Path(data_dir, f"{source_table}.parquet", f"{name}.parquet"),
                source_table,
                rows,
            )
        result_df = JOBS[job](spark, data_dir, str(out_dir), files_per_batch=1)
        return (
            data_dir,
            current_version(spark, str(out_dir)).folder,
            collect_dicts(result_df),
        )

    with ThreadPoolExecutor(len(SOURCE_TABLE_BY_STREAM)) as pool:
        return {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp(job))
            for job in SOURCE_TABLE_BY_STREAM
        }


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_STREAM)
def test_stream_result_matches_batch_result(interrupted, job):
    data_dir, version_dir, rows = interrupted[job].result()
    assert version_dir.endswith(
        "3"
    ), "the repeated batch and the two later files are a version each"
    expected = collect_dicts(
        connect_duckdb(data_dir).sql(getattr(jobs_sql, job.upper()))
    )
    id_mask = (
        {DECLARED_TABLES[GENERATED_ID_TABLES[job]].id: None}
        if job in GENERATED_ID_TABLES
        else {}
    )
    assert_same_rows(
        [row | id_mask for row in rows], [row | id_mask for row in expected]
    )


@pytest.mark.parametrize(("job", "name"), GENERATED_ID_TABLES.items())
def test_appends_new_rows_exactly_once_with_unique_ids(interrupted, job, name):
    data_dir, version_dir, rows = interrupted[job].result()
    table = DECLARED_TABLES[name]
    db = connect_duckdb(version_dir, before=data_dir)
    existing_rows = collect_dicts(db.sql(f"FROM old_{name}"))
    new_rows = [{c: row[c] for c in table.columns} for row in rows]
    new_ids = {row[table.id] for row in new_rows}
    assert len(new_ids) == len(new_rows) and min(new_ids) > max(
        row[table.id] for row in existing_rows
    )
    assert_same_rows(collect_dicts(db.sql(f"FROM {name}")), existing_rows + new_rows)


def test_merges_corrections_and_writes_unmatched_exactly_once(interrupted):
    data_dir, version_dir, _ = interrupted["stream_attendance_corrections"].result()
    input_db = connect_duckdb(data_dir)
    output_db = connect_duckdb(version_dir)
    select_prefix = "SELECT attendance_id, worked_days, overtime_hours FROM"
    expected = collect_dicts(input_db.sql(f"{select_prefix} ({CORRECT_ATTENDANCE})"))
    assert_same_rows(
        collect_dicts(output_db.sql(f"{select_prefix} attendance_records")), expected
    )
    unmatched_query = f"SELECT request_seq, error_code FROM ({UNMATCHED_REQUESTS}) WHERE error_code = -20003"
    assert_queries_match(
        output_db,
        "SELECT request_seq, error_code FROM unmatched_corrections",
        unmatched_query,
    )


def test_stream_without_input_files_returns_no_rows(spark, tmp_path):
    (tmp_path / "payroll_logs.parquet").mkdir()
    assert JOBS["stream_edit_bursts"](spark, str(tmp_path)).isEmpty()
