"""End-to-end CLI tests, from argument parsing to published tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.data import connect_duckdb, write_dataset
from wagemill import cli
from wagemill.sources.scratch import fresh_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def parse_command_line(line: str) -> dict:
    return vars(cli.build_parser().parse_args(line.split()))


def test_options_are_derived_from_job_signature():
    purge_args = parse_command_line(
        "purge_rows data --table employees --id-range 5 9 --as-of 2026-05-01T09:00"
    )
    assert (purge_args["id_range"], purge_args["as_of"]) == (
        [5, 9],
        datetime(2026, 5, 1, 9),
    )
    assert "ids" not in purge_args
    job_titles = parse_command_line(
        'provision_tenants data --job-titles {"Clerk":10.10}'
    )["job_titles"]
    assert job_titles == {"Clerk": Decimal("10.10")}
    with pytest.raises(SystemExit):
        parse_command_line("company_roster data")


def test_job_publishes_tables_writes_result_and_cleans_up_scratch_dirs(
    spark, tmp_path, capsys
):
    requests = [
        {"request_type": "delete_allowance", "emp_allowance_id": n, "company_id": 1}
        for n in (1, 9)
    ]
    data_dir = write_dataset(
        tmp_path / "data", employee_allowances=[{}, {}], tenant_requests=requests
    )
    command = ["delete_allowances", data_dir, "--out-dir", str(tmp_path / "out")]

    assert cli.main([*command, "--strict"]) == 1
    assert "NOT_FOUND (-20005)" in capsys.readouterr().err

    assert cli.main([*command, "--result-dir", str(tmp_path / "result")]) == 0
    assert not list(
        Path(fresh_folder(spark, "step").removeprefix("file:")).parent.glob("step-*")
    )
    assert sorted(pq.read_table(tmp_path / "result")["outcome"].to_pylist()) == [
        "DELETED",
        "NOT_FOUND",
    ]
    assert connect_duckdb(tmp_path / "out").sql(
        "SELECT emp_allowance_id FROM employee_allowances"
    ).fetchall() == [(2,)]
