"""Tests for dataset publishing, job restarts and ingestion of external files."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support.data import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    fill_defaults,
    collect_dicts,
    collect_sorted_tuples,
    write_dataset,
)
from wagemill.change import Change, RequestsRejected
from wagemill.plans.loading import dataset_load, entry_load, text_import
from wagemill.schema import CONTRACTS, DEFINITIONS, EMPLOYEES, LOGS
from wagemill.sources.dataset import DECLARED_TABLES, Dataset, FolderInUse, publish
from wagemill.sources.declared import SchemaMismatch, read_checked
from wagemill.sources.scratch import materialize, shared_folder, temporary_intermediates
from wagemill.sources.text_dump import read_text_dump, write_text_dump


def test_failed_job_publishes_nothing_and_can_be_retried(spark, make_dataset, tmp_path):
    source = make_dataset(companies=[{}], payroll_logs=[{}])
    out_dir = str(tmp_path / "out")
    logs = {"payroll_logs": make_dataset(payroll_logs=[{"log_id": 2}])["payroll_logs"]}
    failing_df = source["companies"].filter("assert_true(company_id < 0) IS NULL")

    with pytest.raises(PySparkException):
        publish(
            Change(replaced={"companies": failing_df}, appended=logs),
            source,
            out_dir,
            "job",
        )
    assert not Dataset(spark, out_dir).is_published

    for _ in range(2):
        published = publish(Change(appended=logs), source, out_dir, "job")
        assert collect_sorted_tuples(published["payroll_logs"], "log_id") == [
            (1,),
            (2,),
        ]
    assert published.paths("companies") == source.paths("companies")


def test_publish_rejects_directory_containing_other_data(make_dataset, tmp_path):
    source = make_dataset()
    other_source = make_dataset()
    publish(Change(), source, str(tmp_path), "job", limit=1)
    for dataset, out_dir, job, limit in [
        (source, str(tmp_path), "another job", 1),
        (source, str(tmp_path), "job", 2),
        (other_source, str(tmp_path), "job", 1),
        (source, source.folder, "job", 1),
    ]:
        with pytest.raises(FolderInUse):
            publish(Change(), dataset, out_dir, job, limit=limit)


def test_strict_load_with_one_reject_writes_nothing(spark, tmp_path):
    requests = [
        {"request_type": "add_company", "company_id": 1, "entry_name": name}
        for name in "ab"
    ]
    data_dir = write_dataset(tmp_path / "data", tenant_requests=requests)
    with pytest.raises(RequestsRejected, match="request 2: DUPLICATE_ID"):
        entry_load(spark, data_dir, ["add_company"], str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_compacted_version_is_self_contained(spark, runs):
    compacted = Dataset(spark, runs("dataset_compaction").out_dir)
    assert set(compacted) == set(DECLARED_TABLES)
    paths = [path for name in compacted for path in compacted.paths(name)]
    assert all(path.startswith(compacted.folder) for path in paths)


def test_materialize_writes_to_shared_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file


def test_temporary_intermediates_are_deleted_on_exit_unless_kept(spark):
    with temporary_intermediates(spark) as keep:
        temp_df = materialize(spark.range(1, numPartitions=1))
        retained_df, (file,) = keep(temp_df), temp_df.inputFiles()
    assert retained_df.count() == 1 and not Path(file.removeprefix("file://")).exists()


def test_text_import_handles_crlf_line_endings(spark, tmp_path):
    lines = ["company_id;company_name", "1;Plain", '2;"Two\nlines"', ""]
    (tmp_path / "dump.csv").write_bytes("\r\n".join(lines).encode())
    data_dir = write_dataset(tmp_path / "data")
    dump_path = str(tmp_path / "dump.csv")
    imported_df = text_import(spark, data_dir, dump_path, "companies", delimiter=";")
    assert collect_sorted_tuples(imported_df, "company_id", "company_name") == [
        (1, "Plain"),
        (2, "Two\nlines"),
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def write_modified_table(
    data_dir: Path, table, rows: list[dict], transform
) -> list[str]:
    path = Path(
        write_dataset(data_dir, **{table.name: rows}),
        f"{table.name}.parquet",
        "part-0.parquet",
    )
    pq.write_table(transform(pq.read_table(path)), path)
    return [str(path)]


def test_missing_columns_use_defaults_and_nulls_are_preserved(spark, tmp_path):
    paths = write_modified_table(
        tmp_path / "a",
        CONTRACTS,
        [{}],
        lambda table: table.drop(["is_active", "contract_end_date"]),
    )
    contracts_df = read_checked(spark, CONTRACTS, paths)
    assert collect_sorted_tuples(
        contracts_df, "is_active", "contract_end_date", "salary_multiplier"
    ) == [(1, None, None)]

    paths = write_modified_table(
        tmp_path / "b", LOGS, [{}], lambda table: table.drop(["action_timestamp"])
    )
    assert collect_sorted_tuples(
        read_checked(spark, LOGS, paths, DEFAULT_TIMESTAMP), "action_timestamp"
    ) == [(DEFAULT_TIMESTAMP,)]

    definitions = [{"kind": "allowance_type"}, {"kind": "user"}]
    paths = write_modified_table(
        tmp_path / "c",
        DEFINITIONS,
        definitions,
        lambda table: table.drop(["is_taxable"]),
    )
    assert collect_sorted_tuples(
        read_checked(spark, DEFINITIONS, paths), "is_taxable"
    ) == [(1,), (None,)]


@pytest.mark.parametrize(
    ("alter", "complaint"),
    [
        (
            lambda table: table.drop(["hire_date"]),
            "lacks the required column hire_date",
        ),
        (
            lambda table: table.set_column(5, "national_id", pa.array([1])),
            "national_id is bigint, not string",
        ),
    ],
)
def test_load_fails_on_schema_mismatch(spark, tmp_path, alter, complaint):
    write_modified_table(tmp_path / "data", EMPLOYEES, [{}], alter)
    with pytest.raises(SchemaMismatch, match=complaint):
        dataset_load(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


# Synthetic values that exercise CSV quoting, escaping, encoding and null handling.
EDGE_CASE_STRINGS = [
    *(
        " outer ",
        " ",
        "\t",
        "007",
        "null",
        "NULL",
        "\\N",
        "#1",
        ",",
        "a,b",
        "Çağ 𝒜",
        "﻿a",
    ),
    *(
        '"',
        '""',
        '"a"',
        'a"b',
        '",',
        ',"',
        "'",
        "\\",
        "a\\",
        '\\"',
        '"\\',
        "%0A",
        "\x00",
        "a\x00b",
    ),
    *("\n", "\r", "\r\n", "a\nb", "a\rb", "a\r\nb", "a\n\n", '"\n"', " ", "first_name"),
]


def test_text_dump_round_trip_preserves_all_values(spark, make_dataset, tmp_path):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(2024, 3, 31, 2, 30, 0, 1),
        datetime.max,
        None,
    ]
    employees = [
        {
            "first_name": text,
            "marital_status": text,
            "birth_date": timestamps[i % len(timestamps)],
        }
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    source = make_dataset(employees=employees)
    write_text_dump(source["employees"].repartition(3), str(tmp_path / "dump"))
    imported_df = text_import(spark, source.folder, str(tmp_path / "dump"))
    assert_same_rows(collect_dicts(imported_df), fill_defaults("employees", employees))


def test_text_import_quarantines_invalid_rows(spark, make_dataset, tmp_path):
    # Synthetic data: all but the first two records are deliberately invalid.
    lines = [
        "first_name,last_name,employee_id,fk_company_id,fk_department_id,fk_job_title_id,hire_date",
        "Ada,Ak,1,1,1,1,2024-01-05 08:30:00",
        f"{'é' * 50},Ak,2,1,1,1,2024-01-05",
        '"",Ak,3,1,1,1,2024-01-05',
        f"{'é' * 51},Ak,4,1,1,1,2024-01-05",
        "Ada,Ak,5,one,1,1,2024-01-05",
        "Ada,Ak,6,1,1,1,2024-01-05,surplus",
    ]
    (tmp_path / "staff.csv").write_text("\n".join(lines), encoding="utf-8")
    out_dir = str(tmp_path / "out")
    imported_df = text_import(
        spark, make_dataset().folder, str(tmp_path / "staff.csv"), out_dir=out_dir
    )

    assert collect_sorted_tuples(
        imported_df, "employee_id", "children_count", "national_id"
    ) == [(1, 0, None), (2, 0, None)]
    quarantined_df = Dataset(spark, out_dir).report("quarantined_employees")
    assert collect_sorted_tuples(quarantined_df, "employee_id", "reason") == [
        (3, "MISSING_VALUE first_name"),
        (4, "DOES_NOT_FIT first_name"),
        (5, "UNREADABLE"),
        (6, "UNREADABLE"),
    ]


@pytest.mark.parametrize(
    "header", ["employee_id,first_name", ",".join([*EMPLOYEES.columns, "shoe_size"])]
)
def test_text_dump_with_missing_or_unknown_columns_is_rejected(spark, tmp_path, header):
    (tmp_path / "staff.csv").write_text(header)
    with pytest.raises(SchemaMismatch):
        read_text_dump(spark, str(tmp_path), EMPLOYEES)
