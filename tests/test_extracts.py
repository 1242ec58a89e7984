"""Test file counts and tenant isolation in multi-tenant exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.data import collect_sorted_tuples, write_dataset
from wagemill.change import Change, delete_by_keys
from wagemill.plans.loading import tenant_export
from wagemill.schema import EMPLOYEES
from wagemill.sources.dataset import Dataset, publish
from wagemill.streaming.change_capture import diff_versions
from wagemill.streaming.runner import read_stream

TENANTS = range(1, 41)


def exported(spark, data_dir: str, out_dir: Path, **options) -> Path:
    tenant_export(spark, data_dir, str(out_dir), **options)
    return Path(
        Dataset(spark, str(out_dir))
        .manifest["reports"]["extracts"]
        .removeprefix("file:")
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a dataset with one global tax slab, where tenant n has employees 2n - 1 and 2n."""
    kinds = "department", "job_title"
    employee_templates = [
        {"fk_company_id": n, "fk_department_id": 2 * n - 1, "fk_job_title_id": 2 * n}
        for n in TENANTS
    ]
    return write_dataset(
        tmp_path_factory.mktemp("tenants"),
        companies=[{} for _ in TENANTS],
        tenant_definitions=[
            {"fk_company_id": n, "kind": kind} for n in TENANTS for kind in kinds
        ],
        employees=[template for template in employee_templates for _ in range(2)],
        tax_slabs=[{}],
    )


@pytest.fixture(scope="module")
def extracts(spark, data_dir, tmp_path_factory) -> Path:
    return exported(spark, data_dir, tmp_path_factory.mktemp("export"))


def test_small_tenants_share_files_and_are_readable_independently(spark, extracts):
    assert len(list(extracts.rglob("*.parquet"))) < len(TENANTS)
    extract = Dataset(spark, f"{extracts}/tenant=7")
    assert collect_sorted_tuples(extract["companies"], "company_id") == [(7,)]
    assert collect_sorted_tuples(extract["employees"], "employee_id") == [(13,), (14,)]
    assert collect_sorted_tuples(extract["tax_slabs"], "slab_id", "fk_company_id") == [
        (1, None)
    ]
    with pytest.raises(FileNotFoundError):
        Dataset(spark, f"{extracts}/tenant=99")


def test_other_tenants_do_not_leak_into_later_versions_diffs_or_streams(
    spark, extracts, tmp_path
):
    extract = Dataset(spark, f"{extracts}/tenant=7")
    employee_df = extract["employees"].filter("employee_id = 13")
    insert_changes = Change(
        appended={"employees": employee_df.replace(13, 500, "employee_id")}
    )
    after_insert = publish(insert_changes, extract, str(tmp_path / "grown"), "hire")
    delete_changes = Change(
        edited={"employees": delete_by_keys(employee_df.select("employee_id"))}
    )
    after_delete = publish(
        delete_changes, after_insert, str(tmp_path / "shrunk"), "leave"
    )
    assert collect_sorted_tuples(after_delete["employees"], "employee_id") == [
        (14,),
        (500,),
    ]
    assert collect_sorted_tuples(
        diff_versions(after_insert, after_delete, 1), "row_id"
    ) == [(13,)]

    writer = read_stream(after_insert, EMPLOYEES).writeStream.trigger(availableNow=True)
    sink_dir = str(tmp_path / "streamed")
    writer.start(
        sink_dir, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(sink_dir), "employee_id") == [
        (13,),
        (14,),
        (500,),
    ]


def test_single_tenant_export_files_contain_only_that_tenant(spark, data_dir, tmp_path):
    tenant_dir = exported(spark, data_dir, tmp_path, company_id=7) / "tenant=7"
    assert pq.read_table(tenant_dir / "table=employees")["employee_id"].to_pylist() == [
        13,
        14,
    ]
    assert collect_sorted_tuples(
        Dataset(spark, str(tenant_dir))["companies"], "company_id"
    ) == [(7,)]
