"""Test purge, deduplication and validation paths that the sample data does not cover."""

import pytest

from tests.support.data import DEFAULT_TIMESTAMP, collect_sorted_tuples
from wagemill.operators import definitions, duplicates, integrity, purges
from wagemill.operators.audit import DELETED
from wagemill.operators.requests import build_feed
from wagemill.sources.dataset import publish


def test_removes_all_duplicates_in_one_run_when_no_delete_is_blocked(make_dataset):
    source = make_dataset(
        companies=[{"tax_number": "1"}, {"tax_number": "1"}, {}, {}],
        tenant_definitions=[
            {"kind": kind} for kind in ("department", "department", "badge", "badge")
        ],
        employees=[{}, {}],
        payroll_summary=[{}, {}],
        payroll_logs=[{"log_id": 5}, {"log_id": 5}, {"log_id": 6}],
    )
    change = duplicates.remove_all_duplicates(source, DEFAULT_TIMESTAMP)
    deduplicated = publish(change, source, None, "clean-up")

    assert collect_sorted_tuples(change.result.filter("rows_before > 0")) == [
        ("companies", 4, 1, 0, 3, None),
        ("department", 2, 1, 0, 1, None),
        ("employees", 2, 1, 0, 1, None),
        ("payroll_logs", 3, 2, 0, 2, None),
        ("payroll_summary", 2, 1, 0, 1, None),
    ]
    assert collect_sorted_tuples(deduplicated["companies"], "company_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(
        deduplicated["tenant_definitions"], "definition_id"
    ) == [(1,), (3,), (4,)]
    assert collect_sorted_tuples(deduplicated["payroll_logs"]) == [
        (5, 1, 1, None, "x", None),
        (7, 2, 1, None, DELETED, DEFAULT_TIMESTAMP),
    ]


def test_deduplicates_only_the_requested_definition_kind(make_dataset):
    source = make_dataset(
        tenant_definitions=[{"kind": kind} for kind in ("user", "job_title") * 2]
    )
    change = duplicates.dedupe_table(source, "tenant_definitions", kind="user")
    assert collect_sorted_tuples(change.result, "definition_id", "removed") == [
        (1, 1),
        (2, 0),
        (4, 0),
    ]
    with pytest.raises(ValueError, match="no kind"):
        duplicates.dedupe_table(source, "employees", kind="user")


def test_purge_by_id_range_skips_referenced_rows(make_dataset):
    source = make_dataset(
        tenant_definitions=[{"kind": "department"}] * 5,
        employees=[{"fk_department_id": 3, "fk_job_title_id": 4}],
    )
    change = purges.purge_rows(source, "tenant_definitions", id_range=(2, 4))
    assert collect_sorted_tuples(change.result) == [
        (2, "PURGED"),
        (3, "HAS_CHILDREN"),
        (4, "PURGED"),
    ]
    remaining_df = change.applied_to(source)["tenant_definitions"]
    assert collect_sorted_tuples(remaining_df, "definition_id") == [(1,), (3,), (5,)]


def test_purge_by_id_list_deletes_all_matches_and_ignores_unmatched_ids(
    spark, make_dataset
):
    source = make_dataset(
        employee_deductions=[
            {"emp_deduction_id": deduction_id} for deduction_id in (1, 2, 2)
        ]
    )
    change = purges.purge_rows(source, "employee_deductions", ids=spark.range(2, 9))
    assert collect_sorted_tuples(change.result) == [(2, "PURGED")]
    assert change.applied_to(source)["employee_deductions"].count() == 1
    with pytest.raises(ValueError, match="either"):
        purges.purge_rows(source, "employee_deductions")


def test_null_national_ids_violate_uniqueness_only_when_nulls_are_not_distinct(
    make_dataset,
):
    source = make_dataset(employees=[{"employee_code": "a"}, {"employee_code": "b"}])
    assert integrity.find_unique_key_violations(source).isEmpty()
    violations_df = integrity.find_unique_key_violations(source, nulls_distinct=False)
    assert collect_sorted_tuples(violations_df) == [
        ("national_id", 1, 1, 2),
        ("national_id", 2, 1, 2),
    ]


def test_provisions_tenants_with_custom_departments_and_job_titles(make_dataset):
    source = make_dataset(companies=[{"company_id": 70}, {"company_id": -3}])
    created_df = definitions.provision_tenants(
        source, ["O'Hare desk"], {"Clerk": 100}
    ).result
    assert collect_sorted_tuples(created_df) == [
        (100, "department", -3, "O'Hare desk", None),
        (101, "job_title", -3, "Clerk", 100),
        (110, "department", 70, "O'Hare desk", None),
        (111, "job_title", 70, "Clerk", 100),
    ]
    with pytest.raises(ValueError, match="block"):
        definitions.provision_tenants(source, list("abcde"))


def test_build_feed_rejects_arguments_unsupported_by_request_type(spark):
    with pytest.raises(ValueError, match="takes no argument slab_id"):
        build_feed(spark.range(1).toDF("slab_id"), "delete_payroll")
