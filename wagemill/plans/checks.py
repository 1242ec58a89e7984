"""Read-only data quality checks for a dataset and its pending requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import duplicates, integrity, links, reconciliation
from wagemill.sources.dataset import Dataset


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys across stored tables and pending inserts."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_primary_key_violations(dataset, dataset.feed)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows for every declared foreign key."""
    return links.find_orphans(Dataset(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate national id, employee code or employee-month."""
    return integrity.find_unique_key_violations(Dataset(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in pending inserts."""
    return integrity.find_missing_values(Dataset(spark, data_dir).feed)


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed length or precision limits in pending inserts and updates."""
    return integrity.find_oversized_values(Dataset(spark, data_dir).feed)


def check_delete_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate parent rows that cannot be deleted because child rows reference them."""
    return duplicates.find_duplicates_with_children(Dataset(spark, data_dir))


def check_tenant_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a parent row owned by another tenant."""
    return links.find_cross_tenant_links(Dataset(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that violate their column's domain constraint."""
    return integrity.find_domain_violations(Dataset(spark, data_dir))


def check_functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the expected functional dependencies hold."""
    return integrity.check_all_dependencies(Dataset(spark, data_dir))


def check_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who do not have exactly one active contract."""
    return integrity.find_active_contract_violations(Dataset(spark, data_dir))


def check_tax_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping, inverted and missing income ranges in each tax schedule."""
    return integrity.find_tax_slab_violations(Dataset(spark, data_dir))


def check_audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payrolls whose audit log is inconsistent with the payroll table."""
    return reconciliation.find_audit_gaps(Dataset(spark, data_dir))


def reconcile_payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payrolls whose net pay does not reconcile with gross, tax and the month's ledgers."""
    return reconciliation.find_net_discrepancies(Dataset(spark, data_dir))


def missing_payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-months with attendance but no payroll, and payrolls with no attendance."""
    return reconciliation.find_unmatched_months(Dataset(spark, data_dir))


def payroll_contract_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payroll to the contracts in effect for its period to detect gaps and overlaps."""
    return reconciliation.covering_contracts(Dataset(spark, data_dir))


def pay_variance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payrolls whose net pay changed by more than 20% month over month."""
    return reconciliation.find_large_net_changes(Dataset(spark, data_dir))
