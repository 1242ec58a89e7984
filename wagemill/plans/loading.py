"""Ingestion and export jobs for migrated datasets, partitions, extracts, dumps and inserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wagemill.change import Change
from wagemill.operators import attendance, audit, definitions, entry, ledgers, loading
from wagemill.operators.control_totals import compute_control_totals
from wagemill.operators.extracts import split_by_tenant
from wagemill.plans.runner import RESULT, apply_requests, apply_to_tables
from wagemill.schema import EMPLOYEES, STORED_TABLES
from wagemill.sources.dataset import Dataset, Publication, publish
from wagemill.sources.declared import read_all_checked, read_checked
from wagemill.sources.extracts import write_extracts
from wagemill.sources.files import Location
from wagemill.sources.layout import MONTHLY_TABLES, cluster_rows
from wagemill.sources.periods import Period
from wagemill.sources.text_dump import read_text_dump


def dataset_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load a migrated dataset and publish a snapshot without orphaned rows or exact duplicates.

    Rows with foreign key violations are published separately as ``quarantined_TABLE``. Returns the
    read, duplicate, quarantined and published row counts for each table.
    """
    dataset = Dataset(spark, data_dir)
    tables = read_all_checked(dataset, as_of)
    change = loading.quarantine_orphans(tables)
    snapshot = publish(change, dataset, out_dir, "dataset_load")
    return loading.build_load_summary(tables, change.reports, snapshot)


def dataset_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the dataset into a self-contained version, sorted for reads by month and company.

    Earlier versions can then be deleted, which also purges the erased rows they still contain.
    """
    return apply_to_tables(loading.compact, spark, data_dir, out_dir)


def publish_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition attendance, ledgers, payrolls and logs by month and return control totals.

    Subsequent changes write only the affected partitions.
    """
    dataset = Dataset(spark, data_dir)
    clustered_tables = {
        name: cluster_rows(STORED_TABLES[name], dataset[name])
        for name in MONTHLY_TABLES
    }
    return compute_control_totals(
        publish(Change(replaced=clustered_tables), dataset, out_dir, "publish_by_month")
    )


def read_period_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Read one month of a fact table, or its undated rows, without scanning other partitions."""
    return Period(Dataset(spark, data_dir), table, year, month).rows()


def period_replace(
    spark: SparkSession,
    data_dir: str,
    table: str,
    year: int | None = None,
    month: int | None = None,
    rows_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite one month of a fact table with the Parquet data in ``rows_dir``.

    If ``rows_dir`` is omitted, the month's rows are deleted.
    """
    paths = [] if rows_dir is None else [rows_dir]
    replacement_df = read_checked(spark, STORED_TABLES[table], paths)
    change, base_dataset = Period(
        Dataset(spark, data_dir), table, year, month
    ).replaced_by(replacement_df)
    input_fingerprint = [
        table,
        year,
        month,
        *paths,
        *(Location(spark, path).stamps() for path in paths),
    ]
    published = publish(
        change, base_dataset, out_dir, "period_replace", period=input_fingerprint
    )
    return Period(published, table, year, month).rows()


def tenant_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    company_id: int | None = None,
) -> DataFrame:
    """Export a self-contained extract for each tenant and return row counts by tenant and table.

    Each extract can be read as a dataset at ``tenant=ID`` under the ``extracts`` report. Extracts
    from the same export share files, so pass ``company_id`` to export a single tenant to a
    directory that can be delivered on its own. Rows that reference anything outside their tenant's
    extract are published separately as ``withheld_TABLE``.
    """
    dataset = Dataset(spark, data_dir)
    publication = Publication(dataset, out_dir, "tenant_export", company_id=company_id)
    if publication.finished is not None:
        return publication.finished.report(RESULT)
    extracts, extracts_dir = (
        split_by_tenant(dataset, company_id),
        f"{publication.attempt}/extracts",
    )
    output_path = (
        extracts_dir if company_id is None else f"{extracts_dir}/tenant={company_id:d}"
    )
    extracts = extracts._replace(
        exported=write_extracts(spark, extracts.exported, output_path)
    )
    reports = {f"withheld_{name}": df for name, df in extracts.withheld.items()}
    change = Change(reports={**reports, RESULT: extracts.counts()})
    return publication.publish(change, extracts=extracts_dir).report(RESULT)


def text_import(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str,
    table: str = EMPLOYEES.name,
    out_dir: str | None = None,
    as_of: datetime | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Replace one table by a delimited text dump, quarantining the rows that cannot be stored."""
    table_spec = STORED_TABLES[table]
    input_fingerprint = [dump_dir, table, delimiter, Location(spark, dump_dir).stamps()]
    raw_df = read_text_dump(spark, dump_dir, table_spec, sep=delimiter)
    change = loading.conform_rows(raw_df, table_spec, as_of)
    return publish(
        change, Dataset(spark, data_dir), out_dir, "text_import", dump=input_fingerprint
    )[table]


def entry_load(
    spark: SparkSession,
    data_dir: str,
    request_types: Sequence[str],
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply add requests of the given types, such as ``add_user``, in a single batch."""
    return apply_requests(
        entry.enter, spark, data_dir, out_dir, strict, names=request_types
    )


def tenant_onboarding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert companies, departments, job titles, users, employees and contracts in a single batch.

    A request may depend on an earlier one. New employees get an empty attendance record. Returns
    the outcome of each request.
    """
    return apply_requests(entry.onboard_tenants, spark, data_dir, out_dir, strict)


def pay_rules_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load tax slabs, statutory rates and pay item types, so rule updates need no code changes."""
    return apply_requests(entry.load_pay_rules, spark, data_dir, out_dir, strict)


def hire_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Add employees to existing tenants, generating codes and enforcing unique national ids."""
    return apply_requests(entry.hire_employees, spark, data_dir, out_dir, strict)


def add_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert new active contracts for existing employees."""
    return apply_requests(entry.add_contracts, spark, data_dir, out_dir, strict)


def add_payrolls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert externally computed payrolls, one per employee-month, each with an audit log entry."""
    return apply_requests(entry.add_payrolls, spark, data_dir, out_dir, strict)


def provision_tenants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    departments: Sequence[str] = definitions.STANDARD_DEPARTMENTS,
    job_titles: Mapping[str, int | Decimal] = definitions.STANDARD_JOB_TITLES,
) -> DataFrame:
    """Seed each tenant with the standard departments and job titles, using id blocks of ten."""
    options = {"departments": departments, "job_titles": job_titles}
    return apply_to_tables(
        definitions.provision_tenants, spark, data_dir, out_dir, **options
    )


def post_allowances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Post each payroll request's meal and bonus allowances and return the new ledger rows."""
    return apply_requests(ledgers.post_allowances, spark, data_dir, out_dir, strict)


def post_deductions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Post each payroll request's deduction, if positive, and return the new ledger rows."""
    return apply_requests(ledgers.post_deductions, spark, data_dir, out_dir, strict)


def open_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty attendance record for each new hire, in the month of the hire request."""
    return apply_requests(attendance.open_attendance, spark, data_dir, out_dir)


def audit_payroll_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an audit log entry for each payroll insert, update or delete in the request feed."""
    return apply_requests(audit.audit_payroll_changes, spark, data_dir, out_dir)
