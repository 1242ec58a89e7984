"""Jobs that report on employees, payrolls and costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagemill.change import Change
from wagemill.operators import reports, rollups
from wagemill.plans.runner import apply_requests
from wagemill.sources.dataset import Dataset, Publication, publish
from wagemill.sources.documents import export_documents
from wagemill.sources.scratch import fresh_folder


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a roster for each employee report request in the feed, numbered in name order."""
    dataset = Dataset(spark, data_dir)
    return reports.build_requested_rosters(dataset, dataset.feed)


def company_roster(
    spark: SparkSession,
    data_dir: str,
    company_id: int,
    department_id: int | None = None,
    job_title_id: int | None = None,
) -> DataFrame:
    """Return a company's employees in name order, with optional department and title filters."""
    return reports.company_roster(
        Dataset(spark, data_dir), company_id, department_id, job_title_id
    )


def monthly_payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payrolls for each tenant-month requested in the feed."""
    dataset = Dataset(spark, data_dir)
    return reports.get_requested_payrolls(dataset, dataset.feed)


def company_payrolls(
    spark: SparkSession,
    data_dir: str,
    company_id: int,
    year: int,
    month: int,
    employee_id: int | None = None,
) -> DataFrame:
    """Return a company's payrolls for one month, optionally filtered by employee."""
    return reports.get_company_payrolls(
        Dataset(spark, data_dir), company_id, year, month, employee_id
    )


def payroll_register(
    spark: SparkSession, data_dir: str, payroll_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return stored payrolls with employee name, period label, amounts and status, sorted by id."""
    return reports.payroll_register(Dataset(spark, data_dir), payroll_ids)


def audit_trail(
    spark: SparkSession,
    data_dir: str,
    payroll_ids: Sequence[int] | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Return the audit log for all payrolls or the given ones, sorted by log id or timestamp."""
    return reports.audit_trail(Dataset(spark, data_dir), payroll_ids, by_time)


def employee_pay_items(
    spark: SparkSession,
    data_dir: str,
    employee_ids: Sequence[int],
    year: int,
    month: int,
    meal_type_id: int,
    bonus_type_id: int,
) -> DataFrame:
    """Return a month's meal, bonus, other allowance and deduction totals for given employees."""
    dataset = Dataset(spark, data_dir)
    return reports.get_employee_pay_items(
        dataset, employee_ids, year, month, meal_type_id, bonus_type_id
    )


def pay_item_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's monthly meal, bonus, other allowance and deduction totals."""
    return reports.pay_item_breakdown(Dataset(spark, data_dir))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance rows per employee and logs per payroll to verify auto-generated records."""
    return reports.activity_counts(Dataset(spark, data_dir))


def payroll_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each tenant's monthly and yearly totals into the ``payroll_rollup`` table."""
    dataset = Dataset(spark, data_dir)
    change = Change(replaced={rollups.ROLLUP_TABLE: rollups.payroll_rollup(dataset)})
    return publish(change, dataset, out_dir, "payroll_rollup")[rollups.ROLLUP_TABLE]


def payroll_rollup_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``monthly_totals`` table with the feed's amendments and deletions.

    The result is published in the ``refreshed`` subfolder. If the dataset lacks the table, it is
    first built in the ``starting`` subfolder. Return the affected tenant-months.
    """
    dataset = Dataset(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "rollup_refresh")
    if rollups.MONTHLY_IDS_TABLE not in dataset:
        baseline = Publication(dataset, f"{out_dir}/starting", "monthly_totals")
        dataset = baseline.finished or baseline.publish(rollups.monthly_totals(dataset))
    refresh = rollups.refresh_monthly_totals
    return apply_requests(refresh, spark, dataset.folder, f"{out_dir}/refreshed")


def payslip_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per stored payroll, with its allowance and deduction lines."""
    payslips = reports.payslips(Dataset(spark, data_dir))
    return export_documents(payslips, out_dir or fresh_folder(spark, "payslips"))


def year_to_date_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's monthly and year-to-date gross, tax and net."""
    return reports.year_to_date_earnings(Dataset(spark, data_dir))


def department_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly gross pay, worked days and overtime per tenant and department."""
    return rollups.department_costs(Dataset(spark, data_dir))


def deduction_remittance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the withheld amounts to remit per tenant, deduction type and month."""
    return rollups.deduction_remittance(Dataset(spark, data_dir))


def headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees under contract, joiners and leavers per tenant and month."""
    return rollups.headcount_movement(Dataset(spark, data_dir))
