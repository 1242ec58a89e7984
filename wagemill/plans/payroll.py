"""Jobs that compute pay and report on its components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import (
    gross_to_net,
    ledgers,
    pay_run,
    salaries,
    take_home,
    tax_reports,
)
from wagemill.plans.runner import apply_requests, apply_to_tables
from wagemill.sources.dataset import Dataset


def payroll_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute gross-to-net pay for every requested employee-month.

    For each paid request, also record attendance, post the pay items, and store the payroll with an
    audit log entry. Return each request's outcome and amounts.
    """
    return apply_requests(pay_run.run_payroll, spark, data_dir, out_dir, strict)


def payroll_month_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Close each tenant-month atomically and return its outcome and totals.

    The ``register``, ``audit_trail`` and ``pay_items`` reports for the new payrolls are published
    with the tables.
    """
    return apply_requests(pay_run.close_months, spark, data_dir, out_dir, strict)


def payroll_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Recompute stored payrolls, replacing each one together with its logs and pay items."""
    return apply_requests(pay_run.rerun_payrolls, spark, data_dir, out_dir, strict)


def payroll_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill ``computed_payrolls`` from the ledgers for all months with attendance."""
    return apply_to_tables(pay_run.backfill, spark, data_dir, out_dir)


def payslip_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payroll request's pay breakdown, from base salary to net."""
    dataset = Dataset(spark, data_dir)
    return gross_to_net.compute_payslip_breakdown(dataset, dataset.feed)


def back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's back pay by recalculating stored payrolls under current terms."""
    return pay_run.back_pay(Dataset(spark, data_dir))


def contract_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's monthly salary from their job title and active contract."""
    return salaries.contract_salaries(Dataset(spark, data_dir))


def ledger_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum taxable allowances, untaxed allowances and deductions per employee and month."""
    return ledgers.ledger_month_totals(Dataset(spark, data_dir))


def income_tax_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tenant or global tax slab for each stored gross and apply its flat rate."""
    return tax_reports.income_tax(Dataset(spark, data_dir))


def statutory_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant-month's statutory rate and the contribution due on its gross pay."""
    return tax_reports.statutory_contributions(Dataset(spark, data_dir))


def statutory_rates_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective rates per tenant-month and the excess added by superseded versions."""
    return tax_reports.get_effective_rates(Dataset(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview per tenant how the pending slabs and rates would change the tax on salaries."""
    dataset = Dataset(spark, data_dir)
    return tax_reports.rule_change_impact(dataset, dataset.feed)


def tax_cliff_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payrolls just above a slab boundary, where a lower gross would yield a higher net."""
    return take_home.tax_cliff_losses(Dataset(spark, data_dir))


def net_to_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum gross that yields each target net pay under the tenant's tax rules."""
    dataset = Dataset(spark, data_dir)
    return take_home.net_to_gross(dataset, dataset.feed)
