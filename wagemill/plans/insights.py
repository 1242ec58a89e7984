"""Cross-tenant analytics jobs: entity resolution, pay distributions and predictive models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagemill.models import amendments, anomalies, cost_forecast, pay_equity
from wagemill.operators import people, rollups
from wagemill.sources.dataset import Dataset


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee records that refer to the same person, across tenants and name changes."""
    return people.person_clusters(Dataset(spark, data_dir))


def pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate gross pay percentiles by year, per tenant and across all tenants."""
    return rollups.pay_percentiles(Dataset(spark, data_dir))


def distinct_people_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of people paid per month, per year and overall."""
    return people.distinct_people_paid(Dataset(spark, data_dir))


def payroll_cost_forecast(
    spark: SparkSession, data_dir: str, held_out: bool = True
) -> DataFrame:
    """Forecast each tenant's gross payroll.

    Backtests on the latest month if ``held_out`` is true; otherwise forecasts the next month.
    """
    return cost_forecast.forecast_costs(Dataset(spark, data_dir), held_out)


def amendment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each payroll in the latest month will be amended."""
    return amendments.amendment_risk(Dataset(spark, data_dir))


def pay_equity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress contract salary multipliers on tenure, age, children and marital status."""
    return pay_equity.fit_multipliers(Dataset(spark, data_dir))


def payslip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payslips against prior months or peers to detect data entry errors and fraud."""
    return anomalies.compute_anomaly_scores(Dataset(spark, data_dir))
