"""Multi-tenant payroll on Apache Spark: loads, pay runs, corrections, checks and reports."""

__version__ = "0.1.0"
