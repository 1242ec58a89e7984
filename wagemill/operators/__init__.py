"""Payroll business logic: functions that take DataFrames and return a DataFrame or ``Change``."""
