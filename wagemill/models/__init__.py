"""Statistical models over the payroll tables, with feature engineering and training in Spark."""
