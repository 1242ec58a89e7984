"""Monthly control totals for reconciling a copy of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.money import total
from wagemill.relational.keyed import summarize, union_all
from wagemill.schema import ALLOWANCES, DEDUCTIONS, PAYROLLS, STORED_TABLES, Tables
from wagemill.sources.layout import MONTHLY_TABLES, month_partition_expr

_AMOUNT_COLUMNS = {
    ALLOWANCES.name: "amount",
    DEDUCTIONS.name: "amount",
    PAYROLLS.name: "net_salary",
}


def compute_control_totals(tables: Tables) -> DataFrame:
    """Return row, id and tenant counts and total amount per table and month (null if undated)."""
    table_totals = []
    for name in MONTHLY_TABLES:
        monthly_totals = summarize(
            tables[name],
            [f"nullif({month_partition_expr(name)}, 0) AS month"],
            "count(*) AS row_count",
            f"count(DISTINCT {STORED_TABLES[name].id}) AS distinct_ids",
            "count(DISTINCT fk_company_id) AS tenants",
            *(
                [f"{total(_AMOUNT_COLUMNS[name])} AS amount_total"]
                if name in _AMOUNT_COLUMNS
                else []
            ),
        )
        period_exprs = (
            "int(month DIV 100) AS period_year",
            "month % 100 AS period_month",
        )
        table_totals.append(
            monthly_totals.selectExpr(
                f"'{name}' AS table_name", *period_exprs, "* EXCEPT (month)"
            )
        )
    return union_all(table_totals)
