"""Per-tenant reference data: departments, job titles, pay item types and users."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wagemill.change import Change
from wagemill.functions.values import identity_mapping, build_row_exprs
from wagemill.operators.ids import with_new_ids
from wagemill.schema import COMPANIES, DEFINITIONS, MONEY, Tables

# Defaults for a new tenant: departments, and job titles with their monthly base salary.
STANDARD_DEPARTMENTS = ("Engineering", "Human Resources", "Sales")
STANDARD_JOB_TITLES = {
    "Senior Software Engineer": 120000,
    "Junior Software Engineer": 60000,
    "HR Manager": 85000,
    "HR Specialist": 45000,
    "Sales Director": 100000,
    "Sales Representative": 40000,
}
ID_BLOCK_SIZE = 10


def get_definitions(
    tables: Tables, kind: str, id_alias: str, *columns: str
) -> DataFrame:
    """Return the definitions of one kind across all tenants, with ``id_alias`` as the join key."""
    definitions = tables[DEFINITIONS.name].filter(f"kind = '{kind}'")
    return definitions.selectExpr(f"definition_id AS {id_alias}", *columns)


def provision_tenants(
    tables: Tables,
    departments: Sequence[str] = STANDARD_DEPARTMENTS,
    job_titles: Mapping[str, int | Decimal] = STANDARD_JOB_TITLES,
    id_block: int = ID_BLOCK_SIZE,
) -> Change:
    """Seed every company with the given departments and job titles, using one id block each."""
    entries = [("department", name, None) for name in departments]
    entries += [("job_title", name, salary) for name, salary in job_titles.items()]
    if not 0 < len(entries) <= id_block:
        raise ValueError(
            f"a block holds 1 to {id_block} definitions, not {len(entries)}"
        )
    template = array(
        *(
            struct(
                lit(offset).alias("place"),
                lit(kind).alias("kind"),
                lit(name).alias("entry_name"),
                lit(salary).cast(MONEY).alias("min_base_salary"),
            )
            for offset, (kind, name, salary) in enumerate(entries)
        )
    )
    tenants = tables[COMPANIES.name].select(col("company_id").alias("fk_company_id"))
    tenant_blocks = with_new_ids(
        tenants, tables, DEFINITIONS, ["fk_company_id"], step=id_block
    )
    new_definitions = tenant_blocks.select("*", inline(template)).selectExpr(
        "definition_id + place AS definition_id",
        "kind",
        "fk_company_id",
        "entry_name",
        "min_base_salary",
    )
    rows = new_definitions.selectExpr(
        *build_row_exprs(DEFINITIONS, identity_mapping(*new_definitions.columns))
    )
    return Change(result=new_definitions, appended={DEFINITIONS.name: rows})
