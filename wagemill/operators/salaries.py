"""Employee-to-company lookups and monthly salary calculation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagemill.functions.logic import first_matching_label
from wagemill.functions.money import EXACT_AMOUNT_TYPE
from wagemill.operators.definitions import get_definitions
from wagemill.operators.requests import reject_unless_in
from wagemill.relational.keyed import first_per_key
from wagemill.schema import CONTRACTS, EMPLOYEES, Tables

CONTRACT_TERMS = ("salary_multiplier", "additional_fixed_salary")

# The job title's base salary times the contract's multiplier, plus its fixed salary. Not rounded.
CONTRACT_SALARY = f"""
    CAST(base_salary * salary_multiplier + coalesce(additional_fixed_salary, 0) AS {EXACT_AMOUNT_TYPE})
    AS contract_salary"""


def staff(tables: Tables, *columns: str) -> DataFrame:
    """Select ``employee_id``, ``company_id`` and any additional ``columns`` for every employee."""
    return tables[EMPLOYEES.name].selectExpr(
        "employee_id", "fk_company_id AS company_id", *columns
    )


def reject_unknown_employees(tables: Tables, requests: DataFrame) -> DataFrame:
    """Reject requests whose employee does not exist in the requesting company."""
    return reject_unless_in(requests, staff(tables), "UNKNOWN_EMPLOYEE")


def with_base_salary(tables: Tables, employees: DataFrame) -> DataFrame:
    """Add the ``base_salary`` of each row's ``fk_job_title_id``; null if the title is missing."""
    job_titles = get_definitions(
        tables, "job_title", "fk_job_title_id", "min_base_salary AS base_salary"
    )
    return employees.join(job_titles, "fk_job_title_id", "left")


def get_effective_contracts(tables: Tables) -> DataFrame:
    """Return the contract that sets each employee's pay: the active one with the lowest id."""
    active_contracts = tables[CONTRACTS.name].filter("is_active = 1")
    return first_per_key(
        active_contracts,
        ["fk_employee_id AS employee_id"],
        "contract_id",
        *CONTRACT_TERMS,
    )


def compute_salaries(tables: Tables) -> DataFrame:
    """Return each employee's ``base_salary``, ``contract_id`` and ``contract_salary``, if known."""
    return (
        with_base_salary(tables, staff(tables, "fk_job_title_id"))
        .join(get_effective_contracts(tables), "employee_id", "left")
        .selectExpr(
            "employee_id", "company_id", "base_salary", "contract_id", CONTRACT_SALARY
        )
    )


def contract_salaries(tables: Tables) -> DataFrame:
    """Return the ``compute_salaries`` result with an ``outcome`` that explains missing salaries."""
    reasons = {
        "NO_ACTIVE_CONTRACT": "contract_id IS NULL",
        "NO_SALARY": "contract_salary IS NULL",
    }
    return compute_salaries(tables).selectExpr(
        "*", f"{first_matching_label(reasons, 'OK')} AS outcome"
    )
