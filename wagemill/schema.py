"""Payroll dataset schemas: columns, length limits, defaults, keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(15, 2)
FRACTION = DecimalType(5, 4)
PERCENT = DecimalType(5, 2)
DAYS = DecimalType(4, 1)
HOURS = DecimalType(5, 1)

# Sentinel default value that resolves to the row's load timestamp.
NOW = "now"

DEFINITION_KINDS = (
    "user",
    "department",
    "job_title",
    "allowance_type",
    "deduction_type",
)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``limit`` is the maximum number of characters or digits, and ``default`` is used when the column
    is missing. In the definitions table, a column with a ``kind`` is null for all other kinds.
    """

    name: str
    type: DataType
    limit: int | None = None
    required: bool = False
    default: int | str | None = None
    kind: str | None = None

    @property
    def sql_type(self) -> str:
        return self.type.simpleString()


@dataclass(frozen=True)
class ForeignKey:
    """A column referencing ``parent`` by id only. For definitions, ``kind`` must also match."""

    column: str
    parent: str
    kind: str | None = None

    @property
    def parent_id(self) -> str:
        return STORED_TABLES[self.parent].id


FOREIGN_KEYS = {
    fk.column: fk
    for fk in (
        ForeignKey("fk_company_id", "companies"),
        ForeignKey("fk_employee_id", "employees"),
        ForeignKey("fk_user_id", "tenant_definitions", "user"),
        ForeignKey("fk_department_id", "tenant_definitions", "department"),
        ForeignKey("fk_job_title_id", "tenant_definitions", "job_title"),
        ForeignKey("fk_allowance_type_id", "tenant_definitions", "allowance_type"),
        ForeignKey("fk_deduction_type_id", "tenant_definitions", "deduction_type"),
    )
}


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the id column.

    Rows with the same ``business_key`` represent the same entity. The id is unique unless
    ``holds_copies`` is set: those tables have at-least-once delivery and may contain duplicates.
    ``first_id`` is the starting value for generated ids when the table is empty.
    """

    name: str
    fields: tuple[Field, ...]
    business_key: tuple[str, ...]
    holds_copies: bool = False
    first_id: int = 1

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def links(self) -> list[ForeignKey]:
        return [
            FOREIGN_KEYS[column] for column in self.columns if column in FOREIGN_KEYS
        ]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _ids(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, ID, required=True) for name in names)


COMPANIES = Table(
    "companies",
    (
        *_ids("company_id"),
        Field("company_name", TEXT, 150, required=True),
        Field("tax_office", TEXT, 100),
        Field("tax_number", TEXT, 20),
        Field("contact_person", TEXT, 100),
        Field("contact_phone", TEXT, 20),
        Field("contact_email", TEXT, 100),
        Field("address", TEXT, 500),
    ),
    business_key=("tax_number",),
)

DEFINITIONS = Table(
    "tenant_definitions",
    (
        *_ids("definition_id"),
        Field("kind", TEXT, required=True),
        *_ids("fk_company_id"),
        Field("entry_name", TEXT, 100, required=True),
        Field("min_base_salary", MONEY, kind="job_title"),
        Field("is_taxable", INT, 1, default=1, kind="allowance_type"),
        Field("password_hash", TEXT, 255, kind="user"),
        Field("email", TEXT, 100, kind="user"),
        Field("user_role", TEXT, 30, kind="user"),
    ),
    business_key=("kind", "fk_company_id", "entry_name"),
    first_id=100,
)

SLABS = Table(
    "tax_slabs",
    (
        *_ids("slab_id"),
        Field("fk_company_id", ID),
        Field("min_income", MONEY, required=True),
        Field("max_income", MONEY),
        Field("tax_rate", PERCENT, required=True),
    ),
    business_key=("fk_company_id", "min_income", "max_income"),
)

RATES = Table(
    "statutory_parameters",
    (
        *_ids("param_id"),
        Field("fk_company_id", ID),
        Field("param_name", TEXT, 100, required=True),
        Field("rate", FRACTION, required=True),
        Field("effective_date", TIME, required=True),
    ),
    business_key=("fk_company_id", "param_name", "effective_date"),
)

EMPLOYEES = Table(
    "employees",
    (
        *_ids("employee_id", "fk_company_id", "fk_department_id", "fk_job_title_id"),
        Field("employee_code", TEXT, 30),
        Field("national_id", TEXT, 11),
        Field("first_name", TEXT, 50, required=True),
        Field("last_name", TEXT, 50, required=True),
        Field("birth_date", TIME),
        Field("marital_status", TEXT, 20),
        Field("children_count", INT, 2, default=0),
        Field("hire_date", TIME, required=True),
    ),
    business_key=("fk_company_id", "national_id"),
)

CONTRACTS = Table(
    "employee_contracts",
    (
        *_ids("contract_id", "fk_employee_id", "fk_company_id"),
        Field("salary_multiplier", FRACTION, default=1),
        Field("additional_fixed_salary", MONEY, default=0),
        Field("contract_start_date", TIME, required=True),
        Field("contract_end_date", TIME),
        Field("is_active", INT, 1, default=1),
    ),
    business_key=("fk_employee_id", "contract_start_date"),
)

ATTENDANCE = Table(
    "attendance_records",
    (
        *_ids("attendance_id", "fk_employee_id", "fk_company_id"),
        Field("record_month", INT, 2, required=True),
        Field("record_year", INT, 4, required=True),
        Field("worked_days", DAYS, default=0),
        Field("overtime_hours", HOURS, default=0),
    ),
    business_key=("fk_employee_id", "record_year", "record_month"),
    first_id=10000,
)

ALLOWANCES = Table(
    "employee_allowances",
    (
        *_ids(
            "emp_allowance_id",
            "fk_employee_id",
            "fk_company_id",
            "fk_allowance_type_id",
        ),
        Field("amount", MONEY, required=True),
        Field("payment_date", TIME, required=True),
    ),
    business_key=("fk_employee_id", "fk_allowance_type_id", "payment_date"),
    holds_copies=True,
    first_id=8001,
)

DEDUCTIONS = Table(
    "employee_deductions",
    (
        *_ids(
            "emp_deduction_id",
            "fk_employee_id",
            "fk_company_id",
            "fk_deduction_type_id",
        ),
        Field("amount", MONEY, required=True),
        Field("deduction_date", TIME, required=True),
    ),
    business_key=("fk_employee_id", "fk_deduction_type_id", "deduction_date"),
    holds_copies=True,
    first_id=9001,
)

PAYROLLS = Table(
    "payroll_summary",
    (
        *_ids("payroll_id", "fk_employee_id", "fk_company_id"),
        Field("period_month", INT, 2, required=True),
        Field("period_year", INT, 4, required=True),
        Field("gross_salary", MONEY, required=True),
        Field("net_salary", MONEY, required=True),
        Field("total_tax", MONEY, required=True),
        Field("payment_status", TEXT, 30),
        Field("payment_date", TIME),
    ),
    business_key=("fk_employee_id", "period_year", "period_month"),
)

LOGS = Table(
    "payroll_logs",
    (
        *_ids("log_id", "fk_payroll_id", "fk_company_id"),
        Field("fk_user_id", ID),
        Field("action_type", TEXT, 50, required=True),
        Field("action_timestamp", TIME, default=NOW),
    ),
    business_key=("fk_payroll_id", "fk_user_id", "action_type", "action_timestamp"),
    holds_copies=True,
    first_id=1000,
)

# Foreign keys only reference tables in earlier levels. Logs are retained after their payroll is
# deleted, so fk_payroll_id is deliberately not a foreign key.
DEPENDENCY_LEVELS = (
    (COMPANIES,),
    (DEFINITIONS, SLABS, RATES),
    (EMPLOYEES, LOGS),
    (CONTRACTS, ATTENDANCE, ALLOWANCES, DEDUCTIONS, PAYROLLS),
)
STORED_TABLES = {table.name: table for level in DEPENDENCY_LEVELS for table in level}
PARENT_TABLES = (COMPANIES, DEFINITIONS, EMPLOYEES)
EMPLOYEE_CHILD_TABLES = DEPENDENCY_LEVELS[-1]

# Composite keys that must be unique within a table. Keys containing a null never conflict.
UNIQUE_CONSTRAINTS = {
    "national_id": (EMPLOYEES, ("fk_company_id", "national_id")),
    "employee_code": (EMPLOYEES, ("fk_company_id", "employee_code")),
    "attendance_period": (ATTENDANCE, ATTENDANCE.business_key),
    "payroll_period": (PAYROLLS, PAYROLLS.business_key),
}

PERIOD = ("period_year", "period_month")
PAY_COLUMNS = ("gross_salary", "total_tax", "net_salary")
TOTAL_COLUMNS = ("gross_total", "tax_total", "net_total")
