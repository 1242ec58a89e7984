"""Schema of the tenant request feed, and the arguments of each request type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import DataType, DecimalType

from wagemill.schema import (
    ALLOWANCES,
    ATTENDANCE,
    COMPANIES,
    CONTRACTS,
    DAYS,
    DEFINITIONS,
    EMPLOYEES,
    PAY_COLUMNS,
    HOURS,
    ID,
    INT,
    MONEY,
    PAYROLLS,
    PERIOD,
    RATES,
    SLABS,
    TEXT,
    TIME,
    Field,
    Table,
)


def _argument_fields(data_type: DataType, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name in names)


# Numeric types are wider here than in the stored tables, so that out-of-range values can be
# ingested and then rejected.
REQUESTS = Table(
    "tenant_requests",
    (
        Field("request_seq", ID, required=True),
        Field("requested_at", TIME, required=True),
        Field("request_type", TEXT, required=True),
        *_argument_fields(
            ID, "company_id", "employee_id", "department_id", "job_title_id"
        ),
        *_argument_fields(
            ID, "definition_id", "contract_id", "attendance_id", "emp_allowance_id"
        ),
        *_argument_fields(ID, "payroll_id", "slab_id", "param_id"),
        *_argument_fields(ID, "meal_type_id", "bonus_type_id", "deduction_type_id"),
        *_argument_fields(TEXT, "entry_name", "email", "user_role", "national_id"),
        *_argument_fields(TEXT, "first_name", "last_name", "payment_status"),
        *_argument_fields(INT, "period_month", "period_year", "is_taxable"),
        *_argument_fields(TIME, "effective_date"),
        *_argument_fields(
            DecimalType(18, 4), "min_base_salary", "additional_fixed_salary"
        ),
        *_argument_fields(
            DecimalType(18, 4), "gross_salary", "net_salary", "total_tax"
        ),
        *_argument_fields(DecimalType(18, 4), "min_income", "max_income"),
        *_argument_fields(DecimalType(12, 6), "salary_multiplier", "tax_rate", "rate"),
        *_argument_fields(DAYS, "worked_days"),
        *_argument_fields(HOURS, "overtime_hours"),
        *_argument_fields(MONEY, "meal_amount", "bonus_amount", "deduction_amount"),
    ),
    business_key=("request_seq",),
    holds_copies=True,
)

LOGIN_NAME = replace(DEFINITIONS.field("entry_name"), limit=50)


@dataclass(frozen=True)
class RequestType:
    """A type of request against ``table``.

    For an add request, the first ``required`` argument is the id of the new row. Each argument
    maps to the column of the same name (prefixed with ``fk_`` for a foreign key) unless
    ``targets`` overrides it. An update or delete looks up its row by the ``match`` arguments and
    fails with ``error_code`` if no row matches.
    """

    name: str
    table: Table
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    match: tuple[str, ...] = ()
    error_code: int | None = None
    targets: Mapping[str, Field] = field(default_factory=dict)
    kind: str | None = None

    @property
    def arguments(self) -> tuple[str, ...]:
        return (*self.match, *self.required, *self.optional)

    def target(self, argument: str) -> Field:
        """Return the table column that ``argument`` is written to or matched against."""
        if argument in self.targets:
            return self.targets[argument]
        return self.table.field(
            argument if argument in self.table.columns else f"fk_{argument}"
        )


def _build_add_definition_type(kind: str, *optional: str) -> RequestType:
    required = ("definition_id", "company_id", "entry_name")
    targets = {"entry_name": LOGIN_NAME} if kind == "user" else {}
    return RequestType(
        f"add_{kind}", DEFINITIONS, required, optional, targets=targets, kind=kind
    )


_EMPLOYEE = ("employee_id", "company_id")

ADD_TYPES = (
    RequestType(
        "add_company",
        COMPANIES,
        required=("company_id", "entry_name"),
        optional=("email",),
        targets={
            "entry_name": COMPANIES.field("company_name"),
            "email": COMPANIES.field("contact_email"),
        },
    ),
    _build_add_definition_type("department"),
    _build_add_definition_type("job_title", "min_base_salary"),
    _build_add_definition_type("user", "email", "user_role"),
    _build_add_definition_type("allowance_type", "is_taxable"),
    _build_add_definition_type("deduction_type"),
    RequestType(
        "add_tax_slab",
        SLABS,
        required=("slab_id", "min_income", "tax_rate"),
        optional=("max_income", "company_id"),
    ),
    RequestType(
        "add_statutory_parameter",
        RATES,
        required=("param_id", "entry_name", "rate", "effective_date"),
        optional=("company_id",),
        targets={"entry_name": RATES.field("param_name")},
    ),
    RequestType(
        "add_employee",
        EMPLOYEES,
        required=(
            *_EMPLOYEE,
            "department_id",
            "job_title_id",
            "first_name",
            "last_name",
        ),
        optional=("national_id",),
    ),
    RequestType(
        "add_contract",
        CONTRACTS,
        required=("contract_id", *_EMPLOYEE),
        optional=("salary_multiplier",),
    ),
    RequestType(
        "add_payroll",
        PAYROLLS,
        required=("payroll_id", *_EMPLOYEE, *PERIOD, *PAY_COLUMNS),
        optional=("payment_status",),
    ),
)

# Updates and deletes scoped to the requesting tenant, with the service's error codes.
SCOPED_TYPES = (
    RequestType(
        "update_employee_job",
        EMPLOYEES,
        match=_EMPLOYEE,
        optional=("department_id", "job_title_id"),
        error_code=-20001,
    ),
    RequestType(
        "update_contract_salary",
        CONTRACTS,
        match=_EMPLOYEE,
        optional=("salary_multiplier", "additional_fixed_salary"),
        error_code=-20002,
    ),
    RequestType(
        "update_attendance",
        ATTENDANCE,
        match=("attendance_id", *_EMPLOYEE),
        optional=("worked_days", "overtime_hours"),
        error_code=-20003,
    ),
    RequestType("delete_employee", EMPLOYEES, match=_EMPLOYEE, error_code=-20004),
    RequestType(
        "delete_allowance",
        ALLOWANCES,
        match=("emp_allowance_id", "company_id"),
        error_code=-20005,
    ),
    RequestType(
        "delete_payroll",
        PAYROLLS,
        match=("payroll_id", "company_id"),
        error_code=-20006,
    ),
)

_OTHER_TYPES = (
    RequestType(
        "run_payroll",
        PAYROLLS,
        optional=(
            *("payroll_id", *_EMPLOYEE, *PERIOD, "worked_days", "overtime_hours"),
            *("meal_amount", "bonus_amount", "deduction_amount"),
            *("meal_type_id", "bonus_type_id", "deduction_type_id"),
        ),
    ),
    RequestType(
        "amend_payroll",
        PAYROLLS,
        match=("payroll_id",),
        optional=("company_id", *PAY_COLUMNS, "payment_status"),
    ),
    RequestType(
        "purge_payroll", PAYROLLS, match=("payroll_id",), optional=("company_id",)
    ),
    RequestType(
        "get_employee_report",
        EMPLOYEES,
        match=("company_id",),
        optional=("department_id", "job_title_id"),
    ),
    RequestType(
        "get_monthly_payroll",
        PAYROLLS,
        match=("company_id", *PERIOD),
        optional=("employee_id",),
    ),
)

REQUEST_TYPES = {
    request_type.name: request_type
    for request_type in (*ADD_TYPES, *SCOPED_TYPES, *_OTHER_TYPES)
}
