"""Slow but easily verified reference that applies requests sequentially to in-memory tables."""

from __future__ import annotations

import calendar
import copy
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import count

from pyspark.sql.types import DecimalType

from wagemill.operators.audit import DELETED, INSERT_ACTION, UPDATE_ACTION
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import (
    ALLOWANCES,
    ATTENDANCE,
    COMPANIES,
    CONTRACTS,
    DEDUCTIONS,
    DEFINITIONS,
    EMPLOYEE_CHILD_TABLES,
    EMPLOYEES,
    PAY_COLUMNS,
    LOGS,
    PAYROLLS,
    RATES,
    SLABS,
    TEXT,
    Field,
    Table,
)


class ValidationError(Exception):
    pass


def require(condition: object, outcome: str) -> None:
    if not condition:
        raise ValidationError(outcome)


def stored(value, field: Field):
    if value is None or not isinstance(field.type, DecimalType):
        return value
    return (
        Decimal(value).quantize(Decimal(1).scaleb(-field.type.scale), ROUND_HALF_UP) + 0
    )


def fits_field_limit(value, field: Field) -> bool:
    if value is not None and isinstance(field.type, DecimalType):
        return abs(stored(value, field)) < 10 ** (
            field.type.precision - field.type.scale
        )
    if value is None or field.limit is None:
        return True
    return len(value if field.type == TEXT else str(abs(value))) <= field.limit


class ReferenceService:
    """In-memory tables with handlers that apply a request or raise ``ValidationError``."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = copy.deepcopy(tables)
        self.outcomes: dict[int, str] = {}
        self._ids = {
            table: count(
                max(
                    (row[table.id] + 1 for row in tables[table.name]),
                    default=table.first_id,
                )
            )
            for table in (ATTENDANCE, ALLOWANCES, DEDUCTIONS, LOGS)
        }
        requests_by_seq = {
            request["request_seq"]: request for request in tables["tenant_requests"]
        }
        with localcontext(prec=60):
            for request_seq, request in sorted(requests_by_seq.items()):
                if not request["request_type"].startswith("get_"):
                    self.outcomes[request_seq] = self._apply(request)

    def _apply(self, request: dict) -> str:
        spec = REQUEST_TYPES[request["request_type"]]
        arguments = {
            name: None if request[name] == "" else request[name]
            for name in spec.arguments
        }
        self.now = request["requested_at"]
        try:
            if spec.name == "run_payroll":
                self.run_payroll(**arguments)
                return "APPLIED"
            required_args = (
                spec.optional if spec.name == "update_employee_job" else spec.required
            )
            require(
                all(arguments[name] is not None for name in required_args),
                "MISSING_VALUE",
            )
            require(
                all(
                    fits_field_limit(value, spec.target(name))
                    for name, value in arguments.items()
                ),
                "TOO_LARGE",
            )
            row = {
                spec.target(name).name: stored(value, spec.target(name))
                for name, value in arguments.items()
            }
            if spec.required and row.get("fk_company_id") is not None:
                require(
                    self.find(COMPANIES, company_id=row["fk_company_id"]),
                    "UNKNOWN_PARENT",
                )
            if hasattr(self, spec.name):
                getattr(self, spec.name)(row)
            else:
                self.add_lasting_row(spec.table, spec.kind, row)
        except ValidationError as error:
            return str(error)
        return "APPLIED"

    def find(self, table: Table, **filters) -> list[dict]:
        if None in filters.values():
            return []
        return [
            row for row in self.tables[table.name] if filters.items() <= row.items()
        ]

    def like(self, table: Table, row: dict, *key_columns: str) -> list[dict]:
        return self.find(table, **{column: row[column] for column in key_columns})

    def insert(self, table: Table, **values) -> None:
        if table in self._ids:
            values[table.id] = next(self._ids[table])
        self.tables[table.name].append(
            {f.name: stored(values.get(f.name), f) for f in table.fields}
        )

    def remove(self, table: Table, **filters) -> None:
        rows = self.tables[table.name]
        self.tables[table.name] = [
            row for row in rows if not filters.items() <= row.items()
        ]

    def overwrite(self, matched_rows: list[dict], updates: dict) -> None:
        require(matched_rows, "NOT_FOUND")
        for target in matched_rows:
            target.update(updates)

    def log(self, payroll: dict, action: str) -> None:
        foreign_keys = {
            "fk_payroll_id": payroll["payroll_id"],
            "fk_company_id": payroll["fk_company_id"],
        }
        self.insert(LOGS, **foreign_keys, action_type=action, action_timestamp=self.now)

    def require_post(self, row: dict) -> None:
        for kind in ("department", "job_title"):
            require(
                self.find(DEFINITIONS, definition_id=row[f"fk_{kind}_id"], kind=kind),
                "UNKNOWN_PARENT",
            )

    def attendance_of(self, employee_keys: dict, year: int, month: int) -> list[dict]:
        key = {
            "fk_employee_id": employee_keys["fk_employee_id"],
            "record_year": year,
            "record_month": month,
        }
        if not self.find(ATTENDANCE, **key):
            self.insert(
                ATTENDANCE, **{**employee_keys, **key}, worked_days=0, overtime_hours=0
            )
        return self.find(ATTENDANCE, **key)

    def add_lasting_row(self, table: Table, kind: str | None, row: dict) -> None:
        require(not self.like(table, row, table.id), "DUPLICATE_ID")
        if kind == "allowance_type" and row["is_taxable"] is None:
            row["is_taxable"] = 1
        self.insert(
            table,
            **row,
            kind=kind,
            password_hash="HASHED_PWD" if kind == "user" else None,
        )

    def add_employee(self, row: dict) -> None:
        row["employee_code"] = f"EMP{row['employee_id']}"
        self.require_post(row)
        require(not self.like(EMPLOYEES, row, "employee_id"), "DUPLICATE_ID")
        for column in ("national_id", "employee_code"):
            require(
                not self.like(EMPLOYEES, row, "fk_company_id", column), "DUPLICATE_KEY"
            )
        self.insert(
            EMPLOYEES,
            **row,
            children_count=0,
            hire_date=self.now.replace(microsecond=0),
        )
        employee_keys = {
            "fk_employee_id": row["employee_id"],
            "fk_company_id": row["fk_company_id"],
        }
        period = {"record_year": self.now.year, "record_month": self.now.month}
        self.insert(
            ATTENDANCE, **employee_keys, **period, worked_days=0, overtime_hours=0
        )

    def add_contract(self, row: dict) -> None:
        require(
            self.find(EMPLOYEES, employee_id=row["fk_employee_id"]), "UNKNOWN_PARENT"
        )
        require(not self.like(CONTRACTS, row, "contract_id"), "DUPLICATE_ID")
        start_date = self.now.replace(microsecond=0)
        self.insert(
            CONTRACTS,
            **row,
            additional_fixed_salary=0,
            is_active=1,
            contract_start_date=start_date,
        )

    def add_payroll(self, row: dict) -> None:
        require(
            self.find(EMPLOYEES, employee_id=row["fk_employee_id"]), "UNKNOWN_PARENT"
        )
        require(
            not self.like(PAYROLLS, row, *PAYROLLS.business_key), "DUPLICATE_PERIOD"
        )
        require(not self.like(PAYROLLS, row, "payroll_id"), "DUPLICATE_ID")
        self.insert(PAYROLLS, **row, payment_date=self.now.replace(microsecond=0))
        self.log(row, INSERT_ACTION)

    def update_employee_job(self, row: dict) -> None:
        self.require_post(row)
        self.overwrite(self.like(EMPLOYEES, row, "employee_id", "fk_company_id"), row)

    def update_contract_salary(self, row: dict) -> None:
        contracts = self.like(CONTRACTS, row, "fk_employee_id", "fk_company_id")
        self.overwrite(
            [contract for contract in contracts if contract["is_active"] == 1], row
        )

    def update_attendance(self, row: dict) -> None:
        self.overwrite(
            self.like(
                ATTENDANCE, row, "attendance_id", "fk_employee_id", "fk_company_id"
            ),
            row,
        )

    def amend_payroll(self, row: dict) -> None:
        payrolls = self.like(PAYROLLS, row, "payroll_id")
        self.overwrite(
            payrolls,
            {c: row[c] for c in (*PAY_COLUMNS, "payment_status") if row[c] is not None},
        )
        self.log(payrolls[0], UPDATE_ACTION)

    def purge_payroll(self, row: dict) -> None:
        payrolls = self.like(PAYROLLS, row, "payroll_id")
        require(payrolls, "NOT_FOUND")
        self.remove(PAYROLLS, payroll_id=row["payroll_id"])
        self.log(payrolls[0], DELETED)

    def delete_payroll(self, row: dict) -> None:
        require(self.find(PAYROLLS, **row), "NOT_FOUND")
        self.remove(
            LOGS, fk_payroll_id=row["payroll_id"], fk_company_id=row["fk_company_id"]
        )
        self.purge_payroll(row)

    def delete_allowance(self, row: dict) -> None:
        require(self.find(ALLOWANCES, **row), "NOT_FOUND")
        self.remove(ALLOWANCES, **row)

    def delete_employee(self, row: dict) -> None:
        require(self.find(EMPLOYEES, **row), "NOT_FOUND")
        employee_filter = {"fk_employee_id": row["employee_id"]}
        company_ids = {
            r["fk_company_id"]
            for table in EMPLOYEE_CHILD_TABLES
            for r in self.find(table, **employee_filter)
        }
        require(company_ids <= {row["fk_company_id"]}, "BLOCKED")
        for payroll in sorted(
            self.find(PAYROLLS, **employee_filter), key=lambda r: r["payroll_id"]
        ):
            self.remove(LOGS, fk_payroll_id=payroll["payroll_id"])
            self.log(payroll, DELETED)
        for table in EMPLOYEE_CHILD_TABLES:
            self.remove(table, **employee_filter)
        self.remove(EMPLOYEES, **row)

    def _gross(self, employee: dict, bonus: Decimal) -> Decimal:
        contracts = self.find(
            CONTRACTS, fk_employee_id=employee["employee_id"], is_active=1
        )
        require(contracts, "NO_ACTIVE_CONTRACT")
        contract = min(contracts, key=lambda r: r["contract_id"])
        titles = self.find(
            DEFINITIONS, definition_id=employee["fk_job_title_id"], kind="job_title"
        )
        base_salary = titles[0]["min_base_salary"] if titles else None
        multiplier = contract["salary_multiplier"]
        require(None not in (base_salary, multiplier), "NO_TAX_SLAB")
        return (
            base_salary * multiplier
            + (contract["additional_fixed_salary"] or 0)
            + bonus
        )

    def _withheld_share(
        self, company_id: int, gross: Decimal, year: int, month: int
    ) -> Decimal:
        def is_applicable(slab: dict) -> bool:
            upper_bound = (
                99999999999 if slab["max_income"] is None else slab["max_income"]
            )
            return (
                slab["fk_company_id"] in (company_id, None)
                and slab["min_income"] <= gross <= upper_bound
            )

        slabs = list(filter(is_applicable, self.tables[SLABS.name]))
        require(slabs, "NO_TAX_SLAB")
        slab = min(slabs, key=lambda r: (r["fk_company_id"] is None, r["slab_id"]))
        cutoff = datetime(year, month, calendar.monthrange(year, month)[1])
        return slab["tax_rate"] / 100 + sum(
            rate["rate"]
            for rate in self.tables[RATES.name]
            if rate["fk_company_id"] in (company_id, None)
            and rate["effective_date"] <= cutoff
        )

    def run_payroll(
        self,
        payroll_id,
        employee_id,
        company_id,
        period_year,
        period_month,
        **arguments,
    ) -> None:
        item_kinds = {
            "meal": "allowance_type",
            "bonus": "allowance_type",
            "deduction": "deduction_type",
        }
        meal, bonus, deduction = (arguments[f"{item}_amount"] for item in item_kinds)
        require(None not in (payroll_id, meal, bonus, deduction), "INVALID")
        require(
            period_year in range(1, 10000) and period_month in range(1, 13), "INVALID"
        )
        for item, kind in item_kinds.items():
            require(
                self.find(
                    DEFINITIONS, definition_id=arguments[f"{item}_type_id"], kind=kind
                ),
                "INVALID",
            )
        employees = self.find(
            EMPLOYEES, employee_id=employee_id, fk_company_id=company_id
        )
        require(employees, "UNKNOWN_EMPLOYEE")

        gross = self._gross(employees[0], bonus)
        tax = gross * self._withheld_share(company_id, gross, period_year, period_month)
        pay_amounts = dict(
            zip(PAY_COLUMNS, (gross, tax, gross - tax - deduction + meal))
        )
        require(
            all(
                fits_field_limit(value, PAYROLLS.field(name))
                for name, value in pay_amounts.items()
            ),
            "TOO_LARGE",
        )

        employee_keys = {"fk_employee_id": employee_id, "fk_company_id": company_id}
        period = {"period_year": period_year, "period_month": period_month}
        self.add_payroll(
            {
                "payroll_id": payroll_id,
                **employee_keys,
                **period,
                **pay_amounts,
                "payment_status": "PAID",
            }
        )
        for record in self.attendance_of(employee_keys, period_year, period_month):
            record.update(
                worked_days=arguments["worked_days"],
                overtime_hours=arguments["overtime_hours"],
            )
        posting_date = datetime(period_year, period_month, 15)
        for item in ("meal", "bonus"):
            posting = {
                "fk_allowance_type_id": arguments[f"{item}_type_id"],
                "amount": arguments[f"{item}_amount"],
            }
            self.insert(
                ALLOWANCES, **employee_keys, **posting, payment_date=posting_date
            )
        if deduction > 0:
            posting = {
                "fk_deduction_type_id": arguments["deduction_type_id"],
                "amount": deduction,
            }
            self.insert(
                DEDUCTIONS, **employee_keys, **posting, deduction_date=posting_date
            )
