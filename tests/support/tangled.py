"""Generate a small random dataset with frequent key collisions. All data is synthetic.

IDs are drawn from small ranges so that most keys collide and most rows are referenced by several
requests. Values fall on the boundaries of tax slabs, months and column limits.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support.data import fill_defaults
from wagemill.request_types import REQUEST_TYPES
from wagemill.schema import DEFINITION_KINDS

MAX_AMOUNT = "9999999999999.99"
NAMES = [
    "Ada",
    "ada ",
    "ADA",
    "İpek",
    "ipek",
    "ΟΔΟΣ",
    "οδος",
    'O"Neil, \\',
    "a\r\nb",
    " ",
    "𝒜" * 50,
]
NATIONAL_IDS = [f"0000000000{digit}" for digit in range(10)] + [
    "00000000001\n",
    "123",
    "",
    None,
]
BOUNDARY_AMOUNTS = [-500, 0, 1000, "1000.01", 1001, 2000, 2001, 3500, 5000, 9000]
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 11, 15),
    datetime(2023, 12, 31),
    datetime(2023, 12, 31, 0, 0, 0, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 31, 2, 30, 0, 500000),
    datetime(1969, 12, 31, 23, 59, 59, 900000),
]
PERIODS = [(2023, 11), (2023, 12), *((2024, month) for month in range(1, 9))]
EDGE_CASE_PERIODS = [
    (2023, 13),
    (2024, 0),
    (0, 5),
    (9999, 12),
    (1, 1),
    (10000, 1),
    (2024, -100),
]
REQUEST_TYPE_WEIGHTS = {
    "run_payroll": 12,
    "add_payroll": 5,
    "add_employee": 4,
    "add_contract": 3,
    "amend_payroll": 2,
}

COMPANIES = 4
DEFINITIONS = 40
EMPLOYEES = 40
PAYROLLS = 90


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, chance: float = 0.04):
        return self.choice(edge_cases) if self.random() < chance else default

    def definition(self, kind: str) -> int:
        valid_id = 5 * self.randrange(DEFINITIONS // 5) + DEFINITION_KINDS.index(kind)
        return self.mostly(
            valid_id, valid_id + 1, valid_id + DEFINITIONS, valid_id + DEFINITIONS
        )

    def company_of(self, row_id: int, chance: float = 0.02) -> int:
        return self.mostly(row_id % COMPANIES, *range(COMPANIES + 3), chance=chance)

    def owner(self, row_id: int) -> dict:
        employee_id = row_id % (EMPLOYEES + COMPANIES)
        return {
            "fk_employee_id": employee_id,
            "fk_company_id": self.company_of(employee_id),
        }

    def amount(self):
        default = self.choice(
            [0, -40, "0.50", 300, "999.99", *BOUNDARY_AMOUNTS, self.randrange(9000)]
        )
        return self.mostly(default, MAX_AMOUNT, f"-{MAX_AMOUNT}", chance=0.02)

    def period(self, prefix: str = "period") -> dict:
        year, month = self.mostly(self.choice(PERIODS), *EDGE_CASE_PERIODS)
        return {f"{prefix}_year": year, f"{prefix}_month": month}

    def time_worked(self) -> dict:
        days = self.choice([0, 20, "31.5", -1, None])
        hours = self.choice([0, "7.5", -2, None])
        return {"worked_days": days, "overtime_hours": hours}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def company(self, row_id: int) -> dict:
        tax_number = self.choice(["1", "1", "", None])
        tax_office = self.choice(["North", "South", None])
        return {
            "company_id": row_id,
            "tax_number": tax_number,
            "tax_office": tax_office,
        }

    def entry(self, row_id: int) -> dict:
        kind = self.mostly(DEFINITION_KINDS[row_id % 5], "unheard_of")
        salary = self.mostly(
            self.choice([1000, "1999.99", 3333]), None, MAX_AMOUNT, chance=0.1
        )
        return {
            "definition_id": row_id,
            "kind": kind,
            "fk_company_id": self.company_of(row_id),
            "entry_name": self.choice(NAMES[:2]),
            "min_base_salary": salary if kind == "job_title" else None,
            "is_taxable": (
                self.choice([0, 0, 1, 1, 5, None]) if kind == "allowance_type" else None
            ),
        }

    def employee(self, row_id: int) -> dict:
        return {
            "employee_id": row_id,
            "fk_company_id": self.company_of(row_id),
            "fk_department_id": self.definition("department"),
            "fk_job_title_id": self.definition("job_title"),
            "employee_code": self.choice(
                [f"EMP{row_id}", f"EMP{row_id + 12}", "EMP41", "", None]
            ),
            "national_id": self.choice([*NATIONAL_IDS, *[f"1{row_id:010d}"] * 10]),
            "first_name": self.mostly(self.choice(NAMES), "", "n" * 51),
            "last_name": self.choice(NAMES[:3]),
            "birth_date": self.choice(
                [datetime(1980, 1, 1), BOUNDARY_TIMESTAMPS[-1], None]
            ),
            "marital_status": self.choice(["married", " Married ", "single", "", None]),
            "children_count": self.choice([0, 1, 3, None]),
            "hire_date": self.choice(BOUNDARY_TIMESTAMPS),
        }

    def contract(self, row_id: int) -> dict:
        return {
            "contract_id": row_id,
            **self.owner(row_id),
            "salary_multiplier": self.mostly(
                self.choice([1, "1.0005", "1.3333"]), None, -1
            ),
            "additional_fixed_salary": self.choice([0, "0.01", 700, None]),
            "contract_start_date": self.choice(BOUNDARY_TIMESTAMPS),
            "contract_end_date": self.choice([*BOUNDARY_TIMESTAMPS, None, None]),
            "is_active": self.choice([1, 1, 1, 1, 1, 0, 5, None]),
        }

    def slab(self, index: int) -> dict:
        return {
            "slab_id": 2 * index,
            "fk_company_id": self.choice([0, 0, 1, 2, 9, None, None]),
            "min_income": self.choice(BOUNDARY_AMOUNTS),
            "max_income": self.choice([*BOUNDARY_AMOUNTS[2:], None, MAX_AMOUNT]),
            "tax_rate": self.choice([0, 15, "20.25", 35, -5, 100, 140]),
        }

    def rate(self, row_id: int) -> dict:
        return {
            "param_id": row_id,
            "fk_company_id": self.choice([0, 0, 1, 9, None]),
            "param_name": self.choice(NAMES[:3]),
            "rate": self.choice(["0.0100", "0.0725", "-0.0100"]),
            "effective_date": self.choice(BOUNDARY_TIMESTAMPS),
        }

    def attendance(self, row_id: int) -> dict:
        period = self.period("record")
        return {
            "attendance_id": row_id,
            **self.owner(row_id),
            **period,
            **self.time_worked(),
        }

    def pay_item(self, row_id: int, item_type: str, date_column: str) -> dict:
        return {
            f"emp_{item_type}_id": row_id,
            **self.owner(row_id),
            f"fk_{item_type}_type_id": self.definition(f"{item_type}_type")
            % self.choice([10, 100]),
            "amount": self.amount(),
            date_column: self.choice(BOUNDARY_TIMESTAMPS[:5]),
        }

    def payroll(self, row_id: int) -> dict:
        pay_amounts = {
            name: self.amount() for name in ("gross_salary", "net_salary", "total_tax")
        }
        status = self.choice(["PAID", "paid ", None])
        return {
            "payroll_id": row_id,
            **self.owner(row_id),
            **self.period(),
            **pay_amounts,
            "payment_status": status,
        }

    def log(self, row_id: int) -> dict:
        payroll_id = self.choice(
            [1, 2, self.randrange(PAYROLLS + 20), self.randrange(PAYROLLS + 20)]
        )
        offset = timedelta(
            minutes=15 * self.randrange(60), microseconds=self.choice([0, 0, 1])
        )
        return {
            "log_id": row_id,
            "fk_payroll_id": payroll_id,
            "fk_company_id": self.company_of(payroll_id, chance=0.2),
            "fk_user_id": self.choice([None, None, self.definition("user")]),
            "action_type": self.choice(
                ["INSERT", "UPDATE a", "UPDATE a", "update", "DELETE b"]
            ),
            "action_timestamp": self.mostly(datetime(2024, 3, 30, 20) + offset, None),
        }

    def request(self, index: int) -> dict:
        type_names = list(REQUEST_TYPES)
        (request_type,) = self.choices(
            type_names, [REQUEST_TYPE_WEIGHTS.get(name, 1) for name in type_names]
        )
        row_id = self.randrange(2 * PAYROLLS)
        targets_own_row = (
            request_type in ("update_attendance", "delete_allowance")
            or self.random() < 0.3
        )
        employee_id = row_id % (EMPLOYEES + (1 if targets_own_row else 4) * COMPANIES)
        amount_columns = (
            "min_base_salary",
            "additional_fixed_salary",
            "gross_salary",
            "net_salary",
            "total_tax",
        )
        arguments = {
            "company_id": self.company_of(
                employee_id, chance=0.8 if request_type == "add_company" else 0.08
            ),
            "employee_id": employee_id,
            "department_id": self.definition("department"),
            "job_title_id": self.definition("job_title"),
            "definition_id": self.definition(REQUEST_TYPES[request_type].kind or "user")
            + self.choice([0, 40, 40]),
            "contract_id": self.randrange(60, 130),
            "attendance_id": row_id,
            "emp_allowance_id": self.choice([row_id, row_id + 176]),
            "payroll_id": self.mostly(row_id, 5_000_000_000, 1),
            "slab_id": self.randrange(-10, 40),
            "param_id": self.randrange(30),
            "meal_type_id": self.definition("allowance_type"),
            "bonus_type_id": self.definition("allowance_type"),
            "deduction_type_id": self.definition("deduction_type"),
            "entry_name": self.mostly(
                self.choice(NAMES), "", "n" * 51, "n" * 101, "n" * 151, chance=0.2
            ),
            "email": self.mostly("someone@example.com", "", "e" * 101),
            "user_role": self.mostly("Admin", "r" * 31),
            "national_id": self.mostly(self.choice(NATIONAL_IDS), "1" * 12),
            "first_name": self.mostly(self.choice(NAMES), "", "n" * 51),
            "last_name": self.choice(NAMES),
            "payment_status": self.mostly(
                self.choice(["PENDING", "", " ", None]), "s" * 31
            ),
            "is_taxable": self.choice([0, 1, -9, 10, None]),
            "effective_date": self.choice(BOUNDARY_TIMESTAMPS),
            **{
                column: self.mostly(self.amount(), "10.005", "9999999999999.995")
                for column in amount_columns
            },
            "min_income": self.mostly(self.choice(BOUNDARY_AMOUNTS), "999.995"),
            "max_income": self.choice([*BOUNDARY_AMOUNTS[2:], None]),
            "salary_multiplier": self.choice(
                [1, "1.23455", "1.5", "0.9", "9.99994", "9.99995"]
            ),
            "tax_rate": self.choice([10, "17.125", 42, "999.995"]),
            "rate": self.choice(["0.00125", "-0.02", "0.03", 10]),
            **{
                f"{item}_amount": self.amount()
                for item in ("meal", "bonus", "deduction")
            },
            **self.period(),
            **self.time_worked(),
        }
        payload = {
            column: self.mostly(value, None, chance=0.02)
            for column, value in arguments.items()
        }
        if request_type.startswith("get_"):
            filters = enumerate(REQUEST_TYPES[request_type].optional)
            payload.update(
                {column: None for bit, column in filters if index >> bit & 1}
            )
        header = {
            "request_seq": 3 * index - 50,
            "requested_at": self.choice(BOUNDARY_TIMESTAMPS),
            "request_type": request_type,
        }
        return {**header, **payload}

    def rerun(self, index: int, payroll: dict) -> dict:
        payroll_keys = {
            column: payroll[column]
            for column in ("payroll_id", "period_year", "period_month")
        }
        employee_keys = {
            "employee_id": payroll["fk_employee_id"],
            "company_id": payroll["fk_company_id"],
        }
        type_ids = {
            "meal_type_id": 3,
            "bonus_type_id": self.choice([3, 8]),
            "deduction_type_id": 4,
        }
        return {
            **self.request(index),
            "request_type": "run_payroll",
            **payroll_keys,
            **employee_keys,
            **type_ids,
        }


def generate_edge_case_tables(
    seed: int, num_requests: int = 900
) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    payrolls = [generator.payroll(i) for i in range(PAYROLLS)]
    requests = [
        (
            generator.request(i)
            if i % 20
            else generator.rerun(i, generator.choice(payrolls))
        )
        for i in range(num_requests)
    ]
    allowances = [
        generator.pay_item(i, "allowance", "payment_date") for i in range(200)
    ]
    deductions = [
        generator.pay_item(i, "deduction", "deduction_date") for i in range(150)
    ]
    tables = {
        "companies": [generator.company(i) for i in range(COMPANIES + 1)],
        "tenant_definitions": [generator.entry(i) for i in range(DEFINITIONS)],
        "employees": [generator.employee(i) for i in range(EMPLOYEES)],
        "employee_contracts": [generator.contract(i) for i in range(90)],
        "tax_slabs": [generator.slab(i) for i in range(24)],
        "statutory_parameters": [generator.rate(i) for i in range(16)],
        "attendance_records": [generator.attendance(i) for i in range(132)],
        "employee_allowances": generator.with_copies(allowances),
        "employee_deductions": generator.with_copies(deductions),
        "payroll_summary": payrolls,
        "payroll_logs": generator.with_copies([generator.log(i) for i in range(300)]),
        "tenant_requests": generator.with_copies(requests),
    }
    return {name: fill_defaults(name, rows) for name, rows in tables.items()}


def generate_overlapping_slabs(seed: int) -> list[dict]:
    """Generate more overlapping slabs (one tenant's and global) than a single join would compare."""
    rng = random.Random(seed)
    return [
        {
            "fk_company_id": rng.choice([0, 0, None]),
            "min_income": (min_income := rng.randrange(-100, 9000)),
            "max_income": min_income + rng.choice([-1, 0, 40, 300, 2000]),
            "tax_rate": rng.randrange(60),
        }
        for _ in range(150)
    ]
