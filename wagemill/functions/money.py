"""Exact decimal arithmetic. Spark's decimal casts round half away from zero, as payroll requires."""

from __future__ import annotations

# Spark silently reduces the scale once a result's precision exceeds 38 digits. These types are
# narrow enough for amount * rate, and the net pay derived from it, to stay exact.
EXACT_AMOUNT_TYPE = "decimal(22,6)"
RATE_SUM_TYPE = "decimal(12,4)"
STORED_AMOUNT_TYPE = "decimal(15,2)"
TOTAL_AMOUNT_TYPE = "decimal(25,2)"

# Fraction of gross pay withheld. Multiplying by 0.01 keeps the scale; dividing would not.
WITHHOLDING_RATE = "(tax_rate * 0.01 + statutory_rate)"


def total(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` over the rows matching ``where``, rounded to cents; 0 if no rows match."""
    filtered_amount = amount if where is None else f"if({where}, {amount}, NULL)"
    return f"CAST(coalesce(sum({filtered_amount}), 0) AS {TOTAL_AMOUNT_TYPE})"


def to_half_cents(amount: str) -> str:
    """Encode ``amount`` as an integer that preserves comparisons with whole-cent amounts.

    Whole cents map to even numbers, and values between two cents map to the odd number in between.
    """
    return f"CAST(floor({amount} * 100) + ceil({amount} * 100) AS bigint)"
