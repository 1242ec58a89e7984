"""SQL expressions for pay periods and TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

# True for months 1 to 12 of years 1 to 9999; false otherwise, including for nulls.
VALID_PERIOD = (
    "coalesce(period_year BETWEEN 1 AND 9999 AND period_month BETWEEN 1 AND 12, false)"
)

# Month index: consecutive months differ by one, even across years. Null for an invalid period.
MONTH_NUMBER = f"if({VALID_PERIOD}, period_year * 12 + period_month - 1, NULL)"

# Sentinel for open-ended ranges, greater than the month number of any timestamp.
MAX_MONTH_NUMBER = 2**30

# 00:00 on the 15th of a valid period: the posting date for pay items.
MID_MONTH = f"if({VALID_PERIOD}, make_timestamp_ntz(period_year, period_month, 15, 0, 0, 0), NULL)"

# Display label for a period, without zero padding, e.g. 3/2024.
PERIOD_LABEL = "concat(period_month, '/', period_year)"


def to_month_number(timestamp: str) -> str:
    """Convert ``timestamp`` to the month number of its calendar month."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def timestamp_to_period(timestamp: str) -> tuple[str, str]:
    """Extract ``period_year`` and ``period_month`` from ``timestamp``."""
    return f"year({timestamp}) AS period_year", f"month({timestamp}) AS period_month"


def month_number_to_period(month_number: str) -> tuple[str, str]:
    """Convert a month number to ``period_year`` and ``period_month``."""
    return (
        f"int(floor({month_number} / 12)) AS period_year",
        f"pmod({month_number}, 12) + 1 AS period_month",
    )


def is_in_month(timestamp: str, year: int, month: int) -> str:
    """Test whether ``timestamp`` is in a month, using a range to allow Parquet predicate pushdown."""
    month_start = resolve_as_of(datetime(year, month, 1))
    return f"{timestamp} >= {month_start} AND {timestamp} < {month_start} + INTERVAL 1 MONTH"


def first_effective_month(effective_date: str) -> str:
    """Compute the number of the first month a rate applies to.

    The rate must be effective by 00:00 on the last day of that month.
    """
    is_after_cutoff = (
        f"{effective_date} > CAST(last_day({effective_date}) AS timestamp_ntz)"
    )
    return f"({to_month_number(effective_date)} + int({is_after_cutoff}))"


def truncate_to_seconds(timestamp: str) -> str:
    """Truncate ``timestamp`` to whole seconds."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def resolve_as_of(as_of: datetime | None) -> str:
    """Return ``as_of`` or the current UTC time as a literal, so task retries see the same value."""
    timestamp = as_of or datetime.now(timezone.utc)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
