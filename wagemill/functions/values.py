"""SQL expressions that validate, cast and default values according to the table schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from wagemill.functions.periods import resolve_as_of
from wagemill.schema import INT, NOW, TEXT, Field, Table


def exceeds_field_limit(value: str, field: Field) -> str:
    """Test whether ``value`` is too long or too large for ``field``. False for nulls."""
    if field.type == TEXT:
        within_limit = (
            "true" if field.limit is None else f"length({value}) <= {field.limit}"
        )
    elif field.type == INT and field.limit is not None:
        within_limit = f"{value} > -{10**field.limit} AND {value} < {10**field.limit}"
    else:
        within_limit = f"try_cast({value} AS {field.sql_type}) IS NOT NULL"
    return f"({value} IS NOT NULL AND NOT ({within_limit}))"


def cast_to_field(value: str, field: Field) -> str:
    """Cast ``value`` to the type of ``field``, rounding to the column's scale."""
    return f"CAST({value} AS {field.sql_type})"


def default_value_expr(field: Field, as_of: datetime | None = None) -> str:
    """Return the default value expression for an omitted column."""
    if field.default is None:
        return "NULL"
    value = resolve_as_of(as_of) if field.default == NOW else str(field.default)
    return value if field.kind is None else f"if(kind = '{field.kind}', {value}, NULL)"


def build_row_exprs(
    table: Table, values: Mapping[str, str], as_of: datetime | None = None
) -> list[str]:
    """Build a typed expression for each column of ``table``, from ``values`` or the column default."""
    return [
        f"{cast_to_field(values.get(field.name) or default_value_expr(field, as_of), field)} AS {field.name}"
        for field in table.fields
    ]


def identity_mapping(*columns: str) -> dict[str, str]:
    """Map each column name to itself, to pass columns through ``build_row_exprs``."""
    return {column: column for column in columns}
