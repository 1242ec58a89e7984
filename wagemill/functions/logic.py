"""SQL expression builders for combining predicates and assigning labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_null(*columns: str) -> str:
    return any_of(f"{column} IS NULL" for column in columns)


def is_in(column: str, labels: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, labels))})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {label!r}" for label, condition in conditions.items()
    )
    return f"CASE {branches} {'' if otherwise is None else f'ELSE {otherwise!r}'} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array expression containing the labels of all true conditions."""
    labels = ", ".join(
        f"if({condition}, {label!r}, NULL)" for label, condition in conditions.items()
    )
    return f"CAST(array_compact(array({labels})) AS array<string>)"


def map_values(column: str, mapping: Mapping[str | int, str | int]) -> str:
    """Build a CASE expression that looks up ``column`` in ``mapping``. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return f"CASE {column} {branches} END"
