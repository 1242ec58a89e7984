"""SQL expressions for formatting, normalizing and validating names and identifiers."""

from __future__ import annotations

# First and last name joined by a single space, without trimming.
FULL_NAME = "concat_ws(' ', first_name, last_name) AS full_name"

# Exactly eleven ASCII digits; unlike $, \z rejects a trailing newline.
VALID_NATIONAL_ID = r"national_id RLIKE r'\A[0-9]{11}\z'"


def normalize_text(text: str) -> str:
    """Trim and lowercase ``text``, independently of the system locale."""
    return f"(lower(trim({text}) COLLATE UNICODE) COLLATE UTF8_BINARY)"


def empty_as_null(text: str) -> str:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return f"if({text} = '', NULL, {text})"
