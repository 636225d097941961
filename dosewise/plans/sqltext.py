"""Helpers for rendering SQL text from Python values."""

from __future__ import annotations

from collections.abc import Iterable


def spark_string(value: str) -> str:
    """A Spark SQL string literal (backslash escapes)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def standard_string(value: str) -> str:
    """A standard SQL string literal (doubled quotes)."""
    return "'" + value.replace("'", "''") + "'"


def spark_list(values: Iterable[str]) -> str:
    return ", ".join(spark_string(v) for v in values)


def standard_list(values: Iterable[str]) -> str:
    return ", ".join(standard_string(v) for v in values)
