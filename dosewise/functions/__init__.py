"""Column expressions shared by the reports; all are built-in Spark expressions."""

from dosewise.functions.expressions import (
    calendar_date,
    geo_zone,
    lag_days,
    month_start,
    record_doses,
    sum_long,
    week_start,
)

__all__ = [
    "calendar_date",
    "geo_zone",
    "lag_days",
    "month_start",
    "record_doses",
    "sum_long",
    "week_start",
]
