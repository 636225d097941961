"""Column expressions: zone labels, dose totals, reporting lags and calendar buckets.

Everything here returns a ``Column`` made of built-in functions, so it runs
inside whole-stage code generation and never calls into Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosewise.schema import DEFAULT_ZONE, DOSE_COLUMNS, ZONE_OF_REGION_NAME


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def categorize(
    value: str | Column,
    mapping: Mapping[str, Sequence[str]],
    default: str | None,
) -> Column:
    """Label ``value`` with the first mapping key whose list contains it.

    Membership is exact and case-sensitive; anything unlisted, NULL included,
    gets ``default``.
    """
    value = _col(value)
    expr = None
    for label, members in mapping.items():
        cond = value.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def geo_zone(region_name: str | Column = "region_name") -> Column:
    """Geographic zone of a region name, with the default zone for anything unlisted."""
    return categorize(region_name, ZONE_OF_REGION_NAME, DEFAULT_ZONE)


def record_doses(columns: Sequence[str] = DOSE_COLUMNS) -> Column:
    """All doses of a record: the listed dose columns as 64-bit integers, NULL as 0."""
    total = None
    for name in columns:
        term = F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint"))
        total = term if total is None else total + term
    return total


def sum_long(c: str | Column) -> Column:
    """64-bit sum that treats NULL as 0 and gives 0 for an empty group."""
    return F.coalesce(F.sum(_col(c).cast("bigint")), F.lit(0).cast("bigint"))


def calendar_date(ts: str | Column) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(ts))


def lag_days(date: str | Column = "administration_date", ts: str | Column = "received_at") -> Column:
    """Whole days from an administration date to the calendar day a record was received."""
    return F.datediff(calendar_date(ts), _col(date))


def month_start(date: str | Column = "administration_date") -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def week_start(date: str | Column = "administration_date") -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(date), "week")
