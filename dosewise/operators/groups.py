"""Group-eligibility filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def eligible_keys(df: DataFrame, key: str, distinct_of: str, more_than: int) -> DataFrame:
    """Non-NULL keys whose rows hold more than ``more_than`` distinct non-NULL ``distinct_of`` values."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(distinct_of).alias("distinct_count"))
        .filter(F.col("distinct_count") > more_than)
    )


def keep_groups(df: DataFrame, key: str, distinct_of: str, more_than: int = 1) -> DataFrame:
    """Rows whose ``key`` is eligible in :func:`eligible_keys`; a NULL key never is.

    A left-semi join: the key set has one row per distinct key, and adaptive
    execution broadcasts it when its measured size is small.
    """
    keys = eligible_keys(df, key, distinct_of, more_than).select(key)
    return df.join(keys, on=key, how="left_semi")
