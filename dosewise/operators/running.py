"""Running totals that stay distributed when one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_threshold_crossings(
    events: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    threshold: float,
    start: DataFrame | None = None,
) -> DataFrame:
    """Per key, the first event (in ``order``) at which the running total of ``value`` reaches ``threshold``.

    The running total starts at ``start._start`` for keys listed in ``start``
    (0 otherwise). Returns ``key`` columns, ``_crossing`` (a struct of the
    ``order`` columns of the crossing event, NULL if none) and ``_total`` (the
    key's start plus all its values).

    A plain window partitioned by key would put a hot key's rows in one task.
    Instead the events are range-partitioned on (key, order), so a hot key is
    spread over consecutive ranges; running totals are taken inside each
    range, each range's total becomes an offset for the later ranges of the
    same key (one small row per key and range), and the offsets are added
    back. Values may be negative: the first crossing is found row by row, not
    from range totals. The ranged rows are checkpointed so their range ids
    stay fixed if a task is retried.
    """
    key = list(key)
    order = list(order)
    ranged = (
        events.repartitionByRange(*[F.col(c) for c in key + order])
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy(*key, "_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy(*key, "_range").agg(F.sum(value).alias("_range_total"))
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_range_total").over(before), F.lit(0)))
    if start is None:
        starts = totals.select(*key).distinct().withColumn("_start", F.lit(0).cast("bigint"))
    else:
        starts = start.select(*key, F.coalesce(F.col("_start"), F.lit(0)).cast("bigint").alias("_start"))
    placed = local.join(offsets.select(*key, "_range", "_offset"), key + ["_range"]).join(starts, key, "left")
    running = F.coalesce(F.col("_start"), F.lit(0)) + F.col("_offset") + F.col("_local")
    crossing = F.when(running >= threshold, F.struct(*order))
    return placed.groupBy(*key).agg(
        F.min(crossing).alias("_crossing"),
        (F.first(F.coalesce(F.col("_start"), F.lit(0))) + F.sum(value)).alias("_total"),
    )
