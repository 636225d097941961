"""Streaming alerts for vaccination sites that stop sending records.

The state of a site is the receipt time of its last record and whether an alert
is open. A timer on event time raises the alert as soon as the receipt time of
all sites together has passed the site's limit, so also for sites that never send
again; the next record closes it. The alert and its closing are separate rows of
an append-only table, and :func:`site_silences` folds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dosewise.streaming.records import StreamPaths, start_writer

SILENT_DAYS = 14
EPOCH = "timestamp_ntz'1970-01-01'"
EVENTS_DDL = "site_id long, last long, resumed long"


def silence_events(records: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """Openings and closings of silences: ``site_id``, ``last_received_at``, ``resumed_at`` (NULL for an opening).

    ``records`` is a stream in order of ``received_at``; equal times may come in any
    order and in different micro-batches. Time is kept to the millisecond.
    """
    limit = days * 86_400_000_000

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, silent = state.get if state.exists else (None, False)
        if state.hasTimedOut:
            state.update((last, True))
            yield pd.DataFrame({"site_id": [key[0]], "last": [last], "resumed": pd.array([None], "Int64")})
            return
        times = [np.unique(frame["moment"].to_numpy()) for frame in frames]
        times = np.unique(np.concatenate([*times, [] if last is None else [last]]).astype(np.int64))
        gaps = np.flatnonzero(np.diff(times) > limit)
        before, after = times[gaps], times[gaps + 1]
        opened = before[before != last] if silent else before
        state.update((int(times[-1]), False))
        state.setTimeoutTimestamp((int(times[-1]) + limit) // 1000)
        resumed = pd.array([None] * len(opened) + after.tolist(), "Int64")
        yield pd.DataFrame({"site_id": key[0], "last": np.concatenate([opened, before]), "resumed": resumed})

    # receipt times as micros of their own clock, whatever the session's time zone
    moments = records.select("site_id", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, received_at)").alias("moment"))
    # rows up to the watermark are left out, so it stays just behind the latest receipt
    moments = moments.withColumn("at", F.timestamp_micros("moment")).withWatermark("at", "1 millisecond")
    events = moments.groupBy("site_id").applyInPandasWithState(
        follow, EVENTS_DDL, "last long, silent boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    back = {name: F.expr(f"timestampadd(MICROSECOND, {name}, {EPOCH})") for name in ("last", "resumed")}
    return events.select("site_id", back["last"].alias("last_received_at"), back["resumed"].alias("resumed_at"))


def start_site_silences(records: DataFrame, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Write the events of silences as they happen; a restart goes on without losing or repeating one."""
    events = silence_events(records).writeStream.format("parquet").option("path", paths.output)
    return start_writer(events, paths, available_now)


def site_silences(spark: SparkSession, paths: StreamPaths, days: int = SILENT_DAYS) -> DataFrame:
    """One row for each silence: when it began, and when the site reported again (NULL while it is silent)."""
    events = spark.read.parquet(paths.output)
    silences = events.groupBy("site_id", "last_received_at").agg(F.max("resumed_at").alias("resumed_at"))
    since = F.col("last_received_at") + F.expr(f"interval {days} days")
    return silences.select("site_id", "last_received_at", since.alias("silent_since"), "resumed_at")


# Expected-result SQL (standard SQL, as DuckDB runs it).
SITE_SILENCE_ALERTS_SQL = f"""
WITH sent AS (SELECT DISTINCT site_id, received_at FROM administrations), next AS (
  SELECT site_id, received_at AS last_received_at, received_at + INTERVAL {SILENT_DAYS} DAY AS silent_since,
         LEAD(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS resumed_at
  FROM sent
)
SELECT * FROM next WHERE COALESCE(resumed_at, (SELECT MAX(received_at) FROM sent)) > silent_since
"""
