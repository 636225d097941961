"""Alerts for silent sites over a stream that stops and restarts between portions."""

from __future__ import annotations

import datetime as dt

from dosewise.streaming.records import StreamPaths
from dosewise.streaming.silence import site_silences, start_site_silences

START = dt.datetime(2021, 1, 1, 12)


def day(n, seconds=0):
    return START + dt.timedelta(days=n, seconds=seconds)


def test_alerts_open_once_and_close(spark, tmp_path):
    paths, folder = StreamPaths.under(str(tmp_path), "silence"), str(tmp_path / "arrivals")
    # made-up receipts: site 1 keeps sending, 2 pauses for exactly 14 days and then longer, 3 never returns
    portions = [
        [(1, day(0)), (2, day(0)), (3, day(0)), (1, day(7)), (2, day(14)), (1, day(14))],
        [(1, day(14)), (1, day(28, 1))],
        [(1, day(28, 1)), (2, day(40)), (2, day(40)), (1, day(41)), (4, day(41))],
    ]
    seen = []
    for rows in portions:
        spark.createDataFrame(rows, "site_id long, received_at timestamp_ntz").write.mode("append").parquet(folder)
        stream = spark.readStream.schema("site_id long, received_at timestamp_ntz").parquet(folder)
        start_site_silences(stream, paths, available_now=True).awaitTermination()
        seen.append(sorted((r.site_id, r.last_received_at, r.resumed_at) for r in site_silences(spark, paths).collect()))
    # site 1 itself was silent for a second more than 14 days
    assert (2, day(14), None) in seen[1] and (3, day(0), None) in seen[1]
    assert seen[2] == [(1, day(14), day(28, 1)), (2, day(14), day(40)), (3, day(0), None)]
    events = spark.read.parquet(paths.output)
    assert events.count() == events.distinct().count() == 5
