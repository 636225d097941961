"""Exactly-once ingestion of export files as they arrive.

Each micro-batch holds whole files (one file per source file). For a batch:

1. files already recorded by an earlier batch are skipped (a restart replays
   only batches whose commit did not finish);
2. files whose lines equal, in number, order and text, those of an earlier
   file (by arrival, then name) are skipped as resent copies - compared
   against earlier batches' stored lines and within the batch;
3. the remaining files are parsed by header name: good lines go to the
   records table, rejected lines with their reason to the quarantine table,
   and their raw lines to the landed-lines table used for later resend checks;
4. last, the files (with ``resend_of`` for copies) are recorded.

Every table is a ledger with one ``batch_id`` partition per micro-batch, and
a batch reads only earlier batches, so a replay rewrites the same partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dosewise.schema import FEED_FIELDS
from dosewise.sources.feeds import file_fingerprints, resend_sources, split_feed
from dosewise.streaming.ledger import read_ledger, write_batch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)
FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("resend_of", T.StringType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in FEED_FIELDS]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


class FeedIngest:
    """The tables of one ingestion: records, quarantine, landed lines and the file register."""

    def __init__(self, root: str):
        self.root = root
        self.records = os.path.join(root, "records")
        self.quarantine = os.path.join(root, "quarantine")
        self.landed = os.path.join(root, "landed_lines")
        self.files = os.path.join(root, "files")
        self.checkpoint = os.path.join(root, "checkpoint")

    def ingest_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of whole files, idempotently for ``batch_id``."""
        spark = lines.sparkSession
        lines = lines.select(*LINE_SCHEMA.fieldNames())
        known = read_ledger(spark, self.files, FILE_SCHEMA, before=batch_id).select("file_name")
        new_lines = lines.join(known, "file_name", "left_anti").persist()
        try:
            earlier = read_ledger(spark, self.landed, LINE_SCHEMA, before=batch_id).drop("batch_id")
            resends = resend_sources(new_lines, earlier).persist()
            kept = new_lines.join(resends.select("file_name"), "file_name", "left_anti")
            good, bad = split_feed(kept)
            write_batch(good, self.records, batch_id)
            write_batch(bad, self.quarantine, batch_id)
            write_batch(kept, self.landed, batch_id)
            register = file_fingerprints(new_lines).select("file_name", "arrived_at", "lines")
            write_batch(register.join(resends, "file_name", "left"), self.files, batch_id)
            resends.unpersist()
        finally:
            new_lines.unpersist()

    def start(self, lines_stream: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Run :meth:`ingest_batch` on every micro-batch of a stream of export lines."""
        writer = (
            lines_stream.writeStream.foreachBatch(self.ingest_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def ingested_records(self, spark: SparkSession) -> DataFrame:
        """All typed records ingested so far."""
        return read_ledger(spark, self.records, RECORD_SCHEMA).drop("batch_id")

    def quarantined_lines(self, spark: SparkSession) -> DataFrame:
        """All rejected lines so far, with their reason."""
        return read_ledger(spark, self.quarantine, QUARANTINE_SCHEMA).drop("batch_id")

    def registered_files(self, spark: SparkSession) -> DataFrame:
        """Every file seen, with ``resend_of`` set for skipped copies."""
        return read_ledger(spark, self.files, FILE_SCHEMA).drop("batch_id")


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream export-line files (Parquet with file_name, line_no, line, arrived_at) in arrival order."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


__all__ = ["FeedIngest", "read_feed_stream"]
