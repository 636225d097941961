"""Idempotent micro-batch tables.

A *ledger* is a Parquet table partitioned by ``batch_id``. A micro-batch
writes only its own partition with dynamic partition overwrite, so replaying
the batch after a restart replaces its earlier attempt instead of adding to
it. Readers fold the partitions (sum contributions, or keep the latest
version of each key).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the ledger at ``path``, replacing any earlier attempt.

    ``partition_by`` adds leading partition columns (for example a month), so
    readers that know which values they need prune the rest; a batch always
    writes the same partitions for the same rows, so replays still overwrite.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of the ledger (or those of batches before ``before``); empty if nothing was written yet.

    ``schema`` lists every stored column, partition columns other than
    ``batch_id`` included.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df
