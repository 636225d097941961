"""Record-version operators: drop redelivered copies, keep the latest correction.

Both shuffle once on their key. Keys are fine-grained (one record, or one
site/booth/day/brand/age band), so no key can hold a large share of the rows
even when one site does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.schema import NATURAL_KEY


def distinct_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id; rows sharing a record id are copies of one record.

    Planned as a hash aggregate with a map-side partial step, so repeated
    copies collapse before the shuffle.
    """
    return df.dropDuplicates([key])


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("received_at", "record_id"),
) -> DataFrame:
    """Keep, for each key (NULL equal to NULL), the row that is largest in ``order``.

    Rows are dealt out by key first and sorted only then. Sorting before the
    shuffle as well, to send one row per key, would hold a whole input split in
    memory, and few keys have several rows in one split.
    """
    df = df.repartition(*key)
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).filter("_version = 1").drop("_version")


def current_records(df: DataFrame) -> DataFrame:
    """The current version of every record.

    For each natural key (site, booth, date, brand text, age-band text, compared
    exactly with NULL equal to NULL) keep the row received last, then the one
    with the largest record id. Exact repeats collapse. The result equals
    applying the rows as upserts in receipt order, whatever the batching.
    """
    return latest_per_key(df, NATURAL_KEY, ("received_at", "record_id"))
