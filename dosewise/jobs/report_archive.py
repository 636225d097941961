"""Archive of the published reports as they stood at the end of every month.

A month's reports cover all records received until its end, repeats and
corrections included. The records are not read again for each month: each report
is first aggregated by month of receipt, and those small rows then count for
every month end from theirs on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import geo_zone, month_start, sum_long
from dosewise.jobs.reports import BOOSTER_DOC_SCHEMA, PROFILE_DOC_SCHEMA, TOP_DOC_SCHEMA, ZONE_DOC_SCHEMA
from dosewise.schema import (
    CHILD_AND_OLDEST_BANDS,
    COLLECTION_BOOSTER_SHARE,
    COLLECTION_SUPPLIER_PROFILE,
    COLLECTION_TOP_FIRST,
    COLLECTION_TOP_PAIRS,
    COLLECTION_TOP_SECOND,
    COLLECTION_ZONE_AVERAGES,
    PROFILE_ADULT_BANDS,
    YOUNG_BANDS,
)
from dosewise.sources import read_administrations
from dosewise.sources.tables import table_version
from dosewise.workspace import shared_path, source_key

DOCUMENT_FIELDS = [
    *ZONE_DOC_SCHEMA.fields,
    *TOP_DOC_SCHEMA.fields,
    *BOOSTER_DOC_SCHEMA.fields,
    *PROFILE_DOC_SCHEMA.fields,
]
ARCHIVE_DDL = ", ".join(
    ["month_end date", "collection string", *(f"{f.name} {f.dataType.simpleString()}" for f in DOCUMENT_FIELDS)]
)


def _zone_documents(records: DataFrame, at_month_ends) -> list[DataFrame]:
    young = records.where(F.col("age_range").isin(YOUNG_BANDS) & (F.col("additional_booster_dose") > 1))
    sums = young.groupBy("month", geo_zone("region_name").alias("geo_region")).agg(
        *[f(c).alias(f"{c}_{f.__name__}") for c in ("males", "females") for f in (F.sum, F.count)]
    )
    zones = at_month_ends(sums).groupBy("month_end", "geo_region")
    return [
        zones.agg(F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).cast("double").alias(f"avg_{c}"))
        for c in ("males", "females")
    ]


def _top_documents(records: DataFrame, at_month_ends, dose: str, k: int) -> DataFrame:
    """The first ``k`` of every month of receipt hold the first ``k`` of every month end."""
    area = f"region_{dose}"
    order = [F.col(c) for c in (dose, "administration_date", area)]
    order = [order[0].desc_nulls_last(), *(c.asc_nulls_last() for c in order[1:])]

    def first(rows: DataFrame, month: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(month).orderBy(*order))
        return rows.withColumn("place", place).where(F.col("place") <= k).drop("place")

    rows = records.where(F.col("age_range").isin(CHILD_AND_OLDEST_BANDS)).select(
        "month", "administration_date", dose, F.col("region").alias(area)
    )
    return first(at_month_ends(first(rows, "month")), "month_end")


def _booster_documents(records: DataFrame, at_month_ends) -> DataFrame:
    """An area's records count from the month in which its second supplier appeared."""
    infected = F.col("previous_infection") > 0
    cells = records.where("region is not null").groupBy("region", "region_name", "supplier", "month").agg(
        F.count_if(infected).alias("infected"),
        F.count_if(infected & (F.col("additional_booster_dose") > 0)).alias("boosted"),
    )
    suppliers = cells.where("supplier is not null").groupBy("region", "supplier").agg(F.min("month").alias("since"))
    place = F.row_number().over(Window.partitionBy("region").orderBy("since"))
    eligible = suppliers.withColumn("place", place).where("place = 2").select("region", "since")
    kept = cells.join(eligible, "region").withColumn("month", F.greatest("month", "since"))
    return at_month_ends(kept).groupBy("month_end", "region_name").agg(
        (F.try_divide(F.sum("boosted"), F.sum("infected")) * 100).cast("double").alias("percentage"),
        F.array_sort(F.collect_set("supplier")).alias("suppliers"),
    )


def _profile_documents(records: DataFrame, at_month_ends) -> DataFrame:
    code = F.col("ISTAT_regional_code")
    adult = F.col("age_range").isin(PROFILE_ADULT_BANDS)
    sexes = ("males", "females")
    cells = records.where("supplier is not null").groupBy("supplier", code, "month").agg(
        F.count(F.lit(1)).alias("rows"), *[sum_long(F.when(adult & (F.col(c) > 0), F.col(c))).alias(c) for c in sexes]
    )
    codes = at_month_ends(cells).groupBy("month_end", "supplier", code).agg(
        *[F.sum(c).alias(c) for c in ("rows", *sexes)]
    )
    return codes.groupBy("month_end", "supplier").agg(
        F.count(code).alias("region_count"),
        *[F.sum(c).alias(f"total_{c}") for c in sexes],
        F.max_by(code, F.struct("rows", code.isNotNull(), -code.cast("long"))).alias("most_frequent_ISTAT"),
    )


def month_end_documents(records: DataFrame, k: int = 100) -> DataFrame:
    """The documents of all seven reports for every month end, from the first receipt to the last.

    A month without new records repeats the documents of the month before.
    Returns ``month_end``, ``collection`` and the reports' columns, NULL where a
    document lacks them.
    """
    records = records.where("received_at is not null").withColumn("month", month_start("received_at"))
    last = F.lit(records.agg(F.max("month")).first()[0]).cast("date")

    def at_month_ends(rows: DataFrame) -> DataFrame:
        months = F.explode(F.sequence("month", last, F.expr("interval 1 month")))
        return rows.withColumn("month_end", months).withColumn("month_end", F.last_day("month_end")).drop("month")

    males, females = _zone_documents(records, at_month_ends)
    first = _top_documents(records, at_month_ends, "first_dose", k)
    second = _top_documents(records, at_month_ends, "second_dose", k)
    documents = [
        (COLLECTION_ZONE_AVERAGES, males),
        (COLLECTION_ZONE_AVERAGES, females),
        (COLLECTION_TOP_FIRST, first),
        (COLLECTION_TOP_SECOND, second),
        (COLLECTION_TOP_PAIRS, first.join(second, ["month_end", "administration_date"]).distinct()),
        (COLLECTION_BOOSTER_SHARE, _booster_documents(records, at_month_ends)),
        (COLLECTION_SUPPLIER_PROFILE, _profile_documents(records, at_month_ends)),
    ]
    tagged = [rows.withColumn("collection", F.lit(name)) for name, rows in documents]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return together.select(
        "month_end", "collection", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in DOCUMENT_FIELDS]
    )


def month_end_report_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reports of every month end, a partition for each, and return the archive read back.

    The archive is written as a whole, so a rerun after a stop leaves the same one.
    """
    path = shared_path(
        spark, "report_archive", source_key(data_dir), table_version(spark, data_dir, "administrations")
    )
    documents = month_end_documents(read_administrations(spark, data_dir))
    documents.repartition("month_end").write.mode("overwrite").partitionBy("month_end").parquet(path)
    names = ["month_end", "collection", *(f.name for f in DOCUMENT_FIELDS)]
    return spark.read.schema(ARCHIVE_DDL).parquet(path).select(*names)
