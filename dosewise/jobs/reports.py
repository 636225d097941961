"""The four report jobs and the entry point that runs them together.

Each job reads records bound by column name with declared types, computes
its report(s) and replaces the content of its collection(s) in a
:class:`~dosewise.sinks.CollectionStore`. Rerunning a job, also after a stop
part-way, leaves the same collections, because every job starts by
overwriting. The returned DataFrames read the stored collections back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.plans import reports as _R
from dosewise.plans.report_sql import booster_share_sql, supplier_profile_sql
from dosewise.plans.reports import dose_pairs, top_doses, zone_averages
from dosewise.schema import (
    COLLECTION_BOOSTER_SHARE,
    COLLECTION_SUPPLIER_PROFILE,
    COLLECTION_TOP_FIRST,
    COLLECTION_TOP_PAIRS,
    COLLECTION_TOP_SECOND,
    COLLECTION_ZONE_AVERAGES,
    FEED_COLUMNS,
)
from dosewise.sinks import CollectionStore, read_collection, write_collection
from dosewise.sources import read_administrations
from dosewise.workspace import shared_path, source_key

ZONE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("geo_region", T.StringType()),
        T.StructField("avg_males", T.DoubleType()),
        T.StructField("avg_females", T.DoubleType()),
    ]
)


def top_doc_schema(dose_type: T.DataType) -> T.StructType:
    """Fields of the top-dose documents, with doses as wide as in the records."""
    return T.StructType(
        [
            T.StructField("administration_date", T.DateType()),
            T.StructField("first_dose", dose_type),
            T.StructField("region_first_dose", T.StringType()),
            T.StructField("second_dose", dose_type),
            T.StructField("region_second_dose", T.StringType()),
        ]
    )


TOP_DOC_SCHEMA = top_doc_schema(T.IntegerType())
BOOSTER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("region_name", T.StringType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("suppliers", T.ArrayType(T.StringType())),
    ]
)
PROFILE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("supplier", T.StringType()),
        T.StructField("region_count", T.LongType()),
        T.StructField("total_males", T.LongType()),
        T.StructField("total_females", T.LongType()),
        T.StructField("most_frequent_ISTAT", T.IntegerType()),
    ]
)

RECORDS_VIEW = "vaccination_records"


def publish_zone_averages(records: DataFrame, store: CollectionStore) -> DataFrame:
    """Write male zone means (replacing the collection), then append female zone means.

    The collection holds two documents per zone, one of each shape; reading
    it back gives the union by name, with the other sex's field NULL.
    """
    spark = records.sparkSession
    averages = zone_averages(records)
    write_collection(averages.select("geo_region", "avg_males"), store, COLLECTION_ZONE_AVERAGES, "overwrite")
    write_collection(averages.select("geo_region", "avg_females"), store, COLLECTION_ZONE_AVERAGES, "append")
    return read_collection(spark, store, COLLECTION_ZONE_AVERAGES, ZONE_DOC_SCHEMA)


def publish_top_doses(records: DataFrame, store: CollectionStore, k: int = 100) -> DataFrame:
    """Write the top first-dose and second-dose lists, then pair the stored lists by date and write the pairs.

    The pairs are derived from the lists as stored, so the three collections
    always agree. Returns the three collections read back, tagged by name.
    """
    spark = records.sparkSession
    schema = top_doc_schema(records.schema["first_dose"].dataType)
    write_collection(top_doses(records, "first_dose", k), store, COLLECTION_TOP_FIRST, "overwrite")
    write_collection(top_doses(records, "second_dose", k), store, COLLECTION_TOP_SECOND, "overwrite")
    first = read_collection(spark, store, COLLECTION_TOP_FIRST, schema).select(
        "administration_date", "first_dose", "region_first_dose"
    )
    second = read_collection(spark, store, COLLECTION_TOP_SECOND, schema).select(
        "administration_date", "second_dose", "region_second_dose"
    )
    write_collection(dose_pairs(first, second), store, COLLECTION_TOP_PAIRS, "overwrite")
    parts = [
        read_collection(spark, store, name, schema).select(F.lit(name).alias("collection"), "*")
        for name in (COLLECTION_TOP_FIRST, COLLECTION_TOP_SECOND, COLLECTION_TOP_PAIRS)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_booster_share(records: DataFrame, store: CollectionStore, view: str = RECORDS_VIEW) -> DataFrame:
    """Register the records as ``view``, compute the booster share in SQL and replace its collection."""
    spark = records.sparkSession
    records.createOrReplaceTempView(view)
    write_collection(booster_share_sql(spark, view), store, COLLECTION_BOOSTER_SHARE, "overwrite")
    return read_collection(spark, store, COLLECTION_BOOSTER_SHARE, BOOSTER_DOC_SCHEMA)


def publish_supplier_profile(records: DataFrame, store: CollectionStore, view: str = RECORDS_VIEW) -> DataFrame:
    """Register the records as ``view``, compute the supplier profile in SQL and replace its collection."""
    spark = records.sparkSession
    records.createOrReplaceTempView(view)
    write_collection(supplier_profile_sql(spark, view), store, COLLECTION_SUPPLIER_PROFILE, "overwrite")
    return read_collection(spark, store, COLLECTION_SUPPLIER_PROFILE, PROFILE_DOC_SCHEMA)


def publish_all_reports(records: DataFrame, store: CollectionStore, cache_snapshot: bool = True) -> DataFrame:
    """Run the four report jobs over one read of the records and return documents per collection.

    The records are bound once (one file listing, declared types), so every
    job sees the same snapshot. With ``cache_snapshot`` the twelve report
    columns are also scanned once and persisted (memory, spilling to disk);
    a lost cached block is recomputed from the same immutable files. On very
    large inputs pass ``cache_snapshot=False``: each job then scans only its
    own four or five columns of that snapshot, which reads fewer bytes than
    writing and rereading a cache of all twelve.
    Any failing job fails the run; rerunning overwrites every collection.
    """
    spark = records.sparkSession
    snapshot = records.select(*FEED_COLUMNS)
    if cache_snapshot:
        snapshot = snapshot.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_zone_averages(snapshot, store)
        publish_top_doses(snapshot, store)
        publish_booster_share(snapshot, store)
        publish_supplier_profile(snapshot, store)
    finally:
        snapshot.unpersist()
    names = [
        COLLECTION_ZONE_AVERAGES,
        COLLECTION_TOP_FIRST,
        COLLECTION_TOP_SECOND,
        COLLECTION_TOP_PAIRS,
        COLLECTION_BOOSTER_SHARE,
        COLLECTION_SUPPLIER_PROFILE,
    ]
    schemas = [ZONE_DOC_SCHEMA, TOP_DOC_SCHEMA, TOP_DOC_SCHEMA, TOP_DOC_SCHEMA, BOOSTER_DOC_SCHEMA, PROFILE_DOC_SCHEMA]
    counts = [
        read_collection(spark, store, n, s).agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(n).alias("collection"), "documents"
        )
        for n, s in zip(names, schemas)
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def default_store(spark: SparkSession, job: str, data_dir: str) -> CollectionStore:
    """A JSON collection store for ``job`` over ``data_dir``, under the session's shared folder."""
    return CollectionStore(root=shared_path(spark, "collections", job, source_key(data_dir)))


def geo_zone_young_booster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone job: publish young booster male and female means per zone into one collection."""
    return publish_zone_averages(read_administrations(spark, data_dir), default_store(spark, "zone_job", data_dir))


def top_doses_children_elderly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-doses job: publish top first and second doses and their date pairs to three collections."""
    return publish_top_doses(read_administrations(spark, data_dir), default_store(spark, "top_doses_job", data_dir))


def booster_share_infected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booster job: query the records through a SQL view and publish the per-area booster share."""
    return publish_booster_share(read_administrations(spark, data_dir), default_store(spark, "booster_job", data_dir))


def supplier_istat_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier job: query the records through a SQL view and publish each supplier's profile."""
    return publish_supplier_profile(read_administrations(spark, data_dir), default_store(spark, "supplier_job", data_dir))


def run_all_report_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four report jobs on one read of the records; documents per collection written."""
    return publish_all_reports(read_administrations(spark, data_dir), default_store(spark, "all_jobs", data_dir))


# --------------------------------------------------------------------------
# Expected-result SQL (standard SQL, as DuckDB runs it) for the published collections.
# --------------------------------------------------------------------------

GEO_ZONE_YOUNG_BOOSTER_JOB_SQL = f"""
SELECT geo_region, avg_males, CAST(NULL AS DOUBLE) AS avg_females FROM ({_R.ZONE_AVG_MALES_SQL})
UNION ALL
SELECT geo_region, CAST(NULL AS DOUBLE) AS avg_males, avg_females FROM ({_R.ZONE_AVG_FEMALES_SQL})
"""

TOP_DOSES_CHILDREN_ELDERLY_JOB_SQL = f"""
SELECT '{COLLECTION_TOP_FIRST}' AS collection, administration_date, first_dose, region_first_dose,
       CAST(NULL AS INTEGER) AS second_dose, CAST(NULL AS VARCHAR) AS region_second_dose
FROM ({_R.TOP_FIRST_DOSE_SQL})
UNION ALL
SELECT '{COLLECTION_TOP_SECOND}', administration_date, NULL, NULL, second_dose, region_second_dose
FROM ({_R.TOP_SECOND_DOSE_SQL})
UNION ALL
SELECT '{COLLECTION_TOP_PAIRS}', administration_date, first_dose, region_first_dose, second_dose, region_second_dose
FROM ({_R.TOP_DOSE_PAIRS_SQL})
"""

BOOSTER_SHARE_INFECTED_JOB_SQL = _R.BOOSTER_SHARE_SQL

SUPPLIER_ISTAT_PROFILE_JOB_SQL = _R.SUPPLIER_PROFILE_SQL

RUN_ALL_REPORT_JOBS_SQL = f"""
SELECT collection, COUNT(*) AS documents FROM (
  SELECT '{COLLECTION_ZONE_AVERAGES}' AS collection FROM ({GEO_ZONE_YOUNG_BOOSTER_JOB_SQL})
  UNION ALL SELECT collection FROM ({TOP_DOSES_CHILDREN_ELDERLY_JOB_SQL})
  UNION ALL SELECT '{COLLECTION_BOOSTER_SHARE}' FROM ({_R.BOOSTER_SHARE_SQL})
  UNION ALL SELECT '{COLLECTION_SUPPLIER_PROFILE}' FROM ({_R.SUPPLIER_PROFILE_SQL})
) GROUP BY collection
"""
