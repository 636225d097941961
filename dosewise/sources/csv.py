"""CSV files of records: declared (bound by header name, cast) or inferred.

``spark.read.csv(...)`` takes the columns of a folder from one file's header, or
from the schema it is given, and binds those of all other files by position. Files
with another column order would be read silently wrong. The declared mode
therefore looks at the header of every file first and binds each file's columns by
its own: reordered or extra columns read correctly, and files that lack a required
column are named. The inferred mode is the header-and-infer load, for exploring
files of unknown shape.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.schema import FEED_FIELDS
from dosewise.sources.feeds import BYTE_ORDER_MARK, split_fields

NAMED_FILES = 20  # files without a required column that an error names one by one


def csv_headers(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``file`` and ``header`` (its column names) of every CSV file that has a line."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("line"))
    return first.select("file", split_fields(F.regexp_replace("line", "^" + BYTE_ORDER_MARK, "")).alias("header"))


def read_csv_text(
    spark: SparkSession, path: str | Sequence[str], names: Sequence[str], options: Mapping[str, str] | None = None
) -> DataFrame:
    """The columns ``names`` of CSV files with a header as text, each file bound by its own header."""
    headers = csv_headers(spark, path).withColumn("missing", F.array_except(F.array(*map(F.lit, names)), "header"))
    lacking = headers.where(F.size("missing") > 0).select("file", F.array_join("missing", ", ")).sort("file")
    lacking = lacking.take(NAMED_FILES + 1)
    if lacking:
        told = [f"{file} ({missing})" for file, missing in lacking[:NAMED_FILES]]
        more = "; and more" if len(lacking) > NAMED_FILES else ""
        raise ValueError(f"CSV files lack required columns: {'; '.join(told)}{more}")

    positions = [F.array_position("header", name).cast("int").alias(f"at_{i}") for i, name in enumerate(names)]
    layouts = headers.select(*positions).distinct().limit(2).collect()
    width = headers.agg(F.max(F.size("header"))).first()[0] or len(names)
    fields = [f"c{i}" for i in range(1, width + 1)]
    raw = spark.read.options(**{**(options or {}), "header": "true"}).schema(" string, ".join(fields) + " string").csv(path)
    if len(layouts) <= 1:  # one order of columns: no join, and only the columns asked for are parsed
        at = layouts[0] if layouts else range(1, len(names) + 1)
        return raw.select(*(F.col(f"c{i}").alias(name) for i, name in zip(at, names)))
    raw = raw.select(*fields, F.col("_metadata.file_path").alias("file")).join(headers.select("file", *positions), "file")
    values = F.array(*fields)
    return raw.select(*(F.element_at(values, F.col(f"at_{i}")).alias(name) for i, name in enumerate(names)))


def _typed(name: str, dtype: T.DataType, trim: bool) -> Column:
    value = F.trim(F.col(name)) if trim or not isinstance(dtype, T.StringType) else F.col(name)
    value = F.try_to_date(value, "yyyy-MM-dd") if isinstance(dtype, T.DateType) else value.try_cast(dtype)
    return value.alias(name)


def read_csv_declared(
    spark: SparkSession,
    path: str | Sequence[str],
    fields: Sequence[tuple[str, T.DataType]] = FEED_FIELDS,
    options: Mapping[str, str] | None = None,
    trim: bool = True,
) -> DataFrame:
    """Read CSV files with a header; bind ``fields`` by name and cast them (values that do not fit are NULL).

    Every file is bound by its own header, which takes one pass over the lines
    before the values are read. ``options`` go to Spark's CSV reader; ``trim``
    removes blanks around text.
    """
    raw = read_csv_text(spark, path, [name for name, _ in fields], options)
    return raw.select(*(_typed(name, dtype, trim) for name, dtype in fields))


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV files with a header and let Spark infer the column types (one extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
