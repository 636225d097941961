"""The nearest open alternative of every vaccination site that closes.

Positions are points on a sphere, dealt into cubes. A closing site looks into its
own cube and the 26 around it; what it finds within one cube's edge is the
nearest there is. Sites that find nothing there look again in cubes of twice the
size, up to the whole earth, so no distance is too far and no site is compared
with all others while near ones exist.

Service periods are split into aligned blocks of 1, 2, 4 ... days. A site in
service on a day has exactly one block that holds it, so "open on that day" is an
equality in the join, and of many sites at one position only the one with the
smallest id for each block takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.sources import read_table

EARTH_KM = 6371.0
WIDEST_KM = 12800.0  # more than the earth's diameter
HALVINGS = 15
CROWD = 64  # the first search uses the largest cubes that hold no more positions than this
PLACE = ["latitude", "longitude"]


def _cube(edge: float | Column) -> list[Column]:
    """Number of the cube that holds a position, along each axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_KM / edge).alias(name) for axis, name in zip(axes, "xyz")]


def _service_blocks(first: Column, end: Column, sizes: int) -> Column:
    """The fewest aligned blocks of 2**size days that make up the days from ``first`` to before ``end``."""
    blocks = []
    for size in range(sizes):
        a, b = F.ceil(first / 2**size), F.floor(end / 2**size)
        for number, odd in ((a, a), (b - 1, b)):
            here = F.struct(F.lit(size).alias("size"), number.cast("int").alias("block"))
            blocks.append(F.when((a < b) & (odd % 2 == 1), here))
    return F.array_compact(F.array(*blocks))


def _first_edge(places: DataFrame, crowd: int) -> int:
    """How often to halve the widest cube so that none holds more than ``crowd`` positions."""
    sized = places.select(*PLACE).distinct().withColumn("halved", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS - 1))))
    full = sized.groupBy("halved", *_cube(WIDEST_KM / F.pow(F.lit(2.0), F.col("halved")))).count()
    fits = full.groupBy("halved").agg(F.max("count").alias("most")).where(F.col("most") <= crowd)
    return min((r["halved"] for r in fits.collect()), default=HALVINGS - 1)


def _nearest(asked: DataFrame, places: DataFrame, edge: float, sizes: int) -> DataFrame:
    """The nearest open site within ``edge`` km of each asked position and day."""
    around = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    keys = asked.select(*PLACE, "day", *_cube(edge))
    for axis in "xyz":
        keys = keys.withColumn("step", around).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    keys = keys.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(sizes - 1))))
    keys = keys.withColumn("block", F.expr("shiftright(day, size)"))
    others = places.select(*_cube(edge), "size", "block", "site_id", *[F.col(c).alias(f"to_{c}") for c in PLACE])
    lat, to_lat = F.radians("latitude"), F.radians("to_latitude")
    half = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(
        F.sin(F.radians(F.col("to_longitude") - F.col("longitude")) / 2), 2
    )
    root = F.least(F.sqrt(half), F.lit(1.0))
    pairs = keys.join(others, [*"xyz", "size", "block"]).where(2 * EARTH_KM * root <= edge * (1 - 1e-9))
    best = F.min(F.struct((2 * EARTH_KM * F.asin(root)).alias("distance_km"), F.col("site_id")))
    return pairs.groupBy(*PLACE, "day").agg(best.alias("best"))


def closed_site_alternatives_of(sites: DataFrame, crowd: int = CROWD) -> DataFrame:
    """For each row of ``sites`` with a closing date, the nearest other site in service the day after.

    Returns ``site_id``, ``closed_on``, ``nearest_site_id`` and ``distance_km``
    (great circle); equal distances go to the smallest id. The last two are NULL
    where the closed site has no position or no site with one was in service.
    """
    closed = sites.where("closed_on is not null").select("site_id", "closed_on", *PLACE)
    first, last = closed.agg(F.min("closed_on"), F.max("closed_on")).first()
    days = (last - first).days + 1 if first else 1
    sizes = (days - 1).bit_length() + 1
    start = F.date_add(F.lit(first).cast("date"), 1)
    closed = closed.withColumn("day", F.date_diff(F.date_add("closed_on", 1), start))
    opens = F.greatest(F.date_diff("opened_on", start), F.lit(0))
    ends = F.least(F.coalesce(F.date_diff("closed_on", start) + 1, F.lit(days)), F.lit(days))
    placed = sites.where("latitude is not null and longitude is not null and opened_on is not null")
    blocks = placed.select("site_id", *PLACE, F.inline(_service_blocks(opens, ends, sizes)))
    places = blocks.groupBy(*PLACE, "size", "block").agg(F.min("site_id").alias("site_id")).checkpoint()

    left = closed.where("latitude is not null and longitude is not null").select(*PLACE, "day").distinct()
    found = None
    for halved in range(_first_edge(places, crowd), -1, -1):
        near = _nearest(left, places, WIDEST_KM / 2**halved, sizes).checkpoint()
        found = near if found is None else found.union(near)
        left = left.join(near, [*PLACE, "day"], "left_anti").checkpoint()
        if left.isEmpty():
            break
    return closed.join(found, [*PLACE, "day"], "left").select(
        "site_id", "closed_on", F.col("best.site_id").alias("nearest_site_id"), "best.distance_km"
    )


def closed_site_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where people can go when their vaccination site closes: the nearest site still open the day after."""
    return closed_site_alternatives_of(read_table(spark, data_dir, "sites"))


# Expected-result SQL (standard SQL, as DuckDB runs it): every pair of sites.
CLOSED_SITE_ALTERNATIVES_SQL = """
WITH pairs AS (
  SELECT c.site_id, o.site_id AS other,
         2 * 6371 * ASIN(LEAST(1, SQRT(POW(SIN(RADIANS(o.latitude - c.latitude) / 2), 2)
           + COS(RADIANS(c.latitude)) * COS(RADIANS(o.latitude)) * POW(SIN(RADIANS(o.longitude - c.longitude) / 2), 2)))) AS km
  FROM sites c JOIN sites o ON o.site_id <> c.site_id AND o.opened_on <= c.closed_on + 1
    AND (o.closed_on IS NULL OR o.closed_on >= c.closed_on + 1)
  WHERE c.latitude + c.longitude + o.latitude + o.longitude IS NOT NULL
), best AS (
  SELECT * FROM pairs QUALIFY ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY km, other) = 1
)
SELECT s.site_id, s.closed_on, b.other AS nearest_site_id, b.km AS distance_km
FROM sites s LEFT JOIN best b ON b.site_id = s.site_id WHERE s.closed_on IS NOT NULL
"""
