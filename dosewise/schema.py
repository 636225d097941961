"""Column names, declared types and the code lists shared by the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the typed administration records, in table order.
ADMINISTRATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("site_id", T.LongType()),
    ("station_no", T.IntegerType()),
    ("administration_date", T.DateType()),
    ("supplier", T.StringType()),
    ("region", T.StringType()),
    ("age_range", T.StringType()),
    ("males", T.IntegerType()),
    ("females", T.IntegerType()),
    ("first_dose", T.IntegerType()),
    ("second_dose", T.IntegerType()),
    ("previous_infection", T.IntegerType()),
    ("additional_booster_dose", T.IntegerType()),
    ("second_booster_dose", T.IntegerType()),
    ("ISTAT_regional_code", T.IntegerType()),
    ("region_name", T.StringType()),
    ("received_at", T.TimestampNTZType()),
    ("source_file", T.StringType()),
    ("remarks", T.StringType()),
]
ADMINISTRATION_COLUMNS = [name for name, _ in ADMINISTRATION_FIELDS]
ADMINISTRATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in ADMINISTRATION_FIELDS]
)

# The twelve columns every export file must carry, with their types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("administration_date", T.DateType()),
    ("supplier", T.StringType()),
    ("region", T.StringType()),
    ("age_range", T.StringType()),
    ("males", T.IntegerType()),
    ("females", T.IntegerType()),
    ("first_dose", T.IntegerType()),
    ("second_dose", T.IntegerType()),
    ("previous_infection", T.IntegerType()),
    ("additional_booster_dose", T.IntegerType()),
    ("ISTAT_regional_code", T.IntegerType()),
    ("region_name", T.StringType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_INTEGER_COLUMNS = [n for n, t in FEED_FIELDS if isinstance(t, T.IntegerType)]

# A record is identified by where, when, what brand and which age band it was given.
NATURAL_KEY = ["site_id", "station_no", "administration_date", "supplier", "age_range"]

# The five kinds of dose a record counts, and the two head counts by sex.
DOSE_COLUMNS = [
    "first_dose",
    "second_dose",
    "previous_infection",
    "additional_booster_dose",
    "second_booster_dose",
]
COUNT_COLUMNS = ["males", "females"] + DOSE_COLUMNS

# Standard age-band labels, youngest first.
AGE_BANDS = ["0-12", "12-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80-89", "90+"]

# Geographic zone of each region name; names match exactly and case-sensitively.
ZONE_OF_REGION_NAME: dict[str, list[str]] = {
    "North": [
        "Valle d'Aosta", "Liguria", "Lombardia", "Piemonte", "Trentino-Alto Adige",
        "Veneto", "Friuli-Venezia Giulia", "Emilia-Romagna", "Toscana",
    ],
    "South": [
        "Umbria", "Marche", "Lazio", "Abruzzo", "Molise",
        "Campania", "Puglia", "Basilicata", "Calabria",
    ],
    "Islands": ["Sicilia", "Sardegna"],
}
# Zone for every name not listed above, NULL included.
DEFAULT_ZONE = "Autonomous Provinces"

# Age bands of the young-booster zone averages.
YOUNG_BANDS = ["12-19", "20-29"]
# Age bands of the top-dose lists: children and the oldest.
CHILD_AND_OLDEST_BANDS = ["0-12", "90+"]
# Adult bands counted in the supplier profile; 70-79 is not among them.
PROFILE_ADULT_BANDS = ["30-39", "40-49", "50-59", "60-69", "80-89"]
# All adult bands from 30 to 89.
ALL_ADULT_BANDS = ["30-39", "40-49", "50-59", "60-69", "70-79", "80-89"]
# Age bands of the oldest-people second-booster ranking.
OLDEST_BANDS = ["80-89", "90+"]

# Names of the stored document collections the four report jobs publish.
COLLECTION_ZONE_AVERAGES = "GeoRegionMalesFemales"
COLLECTION_TOP_FIRST = "MaxFirstSecond_firstDose"
COLLECTION_TOP_SECOND = "MaxFirstSecond_secondDose"
COLLECTION_TOP_PAIRS = "MaxFirstSecond"
COLLECTION_BOOSTER_SHARE = "PercentageBoosterPrevious"
COLLECTION_SUPPLIER_PROFILE = "SupplierISTAT"
