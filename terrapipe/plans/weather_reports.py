"""Reports over the weather tables: freshness, coverage, revisions and replays.

All of them are aggregations with partial (map-side) aggregation, so a hot
place costs no more than its share of the scan; the only join, with the places,
is left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.plans.marts import (
    FACT_SQL,
    _bronze,
    fct_weather_daily,
    silver_weather,
)
from terrapipe.schemas import WEATHER_COLUMNS
from terrapipe.sources.tables import scan_table


def latest_day_per_location(fact: DataFrame) -> DataFrame:
    """Each non-NULL place's fact row with the greatest ``date_day``."""
    best = F.max(F.struct("date_day", "temp_max", "temp_min", "precip_sum")).alias("b")
    return (
        fact.where(F.col("location_key").isNotNull())
        .groupBy("location_key")
        .agg(best)
        .select("location_key", "b.date_day", "b.temp_max", "b.temp_min", "b.precip_sum")
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Per place and calendar month: days, mean and max of temp_max, min of temp_min, total rain."""
    return (
        fact.groupBy("location_key", F.date_format("date_day", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("temp_max").alias("avg_temp_max"),
            F.max("temp_max").alias("max_temp_max"),
            F.min("temp_min").alias("min_temp_min"),
            F.sum("precip_sum").alias("total_precip"),
        )
    )


def _extreme(measure: str, highest: bool) -> Column:
    """The (value, date) of the highest or lowest non-NULL ``measure``; ties go to the earliest day."""
    day = F.unix_date("date_day")
    if highest:
        packed = F.struct(F.col(measure).alias("v"), (-day).alias("o"), F.col("date_day").alias("d"))
        return F.max(F.when(F.col(measure).isNotNull(), packed))
    packed = F.struct(F.col(measure).alias("v"), day.alias("o"), F.col("date_day").alias("d"))
    return F.min(F.when(F.col(measure).isNotNull(), packed))


def monthly_extremes(fact: DataFrame) -> DataFrame:
    """Per place and calendar month: the hottest, coldest and wettest day and their values.

    Each extreme is one struct maximum or minimum, so the aggregation combines
    on the map side and a place with many days costs no more than its scan.
    """
    return (
        fact.where(F.col("date_day").isNotNull())
        .groupBy("location_key", F.date_format("date_day", "yyyy-MM").alias("year_month"))
        .agg(
            _extreme("temp_max", True).alias("hot"),
            _extreme("temp_min", False).alias("cold"),
            _extreme("precip_sum", True).alias("wet"),
        )
        .select(
            "location_key", "year_month",
            F.col("hot.d").alias("hottest_day"), F.col("hot.v").alias("max_temp_max"),
            F.col("cold.d").alias("coldest_day"), F.col("cold.v").alias("min_temp_min"),
            F.col("wet.d").alias("wettest_day"), F.col("wet.v").alias("max_precip_sum"),
        )
    )


def coverage_gaps(fact: DataFrame) -> DataFrame:
    """Per place: first and last day, days present and calendar days missing in between.

    The fact has each day of a place once, so its rows are its days.
    """
    return (
        fact.where(F.col("location_key").isNotNull())
        .groupBy("location_key")
        .agg(
            F.min("date_day").alias("first_date"),
            F.max("date_day").alias("last_date"),
            F.count("date_day").alias("days_present"),
        )
        .withColumn(
            "days_missing",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast(T.LongType()),
        )
    )


def load_freshness(places: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per geocoded place key: rows loaded, latest day and latest load time."""
    geocoded = (
        places.where(
            F.col("location_key").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .select("location_key")
        .distinct()
    )
    loaded = bronze.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.max("date").alias("last_date"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return geocoded.join(loaded, "location_key", "left").select(
        "location_key",
        F.coalesce("loaded_rows", F.lit(0)).cast(T.LongType()).alias("loaded_rows"),
        "last_date",
        "last_ingested_at",
    )


def without_coordinates(places: DataFrame) -> DataFrame:
    """Place rows missing a coordinate, with which one is missing."""
    lat, lon = F.col("latitude").isNull(), F.col("longitude").isNull()
    missing = (
        F.when(lat & lon, F.lit("both")).when(lat, F.lit("latitude")).otherwise(F.lit("longitude"))
    )
    return places.where(lat | lon).select(
        "location_key", "city", "state", "region", missing.alias("missing")
    )


def replayed_loads(bronze: DataFrame) -> DataFrame:
    """Loads (location_key, ingested_at) in which some whole row occurs more than once."""
    copies = (
        bronze.where(F.col("location_key").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy(*WEATHER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        copies.groupBy("location_key", "ingested_at")
        .agg(
            F.sum("copies").cast(T.LongType()).alias("loaded_rows"),
            F.sum(F.col("copies") - 1).cast(T.LongType()).alias("extra_copies"),
        )
        .where(F.col("extra_copies") > 0)
    )


def revisions(bronze: DataFrame) -> DataFrame:
    """Per (date, place): loads, distinct measure triples, first and last load time."""
    versions = (
        bronze.where(F.col("location_key").isNotNull())
        .groupBy("date", "location_key", "temp_max", "temp_min", "precip_sum")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
    )
    return (
        versions.groupBy("date", "location_key")
        .agg(
            F.sum("n").cast(T.LongType()).alias("loads"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
        )
        .withColumn("revised", F.col("versions") > 1)
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fct_weather_daily(silver_weather(_bronze(spark, data_dir)))


def latest_weather_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's most recent day of weather from the daily fact."""
    return latest_day_per_location(_fact(spark, data_dir))


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact summarised per place and calendar month."""
    return monthly_summary(_fact(spark, data_dir))


def weather_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest, coldest and wettest day of each place and calendar month."""
    return monthly_extremes(_fact(spark, data_dir))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from the fact between each place's first and last day."""
    return coverage_gaps(_fact(spark, data_dir))


def weather_load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each geocoded place was last loaded, and up to which day."""
    return load_freshness(scan_table(spark, data_dir, "places"), _bronze(spark, data_dir))


def places_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that get no weather request because a coordinate is missing."""
    return without_coordinates(scan_table(spark, data_dir, "places"))


def weather_replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather loads that were appended more than once."""
    return replayed_loads(_bronze(spark, data_dir))


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each day and place was re-fetched and whether values changed."""
    return revisions(_bronze(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

LATEST_WEATHER_SQL = f"""
SELECT location_key, date_day, temp_max, temp_min, precip_sum
FROM (SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY date_day DESC) rn
      FROM ({FACT_SQL}) WHERE location_key IS NOT NULL)
WHERE rn = 1
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT location_key, strftime(date_day, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS days,
       avg(temp_max) AS avg_temp_max, max(temp_max) AS max_temp_max,
       min(temp_min) AS min_temp_min, sum(precip_sum) AS total_precip
FROM ({FACT_SQL})
GROUP BY 1, 2
"""

MONTHLY_EXTREMES_SQL = f"""
WITH f AS (
  SELECT *, strftime(date_day, '%Y-%m') AS year_month FROM ({FACT_SQL}) WHERE date_day IS NOT NULL),
g AS (SELECT DISTINCT location_key, year_month FROM f),
hot AS (
  SELECT location_key, year_month, date_day AS hottest_day, temp_max AS max_temp_max FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key, year_month ORDER BY temp_max DESC, date_day) AS rn
    FROM f WHERE temp_max IS NOT NULL) WHERE rn = 1),
cold AS (
  SELECT location_key, year_month, date_day AS coldest_day, temp_min AS min_temp_min FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key, year_month ORDER BY temp_min, date_day) AS rn
    FROM f WHERE temp_min IS NOT NULL) WHERE rn = 1),
wet AS (
  SELECT location_key, year_month, date_day AS wettest_day, precip_sum AS max_precip_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key, year_month ORDER BY precip_sum DESC, date_day) AS rn
    FROM f WHERE precip_sum IS NOT NULL) WHERE rn = 1)
SELECT g.location_key, g.year_month, hot.hottest_day, hot.max_temp_max, cold.coldest_day, cold.min_temp_min,
       wet.wettest_day, wet.max_precip_sum
FROM g
LEFT JOIN hot ON hot.location_key IS NOT DISTINCT FROM g.location_key AND hot.year_month = g.year_month
LEFT JOIN cold ON cold.location_key IS NOT DISTINCT FROM g.location_key AND cold.year_month = g.year_month
LEFT JOIN wet ON wet.location_key IS NOT DISTINCT FROM g.location_key AND wet.year_month = g.year_month
"""

COVERAGE_GAPS_SQL = f"""
SELECT location_key, min(date_day) AS first_date, max(date_day) AS last_date,
       CAST(count(DISTINCT date_day) AS BIGINT) AS days_present,
       CAST(date_diff('day', min(date_day), max(date_day)) + 1 - count(DISTINCT date_day) AS BIGINT)
         AS days_missing
FROM ({FACT_SQL}) WHERE location_key IS NOT NULL
GROUP BY 1
"""

LOAD_FRESHNESS_SQL = """
WITH k AS (SELECT DISTINCT location_key FROM places
           WHERE location_key IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
w AS (SELECT location_key, count(*) AS n, max(date) AS last_date, max(ingested_at) AS last_ingested_at
      FROM weather_rows GROUP BY 1)
SELECT k.location_key, CAST(coalesce(w.n, 0) AS BIGINT) AS loaded_rows, w.last_date, w.last_ingested_at
FROM k LEFT JOIN w ON k.location_key = w.location_key
"""

PLACES_WITHOUT_COORDINATES_SQL = """
SELECT location_key, city, state, region,
       CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'both'
            WHEN latitude IS NULL THEN 'latitude' ELSE 'longitude' END AS missing
FROM places WHERE latitude IS NULL OR longitude IS NULL
"""

REPLAYED_LOADS_SQL = """
WITH c AS (
  SELECT location_key, ingested_at, count(*) AS copies
  FROM weather_rows WHERE location_key IS NOT NULL AND ingested_at IS NOT NULL
  GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT location_key, ingested_at, CAST(sum(copies) AS BIGINT) AS loaded_rows,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM c GROUP BY 1, 2 HAVING sum(copies - 1) > 0
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(WEATHER_COLUMNS))

REVISIONS_SQL = """
SELECT date, location_key, CAST(count(*) AS BIGINT) AS loads,
       CAST(count(DISTINCT (temp_max, temp_min, precip_sum)) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (temp_max, temp_min, precip_sum)) > 1 AS revised
FROM weather_rows WHERE location_key IS NOT NULL
GROUP BY 1, 2
"""
