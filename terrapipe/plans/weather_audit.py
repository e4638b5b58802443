"""What bronze weather lacks or has lost, and how its values changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapipe.plans.marts import SILVER_KEYS, _bronze, cast_weather, silver_weather
from terrapipe.plans.weather import (
    ENDPOINT,
    CHECKED_SQL,
    _responses,
    checked_responses,
    one_per_place,
    request_url,
    rows_of,
    status_of,
)
from terrapipe.session import new_run_folder
from terrapipe.sources.tables import overwrite_staging, scan_table

MEASURES = ["temp_max", "temp_min", "precip_sum"]


def value_history(bronze: DataFrame) -> DataFrame:
    """Every version of a day's measures per place, with the time span in which it was current.

    Rows without a place or load time are left out.  Of rows loaded at the same
    time, the one that silver weather would keep counts.  Values that return after
    a change are a new version.
    """
    loads = (
        cast_weather(bronze)
        .where(F.col("location_key").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy(*SILVER_KEYS, "ingested_at")
        .agg(F.max(F.struct("latitude", "longitude", *MEASURES, "source")).alias("_row"))
        .select(*SILVER_KEYS, "ingested_at", F.struct(*[f"_row.{m}" for m in MEASURES]).alias("_now"))
    )
    in_time = Window.partitionBy(*SILVER_KEYS).orderBy("ingested_at")
    # The first load has no earlier one, which differs from any struct.
    changed = ~F.col("_now").eqNullSafe(F.lag("_now").over(in_time))
    versions = (
        loads.withColumn("_changed", changed.cast("long"))
        .withColumn("version", F.sum("_changed").over(in_time))
        .groupBy(*SILVER_KEYS, "version")
        .agg(F.min("ingested_at").alias("valid_from"), F.count("*").alias("loads"), F.min("_now").alias("_now"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*SILVER_KEYS).orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        *SILVER_KEYS, "version", "valid_from", "valid_to", "loads", *[f"_now.{m}" for m in MEASURES]
    )


def missing_stretches(places: DataFrame, bronze: DataFrame, endpoint: str = ENDPOINT) -> DataFrame:
    """One request per geocoded place and unbroken stretch of days that bronze lacks.

    The days run from the first to the last date of all of bronze.  Each place's
    days are put in order between the day before and the day after that span; where
    two neighbours are more than a day apart, the days between them are missing.
    """
    wanted = one_per_place(places).where(F.col("location_key").isNotNull()).select("location_key", "latitude", "longitude")
    ends = [
        F.date_sub(bronze.agg(F.min("date")).scalar(), 1),
        F.date_add(bronze.agg(F.max("date")).scalar(), 1),
    ]
    days = bronze.select("location_key", "date")
    for end in ends:
        days = days.unionByName(wanted.select("location_key", end.alias("date")))
    following = F.lead("date").over(Window.partitionBy("location_key").orderBy("date"))
    stretches = (
        days.where(F.col("location_key").isNotNull() & F.col("date").isNotNull())
        .distinct()
        .withColumn("_next", following)
        .where(F.datediff("_next", "date") > 1)
        .select("location_key", F.date_add("date", 1).alias("start_date"), F.date_sub("_next", 1).alias("end_date"))
    )
    return wanted.join(stretches, "location_key").select(
        "location_key", "latitude", "longitude", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("long").alias("days"),
        request_url(F.col("start_date"), F.col("end_date"), endpoint).alias("url"),
    )


def lost_updates(checked: DataFrame, bronze: DataFrame) -> DataFrame:
    """Values that applied runs returned but bronze does not have, with the reason.

    ``checked`` comes from :func:`terrapipe.plans.weather.checked_responses`.  Only
    the latest run counts per day and place.  ``missing``: bronze has no such day;
    ``stale``: its latest row is older than the response and has other measures.
    """
    runs = status_of(checked).where("applied").select("run_id", F.col("first_requested_at").alias("_run_at"))
    carried = ["run_id", "request_id", "requested_at", *MEASURES]
    expected = (
        rows_of(checked, keep=["requested_at"])
        .where(F.col("location_key").isNotNull())
        .join(runs, "run_id")
        .groupBy(*SILVER_KEYS)
        .agg(F.max(F.struct("_run_at", *carried)).alias("_last"))
        .select(*SILVER_KEYS, *[f"_last.{c}" for c in carried])
    )
    stored = silver_weather(bronze.where(F.col("location_key").isNotNull())).select(
        *SILVER_KEYS, F.struct("ingested_at", F.struct(*MEASURES).alias("values")).alias("_stored")
    )
    kept_at = F.col("_stored.ingested_at")
    older = kept_at.isNull() | (kept_at < F.col("requested_at"))
    reason = F.when(F.col("_stored").isNull(), F.lit("missing")).when(
        older & ~F.struct(*MEASURES).eqNullSafe(F.col("_stored.values")), F.lit("stale")
    )
    return (
        expected.join(stored, SILVER_KEYS, "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*SILVER_KEYS, "reason", *carried)
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def weather_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of each day's weather per place."""
    return value_history(_bronze(spark, data_dir))


def plan_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for all days that geocoded places lack in bronze weather."""
    return missing_stretches(scan_table(spark, data_dir, "places"), _bronze(spark, data_dir))


def weather_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed values that never reached bronze weather; response bodies are parsed once."""
    root = new_run_folder(spark, "lost-updates")
    checked = overwrite_staging(checked_responses(_responses(spark, data_dir)), f"{root}/checked_responses")
    return lost_updates(checked, _bronze(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_SILVER_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("ingested_at", "latitude", "longitude", *MEASURES, "source")
)

VALUE_HISTORY_SQL = f"""
WITH one AS (
  SELECT * FROM weather_rows WHERE location_key IS NOT NULL AND ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, location_key, ingested_at ORDER BY {_SILVER_ORDER_SQL}) = 1),
c AS (
  SELECT *, row_number() OVER w = 1 OR temp_max IS DISTINCT FROM lag(temp_max) OVER w
      OR temp_min IS DISTINCT FROM lag(temp_min) OVER w OR precip_sum IS DISTINCT FROM lag(precip_sum) OVER w AS changed
  FROM one WINDOW w AS (PARTITION BY date, location_key ORDER BY ingested_at)),
v AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY date, location_key ORDER BY ingested_at) AS version FROM c)
SELECT date, location_key, CAST(version AS BIGINT) AS version, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY date, location_key ORDER BY version) AS valid_to,
       count(*) AS loads, any_value(temp_max) AS temp_max, any_value(temp_min) AS temp_min,
       any_value(precip_sum) AS precip_sum
FROM v GROUP BY date, location_key, version
"""

# The stretches without their URL: every missing day, grouped into islands.
MISSING_STRETCHES_SQL = """
WITH p AS (
  SELECT location_key, latitude, longitude FROM places
  WHERE location_key IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY latitude DESC, longitude DESC) = 1),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM weather_rows),
m AS (
  SELECT p.*, day, day - CAST(row_number() OVER (PARTITION BY location_key ORDER BY day) AS INTEGER) AS island
  FROM p CROSS JOIN d
  WHERE NOT EXISTS (SELECT 1 FROM weather_rows w WHERE w.location_key = p.location_key AND w.date = day))
SELECT location_key, latitude, longitude, min(day) AS start_date, max(day) AS end_date, count(*) AS days
FROM m GROUP BY location_key, latitude, longitude, island
"""

LOST_UPDATES_SQL = CHECKED_SQL + f"""
, u AS (SELECT *, unnest(range(len(t))) AS i FROM r WHERE reason IS NULL),
p AS (
  SELECT run_id, request_id, requested_at, location_key, CAST(t[i + 1] AS DATE) AS date,
         tmax[i + 1] AS temp_max, tmin[i + 1] AS temp_min, prec[i + 1] AS precip_sum
  FROM u WHERE location_key IS NOT NULL),
bad AS (
  SELECT run_id FROM r WHERE reason IS NOT NULL
  UNION SELECT run_id FROM p GROUP BY run_id, date, location_key HAVING count(*) > 1),
runs AS (SELECT run_id, min(requested_at) AS run_at FROM weather_responses GROUP BY 1),
e AS (
  SELECT p.* FROM p JOIN runs USING (run_id) WHERE run_id NOT IN (SELECT run_id FROM bad)
  QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY run_at DESC, run_id DESC) = 1),
s AS (
  SELECT * FROM weather_rows
  QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY {_SILVER_ORDER_SQL}) = 1)
SELECT e.date, e.location_key, CASE WHEN s.date IS NULL THEN 'missing' ELSE 'stale' END AS reason,
       e.run_id, e.request_id, e.requested_at, e.temp_max, e.temp_min, e.precip_sum
FROM e LEFT JOIN s ON s.date = e.date AND s.location_key = e.location_key
WHERE s.date IS NULL OR (
  (s.ingested_at IS NULL OR s.ingested_at < e.requested_at)
  AND (s.temp_max IS DISTINCT FROM e.temp_max OR s.temp_min IS DISTINCT FROM e.temp_min
       OR s.precip_sum IS DISTINCT FROM e.precip_sum))
"""
