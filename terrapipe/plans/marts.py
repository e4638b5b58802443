"""Weather star schema: bronze -> silver -> gold, and its ten data tests.

* silver_weather_daily: bronze weather cast strictly to its types and reduced
  to the latest whole row per (date, location_key); published as a view.
* gold_fct_weather_daily: silver with ``date`` renamed ``date_day`` and the
  three measures; not joined to the dimensions.
* gold_dim_date: every date present in silver with its calendar parts.
* gold_dim_location: every place row, copied as is.

The gold tables are rebuilt in full on every build.  The tests read the built
tables: a failing test is reported and does not undo the build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.operators.dedupe import latest_per_key
from terrapipe.operators import quality as dq
from terrapipe.operators.quality import composite_key, null_counts, repeated_values, repeats_among_unique
from terrapipe.schemas import WEATHER_ROWS
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.tables import materialize_counted, materialize_table, materialize_view, scan_table

SILVER_KEYS = ["date", "location_key"]
# Ranking of bronze rows within a key: latest load first, then the greatest
# remaining values, so that the pick is total and reproducible.
SILVER_ORDER = ["ingested_at", "latitude", "longitude", "temp_max", "temp_min", "precip_sum", "source"]
FACT_COLUMNS = ["date_day", "location_key", "temp_max", "temp_min", "precip_sum"]
LOCATION_COLUMNS = ["location_key", "city", "state", "region", "latitude", "longitude"]


def cast_weather(bronze: DataFrame) -> DataFrame:
    """Cast the nine bronze columns to their declared types; a bad value fails the job (ANSI)."""
    return bronze.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEATHER_ROWS.fields])


def silver_weather(bronze: DataFrame) -> DataFrame:
    """Latest whole row per (date, location_key) of strictly typed bronze weather."""
    # Rows are shuffled in the order of the keys: those of a place have much in common and compress well.
    return latest_per_key(cast_weather(bronze), SILVER_KEYS[::-1], SILVER_ORDER)


def fct_weather_daily(silver: DataFrame) -> DataFrame:
    """The daily fact: silver's key with ``date`` as ``date_day`` and the three measures."""
    return silver.select(
        F.col("date").alias("date_day"), "location_key", "temp_max", "temp_min", "precip_sum"
    )


def dim_location_rows(places: DataFrame) -> DataFrame:
    """The location dimension: all place rows, unfiltered and undeduplicated."""
    return places.select(*LOCATION_COLUMNS)


def date_parts(date_col: str = "date_day") -> list:
    """Calendar year, month and day as longs, and the ``yyyy-MM`` label."""
    d = F.col(date_col)
    return [
        F.year(d).cast(T.LongType()).alias("year"),
        F.month(d).cast(T.LongType()).alias("month"),
        F.dayofmonth(d).cast(T.LongType()).alias("day"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]


def dim_date_rows(dated: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per distinct date of ``dated``, with its calendar parts; gaps are not filled."""
    days = dated.select(F.col(date_col).alias("date_day")).distinct()
    return days.select("date_day", *date_parts("date_day"))


@dataclass
class Marts:
    """The tables of one mart build, as read back from storage."""

    silver: DataFrame
    fact: DataFrame
    dim_date: DataFrame
    dim_location: DataFrame
    tests: DataFrame
    root: str


def mart_tests(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame, nulls: dict[str, dict]) -> DataFrame:
    """The ten declared tests as (model, test, column_name, failures, passed).

    ``nulls`` has the NULLs by column of each model, as counted when it was written.
    Silver's key columns are the fact's key columns row for row (the fact is a
    projection of silver), so the silver tests read the built fact instead of
    recomputing the view.
    """
    composite = repeats_among_unique(fact, composite_key("date_day", "location_key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    loc_dupes = repeated_values(dim_location, F.col("location_key")).agg(F.count(F.lit(1)).alias("n"))
    date_dupes = repeated_values(dim_date, F.col("date_day")).agg(F.count(F.lit(1)).alias("n"))
    orphans = dq.check_orphans(fact.select("location_key"), dim_location).agg(F.count(F.lit(1)).alias("n"))

    def row(model: str, test: str, column: str, counts: DataFrame) -> DataFrame:
        return counts.select(
            F.lit(model).alias("model"),
            F.lit(test).alias("test"),
            F.lit(column).alias("column_name"),
            F.col("n").cast(T.LongType()).alias("failures"),
        )

    counted = [(model, "not_null", column, n) for model, columns in nulls.items() for column, n in columns.items()]
    out = fact.sparkSession.createDataFrame(counted, "model string, test string, column_name string, failures long")
    for part in [
        row("silver_weather_daily", "unique", "date-location_key", composite),
        row("gold_dim_location", "unique", "location_key", loc_dupes),
        row("gold_dim_date", "unique", "date_day", date_dupes),
        row("gold_fct_weather_daily", "relationships", "location_key", orphans),
    ]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


def rebuild_marts(bronze: DataFrame, places: DataFrame, root: str) -> Marts:
    """Build silver (view), the three gold tables (full rebuilds) and run the tests.

    The fact is written first; the date dimension is derived from the written
    fact (one row per silver row, so the same dates), which spares a second
    evaluation of the silver window.
    """
    silver = materialize_view(silver_weather(bronze), "silver_weather_daily")
    fact, fact_nulls = materialize_counted(
        fct_weather_daily(silver), f"{root}/gold_fct_weather_daily", ["date_day", "location_key"]
    )
    dim_date, date_nulls = materialize_counted(dim_date_rows(fact, "date_day"), f"{root}/gold_dim_date", ["date_day"])
    dim_location, location_nulls = materialize_counted(
        dim_location_rows(places), f"{root}/gold_dim_location", ["location_key"]
    )
    nulls = {
        "silver_weather_daily": {"date": fact_nulls["date_day"], "location_key": fact_nulls["location_key"]},
        "gold_dim_location": location_nulls,
        "gold_dim_date": date_nulls,
        "gold_fct_weather_daily": fact_nulls,
    }
    tests = materialize_table(mart_tests(fact, dim_date, dim_location, nulls), f"{root}/mart_tests")
    return Marts(silver, fact, dim_date, dim_location, tests, root)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_defaults(spark)
    return scan_table(spark, data_dir, "weather_rows")


def build_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver weather over ``weather_rows``, published as the view ``silver_weather_daily``."""
    return materialize_view(silver_weather(_bronze(spark, data_dir)), "silver_weather_daily")


def fact_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact computed on read (no table written)."""
    return fct_weather_daily(silver_weather(_bronze(spark, data_dir)))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold location table from ``places`` and return it."""
    apply_session_defaults(spark)
    root = new_run_folder(spark, "dim-location")
    return materialize_table(dim_location_rows(scan_table(spark, data_dir, "places")), f"{root}/gold_dim_location")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold date table and return it.

    Silver keeps one row for every (date, location_key) that occurs, so its
    dates are exactly the dates of bronze; the distinct dates are taken from
    the cast bronze rows without evaluating the dedupe window.
    """
    root = new_run_folder(spark, "dim-date")
    days = dim_date_rows(cast_weather(_bronze(spark, data_dir)), "date")
    return materialize_table(days, f"{root}/gold_dim_date")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from ``weather_rows`` and ``places``; return the fact."""
    bronze = _bronze(spark, data_dir)
    places = scan_table(spark, data_dir, "places")
    return rebuild_marts(bronze, places, new_run_folder(spark, "marts")).fact


def test_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten data tests over a fresh build, one row per test."""
    bronze = _bronze(spark, data_dir)
    places = scan_table(spark, data_dir, "places")
    return rebuild_marts(bronze, places, new_run_folder(spark, "marts")).tests


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the six columns the weather models declare not null."""
    bronze = _bronze(spark, data_dir)
    fact = fct_weather_daily(silver_weather(bronze))
    places = scan_table(spark, data_dir, "places")
    f = null_counts(fact, ["date_day", "location_key"])
    loc = null_counts(places, ["location_key"])
    days = dim_date_rows(cast_weather(bronze), "date")
    dd = null_counts(days, ["date_day"])

    def row(model, column, counts, value):
        return counts.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(value).cast(T.LongType()).alias("null_rows"),
        )

    parts = [
        row("silver_weather_daily", "date", f, "date_day"),
        row("silver_weather_daily", "location_key", f, "location_key"),
        row("gold_dim_location", "location_key", loc, "location_key"),
        row("gold_dim_date", "date_day", dd, "date_day"),
        row("gold_fct_weather_daily", "date_day", f, "date_day"),
        row("gold_fct_weather_daily", "location_key", f, "location_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the two dimension keys, with their number of rows."""
    bronze = _bronze(spark, data_dir)
    places = scan_table(spark, data_dir, "places")
    loc = repeated_values(places, F.col("location_key")).select(
        F.lit("gold_dim_location").alias("model"), F.lit("location_key").alias("column_name"),
        "key_value", "occurrences",
    )
    days = dim_date_rows(cast_weather(bronze), "date")
    dd = repeated_values(days, F.date_format("date_day", "yyyy-MM-dd")).select(
        F.lit("gold_dim_date").alias("model"), F.lit("date_day").alias("column_name"),
        "key_value", "occurrences",
    )
    return loc.unionByName(dd)


def check_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated date-and-place composites among the loaded rows, before dedupe."""
    return repeated_values(_bronze(spark, data_dir), composite_key("date", "location_key"), "composite_key")


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row whose place key is missing from the location dimension."""
    fact = fact_from_bronze(spark, data_dir).select("date_day", "location_key")
    return dq.check_orphans(fact, scan_table(spark, data_dir, "places"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# ---------------------------------------------------------------------------

SILVER_WEATHER_SQL = """
SELECT date, location_key, latitude, longitude, temp_max, temp_min, precip_sum, source, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY date, location_key
    ORDER BY ingested_at DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             temp_max DESC NULLS LAST, temp_min DESC NULLS LAST, precip_sum DESC NULLS LAST,
             source DESC NULLS LAST) AS rn
  FROM weather_rows)
WHERE rn = 1
"""

FACT_SQL = f"""
SELECT date AS date_day, location_key, temp_max, temp_min, precip_sum
FROM ({SILVER_WEATHER_SQL})
"""

DIM_DATE_SQL = """
SELECT date_day,
       CAST(year(date_day) AS BIGINT) AS year,
       CAST(month(date_day) AS BIGINT) AS month,
       CAST(day(date_day) AS BIGINT) AS day,
       strftime(date_day, '%Y-%m') AS year_month
FROM (SELECT DISTINCT date AS date_day FROM weather_rows)
"""

DIM_LOCATION_SQL = """
SELECT location_key, city, state, region, latitude, longitude FROM places
"""

CHECK_NOT_NULL_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT 'silver_weather_daily' AS model, 'date' AS column_name,
       CAST(count(*) FILTER (WHERE date_day IS NULL) AS BIGINT) AS null_rows FROM f
UNION ALL SELECT 'silver_weather_daily', 'location_key',
       CAST(count(*) FILTER (WHERE location_key IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'gold_dim_location', 'location_key',
       CAST(count(*) FILTER (WHERE location_key IS NULL) AS BIGINT) FROM places
UNION ALL SELECT 'gold_dim_date', 'date_day', CAST(0 AS BIGINT)
UNION ALL SELECT 'gold_fct_weather_daily', 'date_day',
       CAST(count(*) FILTER (WHERE date_day IS NULL) AS BIGINT) FROM f
UNION ALL SELECT 'gold_fct_weather_daily', 'location_key',
       CAST(count(*) FILTER (WHERE location_key IS NULL) AS BIGINT) FROM f
"""

CHECK_UNIQUE_SQL = """
SELECT 'gold_dim_location' AS model, 'location_key' AS column_name, location_key AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM places WHERE location_key IS NOT NULL GROUP BY location_key HAVING count(*) > 1
UNION ALL
SELECT 'gold_dim_date', 'date_day', strftime(date_day, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT date AS date_day FROM weather_rows)
GROUP BY date_day HAVING count(*) > 1
"""

CHECK_UNIQUE_COMPOSITE_SQL = """
SELECT strftime(date, '%Y-%m-%d') || '-' || location_key AS composite_key,
       CAST(count(*) AS BIGINT) AS occurrences
FROM weather_rows
WHERE location_key IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_ORPHANS_SQL = f"""
SELECT f.date_day, f.location_key
FROM ({FACT_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM places d WHERE d.location_key = f.location_key)
"""

TEST_MARTS_SQL = f"""
WITH f AS ({FACT_SQL}),
d AS (SELECT DISTINCT date AS date_day FROM weather_rows),
t AS (
  SELECT 'silver_weather_daily' AS model, 'not_null' AS test, 'date' AS column_name,
         count(*) FILTER (WHERE date_day IS NULL) AS failures FROM f
  UNION ALL SELECT 'silver_weather_daily', 'not_null', 'location_key',
         count(*) FILTER (WHERE location_key IS NULL) FROM f
  UNION ALL SELECT 'silver_weather_daily', 'unique', 'date-location_key', count(*) FROM (
         SELECT strftime(date_day, '%Y-%m-%d') || '-' || location_key AS k FROM f
         WHERE location_key IS NOT NULL GROUP BY k HAVING count(*) > 1)
  UNION ALL SELECT 'gold_dim_location', 'not_null', 'location_key',
         count(*) FILTER (WHERE location_key IS NULL) FROM places
  UNION ALL SELECT 'gold_dim_location', 'unique', 'location_key', count(*) FROM (
         SELECT location_key FROM places WHERE location_key IS NOT NULL
         GROUP BY location_key HAVING count(*) > 1)
  UNION ALL SELECT 'gold_dim_date', 'not_null', 'date_day',
         count(*) FILTER (WHERE date_day IS NULL) FROM d
  UNION ALL SELECT 'gold_dim_date', 'unique', 'date_day', count(*) FROM (
         SELECT date_day FROM d WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)
  UNION ALL SELECT 'gold_fct_weather_daily', 'not_null', 'date_day',
         count(*) FILTER (WHERE date_day IS NULL) FROM f
  UNION ALL SELECT 'gold_fct_weather_daily', 'not_null', 'location_key',
         count(*) FILTER (WHERE location_key IS NULL) FROM f
  UNION ALL SELECT 'gold_fct_weather_daily', 'relationships', 'location_key', count(*) FROM f
         WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.location_key = f.location_key)
)
SELECT model, test, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""
