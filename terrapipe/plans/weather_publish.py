"""Carry weather loads into the published daily fact, month by month.

A load touches few months.  Only their rows are ranked again and compared with the
published fact.  The differences are the feed of changes for downstream users, and
months that have any are replaced; all other files of the fact stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.plans.marts import FACT_SQL, _bronze, fct_weather_daily, silver_weather
from terrapipe.plans.weather import INGEST_WEATHER_SQL, ingest_runs
from terrapipe.schemas import FACT_WEATHER_DAILY, WEATHER_ROWS
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.bronze import init_bronze, months_of, replace_months, touched_months, with_month
from terrapipe.sources.tables import overwrite_staging, scan_table

FACT = "gold_fct_weather_daily"
MEASURES = ["temp_max", "temp_min", "precip_sum"]


def with_former(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` with their ``change`` against ``old`` and the former values.

    Rows are matched on day and place, a missing place being a place of its own.
    ``change`` is ``insert``, ``update`` or, for equal measures, NULL; NULL equals only NULL.
    Both sides have each day and place once.  Facts that were just ranked lie together by
    day and place already, so they are not shuffled again.
    """
    columns = ["date_day", "location_key", *MEASURES]
    sides = new.select(*columns, F.lit(True).alias("_new")).unionByName(
        old.where(F.col("date_day").isNotNull()).select(*columns, F.lit(False).alias("_new"))
    )
    matched = sides.groupBy("date_day", "location_key").agg(
        F.max("_new").alias("_is_new"), F.min("_new").alias("_inserted"),
        *[F.max(F.when(F.col("_new"), F.col(m))).alias(m) for m in MEASURES],
        *[F.max(F.when(~F.col("_new"), F.col(m))).alias(f"old_{m}") for m in MEASURES],
    )
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"old_{m}"))
    return matched.where("_is_new").select(
        "date_day", "location_key", F.when(F.col("_inserted"), "insert").when(differs, "update").alias("change"),
        *MEASURES, *[f"old_{m}" for m in MEASURES],
    )


def publish_changes(
    spark: SparkSession,
    batch: DataFrame,
    bronze_path: str,
    fact_path: str,
    root: str,
    bronze_base: DataFrame | None = None,
    fact_base: DataFrame | None = None,
) -> DataFrame:
    """Bring the fact at ``fact_path`` up to date after ``batch`` went into bronze; return the changes.

    The changes are written to ``root/changes`` before the fact, and each month of the
    fact is replaced by the last step.  A load that fails earlier leaves the fact as it
    was, and running it again publishes the same changes.  Without changes nothing is
    written.  Months that a table does not hold yet come from its base.
    """
    touched = with_month(batch, "date").select("month").distinct()
    rows = touched_months(spark, bronze_path, WEATHER_ROWS, touched, bronze_base)
    old = touched_months(spark, fact_path, FACT_WEATHER_DAILY, touched, fact_base, "date_day")
    new = overwrite_staging(with_former(old, fct_weather_daily(silver_weather(rows))), f"{root}/touched_fact")
    changes = overwrite_staging(new.where("change IS NOT NULL"), f"{root}/changes")
    months = months_of(with_month(changes, "date_day"))
    if months:
        fact = with_month(new.select("date_day", "location_key", *MEASURES), "date_day")
        replace_months(fact.where(F.col("month").isin(list(months))), fact_path)
    return changes


def publish_weather_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the landed responses change in the daily fact, after publishing it."""
    apply_session_defaults(spark)
    root = root or new_run_folder(spark, "publish-weather")
    bronze_path, fact_path, staged = f"{root}/bronze", f"{root}/{FACT}", f"{root}/_stg_weather_daily_load"
    base = _bronze(spark, data_dir)
    fact = fct_weather_daily(silver_weather(base))
    init_bronze(base.limit(0), bronze_path)
    init_bronze(fact.limit(0), fact_path, "date_day")
    ingest_runs(spark, scan_table(spark, data_dir, "weather_responses"), bronze_path, staged,
                f"{root}/rejected_runs", base)
    batch = spark.read.schema(WEATHER_ROWS).parquet(staged)
    return publish_changes(spark, batch, bronze_path, fact_path, root, base, fact)


_FACTS_SQL = f"""
loaded AS ({INGEST_WEATHER_SQL}),
new_fact AS ({FACT_SQL.replace("weather_rows", "loaded")}),
old_fact AS ({FACT_SQL})
"""

PUBLISH_WEATHER_CHANGES_SQL = "WITH " + _FACTS_SQL + """
SELECT n.date_day, n.location_key, CASE WHEN o.date_day IS NULL THEN 'insert' ELSE 'update' END AS change,
       n.temp_max, n.temp_min, n.precip_sum,
       o.temp_max AS old_temp_max, o.temp_min AS old_temp_min, o.precip_sum AS old_precip_sum
FROM new_fact n LEFT JOIN old_fact o
  ON n.date_day = o.date_day AND n.location_key IS NOT DISTINCT FROM o.location_key
WHERE o.date_day IS NULL OR n.temp_max IS DISTINCT FROM o.temp_max
   OR n.temp_min IS DISTINCT FROM o.temp_min OR n.precip_sum IS DISTINCT FROM o.precip_sum
"""
