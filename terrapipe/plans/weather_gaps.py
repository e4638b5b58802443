"""An unbroken daily temperature series for every place.

Days that were never loaded, or came without a value, are estimated from what was
measured around them.  Measured days get an estimate too, made without their own
value, so that the two can be compared: this shows how good the estimates are, and
which measurements are out of line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapipe.plans.marts import FACT_SQL, fact_from_bronze
from terrapipe.session import new_run_folder
from terrapipe.sources.tables import materialize_table

# Days on either side of a day whose measurements make its estimate, with what to
# assume for a measure that has no other value anywhere.
NEAR_DAYS = 15
TYPICAL = {"temp_max": 20.0, "temp_min": 10.0}


def _totals(value: Column, over=None) -> list[Column]:
    """Sum and number of the values, over a window if one is given."""
    both = F.sum(value), F.count(value)
    return [c.over(over) for c in both] if over else list(both)


def _mean_of_others(total: Column, n: Column, own: Column) -> Column:
    """Mean of a group's values without ``own``; NULL if there are no others.

    The totals are decimals, so nothing of the own value is left after the subtraction.
    """
    rest = total - F.coalesce(own, F.lit(0).cast("decimal(18,6)"))
    return F.try_divide(rest.cast("double"), n - own.isNotNull().cast("long"))


def unbroken_days(fact: DataFrame, first, last) -> DataFrame:
    """One row per non-NULL place of ``fact`` and day from ``first`` to ``last``.

    Every row of the fact also stands for the missing days up to the next row, so
    the calendar needs no join.  Measures of missing days are NULL.
    """
    order = Window.partitionBy("location_key").orderBy("date_day")
    begin = F.when(F.lag("date_day").over(order).isNull(), F.lit(first)).otherwise(F.col("date_day"))
    end = F.coalesce(F.date_sub(F.lead("date_day").over(order), 1), F.lit(last))
    spans = fact.where(F.col("location_key").isNotNull()).select("*", begin.alias("_begin"), end.alias("_end"))
    days = spans.select("location_key", "date_day", *TYPICAL, F.explode(F.sequence("_begin", "_end")).alias("_day"))
    return days.select(
        "location_key",
        F.col("_day").alias("date_day"),
        *[F.when(F.col("_day") == F.col("date_day"), F.col(m)).alias(m) for m in TYPICAL],
    )


def fill_gaps(fact: DataFrame, near_days: int = NEAR_DAYS) -> DataFrame:
    """Each place's temperatures for every day of the fact's span, with estimates.

    ``fact`` has one row per place and day.  An estimate is the first of these that
    exists, always without the values measured there on that day:

    1. the place's mean over ``near_days`` days before and after;
    2. the mean of the other places on that day, moved by how much this place
       usually differs from all places;
    3. the place's own mean, the other places' mean of that day, the mean of everything;
    4. a typical value, if the measure has just one value in all.

    It is NULL only if the fact has no value of the measure.  Values that are no
    finite numbers are kept as measured and used for no estimate.  An empty fact
    gives no rows.
    """
    exact = {m: F.expr(f"try_cast({m} AS DECIMAL(18,6))") for m in TYPICAL}
    span = fact.agg(
        F.min("date_day").alias("first"),
        F.max("date_day").alias("last"),
        *[c.alias(f"{m}_{part}") for m in TYPICAL for part, c in zip(("sum", "n"), _totals(exact[m]))],
    ).first()
    # One row per calendar day, so it can be broadcast.
    by_day = fact.groupBy("date_day").agg(
        *[c.alias(f"_{m}_{part}") for m in TYPICAL for part, c in zip(("sum", "n"), _totals(exact[m]))]
    )
    place = Window.partitionBy("location_key")
    near = place.orderBy(F.unix_date("date_day")).rangeBetween(-near_days, near_days)
    means = unbroken_days(fact, span["first"], span["last"]).select(
        "*",
        *[_mean_of_others(*_totals(exact[m], near), exact[m]).alias(f"_{m}_near") for m in TYPICAL],
        *[_mean_of_others(*_totals(exact[m], place), exact[m]).alias(f"_{m}_place") for m in TYPICAL],
    )

    def estimate(m: str) -> Column:
        if not span[f"{m}_n"]:
            return F.lit(None).cast("double")
        here = F.col(f"_{m}_place")
        day = _mean_of_others(F.col(f"_{m}_sum"), F.col(f"_{m}_n"), exact[m])
        every = _mean_of_others(F.lit(span[f"{m}_sum"]), F.lit(span[f"{m}_n"]), exact[m])
        return F.coalesce(f"_{m}_near", day + here - every, here, day, every, F.lit(TYPICAL[m]))

    return means.join(F.broadcast(by_day), "date_day", "left").select(
        "location_key", "date_day", *TYPICAL, *[estimate(m).alias(f"est_{m}") for m in TYPICAL]
    )


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken daily temperatures of every place in the weather fact."""
    fact = fact_from_bronze(spark, data_dir).select("location_key", "date_day", *TYPICAL)
    return fill_gaps(materialize_table(fact, f"{new_run_folder(spark, 'weather-gaps')}/fact"))


def _estimate_sql(m: str) -> str:
    others = lambda over: f"(sum({m}) OVER ({over}) - coalesce({m}, 0)) / nullif(count({m}) OVER ({over}) - count({m}) OVER own, 0)"
    here = f"avg({m}) OVER (PARTITION BY location_key ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"
    day, every = others("PARTITION BY date_day"), others("")
    return f"""CASE WHEN count({m}) OVER () > 0 THEN coalesce(
         avg({m}) OVER (PARTITION BY location_key ORDER BY date_day RANGE BETWEEN INTERVAL {NEAR_DAYS} DAY PRECEDING
                        AND INTERVAL {NEAR_DAYS} DAY FOLLOWING EXCLUDE CURRENT ROW),
         {day} + {here} - {every}, {here}, {day}, {every}, {TYPICAL[m]}) END AS est_{m}"""


# Reference SQL (DuckDB).
FILL_WEATHER_GAPS_SQL = f"""
WITH f AS ({FACT_SQL}),
grid AS (
  SELECT location_key, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM (SELECT DISTINCT location_key FROM f), (SELECT min(date_day) AS first, max(date_day) AS last FROM f)),
g AS (
  SELECT grid.*, temp_max, temp_min
  FROM grid LEFT JOIN f ON f.location_key IS NOT DISTINCT FROM grid.location_key AND f.date_day = grid.date_day)
SELECT * FROM (
  SELECT *, {_estimate_sql("temp_max")}, {_estimate_sql("temp_min")}
  FROM g WINDOW own AS (PARTITION BY location_key, date_day))
WHERE location_key IS NOT NULL
"""
