"""Weather next to fuel prices as it was known when each price was loaded.

Weather is fetched again and again and corrected on the way.  A price that is judged
by today's values would know more than anyone did at the time, so each price gets the
latest version of each day that was already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.plans.marts import SILVER_ORDER, _bronze
from terrapipe.plans.prices import LATEST_PRICE_PER_KEY_SQL, latest_price_per_key

MEASURES = ["temp_max", "temp_min", "precip_sum"]
# What ranks the rows of a day and place, down to the last measure.
VERSION = SILVER_ORDER[:1 + max(map(SILVER_ORDER.index, MEASURES))]


def prices_with_known_weather(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Each price with the weather of its week as it was known when the price was loaded.

    A day counts with the latest row loaded not later than the price (``known_days``).
    ``revised_days`` of them have other measures by now.  Weather crosses the network
    once: the few prices of a place and day go to its weather rows, where both versions
    are found.
    """
    keys = ["date", "location_key", "product"]
    priced = prices.where(F.col("date").isNotNull() & F.col("location_key").isNotNull())
    wanted = priced.select(
        "location_key", F.explode(F.sequence(F.date_sub("date", 6), F.col("date"))).alias("_day"),
        F.struct("date", "product", F.col("ingested_at").alias("known_at")).alias("_price"),
    ).groupBy("_day", "location_key").agg(F.collect_list("_price").alias("_prices"))
    versions = weather.select(F.col("date").alias("_day"), "location_key", F.struct(*VERSION).alias("_version"))
    near = versions.join(wanted, ["_day", "location_key"]).select(
        "_day", "location_key", "_version", F.explode("_prices").alias("_price")
    )
    in_time = F.col("_version.ingested_at") <= F.col("_price.known_at")
    known = (
        near.groupBy("_day", "location_key", F.col("_price.date").alias("date"), F.col("_price.product").alias("product"))
        .agg(F.max("_version").alias("_now"), F.max(F.when(in_time, F.col("_version"))).alias("_row"))
        .where(F.col("_row").isNotNull())
    )
    revised = F.lit(False)
    for m in MEASURES:
        revised = revised | ~F.col(f"_row.{m}").eqNullSafe(F.col(f"_now.{m}"))
    weeks = known.groupBy(*keys).agg(
        F.count("*").alias("known_days"), F.count_if(revised).alias("revised_days"),
        F.avg("_row.temp_max").alias("avg_temp_max"), F.sum("_row.precip_sum").alias("total_precip"),
    )
    return priced.select(*keys, "price", "ingested_at").join(weeks, keys, "left").select(
        *keys, "price", "ingested_at", F.coalesce("known_days", F.lit(0)).alias("known_days"),
        F.coalesce("revised_days", F.lit(0)).alias("revised_days"), "avg_temp_max", "total_precip",
    )


def weather_known_at_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated price with its week's weather, free of later corrections."""
    return prices_with_known_weather(latest_price_per_key(spark, data_dir), _bronze(spark, data_dir))


_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in SILVER_ORDER)

WEATHER_KNOWN_AT_PRICE_LOAD_SQL = f"""
WITH p AS (SELECT * FROM ({LATEST_PRICE_PER_KEY_SQL}) WHERE date IS NOT NULL AND location_key IS NOT NULL),
now AS (
  SELECT * FROM weather_rows
  QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY {_ORDER_SQL}) = 1),
known AS (
  SELECT p.date AS week, p.product, w.* FROM p JOIN weather_rows w
    ON w.location_key = p.location_key AND w.date BETWEEN p.date - INTERVAL 6 DAY AND p.date
   AND w.ingested_at <= p.ingested_at
  QUALIFY row_number() OVER (
    PARTITION BY p.date, p.location_key, p.product, w.date ORDER BY {_ORDER_SQL.replace(", ", ", w.").replace("ingested_at", "w.ingested_at", 1)}) = 1)
SELECT p.date, p.location_key, p.product, p.price, p.ingested_at,
       count(k.date) AS known_days,
       count(k.date) FILTER (WHERE k.temp_max IS DISTINCT FROM n.temp_max OR k.temp_min IS DISTINCT FROM n.temp_min
                             OR k.precip_sum IS DISTINCT FROM n.precip_sum) AS revised_days,
       avg(k.temp_max) AS avg_temp_max, sum(k.precip_sum) AS total_precip
FROM p LEFT JOIN known k ON k.week = p.date AND k.location_key = p.location_key AND k.product = p.product
LEFT JOIN now n ON n.date = k.date AND n.location_key = k.location_key
GROUP BY ALL
"""
