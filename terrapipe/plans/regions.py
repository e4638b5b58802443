"""Weather and fuel prices side by side, per region and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.plans.marts import FACT_SQL, fact_from_bronze
from terrapipe.plans.prices import LATEST_PRICE_PER_KEY_SQL, latest_price_per_key
from terrapipe.sources.tables import scan_table

FUELS = ("gasolina", "etanol")


def _totals(values: dict[str, Column]) -> list[Column]:
    """Sum and number of the non-NULL values, from which means of any grouping follow."""
    return [f(v).alias(f"{name}_{part}") for name, v in values.items() for part, f in (("sum", F.sum), ("n", F.count))]


def monthly_by_region(fact: DataFrame, prices: DataFrame, places: DataFrame) -> DataFrame:
    """Day counts, weather means, price counts and fuel means per region and month.

    Both inputs are added up per place and month before they meet the places, so
    only those totals are joined.  A place's region is its greatest non-NULL one;
    places without any belong to region NULL.  Prices without a date are left out.
    """
    weather = {"temp_max": F.col("temp_max"), "temp_min": F.col("temp_min"), "precip": F.col("precip_sum")}
    fuels = {fuel: F.when(F.col("product") == fuel, F.col("price")) for fuel in FUELS}
    month = lambda day: F.date_format(day, "yyyy-MM").alias("year_month")
    days = fact.groupBy("location_key", month("date_day")).agg(F.count("*").alias("weather_days"), *_totals(weather))
    points = (
        prices.where(F.col("date").isNotNull())
        .groupBy("location_key", month("date"))
        .agg(F.count("*").alias("price_points"), *_totals(fuels))
    )
    regions = places.where(F.col("location_key").isNotNull()).groupBy("location_key").agg(F.max("region").alias("region"))
    totals = days.unionByName(points, allowMissingColumns=True).join(regions, "location_key", "left")

    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    mean = lambda name: F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(f"avg_{name}")
    return totals.groupBy("region", "year_month").agg(
        count("weather_days"), *map(mean, weather), count("price_points"), *map(mean, fuels)
    )


def region_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily weather fact and the latest weekly prices, per region and month."""
    return monthly_by_region(
        fact_from_bronze(spark, data_dir), latest_price_per_key(spark, data_dir), scan_table(spark, data_dir, "places")
    )


# Reference SQL (DuckDB).
REGION_MONTHLY_SQL = f"""
WITH g AS (SELECT location_key, max(region) AS region FROM places WHERE location_key IS NOT NULL GROUP BY 1),
w AS (
  SELECT region, strftime(date_day, '%Y-%m') AS year_month, count(*) AS weather_days, avg(temp_max) AS avg_temp_max,
         avg(temp_min) AS avg_temp_min, avg(precip_sum) AS avg_precip
  FROM ({FACT_SQL}) f LEFT JOIN g ON g.location_key = f.location_key GROUP BY 1, 2),
p AS (
  SELECT region, strftime(date, '%Y-%m') AS year_month, count(*) AS price_points,
         avg(price) FILTER (WHERE product = 'gasolina') AS avg_gasolina,
         avg(price) FILTER (WHERE product = 'etanol') AS avg_etanol
  FROM ({LATEST_PRICE_PER_KEY_SQL}) l LEFT JOIN g ON g.location_key = l.location_key
  WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT CASE WHEN w.year_month IS NULL THEN p.region ELSE w.region END AS region,
       coalesce(w.year_month, p.year_month) AS year_month, coalesce(weather_days, 0) AS weather_days,
       avg_temp_max, avg_temp_min, avg_precip, coalesce(price_points, 0) AS price_points, avg_gasolina, avg_etanol
FROM w FULL JOIN p ON w.region IS NOT DISTINCT FROM p.region AND w.year_month = p.year_month
"""
