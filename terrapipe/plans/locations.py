"""A location dimension in which every weather and price row finds its place.

The place table repeats keys, and weather and prices use keys that it lacks.  The repaired
dimension has one row for each key that any of the three tables uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.operators.dedupe import latest_per_key
from terrapipe.operators.quality import check_orphans, repeated_values
from terrapipe.plans.marts import LOCATION_COLUMNS, SILVER_ORDER, SILVER_WEATHER_SQL
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.tables import overwrite_staging, scan_table

PLACE_ORDER = ["_geocoded", "latitude", "longitude", "city", "state", "region"]


def repaired_locations(places: DataFrame, weather: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per key that places, weather or prices use.

    A key of ``places`` gets one whole row of it, if possible one with both coordinates.
    Any other key has no city, state or region, and the coordinates of its latest weather.
    """
    geocoded = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    known = latest_per_key(
        places.where("location_key IS NOT NULL").withColumn("_geocoded", geocoded), ["location_key"], PLACE_ORDER
    ).select(*LOCATION_COLUMNS)
    keys = places.select("location_key").distinct()
    seen = latest_per_key(
        weather.where("location_key IS NOT NULL").join(keys, "location_key", "left_anti"),
        ["location_key"], ["date", *SILVER_ORDER],
    ).select("location_key", "latitude", "longitude")
    priced = prices.select("location_key").where("location_key IS NOT NULL").distinct().join(keys, "location_key", "left_anti")
    added = priced.join(seen, "location_key", "full_outer")
    return known.unionByName(added, allowMissingColumns=True).select(*LOCATION_COLUMNS)


def location_report(places: DataFrame, repaired: DataFrame, weather: DataFrame) -> DataFrame:
    """What the repair did and whether the dimension passes its tests: name and number of rows."""
    known = places.select("location_key").where("location_key IS NOT NULL").distinct()
    counts = {
        "places_without_key": places.where("location_key IS NULL"),
        "keys_repeated_in_places": repeated_values(places, F.col("location_key")),
        "keys_added": repaired.join(known, "location_key", "left_anti"),
        "failed_not_null": repaired.where("location_key IS NULL"),
        "failed_unique": repeated_values(repaired, F.col("location_key")),
        "failed_relationships": check_orphans(weather.where("location_key IS NOT NULL").select("location_key"), repaired),
    }
    return _union([rows.agg(F.lit(name).alias("name"), F.count("*").alias("rows")) for name, rows in counts.items()])


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def repair_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the repaired location dimension, with a report next to it in the run folder."""
    apply_session_defaults(spark)
    root = new_run_folder(spark, "repair-locations")
    places, weather, prices = (scan_table(spark, data_dir, name) for name in ("places", "weather_rows", "price_rows"))
    repaired = overwrite_staging(repaired_locations(places, weather, prices), f"{root}/gold_dim_location")
    location_report(places, repaired, weather).write.parquet(f"{root}/report")
    return repaired


REPAIR_LOCATION_DIMENSION_SQL = f"""
WITH known AS (
  SELECT location_key, city, state, region, latitude, longitude FROM places WHERE location_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY
    latitude IS NOT NULL AND longitude IS NOT NULL DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST) = 1),
seen AS (
  SELECT location_key, latitude, longitude FROM ({SILVER_WEATHER_SQL}) WHERE location_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY date DESC) = 1),
used AS (SELECT location_key FROM weather_rows UNION SELECT location_key FROM price_rows)
SELECT * FROM known
UNION ALL
SELECT u.location_key, NULL, NULL, NULL, s.latitude, s.longitude FROM used u LEFT JOIN seen s ON u.location_key = s.location_key
WHERE u.location_key IS NOT NULL AND u.location_key NOT IN (SELECT location_key FROM known)
"""
