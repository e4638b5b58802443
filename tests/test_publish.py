"""The published fact after small loads, mended runs, and weather as known at a price load."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from terrapipe.plans import known_weather, marts, weather_publish
from terrapipe.schemas import PRICE_ROWS, WEATHER_ROWS

from oracle import assert_same

AT = dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(weather_publish.publish_weather_changes(spark, data), weather_publish.PUBLISH_WEATHER_CHANGES_SQL, data)
    assert_same(known_weather.weather_known_at_price_load(spark, data), known_weather.WEATHER_KNOWN_AT_PRICE_LOAD_SQL, data)


def row(month, key, temp, at=AT):
    return dt.date(2024, month, 1), key, 1.0, 2.0, temp, 0.0, 0.0, "s", at


def test_ranked_facts_are_compared_without_another_shuffle(spark, sf0001):
    old = marts.fact_from_bronze(spark, sf0001)
    new = old.withColumn("temp_max", F.col("temp_max") + 1)
    compared = weather_publish.with_former(old, new)
    assert compared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    changes = {r.change for r in compared.where("temp_max IS NOT NULL").collect()}
    assert changes == {"update"} and compared.count() == old.count()


def test_prices_see_only_weather_loaded_before_them(spark):
    day = dt.date(2024, 3, 9)
    at = lambda d: dt.datetime(2024, 3, d)
    price = lambda key, loaded: (day, key, "gasolina", 5.0, "BRL", "u", "s", loaded)
    version = lambda d, temp, loaded, key="a": (dt.date(2024, 3, d), key, 1.0, 2.0, temp, 0.0, 1.0, "s", loaded)
    rows = [
        version(3, 10.0, at(4)), version(3, 20.0, at(10)), version(3, 30.0, at(12)),  # corrected before and after the price
        version(9, None, at(11)), version(8, 50.0, at(12)), version(2, 99.0, at(4)), version(7, 99.0, None),
    ]
    prices = spark.createDataFrame([price("a", at(11)), price("b", at(11)), price(None, at(11))], PRICE_ROWS)
    got = known_weather.prices_with_known_weather(prices, spark.createDataFrame(rows, WEATHER_ROWS)).collect()
    assert {(r.location_key, r.known_days, r.revised_days, r.avg_temp_max, r.total_precip) for r in got} == {
        ("a", 2, 1, 20.0, 2.0), ("b", 0, 0, None, None)}


def test_weather_is_read_once_for_all_prices(spark):
    weather_rows = spark.range(5).selectExpr(
        "DATE'2024-03-09' AS date", "string(id) AS location_key", *[f"double(id) AS {c}" for c in marts.SILVER_ORDER[1:6]],
        "'s' AS source", "TIMESTAMP'2024-03-10' AS ingested_at")
    prices = spark.createDataFrame([(dt.date(2024, 3, 9), "3", "etanol", 5.0, "BRL", "u", "s", AT)], PRICE_ROWS)
    got = known_weather.prices_with_known_weather(prices, weather_rows)
    assert got._jdf.queryExecution().sparkPlan().toString().count("Range (") == 1
    assert [(r.known_days, r.avg_temp_max) for r in got.collect()] == [(1, 3.0)]
