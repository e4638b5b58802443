import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapipe.plans import locations, marts
from terrapipe.schemas import PLACES, WEATHER_ROWS
from terrapipe.sources.tables import scan_table

from oracle import assert_same

JOBS = [
    ("build_silver_weather", marts.SILVER_WEATHER_SQL),
    ("dim_date", marts.DIM_DATE_SQL),
    ("dim_location", marts.DIM_LOCATION_SQL),
    ("build_marts", marts.FACT_SQL),
    ("check_not_null", marts.CHECK_NOT_NULL_SQL),
    ("check_unique", marts.CHECK_UNIQUE_SQL),
    ("check_unique_composite", marts.CHECK_UNIQUE_COMPOSITE_SQL),
    ("check_orphans", marts.CHECK_ORPHANS_SQL),
    ("test_marts", marts.TEST_MARTS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_against_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(marts, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", JOBS[:4], ids=[j[0] for j in JOBS[:4]])
def test_odd_tables(spark, odd, name, sql):
    assert_same(getattr(marts, name)(spark, odd), sql, odd)


def ts(day, hour):
    return dt.datetime(2024, 3, day, hour, 0)


def hand_bronze(spark):
    d1, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    rows = [
        (d1, "a", -22.9, -43.2, 30.0, 20.0, 0.0, "open-meteo", ts(2, 6)),
        (d1, "a", -22.9, -43.2, None, 20.0, 0.0, "open-meteo", ts(3, 6)),
        (d1, "a", -22.9, -43.2, 35.0, 20.0, 0.0, "open-meteo", None),
        (d3, "ghost", -22.9, -43.2, 25.0, 20.0, 0.0, "open-meteo", ts(4, 6)),
        (d3, None, -22.9, -43.2, 26.0, 20.0, 0.0, "open-meteo", ts(4, 6)),
        (d3, None, -22.9, -43.2, 26.0, 20.0, 0.0, "open-meteo", ts(4, 6)),
    ]
    return spark.createDataFrame(rows, WEATHER_ROWS)


def test_latest_whole_row_wins(spark):
    silver = marts.silver_weather(hand_bronze(spark))
    got = {(r.date.day, r.location_key): r.temp_max for r in silver.collect()}
    # The latest load wins even with a NULL measure; identical copies collapse.
    assert got == {(1, "a"): None, (3, "ghost"): 25.0, (3, None): 26.0}


def test_ties_break_on_remaining_columns(spark):
    d = dt.date(2024, 3, 1)
    rows = [
        (d, "a", -22.9, -43.2, 30.0, 20.0, 1.0, "x", ts(2, 6)),
        (d, "a", -22.9, -43.2, 31.0, 20.0, None, "x", ts(2, 6)),
        (d, "a", -22.9, -43.2, None, 25.0, 9.0, "x", ts(2, 6)),
    ]
    df = spark.createDataFrame(rows, WEATHER_ROWS)
    for parts in (1, 3):
        (row,) = marts.silver_weather(df.repartition(parts)).collect()
        assert row.temp_max == 31.0


def test_silver_is_idempotent(spark, sf0001):
    silver = marts.build_silver_weather(spark, sf0001)
    again = marts.silver_weather(silver)
    assert sorted(map(tuple, silver.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_silver_plan_limits_rows_before_the_shuffle(spark, sf0001):
    plan = marts.build_silver_weather(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # A plan is printed from its result down, so what runs before the shuffle stands below it.
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning")[1]


def test_strict_cast_fails_on_bad_value(spark):
    bad = spark.createDataFrame([("2024-13-45", "a")], "date string, location_key string")
    bronze = bad.select(
        "date", "location_key",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in WEATHER_ROWS.fields[2:]],
    )
    with pytest.raises(Exception):
        marts.silver_weather(bronze).collect()


def test_tests_catch_planted_faults(spark, scratch):
    bronze = hand_bronze(spark)
    places = spark.createDataFrame(
        [("a", "Rio", "RJ", "sudeste", -22.9, -43.2), ("a", "Rio", "RJ", "sudeste", -22.9, -43.2),
         (None, "X", "RJ", None, None, None)], PLACES)
    built = marts.rebuild_marts(bronze, places, scratch)
    res = {(r.model, r.test, r.column_name): r.failures for r in built.tests.collect()}
    assert res[("gold_fct_weather_daily", "relationships", "location_key")] == 2
    assert res[("gold_fct_weather_daily", "not_null", "location_key")] == 1
    assert res[("silver_weather_daily", "not_null", "location_key")] == 1
    assert res[("gold_dim_location", "unique", "location_key")] == 1
    assert res[("gold_dim_location", "not_null", "location_key")] == 1
    assert res[("gold_dim_date", "unique", "date_day")] == 0
    assert built.dim_date.count() == 2
    assert len(res) == 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_locations(spark, request, folder):
    data = request.getfixturevalue(folder)
    repaired = locations.repair_location_dimension(spark, data)
    assert_same(repaired, locations.REPAIR_LOCATION_DIMENSION_SQL, data)
    places, weather, prices = (scan_table(spark, data, name) for name in ("places", "weather_rows", "price_rows"))
    report = {r.name: r["rows"] for r in locations.location_report(places, repaired, weather).collect()}
    assert report["keys_added"] > 0 and not any(n for name, n in report.items() if name.startswith("failed"))
    # With its own output in place of the places, nothing changes.
    again = locations.repaired_locations(repaired, weather, prices)
    assert again.exceptAll(repaired).isEmpty() and again.count() == repaired.count()
