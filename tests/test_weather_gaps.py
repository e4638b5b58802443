"""Unbroken temperature series: against plain SQL, against left-out values, and over few rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapipe.plans import weather_gaps

from oracle import assert_same

SCHEMA = "location_key string, date_day date, temp_max double, temp_min double"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = weather_gaps.fill_weather_gaps(spark, data)
    assert_same(got, weather_gaps.FILL_WEATHER_GAPS_SQL, data)
    for m in weather_gaps.TYPICAL:
        usual = got.groupBy("location_key").agg(F.avg(m).alias("usual"))
        error = got.join(usual, "location_key").where(F.col(m).isNotNull()).agg(
            F.avg(F.abs(F.col(m) - F.col(f"est_{m}"))).alias("estimate"), F.avg(F.abs(F.col(m) - F.col("usual"))).alias("mean")
        ).first()
        assert error["estimate"] < 0.7 * error["mean"]


def estimates(spark, rows):
    rows = [(key, dt.date(2024, 1, 1) + dt.timedelta(day), high, low) for key, day, high, low in rows]
    got = weather_gaps.fill_gaps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({(r.location_key, r.date_day) for r in got})
    return {(r.location_key, (r.date_day - dt.date(2024, 1, 1)).days): (r.est_temp_max, r.est_temp_min) for r in got}


def test_sources_of_an_estimate(spark):
    nan = float("nan")
    rows = [("a", 0, 10.0, None), ("a", 2, 20.0, None), ("a", 4, nan, None), ("b", 0, 30.0, None), ("b", 60, 50.0, None), (None, 60, 70.0, None)]
    got = estimates(spark, rows)
    assert len(got) == 2 * 61
    assert got["a", 1] == (15.0, None)  # days around
    assert got["a", 0] == (20.0, None)  # its own value does not count
    # Nothing near: the day's mean (60), and "a" (15) is 21 below the mean of all (36).
    assert got["a", 60] == (39.0, None)
    assert got["a", 40] == (15.0, None)  # nobody measured on that day
    changed = estimates(spark, [r if r[:2] != ("b", 60) else ("b", 60, -1e6, None) for r in rows])
    assert changed["b", 60] == got["b", 60]


def test_one_value_and_no_rows(spark):
    assert estimates(spark, [("a", 0, 99.0, None), ("b", 1, None, None)]) == {
        ("a", 0): (20.0, None), ("a", 1): (99.0, None), ("b", 0): (99.0, None), ("b", 1): (99.0, None)}
    assert estimates(spark, []) == {}
