import datetime as dt

import pytest

from terrapipe.plans import regions, weather_audit as audit
from terrapipe.schemas import PLACES, WEATHER_ROWS

from oracle import assert_same, duck

D = dt.date
T0 = dt.datetime(2024, 3, 1)


def bronze_row(day, key, value, hours, source="s"):
    at = None if hours is None else T0 + dt.timedelta(hours=hours)
    return D(2024, 1, day), key, 1.0, 2.0, value, 0.0, 0.0, source, at


@pytest.mark.parametrize("job,sql", [
    (audit.weather_value_history, audit.VALUE_HISTORY_SQL),
    (audit.weather_lost_updates, audit.LOST_UPDATES_SQL),
    (lambda spark, folder: audit.plan_weather_backfill(spark, folder).drop("url"), audit.MISSING_STRETCHES_SQL),
], ids=["history", "lost", "backfill"])
def test_against_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def test_region_report(spark, sf001, odd):
    # Means are added up in another order here, so they agree only to the last digits.
    for folder in (sf001, odd):
        want = {r[:2]: r[2:] for r in duck(folder).execute(regions.REGION_MONTHLY_SQL).fetchall()}
        rows = regions.region_monthly_report(spark, folder).collect()
        got = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
        assert len(rows) == len(got) and got.keys() == want.keys()
        for key, values in want.items():
            for a, b in zip(got[key], values, strict=True):
                assert a == b if a is None or b is None else a == pytest.approx(b, rel=1e-12)


def test_values_that_return_are_a_new_version(spark):
    rows = [bronze_row(1, "a", v, h) for h, v in enumerate([None, None, 5.0, None])]
    rows += [rows[0], bronze_row(1, "a", 9.0, None), bronze_row(1, None, 9.0, 1)]
    got = audit.value_history(spark.createDataFrame(rows, WEATHER_ROWS)).orderBy("version").collect()
    hour = lambda t: t and (t - T0).seconds // 3600
    assert [(r.version, hour(r.valid_from), hour(r.valid_to), r.loads, r.temp_max) for r in got] == [
        (1, 0, 2, 2, None), (2, 2, 3, 1, 5.0), (3, 3, None, 1, None)]


def test_missing_stretches(spark):
    places = spark.createDataFrame(
        [("a", None, None, None, 1.0, 2.0), ("a", None, None, None, 1.5, 0.5), ("new", None, None, None, 3.0, 4.0),
         ("full", None, None, None, 0.0, 0.0), ("nowhere", None, None, None, None, 4.0)], PLACES)
    rows = [bronze_row(d, k, None, 0) for k, days in {"a": (2, 5, 6), "full": range(1, 8), "other": (3,)}.items() for d in days]
    got = audit.missing_stretches(places, spark.createDataFrame(rows, WEATHER_ROWS)).collect()
    assert {(r.location_key, r.latitude, r.start_date.day, r.end_date.day, r.days) for r in got} == {
        ("a", 1.5, 1, 1, 1), ("a", 1.5, 3, 4, 2), ("a", 1.5, 7, 7, 1), ("new", 3.0, 1, 7, 7)}
    assert all(f"start_date={r.start_date}&end_date={r.end_date}" in r.url for r in got)
