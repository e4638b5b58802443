import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from terrapipe.plans import weather_reports as reports

from oracle import assert_same

REPORTS = [
    ("latest_weather_per_location", reports.LATEST_WEATHER_SQL),
    ("weather_monthly_summary", reports.MONTHLY_SUMMARY_SQL),
    ("weather_coverage_gaps", reports.COVERAGE_GAPS_SQL),
    ("weather_monthly_extremes", reports.MONTHLY_EXTREMES_SQL),
    ("weather_load_freshness", reports.LOAD_FRESHNESS_SQL),
    ("places_without_coordinates", reports.PLACES_WITHOUT_COORDINATES_SQL),
    ("weather_replayed_loads", reports.REPLAYED_LOADS_SQL),
    ("weather_revisions", reports.REVISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_reports_against_reference_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same(getattr(reports, name)(spark, folder), sql, folder)


def _response(rid, run, key, body, status=200, lat=-22.9, at=None):
    at = at or dt.datetime(2024, 3, 31, 6, 0)
    return (rid, run, key, lat, -43.2, dt.date(2024, 3, 1), dt.date(2024, 3, 2), at, status,
            body if isinstance(body, str) else json.dumps(body))


def test_monthly_extremes_by_hand(spark):
    cols = ["date_day", "location_key", "temp_max", "temp_min", "precip_sum"]
    d = dt.date
    fact = spark.createDataFrame([
        (d(2024, 1, 3), "a", 30.0, 20.0, 0.0),
        (d(2024, 1, 1), "a", 30.0, 18.0, 5.0),     # ties the hottest day, earlier: wins
        (d(2024, 1, 9), "a", 25.0, 18.0, 5.0),     # ties coldest and wettest, later: loses
        (d(2024, 2, 1), "a", None, None, None),    # a month with no measures
        (d(2024, 1, 2), None, 10.0, 1.0, 2.0),     # NULL place forms its own group
        (None, "a", 99.0, -99.0, 99.0),            # undated rows are left out
    ], "date_day date, location_key string, temp_max double, temp_min double, precip_sum double")
    got = {(r.location_key, r.year_month): tuple(r)[2:] for r in reports.monthly_extremes(fact.select(*cols)).collect()}
    assert got == {
        ("a", "2024-01"): (d(2024, 1, 1), 30.0, d(2024, 1, 1), 18.0, d(2024, 1, 1), 5.0),
        ("a", "2024-02"): (None, None, None, None, None, None),
        (None, "2024-01"): (d(2024, 1, 2), 10.0, d(2024, 1, 2), 1.0, d(2024, 1, 2), 2.0),
    }
