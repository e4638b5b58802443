"""Streams whose input comes in pieces, late, twice or revised, against working through it in order."""

import datetime as dt
import json
import os

import pytest

from terrapipe.plans import prices
from terrapipe.schemas import LISTING_PAGES, PRICE_ROWS, WEATHER_DELIVERIES, WEATHER_ROWS, WORKBOOK_VERSIONS
from terrapipe.sources.tables import scan_table
from terrapipe.streaming import deliveries, revisions
from terrapipe.streaming.jobs import folder_stream

from oracle import assert_same, normalize_rows, spark_rows
from test_prices import X, workbook_rows
from test_streaming import land_in_parts

DAY = dt.date(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_deliveries_against_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(deliveries.stream_weather_deliveries(spark, data), deliveries.STREAM_WEATHER_DELIVERIES_SQL, data)


def piece(n, run, requests, no, temp, hour=0, status=200, day=DAY):
    body = json.dumps({"daily": {"time": [day.isoformat()], "temperature_2m_max": [temp], "temperature_2m_min": [0.0],
                                 "precipitation_sum": [0.0]}})
    at = dt.datetime(2024, 3, 2) + dt.timedelta(hours=hour)
    return n, run, requests, no, f"place{no}", 1.0, 2.0, day, day, at, status, body


def test_a_run_is_held_until_it_is_complete(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    april = dt.date(2024, 4, 1)
    steps = [
        # Rows that arrive, what bronze then holds by run, and the runs that are held.
        ([piece(1, 7, 3, 2, 7.2), piece(2, 8, 1, 1, 8.1)], {8.1}, {7: "incomplete"}),
        ([piece(3, 7, 3, 1, 7.1), piece(4, 7, 3, 3, 0.0, status=500)], {8.1}, {7: "incomplete"}),
        ([piece(5, 7, 3, 3, 7.3, hour=1), piece(5, 7, 3, 3, 7.3, hour=1)], {8.1, 7.2, 7.3}, {}),
        # A later answer to the same request counts instead, an earlier one does not.
        ([piece(6, 7, 3, 2, 9.2, hour=2), piece(7, 7, 3, 3, 9.3, hour=-5), piece(8, 9, 1, 1, 9.1, day=april)], {8.1, 9.2, 7.3, 9.1}, {}),
        # A run that turns out to be larger is no longer complete, and its month becomes empty.
        ([piece(9, 9, 2, 9, 0.0, day=april)], {8.1, 9.2, 7.3}, {9: "incomplete"}),
    ]
    target = spark.createDataFrame([], WEATHER_ROWS)
    for n, (rows, temps, held) in enumerate(steps):
        spark.createDataFrame(rows, WEATHER_DELIVERIES).coalesce(1).write.parquet(f"{landing}/{n}")
        stream = folder_stream(spark, f"{landing}/*", "weather_deliveries")
        got = deliveries.maintain_bronze_from_deliveries(spark, target, stream, root)
        assert {r.temp_max for r in got.collect()} == temps
        assert {r.run_id: r.reason for r in deliveries.held_runs(spark, root).collect()} == held


def test_order_of_deliveries_does_not_matter(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    land_in_parts(scan_table(spark, sf0001, "weather_deliveries"), landing, "delivery_id", 3, reverse=True)
    stream = folder_stream(spark, landing, "weather_deliveries", max_files_per_trigger=1)
    got = deliveries.maintain_bronze_from_deliveries(spark, scan_table(spark, sf0001, "weather_rows"), stream, f"{scratch}/run")
    assert_same(got, deliveries.STREAM_WEATHER_DELIVERIES_SQL, sf0001)


def visit_by_visit(spark, folder):
    """Every page in order, each link compared with what its URL gave last, in plain Python."""
    pages = scan_table(spark, folder, "feed_pages")
    cells = scan_table(spark, folder, "workbook_versions")
    content, priced = {}, {}
    for r in cells.collect():
        content.setdefault(r.file, {}).setdefault(r.published_at, set()).add((r.sheet_idx, r.row_idx, tuple(r.cells)))
    for r in revisions.version_prices(cells).collect():
        priced.setdefault((r.url, r.published_at), []).append(r)
    links = {}
    for r in prices.page_links(pages).where("NOT bad_date").orderBy("pos").collect():
        links.setdefault(r.page_id, []).append(r.url)
    table = {k: [tuple(r) for r in rows] for k, rows in _by_key(scan_table(spark, folder, "price_rows").collect()).items()}
    last = {}
    for page in pages.select("page_id", "fetched_at").orderBy("fetched_at", "page_id").collect():
        batch = {}
        for url in links.get(page.page_id, []):
            online = [at for at in content.get(url, {}) if at <= page.fetched_at]
            rows = priced.get((url, max(online))) if online else None
            if rows and content[url][max(online)] != last.get(url):
                last[url] = content[url][max(online)]
                for r in rows:
                    day = page.fetched_at.date() if r.date == revisions.VISIT_DAY else r.date
                    batch.setdefault((day, r.location_key, r["product"]), (r.price, r.currency, r.unit, r.source, page.fetched_at))
        for key, values in batch.items():
            table[key] = [(*key, *values)] * max(1, len(table.get(key, [])))
    return normalize_rows([row for rows in table.values() for row in rows])


def _by_key(rows):
    found = {}
    for n, r in enumerate(rows):
        key = (r.date, r.location_key, r["product"])
        found.setdefault(key if None not in key else (n, key), []).append(r)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revisions_match_visits_in_order(spark, request, folder, scratch):
    data = request.getfixturevalue(folder)
    pages, landing, root = scan_table(spark, data, "feed_pages"), f"{scratch}/landing", f"{scratch}/run"
    land_in_parts(pages, landing, "page_id", 2, reverse=True)
    stream = folder_stream(spark, landing, "feed_pages", max_files_per_trigger=1)
    cells, target = scan_table(spark, data, "workbook_versions"), scan_table(spark, data, "price_rows")
    got = spark_rows(revisions.maintain_prices_from_revisions(spark, stream, cells, target, root))
    assert got == visit_by_visit(spark, data)
    # Started again, with some pages delivered a second time, it changes nothing.
    pages.limit(3).write.mode("append").parquet(landing)
    again = revisions.maintain_prices_from_revisions(spark, folder_stream(spark, landing, "feed_pages"), cells, target, root)
    assert spark_rows(again) == got


def test_a_corrected_workbook_is_loaded_again(spark, scratch):
    url = f"https://www.gov.br/f/{X}_2024-03-03_2024-03-09.xlsx"
    at = lambda day: dt.datetime(2024, 3, day)
    versions = [(f, at(day), *rest) for day, price in ((10, 6.0), (12, 6.0), (14, 7.0)) for f, *rest in workbook_rows(url, dt.date(2024, 3, 9), price)]
    html = f'<a href="{url}">a</a><a href="{url.replace("03-09", "03-10")}">gone</a>'
    pages = [(n, "e", at(day), "http://p", html) for n, day in enumerate((9, 11, 13, 15))]
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    spark.createDataFrame(pages, LISTING_PAGES).write.parquet(landing)
    table = revisions.maintain_prices_from_revisions(
        spark, folder_stream(spark, landing, "feed_pages"), spark.createDataFrame(versions, WORKBOOK_VERSIONS),
        spark.createDataFrame([], PRICE_ROWS), root)
    assert {(r["product"], r.price, r.ingested_at) for r in table.collect()} == {("gasolina", 7.0, at(15)), ("etanol", 5.0, at(15))}
    loads = spark.read.parquet(f"{root}/loaded_prices").where("url IS NOT NULL").select("page_id").distinct()
    # The unchanged version of the 12th is not loaded again.
    assert {r.page_id for r in loads.collect()} == {1, 3}
    misses = {(r.page_id, os.path.basename(r.url), r.reason) for r in revisions.failed_visits(spark, root).collect()}
    gone = {(n, f"{X}_2024-03-03_2024-03-10.xlsx", "download") for n in range(4)}
    assert misses == gone | {(0, f"{X}_2024-03-03_2024-03-09.xlsx", "download")}
