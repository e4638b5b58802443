"""Reports over small made-up tables, with results worked out by hand."""

import datetime as dt

from terrapipe.plans import marts, prices, weather_reports
from terrapipe.schemas import LISTING_PAGES, LOAD_STATE, PLACES, PRICE_ROWS, SHEET_CELLS, WEATHER_ROWS


def day(n, month=3):
    return dt.date(2024, month, n)


def at(n):
    return dt.datetime(2024, 4, n, 6)


def weather(date, key, high, low, rain, loaded):
    return date, key, 1.0, 2.0, high, low, rain, "made-up", loaded


WEATHER = [
    weather(day(1), "a", 30.0, 20.0, 1.0, at(1)),
    weather(day(1), "a", 32.0, 20.0, 1.0, at(2)),  # revised
    weather(day(4), "a", 34.0, None, 2.0, at(2)),
    weather(day(4), "a", 34.0, None, 2.0, at(2)),  # the same load twice
    weather(day(1, 4), "a", None, 15.0, None, at(3)),
    weather(day(2), "b", 10.0, 5.0, 0.0, at(1)),
    weather(day(2), None, 11.0, 6.0, 0.5, at(1)),
]


def folder(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_weather_reports(spark, scratch):
    places = [("a", "A", "X", "n", 1.0, 2.0), ("a", "A", "X", "n", 1.0, 2.0), ("b", "B", "X", "n", None, 2.0),
              ("c", "C", "X", "n", 1.0, 2.0), ("d", "D", "X", "n", 1.0, None), (None, "E", "X", "n", None, None)]
    data = folder(spark, scratch, weather_rows=(WEATHER, WEATHER_ROWS), places=(places, PLACES))
    assert rows(weather_reports.latest_weather_per_location(spark, data)) == [
        ("a", day(1, 4), None, 15.0, None), ("b", day(2), 10.0, 5.0, 0.0)]
    assert rows(weather_reports.weather_monthly_summary(spark, data)) == [
        ("a", "2024-03", 2, 33.0, 34.0, 20.0, 3.0), ("a", "2024-04", 1, None, None, 15.0, None),
        ("b", "2024-03", 1, 10.0, 10.0, 5.0, 0.0), (None, "2024-03", 1, 11.0, 11.0, 6.0, 0.5)]
    # From 1 March to 1 April are 32 days.
    assert rows(weather_reports.weather_coverage_gaps(spark, data)) == [
        ("a", day(1), day(1, 4), 3, 29), ("b", day(2), day(2), 1, 0)]
    assert rows(weather_reports.weather_load_freshness(spark, data)) == [
        ("a", 5, day(1, 4), at(3)), ("c", 0, None, None)]
    assert rows(weather_reports.places_without_coordinates(spark, data)) == [
        ("b", "B", "X", "n", "latitude"), ("d", "D", "X", "n", "longitude"), (None, "E", "X", "n", "both")]
    assert rows(weather_reports.weather_replayed_loads(spark, data)) == [("a", at(2), 3, 1)]
    assert rows(weather_reports.weather_revisions(spark, data)) == [
        (day(1), "a", 2, 2, at(1), at(2), True), (day(2), "b", 1, 1, at(1), at(1), False),
        (day(4), "a", 2, 1, at(2), at(2), False), (day(1, 4), "a", 1, 1, at(3), at(3), False)]
    assert rows(marts.check_unique_composite(spark, data)) == [("2024-03-01-a", 2), ("2024-03-04-a", 2)]


def test_price_reports(spark, scratch):
    link = "https://example.org/resumo_semanal_lpc_{0}_{1}.xlsx"
    weeks = [("2024-11-24", "2024-11-30"), ("2024-12-01", "2024-12-07"), ("2024-12-08", "2024-12-14")]
    urls = [link.format(*week) for week in weeks]
    html = " ".join(f'<a href="{url}">' for url in reversed(urls))
    header = ["DATA INICIAL", "DATA FINAL", "ESTADO", "MUNICÍPIO", "PRODUTO", "PREÇO MÉDIO REVENDA"]
    cells = []
    for url, (start, end), price in zip(urls, weeks, ["5.0", "6.0", "none"]):
        cells += [(url, 0, 0, header), (url, 0, 1, [start, end, "RJ", "RIO DE JANEIRO", "GASOLINA", price])]
    place, fuel = "rio_de_janeiro_rj_sudeste", "gasolina"
    stored = [(dt.date(2024, 12, 7), place, fuel, price, "BRL", "R$/litro", "made-up", at(n)) for n, price in ((1, 1.0), (2, 2.0))]
    data = folder(
        spark, scratch, sheet_cells=(cells, SHEET_CELLS), price_rows=(stored, PRICE_ROWS), load_state=([], LOAD_STATE),
        listing_pages=([(1, "feed", at(1), "https://example.org/", html)], LISTING_PAGES),
    )
    assert [(r.date, r.price) for r in prices.latest_price_per_key(spark, data).collect()] == [(dt.date(2024, 12, 7), 2.0)]
    (status,) = prices.price_feed_status(spark, data).collect()
    # The newest workbook has no readable price, so the next one is chosen.
    assert (status.links, status.eligible_links, status.chosen_url) == (3, 3, urls[1])
    loaded = {(r.date, r.price) for r in prices.ingest_prices_all(spark, data).collect()}
    assert loaded == {(dt.date(2024, 11, 30), 5.0), (dt.date(2024, 12, 7), 6.0)}
