"""Hand-made dirty rows with the results they must give."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from terrapipe.functions.formats import plain_decimal, shortest_decimal
from terrapipe.plans import prices, sheets
from terrapipe.schemas import WEATHER_RESPONSES, WEATHER_ROWS
from terrapipe.sources.bronze import init_bronze
from terrapipe.sources.fetch import UrllibTransport, fetch_urls
from terrapipe.sources.workbooks import decode_workbook, read_workbooks
from terrapipe.streaming import jobs

from test_sources import hand_workbook

DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 2, 6)


def body(*days, temp=30.0):
    n = len(days)
    return json.dumps({"daily": {
        "time": list(days), "temperature_2m_max": [temp] * n, "temperature_2m_min": [1.0] * n,
        "precipitation_sum": [0.0] * n}})


def response(request, run, key, text, status=200, at=AT):
    return (request, run, key, 1.5, 2.5, DAY, DAY, at, status, text)


def test_coordinates_always_have_a_text(spark):
    values = [0.012345678901234567, -22.9068, -43.0, 0.0005, 0.0, 120.25, 1e-9, 1e21, 123456789.125, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("v"))).collect()]
    assert got[1:7] == ["-22.9068", "-43.0", "0.0005", "0.0", "120.25", "0.000000001"] and got[-1] is None
    assert [float(g) for g in got[:-1]] == values[:-1] and not any("e" in g.lower() for g in got[:-1])


def test_only_plain_finite_decimals_are_prices(spark):
    texts = ["5.49", "5.49\n", "1e999", "5,49", "-", None, "NaN", "4d", "+.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(plain_decimal(F.col("t"))).collect()] == [5.49, *[None] * 7, 0.5]


def weather_row(day, key, tmax):
    return (day, key, 1.0, 2.0, tmax, 0.0, 0.0, "s", AT)


def month_files(path):
    return {m: sorted(f for f in os.listdir(os.path.join(path, m)) if f.endswith(".parquet"))
            for m in os.listdir(path) if m.startswith("month=")}


def test_upsert_scan_has_a_month_filter(spark, scratch):
    from terrapipe.sources.bronze import touched_months

    path = os.path.join(scratch, "bronze")
    init_bronze(spark.createDataFrame([weather_row(DAY, "a", 1.0)], WEATHER_ROWS), path)
    batch = spark.createDataFrame([("2024-02",), (None,)], "month string")
    plan = touched_months(spark, path, WEATHER_ROWS, batch)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-02" in plan.split("PartitionFilters: [")[1]


def test_unreadable_workbook_next_to_a_good_one(spark):
    files = spark.createDataFrame(
        [("good", hand_workbook()), ("bad", b"not a zip"), ("cut", hand_workbook()[:200])], "file string, content binary")
    rows = read_workbooks(files).collect()
    assert sum(r.file == "good" and r.error is None for r in rows) == 4
    assert {r.file for r in rows if r.error} == {"bad", "cut"}


def test_sheet_rows_without_numbers_are_counted():
    import io
    import zipfile

    source, out = zipfile.ZipFile(io.BytesIO(hand_workbook())), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in source.namelist():
            text = source.read(name).decode().replace('<row r="2">', "<row>").replace('<row r="3">', "<row>")
            z.writestr(name, text)
    assert [(s, r) for s, r, _ in decode_workbook(out.getvalue())] == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_malformed_urls_give_error_rows(spark):
    urls = ["http://exa mple.invalid/a b", "http://[bad", "no-scheme", "http://host:port/x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.error for r in fetch_urls(df, UrllibTransport(timeout=1.0), partitions=1).collect()}
    assert set(got) == set(urls) and all(got.values())


def test_response_stream_goes_on_after_a_restart(spark, scratch):
    data = os.path.join(scratch, "data")
    target = [weather_row(dt.date(2024, 3, 1), "a", 10.0)]
    spark.createDataFrame(target, WEATHER_ROWS).write.parquet(f"{data}/weather_rows.parquet")
    landed = f"{data}/weather_responses.parquet"
    first = [response(1, 1, "a", body("2024-03-01", temp=20.0)), response(2, 1, "b", body("2024-03-01", temp=21.0))]
    spark.createDataFrame(first, WEATHER_RESPONSES).write.parquet(landed)
    folder = os.path.join(scratch, "run")
    jobs.stream_weather_responses(spark, data, folder)
    later = [response(3, 2, "c", body("2024-03-01", temp=30.0), at=dt.datetime(2024, 3, 3))]
    spark.createDataFrame(later, WEATHER_RESPONSES).write.mode("append").parquet(landed)
    got = jobs.stream_weather_responses(spark, data, folder).collect()
    assert {r.location_key: r.temp_max for r in got} == {"a": 20.0, "b": 21.0, "c": 30.0}


def test_building_price_queries_starts_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    prices.pick_price_files(spark, sf0001)
    prices.price_feed_status(spark, sf0001)
    prices.price_load_history(spark, sf0001)
    assert set(tracker.getJobIdsForGroup()) == before


def test_layout_search_is_unlimited_by_default(spark):
    header = ["ESTADO", "MUNICÍPIO", "PRODUTO", "PREÇO MÉDIO REVENDA"]
    row = ["RJ", "RIO DE JANEIRO", "GASOLINA COMUM", "5.5"]
    cells = spark.createDataFrame([("f", 12, 300, header), ("f", 12, 301, row)],
                                  "file string, sheet_idx int, row_idx int, cells array<string>")
    assert [r.price for r in sheets.workbook_prices(cells).collect()] == [5.5]
    assert sheets.workbook_prices(cells, search_rows=120).count() == 0
