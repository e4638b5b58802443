import datetime as dt
import json
import os

from pyspark.sql import functions as F

from terrapipe.operators.upsert import merge_rows
from terrapipe.plans import marts, prices
from terrapipe.schemas import TABLES, WEATHER_RESPONSES, WEATHER_ROWS
from terrapipe.sources.tables import scan_table
from terrapipe.streaming import jobs

from oracle import spark_rows
from test_prices import X, workbook_rows


def land_in_parts(df, folder, part_col, parts, reverse=False):
    """Write ``df`` into ``folder`` as one file per bucket of ``part_col``, in a chosen order."""
    bucket = F.abs(F.hash(F.col(part_col).cast("string"))) % parts
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for i in order:
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_silver_stream_matches_batch_under_any_split(spark, sf0001, scratch):
    bronze = scan_table(spark, sf0001, "weather_rows")
    landing = os.path.join(scratch, "landing")
    land_in_parts(bronze, landing, "ingested_at", 5, reverse=True)
    stream = jobs.folder_stream(spark, landing, "weather_rows", max_files_per_trigger=1)
    got = jobs.maintain_silver(spark, stream, os.path.join(scratch, "out"))
    assert spark_rows(got) == spark_rows(marts.build_silver_weather(spark, sf0001))


def test_silver_stream_restarts_from_checkpoint(spark, sf0001, scratch):
    bronze = scan_table(spark, sf0001, "weather_rows")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    bucket = F.abs(F.hash(F.col("location_key"))) % 2
    bronze.where(bucket == 0).write.parquet(landing + "/a")
    stream = jobs.folder_stream(spark, landing + "/*", "weather_rows")
    jobs.maintain_silver(spark, stream, root)
    # more rows land after the stop; the restarted query reads only those
    bronze.where((bucket != 0) | bucket.isNull()).write.parquet(landing + "/b")
    silver_path = f"{root}/silver_weather_daily"
    jobs.run_to_end(jobs.folder_stream(spark, landing + "/*", "weather_rows"),
                    jobs.silver_batch_writer(spark, silver_path), f"{root}/_checkpoints/silver")
    from terrapipe.sources.bronze import read_bronze

    got = read_bronze(spark, silver_path, "weather_rows")
    assert spark_rows(got) == spark_rows(marts.build_silver_weather(spark, sf0001))


def test_response_stream_writes_only_the_months_of_its_runs(spark, scratch):
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    rows = [(day, "a", 1.0, 2.0, 10.0, 0.0, 0.0, "s", dt.datetime(2024, 4, 2)) for day in (march, april)]
    # The earlier run arrives last and changes nothing.  A restart keeps the table as it was at the start.
    for run, temp, given in ((2, 12.0, rows), (1, 11.0, [])):
        # A made-up answer of the weather service.
        body = json.dumps({"daily": {"time": ["2024-04-01"], "temperature_2m_max": [temp], "temperature_2m_min": [0.0],
                                     "precipitation_sum": [0.0]}})
        response = (run, run, "a", 1.0, 2.0, april, april, dt.datetime(2024, 5, run), 200, body)
        spark.createDataFrame([response], WEATHER_RESPONSES).coalesce(1).write.parquet(f"{scratch}/landing/{run}")
        stream = jobs.folder_stream(spark, f"{scratch}/landing/*", "weather_responses")
        target = spark.createDataFrame(given, WEATHER_ROWS)
        got = jobs.maintain_bronze_from_responses(spark, target, stream, f"{scratch}/run")
        assert {(r.date, r.temp_max) for r in got.collect()} == {(march, 10.0), (april, 12.0)}
    assert [f for f in os.listdir(f"{scratch}/run/bronze_weather_daily") if "=" in f] == ["month=2024-04"]


def page_by_page(spark, folder):
    """Brute force: one load run per page, strictly in fetch order, each on the state the last wrote."""
    pages = scan_table(spark, folder, "listing_pages")
    state = scan_table(spark, folder, "load_state")
    cells = scan_table(spark, folder, "sheet_cells")
    table = scan_table(spark, folder, "price_rows")
    order = [r.page_id for r in pages.select("page_id", "fetched_at").orderBy("fetched_at", "page_id").collect()]
    for page_id in order:
        run = prices.FeedRun(pages.where(F.col("page_id") == page_id), state, cells)
        batches = run.first_file_batches().checkpoint()
        table = merge_rows(table, prices.collapse_batches(batches), prices.PRICE_KEYS, prices.PRICE_UPDATES).checkpoint()
        state = prices.advance_state(state, prices.batch_dates(batches), run.cutoffs).checkpoint()
    return table


def test_page_stream_matches_page_by_page_runs(spark, sf001, scratch):
    pages = scan_table(spark, sf001, "listing_pages")
    landing = os.path.join(scratch, "landing")
    land_in_parts(pages, landing, "page_id", 3, reverse=True)
    stream = jobs.folder_stream(spark, landing, "listing_pages", max_files_per_trigger=1)
    got = jobs.maintain_prices_from_pages(
        spark, stream, scan_table(spark, sf001, "load_state"), scan_table(spark, sf001, "sheet_cells"),
        scan_table(spark, sf001, "price_rows"), os.path.join(scratch, "out"))
    assert spark_rows(got) == spark_rows(page_by_page(spark, sf001))


def test_page_stream_goes_on_from_the_earliest_new_page(spark, sf001, scratch):
    """Pages land in two rounds, the older ones last, and the stream is started again for the second."""
    pages, landing, root = scan_table(spark, sf001, "listing_pages"), f"{scratch}/landing", f"{scratch}/out"
    cut = pages.agg(F.expr("percentile_approx(unix_timestamp(fetched_at), 0.5)")).first()[0]
    late = F.unix_timestamp("fetched_at") >= cut
    for part, wanted in enumerate((late, ~late)):
        pages.where(wanted).coalesce(1).write.parquet(f"{landing}/{part}")
        got = jobs.maintain_prices_from_pages(
            spark, jobs.folder_stream(spark, f"{landing}/*", "listing_pages"), scan_table(spark, sf001, "load_state"),
            scan_table(spark, sf001, "sheet_cells"), scan_table(spark, sf001, "price_rows"), root)
    assert spark_rows(got) == spark_rows(page_by_page(spark, sf001))
    assert jobs.feed_runs(spark, root).count() == pages.count()


def test_page_stream_reads_as_many_sheets_as_the_batch_load(spark, scratch):
    url, day = f"https://www.gov.br/f/{X}_2024-12-01_2024-12-07.xlsx", dt.date(2024, 12, 7)
    cells = [(f, 8, *rest) for f, _, *rest in workbook_rows(url, day, 6.0)]
    page = (1, "combustiveis_rj", dt.datetime(2024, 12, 8), "http://p", f'<a href="{url}">w</a>')
    for name, rows in (("listing_pages", [page]), ("load_state", []), ("sheet_cells", cells), ("price_rows", [])):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.stream_price_pages(spark, scratch).count() == prices.ingest_prices(spark, scratch).count() == 0
