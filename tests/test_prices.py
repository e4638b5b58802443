import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapipe.plans import prices
from terrapipe.schemas import LISTING_PAGES, LOAD_STATE, PRICE_ROWS, SHEET_CELLS

from oracle import assert_same

JOBS = [
    ("price_load_cutoffs", prices.PRICE_LOAD_CUTOFFS_SQL),
    ("discover_price_links", prices.DISCOVER_PRICE_LINKS_SQL),
    ("pick_price_files", prices.PICK_PRICE_FILES_SQL),
    ("price_file_rejects", prices.PRICE_FILE_REJECTS_SQL),
    ("price_feed_status", prices.PRICE_FEED_STATUS_SQL),
    ("ingest_prices", prices.INGEST_PRICES_SQL),
    ("ingest_prices_state", prices.INGEST_PRICES_STATE_SQL),
    ("ingest_prices_all", prices.INGEST_PRICES_ALL_SQL),
    ("latest_price_per_key", prices.LATEST_PRICE_PER_KEY_SQL),
    ("prices_with_weather", prices.PRICES_WITH_WEATHER_SQL),
    ("price_weekly_changes", prices.PRICE_WEEKLY_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_against_reference_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same(getattr(prices, name)(spark, folder), sql, folder)


X = "resumo_semanal_lpc"
PAGE = "".join([
    f'<a href="/f/{X}_2024-03-10_2024-03-16.xlsx">a</a>',
    f'<a href="https://www.gov.br/f/{X}_2024-03-10_2024-03-16.xlsx">dup</a>',
    f'<a href="/f/{X}_2024-03-03_2024-03-09.xlsx">b</a>',
    f'<a href="/f/{X}_2024-02-25_2024-03-02.xlsx">c</a>',
    f"<a href='/f/{X}_2024-03-17_2024-03-23.xlsx'>single quotes</a>",
    f'<a HREF="/f/{X}_2023-01-01_2023-01-07.XLSX">upper</a>',
    f'<a href="/f/{X}_2024-02-30_2024-02-31.xlsx">impossible</a>',
    '<a href="/f/notes.pdf">pdf</a>',
])


def hand_pages(spark, html=PAGE):
    return spark.createDataFrame(
        [(1, "combustiveis_rj", dt.datetime(2024, 3, 20, 6, 0), "https://example.test/page", html)], LISTING_PAGES)


def hand_state(spark, day=dt.date(2024, 3, 2)):
    return spark.createDataFrame([("anp", "combustiveis_rj", day, dt.datetime(2024, 3, 3, 6, 0))], LOAD_STATE)


def test_links_in_page_order_with_eligibility(spark):
    pages = hand_pages(spark)
    cut = prices.load_cutoffs(pages, hand_state(spark), dt.date(2024, 3, 31))
    rows = prices.with_eligibility(prices.page_links(pages), cut).orderBy("pos").collect()
    got = [(r.pos, r.url.rsplit("/", 1)[1], r.week_end, r.bad_date, r.eligible) for r in rows]
    assert got == [
        (0, f"{X}_2024-03-10_2024-03-16.xlsx", dt.date(2024, 3, 16), False, True),
        (1, f"{X}_2024-03-03_2024-03-09.xlsx", dt.date(2024, 3, 9), False, True),
        (2, f"{X}_2024-02-25_2024-03-02.xlsx", dt.date(2024, 3, 2), False, False),
        (3, f"{X}_2023-01-01_2023-01-07.XLSX", None, False, True),
        (4, f"{X}_2024-02-30_2024-02-31.xlsx", None, True, False),
    ]
    assert rows[0].url == f"https://www.gov.br/f/{X}_2024-03-10_2024-03-16.xlsx"


def test_cutoff_without_state(spark):
    pages = hand_pages(spark)
    empty = spark.createDataFrame([], LOAD_STATE)
    (row,) = prices.load_cutoffs(pages, empty, dt.date(2024, 3, 31)).collect()
    assert row.last_loaded_date is None and row.cutoff == dt.date(2024, 1, 7)


def test_latest_state_row_wins(spark):
    pages = hand_pages(spark)
    state = spark.createDataFrame([
        ("anp", "combustiveis_rj", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)),
        ("anp", "combustiveis_rj", None, dt.datetime(2024, 2, 2)),
        ("other", "combustiveis_rj", dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)),
    ], LOAD_STATE)
    (row,) = prices.load_cutoffs(pages, state, dt.date(2024, 3, 31)).collect()
    assert row.last_loaded_date is None and row.cutoff == dt.date(2024, 1, 7)


def workbook_rows(url, day, price):
    header = ["DATA INICIAL", "DATA FINAL", "ESTADO", "MUNICÍPIO", "PRODUTO", "PREÇO MÉDIO REVENDA"]
    start = (day - dt.timedelta(days=6)).isoformat()
    return [
        (url, 0, 0, header),
        (url, 0, 1, [start, day.isoformat(), "RJ", "RIO DE JANEIRO", "GASOLINA COMUM", str(price)]),
        (url, 0, 2, [start, day.isoformat(), "RJ", "RIO DE JANEIRO", "ETANOL HIDRATADO", str(price - 2)]),
    ]


def feed_tables(spark, files):
    cells = spark.createDataFrame([r for f in files for r in workbook_rows(*f)], SHEET_CELLS)
    return cells


def test_first_file_then_state_moves_back_unless_monotonic(spark):
    base = f"https://www.gov.br/f/{X}"
    files = [(f"{base}_2024-03-10_2024-03-16.xlsx", dt.date(2024, 3, 16), 6.0),
             (f"{base}_2023-01-01_2023-01-07.XLSX", dt.date(2023, 1, 7), 5.0)]
    pages, state, cells = hand_pages(spark), hand_state(spark), feed_tables(spark, files)
    run = prices.FeedRun(pages, state, cells, dt.date(2024, 3, 31))
    (pick,) = run.picks.collect()
    assert pick.pos == 0
    loaded = prices.batch_dates(run.first_file_batches())
    state1 = prices.advance_state(state, loaded, run.cutoffs)
    assert [r.last_loaded_date for r in state1.collect()] == [dt.date(2024, 3, 16)]
    # next run: position 1 is now below the watermark, the undated-name link loads
    run2 = prices.FeedRun(pages, state1, cells, dt.date(2024, 3, 31))
    (pick2,) = run2.picks.collect()
    assert pick2.pos == 3
    loaded2 = prices.batch_dates(run2.first_file_batches())
    back = prices.advance_state(state1, loaded2, run2.cutoffs)
    kept = prices.advance_state(state1, loaded2, run2.cutoffs, monotonic=True)
    assert [r.last_loaded_date for r in back.collect()] == [dt.date(2023, 1, 7)]
    assert [r.last_loaded_date for r in kept.collect()] == [dt.date(2024, 3, 16)]


def test_failed_download_falls_to_next_link(spark):
    base = f"https://www.gov.br/f/{X}"
    # only the second eligible link has cell rows: the first one failed to download
    files = [(f"{base}_2024-03-03_2024-03-09.xlsx", dt.date(2024, 3, 9), 6.0)]
    run = prices.FeedRun(hand_pages(spark), hand_state(spark), feed_tables(spark, files), dt.date(2024, 3, 31))
    (pick,) = run.picks.collect()
    assert pick.pos == 1
    rejects = {r.url.rsplit("/", 1)[1]: r.reason for r in prices.file_rejects(run.links, run.cells, run.weekly).collect()}
    assert rejects[f"{X}_2024-03-10_2024-03-16.xlsx"] == "download"
    assert rejects[f"{X}_2024-02-30_2024-02-31.xlsx"] == "bad_date"


def test_state_insert_for_new_feed_and_other_rows_untouched(spark):
    pages = hand_pages(spark)
    state = spark.createDataFrame([("anp", "other_feed", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)),
                                   ("anp", "other_feed", dt.date(2023, 1, 1), dt.datetime(2023, 1, 2))], LOAD_STATE)
    cut = prices.load_cutoffs(pages, state, dt.date(2024, 3, 31))
    loaded = spark.createDataFrame([("combustiveis_rj", dt.date(2024, 3, 9))], "entity string, batch_max_date date")
    got = sorted((r.entity, r.last_loaded_date) for r in prices.advance_state(state, loaded, cut).collect())
    assert got == [("combustiveis_rj", dt.date(2024, 3, 9)), ("other_feed", dt.date(2023, 1, 1)),
                   ("other_feed", dt.date(2024, 1, 1))]


def test_catch_up_reaches_a_fixed_point(spark, sf001):
    out = prices.catch_up_price_loads(spark, sf001)
    once = prices.ingest_prices(spark, sf001)
    assert out.count() >= once.count()
    # every weekly price row of a loaded key is a single row per key in the loaded part
    loaded = out.where(F.col("ingested_at") == F.lit(prices.INGESTED_AT))
    assert loaded.groupBy("date", "location_key", "product").count().where("count > 1").count() == 0


def test_weekly_weather_window_is_seven_days(spark):
    p = spark.createDataFrame([(dt.date(2024, 3, 9), "a", "gasolina", 5.0, "BRL", "u", "s", dt.datetime(2024, 3, 10))],
                              PRICE_ROWS)
    fact = spark.createDataFrame(
        [(dt.date(2024, 3, d), "a", float(d), 0.0, 1.0) for d in range(1, 12)],
        "date_day date, location_key string, temp_max double, temp_min double, precip_sum double")
    (row,) = prices.weekly_weather(p, fact).collect()
    assert row.weather_days == 7 and row.avg_temp_max == 6.0 and row.total_precip == 7.0


def test_weekly_changes_by_hand(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (dt.date(2024, 1, 6), "rio", "gasolina", 5.0),
        (dt.date(2024, 1, 13), "rio", "gasolina", 5.5),
        (dt.date(2024, 1, 27), "rio", "gasolina", 0.0),   # a week skipped, then a zero price
        (dt.date(2024, 2, 3), "rio", "gasolina", 1.0),    # change from zero: no percentage
        (dt.date(2024, 1, 13), "rio", "etanol", None),    # NULL price
        (dt.date(2024, 1, 20), "rio", "etanol", 4.0),
        (None, "rio", "etanol", 3.0),                     # undated rows are left out
        (dt.date(2024, 1, 6), None, "gasolina", 6.0),     # NULL place forms its own series
        (dt.date(2024, 1, 13), None, "gasolina", 6.5),
    ]
    prices_df = spark.createDataFrame(
        [(d, k, p, v, "BRL", "R$/litro", "s", t) for d, k, p, v in rows], PRICE_ROWS)
    got = {
        (r.location_key, r.product, r.date): (r.prev_date, r.prev_price, r.price_change, r.pct_change, r.days_between)
        for r in prices.weekly_changes(prices_df).collect()
    }
    assert got == {
        ("rio", "gasolina", dt.date(2024, 1, 6)): (None, None, None, None, None),
        ("rio", "gasolina", dt.date(2024, 1, 13)): (dt.date(2024, 1, 6), 5.0, 0.5, 0.1, 7),
        ("rio", "gasolina", dt.date(2024, 1, 27)): (dt.date(2024, 1, 13), 5.5, -5.5, -1.0, 14),
        ("rio", "gasolina", dt.date(2024, 2, 3)): (dt.date(2024, 1, 27), 0.0, 1.0, None, 7),
        ("rio", "etanol", dt.date(2024, 1, 13)): (None, None, None, None, None),
        ("rio", "etanol", dt.date(2024, 1, 20)): (dt.date(2024, 1, 13), None, None, None, 7),
        (None, "gasolina", dt.date(2024, 1, 6)): (None, None, None, None, None),
        (None, "gasolina", dt.date(2024, 1, 13)): (dt.date(2024, 1, 6), 6.0, 0.5, 0.5 / 6.0, 7),
    }


def history_page_by_page(spark, folder):
    """Brute force: one load run per page in fetch order, each on the state the run before it wrote."""
    from terrapipe.sources.tables import scan_table

    pages = scan_table(spark, folder, "listing_pages")
    state = scan_table(spark, folder, "load_state")
    cells = scan_table(spark, folder, "sheet_cells")
    order = pages.select("entity", "page_id", "fetched_at").orderBy("fetched_at", "page_id").collect()
    rows = []
    for page in order:
        run = prices.FeedRun(pages.where(F.col("page_id") == page.page_id), state, cells)
        (cut,) = run.cutoffs.collect()
        picks = run.picks.collect()
        if picks:
            url, week_end, after = picks[0].url, picks[0].week_end, picks[0].batch_max_date
        else:
            url, week_end, after = None, None, cut.last_loaded_date
        rows.append((page.entity, page.page_id, page.fetched_at, cut.last_loaded_date, cut.cutoff, url, week_end, after))
        state = prices.advance_state(state, prices.batch_dates(run.first_file_batches()), run.cutoffs).checkpoint()
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_history_matches_page_by_page_runs(spark, request, folder):
    from oracle import normalize_rows, spark_rows

    data = request.getfixturevalue(folder)
    got = prices.price_load_history(spark, data)
    assert got.columns == ["entity", "page_id", "fetched_at", "mark_before", "cutoff", "url", "week_end", "mark_after"]
    assert spark_rows(got) == normalize_rows(history_page_by_page(spark, data))
