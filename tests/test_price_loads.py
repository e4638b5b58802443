"""Loads that start at listing pages, over a made-up web of pages and workbooks."""

import datetime as dt
import io
import os
import zipfile

import pytest

from terrapipe.plans import price_loads, prices
from terrapipe.schemas import LISTING_PAGES, LOAD_STATE, PRICE_ROWS, SHEET_CELLS
from terrapipe.sources.bronze import init_bronze, read_bronze, upsert_bronze
from terrapipe.sources.fetch import PatientTransport, fetch_into

from oracle import assert_same, same_value
from test_prices import X, workbook_rows
from test_sources import M, PR, R

BASE = f"https://www.gov.br/f/{X}"
AS_OF, AT = dt.date(2024, 3, 31), dt.datetime(2024, 3, 31, 6)


def workbook(day, price):
    """One sheet of inline texts as an XLSX file."""
    rows = "".join(
        f'<row r="{i + 1}">' + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells) + "</row>"
        for _, _, i, cells in workbook_rows("", day, price)
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PR}"><Relationship Id="a" Target="s.xml"/></Relationships>')
        z.writestr("xl/s.xml", f'<worksheet xmlns="{M}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def web(answers, log):
    """A transport that answers from a dictionary and notes each request in a folder."""

    def answer(url):
        with open(f"{log}/requests", "a") as out:
            out.write(url + "\n")
        body = answers.get(url)
        return (404, None, "HTTPError 404") if body is None else (200, body, None)

    return answer


def asked(log):
    """The URLs asked for since the last call."""
    with open(f"{log}/requests", "r+") as found:
        urls = sorted(found.read().split())
        found.truncate(0)
    return urls


def link(name):
    return f'<a href="{BASE}_{name}.xlsx">w</a>'


def test_from_page_addresses_to_prices(spark, scratch):
    good, late, broken, gone = (f"2024-03-{a}_2024-03-{b}" for a, b in (("03", "09"), ("10", "16"), ("17", "23"), ("24", "30")))
    pages = {
        "http://a": link(gone) + link(broken) + link(late) + link(good) + link("2024-02-30_2024-02-31") + link("2023-01-01_2023-01-07"),
        "http://b": link(good),
        "http://c": "no links",
    }
    site = web({u: t.encode() for u, t in pages.items()} | {
        f"{BASE}_{good}.xlsx": workbook(dt.date(2024, 3, 9), 6.0),
        f"{BASE}_{late}.xlsx": workbook(dt.date(2024, 3, 16), 7.0),
        f"{BASE}_{broken}.xlsx": b"not a workbook",
    }, scratch)
    feeds = spark.createDataFrame(
        [(n, e, dt.datetime(2024, 3, 31), f"http://{e}") for n, e in enumerate("abcd")],
        "page_id long, entity string, fetched_at timestamp, url string")
    state = spark.createDataFrame([("anp", "b", dt.date(2024, 3, 9), AT)], LOAD_STATE)
    bronze, root = f"{scratch}/bronze", f"{scratch}/run"
    init_bronze(spark.createDataFrame([], PRICE_ROWS), bronze)
    table, new_state = price_loads.load_feeds(spark, feeds, state, bronze, root, AS_OF, AT, transport=site)
    want = {(dt.date(2024, 3, d), p, v) for d, p, v in [(9, "gasolina", 6.0), (9, "etanol", 4.0), (16, "gasolina", 7.0), (16, "etanol", 5.0)]}
    assert {(r.date, r["product"], r.price) for r in table.collect()} == want
    # Feed b has loaded its only week before; c and d have nothing to load.
    assert {r.entity: r.last_loaded_date for r in new_state.collect()} == {"a": dt.date(2024, 3, 16), "b": dt.date(2024, 3, 9)}
    failures = {(r.entity, r.url.removeprefix(BASE + "_"), r.reason) for r in spark.read.parquet(f"{root}/failures").collect()}
    assert failures == {
        ("a", f"{gone}.xlsx", "download"), ("a", f"{broken}.xlsx", "unreadable"), ("a", "2024-02-30_2024-02-31.xlsx", "bad_date"),
        ("c", "http://c", "no_links"), ("d", "http://d", "page_download"),
    }
    assert len(asked(scratch)) == 4 + 4
    # Started again in the same folder, it asks only for what is missing.
    price_loads.load_feeds(spark, feeds, state, bronze, root, AS_OF, AT, transport=site)
    assert asked(scratch) == sorted(["http://d", f"{BASE}_{gone}.xlsx"])


def test_another_city_and_fuel(spark, scratch):
    page = [(1, "x", AT, "http://a", link("2024-03-03_2024-03-09"))]
    rows = [(f, s, r, [c.replace("RIO DE JANEIRO", "NITERÓI").replace("ETANOL", "DIESEL") for c in cells])
            for f, s, r, cells in workbook_rows(f"{BASE}_2024-03-03_2024-03-09.xlsx", dt.date(2024, 3, 9), 6.0)]
    place = {"city": "NITERÓI", "tokens": ("DIESEL",), "location_key": "niteroi_rj_sudeste"}
    run = prices.FeedRun(spark.createDataFrame(page, LISTING_PAGES), spark.createDataFrame([], LOAD_STATE),
                         spark.createDataFrame(rows, SHEET_CELLS), AS_OF, place=place)
    assert [(r.location_key, r["product"], r.price) for r in run.first_file_batches().collect()] == [("niteroi_rj_sudeste", "diesel", 4.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_against_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(price_loads.backfill_price_weeks(spark, data), price_loads.BACKFILL_PRICE_WEEKS_SQL, data)


def files_below(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_backfill_only_adds_and_only_once(spark, scratch):
    held = [(dt.date(2024, 3, 9), prices.sheets.LOCATION_KEY, "gasolina", None, "BRL", "R$/litro", "hand", AT)]
    bronze = f"{scratch}/bronze"
    init_bronze(spark.createDataFrame(held, PRICE_ROWS), bronze)
    before = files_below(bronze)
    old, new = (f"{BASE}_2024-03-03_2024-03-09{end}" for end in (".xlsx", "_revisado.xlsx"))
    html = f'<a href="{old}">a</a><a href="{new}">b</a><a href="{BASE}_gone.xlsx">c</a>'
    pages = spark.createDataFrame([(1, "x", AT, "http://a", html)], LISTING_PAGES)
    day = dt.date(2024, 3, 9)
    cells = spark.createDataFrame(workbook_rows(old, day, 6.0) + workbook_rows(new, day, 8.0), SHEET_CELLS)
    for _ in range(2):
        table = price_loads.backfill_weeks(spark, pages, cells, bronze, f"{scratch}/run", AS_OF, AT)
        # The stored price stays although it is NULL; the revised workbook has the greater URL.
        assert {(r["product"], r.price, r.source) for r in table.collect()} == {
            ("gasolina", None, "hand"), ("etanol", 6.0, prices.sheets.SOURCE)}
        assert before < files_below(bronze)
    rejects = spark.read.parquet(f"{scratch}/run/rejects").collect()
    assert [(r.url, r.reason) for r in rejects] == [(f"{BASE}_gone.xlsx", "download")]


def test_a_load_writes_only_its_months_beside_the_base(spark, scratch):
    row = lambda month, price: (dt.date(2024, month, 1) if month else None, "k", "gasolina", price, "BRL", "u", "s", AT)
    base = spark.createDataFrame([row(m, float(m)) for m in range(1, 7)] + [row(None, 0.0)], PRICE_ROWS)
    path = f"{scratch}/bronze"
    init_bronze(base.limit(0), path)
    for price in (50.0, 60.0):
        batch = spark.createDataFrame([row(3, price)], PRICE_ROWS)
        upsert_bronze(spark, path, batch, prices.PRICE_KEYS, prices.PRICE_UPDATES, "price_rows", base=base)
        assert {os.path.basename(os.path.dirname(f)) for f in files_below(path)} == {"month=2024-03"}
        got = sorted(r.price for r in read_bronze(spark, path, "price_rows", base).collect())
        assert got == [0.0, 1.0, 2.0, 4.0, 5.0, 6.0, price]


def test_fetch_goes_on_where_it_stopped(spark, scratch):
    site = web({f"http://h/{i}": b"x" for i in range(6)}, scratch)
    urls = spark.createDataFrame([(f"http://h/{i}",) for i in range(8)] * 2 + [(None,)], "url string")
    first = fetch_into(urls.where("url < 'http://h/3'"), f"{scratch}/landed", site)
    assert first.count() == 3 and len(asked(scratch)) == 3
    got = {r.url: r.status for r in fetch_into(urls, f"{scratch}/landed", site).collect()}
    assert asked(scratch) == [f"http://h/{i}" for i in range(3, 8)]
    assert got == {f"http://h/{i}": 200 if i < 6 else 404 for i in range(8)}


def test_busy_hosts_are_asked_again_after_a_pause():
    answers = {"http://h/a": [(429, None, "busy"), (503, None, "busy"), (200, b"x", None)], "http://h/b": [(404, None, "gone")]}
    patient = PatientTransport(lambda url: answers[url].pop(0), tries=3, pause=0.01)
    assert patient("http://h/a") == (200, b"x", None) and patient("http://h/b") == (404, None, "gone")
    assert PatientTransport(lambda url: (500, None, "down"), tries=2, pause=0.0)("http://h") == (500, None, "down")


def test_comparison_forgives_only_tiny_differences():
    assert same_value((1, 2.7834375), (1, 2.783437500001)) and not same_value((1, 2.783), (1, 2.784))
    assert not same_value((1, None), (1, 0.0))


def test_all_cities_get_keys_of_their_own(spark):
    row = lambda state, city, price, file: (dt.date(2024, 3, 9), state, city, "gasolina", price, 1, file)
    weekly = spark.createDataFrame([
        row("RJ", "RIO DE JANEIRO", 5.0, "a"), row("SP", "SÃO PAULO", 6.0, "b"), row("SP", "SAO  PAULO", 7.0, "a"),
        row("GO", "GOIÂNIA", 8.0, "a"), row("XX", "NOWHERE", 9.0, "a"),
    ], "date date, state string, city string, product string, price double, samples long, file string")
    assert {(r.location_key, r.price) for r in price_loads.city_batch(weekly, AT).collect()} == {
        ("rio_de_janeiro_rj_sudeste", 5.0), ("sao_paulo_sp_sudeste", 6.0), ("goiania_go_centro_oeste", 8.0)}
