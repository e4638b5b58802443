import datetime as dt
import io
import os
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrapipe.operators.upsert import merge_rows
from terrapipe.schemas import WEATHER_ROWS
from terrapipe.sources import workbooks
from terrapipe.sources.bronze import in_months
from terrapipe.sources.fetch import UrllibTransport, fetch_failures, fetch_urls
from terrapipe.sources.workbooks import decode_workbook, read_workbook_folder, read_workbooks

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PR = "http://schemas.openxmlformats.org/package/2006/relationships"


def hand_workbook() -> bytes:
    """Two sheets whose parts are stored in the opposite order of the workbook's sheet list."""
    book = (f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>'
            '<sheet name="Capa" sheetId="1" r:id="rA"/><sheet name="Dados" sheetId="2" r:id="rB"/>'
            '</sheets></workbook>')
    rels = (f'<Relationships xmlns="{PR}">'
            '<Relationship Id="rA" Type="x" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="rB" Type="x" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
    shared = f'<sst xmlns="{M}"><si><t>PREÇO MÉDIO</t></si><si><r><t>Rio </t></r><r><t>de Janeiro</t></r></si></sst>'
    styles = (f'<styleSheet xmlns="{M}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    cover = (f'<worksheet xmlns="{M}"><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>LEVANTAMENTO</t></is></c><c r="C1" s="0"/></row>'
             '<row r="3"><c r="B3" t="b"><v>1</v></c></row>'
             '</sheetData></worksheet>')
    data = (f'<worksheet xmlns="{M}"><sheetData>'
            '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c></row>'
            '<row r="3"><c r="A3" s="1"><v>45360</v></c><c r="B3"><v>5.49</v></c>'
            '<c r="C3" s="2"><v>45360.5</v></c></row>'
            '<row r="4"><c r="A4" s="1"/></row>'
            '</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet2.xml", cover)
        z.writestr("xl/worksheets/sheet1.xml", data)
    return buf.getvalue()


def test_decode_workbook_cells_and_order():
    got = list(decode_workbook(hand_workbook()))
    assert got == [
        (0, 0, ["LEVANTAMENTO", None, None]),
        (0, 2, [None, "TRUE"]),
        (1, 1, ["PREÇO MÉDIO", "Rio de Janeiro"]),
        (1, 2, ["2024-03-09 00:00:00", "5.49", "2024-03-09 12:00:00"]),
    ]


def test_a_column_name_is_not_worked_out_for_each_cell(monkeypatch):
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PR}"><Relationship Id="r1" Target="s.xml"/></Relationships>',
        "xl/s.xml": f'<worksheet xmlns="{M}"><sheetData>' + "".join(
            f'<row r="{i}"><c r="B{i}"><v>{i}</v></c><c r="AA{i}"><v>0</v></c></row>' for i in range(1, 1001)
        ) + "</sheetData></worksheet>",
    }
    buf, seen = io.BytesIO(), []
    with zipfile.ZipFile(buf, "w") as z:
        for name, part in parts.items():
            z.writestr(name, part)
    column_index = workbooks._column_index
    monkeypatch.setattr(workbooks, "_column_index", lambda letters: seen.append(letters) or column_index(letters))
    got = list(decode_workbook(buf.getvalue()))
    assert got == [(0, i, [None, str(i + 1), *[None] * 24, "0"]) for i in range(1000)]
    assert len(seen) < 50


def test_only_first_sheets_are_read():
    assert {s for s, _, _ in decode_workbook(hand_workbook(), max_sheets=1)} == {0}


def test_read_workbooks_in_spark(spark):
    files = spark.createDataFrame([("f1", hand_workbook()), ("f2", hand_workbook())], "file string, content binary")
    rows = read_workbooks(files).collect()
    assert len(rows) == 8 and {r.file for r in rows} == {"f1", "f2"}


def test_fetch_local_files_and_refused_schemes(spark, scratch):
    path = os.path.join(scratch, "page.html")
    with open(path, "w") as fh:
        fh.write("<html>ok</html>")
    urls = spark.createDataFrame([("file://" + path,), ("file://" + path,), ("https://example.invalid/x",),
                                  ("file:///no/such/file",), (None,)], "url string")
    got = fetch_urls(urls, UrllibTransport(schemes=("file",)), partitions=2)
    rows = {r.url: r for r in got.collect()}
    assert len(rows) == 3
    assert rows["file://" + path].body == b"<html>ok</html>"
    assert rows["https://example.invalid/x"].error.startswith("scheme not allowed")
    assert rows["file:///no/such/file"].status is None
    assert fetch_failures(got).count() == 2


def test_upsert_cases(spark):
    t = dt.datetime(2024, 3, 1, 6)
    old = dt.datetime(2024, 2, 1, 6)

    def row(day, key, tmax, at=t):
        return (dt.date(2024, 3, day), key, 1.0, 2.0, tmax, 0.0, 0.0, "s", at)

    target = spark.createDataFrame(
        [row(1, "a", 30.0), row(2, "a", 31.0), row(3, "a", 32.0), row(5, None, 20.0)], WEATHER_ROWS)
    batch = spark.createDataFrame(
        [row(2, "a", 28.0, old), row(3, "a", None), row(4, "a", 27.0), row(5, None, 21.0)], WEATHER_ROWS)
    cols = [c for c in WEATHER_ROWS.fieldNames() if c not in ("date", "location_key")]
    got = sorted(((r.date.day, r.location_key, r.temp_max) for r in merge_rows(target, batch, ["date", "location_key"], cols).collect()), key=str)
    assert got == sorted([(1, "a", 30.0), (2, "a", 28.0), (3, "a", None), (4, "a", 27.0),
                          (5, None, 20.0), (5, None, 21.0)], key=str)


keys = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["a", "b", None]), st.floats(0, 40, width=16)),
                max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows=keys, batch_rows=keys)
def test_upsert_is_idempotent_and_leaves_other_keys(spark, target_rows, batch_rows):
    def frame(rows):
        data = [(dt.date(2024, 1, d), k, 0.0, 0.0, v, 0.0, 0.0, "s", dt.datetime(2024, 1, 2)) for d, k, v in rows]
        return spark.createDataFrame(data, WEATHER_ROWS)

    seen, unique = set(), []
    for d, k, v in batch_rows:
        if k is None or (d, k) not in seen:
            unique.append((d, k, v))
            seen.add((d, k))
    keyed = [r for r in unique if r[1] is not None]
    target, batch = frame(target_rows), frame(keyed)
    cols = [c for c in WEATHER_ROWS.fieldNames() if c not in ("date", "location_key")]
    once = merge_rows(target, batch, ["date", "location_key"], cols)
    twice = merge_rows(once, batch, ["date", "location_key"], cols)
    a = sorted(map(tuple, once.collect()), key=str)
    b = sorted(map(tuple, twice.collect()), key=str)
    assert a == b
    untouched = [r for r in target_rows if (r[0], r[1]) not in seen or r[1] is None]
    got_untouched = [r for r in a if (r[0].day, r[1]) not in seen or r[1] is None]
    assert len(got_untouched) == len(untouched)


def test_upsert_deals_rows_once(spark):
    target, batch = (spark.range(n).selectExpr("id", "id % 7 AS k", f"{n} AS v") for n in (50, 60))
    merged = merge_rows(target, batch, ["id", "k"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert merged.where("v = 60").count() == merged.count() == 60


def test_months_in_a_row_are_read_as_one_range(spark):
    months = [f"{year}-{month:02d}" for year in (2022, 2023) for month in range(1, 13)] + ["2024-06", None]
    days = {"2021-12-31": False, "2022-01-01": True, "2023-12-31": True, "2024-01-01": False, "2024-06-30": True, None: True}
    rows = spark.createDataFrame([(day,) for day in days], "day string").select(F.col("day").cast("date").alias("date"))
    found = rows.select("date", in_months("date", months).alias("found"))
    assert {str(r.date) if r.date else None: r.found for r in found.collect()} == days
    assert found._jdf.queryExecution().analyzed().toString().count("<=") == 2


def test_folder_of_workbooks(spark, scratch):
    os.makedirs(f"{scratch}/later")
    for name in ("a.xlsx", "later/b.xlsx", "notes.txt"):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(hand_workbook())
    found = {(r.file.rsplit("/", 1)[1], r.sheet_idx) for r in read_workbook_folder(spark, scratch, 1).collect()}
    assert found == {("a.xlsx", 0), ("b.xlsx", 0)}
