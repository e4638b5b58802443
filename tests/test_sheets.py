import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from terrapipe.functions.text import fold, has_unusual_cells, latin_spellings, normalize_cells
from terrapipe.plans import sheets
from terrapipe.schemas import SHEET_CELLS

from oracle import assert_same

JOBS = [
    ("normalize_cells", sheets.NORMALIZE_CELLS_SQL),
    ("detect_sheet_layouts", sheets.DETECT_SHEET_LAYOUTS_SQL),
    ("parse_price_sheets", sheets.PARSE_PRICE_SHEETS_SQL),
    ("price_row_rejects", sheets.PRICE_ROW_REJECTS_SQL),
    ("workbooks_to_prices", sheets.WORKBOOKS_TO_PRICES_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_against_reference_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same(getattr(sheets, name)(spark, folder), sql, folder)


def test_cells_are_folded(spark):
    cells = ["  PREÇO   MÉDIO\nREVENDA ", "Nº", "ﬁ", "Município", None, "\u00a0A\u2003 b\t", " DATA  FINAL\n", ""]
    rows = spark.createDataFrame([(cells,), (None,), ([],)], "cells array<string>")
    got = [r[0] for r in rows.select(normalize_cells(F.col("cells"))).collect()]
    assert got == [["preco medio revenda", "no", "fi", "municipio", None, "a b", "data final", ""], None, []]


def test_every_latin_character_is_folded_as_python_does(spark):
    cells = [text for c in map(chr, range(0x80, 0x250)) for text in (c, f"A{c} {c}b")]
    (got,) = spark.createDataFrame([(cells,)], "cells array<string>").select(normalize_cells(F.col("cells"))).first()
    assert got == fold(pd.Series(cells)).tolist()


def test_words_are_found_in_latin_text_as_it_stands(spark):
    found = lambda text: F.lit(text).rlike(latin_spellings("municip"))
    texts = {"MUNICÍPIO": True, "o \u1d0dunicipio": False, "Mũñįçîpe": True, "muni cipio": False, "município": True}
    assert spark.range(1).select(*[found(t) for t in texts]).first() == tuple(texts.values())
    # Each Latin character counts as the letter it is folded to.
    latin = pd.Series(list(map(chr, range(0x80, 0x250))))
    rows = spark.createDataFrame([(c, [None, f"a{c}"], f) for c, f in zip(latin, fold(latin)) if f in "municp" and f],
                                 "c string, cells array<string>, letter string")
    for letter in "municp":
        same = F.col("c").rlike(latin_spellings(letter)) == (F.col("letter") == letter)
        assert rows.where(~same | has_unusual_cells(F.col("cells"))).count() == 0


def test_header_far_down_ends_the_search(spark):
    rows = [("f.xlsx", 0, i, [f"row {i}", "preço ﬁxo"]) for i in range(6000)]
    rows[5000] = ("f.xlsx", 0, 5000, list(HEADER))
    rows += [("g.xlsx", 0, 0, list(HEADER)), ("g.xlsx", 0, 1, ["ﬁ"])]
    # A header that only Python can read counts where it comes first.
    rows += [("h.xlsx", 0, 3, ["\uff35\uff26", *HEADER[1:2], *HEADER[3:]]), ("h.xlsx", 0, 9, list(HEADER))]
    rows += [("i.xlsx", 0, 0, None)]
    cells = spark.createDataFrame(rows, SHEET_CELLS)
    found = sheets.sheet_layouts(cells).select("file", "header_row", "usable").collect()
    assert {tuple(r) for r in found} == {
        ("f.xlsx", 5000, True), ("g.xlsx", 0, True), ("h.xlsx", 3, True), ("i.xlsx", None, False)}
    # Of the first sheet only the rows above its header are left to Python, of the second none.
    latin = spark.createDataFrame([("f.xlsx", 0, (5000, [])), ("g.xlsx", 0, (0, []))],
                                  "file string, sheet_idx int, h struct<row_idx: int, norm: array<string>>")
    left = sheets.unsettled_rows(cells, latin)
    assert left.groupBy("file").count().collect() == [("f.xlsx", 5000)]


HEADER = ["DATA INICIAL", "DATA FINAL", "ESTADO", "MUNICÍPIO", "PRODUTO",
          "PREÇO MÍNIMO REVENDA", "PREÇO MÉDIO REVENDA"]
BODY = [
    ["2024-03-03", "2024-03-09", "RJ", "RIO DE JANEIRO", "GASOLINA COMUM", "5.0", "5.5"],
    ["2024-03-03", "2024-03-09", "rj", "Rio de Janeiro", "Gasolina Aditivada", "5.0", "6.0"],
    ["2024-03-03", "2024-03-09", "RJ", "RIO DE JANEIRO", "ETANOL HIDRATADO", "3.5", "4.25"],
    ["2024-03-03", "2024-03-09", "RJ", "RIO DE JANEIRO", "ETANOL HIDRATADO", "3.5", "4,75"],
    ["2024-03-03", "-", "RJ", "RIO DE JANEIRO", "GASOLINA COMUM", "5.0", "9.0"],
    ["2024-03-03", "2024-03-09", "RJ", "RIO DE JANEIRO", "OLEO DIESEL", "5.0", "6.0"],
    ["2024-03-03", "2024-03-09", "RJ", "NITERÓI", "GASOLINA COMUM", "5.0", "7.0"],
    ["2024-03-03", "2024-03-09", "RIO DE JANEIRO", "RIO DE JANEIRO", "GASOLINA COMUM", "5.0", "8.0"],
]


def workbook(header=HEADER, body=BODY, header_row=2, sheet=1, file="f.xlsx", extra_valid_sheet=True):
    rows = [(file, 0, 0, ["LEVANTAMENTO", None])]
    rows += [(file, sheet, 0, ["SÍNTESE SEMANAL"]), (file, sheet, 1, [None, "Período"])]
    rows.append((file, sheet, header_row, list(header)))
    rows += [(file, sheet, header_row + 1 + i, list(r)) for i, r in enumerate(body)]
    if extra_valid_sheet:
        rows.append((file, sheet + 1, 0, list(header)))
        rows.append((file, sheet + 1, 1, ["2024-03-03", "2024-03-09", "RJ", "RIO DE JANEIRO",
                                          "GASOLINA COMUM", "1.0", "1.0"]))
    return rows


def prices(spark, rows, as_of=dt.date(2024, 3, 31)):
    cells = spark.createDataFrame(rows, SHEET_CELLS)
    got = sheets.workbook_prices(cells, as_of=as_of).collect()
    return {(r.file, r.date, r.product): r.price for r in got}


def test_hand_workbook(spark):
    got = prices(spark, workbook())
    assert got == {("f.xlsx", dt.date(2024, 3, 9), "gasolina"): 5.75,
                   ("f.xlsx", dt.date(2024, 3, 9), "etanol"): 4.25}


def test_all_cities(spark):
    later = [["2024-03-03", "2024-03-09", "RJ", "niterói ", "GASOLINA", "5.0", "7.5"],
             ["2024-03-03", "2024-03-09", "RJ", " ", "GASOLINA", "5.0", "1.0"],
             ["2024-03-03", "2024-03-09", None, "NITERÓI", "GASOLINA", "5.0", "1.0"]]
    rows = workbook() + workbook(body=later, file="g.xlsx", sheet=9, header_row=200, extra_valid_sheet=False)
    got = {tuple(r)[1:] for r in sheets.city_prices(spark.createDataFrame(rows, SHEET_CELLS)).collect()}
    assert got == {
        ("RJ", "RIO DE JANEIRO", "gasolina", 5.75, 2, "f.xlsx"),
        ("RJ", "RIO DE JANEIRO", "etanol", 4.25, 1, "f.xlsx"),
        ("RIO DE JANEIRO", "RIO DE JANEIRO", "gasolina", 8.0, 1, "f.xlsx"),
        ("RJ", "NITERÓI", "gasolina", 7.5, 1, "g.xlsx"),
    }


def drop_column(name):
    i = HEADER.index(name)
    return [c for j, c in enumerate(HEADER) if j != i], [[c for j, c in enumerate(r) if j != i] for r in BODY]


def test_without_end_date_column(spark):
    header, body = drop_column("DATA FINAL")
    got = prices(spark, workbook(header, body))
    assert got[("f.xlsx", dt.date(2024, 3, 3), "gasolina")] == pytest.approx(20.5 / 3)


def test_without_date_columns_uses_as_of(spark):
    header, body = drop_column("DATA FINAL")
    body = [r[1:] for r in body]
    got = prices(spark, workbook(header[1:], body), as_of=dt.date(2024, 3, 31))
    assert {k[1] for k in got} == {dt.date(2024, 3, 31)}


def test_minimum_price_column_as_fallback(spark):
    header, body = drop_column("PREÇO MÉDIO REVENDA")
    got = prices(spark, workbook(header, body))
    assert got[("f.xlsx", dt.date(2024, 3, 9), "gasolina")] == 5.0
    assert got[("f.xlsx", dt.date(2024, 3, 9), "etanol")] == 3.5


def job_prices(spark, rows, folder):
    spark.createDataFrame(rows, SHEET_CELLS).write.mode("overwrite").parquet(f"{folder}/sheet_cells.parquet")
    return sheets.workbooks_to_prices(spark, folder).collect()


def test_header_search_stops_at_row_120(spark, scratch):
    assert job_prices(spark, workbook(header_row=119, extra_valid_sheet=False), scratch)
    assert not job_prices(spark, workbook(header_row=120, extra_valid_sheet=False), scratch)


def test_sheet_beyond_the_eighth_is_not_read(spark, scratch):
    assert job_prices(spark, workbook(sheet=7, extra_valid_sheet=False), scratch)
    assert not job_prices(spark, workbook(sheet=8, extra_valid_sheet=False), scratch)


def test_title_row_naming_all_tokens_hides_the_header(spark):
    rows = workbook()
    rows.append(("f.xlsx", 1, 1, ["Estado, município e produto"]))
    rows = [r for r in rows if not (r[1] == 1 and r[2] == 1 and r[3] == [None, "Período"])]
    got = prices(spark, rows)
    # sheet 1 is skipped; sheet 2 gives its single row
    assert got == {("f.xlsx", dt.date(2024, 3, 9), "gasolina"): 1.0}


def test_us_dates_and_iso_with_time(spark):
    body = [["3/3/2024", "03/09/2024", "RJ", "RIO DE JANEIRO", "GASOLINA", "5.0", "5.0"],
            ["2024-03-03 00:00:00", "2024-03-16 00:00:00", "RJ", "RIO DE JANEIRO", "ETANOL", "5.0", "4.0"]]
    got = prices(spark, workbook(body=body, extra_valid_sheet=False))
    assert got == {("f.xlsx", dt.date(2024, 3, 9), "gasolina"): 5.0,
                   ("f.xlsx", dt.date(2024, 3, 16), "etanol"): 4.0}


def test_row_rejects_reasons(spark):
    cells = spark.createDataFrame(workbook(), SHEET_CELLS)
    rej = sheets.row_rejects(sheets.candidate_rows(cells, sheets.sheet_layouts(cells))).collect()
    got = sorted((r.sheet_idx, r.row_idx, r.reason, r.raw_date, r.raw_price) for r in rej)
    assert got == [(1, 6, "bad_price", "2024-03-09", "4,75"), (1, 7, "bad_date", "-", "9.0")]
