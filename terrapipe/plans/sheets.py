"""Weekly price workbooks as cell rows: layout discovery and typed price rows.

A workbook arrives as rows ``(file, sheet_idx, row_idx, cells)``.  Layouts
differ between files, so the column mapping is data: per sheet, the header
row is the first of the first 120 rows whose normalised text names the state,
product and city columns, and each role maps to the leftmost header cell that
holds all tokens of one of its rules, rules tried in order.  All files are
processed in one job; "first sheet that yields rows" is a minimum per file.

Only the header search area goes through the Python normalisation; the price
rows below the header are read with JVM expressions only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.functions.formats import plain_decimal, sheet_date
from terrapipe.functions.text import clean_label, has_unusual_cells, latin_spellings, normalize_latin_cells
from terrapipe.functions.text import normalize_cells as normalize_cell_array
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.tables import overwrite_staging, scan_table

# Where the weekly price summaries have their table: the jobs below look no further.
SHEETS = 8
SEARCH_ROWS = 120
# Header row: normalised text naming (state or uf), product and city.
HEADER_TOKENS = [["estado", "uf"], ["produto"], ["municip"]]
# Column roles: each maps to the leftmost header cell holding every token of a
# rule; rules are tried in order, and rule order beats cell order.
LAYOUT_RULES = {
    "state_pos": [["estado"], ["uf"]],
    "city_pos": [["municip"]],
    "product_pos": [["produto"]],
    "price_pos": [["preco", "medio", "revenda"], ["preco", "medio", "venda"], ["preco", "revenda"]],
    "end_pos": [["data", "final"]],
    "start_pos": [["data", "inicial"]],
}
REQUIRED_ROLES = ["state_pos", "city_pos", "product_pos", "price_pos"]

STATE = "RJ"
CITY = "RIO DE JANEIRO"
# Fuel tokens searched in product labels, in priority order; a label is filed
# under the first token it contains.
PRODUCT_TOKENS = ("GASOLINA", "ETANOL")
LOCATION_KEY = "rio_de_janeiro_rj_sudeste"
CURRENCY = "BRL"
UNIT = "R$/litro"
SOURCE = "anp_resumo_semanal_lpc"
AS_OF = dt.date(2025, 1, 1)
INGESTED_AT = dt.datetime(2025, 1, 1, 6, 0, 0)
DATE_FORMATS = ("iso", "us")


def normalized_header_rows(cells: DataFrame, search_rows: int | None = None) -> DataFrame:
    """Rows where a header is searched, with their cells normalised (NULL cells stay NULL).

    ``search_rows`` limits the search to the top rows of each sheet.
    """
    area = cells if search_rows is None else cells.where(F.col("row_idx") < search_rows)
    return area.select(
        "file", "sheet_idx", "row_idx", normalize_cell_array(F.col("cells")).alias("norm")
    )


def normalized_cells(cells: DataFrame, search_rows: int | None = None) -> DataFrame:
    """One row per non-NULL header-area cell with its position and normalised text."""
    rows = normalized_header_rows(cells, search_rows)
    return (
        rows.select("file", "sheet_idx", "row_idx", F.posexplode("norm").alias("pos", "norm_text"))
        .where(F.col("norm_text").isNotNull())
        .select("file", "sheet_idx", "row_idx", F.col("pos").cast(T.IntegerType()).alias("pos"), "norm_text")
    )


def _holds_all(text: Column, tokens: Sequence[str]) -> Column:
    cond = F.lit(True)
    for t in tokens:
        cond = cond & text.contains(t)
    return cond


def _role_position(header: Column, rules: Sequence[Sequence[str]]) -> Column:
    tries = []
    for tokens in rules:
        hit = F.array_position(F.transform(header, lambda c: F.coalesce(_holds_all(c, tokens), F.lit(False))), True)
        tries.append(F.when(hit > 0, (hit - 1).cast(T.IntegerType())))
    return F.coalesce(*tries)


def _first_header(rows: DataFrame) -> DataFrame:
    """Per (file, sheet) of ``rows``: ``h``, the first row whose normalised text is a header, or NULL."""
    text = F.array_join(F.col("norm"), " | ")
    is_header = F.lit(True)
    for alternatives in HEADER_TOKENS:
        any_of = F.lit(False)
        for t in alternatives:
            any_of = any_of | text.contains(t)
        is_header = is_header & any_of
    return rows.groupBy("file", "sheet_idx").agg(F.min(F.when(is_header, F.struct("row_idx", "norm"))).alias("h"))


def _names_header(cells: Column) -> Column:
    """Whether a row in Latin letters is a header, told from its text as it stands."""
    text, named = F.array_join(cells, " | "), F.lit(True)
    # The longest words are the rarest.
    for alternatives in sorted(HEADER_TOKENS, key=lambda words: -min(map(len, words))):
        named = named & text.rlike("|".join(map(latin_spellings, alternatives)))
    return named


def unsettled_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows that may hold a header above the one in ``headers`` but need Python to be read."""
    known = headers.select("file", "sheet_idx", F.col("h.row_idx").alias("_found"))
    above = F.col("_found").isNull() | (F.col("row_idx") < F.col("_found"))
    return cells.where(has_unusual_cells(F.col("cells"))).join(known, ["file", "sheet_idx"]).where(above).drop("_found")


def first_headers(cells: DataFrame) -> DataFrame:
    """Per (file, sheet): ``h``, its first header row in any depth, or NULL.

    Rows in Latin letters are searched first, without Python, and only headers are
    normalised.  Of the others, only those above the header found so far are looked at.
    """
    header = _names_header(F.col("cells")) & ~has_unusual_cells(F.col("cells"))
    latin = F.when(header, normalize_latin_cells(F.col("cells")))
    found = _first_header(cells.select("file", "sheet_idx", "row_idx", latin.alias("norm")))
    earlier = _first_header(normalized_header_rows(unsettled_rows(cells, found))).withColumnRenamed("h", "earlier")
    return found.join(earlier, ["file", "sheet_idx"], "left").select("file", "sheet_idx", F.least("h", "earlier").alias("h"))


def sheet_layouts(cells: DataFrame, rules: dict | None = None, search_rows: int | None = None) -> DataFrame:
    """Per (file, sheet) of the search area: header row, column positions and usability."""
    rules = rules or LAYOUT_RULES
    layouts = first_headers(cells) if search_rows is None else _first_header(normalized_header_rows(cells, search_rows))
    header = F.col("h.norm")
    out = layouts.select(
        "file", "sheet_idx", F.col("h.row_idx").alias("header_row"),
        *[_role_position(header, rules[role]).alias(role) for role in rules],
    )
    usable = F.lit(True)
    for role in REQUIRED_ROLES:
        usable = usable & F.col(role).isNotNull()
    return out.withColumn("usable", usable)


def _cell(position: str) -> Column:
    return F.get(F.col("cells"), F.col(position))


def candidate_rows(
    cells: DataFrame,
    layouts: DataFrame,
    state: str | None = STATE,
    city: str | None = CITY,
    tokens: Sequence[str] = PRODUCT_TOKENS,
    as_of: dt.date = AS_OF,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Rows below the header of every usable sheet that name the place and a fuel.

    Carries the place, the raw date and price texts, the parsed week date and price
    (NULL when unreadable) and the fuel label.  Without ``state`` or ``city``, every
    one that is named counts.
    """
    usable = layouts.where("usable").select(
        "file", "sheet_idx", "header_row", *LAYOUT_RULES.keys()
    )
    body = cells.join(usable, ["file", "sheet_idx"])
    body = body.where(F.col("row_idx") > F.col("header_row"))
    product = clean_label(_cell("product_pos"))
    fuel = F.lit(False)
    for t in tokens:
        fuel = fuel | product.contains(t)
    names = {"state": clean_label(_cell("state_pos")), "city": clean_label(_cell("city_pos"))}
    kept = body.where(fuel)
    for name, wanted in (("state", state), ("city", city)):
        kept = kept.where(names[name] != "" if wanted is None else names[name] == wanted)
    raw_date = (
        F.when(F.col("end_pos").isNotNull(), _cell("end_pos"))
        .when(F.col("start_pos").isNotNull(), _cell("start_pos"))
    )
    has_date_col = F.col("end_pos").isNotNull() | F.col("start_pos").isNotNull()
    week_date = F.when(has_date_col, sheet_date(raw_date, tuple(date_formats))).otherwise(
        F.lit(as_of).cast(T.DateType())
    )
    label = None
    for t in reversed(tokens):
        label = F.lit(t.lower()) if label is None else F.when(product.contains(t), F.lit(t.lower())).otherwise(label)
    return kept.select(
        "file", "sheet_idx", "row_idx",
        raw_date.alias("raw_date"),
        _cell("price_pos").alias("raw_price"),
        week_date.alias("week_date"),
        plain_decimal(_cell("price_pos")).alias("price"),
        label.alias("product"),
        *[value.alias(name) for name, value in names.items()],
    )


def price_sheet_rows(candidates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed price rows of the least sheet per file that still holds rows after cleaning.

    A window over a file holds at most the rows of that workbook, and the cells are
    parsed once.  ``keep`` names further columns to carry.
    """
    good = candidates.where(F.col("week_date").isNotNull() & F.col("price").isNotNull())
    first = F.min("sheet_idx").over(Window.partitionBy("file"))
    return good.withColumn("_first", first).where(F.col("sheet_idx") == F.col("_first")).select(
        "file", "sheet_idx", "row_idx", "week_date", "product", "price", *keep
    )


def row_rejects(candidates: DataFrame) -> DataFrame:
    """Candidate rows dropped for an unreadable week date or price, with the reason."""
    reason = F.when(F.col("week_date").isNull(), F.lit("bad_date")).when(F.col("price").isNull(), F.lit("bad_price"))
    return candidates.where(reason.isNotNull()).select(
        "file", "sheet_idx", "row_idx", reason.alias("reason"), "raw_date", "raw_price"
    )


def weekly_prices(
    rows: DataFrame,
    ingested_at: dt.datetime = INGESTED_AT,
    location_key: str = LOCATION_KEY,
    currency: str = CURRENCY,
    unit: str = UNIT,
    source: str = SOURCE,
) -> DataFrame:
    """Unweighted mean price per (file, week, fuel), stamped with the feed's constants."""
    return rows.groupBy("file", F.col("week_date").alias("date"), "product").agg(F.avg("price").alias("price")).select(
        "file", "date",
        F.lit(location_key).alias("location_key"),
        "product", "price",
        F.lit(currency).alias("currency"),
        F.lit(unit).alias("unit"),
        F.lit(source).alias("source"),
        F.lit(ingested_at).cast(T.TimestampType()).alias("ingested_at"),
    )


def workbook_prices(
    cells: DataFrame,
    as_of: dt.date = AS_OF,
    ingested_at: dt.datetime = INGESTED_AT,
    search_rows: int | None = None,
    state: str = STATE,
    city: str = CITY,
    tokens: Sequence[str] = PRODUCT_TOKENS,
    location_key: str = LOCATION_KEY,
) -> DataFrame:
    """Cell rows of any number of workbooks to weekly mean prices of one place, one job."""
    layouts = sheet_layouts(cells, search_rows=search_rows)
    rows = price_sheet_rows(candidate_rows(cells, layouts, state, city, tokens, as_of))
    return weekly_prices(rows, ingested_at, location_key)


def city_prices(cells: DataFrame, as_of: dt.date = AS_OF, tokens: Sequence[str] = PRODUCT_TOKENS) -> DataFrame:
    """Weekly mean price of each fuel in every surveyed city, with the number of samples.

    Where several workbooks cover the same week, city and fuel, the one with the
    greatest name counts.
    """
    candidates = candidate_rows(cells, sheet_layouts(cells), None, None, tokens, as_of)
    keys = [F.col("week_date").alias("date"), "state", "city", "product"]
    means = price_sheet_rows(candidates, ["state", "city"]).groupBy("file", *keys).agg(
        F.avg("price").alias("price"), F.count("*").alias("samples")
    )
    latest = F.max(F.struct("file", "price", "samples")).alias("_latest")
    return means.groupBy("date", "state", "city", "product").agg(latest).select(
        "date", "state", "city", "product", "_latest.price", "_latest.samples", "_latest.file"
    )


def file_rejects(cells: DataFrame, prices: DataFrame) -> DataFrame:
    """Files with cell rows but no weekly price row: their workbook holds no usable sheet."""
    files = cells.select("file").distinct()
    return files.join(prices.select("file").distinct(), "file", "left_anti").select(
        "file", F.lit("no_price_rows").alias("reason")
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_defaults(spark)
    return scan_table(spark, data_dir, "sheet_cells").where(F.col("sheet_idx") < SHEETS)


def normalize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every cell in the header search area."""
    return normalized_cells(_cells(spark, data_dir), SEARCH_ROWS)


def detect_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and column positions of every sheet in the search area."""
    return sheet_layouts(_cells(spark, data_dir), search_rows=SEARCH_ROWS)


def parse_price_sheets(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Typed weekly price rows for the configured city and fuels, first usable sheet per file."""
    cells = _cells(spark, data_dir)
    return price_sheet_rows(candidate_rows(cells, sheet_layouts(cells, search_rows=SEARCH_ROWS), as_of=as_of))


def price_row_rejects(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows for the city and fuels dropped for an unreadable week date or price."""
    cells = _cells(spark, data_dir)
    return row_rejects(candidate_rows(cells, sheet_layouts(cells, search_rows=SEARCH_ROWS), as_of=as_of))


def workbooks_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean prices of gasoline and ethanol for the city, per workbook.

    Workbooks without any price row are written to ``workbook_rejects`` in the run
    folder, with the reason.
    """
    root, cells = new_run_folder(spark, "workbook-prices"), _cells(spark, data_dir)
    prices = overwrite_staging(workbook_prices(cells, search_rows=SEARCH_ROWS), f"{root}/weekly_prices")
    file_rejects(cells, prices).write.parquet(f"{root}/workbook_rejects")
    return prices


def weekly_prices_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean prices of gasoline and ethanol in all cities, from the first sheet with prices of every workbook."""
    apply_session_defaults(spark)
    return city_prices(scan_table(spark, data_dir, "sheet_cells"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------
# DuckDB has no NFKD; the reference normalisation below strips accents and
# folds the ordinal indicators, which covers the accented Latin letters and
# ordinals that workbook headers use.


def _norm_sql(x: str) -> str:
    trimmed = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    folded = f"replace(replace(strip_accents(lower({trimmed})), 'º', 'o'), 'ª', 'a')"
    return f"regexp_replace({folded}, '\\s+', ' ', 'g')"


def _holds_sql(x: str, tokens) -> str:
    return "(" + " AND ".join(f"contains({x}, '{t}')" for t in tokens) + ")"


def _pos_sql(header: str, rules) -> str:
    tries = []
    for tokens in rules:
        hit = f"list_position(list_transform({header}, lambda c: coalesce({_holds_sql('c', tokens)}, false)), true)"
        tries.append(f"CASE WHEN {hit} > 0 THEN CAST({hit} - 1 AS INTEGER) END")
    return "coalesce(" + ", ".join(tries) + ")"


def _date_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
    )


def _label_sql(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


_header_text = "array_to_string(list_filter(norm, lambda x: x IS NOT NULL), ' | ')"
_is_header = (
    f"((contains({_header_text}, 'estado') OR contains({_header_text}, 'uf')) "
    f"AND contains({_header_text}, 'produto') AND contains({_header_text}, 'municip'))"
)

LAYOUTS_CTE = f"""
norm_rows AS (
  SELECT file, sheet_idx, row_idx, list_transform(cells, lambda c: {_norm_sql('c')}) AS norm
  FROM sheet_cells WHERE sheet_idx < 8 AND row_idx < 120),
heads AS (
  SELECT file, sheet_idx, min(row_idx) FILTER (WHERE {_is_header}) AS header_row
  FROM norm_rows GROUP BY file, sheet_idx),
hrow AS (
  SELECT h.file, h.sheet_idx, h.header_row, n.norm AS header
  FROM heads h LEFT JOIN norm_rows n
    ON n.file = h.file AND n.sheet_idx = h.sheet_idx AND n.row_idx = h.header_row),
layouts AS (
  SELECT file, sheet_idx, header_row,
    {", ".join(f"{_pos_sql('header', rules)} AS {role}" for role, rules in LAYOUT_RULES.items())}
  FROM hrow),
layouts_u AS (
  SELECT *, coalesce({" AND ".join(f"{r} IS NOT NULL" for r in REQUIRED_ROLES)}, false) AS usable FROM layouts)
"""

CANDIDATES_CTE = LAYOUTS_CTE + f""",
body AS (
  SELECT c.file, c.sheet_idx, c.row_idx, c.cells, l.*
  FROM sheet_cells c JOIN layouts_u l ON c.file = l.file AND c.sheet_idx = l.sheet_idx
  WHERE l.usable AND c.sheet_idx < 8 AND c.row_idx > l.header_row),
cand AS (
  SELECT file, sheet_idx, row_idx,
    CASE WHEN end_pos IS NOT NULL THEN cells[end_pos + 1]
         WHEN start_pos IS NOT NULL THEN cells[start_pos + 1] END AS raw_date,
    cells[price_pos + 1] AS raw_price,
    CASE WHEN end_pos IS NOT NULL THEN {_date_sql('cells[end_pos + 1]')}
         WHEN start_pos IS NOT NULL THEN {_date_sql('cells[start_pos + 1]')}
         ELSE DATE '2025-01-01' END AS week_date,
    CASE WHEN regexp_full_match(cells[price_pos + 1], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(cells[price_pos + 1] AS DOUBLE) END AS price,
    CASE WHEN contains({_label_sql('cells[product_pos + 1]')}, 'GASOLINA') THEN 'gasolina' ELSE 'etanol' END AS product
  FROM body
  WHERE {_label_sql('cells[state_pos + 1]')} = 'RJ'
    AND {_label_sql('cells[city_pos + 1]')} = 'RIO DE JANEIRO'
    AND (contains({_label_sql('cells[product_pos + 1]')}, 'GASOLINA')
         OR contains({_label_sql('cells[product_pos + 1]')}, 'ETANOL'))),
good AS (SELECT * FROM cand WHERE week_date IS NOT NULL AND price IS NOT NULL),
parsed AS (
  SELECT g.file, g.sheet_idx, g.row_idx, g.week_date, g.product, g.price FROM good g
  WHERE g.sheet_idx = (SELECT min(sheet_idx) FROM good g2 WHERE g2.file = g.file)),
weekly AS (
  SELECT file, week_date AS date, 'rio_de_janeiro_rj_sudeste' AS location_key, product, avg(price) AS price,
         'BRL' AS currency, 'R$/litro' AS unit, 'anp_resumo_semanal_lpc' AS source,
         TIMESTAMPTZ '2025-01-01 06:00:00+00' AS ingested_at
  FROM parsed GROUP BY file, week_date, product)
"""

NORMALIZE_CELLS_SQL = f"""
SELECT file, sheet_idx, row_idx, CAST(i - 1 AS INTEGER) AS pos, {_norm_sql('cells[i]')} AS norm_text
FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM sheet_cells WHERE sheet_idx < 8 AND row_idx < 120)
WHERE cells[i] IS NOT NULL
"""

DETECT_SHEET_LAYOUTS_SQL = "WITH " + LAYOUTS_CTE + """
SELECT file, sheet_idx, header_row, state_pos, city_pos, product_pos, price_pos, end_pos, start_pos, usable
FROM layouts_u
"""

PARSE_PRICE_SHEETS_SQL = "WITH " + CANDIDATES_CTE + """
SELECT file, sheet_idx, row_idx, week_date, product, price FROM parsed
"""

PRICE_ROW_REJECTS_SQL = "WITH " + CANDIDATES_CTE + """
SELECT file, sheet_idx, row_idx,
       CASE WHEN week_date IS NULL THEN 'bad_date' ELSE 'bad_price' END AS reason, raw_date, raw_price
FROM cand WHERE week_date IS NULL OR price IS NULL
"""

WORKBOOKS_TO_PRICES_SQL = "WITH " + CANDIDATES_CTE + """
SELECT file, date, location_key, product, price, currency, unit, source, ingested_at FROM weekly
"""
