"""Price loads that start at the listing pages: the first load of all feeds, and a backfill.

``load_feeds`` goes from page addresses to bronze prices.  The pages it fetches tell
which workbooks to fetch next, so there are two rounds of requests, and each one is
landed before anything is read from it.  ``backfill_weeks`` finds the weeks that earlier
loads passed over for good, since a load only looks at workbooks newer than its
watermark, and adds them without touching a stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.functions.text import normalize_cells
from terrapipe.plans import prices as P
from terrapipe.plans import sheets
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.bronze import init_bronze, insert_missing, read_bronze, upsert_bronze
from terrapipe.sources.fetch import Transport, fetch_into, fetched_well
from terrapipe.sources.tables import overwrite_staging, require_non_empty, scan_table
from terrapipe.sources.workbooks import read_workbooks

# Requests in flight at a time.
FETCH_TASKS = 8


def load_feeds(
    spark: SparkSession,
    feeds: DataFrame,
    state: DataFrame,
    bronze_path: str,
    root: str,
    as_of: dt.date,
    ingested_at: dt.datetime,
    lookback_weeks: int = P.LOOKBACK_WEEKS,
    transport: Transport | None = None,
    partitions: int = FETCH_TASKS,
    place: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fetch every feed's listing page and its new workbooks, and load their prices.

    ``feeds`` holds one row per feed: ``entity``, ``url``, ``page_id`` and ``fetched_at``,
    by which the loads of several feeds are put in order.  Returns the bronze prices and
    the load state, which is written last.

    What cannot be loaded stops nothing.  It is listed in ``root/failures`` with its
    feed, URL, reason (``page_download``, ``no_links``, ``bad_date``, ``download``,
    ``unreadable`` or ``no_price_rows``) and details.  Called again with the same ``root``
    after a stop, the load fetches only what is missing there.
    """
    require_non_empty(feeds, "no price feed to load")
    answers = fetch_into(feeds, f"{root}/fetched_pages", transport, partitions, slices=1)
    found = feeds.join(answers.where(fetched_well()), "url")
    pages = overwrite_staging(
        found.select("page_id", "entity", "fetched_at", "url", F.col("body").cast("string").alias("html")),
        f"{root}/pages",
    )
    links = overwrite_staging(P.page_links(pages), f"{root}/links")
    cutoffs = P.load_cutoffs(pages, state, as_of, lookback_weeks)
    wanted = P.with_eligibility(links, cutoffs).where("eligible")
    workbooks = fetch_into(wanted, f"{root}/fetched_workbooks", transport, partitions)
    decoded = overwrite_staging(
        read_workbooks(workbooks.where(fetched_well()).select(F.col("url").alias("file"), F.col("body").alias("content"))),
        f"{root}/cells",
    )
    cells = decoded.where("error IS NULL").drop("error")
    run = P.FeedRun(pages, state, cells, as_of, ingested_at, lookback_weeks, links=links, place=place).freeze(root)
    load_failures(feeds, answers, run, workbooks, decoded).write.mode("overwrite").parquet(f"{root}/failures")
    return P.load_prices(spark, run, run.all_file_batches(), state, bronze_path, root, ingested_at)


def load_failures(feeds: DataFrame, pages: DataFrame, run: P.FeedRun, workbooks: DataFrame,
                  decoded: DataFrame) -> DataFrame:
    """entity, url, reason, detail of each page and workbook that was wanted but gave no prices."""
    lost = feeds.join(pages.where(~fetched_well()), "url").select(
        "entity", "url", F.lit("page_download").alias("reason"), F.col("error").alias("detail")
    )
    bare = run.failed_pages.join(feeds.select("page_id", "url"), "page_id").select(
        "entity", "url", F.lit("no_links").alias("reason"), F.lit(None).cast("string").alias("detail")
    )
    broken = decoded.where("error IS NOT NULL").select(F.col("file").alias("url"), F.col("error").alias("_broken"))
    priced = P.priced_files(run.weekly).select("url", F.lit(True).alias("_priced"))
    tried = (
        run.links.where("eligible OR bad_date")
        .join(workbooks.select("url", "status", "error"), "url", "left")
        .join(broken, "url", "left")
        .join(priced, "url", "left")
    )
    reason = (
        F.when(F.col("bad_date"), "bad_date")
        .when(~fetched_well(), "download")
        .when(F.col("_broken").isNotNull(), "unreadable")
        .when(F.col("_priced").isNull(), "no_price_rows")
    )
    files = tried.select("entity", "url", reason.alias("reason"), F.coalesce("error", "_broken").alias("detail"))
    return lost.unionByName(bare).unionByName(files.where("reason IS NOT NULL"))


def backfill_weeks(
    spark: SparkSession,
    pages: DataFrame,
    cells: DataFrame,
    bronze_path: str,
    root: str,
    as_of: dt.date,
    ingested_at: dt.datetime,
    place: dict | None = None,
) -> DataFrame:
    """Add the price weeks that a linked workbook holds and the bronze table lacks.

    Links of all ``pages`` count, old ones included, whatever the watermarks say.  Of
    workbooks that hold the same week and fuel, the one with the greatest URL counts.
    Stored rows and the load state stay as they are, so a second run adds nothing.
    Workbooks that cannot be loaded are listed in ``root/rejects``.  Returns the table.
    """
    links = P.page_links(pages)
    usable = links.where(~F.col("bad_date")).select(F.col("url").alias("file")).distinct()
    linked = cells.join(usable, "file", "left_semi")
    weekly = overwrite_staging(
        sheets.workbook_prices(linked, as_of, ingested_at, **(place or {})), f"{root}/weekly_prices"
    )
    P.file_rejects(links, linked, weekly).write.mode("overwrite").parquet(f"{root}/rejects")
    values = [c for c in weekly.columns if c not in (*P.PRICE_KEYS, "file")]
    newest = weekly.groupBy(*P.PRICE_KEYS).agg(F.max(F.struct("file", *values)).alias("_row")).select(
        *P.PRICE_KEYS, *[f"_row.{c}" for c in values]
    )
    insert_missing(spark, bronze_path, newest, P.PRICE_KEYS, "price_rows")
    return read_bronze(spark, bronze_path, "price_rows")


def backfill_price_weeks(spark: SparkSession, data_dir: str, as_of: dt.date = P.AS_OF,
                         ingested_at: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """The price table with every week that a workbook on any listing page still had to offer."""
    apply_session_defaults(spark)
    root = new_run_folder(spark, "backfill-prices")
    init_bronze(scan_table(spark, data_dir, "price_rows"), f"{root}/bronze_prices_daily")
    pages, cells = (scan_table(spark, data_dir, name) for name in ("listing_pages", "sheet_cells"))
    return backfill_weeks(spark, pages, cells, f"{root}/bronze_prices_daily", root, as_of, ingested_at)


# States of each region, as they occur in location keys.
REGIONS = {
    "norte": "AC AM AP PA RO RR TO",
    "nordeste": "AL BA CE MA PB PE PI RN SE",
    "centro_oeste": "DF GO MS MT",
    "sudeste": "ES MG RJ SP",
    "sul": "PR RS SC",
}


def city_batch(weekly: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Bronze price rows of the weekly prices of all cities whose state lies in a known region.

    Cities whose names differ only in accents, case or spacing share a key; of their
    rows for a week and fuel, the one greatest in file and city counts.
    """
    region = F.lit(None).cast("string")
    for name, states in REGIONS.items():
        region = F.when(F.col("state").isin(states.split()), name).otherwise(region)
    slug = F.replace(F.get(normalize_cells(F.array("city")), F.lit(0)), F.lit(" "), F.lit("_"))
    keyed = weekly.withColumn("_slug", slug).withColumn("_region", region).where("_region IS NOT NULL")
    key = F.concat_ws("_", "_slug", F.lower("state"), "_region").alias("location_key")
    last = F.max(F.struct("file", "city", "price")).alias("_last")
    return keyed.groupBy("date", key, "product").agg(last).select(
        *P.PRICE_KEYS, "_last.price",
        F.lit(sheets.CURRENCY).alias("currency"), F.lit(sheets.UNIT).alias("unit"), F.lit(sheets.SOURCE).alias("source"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


def load_prices_all_cities(spark: SparkSession, data_dir: str,
                           ingested_at: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """The price table after the weekly prices of every surveyed city went in.

    Workbooks without prices and cities in unknown states are listed in the run folder.
    The load state stays as it is.
    """
    apply_session_defaults(spark)
    root, base = new_run_folder(spark, "all-cities"), scan_table(spark, data_dir, "price_rows")
    cells = scan_table(spark, data_dir, "sheet_cells")
    weekly = overwrite_staging(sheets.city_prices(cells), f"{root}/weekly_prices")
    batch = overwrite_staging(city_batch(weekly, ingested_at), f"{root}/_stg_prices_load")
    known = " ".join(REGIONS.values()).split()
    weekly.where(~F.col("state").isin(known)).select("state", "city").distinct().write.parquet(f"{root}/unknown_states")
    sheets.file_rejects(cells, weekly).write.parquet(f"{root}/workbook_rejects")
    init_bronze(base.limit(0), f"{root}/bronze_prices_daily")
    upsert_bronze(spark, f"{root}/bronze_prices_daily", batch, P.PRICE_KEYS, P.PRICE_UPDATES, "price_rows", base=base)
    return read_bronze(spark, f"{root}/bronze_prices_daily", "price_rows", base)


def without_limits(sql: str) -> str:
    """Reference SQL without the limits on links, sheets and header rows."""
    return sql.replace("sheet_idx < 8", "sheet_idx >= 0").replace("row_idx < 120", "row_idx >= 0").replace("pos < 40", "pos >= 0")


BACKFILL_PRICE_WEEKS_SQL = without_limits(P.BASE_CTE).replace(" 06:00:00+00", " 00:00:00+00") + """,
newest AS (
  SELECT * FROM (
    SELECT w.*, row_number() OVER (PARTITION BY date, location_key, product ORDER BY file DESC) AS newest_first
    FROM weekly w WHERE file IN (SELECT url FROM links WHERE NOT coalesce(bad_date, false)))
  WHERE newest_first = 1)
SELECT date, location_key, product, price, currency, unit, source, ingested_at FROM price_rows
UNION ALL
SELECT date, location_key, product, price, currency, unit, source, ingested_at
FROM newest n ANTI JOIN price_rows p ON n.date = p.date AND n.location_key = p.location_key AND n.product = p.product
"""
