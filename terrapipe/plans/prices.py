"""Price feeds: watermarks, workbook links, file choice, upserts and load state.

Each feed (``entity``) has a listing page of weekly workbooks, newest first,
and a watermark in ``load_state``.  A load run of a feed reads its latest
page, keeps the workbook links whose week ends after the cutoff (or that carry
no dated name), loads the first one in page order that yields prices, upserts
those prices into the bronze price table and then moves the watermark to the
latest date of the batch.

Every feed runs in the same Spark job: links, eligibility and "first good
file" are columns and minimums over a position, not loops.  Runs are applied
in order of their page's fetch time; since all batches upsert whole rows on
(date, location_key, product), that order is realised by keeping, per key, the
row of the latest run, then merging once.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.operators.dedupe import latest_per_key
from terrapipe.plans import sheets
from terrapipe.plans.marts import _bronze, cast_weather, fct_weather_daily, silver_weather
from terrapipe.schemas import PRICE_COLUMNS
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.bronze import init_bronze, read_bronze, upsert_bronze
from terrapipe.sources.tables import overwrite_staging, scan_path, scan_table

# Workbook links: a double-quoted href whose value names a weekly summary
# workbook, matched without regard to case.
XLSX_HREF = r'(?i)href="([^"]*resumo_semanal_lpc_[^"]*\.xlsx)"'
# Week span in a workbook name; case-sensitive, the second date ends the week.
WEEK_NAME = r"resumo_semanal_lpc_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx"
BASE_URL = "https://www.gov.br"
# A feed's page lists its newest weeks first; the jobs below look no further.
PAGE_LINKS = 40
STATE_SOURCE = "anp"
LOOKBACK_WEEKS = 12
AS_OF = sheets.AS_OF
INGESTED_AT = sheets.INGESTED_AT
UPDATED_AT = dt.datetime(2025, 1, 1, 6, 30, 0)
PRICE_KEYS = ["date", "location_key", "product"]
PRICE_UPDATES = ["price", "currency", "unit", "source", "ingested_at"]
PRICE_ORDER = ["ingested_at", "price", "currency", "unit", "source"]


# How far the jobs over a data folder look into pages and sheets.
LIMITS = {"max_links": PAGE_LINKS, "search_rows": sheets.SEARCH_ROWS}


# ---------------------------------------------------------------------------
# Watermarks and cutoffs
# ---------------------------------------------------------------------------


def load_cutoffs(
    pages: DataFrame,
    state: DataFrame,
    as_of: dt.date = AS_OF,
    lookback_weeks: int = LOOKBACK_WEEKS,
    source: str = STATE_SOURCE,
) -> DataFrame:
    """Per entity of the pages: its watermark and the cutoff below which links are skipped.

    With several state rows for a feed, the latest ``updated_at`` wins, then
    the latest date; a feed without a row, or with a NULL date, falls back to
    ``as_of - 7 * lookback_weeks`` days.
    """
    entities = pages.select("entity").distinct()
    marks = (
        state.where(F.col("source") == source)
        .groupBy("entity")
        .agg(F.max(F.struct("updated_at", "last_loaded_date")).alias("m"))
        .select("entity", F.col("m.last_loaded_date").alias("last_loaded_date"))
    )
    fallback = F.date_sub(F.lit(as_of).cast(T.DateType()), 7 * lookback_weeks)
    return entities.join(marks, "entity", "left").select(
        "entity", "last_loaded_date", F.coalesce("last_loaded_date", fallback).alias("cutoff")
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each entity's latest page: greatest ``fetched_at``, then greatest ``page_id``."""
    return (
        pages.groupBy("entity")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("p"))
        .select("entity", F.col("p.page_id").alias("page_id"), F.col("p.fetched_at").alias("fetched_at"))
    )


# ---------------------------------------------------------------------------
# Links
# ---------------------------------------------------------------------------


def page_links(pages: DataFrame, base: str = BASE_URL, max_links: int | None = None) -> DataFrame:
    """Ordered distinct workbook links per page, with the week end taken from the name.

    ``pos`` counts the distinct links from 0 in page order; with ``max_links``
    only so many are kept.  An impossible date in the name gives NULL and
    ``bad_date``.
    """
    found = F.regexp_extract_all(F.col("html"), F.lit(XLSX_HREF), 1)
    absolute = F.transform(
        found, lambda v: F.when(v.startswith("http"), v).otherwise(F.concat(F.lit(base), v))
    )
    links = pages.select(
        "page_id", "entity", F.posexplode(F.array_distinct(absolute)).alias("pos", "url")
    )
    if max_links is not None:
        links = links.where(F.col("pos") < max_links)
    named = F.col("url").rlike(WEEK_NAME)
    week_end = F.try_to_date(F.regexp_extract(F.col("url"), WEEK_NAME, 2), "yyyy-MM-dd")
    return links.select(
        "page_id", "entity", F.col("pos").cast(T.IntegerType()).alias("pos"), "url",
        F.when(named, week_end).alias("week_end"),
        (named & week_end.isNull()).alias("bad_date"),
    )


def with_eligibility(links: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Links flagged eligible: a readable name whose week ends after the cutoff, or no dated name."""
    cut = cutoffs.select("entity", "cutoff")
    eligible = ~F.col("bad_date") & (F.col("week_end").isNull() | (F.col("week_end") > F.col("cutoff")))
    return links.join(cut, "entity", "left").select(
        "page_id", "entity", "pos", "url", "week_end", "bad_date", F.coalesce(eligible, F.lit(False)).alias("eligible")
    )


def pages_without_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Pages that list no workbook link: their feed's run fails."""
    return pages.select("page_id", "entity").join(links.select("page_id").distinct(), "page_id", "left_anti")


# ---------------------------------------------------------------------------
# File choice and batches
# ---------------------------------------------------------------------------


def priced_files(weekly: DataFrame) -> DataFrame:
    """Workbooks that yield prices, one row each, with the latest week date they hold."""
    return weekly.groupBy(F.col("file").alias("url")).agg(F.max("date").alias("batch_max_date"))


def pick_files(candidates: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per entity, the first eligible link in page order whose workbook yields prices.

    Also carries the chosen workbook's latest week date, so reports need not
    aggregate the weekly prices a second time.
    """
    good = candidates.where("eligible").join(priced_files(weekly), "url")
    return (
        good.groupBy("entity")
        .agg(F.min(F.struct("pos", "page_id", "url", "week_end", "batch_max_date")).alias("c"))
        .select("entity", "c.page_id", "c.pos", "c.url", "c.week_end", "c.batch_max_date")
    )


class FeedRun:
    """The derived tables of one load run over all feeds, built lazily from the inputs.

    ``links`` (the page links of the latest pages, without eligibility) and
    ``weekly`` (weekly prices per workbook) may be passed in when another run
    over the same pages already computed them; neither depends on the state.
    ``place`` names what is surveyed: ``state``, ``city``, fuel ``tokens`` and
    ``location_key``, each with the default of :func:`sheets.workbook_prices`.
    """

    def __init__(self, pages, state, cells, as_of=AS_OF, ingested_at=INGESTED_AT,
                 lookback_weeks=LOOKBACK_WEEKS, base=BASE_URL, weekly=None, links=None, max_links=None,
                 search_rows=None, place=None):
        self.pages = pages
        self.as_of, self.ingested_at = as_of, ingested_at
        self.source_cells = cells
        self.cutoffs = load_cutoffs(pages, state, as_of, lookback_weeks)
        self.latest = latest_pages(pages)
        if links is None:
            latest_html = pages.join(self.latest.select("page_id"), "page_id", "left_semi")
            links = page_links(latest_html, base, max_links)
        self.page_links = links
        self._weekly = weekly
        self._search_rows = search_rows
        self._place = place or {}
        self._derive()

    def _derive(self) -> None:
        self.links = with_eligibility(self.page_links, self.cutoffs)
        latest = self.pages.select("page_id", "entity").join(self.latest.select("page_id"), "page_id", "left_semi")
        self.failed_pages = pages_without_links(latest, self.page_links)
        # Only workbooks some latest page links to take part in parsing.
        wanted = self.links.where("eligible").select(F.col("url").alias("file")).distinct()
        self.cells = self.source_cells.join(wanted, "file", "left_semi")
        self.weekly = self._weekly
        if self.weekly is None:
            self.weekly = sheets.workbook_prices(
                self.cells, self.as_of, self.ingested_at, self._search_rows, **self._place)
        self.picks = pick_files(self.links, self.weekly)

    def freeze(self, root: str) -> "FeedRun":
        """Write the run's small derived tables once and read them back.

        Later actions of the run (failure report, staging, state) then reuse
        them instead of re-running the link extraction and workbook parsing,
        and a retried task sees the same links and prices.
        """
        self.cutoffs = overwrite_staging(self.cutoffs, f"{root}/_run_cutoffs")
        self.latest = overwrite_staging(self.latest, f"{root}/_run_latest_pages")
        self.page_links = overwrite_staging(self.page_links, f"{root}/_run_links")
        self._weekly = None
        self._derive()
        self._weekly = overwrite_staging(self.weekly, f"{root}/_run_weekly_prices")
        self._derive()
        return self

    def first_file_batches(self) -> DataFrame:
        """Rows of each feed's chosen workbook, with the run order (fetched_at, page_id)."""
        chosen = self.picks.join(self.latest.select("entity", "fetched_at"), "entity")
        return self.weekly.join(chosen.select("entity", "page_id", "fetched_at", F.col("url").alias("file")), "file")

    def all_file_batches(self) -> DataFrame:
        """Rows of every eligible priced workbook of each feed; least position wins a key."""
        eligible = self.links.where("eligible").select("entity", "page_id", "pos", F.col("url").alias("file"))
        rows = self.weekly.join(eligible, "file").join(self.latest.select("entity", "fetched_at"), "entity")
        values = [c for c in PRICE_COLUMNS if c not in ("date", "product")]
        best = (
            rows.groupBy("entity", "date", "product")
            .agg(F.min(F.struct("pos", *values, "page_id", "fetched_at", "file")).alias("b"))
        )
        return best.select(
            "entity", "date", "product", *[F.col(f"b.{c}").alias(c) for c in [*values, "page_id", "fetched_at", "file"]]
        )


def collapse_batches(batches: DataFrame) -> DataFrame:
    """Per price key, the row of the latest run by (fetched_at, page_id): one upsert for all runs."""
    values = [c for c in PRICE_COLUMNS if c not in PRICE_KEYS]
    last = (
        batches.groupBy(*PRICE_KEYS)
        .agg(F.max(F.struct("fetched_at", "page_id", *values)).alias("l"))
        .select(*PRICE_KEYS, *[F.col(f"l.{c}").alias(c) for c in values])
    )
    return last.select(*PRICE_COLUMNS)


def batch_dates(batches: DataFrame) -> DataFrame:
    """Latest date of each feed's batch."""
    return batches.groupBy("entity").agg(F.max("date").alias("batch_max_date"))


def advance_state(
    state: DataFrame,
    loaded: DataFrame,
    cutoffs: DataFrame,
    updated_at: dt.datetime = UPDATED_AT,
    monotonic: bool = False,
    source: str = STATE_SOURCE,
) -> DataFrame:
    """New load state after the merge: loaded feeds take their batch's latest date.

    Every state row of a loaded feed is updated; a feed without a row gets one;
    other rows are untouched.  ``monotonic`` keeps the greater of the new date
    and the previous watermark, so the date never moves back.
    """
    new_date = F.col("batch_max_date")
    if monotonic:
        new_date = F.greatest(new_date, F.col("last_loaded_date"))
    moves = loaded.join(cutoffs.select("entity", "last_loaded_date"), "entity", "left").select(
        "entity", new_date.alias("new_date")
    )
    stamp = F.lit(updated_at).cast(T.TimestampType())
    s, m = state.alias("s"), moves.alias("m")
    joined = s.join(m, (F.col("s.source") == source) & (F.col("s.entity") == F.col("m.entity")), "left")
    hit = F.col("m.entity").isNotNull()
    updated = joined.select(
        F.col("s.source").alias("source"),
        F.col("s.entity").alias("entity"),
        F.when(hit, F.col("m.new_date")).otherwise(F.col("s.last_loaded_date")).alias("last_loaded_date"),
        F.when(hit, stamp).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
    known = state.where(F.col("source") == source).select("entity")
    inserted = moves.join(known, "entity", "left_anti").select(
        F.lit(source).alias("source"), "entity", F.col("new_date").alias("last_loaded_date"), stamp.alias("updated_at")
    )
    return updated.unionByName(inserted)


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def load_prices(
    spark: SparkSession,
    run: FeedRun,
    batches: DataFrame,
    state: DataFrame,
    bronze_path: str,
    root: str,
    updated_at: dt.datetime = UPDATED_AT,
    monotonic: bool = False,
    tag: str = "",
    base: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Stage the batch, merge it into bronze prices, then write the new load state.

    The state is written only after the merge has finished; a stop in between
    leaves the old watermark, so a rerun picks and reloads the same file.
    Returns (new bronze prices, new load state).
    """
    staged = overwrite_staging(batches, f"{root}/_stg_prices_load{tag}")
    upsert_bronze(spark, bronze_path, collapse_batches(staged), PRICE_KEYS, PRICE_UPDATES, "price_rows", base=base)
    new_state = advance_state(state, batch_dates(staged), run.cutoffs, updated_at, monotonic)
    state_path = f"{root}/load_state{tag}"
    new_state.write.mode("overwrite").parquet(state_path)
    return read_bronze(spark, bronze_path, "price_rows", base), scan_path(spark, state_path, "load_state")


def report_run_failures(run: FeedRun, path: str) -> None:
    """Write the feeds whose page has no workbook link and the links that cannot be loaded."""
    pages = run.failed_pages.select("entity", F.lit(None).cast("string").alias("url"), F.lit("no_links").alias("reason"))
    # Workbooks of links that are not eligible were not asked for.
    tried = run.links.where(F.col("eligible") | F.col("bad_date"))
    files = file_rejects(tried, run.cells, run.weekly).select(
        F.lit(None).cast("string").alias("entity"), "url", "reason"
    )
    pages.unionByName(files).write.mode("overwrite").parquet(path)


def file_rejects(links: DataFrame, cells: DataFrame, weekly: DataFrame) -> DataFrame:
    """Distinct linked URLs that cannot be loaded, with the first reason that applies."""
    urls = links.groupBy("url").agg(F.max(F.col("bad_date").cast("int")).alias("bad"))
    downloaded = cells.select(F.col("file").alias("url")).distinct().withColumn("_has_cells", F.lit(True))
    priced = priced_files(weekly).select("url").withColumn("_priced", F.lit(True))
    joined = urls.join(downloaded, "url", "left").join(priced, "url", "left")
    reason = (
        F.when(F.col("bad") == 1, F.lit("bad_date"))
        .when(F.col("_has_cells").isNull(), F.lit("download"))
        .when(F.col("_priced").isNull(), F.lit("no_price_rows"))
    )
    return joined.select("url", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    apply_session_defaults(spark)
    return (
        scan_table(spark, data_dir, "listing_pages"),
        scan_table(spark, data_dir, "load_state"),
        scan_table(spark, data_dir, "sheet_cells").where(F.col("sheet_idx") < sheets.SHEETS),
    )


def price_load_cutoffs(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       lookback_weeks: int = LOOKBACK_WEEKS, source: str = STATE_SOURCE) -> DataFrame:
    """Each price feed's watermark and cutoff date."""
    pages, state, _ = _inputs(spark, data_dir)
    return load_cutoffs(pages, state, as_of, lookback_weeks, source)


def discover_price_links(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Ordered distinct workbook links of every page, with week end and eligibility."""
    pages, state, _ = _inputs(spark, data_dir)
    return with_eligibility(page_links(pages, max_links=PAGE_LINKS), load_cutoffs(pages, state, as_of))


def pick_price_files(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per feed, the first eligible workbook of its latest page that yields prices."""
    pages, state, cells = _inputs(spark, data_dir)
    return FeedRun(pages, state, cells, as_of, **LIMITS).picks.select("entity", "page_id", "pos", "url", "week_end")


def price_file_rejects(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Linked workbooks that cannot be loaded, with the reason."""
    pages, _, cells = _inputs(spark, data_dir)
    links = page_links(pages, max_links=PAGE_LINKS)
    linked = cells.join(links.select(F.col("url").alias("file")).distinct(), "file", "left_semi")
    return file_rejects(links, cells, sheets.workbook_prices(linked, as_of, search_rows=sheets.SEARCH_ROWS))


def price_feed_status(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per feed: latest page, cutoff, link counts, chosen workbook and its latest date."""
    pages, state, cells = _inputs(spark, data_dir)
    run = FeedRun(pages, state, cells, as_of, **LIMITS)
    counts = run.links.groupBy("entity").agg(
        F.count(F.lit(1)).alias("links"), F.count_if("eligible").alias("eligible_links")
    )
    chosen = run.picks.select(
        "entity", F.col("url").alias("chosen_url"), F.col("week_end").alias("chosen_week_end"), "batch_max_date"
    )
    out = (
        run.latest.select("entity", "page_id")
        .join(run.cutoffs.select("entity", "cutoff"), "entity", "left")
        .join(counts, "entity", "left")
        .join(chosen, "entity", "left")
    )
    return out.select(
        "entity", "page_id", "cutoff",
        F.coalesce("links", F.lit(0)).cast(T.LongType()).alias("links"),
        F.coalesce("eligible_links", F.lit(0)).cast(T.LongType()).alias("eligible_links"),
        "chosen_url", "chosen_week_end", "batch_max_date",
    )


def _start(spark, data_dir, label):
    pages, state, cells = _inputs(spark, data_dir)
    root = new_run_folder(spark, label)
    bronze_path, base = f"{root}/bronze_prices_daily", scan_table(spark, data_dir, "price_rows")
    init_bronze(base.limit(0), bronze_path)
    return pages, state, cells, root, bronze_path, base


def _ingest(spark, data_dir, all_files=False, as_of=AS_OF, ingested_at=INGESTED_AT,
            updated_at=UPDATED_AT, monotonic=False, place=None):
    pages, state, cells, root, bronze_path, base = _start(spark, data_dir, "ingest-prices")
    run = FeedRun(pages, state, cells, as_of, ingested_at, place=place, **LIMITS).freeze(root)
    report_run_failures(run, f"{root}/price_run_failures")
    batches = run.all_file_batches() if all_files else run.first_file_batches()
    return load_prices(spark, run, batches, state, bronze_path, root, updated_at, monotonic, base=base)


def ingest_prices(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                  ingested_at: dt.datetime = INGESTED_AT, place: dict | None = None) -> DataFrame:
    """Load each feed's first new workbook and upsert its prices; return the price table.

    ``place`` names another city, state, location key or other fuels, see :class:`FeedRun`.
    """
    return _ingest(spark, data_dir, False, as_of, ingested_at, place=place)[0]


def ingest_prices_state(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                        ingested_at: dt.datetime = INGESTED_AT, updated_at: dt.datetime = UPDATED_AT,
                        monotonic: bool = False, place: dict | None = None) -> DataFrame:
    """The load state written after the price merge of :func:`ingest_prices`."""
    return _ingest(spark, data_dir, False, as_of, ingested_at, updated_at, monotonic, place)[1]


def ingest_prices_all(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                      ingested_at: dt.datetime = INGESTED_AT, place: dict | None = None) -> DataFrame:
    """Load every new workbook of each feed in one batch; return the price table."""
    return _ingest(spark, data_dir, True, as_of, ingested_at, place=place)[0]


def catch_up_price_loads(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                         ingested_at: dt.datetime = INGESTED_AT, updated_at: dt.datetime = UPDATED_AT) -> DataFrame:
    """Repeat load rounds, each on the state the last one wrote, until no watermark moves.

    Each round reads the price table and state written by the previous round,
    so lineage never grows across rounds.  Watermarks only move forward
    (monotonic) and there are finitely many workbooks, which ends the loop.
    """
    pages, state, cells, root, bronze_path, base = _start(spark, data_dir, "catch-up-prices")
    # Workbook parsing does not depend on the state: parse every workbook the
    # latest pages link to once, and let each round choose among them.
    linked = overwrite_staging(
        page_links(pages.join(latest_pages(pages).select("page_id"), "page_id", "left_semi"), max_links=PAGE_LINKS),
        f"{root}/_links")
    linked_cells = cells.join(linked.select(F.col("url").alias("file")).distinct(), "file", "left_semi")
    weekly = overwrite_staging(sheets.workbook_prices(linked_cells, as_of, ingested_at, sheets.SEARCH_ROWS), f"{root}/_weekly_prices")
    for r in count():
        run = FeedRun(pages, state, cells, as_of, ingested_at, weekly=weekly, links=linked)
        prices, new_state = load_prices(
            spark, run, run.first_file_batches(), state, bronze_path, root, updated_at, True, f"_{r}", base
        )
        cols = ["source", "entity", "last_loaded_date"]
        moved = not new_state.select(*cols).exceptAll(state.select(*cols)).isEmpty()
        state = new_state
        if not moved:
            return prices


# ---------------------------------------------------------------------------
# Run history: every listing page one load run of its feed, in fetch order
# ---------------------------------------------------------------------------

RUN_LINKS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("week_end", T.DateType()),
    T.StructField("bad_date", T.BooleanType()),
    T.StructField("batch_max_date", T.DateType()),
    T.StructField("start_mark", T.DateType()),
    T.StructField("fallback", T.DateType()),
])

RUN_HISTORY = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("mark_before", T.DateType()),
    T.StructField("cutoff", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("week_end", T.DateType()),
    T.StructField("mark_after", T.DateType()),
])


def replay_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Replay one feed's runs in page order; one output row per page.

    ``rows`` holds one row per (page, link) of the feed (a page without links
    has one row with a NULL url) and ``batch_max_date`` is set for links whose
    workbook yields prices.  Each run's cutoff is the watermark left by the
    runs before it, or the fallback; it loads the first eligible priced link
    and moves the watermark to that workbook's latest date.  The input is link
    metadata only, one row per link of each page of the feed.
    """
    out = []
    mark = rows["start_mark"].iloc[0]
    mark = None if pd.isna(mark) else mark
    fallback = rows["fallback"].iloc[0]
    pages = rows.sort_values(["fetched_at", "page_id", "pos"]).groupby(["fetched_at", "page_id"], sort=True)
    for (fetched_at, page_id), links in pages:
        before = mark
        cutoff = mark if mark is not None else fallback
        url = week_end = None
        for link in links.itertuples(index=False):
            if link.url is None or pd.isna(link.pos):
                continue
            end = None if pd.isna(link.week_end) else link.week_end
            eligible = (not bool(link.bad_date)) and (end is None or end > cutoff)
            if eligible and not pd.isna(link.batch_max_date):
                url, week_end, mark = link.url, end, link.batch_max_date
                break
        out.append((links["entity"].iloc[0], page_id, fetched_at, before, cutoff, url, week_end, mark))
    return pd.DataFrame(out, columns=RUN_HISTORY.fieldNames())


def run_links(
    pages: DataFrame,
    state: DataFrame,
    weekly: DataFrame,
    as_of: dt.date = AS_OF,
    lookback_weeks: int = LOOKBACK_WEEKS,
    max_links: int | None = None,
) -> DataFrame:
    """The replay input: every (page, link) with its workbook's latest date and the feed's start watermark."""
    links = page_links(pages, max_links=max_links)
    log = pages.select("entity", "page_id", "fetched_at").join(links.drop("entity"), "page_id", "left")
    marks = load_cutoffs(pages, state, as_of, lookback_weeks).select(
        "entity", F.col("last_loaded_date").alias("start_mark"))
    fallback = F.date_sub(F.lit(as_of).cast(T.DateType()), 7 * lookback_weeks)
    return (
        log.join(priced_files(weekly), "url", "left")
        .join(marks, "entity", "left")
        .withColumn("fallback", fallback)
        .select(*RUN_LINKS.fieldNames())
    )


def run_history(pages: DataFrame, state: DataFrame, cells: DataFrame, as_of: dt.date = AS_OF,
                ingested_at: dt.datetime = INGESTED_AT, max_links: int | None = None,
                search_rows: int | None = None) -> DataFrame:
    """Every page as one load run of its feed, replayed per feed in (fetched_at, page_id) order."""
    links = page_links(pages, max_links=max_links).select(F.col("url").alias("file")).distinct()
    weekly = sheets.workbook_prices(cells.join(links, "file", "left_semi"), as_of, ingested_at, search_rows)
    return run_links(pages, state, weekly, as_of, max_links=max_links).groupBy("entity").applyInPandas(replay_runs, RUN_HISTORY)


def price_load_history(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per price feed, every load run: its cutoff, the workbook it took and the watermark before and after."""
    pages, state, cells = _inputs(spark, data_dir)
    return run_history(pages, state, cells, as_of, **LIMITS)


def latest_price_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze prices reduced to the latest whole row per week date, place and product."""
    apply_session_defaults(spark)
    return latest_per_key(scan_table(spark, data_dir, "price_rows"), PRICE_KEYS, PRICE_ORDER)


def weekly_changes(prices: DataFrame) -> DataFrame:
    """Each dated price next to the previous dated price of its place and product.

    ``prices`` must hold one row per (date, location_key, product), as
    :func:`latest_per_key` leaves it, so a (place, product) series has at most
    one row per calendar day and the window over it stays small however many
    loads the bronze table holds.  The first week of a series has no previous
    week; ``pct_change`` is NULL when the previous price is 0 or NULL.
    """
    series = Window.partitionBy("location_key", "product").orderBy("date")
    dated = prices.where(F.col("date").isNotNull()).select(
        "location_key", "product", "date", "price",
        F.lag("date").over(series).alias("prev_date"),
        F.lag("price").over(series).alias("prev_price"),
    )
    change = F.col("price") - F.col("prev_price")
    return dated.select(
        "location_key", "product", "date", "price", "prev_date", "prev_price",
        change.alias("price_change"),
        F.when(F.col("prev_price") != 0, change / F.col("prev_price")).alias("pct_change"),
        F.datediff("date", "prev_date").alias("days_between"),
    )


def price_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of each place's and product's deduplicated price."""
    return weekly_changes(latest_price_per_key(spark, data_dir))


def price_days(prices: DataFrame) -> DataFrame:
    """Each price row once for each of the seven days that end on its date."""
    keyed = prices.where(F.col("date").isNotNull() & F.col("location_key").isNotNull())
    return keyed.select(
        *PRICE_KEYS, "price",
        F.explode(F.sequence(F.date_sub("date", 6), F.col("date"))).alias("date_day"),
    )


def weekly_weather(prices: DataFrame, fact: DataFrame) -> DataFrame:
    """Each price row with the weather of its place over the 7 days ending on its date.

    Each price row is spread over its seven days and equi-joined on
    (place, day), so no price row is paired with more than seven fact rows.
    """
    days = price_days(prices)
    weather = fact.where(F.col("location_key").isNotNull()).select(
        "location_key", "date_day", "temp_max", "precip_sum", F.lit(1).alias("_hit")
    )
    joined = days.join(weather, ["location_key", "date_day"], "left")
    return joined.groupBy(*PRICE_KEYS, "price").agg(
        F.count("_hit").alias("weather_days"),
        F.avg("temp_max").alias("avg_temp_max"),
        F.sum("precip_sum").alias("total_precip"),
    ).select(*PRICE_KEYS, "price", "weather_days", "avg_temp_max", "total_precip")


def prices_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated weekly price next to its place's weather that week.

    Only weather of places and days that have a price is deduplicated.
    """
    prices = latest_price_per_key(spark, data_dir)
    wanted = price_days(prices).select(F.col("date_day").alias("date"), "location_key")
    bronze = cast_weather(_bronze(spark, data_dir)).join(wanted, ["date", "location_key"], "left_semi")
    return weekly_weather(prices, fct_weather_daily(silver_weather(bronze)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); run date 2025-01-01, so the fallback cutoff is 84 days earlier
# ---------------------------------------------------------------------------

_FEEDS_CTE = f"""
ents AS (SELECT DISTINCT entity FROM listing_pages),
marks AS (
  SELECT entity, last_loaded_date FROM (
    SELECT *, row_number() OVER (PARTITION BY entity
                                 ORDER BY updated_at DESC NULLS LAST, last_loaded_date DESC NULLS LAST) AS rn
    FROM load_state WHERE source = 'anp') WHERE rn = 1),
cutoffs AS (
  SELECT e.entity, m.last_loaded_date,
         coalesce(m.last_loaded_date, CAST(DATE '2025-01-01' - INTERVAL 84 DAY AS DATE)) AS cutoff
  FROM ents e LEFT JOIN marks m ON e.entity = m.entity),
latest AS (
  SELECT entity, page_id, fetched_at FROM (
    SELECT entity, page_id, fetched_at,
           row_number() OVER (PARTITION BY entity ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM listing_pages) WHERE rn = 1),
raw_links AS (
  SELECT page_id, entity, unnest(l) AS v, generate_subscripts(l, 1) AS i FROM (
    SELECT page_id, entity,
           regexp_extract_all(html, '(?i)href="([^"]*resumo_semanal_lpc_[^"]*\\.xlsx)"', 1) AS l
    FROM listing_pages)),
abs_links AS (
  SELECT page_id, entity, CASE WHEN starts_with(v, 'http') THEN v ELSE 'https://www.gov.br' || v END AS url, i
  FROM raw_links),
first_seen AS (SELECT page_id, entity, url, min(i) AS i FROM abs_links GROUP BY ALL),
numbered AS (
  SELECT page_id, entity, url,
         CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) - 1 AS INTEGER) AS pos
  FROM first_seen),
named AS (
  SELECT *, regexp_matches(url, '{WEEK_NAME}') AS is_named,
         regexp_extract(url, '{WEEK_NAME}', 2) AS g2
  FROM numbered WHERE pos < 40),
links AS (
  SELECT page_id, entity, pos, url,
         CASE WHEN is_named THEN CAST(try_strptime(g2, '%Y-%m-%d') AS DATE) END AS week_end,
         is_named AND try_strptime(g2, '%Y-%m-%d') IS NULL AS bad_date
  FROM named),
elig AS (
  SELECT l.*, coalesce(NOT l.bad_date AND (l.week_end IS NULL OR l.week_end > c.cutoff), false) AS eligible
  FROM links l LEFT JOIN cutoffs c ON l.entity = c.entity),
latest_links AS (SELECT e.* FROM elig e JOIN latest p ON e.page_id = p.page_id),
picks AS (
  SELECT entity, page_id, pos, url, week_end FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY pos) AS rn
    FROM latest_links WHERE eligible AND url IN (SELECT file FROM weekly)) WHERE rn = 1),
first_batches AS (
  SELECT w.*, p.entity, lp.page_id, lp.fetched_at
  FROM weekly w JOIN picks p ON w.file = p.url JOIN latest lp ON lp.entity = p.entity),
all_batches AS (
  SELECT * FROM (
    SELECT w.*, e.entity, e.page_id, e.pos, lp.fetched_at,
           row_number() OVER (PARTITION BY e.entity, w.date, w.product ORDER BY e.pos) AS rn
    FROM weekly w JOIN latest_links e ON w.file = e.url AND e.eligible
    JOIN latest lp ON lp.entity = e.entity) WHERE rn = 1)
"""

BASE_CTE = "WITH " + sheets.CANDIDATES_CTE.strip() + ",\n" + _FEEDS_CTE


def _upsert_sql(batches: str) -> str:
    return BASE_CTE + f""",
coll AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, location_key, product
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn2
    FROM {batches}) WHERE rn2 = 1)
SELECT t.date, t.location_key, t.product,
       CASE WHEN c.file IS NULL THEN t.price ELSE c.price END AS price,
       CASE WHEN c.file IS NULL THEN t.currency ELSE c.currency END AS currency,
       CASE WHEN c.file IS NULL THEN t.unit ELSE c.unit END AS unit,
       CASE WHEN c.file IS NULL THEN t.source ELSE c.source END AS source,
       CASE WHEN c.file IS NULL THEN t.ingested_at ELSE c.ingested_at END AS ingested_at
FROM price_rows t LEFT JOIN coll c
  ON t.date = c.date AND t.location_key = c.location_key AND t.product = c.product
UNION ALL
SELECT date, location_key, product, price, currency, unit, source, ingested_at FROM coll c
WHERE NOT EXISTS (SELECT 1 FROM price_rows t
                  WHERE t.date = c.date AND t.location_key = c.location_key AND t.product = c.product)
"""


PRICE_LOAD_CUTOFFS_SQL = "WITH " + _FEEDS_CTE.split("latest AS")[0].rstrip().rstrip(",") + """
SELECT entity, last_loaded_date, cutoff FROM cutoffs
"""

DISCOVER_PRICE_LINKS_SQL = "WITH " + _FEEDS_CTE.split("latest_links AS")[0].rstrip().rstrip(",") + """
SELECT page_id, entity, pos, url, week_end, bad_date, eligible FROM elig
"""

PICK_PRICE_FILES_SQL = BASE_CTE + """
SELECT entity, page_id, pos, url, week_end FROM picks
"""

PRICE_FILE_REJECTS_SQL = BASE_CTE + """,
urls AS (SELECT url, bool_or(bad_date) AS bad FROM links GROUP BY url)
SELECT url, CASE WHEN bad THEN 'bad_date'
                 WHEN url NOT IN (SELECT file FROM sheet_cells) THEN 'download'
                 ELSE 'no_price_rows' END AS reason
FROM urls
WHERE bad OR url NOT IN (SELECT file FROM weekly)
"""

PRICE_FEED_STATUS_SQL = BASE_CTE + """,
counts AS (SELECT entity, count(*) AS links, count(*) FILTER (WHERE eligible) AS eligible_links
           FROM latest_links GROUP BY entity),
bmax AS (SELECT file, max(date) AS batch_max_date FROM weekly GROUP BY file)
SELECT lp.entity, lp.page_id, c.cutoff,
       CAST(coalesce(n.links, 0) AS BIGINT) AS links, CAST(coalesce(n.eligible_links, 0) AS BIGINT) AS eligible_links,
       p.url AS chosen_url, p.week_end AS chosen_week_end, b.batch_max_date
FROM latest lp LEFT JOIN cutoffs c ON lp.entity = c.entity LEFT JOIN counts n ON lp.entity = n.entity
LEFT JOIN picks p ON lp.entity = p.entity LEFT JOIN bmax b ON p.url = b.file
"""

INGEST_PRICES_SQL = _upsert_sql("first_batches")

INGEST_PRICES_ALL_SQL = _upsert_sql("all_batches")

INGEST_PRICES_STATE_SQL = BASE_CTE + """,
moves AS (SELECT entity, max(date) AS new_date FROM first_batches GROUP BY entity)
SELECT s.source, s.entity,
       CASE WHEN m.entity IS NULL THEN s.last_loaded_date ELSE m.new_date END AS last_loaded_date,
       CASE WHEN m.entity IS NULL THEN s.updated_at ELSE TIMESTAMPTZ '2025-01-01 06:30:00+00' END AS updated_at
FROM load_state s LEFT JOIN moves m ON s.source = 'anp' AND s.entity = m.entity
UNION ALL
SELECT 'anp', m.entity, m.new_date, TIMESTAMPTZ '2025-01-01 06:30:00+00' FROM moves m
WHERE NOT EXISTS (SELECT 1 FROM load_state s WHERE s.source = 'anp' AND s.entity = m.entity)
"""

LATEST_PRICE_PER_KEY_SQL = """
SELECT date, location_key, product, price, currency, unit, source, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date, location_key, product
    ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST,
             unit DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM price_rows) WHERE rn = 1
"""

PRICE_WEEKLY_CHANGES_SQL = f"""
WITH p AS ({LATEST_PRICE_PER_KEY_SQL}),
s AS (
  SELECT location_key, product, date, price,
         lag(date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM p WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY location_key, product ORDER BY date))
SELECT location_key, product, date, price, prev_date, prev_price,
       price - prev_price AS price_change,
       CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price END AS pct_change,
       CAST(date_diff('day', prev_date, date) AS INTEGER) AS days_between
FROM s
"""

PRICES_WITH_WEATHER_SQL = f"""
WITH p AS ({LATEST_PRICE_PER_KEY_SQL}),
w AS (
  SELECT date AS date_day, location_key, temp_max, precip_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY date, location_key
      ORDER BY ingested_at DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
               temp_max DESC NULLS LAST, temp_min DESC NULLS LAST, precip_sum DESC NULLS LAST,
               source DESC NULLS LAST) AS rn
    FROM weather_rows) WHERE rn = 1 AND location_key IS NOT NULL)
SELECT p.date, p.location_key, p.product, p.price,
       CAST(count(w.date_day) AS BIGINT) AS weather_days, avg(w.temp_max) AS avg_temp_max,
       sum(w.precip_sum) AS total_precip
FROM p LEFT JOIN w ON w.location_key = p.location_key
  AND w.date_day BETWEEN p.date - INTERVAL 6 DAY AND p.date
WHERE p.date IS NOT NULL AND p.location_key IS NOT NULL
GROUP BY p.date, p.location_key, p.product, p.price
"""
