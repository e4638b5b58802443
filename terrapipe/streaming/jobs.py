"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a file stream and applies every micro-batch
with ``foreachBatch`` to month-partitioned tables in the run folder, replacing
only the months the batch touches.  Every batch function is idempotent, so a
batch replayed after a restart from the checkpoint leaves the same tables,
and the merge rules are order-independent, so the final tables do not depend
on arrival order or on how the input was split into micro-batches.

* silver weather: a row replaces the kept row of its key only when it ranks
  higher (latest load, then greatest remaining values); rank-max is
  associative, commutative and idempotent.
* bronze from responses: every kept row remembers the order of the run that
  wrote it (first request time, run id); a run arriving after a later one
  does not overwrite that run's values.
* prices from listing pages: a feed's runs depend on each other through its
  watermark, which is kept for every page.  A batch runs each feed from its
  earliest new page on, starting with the watermark left before that page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.operators.dedupe import latest_per_key
from terrapipe.plans import prices as P
from terrapipe.plans import sheets
from terrapipe.plans.marts import SILVER_KEYS, SILVER_ORDER, cast_weather
from terrapipe.plans.weather import WEATHER_KEYS, applied_run_rows, checked_responses, rejected_runs, status_of
from terrapipe.schemas import LISTING_PAGES, PRICE_COLUMNS, TABLES, WEATHER_COLUMNS, WEATHER_ROWS
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.bronze import init_bronze, merge_months, read_bronze, touched_months
from terrapipe.operators.upsert import merge_rows
from terrapipe.sources.tables import run_once, scan_path, scan_table, table_path
from terrapipe.streaming.buckets import init_rows, kept_rows, log_batch, logged, replace_rows

MONTH = "month"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream with its declared schema.

    The character class makes the path a pattern that matches exactly the
    table's own file or folder, which the file stream source requires.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``folder`` as a stream of table ``name``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, apply, checkpoint: str) -> None:
    """Process everything available now through ``apply(batch, batch_id)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col(date_col), "yyyy-MM"))


def _replace_months(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


# ---------------------------------------------------------------------------
# Silver weather
# ---------------------------------------------------------------------------


def silver_batch_writer(spark: SparkSession, silver_path: str):
    """Batch function merging bronze rows into the silver table by rank."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        best = _with_month(latest_per_key(cast_weather(batch), SILVER_KEYS, SILVER_ORDER))
        best = best.persist()
        current = touched_months(spark, silver_path, WEATHER_ROWS, best)
        merged = latest_per_key(current.unionByName(best), SILVER_KEYS, SILVER_ORDER)
        _replace_months(merged, silver_path)
        best.unpersist()

    return apply


def maintain_silver(spark: SparkSession, bronze_stream: DataFrame, root: str) -> DataFrame:
    """Keep ``root/silver_weather_daily`` deduplicated while bronze rows stream in."""
    silver_path = f"{root}/silver_weather_daily"
    run_once(spark, f"{root}/_started_silver",
             lambda: init_bronze(spark.createDataFrame([], WEATHER_ROWS), silver_path))
    run_to_end(bronze_stream, silver_batch_writer(spark, silver_path), f"{root}/_checkpoints/silver")
    return read_bronze(spark, silver_path, "weather_rows")


def stream_silver_weather(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Silver weather maintained from ``weather_rows`` read as a stream.

    Called again with the same ``run_folder``, it goes on where it stopped.
    """
    apply_session_defaults(spark)
    root = run_folder or new_run_folder(spark, "stream-silver")
    return maintain_silver(spark, table_stream(spark, data_dir, "weather_rows"), root)


# ---------------------------------------------------------------------------
# Bronze weather from landed responses
# ---------------------------------------------------------------------------

ORDERED_WEATHER = T.StructType([
    *WEATHER_ROWS.fields,
    T.StructField("_run_at", T.TimestampType()),
    T.StructField("_run_id", T.LongType()),
])


def response_batch_writer(spark: SparkSession, bronze_path: str, rejects_path: str, base: DataFrame | None = None):
    """Batch function upserting the valid runs of a batch of responses into bronze.

    ``base`` has the rows of the months that the table at ``bronze_path`` does not hold yet.
    """
    values = [c for c in WEATHER_COLUMNS if c not in WEATHER_KEYS]

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = checked_responses(batch).persist()
        status = status_of(checked).persist()
        rejected_runs(status).write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        rows = applied_run_rows(batch, status, checked).withColumnRenamed("run_id", "_run_id")
        keyed = (
            rows.where(F.col("location_key").isNotNull())
            .groupBy(*WEATHER_KEYS)
            .agg(F.max(F.struct("_run_at", "_run_id", *values)).alias("w"))
            .select(*WEATHER_KEYS, *[F.col(f"w.{c}").alias(c) for c in ["_run_at", "_run_id", *values]])
        )
        unkeyed = rows.where(F.col("location_key").isNull())
        new = _with_month(keyed.unionByName(unkeyed).select(*ORDERED_WEATHER.fieldNames())).persist()
        runs = status.where("applied").select(F.col("run_id").alias("_run_id"))
        current = touched_months(spark, bronze_path, ORDERED_WEATHER, new, base).drop(MONTH)
        # NULL-place rows are inserted once per run: drop this batch's runs first (replays).
        cur_null = current.where(F.col("location_key").isNull()).join(runs, "_run_id", "left_anti")
        kept = current.where(F.col("location_key").isNotNull()).unionByName(cur_null)
        order = ["_run_at", "_run_id"]
        merge_months(kept, new.drop(MONTH), bronze_path, WEATHER_KEYS, [*values, *order], latest_by=order)
        for df in (new, status, checked):
            df.unpersist()

    return apply


def maintain_bronze_from_responses(spark: SparkSession, target: DataFrame, response_stream: DataFrame,
                                   root: str) -> DataFrame:
    """Keep a copy of ``target`` upserted with the valid runs of a response stream.

    The copy is laid out as ``target`` is.  Months go to the bronze folder when a run first touches them.
    """
    bronze_path, copy = f"{root}/bronze_weather_daily", f"{root}/weather_at_start"

    def start() -> None:
        target.select(*WEATHER_COLUMNS).write.mode("overwrite").parquet(copy)
        init_bronze(spark.createDataFrame([], ORDERED_WEATHER), bronze_path)

    # A restarted stream goes on with the tables that its finished batches have left.
    run_once(spark, f"{root}/_copied_weather", start)
    base = scan_path(spark, copy, "weather_rows")
    unordered = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDERED_WEATHER.fields[len(WEATHER_COLUMNS):]]
    writer = response_batch_writer(spark, bronze_path, f"{root}/weather_rejected_runs", base.select("*", *unordered))
    run_to_end(response_stream, writer, f"{root}/_checkpoints/responses")
    return read_bronze(spark, bronze_path, "weather_rows", base)


def stream_weather_responses(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Bronze weather kept upserted from ``weather_responses`` read as a stream.

    Called again with the same ``run_folder``, it goes on where it stopped.
    """
    apply_session_defaults(spark)
    root = run_folder or new_run_folder(spark, "stream-responses")
    target = scan_table(spark, data_dir, "weather_rows")
    return maintain_bronze_from_responses(spark, target, table_stream(spark, data_dir, "weather_responses"), root)


# ---------------------------------------------------------------------------
# Prices from listing pages
# ---------------------------------------------------------------------------

PAGE_LOG = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("week_end", T.DateType()),
    T.StructField("bad_date", T.BooleanType()),
])


def replayed_runs(links: DataFrame, since: DataFrame, earlier: DataFrame, weekly: DataFrame,
                  start_state: DataFrame, as_of: dt.date) -> DataFrame:
    """The runs of each feed from its page ``_since`` on, starting with the watermark left before it."""
    last = earlier.groupBy("entity").agg(F.max(F.struct("fetched_at", "page_id", "mark_after")).alias("_last"))
    marks = P.load_cutoffs(since, start_state, as_of).join(last, "entity", "left").select(
        "entity",
        F.when(F.col("_last").isNull(), F.col("last_loaded_date")).otherwise(F.col("_last.mark_after")).alias("start_mark"),
    )
    due = links.join(since, "entity").where(F.struct("fetched_at", "page_id") >= F.col("_since"))
    return (
        due.join(P.priced_files(weekly), "url", "left")
        .join(marks, "entity")
        .withColumn("fallback", F.date_sub(F.lit(as_of).cast(T.DateType()), 7 * P.LOOKBACK_WEEKS))
        .select(*P.RUN_LINKS.fieldNames())
        .groupBy("entity")
        .applyInPandas(P.replay_runs, P.RUN_HISTORY)
    )


def price_page_batch_writer(spark: SparkSession, root: str, start_state: DataFrame, cells: DataFrame,
                            as_of: dt.date, ingested_at: dt.datetime, updated_at: dt.datetime):
    """Batch function: log the pages, run their feeds from the earliest new page on, write the state."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        links = P.page_links(batch, max_links=P.PAGE_LINKS)
        pages = batch.select("entity", "page_id", "fetched_at")
        log = pages.join(links.drop("entity"), "page_id", "left").select(*PAGE_LOG.fieldNames())
        log_batch(log, f"{root}/page_links", batch_id, "entity")
        linked = cells.join(links.select(F.col("url").alias("file")).distinct(), "file", "left_semi")
        sheets.workbook_prices(linked, as_of, ingested_at, sheets.SEARCH_ROWS).write.mode("overwrite").parquet(
            f"{root}/weekly_prices/batch={batch_id}")

        since = pages.groupBy("entity").agg(F.min(F.struct("fetched_at", "page_id")).alias("_since")).persist()
        feeds = since.select("entity")
        before = F.struct("fetched_at", "page_id") < F.col("_since")
        earlier = feed_runs(spark, root).join(since, "entity").where(before).select(*P.RUN_HISTORY.fieldNames())
        logged_links = logged(spark, f"{root}/page_links", PAGE_LOG, feeds, "entity").distinct()
        new = replayed_runs(logged_links, since, earlier, weekly_prices_seen(spark, root), start_state, as_of)
        replace_rows(earlier.unionByName(new), f"{root}/runs", feeds, "entity")
        since.unpersist()

        last = feed_runs(spark, root).where("url IS NOT NULL").groupBy("entity").agg(
            F.max(F.struct("fetched_at", "page_id", "mark_after")).alias("_last"))
        moved = last.select("entity", F.col("_last.mark_after").alias("batch_max_date"))
        state = P.advance_state(start_state, moved, P.load_cutoffs(moved, start_state, as_of), updated_at)
        state.write.mode("overwrite").parquet(f"{root}/load_state")

    return apply


def feed_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per page: the workbook it loaded and the feed's watermark before and after."""
    return kept_rows(spark, f"{root}/runs", P.RUN_HISTORY, "entity")


def weekly_prices_seen(spark: SparkSession, root: str) -> DataFrame:
    """Weekly prices of every workbook that a page has linked to."""
    return spark.read.parquet(f"{root}/weekly_prices").drop("batch").dropDuplicates(["file", "date", "product"])


def maintain_prices_from_pages(spark: SparkSession, page_stream: DataFrame, start_state: DataFrame,
                               cells: DataFrame, start_prices: DataFrame, root: str,
                               as_of: dt.date = P.AS_OF, ingested_at: dt.datetime = P.INGESTED_AT,
                               updated_at: dt.datetime = P.UPDATED_AT) -> DataFrame:
    """Keep runs and load state current while listing pages stream in; return the prices.

    The prices are ``start_prices`` with the workbook of each run applied in page order.
    """
    init_rows(spark, f"{root}/runs", P.RUN_HISTORY)
    writer = price_page_batch_writer(spark, root, start_state, cells, as_of, ingested_at, updated_at)
    run_to_end(page_stream, writer, f"{root}/_checkpoints/pages")
    loads = feed_runs(spark, root).where("url IS NOT NULL").select("page_id", "fetched_at", F.col("url").alias("file"))
    batches = P.collapse_batches(weekly_prices_seen(spark, root).join(loads, "file"))
    return merge_rows(start_prices.select(*PRICE_COLUMNS), batches, P.PRICE_KEYS, P.PRICE_UPDATES)


def stream_price_pages(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Prices kept current from ``listing_pages`` read as a stream, one load run per page.

    Called again with the same ``run_folder``, it goes on where it stopped.
    """
    apply_session_defaults(spark)
    root = run_folder or new_run_folder(spark, "stream-pages")
    return maintain_prices_from_pages(
        spark,
        table_stream(spark, data_dir, "listing_pages"),
        scan_table(spark, data_dir, "load_state"),
        scan_table(spark, data_dir, "sheet_cells").where(F.col("sheet_idx") < sheets.SHEETS),
        scan_table(spark, data_dir, "price_rows"),
        root,
    )


__all__ = [
    "LISTING_PAGES", "maintain_bronze_from_responses", "maintain_prices_from_pages", "maintain_silver",
    "stream_price_pages", "stream_silver_weather", "stream_weather_responses", "table_stream",
]
