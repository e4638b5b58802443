"""Prices from workbooks that are published again with corrections.

Each listing page is a visit to all workbooks it links to.  A visit finds the version that
was online at the time, and loads it when its cells differ from those loaded last from the
same URL, whichever feed did that.  Visits depend only on earlier visits to the same URL,
so these are what the stream keeps, and a page that arrives late changes only its own URLs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.operators.upsert import merge_rows
from terrapipe.plans import prices as P
from terrapipe.plans import sheets
from terrapipe.schemas import PRICE_ROWS
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.tables import overwrite_staging, scan_table
from terrapipe.streaming.buckets import init_rows, kept_rows, log_batch, logged, replace_rows
from terrapipe.streaming.jobs import run_to_end, table_stream

# Stands for the day of the visit in sheets without a date column.
VISIT_DAY = dt.date(1000, 1, 1)

VISITS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
])
LOADED = T.StructType([*VISITS.fields, *PRICE_ROWS.fields])
MISSES = T.StructType([*VISITS.fields, T.StructField("reason", T.StringType())])


def version_digests(cells: DataFrame) -> DataFrame:
    """file, published_at and a digest of all cells of each version of a workbook."""
    rows = F.sort_array(F.collect_list(F.struct("sheet_idx", "row_idx", "cells")))
    return cells.groupBy("file", "published_at").agg(F.sha2(F.to_json(rows), 256).alias("digest"))


def version_prices(cells: DataFrame, place: dict | None = None) -> DataFrame:
    """Weekly prices of each version: ``url``, ``published_at`` and the price columns."""
    version = F.struct(F.col("file").alias("url"), "published_at").alias("file")
    each = cells.select(version, "sheet_idx", "row_idx", "cells")
    return sheets.workbook_prices(each, VISIT_DAY, **(place or {})).select("file.*", *PRICE_ROWS.fieldNames())


def versions_seen(visits: DataFrame, digests: DataFrame) -> DataFrame:
    """``visits`` with the version that was online: ``published_at`` and ``digest``, NULL for none."""
    online = digests.select(
        F.col("file").alias("url"), F.col("published_at").alias("_at"), F.struct("published_at", "digest").alias("_version")
    )
    both = visits.withColumn("_at", F.col("fetched_at")).unionByName(online, allowMissingColumns=True)
    # At the same moment, publishing comes first.
    order = Window.partitionBy("url").orderBy("_at", F.col("_version").isNull())
    seen = F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("_seen", seen).where("page_id IS NOT NULL").select(*visits.columns, "_seen.*")


def visit_loads(visits: DataFrame, digests: DataFrame, priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visits that load a version, and visits that fail with their reason.

    ``priced`` names the versions (``url``, ``published_at``) that hold prices.
    """
    seen = versions_seen(visits, digests).join(
        priced.select("url", "published_at").distinct().withColumn("_priced", F.lit(True)), ["url", "published_at"], "left"
    )
    reason = F.when(F.col("digest").isNull(), "download").when(F.col("_priced").isNull(), "no_price_rows")
    judged = seen.withColumn("reason", reason)
    # Each usable visit leaves its version as the one loaded last.
    before = F.lag("digest").over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))
    loads = judged.where("reason IS NULL").withColumn("_before", before).where(~F.col("digest").eqNullSafe(F.col("_before")))
    return loads.select(*visits.columns, "published_at"), judged.where("reason IS NOT NULL").select(*MISSES.fieldNames())


def revision_batch_writer(spark: SparkSession, digests: DataFrame, weekly: DataFrame, root: str):
    """Batch function that logs the visits of its pages and works out what their URLs load."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        links = P.page_links(batch).where(~F.col("bad_date"))
        visits = links.join(batch.select("page_id", "fetched_at"), "page_id").select(*VISITS.fieldNames())
        log_batch(visits, f"{root}/visits", batch_id, "url")
        urls = visits.select("url").distinct().persist()
        known = logged(spark, f"{root}/visits", VISITS, urls, "url").distinct()
        found = digests.join(urls.withColumnRenamed("url", "file"), "file", "left_semi")
        loads, misses = visit_loads(known, found, weekly)
        day = F.when(F.col("date") == F.lit(VISIT_DAY), F.to_date("fetched_at")).otherwise(F.col("date"))
        rows = loads.join(weekly.drop("ingested_at"), ["url", "published_at"])
        rows = rows.withColumn("date", day).withColumn("ingested_at", F.col("fetched_at"))
        replace_rows(rows.select(*LOADED.fieldNames()), f"{root}/loaded_prices", urls, "url")
        replace_rows(misses, f"{root}/failed_visits", urls, "url")
        urls.unpersist()

    return apply


def failed_visits(spark: SparkSession, root: str) -> DataFrame:
    """Links that gave nothing to load when their page was read, with the reason."""
    return kept_rows(spark, f"{root}/failed_visits", MISSES, "url")


def maintain_prices_from_revisions(spark: SparkSession, pages: DataFrame, cells: DataFrame, target: DataFrame,
                                   root: str, place: dict | None = None) -> DataFrame:
    """``target`` with each version of each linked workbook applied when a page first found it.

    ``cells`` holds the versions of the workbooks.  Pages count in order of ``fetched_at``
    and ``page_id``, whenever they arrive; of one page's workbooks the first link wins.
    Called again with the same ``root``, the stream goes on where it stopped.
    """
    init_rows(spark, f"{root}/loaded_prices", LOADED)
    init_rows(spark, f"{root}/failed_visits", MISSES)
    digests = overwrite_staging(version_digests(cells), f"{root}/_versions")
    weekly = overwrite_staging(version_prices(cells, place), f"{root}/_version_prices")
    run_to_end(pages, revision_batch_writer(spark, digests, weekly, root), f"{root}/_checkpoints/revisions")
    values = [c for c in PRICE_ROWS.fieldNames() if c not in P.PRICE_KEYS]
    last = F.max(F.struct("fetched_at", "page_id", (-F.col("pos")).alias("_pos"), *values)).alias("_last")
    batch = kept_rows(spark, f"{root}/loaded_prices", LOADED, "url").groupBy(*P.PRICE_KEYS).agg(last)
    return merge_rows(target, batch.select(*P.PRICE_KEYS, *[f"_last.{c}" for c in values]), P.PRICE_KEYS, P.PRICE_UPDATES)


def stream_price_revisions(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Prices kept current from ``feed_pages`` read as a stream, revised workbooks included."""
    apply_session_defaults(spark)
    root = run_folder or new_run_folder(spark, "stream-revisions")
    cells, target = (scan_table(spark, data_dir, name) for name in ("workbook_versions", "price_rows"))
    return maintain_prices_from_revisions(spark, table_stream(spark, data_dir, "feed_pages"), cells, target, root)
