"""Weather runs whose responses arrive in pieces, late, twice or out of order.

A run is applied only as a whole: it is held until each of its requests has a valid
response.  A later delivery may still replace an earlier response or ask for more, so
the rows of a run are worked out again whenever something arrives for it.  They are kept
per run, and bronze weather is their merge into the target in run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.operators.upsert import merge_rows
from terrapipe.plans.weather import (
    CHECKED_SQL,
    INGEST_WEATHER_SQL,
    WEATHER_KEYS,
    WEATHER_UPDATES,
    applied_run_rows,
    checked_responses,
    collapse_runs,
    rejected_runs,
    status_of,
)
from terrapipe.schemas import WEATHER_DELIVERIES, WEATHER_ROWS
from terrapipe.session import apply_session_defaults, new_run_folder
from terrapipe.sources.tables import scan_table
from terrapipe.streaming.buckets import init_rows, kept_rows, log_batch, logged, replace_rows
from terrapipe.streaming.jobs import run_to_end, table_stream

DAY = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("temperature_2m_max", T.DoubleType()),
    T.StructField("temperature_2m_min", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
])
PIECES = T.StructType([
    T.StructField("request_id", T.LongType()),
    *[f for f in WEATHER_DELIVERIES.fields if f.name in ("run_id", "location_key", "latitude", "longitude", "requested_at")],
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("days", T.ArrayType(DAY)),
    T.StructField("run_requests", T.IntegerType()),
    T.StructField("request_no", T.IntegerType()),
])
RUN_ROWS = T.StructType([
    *WEATHER_ROWS.fields, T.StructField("_run_at", T.TimestampType()), T.StructField("run_id", T.LongType()),
])
PROGRESS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requests", T.IntegerType()),
    T.StructField("answered", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def counting_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The responses that count, and per run how many requests it has and how many are answered.

    Of the valid responses to a request, the last one counts.  A run has as many requests
    as the greatest number among its deliveries; responses to others are ignored.
    """
    runs = pieces.groupBy("run_id").agg(F.max("run_requests").alias("requests"))
    values = [c for c in PIECES.fieldNames() if c not in ("run_id", "request_no", "requested_at", "request_id")]
    best = (
        pieces.where("reason IS NULL")
        .groupBy("run_id", "request_no")
        .agg(F.max(F.struct("requested_at", "request_id", *values)).alias("_last"))
        .select("run_id", "request_no", "_last.*")
        .join(runs.select("run_id", "requests"), "run_id")
        .where("request_no BETWEEN 1 AND requests")
    )
    answered = best.groupBy("run_id").agg(F.count("*").alias("answered"))
    progress = runs.join(answered, "run_id", "left").select(
        "run_id", "requests", F.coalesce("answered", F.lit(0)).alias("answered")
    )
    return best, progress


def delivery_batch_writer(spark: SparkSession, root: str):
    """Batch function that logs deliveries and works out the rows of the runs they belong to."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        responses = batch.withColumnRenamed("delivery_id", "request_id")
        pieces = checked_responses(responses, ["run_requests", "request_no"])
        log_batch(pieces, f"{root}/deliveries", batch_id, "run_id")
        runs = batch.select("run_id").distinct().persist()
        best, progress = counting_pieces(logged(spark, f"{root}/deliveries", PIECES, runs, "run_id"))
        whole = best.join(progress.where("answered = requests").select("run_id"), "run_id", "left_semi").persist()
        status = status_of(whole).persist()
        rows = applied_run_rows(whole, status, whole).select(*RUN_ROWS.fieldNames())
        replace_rows(rows, f"{root}/run_rows", runs, "run_id")
        repeated = rejected_runs(status).select("run_id", F.col("reason").alias("_reason"))
        reason = F.when(F.col("answered") < F.col("requests"), "incomplete").otherwise(F.col("_reason"))
        held = progress.join(repeated, "run_id", "left").withColumn("reason", reason).where("reason IS NOT NULL")
        replace_rows(held.select(*PROGRESS.fieldNames()), f"{root}/held_runs", runs, "run_id")
        for df in (runs, whole, status):
            df.unpersist()

    return apply


def held_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that are not applied: ``incomplete`` ones and those with ``repeated_keys``."""
    return kept_rows(spark, f"{root}/held_runs", PROGRESS, "run_id")


def maintain_bronze_from_deliveries(spark: SparkSession, target: DataFrame, stream: DataFrame, root: str) -> DataFrame:
    """``target`` with all complete runs of a stream of deliveries applied in order.

    Called again with the same ``root``, the stream goes on where it stopped.
    """
    init_rows(spark, f"{root}/run_rows", RUN_ROWS)
    init_rows(spark, f"{root}/held_runs", PROGRESS)
    run_to_end(stream, delivery_batch_writer(spark, root), f"{root}/_checkpoints/deliveries")
    rows = kept_rows(spark, f"{root}/run_rows", RUN_ROWS, "run_id")
    return merge_rows(target, collapse_runs(rows), WEATHER_KEYS, WEATHER_UPDATES)


def stream_weather_deliveries(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Bronze weather kept current from ``weather_deliveries`` read as a stream."""
    apply_session_defaults(spark)
    root = run_folder or new_run_folder(spark, "stream-deliveries")
    stream = table_stream(spark, data_dir, "weather_deliveries")
    return maintain_bronze_from_deliveries(spark, scan_table(spark, data_dir, "weather_rows"), stream, root)


# The valid deliveries that count, as responses of the runs that have all of them.
_COUNTING_SQL = "(" + CHECKED_SQL.replace("weather_responses", "weather_deliveries") + """
, need AS (SELECT run_id, max(run_requests) AS requests FROM weather_deliveries GROUP BY 1),
best AS (
  SELECT r.* FROM r JOIN need n ON r.run_id = n.run_id AND r.request_no BETWEEN 1 AND n.requests WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY r.run_id, request_no ORDER BY requested_at DESC, delivery_id DESC) = 1)
SELECT delivery_id AS request_id, run_id, location_key, latitude, longitude, requested_at, http_status, body
FROM best WHERE run_id IN (SELECT b.run_id FROM best b JOIN need n ON b.run_id = n.run_id
                           GROUP BY b.run_id, n.requests HAVING count(*) = n.requests))
"""

STREAM_WEATHER_DELIVERIES_SQL = (
    f"WITH counting AS MATERIALIZED {_COUNTING_SQL} SELECT * FROM ("
    + INGEST_WEATHER_SQL.replace("weather_responses", "counting") + ")"
)
