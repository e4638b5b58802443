"""Tables that streams keep between their batches, cut into buckets of keys.

A stream whose input arrives late, twice or in any order cannot simply add to its
result.  It logs what arrived, and for each key of a batch works out again what follows
from the whole log.  Both tables are cut into buckets by a hash of the key, so a batch
reads and writes only the buckets of its own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
BUCKET = "bucket"


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias(BUCKET)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)


def buckets_of(rows: DataFrame, key: str) -> list[int]:
    """The buckets that hold keys of ``rows``, at most ``BUCKETS``."""
    return [b for (b,) in rows.select(bucket_of(key)).distinct().collect()]


def log_batch(rows: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Add a batch to the log.  A batch that is repeated after a stop replaces itself."""
    rows.select("*", bucket_of(key)).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/batch={batch_id}")


def logged(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
    """All rows ever logged for the distinct ``keys``."""
    found = _read(spark, path, schema).where(F.col(BUCKET).isin(buckets_of(keys, key)))
    return found.join(keys, key, "left_semi").select(*schema.fieldNames())


def init_rows(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).select("*", F.lit(0).alias(BUCKET)).write.mode("ignore").partitionBy(BUCKET).parquet(path)


def replace_rows(rows: DataFrame, path: str, keys: DataFrame, key: str) -> None:
    """Make ``rows`` all that the table at ``path`` holds for the distinct ``keys``.

    Rows of other keys stay.  Each bucket also gets a row without key, so that one which
    becomes empty is replaced as well.
    """
    spark, touched = rows.sparkSession, buckets_of(keys, key)
    others = _read(spark, path, rows.schema).where(F.col(BUCKET).isin(touched) & F.col(key).isNotNull())
    marks = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields], BUCKET
    )
    (
        others.join(keys, key, "left_anti").select(*rows.columns, BUCKET)
        .unionByName(rows.select("*", bucket_of(key)))
        .unionByName(marks)
        .hint("rebalance", BUCKET)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    )


def kept_rows(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The rows of all keys."""
    return _read(spark, path, schema).where(F.col(key).isNotNull()).select(*schema.fieldNames())
