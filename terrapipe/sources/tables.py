"""Table scans and sinks.

A table is a Parquet file or folder addressed by name inside a data folder.
Scans always pass the declared schema, so Parquet column pruning and filter
pushdown apply and no schema inference pass runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terrapipe.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a bronze or raw table by name with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def scan_path(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a table written by this library, with the declared schema when known."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(path)


def overwrite_staging(df: DataFrame, path: str) -> DataFrame:
    """Replace a staging table with the current batch and return the staged rows.

    Staging freezes a batch: the rows merged afterwards are exactly the rows
    written here, even if the inputs are re-read or a task is retried.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a table in full and return it as read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def materialize_counted(df: DataFrame, path: str, not_null: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Rebuild a table as ``materialize_table`` does, and count the NULLs of ``not_null`` in the same pass."""
    seen = Observation()
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in not_null]
    table = materialize_table(df.observe(seen, *counts), path)
    return table, seen.get


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def require_non_empty(df: DataFrame, message: str) -> None:
    """Fail the run when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise RuntimeError(message)


def run_once(spark: SparkSession, marker: str, write: Callable[[], None]) -> None:
    """Call ``write`` unless an earlier call with the same ``marker`` path has finished.

    The marker is an empty table written after ``write``, so one that stopped
    halfway is repeated.
    """
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{marker}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        write()
        spark.range(0).write.mode("overwrite").parquet(marker)
