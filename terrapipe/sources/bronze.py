"""Month-partitioned bronze tables with in-place keyed upserts.

Plain Parquet has no ``MERGE``.  A bronze table is therefore stored partitioned by
``month`` (``yyyy-MM`` of its date key).  An upsert reads only the month folders
its batch touches, merges them with the batch and replaces just those folders
through dynamic partition overwrite.

The replacement of a month happens at job commit, so a job that fails before
it leaves the table as it was; the staged batch stays, and the upsert can be
rerun.  One writer per table is assumed.

A table may also have a ``base``: rows in any layout that count for each month the
folder does not hold yet.  Then a load writes the months it touches and nothing else,
without copying the base first.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.operators.upsert import merge_rows
from terrapipe.schemas import TABLES

PARTITION = "month"


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """``df`` with the ``month`` of its date."""
    return df.withColumn(PARTITION, F.date_format(F.col(date_col), "yyyy-MM"))


def replace_months(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows with a month column in place of the months they belong to, or beside them."""
    # Rebalance on the month: adaptive execution gathers each month into few
    # files and still splits a month that holds a large share of the rows.
    _write_months(df.hint("rebalance", PARTITION), path, mode)


def _write_months(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)


def init_bronze(rows: DataFrame, path: str, date_col: str = "date") -> None:
    """Write ``rows`` as a new month-partitioned bronze table."""
    replace_months(with_month(rows, date_col), path)


def months_of(rows: DataFrame) -> set[str | None]:
    """The distinct months of rows with a month column, at most one per calendar month."""
    return {row[0] for row in rows.select(PARTITION).distinct().collect()}


def in_months(date_col: str, months: Iterable[str | None]) -> Column:
    """Whether a date lies in one of the months, as date ranges that a scan can use to skip rows."""
    spans: list[list[dt.date]] = []
    for month in sorted(m for m in months if m is not None):
        first = dt.date.fromisoformat(f"{month}-01")
        last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
        # Months in a row share a range: a condition for each would be too long to compile.
        if spans and first - spans[-1][1] == dt.timedelta(1):
            spans[-1][1] = last
        else:
            spans.append([first, last])
    found = F.col(date_col).isNull() if None in months else F.lit(False)
    for first, last in spans:
        found = found | F.col(date_col).between(F.lit(first), F.lit(last))
    return F.coalesce(found, F.lit(False))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(PARTITION, T.StringType())])).parquet(path)


def read_bronze(spark: SparkSession, path: str, name: str, base: DataFrame | None = None,
                date_col: str = "date") -> DataFrame:
    """Read a bronze table back with its declared columns (the partition column dropped)."""
    columns = TABLES[name].fieldNames()
    stored = _stored(spark, path, TABLES[name])
    if base is None:
        return stored.select(*columns)
    rest = base.where(~in_months(date_col, months_of(stored)))
    return stored.select(*columns).unionByName(rest.select(*columns))


def upsert_bronze(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    name: str,
    date_col: str = "date",
    base: DataFrame | None = None,
) -> None:
    """Merge ``batch`` into the bronze table at ``path``, rewriting only touched months."""
    columns = TABLES[name].fieldNames()
    b = with_month(batch.select(*columns), date_col)
    target = touched_months(spark, path, TABLES[name], b, base, date_col)
    merge_months(target.select(*columns), b.drop(PARTITION), path, keys, update_cols, date_col)


def merge_months(target: DataFrame, batch: DataFrame, path: str, keys: Sequence[str], update_cols: Sequence[str],
                 date_col: str = "date", latest_by: Sequence[str] = ()) -> None:
    """Merge ``batch`` into ``target``, the rows of its months, and write these months at ``path``.

    Rows are dealt by ranges of their date and the other keys, so each task has few months
    to write and they need not be dealt again.
    """
    ranges = [date_col, *[k for k in keys if k != date_col]]
    merged = merge_rows(target, batch, ranges, update_cols, in_ranges=True, latest_by=latest_by)
    _write_months(with_month(merged, date_col), path)


def insert_missing(
    spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], name: str, date_col: str = "date"
) -> None:
    """Add the rows of ``batch`` whose key no stored row has; files written before stay as they are.

    Keys compare with ``=``, so a row with a NULL in its key is always added.
    """
    b = with_month(batch.select(*TABLES[name].fieldNames()), date_col)
    stored = touched_months(spark, path, TABLES[name], b).select(*keys)
    replace_months(b.join(stored, list(keys), "left_anti"), path, "append")


def touched_months(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame,
                   base: DataFrame | None = None, date_col: str = "date") -> DataFrame:
    """Rows of the months that occur in ``batch``, read from their folders only.

    The months are fetched first, so the scan has a literal partition filter.  Months
    without a folder come from ``base``; a table without any rows yet gives none.
    """
    months, stored = months_of(batch), _stored(spark, path, schema)
    wanted = F.col(PARTITION).isin([m for m in months if m is not None])
    if None in months:
        wanted = wanted | F.col(PARTITION).isNull()
    written = months if base is None else months_of(stored)
    if months <= written:
        return stored.where(wanted)
    rest = with_month(base.where(in_months(date_col, months - written)), date_col).select(*stored.columns)
    # Rows from one place only keep the order and partitions that they have there.
    return stored.where(wanted).unionByName(rest) if months & written else rest
