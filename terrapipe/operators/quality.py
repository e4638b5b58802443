"""Data-quality checks.

Each check returns the offending rows, or a count of them; a check passes when
there are none.  All of them are single aggregations or anti joins, so they
run with partial aggregation and never gather a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding, per column, the number of rows where it is NULL."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def repeated_values(df: DataFrame, value: Column, name: str = "key_value") -> DataFrame:
    """Non-NULL values of ``value`` occurring in more than one row, with their counts."""
    return (
        df.select(value.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def repeats_among_unique(df: DataFrame, value: Column, name: str = "key_value") -> DataFrame:
    """:func:`repeated_values` for a column that should be unique.

    Short hashes cross the network first, and then only the values whose hash repeats.
    """
    values = df.select(value.alias(name)).where(F.col(name).isNotNull())
    hashed = values.select(name, F.xxhash64(name).alias("_hash"))
    suspects = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    return repeated_values(hashed.join(suspects, "_hash", "left_semi"), F.col(name), name)


def composite_key(date_col: str, key_col: str) -> Column:
    """``yyyy-MM-dd-<key>``; NULL when either part is NULL (``concat`` semantics)."""
    return F.concat(F.date_format(F.col(date_col), "yyyy-MM-dd"), F.lit("-"), F.col(key_col))


def check_orphans(fact: DataFrame, dim: DataFrame, key: str = "location_key") -> DataFrame:
    """Fact rows whose ``key`` equals no dimension key; a NULL fact key is an orphan.

    A left anti join neither multiplies rows for repeated dimension keys nor
    matches NULL, which is exactly the relationship test.
    """
    return fact.join(dim.select(key), fact[key] == dim[key], "left_anti")
