"""Latest whole row per key.

``row_number() = 1`` over a window partitioned by the key lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle: every map task keeps only its
best row per key, so a hot key sends at most one row per task across the
network.  The order is total over the remaining columns, which makes the pick
independent of input order and partitioning (identical rows tie, and then it
does not matter which copy is kept).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(columns: Sequence[str]) -> list[Column]:
    """Descending order with NULL below every value, column by column."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys`` (NULL forming its own group), the row greatest in ``order``.

    ``order`` is compared left to right, NULL lowest.  Every output row is an
    input row, and applying the function to its own output changes nothing.
    """
    window = Window.partitionBy(*keys).orderBy(*rank_desc(order))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
