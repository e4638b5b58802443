"""Keyed upsert (``MERGE``) of a batch into a target table.

Semantics: every target row whose key parts all equal those of a batch row
takes that row's update columns, even when they are NULL or older; batch rows
matching no target row are inserted; columns the batch does not update keep
their target values; nothing is deleted.  Keys compare with ``=``, so a NULL
key part never matches and such batch rows are inserted on every load.  The
batch must hold each non-NULL key at most once (callers validate this).

Both sides cross the network once.  Dealt by ranges of the key, the result can be written
as it is to a table partitioned by the first key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    in_ranges: bool = False,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into ``target``.

    ``latest_by`` names update columns by which rows compare, NULL lowest: a target row
    that is greater in them than its batch row keeps its values.

    ``in_ranges`` deals the result by ranges of ``keys``.  Spark samples both sides for
    that, so they should be cheap to read.
    """
    if update_cols is None:
        update_cols = [c for c in batch.columns if c not in keys]
    rows = target.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    same_key = Window.partitionBy(*keys)
    update = F.first(F.when(F.col("_new"), F.struct(*update_cols)), ignorenulls=True).over(same_key)
    comparable = F.lit(True)
    for k in keys:
        comparable = comparable & F.col(k).isNotNull()
    met = (rows.repartitionByRange(*keys) if in_ranges else rows).select(
        "*", F.when(comparable, update).alias("_update"), (comparable & F.min("_new").over(same_key).eqNullSafe(False)).alias("_known")
    )
    updated = F.col("_update").isNotNull()
    if latest_by:
        updated = updated & (F.struct(*[f"_update.{c}" for c in latest_by]) >= F.struct(*latest_by))
    return met.where(~(F.col("_new") & F.col("_known"))).select(*[
        F.when(updated, F.col(f"_update.{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
        for c in target.columns
    ])
