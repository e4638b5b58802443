"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.session import new_run_folder
from terrapipe.sources.tables import table_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared run folder and return it as read back.

    This cuts the lineage: whatever follows reads finished files, also after an
    executor is lost, and costly columns are computed once.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
