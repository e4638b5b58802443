"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``.  All but the last return the columns
of ``documents``.  ``run`` writes every stage's result to the shared run folder and
reads it back, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import read_documents, stage
from terrapipe.llm.mixing import mix
from terrapipe.llm.packing import TOKENIZER, pack
from terrapipe.llm.pii import redact
from terrapipe.llm.quality_classifier import KEEP_FROM, read_labels, score_quality
from terrapipe.llm.simhash import near_duplicates

def _row() -> Column:
    """What tells a row from others: its id and text.  Ids alone may repeat."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _packed(docs: DataFrame) -> DataFrame:
    """``row`` and the whole document as ``doc``, where its columns clash with no other."""
    return docs.select(_row().alias("row"), F.struct("*").alias("doc"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the classifier and their source's record find more likely good than not.

    Empty and NULL texts are judged like others; of repeated rows, all or none are kept.
    """
    scored = score_quality(docs.select("doc_id", "text", "lang", "source"), read_labels(spark, data_dir))
    rejected = scored.where(F.col("quality") < KEEP_FROM).select(F.struct("doc_id", "text_hash").alias("row")).distinct()
    return _packed(docs).join(rejected, "row", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of repeated rows, one.

    Texts without words, empty and NULL ones included, are one group.
    """
    marked = near_duplicates(docs.select(_row().alias("row"), "text"), id_col="row")
    kept = marked.where(F.col("row") == F.col("component_id")).select("row").distinct()
    return _packed(docs).join(kept, "row").dropDuplicates(["row"]).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind.

    ``n_chars`` follows the new text.  NULL and empty texts stay as they are.
    """
    clean = docs.withColumn("text", redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source has its target share of words.

    A missing source is a source of its own.  Texts without words add nothing to any
    share and may go.  Repeated rows count as one.
    """
    taken, _ = mix(docs.select(_row().alias("row"), "text", F.array("source").alias("sources")), id_col="row", sources_col="sources")
    copies = taken.groupBy("row").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    once = _packed(docs).join(copies, "row").dropDuplicates(["row"])
    return once.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens.

    An empty or NULL text is one token, the separator.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_documents(spark, data_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
