"""Near-duplicate documents by the bit distance of SimHash fingerprints.

A fingerprint is cut into so few segments that two fingerprints within the
allowed distance have a segment that differs in at most one bit.  Each segment
is indexed once per bit with that bit wiped out, so such a pair meets in an
equality match on one of these variants.  Whatever meets is verified on the full
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapipe.llm.common import read_documents, stage
from terrapipe.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints compared with each other in one call; larger buckets are cut into
# blocks of this size, and every pair of blocks is compared.
BLOCK = 4096

LINK = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are split at ASCII white space, A-Z is lower-cased, and repeated
    shingles count each time.  A text with fewer words has one shingle, its whole
    sequence; a text without words (or NULL) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long with the same bits."""

    @F.pandas_udf(T.LongType())
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return hashed(text)


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and bit: its segment around that bit, with the bit wiped out."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    wiped = F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("print").bitwiseAND(m)))
    return prints.select("print", wiped.alias("bit", "rest"))


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within ``max_bits``, at most one per fingerprint.

    Each fingerprint reached is compared only with those not reached yet, so a
    dense group of near copies costs little and never yields all its pairs.
    """
    found, rest = [], np.asarray(prints, np.int64)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.bitwise_count((rest ^ here).view(np.uint64)) <= max_bits
            if near.any():
                hits, rest = rest[near], rest[~near]
                found.extend((int(here), int(x)) for x in hits)
                reached.extend(hits)
    return found


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column ``print`` of distinct longs.  The links keep every
    connection, not every pair.
    """

    @F.pandas_udf(LINK)
    def linked(buckets: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(x, max_bits) for x in buckets])

    here = Window.partitionBy("bit", "rest")
    shared = _variants(prints, max_bits).withColumn("n", F.count("*").over(here)).where("n > 1")
    # Buckets up to one block stay whole; each row of a larger one goes to every
    # pair of blocks that its own block is part of.
    blocks = F.ceil(F.col("n") / block).cast("int")
    units = (
        shared.withColumn("own", F.pmod(F.xxhash64("print"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("bit", "rest", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(F.collect_list("print").alias("prints"))
    )
    far_pair = (F.size("prints") == 2) & (
        F.bit_count(F.col("prints")[0].bitwiseXOR(F.col("prints")[1])) > max_bits
    )
    return (
        units.where((F.size("prints") > 1) & ~far_pair)
        .select(F.explode(linked("prints")).alias("link"))
        .select("link.a", "link.b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(``id_col``, print, component_id) for every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Equal texts share a fingerprint, so copies are handled as one.
    Texts without words (empty or NULL) have fingerprint zero and link like any
    other.  A NULL id is returned but never chosen as component id unless its
    component has no other.  Other columns of ``docs`` are not read.
    """
    hashed = stage(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")), "prints"
    )
    firsts = hashed.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(similar_prints(firsts.select("print"), max_bits))
    rooted = firsts.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "root").select("print", "component_id")
    return hashed.join(labels, "print").select(F.col("id").alias(id_col), "print", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
