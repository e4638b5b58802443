"""Exact top-k inner products from a bit-sliced index.

A block of vectors is stored as bitmaps: for every component and binary digit, one
bit per row.  A query's scores are sums of such bitmaps, added up for all rows at
once with bitwise adders.  The best rows are then read off the score's slices from
the most significant one down, and rows that tie at the boundary are settled by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapipe.sources.tables import table_path

TOP = 5
SCALE = 256
QUERY_STEP = 50
ROW_BLOCK = 1 << 14
QUERY_BLOCK = 1 << 15


class BitSlices:
    """Bit-sliced integer vectors, each component shifted to be at least zero."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.low = len(vectors), vectors.min(initial=0)
        shifted = (vectors - self.low).T
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        words = -(-self.rows // 64) * 8
        self.slices = np.zeros((len(shifted), self.bits, words), np.uint8)
        for b in range(self.bits):
            packed = np.packbits((shifted >> b & 1).astype(bool), axis=1, bitorder="little")
            self.slices[:, b, : packed.shape[1]] = packed
        # Also keep the complements, which negative weights count.
        self.slices = self.slices.view(np.uint64)
        self.planes = np.stack((self.slices, ~self.slices))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of a number per row that orders the rows as their inner products do.

        A negative weight counts the complement of a component, so that every
        summand is at least zero; this shifts all scores alike.
        """
        size = np.abs(query)
        digits = max(1, int(size.max(initial=0)).bit_length())
        turned = (query < 0).astype(int)
        weighs = [np.flatnonzero(size >> j & 1) for j in range(digits)]
        out, carried = [], []
        level = 0
        while level < self.bits + digits - 1 or carried:
            terms = [
                self.planes[turned[dims], dims, level - j]
                for j, dims in enumerate(weighs)
                if 0 <= level - j < self.bits
            ] + carried
            held = np.concatenate(terms) if terms else np.zeros((0, self.slices.shape[2]), np.uint64)
            carried = []
            while len(held) > 1:
                n = len(held) // 3
                if n:
                    a, b, c = held[:n], held[n : 2 * n], held[2 * n : 3 * n]
                    both = a ^ b
                    carried.append(a & b | both & c)
                    held = np.concatenate((both ^ c, held[3 * n :]))
                else:
                    carried.append(held[:1] & held[1:])
                    held = held[:1] ^ held[1:]
            out.append(held[0] if len(held) else np.zeros(self.slices.shape[2], np.uint64))
            level += 1
        return out

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Indexes of the ``k`` best allowed rows; of equal rows at the boundary, the first ones."""
        packed = np.zeros(self.slices.shape[2] * 8, np.uint8)
        bits = np.packbits(allowed, bitorder="little")
        packed[: len(bits)] = bits
        open_, sure = packed.view(np.uint64), np.zeros(self.slices.shape[2], np.uint64)
        for plane in reversed(self.scores(query)):
            high = open_ & plane
            if int(np.bitwise_count(sure | high).sum()) > k:
                open_ = high
            else:
                sure, open_ = sure | high, open_ & ~plane
        rows = lambda m: np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little"))
        best = rows(sure)
        return np.concatenate((best, rows(open_)[: max(0, k - len(best))]))


def _top_of_block(k: int):
    def top(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("id", kind="stable")
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.int64)
            index = BitSlices(vectors)
            for key, vector in zip(queries["id"], queries["vector"]):
                query = np.asarray(vector, np.int64)
                best = index.top(query, k, ids != key)
                found += zip([key] * len(best), ids[best].tolist(), (vectors[best] @ query).tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return top


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; NULL for vectors with NULL or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_matches(
    rows: DataFrame,
    queries: DataFrame,
    k: int = TOP,
    row_block: int = ROW_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """query_id, rank, vec_id, score: each query's ``k`` rows with the largest integer inner product.

    Both inputs have columns ``id`` and ``vector`` (array<long>).  Rows with the
    query's own id are left out, and ties go to the smaller id.  Rows without id or
    vector take no part; of queries that repeat an id, the
    least vector counts; repeated rows all
    do.  Only vectors of equal length are compared.  Rows and queries are cut into
    blocks by a hash of the id, and each pair of blocks is one bounded task; blocks
    of equal vectors stay as small as any other.  Blocks of queries are large, so rows
    are sent once for every ``query_block`` queries.
    """
    rows, queries = (d.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL") for d in (rows, queries))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    row_blocks, query_blocks = max(1, -(-rows.count() // row_block)), max(1, -(-queries.count() // query_block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            "id",
            "vector",
            F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    unit = ["dims", "row_part", "query_part"]
    found = (
        dealt(rows, "row_part", row_blocks, "query_part", query_blocks)
        .groupBy(*unit)
        .cogroup(dealt(queries, "query_part", query_blocks, "row_part", row_blocks).groupBy(*unit))
        .applyInPandas(_top_of_block(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector")
    )
    return top_matches(rows, rows.where(F.col("id") % QUERY_STEP == 0))
