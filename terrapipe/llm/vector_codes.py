"""Compress vectors to a few bytes: each part becomes the index of its nearest codebook entry.

Components are integers, and every distance is exact.  Dot products run through
float64 matrix multiplication, the fastest there is, on limbs of the integers: a limb
is so narrow that no sum of products leaves the range in which doubles are exact.
The parts of the products are put together again as 64-bit integers.

Codebooks are fitted in rounds.  Each one is a pass over all vectors that returns one
row of counts and sums per codebook entry and task; only the codebooks, whose size the
parameters fix, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import stage
from terrapipe.sources.tables import table_path

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Rows whose distances to all entries are held at once.
CHUNK = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 digits to the base ``2**bits``, lowest first; only the last one has a sign."""
    found = []
    while values.size and max(int(values.max()), -int(values.min())) >> bits:
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 matrices; exact wherever the result fits 64 bits."""
    bits = (53 - max(1, left.shape[1]).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    others = limbs(right, bits)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(others):
            if (i + j) * bits < 64:
                total += (a @ b.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry in ``book``, the first of equal ones, and the squared distance."""
    own = (book * book).sum(axis=1)
    index, error = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    for i in range(0, len(rows), CHUNK):
        part = rows[i : i + CHUNK]
        # The row's own square is the same for every entry.
        far = own - 2 * exact_products(part, book)
        best = far.argmin(axis=1)
        index[i : i + CHUNK] = best
        error[i : i + CHUNK] = far[np.arange(len(part)), best] + (part * part).sum(axis=1)
    return index, error


def complete(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    # array_contains is NULL, not false, where only a NULL component might match.
    missing = [~F.array_contains(vector, F.lit(x).cast("float")) for x in (float("nan"), float("inf"), -float("inf"))]
    return (F.size(vector) > 0) & missing[0] & missing[1] & missing[2]


def _integers(vectors: pa.Array, scale: int, dims: int) -> np.ndarray:
    """Matrix of ``floor(scale * x)`` of vectors of length ``dims`` without NULLs."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(-1, dims)


def _edges(dims: int, parts: int) -> list[int]:
    return [dims * i // parts for i in range(parts + 1)]


def fit_codebooks(
    rows: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> list[np.ndarray]:
    """One integer matrix per part of the vectors, with a row per codebook entry.

    ``rows`` has columns ``id`` and ``vector``.  The ``entries`` vectors with the
    smallest ids (equal ids: the smallest vectors) are the first codebooks.  Each
    round replaces every entry by the rounded-down mean of the parts nearest to it;
    entries that are nearest to none stay.  Vectors that are NULL, empty or hold a
    NULL or non-finite component take no part, nor do vectors of another length than
    the first one.  Without any vector the list is empty.
    """
    kept = rows.select("id", "vector").where(complete(F.col("vector")))
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        return []
    dims = len(first[0]["vector"])
    start = _integers(pa.array([r["vector"] for r in first if len(r["vector"]) == dims]), scale, dims)
    edges = _edges(dims, parts)
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    width = max(b - a for a, b in zip(edges, edges[1:]))
    vectors = kept.where(F.size("vector") == dims).select("vector")
    for _ in range(rounds):
        sums = (
            vectors.mapInArrow(_part_sums(books, scale), "part int, entry int, n long, total array<long>")
            .groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(width)])
        )
        books = [b.copy() for b in books]
        for part, entry, n, *total in sums.collect():
            size = books[part].shape[1]
            books[part][entry] = np.array(total[:size], np.int64) // n
    return books


def _part_sums(books: list[np.ndarray], scale: int):
    """Counts and sums of the parts nearest to each entry, over all rows of a task."""
    dims, width = sum(b.shape[1] for b in books), max(b.shape[1] for b in books)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), len(books[0])), np.int64)
        totals = np.zeros((*counts.shape, width), np.int64)
        for batch in batches:
            rows, at = _integers(batch.column(0), scale, dims), 0
            for p, book in enumerate(books):
                part = rows[:, at : at + book.shape[1]]
                at += book.shape[1]
                index, _ = nearest(part, book)
                order = np.argsort(index, kind="stable")
                used, starts, n = np.unique(index[order], return_index=True, return_counts=True)
                counts[p, used] += n
                if len(used):
                    totals[p, used, : book.shape[1]] += np.add.reduceat(part[order], starts, axis=0)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part, pa.int32()),
                pa.array(entry, pa.int32()),
                pa.array(counts[part, entry]),
                pa.array(list(totals[part, entry]), pa.list_(pa.int64())),
            ],
            ["part", "entry", "n", "total"],
        )

    return summed


def encode(rows: DataFrame, books: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """``id``, ``label``, ``codes`` (an entry's index per part) and ``error`` (squared distance) of each vector.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left out.
    ``codes`` and ``error`` are NULL for vectors whose length the codebooks do not
    have.  Repeated rows stay.
    """
    kept = rows.select("id", "label", "vector").where(complete(F.col("vector")))
    dims = sum(b.shape[1] for b in books)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column("vector")), dims)
            values, at = _integers(batch.column("vector").filter(fits), scale, dims), 0
            codes, errors = [], np.zeros(len(values), np.int64)
            for book in books:
                index, error = nearest(values[:, at : at + book.shape[1]], book)
                at += book.shape[1]
                codes.append(index)
                errors += error
            # Rows that do not fit take NULL from behind the last result.
            where = fits.to_numpy(zero_copy_only=False)
            place = pa.array(np.where(where, np.cumsum(where) - 1, 0), mask=~where)
            listed = pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), listed.take(place), pa.array(errors).take(place)],
                ["id", "label", "codes", "error"],
            )

    types = dict(kept.dtypes)
    if not books:
        nothing = [F.lit(None).cast("array<long>").alias("codes"), F.lit(None).cast("long").alias("error")]
        return kept.select("id", "label", *nothing)
    return kept.mapInArrow(encoded, f"id {types['id']}, label {types['label']}, codes array<long>, error long")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings of its label."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")
    )
    books = fit_codebooks(rows)
    coded = stage(encode(rows, books), "vector-codes")
    # A label may hold most rows, so its errors are summed before rows meet the sums.
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"),
    )
