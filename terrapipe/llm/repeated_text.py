"""Remove long passages that an earlier document already has.

Every string of 50 bytes that also starts in a document with a smaller id is
removed.  Suffixes are compared bucket by bucket, each bucket sorted on its own in
bounded memory.  Sorting all suffixes of a corpus would move many times its size, so
a sample goes first: positions from a difference cover, which for any two suffixes
holds some common offset.  Where two 50-byte strings are equal, so are the 30 bytes
at that offset.  Only suffixes near a sampled string that several documents share
take part in the full comparison.

Documents are packed into blocks in the order of their ids.  A block settles repeats
among its own documents and sends each string to its bucket once, so a passage in
every document costs a bucket no more than one string a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import read_documents, stage
from terrapipe.session import new_run_folder

LENGTH = 50
# For any i and j, both i + d and j + d are in the cover modulo 21 for some d from 0 to 20.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
SAMPLE = LENGTH - PERIOD + 1
# Strings sorted at a time, on average.
BUCKET = 1 << 22
# Bytes of text in a block; one longer text is a block of its own.
BLOCK = 4 << 20
# Any odd number of 64 bits, for polynomials over bytes.
BASE = 0xD1342543DE82EF95
# Spark allows no more buckets in a table.
MAX_FILES = 100_000

BLOCKS = "low long, part long, ids binary, sizes binary, size long, packed binary"
SENT = "bucket long, low long, part long, strings binary"
MARKS = "low long, part long, bucket long, bits binary"
SPANS = "array<struct<start: long, stop: long>>"


def hashes(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes (8 at least) from each position on."""
    if not len(at):
        return np.zeros(0, np.uint64)
    eight = text.astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
    out = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ eight[at + offset]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n``, modulo 2^64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def checks(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """32 more bits for strings whose ``hashes`` are equal: a polynomial, read off sums over the text."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * powers(BASE, len(text))[:-1], out=sums[1:])
    # Dividing by the power of the start makes equal strings equal wherever they are.
    shift = powers(pow(BASE, -1, 1 << 64), len(text))
    return ((sums[at + length] - sums[at]) * shift[at] >> np.uint64(32)).astype(np.uint32)


def in_order(values: np.ndarray, more: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by ``values`` in which equal strings are neighbours, and where new ones start."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    if more is not None:
        same = np.flatnonzero(~new)
        if (more[order[same]] != more[order[same - 1]]).any():
            order = np.lexsort((more, values))
            new[1:] |= more[order][1:] != more[order][:-1]
    return order, new


def in_blocks(rows: Iterable[tuple[int, bytes]], size: int) -> Iterator[list[tuple[int, bytes]]]:
    """Cut rows sorted by id into blocks.

    Rows of one id share a block.  If they are too many, they fill blocks that hold
    no other id, so blocks that start with different ids never share one.
    """
    held, filled, alone = [], 0, False
    for key, text in rows:
        if held and key != held[-1][0] and (alone or filled >= size):
            yield held
            held, filled, alone = [], 0, False
        elif held and key == held[-1][0] and filled >= size:
            first = next(i for i, row in enumerate(held) if row[0] == key)
            yield held[:first] or held
            held, alone = held[first:] if first else [], not first
            filled = sum(len(t) for _, t in held)
        held.append((key, text))
        filled += len(text)
    if held:
        yield held


def _packed(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of (id, hash, text) rows; a row without text says that the one like it is a copy."""

    def rows() -> Iterator[tuple[int, bytes]]:
        copies, of = set(), None
        for batch in batches:
            for key, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != of:
                    copies, of = set(), key
                if text is None:
                    copies.add(digest)
                elif digest not in copies:
                    yield key, text

    for part, held in enumerate(in_blocks(rows(), block_bytes)):
        ids, texts = zip(*held)
        data = b"".join(texts)
        row = {
            "low": ids[0],
            "part": part,
            "ids": np.array(ids, np.int64).tobytes(),
            "sizes": np.array([len(t) for t in texts], np.int64).tobytes(),
            "size": len(data),
            "packed": pa.Codec("zstd", compression_level=3).compress(data, asbytes=True),
        }
        yield pa.RecordBatch.from_pylist([row])


class Block:
    """The texts of a block as one array, and the strings in it that others may share."""

    def __init__(self, row: dict):
        self.key = row["low"], row["part"]
        self.ids, self.sizes = (np.frombuffer(row[c], np.int64) for c in ("ids", "sizes"))
        self.text = np.frombuffer(pa.decompress(row["packed"], row["size"], "zstd", asbytes=True), np.uint8)
        self.stops = np.cumsum(self.sizes)

    def _inside(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions with ``length`` bytes of their own text from there on, and their texts' ids."""
        text = np.searchsorted(self.stops, at, side="right")
        whole = at + length <= self.stops[text]
        return at[whole], self.ids[text[whole]]

    def samples(self, buckets: int) -> Strings:
        """Strings at the positions of the difference cover."""
        at = (np.arange(0, len(self.text), PERIOD)[:, None] + np.array(COVER)).ravel()
        at, ids = self._inside(at[at < len(self.text)], SAMPLE)
        # 32 bits within a bucket do: a false match only adds a string to compare.
        return Strings(at, ids, hashes(self.text, at, SAMPLE), buckets, max(0, 32 - buckets.bit_length()))

    def candidates(self, shared: np.ndarray, buckets: int) -> Strings:
        """Whole strings with a shared sample at one of their first offsets."""
        near = np.zeros(len(self.text) + 1, np.int32)
        np.add.at(near, np.maximum(shared - PERIOD + 1, 0), 1)
        np.add.at(near, shared + 1, -1)
        at, ids = self._inside(np.flatnonzero(np.cumsum(near[:-1])), LENGTH)
        return Strings(at, ids, hashes(self.text, at, LENGTH), buckets, 0, checks(self.text, at, LENGTH))


class Strings:
    """Strings of a block by position, and the distinct ones among them in order."""

    def __init__(
        self, at: np.ndarray, ids: np.ndarray, values: np.ndarray, buckets: int, dropped: int, more: np.ndarray | None = None
    ):
        self.at, self.ids = at, ids
        values = values >> np.uint64(dropped)
        order, new = in_order(values, more)
        self.first = order[new]
        self.which = np.empty(len(at), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.values, self.more = values[self.first], None if more is None else more[self.first]
        top = self.values >> np.uint64(32 - dropped)
        self.bucket = (top * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        # Rows are in order of their ids, so the first position has the smallest.
        self.later = ids > ids[self.first][self.which]

    def sent(self, key: tuple[int, int]) -> pa.RecordBatch:
        """One row per bucket.  Steps between sorted values, byte by byte, compress well."""
        edges = np.flatnonzero(np.diff(self.bucket, prepend=-1, append=-1)) if len(self.bucket) else [0]

        def packed(a: int, b: int) -> bytes:
            steps = np.diff(self.values[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
            return steps if self.more is None else steps + self.more[a:b].tobytes()

        return _batch([(int(self.bucket[a]), *key, packed(a, b)) for a, b in zip(edges, edges[1:])], SENT)

    def marked(self, marks: list[dict] | None) -> np.ndarray:
        """Per position, whether its string's bucket marked it."""
        found = np.zeros(len(self.values), bool)
        for mark in marks or []:
            a, b = np.searchsorted(self.bucket, (mark["bucket"], mark["bucket"] + 1))
            found[a:b] = np.unpackbits(np.frombuffer(mark["bits"], np.uint8), count=b - a)
        return found[self.which]

    def shared(self, marks: list[dict] | None) -> np.ndarray:
        """Positions of strings that another document has, in this block or in others."""
        here = np.zeros(len(self.values), bool)
        here[self.which[self.later]] = True
        return self.at[here[self.which] | self.marked(marks)]

    def repeated(self, marks: list[dict] | None) -> np.ndarray:
        """Positions of strings that a document with a smaller id has."""
        return self.at[self.later | self.marked(marks)]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _sorted_bucket(earlier: bool):
    """Sort one bucket; mark strings that another block has, or those that an earlier one has.

    Only for the latter do the strings bring their ``checks``.
    """
    width = 12 if earlier else 8

    def read(sent: bytes) -> np.ndarray:
        steps = np.frombuffer(sent, np.uint8, len(sent) // width * 8).reshape(8, -1)
        return np.cumsum(np.ascontiguousarray(steps.T).view("<u8").ravel(), dtype=np.uint64)

    def marked(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["low", "part"])
        counts = np.array([len(x) // width for x in bucket["strings"]])
        values = np.concatenate([read(x) for x in bucket["strings"]])
        more = None
        if earlier:
            more = np.concatenate([np.frombuffer(x, "<u4", offset=8 * n) for x, n in zip(bucket["strings"], counts)])
        order, new = in_order(values, more)
        if earlier:
            low = np.repeat(bucket["low"].to_numpy(), counts)[order]
            hit = low > low[np.flatnonzero(new)][np.cumsum(new) - 1]
        else:
            hit = ~new | ~np.append(new[1:], True)
        marks = np.zeros(len(values), bool)
        marks[order] = hit
        bits = [np.packbits(m).tobytes() if m.any() else None for m in np.split(marks, np.cumsum(counts)[:-1])]
        return bucket[["low", "part", "bucket"]].assign(bits=bits).dropna(subset="bits")

    return marked


def _marks(sent: DataFrame, earlier: bool, name: str) -> DataFrame:
    """Per block, what the buckets found out about the strings that it sent them."""
    marks = sent.groupBy("bucket").applyInPandas(_sorted_bucket(earlier), MARKS)
    return stage(marks.groupBy("low", "part").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)), name)


def _stage_blocks(blocks: DataFrame, text_bytes: int, block_bytes: int) -> DataFrame:
    """Write the blocks as a bucketed table, so that joins with their marks leave the texts in place."""
    spark, name = blocks.sparkSession, f"text_blocks_{uuid4().hex}"
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(MAX_FILES, text_bytes // (16 * block_bytes)))
    path = new_run_folder(spark, "blocks")
    blocks.write.format("parquet").bucketBy(files, "low", "part").option("path", path).saveAsTable(name)
    table = spark.table(name)
    # Once resolved, the table needs no name any more; its files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def cut(text: bytes, gone: np.ndarray) -> tuple[list[dict], bytes]:
    """Spans of the bytes that are ``gone``, and the bytes that are not."""
    if not gone.any():
        return [], text
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    return [{"start": a, "stop": b} for a, b in zip(turns[::2], turns[1::2])], np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK,
    bucket_strings: int = BUCKET,
) -> DataFrame:
    """id, n_bytes, spans and kept for every row: removed byte spans and the remaining bytes.

    A byte goes when a 50-byte string around it also starts in a row with a smaller
    id (a whole number); strings are judged on the input.  Rows that repeat an id do
    not affect each other, and rows without an id take no part.  A NULL text counts
    as empty; texts under 50 bytes stay whole.  Other columns are not read.  Strings
    are compared by 96 bits from two hashes, and whole texts by SHA-256.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    ).select("id", F.unhex(F.sha2("text", 256)).alias("hash"), "text")
    # Of equal texts, all but the first go whole and need no comparison.
    long_rows = rows.where(F.col("id").isNotNull() & (F.length("text") >= LENGTH)).select("id", "hash", F.length("text").cast("long").alias("size"))
    firsts = long_rows.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stage(long_rows.join(firsts, "hash").where("id > first").select("id", "hash", "size"), "copies")
    text_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = _stage_blocks(
        rows.where("id IS NOT NULL")
        .union(copies.select("id", "hash", F.lit(None).cast("binary")))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(lambda batches: _packed(batches, block_bytes), BLOCKS),
        text_bytes,
        block_bytes,
    )
    size = blocks.agg(F.sum("size")).first()[0] or 0
    first = max(1, -(-size * len(COVER) // PERIOD // bucket_strings))
    # As many buckets as if all strings had to be compared: few of them are, so these stay small.
    second = max(1, -(-size // (2 * bucket_strings)))

    def send_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            block = Block(row)
            yield block.samples(first).sent(block.key)

    def send_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            block = Block(row)
            yield block.candidates(block.samples(first).shared(row["shared"]), second).sent(block.key)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary())
        for row in _each(batches):
            block = Block(row)
            at = block.candidates(block.samples(first).shared(row["shared"]), second).repeated(row["repeated"])
            edge = np.zeros(len(block.text) + 1, np.int32)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            out = [
                (key, size, *cut(block.text[stop - size : stop].tobytes(), gone[stop - size : stop]))
                for key, size, stop in zip(*(x.tolist() for x in (block.ids, block.sizes, block.stops)))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["id", "n_bytes", "spans", "kept"])

    key = ["low", "part"]
    sampled = blocks.join(_marks(blocks.mapInArrow(send_samples, SENT), False, "shared"), key, "left")
    compared = sampled.join(_marks(sampled.mapInArrow(send_candidates, SENT), True, "repeated"), key, "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("stop")))
    return (
        compared.mapInArrow(removed, f"id long, n_bytes long, spans {SPANS}, kept binary")
        .union(copies.select("id", "size", whole, F.lit(b"")))
        .union(rows.where("id IS NULL").select("id", F.length("text").cast("long"), F.array().cast(SPANS), "text"))
        .withColumnRenamed("id", id_col)
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many bytes and spans repeat an earlier document, and a digest of the rest."""
    lengths = F.transform("spans", lambda s: s["stop"] - s["start"])
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
