"""Token sequences of a fixed length, filled by bounded-space best fit.

Every task packs the documents of its own partition as they come: an item goes
to the open sequence that it fills best, and when no open sequence has room and
the number of open ones is at its limit, the fullest closes.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import read_documents
from terrapipe.llm.token_counts import load

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
END_ID = 0
# Bytes of token ids handed to Spark at a time.
FLUSH_BYTES = 8 << 20

PIECES = "doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    It gives the same ids several times faster.  Ids must follow the order of the
    merges, and the file may have no normaliser; other files raise ValueError.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    of = _byte_of_char()
    ranks = {bytes(map(of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of ``text``, whose special tokens count as such.

    The fast encoder's pattern search gives up on white space of about a million
    characters in a row; the tokenizer itself then encodes the text.
    """
    encoder = byte_encoder(path)
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load(path).encode(text, add_special_tokens=False).ids, "<u4")


class OpenSequences:
    """Open sequences in a bitset keyed by free space, at most ``limit`` of them."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.by_space, self.open, self.opened = 0, {}, 0, 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        number = held.pop()
        if not held:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset for an item of 1 to ``capacity`` tokens."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, number = self.capacity, self.opened
            self.opened += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.capacity - space


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per placed piece: id, piece, start, length, ids, sequence_id and offset.

    A document is its token ids (strings of special tokens in a text become those
    tokens) followed by ``end_id``; an empty or NULL text is ``end_id`` alone.
    Only documents over ``capacity`` are cut: all their pieces have ``capacity``
    tokens, except that the first may be shorter.  ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers.  Repeated rows are packed again, and
    other columns are not read.  Sequences are filled without gaps from offset 0;
    their numbers are unique and otherwise arbitrary.  Memory per task is one
    batch of texts plus the open sequences' free spaces.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, held = [], 0
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", tokenizer), end_id).astype("<u4")
                stop = (len(ids) - 1) % capacity + 1
                start = piece = 0
                while start < len(ids):
                    number, offset = sequences.place(stop - start)
                    rows.append((key, piece, start, stop - start, ids[start:stop].tobytes(), first + number, offset))
                    start, stop, piece = stop, stop + capacity, piece + 1
                held += 4 * len(ids)
                if held >= FLUSH_BYTES:
                    yield _batch(rows, kind)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, kind)

    key = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packed, PIECES.format(id_type=key))
    return out.withColumnRenamed("doc_id", id_col)


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    kinds = (key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
    names = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
    keys, *others = zip(*rows)
    arrays = [pa.array([k.as_py() for k in keys], key_type), *map(pa.array, others, kinds[1:])]
    return pa.RecordBatch.from_arrays(arrays, names)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048, with a checksum of the ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(read_documents(spark, data_dir), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
