"""Token counts of whole texts, exact for documents of any length.

A tokenizer call on a huge text needs memory for all its tokens at once.  Such a
text is encoded in overlapping chunks with character offsets instead.  Two
neighbouring chunks are spliced where both start a word at the same character:
the tokenizer splits a text from left to right without looking back, so from a
common start on both see the same words.  Where an overlap has no such place, it
is widened.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from terrapipe.llm.common import read_documents

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CHUNK = 1 << 16
OVERLAP = 256
# Words whose counts one Python worker remembers before it starts anew, and their greatest
# length: where writing has no blanks, a "word" is a whole line and hardly ever comes again.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 32


@functools.lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(encoding) -> dict[int, int]:
    """Character offset of each word's start, with the number of tokens before it."""
    starts, last = {}, None
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != last:
            starts.setdefault(begin, i)
            last = word
    return starts


def _splits(text: str, at: int) -> bool:
    """Whether Unicode normalisation treats the two sides of ``at`` apart."""
    a, b = text[at - 1], text[at]
    return not unicodedata.combining(b) and unicodedata.normalize("NFC", a + b) == unicodedata.normalize(
        "NFC", a
    ) + unicodedata.normalize("NFC", b)


def count_long(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, holding the tokens of about two chunks at a time."""
    # The end of a chunk may cut a word or the string of a special token.
    margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total = skip = begin = 0
    end = min(len(text), chunk)
    here = tokenizer.encode(text[:end], add_special_tokens=False)
    while end < len(text):
        starts = {begin + at: i for at, i in _starts(here).items()}
        sure = max(starts, default=begin)
        width = overlap
        while True:
            back = max(begin, end - width)
            stop = min(len(text), back + max(chunk, 2 * width))
            following = tokenizer.encode(text[back:stop], add_special_tokens=False)
            common = [
                at
                for at in (back + x for x in _starts(following))
                if at in starts and back < at < min(sure, end - margin) and starts[at] >= skip and _splits(text, at)
            ]
            if common or back == begin:
                break
            width *= 2
        if common:
            cut = max(common)
            total += starts[cut] - skip
            skip = _starts(following)[cut - back]
            begin, end, here = back, stop, following
        else:
            # No place to splice in the whole chunk: take a longer one from its start.
            end = min(len(text), begin + 2 * (end - begin))
            here = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return total + len(here) - skip


def _drops_spaces(tokenizer: Tokenizer) -> bool:
    """Whether words between blanks are encoded independently of each other."""
    split = tokenizer.pre_tokenizer
    specials = tokenizer.get_added_tokens_decoder().values()
    return (
        split is not None
        and [span for _, span in split.pre_tokenize_str("a  b\nc ")] == [(0, 1), (3, 4), (5, 6)]
        and not any(c.isspace() for t in specials for c in t.content)
    )


def _count_words(tokenizer: Tokenizer, texts: list[str], known: dict[str, int]) -> list[int]:
    """Counts of texts whose words are encoded independently: each distinct word is encoded once."""
    if len(known) > REMEMBERED:
        known.clear()
    words = [t.replace("\n", " ").split(" ") for t in texts]
    new = list({w for text in words for w in text if w not in known})
    for i in range(0, len(new), 4096):
        part = new[i : i + 4096]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    counts = [sum(map(known.__getitem__, text)) for text in words]
    for w in new:
        if len(w) > REMEMBERED_CHARS:
            del known[w]
    return counts


def token_count(text: Column, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens that the tokenizer file gives for a text column; NULL counts as empty.

    No tokens are added at the ends; strings of special tokens inside a text
    become those tokens.  Texts longer than ``chunk`` characters are encoded in
    chunks that overlap by ``overlap`` characters.
    """

    @F.pandas_udf(T.LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        loaded, known = load(tokenizer), {}
        apart = _drops_spaces(loaded)
        for texts in batches:
            whole = ["" if t is None else t for t in texts]
            counts = [count_long(loaded, t, chunk, overlap) if len(t) > chunk else 0 for t in whole]
            short = [i for i, t in enumerate(whole) if len(t) <= chunk]
            for at in range(0, len(short), 512):
                part = short[at : at + 512]
                if apart:
                    found = _count_words(loaded, [whole[i] for i in part], known)
                else:
                    found = map(len, loaded.encode_batch_fast([whole[i] for i in part], add_special_tokens=False))
                for i, n in zip(part, found):
                    counts[i] = n
            yield pd.Series(counts, dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = read_documents(spark, data_dir)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
