"""Rank documents for search items by their common terms, straight from the texts.

All terms of the items form one Aho-Corasick automaton, which each task runs over its
texts.  So a term's occurrences are counted in one pass, and no index of the documents
is ever built.  Every term is guarded by a separator on both sides, so it is found only
as a whole.  What the scan finds is written once; term statistics come from it, and a
second pass turns it into scores and keeps each task's best documents per item.

Items are searched in blocks of bounded size, with one scan of the texts for each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapipe.llm.common import read_documents, stage
from terrapipe.sources.tables import table_path

TOP = 50
# Characters of item texts whose automaton a task holds at once.
ITEM_CHARS = 1 << 22
# Scores (documents by items) held at once.
CELLS = 1 << 21
NO_ID = (1 << 63) - 1

# Letters, digits and all bytes of characters beyond ASCII make up terms; A-Z is lower-cased.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)


def guarded(text: str | None) -> bytes:
    """A text's UTF-8 bytes with all separators turned into spaces, and one more at each end."""
    return b" %b " % (text or "").encode("utf-8", "replace").translate(PLAIN)


def automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each term between separators and gives its position in the list."""
    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        # One character a byte keeps the bytes of a text apart.
        found.add_word(f" {term.decode('latin-1')} ", i)
    found.make_automaton()
    return found


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``id``, ``n`` (terms with repeats), ``terms`` (positions in the list) and ``tf`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(shared.value) if shared.value else None
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch.column("text"):
                plain = guarded(text.as_py())
                inside = np.frombuffer(plain, np.uint8) != 32
                sizes.append(int(np.count_nonzero(inside[1:] & ~inside[:-1])))
                tf = Counter(map(itemgetter(1), machine.iter(plain.decode("latin-1")))) if machine else {}
                found.extend(tf.keys())
                counts.extend(tf.values())
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "tf"]
            )

    return docs.select("id", "text").mapInArrow(scanned, "id long, n long, terms array<long>, tf array<long>")


class ItemTerms:
    """The distinct terms of some items and, for each term, the items that hold it."""

    def __init__(self, texts: dict[int | None, list[str | None]]):
        self.ids = list(texts)
        of_term: dict[bytes, list[int]] = {}
        for i, parts in enumerate(texts.values()):
            for term in sorted({t for part in parts for t in guarded(part).split()}):
                of_term.setdefault(term, []).append(i)
        self.terms = list(of_term)
        self.ends = np.cumsum([0, *map(len, of_term.values())])
        self.items = np.array([i for held in of_term.values() for i in held], np.int64)

    def scores(self, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
        """Matrix of documents by items: the sum of ``values`` over the terms that both hold."""
        held = self.ends[terms + 1] - self.ends[terms]
        before = np.repeat(np.cumsum(held) - held, held)
        items = self.items[np.arange(int(held.sum())) - before + np.repeat(self.ends[terms], held)]
        total = np.zeros(n_docs * len(self.ids), np.int64)
        np.add.at(total, np.repeat(docs, held) * len(self.ids) + items, np.repeat(values, held))
        return total.reshape(n_docs, -1)


def _best_rows(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` highest scores; of equal ones, those with the smaller ids."""
    order = np.lexsort((ids, -scores, items))
    _, first, n = np.unique(items[order], return_index=True, return_counts=True)
    return order[np.arange(len(order)) - np.repeat(first, n) < k]


def _search_block(docs: DataFrame, query: ItemTerms, k: int) -> DataFrame:
    """item (position), id, score: candidates among which are each item's ``k`` best documents."""
    spark = docs.sparkSession
    hits = stage(count_terms(docs, query.terms), "term-counts")
    size = hits.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(query.terms), np.int64)
    for term, df in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * df + 1)))
    shared = spark.sparkContext.broadcast((query, weights))
    n_docs, n_terms = size["docs"], size["terms"] or 1

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, weights = shared.value
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(query.ids), np.int64)
        step = max(1, CELLS // max(1, len(query.ids)))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                ids, n = (batch.column(c).to_numpy() for c in ("id", "n"))
                terms, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "tf"))
                docs = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
                length = (50 + 50 * n * n_docs // n_terms)[docs]
                values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
                scores = query.scores(docs, terms, values, len(ids))
                doc, item = np.nonzero(scores >= least)
                new = (item, ids[doc], scores[doc, item])
                best = [np.concatenate(pair) for pair in zip(best, new)]
                top = _best_rows(*best, k)
                best = [column[top] for column in best]
                # A full item takes only what reaches its last place.
                full, last, held = np.unique(best[0][::-1], return_index=True, return_counts=True)
                least[full[held == k]] = best[2][::-1][last[held == k]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item", "id", "score"])

    return hits.where(F.size("terms") > 0).mapInArrow(ranked, "item long, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = TOP, item_chars: int = ITEM_CHARS) -> DataFrame:
    """item_id, rank, id, score: the ``k`` best documents of each item, scores above 0 only.

    ``docs`` has columns ``id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and characters beyond ASCII.  A rare term weighs
    more than a common one, and occurrences count less in long documents.  Equal scores
    go to the smaller id, documents without id last.  NULL texts have no terms.  Items
    that repeat an id count as one with the terms of all.  Repeated documents all take
    part.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // item_chars + 1
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    results = []
    for block in range(blocks):
        texts: dict[int | None, list[str | None]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["item_id"], []).append(row["text"])
        query = ItemTerms(texts)
        names = spark.createDataFrame(list(enumerate(query.ids)), f"item long, item_id {dict(items.dtypes)['item_id']}")
        found = _search_block(numbered, query, k)
        results.append(found.join(F.broadcast(names), "item"))
    return (
        reduce(DataFrame.unionAll, results)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")
    )


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select("item_id", "text")
    return search(docs, items).withColumnRenamed("id", "doc_id")
