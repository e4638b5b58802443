"""Mix overlapping sources so that each contributes its target share of words.

Documents that belong to the same set of sources are alike to the plan, so they
are first added up by that membership pattern.  A min-cost flow then routes the
words of each pattern to the sources' targets, where every further repetition of
a document costs more than the one before.  Last, documents are selected by a seed:
it decides how the share of each size is rounded and which of equal sizes are taken.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapipe.llm.common import WORD, read_documents, stage

SEED = 17
REPEATS = 3
WEIGHTS = (5, 2, 1)
# Documents of equal pattern and size are numbered in this many parts.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, repeats: int = REPEATS) -> dict:
    """Share out the sum of ``sizes`` by weight, none above ``repeats`` times its own size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    left, targets = Fraction(sum(sizes.values())), {}
    free = set(sizes)
    while free:
        total = sum(Fraction(weights[s]) for s in free)
        if not total:
            return targets | dict.fromkeys(free, Fraction(0))
        full = {s for s in free if left * Fraction(weights[s]) / total > repeats * sizes[s]}
        if not full:
            return targets | {s: left * Fraction(weights[s]) / total for s in free}
        for s in full:
            targets[s] = Fraction(repeats * sizes[s])
            left -= targets[s]
        free -= full
    return targets


def route(patterns: list[tuple[tuple, int]], targets: dict, repeats: int = REPEATS) -> dict:
    """Words that each pattern gives to each of its sources: ``{(pattern, source): words}``.

    ``patterns`` lists (sources, size), with sources as numbers.  A pattern's n-th repetition costs n, so the
    flow uses documents anew only where a target needs it.  Cheapest paths are
    augmented one after the other; a path may take words back from a source that
    another pattern can serve as cheaply.
    """
    given: dict = {(p, s): 0 for p, (sources, _) in enumerate(patterns) for s in sources}
    used = [0] * len(patterns)
    need = {s: int(t) for s, t in targets.items()}
    serving: dict = {}
    for p, s in given:
        serving.setdefault(s, []).append(p)
    for level in range(1, repeats + 1):
        # All costs are passes, so a cheapest path is any path at the lowest level.
        for p, (sources, size) in enumerate(patterns):
            while used[p] < level * size:
                reached, queue, end = {p: None}, deque([p]), None
                while queue and end is None:
                    at = queue.popleft()
                    for s in patterns[at][0]:
                        if ("to", s) in reached:
                            continue
                        reached["to", s] = at
                        if need.get(s, 0) > 0:
                            end = s
                            break
                        for other in serving[s]:
                            if other not in reached and given[other, s] > 0:
                                reached[other] = s
                                queue.append(other)
                if end is None:
                    break
                path, s = [], end
                while s is not None:
                    at = reached["to", s]
                    path.append((at, s, reached[at]))
                    s = reached[at]
                amount = min(
                    [level * size - used[p], need[end], *(given[at, back] for at, _, back in path if back is not None)]
                )
                for at, s, back in path:
                    given[at, s] += amount
                    if back is not None:
                        given[at, back] -= amount
                used[p] += amount
                need[end] -= amount
    return given


def _extra(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """How many documents of each size one pattern takes once more.

    Every size gives the same share, rounded up or down by chance.  Large sizes are
    rounded first, and the error is passed on to smaller ones, which make up for it.
    Where the smaller ones are too few for that, the nearest number is taken, so only a
    document larger than what they can make up for leaves up to half its size.
    """

    def extra(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("size", ascending=False)
        share, over, takes = float(sizes["share"].iloc[0]), 0.0, []
        chance = np.random.default_rng([seed, zlib.crc32(sizes["pattern"].iloc[0].encode())]).random(len(sizes))
        smaller = int((sizes["size"] * sizes["n"]).sum())
        for size, n, up in zip(sizes["size"].tolist(), sizes["n"].tolist(), chance):
            smaller -= size * n
            if size > smaller * min(share, 1 - share):
                up = 0.5
            want = n * share + (over / size if size else 0.0)
            take = min(n, max(0, int(want + up)))
            over = (want - take) * size
            takes.append(take)
        return sizes.assign(extra=takes)[["pattern", "size", "extra"]]

    return extra


def mix(
    docs: DataFrame,
    weights: dict | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sources_col: str = "sources",
    repeats: int = REPEATS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """(documents, sources): how often to take each document, and each source's size and target.

    ``docs`` has an array of source names per document (NULL is a name like any
    other; repeated names count once; an empty or NULL array belongs to no source
    and is never taken).  Targets share 100 % of all words by ``weights``, capped
    at ``repeats`` times a source's own words; a document in several sources counts
    in each.  Without ``weights``, sources in code point order, NULL last, weigh 5,
    2, 1 in turn.  ``documents`` has ``id_col``, sources, size and copies; copies is
    at most ``repeats``.  Texts without words are taken as often as their pattern is
    taken whole.

    Reruns agree: equal sizes are ordered by a seeded hash of id, then id; rows that
    repeat an id may swap places, which changes no count.  Only totals by pattern
    reach the Spark driver; their number depends on how sources overlap, not on the
    number of documents.
    """
    spark = docs.sparkSession
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.array_sort(F.array_distinct(F.coalesce(F.col(sources_col), F.array().cast("array<string>")))).alias("pattern"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "sizes",
    )
    totals = [
        (tuple(r.pattern), r.size) for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect() if r.pattern
    ]
    totals.sort(key=lambda t: [(s is None, s or "") for s in t[0]])
    sizes: dict = {}
    for pattern, size in totals:
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    if weights is None:
        weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    shares = capped_targets(sizes, {s: weights.get(s, 0) for s in names}, repeats)
    number = {s: i for i, s in enumerate(names)}
    given = route(
        [(tuple(number[s] for s in pattern), size) for pattern, size in totals],
        {number[s]: t for s, t in shares.items()},
        repeats,
    )

    plan = []
    for p, (pattern, size) in enumerate(totals):
        taken = sum(given[p, number[s]] for s in pattern)
        whole = taken // size if size else 0
        plan.append((list(pattern), int(whole), (taken - whole * size) / size if size else 0.0))
    planned = spark.createDataFrame(plan, "pattern array<string>, whole int, share double")
    planned = planned.select(F.to_json("pattern").alias("pattern"), "whole", "share")
    sources = spark.createDataFrame(
        [(s, sizes[s], float(shares[s])) for s in names], "source string, source_size long, target double"
    )

    # Number equal sizes of a pattern in seeded order.  The order is cut into parts
    # whose lengths are added up first, so no task sorts more than one part.
    order = F.xxhash64(F.lit(seed), "id")
    # Patterns are compared as JSON text, in which a NULL name equals itself.
    rows = rows.withColumn("sources", F.col("pattern")).withColumn("pattern", F.to_json("pattern"))
    rows = rows.withColumn("part", F.shiftright(order, 54).cast("int") + PARTS // 2).withColumn("order", order)
    parts = rows.groupBy("pattern", "size", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("pattern", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    extra = (
        rows.groupBy("pattern", "size")
        .agg(F.count("*").alias("n"))
        .join(planned, "pattern")
        .groupBy("pattern")
        .applyInPandas(_extra(seed), "pattern string, size long, extra long")
    )
    # Of each part, so many documents are still to take.
    takes = parts.join(extra, ["pattern", "size"]).select(
        "pattern", "size", "part", F.greatest(F.col("extra") - F.col("before"), F.lit(0)).alias("take")
    )
    inside = Window.partitionBy("pattern", "size", "part").orderBy("order", "id")
    documents = (
        rows.withColumn("rank", F.row_number().over(inside))
        .join(takes, ["pattern", "size", "part"], "left")
        .join(planned, "pattern", "left")
        .select(
            F.col("id").alias(id_col),
            "sources",
            "size",
            F.coalesce(F.col("whole") + (F.col("rank") <= F.col("take")).cast("int"), F.lit(0)).alias("copies"),
        )
    )
    return documents, sources


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    docs = read_documents(spark, data_dir).withColumn("sources", F.array("source"))
    documents, sources = mix(docs)
    return (
        documents.withColumn("source", F.col("sources")[0])
        .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left")
        .select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
    )
