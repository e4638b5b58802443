"""Fingerprints against plain sets of shingles, over made-up texts."""

import hashlib
import random

from pyspark.sql import functions as F

from terrapipe.llm.sketches import (
    containment,
    edited_document_sketches,
    merge_sketches,
    resemblance,
    shingle_count,
    sketch,
    with_next,
)


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def likeness(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_texts(count, words):
    draw = random.Random(5)
    return [" ".join(f"w{draw.randrange(50)}" for _ in range(draw.randrange(words))) for _ in range(count)]


def test_small_texts_are_compared_exactly(spark, scratch):
    texts = made_texts(60, 90) + [None, "", " \n\t", "one two", "one two", "ñ日本 " * 9, "x"]
    ids = [random.Random(i).randrange(-(1 << 62), 1 << 62) for i in range(len(texts))]
    rows = [(i, t, "en", "s", 0) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in edited_document_sketches(spark, scratch).collect()}
    ordered = sorted((i, t or "") for i, t in zip(ids, texts))
    assert len(got) == len(ordered)
    for (i, text), (after, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        edited, row = text[: len(text) - cut] + following[:cut], got[i]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_edited"] == likeness(text, edited) and row["near_next"] == likeness(text, following)
        assert (row["fingerprint"] == got[after]["fingerprint"]) == (shingles(text) == shingles(following))
        assert row["n_shingles"] == len(shingles(text))


def test_long_texts_are_estimated(spark):
    words = [f"w{i}" for i in range(40_000)]
    a, b = " ".join(words[:30_000]), " ".join(words[10_000:])
    found = spark.createDataFrame([(a, b, " ".join(words[:3000]))], "a string, b string, c string").select(
        *[sketch(F.col(c), 1024).alias(c) for c in "abc"]
    )
    a, b, c = map(F.col, "abc")
    near, inside, outside, n = found.select(
        resemblance(a, b, 1024), containment(c, a, 1024), containment(a, c, 1024), shingle_count(a, 1024)
    ).first()
    assert abs(near - 0.5) < 0.06 and inside == 1 and abs(outside - 0.1) < 0.05 and abs(n / 30_000 - 1) < 0.12


def test_merged_sketches_equal_the_sketch_of_all(spark):
    texts = made_texts(200, 60)
    rows = spark.createDataFrame([(i % 3 or None, t) for i, t in enumerate(texts)] + [(9, None)], "part int, text string")
    merged = merge_sketches(rows.withColumn("s", sketch(F.col("text"))), ["part"], "s")
    got = {r["part"]: r["s"] for r in merged.collect()}
    everything = {}
    for part in (None, 1, 2):
        each = rows.where(F.col("part").eqNullSafe(part)).select(F.explode(sketch(F.col("text"), 1 << 20)).alias("h"))
        everything[part] = sorted({r["h"] for r in each.collect()})[:128]
    assert got == {**everything, 9: []}


def test_next_row_over_equal_and_missing_ids(spark):
    rows = [(3, "c"), (1, "a"), (1, "b"), (None, "z"), (1, "a"), (2, "x")]
    want = sorted([("a", "a"), ("a", "b"), ("b", "x"), ("x", "c"), ("c", "z"), ("z", "a")])
    docs = spark.createDataFrame(rows, "id long, text string")
    for ranges in (1, 2, 50):
        assert sorted((r["text"], r["next"]["text"]) for r in with_next(docs, ranges).collect()) == want
    assert [r["next"]["text"] for r in with_next(docs.where("id = 2"), 8).collect()] == ["x"]
    assert with_next(docs.where("false"), 8).count() == 0
