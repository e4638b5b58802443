"""Vector codes against plain integer arithmetic, over made-up vectors."""

import hashlib

import numpy as np
import pytest

from terrapipe.llm.vector_codes import codebooks_digest, embedding_codes, encode, exact_products, fit_codebooks


def plain_codes(vectors, labels, parts=4, entries=256, rounds=4):
    """The same codes by exhaustive search with Python's unbounded integers."""
    ids = sorted(vectors)
    whole = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in vectors[i]] for i in ids}
    width = len(whole[ids[0]]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for i in ids:
                held.setdefault(best(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [tuple(sum(c) // len(held[k]) for c in zip(*held[k])) if k in held else e for k, e in enumerate(book)]
    found = {i: [best(cut[i][p], books[p]) for p in range(parts)] for i in ids}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    sums = {}
    for i in ids:
        sums[labels[i]] = sums.get(labels[i], 0) + errors[i]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in f), errors[i], sums[labels[i]], digest) for i, f in found.items()}


def table(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize("scale", [1.0, 4e5])
def test_codes_equal_exhaustive_search(spark, scratch, scale):
    random = np.random.default_rng(3)
    vectors = {i: (scale * random.normal(size=8)).round(1).tolist() for i in range(400)}
    vectors |= {i: vectors[5] for i in range(20, 60)}  # repeated vectors tie in every codebook
    labels = {i: None if i % 7 == 0 else i % 3 for i in vectors}
    odd = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [-float("inf")] * 8, 1), (-5, [], 1)]
    rows = [(i, v, labels[i]) for i, v in vectors.items()] + odd
    got = embedding_codes(spark, table(spark, scratch, rows))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == plain_codes(vectors, labels)


def test_few_repeated_and_missing_vectors(spark, scratch):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 0)] * 3 + [(None, [0.0] * 4, None), (2, [5.0], 0)]
    got = sorted(embedding_codes(spark, table(spark, scratch, rows)).select("vec_id", "code", "error").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "00000000", 0)] * 3 + [(2, None, None), (None, "03030303", 0)]
    empty = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert fit_codebooks(empty) == [] and encode(empty, []).count() == 0
    assert codebooks_digest([]) == hashlib.sha256(b"").hexdigest()


def test_products_are_exact_beyond_doubles():
    random = np.random.default_rng(4)
    for size in (10, 1 << 20, 1 << 29):
        a, b = (random.integers(-size, size, (50, 16)) for _ in range(2))
        assert np.array_equal(exact_products(a, b), a @ b.T)
