"""Exact top matches against a plain matrix product, over made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from terrapipe.llm.vector_search import quantised, top_matches


def test_top_matches_with_ties_and_odd_rows(spark):
    random = np.random.default_rng(1)
    vectors = {i: random.normal(size=6).round(1).tolist() for i in range(150)}
    vectors |= {i: vectors[7] for i in range(20, 60)}  # many ties
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [0.5] * 6)]
    odd += [(904, [1.0, 2.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<float>").select("id", quantised(F.col("v")).alias("vector"))
    queries = rows.where("id % 50 = 0")
    matrix = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in (0, 50, 100):
        scores = sorted((-int(matrix[q] @ v), i) for i, v in matrix.items() if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    for blocks in ((1 << 16, 256), (40, 2)):
        assert set(map(tuple, top_matches(rows, queries, 5, *blocks).collect())) == want
    assert top_matches(rows.where("false"), queries).count() == top_matches(rows, queries.where("false")).count() == 0


def test_least_vector_of_a_repeated_query_counts(spark):
    rows = spark.createDataFrame([(1, [1, 0]), (2, [0, 1])], "id long, vector array<long>")
    queries = spark.createDataFrame([(9, [5, 0]), (9, [0, 5]), (9, [5, 0])], "id long, vector array<long>")
    assert [tuple(r) for r in top_matches(rows, queries, 1).collect()] == [(9, 1, 2, 5)]
