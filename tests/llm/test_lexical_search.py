"""Ranked search against counting every term of every text, over made-up texts."""

import math
import random
import re

from terrapipe.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs, items, k):
    counted = [(i, terms_of(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in counted), sum(len(t) for _, t in counted)
    df = {}
    for _, terms in counted:
        for term in set(terms):
            df[term] = df.get(term, 0) + 1
    found = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms_of(text)} & set(df)
        scored = []
        for doc, terms in counted:
            m = 50 + 50 * len(terms) * n_docs // max(1, n_terms)
            score = 0
            for term in wanted & set(terms):
                tf, w = terms.count(term), math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += w * (1000000000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def texts(seed, count, length):
    draw = random.Random(seed)
    words = ["a", "A", "ab", "b", "ñu", "Ñu", "é", "x1", "x", "1", "日本", "zz", "the", "The", " "] + [f"w{i}" for i in range(40)]
    gaps = [" ", "  ", ", ", "-", "\n", "\x00", "_", "\x7f"]
    return ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(length))) for _ in range(count)]


def test_equals_counting_every_term(spark):
    docs = list(enumerate(texts(1, 300, 40))) + [(300, None), (301, ""), (302, " .,"), (303, "the w1 " * 50_000)]
    docs += [(400 + i, "w2 twin") for i in range(30)] + [(7, "w3 w3")]  # ties and a repeated id
    items = list(enumerate(texts(2, 20, 12))) + [(90, None), (91, "?"), (92, "nowhere"), (93, "w2"), (93, "w3 w3")]
    frames = spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for k, chars in ((5, 1 << 22), (400, 300)):
        got = search(*frames, k, chars)
        assert got.columns == ["item_id", "rank", "id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, items, k)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "w1"), (5, "w1"), (6, "other")], "id long, text string")
    items = spark.createDataFrame([(None, "w1")], "item_id long, text string")
    got = search(docs, items).collect()
    assert [(r["item_id"], r["rank"], r["id"]) for r in got] == [(None, 1, 5), (None, 2, None)]
    assert search(docs.where("false"), items).count() == search(docs, items.where("false")).count() == 0
