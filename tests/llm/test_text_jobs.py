"""Corpus jobs against brute-force versions, over small rows made up for these tests.

The rows hold NULLs, empty and long texts, ties and repeated rows, and columns whose
names clash with those the jobs use inside.  Personal data in them is invented.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrapipe.llm import licenses, mixing, packing, pii, quality_classifier, quality_rules, repeated_text, simhash
from terrapipe.llm import token_counts

PASSAGE = " ".join(f"shared{i} words" for i in range(12))
LONG = " ".join(f"w{i * 7919 % 5003}" for i in range(30_000))
TEXTS = [
    None, "", " \n\t ", "one", "One two three", PASSAGE, f"before {PASSAGE} after", f"{PASSAGE} {PASSAGE}", PASSAGE,
    LONG, LONG + " end", "a\x0bb\x1cc é ü 日本語 🙂", "x" * 3000, "<|endoftext|> a<|endoftext|>",
    "the same line here\nthe same line here\n\nother", "mail a.b@example.com or +1 (555) 555-0100, 10.0.0.1, 4111 1111 1111 1111",
]
CLASH = ("row", "found", "print", "size", "pattern", "sources", "quality", "rank", "id", "part", "_row", "n")


def frame(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", *[F.lit("clash").alias(c) for c in CLASH])


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en", (None, "a", "b")[i % 3]) for i, t in enumerate(TEXTS)]
    return made + [made[5], (None, PASSAGE, None, "a"), (3, "another text with the same id", "en", "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def brute_simhash(text):
    lower = words(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not lower:
        return 0
    found = [xxhash.xxh64_intdigest(" ".join(lower[i : i + 4]).encode(), 42) for i in range(max(1, len(lower) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_near_duplicates(docs, empty, rows):
    prints = {(i, t): brute_simhash(t) for i, t, *_ in rows}
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    want = Counter(
        (i, prints[i, t], min(k for k, _ in group[i, t] if k is not None)) for i, t, *_ in rows)
    got = Counter((r.doc_id, r.print % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == want
    assert simhash.near_duplicates(empty).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**12 - 1), min_size=2, max_size=40, unique=True), st.integers(0, 3))
def test_spanning_links_connect_what_is_near(values, bits):
    def components(links):
        of = {v: v for v in values}
        for a, b in links:
            old, new = of[a], of[b]
            of = {k: new if v == old else v for k, v in of.items()}
        return {frozenset(k for k in of if of[k] == v) for v in of.values()}

    every = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= bits]
    found = simhash.spanning_links(np.array(values), bits)
    assert components(found) == components(every) and len(found) < len(values)


def test_large_buckets_are_compared_in_blocks(spark):
    values = [1 << 50 | i for i in range(64)]  # neighbours differ in few bits
    links = simhash.similar_prints(spark.createDataFrame([(v,) for v in values], "print long"), 1, block=8).collect()
    reached = {values[0]}
    for _ in values:
        reached |= {x for a, b in links if a in reached or b in reached for x in (a, b)}
    assert reached == set(values) and all((a ^ b).bit_count() <= 1 for a, b in links)


def test_packing_round_trip(docs, empty, rows):
    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    placed = packing.pack(docs, tokenizer("byte_bpe_50k.json")).select("*", F.crc32("ids").alias("crc")).collect()
    want, got, sequences = Counter(), defaultdict(list), defaultdict(list)
    for i, t, *_ in rows:
        ids = np.array(encode.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        first = (len(ids) - 1) % 2048 + 1
        for n, (a, b) in enumerate([(0, first), *((x, x + 2048) for x in range(first, len(ids), 2048))]):
            want[i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.crc) for r in placed) == want
    for items in sequences.values():
        stops = [0, *(a + n for a, n in sorted(items))]
        assert [a for a, _ in sorted(items)] == stops[:-1] and stops[-1] <= 2048
    assert packing.pack(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_takes_long_white_space(spark):
    texts = ["a" + " " * 1_200_000 + "b<|endoftext|>", "\n" * 1_200_000, "short"]
    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = defaultdict(bytes)
    for r in packing.pack(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), tokenizer("byte_bpe_50k.json")).orderBy("piece").collect():
        got[r.doc_id] += r.ids
    for i, t in enumerate(texts):
        assert np.frombuffer(got[i], "<u4").tolist() == encode.encode(t, add_special_tokens=False).ids + [0]


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (0, 6)  # 1 is closed, though it had room for 3
    assert bins.place(2) == (2, 8)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts(docs, empty, rows, name):
    encode = Tokenizer.from_file(tokenizer(name))
    want = Counter((i, len(encode.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows)
    for chunk, overlap in ((1 << 16, 256), (1000, 7)):
        count = token_counts.token_count(F.col("text"), tokenizer(name), chunk, overlap)
        assert Counter(map(tuple, docs.select("doc_id", count).collect())) == want
    assert empty.select(token_counts.token_count(F.col("text"), tokenizer(name))).count() == 0


def test_long_words_are_not_remembered():
    loaded, known = token_counts.load(tokenizer("word_bpe_49k.json")), {}
    texts = ["short " + "日本語" * 50, "日本語" * 50 + "\nshort", ""]
    want = [len(loaded.encode(t, add_special_tokens=False)) for t in texts]
    for _ in range(2):
        assert token_counts._count_words(loaded, texts, known) == want
        assert set(known) == {"short", ""}


def test_repeated_passages(docs, empty, rows):
    first = {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    want = Counter()
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        want[i, len(data), bytes(c for c, g in zip(data, gone) if not g), len(re.findall(b"\1+", gone))] += 1
    # Also in many small blocks and buckets.
    for sizes in ({}, {"block_bytes": 200, "bucket_strings": 5000}):
        got = repeated_text.remove_repeats(docs, **sizes).collect()
        assert Counter((r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in got) == want
    assert repeated_text.remove_repeats(empty).count() == 0


def test_equal_hashes_of_different_strings(monkeypatch):
    """With nearly all hashes equal, only equal strings count as repeated."""
    strong = repeated_text.hashes
    monkeypatch.setattr(repeated_text, "hashes", lambda *args: strong(*args) >> np.uint64(62))
    texts = [b"".join(b"%d " % (i * i * k % 97) for i in range(60)) for k in (1, 2, 3)]
    texts = [texts[0], texts[1] + texts[0][20:90], texts[2] + texts[1][5:80], texts[2][:70] + texts[0][:60]]
    blocks = []
    for part, ids in enumerate(([1, 2], [3, 4])):
        data = b"".join(texts[i - 1] for i in ids)
        sizes = np.array([len(texts[i - 1]) for i in ids], np.int64)
        packed = pa.Codec("zstd").compress(data, asbytes=True)
        blocks.append(repeated_text.Block({
            "low": ids[0], "part": part, "ids": np.array(ids, np.int64).tobytes(), "sizes": sizes.tobytes(),
            "size": len(data), "packed": packed}))
    strings = [b.candidates(np.arange(len(b.text)), 1) for b in blocks]
    sent = pd.concat([s.sent(b.key).to_pandas() for s, b in zip(strings, blocks)])
    marks = repeated_text._sorted_bucket(True)(sent).to_dict("records")
    first, at = {}, 0
    for i, text in enumerate(texts, 1):
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    for block, found in zip(blocks, strings):
        got = set(found.repeated([m for m in marks if (m["low"], m["part"]) == block.key]).tolist())
        want, at = set(), 0
        for i in block.ids:
            text = texts[i - 1]
            want |= {at + k for k in range(len(text) - 49) if first[text[k : k + 50]] < i}
            at += len(text)
        assert got == want and got


def test_blocks_keep_ids_apart():
    ids = [1, 1, 2, 2, 2, 2, 3, 4, 5]
    blocks = [[key for key, _ in b] for b in repeated_text.in_blocks([(i, b"x" * 10) for i in ids], 20)]
    assert sum(blocks, []) == ids
    for a, b in zip(blocks, blocks[1:]):
        assert a[-1] < b[0] or {*a, *b[:1]} == {a[0]}  # an id goes on only in a block of its own


def test_quality_counts(docs, empty, rows):
    def counts(text):
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        n = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(again)

    got = quality_rules.score_rules(docs).select("doc_id", "quality.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[c] for c in names)) for r in got) == Counter((i, *counts(t)) for i, t, *_ in rows)
    assert quality_rules.score_rules(empty).count() == 0


def test_source_mix(docs, empty, rows):
    # Documents are taken whole, so one as long as its source cannot meet a target.
    short = docs.where("text IS NULL OR length(text) < 5000")
    documents, sources = mixing.mix(short.withColumn("sources", F.array("source")))
    taken = Counter()
    for r in documents.collect():
        assert 0 <= r.copies <= 3
        taken[r.sources[0]] += r.copies * r.size
    found = {r.source: r for r in sources.collect()}
    assert sum(r.target for r in found.values()) == pytest.approx(sum(len(words(t)) for _, t, *_ in rows if len(t or "") < 5000))
    for name, r in found.items():
        assert r.target <= 3 * r.source_size and abs(taken[name] - r.target) <= 10
    assert [d.count() for d in mixing.mix(empty.withColumn("sources", F.array("source")))] == [0, 0]


def test_route_uses_overlaps_before_repeats():
    # The shared documents serve the source that has nothing of its own.
    given_ = mixing.route([((0,), 100), ((0, 1), 100)], {0: 100, 1: 100})
    assert given_ == {(0, 0): 100, (1, 0): 0, (1, 1): 100}


@pytest.mark.parametrize("seed", range(12))
def test_route_is_the_cheapest_of_all_routes(seed):
    draw = random.Random(seed)
    patterns = [(sources, draw.randint(1, 2)) for sources in [(0,), (0, 1), (1, 2), (0, 1, 2)][: 2 + seed % 3]]
    targets = {s: draw.randint(0, 3) for s in range(3)}
    arcs = [(p, s) for p, (sources, _) in enumerate(patterns) for s in sources]

    def worth(flow):
        """Words that arrive, then their cost below zero; None where a limit is broken."""
        cost = 0
        for p, (_, size) in enumerate(patterns):
            used = sum(n for (q, _), n in flow.items() if q == p)
            if used > 2 * size:
                return None
            cost += used + max(0, used - size)
        if any(sum(n for (_, t), n in flow.items() if t == s) > targets[s] for s in targets):
            return None
        return sum(flow.values()), -cost

    every = (worth(dict(zip(arcs, way))) for way in itertools.product(*[range(targets[s] + 1) for _, s in arcs]))
    assert worth(mixing.route(patterns, targets, 2)) == max(w for w in every if w)


def test_mix_of_overlapping_sources_follows_the_seed(spark):
    # No two documents have the same size, so only the rounding of each size can choose between them.
    rows = [(i, "w " * (i + 1), [["a"], ["b"], ["a", "b"], []][i % 4]) for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>")
    chosen = []
    for seed in (1, 1, 2):
        documents, sources = mixing.mix(made, {"a": 1, "b": 2}, seed=seed)
        copies = {r.doc_id: r.copies for r in documents.collect()}
        wanted = sum(r.target for r in sources.collect())
        assert abs(sum(n * (i + 1) for i, n in copies.items()) - wanted) <= 10
        assert not any(copies[i] for i in range(3, 400, 4))
        chosen.append(copies)
    assert chosen[0] == chosen[1] != chosen[2]


def test_quality_classifier(spark, docs, empty):
    good = [f"Plain words number {i} tell a calm story about item {i * i} near the river." for i in range(60)]
    bad = [f"buy%%% now$$$ {i}### cheap*** cheap*** cheap*** {i}&&&" for i in range(60)]
    made = frame(spark, [(i, t, "en", f"site{i % 3}") for i, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    got = {r.doc_id: r.quality for r in quality_classifier.score_quality(made, labels).collect()}
    assert all((got[i] > 0.5) == (i < 60) for i in range(1, 120, 2))  # those without a label
    none = labels.where("false")
    assert quality_classifier.score_quality(docs, none).where("quality < 0.5 OR quality IS NULL").count() == 0
    assert quality_classifier.score_quality(empty, labels).count() == 0


def test_rules_judge_stop_words_by_language(spark):
    plain = " ".join(f"слово{i}" for i in range(60))
    rows = [("ru", plain, []), (None, plain, []), ("en", plain, ["stop_words"]), ("en", plain + " and the of it", []),
            ("en", "one two three four five six seven eight nine", ["too_short"]), ("ru", "a b c d e " * 20, ["repeated_words"])]
    docs = spark.createDataFrame([(lang, text, i) for i, (lang, text, _) in enumerate(rows)], "lang string, text string, doc_id long")
    got = {r.doc_id: r.base_broken + [x for x in r.broken if x == "stop_words"]
           for r in quality_rules.score_rules(docs).select("doc_id", "quality.*").collect()}
    assert got == {i: broken for i, (_, _, broken) in enumerate(rows)}


def test_licenses(spark, docs, empty):
    texts = {1: "intro\nReleased under the MIT License.", 2: "The driver lost his license.", 3: "licensed under cc by-nc 4.0"}
    found = licenses.find_licenses(frame(spark, [(i, t, None, None) for i, t in texts.items()])).collect()
    assert {(r.doc_id, r.paragraph, r.family, r.confirmed) for r in found} == {
        (1, 1, "mit", True), (2, 0, "unknown", False), (3, 0, "cc-by-nc", True)}
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_licenses_named_without_the_word(spark):
    texts = {
        1: ("(c) 2021 Jane Doe, CC BY-SA 4.0", "cc-by-sa"), 2: ("Distributed under the GPLv3", "gpl"),
        3: ("Released under Apache-2.0", "apache-2.0"), 4: ("Photo: Creative Commons Attribution 4.0", "cc-by"),
        5: ("The GPL is old", "unknown"),
    }
    found = licenses.find_licenses(frame(spark, [(i, t, None, None) for i, (t, _) in texts.items()])).collect()
    assert {(r.doc_id, r.family, r.confirmed) for r in found} == {(i, f, f != "unknown") for i, (_, f) in texts.items()}


def test_wrapped_licenses(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions\nare met:\n"
    )
    gpl = "# You should have received a copy of the GNU General Public\n# License along with this program."
    several = "Licensed under the Mozilla Public License 2.0\nReleased under the MIT License"
    rows = [(i, t, None, None) for i, t in enumerate([bsd, gpl, several])]
    found = licenses.find_licenses(frame(spark, rows)).where("confirmed").collect()
    # Wrapped lines are one paragraph.
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 0, "bsd"), (1, 0, "gpl"), (2, 0, "mpl"), (2, 1, "mit")}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
            if kind == "card" and (not 13 <= len(digits) <= 19 or luhn % 10):
                continue
            yield kind, *m.span()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab@.-+ 0123(_é", max_size=50))
def test_plain_spans_equal_the_patterns(text):
    assert pii.find_spans(text)[0] == list(plain_spans(text))


@pytest.mark.parametrize("text,kind,hidden", [
    ("ask john.doe at example dot com now", "email", "john.doe at example dot com"),
    ("write j [at] mail(dot)example.org", "email", "j [at] mail(dot)example.org"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("ask john.doe at example.com now", "email", "john.doe at example.com"),
    ("ask john.doe AT example.com now", "email", "john.doe AT example.com"),
    ("ask me at john_d at example.com", "email", "john_d at example.com"),
    ("contact: sales at example.com", "email", "sales at example.com"),
    ("john.doe<at>example.com", "email", "john.doe<at>example.com"),
    ("jo@ρικυτε.com", "email", "jo@ρικυτε.com"),
    ("jo@һӏ.com", "email", "jo@һӏ.com"),
    ("jo@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝖼𝗈𝗆", "email", "jo@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝖼𝗈𝗆"),
    ("john@exam\u200bple.com", "email", "john@exam\u200bple.com"),
    ("jo\u00adhn@example.com", "email", "jo\u00adhn@example.com"),
    ("john@example[.]com", "email", "john@example[.]com"),
    ("john[@]example.com", "email", "john[@]example.com"),
    ("john.doe&#64;example.com", "email", "john.doe&#64;example.com"),
    ("jo&#x430;n\u200b&commat;example dot com", "email", "jo&#x430;n\u200b&commat;example dot com"),
    ("j.doe _at_ example _dot_ com", "email", "j.doe _at_ example _dot_ com"),
    ("juan arroba ejemplo punto com", "email", "juan arroba ejemplo punto com"),
    ("jean arobase exemple point fr", "email", "jean arobase exemple point fr"),
    ("hans (at) beispiel Punkt de", "email", "hans (at) beispiel Punkt de"),
    ("a dot long at " + "i dot " * 12 + "org", "email", "long at " + "i dot " * 12 + "org"),
    ("n" * 90 + " [at] example.com", "email", "n" * 90 + " [at] example.com"),
    ("192[.]168[.]0[.]1", "ip", "192[.]168[.]0[.]1"),
    ("host 10 192 dot 168 dot 0 dot 1", "ip", "192 dot 168 dot 0 dot 1"),
    ("plus vier neun drei null eins zwei drei vier fünf sechs", "phone", "plus vier neun drei null eins zwei drei vier fünf sechs"),
    ("１９２.168.0.１", "ip", "１９２.168.0.１"),
    ("call plus one five five five zero one two three four five six", "phone",
     "plus one five five five zero one two three four five six"),
])
def test_disguised_spans_lie_in_the_source(text, kind, hidden):
    spans = [(k, text[a:b]) for found in pii.find_spans(text) for k, a, b in found]
    assert (kind, hidden) in spans and hidden not in pii.redact_text(text)


@pytest.mark.parametrize("text", [
    "look at example.com", "contact us at example.com", "version 2.0 at example.com", "one two three four", "at 10 dot com", "", "no data here",
    "Python3 at python.org", "Version1.2 at github.com", "room_5 at hotel.com", "e.g at example.com", "look at this point in time",
    "un point de vue (.) &amp; a&#46;b", "one\u200b two"])
def test_ordinary_text_is_left_alone(text):
    assert pii.redact_text(text) == text


def test_personal_data_column(docs, empty, rows):
    got = docs.select("doc_id", pii.personal_data(F.col("text")).alias("p")).collect()
    assert Counter((r.doc_id, len(r.p.plain)) for r in got) == Counter(
        (i, len(list(plain_spans(t or "")))) for i, t, *_ in rows)
    assert empty.select(pii.redact(F.col("text"))).count() == 0
