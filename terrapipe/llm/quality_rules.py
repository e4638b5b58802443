"""Quality rules: a table of thresholds compiled into one Spark projection.

All measures are built-in column functions over the whole text, so the scan, the
measures and the verdict run in one stage without a shuffle or user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import WORD, let, read_documents

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
# Frequent words of English, French, German and Spanish; texts in other languages have none.
LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = """
    a an and are as at be by for from has in is it of on or that the this to was were will with
    au aux avec ce ces dans de des du elle en est et il la le les ou par pas pour que qui sur un une
    als auch auf das dem den der die ein eine einen ist mit nicht sich sie und von zu
    al como con del el en es esta las lo los no para por que se su una y
""".split()


class Rule(NamedTuple):
    """A document fails when ``measure`` lies outside ``low`` and ``high`` (NULL: no bound)."""

    name: str
    measure: str
    low: float | None
    high: float | None


# Base rules come first; they alone set base_failed.
BASE_RULES = (
    Rule("too_short", "n_words", 10, None),
    Rule("repeated_words", "repeat_percent", None, 20),
)
RULES = (
    Rule("word_length", "mean_word_chars", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.2),
    Rule("shouting", "marks_per_word", None, 0.5),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "repeated_line_ratio", None, 0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more.

    Windows are compared by a 64-bit hash.  Sorted by hash, equal windows stand
    side by side; sorted by position, each one covers the words up to the next.
    """
    n = WINDOW_WORDS

    def windows(hashes: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.sequence(F.lit(1), F.size(hashes) - n + 1),
                lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + (k - 1)) for k in range(n)]).alias("h"), i.alias("i")),
            )
        )

    def repeated(found: Column) -> Column:
        same = lambda w, at: F.coalesce(F.get(found, at)["h"] == w["h"], F.lit(False))
        return F.sort_array(
            F.transform(F.filter(found, lambda w, at: same(w, at - 1) | same(w, at + 1)), lambda w: w["i"])
        )

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(n)), F.lit(n)))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(
        F.size(words) > n, let(hashes, lambda h: let(windows(h), lambda w: let(repeated(w), covered)))
    ).otherwise(0)


def _measures(text: Column) -> Column:
    """Struct of all counts of a text, each list of words or lines being built once."""
    spaced = F.length(text)

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (spaced - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            (spaced - F.length(F.translate(text, "!", ""))).cast("long").alias("n_marks"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(
        F.struct(
            F.regexp_extract_all(text, F.lit(f"({WORD})")).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        ),
        counts,
    )


def _broken(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """Names of the rules that a document breaks, in table order."""
    checks = []
    for rule in rules:
        value, outside = measures[rule.measure], F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        checks.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def score_rules(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    base_rules: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """``docs`` with a struct ``quality`` of all counts and the names of the broken rules.

    An existing column ``quality`` is replaced.  A NULL text counts as empty and so
    breaks the length rule; texts in other languages than the four of the stop words, or
    in none, are not judged by these; ratios of a text without words are NULL and break
    nothing.  Repeated rows are judged alike.
    """
    q = F.col("quality")
    words = F.nullif(q["n_words"], F.lit(0))
    measures = {
        "n_words": q["n_words"],
        "repeat_percent": 100 * q["n_repeat_words"] / words,
        "mean_word_chars": q["word_chars"] / words,
        "symbols_per_word": q["n_symbols"] / words,
        "marks_per_word": q["n_marks"] / words,
        # A short text may well have none.
        "stop_word_ratio": F.when((q["n_words"] >= 50) & F.col(lang_col).isin(*LANGUAGES), q["n_stop_words"] / words),
        "repeated_line_ratio": q["n_dup_lines"] / F.nullif(q["n_lines"], F.lit(0)),
    }
    return docs.withColumn("quality", _measures(F.coalesce(F.col(text_col), F.lit("")))).withColumn(
        "quality",
        F.col("quality")
        .withField("base_broken", _broken(base_rules, measures))
        .withField("broken", _broken(rules, measures)),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the rules keep it."""
    scored = score_rules(read_documents(spark, data_dir).select("doc_id", "text", "lang"))
    base_failed = F.size("quality.base_broken") > 0
    return scored.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("quality.broken") == 0)).alias("kept"),
        F.col("quality.broken").alias("broken_rules"),
    )
