"""Document quality from a classifier and from the site that a document comes from.

A logistic regression on the form of a text gives each document's own evidence.
Sites and their sections have a quality of their own: the mean evidence of their
documents, shrunk toward the level above, the more the fewer documents they have.
Both are combined as odds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapipe.llm.common import WORD, let, read_documents, stage
from terrapipe.sources.tables import table_path

# Labelled documents used for fitting, at most; chosen by a hash of the id.
FIT_ROWS = 20_000
KEEP_FROM = 0.5
FEATURES = ("symbols", "marks", "capitals", "distinct_words", "distinct_lines", "word_chars", "log_words")


def text_features(text: Column) -> Column:
    """Struct of ratios that describe the form of a text; all are finite, also for an empty one."""
    text = F.coalesce(text, F.lit(""))

    def ratios(parts: Column) -> Column:
        words, lines = F.greatest(F.size(parts["words"]), F.lit(1)), F.greatest(F.size(parts["lines"]), F.lit(1))
        length = F.length(text)
        without = lambda characters: length - F.length(F.translate(text, characters, ""))
        return F.struct(
            F.least(without("#*$%&|<>") / words, F.lit(3.0)).alias("symbols"),
            F.least(without("!?") / words, F.lit(3.0)).alias("marks"),
            (F.size(F.filter(parts["words"], lambda w: w == F.upper(w))) / words).alias("capitals"),
            (F.size(F.array_distinct(parts["words"])) / words).alias("distinct_words"),
            (F.size(F.array_distinct(parts["lines"])) / lines).alias("distinct_lines"),
            F.least(length / words, F.lit(30.0)).alias("word_chars"),
            F.log10(words).alias("log_words"),
        )

    return let(
        F.struct(F.regexp_extract_all(text, F.lit(f"({WORD})")).alias("words"), F.split(text, "\n").alias("lines")), ratios
    )


def fit_evidence(features: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> tuple[Column, float]:
    """(log odds of good quality as a column expression, share of good labels).

    ``features`` has id and features, ``labels`` id and quality (0 or 1; others are
    ignored).  Without labels of both kinds there is no evidence: log odds 0.
    """
    sample = labels.where("quality IN (0, 1) AND id IS NOT NULL").orderBy(F.xxhash64("id"), "id", "quality").limit(max_rows)
    rows = features.join(sample, "id").select("features.*", F.col("quality").cast("double").alias("label"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(rows).select("vector", "label")
    rows = stage(rows, "fit")
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return F.lit(0.0), 0.5
    model = LogisticRegression(featuresCol="vector", regParam=1e-3, maxIter=50).fit(rows)
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        odds = odds + F.col(f"features.{name}") * float(weight)
    return odds, good / n


def _strength(groups: DataFrame, prior: str) -> float:
    """How many documents a prior counts for, from how much groups differ beyond chance.

    Method of moments: the variance between groups is what their means vary more
    than documents of one quality would make them.
    """
    g = groups.select("n", (F.col("total") / F.col("n")).alias("mean"), F.col(prior).alias("prior"))
    spread = F.col("prior") * (1 - F.col("prior"))
    between, noise, weight = g.agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("prior")) ** 2), F.sum(spread), F.sum(F.col("n") * spread)
    ).first()
    if not weight or between <= noise:
        return 1e4
    return min(1e4, max(1.0, weight / (between - noise)))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
    max_rows: int = FIT_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: id, text_hash, site, section, evidence, site_quality, section_quality, quality.

    ``evidence`` is what the text alone says, ``quality`` the probability after its
    site and section are counted in.  A document's own evidence is left out of its
    site's.  NULL sites and sections are groups like any other; an empty or NULL
    text is judged by its features like any other.  Columns of ``docs`` beyond the
    four named ones are not read.  ``labels`` has ``id_col`` and quality.
    """
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.col(site_col).alias("site"),
            F.col(section_col).alias("section"),
            text_features(F.col(text_col)).alias("features"),
        ),
        "features",
    )
    odds, base = fit_evidence(rows, labels.select(F.col(id_col).alias("id"), "quality"), max_rows)
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    rows = rows.withColumn("evidence", bounded(1 / (1 + F.exp(-odds)))).drop("features")

    sections = stage(rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")), "sites")
    n, total = sections.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else base
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("mean", F.lit(mean))
    of_sites = _strength(sites, "mean")
    sites = sites.select(
        F.col("site").alias("of_site"),
        F.col("n").alias("site_n"),
        F.col("total").alias("site_total"),
        ((F.col("total") + of_sites * mean) / (F.col("n") + of_sites)).alias("site_quality"),
    )
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site")))
    of_sections = _strength(sections, "site_quality")
    sections = sections.select(
        "of_site", F.col("section").alias("of_section"), "n", "total", "site_n", "site_total"
    )
    # Without the document itself, its site is shrunk toward the whole corpus and
    # its section toward the site.
    rest = lambda total, n, prior, strength: (F.col(total) - F.col("evidence") + strength * prior) / (F.col(n) - 1 + strength)
    return (
        rows.join(
            sections, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")), "left"
        )
        .withColumn("site_quality", bounded(rest("site_total", "site_n", F.lit(mean), of_sites)))
        .withColumn("section_quality", bounded(rest("total", "n", F.col("site_quality"), of_sections)))
        .withColumn(
            "quality",
            1 / (1 + F.exp(-(_logit(F.col("evidence")) - _logit(F.lit(mean)) + _logit(F.col("section_quality"))))),
        )
        .select(
            F.col("id").alias(id_col), "text_hash", "site", "section", "evidence", "site_quality", "section_quality", "quality"
        )
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as site and its language as section."""
    scored = score_quality(read_documents(spark, data_dir), read_labels(spark, data_dir))
    return scored.drop("text_hash").withColumn("kept", F.col("quality") >= KEEP_FROM)
