"""Fingerprints of texts that say how much two texts have in common.

A fingerprint is a bottom-k sketch: the k smallest hashes of a text's word shingles.
Sketches of parts merge into the sketch of the whole.  Two of them give estimates of
the resemblance of the texts, of how much of one the other contains, and each one
alone tells how many distinct shingles its text has.  A text with fewer than k
shingles is held completely, and then all of these are exact.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapipe.llm.common import SPACE, let, read_documents

SHINGLE_WORDS = 5
HASHES = 128


def sketch(text: Column, k: int = HASHES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct hashes of the text's word shingles, in ascending order.

    Words are split at ASCII white space.  A text with fewer words than a shingle has
    one, its whole sequence; a text without words, or NULL, has none.
    """

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - shingle_words)
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(shingle_words)]))
        return (
            F.when(F.size(words) >= shingle_words, F.slice(F.sort_array(F.array_distinct(each)), 1, k))
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<long>"))
        )

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), shingles)


def _union(a: Column, b: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Share of the shingles of either text that both have; 1 for two texts without words."""
    return let(
        _union(a, b, k),
        lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Share of the first text's shingles that the second one has; 1 for a first text without words."""
    # Beyond the last hash of a full sketch nothing is known of its text.
    known = lambda s: F.when(F.size(s) >= k, F.element_at(s, -1)).otherwise((1 << 63) - 1)
    inside = let(F.least(known(a), known(b)), lambda end: F.filter(a, lambda h: h <= end))
    return let(
        inside, lambda s: F.when(F.size(s) == 0, F.when(F.size(a) == 0, 1.0).otherwise(0.0)).otherwise(
            F.size(F.array_intersect(s, b)) / F.size(s)
        )
    )


def shingle_count(a: Column, k: int = HASHES) -> Column:
    """Number of distinct shingles: exact below ``k``, else estimated from how dense the hashes lie."""
    reach = (F.element_at(a, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def merge_sketches(rows: DataFrame, by: list[str], sketch_col: str, k: int = HASHES) -> DataFrame:
    """One row per group with the sketch of all its texts together.

    Equal hashes of a group meet first, and each task then passes on only its ``k``
    smallest, so a group may hold most rows.
    """
    hashes = rows.select(*by, F.explode_outer(sketch_col).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.asc_nulls_last("_hash")))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= k)
    return smallest.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col))


def _range_of(key: Column, starts: list[int]) -> Column:
    """Position of the last of the ascending ``starts`` that is not above ``key``, by halving steps."""
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(F.lit(starts), at + step) <= key, at + step).otherwise(at),
    )


def with_next(rows: DataFrame, ranges: int) -> DataFrame:
    """``rows`` (id, text and more) with a struct ``next`` of the columns of the row with the next larger id.

    The last row is followed by the first.  Rows with equal ids follow each other in
    order of their texts, and rows without id come last.  Ids are cut into about
    ``ranges`` equally full ranges, and each range also gets the first row of the one
    that follows, so no task has to order more than its range.
    """
    key = F.coalesce("id", F.lit((1 << 63) - 1))
    cuts = [i / ranges for i in range(1, ranges)] or [0.5]
    rough = rows.agg(F.percentile_approx(key, cuts, 20 * ranges)).first()[0] or []
    # The cuts may be rounded; the smallest id in each range is exact.
    found = rows.groupBy(_range_of(key, [-(1 << 63), *sorted(set(rough))])).agg(F.min(key)).collect()
    starts = sorted(start for _, start in found) or [0]
    placed = rows.select("*", _range_of(key, starts).alias("_range"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("guest"))
    is_start = key == F.get(F.lit(starts), F.col("_range"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", key, "text")
    return (
        placed.withColumn("_at", F.explode(F.when(is_start, F.array(own, before)).otherwise(F.array(own))))
        .withColumn("next", F.lead(F.struct(*rows.columns)).over(order))
        .where(~F.col("_at.guest"))
        .drop("_at", "_range")
    )


def as_text(a: Column) -> Column:
    """A sketch as one string of hexadecimal digits, sixteen for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def edited_document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with the next document and with a text that ends like that one.

    The edited text has the last quarter of its characters replaced by the beginning of
    the next document.
    """
    docs = read_documents(spark, data_dir).select(
        F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut))
    return (
        with_next(docs.withColumn("sketch", sketch(F.col("text"))), ranges)
        .select("id", "sketch", F.col("next.sketch").alias("next_sketch"), n.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            F.col("id").alias("doc_id"),
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
            shingle_count(F.col("sketch")).alias("n_shingles"),
        )
    )
