from pyspark.sql import functions as F

from terrapipe.operators.quality import repeats_among_unique


def test_repeats_among_unique_values(spark):
    values = spark.range(1000).selectExpr("CASE WHEN id < 3 THEN 'a' WHEN id > 5 THEN string(id) END AS v")
    assert [tuple(r) for r in repeats_among_unique(values, F.col("v")).collect()] == [("a", 3)]
