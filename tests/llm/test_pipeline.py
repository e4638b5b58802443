"""The corpus pipeline stage by stage over a table with repeated rows and NULLs."""

from pyspark.sql import functions as F

import corpus_pipeline
from terrapipe.llm.common import read_documents, stage


def test_stages_keep_the_document_columns(spark, odd):
    docs = read_documents(spark, odd)
    columns, sizes = docs.columns, [docs.count()]
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, odd), "stage")
        sizes.append(docs.count())
        if name != "pack":
            assert docs.columns == columns
        if name == "near duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count()
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[-1] > 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_leave_other_columns_alone_and_take_odd_tables(spark, odd):
    docs = read_documents(spark, odd)
    long = [(-1, "some words and more of them " * 40_000, "en", "web", 0), (-2, "", None, None, 0), (-3, None, "en", "web", None)]
    docs = docs.unionByName(spark.createDataFrame(long, docs.schema))
    taken = ["_row", "_copies", "_copy", "row", "doc", "copies", "id", "print", "quality", "sources", "features"]
    extra = [F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in taken]
    docs = stage(docs.select("*", *extra), "stage")
    wrong = " OR ".join(f"NOT {name} <=> concat('{name}', doc_id)" for name in taken)
    for name, apply in corpus_pipeline.STAGES[:-1]:
        assert apply(spark, docs.where("false"), odd).count() == 0
        docs = stage(apply(spark, docs, odd), "stage")
        assert docs.columns[-len(taken):] == taken and docs.where(wrong).count() == 0 < docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs.where("false"), odd).count() == 0
