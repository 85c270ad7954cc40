"""The corpus pipeline on the smallest tables and on an empty one."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_document_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").cache()
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 3
    pieces = corpus_pipeline.packed(spark, docs, sf_small)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_empty_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    assert all(stage(spark, docs, sf_small).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_rows_without_an_id_of_their_own(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("row_key", F.lit("clash"))
    good = corpus_pipeline.good_quality(spark, docs, sf_small).orderBy("doc_id").limit(20).cache()
    # Junk made up for the test, without an id and under the ids of good documents.
    junk = good.withColumn("text", F.concat(F.lit("$$ ## "), F.col("doc_id").cast("string")))
    no_id = F.lit(None).cast("long")
    rows = good.unionByName(junk).unionByName(junk.withColumn("doc_id", no_id)).unionByName(good.withColumn("doc_id", no_id))
    found = corpus_pipeline.good_quality(spark, rows, sf_small).cache()
    assert found.columns == docs.columns and {r.row_key for r in found.collect()} == {"clash"}
    kept = found.select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in good.collect()}
    assert sorted(kept, key=str) == sorted([(i, text) for i, text in texts.items()] + [(None, text) for text in texts.values()], key=str)

    once = {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, good, sf_small).collect()}
    doubled = good.unionByName(good).unionByName(good.withColumn("doc_id", no_id))
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, doubled, sf_small).collect()) == sorted(once)
