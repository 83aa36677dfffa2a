"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline
from pyspark.sql import functions as F

from repolens.llm import mixing


def test_order_of_the_mix_outlasts_storing(spark, monkeypatch, scratch):
    # Made-up documents; only the last two stages run.
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 5 == 0, "a").otherwise("b").alias("source"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    got = corpus_pipeline.run(spark, scratch).collect()
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in mixing.mixed(docs).collect()]
    assert len({r["mix_place"] for r in got}) == 4000 and all(r["token_ids"] for r in got)
