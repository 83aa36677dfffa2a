"""From raw documents to a mixed, encoded training corpus, in five stages.

Every stage takes the documents that the one before it wrote, and its result is
written to the shared folder, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import bpe, crf, line_templates, mixing, simhash
from repolens.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without words, or in no language for the most part."""
    return crf.keep_identified(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of the texts whose templates recur across documents."""
    cut = line_templates.drop_recurring_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast(
        "long")).otherwise(F.col("n_chars"))).drop("dropped_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of the mix, with their place in it.

    Files are not read back in the order of their rows, so later stages keep mix_place.
    """
    return mixing.mixed(docs, place_col="mix_place")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    return docs.withColumn("token_ids", bpe.encode_column("text", bpe.default_tokenizer()))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, in the order of the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs.orderBy("mix_place")
