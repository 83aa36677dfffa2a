"""The operators over whole corpus folders.

Every function takes ``(spark, folder)``, where the folder holds the Parquet
tables documents, embeddings, pages and labels, and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, crf, exact_dedup, line_templates, mixing, one_bit_search, quality_rules
from . import simhash, token_alignment, token_shards, warc
from .files import new_folder
from .tables import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth embedding."""
    index = stored(one_bit_search.build_index(_table(spark, folder, "embeddings"),
                                              "vec_id", "embedding"), "one-bit-index")
    return one_bit_search.search(index, index.where("id % 50 = 0"), 5)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources, by the root of their sizes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source")
    return mixing.schedule(docs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = crf.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", crf.language_column("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.switches")


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"),
                                 _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "failed_rules")


def token_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, and look every one up in them."""
    shards = new_folder(spark, "token-shards")
    manifest = token_shards.write_shards(_table(spark, folder, "documents"), shards,
                                         bpe.default_tokenizer())
    return token_shards.read_documents(manifest, shards)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines whose templates recur across documents."""
    return line_templates.drop_recurring_lines(
        _table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and read their records back."""
    archives = new_folder(spark, "warc")
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    tokenizer = bpe.default_tokenizer()
    ids = _table(spark, folder, "documents").select(
        "doc_id", bpe.encode_column("text", tokenizer).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column("ids", tokenizer), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which row of it stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their ids are."""
    pieces = token_alignment.default_pieces()
    aligned = token_alignment.aligned_documents(_table(spark, folder, "documents"),
                                                bpe.default_tokenizer(), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    found = token_alignment.with_link_counts(aligned, token_alignment.vocabulary_size(pieces))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256")
