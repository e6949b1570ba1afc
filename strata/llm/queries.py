"""Runnable jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import (
    decontamination, html_text, mixing, pieces, quality, simhash, substrings, token_files, toxicity, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken per document when all sources are mixed to weights 3, 1, 2 at 150% of all words."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size"), F.xxhash64("text").alias("text_hash"))
    documents, served = mixing.fair_mix(docs, tie=("doc_id", "text_hash"))
    taken = served.groupBy("__row").agg(F.sum("size").alias("taken"))
    return documents.join(taken, "__row", "left").select(
        "doc_id", "size", F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judged(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


# The id that ends a document; the vocabulary has no end-of-document token of its own.
END_ID = 1


def token_dataset(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write documents as binary token files and read every document back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    index, folder = token_files.write_token_files(docs, path, END_ID)
    return token_files.read_token_files(index, folder).withColumnRenamed("key", "doc_id")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in the binary token files."""
    return token_dataset(_table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again; length and digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    encoded = _table(spark, folder, "documents").select("doc_id", pieces.encoded("text", path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decoded("ids", path), 256).alias("decoded_sha256"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    pages = _table(spark, folder, "pages").select(
        "page_id", "url", "html", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    records = warc.read_archive(*warc.write_archive(pages, tie=("file", "row")))
    return records.select(
        F.col("key").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a 13-word passage of the benchmark, and the verdict."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def _held_out(key: str = "doc_id"):
    """A fixed quarter of all documents, whose labels are never learned."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    return toxicity.fit(docs, labels.where(~_held_out()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with a held-out quarter to judge it by."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return toxicity.score(docs.select("doc_id", "lang", "text"), model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because 35 of them in a row occur elsewhere too."""
    return substrings.drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
