"""Each text operator applied to the whole of its table.

Every job takes the session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnlens.llm import (
    alignment, divergence, exact_copies, leaks, mixing, packing, personal_data, quality, repeated_lines, simhash,
    token_counts, web_archive,
)
from churnlens.llm.common import read_table
from churnlens.sources.workspace import scratch_path

TOKEN_LIMIT = 1024


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Cut all documents into training sequences, in buckets with the least padding and batches of a token budget.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return packing.packed_tokens(read_table(spark, folder, "documents"), tokenizer_file or token_counts.default_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that contain benchmark items, so that they can be kept out of training."""
    return leaks.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def held_out() -> Column:
    """A third of the documents, chosen by a checksum of doc_id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents by a ranking learned from the labels that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    scores = quality.score_documents(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles in the shared work folder and list the records read back from them."""
    pages = read_table(spark, folder, "pages")
    index = web_archive.write_archive(pages, scratch_path(spark, "web-archive"))
    kind = pages.schema["page_id"].dataType
    return web_archive.read_archive(index).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Count the tokens of all documents and mark those over the context limit.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or token_counts.default_tokenizer()
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Name the group of near duplicates of every document, by fingerprints of four-word shingles."""
    return simhash.similar_groups(read_table(spark, folder, "documents"), shingle_words=4, distance=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List where the documents hold personal data."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Name the copy that stays of every document."""
    return exact_copies.copy_groups(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document has, and give a digest of what each document keeps."""
    docs = read_table(spark, folder, "documents")
    kept = repeated_lines.rewritten(docs, repeated_lines.LineIndex.of(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents with the weights 1, 2 and 3 in turn, and list how many words of each document are taken."""
    mix = mixing.mixed(read_table(spark, folder, "documents"), lambda place: place % 3 + 1)
    return mix.select("doc_id", "size", "source_size", "target", mixing.words_taken(F.col("spans")).alias("taken"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the word use of each source with the other sources and with the whole of its language."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in all documents and compare the links with those of the corpus.

    ``tokenizers`` is the folder of byte_bpe_50k.json and piece_bpe_32k.model and defaults to TOKENIZER_DIR.
    """
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.aligned_tokens(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
