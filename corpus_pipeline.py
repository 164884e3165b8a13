"""Prepare a training corpus: documents in, packed training sequences out.

Each stage works on all documents that the stage before has kept. Between stages the documents
are written as Parquet and read again, so that a lost executor never repeats an earlier stage. A
stage's table is deleted once the next one is written, so at most two copies of the corpus exist.
The first stage's table gives every row a key of its own, by which the later stages drop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import exact_copies, leaks, packing, quality, simhash
from churnlens.llm.common import read_table, with_keys
from churnlens.llm.token_counts import default_tokenizer
from churnlens.sources.workspace import remove_scratch, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality and give a key to each row that stays."""
    return with_keys(quality.drop_poor(docs, read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return simhash.drop_similar(docs, shingle_words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return leaks.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents, cut them into sequences of tokens and form batches."""
    return packing.training_sequences(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs, last = read_table(spark, folder, "documents"), None
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        if last is not None:
            remove_scratch(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
