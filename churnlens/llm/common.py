"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnlens.sources.workspace import checkpoint_root

#: The column with the key of a row, by which rows are dropped: doc_id may be missing or repeated.
ROW_KEY = "_row_key"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty. ``lower`` does the same to text without other letters, and faster."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def with_keys(docs: DataFrame) -> DataFrame:
    """Give every row a key of its own. The keys last once the table is written; before that, each use may draw others."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with lasting keys; a table without keys is stored with new ones."""
    return docs if ROW_KEY in docs.columns else stored(with_keys(docs))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a keyed table whose keys are not in ``dropped``."""
    return rows.join(dropped.select(ROW_KEY), ROW_KEY, "left_anti")
