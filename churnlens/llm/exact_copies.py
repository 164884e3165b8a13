"""Exact duplicate documents by deterministic block naming.

A text is cut into fixed-size byte blocks. The distinct blocks are sorted and numbered, so
that two blocks have the same integer name exactly when they are equal. Then adjacent names
are paired and the distinct pairs are numbered in the same way, again and again, until one
name is left for the whole text. Texts of the same number of halvings are equal exactly when
their last names are equal: no two texts can be mistaken for each other by a hash.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.common import ROW_KEY, fold_ascii, keyed, stored, without

BLOCK_BYTES = 8192


def _address(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Give each row of a table of distinct values its own integer, in sorted order within each partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(blocks: DataFrame, address=_address) -> DataFrame:
    """Replace each block by the integer name of its content.

    Only distinct blocks are shuffled in full. A row finds its block's name by a 128-bit
    address; the names table shows whether two different blocks share an address, and then
    all addresses are drawn anew, so the names stay free of collisions.
    """
    for seed in count():
        distinct = blocks.select("block").distinct()
        names = stored(_numbered(distinct, "block").select(address(F.col("block"), seed).alias("at"), "name"))
        if names.groupBy("at").count().where("count > 1").isEmpty():
            return blocks.withColumn("at", address(F.col("block"), seed)).drop("block").join(names, "at").drop("at")


def copy_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns a row per document: doc_id, keep_id (the largest doc_id of the group), group_size,
    kept and text_sha256. Null counts as the empty text. Rows that repeat both doc_id and text
    are one document. Rows without doc_id are grouped too; a group of such rows alone has a
    null keep_id and keeps them. Other columns of ``docs`` are not read.
    """
    text = docs.select("doc_id", fold_ascii(F.col("text")).alias("text"))
    data = F.col("text").cast("binary")
    cut = text.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        data.alias("data"),
        F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("long").alias("blocks"),
    )
    blocks = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("pos")).select(
        "doc_id", "text_sha256", "blocks", "pos",
        F.substring("data", (F.col("pos") * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("block"),
    )
    key = ["doc_id", "text_sha256"]
    rows = stored(_named_blocks(blocks).distinct())
    whole = rows.where("blocks = 1").select(*key, F.lit(0).alias("level"), "name")
    rows = rows.where("blocks > 1")
    for level in count(1):
        if rows.isEmpty():
            break
        half = F.floor(F.col("pos") / 2)
        pairs = rows.groupBy(*key, F.ceil(F.col("blocks") / 2).alias("blocks"), half.alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = stored(pairs)
        names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"))
        named = stored(pairs.join(names, ["left", "right"]).drop("left", "right"))
        whole = whole.unionByName(named.where("blocks = 1").select(*key, F.lit(level).alias("level"), "name"))
        rows = named.where("blocks > 1")
    # Stored, so that the join reads both sides by a plain shuffle, of which Spark can split the part of a large group.
    groups = stored(whole.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return whole.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, one with the largest doc_id, with all its columns.

    A row without doc_id is kept only if no row of its group has one.
    """
    rows = keyed(docs)
    groups = copy_groups(rows.select(F.struct("doc_id", ROW_KEY).alias("doc_id"), "text"))
    return without(rows, groups.where(~F.col("kept")).select(f"doc_id.{ROW_KEY}")).select(docs.columns)
