"""Mix sources by weight, in blocks of equally many words.

A source's documents stand in a seeded order and are cut into blocks of the same number of
words. Sainte-Lague's method hands out the blocks of the mix one by one: the next one goes to the source
with the highest quotient weight / (2 * blocks so far + 1). The blocks of a source divide evenly among
its shards, and in each shard a seeded rule picks which blocks are taken once more than the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.common import stored
from churnlens.llm.packing import count_words
from churnlens.operators.ranking import global_cumulative_sum, global_row_number

#: Words of a block, and blocks of a shard.
BLOCK, SHARD = 32, 1024
_WIDE = "decimal(38,0)"


def _div(a: Column, b: Column | int) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def source_targets(sources: DataFrame, most: int) -> DataFrame:
    """Share the words of all sources out by weight, but at most ``most`` times its own to each source.

    ``sources`` has the columns size and weight and is stored. What a source can't take is shared
    out among the others by weight until none is above its limit. Adds ``full`` (the
    source is at its limit) and ``target``.
    """
    size, weight = F.col("size").cast(_WIDE), F.col("weight").cast(_WIDE)
    words, weights = sources.agg(F.sum(size), F.sum(weight)).first()
    left, over, count = words, weights, -1
    while True:  # in each pass more sources are full, so there are at most as many passes as sources; mostly a few
        full = size * most * F.lit(over).cast(_WIDE) <= weight * F.lit(left).cast(_WIDE)
        found = sources.where(full).agg(F.count("*"), F.sum(size), F.sum(weight)).first()
        if found[0] == count or not words:
            break
        count, left, over = found[0], words - most * (found[1] or 0), weights - (found[2] or 0)
    share = weight.cast("double") * float(left or 0) / float(over or 1)
    return sources.withColumn("full", full).withColumn("target", F.when(full, (size * most).cast("double")).otherwise(share))


def source_quotas(targets: DataFrame, most: int) -> DataFrame:
    """Add ``quota``: how many blocks each source gives to the mix, by Sainte-Lague's method.

    Full sources give each block ``most`` times. All quotients above a bound that surely isn't too low
    are granted at once; the few blocks that are left go to the highest remaining quotients.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    open_, rows = targets.where("NOT full AND size > 0"), F.count("*")
    words, weights, parties = open_.agg(F.sum("target"), F.sum("weight"), rows).first()
    seats = round((words or 0) / BLOCK)
    granted = lambda total: F.floor(F.col("weight") * max(total, 0.0) / (weights or 1) + 0.5).cast("long")
    base = granted(seats - parties / 2) if seats > parties / 2 else F.lit(0).cast("long")
    begun = stored(open_.withColumn("base", base).withColumn("offered", granted(seats + parties / 2)))
    rest = seats - (begun.agg(F.sum("base")).first()[0] or 0)
    offers = begun.where("offered > base").select("place", "weight", F.explode(F.sequence("base", F.col("offered") - 1)).alias("seat"))
    quotient = -F.col("weight") / (2 * F.col("seat") + 1)
    taken = global_row_number(offers.withColumn("quotient", quotient), ["quotient", "place", "seat"]).where(F.col("row_number") <= rest)
    more = taken.groupBy("place").agg(F.count("*").alias("more"))
    quota = F.least(F.col("base") + F.coalesce(F.col("more"), F.lit(0)), most * blocks)
    apart = begun.join(more, "place", "left").select("place", quota.alias("apart"))
    full = F.when(F.col("full"), most * blocks).otherwise(F.lit(0))
    return targets.join(apart, "place", "left").withColumn("quota", F.coalesce("apart", full).cast("long")).drop("apart")


def _times(block: Column, blocks: Column, quota: Column, seed: int, place: Column) -> Column:
    """How often the mix takes a block. Each shard has a whole quota, dealt out over its blocks from a seeded start."""
    shard = _div(block, SHARD)
    start = shard * SHARD
    length = F.least(F.lit(SHARD), blocks - start)
    before = lambda at: _div(at.cast(_WIDE) * quota, blocks)
    own = before(start + length) - before(start)
    turned = block - start + F.pmod(F.xxhash64(F.lit(seed), place, shard), length)
    return _div(own, length) + (F.pmod(turned * F.pmod(own, length), length) < F.pmod(own, length)).cast("long")


def mixed(docs: DataFrame, weight: Callable[[Column], Column], most: int = 3, seed: int = 7) -> DataFrame:
    """Say which words of each document a mix by source takes, and how often.

    ``weight`` gives a source's weight, a whole number above 0, from its place among the sources (from 0, by code
    point, null last). The mix has as many words as all documents, and takes none more than ``most`` times. Returns doc_id, size
    (words), source_size and target (of its source) and spans: from which word to before which, and how
    often. The spans follow from seed, source, doc_id and text, not from how the table is stored. Null and
    blank texts have no spans; repeated rows and rows without doc_id count as documents of their own.
    """
    sized = stored(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.col("text").cast("string")).alias("draw"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("missing", F.col("source").isNull()).fillna("", ["source"]))
    sums = sized.groupBy("missing", "source").agg(F.sum("size").alias("size"))
    placed = global_row_number(sums, ["missing", "source"]).withColumn("place", F.col("row_number") - 1).drop("row_number")
    sources = stored(source_quotas(source_targets(stored(placed.withColumn("weight", weight(F.col("place")))), most), most))

    known = sources.select("missing", "source", "place", F.col("size").alias("source_size"), "target", "quota")
    ordered = global_cumulative_sum(sized.join(known, ["missing", "source"]), ["place", "draw", "size", "row"], "size", "start")
    begins = global_cumulative_sum(sources.select("place", "size"), ["place"], "size", "source_start").drop("size")
    first = F.col("start") - F.col("source_start")
    blocks = F.ceil(F.col("source_size") / BLOCK)

    def span(block: Column) -> Column:
        edge = lambda at: F.least(F.greatest(at - F.col("first"), F.lit(0)), F.col("size"))
        return F.struct(
            edge(block * BLOCK).alias("from_word"), edge((block + 1) * BLOCK).alias("to_word"),
            _times(block, blocks, F.col("quota"), seed, F.col("place")).alias("times"),
        )

    touched = F.sequence(_div(F.col("first"), BLOCK), _div(F.col("first") + F.col("size") - 1, BLOCK))
    spans = F.when(F.col("size") > 0, F.filter(F.transform(touched, span), lambda s: s["times"] > 0))
    none = F.array().cast("array<struct<from_word:bigint,to_word:bigint,times:bigint>>")
    return ordered.join(begins, "place").withColumn("first", first).select(
        "doc_id", "size", "source_size", "target", F.coalesce(spans, none).alias("spans")
    )


def words_taken(spans: Column) -> Column:
    """The words of all spans of a document, repeats counted."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + (s["to_word"] - s["from_word"]) * s["times"])
