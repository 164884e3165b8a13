"""Near-duplicate documents by SimHash fingerprints and the general pigeonhole principle.

The 64 fingerprint bits are grouped into parts, correlated bits together. If two fingerprints
differ in at most d bits and the parts have thresholds that sum to d - parts + 1, then in at
least one part they differ in no more than its threshold. Dynamic programming allots the
thresholds so that the estimated work is least; a threshold of -1 leaves a part out. Each
fingerprint is then filed in every part under all values within the threshold, and only
fingerprints filed together are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.common import ROW_KEY, keyed, stored, without
from churnlens.llm.components import component_roots

BITS = 64
SEED = 42
#: Fingerprints that one task compares at once; larger groups are compared tile by tile.
TILE = 20_000
#: What filing and shuffling one row costs, in comparisons of two fingerprints.
ROW_COST = 200
_SPACE = re.compile(rb"[\t-\r ]")
_BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _word_runs(text: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in runs of about ``size`` bytes; each run repeats the last words of the one before."""
    start, tail = 0, []
    while True:
        end = len(text)
        if end - start > size:
            gap = _SPACE.search(text, start + size)
            end = gap.end() if gap else end
        words = tail + text[start:end].split()
        yield words
        if end == len(text):
            return
        start, tail = end, words[len(words) - overlap:] if len(words) > overlap else words


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in more than half of the XXH64 hashes of the word shingles.

    A-Z are lower-cased first. A text of fewer words is one shingle; one without words gives 0.
    """
    total, ones, words = 0, np.zeros((8, 8), np.int64), []

    def add(shingles: list[bytes]) -> int:
        digest = xxhash.xxh64_digest
        hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[i] += np.bincount(hashes[:, i], minlength=256) @ _BIT_TABLE
        return len(hashes)

    for words in _word_runs(text.lower(), shingle_words - 1):
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = [0, *ends[: len(words) - shingle_words].tolist()]
            total += add([joined[a:b] for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())])
    if words and not total:
        total = add([b" ".join(words)])
    return int.from_bytes(np.packbits((2 * ones > total).ravel()).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, print) for every row; the fingerprint as a signed 64-bit integer. Null counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", data.alias("text")).mapInArrow(each, f"doc_id {kind}, print bigint")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are both set, over all fingerprints; the diagonal counts single bits."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            rows = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).astype(">i8")
            bits = np.unpackbits(rows.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
        cells = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(both.ravel())], ["cell", "n"])

    cells = prints.select("print").mapInArrow(each, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for row in cells.collect():
        out[row["cell"]] = row["n"]
    return out.reshape(BITS, BITS)


def grouped_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each bit beside those it is most correlated with."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, out = list(range(BITS)), []
    for i in range(parts):
        group = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(group[0])
        while len(group) < (BITS - i - 1) // parts + 1:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def _within(share: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... most of the bits that are set with these shares."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for p in 2 * share * (1 - share):
        chance = chance * (1 - p) + np.concatenate(([0], chance[:-1])) * p
    return np.cumsum(chance)


def allotted(both: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Choose the parts and their thresholds with the least estimated work: rows filed and pairs compared."""
    total = max(total, 1)
    share, best = np.diag(both) / total, (float("inf"), [])
    for parts in range(1, distance + 2):
        groups, plans = grouped_bits(both, total, parts), {0: (0.0, [])}
        for group in groups:
            near, step = _within(share[group], distance), {}
            for spent, (cost, chosen) in plans.items():
                for threshold in range(-1, distance + 1):
                    more = 0.0
                    if threshold >= 0:
                        more = total * sum(comb(len(group), i) for i in range(threshold + 1)) * ROW_COST
                        more += total * total * near[threshold]
                    if cost + more < step.get(spent + threshold, (float("inf"),))[0]:
                        step[spent + threshold] = (cost + more, [*chosen, threshold])
            plans = step
        cost, chosen = plans[distance - parts + 1]
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _filed(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """File each fingerprint in every part under its own bits and under all bits within the threshold."""
    places = [
        F.struct(F.lit(i).alias("part"), F.lit(_signed(bits)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
        for i, (bits, threshold) in enumerate(parts)
        for size in range(threshold + 1)
        for flip in combinations(bits, size)
    ]
    place: Column = F.col("place")
    return prints.select("print", F.explode(F.array(*places)).alias("place")).select(
        "print",
        place["part"].alias("part"),
        F.col("print").bitwiseAND(place["mask"]).bitwiseXOR(place["flip"]).alias("value"),
        (place["flip"] == 0).alias("own"),
    )


def _tiled(filed: DataFrame, tile: int) -> DataFrame:
    """Cut large groups into tiles and put every pair of tiles together, so that no task holds more than two."""
    large = filed.groupBy("part", "value").count().where(F.col("count") > tile)
    tiles = F.coalesce(F.ceil(F.col("count") / tile), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    return (
        filed.join(large, ["part", "value"], "left")
        .withColumn("tiles", tiles)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("part", "value", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "print", "own")
    )


def near_links(prints: np.ndarray, own: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Link unsigned fingerprints of one group within ``distance`` bits, each cluster to its least member.

    Pairs of which neither is filed under its own bits meet in another group and are skipped.
    A fingerprint leaves the search once it is reached, so a dense cluster costs one comparison
    for each member and not one for each pair, and gives one link for each member.
    """
    if len(prints) <= 256 and np.count_nonzero(np.bitwise_count(prints[:, None] ^ prints) <= distance) == len(prints):
        return []
    home, away, links = prints[own], prints[~own], []
    while len(home):
        cluster, front, home = [], [(home[0], True)], home[1:]
        while front:
            value, filed = front.pop()
            cluster.append(value)
            near = np.bitwise_count(home ^ value) <= distance
            if near.any():
                front += [(x, True) for x in home[near]]
                home = home[~near]
            if filed and len(away):
                near = np.bitwise_count(away ^ value) <= distance
                if near.any():
                    front += [(x, False) for x in away[near]]
                    away = away[~near]
        if len(cluster) > 1:
            least = min(cluster)
            links += [(x, least) for x in cluster if x != least]
    return links


def _compared(tiles: DataFrame, distance: int) -> DataFrame:
    group = ["part", "value", "low", "high"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(prints: np.ndarray, own: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            ends = np.append(starts[1:], len(prints))
            found = []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                found += near_links(prints[a:b], own[a:b], distance)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        keys, prints, own = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate((keys, np.stack([c.astype(np.int64) for c in columns[:4]], axis=1)))
            prints, own = np.concatenate((prints, columns[4].view(np.uint64))), np.concatenate((own, columns[5]))
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))[: len(keys)]
            if len(starts) > 1:  # the last group may go on in the next batch
                cut = starts[-1]
                yield linked(prints[:cut], own[:cut], starts[:-1])
                keys, prints, own = keys[cut:], prints[cut:], own[cut:]
        yield linked(prints, own, np.zeros(min(1, len(keys)), np.int64))

    dealt = tiles.repartition(*group).sortWithinPartitions(*group)
    return dealt.select(*group, "print", "own").mapInArrow(each, "a bigint, b bigint")


def similar_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4, tile: int = TILE) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``distance`` bits and name the linked groups.

    Returns a row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that can be reached over links, a document's own
    included. Null counts as the empty text; texts without words have fingerprint zero and are
    linked like any other. Rows without doc_id are linked but never name a group, so a group
    of such rows alone has a null component_id. Other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    both, total = bit_counts(distinct), distinct.count()
    filed = _filed(distinct.select("print"), allotted(both, total, distance))
    roots = component_roots(_compared(_tiled(filed, tile), distance))
    rooted = distinct.join(roots.withColumnsRenamed({"a": "print", "b": "root"}), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    # Stored, so that the join reads both sides by a plain shuffle, of which Spark can split the part of a large group.
    names = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    named = rooted.join(names, "root")
    return prints.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_similar(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest doc_id, with all its columns.

    A row without doc_id is kept only if no row of its group has one.
    """
    rows = keyed(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    groups = similar_groups(rows.select(place.alias("doc_id"), "text"), shingle_words, distance)
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return without(rows, dropped.select(f"doc_id.{ROW_KEY}")).select(docs.columns)
