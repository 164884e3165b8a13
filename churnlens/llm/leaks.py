"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

An item of q distinct word shingles is contained in a document if the document holds at least
``need`` of them. Of any q - need + 1 shingles of the item, such a document then holds one or
more. Each item is therefore sketched by its q - need + 1 smallest shingle hashes, and items
are partitioned by size, as the sketch and the least size of a matching document depend on it.
A document that holds no sketched hash is clean; the others are compared with the items they
met, shingle by shingle. A short item is so found in a document of any length, without fail.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from math import ceil
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.common import ROW_KEY, keyed, stored, without

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Items searched for in one pass over the documents; more items take more passes.
PASS_ITEMS = 50_000
_CHUNK = 1 << 16
_SPACES = re.compile(rb"  +")
#: ASCII letters and digits count as words, capitals as small letters; other bytes stay, as their case and signs are folded before.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c < 91 else c if c >= 128 or 97 <= c < 123 or 48 <= c < 58 else 32 for c in range(256)
)
_FILTER_BITS = 20


def _folded(text: bytes) -> bytes:
    """Fold the case of all letters by Unicode's full rules, and make a space of every punctuation mark, symbol and space outside ASCII."""
    folded = text.decode("utf-8", "surrogateescape").casefold()
    for sign in set(folded):
        if sign > "\x7f" and (category(sign)[0] in "PSZ" or category(sign) == "Cc"):
            folded = folded.replace(sign, " ")
    return folded.encode("utf-8", "surrogateescape")


def plain_words(text: bytes) -> bytes:
    """The words of a text without their case, with one space before, between and after them."""
    if not text.isascii():
        text = _folded(text)
    return _SPACES.sub(b" ", b" " + text.translate(_WORD_BYTES) + b" ")


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return letters, np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingle_hashes(plain: bytes, words: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``words`` words, in parts of bounded size; equal runs have equal hashes anywhere."""
    data = np.frombuffer(plain, np.uint8)
    gaps = np.flatnonzero(data == 32)
    for first in range(0, len(gaps) - words, _CHUNK):
        part = gaps[first : first + _CHUNK + words]
        low, high = part[0], part[-1]
        letters, up, down = _powers(1 << max(16, int(high - low).bit_length()))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters[data[low:high]] * up[: high - low], dtype=np.uint64)))
        starts, ends = part[:-words] + 1 - low, part[words:] - low
        mixed = (sums[ends] - sums[starts]) * down[starts]
        mixed ^= mixed >> np.uint64(32)
        yield mixed * np.uint64(0xD6E8FEB86659FD93)


class ItemSketches:
    """The sketches of a bounded number of items, to be looked up from every document."""

    def __init__(self, items: list[tuple[object, bytes]], shingle_words: int, similarity: float) -> None:
        self.items: list[tuple[object, list[bytes], int]] = []
        places: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = plain_words(text).split()
            if not words:
                continue
            width = min(shingle_words, len(words))
            shingles = sorted({b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)})
            need = ceil(similarity * len(shingles) - 1e-9)
            hashes = sorted(int(next(shingle_hashes(b" " + s + b" ", width))[0]) for s in shingles)
            for h in hashes[: len(shingles) - need + 1]:
                places[width, len(shingles).bit_length()][h].append(len(self.items))
            self.items.append((item_id, shingles, need))
        #: By shingle width and size class: sorted hashes, the items of each, a filter on leading bits.
        self.classes = []
        for (width, size), found in sorted(places.items()):
            hashes = np.array(sorted(found), np.uint64)
            filled = np.zeros(1 << _FILTER_BITS, bool)
            filled[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            least = ceil(similarity * (1 << (size - 1)) - 1e-9)
            self.classes.append((width, least, hashes, [found[int(h)] for h in hashes], filled))

    def search(self, text: bytes) -> list[tuple[object, int, int]]:
        """Items contained in a text: item id, shingles found, shingles of the item."""
        plain, met = plain_words(text), set()
        n_words = plain.count(b" ") - 1
        for width in {c[0] for c in self.classes}:
            classes = [c for c in self.classes if c[0] == width and n_words - width + 1 >= c[1]]
            for mixed in shingle_hashes(plain, width) if classes else ():
                lead = mixed >> np.uint64(64 - _FILTER_BITS)
                for _, _, hashes, items, filled in classes:
                    maybe = mixed[filled[lead]]
                    if len(maybe):
                        at = np.minimum(np.searchsorted(hashes, maybe), len(hashes) - 1)
                        for i in set(at[hashes[at] == maybe].tolist()):
                            met.update(items[i])
        out = []
        for i in sorted(met):
            item_id, shingles, need = self.items[i]
            n = sum(b" " + s + b" " in plain for s in shingles)
            if n >= need:
                out.append((item_id, n, len(shingles)))
        return out


def contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
    pass_items: int = PASS_ITEMS,
) -> DataFrame:
    """Find the benchmark items of which a document holds at least ``similarity`` of the word shingles.

    Returns doc_id, item_id, shared and shingles (how many of the item's distinct shingles the
    document holds, and how many there are) and containment, their quotient. Case, punctuation,
    symbols and white space of any script don't count. An item of fewer words is one shingle; an item or text that is
    null or has no words matches nothing. Items are sent to the tasks ``pass_items`` at a time.
    """
    id_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_kind}, item_id {item_kind}, shared int, shingles int"
    sc = docs.sparkSession.sparkContext
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    rows, passes = benchmark.select("item_id", text).toLocalIterator(), []
    while items := [(row["item_id"], bytes(row["text"])) for row in islice(rows, pass_items)]:
        shared = sc.broadcast(ItemSketches(items, shingle_words, similarity))

        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *x) for i, t in enumerate(batch.column(1)) for x in shared.value.search(t.as_py())]
                ids = batch.column(0).take(pa.array([x[0] for x in found], pa.int64()))
                kinds = (pa.array([x[1] for x in found]) if found else pa.array([], pa.int64()),)
                counts = [pa.array([x[i] for x in found], pa.int32()) for i in (2, 3)]
                if found:
                    yield pa.RecordBatch.from_arrays([ids, *kinds, *counts], ["doc_id", "item_id", "shared", "shingles"])

        passes.append(docs.select("doc_id", text).mapInArrow(each, schema))
    if not passes:
        return docs.sparkSession.createDataFrame([], schema + ", containment double")
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found.withColumn("containment", F.col("shared") / F.col("shingles"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows whose texts contain no benchmark item, with all their columns."""
    rows = keyed(docs)
    found = contained_items(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), benchmark)
    return without(rows, stored(found.select(F.col("doc_id").alias(ROW_KEY)).distinct())).select(docs.columns)
