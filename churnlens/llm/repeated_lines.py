"""Reversible deduplication of lines across documents.

The references say which document has which line; from them follow how many rows have a line and
which document is the first. Lines of two or more documents are shared: they stay in the first
document and leave all others. Cuckoo filters, one for each shard of line keys, hold the shared
lines, so that most references need no lookup in the table of shared lines.

The index is incremental. Adding or deleting documents looks up only the lines that these documents
have, and rewrites only their counts and the filters of their shards: a filter takes in a line that
became shared and forgets one that only a single document is left with, which gets it back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.common import stored
from churnlens.llm.cuckoo import CuckooFilter

#: Lines whose key has fewer code points are never dropped.
LEAST_LENGTH = 10
#: Shared lines for each shard of the filters when an index is built.
SHARD_LINES = 100_000
#: Filters of up to this size together are sent to every task; larger ones meet the references of their shard in a shuffle.
FILTER_BYTES = 64 << 20
#: References that a task tests against one filter in that shuffle; a shard with more is split, and its filter copied.
PART_REFERENCES = 1_000_000
_WHITE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """SHA-256 of a line without white space at its ends and with A-Z in lower case; None if it is too short to drop."""
    line = line.strip(_WHITE)
    if len(line) < 4 * LEAST_LENGTH and len(line.decode("utf-8", "replace")) < LEAST_LENGTH:
        return None
    return hashlib.sha256(line.lower()).digest()


def _number(key: bytes) -> int:
    return int.from_bytes(key[:8], "little")


def _shard(key: bytes, shards: int) -> int:
    return int.from_bytes(key[8:16], "little") % shards


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def line_references(docs: DataFrame) -> DataFrame:
    """(line, doc_id) for each distinct line key of each row. Rows without doc_id refer to nothing."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys = [], []
            for i, text in enumerate(batch.column(1)):
                found = {line_key(line) for line in text.as_py().split(b"\n")} - {None}
                at += [i] * len(found)
                keys += found
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], ["line", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs.where("doc_id is not null")).mapInArrow(each, f"line binary, doc_id {kind}")


def shared_lines(references: DataFrame) -> DataFrame:
    """(line, first, rows) for the lines that at least two documents refer to; rows is the number of references."""
    held = references.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
    return held.where(F.col("first") != F.col("last")).drop("last")


def _by_shard(lines: DataFrame, shards: int) -> DataFrame:
    names = ["shard", *lines.columns]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [_shard(key.as_py(), shards) for key in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), *batch.columns], names)

    fields = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    return lines.mapInArrow(each, f"shard int, {fields}")


def _built(shared: DataFrame, shards: int) -> DataFrame:
    """(shard, marks): a cuckoo filter for the shared lines of each shard."""

    def build(rows: pa.Table) -> pa.Table:
        marks = CuckooFilter.of(_number(key) for key in rows["line"].to_pylist()).to_bytes()
        return pa.table({"shard": rows["shard"][:1], "marks": pa.array([marks], pa.binary())})

    return _by_shard(shared.select("line"), shards).groupBy("shard").applyInArrow(build, "shard int, marks binary")


@dataclass(frozen=True)
class LineIndex:
    """The lines of a set of documents: references (line, doc_id), shared (line, first, rows) and filters (shard, marks).

    Each change adds stored tables to the ones before, which stay as they are. ``size`` is the number of shared lines.
    """

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> LineIndex:
        return cls._whole(stored(line_references(docs)))

    @classmethod
    def _whole(cls, references: DataFrame) -> LineIndex:
        shared = stored(shared_lines(references))
        size = shared.count()
        shards = max(1, -(-size // SHARD_LINES))
        return cls(references, shared, stored(_built(shared, shards)), shards, size)

    def compacted(self) -> LineIndex:
        """The same index in one table each, with as many shards as its lines need; worth its cost after many changes."""
        return self._whole(stored(self.references))

    def _changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with new ``references``, of which only those to the lines in ``touched`` differ from the old ones."""
        before = stored(self.shared.join(touched, "line", "left_semi").select("line"))
        after = stored(shared_lines(references.join(touched, "line", "left_semi")))
        gone = before.join(after, "line", "left_anti").select("line", F.lit(False).alias("held"))
        new = after.join(before, "line", "left_anti").select("line", F.lit(True).alias("held"))
        shared = self.shared.join(touched, "line", "left_anti").unionByName(after)
        size = self.size + after.count() - before.count()
        if size > 2 * SHARD_LINES * self.shards:
            return LineIndex(references, shared, self.filters, self.shards, size).compacted()

        def update(changes: pa.Table, old: pa.Table) -> pa.Table:
            """The changed filter of a shard; without marks if there is none yet or it is full."""
            marks = None
            if len(old):
                made = CuckooFilter.from_bytes(old["marks"][0].as_py())
                keys = list(zip(changes["line"].to_pylist(), changes["held"].to_pylist()))
                for key, held in keys:
                    if not held:
                        made.remove(_number(key))
                if all(made.add(_number(key)) for key, held in keys if held):
                    marks = made.to_bytes()
            return pa.table({"shard": changes["shard"][:1], "marks": pa.array([marks], pa.binary())})

        changes = stored(_by_shard(gone.unionByName(new), self.shards))
        met = changes.select("shard").distinct()
        old = self.filters.join(met, "shard", "left_semi")
        updated = stored(changes.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(update, "shard int, marks binary"))
        filters = self.filters.join(met, "shard", "left_anti").unionByName(updated.where("marks is not null"))
        full = updated.where("marks is null").select("shard")
        if not full.isEmpty():
            lines = _by_shard(shared.select("line"), self.shards).join(full, "shard", "left_semi")
            filters = filters.unionByName(stored(_built(lines.select("line"), self.shards)))
        return LineIndex(references, shared, filters, self.shards, size)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; their doc_ids must not be in it yet."""
        new = stored(line_references(docs))
        return self._changed(self.references.unionByName(new), stored(new.select("line").distinct()))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents named in ``doc_ids``; lines that only one document is left with are free again."""
        ids = stored(doc_ids.select("doc_id").distinct())
        touched = stored(self.references.join(ids, "doc_id", "left_semi").select("line").distinct())
        return self._changed(self.references.join(ids, "doc_id", "left_anti").select("line", "doc_id"), touched)

    def _maybe_shared(self) -> DataFrame:
        """The references without those that the filters rule out."""
        size = self.filters.agg(F.sum(F.octet_length("marks"))).first()[0] or 0
        return self._ruled_out_by_shard() if size > FILTER_BYTES else self._ruled_out_everywhere()

    def _ruled_out_everywhere(self) -> DataFrame:
        """Every task has all filters."""
        shards = self.shards
        sent = self.references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["marks"]) for r in self.filters.collect()})

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter.from_bytes(marks) for shard, marks in sent.value.items()}
            for batch in batches:
                found = [(shard := _shard(key, shards)) in filters and _number(key) in filters[shard] for key in batch.column(0).to_pylist()]
                yield batch.filter(pa.array(found, pa.bool_()))

        return self.references.mapInArrow(each, self.references.schema)

    def _ruled_out_by_shard(self) -> DataFrame:
        """Each filter comes before the references of its shard, so a task holds one filter at a time."""
        lines = _by_shard(self.references, self.shards)
        parts = stored(lines.groupBy("shard").agg(F.ceil(F.count("*") / PART_REFERENCES).alias("parts")))
        tested = lines.join(parts, "shard").select(
            "shard", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "line", "doc_id", F.lit(None).cast("binary").alias("marks")
        )
        kind = self.references.schema["doc_id"].dataType
        filters = self.filters.join(parts, "shard").select(
            "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
            F.lit(None).cast("binary").alias("line"), F.lit(None).cast(kind).alias("doc_id"), "marks",
        )

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, place = None, None
            for batch in batches:
                found = []
                for shard, part, line, _, marks in zip(*(column.to_pylist() for column in batch.columns)):
                    if marks is not None:
                        held, place = CuckooFilter.from_bytes(marks), (shard, part)
                    found.append(marks is None and place == (shard, part) and _number(line) in held)
                yield batch.select(["line", "doc_id"]).filter(pa.array(found, pa.bool_()))

        met = tested.unionByName(filters).repartition("shard", "part")
        return met.sortWithinPartitions("shard", "part", F.col("marks").isNull()).mapInArrow(each, self.references.schema)

    def dropped_lines(self) -> DataFrame:
        """(doc_id, lines): the keys of the lines that each document loses."""
        found = self._maybe_shared().join(self.shared, "line").where(F.col("doc_id") != F.col("first"))
        return found.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def rewritten(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop from each text the lines that stay in another document.

    Returns a row per row of ``docs``: doc_id, kept (the remaining lines joined by line feeds),
    n_lines (before dropping) and n_dropped. A null or empty text is one empty line. The
    document with the smallest doc_id keeps a shared line, every time it has it. Rows without doc_id
    keep all their lines. Rows that repeat a doc_id are treated as parts of one document.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, losses = [], [], []
            for text, dropped in zip(batch.column(1), batch.column(2)):
                lines = text.as_py().split(b"\n")
                gone = set(dropped.as_py() or ())
                kept = [line for line in lines if line_key(line) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                sizes.append(len(lines))
                losses.append(len(lines) - len(kept))
            kept = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), kept, pa.array(sizes, pa.int64()), pa.array(losses, pa.int64())],
                ["doc_id", "kept", "n_lines", "n_dropped"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = _texts(docs).join(index.dropped_lines(), "doc_id", "left").select("doc_id", "text", "lines")
    made = marked.mapInArrow(each, f"doc_id {kind}, kept binary, n_lines bigint, n_dropped bigint")
    return made.withColumn("kept", F.col("kept").cast("string"))
