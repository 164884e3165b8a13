"""Web pages in seekable Zstandard WARC bundles.

Records are grouped into frames that are compressed on their own. A bundle ends with a seek
table in a skippable frame, as the Zstandard seekable format defines it, so any WARC reader can
read the whole bundle and a seeking reader can start at any frame. The index maps each record
to its frame and to its offset inside the decompressed frame.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.common import stored

FRAME_BYTES = 1 << 20
#: Compressed bytes that one task reads back.
READ_BYTES = 16 << 20
#: Magic numbers of the seek table's skippable frame and of its footer, from the Zstandard seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CRLF = b"\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str | None, url: str | None, captured: str, payload: bytes, refers_to: str | None) -> bytes:
    """A WARC record: the page itself, or a revisit that refers to the record with the same payload."""
    urn = "urn:page" if record_id is None else f"urn:page:{record_id}"
    target = "".join(c for c in url or "" if c > " ") or urn
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Target-URI": target,
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + CRLF + block + CRLF + CRLF


def read_record(data: io.BytesIO) -> tuple | None:
    """The next record of a decompressed frame in the columns of RECORDS, or None at its end.

    Raises ValueError if a payload doesn't match its digest.
    """
    if not data.readline():
        return None
    fields = {}
    while line := data.readline().rstrip(CRLF):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    block = data.read(int(fields["Content-Length"]))
    data.read(4)
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = block.partition(CRLF + CRLF)[2] if kind == "response" else None
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    plain = lambda name: fields[name][len("<urn:page:"):-1] if fields.get(name, "").startswith("<urn:page:") else None
    return plain("WARC-Record-ID"), fields["WARC-Target-URI"], kind, plain("WARC-Refers-To"), digest, int(fields["Payload-Length"]), payload


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def write_bundle(path: str, records: Iterator[tuple[str, bytes]], frame_bytes: int) -> Iterator[tuple]:
    """Write records to a new bundle and yield a row of the index for each, as their frames are written."""
    files, name = _opened(path)
    frames, start, waiting, size = [], 0, [], 0
    with files.open_output_stream(name, compression=None) as out:

        def flush() -> Iterator[tuple]:
            nonlocal start
            data = zstandard.ZstdCompressor(level=3).compress(b"".join(data for _, data in waiting))
            out.write(data)
            frames.append((len(data), size))
            offset = 0
            for record_id, one in waiting:
                yield record_id, path, start, len(data), offset, len(one)
                offset += len(one)
            start += len(data)

        for record_id, data in records:
            if waiting and size + len(data) > frame_bytes:
                yield from flush()
                waiting, size = [], 0
            waiting.append((record_id, data))
            size += len(data)
        if waiting:
            yield from flush()
        table = b"".join(struct.pack("<II", *frame) for frame in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


def seek_table(path: str) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame of a bundle, read from its footer."""
    files, name = _opened(path)
    with files.open_input_file(name) as file:
        file.seek(file.size() - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        file.seek(file.size() - 9 - 8 * count)
        sizes = [a for a, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_frame(path: str, start: int, size: int) -> bytes:
    files, name = _opened(path)
    with files.open_input_file(name) as file:
        file.seek(start)
        return zstandard.ZstdDecompressor().decompressobj().decompress(file.read(size))


def write_archive(
    pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to bundles in ``folder``.

    Of records with equal payloads, the one with the largest page_id holds the payload and the
    others are revisits of it; rows that repeat this page_id hold it too. A null html is an empty
    payload, and a null page_id comes back as null. ``folder`` must be on storage that every executor can reach, and is
    created if missing. Returns the index of the records. A task that is run again writes a new
    bundle, and only bundles named in the index count.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id"), "url", html.alias("html")).withColumn("content", F.sha2("html", 256))
    holders = rows.groupBy("content").agg(F.max("page_id").alias("holder"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder").cast("string"))
    linked = rows.join(holders, "content").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", refers.alias("refers_to")
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                for values in zip(*batch.columns):
                    page_id, url, payload, refers_to = (v.as_py() for v in values)
                    yield page_id, record(page_id, url, captured, payload, refers_to)

        files, name = _opened(folder)
        files.create_dir(name)
        index = list(write_bundle(f"{folder}/{uuid.uuid4().hex}.warc.zst", records(), frame_bytes))
        names = [field.split()[0] for field in INDEX.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in index], schema=_schema(INDEX))

    return stored(linked.mapInArrow(each, INDEX))


def _schema(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def read_archive(bundles: DataFrame, task_bytes: int = READ_BYTES) -> DataFrame:
    """All records of the bundles named in the column ``bundle``; each frame is read by its own, found by the seek table.

    Returns record_id, url, record_type, refers_to, payload_digest, payload_bytes and payload. The
    last is null for revisits; the two before describe the payload they refer to. The frames are dealt
    to as many tasks as have ``task_bytes`` each, since Spark would judge by the size of their addresses.
    """
    frames = "bundle string, start bigint, size bigint"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = [{"bundle": path, "start": start, "size": size} for start, size in seek_table(path)]
                yield pa.RecordBatch.from_pylist(rows, schema=_schema(frames))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _schema(RECORDS).names
        for batch in batches:
            for frame in batch.to_pylist():
                data = io.BytesIO(read_frame(frame["bundle"], frame["start"], frame["size"]))
                rows = [dict(zip(names, row)) for row in iter(lambda: read_record(data), None)]
                yield pa.RecordBatch.from_pylist(rows, schema=_schema(RECORDS))

    found = stored(bundles.select("bundle").distinct().mapInArrow(find, frames))
    tasks = (found.agg(F.sum("size")).first()[0] or 0) // task_bytes + 1
    return found.repartition(tasks, "bundle", "start").mapInArrow(read, RECORDS)


def read_records(index: DataFrame) -> DataFrame:
    """The records of chosen rows of the index, in the columns of ``read_archive``; only their frames are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _schema(RECORDS).names
        for batch in batches:
            for row in batch.to_pylist():
                data = io.BytesIO(read_frame(row["bundle"], row["frame_start"], row["frame_bytes"]))
                data.seek(row["offset"])
                yield pa.RecordBatch.from_pylist([dict(zip(names, read_record(data)))], schema=_schema(RECORDS))

    return index.mapInArrow(read, RECORDS)
