"""Token counts of documents without token ids.

A byte-level BPE tokenizer merges bytes only inside pre-tokens, so the count of a text is the
sum over its pre-tokens. Each distinct pre-token is counted once and joined to the pre-token
frequencies of the documents. Frequent pre-tokens are joined from a dictionary of bounded size
that every task holds; all others are shuffled to the task that counts them.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from churnlens.llm.common import ROW_KEY

#: Pre-tokens that every task holds, and about how many documents are read to choose them. The counts don't depend on either.
DICTIONARY = 200_000
SAMPLED = 20_000
#: Longer pre-tokens, such as rulers and encoded data, are only held if they occur this often in those documents, so
#: their total size is below that of the documents divided by this number.
LONG_BYTES, LONG_LEAST = 64, SAMPLED // 100
#: Documents whose pre-tokens a task holds at once.
SLICE = 256
#: Short pre-tokens whose ids a task remembers while it encodes texts.
REMEMBERED = 50_000
#: White space as the pre-tokenizer's pattern knows it: Unicode White_Space.
_WHITE = r"\t-\r \x85\xa0  -     　"
#: Words with the space before them, and white space up to the last one before a word. No pre-token crosses these borders.
_PIECES = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def default_tokenizer() -> str:
    """The path of byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def special_strings(definition: str) -> re.Pattern[str] | None:
    """A pattern for the added tokens, which split a text before anything else does.

    Raises ValueError for a tokenizer whose counts aren't sums over pre-tokens cut at white space.
    """
    parts = json.loads(definition)
    cut = parts.get("pre_tokenizer") or {}
    added = parts.get("added_tokens") or []
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    if not plain or parts.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space can be counted by pre-tokens")
    contents = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
    return re.compile("|".join(contents)) if contents else None


def pre_tokens(text: str, special: re.Pattern[str] | None) -> tuple[Counter[str], int]:
    """Frequencies of a text's pre-tokens, and how many added tokens stand between them."""
    parts = special.split(text) if special else [text]
    found = Counter(_PIECES.findall(parts[0]))
    for part in parts[1:]:
        found.update(_PIECES.findall(part))
    return found, len(parts) - 1


@lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for each Python worker, without threads of its own: Spark runs a task on every core already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def encoder(definition: str) -> Callable[[str], array[int]]:
    """A function that gives the token ids of a text as the tokenizer does, and encodes repeated pre-tokens once."""
    tokenizer, special = _tokenizer(definition), special_strings(definition)
    cut = re.compile(f"({special.pattern})") if special else None
    known: dict[str, array[int]] = {}

    def encode(text: str) -> array[int]:
        ids = array("i")
        for i, part in enumerate(cut.split(text) if cut else [text]):
            if i % 2:
                ids.append(tokenizer.token_to_id(part))
                continue
            if len(known) > REMEMBERED:
                known.clear()
            pieces = _PIECES.findall(part)
            new = list(set(pieces).difference(known))
            for start in range(0, len(new), SLICE):
                some = new[start:start + SLICE]
                known.update(zip(some, (array("i", e.ids) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))))
            ids.extend(chain.from_iterable(map(known.__getitem__, pieces)))
            for piece in new:
                if len(piece) > LONG_BYTES:
                    del known[piece]
        return ids

    return encode


def _lengths(definition: str, pieces: list[str]) -> list[int]:
    return [len(e) for e in _tokenizer(definition).encode_batch_fast(pieces, add_special_tokens=False)]


def _frequent(docs: DataFrame, definition, special: re.Pattern[str] | None, size: int) -> dict[str, int]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(pre_tokens(text.as_py(), special)[0])
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _lengths(definition.value, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int32())], ["piece", "tokens"])

    share = min(1.0, SAMPLED / max(docs.count(), 1))
    counted = docs.sample(share, seed=1).select("text").mapInArrow(pieces, "piece string, n bigint")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).where(
        (F.octet_length("piece") <= LONG_BYTES) | (F.col("n") >= LONG_LEAST)
    ).orderBy(F.desc("n")).limit(size)
    return {r["piece"]: r["tokens"] for r in top.select("piece").mapInArrow(lengths, "piece string, tokens int").collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str, dictionary: int = DICTIONARY, keys: bool = False) -> DataFrame:
    """Count the tokens of the whole text of every row, as the tokenizer gives them without added begin or end.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file, read by the caller's process
    only. Returns doc_id, n_bytes (in UTF-8) and n_tokens; null counts as the empty text. Strings
    of added tokens inside a text are one token each, as is the library's default. With ``keys``, a
    further column tells the rows apart, whatever their doc_ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    special, sc = special_strings(text), docs.sparkSession.sparkContext
    definition = sc.broadcast(text)
    whole = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = sc.broadcast(_frequent(whole, definition, special, dictionary))
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the tokens of its frequent pre-tokens, and a row for each other pre-token."""
        find = known.value.get
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, SLICE):
                batch = whole_batch.slice(start, SLICE)
                tokens, sizes, owners, pieces, numbers = [], [], [], [], []
                for row, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                    sizes.append(text.as_buffer().size)
                    found, total = pre_tokens(text.as_py(), special)
                    for piece, n in found.items():
                        count = find(piece)
                        if count is None:
                            owners.append(row)
                            pieces.append(piece)
                            numbers.append(n)
                        else:
                            total += n * count
                    tokens.append(total)
                no_id, no_size = pa.nulls(len(owners), batch.column(1).type), pa.nulls(len(owners), pa.int64())
                columns = (
                    [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.nulls(len(sizes), pa.string()), pa.array(tokens, pa.int64())],
                    [pa.array(owners, pa.int64()), no_id, no_size, pa.array(pieces, pa.string()), pa.array(numbers, pa.int64())],
                )
                for made in columns:
                    yield pa.RecordBatch.from_arrays(made, ["row", "doc_id", "n_bytes", "piece", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the frequency of each pre-token by its tokens in the document; equal pre-tokens come one after another."""
        for batch in batches:
            runs = batch.column(3).dictionary_encode()
            lengths = pa.array(_lengths(definition.value, runs.dictionary.to_pylist()), pa.int64())
            tokens = pc.multiply(batch.column(4), pc.fill_null(lengths.take(runs.indices), 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], ["row", "doc_id", "n_bytes", "tokens"])

    numbered = whole.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = numbered.mapInArrow(frequencies, f"row bigint, doc_id {id_kind}, n_bytes bigint, piece string, n bigint")
    place = F.when(F.col("piece").isNull(), F.col("row")).otherwise(F.xxhash64("piece"))
    counts = (
        found.repartition(place).sortWithinPartitions("piece")
        .mapInArrow(counted, f"row bigint, doc_id {id_kind}, n_bytes bigint, tokens bigint")
        .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens"))
    )
    return counts.withColumnRenamed("row", ROW_KEY) if keys else counts.drop("row")
