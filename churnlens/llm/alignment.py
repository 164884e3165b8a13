"""Which tokens of two tokenizers stand for the same bytes of a text.

A text is encoded by a byte-level tokenizer (A) and by a SentencePiece tokenizer (B). Where a
token of both ends at the same byte and the next ones both begin with a space, the text is cut
into windows. A window is mostly one word, so few distinct windows make up a corpus; the
alignment of each is worked out once and found again by its token ids. Inside a window, every
byte at which tokens of both end closes a group. Tokens of the same group are linked.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from churnlens.llm.token_counts import special_strings
from churnlens.sources.workspace import scratch_path

#: Words and windows that a worker remembers, and the longest of them in characters or bytes of packed ids. Results don't depend on either.
REMEMBERED, LONGEST = 250_000, 64
#: Documents that a task aligns before it hands them on.
SLICE = 256
#: Pairs of token ids whose document counts every task holds. Each other pair has less than this part of all links, so none is hot.
FREQUENT_PAIRS = 200_000
#: A pair of ids as one number: A's id times this, plus B's.
PAIR = 1 << 32
#: Words with the white space around them. They are cut before a single space between two other characters: no token of either
#: tokenizer crosses that border.
_WORDS = re.compile(r"\s*\S+(?:(?! \S)\s+\S*)*|\s+")
#: How the byte-level tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Long runs of white space; the tokenizer doesn't count U+001C to U+001F as such.
_LONG_RUNS = re.compile(r"[^\S\x1c-\x1f]{1000,}")
#: Bytes of a packed id.
WIDTH = 4
#: Links of a group up to which it isn't worth counting repeated ids first.
FEW = 64


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 stands for itself, U+0100 and on for the rest."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {chr(b if b in plain else next(rest)): b for b in range(256)}


def byte_level_tokens(definition: str) -> tuple[dict[int, bytes], Callable[[str], list[int]]]:
    """The bytes of each token of a ``tokenizers`` JSON whose ids follow the order of its merges, and a function that encodes.

    Texts are encoded by tiktoken from the same vocabulary, several times as fast as by ``tokenizers``.
    It refuses very long runs of white space, which are therefore cut out first, where the tokenizer cuts them itself.
    """
    special_strings(definition)
    model, letters = json.loads(definition)["model"], byte_letters()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    order = [model["vocab"][token] for token in merged]
    if order != sorted(order):
        raise ValueError("the ids of the first tokenizer don't follow the order of its merges")
    ranks = {bytes(map(letters.__getitem__, t)): model["vocab"][t] for t in {*merged, *letters}}
    by_word, whole = (
        Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for pattern in (WORDS, "(?s).+")
    )

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in _LONG_RUNS.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank goes with the next word
            ids += by_word(text[start:run.start()]) + whole(text[run.start():end])
            start = end
        return ids + by_word(text[start:]) if start else by_word(text)

    return {i: token for token, i in ranks.items()}, encode


def piece_tokens(model: bytes) -> tuple[dict[int, bytes], Callable[[str], list[int]]]:
    """The bytes of each token of a SentencePiece model, and a function that encodes a text that begins with a space."""
    own = SentencePieceProcessor(model_proto=model)
    pieces = [own.id_to_piece(i) for i in range(own.vocab_size())]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("the second tokenizer has tokens that go on after a space, so texts can't be encoded word by word")
    tokens = {i: bytes([int(p[3:5], 16)]) if own.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
    return tokens, lambda text: own.encode(text[1:], num_threads=1)


class Aligner:
    """Aligns texts one after another, and remembers the ids of words and the alignments of windows.

    Long ones, and those that come when a memory is full, are worked out each time.
    """

    def __init__(self, definition: str, model: bytes):
        self.tokenizers = byte_level_tokens(definition), piece_tokens(model)
        known = [[tokens.get(i, b"") for i in range(max(tokens) + 1)] for tokens, _ in self.tokenizers]
        self.lengths = [[len(t) for t in tokens] for tokens in known]
        self.sizes = [np.array(lengths) for lengths in self.lengths]
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.windows: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}

    def _encoded(self, words: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """The packed ids of words by both tokenizers; none where they stand for other bytes.

        The words are encoded as one text, in which a token of both must end with each word. They are
        encoded one by one only if a tokenizer changes the text.
        """
        data, text, sides = [word.encode() for word in words], "".join(words), []
        ends = np.cumsum([len(d) for d in data])
        for side, (tokens, encode) in enumerate(self.tokenizers):
            ids = encode(text)
            packed = array("i", ids).tobytes()
            token_ends = np.cumsum(self.sizes[side][np.frombuffer(packed, np.int32)])
            cuts = np.minimum(np.searchsorted(token_ends, ends), len(ids) - 1)
            if b"".join(map(tokens.__getitem__, ids)) != b"".join(data) or (token_ends[cuts] != ends).any():
                sides.append([b""] if len(words) == 1 else [next(self._encoded([word]))[side] for word in words])
                continue
            places = ((cuts + 1) * WIDTH).tolist()
            sides.append([packed[i:k] for i, k in zip([0, *places], places)])
        return zip(*sides)

    def _windows(self, text: str) -> list[tuple[bytes, bytes]]:
        """The packed ids of a whole text by both tokenizers, cut where tokens of both end before ones that begin with a space."""
        words = _WORDS.findall(text)
        found = list(map(self.words.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if new:
            made = list(self._encoded(new))
            if len(self.words) < REMEMBERED:
                self.words.update((word, ids) for word, ids in zip(new, made) if len(word) <= LONGEST)
            rest = iter(made)
            found = [ids or next(rest) for ids in found]
        return found

    def _align(self, window: tuple[bytes, bytes]) -> tuple[str, bytes]:
        """The groups of a window as text, and its links as packed pairs of a pair of ids and a number.

        Both are empty if a tokenizer has no ids for the window.
        """
        a, b = array("i", window[0]).tolist(), array("i", window[1]).tolist()
        if not a or not b:
            return "", b""
        lengths_a, lengths_b = self.lengths
        texts, links, i, k, m, ahead = [], [], 0, 0, 0, 0
        for j, other in enumerate(b, 1):  # ahead: bytes by which the read tokens of B lead those of A
            ahead += lengths_b[other]
            while ahead > 0:
                ahead -= lengths_a[a[k]]
                k += 1
            if ahead:
                continue
            if k - i == j - m == 1:
                texts.append(f"{a[i]}|{other}")
                links += a[i] * PAIR + other, 1
            else:
                of_a, of_b = a[i:k], b[m:j]
                texts.append(f"{','.join(map(str, of_a))}|{','.join(map(str, of_b))}")
                if len(of_a) * len(of_b) <= FEW:
                    for x in of_a:
                        for y in of_b:
                            links += x * PAIR + y, 1
                else:
                    for x, n in Counter(of_a).items():
                        for y, times in Counter(of_b).items():
                            links += x * PAIR + y, n * times
            i, m = k, j
        result = ";".join(texts), array("q", links).tobytes()
        if len(self.windows) < REMEMBERED and len(window[0]) <= LONGEST:
            self.windows[window] = result
        return result

    def align(self, text: str) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        """The numbers of tokens of both tokenizers, the groups as text, the linked pairs of ids, and the links of each."""
        windows = self._windows(f" {text}") if text else []
        found = [known or self._align(window) for known, window in zip(map(self.windows.get, windows), windows)]
        groups = [window[0] for window in found]
        if not text or "" in groups:  # a tokenizer changes the text
            return 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b = (len(b"".join(side)) // WIDTH for side in zip(*windows))
        links = np.frombuffer(b"".join([window[1] for window in found]), np.int64).reshape(-1, 2)
        links = links[np.argsort(links[:, 0])]
        first = np.flatnonzero(np.diff(links[:, 0], prepend=-1))
        return n_a, n_b, ";".join(groups), links[first, 0], np.add.reduceat(links[:, 1], first)


@lru_cache(1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One for each Python worker, which keeps what it remembers from task to task."""
    return Aligner(definition, model)


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of the whole text of every row.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, groups (the ids of each group as
    ``a1,a2|b1``, joined by semicolons), pairs (the linked ids, each pair once as A's id times
    2^32 plus B's) and pair_links (links of each). Both tokenizers see a space before the text.
    Null and empty texts, and those that a tokenizer changes, have no tokens: the numbers are 0,
    ``groups`` and the lists empty. Repeated rows and rows without doc_id stay rows of their own.
    Only the caller's process reads the two files.
    """
    sc = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        definition, model = sc.broadcast(one.read()), sc.broadcast(other.read())
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                numbers, texts, pairs, links, ends = [], [], [], [], [0]
                for text in batch.column(1).to_pylist():
                    n_a, n_b, groups, linked, times = aligner.align(text)
                    numbers.append((n_a, n_b, groups.count("|"), int(times.sum())))
                    texts.append(groups)
                    pairs.append(linked)
                    links.append(times)
                    ends.append(ends[-1] + len(linked))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (pairs, links)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(x, pa.int64()) for x in zip(*numbers)), pa.array(texts, pa.string()), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "pair_links"],
                )

    whole = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return whole.mapInArrow(
        each, f"doc_id {id_kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "pairs array<bigint>, pair_links array<bigint>",
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link each pair of ids, and whether no other pair of A's id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    of_a = Window.partitionBy(F.expr(f"pair div {PAIR}"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Compare the links of each document with those of the whole corpus.

    Adds n_best (links whose pair is the most frequent of its A id, ties included) and count_sum
    (over the links, how many documents hold the pair) to the other columns of
    :func:`aligned_tokens`; the two lists are left out. The given table is written to the shared folder first.
    """
    spark = aligned.sparkSession
    path, counted = scratch_path(spark, "aligned"), scratch_path(spark, "pair-counts")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    pair_counts(aligned).write.parquet(counted)
    counts = spark.read.parquet(counted)
    top = counts.orderBy(F.desc("documents"), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast(tuple(top[name].to_numpy() for name in ("pair", "documents", "best")))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the sums over frequent pairs, under a key of its own, and a row for each other pair."""
        pairs, documents, best = known.value
        for batch in batches:
            rows, offsets = batch.column(0).to_numpy(), batch.column(1).offsets.to_numpy()
            keys, links = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            offsets = offsets - offsets[0] if len(offsets) else offsets
            at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            found = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            per_row = []
            for value in (best, documents):
                weighed = np.where(found, value[at].astype(np.int64) * links, 0) if len(pairs) else np.zeros(len(keys), np.int64)
                running = np.concatenate([[0], np.cumsum(weighed)])
                per_row.append(running[offsets[1:]] - running[offsets[:-1]])
            owners = np.repeat(rows, np.diff(offsets))[~found]
            zero = np.zeros(len(owners), np.int64)
            for made in ((rows, -1 - rows, np.zeros(len(rows), np.int64), *per_row), (owners, keys[~found], links[~found], zero, zero)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in made], ["row", "pair", "links", "n_best", "count_sum"])

    shape = "row bigint, pair bigint, links bigint, n_best bigint, count_sum bigint"
    part = lambda name, value: F.sum(F.col(name) + F.coalesce(F.col("links") * value, F.lit(0))).alias(name)
    totals = (
        aligned.select("row", "pairs", "pair_links").mapInArrow(sums, shape).join(counts, "pair", "left")
        .groupBy("row").agg(part("n_best", F.col("best").cast("long")), part("count_sum", F.col("documents")))
    )
    return aligned.drop("pairs", "pair_links").join(totals, "row").drop("row")
