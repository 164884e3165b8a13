"""Training batches from documents of any length, with as little padding as possible.

Texts are cut into sequences of at most ``max_length`` tokens, so the histogram of sequence
lengths is bounded whatever the corpus. Dynamic programming over it finds the bucket
boundaries with the least padding. Inside each bucket, batches take as many sequences as fit
a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from churnlens.llm.common import ROW_KEY, stored, with_keys
from churnlens.llm.token_counts import count_tokens, encoder

MAX_LENGTH = 2048
BUCKETS = 8
TOKEN_BUDGET = 65_536
#: Batches that are numbered together; all but the last of them are full.
RUN_BATCHES = 64
#: Tokens that a task holds before it passes them on, besides those of one document.
TASK_TOKENS = 1_000_000


def bucket_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padding of all sequences.

    The best split of the first j lengths into k buckets extends the best split of the first i
    into k - 1. The best i never falls as j grows, so each layer is solved by halving.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(x)] for x in lengths], np.float64)
    rows = np.concatenate(([0.0], np.cumsum(counts)))
    best = np.concatenate(([0.0], lengths * rows[1:]))  # tokens with padding; the texts' own tokens are fixed
    n, cuts = len(lengths), []
    for _ in range(min(buckets, n) - 1):
        layer, cut, ranges = np.zeros(n + 1), np.zeros(n + 1, np.int64), [(1, n, 0, n - 1)]
        while ranges:
            low, high, first, last = ranges.pop()
            if low > high:
                continue
            middle = (low + high) // 2
            i = np.arange(first, min(last, middle - 1) + 1)
            cost = best[i] + lengths[middle - 1] * (rows[middle] - rows[i])
            k = int(np.argmin(cost))
            layer[middle], cut[middle] = cost[k], i[k]
            ranges += [(low, middle - 1, first, int(i[k])), (middle + 1, high, int(i[k]), last)]
        best = layer
        cuts.append(cut)
    ends, at = [], n
    for cut in [*reversed(cuts), None]:
        if at == 0:
            break
        ends.append(int(lengths[at - 1]))
        at = int(cut[at]) if cut is not None else 0
    return sorted(ends)


def count_words(text: Column) -> Column:
    """Words between white space; null and empty texts have none."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def packed_sequences(
    docs: DataFrame, length: Column | None = None, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Cut every document into sequences and assign each to a bucket and a batch.

    ``length`` is a document's number of tokens, by default its words. Returns a row per
    sequence: doc_id, piece, first_token, n_tokens, bucket_length, batch_id and padding (up to
    bucket_length). Every token of every document is in exactly one sequence; a document without
    tokens has none and isn't packed. A batch holds at most ``token_budget`` tokens with padding,
    and one sequence at least.
    """
    n = F.coalesce((count_words(F.col("text")) if length is None else length).cast("long"), F.lit(0))
    keyed = docs if ROW_KEY in docs.columns else with_keys(docs)
    counted = stored(keyed.select(ROW_KEY, "doc_id", n.alias("n")).where("n > 0"))
    first = F.col("piece") * max_length
    pieces = counted.select(
        ROW_KEY, "doc_id", "n", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / max_length))).alias("piece")
    ).select(
        ROW_KEY, "doc_id", "piece", first.alias("first_token"), F.least(F.col("n") - first, F.lit(max_length)).alias("n_tokens")
    )
    return _batched(pieces, max_length, buckets, token_budget)


def _batched(pieces: DataFrame, max_length: int, buckets: int, token_budget: int) -> DataFrame:
    """Assign stored sequences to buckets and batches. Rows are spread by their keys, as doc_ids may be missing or repeated."""
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    ends = bucket_boundaries(histogram, buckets)
    bucket, runs = F.lit(max_length), F.lit(1)
    for low, end in reversed(list(zip([0, *ends], ends))):
        rows = sum(n for size, n in histogram.items() if low < size <= end)
        inside = F.col("n_tokens") <= end
        bucket = F.when(inside, end).otherwise(bucket)
        runs = F.when(inside, -(-rows // (RUN_BATCHES * max(1, token_budget // end)))).otherwise(runs)
    order = Window.partitionBy("bucket_length", "run").orderBy(ROW_KEY, "piece")
    batch = F.floor((F.row_number().over(order) - 1) / F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length"))))
    return (
        pieces.withColumn("bucket_length", bucket.cast("long"))
        .withColumn("run", F.pmod(F.xxhash64(ROW_KEY, "piece"), runs.cast("long")))
        .withColumn("batch", batch)
        .select(
            "doc_id", "piece", "first_token", "n_tokens", "bucket_length",
            F.concat_ws("-", "bucket_length", "run", "batch").alias("batch_id"),
            (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
            *[name for name in pieces.columns if name == "tokens"],
        )
    )


def packed_tokens(
    docs: DataFrame, tokenizer_file: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Pack every row of ``docs`` by the tokens that the tokenizer gives for its whole text.

    Returns what :func:`packed_sequences` does; first_token is an offset into the text's tokens.
    """
    counts = count_tokens(docs, tokenizer_file, keys=True)
    return packed_sequences(counts, F.col("n_tokens"), max_length, buckets, token_budget)


def training_sequences(
    docs: DataFrame, tokenizer_file: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Pack every row of ``docs`` like :func:`packed_tokens` and add the column tokens with the ids of each sequence.

    The result is complete by itself: put in order of first_token, the sequences of a row are its encoded text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    keyed = docs if ROW_KEY in docs.columns else with_keys(docs)
    names = [ROW_KEY, "doc_id", "piece", "first_token", "n_tokens", "tokens"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            at, starts, sizes, tokens, held = [], [], [], [], 0
            for i, text in enumerate(batch.column(2)):
                ids = np.array(encode(text.as_py()), np.int32)
                for start in range(0, len(ids), max_length):
                    at.append(i)
                    starts.append(start)
                    sizes.append(min(max_length, len(ids) - start))
                tokens.append(ids)
                held += len(ids)
                if held >= TASK_TOKENS or i == batch.num_rows - 1:
                    first, ends = np.array(starts, np.int64), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
                    yield pa.RecordBatch.from_arrays([
                        *(batch.column(k).take(pa.array(at, pa.int64())) for k in (0, 1)), pa.array(first // max_length), pa.array(first),
                        pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens))),
                    ], names)
                    at, starts, sizes, tokens, held = [], [], [], [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = keyed.select(ROW_KEY, "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(each, f"{ROW_KEY} bigint, doc_id {kind}, piece bigint, first_token bigint, n_tokens bigint, tokens array<int>")
    return _batched(stored(pieces), max_length, buckets, token_budget)
