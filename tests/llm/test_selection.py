import itertools
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import jobs, leaks, packing, quality
from tests.llm.texts import documents, odd_rows, sentence


def test_held_out_documents_are_ranked_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == (r["predicted"] == 1) for r in rows)


def test_odd_rows_and_labels_are_scored(spark):
    docs = documents(spark, odd_rows())
    schema = "doc_id bigint, quality int, features int"
    labels = spark.createDataFrame([(8, 1, 0), (11, 1, 0), (2, 0, 0), (4, None, 0), (99, 0, 0), (None, 0, 0)], schema)
    for known in (labels, labels.where("quality = 1"), labels.where("quality = 0"), labels.limit(0)):
        rows = quality.score_documents(docs, known).collect()
        assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["predicted"] for r in quality.score_documents(docs, labels.where("quality = 0")).collect()} == {0}
    assert quality.score_documents(docs.limit(0), labels).isEmpty()


def test_drop_poor_removes_what_is_marked(spark):
    good = [(i, sentence(i, 60)) for i in range(40)]
    bad = [(100 + i, sentence(i, 30).replace(" ", " ### ")) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:20] + bad[:20]], "doc_id bigint, quality int")
    kept = quality.drop_poor(documents(spark, good + bad), labels)
    assert {r["doc_id"] for r in kept.collect()} == set(range(40))
    more = [(None, good[30][1]), (None, bad[30][1]), (1, bad[31][1])]
    kept = quality.drop_poor(documents(spark, good + bad + more), labels.where("doc_id != 1")).collect()
    assert sorted(r["text"] for r in kept) == sorted(t for _, t in [*good, more[0]])


def contained(text, item):
    words = leaks.plain_words((item or "").encode()).split()
    width = min(5, len(words))
    shingles = {b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    n = sum(b" " + s + b" " in leaks.plain_words((text or "").encode()) for s in shingles)
    return (n, len(shingles)) if shingles and n >= 0.8 * len(shingles) else None


def test_leaks_equal_comparing_all_pairs(spark):
    passage = sentence(21, 30)
    words = passage.split()
    long = sentence(3, 200_000)
    items = [(1, passage), (2, passage), (3, "Hazel, pine!"), (4, ""), (5, None), (6, " ".join(words[:8])), (None, sentence(33, 12))]
    docs = odd_rows() + [
        (20, long + "\n" + passage.upper() + " " + long), (21, passage.replace(" ", ",\n")), (22, " ".join(words[:27])),
        (23, " ".join(words[:20])), (24, "the hazel - pine"), (25, "hazels pine"), (26, sentence(33, 12)),
        (27, " ".join(words[:15]) + " gap " + " ".join(words[15:])),
    ]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, shared string")
    wanted = {(d, i, *found) for d, t in docs for i, x in items if (found := contained(t, x))}
    assert {(20, 1), (21, 2), (22, 1), (24, 3), (26, None)} <= {w[:2] for w in wanted} and not {(23, 1), (25, 3)} & {w[:2] for w in wanted}
    for pass_items in (2, 50_000):
        got = leaks.contained_items(documents(spark, docs), benchmark, pass_items=pass_items).collect()
        assert {tuple(r)[:4] for r in got} == wanted
    kept = {r["doc_id"] for r in leaks.drop_leaks(documents(spark, docs), benchmark).collect()}
    assert kept == {d for d, _ in docs} - {w[0] for w in wanted if w[0] is not None}
    assert leaks.contained_items(documents(spark, docs), benchmark.limit(0)).isEmpty()


def test_leaks_are_found_in_any_case_and_punctuation(spark):
    passage = "Été à la plage où l'élève naïf goûte une crème brûlée très légère près du château, größer als Straße"
    quoted = "\u201c" + passage.replace(" ", "\u00a0").replace(",", "\u2026") + "\u201d"
    docs = [(1, f"x {passage.upper()} y"), (2, quoted.replace("'", "\u2019")), (3, passage.replace("é", "o").replace("è", "o"))]
    benchmark = spark.createDataFrame([(7, passage)], "item_id bigint, text string")
    got = leaks.contained_items(documents(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in got} == {(1, 7, 1.0), (2, 7, 1.0)}


def test_boundaries_have_the_least_padding():
    draw = np.random.default_rng(0)
    for _ in range(60):
        sizes = draw.choice(40, draw.integers(1, 9), replace=False) + 1
        histogram = {int(k): int(n) for k, n in zip(sizes, draw.integers(1, 50, 9))}
        padding = lambda ends: sum(n * (min(e for e in ends if e >= size) - size) for size, n in histogram.items())
        lengths = sorted(histogram)
        for k in (1, 2, 3, 4):
            found = packing.bucket_boundaries(histogram, k)
            options = itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1)
            assert len(found) <= k and padding(found) == min(padding([*o, lengths[-1]]) for o in options)


def test_sequences_fit_the_limit_in_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, sentence(i, 10 + 17 * i)) for i in range(20)] + [(20, None), (21, "")]
    tokenizer = Tokenizer.from_file(path)
    tokens = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in rows}
    got = {}
    for r in packing.packed_tokens(documents(spark, rows), path, max_length=100).collect():
        got.setdefault(r["doc_id"], []).append((r["first_token"], r["n_tokens"]))
    assert {i: sorted(x) for i, x in got.items()} == {
        i: [(a, min(100, n - a)) for a in range(0, n, 100)] for i, n in tokens.items() if n
    }


def test_sequences_hold_the_encoded_texts(spark):
    """Also those of rows without doc_id, with a repeated one, and with the tokenizer's own strings inside the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    inside = "".join(f"a {token.content}  b\n" for token in tokenizer.get_added_tokens_decoder().values())
    rows = odd_rows() + [(30, inside), (31, "  \n\n x\u00a0 y\u3000\tz "), (None, sentence(8, 700))]
    got = packing.training_sequences(documents(spark, rows), path, max_length=500).collect()
    assert all(len(r["tokens"]) == r["n_tokens"] <= r["bucket_length"] for r in got)
    texts = {}
    for r in got:
        texts.setdefault(r["doc_id"], {}).setdefault(r["first_token"], []).append(r["tokens"])
    tokens = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    for i, text in rows:
        wanted = tokens(text)
        for at in range(0, len(wanted), 500):
            assert wanted[at:at + 500] in texts[i][at]
    assert sum(r["n_tokens"] for r in got) == sum(len(tokens(t)) for _, t in rows)
    assert packing.training_sequences(documents(spark, [(1, None)]), path).isEmpty()
    assert packing.training_sequences(documents(spark, []), path).isEmpty()


def test_rows_without_doc_id_are_spread(spark):
    docs = spark.range(60_000).select(F.lit(None).cast("bigint").alias("doc_id"), F.lit("one two").alias("text"))
    packed = packing.packed_sequences(docs, token_budget=64)
    runs = packed.groupBy(F.split("batch_id", "-")[1]).count().collect()
    assert len(runs) == 30 and max(r["count"] for r in runs) < 3_000


def test_packing_keeps_every_token_once(spark):
    rows = odd_rows() + [(200 + i, sentence(i, 5 + 13 * i % 90)) for i in range(300)]
    packed = packing.packed_sequences(documents(spark, rows), max_length=50, buckets=3, token_budget=120).collect()
    got, batches = {}, {}
    for r in packed:
        got.setdefault(r["doc_id"], []).append((r["first_token"], r["n_tokens"]))
        batches.setdefault(r["batch_id"], []).append(r["bucket_length"])
        assert r["padding"] == r["bucket_length"] - r["n_tokens"] >= 0
    words = {i: len((t or "").encode().split()) for i, t in rows}
    for i in {i for i, n in words.items() if n and i not in (None, 12)}:
        pieces = sorted(got[i])
        assert [a for a, _ in pieces] == list(range(0, words[i], 50)) and sum(n for _, n in pieces) == words[i]
    assert len(got[12]) == 2  # a repeated row is packed each time
    assert {i for i, n in words.items() if not n and i is not None}.isdisjoint(got)
    assert all(len(set(b)) == 1 and sum(b) <= 120 for b in batches.values())
    assert len({r["bucket_length"] for r in packed}) <= 3
    assert packing.packed_sequences(documents(spark, [(1, None)])).isEmpty()
    given = packing.packed_sequences(documents(spark, [(1, None)]), length=F.lit(7)).first()
    assert given["n_tokens"] == 7
