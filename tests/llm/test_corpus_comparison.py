"""Source mixing, source divergence and token alignment against plain computations in Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnlens.llm import alignment, divergence, jobs, mixing
from tests.llm.texts import odd_rows, sentence


def sourced(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    schema = "doc_id bigint, text string, lang string, source string, size string, place string, term string, p double, row string"
    return spark.createDataFrame([(*r, "x", "y", "z", 0.5, "r") for r in rows], schema)


def plain_targets(sizes, weights, most):
    """Share out the words by weight again and again until no source is above its limit."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full) or 1
        target = {s: most * sizes[s] if s in full else left * weights[s] / share for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_the_targets(spark):
    draw = random.Random(5)
    names = ["b", "a", "", "é", "Z", None]
    rows = [(i, t, "en", names[i % 3] if i else None) for i, t in odd_rows() if i is not None and (i < 8 or i > 10)]
    rows += [(None, "one", "en", "a"), (None, "one", "en", "a"), (20, sentence(9, 9000), "en", "Z")]
    rows += [(100 + i, sentence(i, draw.randrange(1, 400)), "en", draw.choice(names[:4])) for i in range(300)]
    rows += [(900 + i, "few words here", "en", None) for i in range(3)]
    size = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    wanted = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    table = sourced(spark, rows)
    mix = mixing.mixed(table, lambda place: place % 3 + 1)
    got = mix.select("*", mixing.words_taken(F.col("spans")).alias("taken")).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in got) == sorted((i or -1, size(t)) for i, t, _, _ in rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    source_of, taken = {i: s for i, _, _, s in rows if i is not None}, Counter()
    for r in got:
        source = source_of.get(r["doc_id"], "a")
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(wanted[source])
    assert all(abs(taken[s] - wanted[s]) <= 2 * mixing.BLOCK for s in sizes)
    again = mixing.mixed(table.repartition(7), lambda place: place % 3 + 1)
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.collect()))
    assert mixing.mixed(sourced(spark, []), lambda place: place + 1).isEmpty()


def test_blocks_go_to_the_highest_quotients(spark):
    sizes, weights = [50_000, 90_000, 4_000, 70_000, 66_000], [3, 7, 5, 1, 2]
    table = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "place bigint, size bigint, weight bigint")
    got = {r["place"]: r for r in mixing.source_quotas(mixing.source_targets(table, 3), 3).collect()}
    assert got[2]["full"] and got[2]["quota"] == 3 * 125
    others = [i for i in range(5) if i != 2]
    seats, held = round(sum(got[i]["target"] for i in others) / mixing.BLOCK), Counter()
    for _ in range(seats):
        held[max(others, key=lambda i: (weights[i] / (2 * held[i] + 1), -i))] += 1
    assert {i: got[i]["quota"] for i in others} == dict(held)


def plain_divergence(rows, least, top):
    """The distances over all kept terms, one by one."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        away = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(o, sum(away(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, away(p[s][t], whole[t])) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_the_sum_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 50)
    draw = random.Random(6)
    rows = [(i, t, "en" if i else None, "b") for i, t in odd_rows()]
    rows += [(i, " ".join(draw.choices(["Ab", "aB", "é-É", "x1y", "İ", "日本", "q'r", "zz", sentence(i, 1)], k=12)), draw.choice(["en", "de"]), draw.choice(["a", "b", "c", "É", None])) for i in range(200)]
    rows += [(500, "only once", "xx", "a"), (501, "123", "xx", "b"), (502, None, "en", "empty")]
    got = divergence.source_divergence(sourced(spark, rows), top_terms=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_divergence(rows, 3, 5)
    assert divergence.source_divergence(sourced(spark, [])).isEmpty()


def plain_alignment(rows, folder):
    """Token by token: cut the bytes wherever tokens of both end, and link what shares a stretch."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment.byte_letters()
    found = []
    for _, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = (list(accumulate(map(len, parts))) for parts in (bytes_a, bytes_b))
        groups, cut = [], 0
        for edge in sorted(set(ends_a) & set(ends_b)):
            groups.append(([i for i, e in zip(a, ends_a) if cut < e <= edge], [i for i, e in zip(b, ends_b) if cut < e <= edge]))
            cut = edge
        found.append((len(a), len(b), groups, Counter((x, y) for xs, ys in groups for x in xs for y in ys)))
    documents = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for (i, _), (n_a, n_b, groups, links) in zip(rows, found):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((
            i, n_a, n_b, len(groups), sum(links.values()), sum(n for pair, n in links.items() if documents[pair] == best[pair[0]]),
            sum(n * documents[pair] for pair, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return sorted(out, key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_alignment_equals_a_search_for_shared_ends(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 40)
    draw = random.Random(8)
    parts = ["a", " ", "  ", "\n", "\t", "é", "é", "<s>", "<|endoftext|>", "日本語", "😀", "▁", "'ll", "12", "!?", " the", "ation", "\x00", "\xa0", "\x1c", "　", "aaaaaaaaa"]
    rows = [r for r in odd_rows() if len(r[1] or "") < 5000]
    rows += [(100 + i, "".join(draw.choices(parts, k=draw.randrange(25)))) for i in range(300)]
    rows += [(500, "x" * 700 + "=" * 900), (501, " " * 999)]
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS pairs", "2 AS row").write.parquet(f"{scratch}/documents.parquet")
    got = jobs.aligned_tokens(spark, scratch).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, got.collect()), key=str) == plain_alignment(rows, os.environ["TOKENIZER_DIR"])
    long = [(1, " " * 3_000_000 + "x"), (2, "\n " * 400_000)]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert all(r["n_groups"] > 0 for r in alignment.aligned_tokens(spark.createDataFrame(long, "doc_id bigint, text string"), *files).select("n_groups").collect())
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.with_pair_counts(alignment.aligned_tokens(none, *files)).isEmpty()
