import hashlib

import numpy as np
import xxhash

from churnlens.llm import exact_copies, leaks, simhash
from churnlens.llm.components import component_roots
from tests.llm.texts import documents, odd_rows, sentence


def folded(text):
    return (text or "").encode().lower()


def test_copy_groups_equal_grouping_by_text(spark):
    rows = odd_rows()
    for block in (7, 8192):
        got = exact_copies.copy_groups(documents(spark, [r for r in rows if block > 7 or len(r[1] or "") < 1000]), block)
        wanted = set()
        for i, text in rows:
            if block == 7 and len(text or "") >= 1000:
                continue
            ids = {(j, folded(t)) for j, t in rows if folded(t) == folded(text)}
            keep = max((j for j, _ in ids if j is not None), default=None)
            wanted.add((i, keep, len(ids), i == keep, hashlib.sha256(folded(text)).hexdigest()))
        found = [tuple(r) for r in got.collect()]
        assert set(found) == wanted and len(found) == len(wanted)


def test_shared_addresses_never_merge_blocks(spark):
    """With an address that all blocks share at first, the names must still tell the blocks apart."""
    from pyspark.sql import functions as F

    def weak(block, seed):
        first = F.lit(0).cast("long") if seed == 0 else F.xxhash64(block)
        return F.struct(first.alias("a"), F.lit(seed).cast("long").alias("b"))

    blocks = spark.createDataFrame([(i, str(i % 4).encode()) for i in range(12)], "row int, block binary")
    named = exact_copies._named_blocks(blocks, weak).collect()
    assert len(named) == 12 and len({r["name"] for r in named}) == 4
    assert all((a["row"] % 4 == b["row"] % 4) == (a["name"] == b["name"]) for a in named for b in named)


def test_drop_copies_keeps_one_of_each_text_and_all_columns(spark):
    docs = documents(spark, [(1, "Same"), (2, "same"), (3, "other"), (None, "same"), (4, None), (5, "")])
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [2, 3, 5]


def test_filters_decide_by_row(spark):
    """Rows delivered twice, texts that share a doc_id and rows without one."""
    one, two, three = (sentence(i, 60) for i in (41, 42, 43))
    rows = [(1, one), (1, one), (1, two), (2, one), (None, three), (None, three), (None, one)]
    for drop in (exact_copies.drop_copies, simhash.drop_similar):
        kept = [(r["doc_id"], r["text"]) for r in drop(documents(spark, rows)).collect()]
        assert len(kept) == 3 and {t for _, t in kept} == {one, two, three} and (1, two) in kept and (None, one) not in kept
    benchmark = spark.createDataFrame([(1, one)], "item_id bigint, text string")
    kept = leaks.drop_leaks(documents(spark, rows), benchmark).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([(1, two), (None, three), (None, three)], key=str)


def plain_fingerprint(text, n):
    words = folded(text).split()
    shingles = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def brute_components(prints, distance):
    """Smallest doc_id reachable over links, by comparing all pairs."""
    least, changed = [i for i, _ in prints], True
    while changed:
        changed = False
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= distance and least[b] is not None and (least[a] is None or least[b] < least[a]):
                    least[a], changed = least[b], True
    return least


def test_similar_groups_equal_brute_force(spark):
    rows = odd_rows() + [(100 + i, sentence(9, 200 + i)) for i in range(30)]
    prints = [(i, plain_fingerprint(t, 4)) for i, t in rows]
    wanted = sorted(((i, f"{p:016x}", c) for (i, p), c in zip(prints, brute_components(prints, 4))), key=str)
    for tile in (3, 20_000):
        got = simhash.similar_groups(documents(spark, rows), tile=tile).collect()
        assert sorted(map(tuple, got), key=str) == wanted


def test_every_division_of_the_distance_finds_all_links(spark):
    """Random fingerprints with planted neighbours, under thresholds that the planner would not choose for so few rows."""
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 60, np.uint64)
    near = [x ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, k, replace=False))) for x in base for k in (3, 4, 5)]
    values = np.unique(np.concatenate((base, near)).astype(np.uint64))
    wanted = {frozenset((int(a), int(b))) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 4}
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print bigint")
    bits = list(range(64))
    for parts in ([(bits[:21], 1), (bits[21:42], 1), (bits[42:], 0)], [(bits[:32], 2), (bits[32:], 1)], [(bits[i::5], 0) for i in range(5)]):
        links = simhash._compared(simhash._tiled(simhash._filed(table, parts), 50), 4)
        roots = {r["a"]: r["b"] for r in component_roots(links).collect()}
        root = lambda v: roots.get(int(np.uint64(v).view(np.int64)), int(np.uint64(v).view(np.int64)))
        assert all(root(a) == root(b) for a, b in map(tuple, wanted))
        assert len(roots) < len(values) - 50


def test_thresholds_use_up_the_distance():
    both = np.full((64, 64), 25.0) + np.eye(64) * 25
    for total in (0, 100, 10**6, 10**10):
        parts = simhash.allotted(both * total / 100, total, 4)
        left_out = 64 - sum(len(bits) for bits, _ in parts)
        assert left_out == 0 and sum(t for _, t in parts) == 4 - len(parts) + 1
    assert len(simhash.allotted(both, 100, 4)) > len(parts)  # larger tables use longer keys


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5)]
    roots = {r["a"]: r["b"] for r in component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)}


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_copies.copy_groups(empty).isEmpty()
    assert simhash.similar_groups(empty).isEmpty()
    assert simhash.drop_similar(empty).isEmpty()


def test_drop_similar_keeps_the_first_document(spark):
    text = sentence(4, 400)
    docs = documents(spark, [(3, text), (2, text + "."), (9, sentence(5, 400)), (None, text)])
    kept = simhash.drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [2, 9]
