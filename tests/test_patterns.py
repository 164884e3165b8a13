"""Quantile store, feature bundles, expected lifetimes and account linkage against plain computations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from math import ceil, floor

import pytest

from churnlens.operators import bundles, linkage, plan_history, quantile_store
from churnlens.operators.cleaning import clean_accounts
from tests.builders import table

USAGE = "feature_name string, usage_date date, usage_duration_secs bigint"


def test_quantiles_of_any_range_come_from_the_store(spark, scratch):
    draw, day = random.Random(1), lambda: date(2025, 1, 1) + timedelta(draw.randrange(200))
    rows = [("big", day(), int(draw.lognormvariate(5, 2))) for _ in range(60_000)]
    rows += [(f"small{i % 9}", day(), draw.randrange(50)) for i in range(300)] + [(None, day(), 1), ("big", None, 1), ("big", day(), None)]
    store, half = f"{scratch}/store", len(rows) // 2
    for load, some in enumerate((rows[:half], rows[half:], rows[half:])):
        quantile_store.add_usage(spark, store, spark.createDataFrame(some, USAGE), min(load, 1))  # the last one is a repeat
    ranges = [("2025-01-01", "2025-12-31"), ("2025-02-10", "2025-02-10"), ("2025-03-05", "2025-04-20")]
    wanted = defaultdict(list)
    for name, at, secs in rows:
        for a, b in ranges:
            if name and at and secs is not None and a <= str(at) <= b:
                wanted[a, b, name].append(secs)
    got = {(str(r[0]), str(r[1]), r[2]): r[3:] for r in quantile_store.duration_quantiles(spark, store, ranges).collect()}
    assert got.keys() == wanted.keys()
    for key, values in wanted.items():
        n, ordered = len(values), sorted(values)
        assert got[key][0] == n
        for q, value in zip((0.5, 0.9, 0.99), got[key][1:]):
            low, high = max(min(floor(q * n), ceil(q * n - 0.01 * n)), 1), max(ceil(q * n), floor(q * n + 0.01 * n))
            assert ordered[low - 1] <= value <= ordered[min(high, n) - 1] and value in ordered
    quarters = quantile_store.duration_quantiles(spark, store)
    assert quarters.where("feature_name = 'big'").agg({"n": "sum"}).first()[0] == len(wanted[(*ranges[0], "big")])


def test_bundles_equal_counting_all_sets(spark):
    draw = random.Random(2)
    found = [sorted({draw.choice("abcdeÉz") for _ in range(draw.randrange(1, 6))}) for _ in range(150)]
    got = bundles.feature_bundles(spark.createDataFrame([(f,) for f in found], "features array<string>"), "0.02").collect()
    count = Counter(s for f in found for n in range(1, len(f) + 1) for s in combinations(f, n))
    wanted = {}
    for items, n in count.items():
        if len(items) > 1 and n >= 3:  # 0.02 of 150
            for one in items:
                rest = tuple(x for x in items if x != one)
                wanted[rest, one] = (n, n / 150, n / count[rest], n / count[rest] / (count[one,] / 150))
    assert {(tuple(r[0]), r[1]): tuple(r[2:]) for r in got} == {k: pytest.approx(v) for k, v in wanted.items()}
    assert 3 in {r["baskets"] for r in got}
    assert bundles.feature_bundles(spark.createDataFrame([], "features array<string>")).isEmpty()


def test_only_sets_with_frequent_subsets_are_counted(spark, monkeypatch):
    assert bundles.larger_sets([(0, 1), (0, 2), (0, 3), (1, 2)]) == [(0, 1, 2)]
    monkeypatch.setattr(bundles, "SETS_AT_ONCE", 1)
    rows = [(["a", "b", "other"],), (["b"],), ([],), (None,), (["b", "a"],), (["a", "c"],)]
    found = spark.createDataFrame(rows, "features array<string>").repartition(3)
    assert bundles.count_sets(found, ["a", "b", "c"], [(0, 1), (0, 2), (1, 2)]) == [2, 1, 0]


def test_expected_steps_of_solved_examples():
    assert plan_history.expected_steps([("Pro", "Pro", 8), ("Pro", None, 2)]) == {"Pro": pytest.approx(5.0)}
    # E(a) = 1 + E(b) / 2, E(b) = 1 + E(a) / 2, so both are 2; from c one may get to d, which never ends.
    steps = [("a", "b", 1), ("a", None, 1), ("b", "a", 3), ("b", None, 3), ("c", "d", 1), ("c", None, 9), ("d", "d", 4)]
    assert plan_history.expected_steps(steps) == {"a": pytest.approx(2.0), "b": pytest.approx(2.0), "c": None, "d": None}
    assert plan_history.expected_steps([("a", "unseen", 1), ("a", None, 1)]) == {"a": None} and plan_history.expected_steps([]) == {}


def test_steps_equal_looking_every_thirty_days(spark):
    draw, as_of = random.Random(3), date(2025, 12, 31)
    rows, wanted = [], Counter()
    for i in range(200):
        start = date(2025, 1, 1) + timedelta(draw.randrange(400))
        cuts = sorted({start, *(start + timedelta(draw.randrange(1, 200)) for _ in range(draw.randrange(4)))})
        end = cuts[-1] + timedelta(draw.randrange(1, 90)) if draw.random() < 0.6 else None
        stretches = [(i, 1, start, a, b, draw.choice(["Pro", "Basic", None]), 1) for a, b in zip(cuts, [*cuts[1:], end])]
        rows += stretches
        at = lambda day: ("ended",) if end and day >= end else next(s[5] for s in reversed(stretches) if s[3] <= day)
        day = start
        while (following := day + timedelta(30)) <= as_of and at(day) != ("ended",):
            if at(day) and at(following):
                wanted[at(day), None if at(following) == ("ended",) else at(following)] += 1
            day = following
    history = spark.createDataFrame(
        rows, "subscription_id bigint, account_id bigint, start_date date, valid_from date, valid_to date, plan_tier string, seats bigint"
    )
    got = {(r["plan_tier"], r["next_plan"]): r["steps"] for r in plan_history.plan_steps(history, str(as_of)).collect()}
    assert got == dict(wanted)
    plans = {r["plan_tier"]: r for r in plan_history.plan_transition_lifetimes(history, str(as_of)).collect()}
    assert plans["Pro"]["ended"] == wanted["Pro", None] and plans["Pro"]["expected_months"] > 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_double_is_found(spark):
    draw = random.Random(4)
    words = ["Nova", "Zé", "Works", "Labs", "Group", "Analytics", "x"]
    names = [" ".join(draw.choices(words, k=draw.randrange(1, 4))) for _ in range(60)]
    names += ["".join(draw.choices("abcdefgh ", k=n)) for n in (38, 39, 40, 41, 42, 43, 90, 300)] + ["a", "ab", "abcd", "abcde"]
    changed = []
    for name in names * 2:  # invented doubles: up to three characters are put in, taken out or replaced
        text = list(name)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at:at + draw.randrange(2)] = draw.choice(["", "q", "é"])
        changed.append(f"  {''.join(text).upper()} ".replace(" ", draw.choice([" ", "  "])))
    rows = [{"account_id": i, "account_name": n, "country": draw.choice(["US", "DE"]), "industry": "FinTech"} for i, n in enumerate(names + changed)]
    rows += [{"account_id": 900, "country": "US", "industry": "FinTech"}, {"account_id": 901, "account_name": "Nova", "country": "US"}]
    accounts = clean_accounts(table(spark, "accounts", rows))
    known = [(r["account_id"], " ".join(r["account_name"].lower().split()), r["country"]) for r in accounts.collect() if r["account_name"] and r["industry"]]
    wanted = {}
    for i, name, country in known:
        near = [(distance(name, n), j) for j, n, c in known if j < i and c == country and abs(len(n) - len(name)) < 3]
        near = [(d, j) for d, j in near if d <= 2 and 5 * d <= max(len(name), len(known[j][1]) if known[j][0] == j else 0)]
        if near:
            wanted[i] = min(near)
    assert {r["account_id"]: (r["distance"], r["duplicate_of"]) for r in linkage.duplicate_accounts(accounts).collect()} == wanted
    assert {d for d, _ in wanted.values()} == {0, 1, 2}
