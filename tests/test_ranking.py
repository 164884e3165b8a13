"""Exact global ranks and quantiles against brute force."""

import random

import numpy as np
import pytest

from churnlens.operators.ranking import exact_quantiles, global_row_number


def test_global_row_number_matches_sorting_with_heavy_ties(spark):
    rng = random.Random(7)
    # A third of the rows share one value, the rest are spread out.
    rows = [(i, 0.0 if i % 3 == 0 else float(rng.randint(1, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "account_id long, total_mrr double")
    ranked = global_row_number(df, ["total_mrr", "account_id"], "rank")
    got = {r["account_id"]: r["rank"] for r in ranked.collect()}
    expected = {acc: i + 1 for i, (acc, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 400)) for _ in range(5000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.5, 0.99, 0.0, 1.0])
    arr = np.array([v for v in values if v is not None])
    assert got == pytest.approx([np.percentile(arr, q * 100) for q in (0.5, 0.99, 0.0, 1.0)], abs=1e-9)


def test_error_cap_example_and_empty(spark):
    df = spark.createDataFrame([(v,) for v in [0, 0, 1, 2, 100, None]], "v long")
    assert exact_quantiles(df, "v", [0.99])[0] == pytest.approx(96.08)
    empty = spark.createDataFrame([(None,)], "v long")
    assert exact_quantiles(empty, "v", [0.5]) == [None]
