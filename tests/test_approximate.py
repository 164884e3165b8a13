"""Approximate queries and the churn model against brute force and held-out accuracy."""

import math
import os

import pytest

from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_tables
from churnlens.operators.insights import approx_feature_reach, approx_usage_duration_quantiles
from churnlens.operators.master import build_master
from churnlens.operators.modeling import (
    MODEL_FEATURES, churn_driver_importance, churn_model_evaluation, train_churn_model,
)
from churnlens.operators.rollups import link_usage_to_accounts
from churnlens.sources.tables import read_raw_tables


def test_feature_reach_is_within_five_percent_and_exact_when_small(spark, small_dir):
    clean = clean_tables(read_raw_tables(spark, small_dir))
    approx = {r["feature_name"]: r for r in approx_feature_reach(clean.feature_usage, clean.subscriptions).collect()}
    linked = link_usage_to_accounts(clean.feature_usage, clean.subscriptions).where(F.col("feature_name").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in linked.groupBy("feature_name").agg(
        F.count(F.lit(1)), F.count_distinct("account_id")).collect()}
    assert set(approx) == set(exact)
    for name, (rows, accounts) in exact.items():
        assert approx[name]["usage_rows"] == rows
        estimate = approx[name]["accounts_approx"]
        if accounts <= 100:
            assert estimate == accounts
        else:
            assert abs(estimate - accounts) <= 0.05 * accounts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_duration_quantiles_fall_in_the_rank_band(spark, data_root, scale):
    clean = clean_tables(read_raw_tables(spark, os.path.join(data_root, scale)))
    got = {r["feature_name"]: r for r in approx_usage_duration_quantiles(clean.feature_usage).collect()}
    values = {}
    for r in clean.feature_usage.where(F.col("feature_name").isNotNull() & F.col("usage_duration_secs").isNotNull()).select(
            "feature_name", "usage_duration_secs").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[name][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = q * n
            allowed = [k for k in range(1, n + 1) if abs(k - target) <= 0.01 * n]
            if not allowed:
                # The band holds no whole rank for this n; the ranks next to q*n are the closest answers.
                allowed = [k for k in (math.floor(target), math.ceil(target)) if 1 <= k <= n]
            assert set(ranks) & set(allowed), (name, col, v)


def test_churn_model_scores_every_account_and_beats_chance_on_holdout(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    master = build_master(clean_tables(read_raw_tables(spark, folder)))
    model = train_churn_model(master)
    preds = model.predictions
    assert preds.count() == master.count()
    assert preds.where(F.col("churn_probability").isNull() | (F.col("churn_probability") < 0)
                       | (F.col("churn_probability") > 1)).count() == 0
    assert preds.where(F.col("in_holdout") != (F.pmod("account_id", F.lit(5)) == 0)).count() == 0
    assert model.holdout_auc is not None and not math.isnan(model.holdout_auc) and model.holdout_auc >= 0.6


def test_drivers_and_evaluation_describe_the_trained_model(spark, small_dir):
    master = build_master(clean_tables(read_raw_tables(spark, small_dir)))
    model = train_churn_model(master, max_iter=5)
    drivers = churn_driver_importance(master, model).collect()
    assert [r["feature"] for r in drivers] and {r["feature"] for r in drivers} == set(MODEL_FEATURES)
    assert sum(r["importance"] for r in drivers) == pytest.approx(1.0)
    assert [r["importance"] for r in drivers] == sorted((r["importance"] for r in drivers), reverse=True)
    churned = master.where("is_churned").agg(F.avg("total_mrr")).first()[0]
    assert next(r["mean_churned"] for r in drivers if r["feature"] == "total_mrr") == pytest.approx(churned)
    found = {r["metric"]: r["value"] for r in churn_model_evaluation(master, model).collect()}
    labelled = master.where("is_churned is not null")
    assert found["holdout_accounts"] == labelled.where("account_id % 5 = 0").count() > 0
    assert found["train_accounts"] == labelled.where("account_id % 5 <> 0").count()
    assert found["holdout_auc"] == model.holdout_auc and found["holdout_log_loss"] > 0
