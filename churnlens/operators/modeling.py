"""Churn model, churn drivers and the support workload forecast.

The churn model is a Spark ML gradient-boosted tree model trained on the account master's
subscription, usage and ticket columns; it never sees the churn label's
sources (the label itself, the churn log or account text). Accounts whose id
is a multiple of five form a fixed holdout that never trains, and the model's
area under the ROC curve on that holdout is reported with the predictions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rnd
from churnlens.sources.workspace import checkpoint_root

log = logging.getLogger(__name__)

# Master columns the model may learn from: subscription, usage and ticket history.
MODEL_FEATURES = [
    "total_subscriptions", "churned_subscriptions", "total_mrr", "avg_mrr", "total_arr", "max_tenure_months",
    "avg_tenure_months", "has_upgraded", "has_downgraded", "is_trial_y", "auto_renew_count", "sub_churn_rate",
    "total_usage_events", "total_usage_count", "total_usage_duration", "avg_usage_duration", "total_errors",
    "unique_features_used", "beta_feature_usage", "engagement_score",
    "total_tickets", "escalated_tickets", "avg_resolution_hours", "avg_first_response_mins", "avg_satisfaction",
    "urgent_tickets", "escalation_rate",
]
HOLDOUT_MODULUS = 5
SEED = 20240101
MIN_PARTITIONS = 16
ACCOUNTS_PER_PARTITION = 50_000
FORECAST_DAYS = 28
FORECAST_HALF_LIFE_WEEKS = 8


def holdout_flag(account_id: F.Column) -> F.Column:
    return F.pmod(account_id, F.lit(HOLDOUT_MODULUS)) == 0


def model_features(master: DataFrame) -> DataFrame:
    """account_id, label, holdout flag and one double per feature plus a missing indicator.

    A rollup an account lacks leaves its columns null; the value becomes 0 and
    the indicator 1, so the trees can tell "none" from "zero".
    """
    cols = [F.col("account_id"), F.col("is_churned"), holdout_flag(F.col("account_id")).alias("in_holdout")]
    for c in MODEL_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}__missing"))
    return master.select(*cols)


@dataclass(frozen=True)
class ChurnModel:
    """A trained churn model with its holdout predictions."""

    model: PipelineModel
    predictions: DataFrame
    holdout_auc: float | None
    feature_columns: list[str]


def training_partitions(master: DataFrame) -> int:
    """Partitions to train on: at most as many as for a shuffle, and no more than the accounts need.

    Every level of every tree is a job over all partitions, each of which reports to the driver.
    """
    most = int(master.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(MIN_PARTITIONS, ceil(master.count() / ACCOUNTS_PER_PARTITION)))


def train_churn_model(master: DataFrame, max_iter: int = 40, max_depth: int = 4) -> ChurnModel:
    """Train on labelled non-holdout accounts and score every account."""
    # Rows are sampled by their place in a partition, so partitions and order must follow from the accounts alone.
    checkpoint_root(master.sparkSession)
    partitions = training_partitions(master)
    placed = model_features(master).repartition(partitions, "account_id").sortWithinPartitions("account_id")
    inputs = [c for c in placed.columns if c not in ("account_id", "is_churned", "in_holdout")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    # Training and scoring make many passes over the features, so each account's vector is put together only once.
    features = assembler.transform(placed).select("account_id", "is_churned", "in_holdout", "features").checkpoint(eager=True)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=0.1, subsamplingRate=0.8, seed=SEED)
    train = features.where(~F.col("in_holdout") & F.col("is_churned").isNotNull()).withColumn(
        "label", F.col("is_churned").cast("double")
    )
    trees = gbt.fit(train)
    scored = trees.transform(features).select(
        "account_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        "in_holdout",
        "is_churned",
    )
    holdout = scored.where(F.col("in_holdout") & F.col("is_churned").isNotNull()).select(
        F.col("churn_probability").alias("rawPrediction"), F.col("is_churned").cast("double").alias("label")
    )
    auc = None
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(holdout)
    log.info("churn model holdout AUC: %s", auc)
    return ChurnModel(PipelineModel([assembler, trees]), scored.select("account_id", "churn_probability", "in_holdout"), auc, inputs)


def churn_driver_importance(master: DataFrame, trained: ChurnModel | None = None) -> DataFrame:
    """Features ranked by their importance in the churn model, with their churned and retained means.

    Importances come from the trained trees (one number per feature, so the
    table is as small as the feature list); the class means show the
    direction in which each feature moves with churn.
    """
    trained = trained or train_churn_model(master)
    gbt = trained.model.stages[-1]
    importances = gbt.featureImportances.toArray().tolist()
    # Fold each missing indicator into its feature.
    per_feature = {c: 0.0 for c in MODEL_FEATURES}
    for name, value in zip(trained.feature_columns, importances):
        per_feature[name.split("__")[0]] += float(value)
    means = master.agg(*[
        F.avg(F.when(F.col("is_churned"), F.col(c).cast("double"))).alias(f"c__{c}") for c in MODEL_FEATURES
    ] + [
        F.avg(F.when(~F.col("is_churned"), F.col(c).cast("double"))).alias(f"r__{c}") for c in MODEL_FEATURES
    ])
    stacked = means.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(importance).alias("importance"),
                 F.col(f"c__{c}").alias("mean_churned"), F.col(f"r__{c}").alias("mean_retained"))
        for c, importance in per_feature.items()
    ])))
    # One row per model feature, so the ordered window below is small by construction.
    ranked = stacked.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("importance"), "feature"))
    )
    return ranked.select("rank", "feature", "importance", "mean_churned", "mean_retained").orderBy("rank", "feature")


def support_workload_forecast(tickets: DataFrame, days: int = FORECAST_DAYS,
                              half_life_weeks: float = FORECAST_HALF_LIFE_WEEKS) -> DataFrame:
    """Daily distinct tickets per priority for the ``days`` after the last submitted day.

    A seasonal-average forecast: each future day gets the mean (and a normal
    95% band) of the same weekday over the whole history, counting days without
    tickets as zero. A week weighs half as much as one ``half_life_weeks`` later.
    """
    # One row per day and priority; checkpointed because three branches below read it.
    checkpoint_root(tickets.sparkSession)
    daily = (
        tickets.where(F.col("submitted_at").isNotNull())
        .groupBy(F.to_date("submitted_at").alias("day"), "priority")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
        .checkpoint(eager=True)
    )
    first_day, last_day = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    priorities = daily.select("priority").distinct()
    # One row per priority and day of the history.
    calendar = priorities.withColumn("first_day", first_day).withColumn("last_day", last_day).select(
        "priority", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"),
    )
    # Null priority is a series of its own, so the joins compare priorities null-safely.
    history = calendar.join(
        daily.withColumnRenamed("priority", "_p").withColumnRenamed("day", "_d"),
        (F.col("day") == F.col("_d")) & F.col("priority").eqNullSafe(F.col("_p")), "left",
    ).select(
        "priority", F.dayofweek("day").alias("dow"), F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.pow(F.lit(0.5), F.floor(F.date_diff("last_day", "day") / 7) / half_life_weeks).alias("weight"),
    )
    means = history.groupBy("priority", "dow").agg(
        (F.sum(F.col("weight") * F.col("tickets")) / F.sum("weight")).alias("mean"),
        (F.sum(F.col("weight") * F.col("tickets") * F.col("tickets")) / F.sum("weight")).alias("square"),
    )
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("square") - F.col("mean") * F.col("mean")))
    profile = means.select("priority", "dow", "mean", spread.alias("sd"))
    horizon = priorities.withColumn("last_day", last_day).select(
        "priority", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", days))).alias("day")
    ).withColumn("dow", F.dayofweek("day"))
    return (
        horizon.join(
            profile.withColumnRenamed("priority", "_p").withColumnRenamed("dow", "_dow"),
            F.col("priority").eqNullSafe(F.col("_p")) & (F.col("dow") == F.col("_dow")), "left",
        )
        .select(
            "day", "priority",
            rnd(F.col("mean"), 2).alias("forecast_tickets"),
            rnd(F.greatest(F.lit(0.0), F.col("mean") - 1.96 * F.coalesce("sd", F.lit(0.0))), 2).alias("lower_95"),
            rnd(F.col("mean") + 1.96 * F.coalesce("sd", F.lit(0.0)), 2).alias("upper_95"),
        )
        .orderBy("day", F.asc_nulls_first("priority"))
    )



def churn_model_evaluation(master: DataFrame, trained: ChurnModel) -> DataFrame:
    """Holdout quality of a trained churn model as (metric, value) rows.

    Area under the ROC curve, log loss (probabilities clipped to [1e-15, 1 - 1e-15]),
    the number of accounts trained on and scored in the holdout, and the
    holdout's churn rate for reference.
    """
    labelled = trained.predictions.join(master.select("account_id", "is_churned"), "account_id").where(
        F.col("is_churned").isNotNull()
    )
    p = F.least(F.greatest(F.col("churn_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("is_churned").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    holdout = F.col("in_holdout")
    agg = labelled.agg(
        F.avg(F.when(holdout, loss)).alias("log_loss"),
        F.count_if(~holdout).alias("train"),
        F.count_if(holdout).alias("scored"),
        F.avg(F.when(holdout, y)).alias("churn_rate"),
    )
    rows = F.array(
        F.struct(F.lit(0).alias("_pos"), F.lit("holdout_auc").alias("metric"),
                 F.lit(trained.holdout_auc).cast("double").alias("value")),
        F.struct(F.lit(1).alias("_pos"), F.lit("holdout_log_loss").alias("metric"), F.col("log_loss").alias("value")),
        F.struct(F.lit(2).alias("_pos"), F.lit("train_accounts").alias("metric"),
                 F.col("train").cast("double").alias("value")),
        F.struct(F.lit(3).alias("_pos"), F.lit("holdout_accounts").alias("metric"),
                 F.col("scored").cast("double").alias("value")),
        F.struct(F.lit(4).alias("_pos"), F.lit("holdout_churn_rate").alias("metric"),
                 F.col("churn_rate").alias("value")),
    )
    return agg.select(F.inline(rows)).orderBy("_pos").drop("_pos")
