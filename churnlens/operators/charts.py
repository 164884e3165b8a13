"""The tables behind the exploration charts: churn share, rates, histogram, reasons, trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import TENURE_GROUPS, rnd, safe_div, tenure_group_ordinal

HISTOGRAM_BINS = 30


def churn_share(master: DataFrame) -> DataFrame:
    """Retained and churned account counts with their share of all accounts (1 dp)."""
    agg = master.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_churned")).alias("churned"))
    rows = F.array(
        F.struct(F.lit(0).alias("_pos"), F.lit("Retained").alias("label"),
                 (F.col("total") - F.col("churned")).alias("accounts")),
        F.struct(F.lit(1).alias("_pos"), F.lit("Churned").alias("label"), F.col("churned").alias("accounts")),
    )
    return (
        agg.select("total", F.inline(rows))
        .select("_pos", "label", "accounts",
                rnd(safe_div("accounts", "total") * F.lit(100.0), 1).alias("share_pct"))
        .orderBy("_pos")
        .drop("_pos")
    )


def _churn_rate_pct():
    """100 times the churned accounts over the labelled ones, unrounded."""
    return safe_div(F.count_if(F.col("is_churned")) * F.lit(100.0), F.count_if(F.col("is_churned").isNotNull()))


def churn_rate_by_plan(master: DataFrame) -> DataFrame:
    """Unrounded churn rate per plan tier, lowest first."""
    return (
        master.where(F.col("plan_tier").isNotNull())
        .groupBy("plan_tier")
        .agg(_churn_rate_pct().alias("churn_rate_pct"))
        .orderBy(F.asc_nulls_last("churn_rate_pct"), "plan_tier")
    )


def churn_rate_by_tenure(master: DataFrame) -> DataFrame:
    """Churn rate of all five tenure groups in natural order; a group with no labelled account is null."""
    spark = master.sparkSession
    groups = spark.createDataFrame([(g,) for g in TENURE_GROUPS], "TenureGroup string")
    rates = master.groupBy("TenureGroup").agg(_churn_rate_pct().alias("churn_rate_pct"))
    return (
        groups.join(rates, "TenureGroup", "left")
        .orderBy(tenure_group_ordinal(F.col("TenureGroup")))
        .select("TenureGroup", "churn_rate_pct")
    )


def engagement_histogram(master: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of engagement score per churn class, each class over its own range.

    A class whose scores are all equal spans value +/- 0.5. The maximum falls in
    the last bin; empty bins are listed with a zero count.
    """
    scored = master.where(F.col("is_churned").isNotNull() & F.col("engagement_score").isNotNull()).select(
        "is_churned", F.col("engagement_score").alias("s")
    )
    bounds = scored.groupBy("is_churned").agg(F.min("s").alias("lo"), F.max("s").alias("hi")).select(
        "is_churned",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # At most two classes, so the bounds table is tiny.
    def edge(i):
        return F.col("lo") + i * F.col("w")

    guess = F.floor((F.col("s") - F.col("lo")) / F.col("w")).cast("int")
    idx = (
        F.when(F.col("s") < edge(guess), guess - 1)
        .when(F.col("s") >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    counts = (
        scored.join(F.broadcast(bounds), "is_churned")
        .select("is_churned", (F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)) + 1).alias("bin"))
        .groupBy("is_churned", "bin")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    grid = bounds.select("is_churned", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["is_churned", "bin"], "left")
        .select(
            "is_churned",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        )
        .orderBy(F.desc("is_churned"), "bin")
    )


def reason_counts(raw_events: DataFrame) -> DataFrame:
    """Events per raw reason code exactly as stored, most frequent first; nulls dropped."""
    return (
        raw_events.where(F.col("reason_code").isNotNull())
        .groupBy("reason_code")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), "reason_code")
    )


def retention_trend(cohorts: DataFrame) -> DataFrame:
    """Retention rate per signup month, in month order, from the cohort report."""
    return cohorts.select("signup_month", "RetentionRate_pct").orderBy("signup_month")
