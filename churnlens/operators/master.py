"""The account master: one row per account with 45 feature and label columns.

It joins the account status table with the subscription, usage and ticket
rollups on ``account_id``. All inputs are already at account grain, so every
join is one-to-one and the sort-merge joins share one hash partitioning of
``account_id``. Whole-table figures (usage maxima, the revenue rank) are
computed as small aggregates and broadcast back, never with a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import (
    engagement_tier,
    high_risk_flag,
    revenue_tier_label,
    rnd,
    safe_div,
    tenure_group,
)
from churnlens.operators.cleaning import CleanTables, account_churn_status
from churnlens.operators.ranking import global_row_number
from churnlens.operators.rollups import subscription_rollup, ticket_rollup, usage_rollup
from churnlens.sources.workspace import checkpoint_root

ENGAGEMENT_WEIGHTS = (50.0, 50.0)

ZERO_FILLED = ["total_usage_events", "unique_features_used", "engagement_score", "total_tickets", "total_errors"]

MASTER_COLUMNS = [
    "account_id", "account_name", "industry", "country", "signup_date", "referral_source",
    "plan_tier", "seats", "is_trial_x", "is_churned",
    "total_subscriptions", "churned_subscriptions", "total_mrr", "avg_mrr", "total_arr",
    "max_tenure_months", "avg_tenure_months", "has_upgraded", "has_downgraded", "is_trial_y",
    "auto_renew_count", "sub_churn_rate",
    "total_usage_events", "total_usage_count", "total_usage_duration", "avg_usage_duration",
    "total_errors", "unique_features_used", "beta_feature_usage", "engagement_score",
    "total_tickets", "escalated_tickets", "avg_resolution_hours", "avg_first_response_mins",
    "avg_satisfaction", "urgent_tickets", "escalation_rate",
    "TenureGroup", "signup_month", "signup_year", "signup_quarter", "RevenueTier",
    "EngagementTier", "CLV", "HighRisk",
]


def engagement_score(usage_rolled: DataFrame, weights: tuple[float, float] = ENGAGEMENT_WEIGHTS) -> DataFrame:
    """Add the 0-100 engagement score to the usage rollup: feature breadth and usage volume,
    each relative to the busiest account.

    The maxima are one scalar subquery: computed once and used as constants
    by every task. A zero maximum or a null input gives a null score.
    """
    maxima = usage_rolled.agg(
        F.struct(F.max("unique_features_used").alias("features"), F.max("total_usage_count").alias("usage"))
    ).scalar()
    breadth = safe_div(F.col("unique_features_used"), maxima.getField("features")) * F.lit(weights[0])
    volume = safe_div(F.col("total_usage_count"), maxima.getField("usage")) * F.lit(weights[1])
    return usage_rolled.withColumn("engagement_score", rnd(breadth + volume, 2))


def revenue_tiers(accounts: DataFrame, sub_rolled: DataFrame) -> DataFrame:
    """Exact revenue rank (ties by account id) and quartile tier of every account.

    Tier t = max(1, ceil(4 (rank - 1) / (n - 1))) over the n accounts with
    revenue, which is pandas' ``qcut`` on the ranks; a single account is Low.
    Accounts without subscriptions get null rank and tier.
    """
    with_mrr = accounts.select("account_id").join(
        sub_rolled.select("account_id", "total_mrr"), "account_id", "left"
    )
    ranked_input = with_mrr.where(F.col("total_mrr").isNotNull())
    ranked = global_row_number(ranked_input, ["total_mrr", "account_id"], "revenue_rank")
    n = ranked.count()
    if n <= 1:
        tier = F.lit(1)
    else:
        # ceil(4 (rank - 1) / (n - 1)) in exact integer arithmetic.
        tier = F.greatest(F.lit(1), F.expr(f"(4 * (revenue_rank - 1) + {n - 2}) div {n - 1}"))
    tiers = ranked.select("account_id", "revenue_rank", revenue_tier_label(tier).alias("RevenueTier"))
    return (
        with_mrr.join(tiers, "account_id", "left")
        .select("account_id", "total_mrr", "revenue_rank", "RevenueTier")
    )


def account_labels(master: DataFrame) -> DataFrame:
    """Add tenure group, signup periods, engagement tier, CLV and the high-risk flag."""
    signup = F.col("signup_date")
    return master.select(
        "*",
        tenure_group(F.col("max_tenure_months")).alias("TenureGroup"),
        F.date_format(signup, "yyyy-MM").alias("signup_month"),
        F.year(signup).alias("signup_year"),
        F.when(signup.isNotNull(), F.concat(F.date_format(signup, "yyyy"), F.lit("Q"), F.quarter(signup)))
        .alias("signup_quarter"),
        engagement_tier(F.col("engagement_score")).alias("EngagementTier"),
        rnd(F.col("avg_tenure_months") * F.col("avg_mrr"), 2).alias("CLV"),
        high_risk_flag(F.col("engagement_score"), F.col("plan_tier"), F.col("max_tenure_months")).alias("HighRisk"),
    )


LABEL_COLUMNS = ["TenureGroup", "signup_month", "signup_year", "signup_quarter", "EngagementTier", "CLV", "HighRisk"]


def build_master(clean: CleanTables) -> DataFrame:
    """Assemble the 45-column account master from the cleaned tables."""
    usage = usage_rollup(clean.feature_usage, clean.subscriptions)
    return master_of_rollups(clean.accounts, clean.subscriptions, usage, ticket_rollup(clean.support_tickets))


def master_of_rollups(accounts: DataFrame, subscriptions: DataFrame, usage_rolled: DataFrame,
                      tickets_rolled: DataFrame) -> DataFrame:
    """Assemble the master from cleaned accounts and subscriptions and the rollups of usage and tickets."""
    status = account_churn_status(accounts).withColumnRenamed("is_trial", "is_trial_x")
    # Rollups read by more than one branch are checkpointed at account grain, so
    # each input table is scanned once: the subscription rollup feeds the join
    # and the revenue rank; the usage rollup feeds the score's maxima and the join.
    checkpoint_root(status.sparkSession)
    subs = subscription_rollup(subscriptions).checkpoint(eager=True).withColumnRenamed("is_trial", "is_trial_y")
    usage = engagement_score(usage_rolled.checkpoint(eager=True))
    tiers = revenue_tiers(accounts, subs).select("account_id", "RevenueTier")
    joined = (
        status.join(subs, "account_id", "left")
        .join(usage, "account_id", "left")
        .join(tickets_rolled, "account_id", "left")
        .join(tiers, "account_id", "left")
    )
    filled = joined.fillna(0, subset=ZERO_FILLED)
    return account_labels(filled).select(*MASTER_COLUMNS)
