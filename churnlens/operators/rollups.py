"""Rollups of subscriptions, usage and tickets to one row per account.

Each rollup is a single hash aggregate on ``account_id`` with map-side partial
aggregation, so a hot account is reduced inside every map task before the
shuffle. Usage, the largest table, is first joined to the accounts of its
subscriptions and then reduced to one row per account and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import exact_mean, exact_sum, rnd, safe_div
from churnlens.functions.columns import exact_sum_of_parts, exact_sum_of_scaled, scaled, scaled_parts

USAGE_TOTALS = ["events", "usage_count", "duration", "duration_n", "errors_high", "errors_low", "beta"]


def subscription_rollup(subscriptions: DataFrame) -> DataFrame:
    """Counts, revenue sums and means, tenure, flags and churn rate per account.

    ``total_mrr`` sums every subscription the account ever had, ended ones
    included, so it is lifetime billed MRR rather than current revenue.
    """
    rolled = (
        subscriptions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("total_subscriptions"),
            F.count_if(F.col("churn_flag")).alias("churned_subscriptions"),
            F.coalesce(exact_sum("mrr_amount"), F.lit(0.0)).alias("total_mrr"),
            exact_mean("mrr_amount").alias("avg_mrr"),
            F.coalesce(exact_sum("arr_amount"), F.lit(0.0)).alias("total_arr"),
            F.max("tenure_months").alias("max_tenure_months"),
            exact_mean("tenure_months").alias("avg_tenure_months"),
            F.coalesce(F.bool_or("upgrade_flag"), F.lit(False)).alias("has_upgraded"),
            F.coalesce(F.bool_or("downgrade_flag"), F.lit(False)).alias("has_downgraded"),
            F.coalesce(F.bool_or("is_trial"), F.lit(False)).alias("is_trial"),
            F.count_if(F.col("auto_renew_flag")).alias("auto_renew_count"),
        )
    )
    return rolled.withColumn(
        "sub_churn_rate", rnd(safe_div("churned_subscriptions", "total_subscriptions"), 3)
    )


def usage_measures(linked: DataFrame) -> DataFrame:
    """The measures of each usage row of an account as partial totals, which :func:`roll_up_accounts` sums."""
    errors_high, errors_low = scaled_parts("error_count")
    return linked.select(
        "subscription_id", "account_id", "feature_name",
        F.lit(1).cast("long").alias("events"),
        "usage_count",
        F.col("usage_duration_secs").alias("duration"),
        F.col("usage_duration_secs").isNotNull().cast("long").alias("duration_n"),
        errors_high.alias("errors_high"), errors_low.alias("errors_low"),
        F.coalesce(F.col("is_beta_feature"), F.lit(False)).cast("long").alias("beta"),
    )


def subscription_accounts(subscriptions: DataFrame) -> DataFrame:
    """(subscription_id, account_id) for subscriptions that belong to an account."""
    return subscriptions.where(F.col("account_id").isNotNull()).select("subscription_id", "account_id")


def link_usage_to_accounts(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every usage row with the ``account_id`` of its subscription; unlinked rows are dropped.

    The join is on ``subscription_id``. A subscription that holds a large share
    of the rows is split by adaptive skew-join handling; callers that only need
    totals should use :func:`usage_rollup`, which aggregates before joining.
    """
    return usage.join(subscription_accounts(subscriptions), "subscription_id", "inner")


def _join_accounts(rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``rows`` with the account of their subscription, found in a hash table instead of by sorting all rows."""
    return rows.join(subscription_accounts(subscriptions).hint("shuffle_hash"), "subscription_id", "inner")


def usage_rollup(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Usage events, counts, duration, errors, distinct features and beta use per account.

    The rows of a subscription are spread over all files, so a task that reads some of them could
    hardly add any up, but would hold them all in memory. Rows are thus shuffled as they are, in
    few columns, and added up where they meet their accounts.
    """
    needed = ["subscription_id", "feature_name", "usage_count", "usage_duration_secs", "error_count", "is_beta_feature"]
    return roll_up_accounts(usage_measures(_join_accounts(usage.select(*needed), subscriptions)))


def roll_up_features(partial: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The usage rollup from partial totals, of which a subscription and feature may have several rows."""
    return roll_up_accounts(_join_accounts(partial, subscriptions))


def roll_up_accounts(partial: DataFrame) -> DataFrame:
    """The usage rollup from partial totals per account and feature.

    They become one row per account and feature, so that features are counted without a set of
    them for each account.
    """
    totals = [F.sum(c).alias(c) for c in USAGE_TOTALS]
    partitions = int(partial.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows lie by subscription after their join, so they are added up in place before they move to their account.
    placed = partial.groupBy("subscription_id", "account_id", "feature_name").agg(*totals).repartition(partitions, "account_id")
    per_feature = placed.groupBy("account_id", "feature_name").agg(*totals)
    return per_feature.groupBy("account_id").agg(
        F.sum("events").alias("total_usage_events"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("total_usage_count"),
        F.coalesce(F.sum("duration"), F.lit(0)).alias("total_usage_duration"),
        safe_div(F.sum("duration"), F.sum("duration_n")).alias("avg_usage_duration"),
        F.coalesce(exact_sum_of_parts(F.sum("errors_high"), F.sum("errors_low")), F.lit(0.0)).alias("total_errors"),
        F.count("feature_name").alias("unique_features_used"),
        F.sum("beta").alias("beta_feature_usage"),
    )


def ticket_rollup(tickets: DataFrame) -> DataFrame:
    """Ticket counts, escalations, urgent tickets, mean latencies and satisfaction per account.

    ``escalation_rate`` is rounded to three decimals and then to two, so one
    escalation in 22 tickets gives 0.04.
    """
    return roll_up_scores(tickets_by_score(tickets, "satisfaction_score_filled"))


def tickets_by_score(tickets: DataFrame, score: str) -> DataFrame:
    """Partial ticket totals per account and satisfaction score."""
    return tickets.groupBy("account_id", F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("escalation_flag")).alias("escalated"),
        F.count_if(F.col("priority") == F.lit("urgent")).alias("urgent"),
        F.sum(scaled("resolution_time_hours")).alias("resolution_scaled"),
        F.count("resolution_time_hours").alias("resolution_n"),
        F.sum("first_response_time_minutes").alias("response"),
        F.count("first_response_time_minutes").alias("response_n"),
    )


def roll_up_scores(partial: DataFrame) -> DataFrame:
    """The ticket rollup from partial totals, of which an account and score may have several rows."""
    rated = F.sum(F.when(F.col("score").isNotNull(), F.col("tickets")))
    rating = exact_sum_of_scaled(F.sum(scaled("score") * F.col("tickets")))
    rolled = (
        partial.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.sum("tickets").alias("total_tickets"),
            F.sum("escalated").alias("escalated_tickets"),
            F.sum("urgent").alias("urgent_tickets"),
            rnd(safe_div(exact_sum_of_scaled(F.sum("resolution_scaled")), F.sum("resolution_n")), 2)
            .alias("avg_resolution_hours"),
            rnd(safe_div(F.sum("response"), F.sum("response_n")), 2).alias("avg_first_response_mins"),
            rnd(safe_div(rating, rated), 2).alias("avg_satisfaction"),
        )
    )
    return rolled.withColumn(
        "escalation_rate", rnd(rnd(safe_div("escalated_tickets", "total_tickets"), 3), 2)
    )
