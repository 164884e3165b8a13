"""Support reports: response targets missed, and the errors an account met before it wrote."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rnd, safe_div
from churnlens.operators.insights import seat_band
from churnlens.operators.rollups import subscription_accounts
from churnlens.sources.workspace import checkpoint_root

# Longest first response in minutes that still meets the target, per priority.
RESPONSE_TARGETS = {"urgent": 60, "high": 240, "medium": 480, "low": 1440}
MOST_AFFECTED = 5
CONTEXT_DAYS = 7


def support_sla_breaches(tickets: DataFrame, accounts: DataFrame,
                         targets: Mapping[str, int] = RESPONSE_TARGETS) -> DataFrame:
    """Tickets answered later than their priority's target, per week, plan and seat band.

    Tickets are counted per account and week before they meet the accounts, and those counts
    are stored, since both the totals and the list of the most affected accounts read them.
    """
    checkpoint_root(tickets.sparkSession)
    target = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("priority")]
    # Copies of a ticket are equal in every column.
    per_account = (
        tickets.select("ticket_id", "account_id", F.trunc("submitted_at", "week").alias("week_start"),
                       (F.col("first_response_time_minutes") > target).alias("late"))
        .dropna()
        .distinct()
        .groupBy("account_id", "week_start")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("late").alias("breaches"))
        .join(accounts.select("account_id", "plan_tier", "seats").dropna(), "account_id")
        .withColumn("seat_band", seat_band(F.col("seats")))
        .checkpoint()
    )
    keys = ["week_start", "plan_tier", "seat_band"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("breaches"), "account_id"))
    affected = (
        per_account.where(F.col("breaches") > 0).withColumn("rank", rank).where(F.col("rank") <= MOST_AFFECTED)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("rank", "account_id"))).getField("account_id").alias("most_affected"))
    )
    totals = per_account.groupBy(*keys).agg(F.sum("tickets").alias("tickets"), F.sum("breaches").alias("breaches"))
    return totals.join(affected, keys, "left").select(
        *keys, "tickets", "breaches", rnd(safe_div("breaches", "tickets") * 100.0, 2).alias("breach_rate_pct"),
        F.coalesce("most_affected", F.array().cast("array<bigint>")).alias("most_affected"),
    )


def daily_errors(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Errors per account, day and feature; only rows with errors, each subscription reduced before the join."""
    keys = ["usage_date", "feature_name"]
    return (
        usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
        .groupBy("subscription_id", *keys).agg(F.sum("error_count").alias("errors"))
        .where(F.col("errors") != 0)
        .join(subscription_accounts(subscriptions), "subscription_id")
        .groupBy("account_id", *keys).agg(F.sum("errors").alias("errors"))
    )


def with_error_context(tickets: DataFrame, errors: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """Add to each ticket its account's errors of the last ``days`` days and the feature with most of them.

    Errors are looked up once per account and day with tickets, by the exact day, so a busy
    account is spread over its days.
    """
    dated = tickets.withColumn("day", F.to_date("submitted_at"))
    per_feature = (
        dated.select("account_id", "day").distinct()
        .withColumn("usage_date", F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))))
        .join(errors, ["account_id", "usage_date"])
        .groupBy("account_id", "day", "feature_name").agg(F.sum("errors").alias("errors"))
    )
    named = F.col("feature_name").isNotNull() & (F.col("errors") > 0)
    context = per_feature.groupBy("account_id", "day").agg(
        F.sum("errors").alias("errors"),
        F.min(F.when(named, F.struct((-F.col("errors")).alias("most"), "feature_name"))).alias("worst"),
    )
    return dated.join(context, ["account_id", "day"], "left").select(
        *tickets.columns, F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        F.col("worst.feature_name").alias("worst_feature"),
    )
