"""Who leaves, when and why: survival, win-back, use before cancellation, feature lift, feedback, label changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.functions import engagement_tier, exact_sum, high_risk_flag, rnd, safe_div, tenure_group, trim_text
from churnlens.operators.cleaning import DAYS_PER_MONTH, subscription_tenure
from churnlens.operators.master import engagement_score, revenue_tiers
from churnlens.operators.rollups import subscription_accounts, subscription_rollup
from churnlens.sources.workspace import checkpoint_root

WINBACK_REASONS = ("budget", "pricing")
WEEKS_BEFORE_CHURN = 12

# A word is a run of letters, combining marks and digits of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def subscription_survival(subscriptions: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Kaplan-Meier survival per plan and age in 30-day months.

    A subscription that still runs on ``as_of`` counts as at risk up to its present age and
    never as ended, so young subscriptions do not flatter retention. Subscriptions are counted
    per plan and age first; everything after that works on those few rows.
    """
    today = F.lit(as_of).cast("date")
    ended = F.col("end_date").isNotNull() & (F.col("end_date") <= today)
    counts = (
        subscriptions.where(F.col("plan_tier").isNotNull())
        .select("plan_tier", ended.alias("has_ended"),
                F.datediff(F.when(ended, F.col("end_date")).otherwise(today), "start_date").alias("days"))
        .where(F.col("days") >= 0)
        .groupBy("plan_tier", F.floor(F.col("days") / DAYS_PER_MONTH).cast("int").alias("age_months"))
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.count_if("has_ended").alias("ended"))
    )
    # Fill the gaps: ages at which no subscription stands get zero counts.
    by_age = Window.partitionBy("plan_tier").orderBy("age_months")
    previous = F.coalesce(F.lag("age_months").over(by_age), F.lit(-1))
    gaps = counts.withColumn("first", previous + 1)
    counted = F.col("age") == F.col("age_months")
    every_age = gaps.withColumn("age", F.explode(F.sequence("first", "age_months"))).select(
        "plan_tier", F.col("age").alias("age_months"),
        *[F.when(counted, F.col(c)).otherwise(0).alias(c) for c in ["subscriptions", "ended"]],
    )
    at_risk = F.sum("subscriptions").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = F.lit(1.0) - F.col("ended") / F.col("at_risk")
    return every_age.withColumn("at_risk", at_risk).select(
        "plan_tier", "age_months", "at_risk", "ended",
        F.product(kept).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"),
    )


def winback_campaign_list(accounts: DataFrame, subscriptions: DataFrame, events: DataFrame,
                          as_of: str = AS_OF_DEFAULT, reasons: Sequence[str] = WINBACK_REASONS) -> DataFrame:
    """Accounts whose last cancellation up to ``as_of`` has one of ``reasons`` and that run no subscription.

    The churn flags are ignored: they disagree with the cancellation log.
    """
    today = F.lit(as_of).cast("date")
    last = (
        events.where((F.col("churn_date") <= today) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max(F.struct("churn_date", "churn_event_id", "reason_code", "feedback_text")).alias("last"))
        .select("account_id", "last.churn_date", "last.reason_code", "last.feedback_text")
        .where(F.col("reason_code").isin(*reasons))
    )
    started = F.col("start_date").isNull() | (F.col("start_date") <= today)
    running = started & (F.col("end_date").isNull() | (F.col("end_date") > today))
    revenue = (
        subscriptions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.coalesce(exact_sum("mrr_amount"), F.lit(0.0)).alias("total_mrr"), F.bool_or(running).alias("running"))
    )
    return (
        accounts.select("account_id", "account_name", "plan_tier")
        .join(last, "account_id")
        .join(revenue, "account_id", "left")
        .where(~F.coalesce("running", F.lit(False)))
        .select("account_id", "account_name", "plan_tier", "churn_date", "reason_code", "feedback_text", "total_mrr")
        .orderBy(F.desc_nulls_last("total_mrr"), "account_id")
    )


def usage_before_churn(usage: DataFrame, subscriptions: DataFrame, events: DataFrame,
                       weeks: int = WEEKS_BEFORE_CHURN) -> DataFrame:
    """Weekly usage in the ``weeks`` weeks before each cancellation, per reason.

    Usage is reduced to one row per account and day, and cancellations to one per account, day
    and reason. Both meet on the account and a span of days as long as the whole window, so
    that a busy account is spread over many keys and each cancellation looks at two spans.
    """
    span = 7 * weeks
    daily = (
        usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
        .groupBy("subscription_id", "usage_date")
        .agg(F.sum("usage_count").alias("used"))
        .join(subscription_accounts(subscriptions), "subscription_id")
        .groupBy("account_id", "usage_date")
        .agg(F.coalesce(F.sum("used"), F.lit(0)).alias("used"))
        .withColumn("span", F.floor(F.unix_date("usage_date") / span))
    )
    churned = (
        events.dropna(subset=["churn_date", "account_id", "reason_code"])
        .groupBy("account_id", "churn_date", "reason_code")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    last_span = F.floor((F.unix_date("churn_date") - 1) / span)
    days_before = F.datediff("churn_date", "usage_date")
    weekly = (
        churned.withColumn("span", F.explode(F.array(last_span - 1, last_span)))
        .join(daily, ["account_id", "span"])
        .where(days_before.between(1, span))
        .groupBy("account_id", "churn_date", "reason_code", "events",
                 F.ceil(days_before / 7).cast("int").alias("weeks_before"))
        .agg(F.sum("used").alias("used"))
        .groupBy("reason_code", "weeks_before")
        .agg(F.sum("events").alias("active_events"), F.sum(F.col("used") * F.col("events")).alias("usage_count"))
    )
    all_weeks = churned.groupBy("reason_code").agg(F.sum("events").alias("events")).withColumn(
        "weeks_before", F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    )
    return (
        all_weeks.join(weekly, ["reason_code", "weeks_before"], "left")
        .fillna(0, subset=["active_events", "usage_count"])
        .select("reason_code", "weeks_before", "events", "active_events", "usage_count",
                safe_div("usage_count", "events").alias("avg_usage_count"))
    )


def feature_retention_lift(usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churn rate of the accounts that use each feature against that of all other accounts."""
    labelled = accounts.where(F.col("churn_flag").isNotNull()).select("account_id", "churn_flag")
    totals = labelled.agg(
        F.struct(F.count(F.lit(1)).alias("accounts"), F.count_if("churn_flag").alias("churned"))
    ).scalar()
    users = (
        usage.where(F.col("subscription_id").isNotNull() & F.col("feature_name").isNotNull())
        .select("subscription_id", "feature_name").distinct()
        .join(subscription_accounts(subscriptions), "subscription_id")
        .select("account_id", "feature_name").distinct()
        .join(labelled, "account_id")
        .groupBy("feature_name")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("churn_flag").alias("churned_users"))
    )
    counts = users.select(
        "feature_name", "users", (totals.getField("accounts") - F.col("users")).alias("non_users"),
        "churned_users", (totals.getField("churned") - F.col("churned_users")).alias("churned_non_users"),
    )
    return counts.select(
        "*",
        rnd(safe_div("churned_users", "users") * 100.0, 2).alias("user_churn_pct"),
        rnd(safe_div("churned_non_users", "non_users") * 100.0, 2).alias("non_user_churn_pct"),
    ).withColumn("gap_pct", rnd(F.col("user_churn_pct") - F.col("non_user_churn_pct"), 2))


def churn_feedback_terms(raw_events: DataFrame) -> DataFrame:
    """How typical each word of the cancellation feedback is of each reason.

    Takes the raw log, because cleaning fills in a text where there was no feedback. A word
    counts once per event; ``lift`` is its share of the reason's events over its share of all.
    """
    feedback = raw_events.select(
        F.lower(trim_text("reason_code")).alias("reason_code"), trim_text("feedback_text").alias("feedback")
    ).dropna()
    words = F.array_distinct(F.transform(F.regexp_extract_all("feedback", F.lit(WORD_PATTERN), F.lit(0)), F.lower))
    per_reason = feedback.groupBy("reason_code").agg(F.count(F.lit(1)).alias("feedback_events"))
    all_events = feedback.agg(F.count(F.lit(1))).scalar()
    counts = (
        feedback.select("reason_code", F.explode(words).alias("word"))
        .groupBy("reason_code", "word").agg(F.count(F.lit(1)).alias("events"))
        .withColumn("word_events", F.sum("events").over(Window.partitionBy("word")))
    )
    return counts.join(per_reason, "reason_code").select(
        "reason_code", "word", "events", "feedback_events",
        (F.col("events") / F.col("feedback_events") / (F.col("word_events") / all_events)).alias("lift"),
    )


def _known_on(column: str, day: str) -> F.Column:
    return F.col(column).isNull() | (F.col(column) <= F.lit(day).cast("date"))


def _labels_on(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, day: str) -> DataFrame:
    """The four labels of every account known on ``day``; ``usage`` is already reduced and cut to that day."""
    known = accounts.where(_known_on("signup_date", day))
    end = F.when(_known_on("end_date", day), F.col("end_date"))
    running = subscriptions.where(_known_on("start_date", day)).withColumn("end_date", end).withColumn(
        "tenure_months", subscription_tenure(F.col("start_date"), F.col("end_date"), day)
    )
    rolled = subscription_rollup(running).select("account_id", "total_mrr", "max_tenure_months").checkpoint()
    used = (
        usage.join(subscription_accounts(running), "subscription_id")
        .groupBy("account_id", "feature_name").agg(F.sum("used").alias("used"))
        .groupBy("account_id")
        .agg(F.count("feature_name").alias("unique_features_used"),
             F.coalesce(F.sum("used"), F.lit(0)).alias("total_usage_count"))
        .checkpoint()
    )
    score, tenure = F.col("engagement_score"), F.col("max_tenure_months")
    return (
        known.join(rolled.drop("total_mrr"), "account_id", "left")
        .join(engagement_score(used).select("account_id", "engagement_score"), "account_id", "left")
        .join(revenue_tiers(known, rolled).select("account_id", "RevenueTier"), "account_id", "left")
        .fillna(0, subset=["engagement_score"])
        .select("account_id", tenure_group(tenure).alias("TenureGroup"), engagement_tier(score).alias("EngagementTier"),
                "RevenueTier", high_risk_flag(score, F.col("plan_tier"), tenure).cast("string").alias("HighRisk"))
    )


def quarter_end_before(day: str) -> str:
    year, month = int(day[:4]), int(day[5:7])
    return str(date(year, month - (month - 1) % 3, 1) - timedelta(days=1))


def account_label_changes(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                          as_of: str = AS_OF_DEFAULT, previous: str | None = None) -> DataFrame:
    """Accounts whose tenure group, engagement tier, revenue tier or risk flag differs between two days.

    ``previous`` is by default the end of the quarter before ``as_of``.

    The labels of each day use only what was known on it: later signups, subscriptions and usage
    are left out, and an end that was still to come counts as none. Usage is scanned once and
    reduced per subscription and feature, apart for rows known on one day and on both.
    """
    checkpoint_root(accounts.sparkSession)
    days = {"before": previous or quarter_end_before(as_of), "after": as_of}
    reduced = (
        usage.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id", "feature_name", *[_known_on("usage_date", d).alias(n) for n, d in days.items()])
        .agg(F.sum("usage_count").alias("used"))
        .checkpoint()
    )
    before, after = (_labels_on(accounts, subscriptions, reduced.where(n), d).alias(n) for n, d in days.items())
    changes = F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"before.{c}").alias("before"), F.col(f"after.{c}").alias("after"))
        for c in ["TenureGroup", "EngagementTier", "RevenueTier", "HighRisk"]
    ])
    return (
        before.join(after, "account_id").select("account_id", F.inline(changes))
        .where(~F.col("before").eqNullSafe(F.col("after")))
    )
