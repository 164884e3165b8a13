"""Insight tables: revenue at stake, reason shares, cohort extremes, drill-downs and
operational breakdowns of usage, upgrades and support.

Usage-based tables reduce usage per subscription (and feature or month)
before joining it to accounts, so the busiest subscription costs no more than
any other once the map-side aggregate has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import exact_sum, rnd, safe_div
from churnlens.functions.columns import exact_sum_of_scaled, scaled
from churnlens.operators.reports import cleaned_reason, segment_summary
from churnlens.operators.rollups import subscription_accounts
from churnlens.sources.workspace import checkpoint_root

RECOVERY_RATE_DEFAULT = 0.2
TOP_FEATURES = 5
# Seat bands for support latency: inclusive upper bounds and labels.
SEAT_BANDS = [(10, "1-10"), (50, "11-50"), (200, "51-200")]
SEAT_BAND_LAST = "201+"
# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error.
REACH_SKETCH_LG_K = 14


def _metric(core: DataFrame, label: str) -> Column:
    return F.first(F.when(F.col("Metric") == F.lit(label), F.col("Value")), ignorenulls=True)


def revenue_impact(core: DataFrame, recovery: float = RECOVERY_RATE_DEFAULT) -> DataFrame:
    """Share of MRR lost to churn, MRR regained at ``recovery``, and the CLV gap, from the KPI rows."""
    wide = core.agg(
        _metric(core, "Total MRR ($)").alias("mrr"),
        _metric(core, "MRR Lost to Churn ($)").alias("lost"),
        _metric(core, "Avg CLV - Active ($)").alias("clv_active"),
        _metric(core, "Avg CLV - Churned ($)").alias("clv_churned"),
    )
    rows = F.array(
        F.struct(F.lit(0).alias("_pos"), F.lit("mrr_lost_share_pct").alias("metric"),
                 rnd(safe_div("lost", "mrr") * F.lit(100.0), 1).alias("value")),
        F.struct(F.lit(1).alias("_pos"), F.lit("mrr_recovered").alias("metric"),
                 rnd(F.col("lost") * F.lit(float(recovery)), 2).alias("value")),
        F.struct(F.lit(2).alias("_pos"), F.lit("clv_gap").alias("metric"),
                 rnd(F.col("clv_active") - F.col("clv_churned"), 2).alias("value")),
    )
    return wide.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def reason_share(raw_events: DataFrame) -> DataFrame:
    """Events and share of all reasoned events (1 dp) per cleaned reason code."""
    counts = (
        raw_events.select(cleaned_reason().alias("reason_code"))
        .where(F.col("reason_code").isNotNull())
        .groupBy("reason_code")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = counts.agg(F.sum("events")).scalar()
    return (
        counts.select("reason_code", "events",
                      rnd(safe_div(F.col("events"), total) * F.lit(100.0), 1).alias("share_pct"))
        .orderBy(F.desc("events"), "reason_code")
    )


def cohort_extremes(cohorts: DataFrame) -> DataFrame:
    """Best and worst signup month by retention rate; ties go to the earliest month."""
    rated = cohorts.where(F.col("RetentionRate_pct").isNotNull())
    row = F.struct("signup_month", "RetentionRate_pct", "TotalAccounts")
    agg = rated.agg(
        F.min_by(row, F.struct((-F.col("RetentionRate_pct")).alias("r"), F.col("signup_month").alias("m"))).alias("best"),
        F.min_by(row, F.struct(F.col("RetentionRate_pct").alias("r"), F.col("signup_month").alias("m"))).alias("worst"),
    ).where(F.col("best").isNotNull())
    rows = F.array(
        F.struct(F.lit(0).alias("_pos"), F.lit("best").alias("extreme"), F.col("best").alias("c")),
        F.struct(F.lit(1).alias("_pos"), F.lit("worst").alias("extreme"), F.col("worst").alias("c")),
    )
    return agg.select(F.inline(rows)).select(
        "_pos", "extreme", "c.signup_month", "c.RetentionRate_pct", "c.TotalAccounts"
    ).orderBy("_pos").drop("_pos")


def segment_drilldown(master: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Segment summary of the accounts that pass ``predicate`` (default: the 2023-02 cohort).

    Tiers and scores keep their whole-table values, because the slice is taken
    from the finished master rather than rebuilt.
    """
    if predicate is None:
        predicate = F.col("signup_month") == F.lit("2023-02")
    return segment_summary(master.where(predicate))


def referral_cohort_revenue(master: DataFrame) -> DataFrame:
    """Accounts, churn and revenue per referral source and signup quarter."""
    churned = F.col("is_churned")
    return (
        master.where(F.col("referral_source").isNotNull() & F.col("signup_quarter").isNotNull())
        .groupBy("referral_source", "signup_quarter")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(churned).alias("churned"),
            F.count_if(churned.isNotNull()).alias("_labelled"),
            rnd(F.coalesce(exact_sum("total_mrr"), F.lit(0.0)), 2).alias("total_mrr"),
            rnd(F.coalesce(exact_sum(F.when(churned, F.col("total_mrr"))), F.lit(0.0)), 2).alias("mrr_lost"),
            rnd(F.try_divide(exact_sum("CLV"), F.count("CLV").cast("double")), 2).alias("avg_clv"),
        )
        .select(
            "referral_source", "signup_quarter", "accounts", "churned",
            rnd(safe_div("churned", "_labelled") * F.lit(100.0), 2).alias("churn_rate_pct"),
            "total_mrr", "mrr_lost", "avg_clv",
        )
        .orderBy("referral_source", "signup_quarter")
    )


def upgrade_funnel_by_industry(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Subscriptions, accounts, upgrades and downgrades per account industry and billed plan."""
    industries = accounts.where(F.col("industry").isNotNull()).select("account_id", "industry")
    return (
        subscriptions.where(F.col("plan_tier").isNotNull() & F.col("account_id").isNotNull())
        .join(industries, "account_id", "inner")
        .groupBy("industry", "plan_tier")
        .agg(
            F.count(F.lit(1)).alias("subscriptions"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_if(F.col("upgrade_flag")).alias("upgrades"),
            F.count_if(F.col("downgrade_flag")).alias("downgrades"),
        )
        .select(
            "industry", "plan_tier", "subscriptions", "accounts", "upgrades", "downgrades",
            rnd(safe_div("upgrades", "subscriptions") * F.lit(100.0), 2).alias("upgrade_rate_pct"),
            rnd(safe_div("downgrades", "subscriptions") * F.lit(100.0), 2).alias("downgrade_rate_pct"),
        )
        .orderBy("industry", "plan_tier")
    )


def beta_feature_adoption(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly beta usage, account reach and error rate per feature while in beta."""
    per_sub = (
        usage.where(F.col("is_beta_feature") & F.col("feature_name").isNotNull() & F.col("usage_date").isNotNull())
        .groupBy("subscription_id", "feature_name", F.trunc("usage_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("usage_count").alias("usage_count"),
            F.sum(scaled("error_count")).alias("errors_scaled"),
        )
    )
    linked = per_sub.join(subscription_accounts(subscriptions), "subscription_id", "left")
    return (
        linked.groupBy("feature_name", "month_start")
        .agg(
            F.sum("rows").alias("beta_rows"),
            F.count_distinct("account_id").alias("accounts"),
            F.coalesce(F.sum("usage_count"), F.lit(0)).alias("usage_count"),
            F.coalesce(exact_sum_of_scaled(F.sum("errors_scaled")), F.lit(0.0)).alias("errors"),
        )
        .select(
            "feature_name", F.date_format("month_start", "yyyy-MM").alias("usage_month"),
            "beta_rows", "accounts", "usage_count", "errors",
            rnd(safe_div("errors", "usage_count"), 4).alias("error_rate"),
        )
        .orderBy("feature_name", "usage_month")
    )


def seat_band(seats: Column) -> Column:
    """Seat-count band label."""
    expr = None
    for bound, label in SEAT_BANDS:
        expr = F.when(seats <= bound, label) if expr is None else expr.when(seats <= bound, label)
    return expr.otherwise(SEAT_BAND_LAST)


def support_latency_by_seats_plan(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ticket counts, mean and exact median first response, mean resolution and escalation rate
    per account plan and seat band.

    Tickets are first reduced per (account, first response time), so an
    account holding a large share of tickets becomes one row per distinct
    response time before it meets the accounts; the median is then an exact
    percentile over those values weighted by their ticket counts.
    """
    dims = accounts.where(F.col("plan_tier").isNotNull() & F.col("seats").isNotNull()).select(
        "account_id", "plan_tier", seat_band(F.col("seats")).alias("seat_band")
    )
    per_value = (
        tickets.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "first_response_time_minutes")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(scaled("resolution_time_hours")).alias("resolution_scaled"),
            F.count("resolution_time_hours").alias("resolution_n"),
            F.count_if(F.col("escalation_flag")).alias("escalated"),
        )
    )
    frt = F.col("first_response_time_minutes")
    answered = F.when(frt.isNotNull(), F.col("rows"))
    return (
        per_value.join(dims, "account_id", "inner")
        .groupBy("plan_tier", "seat_band")
        .agg(
            F.sum("rows").alias("tickets"),
            rnd(safe_div(F.sum(frt * F.col("rows")), F.sum(answered)), 2).alias("avg_first_response_mins"),
            F.percentile(frt.cast("double"), F.lit(0.5), F.col("rows")).alias("median_first_response_mins"),
            rnd(F.try_divide(exact_sum_of_scaled(F.sum("resolution_scaled")), F.sum("resolution_n").cast("double")), 2)
            .alias("avg_resolution_hours"),
            rnd(safe_div(F.sum("escalated"), F.sum("rows")) * F.lit(100.0), 2).alias("escalation_rate_pct"),
        )
        .orderBy("plan_tier", "seat_band")
    )


def ticket_volume_daily(tickets: DataFrame) -> DataFrame:
    """Daily submitted, distinct, escalated and still-open tickets per priority.

    Copies share every column, so tickets are first reduced per
    (day, priority, ticket_id) and the distinct counts become plain counts.
    """
    per_ticket = (
        tickets.where(F.col("submitted_at").isNotNull())
        .groupBy(F.to_date("submitted_at").alias("day"), "priority", "ticket_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.bool_or(F.coalesce(F.col("escalation_flag"), F.lit(False))).alias("escalated"),
            F.bool_or(F.col("closed_at").isNull()).alias("open"),
        )
    )
    return (
        per_ticket.groupBy("day", "priority")
        .agg(
            F.sum("copies").alias("tickets"),
            F.count(F.lit(1)).alias("distinct_tickets"),
            F.count_if(F.col("escalated")).alias("escalated"),
            F.count_if(F.col("open")).alias("open_tickets"),
        )
        .orderBy("day", F.asc_nulls_first("priority"))
    )


def _usage_per_account_month(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Usage rows and volume per (feature, month start, account); months are formatted only at the end."""
    per_sub = (
        usage.where(F.col("usage_date").isNotNull() & F.col("feature_name").isNotNull())
        .groupBy("subscription_id", "feature_name", F.trunc("usage_date", "month").alias("usage_month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("usage_count").alias("usage_count"))
    )
    return (
        per_sub.join(subscription_accounts(subscriptions), "subscription_id", "inner")
        .groupBy("feature_name", "usage_month", "account_id")
        .agg(F.sum("rows").alias("rows"), F.sum("usage_count").alias("usage_count"))
    )


def feature_adoption_monthly(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts, rows and volume per feature and month, and its share of the month's active accounts.

    Both the per-feature counts and the month's active accounts come from the
    reduced (feature, month, account) table, which is checkpointed once so the
    usage table is scanned a single time.
    """
    checkpoint_root(usage.sparkSession)
    per_account = _usage_per_account_month(usage, subscriptions).checkpoint(eager=True)
    monthly_active = (
        per_account.select("usage_month", "account_id").distinct()
        .groupBy("usage_month").agg(F.count(F.lit(1)).alias("_active"))
    )
    per_feature = per_account.groupBy("feature_name", "usage_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("rows").alias("usage_rows"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("usage_count"),
    )
    return (
        per_feature.join(monthly_active, "usage_month")
        .select(
            "feature_name", F.date_format("usage_month", "yyyy-MM").alias("usage_month"),
            "accounts", "usage_rows", "usage_count",
            rnd(safe_div("accounts", "_active") * F.lit(100.0), 2).alias("adoption_pct"),
        )
        .orderBy("usage_month", "feature_name")
    )


def high_risk_accounts(master: DataFrame) -> DataFrame:
    """Accounts flagged high risk with the fields a retention team needs, largest revenue first."""
    return (
        master.where(F.col("HighRisk") == 1)
        .select("account_id", "account_name", "plan_tier", "engagement_score", "max_tenure_months",
                "total_mrr", "is_churned")
        .orderBy(F.desc_nulls_last("total_mrr"), "account_id")
    )


def top_features_by_plan(usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                         top: int = TOP_FEATURES) -> DataFrame:
    """The ``top`` features by usage volume within each account plan tier."""
    per_sub = (
        usage.where(F.col("feature_name").isNotNull())
        .groupBy("subscription_id", "feature_name")
        .agg(F.sum("usage_count").alias("usage_count"))
    )
    plans = accounts.where(F.col("plan_tier").isNotNull()).select("account_id", "plan_tier")
    per_plan = (
        per_sub.join(subscription_accounts(subscriptions), "subscription_id", "inner")
        .join(plans, "account_id", "inner")
        .groupBy("plan_tier", "feature_name")
        .agg(F.coalesce(F.sum("usage_count"), F.lit(0)).alias("usage_count"))
    )
    order = Window.partitionBy("plan_tier").orderBy(F.desc("usage_count"), "feature_name")
    return (
        per_plan.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("plan_tier", F.col("rank").cast("int").alias("rank"), "feature_name", "usage_count")
        .orderBy("plan_tier", "rank")
    )


def approx_feature_reach(usage: DataFrame, subscriptions: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Exact usage rows and a HyperLogLog estimate of distinct accounts per feature.

    The sketch is exact while it is small (it stores hashes directly), so
    features used by few accounts get exact counts.
    """
    per_sub = (
        usage.where(F.col("feature_name").isNotNull())
        .groupBy("subscription_id", "feature_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_sub.join(subscription_accounts(subscriptions), "subscription_id", "inner")
        .groupBy("feature_name")
        .agg(F.sum("rows").alias("usage_rows"), F.hll_sketch_agg("account_id", lg_k).alias("_sketch"))
        .select("feature_name", "usage_rows", F.hll_sketch_estimate("_sketch").cast("double").alias("accounts_approx"))
        .orderBy("feature_name")
    )


def approx_usage_duration_quantiles(usage: DataFrame) -> DataFrame:
    """Row count, p50, p90 and p99 of usage duration per feature: the value at the rank nearest to q n.

    Rows are counted per (feature, duration) before anything is sorted, so a popular
    feature costs as much as it has different durations, not as much as it has rows.
    """
    counts = (
        usage.where(F.col("feature_name").isNotNull() & F.col("usage_duration_secs").isNotNull())
        .groupBy("feature_name", "usage_duration_secs")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    feature = Window.partitionBy("feature_name")
    ranked = counts.select(
        "feature_name", "usage_duration_secs", F.sum("_rows").over(feature).alias("n"),
        F.sum("_rows").over(feature.orderBy("usage_duration_secs")).alias("_rank"),
    )
    return (
        ranked.groupBy("feature_name", "n")
        .agg(*[
            F.min(F.when(F.col("_rank") >= F.greatest(F.lit(1), F.round(F.col("n") * percent / 100)), F.col("usage_duration_secs"))).alias(f"p{percent}")
            for percent in (50, 90, 99)
        ])
        .orderBy("feature_name")
    )
