"""Dashboard reports over the account master and the raw churn log.

Every report is one partial-and-final aggregate over the master (a single
scan, whatever the number of groups), followed by a sort of its small result.
Grouped totals count accounts with a non-null churn label; the headline total
counts every master row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import (
    exact_mean,
    exact_sum,
    rate_block,
    rnd,
    safe_div,
    tenure_group_ordinal,
    trim_text,
)
from churnlens.functions.columns import exact_sum_of_scaled, scaled
from churnlens.sources.workspace import checkpoint_root


def _churned() -> Column:
    return F.col("is_churned")


def _labelled() -> Column:
    return F.col("is_churned").isNotNull()

# The twelve headline KPI labels, in report order.
CORE_METRIC_LABELS = [
    "Total Accounts",
    "Churned",
    "Retained",
    "Churn Rate (%)",
    "Retention Rate (%)",
    "Avg Tenure - Active (months)",
    "Avg Tenure - Churned (months)",
    "Avg CLV - Active ($)",
    "Avg CLV - Churned ($)",
    "Total MRR ($)",
    "MRR Lost to Churn ($)",
    "High Risk Accounts",
]

# The seven segment dimensions: report label and master column, in report order.
SEGMENT_DIMENSIONS = [
    ("By Plan Tier", "plan_tier"),
    ("By Tenure Group", "TenureGroup"),
    ("By Industry", "industry"),
    ("By Country", "country"),
    ("By Engagement Tier", "EngagementTier"),
    ("By Revenue Tier", "RevenueTier"),
    ("By Referral Source", "referral_source"),
]

# Measures compared between retained and churned accounts, in report order.
ENGAGEMENT_METRICS = [
    "unique_features_used",
    "total_usage_count",
    "engagement_score",
    "total_tickets",
    "avg_satisfaction",
    "escalation_rate",
]


def metrics_to_rows(df: DataFrame, metrics: list[tuple[str, Column]], label: str = "Metric",
                    value: str = "Value") -> DataFrame:
    """Turn named one-row measures into ordered ``(label, value)`` rows."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(name).alias(label), expr.cast("double").alias(value))
        for i, (name, expr) in enumerate(metrics)
    ])
    return df.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def core_metrics(master: DataFrame) -> DataFrame:
    """Twelve headline KPIs as ``(Metric, Value)`` rows.

    Accounts with a null label count as retained here. "Total MRR" and
    "MRR Lost" sum lifetime billed MRR (every subscription ever held).
    """
    active = _churned() == F.lit(False)
    agg = master.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_churned()).alias("churned"),
        exact_mean(F.when(active, F.col("max_tenure_months"))).alias("tenure_active"),
        exact_mean(F.when(_churned(), F.col("max_tenure_months"))).alias("tenure_churned"),
        exact_mean(F.when(active, F.col("CLV"))).alias("clv_active"),
        exact_mean(F.when(_churned(), F.col("CLV"))).alias("clv_churned"),
        F.coalesce(exact_sum("total_mrr"), F.lit(0.0)).alias("mrr"),
        F.coalesce(exact_sum(F.when(_churned(), F.col("total_mrr"))), F.lit(0.0)).alias("mrr_lost"),
        F.coalesce(F.sum("HighRisk"), F.lit(0)).alias("high_risk"),
    )
    churn_rate = rnd(safe_div("churned", "total") * F.lit(100.0), 2)
    values = [
        F.col("total"),
        F.col("churned"),
        F.col("total") - F.col("churned"),
        churn_rate,
        rnd(F.lit(100.0) - churn_rate, 2),
        rnd(F.col("tenure_active"), 1),
        rnd(F.col("tenure_churned"), 1),
        rnd(F.col("clv_active"), 2),
        rnd(F.col("clv_churned"), 2),
        rnd(F.col("mrr"), 2),
        rnd(F.col("mrr_lost"), 2),
        F.col("high_risk"),
    ]
    return metrics_to_rows(agg, list(zip(CORE_METRIC_LABELS, values)))


def _segment_measures() -> list[Column]:
    return [
        F.count_if(_churned()).alias("Churned"),
        F.count_if(_labelled()).alias("Total"),
        rnd(exact_mean("avg_mrr"), 2).alias("AvgMRR"),
        rnd(exact_mean("CLV"), 2).alias("AvgCLV"),
    ]


def _segment_columns() -> list[Column]:
    return [
        F.col("SegmentValue"), F.col("Churned"), F.col("Total"),
        *rate_block("Churned", "Total"),
        F.col("AvgMRR"), F.col("AvgCLV"),
    ]


def churn_by(master: DataFrame, column: str = "plan_tier") -> DataFrame:
    """Churn counts, rates, mean MRR and mean CLV per non-null value of ``column``, highest churn first."""
    grouped = (
        master.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("SegmentValue"))
        .agg(*_segment_measures())
    )
    return grouped.select(*_segment_columns()).orderBy(F.desc_nulls_last("ChurnRate_pct"), "SegmentValue")


def segment_summary(master: DataFrame, dimensions: list[tuple[str, str]] = SEGMENT_DIMENSIONS) -> DataFrame:
    """``churn_by`` over seven dimensions, stacked, from a single scan of the master.

    Each account is expanded into one (type, value) pair per dimension and
    the pairs are aggregated together, so the master is read once. A null
    value drops the account from that dimension only.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("_type_pos"), F.lit(label).alias("SegmentType"),
                 F.col(col).cast("string").alias("SegmentValue"))
        for i, (label, col) in enumerate(dimensions)
    ])
    exploded = master.select("is_churned", "avg_mrr", "CLV", F.inline(pairs)).where(
        F.col("SegmentValue").isNotNull()
    )
    grouped = exploded.groupBy("_type_pos", "SegmentType", "SegmentValue").agg(*_segment_measures())
    return (
        grouped.select("_type_pos", *_segment_columns(), "SegmentType")
        .orderBy("_type_pos", F.desc_nulls_last("ChurnRate_pct"), "SegmentValue")
        .drop("_type_pos")
    )


def engagement_comparison(master: DataFrame, metrics: list[str] = ENGAGEMENT_METRICS) -> DataFrame:
    """Mean of each measure (2 dp) for retained and churned accounts; nulls are skipped, not zero."""
    active = _churned() == F.lit(False)
    aggs = []
    for m in metrics:
        aggs.append(rnd(exact_mean(F.when(active, F.col(m))), 2).alias(f"r_{m}"))
        aggs.append(rnd(exact_mean(F.when(_churned(), F.col(m))), 2).alias(f"c_{m}"))
    agg = master.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(m).alias("Metric"),
                 F.col(f"r_{m}").alias("Retained"), F.col(f"c_{m}").alias("Churned"))
        for i, m in enumerate(metrics)
    ])
    return agg.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def cleaned_reason(column: str = "reason_code") -> Column:
    """Reason code trimmed and lower-cased; empty text is null."""
    return F.lower(trim_text(column))


def churn_reason_summary(raw_events: DataFrame) -> DataFrame:
    """Events, refunds, reactivations and preceding plan changes per cleaned reason of the raw log.

    The raw log is used on purpose: a missing refund is skipped by the mean
    rather than counted as zero.
    """
    return (
        raw_events.withColumn("reason_code", cleaned_reason())
        .where(F.col("reason_code").isNotNull())
        .groupBy("reason_code")
        .agg(
            F.count(F.lit(1)).alias("Events"),
            rnd(exact_mean("refund_amount_usd"), 2).alias("AvgRefund"),
            rnd(F.coalesce(exact_sum("refund_amount_usd"), F.lit(0.0)), 2).alias("TotalRefund"),
            F.count_if(F.col("is_reactivation")).alias("Reactivations"),
            F.count_if(F.col("preceding_upgrade_flag")).alias("PrecededByUpgrade"),
            F.count_if(F.col("preceding_downgrade_flag")).alias("PrecededByDowngrade"),
        )
        .orderBy(F.desc("Events"), "reason_code")
    )


def cohort_retention(master: DataFrame) -> DataFrame:
    """Per signup-month cohort: accounts, churn and retention, tenure, revenue, CLV, engagement, MRR lost.

    Each cohort is one snapshot of its accounts today, not an age triangle,
    and TotalMRR is lifetime billed MRR.
    """
    grouped = (
        master.where(F.col("signup_month").isNotNull())
        .groupBy("signup_month")
        .agg(
            F.count_if(_labelled()).alias("TotalAccounts"),
            F.count_if(_churned()).alias("Churned"),
            rnd(exact_mean("max_tenure_months"), 2).alias("AvgTenure"),
            rnd(exact_mean("avg_mrr"), 2).alias("AvgMRR"),
            rnd(F.coalesce(exact_sum("total_mrr"), F.lit(0.0)), 2).alias("TotalMRR"),
            rnd(exact_mean("CLV"), 2).alias("AvgCLV"),
            rnd(exact_mean("engagement_score"), 2).alias("AvgEngagement"),
            rnd(F.coalesce(exact_sum(F.when(_churned(), F.col("total_mrr"))), F.lit(0.0)), 2).alias("MRRLost"),
        )
    )
    return grouped.select(
        "signup_month", "TotalAccounts", "Churned", "AvgTenure", "AvgMRR", "TotalMRR", "AvgCLV",
        "AvgEngagement", *rate_block("Churned", "TotalAccounts"), "MRRLost",
    ).orderBy("signup_month")


def cohort_by_quarter(master: DataFrame) -> DataFrame:
    """Per signup-quarter cohort, computed from the accounts (never from rounded monthly means)."""
    grouped = (
        master.where(F.col("signup_quarter").isNotNull())
        .groupBy("signup_quarter")
        .agg(
            F.count_if(_labelled()).alias("TotalAccounts"),
            F.count_if(_churned()).alias("Churned"),
            rnd(exact_mean("max_tenure_months"), 2).alias("AvgTenure"),
            rnd(F.coalesce(exact_sum("total_mrr"), F.lit(0.0)), 2).alias("TotalMRR"),
            rnd(exact_mean("CLV"), 2).alias("AvgCLV"),
        )
    )
    return grouped.select(
        "signup_quarter", "TotalAccounts", "Churned", "AvgTenure", "TotalMRR", "AvgCLV",
        *rate_block("Churned", "TotalAccounts"),
    ).orderBy("signup_quarter")


def churn_heatmap(master: DataFrame) -> DataFrame:
    """Churn per observed (plan tier, tenure group) pair, tenure groups in their natural order."""
    grouped = (
        master.where(F.col("plan_tier").isNotNull() & F.col("TenureGroup").isNotNull() & _labelled())
        .groupBy("plan_tier", "TenureGroup")
        .agg(F.count_if(_churned()).alias("Churned"), F.count(F.lit(1)).alias("Total"))
    )
    return grouped.select(
        "plan_tier", "TenureGroup", "Churned", "Total",
        rnd(safe_div("Churned", "Total") * F.lit(100.0), 2).alias("ChurnRate_pct"),
    ).orderBy("plan_tier", tenure_group_ordinal(F.col("TenureGroup")))


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def cohort_age_retention(accounts: DataFrame, subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Share of each signup-month cohort with an active subscription, by months since signup.

    A subscription covers every calendar month from its start month to the
    month of its end date (or of ``as_of`` while active); a span that ends
    before it starts covers its start month only. An account is active at age
    ``a`` when one of its subscriptions covers the month ``a`` months after its
    signup month. Every age from 0 to the ``as_of`` month is listed, with zero
    active accounts where none is active. Each subscription expands to at most
    its length in months, and (account, month) pairs are de-duplicated with a
    map-side combined aggregate before they are joined to the cohorts.
    """
    as_of_month = F.trunc(F.lit(as_of).cast("date"), "month")
    cohorts = accounts.where(F.col("signup_date").isNotNull()).select(
        "account_id", F.trunc("signup_date", "month").alias("cohort")
    )
    spans = subscriptions.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "account_id",
        F.trunc("start_date", "month").alias("m0"),
        F.trunc(F.coalesce(F.col("end_date"), F.lit(as_of).cast("date")), "month").alias("m1"),
    )
    covered = (
        spans.select("account_id", F.explode(F.sequence(
            F.col("m0"), F.greatest(F.col("m0"), F.col("m1")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .where(F.col("month") <= as_of_month)
        .groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("_subs"))
    )
    active = (
        covered.join(cohorts, "account_id")
        .withColumn("age", _month_index(F.col("month")) - _month_index(F.col("cohort")))
        .where(F.col("age") >= 0)
        .groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    grid = sizes.select(
        "cohort", "cohort_accounts",
        F.explode(F.sequence(F.lit(0), _month_index(as_of_month) - _month_index(F.col("cohort")))).alias("age"),
    )
    return (
        grid.join(active, ["cohort", "age"], "left")
        .select(
            F.date_format("cohort", "yyyy-MM").alias("signup_month"),
            F.col("age").cast("int").alias("months_since_signup"),
            "cohort_accounts",
            F.coalesce(F.col("active_accounts"), F.lit(0)).alias("active_accounts"),
            rnd(safe_div(F.coalesce(F.col("active_accounts"), F.lit(0)), "cohort_accounts") * F.lit(100.0), 2)
            .alias("retention_pct"),
        )
        .orderBy("signup_month", "months_since_signup")
    )


def monthly_account_mrr(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """(account_id, month, mrr) for every month an account has a subscription, MRR in millionths.

    A subscription covers every calendar month from its start month to the
    month of its end date (or of ``as_of`` while active); a span ending before
    it starts covers its start month. Subscriptions expand to at most their
    length in months and are summed exactly per (account, month).
    """
    as_of_month = F.trunc(F.lit(as_of).cast("date"), "month")
    spans = subscriptions.where(
        F.col("account_id").isNotNull() & F.col("start_date").isNotNull() & F.col("mrr_amount").isNotNull()
    ).select(
        "account_id",
        scaled("mrr_amount").alias("mrr"),
        F.trunc("start_date", "month").alias("m0"),
        F.trunc(F.coalesce(F.col("end_date"), F.lit(as_of).cast("date")), "month").alias("m1"),
    )
    return (
        spans.select("account_id", "mrr", F.explode(F.sequence(
            F.col("m0"), F.greatest(F.col("m0"), F.col("m1")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .where(F.col("month") <= as_of_month)
        .groupBy("account_id", "month").agg(F.sum("mrr").alias("mrr"))
    )


def mrr_movements_monthly(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Monthly MRR bridge: starting MRR, new, reactivated, expanded, contracted and churned MRR, ending MRR.

    An account's MRR in a month is the sum of ``mrr_amount`` over its
    subscriptions covering that month (start month to end month, or to the
    ``as_of`` month while active; a span ending before it starts covers its
    start month). Against the account's previous month: MRR in its first
    covered month is new; after a gap it is reactivated; otherwise a rise is
    expansion and a fall contraction. MRR of a covered month not followed by
    a covered next month is churned in that next month. Starting MRR follows
    from ending MRR and the movements. Sums are exact (integers in millionths)
    and every month from the first covered one to ``as_of`` is listed.

    Subscriptions expand to at most their length in months and are summed per
    (account, month) before the windows, which are partitioned by account and
    hold one row per covered month.
    """
    as_of_month = F.trunc(F.lit(as_of).cast("date"), "month")
    monthly = monthly_account_mrr(subscriptions, as_of)
    by_account = Window.partitionBy("account_id").orderBy("month")
    zero = F.lit(0).cast("decimal(38,0)")
    flagged = monthly.select(
        "account_id", "month", "mrr",
        F.lag("month").over(by_account).alias("prev_month"),
        F.lag("mrr").over(by_account).alias("prev_mrr"),
        F.lead("month").over(by_account).alias("next_month"),
    )
    contiguous = F.col("prev_month") == F.add_months(F.col("month"), -1)
    change = F.col("mrr") - F.col("prev_mrr")
    movement = {
        "month": F.col("month"),
        "new": F.when(F.col("prev_month").isNull(), F.col("mrr")).otherwise(zero),
        "reactivation": F.when(F.col("prev_month").isNotNull() & ~contiguous, F.col("mrr")).otherwise(zero),
        "expansion": F.when(contiguous & (change > 0), change).otherwise(zero),
        "contraction": F.when(contiguous & (change < 0), -change).otherwise(zero),
        "churned": zero,
        "ending": F.col("mrr"),
        "active_accounts": F.lit(1),
        "new_accounts": F.col("prev_month").isNull().cast("int"),
        "churned_accounts": F.lit(0),
    }
    gone_month = F.add_months(F.col("month"), 1)
    left = (F.col("next_month").isNull() | (F.col("next_month") != gone_month)) & (gone_month <= as_of_month)
    churn = {**dict.fromkeys(["new", "reactivation", "expansion", "contraction", "ending"], zero),
             **dict.fromkeys(["active_accounts", "new_accounts"], F.lit(0)),
             "month": gone_month, "churned": F.col("mrr"), "churned_accounts": F.lit(1)}
    # A covered month gives a movement and, if the account then leaves, a churn row of the month after.
    rows = F.array_compact(F.array(
        F.struct(*[value.alias(c) for c, value in movement.items()]),
        F.when(left, F.struct(*[churn[c].alias(c) for c in movement])),
    ))
    checkpoint_root(subscriptions.sparkSession)
    totals = flagged.select(F.inline(rows)).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in movement if c != "month"]
    ).checkpoint()
    first = totals.agg(F.min("month").alias("first"))
    grid = first.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence(F.col("first"), as_of_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = grid.join(totals, "month", "left").select(
        "month",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("new", "reactivation", "expansion", "contraction",
                                                         "churned", "ending")],
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("active_accounts", "new_accounts", "churned_accounts")],
    )
    starting = (F.col("ending") - F.col("new") - F.col("reactivation") - F.col("expansion")
                + F.col("contraction") + F.col("churned"))

    def money(c):
        return rnd(exact_sum_of_scaled(c), 2)

    return filled.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        money(starting).alias("starting_mrr"),
        money(F.col("new")).alias("new_mrr"),
        money(F.col("reactivation")).alias("reactivation_mrr"),
        money(F.col("expansion")).alias("expansion_mrr"),
        money(F.col("contraction")).alias("contraction_mrr"),
        money(F.col("churned")).alias("churned_mrr"),
        money(F.col("ending")).alias("ending_mrr"),
        "active_accounts", "new_accounts", "churned_accounts",
    ).orderBy("month")


def net_revenue_retention_by_cohort(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Net and gross MRR retention of each first-revenue-month cohort by months since that month.

    An account's cohort is its first month with a subscription and its
    starting MRR is its MRR in that month. At age ``k`` the cohort's MRR is
    its accounts' MRR ``k`` months later (0 for an account with no
    subscription then); net retention divides it by the cohort's starting MRR,
    and gross retention first caps each account at its own starting MRR, so
    expansion cannot offset churn. Every age up to the ``as_of`` month is
    listed; a cohort whose starting MRR is 0 has null percentages.
    """
    as_of_month = F.trunc(F.lit(as_of).cast("date"), "month")
    monthly = monthly_account_mrr(subscriptions, as_of)
    by_account = Window.partitionBy("account_id").orderBy("month")
    first = monthly.select(
        "account_id", "month", "mrr",
        F.first("month").over(by_account).alias("cohort"),
        F.first("mrr").over(by_account).alias("base"),
    )
    aged = first.select(
        "cohort", (_month_index(F.col("month")) - _month_index(F.col("cohort"))).alias("age"),
        "mrr", F.least(F.col("mrr"), F.col("base")).alias("capped"),
    ).groupBy("cohort", "age").agg(F.sum("mrr").alias("mrr"), F.sum("capped").alias("capped"))
    sizes = first.where(F.col("month") == F.col("cohort")).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("base").alias("starting")
    )
    grid = sizes.select(
        "cohort", "accounts", "starting",
        F.explode(F.sequence(F.lit(0), _month_index(as_of_month) - _month_index(F.col("cohort")))).alias("age"),
    )
    zero = F.lit(0).cast("decimal(38,0)")
    joined = grid.join(aged, ["cohort", "age"], "left").select(
        "cohort", "age", "accounts", "starting",
        F.coalesce(F.col("mrr"), zero).alias("mrr"), F.coalesce(F.col("capped"), zero).alias("capped"),
    )
    starting, current, capped = (exact_sum_of_scaled(c) for c in ("starting", "mrr", "capped"))
    return joined.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("age").cast("int").alias("months_since_start"),
        F.col("accounts").cast("long").alias("accounts"),
        rnd(starting, 2).alias("starting_mrr"),
        rnd(current, 2).alias("mrr"),
        rnd(safe_div(current, starting) * F.lit(100.0), 2).alias("nrr_pct"),
        rnd(safe_div(capped, starting) * F.lit(100.0), 2).alias("grr_pct"),
    ).orderBy("cohort_month", "months_since_start")


def revenue_cube(accounts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Accounts and revenue for every combination of plan, country and industry, with all subtotals, in one aggregate.

    ``revenue`` has the total_mrr of each account with subscriptions. ``all_plans``, ``all_countries`` and
    ``all_industries`` mark rows that aren't split by that column; elsewhere a null stands for accounts
    without a value. The grand total is there even without accounts.
    """
    dimensions = {"plan_tier": "all_plans", "country": "all_countries", "industry": "all_industries"}
    mrr = F.coalesce("total_mrr", F.lit(0.0))
    cube = accounts.join(revenue.select("account_id", "total_mrr"), "account_id", "left").cube(*dimensions).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in dimensions.items()],
        F.count("*").alias("accounts"), F.sum(scaled(mrr)).alias("total_mrr"),
        F.sum(scaled(F.when(F.col("churn_flag"), mrr).otherwise(0.0))).alias("mrr_lost"),
    )
    nothing = accounts.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(name) for name in dimensions], *[F.lit(True).alias(flag) for flag in dimensions.values()],
        F.lit(0).cast("bigint").alias("accounts"), *[F.lit(0).cast("decimal(38,0)").alias(name) for name in ("total_mrr", "mrr_lost")],
    )
    return cube.unionByName(nothing).groupBy(*dimensions, *dimensions.values()).agg(
        F.sum("accounts").alias("accounts"),
        *[rnd(exact_sum_of_scaled(F.sum(name)), 2).alias(name) for name in ("total_mrr", "mrr_lost")],
    )
