"""Each batch job equals its reference SQL, run by DuckDB over the same raw tables."""

import os

import duckdb
import pytest

from churnlens.operators import reference_sql as R
from churnlens.plans import jobs
from churnlens.sources.schemas import RAW_TABLES

PAIRS = {
    "clean_accounts": (jobs.clean_accounts, R.CLEAN_ACCOUNTS_SQL),
    "clean_subscriptions": (jobs.clean_subscriptions, R.CLEAN_SUBSCRIPTIONS_SQL),
    "clean_feature_usage": (jobs.clean_feature_usage, R.CLEAN_FEATURE_USAGE_SQL),
    "clean_support_tickets": (jobs.clean_support_tickets, R.CLEAN_SUPPORT_TICKETS_SQL),
    "clean_churn_events": (jobs.clean_churn_events, R.CLEAN_CHURN_EVENTS_SQL),
    "account_churn_status": (jobs.account_churn_status, R.ACCOUNT_CHURN_STATUS_SQL),
    "subscription_rollup": (jobs.subscription_rollup_job, R.SUBSCRIPTION_ROLLUP_SQL),
    "usage_rollup": (jobs.usage_rollup_job, R.USAGE_ROLLUP_SQL),
    "ticket_rollup": (jobs.ticket_rollup_job, R.TICKET_ROLLUP_SQL),
    "account_engagement_score": (jobs.account_engagement_score, R.ACCOUNT_ENGAGEMENT_SCORE_SQL),
    "account_revenue_tier": (jobs.account_revenue_tier, R.ACCOUNT_REVENUE_TIER_SQL),
    "account_labels": (jobs.account_labels, R.ACCOUNT_LABELS_SQL),
    "build_account_master": (jobs.build_account_master, R.ACCOUNT_MASTER_SQL),
    "core_metrics": (jobs.core_metrics, R.CORE_METRICS_SQL),
    "churn_by": (jobs.churn_by, R.CHURN_BY_PLAN_SQL),
    "segment_summary": (jobs.segment_summary, R.SEGMENT_SUMMARY_SQL),
    "segment_drilldown": (jobs.segment_drilldown, R.SEGMENT_DRILLDOWN_SQL),
    "engagement_comparison": (jobs.engagement_comparison, R.ENGAGEMENT_COMPARISON_SQL),
    "churn_reason_summary": (jobs.churn_reason_summary, R.CHURN_REASON_SUMMARY_SQL),
    "cohort_retention": (jobs.cohort_retention, R.COHORT_RETENTION_SQL),
    "cohort_by_quarter": (jobs.cohort_by_quarter, R.COHORT_BY_QUARTER_SQL),
    "churn_heatmap": (jobs.churn_heatmap, R.CHURN_HEATMAP_SQL),
    "churn_share": (jobs.churn_share, R.CHURN_SHARE_SQL),
    "churn_rate_by_plan": (jobs.churn_rate_by_plan, R.CHURN_RATE_BY_PLAN_SQL),
    "churn_rate_by_tenure": (jobs.churn_rate_by_tenure, R.CHURN_RATE_BY_TENURE_SQL),
    "engagement_histogram": (jobs.engagement_histogram, R.ENGAGEMENT_HISTOGRAM_SQL),
    "reason_counts": (jobs.reason_counts, R.REASON_COUNTS_SQL),
    "retention_trend": (jobs.retention_trend, R.RETENTION_TREND_SQL),
    "revenue_impact": (jobs.revenue_impact, R.REVENUE_IMPACT_SQL),
    "reason_share": (jobs.reason_share, R.REASON_SHARE_SQL),
    "cohort_extremes": (jobs.cohort_extremes, R.COHORT_EXTREMES_SQL),
    "high_risk_accounts": (jobs.high_risk_accounts, R.HIGH_RISK_ACCOUNTS_SQL),
    "referral_cohort_revenue": (jobs.referral_cohort_revenue, R.REFERRAL_COHORT_REVENUE_SQL),
    "upgrade_funnel_by_industry": (jobs.upgrade_funnel_by_industry, R.UPGRADE_FUNNEL_BY_INDUSTRY_SQL),
    "beta_feature_adoption": (jobs.beta_feature_adoption, R.BETA_FEATURE_ADOPTION_SQL),
    "support_latency_by_seats_plan": (jobs.support_latency_by_seats_plan, R.SUPPORT_LATENCY_BY_SEATS_PLAN_SQL),
    "ticket_volume_daily": (jobs.ticket_volume_daily, R.TICKET_VOLUME_DAILY_SQL),
    "feature_adoption_monthly": (jobs.feature_adoption_monthly, R.FEATURE_ADOPTION_MONTHLY_SQL),
    "top_features_by_plan": (jobs.top_features_by_plan, R.TOP_FEATURES_BY_PLAN_SQL),
    "duplicate_keys": (jobs.duplicate_keys, R.DUPLICATE_KEYS_SQL),
    "duplicate_rows": (jobs.duplicate_rows, R.DUPLICATE_ROWS_SQL),
    "distinct_reason_codes": (jobs.distinct_reason_codes, R.DISTINCT_REASON_CODES_SQL),
    "key_cardinality": (jobs.key_cardinality, R.KEY_CARDINALITY_SQL),
    "group_size_distribution": (jobs.group_size_distribution, R.GROUP_SIZE_DISTRIBUTION_SQL),
    "churn_label_reconciliation": (jobs.churn_label_reconciliation, R.CHURN_LABEL_RECONCILIATION_SQL),
    "join_fanout": (jobs.join_fanout, R.JOIN_FANOUT_SQL),
    "null_counts": (jobs.null_counts, R.NULL_COUNTS_SQL),
    "cohort_age_retention": (jobs.cohort_age_retention, R.COHORT_AGE_RETENTION_SQL),
    "mrr_movements_monthly": (jobs.mrr_movements_monthly, R.MRR_MOVEMENTS_MONTHLY_SQL),
    "net_revenue_retention_by_cohort": (jobs.net_revenue_retention_by_cohort, R.NET_REVENUE_RETENTION_BY_COHORT_SQL),
    "subscription_survival": (jobs.subscription_survival, R.SUBSCRIPTION_SURVIVAL_SQL),
    "winback_campaign_list": (jobs.winback_campaign_list, R.WINBACK_CAMPAIGN_LIST_SQL),
    "usage_before_churn": (jobs.usage_before_churn, R.USAGE_BEFORE_CHURN_SQL),
    "feature_retention_lift": (jobs.feature_retention_lift, R.FEATURE_RETENTION_LIFT_SQL),
    "churn_feedback_terms": (jobs.churn_feedback_terms, R.CHURN_FEEDBACK_TERMS_SQL),
    "support_sla_breaches": (jobs.support_sla_breaches, R.SUPPORT_SLA_BREACHES_SQL),
}


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _norm(row):
    return tuple(0.0 if isinstance(v, float) and v == 0.0 else v for v in row)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, duck, odd_dir, name):
    job, sql = PAIRS[name]
    df = job(spark, odd_dir)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=_sort_key)
    cur = duck.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    expected = sorted((_norm(tuple(r)) for r in cur.fetchall()), key=_sort_key)
    assert got == expected
