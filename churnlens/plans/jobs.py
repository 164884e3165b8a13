"""One runnable job per query: each takes a SparkSession and the folder of raw
tables and returns the result DataFrame. Jobs whose figures depend on the day
of the report also take it as ``as_of``.

Jobs that write (the stages, the refresh run) put their outputs in a fresh
folder under the session's checkpoint folder, which on a cluster is shared
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.operators import (
    bundles, charts, cleaning, insights, intervals, linkage, modeling, plan_history, quality, quantile_store, reports,
    retention, support,
)
from churnlens.operators.cleaning import CleanTables
from churnlens.operators.master import LABEL_COLUMNS, build_master, engagement_score, revenue_tiers
from churnlens.operators.rollups import subscription_rollup, ticket_rollup, usage_rollup
from churnlens.plans import quarantine, stages
from churnlens.sources.schemas import RAW_TABLES
from churnlens.sources.tables import input_files, read_raw_table, read_raw_tables, read_table
from churnlens.sources.sinks import write_table
from churnlens.sources.workspace import checkpoint_root, scratch_path
from churnlens.streaming import jobs as streaming_jobs
from churnlens.streaming import kpis as streaming_kpis
from churnlens.streaming import watch


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw_table(spark, folder, table)


def _raw_dict(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, folder).as_dict()


def _stored_dict(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Raw tables exactly as stored (no cast to the declared schema)."""
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in RAW_TABLES}


# Whole-table statistics and the account master of one input snapshot, kept for
# the life of a Spark application so that reports share one build. The key holds
# the application id, the folder and the path, size and time of change of every
# input file, so new or replaced files give a new snapshot.
_SNAPSHOTS: dict[tuple, dict] = {}


def _snapshot(spark: SparkSession, folder: str) -> dict:
    key = (spark.sparkContext.applicationId, folder, tuple(input_files(spark, folder)))
    if key not in _SNAPSHOTS:
        _SNAPSHOTS[key] = {"raw": read_raw_tables(spark, folder)}
    return _SNAPSHOTS[key]


def _error_cap(spark: SparkSession, folder: str) -> float | None:
    snap = _snapshot(spark, folder)
    if "error_cap" not in snap:
        snap["error_cap"] = cleaning.error_cap(snap["raw"].feature_usage)
    return snap["error_cap"]


def _satisfaction_median(spark: SparkSession, folder: str) -> float | None:
    snap = _snapshot(spark, folder)
    if "median" not in snap:
        snap["median"] = cleaning.satisfaction_median(snap["raw"].support_tickets)
    return snap["median"]


def _clean(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> CleanTables:
    raw = _snapshot(spark, folder)["raw"]
    return CleanTables(
        accounts=cleaning.clean_accounts(raw.accounts),
        subscriptions=cleaning.clean_subscriptions(raw.subscriptions, as_of),
        feature_usage=cleaning.clean_feature_usage(raw.feature_usage, _error_cap(spark, folder)),
        support_tickets=cleaning.clean_support_tickets(raw.support_tickets, _satisfaction_median(spark, folder)),
        churn_events=cleaning.clean_churn_events(raw.churn_events),
    )


def _master(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The account master of the folder's current files, built once and written as Parquet.

    The table lives under the session's shared checkpoint folder, so it
    survives lost executors, cuts the lineage for every report that reads it,
    and lets each report read only the columns it needs.
    """
    snap = _snapshot(spark, folder)
    key = f"master of {as_of}"
    if key not in snap:
        path = scratch_path(spark, "account-master-snapshot")
        write_table(build_master(_clean(spark, folder, as_of)), path)
        snap[key] = spark.read.parquet(path)
    return snap[key]


# Cleaning ------------------------------------------------------------------

def clean_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_accounts(_raw(spark, folder, "accounts"))


def clean_subscriptions(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return cleaning.clean_subscriptions(_raw(spark, folder, "subscriptions"), as_of)


def clean_feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_feature_usage(_raw(spark, folder, "feature_usage"), _error_cap(spark, folder))


def clean_support_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_support_tickets(_raw(spark, folder, "support_tickets"), _satisfaction_median(spark, folder))


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned usage without error counts, which spares reports that don't need them the scan for their cap."""
    return cleaning.clean_feature_usage(_raw(spark, folder, "feature_usage"), float("inf")).drop("error_count")


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets without satisfaction, which spares reports that don't need it the scan for its median."""
    tickets = cleaning.clean_support_tickets(_raw(spark, folder, "support_tickets"), 0.0)
    return tickets.drop("satisfaction_score_filled")


def clean_churn_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_churn_events(_raw(spark, folder, "churn_events"))


def account_churn_status(spark: SparkSession, folder: str) -> DataFrame:
    """Write the status table and return it as written."""
    path = scratch_path(spark, "account-churn-status")
    write_table(cleaning.account_churn_status(clean_accounts(spark, folder)), path)
    return read_table(spark, path)


# Rollups and features ------------------------------------------------------

def subscription_rollup_job(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return subscription_rollup(clean_subscriptions(spark, folder, as_of))


def usage_rollup_job(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return usage_rollup(clean_feature_usage(spark, folder), clean_subscriptions(spark, folder, as_of))


def ticket_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_rollup(clean_support_tickets(spark, folder))


def account_engagement_score(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    checkpoint_root(spark)
    # The score's maxima and the scored rows both read the checkpointed rollup, so usage is scanned once.
    return engagement_score(usage_rollup_job(spark, folder, as_of).checkpoint(eager=True)).select(
        "account_id", "unique_features_used", "total_usage_count", "engagement_score"
    )


def account_revenue_tier(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    # The ranking and the table of all accounts both read the checkpointed rollup, so subscriptions are scanned once.
    checkpoint_root(spark)
    return revenue_tiers(clean_accounts(spark, folder), subscription_rollup_job(spark, folder, as_of).checkpoint())


def account_labels(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return _master(spark, folder, as_of).select("account_id", *LABEL_COLUMNS)


def build_account_master(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Write the cleaned tables and the master, and return the written master."""
    out = scratch_path(spark, "account-master")
    stages.clean_stage(spark, read_raw_tables(spark, folder), out, as_of, audit=False).collect()
    return stages.build_master_stage(spark, out)


# Reports -------------------------------------------------------------------

def core_metrics(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.core_metrics(_master(spark, folder, as_of))


def segment_summary(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.segment_summary(_master(spark, folder, as_of))


def engagement_comparison(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.engagement_comparison(_master(spark, folder, as_of))


def churn_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_reason_summary(_raw(spark, folder, "churn_events"))


def cohort_retention(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.cohort_retention(_master(spark, folder, as_of))


def cohort_by_quarter(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.cohort_by_quarter(_master(spark, folder, as_of))


def churn_heatmap(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.churn_heatmap(_master(spark, folder, as_of))


def churn_by(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.churn_by(_master(spark, folder, as_of), "plan_tier")


# Charts and insights -------------------------------------------------------

def churn_share(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return charts.churn_share(_master(spark, folder, as_of))


def churn_rate_by_plan(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return charts.churn_rate_by_plan(_master(spark, folder, as_of))


def churn_rate_by_tenure(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return charts.churn_rate_by_tenure(_master(spark, folder, as_of))


def engagement_histogram(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return charts.engagement_histogram(_master(spark, folder, as_of))


def reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return charts.reason_counts(_raw(spark, folder, "churn_events"))


def retention_trend(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return charts.retention_trend(cohort_retention(spark, folder, as_of))


def revenue_impact(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.revenue_impact(core_metrics(spark, folder, as_of))


def reason_share(spark: SparkSession, folder: str) -> DataFrame:
    return insights.reason_share(_raw(spark, folder, "churn_events"))


def cohort_extremes(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.cohort_extremes(cohort_retention(spark, folder, as_of))


def segment_drilldown(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.segment_drilldown(_master(spark, folder, as_of), F.col("signup_month") == F.lit("2023-02"))


def referral_cohort_revenue(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.referral_cohort_revenue(_master(spark, folder, as_of))


def upgrade_funnel_by_industry(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.upgrade_funnel_by_industry(clean_subscriptions(spark, folder, as_of), clean_accounts(spark, folder))


def beta_feature_adoption(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.beta_feature_adoption(clean_feature_usage(spark, folder), clean_subscriptions(spark, folder, as_of))


def support_latency_by_seats_plan(spark: SparkSession, folder: str) -> DataFrame:
    return insights.support_latency_by_seats_plan(_tickets(spark, folder), clean_accounts(spark, folder))


def ticket_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    return insights.ticket_volume_daily(_tickets(spark, folder))


def feature_adoption_monthly(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.feature_adoption_monthly(_usage(spark, folder), clean_subscriptions(spark, folder, as_of))


def high_risk_accounts(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.high_risk_accounts(_master(spark, folder, as_of))


def top_features_by_plan(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.top_features_by_plan(
        _usage(spark, folder), clean_subscriptions(spark, folder, as_of), clean_accounts(spark, folder)
    )


def approx_feature_reach(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return insights.approx_feature_reach(_usage(spark, folder), clean_subscriptions(spark, folder, as_of))


def approx_usage_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_usage_duration_quantiles(_usage(spark, folder))


# Retention and support -------------------------------------------------------

def subscription_survival(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return retention.subscription_survival(clean_subscriptions(spark, folder, as_of), as_of)


def winback_campaign_list(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return retention.winback_campaign_list(
        clean_accounts(spark, folder), clean_subscriptions(spark, folder, as_of), clean_churn_events(spark, folder),
        as_of,
    )


def usage_before_churn(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return retention.usage_before_churn(
        _usage(spark, folder), clean_subscriptions(spark, folder, as_of), clean_churn_events(spark, folder)
    )


def feature_retention_lift(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return retention.feature_retention_lift(
        _usage(spark, folder), clean_subscriptions(spark, folder, as_of), clean_accounts(spark, folder)
    )


def churn_feedback_terms(spark: SparkSession, folder: str) -> DataFrame:
    return retention.churn_feedback_terms(_raw(spark, folder, "churn_events"))


def account_label_changes(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return retention.account_label_changes(
        clean_accounts(spark, folder), clean_subscriptions(spark, folder, as_of), _usage(spark, folder), as_of
    )


def support_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return support.support_sla_breaches(_tickets(spark, folder), clean_accounts(spark, folder))


# Data quality --------------------------------------------------------------

def quarantine_broken_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine.quarantine_broken_rows(read_raw_tables(spark, folder), scratch_path(spark, "quarantine"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_profile(_stored_dict(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(_stored_dict(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(_stored_dict(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_stored_dict(spark, folder))


def distinct_reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_reason_codes(_raw(spark, folder, "churn_events"))


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw_dict(spark, folder)
    return quality.key_cardinality(raw["accounts"], raw["subscriptions"], raw["feature_usage"],
                                   raw["support_tickets"], raw["churn_events"])


def group_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.group_size_distribution(_raw(spark, folder, "subscriptions"), _raw(spark, folder, "churn_events"))


def churn_label_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.churn_label_reconciliation(_raw(spark, folder, "accounts"), _raw(spark, folder, "churn_events"))


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.join_fanout(_raw(spark, folder, "accounts"), _raw(spark, folder, "subscriptions"))


def preview_rows(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return stages.preview_clean_tables(spark, _clean(spark, folder, as_of))


def validate_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_raw_schema(spark, _stored_dict(spark, folder))


# Stages --------------------------------------------------------------------

def clean_stage(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    out = scratch_path(spark, "clean-stage")
    return stages.clean_stage(spark, read_raw_tables(spark, folder), out, as_of)


def _with_master(spark: SparkSession, folder: str, name: str, as_of: str) -> str:
    """An output folder that holds the shared account master."""
    out = scratch_path(spark, name)
    write_table(_master(spark, folder, as_of), f"{out}/{stages.MASTER_TABLE}")
    return out


def churn_metrics_stage(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    out = _with_master(spark, folder, "churn-metrics-stage", as_of)
    return stages.churn_metrics_stage(spark, out, _raw(spark, folder, "churn_events"))


def cohort_stage(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    out = _with_master(spark, folder, "cohort-stage", as_of)
    return stages.cohort_stage(spark, out)


def monthly_refresh_run(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return stages.monthly_refresh_run(spark, folder, scratch_path(spark, "monthly-refresh"), as_of)


def export_manifest(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    out = scratch_path(spark, "export-manifest")
    stages.monthly_refresh_run(spark, folder, out, as_of).collect()
    return stages.export_manifest(spark, out)


# Plans and lifetimes --------------------------------------------------------

def continuous_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.continuous_lifetimes(clean_subscriptions(spark, folder))


def _plan_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history as a table in the shared folder, so that jobs which read it several times build it once."""
    changes = plan_history.clean_plan_changes(_raw(spark, folder, "plan_changes"))
    path = scratch_path(spark, "plan-history")
    write_table(plan_history.plan_history(clean_subscriptions(spark, folder), changes), path)
    return read_table(spark, path)


def subscription_plan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table and return it as written."""
    return _plan_history(spark, folder).drop("start_date")


def ticket_plan_in_force(spark: SparkSession, folder: str) -> DataFrame:
    return plan_history.plan_in_force(_tickets(spark, folder), _plan_history(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_cube(clean_accounts(spark, folder), subscription_rollup(clean_subscriptions(spark, folder)))


def plan_transition_lifetimes(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return plan_history.plan_transition_lifetimes(_plan_history(spark, folder), as_of)


def usage_quantile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all usage into a new store and answer the quarters from it."""
    store = scratch_path(spark, "usage-quantiles")
    quantile_store.add_usage(spark, store, _usage(spark, folder), 0)
    return quantile_store.duration_quantiles(spark, store)


def feature_bundles(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "feature-baskets")
    write_table(bundles.monthly_baskets(_usage(spark, folder), clean_subscriptions(spark, folder)), path)
    return bundles.feature_bundles(read_table(spark, path))


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.duplicate_accounts(clean_accounts(spark, folder))


# Streaming -----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def usage_stream_daily_feature_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "usage-daily-feature-totals")
    return streaming_jobs.usage_daily_feature_totals(spark, folder, out, ckpt)


def usage_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "usage-dedup")
    return streaming_jobs.usage_dedup(spark, folder, out, ckpt)


def ticket_stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "ticket-hourly-volume")
    return streaming_jobs.ticket_hourly_volume(spark, folder, out, ckpt)


def churn_stream_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "churn-reason-counts")
    return streaming_jobs.churn_reason_counts(spark, folder, out, ckpt)


def usage_stream_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "usage-account-totals")
    return streaming_jobs.usage_account_totals(spark, folder, _raw(spark, folder, "subscriptions"), out, ckpt)


def ticket_error_context(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "ticket-error-context")
    usage = cleaning.clean_feature_usage(_raw(spark, folder, "feature_usage"), float("inf")).withColumn(
        "error_count", F.col("error_count").cast("bigint")
    )
    # Every micro-batch reads the reduced errors, so they are stored once.
    errors = support.daily_errors(usage, clean_subscriptions(spark, folder, as_of)).checkpoint()
    return streaming_jobs.ticket_error_context(spark, folder, errors, out, ckpt)


def live_churn_kpis(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "live-churn-kpis")
    return streaming_kpis.live_churn_kpis(
        spark, folder, _raw(spark, folder, "accounts"), _raw(spark, folder, "subscriptions"),
        _raw(spark, folder, "churn_events"), out, ckpt,
    )


def silent_account_alerts(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "silent-accounts")
    return watch.silent_account_alerts(spark, folder, _raw(spark, folder, "subscriptions"), out, ckpt, as_of=as_of)


def errors_then_tickets_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "errors-then-tickets")
    return watch.errors_then_tickets(spark, folder, folder, _raw(spark, folder, "subscriptions"), out, ckpt)


# Models --------------------------------------------------------------------

def _churn_model(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> modeling.ChurnModel:
    snap = _snapshot(spark, folder)
    key = f"churn model of {as_of}"
    if key not in snap:
        snap[key] = modeling.train_churn_model(_master(spark, folder, as_of))
    return snap[key]


def churn_prediction_model(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return _churn_model(spark, folder, as_of).predictions


def churn_driver_importance(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return modeling.churn_driver_importance(_master(spark, folder, as_of), _churn_model(spark, folder, as_of))


def churn_model_evaluation(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return modeling.churn_model_evaluation(_master(spark, folder, as_of), _churn_model(spark, folder, as_of))


def support_workload_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.support_workload_forecast(_tickets(spark, folder))


def cohort_age_retention(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.cohort_age_retention(clean_accounts(spark, folder), clean_subscriptions(spark, folder, as_of), as_of)


def mrr_movements_monthly(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.mrr_movements_monthly(clean_subscriptions(spark, folder, as_of), as_of)


def net_revenue_retention_by_cohort(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reports.net_revenue_retention_by_cohort(clean_subscriptions(spark, folder, as_of), as_of)
