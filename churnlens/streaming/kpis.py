"""Headline churn KPIs kept current while usage and tickets stream in.

Usage and ticket rows arrive as two file streams, unioned into one query so
that one micro-batch sees both. Of the streamed tables, the twelve KPIs
depend only on the engagement score (through the high-risk flag), which in
turn needs each account's distinct features and total usage count and the
maxima of both over all accounts. So each micro-batch adds its usage, reduced
per (subscription, feature), to a state table keyed the same way, and the
KPIs are recomputed from that state and from the account and subscription
rollup, which is built once per run. The work per batch grows with the number
of subscriptions and features, not with the usage rows landed so far. Ticket
rows are landed in an append-only table (one folder per batch id, rewritten
whole on a replay) for the full master refresh; no KPI depends on them, nor on
the error cap or the satisfaction median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.functions import trim_text
from churnlens.operators.cleaning import account_churn_status, clean_accounts, clean_subscriptions
from churnlens.operators.master import account_labels, engagement_score
from churnlens.operators.reports import CORE_METRIC_LABELS, core_metrics
from churnlens.operators.rollups import subscription_accounts, subscription_rollup
from churnlens.sources.schemas import RAW_SCHEMAS
from churnlens.sources.sinks import write_table
from churnlens.streaming.results import add_by_key, read_results, read_results_before, replace_by_key
from churnlens.streaming.sources import read_raw_stream, run_to_completion

_SOURCES = ("feature_usage", "support_tickets")
_STATE_SCHEMA = "subscription_id bigint, feature_name string, events bigint, usage_count bigint"


def _tagged(stream: DataFrame, table: str) -> DataFrame:
    """One stream's rows as a tagged struct, so the two streams can be unioned."""
    other = [t for t in _SOURCES if t != table][0]
    return stream.select(
        F.lit(table).alias("_source"),
        F.struct(*stream.columns).alias(table),
        F.lit(None).cast(RAW_SCHEMAS[other]).alias(other),
    )


def usage_state_delta(usage: DataFrame) -> DataFrame:
    """A batch of raw usage reduced per (subscription, cleaned feature name)."""
    return (
        usage.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id", F.lower(trim_text("feature_name")).alias("feature_name"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("usage_count").alias("usage_count"))
    )


def kpis_from_state(accounts_with_subscriptions: DataFrame, links: DataFrame, state: DataFrame) -> DataFrame:
    """The twelve KPIs from the static account rollup and the usage state."""
    per_feature = state.join(links, "subscription_id").groupBy("account_id", "feature_name").agg(
        F.sum("usage_count").alias("usage_count")
    )
    usage = per_feature.groupBy("account_id").agg(
        F.count("feature_name").alias("unique_features_used"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("total_usage_count"),
    )
    scores = engagement_score(usage).select("account_id", "engagement_score")
    master = (
        accounts_with_subscriptions.join(scores, "account_id", "left")
        .fillna(0, subset=["engagement_score"])
    )
    return core_metrics(account_labels(master))


def live_churn_kpis(spark: SparkSession, source: str, accounts: DataFrame, subscriptions: DataFrame,
                    churn_events: DataFrame, out: str, checkpoint: str, as_of: str = AS_OF_DEFAULT,
                    landings: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Stream usage and tickets from ``source`` and keep the twelve KPIs of the master current.

    ``landings`` optionally maps ``feature_usage`` and ``support_tickets`` to
    their own (folder, file glob) instead of ``<table>.parquet`` in
    ``source``. ``churn_events`` is accepted for symmetry with the batch
    master; the KPIs do not use it.
    """
    landings = landings or {}
    kpi_path, state_path, bronze = f"{out}/kpis", f"{out}/usage_state", f"{out}/bronze"
    clean_subs = clean_subscriptions(subscriptions, as_of)
    static_path = f"{out}/accounts_with_subscriptions"
    status = account_churn_status(clean_accounts(accounts)).withColumnRenamed("is_trial", "is_trial_x")
    rolled = subscription_rollup(clean_subs).withColumnRenamed("is_trial", "is_trial_y")
    write_table(status.join(rolled, "account_id", "left"), static_path)
    static = spark.read.parquet(static_path)
    links_path = f"{out}/subscription_accounts"
    write_table(subscription_accounts(clean_subs), links_path)
    links = spark.read.parquet(links_path)

    streams = {}
    for table in _SOURCES:
        folder, file_glob = landings.get(table, (source, None))
        streams[table] = read_raw_stream(spark, folder, table, file_glob)
    usage = _tagged(streams["feature_usage"], "feature_usage")
    tickets = _tagged(streams["support_tickets"], "support_tickets")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("_source") == "support_tickets").select("support_tickets.*").write.mode(
            "overwrite").parquet(f"{bronze}/support_tickets/batch={batch_id}")
        delta = usage_state_delta(batch.where(F.col("_source") == "feature_usage").select("feature_usage.*"))
        add_by_key(delta, batch_id, state_path, ["subscription_id", "feature_name"], ["events", "usage_count"])
        state = read_results_before(spark, state_path, batch_id + 1, _STATE_SCHEMA)
        replace_by_key(kpis_from_state(static, links, state), batch_id, kpi_path, ["Metric"])

    q = (usage.unionByName(tickets).writeStream.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).foreachBatch(refresh).start())
    run_to_completion(q)
    order = F.create_map(*[x for i, m in enumerate(CORE_METRIC_LABELS) for x in (F.lit(m), F.lit(i))])
    return read_results(spark, kpi_path, "Metric string, Value double").orderBy(order[F.col("Metric")]).select(
        "Metric", "Value"
    )
