"""Incremental refresh of a stored account master.

New rows can change any account, not only the ones they belong to: the error cap, the
satisfaction median, the usage maxima behind the engagement score and the revenue ranks are
whole-table figures. The refresh therefore keeps partial sums of usage and tickets from which all
of these follow. Usage is summed per subscription, feature and raw error count, tickets per account
and satisfaction score, so that a new cap or median applies to old rows without reading them
again. Only files that arrived since the last refresh are read; accounts and subscriptions, whose
rows change in place, are read whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from hashlib import sha256
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.functions import trim_text
from churnlens.functions.columns import scaled_parts
from churnlens.operators.cleaning import (
    clean_accounts, clean_feature_usage, clean_subscriptions, error_cap, satisfaction_median,
)
from churnlens.operators.master import master_of_rollups
from churnlens.operators.rollups import roll_up_features, roll_up_scores, tickets_by_score
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import input_files, read_raw_table

REFRESH_OUTPUT_COLUMNS = ["account_id", "is_churned", "total_mrr", "engagement_score", "RevenueTier", "HighRisk"]
# Inside the master's folder: a digest of the input it was built from. Spark skips names with a leading underscore.
INPUTS_FOLDER = "_inputs"


def usage_sums(raw: DataFrame) -> DataFrame:
    """Raw usage summed per subscription, feature and error count, rows without a subscription included."""
    usage = clean_feature_usage(raw, float("inf"))
    return usage.groupBy("subscription_id", "feature_name", "error_count").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("usage_count").alias("usage_count"),
        F.sum("usage_duration_secs").alias("duration"),
        F.count("usage_duration_secs").alias("duration_n"),
        F.count_if(F.col("is_beta_feature")).alias("beta"),
    )


def ticket_sums(raw: DataFrame) -> DataFrame:
    """Raw tickets summed per account and satisfaction score, unrated tickets under null."""
    return tickets_by_score(raw.withColumn("priority", F.lower(trim_text("priority"))), "satisfaction_score")


def sums_of_all_files(spark: SparkSession, folder: str, table: str, state: str,
                      summed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summed`` partial totals of all files of a raw table, reading only files that ``state`` doesn't cover.

    Each call that finds new files stores their totals and then lists the files. Totals without
    such a list are from a stopped run and are not used. If a listed file has been replaced or
    removed, the files that were summed with it are read again.
    """
    files, runs = set(input_files(spark, folder, tables=[table])), defaultdict(set)
    try:
        for run, *file in spark.read.parquet(f"{state}/{table}/files").collect():
            runs[run].add(tuple(file))
    except AnalysisException:
        pass  # nothing is summed yet
    valid = [run for run, covered in runs.items() if covered <= files]
    new = files.difference(*(runs[run] for run in valid)) if valid else files
    if new:
        run = uuid4().hex
        raw = read_raw_table(spark, folder, table, files=sorted(path for path, _, _ in new))
        summed(raw).write.parquet(f"{state}/{table}/sums/{run}")
        listed = spark.createDataFrame([(run, *file) for file in new], "run string, path string, size bigint, changed string")
        listed.coalesce(1).write.mode("append").parquet(f"{state}/{table}/files")
        valid.append(run)
    return spark.read.parquet(*(f"{state}/{table}/sums/{run}" for run in valid))


def _is_current(spark: SparkSession, path: str, inputs: str) -> bool:
    try:
        return spark.read.text(f"{path}/{INPUTS_FOLDER}").first() == (inputs,)
    except AnalysisException:
        return False


def incremental_master_refresh(spark: SparkSession, stored_path: str, folder: str, state: str,
                               as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Bring the master stored at ``stored_path`` up to date with the raw tables in ``folder``.

    ``state`` is a folder that the refresh keeps its partial sums in. New accounts are inserted,
    changed ones updated and vanished ones removed, so that the stored master equals a full
    rebuild. As a new whole-table figure moves most accounts, the master, with its one row per
    account, is written in one go. If neither a file nor ``as_of`` has changed since, nothing is
    read or written. Returns six key columns.
    """
    inputs = sha256(repr((as_of, input_files(spark, folder))).encode()).hexdigest()
    if not _is_current(spark, stored_path, inputs):
        usage = sums_of_all_files(spark, folder, "feature_usage", state, usage_sums)
        tickets = sums_of_all_files(spark, folder, "support_tickets", state, ticket_sums)
        subscriptions = clean_subscriptions(read_raw_table(spark, folder, "subscriptions"), as_of)
        cap, median = error_cap(usage, weight="events"), satisfaction_median(tickets, "score", weight="tickets")
        capped = F.when(F.col("error_count").isNotNull(), F.least("error_count", F.lit(cap).cast("double")))
        high, low = scaled_parts(capped)
        usage = usage.withColumns({"errors_high": high * F.col("events"), "errors_low": low * F.col("events")})
        tickets = tickets.withColumn("score", F.coalesce("score", F.lit(median).cast("double")))
        master = master_of_rollups(
            clean_accounts(read_raw_table(spark, folder, "accounts")), subscriptions,
            roll_up_features(usage, subscriptions), roll_up_scores(tickets),
        )
        write_table(master, stored_path)
        spark.createDataFrame([(inputs,)], "value string").coalesce(1).write.text(f"{stored_path}/{INPUTS_FOLDER}")
    return spark.read.parquet(stored_path).select(*REFRESH_OUTPUT_COLUMNS)
