"""The monthly refresh as four restartable stages.

1. clean_stage: raw tables to five cleaned tables and the account status table,
   with a null and repeat audit that never stops the run.
2. build_master_stage: cleaned tables to the account master.
3. churn_metrics_stage: master and raw churn log to the KPI, segment,
   engagement comparison and churn reason reports.
4. cohort_stage: master to the monthly cohort, quarterly cohort and heatmap.

Every table is written with ``mode("overwrite")`` through Spark's output
committer. After a stage has written all its tables it records a completion
marker whose token hashes the run parameters, the input files and the
upstream stage's token. A restarted run skips a stage only when its marker
token matches, so no report is written from a stale master, and a stage that
stopped half way is simply written again in full. Each stage reads its inputs
back from the written tables, which also cuts the lineage between stages.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.operators import quality
from churnlens.operators.cleaning import CleanTables, clean_tables
from churnlens.operators.master import build_master
from churnlens.operators.reports import (
    churn_heatmap,
    churn_reason_summary,
    cohort_by_quarter,
    cohort_retention,
    core_metrics,
    engagement_comparison,
    segment_summary,
)
from churnlens.sources.schemas import RAW_KEYS, RAW_TABLES
from churnlens.sources.sinks import table_exists, write_table
from churnlens.sources.tables import RawTables, input_files, read_raw_tables, read_table, table_path
from churnlens.sources.workspace import checkpoint_root, remove_scratch, scratch_path

CLEAN_DIR = "clean"
AUDIT_DIR = "audit"
STATE_DIR = "_state"
MASTER_TABLE = "master_accounts"

# The eight dashboard tables and what each is for, in manifest order.
DASHBOARD_TABLES = [
    ("master_accounts", "One row per account with rollups, scores, tiers and risk flag"),
    ("core_metrics", "Headline churn KPIs"),
    ("segment_summary", "Churn by plan, tenure, industry, country, engagement, revenue and referral"),
    ("engagement_comparison", "Engagement and support means of retained versus churned accounts"),
    ("churn_reason_summary", "Cancellation reasons with refunds and preceding plan changes"),
    ("cohort_retention", "Monthly signup cohorts with retention and MRR lost"),
    ("cohort_by_quarter", "Quarterly signup cohorts"),
    ("churn_heatmap", "Churn rate by plan tier and tenure group"),
]

CLEAN_OUTPUTS = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events",
                 "account_churn_status"]


def _path(out: str, *parts: str) -> str:
    return os.path.join(out, *parts)


# Independent tables of one stage are written by concurrent Spark jobs.
WRITE_CONCURRENCY = 4


def write_tables(outputs: list[tuple[DataFrame, str, bool]], fmt: str = "parquet",
                 concurrency: int = WRITE_CONCURRENCY) -> None:
    """Write independent (frame, path, single_file) outputs as concurrent jobs.

    Spark schedules jobs submitted from several threads side by side, so one
    table's slow tasks do not leave the rest of the cluster idle. The call
    returns when every write has finished and raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(write_table, df, path, fmt, single) for df, path, single in outputs]
        for future in futures:
            future.result()


def _counts(spark: SparkSession, label: str, paths: list[tuple[str, str]], fmt: str) -> DataFrame:
    """(label, row_count) rows counted from the written tables."""
    frames = [
        read_table(spark, p, fmt).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, p in paths
    ]
    return reduce(DataFrame.unionByName, frames)


@dataclass(frozen=True)
class RunParams:
    """Parameters that identify one refresh; the stage tokens are derived from them."""

    input_folder: str
    output_folder: str
    as_of: str = AS_OF_DEFAULT
    input_format: str = "parquet"
    output_format: str = "parquet"
    text_ids: bool = False
    null_tokens: tuple[str, ...] = ()
    line_breaks: bool = True

    def fingerprint(self, spark: SparkSession) -> str:
        files = input_files(spark, self.input_folder, self.input_format)
        payload = json.dumps({**asdict(self), "files": files}, sort_keys=True)
        return hashlib.sha256(payload.encode()).hexdigest()


def _stage_token(fingerprint: str, stage: str, upstream: str | None) -> str:
    return hashlib.sha256(f"{fingerprint}|{stage}|{upstream or ''}".encode()).hexdigest()


def read_marker(spark: SparkSession, out: str, stage: str) -> str | None:
    """Token recorded by the last completed run of ``stage``, if any."""
    try:
        row = spark.read.schema("token string").json(_path(out, STATE_DIR, stage)).first()
    except AnalysisException:
        return None
    return row["token"] if row else None


def write_marker(spark: SparkSession, out: str, stage: str, token: str) -> None:
    """Record that ``stage`` completed with ``token``."""
    spark.createDataFrame([(token,)], "token string").coalesce(1).write.mode("overwrite").json(
        _path(out, STATE_DIR, stage)
    )


def clean_stage(spark: SparkSession, raw: RawTables, out: str, as_of: str = AS_OF_DEFAULT,
                audit: bool = True, fmt: str = "parquet") -> DataFrame:
    """Clean the raw tables, audit them and write six tables; returns (table_name, row_count).

    The audit (null counts, repeated rows and repeated keys of each raw table)
    is written under ``audit/`` and never stops the run; ``audit=False`` skips
    it when only the cleaned tables are wanted.
    """
    outputs = []
    if audit:
        checkpoint_root(spark)
        outputs += [(df, _path(out, AUDIT_DIR, name), True) for name, df in quality.raw_audit(raw.as_dict()).items()]
    cleaned = clean_tables(raw, as_of).as_dict()
    outputs += [(cleaned[name], _path(out, CLEAN_DIR, name), False) for name in CLEAN_OUTPUTS]
    write_tables(outputs, fmt)
    return _counts(spark, "table_name", [(n, _path(out, CLEAN_DIR, n)) for n in CLEAN_OUTPUTS], fmt)


def _clean_csv(spark: SparkSession, raw: RawTables, out: str, as_of: str, fmt: str) -> None:
    """:func:`clean_stage` for CSV input, which is parsed once, into a typed copy that lasts as long as the stage."""
    copy = scratch_path(spark, "typed-csv")
    write_tables([(df, table_path(copy, name), False) for name, df in raw.as_dict().items()])
    clean_stage(spark, read_raw_tables(spark, copy), out, as_of, fmt=fmt)
    remove_scratch(spark, copy)


def read_clean_tables(spark: SparkSession, out: str, fmt: str = "parquet") -> CleanTables:
    """The cleaned tables written by :func:`clean_stage`."""
    return CleanTables(**{n: read_table(spark, _path(out, CLEAN_DIR, n), fmt) for n in CLEAN_OUTPUTS[:5]})


def build_master_stage(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """Build the account master from the cleaned tables and write it; returns the written master."""
    master = build_master(read_clean_tables(spark, out, fmt))
    write_table(master, _path(out, MASTER_TABLE), fmt)
    return read_table(spark, _path(out, MASTER_TABLE), fmt)


def churn_metrics_stage(spark: SparkSession, out: str, raw_events: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Write the KPI, segment, engagement and reason reports; returns (report, row_count)."""
    master = read_table(spark, _path(out, MASTER_TABLE), fmt)
    reports = {
        "core_metrics": core_metrics(master),
        "segment_summary": segment_summary(master),
        "engagement_comparison": engagement_comparison(master),
        "churn_reason_summary": churn_reason_summary(raw_events),
    }
    write_tables([(df, _path(out, name), True) for name, df in reports.items()], fmt)
    return _counts(spark, "report", [(n, _path(out, n)) for n in reports], fmt)


def cohort_stage(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """Write the monthly cohort, quarterly cohort and heatmap reports; returns (report, row_count)."""
    master = read_table(spark, _path(out, MASTER_TABLE), fmt)
    reports = {
        "cohort_retention": cohort_retention(master),
        "cohort_by_quarter": cohort_by_quarter(master),
        "churn_heatmap": churn_heatmap(master),
    }
    write_tables([(df, _path(out, name), True) for name, df in reports.items()], fmt)
    return _counts(spark, "report", [(n, _path(out, n)) for n in reports], fmt)


def export_manifest(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """Presence, size and columns of the eight dashboard tables in ``out``; never raises on a missing table."""
    present = {name: table_exists(spark, _path(out, name), fmt) for name, _ in DASHBOARD_TABLES}
    all_present = all(present.values())
    frames = []
    for i, (name, purpose) in enumerate(DASHBOARD_TABLES):
        if present[name]:
            df = read_table(spark, _path(out, name), fmt)
            base = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                "row_count", F.lit(len(df.columns)).cast("long").alias("column_count"),
                F.lit(",".join(df.columns)).alias("column_names"),
            )
        else:
            base = spark.range(1).select(
                F.lit(None).cast("long").alias("row_count"), F.lit(None).cast("long").alias("column_count"),
                F.lit(None).cast("string").alias("column_names"),
            )
        frames.append(base.select(
            F.lit(i).alias("_pos"), F.lit(name).alias("table_name"), F.lit(present[name]).alias("present"),
            "row_count", "column_count", "column_names", F.lit(purpose).alias("purpose"),
            F.lit(all_present).alias("all_present"),
        ))
    return reduce(DataFrame.unionByName, frames).orderBy("_pos").drop("_pos")


def monthly_refresh_run(spark: SparkSession, input_folder: str, output_folder: str,
                        as_of: str = AS_OF_DEFAULT, input_format: str = "parquet", output_format: str = "parquet",
                        text_ids: bool = False, null_tokens: Sequence[str] = (),
                        line_breaks: bool = True) -> DataFrame:
    """Raw tables to cleaned tables, master, seven reports and a manifest; safe to restart.

    Both formats are ``parquet`` or ``csv``; the last three options say how CSV input is read.

    The raw schemas are checked first and a missing or mistyped column stops
    the run before anything is written.
    """
    params = RunParams(input_folder, output_folder, as_of, input_format, output_format, text_ids,
                       tuple(null_tokens), line_breaks)
    if input_format == "parquet":
        quality.assert_raw_schema({n: spark.read.parquet(os.path.join(input_folder, f"{n}.parquet"))
                                   for n in RAW_TABLES})
    raw = read_raw_tables(spark, input_folder, input_format, text_ids, null_tokens, line_breaks)
    fingerprint = params.fingerprint(spark)
    out, fmt = output_folder, output_format
    upstream = None
    stages = [
        ("clean", lambda: (_clean_csv if input_format == "csv" else clean_stage)(spark, raw, out, as_of, fmt=fmt)),
        ("master", lambda: build_master_stage(spark, out, fmt)),
        ("churn_metrics", lambda: churn_metrics_stage(spark, out, raw.churn_events, fmt)),
        ("cohort", lambda: cohort_stage(spark, out, fmt)),
    ]
    for i, (stage, run) in enumerate(stages):
        token = _stage_token(fingerprint, stage, upstream)
        if read_marker(spark, out, stage) != token:
            # Void this and all later markers first: if the stage stops half way, no earlier run's marker may vouch for its tables.
            for name, _ in stages[i:]:
                if read_marker(spark, out, name):
                    write_marker(spark, out, name, "")
            run()
            write_marker(spark, out, stage, token)
        upstream = token
    write_table(export_manifest(spark, out, fmt), _path(out, "manifest"), fmt, single_file=True)
    return read_table(spark, _path(out, "manifest"), fmt)


def preview_clean_tables(spark: SparkSession, clean: CleanTables) -> DataFrame:
    """First three rows of each cleaned table in key order."""
    return quality.preview_rows(
        {n: getattr(clean, n) for n in CLEAN_OUTPUTS[:5]}, RAW_KEYS
    )

