"""The staged refresh: outputs, manifest, restart and partition independence."""

import os

from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_tables
from churnlens.operators.master import MASTER_COLUMNS, build_master
from churnlens.plans import stages
from churnlens.sources.tables import read_raw_tables, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_run_manifest_and_rerun(spark, small_dir, scratch):
    out = os.path.join(scratch, "out")
    manifest = stages.monthly_refresh_run(spark, small_dir, out).collect()
    assert [r["table_name"] for r in manifest][0] == "master_accounts"
    assert all(r["present"] and r["all_present"] for r in manifest)
    master_row = manifest[0]
    assert master_row["column_names"] == ",".join(MASTER_COLUMNS) and master_row["column_count"] == 45
    first = {n: _rows(read_table(spark, os.path.join(out, n))) for n, _ in stages.DASHBOARD_TABLES}
    stages.monthly_refresh_run(spark, small_dir, out).collect()
    again = {n: _rows(read_table(spark, os.path.join(out, n))) for n, _ in stages.DASHBOARD_TABLES}
    assert first == again


def test_restart_after_a_stop_matches_an_uninterrupted_run(spark, small_dir, scratch):
    full = os.path.join(scratch, "full")
    stages.monthly_refresh_run(spark, small_dir, full).collect()
    stopped = os.path.join(scratch, "stopped")
    # A run that stopped after the clean stage and half of the report stage.
    stages.clean_stage(spark, read_raw_tables(spark, small_dir), stopped).collect()
    stages.build_master_stage(spark, stopped)
    spark.createDataFrame([(1.0,)], "x double").write.mode("overwrite").parquet(os.path.join(stopped, "core_metrics"))
    stages.monthly_refresh_run(spark, small_dir, stopped).collect()
    for name, _ in stages.DASHBOARD_TABLES:
        assert _rows(read_table(spark, os.path.join(stopped, name))) == _rows(read_table(spark, os.path.join(full, name)))


def test_export_manifest_reports_missing_tables(spark, scratch):
    rows = stages.export_manifest(spark, os.path.join(scratch, "empty")).collect()
    assert len(rows) == 8 and not any(r["present"] for r in rows) and not rows[0]["all_present"]
    assert rows[0]["row_count"] is None


def test_master_does_not_depend_on_partitioning(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    a = build_master(clean_tables(raw))
    shuffled = type(raw)(**{n: df.repartition(7, F.rand(3)) for n, df in raw.as_dict().items()})
    b = build_master(clean_tables(shuffled))
    assert _rows(a) == _rows(b)


def test_clean_stage_writes_the_audit(spark, small_dir, scratch):
    out = os.path.join(scratch, "audited")
    counts = {r["table_name"]: r["row_count"] for r in
              stages.clean_stage(spark, read_raw_tables(spark, small_dir), out).collect()}
    raw = read_raw_tables(spark, small_dir).as_dict()
    assert counts["feature_usage"] == raw["feature_usage"].count()
    assert counts["account_churn_status"] == raw["accounts"].count()
    nulls = read_table(spark, os.path.join(out, "audit", "null_counts"))
    assert nulls.count() == sum(len(df.columns) for df in raw.values())


def test_schema_check_reports_and_stops_on_a_mistyped_column(spark, small_dir, scratch):
    import pytest

    from churnlens.operators import quality
    from churnlens.sources.schemas import RAW_TABLES

    stored = {n: spark.read.parquet(os.path.join(small_dir, f"{n}.parquet")) for n in RAW_TABLES}
    report = quality.validate_raw_schema(spark, stored).collect()
    assert len(report) == 50 and all(r["present"] and r["type_ok"] for r in report)
    stored["accounts"] = stored["accounts"].withColumn("seats", F.col("seats").cast("string")).drop("churn_flag")
    rows = {(r["table_name"], r["column_name"]): r for r in quality.validate_raw_schema(spark, stored).collect()}
    assert rows[("accounts", "seats")]["present"] and not rows[("accounts", "seats")]["type_ok"]
    assert not rows[("accounts", "churn_flag")]["present"] and rows[("accounts", "churn_flag")]["null_count"] is None
    with pytest.raises(quality.RawSchemaError):
        quality.assert_raw_schema(stored)
    # A folder whose accounts table lacks a column never gets any output.
    bad = os.path.join(scratch, "bad_raw")
    for name in RAW_TABLES:
        stored[name].write.mode("overwrite").parquet(os.path.join(bad, f"{name}.parquet"))
    out = os.path.join(scratch, "never_written")
    with pytest.raises(quality.RawSchemaError):
        stages.monthly_refresh_run(spark, bad, out)
    assert not stages.table_exists(spark, os.path.join(out, "master_accounts"))
