"""Files replaced in place, interrupted runs, tables stored as folders, and results that must not depend on file layout."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.operators import charts, quality
from churnlens.operators.modeling import support_workload_forecast, train_churn_model
from churnlens.plans import jobs, stages
from churnlens.sources.schemas import RAW_TABLES


@pytest.fixture()
def copied(small_dir, scratch):
    """A copy of the small tables that a test may change."""
    for name in RAW_TABLES:
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch


def halve_accounts(spark, folder):
    """Replace accounts.parquet by a file of the same name with half the rows."""
    path = os.path.join(folder, "accounts.parquet")
    rows = pq.ParquetFile(path).read()
    pq.write_table(rows.slice(0, len(rows) // 2), path)
    spark.catalog.refreshByPath(path)
    return len(rows) // 2


def test_reports_follow_a_file_replaced_under_its_name(spark, copied):
    before = jobs.churn_share(spark, copied).agg(F.sum("accounts")).first()[0]
    half = halve_accounts(spark, copied)
    assert jobs.churn_share(spark, copied).agg(F.sum("accounts")).first()[0] <= half < before


def test_refresh_runs_again_for_a_replaced_file_and_after_a_stopped_run(spark, copied, monkeypatch):
    out = os.path.join(copied, "out")
    master = lambda: sorted(map(str, spark.read.parquet(os.path.join(out, "master_accounts")).collect()))
    stages.monthly_refresh_run(spark, copied, out, "2025-12-31")
    first = master()

    def stop(*args):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(stages, "churn_metrics_stage", stop)
        with pytest.raises(RuntimeError):
            stages.monthly_refresh_run(spark, copied, out, "2025-06-30")
    assert master() != first
    stages.monthly_refresh_run(spark, copied, out, "2025-12-31")
    assert master() == first
    half = halve_accounts(spark, copied)
    stages.monthly_refresh_run(spark, copied, out, "2025-12-31")
    assert len(master()) == half


def test_report_stages_start_from_the_master_of_their_day(spark, small_dir):
    for stage, reports in ((jobs.churn_metrics_stage, 4), (jobs.cohort_stage, 3)):
        for day in ({}, {"as_of": "2025-06-30"}):
            rows = stage(spark, small_dir, **day).collect()
            assert len(rows) == reports and all(r["row_count"] > 0 for r in rows)


def test_churn_scores_do_not_depend_on_file_layout(spark, data_root):
    master = jobs._master(spark, os.path.join(data_root, "sf0.001"))
    dealt = master.repartition(5, F.xxhash64("account_id"))
    a, b = ({r[0]: r[1] for r in train_churn_model(m, max_iter=5).predictions.collect()} for m in (master, dealt))
    assert a and a == b


def test_forecast_learns_from_the_whole_history(spark):
    rows = [(i, f"2024-01-{1 + i % 28:02d}", "low") for i in range(56)] + [(99, "2025-06-30", "low")]
    tickets = spark.createDataFrame(rows, "ticket_id bigint, day string, priority string").select(
        "ticket_id", F.col("day").cast("timestamp_ntz").alias("submitted_at"), "priority"
    )
    forecast = support_workload_forecast(tickets, half_life_weeks=100).collect()
    assert len(forecast) == 28 and all(r["forecast_tickets"] > 0 and r["lower_95"] <= r["forecast_tickets"] for r in forecast)


def test_previews_show_null_columns_and_rates_multiply_first(spark):
    table = spark.createDataFrame([(1, None)], "id bigint, note string")
    assert quality.preview_rows({"t": table}, {"t": "id"}).first()["row_json"] == '{"id":1,"note":null}'
    master = spark.createDataFrame([("Pro", i < 7) for i in range(25)], "plan_tier string, is_churned boolean")
    assert charts.churn_rate_by_plan(master).first()["churn_rate_pct"] == 28.0
