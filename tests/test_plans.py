"""Plan shape: native expressions only, pruned scans, no single-task window over accounts."""

from churnlens.operators.cleaning import clean_tables
from churnlens.operators.master import build_master
from churnlens.operators.rollups import usage_rollup
from churnlens.operators.reports import churn_reason_summary, segment_summary
from churnlens.sources.tables import read_raw_table, read_raw_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_has_no_python_and_no_unpartitioned_window(spark, small_dir):
    master = build_master(clean_tables(read_raw_tables(spark, small_dir)))
    plan = _plan(segment_summary(master))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("], [], [" not in line for line in windows)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(churn_reason_summary(read_raw_table(spark, small_dir, "churn_events")))
    assert "feedback_text" not in plan and "churn_date" not in plan


def test_usage_is_shuffled_once_for_its_rollup(spark, small_dir):
    clean = clean_tables(read_raw_tables(spark, small_dir))
    exchanges = [line for line in _plan(usage_rollup(clean.feature_usage, clean.subscriptions)).splitlines()
                 if "hashpartitioning" in line]
    assert exchanges and not any("feature_name" in line for line in exchanges)
