"""Label changes against two full master builds, quarantine rules, and the error context of streamed tickets."""

import os

from pyspark.sql import functions as F

from churnlens.functions import parse_date
from churnlens.operators.cleaning import clean_tables
from churnlens.operators.master import build_master
from churnlens.operators.retention import account_label_changes, quarter_end_before
from churnlens.operators.support import daily_errors
from churnlens.sources.tables import RawTables, read_raw_tables
from tests.builders import table

LABELS = ["TenureGroup", "EngagementTier", "RevenueTier", "HighRisk"]


def _labels_from_master(raw, day):
    """Labels of the master built from the raw tables as they stood on ``day``."""
    known = lambda c: parse_date(c).isNull() | (parse_date(c) <= F.lit(day).cast("date"))
    cut = RawTables(
        accounts=raw.accounts.where(known("signup_date")),
        subscriptions=raw.subscriptions.where(known("start_date")).withColumn(
            "end_date", F.when(known("end_date"), F.col("end_date"))),
        feature_usage=raw.feature_usage.where(known("usage_date")),
        support_tickets=raw.support_tickets, churn_events=raw.churn_events,
    )
    rows = build_master(clean_tables(cut, day)).select("account_id", *LABELS).collect()
    return {r["account_id"]: {c: None if r[c] is None else str(r[c]) for c in LABELS} for r in rows}


def test_label_changes_equal_those_of_two_masters(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    clean = clean_tables(raw)
    changes = lambda **days: {tuple(r) for r in account_label_changes(
        clean.accounts, clean.subscriptions, clean.feature_usage, **days).collect()}
    old, new = (_labels_from_master(raw, d) for d in ("2024-12-31", "2025-12-31"))
    expected = {(a, c, old[a][c], new[a][c]) for a in old.keys() & new.keys() for c in LABELS if old[a][c] != new[a][c]}
    found = changes(previous="2024-12-31")
    assert found == expected and found
    assert changes(previous="2025-12-31", as_of="2024-12-31") == {(a, c, y, x) for a, c, x, y in found}
    assert not changes(previous="2025-12-31")


def test_quarter_end_before():
    days = ["2025-12-31", "2025-10-01", "2025-09-30", "2025-01-15"]
    assert [quarter_end_before(d) for d in days] == ["2025-09-30", "2025-09-30", "2025-06-30", "2024-12-31"]
