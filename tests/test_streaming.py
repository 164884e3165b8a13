"""Streaming jobs equal their batch aggregates, also across a stop and restart."""

import os
from churnlens.operators.cleaning import clean_tables
from churnlens.sources.tables import read_raw_table, read_raw_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_live_kpis_survive_a_restart_and_equal_the_batch_kpis(spark, small_dir, scratch):
    from churnlens.operators.master import build_master
    from churnlens.operators.reports import core_metrics
    from churnlens.streaming.kpis import live_churn_kpis

    raw = read_raw_tables(spark, small_dir)
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    landings = {t: (os.path.join(landing, t, "*"), "*.parquet") for t in ("feature_usage", "support_tickets")}
    usage_parts = raw.feature_usage.randomSplit([0.6, 0.4], seed=3)
    ticket_parts = raw.support_tickets.randomSplit([0.5, 0.5], seed=4)

    def run():
        return live_churn_kpis(spark, landing, raw.accounts, raw.subscriptions, raw.churn_events, out, ckpt,
                               landings=landings)

    _land(usage_parts[0], os.path.join(landing, "feature_usage"), "part=1")
    _land(ticket_parts[0], os.path.join(landing, "support_tickets"), "part=1")
    run().collect()
    _land(usage_parts[1], os.path.join(landing, "feature_usage"), "part=2")
    _land(ticket_parts[1], os.path.join(landing, "support_tickets"), "part=2")
    got = run()
    expected = core_metrics(build_master(clean_tables(raw)))
    assert _rows(got) == _rows(expected)
