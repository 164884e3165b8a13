"""Streams that watch accounts equal a plain computation over all rows, also when rows come late and the stream restarts."""

import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from churnlens.functions import parse_date, parse_timestamp_ntz
from churnlens.sources.tables import read_raw_table
from churnlens.streaming import parts, watch

AS_OF = date(2025, 12, 31)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.fixture(scope="module")
def used(spark, small_dir):
    """Usage rows as (account, date, errors)."""
    usage, subs = (read_raw_table(spark, small_dir, t) for t in ("feature_usage", "subscriptions"))
    rows = usage.join(subs, "subscription_id").where(subs.account_id.isNotNull())
    return rows.select("account_id", parse_date("usage_date").alias("d"), "error_count").where("d IS NOT NULL").collect()


def plain_alerts(used, silence):
    days, out = defaultdict(set), []
    for account, day, _ in used:
        days[account].add(day)
    for account, found in days.items():
        ordered = [*sorted(found), None]
        for day, following in zip(ordered, ordered[1:]):
            due = day + timedelta(silence)
            if due <= AS_OF and (following is None or following > due):
                out.append((account, day, due, following))
    return sorted(out, key=str)


@pytest.mark.parametrize("text_ids", [False, True])
def test_alerts_follow_late_rows_and_survive_a_restart(spark, small_dir, scratch, used, text_ids):
    usage, subs = (read_raw_table(spark, small_dir, t) for t in ("feature_usage", "subscriptions"))
    name = (lambda i: f"A{i}") if text_ids else (lambda i: i)
    if text_ids:
        ids = {c: F.concat(F.lit("A"), F.col(c).cast("string")) for c in ("subscription_id", "usage_id")}
        usage, subs = usage.withColumns(ids), subs.withColumns({c: F.concat(F.lit("A"), F.col(c).cast("string")) for c in ("subscription_id", "account_id")})
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    # Every other day's rows come first, so that the second delivery closes many gaps.
    odd = F.coalesce(F.crc32(F.substring("usage_date", 1, 7)) % 2 == 1, F.lit(False))
    _land(usage.where(odd), landing, "part=1")
    run = lambda: watch.silent_account_alerts(spark, f"{landing}/*", subs, out, ckpt, file_glob="*.parquet").collect()
    early = run()
    _land(usage.where(~odd), landing, "part=2")
    _land(usage.limit(50), landing, "part=3")
    late = run()
    wanted = [(name(account), *rest) for account, *rest in plain_alerts(used, 30)]
    assert sorted(map(tuple, late), key=str) == sorted(wanted, key=str)
    assert {tuple(r) for r in early} - {tuple(r) for r in late}  # some alerts were withdrawn or moved
    assert sorted(map(tuple, run()), key=str) == sorted(wanted, key=str)


def test_errors_and_the_tickets_after_them(spark, small_dir, scratch, used):
    usage, subs, tickets = (read_raw_table(spark, small_dir, t) for t in ("feature_usage", "subscriptions", "support_tickets"))
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    run = lambda: watch.errors_then_tickets(
        spark, f"{landing}/usage/*", f"{landing}/tickets/*", subs, out, ckpt, file_glob="*.parquet"
    )
    for i, (some, others) in enumerate(zip(usage.randomSplit([0.4, 0.6], 3), tickets.randomSplit([0.7, 0.3], 4))):
        _land(some, f"{landing}/usage", f"part={i}")
        _land(others.unionByName(tickets.limit(20)), f"{landing}/tickets", f"part={i}")
        got = run()
    errors, filed = defaultdict(int), defaultdict(dict)
    for account, day, n in used:
        if n and n > 0:
            errors[account, day] += n
    for r in tickets.select("ticket_id", "account_id", parse_timestamp_ntz("submitted_at").alias("at")).collect():
        if r["account_id"] is not None and r["at"] is not None:
            filed[r["account_id"]][r["ticket_id"]] = r["at"]
    wanted = []
    for (account, day), n in errors.items():
        after = [at for at in filed[account].values() if day <= at.date() < day + timedelta(7)]
        wanted.append((account, day, n, len(after), min(after, default=None)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)
    assert any(w[3] for w in wanted) and not all(w[3] for w in wanted)


def test_untouched_parts_stay_as_they_are(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, "k bigint, n bigint")
    add = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    files = lambda: {
        os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(f"{scratch}/t/data") for f in names if f.endswith(".parquet")
    }
    result = lambda: sorted(map(tuple, parts.read_parts(spark, f"{scratch}/t", "k bigint, n bigint").collect()))
    assert result() == []
    parts.update_parts(table([(i, 1) for i in range(100)]), 0, f"{scratch}/t", ["k"], add)
    before = files()
    for _ in range(2):  # the second time as after a restart
        parts.update_parts(table([(7, 5)]), 1, f"{scratch}/t", ["k"], add)
    assert result() == [(i, 6 if i == 7 else 1) for i in range(100)]
    after = files()
    assert all(after.get(name) == at for name, at in before.items()) and len(after) == len(before) + 1
    parts.update_parts(table([]), 2, f"{scratch}/t", ["k"], add)
    parts.update_parts(table([(7, 1), (200, 1)]), 3, f"{scratch}/t", ["k"], add)
    assert dict(result())[7] == 7 and dict(result())[200] == 1
