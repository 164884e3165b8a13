"""Customer periods, plan histories, plans in force and the revenue cube against plain computations."""

import os
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from churnlens.operators import intervals, plan_history, reports
from churnlens.operators.cleaning import clean_accounts, clean_subscriptions, clean_support_tickets
from churnlens.operators.rollups import subscription_rollup
from churnlens.sources.tables import read_raw_table
from tests.builders import table

BUSY = 100000001


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    raw = {t: read_raw_table(spark, folder, t) for t in ("accounts", "subscriptions", "support_tickets", "plan_changes")}
    return {
        "accounts": clean_accounts(raw["accounts"]), "subscriptions": clean_subscriptions(raw["subscriptions"]),
        "tickets": clean_support_tickets(raw["support_tickets"], 3.0), "changes": plan_history.clean_plan_changes(raw["plan_changes"]),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_periods_join_subscriptions_that_share_a_day(spark, tables):
    subs = defaultdict(list)
    for r in tables["subscriptions"].collect():
        if r["account_id"] is not None and r["start_date"] and (not r["end_date"] or r["end_date"] >= r["start_date"]):
            subs[r["account_id"]].append((r["start_date"], r["end_date"] or date.max))
    wanted = []
    for account, spans in subs.items():
        periods = []
        for start, end in sorted(spans):
            if periods and start <= periods[-1][1]:
                periods[-1][1:] = max(end, periods[-1][1]), periods[-1][2] + 1
            else:
                periods.append([start, end, 1])
        before = None
        for start, end, n in periods:
            wanted.append((account, start, None if end == date.max else end, n, (start - before).days if before else None))
            before = end
    assert rows(intervals.continuous_lifetimes(tables["subscriptions"])) == sorted(wanted, key=str)
    assert intervals.continuous_lifetimes(clean_subscriptions(table(spark, "subscriptions", []))).isEmpty()


def plain_history(subscriptions, changes):
    """The plan and seats of each subscription day by day: (subscription, account, start) to a list of stretches."""
    last, log, out = date(2026, 6, 30), defaultdict(list), {}
    for c in changes:
        if c["change_date"]:
            log[c["subscription_id"]].append((c["change_date"], c["change_id"], c["plan_after"], c["seats_after"]))
    for s in subscriptions:
        start, end = s["start_date"], s["end_date"]
        if not start or end and end <= start:
            continue
        plan, seats, stretches = s["plan_tier"], s["seats"], []
        waiting = sorted((c for c in log[s["subscription_id"]] if c[0] >= start), reverse=True)
        day = start
        while day < (end or last):
            while waiting and waiting[-1][0] == day:
                _, _, new_plan, new_seats = waiting.pop()
                plan, seats = new_plan or plan, seats if new_seats is None else new_seats
            if not stretches or stretches[-1][2:] != [plan, seats]:
                stretches.append([day, None, plan, seats])
            stretches[-1][1] = day + timedelta(1)
            day += timedelta(1)
        if not end:
            stretches[-1][1] = None
        out[s["subscription_id"], s["account_id"], start] = stretches
    return out


def test_history_and_plan_in_force_equal_a_walk_through_the_days(tables):
    history = plan_history.plan_history(tables["subscriptions"], tables["changes"]).checkpoint()
    plain = plain_history(tables["subscriptions"].collect(), tables["changes"].collect())
    assert rows(history) == sorted(((*key, *s) for key, stretches in plain.items() for s in stretches), key=str)

    stretches = defaultdict(list)
    for (subscription, account, start), found in plain.items():
        stretches[account] += [(start, subscription, *s) for s in found]
    wanted = {}
    for t in tables["tickets"].select("ticket_id", "account_id", "submitted_at").collect():
        day = t["submitted_at"] and t["submitted_at"].date()
        force = [s for s in stretches[t["account_id"]] if t["account_id"] is not None and day and s[2] <= day and (not s[3] or s[3] > day)]
        best = max(force, key=lambda s: s[:2], default=None)
        wanted[t["ticket_id"]] = (*t, *((best[1], *best[4:]) if best else (None, None, None)))
    assert rows(plan_history.plan_in_force(tables["tickets"], history)) == sorted(wanted.values(), key=str)
    assert any(t[1] == BUSY and t[3] for t in wanted.values())


def test_cube_has_every_subtotal(spark, tables):
    accounts, revenue = tables["accounts"], subscription_rollup(tables["subscriptions"])
    mrr = {r["account_id"]: r["total_mrr"] for r in revenue.collect()}
    wanted, names = defaultdict(lambda: [0, 0.0, 0.0]), ("plan_tier", "country", "industry")
    for a in accounts.collect():
        for n in range(4):
            for split in combinations(names, n):
                cell = wanted[(*[a[x] if x in split else None for x in names], *[x not in split for x in names])]
                value = mrr.get(a["account_id"]) or 0.0
                cell[0] += 1
                cell[1] += value
                cell[2] += value if a["churn_flag"] else 0.0
    got = {tuple(r)[:6]: list(r)[6:] for r in reports.revenue_cube(accounts, revenue).collect()}
    assert got.keys() == wanted.keys()
    for key, cell in wanted.items():
        assert got[key] == pytest.approx(cell, abs=0.01)
    none = reports.revenue_cube(accounts.limit(0), revenue).collect()
    assert [tuple(r) for r in none] == [(None, None, None, True, True, True, 0, 0.0, 0.0)]
