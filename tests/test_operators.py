"""Cleaning, rollups, master and reports on small tables built by the tests."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import charts, reports
from churnlens.operators.cleaning import clean_support_tickets, clean_tables
from churnlens.operators.master import MASTER_COLUMNS, build_master, revenue_tiers
from churnlens.operators.rollups import ticket_rollup
from tests.builders import raw_tables, table


def acc(i, **kw):
    row = {"account_id": i, "account_name": f"Account {i}", "industry": "FinTech", "country": "NA",
           "signup_date": "2023-02-10", "referral_source": "Organic", "plan_tier": "basic", "seats": 5,
           "is_trial": False, "churn_flag": False}
    row.update(kw)
    return row


def sub(i, account, **kw):
    row = {"subscription_id": i, "account_id": account, "start_date": "2025-11-01", "end_date": None,
           "plan_tier": "Basic", "seats": 5, "mrr_amount": 100.0, "arr_amount": 1200.0, "is_trial": False,
           "upgrade_flag": False, "downgrade_flag": False, "churn_flag": False, "billing_frequency": "Monthly",
           "auto_renew_flag": True}
    row.update(kw)
    return row


def test_escalation_rate_rounds_twice(spark):
    rows = [{"ticket_id": i, "account_id": 1, "escalation_flag": i == 0, "priority": "low"} for i in range(22)]
    tickets = clean_support_tickets(table(spark, "support_tickets", rows))
    assert ticket_rollup(tickets).first()["escalation_rate"] == 0.04


def test_satisfaction_median_fill_and_flag(spark):
    rows = [{"ticket_id": 1, "satisfaction_score": 3.0}, {"ticket_id": 2, "satisfaction_score": 4.0},
            {"ticket_id": 3, "satisfaction_score": None}]
    got = clean_support_tickets(table(spark, "support_tickets", rows)).orderBy("ticket_id").collect()
    assert [r["satisfaction_score_filled"] for r in got] == [3.0, 4.0, 3.5]
    assert [r["satisfaction_missing_flag"] for r in got] == [0, 0, 1]


def test_tenure_uses_as_of_and_keeps_negative_spans(spark):
    raw = raw_tables(spark, subscriptions=[
        sub(1, 1, start_date="2024-01-01"), sub(2, 1, start_date="2024-03-01", end_date="2024-01-01"),
        sub(3, 1, start_date=None), sub(4, 1, start_date="2024-01-01", end_date="garbage"),
    ])
    got = {r["subscription_id"]: r["tenure_months"]
           for r in clean_tables(raw, as_of="2024-03-01").subscriptions.collect()}
    assert got == {1: 2.0, 2: -2.0, 3: None, 4: 2.0}


@pytest.mark.parametrize("n, expected", [
    (6, ["Low", "Low", "Medium", "High", "Very High", "Very High"]),
    (7, ["Low", "Low", "Medium", "Medium", "High", "Very High", "Very High"]),
    (1, ["Low"]),
])
def test_revenue_quartiles(spark, n, expected):
    accounts = spark.createDataFrame([(i,) for i in range(1, n + 1)], "account_id long")
    rolled = spark.createDataFrame([(i, float(i * 10)) for i in range(1, n + 1)], "account_id long, total_mrr double")
    got = [r["RevenueTier"] for r in revenue_tiers(accounts, rolled).orderBy("account_id").collect()]
    assert got == expected


def test_revenue_ties_break_on_account_and_null_revenue_has_no_tier(spark):
    accounts = spark.createDataFrame([(i,) for i in (5, 3, 9, 7)], "account_id long")
    rolled = spark.createDataFrame([(5, 10.0), (3, 10.0), (9, 10.0)], "account_id long, total_mrr double")
    got = {r["account_id"]: (r["revenue_rank"], r["RevenueTier"]) for r in revenue_tiers(accounts, rolled).collect()}
    assert got == {3: (1, "Low"), 5: (2, "Medium"), 9: (3, "Very High"), 7: (None, None)}


def small_master(spark):
    raw = raw_tables(
        spark,
        accounts=[acc(1, is_trial=False), acc(2, churn_flag=True, industry=None), acc(3, churn_flag=None)],
        subscriptions=[sub(10, 1, is_trial=True), sub(11, 1, end_date="2025-12-01", churn_flag=True),
                       sub(12, 2, mrr_amount=50.0), sub(13, 99)],
        feature_usage=[{"usage_id": 1, "subscription_id": 10, "usage_date": "2025-11-05", "feature_name": "a",
                        "usage_count": 4, "usage_duration_secs": 60, "error_count": 1, "is_beta_feature": True},
                       {"usage_id": 2, "subscription_id": 12, "usage_date": "2025-11-06", "feature_name": " A ",
                        "usage_count": 2, "usage_duration_secs": 30, "error_count": 0, "is_beta_feature": False},
                       {"usage_id": 3, "subscription_id": 777, "usage_date": "2025-11-06", "feature_name": "b",
                        "usage_count": 99, "usage_duration_secs": 30, "error_count": 0, "is_beta_feature": False}],
        support_tickets=[{"ticket_id": 1, "account_id": 1, "priority": "URGENT ", "satisfaction_score": 5.0}],
    )
    return build_master(clean_tables(raw)), raw


def test_master_shape_fills_and_collisions(spark):
    master, _ = small_master(spark)
    assert master.columns == MASTER_COLUMNS
    rows = {r["account_id"]: r for r in master.collect()}
    assert set(rows) == {1, 2, 3}
    one, three = rows[1], rows[3]
    assert (one["is_trial_x"], one["is_trial_y"]) == (False, True)
    assert one["total_mrr"] == 200.0  # ended and active subscriptions both count
    assert one["urgent_tickets"] == 1
    assert one["engagement_score"] == 100.0  # holds both maxima over linked usage only
    # No usage and no tickets: exactly five columns become zero, the rest stay null.
    assert (three["total_usage_events"], three["unique_features_used"], three["engagement_score"],
            three["total_tickets"], three["total_errors"]) == (0, 0, 0.0, 0, 0.0)
    assert three["total_usage_count"] is None and three["avg_satisfaction"] is None
    assert three["TenureGroup"] == "24+ Months" and three["RevenueTier"] is None


def test_reports_on_small_master(spark):
    master, raw = small_master(spark)
    core = {r["Metric"]: r["Value"] for r in reports.core_metrics(master).collect()}
    assert core["Total Accounts"] == 3.0 and core["Churned"] == 1.0 and core["Retained"] == 2.0
    assert core["Total MRR ($)"] == 250.0 and core["MRR Lost to Churn ($)"] == 50.0
    seg = reports.segment_summary(master)
    industry = seg.where(F.col("SegmentType") == "By Industry").collect()
    assert [(r["SegmentValue"], r["Total"]) for r in industry] == [("Fintech", 1)]  # null industry, null label dropped
    plan = reports.churn_by(master, "plan_tier").first()
    assert (plan["Total"], plan["Churned"], plan["ChurnRate_pct"], plan["RetentionRate_pct"]) == (2, 1, 50.0, 50.0)


def test_engagement_comparison_without_churned_accounts(spark):
    master, _ = small_master(spark)
    retained_only = master.where(~F.col("is_churned"))
    rows = reports.engagement_comparison(retained_only).collect()
    assert [r["Metric"] for r in rows][:2] == ["unique_features_used", "total_usage_count"]
    assert all(r["Churned"] is None for r in rows)
    cohorts = reports.cohort_retention(retained_only).collect()
    assert all(r["MRRLost"] == 0.0 for r in cohorts)


def test_churn_reason_summary_skips_null_refunds(spark):
    events = table(spark, "churn_events", [
        {"churn_event_id": 1, "reason_code": " Budget", "refund_amount_usd": 10.0},
        {"churn_event_id": 2, "reason_code": "BUDGET", "refund_amount_usd": None},
        {"churn_event_id": 3, "reason_code": "  ", "refund_amount_usd": 5.0},
    ])
    rows = reports.churn_reason_summary(events).collect()
    assert [(r["reason_code"], r["Events"], r["AvgRefund"], r["TotalRefund"]) for r in rows] == [("budget", 2, 10.0, 10.0)]


def test_histogram_of_a_constant_class(spark):
    master = spark.createDataFrame([(True, 5.0)] * 3 + [(False, 0.0), (False, 30.0)],
                                   "is_churned boolean, engagement_score double")
    rows = charts.engagement_histogram(master).collect()
    churned = [r for r in rows if r["is_churned"]]
    assert len(churned) == 30 and sum(r["accounts"] for r in churned) == 3
    (full,) = [r for r in churned if r["accounts"]]
    assert (full["bin"], full["bin_start"], round(full["bin_end"], 9)) == (16, 5.0, round(4.5 + 16 / 30, 9))
    retained = [r for r in rows if r["is_churned"] is False]
    assert [r["bin"] for r in retained if r["accounts"]] == [1, 30]


def test_cohort_age_retention_against_brute_force(spark):
    from churnlens.operators.cleaning import clean_accounts, clean_subscriptions

    accounts = [acc(1, signup_date="2025-09-15"), acc(2, signup_date="2025-09-01"), acc(3, signup_date="2025-11-20"),
                acc(4, signup_date=None)]
    subs = [sub(10, 1, start_date="2025-09-20", end_date="2025-10-05"),
            sub(11, 1, start_date="2025-10-01", end_date="2025-10-31"),
            sub(12, 2, start_date="2025-11-03", end_date=None),
            sub(13, 3, start_date="2025-11-25", end_date="2025-11-01"),
            sub(14, 4, start_date="2025-09-01")]
    got = reports.cohort_age_retention(
        clean_accounts(table(spark, "accounts", accounts)), clean_subscriptions(table(spark, "subscriptions", subs)),
        "2025-12-31",
    ).collect()
    got = {(r["signup_month"], r["months_since_signup"]): (r["cohort_accounts"], r["active_accounts"],
                                                          r["retention_pct"]) for r in got}
    # Brute force: months each account is covered, counted per cohort and age.
    covered = {1: {"2025-09", "2025-10"}, 2: {"2025-11", "2025-12"}, 3: {"2025-11"}}
    cohort = {1: "2025-09", 2: "2025-09", 3: "2025-11"}
    months = ["2025-09", "2025-10", "2025-11", "2025-12"]
    expected = {}
    for c in ("2025-09", "2025-11"):
        members = [a for a in cohort if cohort[a] == c]
        for age, m in enumerate(months[months.index(c):]):
            active = sum(1 for a in members if m in covered[a])
            expected[(c, age)] = (len(members), active, round(active / len(members) * 100, 2))
    assert got == expected


def _months(first, last):
    y, m = map(int, first.split("-"))
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_mrr_movements_against_brute_force(spark):
    from churnlens.operators.cleaning import clean_subscriptions

    subs = [
        sub(1, 1, start_date="2025-07-10", end_date="2025-08-20", mrr_amount=100.0),   # new, then churn in Sep
        sub(2, 1, start_date="2025-08-01", end_date="2025-08-31", mrr_amount=50.25),   # expansion in Aug
        sub(3, 1, start_date="2025-11-02", end_date=None, mrr_amount=80.0),            # reactivation in Nov
        sub(4, 2, start_date="2025-09-05", end_date="2025-10-30", mrr_amount=200.0),   # new in Sep
        sub(5, 2, start_date="2025-10-01", end_date="2025-12-31", mrr_amount=150.0),   # Oct up, Nov down
        sub(6, 3, start_date="2025-12-15", end_date="2025-12-01", mrr_amount=10.0),    # negative span: Dec only
        sub(7, None, start_date="2025-08-01", mrr_amount=999.0),                       # no account: ignored
    ]
    got = {r["month"]: r for r in reports.mrr_movements_monthly(
        clean_subscriptions(table(spark, "subscriptions", subs)), "2025-12-31").collect()}
    # Brute force over the covered months of each account.
    mrr = {}
    for s in subs:
        if s["account_id"] is None:
            continue
        start = s["start_date"][:7]
        end = (s["end_date"] or "2025-12-31")[:7]
        for month in _months(start, max(start, end)):
            if month <= "2025-12":
                key = (s["account_id"], month)
                mrr[key] = mrr.get(key, 0.0) + s["mrr_amount"]
    months = _months("2025-07", "2025-12")
    assert list(got) == months
    for i, month in enumerate(months):
        prev = months[i - 1] if i else None
        new = react = exp = con = churned = ending = 0.0
        for acc in {a for a, _ in mrr}:
            cur, before = mrr.get((acc, month)), mrr.get((acc, prev))
            earlier = any(mrr.get((acc, m)) is not None for m in months[:i])
            if cur is not None:
                ending += cur
                if before is not None:
                    exp += max(cur - before, 0.0)
                    con += max(before - cur, 0.0)
                elif earlier:
                    react += cur
                else:
                    new += cur
            elif before is not None:
                churned += before
        row = got[month]
        assert (row["new_mrr"], row["reactivation_mrr"], row["expansion_mrr"], row["contraction_mrr"],
                row["churned_mrr"], row["ending_mrr"]) == pytest.approx((new, react, exp, con, churned, ending)), month
        assert row["starting_mrr"] == pytest.approx(
            sum(v for (a, m), v in mrr.items() if m == prev) if prev else 0.0), month


def test_mrr_bridge_holds_on_real_tables(spark, small_dir):
    from churnlens.operators.cleaning import clean_subscriptions
    from churnlens.sources.tables import read_raw_table

    rows = reports.mrr_movements_monthly(
        clean_subscriptions(read_raw_table(spark, small_dir, "subscriptions")), "2025-12-31").collect()
    for before, after in zip(rows, rows[1:]):
        assert after["starting_mrr"] == pytest.approx(before["ending_mrr"], abs=0.011)
    for r in rows:
        bridge = (r["starting_mrr"] + r["new_mrr"] + r["reactivation_mrr"] + r["expansion_mrr"]
                  - r["contraction_mrr"] - r["churned_mrr"])
        assert bridge == pytest.approx(r["ending_mrr"], abs=0.05)


def test_net_revenue_retention_against_brute_force(spark):
    from churnlens.operators.cleaning import clean_subscriptions

    subs = [
        sub(1, 1, start_date="2025-09-03", end_date="2025-11-10", mrr_amount=100.0),  # cohort Sep, base 100
        sub(2, 1, start_date="2025-10-01", end_date="2025-10-31", mrr_amount=40.0),   # expansion in Oct
        sub(3, 2, start_date="2025-09-20", end_date="2025-09-25", mrr_amount=60.0),   # cohort Sep, churns in Oct
        sub(4, 2, start_date="2025-12-01", end_date=None, mrr_amount=30.0),           # comes back in Dec
        sub(5, 3, start_date="2025-11-11", end_date=None, mrr_amount=0.0),            # cohort Nov, zero base
    ]
    got = {(r["cohort_month"], r["months_since_start"]): r for r in reports.net_revenue_retention_by_cohort(
        clean_subscriptions(table(spark, "subscriptions", subs)), "2025-12-31").collect()}
    mrr = {(1, "2025-09"): 100.0, (1, "2025-10"): 140.0, (1, "2025-11"): 100.0, (2, "2025-09"): 60.0,
           (2, "2025-12"): 30.0, (3, "2025-11"): 0.0, (3, "2025-12"): 0.0}
    cohorts = {1: "2025-09", 2: "2025-09", 3: "2025-11"}
    months = ["2025-09", "2025-10", "2025-11", "2025-12"]
    assert set(got) == {("2025-09", k) for k in range(4)} | {("2025-11", k) for k in range(2)}
    for (cohort, age), row in got.items():
        members = [a for a, c in cohorts.items() if c == cohort]
        month = months[months.index(cohort) + age]
        base = {a: mrr[(a, cohort)] for a in members}
        now = {a: mrr.get((a, month), 0.0) for a in members}
        start = sum(base.values())
        assert row["accounts"] == len(members) and row["starting_mrr"] == start
        assert row["mrr"] == sum(now.values())
        if start:
            assert row["nrr_pct"] == round(sum(now.values()) / start * 100, 2)
            assert row["grr_pct"] == round(sum(min(now[a], base[a]) for a in members) / start * 100, 2)
        else:
            assert row["nrr_pct"] is None and row["grr_pct"] is None
