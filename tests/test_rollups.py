"""The usage rollup on rows made up for the test."""

from churnlens.operators.rollups import usage_rollup
from tests.builders import table


def test_features_shared_by_subscriptions_count_once_and_totals_are_kept(spark):
    use = {"subscription_id": 1, "feature_name": "a", "usage_count": 2, "usage_duration_secs": 10, "error_count": 1}
    usage = table(spark, "feature_usage", [
        use, use | {"feature_name": "b", "is_beta_feature": True}, use | {"subscription_id": 2, "usage_duration_secs": None},
        use | {"subscription_id": 3, "feature_name": None, "error_count": None}, use | {"subscription_id": None},
        use | {"subscription_id": 9},
    ])
    subscriptions = table(spark, "subscriptions", [
        {"subscription_id": 1, "account_id": 5}, {"subscription_id": 2, "account_id": 5},
        {"subscription_id": 3, "account_id": 6}, {"subscription_id": 3, "account_id": 6},
    ])
    rows = {r["account_id"]: tuple(r)[1:] for r in usage_rollup(usage, subscriptions).collect()}
    assert rows == {5: (3, 6, 20, 10.0, 3.0, 2, 1), 6: (2, 4, 20, 10.0, 0.0, 0, 0)}


def test_usage_rows_are_not_gathered_before_their_shuffle(spark, capsys):
    usage, subscriptions = table(spark, "feature_usage", []), table(spark, "subscriptions", [])
    usage_rollup(usage, subscriptions).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange hashpartitioning(subscription_id")[1]
    assert "usage_count" in before_shuffle and "Aggregate" not in before_shuffle.split("Scan")[0]


def test_usage_rows_are_neither_sorted_nor_put_into_sets(spark, capsys):
    usage, subscriptions = table(spark, "feature_usage", []), table(spark, "subscriptions", [])
    usage_rollup(usage, subscriptions).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan and "collect_set" not in plan
