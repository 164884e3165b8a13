"""How the churn model's training data is laid out."""

import pytest

from churnlens.operators import modeling
from churnlens.operators.cleaning import clean_tables
from churnlens.operators.master import build_master
from churnlens.sources.tables import read_raw_tables


@pytest.fixture()
def many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_accounts_are_trained_on_in_few_partitions(spark, many_shuffle_partitions):
    assert modeling.training_partitions(spark.range(100)) == modeling.MIN_PARTITIONS


def test_many_accounts_get_more_partitions_up_to_those_of_a_shuffle(spark, many_shuffle_partitions, monkeypatch):
    monkeypatch.setattr(modeling, "ACCOUNTS_PER_PARTITION", 10)
    assert [modeling.training_partitions(spark.range(n)) for n in (1_001, 9_999)] == [101, 200]


def test_feature_vectors_are_put_together_once(spark, small_dir, capsys):
    master = build_master(clean_tables(read_raw_tables(spark, small_dir)))
    modeling.train_churn_model(master, max_iter=1).predictions.explain()
    plan = capsys.readouterr().out
    assert "features" in plan and "total_mrr" not in plan
