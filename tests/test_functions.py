"""Edge cases of the column expressions, on rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions import (
    engagement_tier,
    high_risk_flag,
    parse_date,
    parse_timestamp_ntz,
    rnd,
    tenure_group,
    title_case,
    trim_text,
)
from churnlens.functions.columns import exact_mean, exact_sum, exact_sum_of_parts, scaled_parts


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_rnd_rounds_half_to_even_on_the_binary_value(spark):
    df = one_col(spark, [0.125, 0.545, 1.015, -0.001], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [0.12, 0.55, 1.01, 0.0]
    assert str(got[3]) == "0.0"  # negative zero is normalised


def test_exact_sum_is_order_independent(spark):
    values = [0.1, 0.2, 0.3, 1e-7, 12345.678901]
    a = one_col(spark, values, "x double").repartition(1).agg(exact_sum("x")).first()[0]
    b = one_col(spark, list(reversed(values)), "x double").repartition(5).agg(exact_sum("x")).first()[0]
    assert a == b == pytest.approx(12346.278901)
    assert one_col(spark, [None], "x double").agg(exact_mean("x")).first()[0] is None


def test_sums_of_parts_equal_the_exact_sum(spark):
    for values in ([0.1, 30.37, -7.25, None, 1e-7], [4e15, 3.0, -1.0, 2.0**40], [-0.5, -1e12], [None]):
        high, low = scaled_parts("x")
        sums = exact_sum_of_parts(F.sum(high), F.sum(low))
        row = one_col(spark, values, "x double").agg(sums.alias("parts"), exact_sum("x").alias("whole")).first()
        assert row.parts == row.whole


def test_text_is_trimmed_at_either_end(spark):
    df = one_col(spark, ["a b", "a\u00a0", "\u2003a", "a\x1f", "\u00e9 ", "\x7fa ", "", "~"], "s string")
    assert [r[0] for r in df.select(trim_text("s")).collect()] == ["a b", "a", "a", "a", "\u00e9", "\x7fa", None, "~"]


def test_trim_and_title_case(spark):
    df = one_col(spark, ["DevTools e-commerce b2b o'neil", "\tfintech\n", "   ", " 　PRO "], "s string")
    got = [r[0] for r in df.select(title_case(trim_text("s"))).collect()]
    assert got == ["Devtools E-Commerce B2B O'Neil", "Fintech", None, "Pro"]


def test_dates_and_timestamps(spark):
    df = one_col(spark, ["2024-02-29", "2024-02-30", "nope", " 2023-05-01T00:00:00 ", "05/01/2023", None], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2023, 5, 1), None, None]
    ts = one_col(spark, ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-01-02 25:00:00", "2024-01-02"], "s string")
    got = [r[0] for r in ts.select(parse_timestamp_ntz("s")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5), None, None]


def test_tenure_groups_and_engagement_tiers(spark):
    df = one_col(spark, [3.0, 3.1, 24.0, 24.1, None], "m double")
    got = [r[0] for r in df.select(tenure_group(F.col("m"))).collect()]
    assert got == ["0-3 Months", "4-6 Months", "13-24 Months", "24+ Months", "24+ Months"]
    df = one_col(spark, [0.0, 25.0, 25.01, 100.0, 100.5, None], "s double")
    got = [r[0] for r in df.select(engagement_tier(F.col("s"))).collect()]
    assert got == ["Very Low", "Very Low", "Low", "High", None, None]


def test_high_risk_rule_is_strict_on_score(spark):
    rows = [(24.99, "Basic", 3.0), (25.0, "Basic", 3.0), (0.0, "Basic", None), (0.0, "Pro", 1.0), (0.0, "Free", 0.5)]
    df = spark.createDataFrame(rows, "s double, p string, m double")
    got = [r[0] for r in df.select(high_risk_flag(F.col("s"), F.col("p"), F.col("m"))).collect()]
    assert got == [1, 0, 0, 0, 1]
