"""Report reshaping helpers and CSV round trips."""

import os

import pandas as pd
from pyspark.sql import functions as F

from churnlens.functions import TENURE_GROUPS
from churnlens.operators.reports import churn_by, segment_summary
from churnlens.operators.shaping import filter_by_churn, sort_by_ordinal, sort_report, stack_segments
from churnlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import read_raw_table, read_table
from tests.builders import table


def test_filter_by_churn_leaves_null_labels_out(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "account_id long, is_churned boolean")
    assert [r[0] for r in filter_by_churn(df, True).collect()] == [1]
    assert [r[0] for r in filter_by_churn(df, False).collect()] == [2]


def test_sorts(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "k string, v double")
    assert [r[0] for r in sort_report(df, "v", True, ["k"]).collect()] == ["c", "a", "b"]
    groups = spark.createDataFrame([("P", g) for g in reversed(TENURE_GROUPS)], "p string, g string")
    assert [r[1] for r in sort_by_ordinal(groups, ["p"], "g", TENURE_GROUPS).collect()] == TENURE_GROUPS


def test_stacked_breakdowns_equal_the_single_scan_summary(spark, small_dir):
    from churnlens.operators.cleaning import clean_tables
    from churnlens.operators.master import build_master
    from churnlens.operators.reports import SEGMENT_DIMENSIONS
    from churnlens.sources.tables import read_raw_tables

    master = build_master(clean_tables(read_raw_tables(spark, small_dir)))
    stacked = stack_segments([(label, "SegmentValue", churn_by(master, col)) for label, col in SEGMENT_DIMENSIONS])
    assert sorted(map(tuple, stacked.collect()), key=str) == sorted(map(tuple, segment_summary(master).collect()), key=str)


def test_raw_tables_round_trip_through_csv(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")
    for name in RAW_TABLES:
        original = read_raw_table(spark, folder, name)
        write_table(original, os.path.join(scratch, f"{name}.csv"), fmt="csv")
        # CSV cannot tell an empty string from a missing value: both read back as null.
        original = original.select(*[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in original.schema.fields
        ])
        back = read_raw_table(spark, scratch, name, fmt="csv")
        assert back.schema == original.schema
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, original.collect()), key=str), name


def test_country_code_na_is_not_null_in_csv(spark, scratch):
    df = table(spark, "accounts", [{"account_id": 1, "country": "NA"}, {"account_id": 2, "country": None}])
    write_table(df, os.path.join(scratch, "accounts.csv"), fmt="csv")
    back = read_raw_table(spark, scratch, "accounts", fmt="csv").orderBy("account_id").collect()
    assert [r["country"] for r in back] == ["NA", None]


def test_a_csv_written_by_pandas_is_read_with_its_types(spark, scratch):
    rows = pd.DataFrame({
        "seats": [4.0, None, 12345678.0], "account_id": ["A17", "A2", "A3"], "account_name": ['a "b", c', "x\ny", "n/a"],
        "is_trial": [True, False, None], "signup_date": ["2024-01-02", None, "é"],
    }).reindex(columns=["seats"] + [f.name for f in RAW_SCHEMAS["accounts"].fields if f.name != "seats"])
    rows.to_csv(os.path.join(scratch, "accounts.csv"), index=False)
    back = read_raw_table(spark, scratch, "accounts", "csv", text_ids=True, null_tokens=["n/a"])
    assert [tuple(r) for r in back.select("account_id", "seats", "account_name", "is_trial", "signup_date").collect()] == [
        ("A17", 4, 'a "b", c', True, "2024-01-02"), ("A2", None, "x\ny", False, None), ("A3", 12345678, None, None, "é"),
    ]


def test_csv_tables_keep_their_types_when_empty_too(spark, scratch):
    df = spark.sql("SELECT 'A1' AS id, date'2024-01-02' AS day, 0.1D AS x, timestamp_ntz'2024-03-10 02:30:00' AS t, 'q\"\\\\' AS s")
    for name, rows in {"full": df, "empty": df.where("x > 1")}.items():
        write_table(rows, os.path.join(scratch, name), "csv")
        back = read_table(spark, os.path.join(scratch, name), "csv")
        assert back.dtypes == df.dtypes and back.collect() == rows.collect()


def test_csv_files_without_line_breaks_are_split(spark, scratch):
    df = table(spark, "accounts", [{"account_id": i, "account_name": f'a "{i}", b'} for i in range(2000)])
    write_table(df, os.path.join(scratch, "accounts.csv"), "csv", single_file=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        whole, split = (read_raw_table(spark, scratch, "accounts", "csv", line_breaks=b) for b in (True, False))
        assert sorted(whole.collect()) == sorted(split.collect()) and len(split.collect()) == 2000
        tasks = [d.select(F.spark_partition_id()).distinct().count() for d in (whole, split)]
        assert tasks[0] == 1 < tasks[1]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
