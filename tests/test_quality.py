"""Previews and profiles of the raw and cleaned tables against brute force."""

import json
import os

from churnlens.operators import quality
from churnlens.operators.cleaning import clean_tables
from churnlens.sources.schemas import RAW_KEYS, RAW_TABLES, declared_columns
from churnlens.sources.tables import read_raw_tables
from churnlens.sources.workspace import checkpoint_root


def test_preview_shows_the_three_smallest_keys_as_json(spark, small_dir):
    clean = clean_tables(read_raw_tables(spark, small_dir))
    tables = {n: getattr(clean, n) for n in RAW_TABLES}
    rows = quality.preview_rows(tables, RAW_KEYS).collect()
    for name, df in tables.items():
        key = RAW_KEYS[name]
        shown = sorted((r for r in rows if r["table_name"] == name), key=lambda r: r["position"])
        smallest = sorted(r[0] for r in df.select(key).collect())[:3]
        assert [r["position"] for r in shown] == [1, 2, 3]
        assert [r["key_value"] for r in shown] == smallest
        for r in shown:
            parsed = json.loads(r["row_json"])
            assert parsed[key] == r["key_value"] and set(parsed) <= set(df.columns)


def test_table_profile_lists_stored_columns_and_rows(spark, small_dir):
    stored = {n: spark.read.parquet(os.path.join(small_dir, f"{n}.parquet")) for n in RAW_TABLES}
    rows = {r["table_name"]: r for r in quality.table_profile(stored).collect()}
    for name in RAW_TABLES:
        expected = ",".join(f"{c}:{t}" for c, t in declared_columns(name))
        assert rows[name]["column_types"] == expected
        assert rows[name]["column_count"] == len(declared_columns(name))
        assert rows[name]["row_count"] == stored[name].count()


def test_one_scan_audit_equals_the_single_reports(spark, data_root):
    checkpoint_root(spark)
    tables = read_raw_tables(spark, os.path.join(data_root, "odd")).as_dict()
    for name, found in quality.raw_audit(tables).items():
        expected = getattr(quality, name)(tables)
        assert found.dtypes == expected.dtypes
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())), name


def test_repeats_are_counted_in_more_partitions_if_a_table_is_large(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 10)
    rows = spark.range(300).selectExpr("id % 200 AS a", "CAST(NULL AS STRING) AS b")
    counts = quality.duplicate_rows({"t": rows})
    assert [tuple(r) for r in counts.collect()] == [("t", 200, 100)]
    assert ", 30)" in counts._jdf.queryExecution().toString() or "30, [" in counts._jdf.queryExecution().toString()
