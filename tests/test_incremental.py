"""The incremental refresh equals a full rebuild and reads only what is new."""

import os

import pytest

from churnlens.operators.cleaning import clean_tables
from churnlens.operators.master import build_master
from churnlens.plans import incremental
from churnlens.sources.tables import read_raw_tables, table_path


@pytest.fixture()
def reads(monkeypatch):
    """Number of files read of each raw table since the last ``clear``; None stands for the whole table."""
    seen, read = {}, incremental.read_raw_table

    def noted(spark, folder, table, files=None):
        seen[table] = files and len(files)
        return read(spark, folder, table, files=files)

    monkeypatch.setattr(incremental, "read_raw_table", noted)
    return seen


def rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_equals_a_rebuild_and_reads_only_new_files(spark, small_dir, scratch, reads):
    raw, stored = os.path.join(scratch, "raw"), os.path.join(scratch, "master")
    parts = {n: t.randomSplit([0.6, 0.4], seed=3) for n, t in read_raw_tables(spark, small_dir).as_dict().items()}

    def deliver(i, names=parts):
        for name in names:
            parts[name][i].coalesce(2 - i).write.mode("append").parquet(table_path(raw, name))

    def refresh():
        reads.clear()
        incremental.incremental_master_refresh(spark, stored, raw, os.path.join(scratch, "sums"))
        rebuilt = build_master(clean_tables(read_raw_tables(spark, raw)))
        master = spark.read.parquet(stored)
        assert master.columns == rebuilt.columns and rows(master) == rows(rebuilt)

    deliver(0)
    refresh()
    deliver(1)
    refresh()
    assert reads == {"feature_usage": 1, "support_tickets": 1, "accounts": None, "subscriptions": None}
    written = {f: os.stat(os.path.join(stored, f)).st_mtime_ns for f in os.listdir(stored)}
    refresh()
    assert not reads
    assert written == {f: os.stat(os.path.join(stored, f)).st_mtime_ns for f in os.listdir(stored)}


def test_replaced_files_are_summed_again(spark, small_dir, scratch):
    raw, stored = os.path.join(scratch, "raw"), os.path.join(scratch, "master")
    for share in (1.0, 0.5):
        for name, table in read_raw_tables(spark, small_dir).as_dict().items():
            table.sample(share, seed=1).write.mode("overwrite").parquet(table_path(raw, name))
        incremental.incremental_master_refresh(spark, stored, raw, os.path.join(scratch, "sums"))
        assert rows(spark.read.parquet(stored)) == rows(build_master(clean_tables(read_raw_tables(spark, raw))))
