"""Tables as files."""

import glob

from churnlens.sources import sinks
from churnlens.sources.tables import read_table


def test_large_csv_tables_have_many_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS_PER_FILE", 10)
    sinks.write_table(spark.range(25).coalesce(1), f"{scratch}/t", "csv")
    assert len(glob.glob(f"{scratch}/t/*.csv")) == 3
    assert sorted(r["id"] for r in read_table(spark, f"{scratch}/t", "csv").collect()) == list(range(25))
