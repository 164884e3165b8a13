"""Daily summaries of time spent per feature, from which quantiles of any date range follow.

A summary is a KLL sketch: a few thousand values that stand for all of a day. Sketches merge
without losing accuracy, so a range of days needs only their summaries, not the usage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.streaming.parts import read_parts, update_parts

#: Size of a sketch. Ranks are off by about 0.2 % of the rows, and not at all up to this many rows.
SKETCH_SIZE = 2000
_SCHEMA = "feature_name string, usage_date date, month date, summary binary"


def add_usage(spark: SparkSession, store: str, usage: DataFrame, load: int) -> None:
    """Add cleaned usage rows to the summaries in the folder ``store``, which has one per feature and day.

    ``load`` numbers the deliveries from 0; a delivery that is added again under its number after a
    failure counts once. Only parts of the store with months of these rows are rewritten, and there only the
    summaries of days with new rows change. Rows without feature, date or duration are left out.
    """
    rows = usage.where("feature_name IS NOT NULL AND usage_date IS NOT NULL AND usage_duration_secs IS NOT NULL")
    daily = rows.groupBy("feature_name", "usage_date").agg(
        F.kll_sketch_agg_bigint("usage_duration_secs", F.lit(SKETCH_SIZE)).alias("summary")
    )
    merge = lambda summaries: summaries.groupBy("feature_name", "usage_date", "month").agg(
        F.kll_merge_agg_bigint("summary", F.lit(SKETCH_SIZE)).alias("summary")
    )
    named = daily.select("feature_name", "usage_date", F.trunc("usage_date", "month").alias("month"), "summary")
    update_parts(named, load, store, ["month"], merge)


def duration_quantiles(spark: SparkSession, store: str, ranges: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rows, median, 90th and 99th percentile of time spent per date range and feature, from the summaries alone.

    ``ranges`` are pairs of a first and a last day, both included, and may overlap; by default they are
    the calendar quarters with usage.
    """
    days = read_parts(spark, store, _SCHEMA)
    if ranges is None:
        quarter = F.trunc("usage_date", "quarter")
        found = F.array(F.struct(quarter.alias("range_start"), F.date_sub(F.add_months(quarter, 3), 1).alias("range_end")))
    else:
        given = F.array(*[
            F.struct(F.lit(a).cast("date").alias("range_start"), F.lit(b).cast("date").alias("range_end")) for a, b in ranges
        ])
        found = F.filter(given, lambda r: F.col("usage_date").between(r["range_start"], r["range_end"]))
    merged = days.select("feature_name", "summary", F.inline(found)).groupBy("range_start", "range_end", "feature_name").agg(
        F.kll_merge_agg_bigint("summary", F.lit(SKETCH_SIZE)).alias("summary")
    )
    return merged.select(
        "range_start", "range_end", "feature_name", F.kll_sketch_get_n_bigint("summary").alias("n"),
        *[F.kll_sketch_get_quantile_bigint("summary", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)],
    )
