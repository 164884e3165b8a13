"""Overlapping intervals of days merged per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the end of an interval that has none.
NO_END = "9999-12-31"


def merged_intervals(intervals: DataFrame, key: str, first: str, last: str, slack: int = 0,
                     **totals: Column) -> DataFrame:
    """Merge the intervals of each key that share a day or lie at most ``slack`` days apart.

    Both ends count; ``last`` must not be before ``first``, and null means no end. ``totals`` are
    sums over the rows of a merged interval. Rows are reduced to one for each key and first day
    before they are ordered, so a key's work is bounded by the calendar, however many rows it has.
    """
    end = F.coalesce(F.col(last), F.lit(NO_END).cast("date"))
    days = intervals.groupBy(key, first).agg(F.max(end).alias(last), *[total.alias(name) for name, total in totals.items()])
    ordered = Window.partitionBy(key).orderBy(first)
    reach = F.max(last).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.datediff(first, reach) > slack, F.lit(True)).cast("int")
    return (
        days.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(ordered))
        .groupBy(key, "_run")
        .agg(F.min(first).alias(first), F.max(last).alias(last), *[F.sum(name).alias(name) for name in totals])
        .withColumn(last, F.nullif(F.col(last), F.lit(NO_END).cast("date"))).drop("_run")
    )


def continuous_lifetimes(subscriptions: DataFrame) -> DataFrame:
    """Each account's unbroken customer periods, from cleaned subscriptions.

    A subscription that starts the day after another ends begins a new period. ``gap_days`` counts the days
    from the end of the period before. Rows without account or start, and those that end before they start, are left out.
    """
    valid = subscriptions.where(
        "account_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)"
    )
    periods = merged_intervals(valid, "account_id", "start_date", "end_date", subscriptions=F.count("*"))
    before = F.lag("end_date").over(Window.partitionBy("account_id").orderBy("start_date"))
    return periods.select(
        "account_id", F.col("start_date").alias("period_start"), F.col("end_date").alias("period_end"), "subscriptions",
        F.datediff("start_date", before).alias("gap_days"),
    )


def silence_alerts(stretches: DataFrame, silence: int, as_of: str) -> DataFrame:
    """An alert for each stretch of use (account_id, first_day, last_day) that no use followed for ``silence`` days."""
    following = F.lead("first_day").over(Window.partitionBy("account_id").orderBy("first_day"))
    return stretches.select(
        "account_id", F.col("last_day").alias("last_usage_date"), F.date_add("last_day", silence).alias("alert_date"),
        following.alias("resumed_on"),
    ).where(F.col("alert_date") <= F.lit(as_of).cast("date"))
