"""Exact global ranks and quantiles without a single-task window.

An unpartitioned ``Window`` moves every row to one task. Instead, Spark deals the
rows into ordered ranges of the sort key, each range is summed up by a
partitioned window, and the total of all earlier ranges is added as an offset.
Keys are whole sort tuples (for example revenue then account id), so a value
shared by a large share of the rows is still split across ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.workspace import checkpoint_root


def global_cumulative_sum(df: DataFrame, order_cols: Sequence[str], weight: str,
                          out: str = "weight_before") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    Rows are ordered by ``order_cols``, which must be non-null and unique
    together. There are as many ranges as shuffle partitions. The ranged rows are
    checkpointed, so that a row's range is the same for its sum and its offset.
    """
    checkpoint_root(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = before.partitionBy("_range").orderBy(*order_cols)
    # One row per range, so the offset table is as small as the number of shuffle partitions.
    totals = ranged.groupBy("_range").agg(F.sum(weight).alias("_total"))
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before.orderBy("_range")), F.lit(0)).alias("_offset"))
    return (
        ranged.withColumn("_before", F.coalesce(F.sum(weight).over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_before") + F.col("_offset"))
        .drop("_range", "_before", "_offset")
    )


def global_row_number(df: DataFrame, order_cols: Sequence[str], out: str = "row_number") -> DataFrame:
    """Add ``out``: the exact 1-based position of each row in ``order_cols`` order."""
    ranked = global_cumulative_sum(df.withColumn("_one", F.lit(1).cast("long")), order_cols, "_one", "_rows_before")
    return ranked.withColumn(out, (F.col("_rows_before") + 1).cast("long")).drop("_one", "_rows_before")


def exact_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                    weight: str | None = None) -> list[float | None]:
    """Exact, linearly interpolated quantiles of the non-null values of ``column``.

    With the n values sorted as v[0..n-1] and h = q * (n - 1), the quantile is
    v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]), the same rule as
    NumPy's default. Values are counted per distinct value first (a map-side
    combined aggregate), the distinct values are ranked on the cluster, and only
    those at the wanted ranks are fetched. With ``weight``, each row stands for that many values.
    """
    times = F.lit(1).cast("long") if weight is None else F.col(weight)
    values = df.select(F.col(column).cast("double").alias("v"), times.alias("w")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.sum("w").alias("w"))
    ranked = global_cumulative_sum(counts, ["v"], "w", "before")
    n = ranked.agg(F.sum("w")).first()[0]
    if not n:
        return [None for _ in quantiles]
    places = [q * (n - 1) for q in quantiles]
    ranks = sorted({k for h in places for k in (math.floor(h), math.ceil(h))})
    wanted = F.exists(F.array(*[F.lit(k) for k in ranks]), lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("w")))
    found = ranked.where(wanted).collect()
    at = {k: next(r["v"] for r in found if r["before"] <= k < r["before"] + r["w"]) for k in ranks}
    return [at[math.floor(h)] + (h - math.floor(h)) * (at[math.ceil(h)] - at[math.floor(h)]) for h in places]
