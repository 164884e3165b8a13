"""Small reusable reshaping steps for reports: label filters, orderings and stacking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_churn(master: DataFrame, churned: bool) -> DataFrame:
    """Churned (``True``) or retained (``False``) accounts; a null label is in neither set."""
    return master.where(F.col("is_churned") == F.lit(churned))


def sort_report(df: DataFrame, column: str, descending: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Order a report by a measure or period label with nulls last, then by ``tie_break`` columns."""
    first = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    return df.orderBy(first, *tie_break)


def sort_by_ordinal(df: DataFrame, keys: Sequence[str], column: str, order: Sequence[str]) -> DataFrame:
    """Order by ``keys``, then by ``column`` in the declared ``order`` of its labels (unknown labels last)."""
    position = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    return df.orderBy(*keys, F.when(position > 0, position).otherwise(F.lit(len(order) + 1)), column)


def stack_segments(frames: Sequence[tuple[str, str, DataFrame]], value_column: str = "SegmentValue",
                   type_column: str = "SegmentType") -> DataFrame:
    """Union-all of breakdowns: each frame's key column is renamed and its label added as a column.

    ``frames`` holds (label, key column, frame) triples.
    """
    labelled = [
        df.withColumnRenamed(key, value_column).withColumn(value_column, F.col(value_column).cast("string"))
        .withColumn(type_column, F.lit(label))
        for label, key, df in frames
    ]
    return reduce(lambda a, b: a.unionByName(b), labelled)
