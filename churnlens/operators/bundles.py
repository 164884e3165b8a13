"""Features that customers use together."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.rollups import subscription_accounts

MIN_SUPPORT = "0.02"
# Sets that are looked up in a batch of baskets at once, which bounds a task's memory.
SETS_AT_ONCE = 2_000


def monthly_baskets(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(account_id, month, features): the distinct features that each account uses in a month.

    Usage is reduced per subscription, month and feature before it is joined to accounts.
    """
    used = usage.where("usage_date IS NOT NULL AND feature_name IS NOT NULL").select(
        "subscription_id", F.trunc("usage_date", "month").alias("month"), "feature_name"
    ).distinct()
    linked = used.join(subscription_accounts(subscriptions), "subscription_id")
    return linked.groupBy("account_id", "month").agg(F.collect_set("feature_name").alias("features"))


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """All sets with one item more of which every subset is among ``sets``, whose items ascend."""
    known, alike = set(sets), {}
    for s in sorted(sets):
        alike.setdefault(s[:-1], []).append(s[-1])
    joined = ((*start, a, b) for start, ends in alike.items() for a, b in combinations(ends, 2))
    return [s for s in joined if all(s[:i] + s[i + 1:] in known for i in range(len(s) - 2))]


def count_sets(baskets: DataFrame, names: list[str], sets: list[tuple[int, ...]]) -> list[int]:
    """How many baskets contain each of ``sets``, which hold places in ``names`` and are equally large."""
    shared = baskets.sparkSession.sparkContext.broadcast(np.array(sets))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = shared.value, pa.array(names)
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            lists = batch.column(0)
            item = pc.index_in(pc.list_flatten(lists).cast(known.type), known)
            used = np.zeros((len(names), len(lists)), bool)
            inside = item.is_valid().to_numpy(zero_copy_only=False)
            used[item.drop_null().to_numpy(), pc.list_parent_indices(lists).to_numpy()[inside]] = True
            bits = np.packbits(used, axis=1)  # a row per item, a bit per basket
            for at in range(0, len(wanted), SETS_AT_ONCE):
                some = wanted[at:at + SETS_AT_ONCE]
                both = bits[some[:, 0]]
                for place in some.T[1:]:
                    both &= bits[place]
                found[at:at + SETS_AT_ONCE] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(found)], ["place", "baskets"])

    counted = baskets.select("features").mapInArrow(count, "place bigint, baskets bigint")
    totals = dict(map(tuple, counted.groupBy("place").agg(F.sum("baskets")).collect()))
    return [totals.get(i, 0) for i in range(len(sets))]


def frequent_sets(baskets: DataFrame, least: int) -> list[tuple[list[str], int]]:
    """(sorted items, baskets) of every set that at least ``least`` baskets contain.

    Each pass over the baskets counts the sets with one item more. Only sets whose subsets are all frequent
    are counted, so that what the passes keep grows with the result and not with the baskets.
    """
    single = baskets.select(F.explode(F.array_distinct("features")).alias("item")).groupBy("item").count()
    items = sorted(map(tuple, single.where(F.col("count") >= least).collect()))
    names = [name for name, _ in items]
    found = [([name], n) for name, n in items]
    sets = larger_sets([(i,) for i in range(len(names))])
    while sets:
        frequent = [(s, n) for s, n in zip(sets, count_sets(baskets, names, sets)) if n >= least]
        found += [([names[i] for i in s], n) for s, n in frequent]
        sets = larger_sets([s for s, _ in frequent])
    return found


def feature_bundles(baskets: DataFrame, min_support: str | float = MIN_SUPPORT) -> DataFrame:
    """Rules of all sets of two or more features that at least ``min_support`` of the baskets contain.

    One row per set and each of its features as consequent, with the others, sorted, as antecedent.
    ``baskets`` is read several times.
    """
    total = baskets.count()
    least = max(ceil(Fraction(str(min_support)) * total), 1)
    sets = baskets.sparkSession.createDataFrame(frequent_sets(baskets, least), "items array<string>, baskets bigint")
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent"))
    )
    known = lambda name: sets.select(F.col("items").alias(name), F.col("baskets").alias(f"{name}_baskets"))
    share = lambda a, b: F.col(a).cast("double") / b
    joined = rules.join(known("antecedent"), "antecedent").withColumn("single", F.array("consequent")).join(known("single"), "single")
    confidence = share("baskets", F.col("antecedent_baskets"))
    return joined.select(
        "antecedent", "consequent", "baskets", share("baskets", F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / share("single_baskets", F.lit(total))).alias("lift"),
    )
