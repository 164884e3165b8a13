"""Accounts that probably belong to the same company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import WHITESPACE_CLASS

#: Characters that may differ, and the length of the longer name for each of them.
MOST, PER = 2, 5
#: Names up to this length meet by what is left without any two characters, longer ones by a third of the name.
SHORT = 40


def _without_one(name: Column) -> Column:
    """All texts that the name becomes without one of its characters."""
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), cut)).otherwise(F.array().cast("array<string>"))


def _third(name: Column, length: Column, i: int, shift: int = 0) -> Column:
    """The i-th third of a name of the given length, moved by ``shift`` characters; null if it would begin before the name."""
    edge = lambda k: F.floor(length * k / (MOST + 1)).cast("int")
    start = edge(i) + 1 + shift
    return F.when(start > 0, F.concat_ws(":", F.lit(i), length, F.substring(name, start, edge(i + 1) - edge(i))))


def _meeting_points(name: Column) -> tuple[Column, Column]:
    """Two lists of texts. Any two names that differ in at most two characters share a text of the first and one of the second."""
    length = F.length(name)
    once = _without_one(name)
    left = F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _without_one))))
    # At most two of three thirds can hold a difference; the other stands in the other name, moved by two characters at most.
    own = F.array(*[_third(name, length, i) for i in range(MOST + 1)])
    others = F.array_compact(F.array(*[
        _third(name, length + more, i, shift)
        for more in range(-MOST, MOST + 1) for i in range(MOST + 1) for shift in range(-MOST, MOST + 1)
    ]))
    # How many characters may differ follows from the longer name, which has two more at most.
    allowed = F.floor((length + MOST) / PER)
    left = F.when(allowed >= MOST, left).when(allowed == 1, F.array_append(once, name)).otherwise(F.array().cast("array<string>"))
    short, edge = length <= SHORT, length.between(SHORT - MOST + 1, SHORT + MOST)
    none = F.array().cast("array<string>")
    deleted = F.when(short, left).otherwise(none)
    # Names about the limit may meet a partner on its other side, so they have both kinds.
    long = lambda points: F.when(~short | edge, points).otherwise(none)
    return F.concat(deleted, long(own)), F.array_distinct(F.concat(deleted, long(others)))


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with a likely double of smaller account_id in the same country and industry.

    Takes cleaned accounts. Names are compared in lower case with runs of white space as one space. They may differ
    in two characters, and in a fifth of the longer one's length at most. duplicate_of is the nearest one, then
    the one with the smallest id. Equal names are reduced to their first account at once, and
    different ones are only compared if they agree on all but a few characters.
    """
    place = ["country", "industry"]
    name = F.lower(F.regexp_replace("account_name", f"{WHITESPACE_CLASS}+", " ")).alias("name")
    named = accounts.where("account_name IS NOT NULL AND country IS NOT NULL AND industry IS NOT NULL").select("account_id", *place, name)
    groups = named.groupBy(*place, "name").agg(F.min("account_id").alias("first")).checkpoint()
    equal = named.join(groups, [*place, "name"]).where("account_id > first").select(
        "account_id", F.col("first").alias("duplicate_of"), F.lit(0).alias("distance")
    )
    own, others = _meeting_points(F.col("name"))
    hashed = lambda points: F.explode(F.transform(points, lambda text: F.xxhash64(*place, text))).alias("point")
    at = F.struct(*place)
    left = groups.select("first", "name", at.alias("place"), hashed(own))
    right = groups.select(F.col("first").alias("other"), F.col("name").alias("other_name"), at.alias("other_place"), hashed(others))
    longest = F.greatest(F.length("name"), F.length("other_name"))
    # Spark judges the size of the lists of points by that of the names, so it would broadcast far too much.
    pairs = (
        left.hint("merge").join(right, "point").where("first <> other AND place = other_place").select(
            F.greatest("first", "other").alias("account_id"), F.least("first", "other").alias("duplicate_of"),
            F.levenshtein("name", "other_name", MOST).alias("distance"), longest.alias("longest"),
        ).where((F.col("distance") >= 0) & (F.col("distance") * PER <= F.col("longest")))
    )
    nearest = pairs.groupBy("account_id").agg(F.min(F.struct("distance", "duplicate_of")).alias("found"))
    return equal.unionByName(nearest.select("account_id", "found.duplicate_of", "found.distance"))
