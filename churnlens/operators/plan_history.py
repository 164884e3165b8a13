"""Which plan and how many seats a subscription had at any time, and what follows from it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import parse_date, title_case, trim_text


def clean_plan_changes(raw: DataFrame) -> DataFrame:
    """Parse the date and title-case the plans of the log of changes."""
    return raw.select(
        "change_id", "subscription_id", "account_id", parse_date("change_date").alias("change_date"),
        *[title_case(trim_text(name)).alias(name) for name in ("plan_before", "plan_after")], "seats_before", "seats_after",
    )


def plan_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each longest stretch of days on which a subscription kept its plan and seats.

    Takes cleaned tables. A subscription begins with its own plan and seats; each change sets both from its day on,
    and a null leaves the earlier value. Of several changes on one day the largest change_id counts. ``valid_to`` is
    the day after the last one, null while the subscription runs. Changes outside their subscription's days,
    and subscriptions without start or that end on or before it, are left out. The changes of a
    day are reduced to one row before they are ordered, so the work for a subscription is bounded by the calendar.
    """
    valid = subscriptions.where("start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)").select(
        "subscription_id", "account_id", "start_date", "end_date", "plan_tier", "seats"
    )
    last = lambda name: F.max_by(name, F.when(F.col(name).isNotNull(), F.col("change_id")))
    daily = changes.where("subscription_id IS NOT NULL AND change_date IS NOT NULL").groupBy("subscription_id", "change_date").agg(
        last("plan_after").alias("plan_after"), last("seats_after").alias("seats_after")
    )
    spans = valid.select("subscription_id", "account_id", "start_date", "end_date")
    inside = (F.col("change_date") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("change_date") < F.col("end_date")))
    changed = daily.join(spans, "subscription_id").where(inside)
    begun = valid.withColumnsRenamed({"plan_tier": "plan_after", "seats": "seats_after"}).withColumn("change_date", F.col("start_date"))
    # A change on the first day comes after the beginning; the first stretch that lasts a day is kept.
    rows = begun.withColumn("later", F.lit(0)).unionByName(changed.withColumn("later", F.lit(1)))
    ordered = Window.partitionBy("subscription_id").orderBy("change_date", "later")
    kept = lambda name: F.last(name, ignorenulls=True).over(ordered)
    filled = rows.select(
        "subscription_id", "account_id", "start_date", "end_date", F.col("change_date").alias("valid_from"), "later",
        kept("plan_after").alias("plan_tier"), kept("seats_after").alias("seats"),
        F.lead("change_date").over(ordered).alias("next"),
    ).where("next IS NULL OR next > valid_from")
    ordered = Window.partitionBy("subscription_id").orderBy("valid_from")
    same = F.lag("plan_tier").over(ordered).eqNullSafe(F.col("plan_tier")) & F.lag("seats").over(ordered).eqNullSafe(F.col("seats"))
    starts = filled.withColumn("_same", same & (F.row_number().over(ordered) > 1)).where("NOT _same")
    valid_to = F.coalesce(F.lead("valid_from").over(ordered), F.col("end_date"))
    return starts.select(
        "subscription_id", "account_id", "start_date", "valid_from", valid_to.alias("valid_to"), "plan_tier", "seats"
    )


def plan_in_force(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Give each distinct ticket the plan and seats that its account had on the day it was submitted.

    Of several subscriptions in force, the one with the latest start counts, then the larger id; all three
    columns are null if there is none. An account with many tickets and many stretches doesn't compare them all:
    per month, stretches that last all of it are reduced to the one that counts, and only those that begin or
    end within the month are looked at day by day, for the days that have tickets.
    """
    tickets = tickets.select("ticket_id", "account_id", "submitted_at").dropDuplicates(["ticket_id"])
    tickets = tickets.withColumn("day", F.col("submitted_at").cast("date"))
    days = tickets.where("account_id IS NOT NULL AND day IS NOT NULL").select("account_id", "day").distinct()
    month = lambda day: F.trunc(day, "month")
    final = days.agg(F.max("day")).scalar()  # open stretches are followed up to the last ticket

    stretch = F.struct("start_date", "subscription_id", "plan_tier", "seats").alias("stretch")
    end = F.least(F.coalesce(F.col("valid_to"), F.date_add(final, 1)), F.date_add(final, 1))
    months = (
        history.where("account_id IS NOT NULL").select("account_id", stretch, "valid_from", end.alias("valid_to"))
        .where("valid_from < valid_to")
        .withColumn("month", F.explode(F.sequence(month("valid_from"), month(F.date_sub("valid_to", 1)), F.expr("INTERVAL 1 MONTH"))))
    )
    whole = (F.col("valid_from") <= F.col("month")) & (F.col("valid_to") > F.last_day("month"))
    lasting = months.where(whole).groupBy("account_id", "month").agg(F.max("stretch").alias("lasting"))
    within = days.withColumn("month", month("day")).join(months.where(~whole), ["account_id", "month"]).where(
        "valid_from <= day AND day < valid_to"
    ).groupBy("account_id", "day").agg(F.max("stretch").alias("within"))
    found = (
        days.withColumn("month", month("day")).join(lasting, ["account_id", "month"], "left").join(within, ["account_id", "day"], "left")
        .select("account_id", "day", F.greatest("lasting", "within").alias("plan"))
    )
    return tickets.join(found, ["account_id", "day"], "left").select(
        "ticket_id", "account_id", "submitted_at", "plan.subscription_id", "plan.plan_tier", "plan.seats"
    )


#: Days between two looks at a subscription.
LOOK_DAYS = 30


def plan_steps(history: DataFrame, as_of: str) -> DataFrame:
    """(plan_tier, next_plan, ended, steps): how subscriptions move on from one look to the next.

    Each subscription is looked at on its first day and every 30 days after, up to ``as_of``. The looks of a
    stretch are counted by arithmetic, so there is no row for each.
    """
    today = F.lit(as_of).cast("date")
    look = lambda day: F.datediff(day, "start_date") / LOOK_DAYS
    until = F.least(F.coalesce(F.date_sub("valid_to", 1), today), today)
    seen = history.select(
        "subscription_id", "start_date", "valid_to", "plan_tier",
        F.ceil(look("valid_from")).alias("first"), F.floor(look(until)).alias("last"),
    ).where("last >= first")
    ordered = Window.partitionBy("subscription_id").orderBy("first")
    after = F.date_add("start_date", ((F.col("last") + 1) * LOOK_DAYS).cast("int"))
    seen = seen.select(
        "plan_tier", (F.col("last") - F.col("first")).alias("stays"), F.lead("plan_tier").over(ordered).alias("next_plan"),
        F.lead("first").over(ordered).isNotNull().alias("goes_on"), ((F.col("valid_to") <= after) & (after <= today)).alias("over"),
    ).where("plan_tier IS NOT NULL")
    one, no = F.lit(1).cast("bigint"), F.lit(False)
    moves = F.array(
        F.struct(F.col("plan_tier").alias("next_plan"), no.alias("ended"), F.col("stays").alias("steps")),
        F.struct("next_plan", no.alias("ended"), F.when(F.col("goes_on") & F.col("next_plan").isNotNull(), one).otherwise(0).alias("steps")),
        F.struct(F.lit(None).cast("string").alias("next_plan"), F.lit(True).alias("ended"), F.when(~F.col("goes_on") & F.col("over"), one).otherwise(0).alias("steps")),
    )
    return seen.select("plan_tier", F.inline(moves)).where("steps > 0").groupBy("plan_tier", "next_plan", "ended").agg(
        F.sum("steps").alias("steps")
    )


def expected_steps(steps: list[tuple[str, str | None, int]]) -> dict[str, float | None]:
    """The mean number of steps until the end from each state, by the observed shares of steps.

    ``steps`` are (from, to, number), with None for the end. The result is None for states from which one
    might never come to an end.
    """
    total: dict[str, int] = {}
    for state, _, n in steps:
        total[state] = total.get(state, 0) + n
    leads = {state: {to for a, to, _ in steps if a == state} for state in total}
    ends: set[str | None] = {None}
    while more := {s for s in leads if s not in ends and leads[s] & ends}:
        ends |= more
    stuck = {to for targets in leads.values() for to in targets} - ends | set(leads) - ends
    while more := {s for s in leads if s not in stuck and leads[s] & stuck}:
        stuck |= more
    good = sorted(set(leads) - stuck)
    moves = np.eye(len(good))
    for state, to, n in steps:
        if state in good and to is not None:
            moves[good.index(state), good.index(to)] -= n / total[state]
    solved = dict(zip(good, np.linalg.solve(moves, np.ones(len(good))).tolist())) if good else {}
    return {state: solved.get(state) for state in total}


def plan_transition_lifetimes(history: DataFrame, as_of: str) -> DataFrame:
    """Expected 30-day steps until cancellation for a subscription now on each plan, later changes of plan included.

    The steps are counted on the cluster; only their sums, one for each two plans, are solved as an absorbing Markov chain.
    """
    found = [(r["plan_tier"], None if r["ended"] else r["next_plan"], r["steps"]) for r in plan_steps(history, as_of).collect()]
    rows = [
        (plan, sum(n for a, _, n in found if a == plan), sum(n for a, to, n in found if a == plan and to is None), months)
        for plan, months in sorted(expected_steps(found).items())
    ]
    return history.sparkSession.createDataFrame(rows, "plan_tier string, steps bigint, ended bigint, expected_months double")
