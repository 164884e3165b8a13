"""Account labels: tenure groups, engagement and revenue tiers, the risk rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure groups by the longest subscription tenure in 30-day months, in their
# natural order; the upper bounds are inclusive and the last group is open.
TENURE_GROUPS = ["0-3 Months", "4-6 Months", "7-12 Months", "13-24 Months", "24+ Months"]
TENURE_UPPER_BOUNDS = [3, 6, 12, 24]

# Engagement tiers over the 0-100 score, closed on the right: (-1, 25], (25, 50], (50, 75], (75, 100].
ENGAGEMENT_TIERS = ["Very Low", "Low", "Medium", "High"]
ENGAGEMENT_EDGES = [-1, 25, 50, 75, 100]

# Revenue quartile tiers, lowest revenue first.
REVENUE_TIERS = ["Low", "Medium", "High", "Very High"]

# The high-risk rule: engagement below this score, one of these plans and at
# most this many months of tenure.
HIGH_RISK_MAX_SCORE = 25
HIGH_RISK_PLANS = ["Basic", "Free"]
HIGH_RISK_MAX_TENURE = 3


def tenure_group(max_tenure: Column) -> Column:
    """Tenure group label; a null tenure (no subscription) lands in the open last group."""
    expr = None
    for bound, label in zip(TENURE_UPPER_BOUNDS, TENURE_GROUPS):
        expr = F.when(max_tenure <= bound, label) if expr is None else expr.when(max_tenure <= bound, label)
    return expr.otherwise(TENURE_GROUPS[-1])


def tenure_group_ordinal(label: Column) -> Column:
    """Position 1..5 of a tenure group label, for ordering reports."""
    return F.array_position(F.array(*[F.lit(g) for g in TENURE_GROUPS]), label)


def engagement_tier(score: Column) -> Column:
    """Engagement tier label, null outside (-1, 100]."""
    expr = None
    for lo, hi, label in zip(ENGAGEMENT_EDGES[:-1], ENGAGEMENT_EDGES[1:], ENGAGEMENT_TIERS):
        cond = (score > lo) & (score <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def revenue_tier_label(tier_number: Column) -> Column:
    """Name of revenue quartile 1..4."""
    return F.element_at(F.array(*[F.lit(t) for t in REVENUE_TIERS]), tier_number.cast("int"))


def high_risk_flag(score: Column, plan: Column, max_tenure: Column) -> Column:
    """1 for low engagement on an entry plan within the first months, else 0 (nulls give 0)."""
    rule = (score < HIGH_RISK_MAX_SCORE) & plan.isin(*HIGH_RISK_PLANS) & (max_tenure <= HIGH_RISK_MAX_TENURE)
    return F.when(rule, F.lit(1)).otherwise(F.lit(0))
