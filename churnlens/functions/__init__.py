"""Column expressions shared by every churnlens job."""

from churnlens.functions.columns import (
    exact_mean,
    exact_sum,
    parse_date,
    parse_timestamp_ntz,
    rate_block,
    rnd,
    safe_div,
    title_case,
    trim_text,
)
from churnlens.functions.labels import (
    ENGAGEMENT_TIERS,
    REVENUE_TIERS,
    TENURE_GROUPS,
    engagement_tier,
    high_risk_flag,
    revenue_tier_label,
    tenure_group,
    tenure_group_ordinal,
)

__all__ = [
    "ENGAGEMENT_TIERS",
    "REVENUE_TIERS",
    "TENURE_GROUPS",
    "engagement_tier",
    "exact_mean",
    "exact_sum",
    "high_risk_flag",
    "parse_date",
    "parse_timestamp_ntz",
    "rate_block",
    "revenue_tier_label",
    "rnd",
    "safe_div",
    "tenure_group",
    "tenure_group_ordinal",
    "title_case",
    "trim_text",
]
