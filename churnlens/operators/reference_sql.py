"""Reference SQL (DuckDB dialect) for the batch queries, over the five raw tables
registered as views under their own names.

These statements restate each query's definition in plain SQL on a single
machine. The test suite runs them against small tables and compares their
results with the Spark jobs row for row, so the two must agree exactly:
rounding is half to even through ``round_even``, fractional sums go through
integers in millionths, and every literal is a DOUBLE (DuckDB reads ``1.5`` as
a DECIMAL).
"""

from __future__ import annotations

_WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
AS_OF = "DATE '2025-12-31'"


def _d(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def _big(x: str) -> str:
    return f"CAST({x} AS BIGINT)"


def trim(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def title(x: str) -> str:
    letters = r"regexp_extract(p, '\pL*$', 0)"
    return (
        rf"array_to_string(list_transform(regexp_extract_all({x}, '[^\pL]*\pL*'), "
        rf"lambda p: regexp_extract(p, '^[^\pL]*', 0) || upper(substr({letters}, 1, 1)) "
        rf"|| lower(substr({letters}, 2))), '')"
    )


def parse_date(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_DATE_RE}') THEN try_cast(substr({t}, 1, 10) AS DATE) END)"


def parse_ts(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_TS_RE}') THEN try_cast(replace({t}, 'T', ' ') AS TIMESTAMP) END)"


def rnd(x: str, digits: int) -> str:
    f = _d(str(10**digits))
    return f"(round_even(({x}) * {f}, 0) / {f} + {_d('0')})"


def div(a: str, b: str) -> str:
    return f"({_d(a)} / nullif({_d(b)}, {_d('0')}))"


def xsum(x: str) -> str:
    scaled = f"CAST(round_even({_d(x)} * {_d('1000000')}, 0) AS DECIMAL(38,0))"
    return f"({_d(f'sum({scaled})')} / {_d('1000000')})"


def xmean(x: str) -> str:
    return f"({xsum(x)} / nullif({_d(f'count({x})')}, {_d('0')}))"


def imean(x: str) -> str:
    return f"({_d(f'sum({x})')} / nullif({_d(f'count({x})')}, {_d('0')}))"


def cnt_if(cond: str) -> str:
    return _big(f"count(*) FILTER (WHERE {cond})")


def rate_block(churned: str, total: str) -> str:
    rate = rnd(f"{div(churned, total)} * {_d('100')}", 2)
    return (f"{total} - {churned} AS Retained, {rate} AS ChurnRate_pct, "
            f"{rnd(f'{_d(100)} - {rate}', 2)} AS RetentionRate_pct")


def _quantile_cte(name: str, table: str, column: str, q: float) -> str:
    return f"""
{name}_vals AS (SELECT {_d(column)} AS v FROM {table} WHERE {column} IS NOT NULL),
{name}_n AS (SELECT {_d(repr(q))} * {_d('count(*) - 1')} AS h FROM {name}_vals),
{name}_ranked AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS k FROM {name}_vals),
{name} AS (
  SELECT lo.v + (n.h - floor(n.h)) * (hi.v - lo.v) AS value
  FROM {name}_n n JOIN {name}_ranked lo ON lo.k = CAST(floor(n.h) AS BIGINT)
  JOIN {name}_ranked hi ON hi.k = CAST(ceil(n.h) AS BIGINT)
)"""


CLEANED_TABLES_CTES = f"""
c_accounts AS (
  SELECT account_id, {trim('account_name')} AS account_name, {title(trim('industry'))} AS industry,
         upper({trim('country')}) AS country, {parse_date('signup_date')} AS signup_date,
         lower({trim('referral_source')}) AS referral_source, {title(trim('plan_tier'))} AS plan_tier,
         seats, is_trial, churn_flag
  FROM accounts
),
c_subscriptions0 AS (
  SELECT subscription_id, account_id, {parse_date('start_date')} AS start_date, {parse_date('end_date')} AS end_date,
         {title(trim('plan_tier'))} AS plan_tier, seats, mrr_amount, arr_amount, is_trial, upgrade_flag,
         downgrade_flag, churn_flag, lower({trim('billing_frequency')}) AS billing_frequency, auto_renew_flag
  FROM subscriptions
),
c_subscriptions AS (
  SELECT *, {rnd(f"{_d(f'coalesce(end_date, {AS_OF}) - start_date')} / {_d('30')}", 1)} AS tenure_months
  FROM c_subscriptions0
),{_quantile_cte('error_cap', 'feature_usage', 'error_count', 0.99)},
c_feature_usage AS (
  SELECT usage_id, subscription_id, {parse_date('usage_date')} AS usage_date,
         lower({trim('feature_name')}) AS feature_name, usage_count, usage_duration_secs,
         CASE WHEN {_d('error_count')} > c.value THEN c.value ELSE {_d('error_count')} END AS error_count,
         is_beta_feature
  FROM feature_usage LEFT JOIN error_cap c ON TRUE
),{_quantile_cte('sat_median', 'support_tickets', 'satisfaction_score', 0.5)},
c_support_tickets AS (
  SELECT ticket_id, account_id, {parse_ts('submitted_at')} AS submitted_at, {parse_ts('closed_at')} AS closed_at,
         resolution_time_hours, lower({trim('priority')}) AS priority, first_response_time_minutes,
         satisfaction_score, escalation_flag, coalesce(satisfaction_score, m.value) AS satisfaction_score_filled,
         CAST(satisfaction_score IS NULL AS INTEGER) AS satisfaction_missing_flag
  FROM support_tickets LEFT JOIN sat_median m ON TRUE
),
c_churn_events AS (
  SELECT churn_event_id, account_id, {parse_date('churn_date')} AS churn_date, lower({trim('reason_code')}) AS reason_code,
         coalesce(refund_amount_usd, {_d('0')}) AS refund_amount_usd, preceding_upgrade_flag,
         preceding_downgrade_flag, is_reactivation, coalesce({trim('feedback_text')}, 'no feedback') AS feedback_text
  FROM churn_events
)"""

ROLLUP_CTES = f"""
sub_rollup0 AS (
  SELECT account_id, count(*) AS total_subscriptions, {cnt_if('churn_flag')} AS churned_subscriptions,
         coalesce({xsum('mrr_amount')}, {_d('0')}) AS total_mrr, {xmean('mrr_amount')} AS avg_mrr,
         coalesce({xsum('arr_amount')}, {_d('0')}) AS total_arr, max(tenure_months) AS max_tenure_months,
         {xmean('tenure_months')} AS avg_tenure_months, coalesce(bool_or(upgrade_flag), false) AS has_upgraded,
         coalesce(bool_or(downgrade_flag), false) AS has_downgraded, coalesce(bool_or(is_trial), false) AS is_trial,
         {cnt_if('auto_renew_flag')} AS auto_renew_count
  FROM c_subscriptions WHERE account_id IS NOT NULL GROUP BY account_id
),
sub_rollup AS (
  SELECT *, {rnd(div('churned_subscriptions', 'total_subscriptions'), 3)} AS sub_churn_rate FROM sub_rollup0
),
usage_linked AS (
  SELECT u.*, s.account_id FROM c_feature_usage u JOIN c_subscriptions s ON u.subscription_id = s.subscription_id
  WHERE s.account_id IS NOT NULL
),
usage_rollup AS (
  SELECT account_id, count(*) AS total_usage_events, {_big('coalesce(sum(usage_count), 0)')} AS total_usage_count,
         {_big('coalesce(sum(usage_duration_secs), 0)')} AS total_usage_duration,
         {imean('usage_duration_secs')} AS avg_usage_duration,
         coalesce({xsum('error_count')}, {_d('0')}) AS total_errors,
         count(DISTINCT feature_name) AS unique_features_used, {cnt_if('is_beta_feature')} AS beta_feature_usage
  FROM usage_linked GROUP BY account_id
),
ticket_rollup0 AS (
  SELECT account_id, count(*) AS total_tickets, {cnt_if('escalation_flag')} AS escalated_tickets,
         {cnt_if("priority = 'urgent'")} AS urgent_tickets,
         {rnd(xmean('resolution_time_hours'), 2)} AS avg_resolution_hours,
         {rnd(imean('first_response_time_minutes'), 2)} AS avg_first_response_mins,
         {rnd(xmean('satisfaction_score_filled'), 2)} AS avg_satisfaction
  FROM c_support_tickets WHERE account_id IS NOT NULL GROUP BY account_id
),
ticket_rollup AS (
  SELECT *, {rnd(rnd(div('escalated_tickets', 'total_tickets'), 3), 2)} AS escalation_rate FROM ticket_rollup0
),
engagement AS (
  SELECT u.account_id, u.unique_features_used, u.total_usage_count,
         {rnd(f"{div('u.unique_features_used', 'm.mf')} * {_d(50)} + {div('u.total_usage_count', 'm.mu')} * {_d(50)}", 2)}
           AS engagement_score
  FROM usage_rollup u CROSS JOIN (SELECT max(unique_features_used) AS mf, max(total_usage_count) AS mu FROM usage_rollup) m
),
revenue_input AS (
  SELECT a.account_id, s.total_mrr FROM c_accounts a LEFT JOIN sub_rollup s ON a.account_id = s.account_id
),
revenue_ranked AS (
  SELECT account_id, row_number() OVER (ORDER BY total_mrr, account_id) AS revenue_rank, count(*) OVER () AS n
  FROM revenue_input WHERE total_mrr IS NOT NULL
),
revenue_tier AS (
  SELECT i.account_id, i.total_mrr, r.revenue_rank,
         CASE WHEN r.revenue_rank IS NOT NULL THEN ['Low', 'Medium', 'High', 'Very High'][
           CASE WHEN r.n <= 1 THEN 1 ELSE greatest(1, (4 * (r.revenue_rank - 1) + r.n - 2) // (r.n - 1)) END] END
           AS RevenueTier
  FROM revenue_input i LEFT JOIN revenue_ranked r ON i.account_id = r.account_id
)"""

MASTER_CTES = f"""
master0 AS (
  SELECT a.account_id, a.account_name, a.industry, a.country, a.signup_date, a.referral_source, a.plan_tier, a.seats,
         a.is_trial AS is_trial_x, a.churn_flag AS is_churned,
         s.total_subscriptions, s.churned_subscriptions, s.total_mrr, s.avg_mrr, s.total_arr, s.max_tenure_months,
         s.avg_tenure_months, s.has_upgraded, s.has_downgraded, s.is_trial AS is_trial_y, s.auto_renew_count,
         s.sub_churn_rate,
         coalesce(u.total_usage_events, 0) AS total_usage_events, u.total_usage_count, u.total_usage_duration,
         u.avg_usage_duration, coalesce(u.total_errors, {_d(0)}) AS total_errors,
         coalesce(u.unique_features_used, 0) AS unique_features_used, u.beta_feature_usage,
         coalesce(e.engagement_score, {_d(0)}) AS engagement_score,
         coalesce(t.total_tickets, 0) AS total_tickets, t.escalated_tickets, t.avg_resolution_hours,
         t.avg_first_response_mins, t.avg_satisfaction, t.urgent_tickets, t.escalation_rate, r.RevenueTier
  FROM c_accounts a
  LEFT JOIN sub_rollup s ON a.account_id = s.account_id
  LEFT JOIN usage_rollup u ON a.account_id = u.account_id
  LEFT JOIN engagement e ON a.account_id = e.account_id
  LEFT JOIN ticket_rollup t ON a.account_id = t.account_id
  LEFT JOIN revenue_tier r ON a.account_id = r.account_id
),
master AS (
  SELECT account_id, account_name, industry, country, signup_date, referral_source, plan_tier, seats, is_trial_x,
         is_churned, total_subscriptions, churned_subscriptions, total_mrr, avg_mrr, total_arr, max_tenure_months,
         avg_tenure_months, has_upgraded, has_downgraded, is_trial_y, auto_renew_count, sub_churn_rate,
         total_usage_events, total_usage_count, total_usage_duration, avg_usage_duration, total_errors,
         unique_features_used, beta_feature_usage, engagement_score, total_tickets, escalated_tickets,
         avg_resolution_hours, avg_first_response_mins, avg_satisfaction, urgent_tickets, escalation_rate,
         CASE WHEN max_tenure_months <= 3 THEN '0-3 Months' WHEN max_tenure_months <= 6 THEN '4-6 Months'
              WHEN max_tenure_months <= 12 THEN '7-12 Months' WHEN max_tenure_months <= 24 THEN '13-24 Months'
              ELSE '24+ Months' END AS TenureGroup,
         strftime(signup_date, '%Y-%m') AS signup_month, CAST(year(signup_date) AS INTEGER) AS signup_year,
         CASE WHEN signup_date IS NOT NULL THEN strftime(signup_date, '%Y') || 'Q' || CAST(quarter(signup_date) AS VARCHAR) END
           AS signup_quarter,
         RevenueTier,
         CASE WHEN engagement_score > -1 AND engagement_score <= 25 THEN 'Very Low'
              WHEN engagement_score > 25 AND engagement_score <= 50 THEN 'Low'
              WHEN engagement_score > 50 AND engagement_score <= 75 THEN 'Medium'
              WHEN engagement_score > 75 AND engagement_score <= 100 THEN 'High' END AS EngagementTier,
         {rnd('avg_tenure_months * avg_mrr', 2)} AS CLV,
         CASE WHEN engagement_score < 25 AND plan_tier IN ('Basic', 'Free') AND max_tenure_months <= 3 THEN 1 ELSE 0 END
           AS HighRisk
  FROM master0
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_CLEAN = _with(CLEANED_TABLES_CTES)
_ROLL = _with(CLEANED_TABLES_CTES, ROLLUP_CTES)
_MASTER = _with(CLEANED_TABLES_CTES, ROLLUP_CTES, MASTER_CTES)

CLEAN_ACCOUNTS_SQL = f"{_CLEAN} SELECT * FROM c_accounts"
CLEAN_SUBSCRIPTIONS_SQL = f"{_CLEAN} SELECT * FROM c_subscriptions"
CLEAN_FEATURE_USAGE_SQL = f"{_CLEAN} SELECT * FROM c_feature_usage"
CLEAN_SUPPORT_TICKETS_SQL = f"{_CLEAN} SELECT * FROM c_support_tickets"
CLEAN_CHURN_EVENTS_SQL = f"{_CLEAN} SELECT * FROM c_churn_events"
ACCOUNT_CHURN_STATUS_SQL = f"{_CLEAN} SELECT * RENAME (churn_flag AS is_churned) FROM c_accounts"
SUBSCRIPTION_ROLLUP_SQL = f"{_ROLL} SELECT * FROM sub_rollup"
USAGE_ROLLUP_SQL = f"{_ROLL} SELECT * FROM usage_rollup"
TICKET_ROLLUP_SQL = (f"{_ROLL} SELECT account_id, total_tickets, escalated_tickets, urgent_tickets, avg_resolution_hours, "
                     f"avg_first_response_mins, avg_satisfaction, escalation_rate FROM ticket_rollup")
ACCOUNT_ENGAGEMENT_SCORE_SQL = f"{_ROLL} SELECT * FROM engagement"
ACCOUNT_REVENUE_TIER_SQL = f"{_ROLL} SELECT account_id, total_mrr, revenue_rank, RevenueTier FROM revenue_tier"
ACCOUNT_MASTER_SQL = f"{_MASTER} SELECT * FROM master"
ACCOUNT_LABELS_SQL = (f"{_MASTER} SELECT account_id, TenureGroup, signup_month, signup_year, signup_quarter, "
                      f"EngagementTier, CLV, HighRisk FROM master")

_LABELLED = "is_churned IS NOT NULL"

CORE_METRICS_SQL = f"""{_MASTER},
k AS (
  SELECT count(*) AS total, {cnt_if('is_churned')} AS churned,
         {xmean('CASE WHEN NOT is_churned THEN max_tenure_months END')} AS ten_a,
         {xmean('CASE WHEN is_churned THEN max_tenure_months END')} AS ten_c,
         {xmean('CASE WHEN NOT is_churned THEN CLV END')} AS clv_a,
         {xmean('CASE WHEN is_churned THEN CLV END')} AS clv_c,
         coalesce({xsum('total_mrr')}, {_d(0)}) AS mrr,
         coalesce({xsum('CASE WHEN is_churned THEN total_mrr END')}, {_d(0)}) AS lost,
         coalesce(sum(HighRisk), 0) AS hr
  FROM master
),
r AS (SELECT *, {rnd(f"{div('churned', 'total')} * {_d(100)}", 2)} AS rate FROM k)
SELECT Metric, Value FROM (
  SELECT unnest([
    {{'p': 0, 'Metric': 'Total Accounts', 'Value': {_d('total')}}},
    {{'p': 1, 'Metric': 'Churned', 'Value': {_d('churned')}}},
    {{'p': 2, 'Metric': 'Retained', 'Value': {_d('total - churned')}}},
    {{'p': 3, 'Metric': 'Churn Rate (%)', 'Value': rate}},
    {{'p': 4, 'Metric': 'Retention Rate (%)', 'Value': {rnd(f"{_d(100)} - rate", 2)}}},
    {{'p': 5, 'Metric': 'Avg Tenure - Active (months)', 'Value': {rnd('ten_a', 1)}}},
    {{'p': 6, 'Metric': 'Avg Tenure - Churned (months)', 'Value': {rnd('ten_c', 1)}}},
    {{'p': 7, 'Metric': 'Avg CLV - Active ($)', 'Value': {rnd('clv_a', 2)}}},
    {{'p': 8, 'Metric': 'Avg CLV - Churned ($)', 'Value': {rnd('clv_c', 2)}}},
    {{'p': 9, 'Metric': 'Total MRR ($)', 'Value': {rnd('mrr', 2)}}},
    {{'p': 10, 'Metric': 'MRR Lost to Churn ($)', 'Value': {rnd('lost', 2)}}},
    {{'p': 11, 'Metric': 'High Risk Accounts', 'Value': {_d('hr')}}}
  ], recursive := true) FROM r
) ORDER BY p"""

_SEGMENT_MEASURES = (f"{cnt_if('is_churned')} AS Churned, {cnt_if(_LABELLED)} AS Total, "
                     f"{rnd(xmean('avg_mrr'), 2)} AS AvgMRR, {rnd(xmean('CLV'), 2)} AS AvgCLV")


def _segment_select(source: str) -> str:
    return f"SELECT SegmentValue, Churned, Total, {rate_block('Churned', 'Total')}, AvgMRR, AvgCLV FROM {source}"


CHURN_BY_PLAN_SQL = f"""{_MASTER},
g AS (SELECT CAST(plan_tier AS VARCHAR) AS SegmentValue, {_SEGMENT_MEASURES} FROM master
      WHERE plan_tier IS NOT NULL GROUP BY plan_tier)
{_segment_select('g')} ORDER BY ChurnRate_pct DESC NULLS LAST, SegmentValue"""

_DIMENSIONS = [("By Plan Tier", "plan_tier"), ("By Tenure Group", "TenureGroup"), ("By Industry", "industry"),
               ("By Country", "country"), ("By Engagement Tier", "EngagementTier"),
               ("By Revenue Tier", "RevenueTier"), ("By Referral Source", "referral_source")]


def _segment_summary_sql(where: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i} AS tp, '{label}' AS SegmentType, CAST({col} AS VARCHAR) AS SegmentValue, is_churned, avg_mrr, CLV "
        f"FROM master WHERE {col} IS NOT NULL AND ({where})"
        for i, (label, col) in enumerate(_DIMENSIONS)
    )
    return f"""{_MASTER},
x AS ({parts}),
g AS (SELECT tp, SegmentType, SegmentValue, {_SEGMENT_MEASURES} FROM x GROUP BY tp, SegmentType, SegmentValue)
SELECT SegmentValue, Churned, Total, {rate_block('Churned', 'Total')}, AvgMRR, AvgCLV, SegmentType
FROM g ORDER BY tp, ChurnRate_pct DESC NULLS LAST, SegmentValue"""


SEGMENT_SUMMARY_SQL = _segment_summary_sql("TRUE")
SEGMENT_DRILLDOWN_SQL = _segment_summary_sql("signup_month = '2023-02'")

_ENGAGEMENT_METRICS = ["unique_features_used", "total_usage_count", "engagement_score", "total_tickets",
                       "avg_satisfaction", "escalation_rate"]

ENGAGEMENT_COMPARISON_SQL = f"""{_MASTER}
""" + " UNION ALL ".join(
    f"SELECT {i} AS p, '{m}' AS Metric, {rnd(xmean(f'CASE WHEN NOT is_churned THEN {m} END'), 2)} AS Retained, "
    f"{rnd(xmean(f'CASE WHEN is_churned THEN {m} END'), 2)} AS Churned FROM master"
    for i, m in enumerate(_ENGAGEMENT_METRICS)
).join(["SELECT Metric, Retained, Churned FROM (", ") ORDER BY p"])

_REASON = f"lower({trim('reason_code')})"

CHURN_REASON_SUMMARY_SQL = f"""
SELECT {_REASON} AS reason_code, count(*) AS Events, {rnd(xmean('refund_amount_usd'), 2)} AS AvgRefund,
       {rnd(f"coalesce({xsum('refund_amount_usd')}, {_d(0)})", 2)} AS TotalRefund,
       {cnt_if('is_reactivation')} AS Reactivations, {cnt_if('preceding_upgrade_flag')} AS PrecededByUpgrade,
       {cnt_if('preceding_downgrade_flag')} AS PrecededByDowngrade
FROM churn_events WHERE {_REASON} IS NOT NULL GROUP BY 1 ORDER BY Events DESC, reason_code"""

COHORT_RETENTION_SQL = f"""{_MASTER},
g AS (
  SELECT signup_month, {cnt_if(_LABELLED)} AS TotalAccounts, {cnt_if('is_churned')} AS Churned,
         {rnd(xmean('max_tenure_months'), 2)} AS AvgTenure, {rnd(xmean('avg_mrr'), 2)} AS AvgMRR,
         {rnd(f"coalesce({xsum('total_mrr')}, {_d(0)})", 2)} AS TotalMRR, {rnd(xmean('CLV'), 2)} AS AvgCLV,
         {rnd(xmean('engagement_score'), 2)} AS AvgEngagement,
         {rnd(f"coalesce({xsum('CASE WHEN is_churned THEN total_mrr END')}, {_d(0)})", 2)} AS MRRLost
  FROM master WHERE signup_month IS NOT NULL GROUP BY signup_month
)
SELECT signup_month, TotalAccounts, Churned, AvgTenure, AvgMRR, TotalMRR, AvgCLV, AvgEngagement,
       {rate_block('Churned', 'TotalAccounts')}, MRRLost FROM g ORDER BY signup_month"""

COHORT_BY_QUARTER_SQL = f"""{_MASTER},
g AS (
  SELECT signup_quarter, {cnt_if(_LABELLED)} AS TotalAccounts, {cnt_if('is_churned')} AS Churned,
         {rnd(xmean('max_tenure_months'), 2)} AS AvgTenure,
         {rnd(f"coalesce({xsum('total_mrr')}, {_d(0)})", 2)} AS TotalMRR, {rnd(xmean('CLV'), 2)} AS AvgCLV
  FROM master WHERE signup_quarter IS NOT NULL GROUP BY signup_quarter
)
SELECT signup_quarter, TotalAccounts, Churned, AvgTenure, TotalMRR, AvgCLV, {rate_block('Churned', 'TotalAccounts')}
FROM g ORDER BY signup_quarter"""

CHURN_HEATMAP_SQL = f"""{_MASTER}
SELECT plan_tier, TenureGroup, {cnt_if('is_churned')} AS Churned, count(*) AS Total,
       {rnd(f"{div(cnt_if('is_churned'), 'count(*)')} * {_d(100)}", 2)} AS ChurnRate_pct
FROM master WHERE plan_tier IS NOT NULL AND TenureGroup IS NOT NULL AND {_LABELLED}
GROUP BY plan_tier, TenureGroup
ORDER BY plan_tier, list_position(['0-3 Months', '4-6 Months', '7-12 Months', '13-24 Months', '24+ Months'], TenureGroup)"""

_RATE = f"{div(cnt_if('is_churned'), cnt_if(_LABELLED))} * {_d(100)}"

CHURN_SHARE_SQL = f"""{_MASTER},
k AS (SELECT count(*) AS total, {cnt_if('is_churned')} AS churned FROM master)
SELECT label, accounts, {rnd(f"{div('accounts', 'total')} * {_d(100)}", 1)} AS share_pct FROM (
  SELECT 0 AS p, 'Retained' AS label, total - churned AS accounts, total FROM k
  UNION ALL SELECT 1, 'Churned', churned, total FROM k
) ORDER BY p"""

_RATE_PCT = "CAST(100 * count(*) FILTER (is_churned) AS DOUBLE) / nullif(count(is_churned), 0)"

CHURN_RATE_BY_PLAN_SQL = f"""{_MASTER}
SELECT plan_tier, {_RATE_PCT} AS churn_rate_pct FROM master WHERE plan_tier IS NOT NULL
GROUP BY plan_tier ORDER BY churn_rate_pct NULLS LAST, plan_tier"""

CHURN_RATE_BY_TENURE_SQL = f"""{_MASTER},
g AS (SELECT TenureGroup, {_RATE_PCT} AS churn_rate_pct FROM master GROUP BY TenureGroup),
labels AS (SELECT unnest(['0-3 Months', '4-6 Months', '7-12 Months', '13-24 Months', '24+ Months']) AS TenureGroup,
                  unnest([1, 2, 3, 4, 5]) AS p)
SELECT l.TenureGroup, g.churn_rate_pct FROM labels l LEFT JOIN g ON l.TenureGroup = g.TenureGroup ORDER BY l.p"""

REASON_COUNTS_SQL = """
SELECT reason_code, count(*) AS events FROM churn_events WHERE reason_code IS NOT NULL
GROUP BY reason_code ORDER BY events DESC, reason_code"""

RETENTION_TREND_SQL = f"SELECT signup_month, RetentionRate_pct FROM ({COHORT_RETENTION_SQL}) ORDER BY signup_month"

REASON_SHARE_SQL = f"""
WITH g AS (SELECT {_REASON} AS reason_code, count(*) AS events FROM churn_events WHERE {_REASON} IS NOT NULL GROUP BY 1)
SELECT reason_code, events, {rnd(f"{div('events', 'sum(events) OVER ()')} * {_d(100)}", 1)} AS share_pct
FROM g ORDER BY events DESC, reason_code"""

REVENUE_IMPACT_SQL = f"""
WITH core AS ({CORE_METRICS_SQL}),
w AS (SELECT max(CASE WHEN Metric = 'Total MRR ($)' THEN Value END) AS mrr,
             max(CASE WHEN Metric = 'MRR Lost to Churn ($)' THEN Value END) AS lost,
             max(CASE WHEN Metric = 'Avg CLV - Active ($)' THEN Value END) AS ca,
             max(CASE WHEN Metric = 'Avg CLV - Churned ($)' THEN Value END) AS cc FROM core)
SELECT metric, value FROM (
  SELECT 0 AS p, 'mrr_lost_share_pct' AS metric, {rnd(f"{div('lost', 'mrr')} * {_d(100)}", 1)} AS value FROM w
  UNION ALL SELECT 1, 'mrr_recovered', {rnd(f"lost * {_d(0.2)}", 2)} FROM w
  UNION ALL SELECT 2, 'clv_gap', {rnd('ca - cc', 2)} FROM w
) ORDER BY p"""

COHORT_EXTREMES_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL}),
b AS (SELECT 0 AS p, 'best' AS extreme, signup_month, RetentionRate_pct, TotalAccounts FROM c
      WHERE RetentionRate_pct IS NOT NULL ORDER BY RetentionRate_pct DESC, signup_month LIMIT 1),
w AS (SELECT 1 AS p, 'worst' AS extreme, signup_month, RetentionRate_pct, TotalAccounts FROM c
      WHERE RetentionRate_pct IS NOT NULL ORDER BY RetentionRate_pct, signup_month LIMIT 1)
SELECT extreme, signup_month, RetentionRate_pct, TotalAccounts FROM (SELECT * FROM b UNION ALL SELECT * FROM w) ORDER BY p"""

HIGH_RISK_ACCOUNTS_SQL = f"""{_MASTER}
SELECT account_id, account_name, plan_tier, engagement_score, max_tenure_months, total_mrr, is_churned
FROM master WHERE HighRisk = 1 ORDER BY total_mrr DESC NULLS LAST, account_id"""

REFERRAL_COHORT_REVENUE_SQL = f"""{_MASTER}
SELECT referral_source, signup_quarter, count(*) AS accounts, {cnt_if('is_churned')} AS churned,
       {rnd(_RATE, 2)} AS churn_rate_pct, {rnd(f"coalesce({xsum('total_mrr')}, {_d(0)})", 2)} AS total_mrr,
       {rnd(f"coalesce({xsum('CASE WHEN is_churned THEN total_mrr END')}, {_d(0)})", 2)} AS mrr_lost,
       {rnd(xmean('CLV'), 2)} AS avg_clv
FROM master WHERE referral_source IS NOT NULL AND signup_quarter IS NOT NULL
GROUP BY referral_source, signup_quarter ORDER BY referral_source, signup_quarter"""

UPGRADE_FUNNEL_BY_INDUSTRY_SQL = f"""{_CLEAN}
SELECT a.industry, s.plan_tier, count(*) AS subscriptions, count(DISTINCT s.account_id) AS accounts,
       {cnt_if('s.upgrade_flag')} AS upgrades, {cnt_if('s.downgrade_flag')} AS downgrades,
       {rnd(f"{div(cnt_if('s.upgrade_flag'), 'count(*)')} * {_d(100)}", 2)} AS upgrade_rate_pct,
       {rnd(f"{div(cnt_if('s.downgrade_flag'), 'count(*)')} * {_d(100)}", 2)} AS downgrade_rate_pct
FROM c_subscriptions s JOIN c_accounts a ON s.account_id = a.account_id
WHERE a.industry IS NOT NULL AND s.plan_tier IS NOT NULL
GROUP BY a.industry, s.plan_tier ORDER BY a.industry, s.plan_tier"""

BETA_FEATURE_ADOPTION_SQL = f"""{_CLEAN},
b AS (
  SELECT u.*, s.account_id FROM c_feature_usage u
  LEFT JOIN (SELECT subscription_id, account_id FROM c_subscriptions WHERE account_id IS NOT NULL) s
    ON u.subscription_id = s.subscription_id
  WHERE u.is_beta_feature AND u.feature_name IS NOT NULL AND u.usage_date IS NOT NULL
),
g AS (
  SELECT feature_name, strftime(usage_date, '%Y-%m') AS usage_month, count(*) AS beta_rows,
         count(DISTINCT account_id) AS accounts, {_big('coalesce(sum(usage_count), 0)')} AS usage_count,
         coalesce({xsum('error_count')}, {_d(0)}) AS errors
  FROM b GROUP BY 1, 2
)
SELECT *, {rnd(div('errors', 'usage_count'), 4)} AS error_rate FROM g ORDER BY feature_name, usage_month"""

SUPPORT_LATENCY_BY_SEATS_PLAN_SQL = f"""{_CLEAN},
t AS (
  SELECT t.*, a.plan_tier,
         CASE WHEN a.seats <= 10 THEN '1-10' WHEN a.seats <= 50 THEN '11-50' WHEN a.seats <= 200 THEN '51-200'
              ELSE '201+' END AS seat_band
  FROM c_support_tickets t JOIN c_accounts a ON t.account_id = a.account_id
  WHERE a.plan_tier IS NOT NULL AND a.seats IS NOT NULL
)
SELECT plan_tier, seat_band, count(*) AS tickets, {rnd(imean('first_response_time_minutes'), 2)} AS avg_first_response_mins,
       {_d('median(first_response_time_minutes)')} AS median_first_response_mins,
       {rnd(xmean('resolution_time_hours'), 2)} AS avg_resolution_hours,
       {rnd(f"{div(cnt_if('escalation_flag'), 'count(*)')} * {_d(100)}", 2)} AS escalation_rate_pct
FROM t GROUP BY plan_tier, seat_band ORDER BY plan_tier, seat_band"""

TICKET_VOLUME_DAILY_SQL = f"""{_CLEAN}
SELECT CAST(submitted_at AS DATE) AS day, priority, count(*) AS tickets, count(DISTINCT ticket_id) AS distinct_tickets,
       count(DISTINCT CASE WHEN escalation_flag THEN ticket_id END) AS escalated,
       count(DISTINCT CASE WHEN closed_at IS NULL THEN ticket_id END) AS open_tickets
FROM c_support_tickets WHERE submitted_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""

FEATURE_ADOPTION_MONTHLY_SQL = f"""{_ROLL},
k AS (SELECT feature_name, strftime(usage_date, '%Y-%m') AS usage_month, account_id, usage_count FROM usage_linked
      WHERE usage_date IS NOT NULL AND feature_name IS NOT NULL),
act AS (SELECT usage_month, count(DISTINCT account_id) AS active FROM k GROUP BY 1),
g AS (SELECT feature_name, usage_month, count(DISTINCT account_id) AS accounts, count(*) AS usage_rows,
             {_big('coalesce(sum(usage_count), 0)')} AS usage_count FROM k GROUP BY 1, 2)
SELECT g.feature_name, g.usage_month, g.accounts, g.usage_rows, g.usage_count,
       {rnd(f"{div('g.accounts', 'act.active')} * {_d(100)}", 2)} AS adoption_pct
FROM g JOIN act ON g.usage_month = act.usage_month ORDER BY g.usage_month, g.feature_name"""

TOP_FEATURES_BY_PLAN_SQL = f"""{_ROLL},
g AS (SELECT a.plan_tier, u.feature_name, {_big('coalesce(sum(u.usage_count), 0)')} AS usage_count
      FROM usage_linked u JOIN c_accounts a ON u.account_id = a.account_id
      WHERE a.plan_tier IS NOT NULL AND u.feature_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY plan_tier ORDER BY usage_count DESC, feature_name) AS INTEGER) AS rank
      FROM g)
SELECT plan_tier, rank, feature_name, usage_count FROM r WHERE rank <= 5 ORDER BY plan_tier, rank"""

_RAW_TABLES = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"]
_RAW_KEYS = ["account_id", "subscription_id", "usage_id", "ticket_id", "churn_event_id"]

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS distinct_keys, "
    f"{_big('coalesce(sum(n - 1), 0)')} AS duplicate_keys, {cnt_if('n > 1')} AS keys_repeated "
    f"FROM (SELECT {k}, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k})"
    for t, k in zip(_RAW_TABLES, _RAW_KEYS)
)

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in _RAW_TABLES
)

DISTINCT_REASON_CODES_SQL = """
SELECT reason_code, count(*) AS events FROM churn_events GROUP BY reason_code ORDER BY events DESC, reason_code NULLS FIRST"""

KEY_CARDINALITY_SQL = f"""
SELECT metric, value FROM (
  SELECT 0 AS p, 'accounts_in_accounts' AS metric, {_d('(SELECT count(DISTINCT account_id) FROM accounts)')} AS value
  UNION ALL SELECT 1, 'accounts_in_subscriptions', {_d('(SELECT count(DISTINCT account_id) FROM subscriptions)')}
  UNION ALL SELECT 2, 'accounts_in_support_tickets', {_d('(SELECT count(DISTINCT account_id) FROM support_tickets)')}
  UNION ALL SELECT 3, 'accounts_in_churn_events', {_d('(SELECT count(DISTINCT account_id) FROM churn_events)')}
  UNION ALL SELECT 4, 'subscriptions_in_usage', {_d('(SELECT count(DISTINCT subscription_id) FROM feature_usage)')}
  UNION ALL SELECT 5, 'subscriptions_in_subscriptions', {_d('(SELECT count(DISTINCT subscription_id) FROM subscriptions)')}
  UNION ALL SELECT 6, 'subs_per_account',
    {rnd(div('(SELECT count(account_id) FROM subscriptions)', '(SELECT count(DISTINCT account_id) FROM subscriptions)'), 2)}
) ORDER BY p"""

GROUP_SIZE_DISTRIBUTION_SQL = """
SELECT source, rows_per_account, count(*) AS accounts FROM (
  SELECT 'subscriptions' AS source, count(*) AS rows_per_account FROM subscriptions WHERE account_id IS NOT NULL GROUP BY account_id
  UNION ALL
  SELECT 'churn_events', count(*) FROM churn_events WHERE account_id IS NOT NULL GROUP BY account_id
) GROUP BY source, rows_per_account ORDER BY source DESC, rows_per_account"""

CHURN_LABEL_RECONCILIATION_SQL = f"""
WITH logged AS (SELECT account_id, count(*) AS n FROM churn_events WHERE account_id IS NOT NULL GROUP BY account_id),
b AS (SELECT a.account_id AS known, coalesce(a.churn_flag, false) AS flagged, l.account_id AS lid, l.n
      FROM accounts a FULL OUTER JOIN logged l ON a.account_id = l.account_id)
SELECT {cnt_if('known IS NOT NULL AND flagged')} AS flagged_accounts, {cnt_if('lid IS NOT NULL')} AS logged_accounts,
       (SELECT count(*) FROM churn_events) AS event_rows, {cnt_if('n > 1')} AS multi_event_accounts,
       {cnt_if('known IS NOT NULL AND flagged AND lid IS NULL')} AS flagged_not_logged,
       {cnt_if('lid IS NOT NULL AND known IS NOT NULL AND NOT flagged')} AS logged_not_flagged,
       {cnt_if('lid IS NOT NULL AND known IS NULL')} AS logged_unknown
FROM b"""

JOIN_FANOUT_SQL = f"""
WITH s AS (SELECT account_id, count(*) AS n FROM subscriptions WHERE account_id IS NOT NULL GROUP BY account_id),
j AS (SELECT count(*) AS rows_before, {_big('sum(coalesce(s.n, 1))')} AS rows_after
      FROM accounts a LEFT JOIN s ON a.account_id = s.account_id)
SELECT rows_before, rows_after, {rnd(div('rows_after', 'rows_before'), 2)} AS ratio FROM j"""


def _null_counts_for(table: str, columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {cnt_if(f'{c} IS NULL')} AS null_count, "
        f"count({c}) AS non_null_count FROM {table}"
        for c in columns
    )
    return parts


_RAW_COLUMNS = {
    "accounts": ["account_id", "account_name", "industry", "country", "signup_date", "referral_source", "plan_tier",
                 "seats", "is_trial", "churn_flag"],
    "subscriptions": ["subscription_id", "account_id", "start_date", "end_date", "plan_tier", "seats", "mrr_amount",
                      "arr_amount", "is_trial", "upgrade_flag", "downgrade_flag", "churn_flag", "billing_frequency",
                      "auto_renew_flag"],
    "feature_usage": ["usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
                      "usage_duration_secs", "error_count", "is_beta_feature"],
    "support_tickets": ["ticket_id", "account_id", "submitted_at", "closed_at", "resolution_time_hours", "priority",
                        "first_response_time_minutes", "satisfaction_score", "escalation_flag"],
    "churn_events": ["churn_event_id", "account_id", "churn_date", "reason_code", "refund_amount_usd",
                     "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation", "feedback_text"],
}

NULL_COUNTS_SQL = " UNION ALL ".join(_null_counts_for(t, cols) for t, cols in _RAW_COLUMNS.items())


ENGAGEMENT_HISTOGRAM_SQL = f"""{_MASTER},
s AS (SELECT is_churned, engagement_score AS v FROM master WHERE is_churned IS NOT NULL AND engagement_score IS NOT NULL),
b0 AS (SELECT is_churned, min(v) AS lo0, max(v) AS hi0 FROM s GROUP BY is_churned),
b AS (SELECT is_churned,
             CASE WHEN lo0 = hi0 THEN lo0 - {_d(0.5)} ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + {_d(0.5)} ELSE hi0 END AS hi FROM b0),
bw AS (SELECT *, (hi - lo) / {_d(30)} AS w FROM b),
g AS (SELECT s.is_churned, s.v, bw.lo, bw.w, CAST(floor((s.v - bw.lo) / bw.w) AS INTEGER) AS k FROM s JOIN bw USING (is_churned)),
idx AS (SELECT is_churned,
               least(greatest(CASE WHEN v < lo + k * w THEN k - 1 WHEN v >= lo + (k + 1) * w THEN k + 1 ELSE k END, 0), 29) + 1
                 AS bin FROM g),
c AS (SELECT is_churned, bin, count(*) AS n FROM idx GROUP BY 1, 2),
grid AS (SELECT is_churned, lo, w, unnest(range(1, 31)) AS bin FROM bw)
SELECT grid.is_churned, CAST(grid.bin AS INTEGER) AS bin, grid.lo + (grid.bin - 1) * grid.w AS bin_start,
       grid.lo + grid.bin * grid.w AS bin_end, coalesce(c.n, 0) AS accounts
FROM grid LEFT JOIN c ON grid.is_churned = c.is_churned AND grid.bin = c.bin
ORDER BY grid.is_churned DESC, grid.bin"""

COHORT_AGE_RETENTION_SQL = f"""{_CLEAN},
cohorts AS (SELECT account_id, date_trunc('month', signup_date) AS cohort FROM c_accounts WHERE signup_date IS NOT NULL),
spans AS (
  SELECT account_id, date_trunc('month', start_date) AS m0,
         date_trunc('month', coalesce(end_date, {AS_OF})) AS m1
  FROM c_subscriptions WHERE account_id IS NOT NULL AND start_date IS NOT NULL
),
covered AS (
  SELECT DISTINCT account_id, CAST(m AS DATE) AS month FROM (
    SELECT account_id, unnest(generate_series(m0, greatest(m0, m1), INTERVAL 1 MONTH)) AS m FROM spans)
  WHERE CAST(m AS DATE) <= date_trunc('month', {AS_OF})
),
active AS (
  SELECT c.cohort, (year(v.month) * 12 + month(v.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS age,
         count(*) AS active_accounts
  FROM covered v JOIN cohorts c ON v.account_id = c.account_id
  WHERE (year(v.month) * 12 + month(v.month)) - (year(c.cohort) * 12 + month(c.cohort)) >= 0
  GROUP BY 1, 2
),
sizes AS (SELECT cohort, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_accounts, unnest(range(0, (year({AS_OF}) * 12 + month({AS_OF}))
         - (year(cohort) * 12 + month(cohort)) + 1)) AS age FROM sizes
)
SELECT strftime(g.cohort, '%Y-%m') AS signup_month, CAST(g.age AS INTEGER) AS months_since_signup, g.cohort_accounts,
       coalesce(a.active_accounts, 0) AS active_accounts,
       {rnd(f"{div('coalesce(a.active_accounts, 0)', 'g.cohort_accounts')} * {_d(100)}", 2)} AS retention_pct
FROM grid g LEFT JOIN active a ON g.cohort = a.cohort AND g.age = a.age
ORDER BY signup_month, months_since_signup"""

_AS_OF_MONTH = f"CAST(date_trunc('month', {AS_OF}) AS DATE)"


def _money(x: str) -> str:
    return rnd(f"{_d(x)} / {_d('1000000')}", 2)


MONTHLY_ACCOUNT_MRR_CTES = f"""
spans AS (
  SELECT account_id, CAST(round_even({_d('mrr_amount')} * {_d('1000000')}, 0) AS DECIMAL(38,0)) AS mrr,
         date_trunc('month', start_date) AS m0, date_trunc('month', coalesce(end_date, {AS_OF})) AS m1
  FROM c_subscriptions WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND mrr_amount IS NOT NULL
),
monthly AS (
  SELECT account_id, month, sum(mrr) AS mrr FROM (
    SELECT account_id, mrr, CAST(unnest(generate_series(m0, greatest(m0, m1), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans)
  WHERE month <= {_AS_OF_MONTH} GROUP BY account_id, month
)"""

MRR_MOVEMENTS_MONTHLY_SQL = f"""{_CLEAN},{MONTHLY_ACCOUNT_MRR_CTES},
flagged AS (
  SELECT *, lag(month) OVER w AS prev_month, lag(mrr) OVER w AS prev_mrr, lead(month) OVER w AS next_month
  FROM monthly WINDOW w AS (PARTITION BY account_id ORDER BY month)
),
moves AS (
  SELECT month,
         CASE WHEN prev_month IS NULL THEN mrr ELSE 0 END AS new,
         CASE WHEN prev_month IS NOT NULL AND prev_month <> CAST(month - INTERVAL 1 MONTH AS DATE) THEN mrr ELSE 0 END
           AS reactivation,
         CASE WHEN prev_month = CAST(month - INTERVAL 1 MONTH AS DATE) AND mrr > prev_mrr THEN mrr - prev_mrr ELSE 0 END
           AS expansion,
         CASE WHEN prev_month = CAST(month - INTERVAL 1 MONTH AS DATE) AND mrr < prev_mrr THEN prev_mrr - mrr ELSE 0 END
           AS contraction,
         CAST(0 AS DECIMAL(38,0)) AS churned, mrr AS ending, 1 AS active,
         CASE WHEN prev_month IS NULL THEN 1 ELSE 0 END AS new_accounts, 0 AS churned_accounts
  FROM flagged
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE), 0, 0, 0, 0, mrr, 0, 0, 0, 1
  FROM flagged
  WHERE (next_month IS NULL OR next_month <> CAST(month + INTERVAL 1 MONTH AS DATE))
    AND CAST(month + INTERVAL 1 MONTH AS DATE) <= {_AS_OF_MONTH}
),
totals AS (
  SELECT month, sum(new) AS new, sum(reactivation) AS reactivation, sum(expansion) AS expansion,
         sum(contraction) AS contraction, sum(churned) AS churned, sum(ending) AS ending,
         CAST(sum(active) AS BIGINT) AS active_accounts, CAST(sum(new_accounts) AS BIGINT) AS new_accounts,
         CAST(sum(churned_accounts) AS BIGINT) AS churned_accounts
  FROM moves GROUP BY month
),
grid AS (
  SELECT CAST(unnest(generate_series(min(month), {_AS_OF_MONTH}, INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly
  HAVING min(month) IS NOT NULL
),
filled AS (
  SELECT g.month, coalesce(t.new, 0) AS new, coalesce(t.reactivation, 0) AS reactivation,
         coalesce(t.expansion, 0) AS expansion, coalesce(t.contraction, 0) AS contraction,
         coalesce(t.churned, 0) AS churned, coalesce(t.ending, 0) AS ending,
         coalesce(t.active_accounts, 0) AS active_accounts, coalesce(t.new_accounts, 0) AS new_accounts,
         coalesce(t.churned_accounts, 0) AS churned_accounts
  FROM grid g LEFT JOIN totals t ON g.month = t.month
)
SELECT strftime(month, '%Y-%m') AS month,
       {_money('ending - new - reactivation - expansion + contraction + churned')} AS starting_mrr,
       {_money('new')} AS new_mrr, {_money('reactivation')} AS reactivation_mrr, {_money('expansion')} AS expansion_mrr,
       {_money('contraction')} AS contraction_mrr, {_money('churned')} AS churned_mrr, {_money('ending')} AS ending_mrr,
       active_accounts, new_accounts, churned_accounts
FROM filled ORDER BY month"""


def _age(month: str, cohort: str) -> str:
    return f"((year({month}) * 12 + month({month})) - (year({cohort}) * 12 + month({cohort})))"


NET_REVENUE_RETENTION_BY_COHORT_SQL = f"""{_CLEAN},{MONTHLY_ACCOUNT_MRR_CTES},
firsts AS (
  SELECT *, first_value(month) OVER w AS cohort, first_value(mrr) OVER w AS base
  FROM monthly WINDOW w AS (PARTITION BY account_id ORDER BY month)
),
aged AS (
  SELECT cohort, {_age('month', 'cohort')} AS age, sum(mrr) AS mrr, sum(least(mrr, base)) AS capped
  FROM firsts GROUP BY 1, 2
),
sizes AS (SELECT cohort, count(*) AS accounts, sum(base) AS starting FROM firsts WHERE month = cohort GROUP BY cohort),
grid AS (
  SELECT cohort, accounts, starting, unnest(range(0, {_age(AS_OF, 'cohort')} + 1)) AS age FROM sizes
),
j AS (
  SELECT g.cohort, g.age, g.accounts, {_d('g.starting')} / {_d('1000000')} AS s,
         {_d('coalesce(a.mrr, 0)')} / {_d('1000000')} AS m, {_d('coalesce(a.capped, 0)')} / {_d('1000000')} AS c
  FROM grid g LEFT JOIN aged a ON g.cohort = a.cohort AND g.age = a.age
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(age AS INTEGER) AS months_since_start,
       CAST(accounts AS BIGINT) AS accounts, {rnd('s', 2)} AS starting_mrr, {rnd('m', 2)} AS mrr,
       {rnd(f"{div('m', 's')} * {_d(100)}", 2)} AS nrr_pct, {rnd(f"{div('c', 's')} * {_d(100)}", 2)} AS grr_pct
FROM j ORDER BY cohort_month, months_since_start"""

SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH {CLEANED_TABLES_CTES},
spans AS (
  SELECT plan_tier, coalesce(end_date <= {AS_OF}, false) AS has_ended,
         (CASE WHEN end_date <= {AS_OF} THEN end_date ELSE {AS_OF} END) - start_date AS days
  FROM c_subscriptions WHERE plan_tier IS NOT NULL
),
ages AS (SELECT plan_tier, has_ended, CAST(days // 30 AS INTEGER) AS age FROM spans WHERE days >= 0),
grid AS (SELECT plan_tier, CAST(unnest(range(0, max(age) + 1)) AS INTEGER) AS age_months FROM ages GROUP BY plan_tier),
steps AS (
  SELECT g.plan_tier, g.age_months, {cnt_if('a.age >= g.age_months')} AS at_risk,
         {cnt_if('a.age = g.age_months AND a.has_ended')} AS ended
  FROM grid g JOIN ages a ON a.plan_tier = g.plan_tier GROUP BY ALL
)
SELECT s.plan_tier, s.age_months, s.at_risk, s.ended,
       list_reduce(list({_d('1')} - {_d('p.ended')} / {_d('p.at_risk')} ORDER BY p.age_months),
                   lambda x, y: x * y) AS survival
FROM steps s JOIN steps p ON p.plan_tier = s.plan_tier AND p.age_months <= s.age_months
GROUP BY s.plan_tier, s.age_months, s.at_risk, s.ended
"""

WINBACK_CAMPAIGN_LIST_SQL = f"""
WITH {CLEANED_TABLES_CTES},
last_event AS (
  SELECT * FROM c_churn_events WHERE churn_date <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id DESC) = 1
)
SELECT a.account_id, a.account_name, a.plan_tier, e.churn_date, e.reason_code, e.feedback_text,
       (SELECT {xsum('s.mrr_amount')} FROM c_subscriptions s WHERE s.account_id = a.account_id) AS total_mrr
FROM c_accounts a JOIN last_event e ON e.account_id = a.account_id
WHERE e.reason_code IN ('budget', 'pricing') AND NOT EXISTS (
  SELECT 1 FROM c_subscriptions s WHERE s.account_id = a.account_id
  AND (s.start_date IS NULL OR s.start_date <= {AS_OF}) AND (s.end_date IS NULL OR s.end_date > {AS_OF})
)
"""

USAGE_BEFORE_CHURN_SQL = f"""
WITH {CLEANED_TABLES_CTES},
linked AS (
  SELECT s.account_id, u.usage_date, u.usage_count
  FROM c_feature_usage u JOIN c_subscriptions s ON s.subscription_id = u.subscription_id
),
cancelled AS (
  SELECT churn_event_id, account_id, churn_date, reason_code FROM c_churn_events
  WHERE churn_date IS NOT NULL AND account_id IS NOT NULL AND reason_code IS NOT NULL
),
weekly AS (
  SELECT e.reason_code, e.churn_event_id, CAST(w.k AS INTEGER) AS weeks_before, count(u.account_id) AS uses,
         coalesce(sum(u.usage_count), 0) AS used
  FROM cancelled e CROSS JOIN range(1, 13) w(k)
  LEFT JOIN linked u ON u.account_id = e.account_id
       AND u.usage_date BETWEEN e.churn_date - CAST(7 * w.k AS INTEGER) AND e.churn_date - CAST(7 * w.k - 6 AS INTEGER)
  GROUP BY ALL
)
SELECT reason_code, weeks_before, count(*) AS events, {cnt_if('uses > 0')} AS active_events,
       {_big('sum(used)')} AS usage_count, {div('sum(used)', 'count(*)')} AS avg_usage_count
FROM weekly GROUP BY reason_code, weeks_before
"""

FEATURE_RETENTION_LIFT_SQL = f"""
WITH {CLEANED_TABLES_CTES},
labelled AS (SELECT account_id, churn_flag FROM c_accounts WHERE churn_flag IS NOT NULL),
uses AS (
  SELECT DISTINCT s.account_id, u.feature_name
  FROM c_feature_usage u JOIN c_subscriptions s ON s.subscription_id = u.subscription_id
  WHERE u.feature_name IS NOT NULL
),
features AS (SELECT DISTINCT feature_name FROM uses JOIN labelled USING (account_id)),
counts AS (
  SELECT f.feature_name, {cnt_if('u.account_id IS NOT NULL')} AS users, {cnt_if('u.account_id IS NULL')} AS non_users,
         {cnt_if('u.account_id IS NOT NULL AND l.churn_flag')} AS churned_users,
         {cnt_if('u.account_id IS NULL AND l.churn_flag')} AS churned_non_users
  FROM features f CROSS JOIN labelled l
  LEFT JOIN uses u ON u.account_id = l.account_id AND u.feature_name = f.feature_name
  GROUP BY f.feature_name
),
rates AS (
  SELECT *, {rnd(f"{div('churned_users', 'users')} * {_d('100')}", 2)} AS user_churn_pct,
         {rnd(f"{div('churned_non_users', 'non_users')} * {_d('100')}", 2)} AS non_user_churn_pct
  FROM counts
)
SELECT *, {rnd('user_churn_pct - non_user_churn_pct', 2)} AS gap_pct FROM rates
"""

CHURN_FEEDBACK_TERMS_SQL = rf"""
WITH feedback AS (
  SELECT churn_event_id, lower({trim('reason_code')}) AS reason_code, {trim('feedback_text')} AS feedback_text
  FROM churn_events WHERE {trim('reason_code')} IS NOT NULL AND {trim('feedback_text')} IS NOT NULL
),
words AS (
  SELECT DISTINCT churn_event_id, reason_code,
         lower(unnest(regexp_extract_all(feedback_text, '[\pL\pM\p{{Nd}}]+'))) AS word
  FROM feedback
),
counts AS (SELECT reason_code, word, count(*) AS events FROM words GROUP BY ALL)
SELECT c.reason_code, c.word, c.events, r.feedback_events,
       {_d('c.events')} / r.feedback_events
       / ({_d('(SELECT count(*) FROM words w WHERE w.word = c.word)')} / (SELECT count(*) FROM feedback)) AS lift
FROM counts c
JOIN (SELECT reason_code, count(*) AS feedback_events FROM feedback GROUP BY reason_code) r USING (reason_code)
"""

SUPPORT_SLA_BREACHES_SQL = f"""
WITH {CLEANED_TABLES_CTES},
targets(priority, minutes) AS (VALUES ('urgent', 60), ('high', 240), ('medium', 480), ('low', 1440)),
answered AS (
  SELECT DISTINCT t.ticket_id, t.account_id, CAST(date_trunc('week', t.submitted_at) AS DATE) AS week_start, a.plan_tier,
         CASE WHEN a.seats <= 10 THEN '1-10' WHEN a.seats <= 50 THEN '11-50' WHEN a.seats <= 200 THEN '51-200'
              ELSE '201+' END AS seat_band,
         t.first_response_time_minutes > g.minutes AS late
  FROM c_support_tickets t JOIN targets g ON g.priority = t.priority JOIN c_accounts a ON a.account_id = t.account_id
  WHERE t.submitted_at IS NOT NULL AND t.first_response_time_minutes IS NOT NULL
        AND a.plan_tier IS NOT NULL AND a.seats IS NOT NULL
),
per_account AS (
  SELECT week_start, plan_tier, seat_band, account_id, count(*) AS tickets, {cnt_if('late')} AS breaches
  FROM answered GROUP BY ALL
)
SELECT week_start, plan_tier, seat_band, {_big('sum(tickets)')} AS tickets, {_big('sum(breaches)')} AS breaches,
       {rnd(f"{div('sum(breaches)', 'sum(tickets)')} * {_d('100')}", 2)} AS breach_rate_pct,
       coalesce(list(account_id ORDER BY breaches DESC, account_id) FILTER (WHERE breaches > 0), [])[1:5] AS most_affected
FROM per_account GROUP BY week_start, plan_tier, seat_band
"""
