"""Cleaning of the five raw tables.

Each function is a projection over one raw table (plus, for usage and
tickets, one whole-table statistic), so cleaning never removes or reorders
rows and runs as a single scan per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.functions import parse_date, parse_timestamp_ntz, rnd, title_case, trim_text
from churnlens.operators.ranking import exact_quantiles
from churnlens.sources.tables import RawTables

ERROR_CAP_QUANTILE = 0.99
DAYS_PER_MONTH = 30
NO_FEEDBACK = "no feedback"


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Trim text, title-case industry and plan, fold country up and referral source down, parse the signup date."""
    return raw.select(
        "account_id",
        trim_text("account_name").alias("account_name"),
        title_case(trim_text("industry")).alias("industry"),
        F.upper(trim_text("country")).alias("country"),
        parse_date("signup_date").alias("signup_date"),
        F.lower(trim_text("referral_source")).alias("referral_source"),
        title_case(trim_text("plan_tier")).alias("plan_tier"),
        "seats",
        "is_trial",
        "churn_flag",
    )


def subscription_tenure(start: F.Column, end: F.Column, as_of: str = AS_OF_DEFAULT,
                        days_per_month: int = DAYS_PER_MONTH) -> F.Column:
    """Tenure in 30-day months to one decimal, up to the end date or, while active, ``as_of``.

    The branch tests the parsed end date, so an unparseable end date counts as
    still active; negative spans are kept.
    """
    days = F.datediff(F.coalesce(end, F.lit(as_of).cast("date")), start)
    return rnd(days.cast("double") / F.lit(float(days_per_month)), 1)


def clean_subscriptions(raw: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Parse dates, title-case the plan, lower-case billing frequency and add ``tenure_months``."""
    start, end = parse_date("start_date"), parse_date("end_date")
    return raw.select(
        "subscription_id",
        "account_id",
        start.alias("start_date"),
        end.alias("end_date"),
        title_case(trim_text("plan_tier")).alias("plan_tier"),
        "seats",
        "mrr_amount",
        "arr_amount",
        "is_trial",
        "upgrade_flag",
        "downgrade_flag",
        "churn_flag",
        F.lower(trim_text("billing_frequency")).alias("billing_frequency"),
        "auto_renew_flag",
    ).withColumn("tenure_months", subscription_tenure(F.col("start_date"), F.col("end_date"), as_of))


def error_cap(raw_usage: DataFrame, quantile: float = ERROR_CAP_QUANTILE, weight: str | None = None) -> float | None:
    """Exact, interpolated quantile of all non-null raw error counts, repeats included.

    ``weight`` names a column that says how many usage rows each row stands for.
    """
    return exact_quantiles(raw_usage, "error_count", [quantile], weight)[0]


def clean_feature_usage(raw: DataFrame, cap: float | None = None) -> DataFrame:
    """Parse the usage date, lower-case feature names and cap error counts.

    ``cap`` defaults to the exact 99th percentile of the table's error counts.
    Repeated rows and repeated ``usage_id`` values are kept.
    """
    if cap is None:
        cap = error_cap(raw)
    errors = F.col("error_count").cast("double")
    capped = errors if cap is None else F.when(errors > F.lit(cap), F.lit(cap)).otherwise(errors)
    return raw.select(
        "usage_id",
        "subscription_id",
        parse_date("usage_date").alias("usage_date"),
        F.lower(trim_text("feature_name")).alias("feature_name"),
        "usage_count",
        "usage_duration_secs",
        capped.alias("error_count"),
        "is_beta_feature",
    )


def satisfaction_median(raw_tickets: DataFrame, score: str = "satisfaction_score",
                        weight: str | None = None) -> float | None:
    """Exact median of all non-null satisfaction scores, copies included; ``weight`` as in :func:`error_cap`."""
    return exact_quantiles(raw_tickets, score, [0.5], weight)[0]


def clean_support_tickets(raw: DataFrame, median: float | None = None) -> DataFrame:
    """Parse timestamps, lower-case priority, impute missing satisfaction with the median and flag it."""
    if median is None:
        median = satisfaction_median(raw)
    score = F.col("satisfaction_score")
    return raw.select(
        "ticket_id",
        "account_id",
        parse_timestamp_ntz("submitted_at").alias("submitted_at"),
        parse_timestamp_ntz("closed_at").alias("closed_at"),
        "resolution_time_hours",
        F.lower(trim_text("priority")).alias("priority"),
        "first_response_time_minutes",
        "satisfaction_score",
        "escalation_flag",
        F.coalesce(score, F.lit(median).cast("double")).alias("satisfaction_score_filled"),
        score.isNull().cast("int").alias("satisfaction_missing_flag"),
    )


def clean_churn_events(raw: DataFrame) -> DataFrame:
    """Parse the churn date, normalise reason codes, fill missing refunds and feedback."""
    return raw.select(
        "churn_event_id",
        "account_id",
        parse_date("churn_date").alias("churn_date"),
        F.lower(trim_text("reason_code")).alias("reason_code"),
        F.coalesce(F.col("refund_amount_usd"), F.lit(0.0)).alias("refund_amount_usd"),
        "preceding_upgrade_flag",
        "preceding_downgrade_flag",
        "is_reactivation",
        F.coalesce(trim_text("feedback_text"), F.lit(NO_FEEDBACK)).alias("feedback_text"),
    )


def account_churn_status(accounts: DataFrame) -> DataFrame:
    """The cleaned accounts with ``churn_flag`` renamed to the label ``is_churned``."""
    return accounts.withColumnRenamed("churn_flag", "is_churned")


@dataclass(frozen=True)
class CleanTables:
    """The cleaned tables of one refresh."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    @property
    def account_churn_status(self) -> DataFrame:
        return account_churn_status(self.accounts)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "feature_usage": self.feature_usage,
            "support_tickets": self.support_tickets,
            "churn_events": self.churn_events,
            "account_churn_status": self.account_churn_status,
        }


def clean_tables(raw: RawTables, as_of: str = AS_OF_DEFAULT) -> CleanTables:
    """Clean all five raw tables."""
    return CleanTables(
        accounts=clean_accounts(raw.accounts),
        subscriptions=clean_subscriptions(raw.subscriptions, as_of),
        feature_usage=clean_feature_usage(raw.feature_usage),
        support_tickets=clean_support_tickets(raw.support_tickets),
        churn_events=clean_churn_events(raw.churn_events),
    )
