"""Declared schemas of the five raw input tables.

Dates and times arrive as text and are parsed during cleaning, so a bad value
becomes null instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

# Column names and Spark SQL types of each raw table, in stored order.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "accounts": [
        ("account_id", "bigint"), ("account_name", "string"), ("industry", "string"), ("country", "string"),
        ("signup_date", "string"), ("referral_source", "string"), ("plan_tier", "string"), ("seats", "bigint"),
        ("is_trial", "boolean"), ("churn_flag", "boolean"),
    ],
    "subscriptions": [
        ("subscription_id", "bigint"), ("account_id", "bigint"), ("start_date", "string"), ("end_date", "string"),
        ("plan_tier", "string"), ("seats", "bigint"), ("mrr_amount", "double"), ("arr_amount", "double"),
        ("is_trial", "boolean"), ("upgrade_flag", "boolean"), ("downgrade_flag", "boolean"),
        ("churn_flag", "boolean"), ("billing_frequency", "string"), ("auto_renew_flag", "boolean"),
    ],
    "feature_usage": [
        ("usage_id", "bigint"), ("subscription_id", "bigint"), ("usage_date", "string"), ("feature_name", "string"),
        ("usage_count", "bigint"), ("usage_duration_secs", "bigint"), ("error_count", "bigint"),
        ("is_beta_feature", "boolean"),
    ],
    "support_tickets": [
        ("ticket_id", "bigint"), ("account_id", "bigint"), ("submitted_at", "string"), ("closed_at", "string"),
        ("resolution_time_hours", "double"), ("priority", "string"), ("first_response_time_minutes", "bigint"),
        ("satisfaction_score", "double"), ("escalation_flag", "boolean"),
    ],
    "churn_events": [
        ("churn_event_id", "bigint"), ("account_id", "bigint"), ("churn_date", "string"), ("reason_code", "string"),
        ("refund_amount_usd", "double"), ("preceding_upgrade_flag", "boolean"),
        ("preceding_downgrade_flag", "boolean"), ("is_reactivation", "boolean"), ("feedback_text", "string"),
    ],
}

RAW_TABLES = list(RAW_COLUMNS)

# Key column of each raw table (its first column).
RAW_KEYS = {name: columns[0][0] for name, columns in RAW_COLUMNS.items()}

# The log of plan and seat changes, which the monthly refresh doesn't need.
PLAN_CHANGE_COLUMNS = [
    ("change_id", "bigint"), ("subscription_id", "bigint"), ("account_id", "bigint"), ("change_date", "string"),
    ("plan_before", "string"), ("plan_after", "string"), ("seats_before", "bigint"), ("seats_after", "bigint"),
]

RAW_SCHEMAS = {
    name: StructType([StructField(c, _TYPES[t], True) for c, t in columns])
    for name, columns in [*RAW_COLUMNS.items(), ("plan_changes", PLAN_CHANGE_COLUMNS)]
}


def raw_schema(table: str) -> StructType:
    """Declared schema of one raw table."""
    return RAW_SCHEMAS[table]


def declared_columns(table: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a raw table, types as lower-case Spark SQL names."""
    return list(RAW_COLUMNS[table])
