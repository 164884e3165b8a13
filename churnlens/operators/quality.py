"""Data-quality profiles of the raw and cleaned tables.

Each profile is a Spark job that returns a small table; nothing is printed
and no table rows reach the Python process.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import rnd, safe_div
from churnlens.sources.schemas import RAW_KEYS, RAW_TABLES, declared_columns

# A partition's distinct rows are held in memory while they are counted.
ROWS_PER_PARTITION = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and ``name:type`` list of each table."""
    frames = []
    for name, df in tables.items():
        types = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("long").alias("column_count"), F.lit(types).alias("column_types"),
        ))
    return _union(frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls and non-nulls per column of every table, from one aggregate per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        rows = F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ])
        frames.append(df.agg(*aggs).select("_rows", F.inline(rows)).select(
            F.lit(name).alias("table_name"), "column_name", "null_count",
            (F.col("_rows") - F.col("null_count")).alias("non_null_count"),
        ))
    return _union(frames)


def _equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` in partitions by whole row: as many as a shuffle has, or more if they would get too large.

    Most rows are distinct, so that counting them before the shuffle would only hold them all in memory.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, ceil(df.count() / ROWS_PER_PARTITION)), *df.columns)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole-row repeats beyond the first per table; nulls equal nulls, nothing is removed."""
    frames = []
    for name, df in tables.items():
        per_row = _equal_rows_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_row.agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows"),
        ).select(F.lit(name).alias("table_name"), "distinct_rows", "duplicate_rows"))
    return _union(frames)


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str] = RAW_KEYS) -> DataFrame:
    """Distinct keys, occurrences beyond the first and repeated key values per table."""
    frames = []
    for name, df in tables.items():
        key = keys[name]
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_key.agg(
            F.count(F.lit(1)).alias("distinct_keys"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_keys"),
            F.count_if(F.col("_n") > 1).alias("keys_repeated"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                 "distinct_keys", "duplicate_keys", "keys_repeated"))
    return _union(frames)


def raw_audit(tables: dict[str, DataFrame], keys: dict[str, str] = RAW_KEYS) -> dict[str, DataFrame]:
    """The tables of ``null_counts``, ``duplicate_rows`` and ``duplicate_keys`` from one scan per table.

    Whole rows are counted first; their counts are then summed per key, nulls included, and in
    the end over the table, which leaves one row per table to store.
    """
    frames = []
    for name, df in tables.items():
        key, n, nulls = keys[name], F.col("_n"), [f"_null{i}" for i in range(len(df.columns))]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(F.col(key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_distinct"), F.sum("_n").alias("_n"),
            *[F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(a) for c, a in zip(df.columns, nulls)],
        )
        total = per_key.agg(
            *[F.coalesce(F.sum(value), F.lit(0)).alias(c) for c, value in {
                "rows": n, "distinct_rows": F.col("_distinct"), "duplicate_rows": n - F.col("_distinct"),
                "duplicate_keys": F.when(F.col("_key").isNotNull(), n - 1), **{a: F.col(a) for a in nulls},
            }.items()],
            F.count("_key").alias("distinct_keys"),
            F.count_if(F.col("_key").isNotNull() & (n > 1)).alias("keys_repeated"),
        )
        frames.append(total.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "distinct_rows", "duplicate_rows",
            "distinct_keys", "duplicate_keys", "keys_repeated",
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(a).alias("null_count"))
                      for c, a in zip(df.columns, nulls)]).alias("nulls"),
        ))
    audit = _union(frames).checkpoint()
    return {
        "null_counts": audit.select("table_name", "rows", F.inline("nulls")).select(
            "table_name", "column_name", "null_count", (F.col("rows") - F.col("null_count")).alias("non_null_count")),
        "duplicate_rows": audit.select("table_name", "distinct_rows", "duplicate_rows"),
        "duplicate_keys": audit.select("table_name", "key_column", "distinct_keys", "duplicate_keys", "keys_repeated"),
    }


def distinct_reason_codes(raw_events: DataFrame) -> DataFrame:
    """Every raw reason code exactly as stored, null included, with its event count."""
    return (
        raw_events.groupBy("reason_code").agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_first("reason_code"))
    )


def key_cardinality(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame,
                    tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct accounts per table, subscriptions reached by usage and subscriptions per account."""
    def distinct_accounts(df: DataFrame) -> DataFrame:
        return df.agg(F.count_distinct("account_id").alias("v"))

    def metrics(df: DataFrame, values: dict[tuple[int, str], str | Column]) -> DataFrame:
        """One row per (position, metric), unfolded from a table's single row of figures."""
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(metric).alias("metric"),
                     (F.col(v) if isinstance(v, str) else v).cast("double").alias("value"))
            for (i, metric), v in values.items()
        ])))

    subs = subscriptions.agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count("account_id").alias("linked_rows"),
        F.count_distinct("subscription_id").alias("subs"),
    )
    return _union([
        metrics(distinct_accounts(accounts), {(0, "accounts_in_accounts"): "v"}),
        metrics(subs, {
            (1, "accounts_in_subscriptions"): "accounts", (5, "subscriptions_in_subscriptions"): "subs",
            (6, "subs_per_account"): rnd(safe_div("linked_rows", "accounts"), 2),
        }),
        metrics(distinct_accounts(tickets), {(2, "accounts_in_support_tickets"): "v"}),
        metrics(distinct_accounts(events), {(3, "accounts_in_churn_events"): "v"}),
        metrics(usage.agg(F.count_distinct("subscription_id").alias("v")), {(4, "subscriptions_in_usage"): "v"}),
    ]).orderBy("_pos").drop("_pos")


def group_size_distribution(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """How many accounts have exactly k subscriptions, and exactly k churn events."""
    def sizes(df: DataFrame, source: str) -> DataFrame:
        per_account = df.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
            F.count(F.lit(1)).alias("rows_per_account")
        )
        return per_account.groupBy("rows_per_account").agg(F.count(F.lit(1)).alias("accounts")).select(
            F.lit(source).alias("source"), "rows_per_account", "accounts"
        )

    return sizes(subscriptions, "subscriptions").unionByName(sizes(events, "churn_events")).orderBy(
        F.desc("source"), "rows_per_account"
    )


def churn_label_reconciliation(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the account churn flag with the cancellation log, in one row."""
    logged = events.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_events")
    )
    flags = accounts.select("account_id", F.col("churn_flag").alias("_flag"), F.lit(True).alias("_known"))
    both = flags.join(logged, "account_id", "full_outer")
    in_log = F.col("_events").isNotNull()
    known = F.col("_known").isNotNull()
    flagged = F.coalesce(F.col("_flag"), F.lit(False))
    agg = both.agg(
        F.count_if(known & flagged).alias("flagged_accounts"),
        F.count_if(in_log).alias("logged_accounts"),
        F.coalesce(F.sum("_events"), F.lit(0)).alias("_logged_rows"),
        F.count_if(F.col("_events") > 1).alias("multi_event_accounts"),
        F.count_if(known & flagged & ~in_log).alias("flagged_not_logged"),
        F.count_if(in_log & known & ~flagged).alias("logged_not_flagged"),
        F.count_if(in_log & ~known).alias("logged_unknown"),
    )
    event_rows = events.agg(F.count(F.lit(1))).scalar()
    return agg.select(
        "flagged_accounts", "logged_accounts", event_rows.alias("event_rows"), "multi_event_accounts",
        "flagged_not_logged", "logged_not_flagged", "logged_unknown",
    )


def join_fanout(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rows of accounts before and after a left join to subscriptions, and their ratio."""
    per_account = subscriptions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        accounts.select("account_id").join(per_account, "account_id", "left")
        .agg(F.count(F.lit(1)).alias("rows_before"), F.sum(F.coalesce(F.col("_n"), F.lit(1))).alias("rows_after"))
        .select("rows_before", "rows_after", rnd(safe_div("rows_after", "rows_before"), 2).alias("ratio"))
    )


def preview_rows(tables: dict[str, DataFrame], keys: dict[str, str], n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest key of each table, as JSON, for eyeballing."""
    frames = []
    for name, df in tables.items():
        key = keys[name]
        # A distributed top-n; the numbering window below sees only those n rows.
        top = df.orderBy(F.asc_nulls_last(key)).limit(n)
        frames.append(top.select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("long").alias("key_value"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_json"),
        ).withColumn("position", F.row_number().over(Window.orderBy("key_value", "row_json")).cast("int")))
    return _union(frames).select("table_name", "position", "key_value", "row_json")


def validate_raw_schema(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    """Each declared raw column: present, stored with the declared type, and its null count."""
    frames = []
    for name in RAW_TABLES:
        df = stored[name]
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        declared = declared_columns(name)
        present = [c for c, _ in declared if c in actual]
        # One scan per table: all its null counts in one row, then unfolded into a row per column.
        counts = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in present])
        frames.append(counts.select(F.inline(F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(dtype).alias("declared_type"), F.lit(column in actual).alias("present"),
                F.lit(actual.get(column) == dtype).alias("type_ok"),
                (F.col(f"_n_{column}") if column in actual else F.lit(None)).cast("long").alias("null_count"),
            )
            for column, dtype in declared
        ]))))
    return _union(frames)


class RawSchemaError(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def assert_raw_schema(stored: dict[str, DataFrame]) -> None:
    """Stop the run when a declared raw column is missing or mistyped; ids may also be text."""
    problems = []
    for name in RAW_TABLES:
        actual = {f.name: f.dataType.simpleString() for f in stored[name].schema.fields}
        for column, dtype in declared_columns(name):
            if column not in actual:
                problems.append(f"{name}.{column} is missing")
            elif actual[column] != dtype and not (column.endswith("_id") and actual[column] == "string"):
                problems.append(f"{name}.{column} is {actual[column]}, expected {dtype}")
    if problems:
        raise RawSchemaError("; ".join(problems))
