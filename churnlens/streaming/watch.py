"""Streams that watch accounts: who fell silent, and which errors led to a support ticket.

Both keep per-account state in tables of which a micro-batch rewrites only the touched parts. As
with the other streaming jobs, each call takes in what has landed since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import AS_OF_DEFAULT
from churnlens.functions import parse_date, parse_timestamp_ntz
from churnlens.operators.intervals import merged_intervals, silence_alerts
from churnlens.operators.rollups import subscription_accounts
from churnlens.streaming.parts import read_parts, update_parts
from churnlens.streaming.sources import read_raw_stream, run_to_completion

SILENCE_DAYS = 30
#: Days on which a ticket still counts for an error, that of the error included.
TICKET_REACH = 7


def _run(stream: DataFrame, checkpoint: str, each) -> None:
    query = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(each).start()
    run_to_completion(query)


def silent_account_alerts(spark: SparkSession, source: str, subscriptions: DataFrame, out: str, checkpoint: str,
                          file_glob: str | None = None, silence: int = SILENCE_DAYS,
                          as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Alert for every account that has gone ``silence`` days without usage, up to ``as_of``.

    The state holds each account's stretches of use: days of usage at most ``silence`` days
    apart. A late row can lengthen a stretch or join two, which moves or withdraws an alert; the
    order of arrival and repeated rows change nothing. An alert falls due by the calendar, so it
    is raised although the account itself sends nothing. Call again with a later ``as_of`` to
    raise those that have fallen due since, also if no usage arrived. ``silence`` must stay the same for a state.
    """
    links = subscription_accounts(subscriptions)
    kind = links.schema["account_id"].dataType.simpleString()
    usage = read_raw_stream(spark, source, "feature_usage", file_glob, id_type=links.schema["subscription_id"].dataType)
    merge = lambda rows: merged_intervals(rows, "account_id", "first_day", "last_day", silence)

    def keep(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("subscription_id", parse_date("usage_date").alias("first_day")).where("first_day IS NOT NULL").distinct()
        used = days.join(links, "subscription_id").select("account_id", "first_day", F.col("first_day").alias("last_day"))
        update_parts(merge(used), batch_id, out, ["account_id"], merge)

    _run(usage, checkpoint, keep)
    stretches = read_parts(spark, out, f"account_id {kind}, first_day date, last_day date")
    return silence_alerts(stretches, silence, as_of)


def errors_then_tickets(spark: SparkSession, usage_source: str, ticket_source: str, subscriptions: DataFrame, out: str,
                        checkpoint: str, file_glob: str | None = None, reach: int = TICKET_REACH) -> DataFrame:
    """For each account and day with product errors: the errors, and the tickets of that and the following days.

    Each stream is reduced to totals per account and day before it is kept, a ticket being counted on every
    day in whose reach it lies. So the streams are joined by equal days, no row waits for a partner, and
    rows of either count however late they are. Ids of tickets stay in the state store, since copies may come at any time.
    """
    links = subscription_accounts(subscriptions)
    id_type = links.schema["subscription_id"].dataType
    key, kind = ["account_id", "error_date"], links.schema["account_id"].dataType.simpleString()
    usage = read_raw_stream(spark, usage_source, "feature_usage", file_glob, id_type=id_type)
    tickets = read_raw_stream(spark, ticket_source, "support_tickets", file_glob, id_type=id_type)

    add_errors = lambda rows: rows.groupBy(*key).agg(F.sum("errors").alias("errors"))
    add_tickets = lambda rows: rows.groupBy(*key).agg(
        F.sum("tickets").alias("tickets"), F.min("first_ticket_at").alias("first_ticket_at")
    )

    def keep_errors(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select("subscription_id", parse_date("usage_date").alias("error_date"), "error_count")
        daily = dated.where("error_count > 0 AND error_date IS NOT NULL").groupBy("subscription_id", "error_date").agg(
            F.sum("error_count").alias("errors")
        )
        update_parts(add_errors(daily.join(links, "subscription_id")), batch_id, f"{out}/errors", ["account_id"], add_errors)

    first_seen = (
        tickets.select("ticket_id", "account_id", parse_timestamp_ntz("submitted_at").alias("first_ticket_at"))
        .where("account_id IS NOT NULL AND first_ticket_at IS NOT NULL").dropDuplicates(["ticket_id"])
    )

    def keep_tickets(batch: DataFrame, batch_id: int) -> None:
        day = F.col("first_ticket_at").cast("date")
        daily = batch.groupBy("account_id", day.alias("day")).agg(
            F.count("*").alias("tickets"), F.min("first_ticket_at").alias("first_ticket_at")
        )
        days = daily.withColumn("error_date", F.explode(F.sequence(F.date_sub("day", reach - 1), "day"))).drop("day")
        update_parts(add_tickets(days), batch_id, f"{out}/tickets", ["account_id"], add_tickets)

    _run(usage, f"{checkpoint}/errors", keep_errors)
    _run(first_seen, f"{checkpoint}/tickets", keep_tickets)
    errors = read_parts(spark, f"{out}/errors", f"account_id {kind}, error_date date, errors bigint")
    followed = read_parts(
        spark, f"{out}/tickets", f"account_id {kind}, error_date date, tickets bigint, first_ticket_at timestamp_ntz"
    )
    return errors.join(followed, key, "left").fillna(0, ["tickets"]).select(*key, "errors", "tickets", "first_ticket_at")
