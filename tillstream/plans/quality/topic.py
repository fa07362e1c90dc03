"""Audits of the retained topic: reconciliation, schema drift and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    window_start,
    utc_date,
)
from tillstream.operators import messages
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import id_blocks, with_preceding_aggregates
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize

_LATENESS_SECONDS = {
    "over_10_seconds": 10,
    "over_10_minutes": 10 * MINUTE,
    "over_1_hour": HOUR,
}


def reconcile_topic_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the history by trans_id.

    An id is `unpublished` if it has no message and `unknown` if it has no history row. It is `matched`
    if each of its messages matches one of its history rows on account, day and amount, else `differs`.
    """
    bank = BankDataset(spark, data_dir)
    match_columns = ["trans_id", "account_id", "day", "amount"]
    published = bank.transactions.withColumnRenamed("transaction_date", "day")
    combined = union_by_name(
        [
            bank.bookings.select(*match_columns),
            published.select(*match_columns, F.lit(True).alias("sent")),
        ]
    )
    variant_counts = (
        filter_not_null(combined, "trans_id")
        .groupBy(*match_columns)
        .agg(
            F.count_if(F.col("sent").isNull()).alias("booked"),
            F.count("sent").alias("sent"),
        )
    )
    history_count = F.sum("booked")
    message_count = F.sum("sent")
    status = (
        F.when(message_count == 0, "unpublished")
        .when(history_count == 0, "unknown")
        .when(F.min("booked") > 0, "matched")
        .otherwise("differs")
    )
    return variant_counts.groupBy("trans_id").agg(
        history_count.alias("history_rows"),
        message_count.alias("message_count"),
        status.alias("status"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per top-level JSON field and UTC day to detect new and renamed fields."""
    accepted_messages = messages.parse_messages(
        BankDataset(spark, data_dir).topic.read()
    ).filter(F.col("reason").isNull())
    # Most messages have the same fields, so pre-aggregate by field list before exploding it.
    schema_counts = accepted_messages.groupBy(
        utc_date("timestamp").alias("sent_on"),
        F.array_distinct("field_names").alias("names"),
    ).agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    schema_counts = materialize(schema_counts, "layouts")
    daily_totals = schema_counts.groupBy("sent_on").agg(F.sum("messages").alias("sent"))
    field_counts = (
        schema_counts.withColumn("field_name", F.explode("names"))
        .groupBy("sent_on", "field_name")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_offset").alias("first_offset"),
        )
    )
    return lookup_join(field_counts, daily_totals, ["sent_on"]).select(
        "sent_on",
        "field_name",
        "message_count",
        (F.col("sent") - F.col("message_count")).alias("absent_count"),
        "first_offset",
        F.col("field_name").isin(*messages.FIELDS).alias("is_declared"),
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lateness per UTC hour of send time, relative to the maximum timestamp at earlier offsets."""
    message_times = BankDataset(spark, data_dir).messages.select(
        "msg_offset", "timestamp"
    )
    sent_micros = F.unix_micros("timestamp")
    with_running_max = with_preceding_aggregates(
        message_times,
        [],
        ["msg_offset"],
        id_blocks("msg_offset"),
        {"newest": (F.max, sent_micros)},
    )
    lateness = F.greatest(F.col("newest") - sent_micros, F.lit(0))
    return with_running_max.groupBy(
        window_start("timestamp", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("message_count"),
        *[
            F.count_if(lateness > seconds * MICROS_PER_SECOND).alias(name)
            for name, seconds in _LATENESS_SECONDS.items()
        ],
        F.max(lateness).alias("max_lateness_micros"),
    )
