"""Streaming jobs that maintain per-account balances and activity sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import HOUR, MICROS_PER_SECOND, window_index
from tillstream.operators.frames import filter_not_null
from tillstream.schemas import MONEY_TOTAL
from tillstream.sources.keyed_table import SHARD_ROWS, KeyedTable, Partitioning
from tillstream.sources.warehouse import Target
from tillstream.streaming.feed import Feed, RunningJob

SESSION_GAP_SECONDS = 300


def start_current_balances(feed: Feed, shard_rows: int = SHARD_ROWS) -> RunningJob:
    """Maintain each account's latest balance, ordered by transaction date, then trans_id, then offset.

    A late-arriving transaction is counted but never overwrites a newer balance. Running values are held
    in Spark's state store. For each updated account, a batch rewrites one shard of up to `shard_rows` rows.
    """
    latest = F.max(F.struct("transaction_date", "trans_id", "msg_offset", "balance"))
    balances = (
        filter_not_null(
            feed.transactions(), "account_id", "transaction_date", "balance"
        )
        .groupBy("account_id")
        .agg(
            *[
                latest[name].alias(name)
                for name in ("transaction_date", "trans_id", "balance", "msg_offset")
            ],
            F.count("*").alias("message_count"),
        )
    )
    table = KeyedTable(
        feed.warehouse,
        "current_balances",
        balances.schema,
        ["account_id"],
        shard_rows=shard_rows,
    )
    return RunningJob(
        [feed.for_each_update(table.name, balances, table.upsert)], table.read
    )


def merge_sessions(
    sessions_df: DataFrame, gap_seconds: int, within: Column
) -> DataFrame:
    """Merge an account's partial sessions that are at most `gap_seconds` apart and share a `within` value.

    Rows that start in the same `gap_seconds` tumbling window always belong to one session. They are
    pre-aggregated before any shuffle, so each account sorts one row per window regardless of message volume.
    """
    aggregates = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("message_count").alias("message_count"),
        F.sum("transaction_amount").alias("transaction_amount"),
    ]
    account_window = Window.partitionBy("account_id", "within").orderBy("session_start")
    previous_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("session_start") - F.unix_micros(previous_end)
    return (
        sessions_df.groupBy(
            "account_id",
            within.alias("within"),
            window_index("session_start", gap_seconds),
        )
        .agg(*aggregates)
        .withColumn("after_pause", gap_micros > F.lit(gap_seconds * MICROS_PER_SECOND))
        .withColumn("session", F.count_if("after_pause").over(account_window))
        .groupBy("account_id", "within", "session")
        .agg(*aggregates)
        .drop("within", "session")
    )


def start_account_sessions(
    feed: Feed, gap_seconds: int = SESSION_GAP_SECONDS
) -> RunningJob:
    """Maintain each account's activity sessions. A late message may extend a session or merge two.

    The `hourly_sessions` table stores sessions split at hour boundaries, so a batch rewrites only the
    hours its messages fall in, even if a session spans weeks. Split sessions are merged on read.
    """
    events_df = filter_not_null(feed.transactions(), "account_id").select(
        "account_id",
        F.col("timestamp").alias("session_start"),
        F.col("timestamp").alias("session_end"),
        F.lit(1).cast("bigint").alias("message_count"),
        F.col("amount").cast(MONEY_TOTAL).alias("transaction_amount"),
    )
    by_hour = Partitioning.by_hour("session_start")
    table = KeyedTable(
        feed.warehouse,
        "hourly_sessions",
        events_df.schema,
        ["account_id", "session_start"],
        by_hour,
    )

    def sessionize_by_hour(df: DataFrame) -> DataFrame:
        return merge_sessions(df, gap_seconds, by_hour.value)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(sessionize_by_hour(batch_df), sessionize_by_hour, batch_id)

    def read_merged_sessions() -> DataFrame:
        start_sec, end_sec = (
            F.pmod(F.unix_seconds(name), F.lit(HOUR))
            for name in ("session_start", "session_end")
        )
        hourly_df = table.read()
        near_boundary = (start_sec <= gap_seconds) | (end_sec >= HOUR - gap_seconds)
        merged_df = merge_sessions(
            hourly_df.filter(near_boundary), gap_seconds, within=F.lit("all hours")
        )
        return hourly_df.filter(~near_boundary).union(merged_df.to(table.schema))

    return RunningJob(
        [feed.for_each_batch(table.name, events_df, process_batch)],
        read_merged_sessions,
    )


def stream_current_balances(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Return each account's latest balance, handling out-of-order transactions."""
    return start_current_balances(Feed.retained(spark, data_dir, target)).result()


def stream_account_sessions(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Sessionize each account's messages, starting a new session after a gap of more than five minutes."""
    return start_account_sessions(Feed.retained(spark, data_dir, target)).result()
