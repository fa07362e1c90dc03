"""Monitor the feed for outages, high debit velocity and anomalous amounts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import MINUTE, window_start
from tillstream.functions.numbers import coalesce_zero
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.schemas import ACCOUNTS, DEBIT, MONEY_TOTAL
from tillstream.sources.bank import BankDataset, Store
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.sources.warehouse import Target
from tillstream.streaming.feed import Feed, RunningJob

_TRAFFIC_SCHEMA = (
    "window_start timestamp, message_count bigint, byte_count bigint, rejected_count bigint, "
    f"unknown_account_count bigint, transaction_amount {MONEY_TOTAL}"
)
_PROFILE_TABLE = "amount_profiles"


def start_traffic_windows(feed: Feed, dimensions: Store) -> RunningJob:
    """Track volume, bytes, rejected messages and unknown accounts in one-minute event-time windows."""
    by_day = Partitioning.by_day("window_start")
    table = KeyedTable(
        feed.warehouse, "traffic_windows", _TRAFFIC_SCHEMA, ["window_start"], by_day
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        account_metrics_df = batch_df.groupBy("window_start", "account_id").agg(
            F.count("*").alias("message_count"),
            F.sum("bytes").alias("byte_count"),
            F.count("reason").alias("rejected_count"),
            coalesce_zero(F.sum("amount")).alias("transaction_amount"),
        )
        accounts_df = dimensions.read(ACCOUNTS).select(
            "account_id", F.lit(True).alias("known")
        )
        unknown_count = F.when(F.col("known"), 0).otherwise(
            F.col("message_count") - F.col("rejected_count")
        )
        joined_df = lookup_join(account_metrics_df, accounts_df, ["account_id"], "left")
        table.add_once(
            joined_df.withColumn("unknown_account_count", unknown_count), batch_id
        )

    messages_df = feed.decoded().select(
        window_start("timestamp", MINUTE).alias("window_start"),
        F.coalesce(F.length("value"), F.lit(0)).alias("bytes"),
        "reason",
        "account_id",
        "amount",
    )
    return RunningJob(
        [feed.for_each_batch(table.name, messages_df, process_batch)], table.read
    )


def start_debit_velocity(
    feed: Feed, min_debits: int = 5, window_minutes: int = 10, slide_minutes: int = 5
) -> RunningJob:
    """Upsert an alert for each account and sliding window with at least `min_debits` distinct debits.

    A redelivered debit must not be counted twice, but it may carry a larger amount. IDs are therefore
    deduplicated for the count, while every amount feeds the maximum, which duplicates cannot affect.
    Each ID is a separate state row, which spreads a hot account across all partitions.
    """
    # Messages in the same time bucket share the same windows, so redeliveries become exact duplicates.
    time_bucket = window_start(
        "timestamp", math.gcd(window_minutes, slide_minutes) * MINUTE
    ).alias("slot")
    debits_df = filter_not_null(feed.transactions(), "account_id", "trans_id").filter(
        F.col("type") == DEBIT
    )
    dedup_query, deduped_df = feed.thin_out(
        "distinct_debits",
        debits_df.select("account_id", time_bucket, "trans_id", "amount"),
    )
    keys = ["account_id", "window_start"]
    by_hour = Partitioning.by_hour("window_start")
    window = F.window("slot", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    windowed_df = deduped_df.withColumn("window_start", window["start"])
    alerts_df = (
        union_by_name(
            [
                windowed_df.select(*keys, "trans_id").dropDuplicates(),
                windowed_df.select(*keys, "amount"),
            ]
        )
        .groupBy(*keys)
        .agg(
            F.count("trans_id").alias("debit_count"),
            F.max("amount").alias("largest_amount"),
        )
        .filter(F.col("debit_count") >= min_debits)
    )
    table = KeyedTable(feed.warehouse, "debit_alerts", alerts_df.schema, keys, by_hour)
    # State is stored outside the table's checkpoint directory, as it can be rebuilt from the distinct debits.
    feed.claim(table.name)
    alert_query = feed.for_each_update(
        "debit_windows", alerts_df, table.upsert, count_state=False
    )
    return RunningJob([dedup_query, alert_query], table.read)


def fit_amount_profiles(history_df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute the mean and standard deviation of ln(amount) per (account, operation) and per operation.

    Operation-level profiles have a null account_id. A profile needs at least `min_rows` rows and two distinct amounts.
    """
    is_operation_level = F.grouping("account_id") == 1
    has_enough_data = (F.count("*") >= min_rows) & (F.min("amount") < F.max("amount"))
    return (
        history_df.filter(F.col("amount") > 0)
        .withColumn("size", F.log("amount"))
        .groupingSets(
            [["operation", "account_id"], ["operation"]], "operation", "account_id"
        )
        .agg(
            F.avg("size").alias("mean"),
            F.stddev_pop("size").alias("spread"),
            (
                has_enough_data & (is_operation_level | F.col("account_id").isNotNull())
            ).alias("usable"),
        )
        .filter("usable")
        .drop("usable")
    )


def score_amounts(transactions_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute the log-scale z-score of each positive amount against its most specific profile."""
    stats = F.struct("mean", "spread")
    account_stats_df = filter_not_null(profiles_df, "account_id").select(
        "account_id", "operation", stats.alias("own")
    )
    operation_stats_df = profiles_df.filter(F.col("account_id").isNull()).select(
        "operation", stats.alias("pooled")
    )
    df = transactions_df.filter(F.col("amount") > 0)
    df = lookup_join(
        df, account_stats_df, ["account_id", "operation"], "left", match_nulls=True
    )
    df = lookup_join(df, operation_stats_df, ["operation"], "left", match_nulls=True)
    profile_level = F.when(F.col("own").isNotNull(), "account").when(
        F.col("pooled").isNotNull(), "operation"
    )
    profile = F.coalesce("own", "pooled")
    return df.select(
        "msg_offset",
        "account_id",
        "amount",
        profile_level.otherwise("none").alias("profile"),
        F.try_divide(F.log("amount") - profile["mean"], profile["spread"]).alias(
            "score"
        ),
    )


def start_anomaly_scores(feed: Feed, history_df: DataFrame) -> RunningJob:
    """Score transactions against profiles that are fitted and saved on the first run."""
    warehouse = feed.warehouse
    if not warehouse.has(_PROFILE_TABLE):
        warehouse.rewrite(_PROFILE_TABLE, fit_amount_profiles(history_df))
    return feed.append_to(
        "anomaly_scores",
        score_amounts(feed.transactions(), warehouse.table(_PROFILE_TABLE)),
    )


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Compute per-minute traffic metrics for the feed."""
    return start_traffic_windows(
        Feed.retained(spark, data_dir, target), BankDataset(spark, data_dir)
    ).result()


def stream_debit_velocity(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Alert when an account is debited five or more times within ten minutes."""
    return start_debit_velocity(Feed.retained(spark, data_dir, target)).result()


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Fit amount profiles on each account's history and score streamed transactions against them."""
    return start_anomaly_scores(
        Feed.retained(spark, data_dir, target), BankDataset(spark, data_dir).history
    ).result()
