"""Account version history (SCD Type 2) and point-in-time aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import HOUR, window_start
from tillstream.functions.numbers import total
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.operators.staged_files import get_latest_delivered_rows, parse_lines
from tillstream.schemas import ACCOUNTS
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize
from tillstream.sources.warehouse import Target, open_target


def build_account_versions(accounts: DataFrame, staged: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from each account's existing row and every staged record that changes it.

    `valid_from` is null for the existing row and `valid_to` for the current version. Records are first
    deduplicated by account and delivery time, which bounds the number of rows sorted per account.
    """
    updates = get_latest_delivered_rows(
        parse_lines(staged, [ACCOUNTS]).rows, ACCOUNTS, "delivered_at"
    )
    states = union_by_name(
        [accounts, updates.withColumnRenamed("delivered_at", "valid_from")]
    )
    attributes = [name for name in ACCOUNTS.columns if name != ACCOUNTS.key]
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    state = F.struct(*attributes)
    return (
        states.withColumn(
            "changed", ~state.eqNullSafe(F.lag(state).over(account_window))
        )
        .filter("changed")
        .select(
            "account_id",
            F.row_number().over(account_window).alias("version"),
            *attributes,
            "valid_from",
            F.lead("valid_from").over(account_window).alias("valid_to"),
        )
    )


def account_versions(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Write every version of each account with its validity period."""
    bank = BankDataset(spark, data_dir)
    versions = build_account_versions(bank.accounts, bank.deliveries(source))
    return open_target(spark, target).replace("account_versions", versions)


def district_totals_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic messages by the account's district as of the message timestamp.

    `moved_count` counts messages whose account is now in a different district. Accounts do not change
    between deliveries, so messages are pre-aggregated per account and interval between changes (also split
    at hour boundaries). Only those aggregates are sorted together with the account's versions.
    """
    bank = BankDataset(spark, data_dir)
    versions = materialize(
        build_account_versions(bank.accounts, bank.deliveries()), "versions"
    )
    change_times = versions.groupBy(window_start("valid_from", HOUR).alias("hour")).agg(
        F.collect_set("valid_from").alias("changes")
    )
    last_change = F.array_max(
        F.filter("changes", lambda change: change <= F.col("timestamp"))
    )
    messages = filter_not_null(bank.transactions, "account_id").withColumn(
        "hour", window_start("timestamp", HOUR)
    )
    totals = (
        lookup_join(messages, change_times, ["hour"], "left")
        .groupBy("account_id", F.coalesce(last_change, "hour").alias("valid_from"))
        .agg(F.count("*").alias("messages"), F.sum("amount").alias("amount"))
    )

    districts = versions.select(
        "account_id", "valid_from", F.struct("district_id").alias("home")
    )
    as_of_window = Window.partitionBy("account_id").orderBy(
        "valid_from", F.col("messages").asc_nulls_first()
    )
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    district = F.last("home", ignorenulls=True)
    enriched = union_by_name([districts, totals]).withColumns(
        {"then": district.over(as_of_window), "now": district.over(full_window)}
    )
    moved_count = F.when(F.col("then") != F.col("now"), F.col("messages")).otherwise(0)
    return (
        filter_not_null(enriched, "messages", "then")
        .groupBy("then.district_id")
        .agg(
            F.sum("messages").alias("message_count"),
            total("amount").alias("transaction_amount"),
            F.sum(moved_count).alias("moved_count"),
        )
    )
