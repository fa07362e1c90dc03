"""Account statements and balance checks. Balances are used as recorded, never recomputed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import (
    parse_compact_date,
    month_start,
    month_starts_between,
)
from tillstream.functions.numbers import coalesce_zero, ratio, sum_where
from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import HOT_KEY_MIN_ROWS, HotKeys
from tillstream.operators.ledger import closing_balances, last_balance
from tillstream.operators.ordered import id_blocks, with_preceding_aggregates
from tillstream.schemas import BOOKS_CLOSED, CREDIT, DEBIT, MONEY_TOTAL
from tillstream.sources.bank import BankDataset
from tillstream.sources.warehouse import Target, open_target


def monthly_statements(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Write each account's monthly credits, debits, and opening and closing balances.

    Inactive months between an account's first and last transaction also get a statement.
    """
    monthly_totals = (
        filter_not_null(
            BankDataset(spark, data_dir).distinct_bookings, "account_id", "day"
        )
        .groupBy("account_id", month_start("day").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            sum_where(F.col("type") == CREDIT).alias("credits"),
            sum_where(F.col("type") == DEBIT).alias("debits"),
            last_balance().alias("balance"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    last_known_balance = F.last("balance", ignorenulls=True)
    spans = monthly_totals.withColumns(
        {
            "opening": last_known_balance.over(
                account_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "closing_balance": last_known_balance.over(account_window),
            "through": F.coalesce(
                F.date_sub(F.lead("month").over(account_window), 1), "month"
            ),
        }
    )
    has_activity = F.col("month_start") == F.col("month")
    statements = spans.withColumn(
        "month_start", F.explode(month_starts_between("month", "through"))
    ).select(
        "account_id",
        "month_start",
        F.when(has_activity, F.col("bookings")).otherwise(0).alias("booking_count"),
        *[
            coalesce_zero(F.when(has_activity, F.col(name))).alias(name)
            for name in ("credits", "debits")
        ],
        F.when(has_activity, F.col("opening"))
        .otherwise(F.col("closing_balance"))
        .alias("opening_balance"),
        "closing_balance",
    )
    return open_target(spark, target).replace("monthly_statements", statements)


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly time-weighted average and minimum balance, used for interest and fees.

    A closing balance applies until the next transaction date, or until month end for the last one.
    Each is weighted by its duration in days, which avoids generating rows for inactive days.
    """
    next_day = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    days = (
        F.date_diff(
            F.least("through", F.last_day("month_start")),
            F.greatest("day", "month_start"),
        )
        + 1
    )
    return (
        closing_balances(BankDataset(spark, data_dir).bookings)
        .withColumn("through", F.coalesce(F.date_sub(next_day, 1), F.last_day("day")))
        .withColumn("month_start", F.explode(month_starts_between("day", "through")))
        .groupBy("account_id", "month_start")
        .agg(
            F.sum(days).cast("int").alias("days_counted"),
            ratio(F.sum(F.col("balance") * days), F.sum(days)).alias("average_balance"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def balance_breaks(
    spark: SparkSession, data_dir: str, crowded_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Find transactions that do not reconcile with the previous balance, a sign of missing or altered rows.

    Accounts with at least `crowded_rows` transactions are hot keys and are split into blocks by day and trans_id.
    """
    bank = BankDataset(spark, data_dir)
    order_cols = ["day", "trans_id", "balance", "amount", "type"]
    valid_rows = filter_not_null(bank.bookings, "account_id", *order_cols).filter(
        F.col("type").isin(CREDIT, DEBIT)
    )
    hot_keys = HotKeys(bank.history, ["account_id"], crowded_rows)
    # The struct follows the sort order, so its max over preceding rows is the previous transaction.
    with_previous = with_preceding_aggregates(
        hot_keys.marked(valid_rows.select("account_id", *order_cols).distinct()),
        ["account_id", "crowded"],
        order_cols,
        [F.col("day"), *id_blocks("trans_id")] if hot_keys.count else [],
        {"previous": (F.max, F.struct("day", "trans_id", "balance"))},
        cut_where=F.col("crowded"),
    )
    signed_amount = F.when(F.col("type") == CREDIT, F.col("amount")).otherwise(
        -F.col("amount")
    )
    expected = F.col("previous.balance") + signed_amount
    return with_previous.filter(F.col("balance") != expected).select(
        "account_id",
        F.col("day").alias("transaction_date"),
        *("trans_id", "type", "amount", "balance"),
        expected.cast(MONEY_TOTAL).alias("expected_balance"),
        (F.col("balance") - expected).cast(MONEY_TOTAL).alias("gap"),
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous overdraft period per account, with its duration and lowest balance."""
    account_window = Window.partitionBy("account_id").orderBy("day")
    start_day = F.min("day")
    recovery_day = F.max_by("next_day", "day")
    return (
        closing_balances(BankDataset(spark, data_dir).bookings)
        .withColumns(
            {
                "next_day": F.lead("day").over(account_window),
                "episode": F.count_if(F.col("balance") >= 0).over(account_window),
            }
        )
        .filter(F.col("balance") < 0)
        .groupBy("account_id", "episode")
        .agg(
            start_day.alias("start_day"),
            recovery_day.alias("recovered_on"),
            F.date_diff(recovery_day, start_day).alias("days_overdrawn"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("episode")
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = BOOKS_CLOSED,
    max_idle_days: int = 180,
) -> DataFrame:
    """Return accounts inactive for more than `max_idle_days` or for an unknown time, with their last balance."""
    bank = BankDataset(spark, data_dir)
    activity = (
        bank.bookings.filter(F.col("day") <= as_of)
        .groupBy("account_id")
        .agg(F.max("day").alias("last_day"), last_balance().alias("last_balance"))
    )
    idle_days = F.date_diff(
        F.lit(as_of), F.coalesce("last_day", parse_compact_date("dt"))
    )
    return (
        bank.accounts.join(activity, "account_id", "left")
        .select(
            "account_id",
            "district_id",
            "last_day",
            idle_days.alias("idle_days"),
            "last_balance",
        )
        .filter(F.col("idle_days").isNull() | (F.col("idle_days") > max_idle_days))
    )
