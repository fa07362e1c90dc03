"""Detect recurring payments, outliers, duplicate charges and unmatched transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import month_index, month_start
from tillstream.functions.numbers import ratio
from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import lookup_join
from tillstream.operators.ledger import filter_positive_debits
from tillstream.operators.transfers import TRANSFER_KEY_COLUMNS, transfer_legs
from tillstream.schemas import CREDIT, DEBIT, MONEY_TOTAL
from tillstream.sources.bank import BankDataset


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find standing orders: runs of consecutive months in which an account pays the same payee the same amount."""
    series_keys = ["account_id", "bank", "account", "amount"]
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    island_id = month_index("month") - F.row_number().over(
        Window.partitionBy(*series_keys).orderBy("month")
    )
    return (
        filter_not_null(
            filter_positive_debits(BankDataset(spark, data_dir).distinct_bookings),
            *series_keys,
            "day",
        )
        .groupBy(*series_keys, month_start("day").alias("month"))
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.count("*").alias("payments"),
        )
        .withColumn("run", island_id)
        .groupBy(*series_keys, "run")
        .agg(
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("payments").alias("payment_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )


def unusual_debits(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 90,
    min_baseline: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find debits exceeding `factor` times the account's mean debit over the preceding `baseline_days` days."""
    daily_keys = ["account_id", "day"]
    debits = filter_not_null(
        filter_positive_debits(BankDataset(spark, data_dir).distinct_bookings),
        *daily_keys,
    )
    lookback = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )

    def is_outlier(amount_col: str) -> Column:
        return (
            F.col(amount_col) * F.col("baseline_count") > F.col("baseline_sum") * factor
        )

    outlier_days = (
        debits.groupBy(*daily_keys)
        .agg(
            F.count("*").alias("debits"),
            F.sum("amount").alias("spent"),
            F.max("amount").alias("largest"),
        )
        .withColumns(
            {
                "baseline_count": F.sum("debits").over(lookback),
                "baseline_sum": F.sum("spent").over(lookback),
            }
        )
        .filter((F.col("baseline_count") >= min_baseline) & is_outlier("largest"))
    )
    outliers = lookup_join(debits, outlier_days, daily_keys).filter(
        is_outlier("amount")
    )
    return outliers.select(
        "trans_id",
        "account_id",
        F.col("day").alias("transaction_date"),
        "amount",
        "baseline_count",
        ratio(F.col("baseline_sum"), F.col("baseline_count")).alias("baseline_mean"),
    )


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matching debits posted on the same day with different transaction IDs."""
    debits = filter_not_null(
        filter_positive_debits(BankDataset(spark, data_dir).bookings),
        "trans_id",
        "account_id",
        "day",
    )
    return (
        debits.withColumnRenamed("day", "transaction_date")
        .groupBy(
            "account_id", "transaction_date", "operation", "amount", "bank", "account"
        )
        .agg(
            F.count_distinct("trans_id").alias("booking_count"),
            F.min("trans_id").alias("first_trans_id"),
            F.max("trans_id").alias("last_trans_id"),
        )
        .filter("booking_count > 1")
        .withColumn(
            "excess_amount",
            (F.col("amount") * (F.col("booking_count") - 1)).cast(MONEY_TOTAL),
        )
    )


def match_internal_transfers(
    spark: SparkSession, data_dir: str, max_delay_days: int = 3
) -> DataFrame:
    """Return each internal debit with the date of the earliest matching credit to its payee, if any.

    Credits are exploded to one row per possible send date and aggregated, so each debit needs a single
    equi-join lookup and never fans out to all credits with the same transfer key.
    """
    bank = BankDataset(spark, data_dir)
    debits = filter_not_null(transfer_legs(bank.distinct_bookings), "day").filter(
        F.col("type") == DEBIT
    )
    credits = (
        filter_not_null(transfer_legs(bank.bookings), "day")
        .filter(F.col("type") == CREDIT)
        .withColumn("delay", F.explode(F.lit(list(range(max_delay_days + 1)))))
        .groupBy(*TRANSFER_KEY_COLUMNS, F.date_sub("day", "delay").alias("sent_on"))
        .agg(F.min("day").alias("credited_on"), F.min("delay").alias("delay_days"))
    )
    sent_transfers = debits.select(
        "trans_id", *TRANSFER_KEY_COLUMNS, F.col("day").alias("sent_on")
    )
    return lookup_join(
        sent_transfers, credits, [*TRANSFER_KEY_COLUMNS, "sent_on"], "left"
    )
