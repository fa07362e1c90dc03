"""Monthly trends in the transaction history.

Compact dates span 1,200 months, so a window over monthly totals stays small regardless of input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import (
    parse_compact_date,
    month_index,
    month_start,
    month_starts_between,
)
from tillstream.functions.numbers import coalesce_zero, ratio, sum_where
from tillstream.operators.frames import filter_not_null
from tillstream.schemas import CREDIT, DEBIT, MONEY_TOTAL, OWN_BANK
from tillstream.sources.bank import BankDataset


def calendar_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's volume, year-to-date total, and month-over-month and year-over-year ratios."""
    sums = [F.sum("ids").alias("ids"), F.sum("amount").alias("amount")]
    # Pre-aggregate by the date string so that each date is parsed once instead of once per row.
    by_date = (
        BankDataset(spark, data_dir)
        .history.groupBy("date")
        .agg(F.count("trans_id").alias("ids"), sums[1])
    )
    months = filter_not_null(
        by_date.groupBy(month_start(parse_compact_date("date")).alias("month")).agg(
            *sums
        ),
        "month",
    )

    next_month = F.lead("month").over(Window.orderBy("month"))
    has_activity = F.col("month_start") == F.col("month")
    series = (
        months.withColumn("through", F.coalesce(F.date_sub(next_month, 1), "month"))
        .withColumn("month_start", F.explode(month_starts_between("month", "through")))
        .select(
            "month_start",
            F.when(has_activity, F.col("ids")).otherwise(0).alias("transaction_count"),
            coalesce_zero(F.when(has_activity, F.col("amount"))).alias(
                "transaction_amount"
            ),
        )
    )
    amount = F.col("transaction_amount")
    month_window = Window.orderBy("month_start")
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    return series.withColumns(
        {
            "year_to_date": F.sum(amount).over(ytd_window).cast(MONEY_TOTAL),
            "month_ratio": ratio(amount, F.lag(amount, 1).over(month_window)),
            "year_ratio": ratio(amount, F.lag(amount, 12).over(month_window)),
        }
    )


def interbank_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly amounts received and sent per counterparty bank, with the running net position.

    Bank codes are trimmed and uppercased, and exact duplicate rows are counted once.
    """
    bank_code = F.upper(F.trim("bank"))
    trans_type = F.col("type")
    flows = (
        filter_not_null(
            BankDataset(spark, data_dir).distinct_bookings, "bank", "amount", "day"
        )
        .filter(trans_type.isin(CREDIT, DEBIT) & ~bank_code.isin("", OWN_BANK))
        .groupBy(bank_code.alias("bank_code"), month_start("day").alias("month_start"))
        .agg(
            F.count("*").alias("transfer_count"),
            sum_where(trans_type == CREDIT).alias("received"),
            sum_where(trans_type == DEBIT).alias("sent"),
        )
        .withColumn("net", (F.col("received") - F.col("sent")).cast(MONEY_TOTAL))
    )
    running_window = Window.partitionBy("bank_code").orderBy("month_start")
    return flows.withColumn(
        "running_net", F.sum("net").over(running_window).cast(MONEY_TOTAL)
    )


def account_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: active accounts by opening month and number of months since opening."""
    bank = BankDataset(spark, data_dir)
    opening_months = bank.accounts.select(
        "account_id", month_start(parse_compact_date("dt")).alias("cohort_month")
    )
    cohorts = filter_not_null(opening_months, "cohort_month")
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = bank.bookings.select(
        "account_id", month_start("day").alias("month")
    ).distinct()
    return (
        active_months.join(cohorts, "account_id")
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort_month")
        .withColumn(
            "active_share", ratio(F.col("active_accounts"), F.col("cohort_size"))
        )
    )
