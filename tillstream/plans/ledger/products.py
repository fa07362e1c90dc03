"""Loan and card reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.arrays import count_below
from tillstream.functions.dates import parse_compact_date, month_index
from tillstream.functions.numbers import null_safe_add, coalesce_zero, ratio, sum_where
from tillstream.operators.enrich import with_account, with_district
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import HotKeys, lookup_join
from tillstream.operators.ledger import filter_positive_debits
from tillstream.operators.ordered import id_blocks, with_preceding_aggregates
from tillstream.schemas import (
    BAD_LOAN_STATUSES,
    BOOKS_CLOSED,
    DEBIT,
    GOOD_LOAN_STATUSES,
    MONEY,
)
from tillstream.sources.bank import BankDataset


def get_due_instalments(loans: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return one row per monthly loan instalment due on or before `as_of`."""
    months_elapsed = month_index(F.lit(as_of)) - month_index("granted")
    return (
        filter_not_null(loans, "account_id")
        .withColumn("granted", parse_compact_date("date"))
        .filter(
            (F.col("duration") > 0) & (F.col("payments") > 0) & (months_elapsed > 0)
        )
        .withColumn(
            "instalment_no",
            F.explode(F.sequence(F.lit(1), F.least("duration", months_elapsed))),
        )
        .select(
            *("loan_id", "instalment_no", "account_id"),
            F.add_months("granted", "instalment_no").alias("due_day"),
            F.col("payments").alias("amount_due"),
        )
        .filter(F.col("due_day") <= as_of)
    )


def loan_arrears(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = BOOKS_CLOSED,
    crowded_loans: int = 1_000,
) -> DataFrame:
    """Build each loan's instalment schedule and allocate the account's repayments, oldest instalment first.

    An instalment is settled on the first day that cumulative repayments cover the cumulative amount due up to
    and including it. Accounts with at least `crowded_loans` loans are hot keys and are aggregated in blocks.
    """
    bank = BankDataset(spark, data_dir)
    hot_keys = HotKeys(bank.loans, ["account_id"], crowded_loans)
    instalments = with_preceding_aggregates(
        hot_keys.marked(get_due_instalments(bank.loans, as_of)),
        ["account_id", "crowded"],
        ["due_day", "loan_id"],
        [F.col("due_day"), *id_blocks("loan_id")] if hot_keys.count else [],
        {"due_before": (F.sum, F.col("amount_due"))},
        cut_where=F.col("crowded"),
    )
    # Each account's array has one entry per repayment day, so the date range bounds its size.
    repayments = (
        filter_positive_debits(bank.distinct_bookings)
        .filter((F.col("k_symbol") == "loan") & (F.col("day") <= as_of))
        .groupBy("account_id", "day")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "paid",
            F.sum("amount").over(Window.partitionBy("account_id").orderBy("day")),
        )
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "paid"))).alias("progress"),
            F.max("paid").alias("paid"),
        )
    )
    schedule = instalments.withColumn(
        "due", null_safe_add(F.col("due_before"), F.col("amount_due"))
    )
    unpaid = F.least(
        "amount_due", F.greatest(F.col("due") - coalesce_zero("paid"), F.lit(0))
    )
    return lookup_join(schedule, repayments, ["account_id"], "left").select(
        *("loan_id", "instalment_no", "account_id", "due_day", "amount_due"),
        F.get("progress", count_below("progress", "due", field="paid"))["day"].alias(
            "settled_on"
        ),
        unpaid.cast(MONEY).alias("unpaid"),
    )


def loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan volume and the bad rate among rated loans, by region and origination year."""
    bank = BankDataset(spark, data_dir)
    is_bad = F.col("status").isin(*BAD_LOAN_STATUSES)
    return (
        with_district(with_account(bank.loans, bank.accounts, "left"), bank.districts)
        .groupBy("region_name", F.year(parse_compact_date("date")).alias("grant_year"))
        .agg(
            F.count("*").alias("loan_count"),
            coalesce_zero(F.sum("amount")).alias("lent"),
            F.count_if(is_bad | F.col("status").isin(*GOOD_LOAN_STATUSES)).alias(
                "rated_count"
            ),
            F.count_if(is_bad).alias("bad_count"),
            sum_where(is_bad).alias("bad_amount"),
        )
        .withColumn("bad_rate", ratio(F.col("bad_count"), F.col("rated_count")))
    )


def card_issue_effect(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Compare an account's cash and card spending in the `days` days before and after each card is issued.

    The issue date counts as after. Issue dates are unioned into the account's daily totals, which are
    summed over sliding windows to avoid joining cards to individual transactions.
    """
    bank = BankDataset(spark, data_dir)
    issued_cards = bank.cards.select(
        "card_id", "disp_id", "type", parse_compact_date("issued").alias("day")
    )
    holders = filter_not_null(bank.dispositions, "account_id").select(
        "disp_id", "account_id"
    )
    cards = lookup_join(filter_not_null(issued_cards, "day"), holders, ["disp_id"])

    operations = {"cash": "withdrawal", "card": "card_payment"}
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("day"))
    windows = {
        "before": account_window.rangeBetween(-days, -1),
        "after": account_window.rangeBetween(0, days - 1),
    }
    rolling_sums = {
        f"{kind}_{period}": coalesce_zero(F.sum(kind).over(window))
        for kind in operations
        for period, window in windows.items()
    }
    debits = filter_not_null(bank.bookings, "account_id", "day").filter(
        (F.col("type") == DEBIT) & F.col("operation").isin(*operations.values())
    )
    issue_days = (
        union_by_name([debits, cards.select("account_id", "day", "card_id")])
        .groupBy("account_id", "day")
        .agg(
            F.count("card_id").alias("issues"),
            *[
                sum_where(F.col("operation") == operation).alias(kind)
                for kind, operation in operations.items()
            ],
        )
        .withColumns(rolling_sums)
        .filter("issues > 0")
    )
    return lookup_join(cards, issue_days, ["account_id", "day"]).select(
        "card_id",
        "account_id",
        F.col("type").alias("card_type"),
        F.col("day").alias("issued_on"),
        *rolling_sums,
    )
