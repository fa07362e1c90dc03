"""Booking filters and aggregations shared by the account jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null
from tillstream.schemas import DEBIT


def filter_positive_debits(bookings: DataFrame) -> DataFrame:
    """Return the debits with a positive amount."""
    return bookings.filter((F.col("type") == DEBIT) & (F.col("amount") > 0))


def last_balance() -> Column:
    """Build an aggregate for the last non-null balance, ordered by day, trans_id (nulls first), then balance."""
    sort_key = F.when(
        F.col("balance").isNotNull(), F.struct("day", "trans_id", "balance")
    )
    return F.max(sort_key)["balance"]


def closing_balances(bookings: DataFrame) -> DataFrame:
    """Return each account's closing `balance` for every `day` with a recorded balance."""
    by_account_day = filter_not_null(bookings, "account_id", "balance", "day").groupBy(
        "account_id", "day"
    )
    return by_account_day.agg(last_balance().alias("balance"))
