"""Exact percentiles and percentile-based scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import total
from tillstream.operators.frames import filter_not_null
from tillstream.operators.ordered import exact_percentiles
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize

_QUINTILES = (20, 40, 60, 80)


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, 99th percentile, minimum and maximum of amounts by operation and year."""
    bookings = BankDataset(spark, data_dir).bookings.withColumn(
        "transaction_year", F.year("day")
    )
    percentiles = exact_percentiles(
        bookings, ["operation", "transaction_year"], "amount", (0, 25, 50, 75, 99, 100)
    )
    return percentiles.withColumnsRenamed(
        {"n": "amount_count", "p0": "min_amount", "p100": "max_amount"}
    )


def account_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account from 1 to 5 on recency, frequency and turnover (RFM) relative to all accounts.

    A score is one plus the number of exact quintile boundaries that the value exceeds, so
    ties get the same score and no global sort is needed.
    """
    accounts = (
        filter_not_null(BankDataset(spark, data_dir).bookings, "account_id", "day")
        .filter(F.col("amount") > 0)
        .groupBy("account_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("booking_count"),
            total("amount").alias("turnover"),
        )
    )
    accounts = materialize(accounts, "accounts")
    measures = {
        "recency_score": F.unix_date("last_day"),
        "frequency_score": F.col("booking_count"),
        "turnover_score": F.col("turnover"),
    }
    unpivoted = accounts.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    quintiles = exact_percentiles(unpivoted, ["measure"], "value", _QUINTILES)
    boundaries = {
        row["measure"]: [row[f"p{p}"] for p in _QUINTILES]
        for row in quintiles.collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name] > boundary).cast("int")
                for boundary in boundaries.get(name, [])
            ),
            F.lit(1),
        )

    return accounts.withColumns({name: compute_score(name) for name in measures})
