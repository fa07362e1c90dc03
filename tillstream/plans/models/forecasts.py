"""Forecast each district's monthly transaction count.

The history is first aggregated to one row per district and month; all later steps use those aggregates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import month_index, month_start
from tillstream.operators.enrich import with_account
from tillstream.operators.frames import filter_not_null
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize


def _seasonal_factors(series: DataFrame) -> DataFrame:
    """Return the ratio of bank-wide volume to its centred 12-month moving average for each month of the year."""
    window = Window.orderBy("t")
    moving_avg = (
        F.sum("rows").over(window.rangeBetween(-6, 5))
        + F.sum("rows").over(window.rangeBetween(-5, 6))
    ) / 24
    return (
        series.groupBy("t", "season")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "level": moving_avg,
                "known": F.count("*").over(window.rangeBetween(-6, 6)),
            }
        )
        .filter("known = 13")
        .groupBy("season")
        .agg(((F.sum("rows") + 1) / (F.sum("level") + 1)).alias("factor"))
    )


def district_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2001, 7, 1),
    months: int = 6,
    half_life_months: float = 6.0,
) -> DataFrame:
    """Return forecast and actual transaction counts for `months` months, starting with the cutoff month.

    A district's forecast is its linear trend times the bank-wide seasonal factor. Both are fitted on all
    months before the cutoff month; the trend's weights decay exponentially with half-life `half_life_months`.
    """
    bank = BankDataset(spark, data_dir)
    first_month = F.lit(cutoff.replace(day=1))
    offset = (month_index("month") - month_index(first_month)).alias("t")
    account_months = (
        filter_not_null(bank.bookings, "day")
        .groupBy("account_id", month_start("day").alias("month"))
        .count()
    )
    enriched = filter_not_null(
        with_account(account_months, bank.accounts), "district_id"
    )
    counts = materialize(
        enriched.groupBy("district_id", offset).agg(F.sum("count").alias("rows")),
        "counts",
    )

    month_range = F.sequence(F.min("t"), F.lit(months - 1))
    series = (
        counts.filter("t < 0")
        .groupBy("district_id")
        .agg(month_range.alias("span"))
        .select("district_id", F.explode("span").alias("t"))
        .join(counts, ["district_id", "t"], "left")
        .fillna(0, ["rows"])
        .withColumn("season", F.pmod("t", F.lit(12)))
    )
    # Safe to broadcast: at most 12 rows.
    factors = F.broadcast(_seasonal_factors(series.filter("t < 0")))
    with_factors = series.join(factors, "season", "left").fillna(1.0, ["factor"])

    t = F.col("t")
    district_window = Window.partitionBy("district_id")
    weight = F.when(t < 0, F.pow(F.lit(2.0), t / half_life_months))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(district_window) / F.sum(weight).over(
            district_window
        )

    adjusted = F.col("rows") / F.col("factor")
    variance = weighted_mean(t * t) - weighted_mean(t) ** 2
    slope = F.when(
        variance > 1e-9,
        (weighted_mean(t * adjusted) - weighted_mean(t) * weighted_mean(adjusted))
        / variance,
    ).otherwise(0.0)
    trend = weighted_mean(adjusted) + slope * (t - weighted_mean(t))
    return (
        with_factors.withColumn(
            "forecast", F.greatest(trend * F.col("factor"), F.lit(0.0))
        )
        .filter("t >= 0")
        .select(
            "district_id",
            F.add_months(first_month, t).alias("month_start"),
            F.col("rows").alias("actual_count"),
            "forecast",
        )
    )
