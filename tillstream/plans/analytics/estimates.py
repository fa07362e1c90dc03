"""Approximate aggregations with known error, for metrics that are expensive or impossible to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import month_start
from tillstream.functions.numbers import ratio
from tillstream.functions.sketches import distinct_estimate, distinct_sketch
from tillstream.operators.enrich import with_account, with_district
from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import HOT_KEY_MIN_ROWS, HotKeys, lookup_join
from tillstream.operators.sampling import bootstrap_means
from tillstream.schemas import DEBIT
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize
from tillstream.sources.warehouse import Target, open_target

_PERCENTS = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_MIN_BOOTSTRAP_ROWS = 30


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Roll up monthly HLL sketches into monthly, yearly and all-time active account estimates per region."""
    month = F.col("month_start")
    period_starts = {
        "month": month,
        "year": F.trunc(month, "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(level).alias("level"), day.alias("period_start"))
        for level, day in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("region_name", "level", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            distinct_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Write an HLL sketch of active accounts per region and month, and return the rolled-up estimates."""
    bank = BankDataset(spark, data_dir)
    account_months = (
        filter_not_null(bank.bookings, "account_id", "day")
        .groupBy("account_id", month_start("day").alias("month_start"))
        .count()
    )
    sketches = (
        with_district(
            with_account(account_months, bank.accounts, "left"), bank.districts
        )
        .groupBy("region_name", "month_start")
        .agg(
            F.sum("count").alias("row_count"),
            distinct_sketch("account_id").alias("accounts"),
        )
    )
    return estimate_active_accounts(
        open_target(spark, target).replace("active_account_sketches", sketches)
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Estimate each district's median, 90th and 99th percentile amount, with at most 0.05% rank error.

    The sketch needs individual amounts, so they cannot be pre-aggregated before the join. Accounts with
    at least `hot_key_min_rows` rows are hot keys: their rows are joined and sketched without being shuffled.
    """
    bank = BankDataset(spark, data_dir)
    fractions = [percent / 100 for percent in _PERCENTS]
    amounts = filter_not_null(bank.history, "amount").select(
        "account_id", F.col("amount").cast("double")
    )
    hot_keys = HotKeys(bank.history, ["account_id"], hot_key_min_rows)
    return (
        hot_keys.join(
            amounts, bank.accounts.select("account_id", "district_id"), "left"
        )
        .groupBy("district_id")
        .agg(
            F.lit(list(_PERCENTS)).alias("percent"),
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", fractions, _RANK_ACCURACY).alias("estimate"),
        )
        .select(
            "district_id", "amount_count", F.inline(F.arrays_zip("percent", "estimate"))
        )
        .select("district_id", "percent", "amount_count", "estimate")
    )


def approx_frequent_payees(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the payees that receive at least `min_share` of all payments.

    The first pass finds candidates with no false negatives (the frequent-items sketch of Karp,
    Shenker and Papadimitriou), and the second counts only those. The long tail of rare payees is
    never shuffled.
    """
    debits = BankDataset(spark, data_dir).history.filter(F.col("type") == DEBIT)
    payments = filter_not_null(debits, "bank", "account").withColumn(
        "payee", F.xxhash64("bank", "account")
    )
    # One sketch per core, each holding at most 2 / min_share hashes regardless of input size.
    candidates = (
        payments.coalesce(spark.sparkContext.defaultParallelism)
        .freqItems(["payee"], min_share / 2)
        .first()[0]
    )
    is_candidate = F.expr(
        f"payee IN ({', '.join(f'{payee:d}L' for payee in candidates) or 'NULL'})"
    )
    counts = payments.groupBy(
        F.when(is_candidate, F.struct("bank", "account")).alias("listed")
    ).count()
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_not_null(
            counts.withColumn("payment_total", F.sum("count").over(global_window)),
            "listed",
        )
        .filter(F.col("count") >= F.col("payment_total") * min_share)
        .select("listed.*", F.col("count").alias("estimated_count"), "payment_total")
    )


def bootstrap_mean_error(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return each operation's mean amount with its bootstrap standard error and 95% confidence interval.

    The standard error and interval are null for operations with fewer than 30 amounts.
    """
    amounts = filter_not_null(BankDataset(spark, data_dir).history, "amount")
    mean = ratio(F.sum("amount"), F.count("*"))
    means = amounts.groupBy("operation").agg(
        F.count("*").alias("amount_count"), mean.alias("mean_amount")
    )
    means = materialize(means, "means")
    frequencies = amounts.groupBy("operation", "amount").agg(
        F.count("*").alias("copies")
    )
    eligible_means = means.filter(F.col("amount_count") >= _MIN_BOOTSTRAP_ROWS)
    # Resample deviations from the mean instead of raw amounts to keep the sums small and precise.
    deviations = lookup_join(
        frequencies, eligible_means, ["operation"], match_nulls=True
    ).withColumn("value", F.col("amount").cast("double") - F.col("mean_amount"))
    errors = (
        bootstrap_means(deviations, ["operation"], resamples, seed)
        .groupBy("operation")
        .agg(
            F.stddev("mean").alias("std_error"),
            F.percentile("mean", [0.025, 0.975]).alias("bounds"),
        )
    )
    return lookup_join(means, errors, ["operation"], "left", match_nulls=True).select(
        *means.columns,
        "std_error",
        (F.col("mean_amount") + F.col("bounds")[0]).alias("ci_low"),
        (F.col("mean_amount") + F.col("bounds")[1]).alias("ci_high"),
    )
