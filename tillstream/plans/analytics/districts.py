"""Transaction history analytics by district. Each job pre-aggregates by account to avoid join skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import coalesce_zero, ratio, total, sum_where
from tillstream.operators.enrich import with_account, with_district
from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import lookup_join
from tillstream.operators.ledger import filter_positive_debits
from tillstream.schemas import OPERATIONS
from tillstream.sources.bank import BankDataset


def region_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly volume by district, with region and year subtotals and a grand total.

    Rows with an unknown year, region or district are kept in a null group at that `level`.
    """
    bank = BankDataset(spark, data_dir)
    account_years = bank.bookings.groupBy(
        "account_id", F.year("day").alias("transaction_year")
    ).agg(F.count("trans_id").alias("ids"), F.sum("amount").alias("amount"))
    enriched = with_district(
        with_account(account_years, bank.accounts, "left"), bank.districts
    )
    group_cols = ["transaction_year", "region_name", "district_id"]
    level = (
        F.when(F.grouping("transaction_year") == 1, "total")
        .when(F.grouping("region_name") == 1, "year")
        .when(F.grouping("district_id") == 1, "region")
        .otherwise("district")
    )
    rollup = enriched.rollup(*group_cols).agg(
        level.alias("level"),
        F.sum("ids").alias("transaction_count"),
        F.count_distinct("account_id").alias("account_count"),
        total("amount").alias("transaction_amount"),
    )
    return rollup.select(
        "level", *group_cols, "transaction_count", "account_count", "transaction_amount"
    )


def district_operation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each district's totals into one column per operation, filling missing totals with 0."""
    bank = BankDataset(spark, data_dir)
    operation = F.col("operation")
    conditions = {name: operation == name for name in OPERATIONS}
    conditions |= {
        "no_operation": operation.isNull(),
        "other_operation": ~operation.isin(*OPERATIONS),
    }
    conditions["total"] = F.lit(True)
    account_totals = bank.history.groupBy("account_id", "operation").agg(
        F.sum("amount").alias("amount")
    )
    district_totals = (
        with_account(account_totals, bank.accounts)
        .groupBy("district_id")
        .agg(
            *[
                sum_where(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return bank.districts.join(district_totals, "district_id", "left").select(
        "district_id",
        "district_name",
        *[coalesce_zero(name).alias(name) for name in conditions],
    )


def top_accounts_per_district(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the top `size` accounts by spending per district and year, with their share of the total.

    Spark keeps only each task's top rows before the final ranking, so a large district is never
    sorted in a single task.
    """
    bank = BankDataset(spark, data_dir)
    keys = ["district_id", "transaction_year"]
    account_years = (
        filter_not_null(filter_positive_debits(bank.bookings), "day")
        .groupBy("account_id", F.year("day").alias("transaction_year"))
        .agg(total("amount").alias("spent"))
    )
    enriched = filter_not_null(with_account(account_years, bank.accounts), *keys)
    district_totals = enriched.groupBy(*keys).agg(
        F.sum("spent").alias("district_spent")
    )
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("spent"), "account_id")
    )
    top_accounts = enriched.withColumn("position", position).filter(
        F.col("position") <= size
    )
    share = ratio(F.col("spent"), F.col("district_spent")).alias("share")
    return lookup_join(top_accounts, district_totals, keys).select(
        *keys, "position", "account_id", "spent", share
    )
