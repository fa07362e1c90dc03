"""Transaction history analytics by client and account owner demographics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import coalesce_zero, ratio, total
from tillstream.functions.text import normalize_label
from tillstream.operators import enrich
from tillstream.operators.enrich import DEMOGRAPHICS
from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import lookup_join
from tillstream.operators.ledger import filter_positive_debits
from tillstream.operators.ordered import value_ranks
from tillstream.schemas import OWNER
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize
from tillstream.sources.warehouse import Target, open_target


def _aggregate_amounts(history: DataFrame, *keys: str) -> DataFrame:
    return history.groupBy(*keys).agg(
        F.count("amount").alias("amounts"), F.sum("amount").alias("amount")
    )


def _count_and_mean_aggregates(count_col: str, mean_col: str) -> list[Column]:
    """Build count and mean expressions that combine the partial aggregates from `_aggregate_amounts`."""
    return [
        F.sum("amounts").alias(count_col),
        ratio(F.sum("amount"), F.sum("amounts")).alias(mean_col),
    ]


def owner_age_gender(
    spark: SparkSession, data_dir: str, owner_type: str = OWNER
) -> DataFrame:
    """Compute the mean amount by age band and gender of account owners, rather than of district residents."""
    bank = BankDataset(spark, data_dir)
    owners = enrich.get_owners(bank.dispositions, bank.clients, owner_type)
    return (
        lookup_join(
            owners, _aggregate_amounts(bank.history, "account_id"), ["account_id"]
        )
        .groupBy(*DEMOGRAPHICS)
        .agg(*_count_and_mean_aggregates("amount_count", "avg_transactions"))
    )


def demographic_operation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume by the primary owner's age band and gender and by operation, with all subtotals.

    `rolled_up` is the grouping ID bitmask of aggregated dimensions: 4 = age band, 2 = gender, 1 = operation.
    """
    bank = BankDataset(spark, data_dir)
    group_cols = [*DEMOGRAPHICS, "operation"]
    amounts = _aggregate_amounts(
        filter_not_null(bank.history, "amount"), "account_id", "operation"
    )
    owner_amounts = lookup_join(
        amounts,
        enrich.get_primary_owners(bank.dispositions, bank.clients),
        ["account_id"],
    )
    cube = owner_amounts.cube(*group_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *_count_and_mean_aggregates("amount_count", "mean_amount"),
        total("amount").alias("total"),
        F.count_distinct("client_id").alias("owner_count"),
    )
    return cube.select(
        "rolled_up", *group_cols, "amount_count", "total", "mean_amount", "owner_count"
    )


def spending_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending by age band and purpose, normalizing case and surrounding spaces in the labels.

    Purposes are free text and may have high cardinality, so ranking avoids sorting a whole band in one task.
    """
    bank = BankDataset(spark, data_dir)
    amounts = _aggregate_amounts(
        filter_positive_debits(bank.history), "account_id", "k_symbol"
    )
    owner_amounts = lookup_join(
        amounts,
        enrich.get_primary_owners(bank.dispositions, bank.clients),
        ["account_id"],
    )
    purpose = F.coalesce(normalize_label("k_symbol"), F.lit("unspecified")).alias(
        "purpose"
    )
    purpose_totals = owner_amounts.groupBy("age_levels", purpose).agg(
        F.sum("amounts").alias("debit_count"), total("amount").alias("spent")
    )
    purpose_totals = materialize(
        purpose_totals.withColumn("standing", -F.col("spent")), "purposes"
    )
    band_totals = purpose_totals.groupBy("age_levels").agg(
        F.sum("spent").alias("band_spent")
    )
    ranks = value_ranks(purpose_totals, ["age_levels"], "standing")
    ranked = lookup_join(
        purpose_totals, ranks, ["age_levels", "standing"], match_nulls=True
    )
    return lookup_join(ranked, band_totals, ["age_levels"], match_nulls=True).select(
        "age_levels",
        "purpose",
        "debit_count",
        "spent",
        ratio(F.col("spent"), F.col("band_spent")).alias("share"),
        (F.col("smaller") + 1).cast("int").alias("spend_rank"),
    )


def client_vs_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's mean amount with the district mean assigned to them by the age and gender report."""
    bank = BankDataset(spark, data_dir)
    account_totals = _aggregate_amounts(
        filter_not_null(bank.history, "account_id", "amount"), "account_id"
    )
    district_stats = (
        enrich.with_account(account_totals, bank.accounts)
        .groupBy("district_id")
        .agg(*_count_and_mean_aggregates("district_count", "district_mean"))
    )
    client_stats = (
        lookup_join(
            enrich.owner_links(bank.dispositions), account_totals, ["account_id"]
        )
        .groupBy("client_id")
        .agg(*_count_and_mean_aggregates("own_count", "own_mean"))
    )
    clients = bank.clients.select("client_id", "district_id")
    return (
        lookup_join(clients, district_stats, ["district_id"], "left")
        .join(client_stats, "client_id", "left")
        .fillna(0, ["district_count", "own_count"])
        .withColumn("ratio", ratio(F.col("own_mean"), F.col("district_mean")))
    )


def client_overview(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Write one row per client with their district and region and their account, card, loan and activity totals.

    A shared account counts in full for each of its clients. Client-account links are deduplicated.
    """
    bank = BankDataset(spark, data_dir)
    activity = bank.bookings.groupBy("account_id").agg(
        F.count("trans_id").alias("ids"),
        F.sum("amount").alias("turnover"),
        F.max("day").alias("day"),
    )
    loan_totals = bank.loans.groupBy("account_id").agg(
        F.count("*").alias("loans"), F.sum("amount").alias("lent")
    )
    links = (
        filter_not_null(bank.dispositions, "client_id", "account_id")
        .select("client_id", "account_id")
        .distinct()
    )
    client_totals = (
        lookup_join(
            links,
            activity.join(loan_totals, "account_id", "full"),
            ["account_id"],
            "left",
        )
        .groupBy("client_id")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("loans").alias("loan_count"),
            F.sum("lent").alias("loan_amount"),
            F.sum("ids").alias("transaction_count"),
            F.sum("turnover").alias("transaction_amount"),
            F.max("day").alias("last_day"),
        )
    )
    card_counts = (
        bank.cards.groupBy("disp_id")
        .count()
        .join(bank.dispositions, "disp_id")
        .groupBy("client_id")
        .agg(F.sum("count").alias("card_count"))
    )
    overview = (
        enrich.with_district(bank.clients, bank.districts)
        .join(client_totals, "client_id", "left")
        .join(card_counts, "client_id", "left")
        .fillna(0, ["account_count", "card_count", "loan_count", "transaction_count"])
        .select(
            *(
                "client_id",
                "district_name",
                "region_name",
                "account_count",
                "card_count",
                "loan_count",
            ),
            coalesce_zero("loan_amount").alias("loan_amount"),
            "transaction_count",
            coalesce_zero("transaction_amount").alias("transaction_amount"),
            "last_day",
        )
    )
    return open_target(spark, target).replace("client_overview", overview)
