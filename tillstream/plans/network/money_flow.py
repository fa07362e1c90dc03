"""Graph analysis of internal transfers: PageRank, fund tracing and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import parse_compact_date
from tillstream.functions.numbers import ratio
from tillstream.operators.communities import find_communities
from tillstream.operators.frames import filter_not_null
from tillstream.operators.graphs import symmetrize_edges, relabel_edges
from tillstream.operators.joins import lookup_join
from tillstream.operators.page_rank import page_rank
from tillstream.operators.reachability import earliest_arrivals
from tillstream.operators.transfers import payments
from tillstream.schemas import BAD_LOAN_STATUSES
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize


def _build_transfer_edges(bank: BankDataset) -> DataFrame:
    return payments(bank.bookings).withColumnsRenamed(
        {"payer_id": "src", "payee_id": "dst"}
    )


def transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by PageRank weighted by transfer amount, and count their distinct payers and payees."""
    transfer_totals = (
        _build_transfer_edges(BankDataset(spark, data_dir))
        .groupBy("src", "dst")
        .agg(F.sum("amount").alias("weight"))
    )
    edges = materialize(transfer_totals, "transfers")
    in_degrees = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("payer_count")
    )
    out_degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("payee_count")
    )
    return (
        page_rank(edges, iterations, damping)
        .join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .fillna(0, ["payer_count", "payee_count"])
        .withColumnRenamed("node", "account_id")
    )


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts reachable from a bad loan via transfers in date order, with the earliest arrival date."""
    bank = BankDataset(spark, data_dir)
    bad_loans = bank.loans.filter(F.col("status").isin(*BAD_LOAN_STATUSES))
    loan_grants = bad_loans.select(
        F.col("account_id").alias("node"), parse_compact_date("date").alias("day")
    )
    source_nodes = filter_not_null(loan_grants, "node", "day")
    borrowers = source_nodes.select(
        "node", F.lit(True).alias("has_bad_loan")
    ).distinct()
    return (
        earliest_arrivals(
            source_nodes, filter_not_null(_build_transfer_edges(bank), "day")
        )
        .join(borrowers, "node", "left")
        .fillna(False)
        .withColumnsRenamed({"node": "account_id", "day": "reached_on"})
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly transfer money to one another.

    Returns one row per account: its `community_id` (the community's minimum account_id), the
    `community_size`, the account's `transfer_count` in either direction, and the `internal_share`
    of those transfers that stay within the community.
    """
    transfer_counts = (
        _build_transfer_edges(BankDataset(spark, data_dir))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(transfer_counts, "transfers")
    labels = materialize(find_communities(edges), "communities")
    communities = labels.groupBy("label").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    internal_count = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    account_stats = (
        relabel_edges(
            symmetrize_edges(edges).withColumn("account_id", F.col("src")), labels
        )
        .groupBy("account_id", F.col("src").alias("label"))
        .agg(
            F.sum("weight").alias("transfer_count"),
            ratio(internal_count, F.sum("weight")).alias("internal_share"),
        )
    )
    return lookup_join(account_stats, communities, ["label"]).select(
        "account_id",
        "community_id",
        "community_size",
        "transfer_count",
        "internal_share",
    )
