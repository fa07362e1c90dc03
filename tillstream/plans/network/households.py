"""Group clients into households based on shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients who share accounts, directly or transitively, under their minimum client_id.

    Each client is linked only to the account's minimum client_id, so the edge count is linear
    rather than quadratic in the number of clients per account.
    """
    bank = BankDataset(spark, data_dir)
    clients = bank.clients.select("client_id")
    account_clients = lookup_join(
        filter_not_null(bank.dispositions, "account_id"),
        clients,
        ["client_id"],
        "left_semi",
    )
    min_client_ids = account_clients.groupBy("account_id").agg(
        F.min("client_id").alias("dst")
    )
    edges = lookup_join(account_clients, min_client_ids, ["account_id"]).select(
        F.col("client_id").alias("src"), "dst"
    )

    account_counts = min_client_ids.groupBy(F.col("dst").alias("client_id")).agg(
        F.count("*").alias("accounts")
    )
    members = (
        clients.join(
            connected_components(edges).withColumnRenamed("node", "client_id"),
            "client_id",
            "left",
        )
        .join(account_counts, "client_id", "left")
        .select(
            "client_id", F.coalesce("label", "client_id").alias("label"), "accounts"
        )
    )
    members = materialize(members.fillna(0, ["accounts"]), "members")
    households = members.groupBy("label").agg(
        F.min("client_id").alias("household_id"),
        F.count("*").alias("client_count"),
        F.sum("accounts").alias("account_count"),
    )
    return lookup_join(members, households, ["label"]).drop("label", "accounts")
