"""Joins that enrich transactions with account, district and client attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import lookup_join
from tillstream.schemas import OWNER

DEMOGRAPHICS = ("age_levels", "gender")


def with_account(
    transactions: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the account's `district_id` and `frequency`. Unmatched transactions are dropped by default."""
    account_lookup = accounts.select("account_id", "district_id", "frequency")
    return lookup_join(transactions, account_lookup, ["account_id"], how)


def with_district(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add `district_name` and `region_name`, which are null for unmatched districts."""
    return lookup_join(df, districts, ["district_id"], "left")


def count_clients_by_demographics(clients: DataFrame) -> DataFrame:
    """Compute `client_count` by district, age band and gender."""
    return clients.groupBy("district_id", *DEMOGRAPHICS).agg(
        F.count("*").alias("client_count")
    )


def with_residents(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Join each row to its district's client counts by age band and gender.

    Each output row represents `client_count` identical row-client pairs. Without this pre-aggregation,
    the join would fan out in proportion to transactions times clients.
    """
    return lookup_join(df, count_clients_by_demographics(clients), ["district_id"])


def owner_links(dispositions: DataFrame, owner_type: str = OWNER) -> DataFrame:
    """Return the distinct (`account_id`, `client_id`) ownership pairs."""
    ownerships = dispositions.filter(F.col("type") == owner_type)
    return (
        filter_not_null(ownerships, "account_id", "client_id")
        .select("account_id", "client_id")
        .distinct()
    )


def get_owners(
    dispositions: DataFrame, clients: DataFrame, owner_type: str = OWNER
) -> DataFrame:
    """Return all account owners found in `clients`, with their age band and gender."""
    client_lookup = clients.select("client_id", *DEMOGRAPHICS)
    return lookup_join(
        owner_links(dispositions, owner_type), client_lookup, ["client_id"]
    )


def get_primary_owners(dispositions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the owner with the lowest `client_id` for each account, to avoid double counting."""
    primary_owner = F.min(F.struct("client_id", *DEMOGRAPHICS)).alias("owner")
    return (
        get_owners(dispositions, clients)
        .groupBy("account_id")
        .agg(primary_owner)
        .select("account_id", "owner.*")
    )
