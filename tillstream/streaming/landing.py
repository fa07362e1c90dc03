"""Jobs that append one row per message to a table, exactly once even across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import messages
from tillstream.operators.enrich import with_account, with_district
from tillstream.schemas import ACCOUNTS, DISTRICTS
from tillstream.sources.bank import BankDataset, Store
from tillstream.sources.warehouse import Target
from tillstream.streaming.feed import Feed, RunningJob


def start_archive(feed: Feed) -> RunningJob:
    """Copy raw messages to the `message_archive` table to preserve them beyond the topic's retention."""
    return feed.append_to("message_archive", feed.messages())


def start_decoding(feed: Feed) -> RunningJob:
    """Decode messages and append the accepted ones to the `transactions` table."""
    return feed.append_to("transactions", feed.transactions())


def start_quarantine(feed: Feed) -> RunningJob:
    """Append messages that cannot be decoded to the `rejected_messages` table."""
    return feed.append_to("rejected_messages", messages.filter_rejected(feed.decoded()))


def enrich_transactions(transactions_df: DataFrame, dimensions: Store) -> DataFrame:
    """Join transactions to their current account, district and region, dropping unknown accounts."""
    return with_district(
        with_account(transactions_df, dimensions.read(ACCOUNTS)),
        dimensions.read(DISTRICTS),
    )


def start_enrichment(feed: Feed, dimensions: Store) -> RunningJob:
    """Write the transactions of known accounts, enriched with account, district and region.

    Dimensions are reloaded for each batch, so a new account is visible from the next batch onwards.
    Each batch writes its own partition, which is overwritten if the batch is replayed.
    """
    name = "enriched_transactions"
    warehouse = feed.warehouse
    transactions_df = feed.transactions().select(
        "msg_offset",
        "timestamp",
        "trans_id",
        "account_id",
        "transaction_date",
        "operation",
        "amount",
    )
    warehouse.declare(
        name,
        enrich_transactions(transactions_df, dimensions).schema.add("batch_id", "long"),
        "batch_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partition(
            name, "batch_id", batch_id, enrich_transactions(batch_df, dimensions)
        )

    return RunningJob(
        [feed.for_each_batch(name, transactions_df, process_batch)],
        lambda: warehouse.table(name).drop("batch_id"),
    )


def archive_messages(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Consume the topic and archive every message unmodified."""
    return start_archive(Feed.retained(spark, data_dir, target)).result()


def decode_messages(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Decode the topic into a typed table so downstream jobs do not have to decode it again."""
    return start_decoding(Feed.retained(spark, data_dir, target)).result()


def quarantine_messages(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Quarantine undecodable messages and return them with their rejection reason and hex-encoded payload."""
    rejected_df = start_quarantine(Feed.retained(spark, data_dir, target)).result()
    return rejected_df.withColumn("value_hex", F.hex("value")).drop("value")


def stream_enrich_transactions(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Add account, district and region to each streamed transaction."""
    return start_enrichment(
        Feed.retained(spark, data_dir, target), BankDataset(spark, data_dir)
    ).result()
