"""Publish the transaction history, or a random sample of it, to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import messages
from tillstream.operators.sampling import poisson_sample, sample_with_replacement
from tillstream.schemas import HISTORY
from tillstream.sources.bank import BankDataset
from tillstream.sources.csv_files import scan_csv
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.sources.warehouse import Target, open_target


def read_history(
    spark: SparkSession, data_dir: str, history_files: str | None = None
) -> DataFrame:
    """Read the CSV files (with headers) at `history_files` if given, otherwise the history table."""
    return (
        scan_csv(spark, history_files, HISTORY)
        if history_files
        else BankDataset(spark, data_dir).history
    )


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    topic: Topic | None = None,
    history_files: str | None = None,
    draws: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Publish each history row as a JSON message, and return the topic's payloads and their parsed fields.

    The topic defaults to the folder topic `trans` in the target. If `draws` is set, that many rows
    are sampled with replacement and published instead, to generate test traffic.
    """
    topic = topic or FolderTopic(spark, open_target(spark, target).root)
    history = read_history(spark, data_dir, history_files)
    topic.publish(
        messages.encode(
            history if draws is None else sample_with_replacement(history, draws, seed)
        )
    )
    payloads = topic.read().select(F.col("value").cast("string").alias("payload"))
    fields = F.from_json("payload", HISTORY.ddl, {"mode": "FAILFAST"})
    return payloads.withColumn("fields", fields).select("payload", "fields.*")


def resample_transactions(
    spark: SparkSession, data_dir: str, draws: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample exactly `draws` transactions with replacement, defaulting to the history's row count."""
    return sample_with_replacement(BankDataset(spark, data_dir).history, draws, seed)


def sample_transactions(
    spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 0
) -> DataFrame:
    """Sample approximately `fraction` of the history with replacement, in one pass without a shuffle."""
    return poisson_sample(BankDataset(spark, data_dir).history, fraction, seed)
