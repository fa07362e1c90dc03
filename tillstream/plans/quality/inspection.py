"""Views of the retained topic after each processing stage, for tracing a metric to its source messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_payloads import decode_utf8
from tillstream.functions.numbers import parse_as_type
from tillstream.functions.text import blank_to_null
from tillstream.operators import enrich, messages
from tillstream.schemas import HISTORY
from tillstream.sources.bank import BankDataset


def message_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload and record timestamp of every message, without its offset."""
    return BankDataset(spark, data_dir).messages.select("value", "timestamp")


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every payload to a string, or null if it is not valid UTF-8."""
    return BankDataset(spark, data_dir).messages.select(
        "msg_offset", decode_utf8("value").alias("text")
    )


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fields of every accepted message as strings, preserving numbers exactly as sent."""
    accepted_messages = messages.parse_messages(
        BankDataset(spark, data_dir).topic.read()
    ).filter(F.col("reason").isNull())
    fields = [blank_to_null(f"fields.{name}").alias(name) for name in messages.FIELDS]
    return accepted_messages.select("msg_offset", "timestamp", *fields)


def message_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the id and monetary fields of every accepted message and count its parse failures."""
    numeric_types = {
        name: dtype for name, dtype in HISTORY.columns.items() if dtype != "string"
    }
    parsed_columns = {
        name: parse_as_type(name, dtype) for name, dtype in numeric_types.items()
    }
    parse_failures = [
        (F.col(name).isNotNull() & parsed.isNull()).cast("int")
        for name, parsed in parsed_columns.items()
    ]
    return message_fields(spark, data_dir).select(
        "msg_offset",
        *[parsed.alias(name) for name, parsed in parsed_columns.items()],
        sum(parse_failures).alias("unreadable_numbers"),
    )


def message_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact date of every accepted message with its parsed date, month and year."""
    return BankDataset(spark, data_dir).transactions.select(
        "msg_offset", "date", *messages.CALENDAR_COLUMNS
    )


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accepted message as the typed transaction that the reports consume."""
    return BankDataset(spark, data_dir).transactions


def messages_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages for known accounts, enriched with the account's district and statement frequency."""
    bank = BankDataset(spark, data_dir)
    transactions = bank.transactions.select(
        "msg_offset", "trans_id", "account_id", "amount"
    )
    return enrich.with_account(transactions, bank.accounts)


def messages_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages for known accounts, enriched with the account's district and region names."""
    return enrich.with_district(
        messages_with_accounts(spark, data_dir), BankDataset(spark, data_dir).districts
    )


def messages_with_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's weight per age band and gender: the number of such clients in its district."""
    return enrich.with_residents(
        messages_with_accounts(spark, data_dir), BankDataset(spark, data_dir).clients
    )


def history_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each history row to its message payload without publishing it."""
    return messages.encode(BankDataset(spark, data_dir).history).select(
        decode_utf8("value").alias("payload")
    )
