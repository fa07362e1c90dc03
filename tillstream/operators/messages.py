"""Serialize and deserialize transaction messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_payloads
from tillstream.functions.dates import BASE_YEAR, parse_compact_date
from tillstream.functions.numbers import parse_as_type
from tillstream.functions.text import blank_to_null
from tillstream.operators.frames import with_columns_no_pushdown
from tillstream.schemas import HISTORY

FIELDS = tuple(HISTORY.columns)
CALENDAR_COLUMNS = ("transaction_date", "transaction_month", "transaction_year")


def encode(transactions: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in `value`, preserving all ten fields without cleaning."""
    return transactions.select(json_payloads.to_payload(FIELDS).alias("value"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ten `fields` as strings, its `field_names`, and a `reason` if it is rejected.

    The reason is `empty`, `bad_encoding` or `not_json_object`. An object is never rejected for
    missing, extra or unparseable fields. Only payloads that miss the fast path use the JSON parser.
    """
    is_fast_path = F.expr("usual[0] = '{'")
    fallback_text = F.when(~is_fast_path, json_payloads.decode_utf8("value"))
    df = with_columns_no_pushdown(
        messages, usual=json_payloads.extract_values_fast_path("value", FIELDS)
    )
    df = with_columns_no_pushdown(df, json=json_payloads.quote_numbers(fallback_text))
    df = with_columns_no_pushdown(df, parsed=json_payloads.parse_fields("json", FIELDS))
    reason = (
        F.when(is_fast_path, None)
        .when(F.expr("value IS NULL OR length(value) = 0"), "empty")
        .when(F.isnull("json"), "bad_encoding")
        .when(~json_payloads.is_single_json_object("json", "parsed"), "not_json_object")
    )
    fields_sql = ", ".join(
        f"coalesce(parsed.{name}, usual[{index}]) AS {name}"
        for index, name in enumerate(FIELDS, 1)
    )
    return with_columns_no_pushdown(df, reason=reason).selectExpr(
        *messages.columns,
        "reason",
        f"if(reason IS NULL, struct({fields_sql}), NULL) AS fields",
        f"CASE WHEN reason IS NULL THEN coalesce(json_object_keys(json), array{FIELDS}) END AS field_names",
    )


def decode(messages: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Decode every message into typed columns, with a rejection `reason` where applicable.

    Missing, null, empty and `NaN` fields and unparseable numbers become null, as do all fields
    of a rejected message.
    """
    typed_cols = {
        name: (
            blank_to_null(f"fields.{name}")
            if data_type == "string"
            else parse_as_type(f"fields.{name}", data_type)
        )
        for name, data_type in HISTORY.columns.items()
    }
    return with_calendar(
        parse_messages(messages).withColumns(typed_cols).drop("fields", "field_names"),
        base_year,
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded transactions."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "value")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw bytes."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "msg_offset", "timestamp", "reason", "value"
    )


def with_calendar(transactions: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Add the transaction date, month and year parsed from the compact `date` column."""
    return transactions.withColumn(
        "transaction_date", parse_compact_date("date", base_year)
    ).withColumns(
        {
            "transaction_month": F.month("transaction_date"),
            "transaction_year": F.year("transaction_date"),
        }
    )
