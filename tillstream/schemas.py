"""Schemas, primary and foreign keys, and source CSV files for the bank's tables."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and source file.

    Attributes:
        columns: column name to Spark type, with the primary key first.
        parents: foreign key column to the table it references.
        headers: column name to its CSV header, where the two differ.
    """

    name: str
    columns: Mapping[str, str]
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    file_name: str | None = None
    separator: str = ","
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def header_of(self, column: str) -> str:
        return self.headers.get(column, column)


DISTRICTS = TableSpec(
    "districts",
    {"district_id": "bigint", "district_name": "string", "region_name": "string"},
    file_name="district.csv",
    separator=";",
    headers={"district_id": "A1", "district_name": "A2", "region_name": "A3"},
)
ACCOUNTS = TableSpec(
    "accounts",
    {
        "account_id": "bigint",
        "district_id": "bigint",
        "frequency": "string",
        "dt": "string",
    },
    parents={"district_id": DISTRICTS},
    file_name="account.csv",
    separator=";",
    headers={"dt": "date"},
)
CLIENTS = TableSpec(
    "bank_clients",
    {
        "client_id": "bigint",
        "district_id": "bigint",
        "gender": "string",
        "age": "int",
        "age_levels": "string",
    },
    parents={"district_id": DISTRICTS},
    file_name="client.csv",
)
LOANS = TableSpec(
    "loans",
    {
        "loan_id": "bigint",
        "account_id": "bigint",
        "date": "string",
        "amount": MONEY,
        "duration": "int",
        "payments": MONEY,
        "status": "string",
    },
    parents={"account_id": ACCOUNTS},
    file_name="loan.csv",
    separator=";",
)
DISPOSITIONS = TableSpec(
    "dispositions",
    {
        "disp_id": "bigint",
        "client_id": "bigint",
        "account_id": "bigint",
        "type": "string",
    },
    parents={"client_id": CLIENTS, "account_id": ACCOUNTS},
    file_name="disposition.csv",
)
CARDS = TableSpec(
    "cards",
    {"card_id": "bigint", "disp_id": "bigint", "type": "string", "issued": "string"},
    parents={"disp_id": DISPOSITIONS},
    file_name="card.csv",
)

# Load order: every table comes after the tables it references.
DIMENSIONS = (DISTRICTS, ACCOUNTS, CLIENTS, LOANS, DISPOSITIONS, CARDS)

# These ten columns are also the fields of a transaction message.
HISTORY = TableSpec(
    "trans_history",
    {
        "trans_id": "bigint",
        "account_id": "bigint",
        "date": "string",
        "type": "string",
        "operation": "string",
        "amount": MONEY,
        "balance": MONEY,
        "k_symbol": "string",
        "bank": "string",
        "account": "string",
    },
    parents={"account_id": ACCOUNTS},
    file_name="transaction.csv",
)
MESSAGES = TableSpec(
    "trans_messages",
    {"msg_offset": "bigint", "value": "binary", "timestamp": "timestamp"},
)
STAGED_LINES = TableSpec(
    "staged_lines",
    {
        "delivery_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "delivered_at": "timestamp",
    },
)
TOPIC_BATCHES = TableSpec(
    "topic_batches",
    {"batch_id": "bigint", "last_offset": "bigint", "started_at": "timestamp"},
)

# Code values defined by the bank's source systems.
CREDIT = "credit"
DEBIT = "debit"
OWN_BANK = "OWN"
OWNER = "OWNER"
OPERATIONS = ("deposit", "withdrawal", "transfer_in", "transfer_out", "card_payment")
GOOD_LOAN_STATUSES = ("A", "C")
BAD_LOAN_STATUSES = ("B", "D")

# The last day of the history, and the default as-of date for point-in-time reports.
BOOKS_CLOSED = datetime.date(2001, 12, 31)
