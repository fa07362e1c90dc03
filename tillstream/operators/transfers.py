"""Internal transfers between the bank's own accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import parse_integer
from tillstream.operators.frames import filter_not_null
from tillstream.schemas import CREDIT, DEBIT, OWN_BANK

TRANSFER_KEY_COLUMNS = ("payer_id", "payee_id", "amount")


def transfer_legs(transactions: DataFrame) -> DataFrame:
    """Return the debit and credit legs of internal transfers, with `payer_id` and `payee_id` added."""
    is_debit = F.col("type") == DEBIT
    account_id = F.col("account_id")
    counterparty_id = parse_integer("account")
    legs = transactions.filter(
        (F.col("bank") == OWN_BANK) & F.col("type").isin(CREDIT, DEBIT)
    )
    party_cols = {
        "payer_id": F.when(is_debit, account_id).otherwise(counterparty_id),
        "payee_id": F.when(is_debit, counterparty_id).otherwise(account_id),
    }
    return filter_not_null(legs.withColumns(party_cols), *TRANSFER_KEY_COLUMNS)


def payments(transactions: DataFrame) -> DataFrame:
    """Return the debit legs of internal transfers with a positive amount, excluding self-transfers."""
    is_payment = (F.col("amount") > 0) & (F.col("payer_id") != F.col("payee_id"))
    return transfer_legs(transactions).filter((F.col("type") == DEBIT) & is_payment)
