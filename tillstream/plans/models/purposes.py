"""Predict the purpose of transactions that have none.

The model is a table of rules. Each rule holds the most frequent purpose for a context, such as a payee
or an amount bucket, and the matching rule with the highest confidence is used. Purposes are free text,
so a rule table avoids the size of a multinomial model, which grows with labels times features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import signed_log
from tillstream.functions.text import normalize_label
from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import (
    HOT_KEY_MIN_ROWS,
    HotKeys,
    broadcast_if_small,
    lookup_join,
)
from tillstream.operators.sampling import is_held_out
from tillstream.schemas import OWN_BANK
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Target, open_target

# Number of leading context types that exclude accounts, so their rule count does not grow with the bank.
_GENERAL_CONTEXT_COUNT = 3


def _context_hashes() -> list[Column]:
    """Return one hash per context type, from the empty context to the account-specific ones."""
    base_features = [F.col("type"), F.col("operation"), F.col("bank") == OWN_BANK]
    amount_bucket = F.floor(signed_log("amount") * 4)
    feature_sets = [
        [],
        base_features,
        [*base_features, amount_bucket],
        [*base_features, F.col("bank"), F.col("account")],
        [*base_features, F.col("account_id"), F.floor(amount_bucket / 3)],
    ]
    # xxhash64 skips null inputs, so hash each column's null flag as well.
    return [
        F.xxhash64(F.lit(0), *cols, *[col.isNull() for col in cols])
        for cols in feature_sets
    ]


def fit_purpose_rules(labelled: DataFrame) -> DataFrame:
    """Return the most frequent `label` per context, with a confidence smoothed to penalize rare contexts."""
    label_counts = (
        labelled.select(
            "label", F.posexplode(F.array(*_context_hashes())).alias("view", "context")
        )
        .groupBy("view", "context", "label")
        .count()
    )
    return label_counts.groupBy("view", "context").agg(
        (F.max("count") / (F.sum("count") + 2)).alias("confidence"),
        F.max(F.struct("count", "label"))["label"].alias("purpose"),
    )


def predict_purpose(
    transactions: DataFrame, rules: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Add the `predicted` purpose, which is null only if `rules` is empty.

    A context with at least `hot_key_min_rows` transactions, such as a missing counterparty, is a hot key:
    its rule is broadcast, so its transactions are not shuffled in that join.
    """
    rule = F.struct("confidence", "purpose").alias("rule")
    general_rules = Snapshot(
        rules.filter(F.col("view") < _GENERAL_CONTEXT_COUNT), "rules"
    )
    confidence, purpose = general_rules.rows.filter("view = 0").select(
        "confidence", "purpose"
    ).first() or (0.0, None)
    fallback = F.struct(
        F.lit(confidence).alias("confidence"),
        F.lit(purpose).cast("string").alias("purpose"),
    )
    scored = transactions.withColumn("best", fallback)
    for view, context in reversed(list(enumerate(_context_hashes()))[1:]):
        view_rules = (
            (general_rules.rows if view < _GENERAL_CONTEXT_COUNT else rules)
            .filter(f"view = {view}")
            .select("context", rule)
        )
        scored = scored.withColumn("context", context)
        if view < _GENERAL_CONTEXT_COUNT:
            scored = lookup_join(
                scored,
                broadcast_if_small(view_rules, general_rules.count),
                ["context"],
                "left",
            )
        else:
            hot_keys = HotKeys(
                transactions.select(context.alias("context")),
                ["context"],
                hot_key_min_rows,
            )
            scored = hot_keys.join(scored, view_rules, "left")
        scored = scored.withColumn("best", F.greatest("best", "rule")).drop("rule")
    return scored.select(
        *transactions.columns, F.col("best.purpose").alias("predicted")
    )


def purpose_classifier(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Fit and save the rules, then predict a purpose for every transaction. 20% are held out for testing."""
    transactions = BankDataset(spark, data_dir).history.withColumns(
        {"held_out": is_held_out("trans_id"), "label": normalize_label("k_symbol")}
    )
    rules = fit_purpose_rules(
        filter_not_null(transactions, "label").filter(~F.col("held_out"))
    )
    saved_rules = open_target(spark, target).replace("purpose_rules", rules)
    return predict_purpose(transactions, saved_rules).select(
        "trans_id", "account_id", "amount", "held_out", "label", "predicted"
    )
