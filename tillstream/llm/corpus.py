"""Helpers for reading corpus tables, keying documents and applying keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.joins import skew_aware_join
from tillstream.sources.scratch import Snapshot

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def doc_key() -> Column:
    """Return a composite key of ID and text hash that distinguishes documents even with null or duplicate IDs."""
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "doc_key"
    )


def doc_id_order() -> Column:
    """Return a sort key that orders rows by the ID in `doc_key`, nulls last."""
    return F.struct(F.isnull("doc_key.doc_id").alias("unnamed"), "doc_key")


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of the ID string modulo `num_folds` equals `fold_index`; false for a null ID."""
    return F.coalesce(
        F.crc32(doc_id().cast("string")) % num_folds == fold_index, F.lit(False)
    )


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter `docs_df` by `decisions_df` (`doc_key`, `kept`), preserving all columns.

    Documents without a decision are kept. If a key has both keep and drop decisions, its rows are
    deduplicated to one. No text is shuffled as long as the dropped documents are few enough to broadcast.
    """
    key_decisions_df = decisions_df.groupBy("doc_key").agg(
        F.bool_and("kept").alias("all"), F.bool_or("kept").alias("one")
    )
    dropped_keys = Snapshot(
        key_decisions_df.filter(~F.col("all")), "dropped", thinned=F.count_if("one")
    )
    keyed_df = docs_df.select(doc_key(), F.struct("*").alias("row"))
    retained_df = skew_aware_join(keyed_df, dropped_keys, ["doc_key"], "left_anti")
    if dropped_keys.figures["thinned"]:
        duplicates_df = skew_aware_join(
            keyed_df,
            Snapshot(dropped_keys.rows.filter("one"), "thinned"),
            ["doc_key"],
            "left_semi",
        )
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        retained_df = retained_df.unionByName(
            duplicates_df.groupBy("doc_key").agg(first_row)
        )
    return retained_df.select("row.*")
