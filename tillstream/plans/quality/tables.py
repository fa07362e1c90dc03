"""Checks for nulls, orphaned foreign keys and suspect values in the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import parse_compact_date
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.schemas import CREDIT, DEBIT, DIMENSIONS, HISTORY
from tillstream.sources.bank import BankDataset


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> DataFrame:
    """Return each non-null foreign key value missing from the parent, with its child row count."""
    child_groups = filter_not_null(child, foreign_key).groupBy(
        F.col(foreign_key).alias("missing_key")
    )
    parent_keys = parent.select(F.col(primary_key).alias("missing_key"))
    return child_groups.agg(F.count("*").alias("child_rows")).join(
        parent_keys, "missing_key", "left_anti"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the dimension tables and in the history's account references."""
    bank = BankDataset(spark, data_dir)
    return union_by_name(
        find_orphan_keys(
            bank.read(child), foreign_key, bank.read(parent), parent.key
        ).select(
            F.lit(child.name).alias("child_table"),
            F.lit(foreign_key).alias("child_column"),
            "*",
        )
        for child in (*DIMENSIONS, HISTORY)
        for foreign_key, parent in child.parents.items()
    )


def _is_suspect(column: str) -> Column:
    value = F.col(column)
    if column == "date":
        return parse_compact_date(column).isNull()
    if column == "type":
        return ~value.isin(CREDIT, DEBIT)
    if column == "amount":
        return value <= 0
    if HISTORY.columns[column] == "string":
        return (value == "") | value.startswith(" ") | value.endswith(" ")
    return F.lit(False)


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history column: null, distinct and suspect counts, and the top value's frequency.

    Suspect values are invalid dates, unknown types, non-positive amounts, and empty or space-padded
    labels. Each scan reads a single column, so the total I/O equals one full table scan.
    """
    history = BankDataset(spark, data_dir).history

    def profile_column(column: str) -> DataFrame:
        row_count = F.col("count")
        is_not_null = F.col(column).isNotNull()
        stats = (
            history.groupBy(column)
            .count()
            .agg(
                F.lit(column).alias("column_name"),
                F.sum(row_count).alias("row_count"),
                F.sum(F.when(~is_not_null, row_count)).alias("null_count"),
                F.count(column).alias("distinct_count"),
                F.max(F.when(is_not_null, row_count)).alias("top_count"),
                F.sum(F.when(is_not_null & _is_suspect(column), row_count)).alias(
                    "suspect_count"
                ),
            )
        )
        return stats.fillna(0)

    return union_by_name(profile_column(column) for column in HISTORY.columns)
