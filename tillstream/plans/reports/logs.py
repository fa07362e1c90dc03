"""Rebuilding and compacting the update logs of the running reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import window_index
from tillstream.functions.numbers import null_safe_add
from tillstream.operators.ordered import with_preceding_aggregates
from tillstream.plans.reports.definitions import (
    MONTHLY_TREND,
    REFRESH_SECONDS,
    REPORTS,
    Report,
    to_tallies,
    union_reports,
)
from tillstream.sources.bank import BankDataset
from tillstream.sources.update_log import UpdateLog
from tillstream.sources.warehouse import Target, Warehouse, open_target

_BATCHES_PER_BLOCK_BITS = 16


def rebuild_log(
    transactions: DataFrame,
    report: Report,
    warehouse: Warehouse,
    refresh_seconds: int = REFRESH_SECONDS,
) -> UpdateLog:
    """Rebuild the update log `NAME_log` of an additive report, assuming no message arrived late.

    A message's batch id is the index of the refresh interval it was sent in, counted from the Unix
    epoch. Each batch has one row per updated group, holding that group's running totals.
    """
    batch_id = window_index("timestamp", refresh_seconds).alias("batch_id")
    increments = (
        to_tallies(transactions)
        .groupBy(batch_id, *report.keys)
        .agg(*report.aggregates())
    )
    sum_columns = [
        name for name in increments.columns if name not in ("batch_id", *report.keys)
    ]
    blocks = [F.shiftright("batch_id", _BATCHES_PER_BLOCK_BITS)]
    preceding_sums = {f"earlier_{name}": (F.sum, F.col(name)) for name in sum_columns}
    entries = with_preceding_aggregates(
        increments, report.keys, ["batch_id"], blocks, preceding_sums
    ).select(
        "batch_id",
        *report.keys,
        *[
            null_safe_add(F.col(name), F.col(f"earlier_{name}")).alias(name)
            for name in sum_columns
        ],
        F.timestamp_seconds(F.col("batch_id") * refresh_seconds).alias("logged_at"),
        F.lit(1).cast("bigint").alias("log_rows"),
    )
    log = UpdateLog(warehouse, f"{report.name}_log", report.keys)
    log.replace(
        entries.withColumn(report.measure, F.col(report.measure).cast("double"))
    )
    return log


def rebuild_report_log(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Rebuild the monthly trend's update log from the retained topic in ten-second batches."""
    log = rebuild_log(
        BankDataset(spark, data_dir).transactions,
        MONTHLY_TREND,
        open_target(spark, target),
    )
    return log.read().drop("logged_at", "log_rows")


def compact_report_logs(spark: SparkSession, target: Target) -> DataFrame:
    """Shrink the logs of the target's running reports, which must be stopped, to a row per group and hour."""
    warehouse = open_target(spark, target)
    logs = {
        report: UpdateLog(warehouse, report.name, report.keys) for report in REPORTS
    }
    compacted = {report: log.compact() for report, log in logs.items() if log.exists()}
    if not compacted:
        raise FileNotFoundError(f"{warehouse.root} holds no report log")
    return union_reports(compacted)
