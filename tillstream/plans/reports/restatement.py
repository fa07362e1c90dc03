"""Incrementally apply transaction corrections to the stored reports without re-aggregating the history.

The exact historical sums are written once and are immutable. Each report is that baseline plus all
corrections to date, minus the rows they supersede. Runs are therefore idempotent and safe to interrupt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import union_by_name
from tillstream.operators.joins import skew_aware_join
from tillstream.operators.staged_files import (
    VERSION_COLUMN_DDL,
    get_latest_versions,
    parse_lines,
    get_versioned_rows,
)
from tillstream.plans.loading.quarantine import write_quarantine
from tillstream.plans.reports.batch import (
    GROUP_COLUMNS,
    ReportSummary,
    merge_exact_sums,
    bookings_to_tallies,
    write_reports,
)
from tillstream.plans.reports.definitions import REPORTS, union_reports, negate_tallies
from tillstream.schemas import HISTORY
from tillstream.sources.bank import BankDataset
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.scratch import Snapshot, materialize
from tillstream.sources.warehouse import Target, Warehouse, open_target

_HISTORY_SUMS = "history_report_sums"
_CORRECTIONS = "corrected_bookings"


def _store_reports(sums_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the four reports. Groups with no rows left are dropped; those with no amounts left get null, not zero."""
    remaining_df = sums_df.filter("row_count > 0").withColumn(
        "amount", F.when(F.col("amount_count") > 0, F.col("amount"))
    )
    return union_reports(
        write_reports(
            lambda report: remaining_df.filter(F.col("report") == report.name),
            warehouse,
        )
    )


def restate_reports(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Apply delivered transaction files to the four stored reports and return the old and new metrics.

    The latest record for each trans_id is counted once and supersedes all history rows with that ID. A group's
    `status` is `added`, `removed` or `kept`. Reports missing from the target are first computed from the history.
    """
    bank = BankDataset(spark, data_dir)
    warehouse = open_target(spark, target)
    if not warehouse.has(_HISTORY_SUMS):
        with ReportSummary(bookings_to_tallies(bank.history), bank) as summary:
            warehouse.rewrite(_HISTORY_SUMS, summary.exact_sums())
    history_sums_df = warehouse.table(_HISTORY_SUMS)
    if not all(warehouse.has(report.name) for report in REPORTS):
        _store_reports(history_sums_df, warehouse)
    before_df = materialize(
        union_reports({report: warehouse.table(report.name) for report in REPORTS}),
        "before",
    )

    corrections = KeyedTable(
        warehouse, _CORRECTIONS, f"{HISTORY.ddl}, {VERSION_COLUMN_DDL}", [HISTORY.key]
    )
    with parse_lines(bank.deliveries(source), [HISTORY]) as parsed:
        write_quarantine(warehouse, f"{HISTORY.name}_quarantine", parsed.rows)
        corrections.merge(
            get_versioned_rows(parsed.rows, HISTORY),
            lambda df: get_latest_versions(df, HISTORY),
        )
    with Snapshot(corrections.read().select(HISTORY.key), "ids") as corrected_ids:
        superseded_df = skew_aware_join(
            bank.history, corrected_ids, [HISTORY.key], "left_semi"
        )
        deltas_df = union_by_name(
            [
                bookings_to_tallies(corrections.read()),
                negate_tallies(bookings_to_tallies(superseded_df)),
            ]
        )
        with ReportSummary(deltas_df, bank) as delta_summary:
            after_df = _store_reports(
                materialize(
                    merge_exact_sums(history_sums_df.union(delta_summary.exact_sums())),
                    "sums",
                ),
                warehouse,
            )

    metrics = F.struct("transaction_count", "measure")
    combined_df = union_by_name(
        [before_df.withColumn("old", metrics), after_df.withColumn("new", metrics)]
    )
    return (
        combined_df.groupBy(*GROUP_COLUMNS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .selectExpr(
            *GROUP_COLUMNS,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'kept' END AS status",
            *(
                "old.transaction_count AS old_count",
                "new.transaction_count AS new_count",
            ),
            *("old.measure AS old_measure", "new.measure AS new_measure"),
        )
    )
