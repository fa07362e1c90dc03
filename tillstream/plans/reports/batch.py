"""Batch jobs that build the reports from the history or the retained topic, or export them as text tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.dates import BASE_YEAR
from tillstream.functions.text import blank_to_null
from tillstream.operators import messages
from tillstream.operators.frames import union_by_name
from tillstream.plans.reports.definitions import (
    BY_AGE_GENDER,
    MONTHLY_TREND,
    REPORTS,
    YEARLY_TREND,
    Report,
    to_tallies,
    aggregate_by_district,
    union_reports,
    merge_tallies,
    aggregate_by_demographics,
    tally_aggregates,
)
from tillstream.schemas import ACCOUNTS, CLIENTS
from tillstream.session import run_in_parallel
from tillstream.sources import catalog_tables
from tillstream.sources.bank import BankDataset, Store
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Target, Warehouse, open_target

# Column types of the warehouse's delimited text tables, which store numbers as integers.
_TREND_COLUMNS = {"transaction_count": "int", "transaction_amount": "int"}
DELIMITED_COLUMNS = {
    MONTHLY_TREND: {"transaction_month": "int", **_TREND_COLUMNS},
    YEARLY_TREND: {"transaction_year": "int", **_TREND_COLUMNS},
    BY_AGE_GENDER: {
        "age_levels": "string",
        "gender": "string",
        "avg_transactions": "int",
    },
}

# One table holds the unrounded sums of all reports, so new tallies can be merged in incrementally.
GROUP_COLUMNS = (
    "report",
    "transaction_month",
    "transaction_year",
    "age_levels",
    "gender",
    "operation",
)
EXACT_SUMS_SCHEMA = (
    "report string, transaction_month int, transaction_year int, age_levels string, gender string, operation string, "
    "row_count decimal(38,0), id_count bigint, amount_count decimal(38,0), amount decimal(38,2)"
)


class ReportSummary(Snapshot):
    """Snapshot of the partial aggregates for all four reports, computed in one pass over the input tallies."""

    def __init__(self, tallies: DataFrame, dimensions: Store):
        super().__init__(merge_tallies(tallies), "summary")
        self.by_period, self.by_account = self.rows.filter(
            "pooled = 1"
        ), self.rows.filter("pooled = 0")
        self._dimensions = dimensions

    def tallies(self, report: Report) -> DataFrame:
        if report is BY_AGE_GENDER:
            return aggregate_by_demographics(
                self.by_account,
                self._dimensions.read(ACCOUNTS),
                self._dimensions.read(CLIENTS),
            )
        return self.by_period

    def exact_sums(self, reports: Iterable[Report] = REPORTS) -> DataFrame:
        """Return one tally per `report` and group, with the columns of `EXACT_SUMS_SCHEMA`."""
        report_tallies = union_by_name(
            self.tallies(report)
            .drop(*set(GROUP_COLUMNS) - set(report.keys))
            .withColumn("report", F.lit(report.name))
            for report in reports
        )
        return merge_exact_sums(
            report_tallies.to(StructType.fromDDL(EXACT_SUMS_SCHEMA))
        )


def merge_exact_sums(sums: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge the exact sums of each group and compute any extra aggregates."""
    return sums.groupBy(*GROUP_COLUMNS).agg(*tally_aggregates(), *extra_aggregates)


def write_reports(
    get_tallies: Callable[[Report], DataFrame], warehouse: Warehouse
) -> dict[Report, DataFrame]:
    """Overwrite the four report tables with one final row per group, and return them."""
    for report in REPORTS:
        if warehouse.is_streamed(report.name):
            raise ValueError(
                f"{warehouse.path(report.name)} is the log of a running report"
            )

    def write_report(report: Report) -> DataFrame:
        return warehouse.replace(report.name, report.of(get_tallies(report)))

    return dict(zip(REPORTS, run_in_parallel(warehouse.spark, write_report, REPORTS)))


def bookings_to_tallies(bookings: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Convert history rows to tallies, adding calendar columns and setting blank operations to null."""
    return to_tallies(
        messages.with_calendar(
            bookings.withColumn("operation", blank_to_null("operation")), base_year
        )
    )


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Recompute the four reports from the full history and overwrite the stored tables."""
    bank = BankDataset(spark, data_dir)
    with ReportSummary(bookings_to_tallies(bank.history, base_year), bank) as summary:
        return union_reports(write_reports(summary.tallies, open_target(spark, target)))


def report_row_counts(spark: SparkSession, target: Target) -> DataFrame:
    """Return the row count of each report table in the target, or 0 if it has not been written."""
    warehouse = open_target(spark, target)

    def count_rows(name: str) -> DataFrame:
        table = warehouse.table(name) if warehouse.has(name) else spark.range(0)
        return table.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))

    return union_by_name(count_rows(report.name) for report in REPORTS)


def preview_reports(
    spark: SparkSession, target: Target, size: int = catalog_tables.PREVIEW_ROWS
) -> DataFrame:
    """Return up to `size` rows from each report table in the target."""
    warehouse = open_target(spark, target)
    tables = {
        report: warehouse.table(report.name)
        for report in REPORTS
        if warehouse.has(report.name)
    }
    if not tables:
        raise FileNotFoundError(f"{warehouse.root} holds no report")
    return union_reports(
        {
            report: catalog_tables.preview(table, size)
            for report, table in tables.items()
        }
    )


def report_delivery_check(
    spark: SparkSession, data_dir: str, target: Target = None, preview: bool = False
) -> DataFrame:
    """Write the four reports from the topic, count their rows, and reconcile the message counts.

    A message is covered by a report, dropped by it (its account is unknown or its district has no
    clients), or rejected upstream of all reports. If `preview` is set, print each table's first rows.
    """
    bank = BankDataset(spark, data_dir)
    warehouse = open_target(spark, target)
    summary = ReportSummary(to_tallies(bank.transactions), bank)
    write_reports(summary.tallies, warehouse)
    if preview:
        preview_reports(spark, warehouse).show(
            len(REPORTS) * catalog_tables.PREVIEW_ROWS
        )
    districts_with_clients = aggregate_by_district(
        summary.by_account, bank.accounts
    ).join(bank.clients.select("district_id").distinct(), "district_id", "left_semi")
    total_rows = F.coalesce(F.sum("row_count"), F.lit(0))
    accepted_count, matched_count = (
        tallies.agg(total_rows).first()[0]
        for tallies in (summary.by_period, districts_with_clients)
    )
    covered_count = (
        F.when(F.col("report") == BY_AGE_GENDER.name, matched_count)
        .otherwise(accepted_count)
        .cast("bigint")
    )
    return report_row_counts(spark, warehouse).withColumns(
        {
            "covered_messages": covered_count,
            "dropped_messages": accepted_count - covered_count,
            "rejected_messages": F.lit(bank.messages.count() - accepted_count).cast(
                "bigint"
            ),
        }
    )


def build_integer_report(report: Report, tallies: DataFrame) -> DataFrame:
    """Compute the report with exact types, so it can be cast to integers without going through a double."""
    if report is not BY_AGE_GENDER:
        return report.exact(tallies)
    truncated_mean = F.expr("sum(amount) div nullif(sum(amount_count), 0)")
    return tallies.groupBy(*report.keys).agg(truncated_mean.alias(report.measure))


def export_reports_delimited(
    spark: SparkSession,
    data_dir: str,
    catalog_database: str | None = None,
    hive: bool = False,
) -> DataFrame:
    """Append three reports to pipe-delimited text tables with integer measures, and return those tables.

    Cents are truncated. A value that overflows 32 bits becomes null and sets `overflowed`.
    """
    bank = BankDataset(spark, data_dir)
    database = catalog_database or catalog_tables.create_scratch_database(spark)
    summary = ReportSummary(to_tallies(bank.transactions), bank)
    tables = {
        report: catalog_tables.DelimitedTable(
            spark, f"`{database}`.{report.name}", columns, hive
        )
        for report, columns in DELIMITED_COLUMNS.items()
    }
    for table in tables.values():
        table.declare()
    if missing := {report.name for report in tables} - catalog_tables.list_tables(
        spark, database
    ):
        raise RuntimeError(f"{database} does not list {sorted(missing)}")

    def export_report(report: Report) -> DataFrame:
        tables[report].append(build_integer_report(report, summary.tallies(report)))
        return tables[report].read()

    return union_reports(
        dict(zip(tables, run_in_parallel(spark, export_report, tables)))
    )
