"""Streaming reports that append to pipe-delimited tables declared in the warehouse catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.plans.reports.batch import (
    DELIMITED_COLUMNS,
    EXACT_SUMS_SCHEMA,
    GROUP_COLUMNS,
    ReportSummary,
    merge_exact_sums,
    build_integer_report,
)
from tillstream.plans.reports.definitions import (
    REFRESH_SECONDS,
    Report,
    to_tallies,
    union_reports,
)
from tillstream.session import run_in_parallel
from tillstream.sources.bank import Store
from tillstream.sources.catalog_tables import DelimitedTable
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.streaming.feed import Feed, RunningJob


def start_catalog_reports(
    feed: Feed, dimensions: Store, catalog_database: str, hive: bool = False
) -> RunningJob:
    """Append the monthly, yearly and age/gender reports to integer-valued catalog tables, exactly once per batch.

    Each batch appends the running values of the groups it updates. Missing tables are created; existing
    ones keep their definition and rows. Cents are truncated and values that overflow become null, but the
    underlying running sums are exact. The tables have no batch id column: the id is part of the file name.
    """
    spark = feed.warehouse.spark
    tables = {
        report: DelimitedTable(
            spark, f"`{catalog_database}`.{report.name}", columns, hive, flagged=False
        )
        for report, columns in DELIMITED_COLUMNS.items()
    }
    for table in tables.values():
        table.declare()
    sums_schema = f"{EXACT_SUMS_SCHEMA}, batch_id bigint"
    sums = KeyedTable(
        feed.warehouse,
        "declared_report_sums",
        sums_schema,
        GROUP_COLUMNS,
        Partitioning.single(),
    )
    # Batch ids restart with a new checkpoint, so file names also need a job id to avoid collisions.
    job_id_dir = feed.claim(sums.name) / "identity"
    if not job_id_dir.entries():
        (job_id_dir / uuid.uuid4().hex).touch()
    [job_id] = job_id_dir.entries()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ReportSummary(batch_df, dimensions) as summary:
            increments = summary.exact_sums(tables).withColumn(
                "batch_id", F.lit(batch_id)
            )
            sums.merge(
                increments,
                lambda df: merge_exact_sums(df, F.max("batch_id").alias("batch_id")),
                batch_id,
            )

        def append_report(report: Report) -> None:
            df = sums.read().filter(
                (F.col("report") == report.name) & (F.col("batch_id") == batch_id)
            )
            tables[report].append_once(
                build_integer_report(report, df.coalesce(1)),
                f"batch-{job_id}-{batch_id:010d}",
            )

        run_in_parallel(spark, append_report, tables)

    cols = (
        "trans_id",
        "account_id",
        "operation",
        "amount",
        "transaction_month",
        "transaction_year",
    )
    query = feed.for_each_batch(
        sums.name,
        to_tallies(feed.transactions().select(*cols)),
        process_batch,
        REFRESH_SECONDS,
    )
    return RunningJob(
        [query],
        lambda: union_reports(
            {report: table.read() for report, table in tables.items()}
        ),
    )
