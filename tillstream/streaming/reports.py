"""The four running reports. Each appends its changed groups to an update log."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import BASE_YEAR
from tillstream.plans.reports.definitions import (
    BY_AGE_GENDER,
    MONTHLY_TREND,
    OPS_TOTALS,
    REPORTS,
    YEARLY_TREND,
    Report,
    to_tallies,
    union_reports,
    merge_tallies,
    aggregate_by_demographics,
)
from tillstream.schemas import ACCOUNTS, CLIENTS, TableSpec
from tillstream.sources.bank import BankDataset, Store
from tillstream.sources.database import Database
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.sources.warehouse import Target, open_target
from tillstream.streaming.feed import Feed, RunningJob
from tillstream.streaming.landing import start_quarantine

_REPORT_INPUT_COLUMNS = (
    "trans_id",
    "account_id",
    "operation",
    "amount",
    "transaction_month",
    "transaction_year",
)
_TALLY_TABLE = "report_tallies"
_RESIDENT_SUMS_SCHEMA = "age_levels string, gender string, amount decimal(38,2), amount_count decimal(38,0), batch_id bigint"


def _progress_aggregates() -> list[Column]:
    return [
        F.count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        *OPS_TOTALS.aggregates(),
    ]


# Operation totals with message counts and offset ranges, used to detect lost or duplicated messages.
OPS_PROGRESS = Report(
    "ops_progress",
    OPS_TOTALS.keys,
    _progress_aggregates,
    OPS_TOTALS.measure,
    refresh_seconds=0,
)


def start_report(
    feed: Feed, report: Report, tallies_df: DataFrame | None = None
) -> RunningJob:
    """Start a report that needs no dimension join. Its running aggregates are held in Spark's state store.

    Aggregates the `tallies_df` stream if provided, otherwise the feed's transactions.
    """
    report_df = report.of(
        to_tallies(feed.transactions()) if tallies_df is None else tallies_df
    )
    log = feed.open_log(report.name, report.keys, report_df.schema)
    is_calendar_report = report in (MONTHLY_TREND, YEARLY_TREND)
    query = feed.for_each_update(
        report.name, report_df, log.append, report.refresh_seconds, is_calendar_report
    )
    return RunningJob([query], log.current)


class RunningMeans:
    """State and update log for the age and gender report.

    A join before a stateful aggregation could neither pre-aggregate a hot account's messages nor pick
    up new dimension files. Instead, each batch is aggregated separately and merged into running sums
    in the `NAME_sums` table. Earlier batches are never recomputed.
    """

    def __init__(self, feed: Feed, read_dimension: Callable[[TableSpec], DataFrame]):
        name = BY_AGE_GENDER.name
        keys = BY_AGE_GENDER.keys
        self._read_dimension = read_dimension
        self._sums = KeyedTable(
            feed.warehouse,
            f"{name}_sums",
            _RESIDENT_SUMS_SCHEMA,
            keys,
            Partitioning.single(),
        )
        feed.claim(self._sums.name)
        self.log = feed.open_log(name, keys, BY_AGE_GENDER.of(self._sums.read()).schema)

    def add(self, tallies_df: DataFrame, batch_id: int) -> None:
        """Weight a batch using the current dimensions, merge it into the sums and log the updated groups."""
        increments_df = aggregate_by_demographics(
            tallies_df, self._read_dimension(ACCOUNTS), self._read_dimension(CLIENTS)
        )
        self._sums.merge(
            increments_df.withColumn("batch_id", F.lit(batch_id)),
            self._add_up,
            batch_id,
        )
        self.log.append(
            BY_AGE_GENDER.of(self._sums.read().filter(f"batch_id = {batch_id:d}")),
            batch_id,
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("amount", "amount_count")]
        return df.groupBy(*BY_AGE_GENDER.keys).agg(
            *sum_exprs, F.max("batch_id").alias("batch_id")
        )


def start_age_gender_report(
    feed: Feed, dimensions: Store, tallies_df: DataFrame | None = None
) -> RunningJob:
    """Maintain the mean amount by age band and gender, reloading the dimensions for each batch."""
    means = RunningMeans(feed, dimensions.read)
    report = BY_AGE_GENDER
    if tallies_df is None:
        tallies_df = to_tallies(
            feed.transactions().select("trans_id", "account_id", "amount")
        ).drop("trans_id")
    return RunningJob(
        [
            feed.for_each_batch(
                report.name, tallies_df, means.add, report.refresh_seconds
            )
        ],
        means.log.current,
    )


def _start_shared_aggregation(feed: Feed) -> RunningJob:
    """Pre-aggregate each batch with `merge_tallies` and append it to a table shared by the reports."""
    warehouse = feed.warehouse
    tallies_df = to_tallies(feed.transactions().select(*_REPORT_INPUT_COLUMNS)).drop(
        "trans_id"
    )
    warehouse.declare(_TALLY_TABLE, merge_tallies(tallies_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_once(_TALLY_TABLE, merge_tallies(batch_df), batch_id)

    job = RunningJob(
        [feed.for_each_batch(_TALLY_TABLE, tallies_df, process_batch)],
        lambda: warehouse.table(_TALLY_TABLE),
    )
    if feed.drain:
        job.wait()
    return job


def start_all_reports(feed: Feed, dimensions: Store) -> RunningJob:
    """Start the four reports and the quarantine job on the same messages, each with its own trigger interval.

    The topic is read and decoded once into the `report_inputs` table. A single pass pre-aggregates that
    into `report_tallies`, which the reports read. A checkpoint is tied to its source, so reports that
    were originally started on `report_inputs` continue to read it directly.
    """
    with ExitStack() as on_failure:
        landing_job, landed_feed = feed.land("report_inputs", _REPORT_INPUT_COLUMNS)
        on_failure.callback(landing_job.stop)
        quarantine_job = start_quarantine(landed_feed)
        on_failure.callback(quarantine_job.stop)
        shared_jobs, period_tallies_df, account_tallies_df = (
            [landing_job, quarantine_job],
            None,
            None,
        )
        if not any(landed_feed.has_claimed(report.name) for report in REPORTS):
            shared_jobs.append(_start_shared_aggregation(landed_feed))
            on_failure.callback(shared_jobs[-1].stop)
            landed_feed, tallies_df = replace(
                landed_feed, landed_in=_TALLY_TABLE
            ), feed.warehouse.stream(_TALLY_TABLE)
            period_tallies_df, account_tallies_df = tallies_df.filter(
                "pooled = 1"
            ), tallies_df.filter("pooled = 0")
        report_jobs = {}
        for report in REPORTS:
            if report is BY_AGE_GENDER:
                report_jobs[report] = start_age_gender_report(
                    landed_feed, dimensions, account_tallies_df
                )
            else:
                report_jobs[report] = start_report(
                    landed_feed, report, period_tallies_df
                )
            on_failure.callback(report_jobs[report].stop)
        on_failure.pop_all()
    queries = [
        query for job in (*shared_jobs, *report_jobs.values()) for query in job.queries
    ]
    return RunningJob(
        queries,
        lambda: union_reports(
            {report: job.read() for report, job in report_jobs.items()}
        ),
    )


def stream_all_reports(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    topic: Topic | None = None,
    starting_offset: int | str = EARLIEST,
    database: Database | None = None,
) -> DataFrame:
    """Keep all four running reports at once.

    The messages and the dimensions are those in `data_dir`, unless a topic or a database is given.
    """
    bank = BankDataset(spark, data_dir)
    source_topic = replace(topic or bank.topic, starting_offset=starting_offset)
    return start_all_reports(
        Feed(source_topic, open_target(spark, target), drain=True), database or bank
    ).result()


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Compute the running transaction count and amount by month of the year."""
    return start_report(Feed.retained(spark, data_dir, target), MONTHLY_TREND).result()


def stream_yearly_trend(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute the running transaction count and amount by calendar year."""
    return start_report(
        Feed.retained(spark, data_dir, target, base_year), YEARLY_TREND
    ).result()


def stream_ops_totals(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Compute the running total amount by operation type."""
    return start_report(Feed.retained(spark, data_dir, target), OPS_TOTALS).result()


def stream_ops_progress(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Compute running totals by operation, with message counts and offset ranges."""
    return start_report(Feed.retained(spark, data_dir, target), OPS_PROGRESS).result()


def stream_trans_by_age_gender(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Compute the running mean amount by age band and gender of the clients living in the account's district."""
    return start_age_gender_report(
        Feed.retained(spark, data_dir, target), BankDataset(spark, data_dir)
    ).result()
