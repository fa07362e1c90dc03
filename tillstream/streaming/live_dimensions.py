"""Streaming jobs whose account and client dimensions are updated from delivered files at runtime."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.operators.staged_files import (
    VERSION_COLUMN_DDL,
    get_latest_versions,
    parse_lines,
    get_versioned_rows,
)
from tillstream.plans.loading.quarantine import write_quarantine
from tillstream.plans.reports.definitions import (
    BY_AGE_GENDER,
    to_tallies,
    tally_aggregates,
)
from tillstream.schemas import ACCOUNTS, CLIENTS, TableSpec
from tillstream.session import run_in_parallel
from tillstream.sources.bank import BankDataset
from tillstream.sources.keyed_table import SHARD_ROWS, KeyedTable
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.feed import Feed, RunningJob
from tillstream.streaming.memory import AppendOnlyBatchStore
from tillstream.streaming.reports import RunningMeans

_FILE_COLUMNS = ["delivery_id", "file_name", "delivered_at"]
_APPLIED_FILES_SCHEMA = (
    "delivery_id bigint, file_name string, delivered_at timestamp, batch_id bigint"
)


class LiveDimensions:
    """Per-job copies of dimension tables, named `JOB_TABLE`, into which delivered files are upserted.

    Each row is versioned by its source line, so a late-arriving file does not overwrite newer data.
    `known_since` holds the ID of the batch that first inserted the key, or -1 for the initial load.
    """

    def __init__(
        self,
        bank: BankDataset,
        warehouse: Warehouse,
        job: str,
        specs: Sequence[TableSpec],
        shard_rows: int = SHARD_ROWS,
    ):
        self._bank = bank
        self._warehouse = warehouse
        self._applied = f"{job}_applied_files"
        warehouse.declare(self._applied, StructType.fromDDL(_APPLIED_FILES_SCHEMA))

        def get_or_create_table(spec: TableSpec) -> KeyedTable:
            schema_ddl = f"{spec.ddl}, {VERSION_COLUMN_DDL}, known_since bigint"
            table = KeyedTable(
                warehouse,
                f"{job}_{spec.name}",
                schema_ddl,
                [spec.key],
                shard_rows=shard_rows,
            )
            if not table.exists():
                source_df = bank.read(spec)
                table.create(
                    source_df.withColumn("known_since", F.lit(-1)).to(table.schema),
                    source_df.count(),
                )
            return table

        self._tables = dict(
            zip(specs, run_in_parallel(bank.spark, get_or_create_table, specs))
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._tables[spec].read()

    def refresh(self, cutoff_micros: int, batch_id: int) -> bool:
        """Apply files delivered by the cutoff that no earlier batch applied, and return whether there were any.

        Only tables with a pending file are updated, and only the shards that contain a delivered key.
        """
        specs_by_file = {spec.file_name: spec for spec in self._tables}
        lines_df = self._bank.deliveries().filter(
            F.col("file_name").isin(*specs_by_file)
            & (F.unix_micros("delivered_at") <= cutoff_micros)
        )
        applied_df = self._warehouse.table(self._applied).filter(
            F.col("batch_id") < batch_id
        )
        with Snapshot(
            lines_df.join(applied_df, _FILE_COLUMNS, "left_anti"),
            "due",
            files=F.collect_set("file_name"),
        ) as pending:

            def apply_changes(spec: TableSpec) -> None:
                table = self._tables[spec]
                with parse_lines(pending.rows, [spec]) as parsed:
                    write_quarantine(
                        self._warehouse, f"{table.name}_quarantine", parsed.rows
                    )
                    changes_df = get_versioned_rows(parsed.rows, spec).withColumn(
                        "known_since", F.lit(batch_id)
                    )
                    table.merge(
                        changes_df,
                        lambda df: get_latest_versions(
                            df, spec, F.min("known_since").alias("known_since")
                        ),
                    )

            if pending.count:
                run_in_parallel(
                    self._bank.spark,
                    apply_changes,
                    map(specs_by_file.get, pending.figures["files"]),
                )
                files_df = pending.rows.select(
                    *_FILE_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id")
                ).distinct()
                self._warehouse.append(self._applied, files_df)
            return pending.count > 0


def start_live_age_gender_report(feed: Feed, bank: BankDataset) -> RunningJob:
    """Start the age and gender report, refreshing accounts and clients from deliveries as it runs.

    Before a batch is added to the report, files delivered up to its latest message timestamp are merged
    into the job's copies of both tables. Doing both in one query ensures that no batch reads a table
    while it is being rewritten. Earlier batches keep their original weights.
    """
    report = BY_AGE_GENDER
    dimensions = LiveDimensions(bank, feed.warehouse, report.name, [ACCOUNTS, CLIENTS])
    means = RunningMeans(feed, dimensions.read)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tallies_df = (
            to_tallies(batch_df)
            .groupBy("account_id")
            .agg(*tally_aggregates(), F.max("sent").alias("sent"))
        )
        with Snapshot(tallies_df, "tallies", newest=F.max("sent")) as snapshot:
            if snapshot.count:
                dimensions.refresh(snapshot.figures["newest"], batch_id)
            means.add(snapshot.rows, batch_id)

    df = feed.transactions().selectExpr(
        "trans_id", "account_id", "amount", "unix_micros(timestamp) AS sent"
    )
    return RunningJob(
        [feed.for_each_batch(report.name, df, process_batch, report.refresh_seconds)],
        means.log.current,
    )


def start_deferred_enrichment(
    feed: Feed, bank: BankDataset, clock: Callable[[int], int] | None = None
) -> RunningJob:
    """Enrich messages with current account data, buffering unmatched ones until their account arrives.

    Each batch first applies the account files delivered by its cutoff. `clock` maps a batch ID to that
    cutoff in epoch microseconds and defaults to the current time. Enriched rows are appended to
    `awaited_transactions` and never updated. Pending messages never expire and are retried only by
    batches that apply a file. The job's output includes both; pending rows have a null `enriched_batch`.
    """
    name = "awaited_transactions"
    warehouse = feed.warehouse
    dimensions = LiveDimensions(bank, warehouse, name, [ACCOUNTS])
    messages_df = filter_not_null(feed.transactions(), "account_id").select(
        "msg_offset", "trans_id", "account_id", "amount"
    )

    def with_arrival_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("arrived_batch", F.lit(batch_id).cast("long"))

    def enrich(
        df: DataFrame, accounts_df: DataFrame, batch_id: int, how: str
    ) -> DataFrame:
        lookup_df = accounts_df.select(
            "account_id",
            F.lit(batch_id).cast("long").alias("enriched_batch"),
            "district_id",
            "frequency",
        )
        return lookup_join(df, lookup_df, ["account_id"], how)

    pending_store = AppendOnlyBatchStore(
        feed,
        "waiting_messages",
        with_arrival_batch(messages_df, 0).schema,
        "account_id",
    )
    schema = enrich(with_arrival_batch(messages_df, 0), bank.accounts, 0, "left").schema
    warehouse.declare(name, schema.add("batch_id", "long"), "batch_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_applied = dimensions.refresh(
            clock(batch_id) if clock else time.time_ns() // 1000, batch_id
        )
        accounts_df = dimensions.read(ACCOUNTS)
        with Snapshot(
            enrich(
                with_arrival_batch(batch_df, batch_id), accounts_df, batch_id, "left"
            ),
            "arrivals",
        ) as snapshot:
            enriched_df = filter_not_null(snapshot.rows, "enriched_batch")
            if files_applied:
                new_accounts_df = accounts_df.filter(F.col("known_since") == batch_id)
                enriched_df = enriched_df.union(
                    enrich(
                        pending_store.before(batch_id),
                        new_accounts_df,
                        batch_id,
                        "inner",
                    )
                )
            warehouse.replace_partition(name, "batch_id", batch_id, enriched_df)
            pending_store.add(
                snapshot.rows.filter("enriched_batch IS NULL").select(
                    *messages_df.columns, "arrived_batch"
                ),
                batch_id,
            )

    def read_output() -> DataFrame:
        unmatched_df = lookup_join(
            pending_store.read(), dimensions.read(ACCOUNTS), ["account_id"], "left_anti"
        )
        return union_by_name([warehouse.table(name).drop("batch_id"), unmatched_df])

    return RunningJob(
        [feed.for_each_batch(name, messages_df, process_batch)], read_output
    )
