"""Upsert delivered corrections into the history and client tables, keeping the latest record per key."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null
from tillstream.operators.joins import skew_aware_join, prefilter_by_keys
from tillstream.operators.staged_files import get_latest_delivered_rows, parse_lines
from tillstream.plans.loading.quarantine import write_quarantine
from tillstream.schemas import CLIENTS, HISTORY, TableSpec
from tillstream.sources.bank import BankDataset
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Target, Warehouse, open_target

_MERGED_HISTORY_SCHEMA = f"{HISTORY.ddl}, merged_at timestamp, merged_as string"


def _deduplicate_and_quarantine(
    staged: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> Snapshot:
    """Return the latest valid record per key and write invalid lines to the `<name>_quarantine` table."""
    with parse_lines(staged, [spec]) as parsed:
        write_quarantine(warehouse, f"{spec.name}_quarantine", parsed.rows)
        return Snapshot(get_latest_delivered_rows(parsed.rows, spec), "winners")


def merge_transaction_files(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    source: str | None = None,
    ids_per_partition: int = 10_000_000,
) -> DataFrame:
    """Merge delivered transaction files into the target's copy of the history.

    Each record replaces all rows with its trans_id, or is inserted if there are none. Upserted rows
    store the merge time in `merged_at` and either `inserted` or `replaced` in `merged_as`.
    The table is range-partitioned by trans_id, and only partitions with incoming records are merged.
    Returns the full merged history with each row's `action` in this run: `inserted`, `replaced` or `kept`.
    """
    bank = BankDataset(spark, data_dir)
    warehouse = open_target(spark, target)
    partitioning = Partitioning.by_range("trans_id", ids_per_partition)
    table = KeyedTable(
        warehouse, HISTORY.name, _MERGED_HISTORY_SCHEMA, ["trans_id"], partitioning
    )
    now = F.lit(datetime.datetime.now(datetime.UTC))

    def upsert(existing: DataFrame, updates: Snapshot) -> DataFrame:
        known_ids = prefilter_by_keys(
            existing.select("trans_id"), updates.rows.select("trans_id"), updates.count
        ).distinct()
        changes = (
            updates.rows.select(*HISTORY.columns, now.alias("merged_at"))
            .join(
                known_ids.withColumn("merged_as", F.lit("replaced")), "trans_id", "left"
            )
            .fillna({"merged_as": "inserted"})
        )
        return skew_aware_join(
            existing, updates, ["trans_id"], "left_anti"
        ).unionByName(changes)

    with _deduplicate_and_quarantine(
        bank.deliveries(source), HISTORY, warehouse
    ) as updates:
        if table.exists():
            table.update(updates.rows.to(table.schema), upsert)
        else:
            table.create(upsert(bank.history.to(table.schema), updates))
    action = F.when(F.col("merged_at") == now, F.col("merged_as")).otherwise("kept")
    return table.read().select(*HISTORY.columns, action.alias("action"))


def upsert_clients(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Refresh the target's client table from delivered files; see `refresh_dimension`."""
    bank = BankDataset(spark, data_dir)
    return refresh_dimension(
        bank.deliveries(source), CLIENTS, bank, open_target(spark, target)
    )


def refresh_dimension(
    staged: DataFrame, spec: TableSpec, bank: BankDataset, warehouse: Warehouse
) -> DataFrame:
    """Upsert staged records into a warehouse dimension table. Foreign keys are not validated.

    Returns the full table with each row's `action`: `inserted`, `updated` or `unchanged`.
    """
    warehouse.recover(spec.name)
    existing = (warehouse if warehouse.has(spec.name) else bank).read(spec)
    row_struct = F.struct(*spec.columns)
    action = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") != row_struct, "updated"
    )
    with _deduplicate_and_quarantine(staged, spec, warehouse) as updates:
        joined = updates.rows.join(
            existing.select(spec.key, row_struct.alias("before")), spec.key, "left"
        )
        changes = Snapshot(
            filter_not_null(
                joined.select(*spec.columns, action.alias("action")), "action"
            ),
            "changes",
        )
    if changes.count or not warehouse.has(spec.name):
        unchanged = skew_aware_join(existing, changes, [spec.key], "left_anti")
        warehouse.rewrite(spec.name, unchanged.unionByName(changes.rows.drop("action")))
    refreshed = warehouse.read(spec).join(
        changes.rows.select(spec.key, "action"), spec.key, "left"
    )
    return refreshed.fillna({"action": "unchanged"})
