"""Tests for interrupted rewrites, sharded upserts, catalog registration and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import small_bank
from tests.support import assert_rows_equal, collect_rows, session_settings
from tillstream.sources import scratch
from tillstream.sources.database import Database
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.accounts import stream_account_sessions
from tillstream.streaming.reports import stream_ops_totals

PAIRS_SCHEMA = "id bigint, amount bigint"


def open_table(warehouse):
    return KeyedTable(warehouse, "pairs", PAIRS_SCHEMA, ["id"], shard_rows=30)


def list_data_files(warehouse):
    return set(Path(warehouse.path("pairs")).rglob("part-*"))


def test_upsert_rewrites_only_affected_shards(spark, warehouse):
    open_table(warehouse).create(
        spark.range(100).selectExpr("nullif(id, 0) AS id", "0 AS amount"), 100
    )
    before = list_data_files(warehouse)
    table = open_table(warehouse)
    table.upsert(spark.createDataFrame([(None, 7)], PAIRS_SCHEMA))
    assert [
        len({file.parent for file in files})
        for files in (before, before & list_data_files(warehouse))
    ] == [4, 3]
    assert_rows_equal(table.read(), [(None, 7)] + [(key, 0) for key in range(1, 100)])


def test_shard_count_grows_with_table_size(spark, warehouse):
    shard_counts = []
    for batch_id, (start, end) in enumerate([(0, 20), (10, 40), (0, 150)]):
        open_table(warehouse).add_once(
            spark.range(start, end).selectExpr("id", "1 AS amount"), batch_id
        )
        shard_counts.append(len(warehouse.location("pairs").entries()))
    assert shard_counts == [1, 2, 8]
    assert_rows_equal(
        open_table(warehouse).read(),
        [(n, 1 + (n < 20) + (10 <= n < 40)) for n in range(150)],
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, warehouse):
    table = KeyedTable(
        warehouse, "pairs", PAIRS_SCHEMA, ["id"], Partitioning.by_range("id", 10)
    )
    table.create(
        spark.range(0, 120_000, 1, 6).selectExpr("NULL AS id", "0 AS amount"), 120_000
    )
    assert len(list_data_files(warehouse)) == 3


def test_skewed_key_write_tasks_scale_with_size_when_row_count_is_unknown(
    spark, warehouse
):
    table = KeyedTable(
        warehouse, "pairs", PAIRS_SCHEMA, ["id"], Partitioning.by_range("id", 10)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        table.create(
            spark.range(0, 12_000, 1, 12).selectExpr("NULL AS id", "id AS amount")
        )
    assert len(list_data_files(warehouse)) == 12
    assert_rows_equal(table.read(), [(None, amount) for amount in range(12_000)])


def test_next_run_completes_interrupted_rewrite(spark, warehouse, monkeypatch):
    table = open_table(warehouse)
    increments_df = spark.createDataFrame([(1, 10), (3, 30)], PAIRS_SCHEMA)
    table.add_once(spark.createDataFrame([(1, 1), (2, 2)], PAIRS_SCHEMA), 0)

    def fail_during_publish(*_):
        for file in Path(warehouse.path("pairs")).rglob("part-*"):
            file.unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Warehouse, "_publish", fail_during_publish)
        table.add_once(increments_df, 1)
    open_table(warehouse).add_once(increments_df, 1)
    open_table(warehouse).add_once(increments_df, 2)
    assert_rows_equal(open_table(warehouse).read(), [(1, 21), (2, 2), (3, 60)])


def test_keyed_table_rejects_existing_unsharded_table(spark, warehouse):
    warehouse.append("pairs", spark.createDataFrame([(1, 1)], PAIRS_SCHEMA))
    with pytest.raises(ValueError, match="not partitioned by shard"):
        open_table(warehouse)


def test_tables_can_be_registered_in_catalog(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="listed")
    stream_ops_totals(spark, small_dir, warehouse)
    stream_account_sessions(spark, small_dir, warehouse)
    warehouse.replace("plain", spark.range(3))
    assert_rows_equal(
        collect_rows(spark.table("listed.ops_totals"), "operation", "total"),
        small_bank.EXPECTED_OPS_TOTALS,
    )
    assert [
        spark.table(f"listed.{name}").count() for name in ("hourly_sessions", "plain")
    ] == [4, 3]


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_local_scratch_dir_and_embedded_database_are_rejected_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(cluster_spark, "any")
    with pytest.raises(RuntimeError, match="embedded"):
        Database.embedded(cluster_spark)


def test_scratch_scope_cleans_up_its_own_tables_even_on_failure(spark):
    def create_scratch_dir():
        folder = scratch.new_scratch_folder(spark, "table")
        folder.make_folder()
        return folder

    unscoped_dir = create_scratch_dir()
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope():
        outer_dir = create_scratch_dir()
        with scratch.scratch_scope():
            inner_dir = create_scratch_dir()
        assert outer_dir.exists() and not inner_dir.exists()
        with scratch.Snapshot(spark.range(3), "discarded_early"):
            raise ZeroDivisionError
    assert (
        unscoped_dir.exists()
        and not outer_dir.exists()
        and create_scratch_dir().exists()
    )
