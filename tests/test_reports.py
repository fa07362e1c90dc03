"""Tests for batch reports, using a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests import small_bank
from tests.support import assert_rows_equal, at, make_message, collect_rows
from tillstream.plans.reports import batch, logs, snapshots
from tillstream.plans.reports.definitions import OPS_TOTALS
from tillstream.sources import catalog_tables
from tillstream.sources.bank import BankDataset
from tillstream.streaming.reports import stream_ops_totals


def test_reports_match_expected_rows(spark, small_dir):
    assert_rows_equal(
        snapshots.monthly_trend(spark, small_dir), small_bank.EXPECTED_MONTHLY_TREND
    )
    assert_rows_equal(
        snapshots.yearly_trend(spark, small_dir), small_bank.EXPECTED_YEARLY_TREND
    )
    assert_rows_equal(
        snapshots.trans_by_age_gender(spark, small_dir),
        small_bank.EXPECTED_BY_AGE_GENDER,
    )
    assert_rows_equal(
        snapshots.ops_totals(spark, small_dir), small_bank.EXPECTED_OPS_TOTALS
    )


def test_base_year_is_configurable(spark, small_dir):
    years = collect_rows(
        snapshots.yearly_trend(spark, small_dir, base_year=2000), "transaction_year"
    )
    assert_rows_equal(years, [(2093,), (2094,), (2000,), (None,)])


def test_backfill_is_idempotent(spark, odd_dir, warehouse):
    first_run_rows = collect_rows(batch.backfill_reports(spark, odd_dir, warehouse))
    assert_rows_equal(batch.backfill_reports(spark, odd_dir, warehouse), first_run_rows)
    counts_df = batch.report_row_counts(spark, warehouse.root)
    assert sum(row_count for _, row_count in collect_rows(counts_df)) == len(
        first_run_rows
    )
    preview_rows = collect_rows(batch.preview_reports(spark, warehouse.root, size=2))
    assert len(preview_rows) == 8 and set(preview_rows) <= set(first_run_rows)


def test_missing_reports_have_zero_row_count(spark, warehouse):
    assert (
        collect_rows(batch.report_row_counts(spark, warehouse), "row_count")
        == [(0,)] * 4
    )


def test_backfill_does_not_overwrite_streaming_report(spark, small_dir, warehouse):
    stream_ops_totals(spark, small_dir, warehouse)
    with pytest.raises(ValueError, match="running report"):
        batch.backfill_reports(spark, small_dir, warehouse)


def test_export_truncates_toward_zero_and_flags_overflow(spark, make_bank):
    amounts = {
        "010101": "2147483647.99",
        "010201": "2147483648",
        "010301": "-2147483648.99",
        "010401": "-0.99",
    }
    messages = [
        make_message(
            offset, {"trans_id": offset, "date": date, "amount": amounts[date]}
        )
        for offset, date in enumerate(amounts)
    ]
    exported_df = batch.export_reports_delimited(
        spark, make_bank(trans_messages=messages)
    ).filter("report = 'monthly_trend'")
    assert_rows_equal(
        collect_rows(exported_df, "transaction_month", "measure", "overflowed"),
        [(1, 2**31 - 1, False), (2, None, True), (3, -(2**31), False), (4, 0, False)],
    )


def test_delimited_table_round_trips_special_characters(spark):
    labels = [
        None,
        "",
        " ",
        " a ",
        "a|b",
        '"',
        '""',
        "#x",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        "\\N",
        "\\\\N",
        "é学",
    ]
    table_name = f"{catalog_tables.create_scratch_database(spark)}.labels"
    table = catalog_tables.DelimitedTable(
        spark, table_name, {"label": "string", "number": "int"}
    )
    table.declare()
    table.append(
        spark.createDataFrame(list(enumerate(labels)), "number long, label string")
    )
    assert_rows_equal(
        table.read(), [(label, number, False) for number, label in enumerate(labels)]
    )
    assert ('"a|b"|4|false',) in collect_rows(
        spark.read.text(spark.table(table_name).inputFiles())
    )


def test_append_splits_large_partition_into_multiple_files(spark):
    table_name = f"{catalog_tables.create_scratch_database(spark)}.labels"
    table = catalog_tables.DelimitedTable(
        spark, table_name, {"label": "string", "number": "int"}, flagged=False
    )
    table.declare()
    df = spark.range(250_001, numPartitions=1).selectExpr(
        r"'a|\nb' AS label", "int(id) AS number"
    )
    table.append(df)
    assert_rows_equal(
        collect_rows(
            spark.table(table_name).groupBy("_metadata.file_name").count(), "count"
        ),
        [(250_000,), (1,)],
    )
    assert df.exceptAll(table.read()).isEmpty()


def test_append_once_writes_single_file_regardless_of_row_count(spark):
    table_name = f"{catalog_tables.create_scratch_database(spark)}.numbers"
    table = catalog_tables.DelimitedTable(spark, table_name, {"id": "int"})
    table.declare()
    for _ in range(2):
        table.append_once(spark.range(250_001), "batch-0")
    assert_rows_equal(
        spark.table(table_name).groupBy("_metadata.file_name").count(),
        [("batch-0", 250_001)],
    )


def test_append_to_table_resolves_columns_by_name(spark):
    table_name = f"{catalog_tables.create_scratch_database(spark)}.pairs"
    catalog_tables.append_to_table(spark.sql("SELECT 1 AS a, 2 AS b"), table_name)
    catalog_tables.append_to_table(spark.sql("SELECT 4 AS b, 3 AS a"), table_name)
    assert_rows_equal(spark.table(table_name), [(1, 2), (3, 4)])


def test_compaction_keeps_latest_row_per_key_and_hour(spark, make_bank, warehouse):
    events = [
        ("a", 1, 0),
        ("a", 2, 9),
        ("a", None, 10),
        ("a", 4, 3600),
        (None, None, 20),
        (None, 8, 3599),
    ]
    data_dir = make_bank(
        trans_messages=[
            make_message(offset, {"operation": op, "amount": amount}, seconds)
            for offset, (op, amount, seconds) in enumerate(events)
        ]
    )
    log = logs.rebuild_log(
        BankDataset(spark, data_dir).transactions, OPS_TOTALS, warehouse
    )
    assert log.read().count() == 5
    expected = [
        ("a", at(0), 3.0, 2, False),
        ("a", at(3600), 7.0, 1, True),
        (None, at(0), 8.0, 2, True),
    ]
    for _ in range(2):
        assert_rows_equal(
            collect_rows(
                log.compact(),
                "operation",
                "hour_start",
                "total",
                "log_rows",
                "is_current",
            ),
            expected,
        )
    assert_rows_equal(spark.table(log.create_current_view()), [("a", 7.0), (None, 8.0)])
