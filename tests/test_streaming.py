"""Tests for streaming jobs across micro-batches, restarts, batch replays and failures.

All messages, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import small_bank
from tests.support import (
    assert_rows_equal,
    at,
    make_delivery,
    make_message,
    rows_moved,
    collect_rows,
    session_settings,
    write_rows,
)
from tillstream.plans.reports.definitions import MONTHLY_TREND, OPS_TOTALS
from tillstream.plans.reports.logs import compact_report_logs
from tillstream.schemas import ACCOUNTS, MESSAGES, STAGED_LINES
from tillstream.sources.bank import BankDataset
from tillstream.sources.catalog_tables import (
    DelimitedTable,
    list_tables,
    create_scratch_database,
)
from tillstream.sources.filesystem import StoragePath
from tillstream.sources.topics import FolderTopic
from tillstream.sources.update_log import UpdateLog
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import (
    accounts,
    distinct,
    landing,
    monitoring,
    reports,
    transfers,
)
from tillstream.streaming.declared_reports import start_catalog_reports
from tillstream.streaming.feed import Feed
from tillstream.streaming.live_dimensions import (
    start_deferred_enrichment,
    start_live_age_gender_report,
)
from tillstream.streaming.memory import AppendOnlyBatchStore


@pytest.fixture
def send(tmp_path):
    """Return a function that publishes messages to the topic as a single file."""
    return lambda rows: write_rows(
        tmp_path / "trans.parquet" / f"from{rows[0][0]}.parquet", MESSAGES, rows
    )


@pytest.fixture
def new_feed(spark, tmp_path, warehouse):
    """Return a factory for feeds that share only on-disk state, to simulate restarts."""

    def build_feed(starting_offset="earliest", **settings):
        topic = FolderTopic(spark, str(tmp_path), starting_offset=starting_offset)
        return Feed(
            topic,
            Warehouse(spark, warehouse.root),
            **{"drain": True, "state_partitions": 2} | settings,
        )

    return build_feed


def drop_last_commits(warehouse):
    """Delete each query's last checkpoint commit to simulate a crash after the write and force a batch replay."""
    for commits_dir in Path(warehouse.root).glob("_checkpoints/*/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


JOBS = {
    "topic_reports": reports.start_all_reports,
    "ops_progress": lambda feed, bank: reports.start_report(feed, reports.OPS_PROGRESS),
    "transactions": lambda feed, bank: landing.start_decoding(feed),
    "enriched_transactions": landing.start_enrichment,
    "distinct_trend": lambda feed, bank: distinct.start_distinct_trend(feed),
    "caught_up_totals": lambda feed, bank: distinct.start_catch_up(feed, bank.history),
    "current_balances": lambda feed, bank: accounts.start_current_balances(feed),
    "account_sessions": lambda feed, bank: accounts.start_account_sessions(feed),
    "traffic_windows": monitoring.start_traffic_windows,
    "debit_alerts": lambda feed, bank: monitoring.start_debit_velocity(feed),
    "anomaly_scores": lambda feed, bank: monitoring.start_anomaly_scores(
        feed, bank.history
    ),
    "transfer_confirmations": lambda feed, bank: transfers.start_transfer_confirmation(
        feed
    ),
}


def test_update_log_records_changed_groups_per_batch_and_supports_compaction(
    spark, send, new_feed, warehouse
):
    job = reports.start_report(new_feed(drain=False, refresh_seconds=0), MONTHLY_TREND)
    assert job.read().isEmpty()
    for batch in small_bank.BATCHES:
        send(batch)
        job.catch_up()
    job.stop()
    assert_rows_equal(
        collect_rows(warehouse.table("monthly_trend"), "batch_id", *job.read().columns),
        [
            (0, 1, 2, 140.5),
            (0, 2, 1, 10.25),
            (1, 1, 3, 241.0),
            (1, 2, 3, 17.25),
            (2, None, 0, 3.0),
        ],
    )
    assert (
        sum(
            row_count
            for (row_count,) in collect_rows(
                compact_report_logs(spark, warehouse), "log_rows"
            )
        )
        == 5
    )
    send([make_message(8, {"trans_id": 8, "date": 940301, "amount": 1})])
    assert_rows_equal(
        reports.start_report(new_feed(), MONTHLY_TREND).result(),
        [*small_bank.EXPECTED_MONTHLY_TREND, (3, 1, 1.0)],
    )


def test_auto_compacted_log_is_idempotent_on_batch_replay(send, new_feed, warehouse):
    for batch in small_bank.BATCHES:
        send(batch)
        reports.start_report(new_feed(compact_every=2), MONTHLY_TREND).wait()
    drop_last_commits(warehouse)
    assert_rows_equal(
        reports.start_report(new_feed(compact_every=2), MONTHLY_TREND).result(),
        small_bank.EXPECTED_MONTHLY_TREND,
    )
    assert warehouse.location("monthly_trend").entries() == ["segment=-1", "segment=2"]
    assert (
        sum(
            row_count
            for (row_count,) in collect_rows(
                warehouse.table("monthly_trend"), "log_rows"
            )
        )
        == 5
    )


def test_all_reports_pick_up_new_messages_and_dimension_changes(
    spark, make_bank, send, new_feed, warehouse
):
    bank = BankDataset(spark, make_bank(**small_bank.DIMENSION_ROWS))
    job = reports.start_all_reports(new_feed(drain=False, refresh_seconds=0), bank)
    send(
        [make_message(1, {"account_id": 20, "amount": 10}), make_message(2, "{broken")]
    )
    job.catch_up()
    write_rows(Path(bank.path(ACCOUNTS.name)), ACCOUNTS, [(20, 1, "weekly", "930115")])
    send([make_message(3, {"account_id": 20, "amount": 40})])
    job.catch_up()
    job.stop()
    means = collect_rows(
        job.read().filter("report = 'trans_by_age_gender'"), "age_levels", "measure"
    )
    assert_rows_equal(means, [("young", (10 + 2 * 40) / 3), ("senior", 40.0)])
    assert_rows_equal(
        warehouse.table("rejected_messages"),
        [(2, at(0), "not_json_object", b"{broken")],
    )


def test_partially_written_batch_is_appended_exactly_once(
    spark, warehouse, monkeypatch
):
    df = spark.range(0, 9, 1, 3)
    original_move_to = StoragePath.move_to
    warehouse.declare("ids", df.schema)

    def move_then_fail(file, target):
        original_move_to(file, target)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StoragePath, "move_to", move_then_fail)
        warehouse.append_once("ids", df, 0)
    (first_file,) = warehouse.location("ids").entries()
    for _ in range(2):
        warehouse.append_once("ids", df, 0)
    assert first_file in warehouse.location("ids").entries()
    assert_rows_equal(warehouse.table("ids"), df)


def test_running_report_applies_dimension_updates_at_delivery_time(
    spark, make_bank, send, new_feed, warehouse
):
    account_update = make_delivery(
        1, {"account.csv": ["account_id;district_id", "20;1"]}, seconds=100
    )
    client_update = make_delivery(
        2,
        {"client.csv": ["client_id,district_id,gender,age_levels", "1,1,F,adult"]},
        seconds=200,
    )
    bank = BankDataset(
        spark,
        make_bank(
            **small_bank.DIMENSION_ROWS, staged_lines=account_update + client_update
        ),
    )
    job = start_live_age_gender_report(new_feed(drain=False, refresh_seconds=0), bank)
    for offset, (amount, seconds) in enumerate([(10, 99), (20, 100), (40, 200)]):
        send([make_message(offset, {"account_id": 20, "amount": amount}, seconds)])
        job.catch_up()
    job.stop()
    drop_last_commits(warehouse)
    send([make_message(3, {"account_id": 20, "amount": 80}, 0)])
    assert_rows_equal(
        start_live_age_gender_report(new_feed(), bank).result(),
        [
            ("young", "F", (10 + 2 * 20 + 40 + 80) / 5),
            ("senior", "M", (20 + 40 + 80) / 3),
            ("adult", "F", 60.0),
        ],
    )


def test_ops_totals_use_default_trigger_and_other_reports_trigger_every_ten_seconds(
    spark, small_dir, new_feed, monkeypatch
):
    triggers, trigger = [], DataStreamWriter.trigger
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kw: triggers.append(kw) or trigger(self, **kw),
    )
    reports.start_report(new_feed(drain=False), OPS_TOTALS).stop()
    assert triggers == []
    reports.start_all_reports(
        new_feed(drain=False), BankDataset(spark, small_dir)
    ).stop()
    assert triggers == [{"processingTime": "10 seconds"}] * 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_one_failing_report_fails_the_job(spark, send, new_feed, tmp_path):
    send(small_bank.MESSAGES)
    job = reports.start_all_reports(
        new_feed(drain=False, refresh_seconds=0),
        BankDataset(spark, str(tmp_path / "absent")),
    )
    with pytest.raises(StreamingQueryException, match="absent"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_start_without_checkpoint_rejects_non_empty_log(
    spark, small_dir, new_feed, warehouse
):
    reports.stream_ops_totals(spark, small_dir, warehouse)
    for _ in range(2):
        with pytest.raises(FileExistsError, match="no saved progress"):
            reports.start_report(new_feed(), OPS_TOTALS)


@pytest.mark.parametrize("starting_offset", ["latest", 3])
def test_restart_consumes_messages_after_starting_offset(
    send, new_feed, starting_offset
):
    send(small_bank.BATCHES[0])
    landing.start_archive(new_feed(starting_offset)).wait()
    send(small_bank.BATCHES[1])
    assert_rows_equal(
        landing.start_archive(new_feed(starting_offset)).result(), small_bank.BATCHES[1]
    )


def test_batch_store_compaction_keeps_last_batch_replayable(spark, new_feed, warehouse):
    store = AppendOnlyBatchStore(
        new_feed(), "ids", spark.range(0).schema, "id", fold_every=3
    )
    for batch_id in (0, 1, 2, 3, 3):
        store.add(spark.range(batch_id, batch_id + 1), batch_id)
        assert_rows_equal(store.read(), [(key,) for key in range(batch_id + 1)])
    assert [
        folder.name for folder in Path(warehouse.path("ids")).glob("*/batch_id=*")
    ] == ["batch_id=3"]
    assert_rows_equal(store.before(3), [(0,), (1,), (2,)])


def test_late_message_merges_two_sessions(send, new_feed):
    send(
        [
            make_message(n, {"account_id": 1, "amount": 1}, seconds)
            for n, seconds in enumerate([0, 600, 900.000001])
        ]
    )
    assert accounts.start_account_sessions(new_feed()).result().count() == 3
    send([make_message(3, {"account_id": 1}, 300)])
    assert_rows_equal(
        accounts.start_account_sessions(new_feed()).result(),
        [(1, at(0), at(600), 3, 2), (1, at(900.000001), at(900.000001), 1, 1)],
    )


def test_debit_alerts_keep_ids_but_not_amounts_in_deduplication_state(send, new_feed):
    def make_debit(offset, account_id, trans_id, amount, seconds=0):
        fields = {
            "type": "debit",
            "account_id": account_id,
            "trans_id": trans_id,
            "amount": amount,
        }
        return make_message(offset, fields, seconds)

    debits = [(1, trans_id, trans_id) for trans_id in range(5)] + [
        (2, trans_id, None) for trans_id in (0, 1, 2, 3, 3)
    ]
    send(
        [
            make_debit(offset, *fields)
            for offset, fields in enumerate([*debits, (1, None, 500), (None, 9, 500)])
        ]
    )
    job = monitoring.start_debit_velocity(new_feed())
    assert_rows_equal(job.result(), [(1, at(-300), 5, 4), (1, at(0), 5, 4)])
    state_operators = {
        operator.operatorName: operator
        for operator in job.queries[-1].recentProgress[0].stateOperators
    }
    assert state_operators["dedupe"].numRowsUpdated == 2 * (5 + 4)
    send(
        [
            make_debit(20, 1, 0, 99, 300),
            make_debit(21, 2, 3, None, 300),
            make_debit(22, 2, 4, None, -1),
        ]
    )
    assert_rows_equal(
        monitoring.start_debit_velocity(new_feed()).result(),
        [(1, at(-300), 5, 4), (1, at(0), 5, 99), (2, at(-300), 5, None)],
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}],
)
def test_debit_alerts_track_state_row_count_only_when_configured(
    spark, send, new_feed, settings
):
    send([make_message(0, {"type": "debit", "account_id": 1, "trans_id": 1})])
    with session_settings(spark, settings):
        job = monitoring.start_debit_velocity(new_feed())
    job.wait()
    state_operators = job.queries[-1].recentProgress[0].stateOperators
    assert [operator.numRowsTotal > 0 for operator in state_operators] == [
        bool(settings)
    ] * 2


def test_credits_match_debits_across_batches_within_inclusive_tolerance(send, new_feed):
    def leg(offset, trans_type, amount, seconds):
        account_id, counterparty = (1, 2) if trans_type == "debit" else (2, 1)
        fields = {
            "type": trans_type,
            "bank": "OWN",
            "account_id": account_id,
            "account": counterparty,
            "amount": amount,
        }
        return make_message(offset, fields, seconds)

    delays = [600, -600, 600.000001, -600.000001]
    send(
        [leg(amount, "debit", amount, 0) for amount in range(4)]
        + [leg(4, "credit", 9, 0)]
    )
    transfers.start_transfer_confirmation(new_feed()).wait()
    send(
        [
            leg(10 + amount, "credit", amount, delay)
            for amount, delay in enumerate(delays)
        ]
        + [leg(14, "debit", 9, 5)]
    )
    result_df = transfers.start_transfer_confirmation(new_feed()).result()
    assert dict(collect_rows(result_df, "debit_offset", "credit_offset")) == {
        0: 10,
        1: 11,
        2: None,
        3: None,
        14: 4,
    }


def test_deduplication_keeps_lowest_offset_across_batches(
    spark, make_bank, send, new_feed, warehouse
):
    history = BankDataset(
        spark,
        make_bank(trans_history=[{"trans_id": 3, "operation": "old", "amount": 5}]),
    ).history

    def make_txn(offset, trans_id, year, amount):
        return make_message(
            offset,
            {
                "trans_id": trans_id,
                "date": f"{year}0101",
                "operation": str(year),
                "amount": amount,
            },
        )

    batches = [
        [
            make_txn(90, 1, 97, 1),
            make_txn(91, 1, 97, 1),
            make_txn(92, 2, 99, 4),
            make_txn(93, 3, 96, 1),
        ],
        [make_txn(50, 1, 98, 99), make_txn(51, 2, 99, 4), make_txn(95, 2, 95, 1)],
        [make_txn(10, 1, 99, None), make_txn(11, 2, 99, None), make_txn(12, 3, 96, 2)],
    ]
    for batch in [*batches, None]:
        if batch:
            send(batch)
        else:
            drop_last_commits(warehouse)
        jobs = [
            distinct.start_distinct_trend(new_feed()),
            distinct.start_catch_up(new_feed(), history),
        ]
        trend_df, totals_df = (job.result() for job in jobs)
    assert_rows_equal(trend_df, [(1999, 1, 2, None, 6), (1996, 1, 1, 2, 1)])
    assert_rows_equal(totals_df, [("old", 1, 0, 5), ("99", 0, 2, None)])


@pytest.mark.parametrize(
    "definition",
    [
        "distinct_trend",
        "caught_up_totals",
        "current_balances",
        "account_sessions",
        "debit_alerts",
        "transfer_confirmations",
    ],
)
def test_small_batch_io_stays_bounded_on_ten_times_larger_table(
    spark, make_bank, tmp_path, definition
):
    start = (
        JOBS[definition]
        if definition != "current_balances"
        else lambda feed, _: accounts.start_current_balances(feed, 40)
    )

    def make_batch(trans_ids, first_offset):
        """Generate messages at a rate of 300 per hour, with six per account."""
        fields = {
            "date": "020101",
            "type": "debit",
            "amount": 1,
            "balance": 1,
            "bank": "OWN",
            "account": 7,
        }
        return [
            make_message(
                first_offset + i,
                fields | {"trans_id": trans_id, "account_id": trans_id // 6},
                12 * trans_id,
            )
            for i, trans_id in enumerate(trans_ids)
        ]

    def measure_batch_io(size):
        folder = tmp_path / str(size)
        bank = BankDataset(
            spark,
            make_bank(
                trans_history=[{"trans_id": trans_id} for trans_id in range(0, size, 2)]
            ),
        )
        feed = Feed(
            FolderTopic(spark, str(folder)),
            Warehouse(spark, str(folder)),
            drain=True,
            state_partitions=2,
        )
        write_rows(
            folder / "trans.parquet" / "backlog.parquet",
            MESSAGES,
            make_batch(range(size), 0),
        )
        start(feed, bank).wait()
        write_rows(
            folder / "trans.parquet" / "batch.parquet",
            MESSAGES,
            make_batch([0, *range(size - 6, size + 6)], size),
        )
        with rows_moved(spark) as io_metrics:
            start(feed, bank).wait()
        return io_metrics

    small_io = measure_batch_io(1_200)
    large_io = measure_batch_io(12_000)
    assert (
        0 < large_io["read"] <= 2 * small_io["read"]
        and 0 < large_io["written"] <= 2 * small_io["written"]
    )


def test_enrichment_is_deferred_until_account_arrives_even_if_staged_late(
    spark, make_bank, send, new_feed, warehouse
):
    newer_delivery = make_delivery(
        1, {"account.csv": ["account_id;district_id", "10;5"]}, seconds=100
    )
    older_delivery = make_delivery(
        2, {"account.csv": ["account_id;district_id", "10;4", "20;6"]}, seconds=50
    )
    bank = BankDataset(spark, make_bank(staged_lines=newer_delivery))
    send(
        [
            make_message(offset, {"account_id": account_id})
            for offset, account_id in enumerate([10, 20, 30, None])
        ]
    )
    start_deferred_enrichment(new_feed(), bank).wait()
    write_rows(
        Path(bank.path(STAGED_LINES.name)),
        STAGED_LINES,
        newer_delivery + older_delivery,
    )
    send([make_message(4, {"account_id": 10})])
    start_deferred_enrichment(new_feed(), bank).wait()
    drop_last_commits(warehouse)
    result_df = start_deferred_enrichment(new_feed(), bank).result()
    assert_rows_equal(
        collect_rows(
            result_df, "msg_offset", "arrived_batch", "enriched_batch", "district_id"
        ),
        [(0, 0, 0, 5), (1, 0, 1, 6), (2, 0, None, None), (4, 1, 1, 5)],
    )


def test_catalog_reports_preserve_existing_schema_and_rows_and_append_each_batch_once(
    spark, small_dir, send, new_feed, warehouse
):
    database = create_scratch_database(spark)
    schema = {
        "transaction_amount": "tinyint",
        "transaction_count": "int",
        "transaction_month": "int",
    }
    table = DelimitedTable(spark, f"{database}.monthly_trend", schema, flagged=False)
    table.declare()
    spark.sql(f"INSERT INTO {table.name} VALUES (9, 9, 9)")
    for batch in small_bank.BATCHES[:2]:
        send(batch)
        start_catalog_reports(
            new_feed(), BankDataset(spark, small_dir), database
        ).wait()
        drop_last_commits(warehouse)
    assert_rows_equal(
        spark.table(table.name),
        [(9, 9, 9), (None, 2, 1), (10, 1, 2), (None, 3, 1), (17, 3, 2)],
    )
    assert list_tables(spark, database) == {
        "monthly_trend",
        "yearly_trend",
        "trans_by_age_gender",
    }


def test_current_view_reflects_appends_and_compaction(spark, warehouse):
    log = UpdateLog(warehouse, "followed", ["operation"])
    batches = [
        spark.createDataFrame([("fee", total)], "operation string, total double")
        for total in (1.0, 5.0)
    ]
    log.declare(batches[0].schema)
    log.append(batches[0], 0)
    view = log.create_current_view()
    assert collect_rows(spark.table(view)) == [("fee", 1.0)]
    for modify_log in (lambda: log.append(batches[1], 1), log.compact):
        modify_log()
        assert collect_rows(spark.table(view)) == [("fee", 5.0)]


def test_report_refreshes_on_trigger_interval(send, new_feed):
    job = reports.start_report(new_feed(drain=False, refresh_seconds=2), MONTHLY_TREND)
    for batch in small_bank.BATCHES[:2]:
        job.catch_up()
        send(batch)
    job.catch_up()
    job.stop()
    start_times = [
        progress.timestamp
        for progress in job.queries[0].recentProgress
        if progress.numInputRows
    ]
    assert [
        datetime.datetime.fromisoformat(start).timestamp() % 2 < 0.5
        for start in start_times
    ] == [True, True]
    assert_rows_equal(job.read(), small_bank.EXPECTED_MONTHLY_TREND[:2])
