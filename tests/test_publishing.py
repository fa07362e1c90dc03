"""Tests for publishing, resampling and Kafka logic that does not require a broker."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    assert_rows_equal,
    at,
    collect_records,
    collect_rows,
    read_table_rows,
)
from tillstream.operators.sampling import sample_with_replacement
from tillstream.plans.loading import publishing
from tillstream.plans.quality.inspection import history_payloads
from tillstream.schemas import HISTORY
from tillstream.sources.bank import BankDataset
from tillstream.sources.topics import FolderTopic, KafkaTopic, to_message_envelope


def read_history(data_dir):
    return [tuple(row.values()) for row in read_table_rows(data_dir, HISTORY.name)]


def test_every_row_is_published_unchanged(spark, odd_dir, make_bank):
    edge_case_row = (
        -(2**63),
        None,
        "000101",
        "\x00\n\\",
        "\U0001f600",
        "9999999999999999.99",
        "-0.01",
        "",
        " ",
        "NaN",
    )
    data_dir = make_bank(trans_history=[*read_history(odd_dir), edge_case_row])
    published_rows = collect_records(publishing.publish_transactions(spark, data_dir))
    payloads = [row.pop("payload") for row in published_rows]
    assert [
        json.loads(payload, parse_float=Decimal) for payload in payloads
    ] == published_rows
    assert_rows_equal(
        [tuple(row.values()) for row in published_rows], read_history(data_dir)
    )
    assert_rows_equal(
        history_payloads(spark, data_dir), [(payload,) for payload in payloads]
    )


def test_republishing_continues_from_last_offset(spark, odd_dir, warehouse):
    publishing.publish_transactions(spark, odd_dir, warehouse)
    publishing.publish_transactions(spark, odd_dir, warehouse, draws=25)
    messages = sorted(
        collect_rows(
            FolderTopic(spark, warehouse.root, "trans").read(),
            "msg_offset",
            "timestamp",
        )
    )
    assert len(dict(messages)) == len(read_history(odd_dir)) + 25
    assert messages[-26][1] < messages[-25][1] == messages[-1][1]


def test_publishing_raises_on_unwritable_target(spark, odd_dir, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        publishing.publish_transactions(spark, odd_dir, str(tmp_path / "file"))


def test_resampling_is_uniform_and_independent(spark, sample_dir):
    source_rows = read_history(sample_dir)
    sampled_rows = collect_rows(publishing.resample_transactions(spark, sample_dir))
    assert sorted(row[0] for row in sampled_rows) == list(
        range(1, len(source_rows) + 1)
    )
    distinct_sampled_rows = {row[1:] for row in sampled_rows}
    assert distinct_sampled_rows <= set(source_rows)
    for column_index in map(
        list(HISTORY.columns).index, ("account_id", "operation", "date")
    ):
        observed_counts = Counter(row[1 + column_index] for row in sampled_rows)
        for value, expected in Counter(
            row[column_index] for row in source_rows
        ).items():
            assert abs(observed_counts[value] - expected) <= 6 * math.sqrt(expected) + 6
    singleton_rows = {row for row, count in Counter(source_rows).items() if count == 1}
    assert len(singleton_rows - distinct_sampled_rows) / len(
        singleton_rows
    ) == pytest.approx(1 / math.e, abs=3 / math.sqrt(len(singleton_rows)))


def test_sample_depends_only_on_data_and_seed(spark, odd_dir):
    history_df = BankDataset(spark, odd_dir).history
    sampled_rows = collect_rows(sample_with_replacement(history_df, 300, seed=5))
    assert_rows_equal(
        sample_with_replacement(history_df.repartition(7, "date"), 300, seed=5),
        sampled_rows,
    )
    assert set(collect_rows(sample_with_replacement(history_df, 300, seed=6))) != set(
        sampled_rows
    )


def test_duplicate_rows_are_sampled_proportionally(spark, make_bank, empty_dir):
    data_dir = make_bank(
        trans_history=[{}] * 900 + [{"trans_id": trans_id} for trans_id in range(100)]
    )
    sampled_df = publishing.resample_transactions(spark, data_dir, draws=5_000)
    assert sampled_df.filter("trans_id IS NULL").count() == pytest.approx(
        4_500, abs=130
    )
    assert publishing.resample_transactions(spark, empty_dir).isEmpty()


def test_sample_size_matches_fraction(spark, odd_dir):
    source_rows = read_history(odd_dir)
    sampled_rows = collect_rows(
        publishing.sample_transactions(spark, odd_dir, fraction=3)
    )
    assert set(sampled_rows) <= set(source_rows)
    assert len(sampled_rows) == pytest.approx(3 * len(source_rows), rel=0.1)


def test_kafka_options(spark):
    # The broker address is a dummy value.
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        starting_offset=42,
        max_messages_per_batch=1000,
        min_partitions=64,
    )
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "trans",
        "startingOffsets": '{"trans": {"0": 42}}',
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "trans",
    }


def test_kafka_offsets_are_unique_across_partitions(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "trans", partition, 7, at(0)) for partition in (0, 1)], schema
    )
    assert_rows_equal(
        to_message_envelope(kafka_df), [(7, b"{}", at(0)), (2**48 + 7, b"{}", at(0))]
    )
