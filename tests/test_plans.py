"""Tests for physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    session_settings,
)
from tillstream.operators.joins import BROADCAST_ROWS_SETTING, HotKeys, lookup_join
from tillstream.plans.analytics import clients, distributions, districts, trends
from tillstream.plans.ledger import balances, patterns, products
from tillstream.plans.loading.merges import merge_transaction_files
from tillstream.plans.network.money_flow import trace_funds
from tillstream.plans.quality import tables, topic
from tillstream.plans.reports import snapshots
from tillstream.sources.bank import BankDataset
from tillstream.sources.topics import FolderTopic
from tillstream.sql_definitions import SqlDefinitions
from tillstream.streaming.distinct import stream_catch_up_after_backfill
from tillstream.streaming.feed import Feed
from tillstream.streaming.landing import start_enrichment

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# AQE thresholds for splitting skewed partitions, scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.3,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of, how):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(20_000).selectExpr("id div 2 AS key").groupBy("key").count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = (
            lookup_join(skewed_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.max(F.hash("*")))
        )
        result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_stream_enrichment_uses_skew_join_for_hot_account(
    spark, sample_dir, warehouse, plan_of, monkeypatch
):
    batches = []
    monkeypatch.setattr(
        warehouse,
        "replace_partition",
        lambda *args: batches.append(args[-1]) or args[-1].collect(),
    )
    feed = Feed(
        FolderTopic(spark, sample_dir, "trans_messages", min_partitions=4),
        warehouse,
        drain=True,
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        start_enrichment(feed, BankDataset(spark, sample_dir)).wait()
    assert "skew=true" in plan_of(batches[0])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_avoids_skewed_partitions(spark, how):
    skewed_df = spark.range(0, 6_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id END AS key"
    )
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = HotKeys(skewed_df, ["key"], min_rows=100).join(
            skewed_df, lookup_df, how
        )
        assert max(
            collect_rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        ) <= (500,)
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "job",
    [
        snapshots.trans_by_age_gender,
        tables.check_foreign_keys,
        topic.reconcile_topic_with_history,
        trends.account_cohort_activity,
        districts.region_district_rollup,
        districts.top_accounts_per_district,
        clients.owner_age_gender,
        clients.client_vs_district,
        distributions.amount_percentiles,
        balances.balance_breaks,
        patterns.unusual_debits,
        patterns.match_internal_transfers,
        products.loan_arrears,
        products.card_issue_effect,
    ],
)
def test_plan_has_no_cartesian_product_python_udf_forced_broadcast_or_single_partition(
    spark, sample_dir, plan_of, job
):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.findall(
            "Cartesian|Broadcast|Python|SinglePartition",
            plan_of(job(spark, sample_dir)),
        )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (merge_transaction_files, "merged_history"),
        (stream_catch_up_after_backfill, "caught_up_totals"),
        (trace_funds, "traced_funds"),
    ],
)
def test_results_match_sql_above_broadcast_threshold(spark, odd_dir, job, definition):
    with session_settings(spark, NO_BROADCAST_CONF | {BROADCAST_ROWS_SETTING: 0}):
        assert_matches_sql(
            job(spark, odd_dir), odd_dir, SqlDefinitions().statement(definition)
        )


def test_payload_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(snapshots.monthly_trend(spark, sample_dir)).count(
            "from_json(StructField(trans_id"
        )
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        assert "EqualTo(bank,OWN)" in plan_of(
            patterns.match_internal_transfers(spark, sample_dir)
        )
        assert "struct<account_id:bigint,amount:decimal(18,2)>" in plan_of(
            clients.owner_age_gender(spark, sample_dir)
        )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(districts.top_accounts_per_district(spark, sample_dir)),
    )
