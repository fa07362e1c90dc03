"""Tests that job results are unaffected by repeated loss of executor shuffle output and cached blocks."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from tests.support import assert_rows_equal, collect_rows
from tillstream.plans.loading.publishing import resample_transactions
from tillstream.plans.network.households import household_groups
from tillstream.plans.network.money_flow import transfer_rank
from tillstream.streaming.accounts import stream_current_balances

EXECUTOR_LOSS_COUNT = 15


@contextmanager
def losing_executor_data(spark):
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()

    def drop_executor_data():
        for _ in range(EXECUTOR_LOSS_COUNT):
            if stop_event.wait(0.15):
                return
            spark_env = java_context.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [resample_transactions, household_groups, transfer_rank, stream_current_balances],
)
def test_executor_loss_does_not_change_results(spark, odd_dir, job):
    expected = collect_rows(job(spark, odd_dir))
    with losing_executor_data(spark):
        assert_rows_equal(job(spark, odd_dir), expected)
