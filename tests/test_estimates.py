"""Test that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from tests.support import (
    assert_rows_equal,
    reference_parse_date,
    collect_records,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tillstream.plans.analytics import estimates
from tillstream.sql_definitions import SqlDefinitions
from tillstream.streaming.distinct import stream_approx_distinct


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def column_by_key(data_dir, table_name, key_column, value_column):
    return {
        row[key_column]: row[value_column]
        for row in read_table_rows(data_dir, table_name)
    }


def about(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_active_accounts(spark, data_dir):
    district_by_account = column_by_key(
        data_dir, "accounts", "account_id", "district_id"
    )
    region_by_district = column_by_key(
        data_dir, "districts", "district_id", "region_name"
    )
    accounts_by_region_period = defaultdict(list)
    for row in read_table_rows(data_dir, "trans_history"):
        account_id = row["account_id"]
        day = reference_parse_date(row["date"])
        if account_id is not None and day:
            for period in [
                ("month", day.replace(day=1)),
                ("year", day.replace(month=1, day=1)),
                ("all", None),
            ]:
                accounts_by_region_period[
                    region_by_district.get(district_by_account.get(account_id)), *period
                ].append(account_id)
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_active_accounts(spark, data_dir))
    }
    assert actual == {
        period: (len(accounts), about(accounts))
        for period, accounts in accounts_by_region_period.items()
    }


def test_stream_approx_distinct_counts(spark, data_dir):
    ids_by_year = defaultdict(list)
    for row in collect_records(
        run_sql(data_dir, SqlDefinitions().statement("transactions"))
    ):
        ids_by_year[row["transaction_year"]].append(
            (row["trans_id"], row["account_id"])
        )
    actual = {
        row[0]: row[1:] for row in collect_rows(stream_approx_distinct(spark, data_dir))
    }
    assert actual == {
        year: (len(ids), *map(about, zip(*ids))) for year, ids in ids_by_year.items()
    }


@pytest.mark.parametrize("crowded_rows", [40, 10**6])
def test_amount_quantiles(spark, data_dir, crowded_rows):
    district_by_account = column_by_key(
        data_dir, "accounts", "account_id", "district_id"
    )
    amounts = defaultdict(list)
    for row in read_table_rows(data_dir, "trans_history"):
        if row["amount"] is not None:
            amounts[district_by_account.get(row["account_id"])].append(
                float(row["amount"])
            )
    actual = collect_rows(
        estimates.approx_amount_quantiles(spark, data_dir, crowded_rows)
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            (district_id, p, len(amounts[district_id]))
            for district_id in amounts
            for p in (50, 90, 99)
        ],
    )
    for district_id, percentile, count, estimate in actual:
        assert (
            sum(amount < estimate for amount in amounts[district_id])
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts[district_id])
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_bootstrap_standard_errors(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_table_rows(data_dir, "trans_history"):
        if row["amount"] is not None:
            amounts[row["operation"]].append(float(row["amount"]))
    actual = collect_rows(estimates.bootstrap_mean_error(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            (key, len(values), statistics.mean(values))
            for key, values in amounts.items()
        ],
    )
    for operation, count, mean, std_error, ci_lower, ci_upper in actual:
        expected_std_error = statistics.pstdev(amounts[operation]) / math.sqrt(count)
        if count < 30:
            assert std_error is ci_lower is ci_upper is None
        else:
            assert std_error == pytest.approx(expected_std_error, rel=0.3)
            assert (
                ci_lower <= mean <= ci_upper
                and 2 * expected_std_error
                <= ci_upper - ci_lower
                <= 6 * expected_std_error
            )


def test_bootstrap_is_deterministic_regardless_of_row_order(spark, odd_dir, make_bank):
    history = (
        read_table_rows(odd_dir, "trans_history")
        + [{"operation": "flat", "amount": "0.10"}] * 30
    )
    forward_result, reversed_result = (
        set(
            collect_rows(
                estimates.bootstrap_mean_error(spark, make_bank(trans_history=rows))
            )
        )
        for rows in (history, history[::-1])
    )
    assert forward_result == reversed_result
    assert ("flat", 30, 0.1, 0.0, 0.1, 0.1) in forward_result
