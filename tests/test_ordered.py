"""Tests for blockwise scans against Python references, and against SQL with every account split into blocks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    session_settings,
)
from tillstream.operators.ordered import (
    exact_percentiles,
    id_blocks,
    with_preceding_aggregates,
    with_row_index,
)
from tillstream.plans.ledger.balances import balance_breaks
from tillstream.plans.ledger.products import loan_arrears
from tillstream.sql_definitions import SqlDefinitions


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_preceding_aggregates_are_independent_of_block_levels(spark, levels):
    rng = random.Random(2)
    sort_keys = {
        rng.randrange(-40, 40) << rng.choice([0, 16, 39]) for _ in range(300)
    } | {-(2**63), 2**63 - 1}
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            sort_key,
            rng.choice([None, -3, 5, sort_key % 97]),
        )
        for sort_key in sort_keys
    ]
    expected = []
    for group, sort_key, value in rows:
        preceding = [
            row[2]
            for row in rows
            if row[0] == group and row[1] < sort_key and row[2] is not None
        ]
        expected.append(
            (
                group,
                sort_key,
                value,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    df = spark.createDataFrame(rows, "grp string, place bigint, value bigint")
    aggregations = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    assert_rows_equal(
        with_preceding_aggregates(
            df, ["grp"], ["place"], id_blocks("place")[:levels], aggregations
        ),
        expected,
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    percentiles = (0, 1, 50, 99, 100)
    groups = {
        "one": [5],
        "two": [1, 2],
        None: [rng.randrange(-9, 9) * 10 ** rng.randrange(13) for _ in range(400)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    expected = [
        (
            name,
            len(values),
            *[
                sorted(values)[max(math.ceil(p * len(values) / 100), 1) - 1]
                for p in percentiles
            ],
        )
        for name, values in groups.items()
    ]
    df = spark.createDataFrame(rows, "grp string, value bigint")
    assert_rows_equal(exact_percentiles(df, ["grp"], "value", percentiles), expected)


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(0, 3_000, 1, 6).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        indexed_rows = collect_rows(with_row_index(df, "index"))
    assert sorted(index for _, index in indexed_rows) == list(range(3_000))
    assert_rows_equal(with_row_index(df.coalesce(1), "index"), indexed_rows)


def test_skewed_account_handling_matches_sql(spark, odd_dir):
    get_sql = SqlDefinitions().statement
    assert_matches_sql(
        balance_breaks(spark, odd_dir, crowded_rows=45),
        odd_dir,
        get_sql("balance_breaks"),
    )
    assert_matches_sql(
        loan_arrears(spark, odd_dir, crowded_loans=2), odd_dir, get_sql("loan_arrears")
    )
