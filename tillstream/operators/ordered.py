"""Running aggregates, ranks and row numbers over groups of any size.

A window function sorts each group in a single task. This module uses a hierarchical prefix scan
instead, splitting the sort order into nested blocks (range buckets). Each block is scanned
independently, seeded with the aggregate of the preceding blocks, and those aggregates are scanned
recursively one level up. No window partition holds more than one block's rows or aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import materialize

Fold = tuple[Callable[[str], Column], Column]


def id_blocks(id_col: Column | str) -> list[Column]:
    """Return block keys for a 64-bit integer: 2^18 values per block, at most 2^23 blocks per parent."""
    return [F.shiftright(id_col, 41), F.shiftright(id_col, 18)]


def value_bucket_columns(value_col: Column) -> list[Column]:
    """Return block keys for monetary amounts or counts, with at most 100,000 distinct values per block."""
    return [F.floor(value_col.cast("double") / width) for width in (1e10, 1e3)]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    blocks: Sequence[Column],
    aggregates: Mapping[str, Fold],
    cut_where: Column | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. They are null for the first row.

    Args:
        keys: the grouping columns; empty to treat all rows as one group.
        order_by: the sort order within a group. It should have no ties.
        blocks: block key expressions, coarsest first, whose tuple is non-decreasing in that order.
        aggregates: maps each output column name to (`F.sum`, `F.max` or `F.min`; the value to aggregate).
        cut_where: a predicate on the keys; groups that do not match are not split into blocks.
    """
    should_split = F.lit(True) if cut_where is None else cut_where
    block_cols = {
        f"_block_{level}": F.when(should_split, block)
        for level, block in enumerate(blocks)
    }

    def prefix_scan(
        level_df: DataFrame,
        partition_cols: list[str],
        sort_cols: Sequence[Column | str],
    ) -> DataFrame:
        is_nested = len(partition_cols) > len(keys)
        if is_nested:
            agg_exprs = [
                agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
            ]
            block_totals = (
                level_df.filter(should_split).groupBy(*partition_cols).agg(*agg_exprs)
            )
            block_prefixes = prefix_scan(
                block_totals, partition_cols[:-1], partition_cols[-1:]
            )
            # Prepend each block's prefix aggregate as an extra row to avoid a join.
            level_df = union_by_name(
                [level_df.withColumn("_own", F.lit(True)), block_prefixes]
            )
            sort_cols = ["_own", *sort_cols]
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        level_df = level_df.withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        return level_df.filter("_own").drop("_own") if is_nested else level_df

    value_cols = {name: value for name, (_, value) in aggregates.items()}
    return prefix_scan(
        df.withColumns({**block_cols, **value_cols}), [*keys, *block_cols], order_by
    ).drop(*block_cols)


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows `equal` to and `smaller` than each distinct non-null value in each group."""
    histogram = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    cumulative_counts = with_preceding_aggregates(
        histogram,
        keys,
        [value_col],
        value_bucket_columns(F.col(value_col)),
        {"smaller": (F.sum, F.col("equal"))},
    )
    return cumulative_counts.fillna(0, ["smaller"])


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's non-null count `n` and a `pNN` column for each requested percentile.

    Uses the nearest-rank method: percentile p is the k-th smallest value, where k = ceil(n * p / 100).
    `p0` is the minimum and `p100` the maximum.
    """
    group_sizes = (
        filter_not_null(df, value_col).groupBy(*keys).agg(F.count("*").alias("n"))
    )
    ranks = lookup_join(
        value_ranks(df, keys, value_col), group_sizes, keys, match_nulls=True
    )
    scaled_rank = (F.col("smaller") + F.col("equal")) * 100
    return ranks.groupBy(*keys, "n").agg(
        *[
            F.min(F.when(scaled_rank >= F.col("n") * p, F.col(value_col))).alias(
                f"p{p}"
            )
            for p in percentiles
        ]
    )


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index in a deterministic order that depends only on row content.

    Range partitioning balances the sort, even across duplicate rows. The sorted rows are materialized
    once to keep the partitions stable, and the partition sizes then give each one's starting offset.
    """
    hashed_df = df.select(
        "*", F.xxhash64("*").alias("_hash"), F.spark_partition_id().alias("_origin")
    )
    sort_cols = ["_hash", *df.columns, "_origin"]
    sorted_df = hashed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    materialized_df = materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias(index_col),
        ),
        "sorted",
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_part"))
    offsets = (
        materialized_df.groupBy("_part")
        .agg(F.count("*").alias("size"), F.max(index_col).alias("last"))
        .select("_part", (cumulative_count - 1 - F.col("last")).alias("_shift"))
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    joined_df = materialized_df.join(F.broadcast(offsets), "_part")
    return joined_df.select(
        *df.columns, (F.col(index_col) + F.col("_shift")).alias(index_col)
    )
