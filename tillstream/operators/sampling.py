"""Reproducible sampling: holdout sets, sampling with replacement and bootstrapping."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.numbers import ratio
from tillstream.operators.ordered import with_row_index

_DRAWS_PER_TASK = 10_000_000
# Each block holds at most 25,000 distinct monetary amounts.
_BLOCK_WIDTH = 250


def is_held_out(id_col: str) -> Column:
    """Flag a deterministic 20% of rows, by ID, as the holdout set for model evaluation."""
    return (F.col(id_col) % 5).eqNullSafe(0)


def sample_with_replacement(
    df: DataFrame, num_draws: int | None = None, seed: int = 0
) -> DataFrame:
    """Return exactly `num_draws` uniform, independent draws (default: one per row), numbered by `draw_no`.

    Each draw hashes the seed and its draw number to a row index and joins to that row. The same
    data and seed produce the same sample regardless of input order or partitioning.
    """
    spark = df.sparkSession
    population_size = df.count()
    num_draws = population_size if num_draws is None else num_draws
    if num_draws and not population_size:
        raise ValueError("cannot draw from an empty table")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_draws // _DRAWS_PER_TASK
    )
    row_index = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(population_size, 1)))
    sampled_indices = spark.range(
        1, num_draws + 1, numPartitions=num_partitions
    ).select(F.col("id").alias("draw_no"), row_index.alias("_index"))
    return sampled_indices.join(with_row_index(df, "_index"), "_index").drop("_index")


def poisson_sample(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row a Poisson-distributed number of times with mean `fraction`.

    This avoids a shuffle, but the sample size varies and is reproducible only for the same input files.
    """
    return df.sample(withReplacement=True, fraction=float(fraction), seed=seed)


def bootstrap_means(
    frequencies: DataFrame, keys: Sequence[str], num_resamples: int, seed: int = 0
) -> DataFrame:
    """Compute the `mean` per group and `resample` from a frequency table of `value` and `copies`.

    Uses the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data
    Streams", 2012): a value with frequency m is drawn Poisson(m) times. The cost therefore scales with
    the number of distinct values, and each task holds one bounded block of them at a time.
    """
    partial_schema = StructType([frequencies.schema[key] for key in keys]).toNullable()
    partial_schema.add("resample", "integer").add("draws", "long").add(
        "total", "double"
    )

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["value", "copies"])
        values = block["value"].to_numpy()
        counts = block["copies"].to_numpy()
        rng = np.random.default_rng(int(block["seed"].iloc[0]) % 2**64)
        weights = rng.poisson(counts, size=(num_resamples, len(counts)))
        sums = {
            "resample": range(num_resamples),
            "draws": weights.sum(axis=1),
            "total": (weights * values).sum(axis=1),
        }
        return pd.DataFrame({key: block[key].iloc[0] for key in keys} | sums)

    block_seed = F.xxhash64(F.lit(seed), *keys, F.floor(F.col("value") / _BLOCK_WIDTH))
    # Sum the block totals as decimals so the result does not depend on summation order.
    total = F.sum(F.col("total").cast("decimal(38,9)"))
    return (
        frequencies.select(*keys, "value", "copies", block_seed.alias("seed"))
        .repartition(frequencies.sparkSession.sparkContext.defaultParallelism, "seed")
        .groupBy(*keys, "seed")
        .applyInPandas(resample_block, partial_schema)
        .groupBy(*keys, "resample")
        .agg(ratio(total, F.sum("draws")).alias("mean"))
    )
