"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: 16 KiB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a sketch that can be merged with `hll_union_agg`."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)
