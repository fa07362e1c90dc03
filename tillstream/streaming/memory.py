"""Parquet-backed storage for state that a job carries across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.feed import Feed

COMPACT_EVERY_BATCHES = 500


def _format_segment_name(segment_id: int) -> str:
    return f"{segment_id:09d}"


class AppendOnlyBatchStore:
    """An append-only store with one partition per batch, which is overwritten if the batch is replayed.

    Each completed segment of `fold_every` batches is compacted into one directory sorted by
    `order_by`, so range scans on that column can skip files. Each row is rewritten only once,
    regardless of how large the table grows.
    """

    def __init__(
        self,
        feed: Feed,
        name: str,
        schema: StructType,
        order_by: str,
        fold_every: int = COMPACT_EVERY_BATCHES,
    ):
        self._order_by = order_by
        self._fold_every = fold_every
        self._schema = StructType(list(schema)).add("added_in", "long")
        feed.claim(name)
        store_dir = feed.warehouse.location(name)
        store_dir.make_folder()
        self._segments = Warehouse(feed.warehouse.spark, str(store_dir))
        for latest_segment in store_dir.entries()[-1:]:
            self._segments.recover(
                _format_segment_name(int(latest_segment.removesuffix(".parquet")) - 1)
            )

    def read(self) -> DataFrame:
        return self._stored(self._segments.root).drop("added_in")

    def before(self, batch_id: int) -> DataFrame:
        return (
            self._stored(self._segments.root)
            .filter(F.col("added_in") < batch_id)
            .drop("added_in")
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows. DataFrames previously read from the store may become stale."""
        segment_id, batch_index = divmod(batch_id, self._fold_every)
        batch_df = df.withColumn("added_in", F.lit(batch_id).cast("long"))
        self._segments.replace_partition(
            _format_segment_name(segment_id), "batch_id", batch_id, batch_df
        )
        if segment_id and not batch_index:
            prev_segment = _format_segment_name(segment_id - 1)
            self._segments.rewrite(
                prev_segment,
                self._stored(self._segments.path(prev_segment)).orderBy(self._order_by),
            )

    def _stored(self, path: str) -> DataFrame:
        return self._segments.spark.read.schema(self._schema).parquet(
            path, recursiveFileLookup=True
        )
