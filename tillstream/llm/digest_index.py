"""An index of live document digests, stored as a table with one cuckoo filter per shard.

The index is immutable: each update returns a new one, so a failed job can be safely retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.llm.cuckoo import CuckooFilter, DigestShard
from tillstream.operators.frames import empty_dataframe, union_by_name
from tillstream.sources.scratch import Snapshot

ShardUpdate = Callable[[DigestShard, np.ndarray, np.ndarray], None]

DIGESTS_PER_SHARD = 1_000_000

_MIN_SHARDS = 1024
_SHARD_SCHEMA = "shard long, slots binary, digests array<long>, counts array<long>"


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into single-shard slices. The input must be sorted by shard."""
    for batch in batches:
        shard_ids, starts, sizes = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        yield from zip(shard_ids.tolist(), map(batch.slice, starts, sizes))


def _deserialize_filter(batch: pa.RecordBatch) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(batch["slots"][0].as_py(), "<u2").copy())


def _preaggregate_digests(df: DataFrame) -> DataFrame:
    """Count each `digest` per batch, without a shuffle, so that heavily duplicated digests cannot skew a shard."""

    def count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                batch["digest"].value_counts().flatten(), ["digest", "count"]
            )
            for batch in batches
        )

    return (
        df.select("digest")
        .filter("digest IS NOT NULL")
        .mapInArrow(count_digests, "digest long, count long")
    )


def _update_shards(
    batches: Iterator[pa.RecordBatch], update_fn: ShardUpdate
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard_batches in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        shard = DigestShard.empty()
        for _, batch in shard_batches:
            if batch["slots"][0].is_valid:
                digests, counts = (
                    np.array(batch[name][0].values) for name in ("digests", "counts")
                )
                shard, batch = (
                    DigestShard(_deserialize_filter(batch), digests, counts),
                    batch[1:],
                )
            update_fn(shard, batch["digest"].to_numpy(), batch["count"].to_numpy())
        shard_row = [
            shard_id,
            shard.filter.slots.astype("<u2").tobytes(),
            shard.digests,
            shard.counts,
        ]
        yield pa.record_batch(
            [[value] for value in shard_row], ["shard", "slots", "digests", "counts"]
        )


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(_split_batches_by_shard(batches), itemgetter(0)):
        cuckoo_filter = CuckooFilter.empty()
        for _, batch in shard_batches:
            if batch["slots"][0].is_valid:
                cuckoo_filter = _deserialize_filter(batch)
                batch = batch[1:]
            yield batch.select(["digest"]).filter(
                cuckoo_filter.contains(batch["digest"].to_numpy())
            )


@dataclass(frozen=True)
class DigestIndex:
    """A sharded digest index. Methods take one row per document with a 64-bit `digest`; null digests are ignored.

    Attributes:
        shards: one row per shard, with its filter, stored digests and live document counts.
        shard_count: the number of shards the digests are partitioned across.
        size: the number of distinct live digests.
    """

    shards: DataFrame
    shard_count: int
    size: int

    @classmethod
    def empty(cls, spark: SparkSession, shard_count: int = _MIN_SHARDS) -> DigestIndex:
        return cls(
            empty_dataframe(spark, StructType.fromDDL(_SHARD_SCHEMA)), shard_count, 0
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        shards = spark.read.parquet(path)
        shard_count, size = shards.agg(F.max("shard_count"), F.sum("size")).first()
        return (
            cls(shards.drop("shard_count", "size"), shard_count, size)
            if shard_count
            else cls.empty(spark)
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        self.shards.withColumns(
            {"shard_count": F.lit(self.shard_count), "size": F.size("digests")}
        ).write.parquet(path)

    def live(self) -> DataFrame:
        """Return each `digest` with its live document `count`."""
        return self.shards.select(F.inline(F.arrays_zip("digests", "counts"))).toDF(
            "digest", "count"
        )

    def insert(
        self, df: DataFrame, shard_digests: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Add documents, resharding from the stored digests if the average shard could exceed `shard_digests`."""
        required_shards = -(-(self.size + df.count()) // shard_digests)
        if required_shards <= self.shard_count:
            return self._changed(_preaggregate_digests(df), DigestShard.insert)
        resized_index = self.empty(df.sparkSession, 2 * required_shards)
        return resized_index._changed(
            _preaggregate_digests(df).union(self.live()), DigestShard.insert
        )

    def delete(self, df: DataFrame) -> DigestIndex:
        """Remove documents, dropping digests with no documents left. Unknown digests are ignored."""
        return self._changed(_preaggregate_digests(df), DigestShard.delete)

    def hits(self, df: DataFrame) -> DataFrame:
        """Return the distinct digests in `df` that may be live. Reads only the filters, 2-4 bytes per digest."""
        probe_input = self._beside_shards(
            _preaggregate_digests(df).select("digest"),
            self.shards.select("shard", "slots"),
        )
        return probe_input.mapInArrow(_probe_shards, "digest long").distinct()

    def _beside_shards(self, digests: DataFrame, shards: DataFrame) -> DataFrame:
        """Co-partition digests with their shards, sorting each shard's stored row before its digests."""
        sharded = digests.withColumn("shard", F.pmod("digest", F.lit(self.shard_count)))
        return (
            union_by_name([shards, sharded])
            .repartition("shard")
            .sortWithinPartitions("shard", F.isnull("slots"))
        )

    def _changed(self, digests: DataFrame, update_fn: ShardUpdate) -> DigestIndex:
        update_input = self._beside_shards(digests, self.shards)
        shards = update_input.mapInArrow(
            lambda batches: _update_shards(batches, update_fn), _SHARD_SCHEMA
        )
        snapshot = Snapshot(shards, "index", size=F.sum(F.size("digests")))
        return DigestIndex(
            snapshot.rows, self.shard_count, snapshot.figures["size"] or 0
        )
