"""A current-state Parquet table that supports partition-level merges and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.dates import DAY, HOUR, floor_div, window_index
from tillstream.operators.frames import empty_dataframe
from tillstream.operators.joins import skew_aware_join
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Warehouse

SHARD_ROWS = 50_000

_MERGE_BATCH_COLUMN = "merged_in_batch"
_ROWS_WORTH_A_TASK = 50_000
_MOST_ROWS_PER_TASK = 2_000_000
_IDS_PER_BLOCK, _SLICES_PER_PARTITION = 1_024, 8


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and its integer `value` expression, which must be determined by the keys.

    Attributes:
        block: index of a small range of adjacent keys, whose rows compress best when colocated.
    """

    column: str
    value: Column
    block: Column | None = None

    @classmethod
    def single(cls) -> Partitioning:
        """Use a single partition, for tables with few groups."""
        return cls("part", F.lit(0))

    @classmethod
    def by_hour(cls, timestamp_col: str) -> Partitioning:
        return cls("epoch_hour", window_index(timestamp_col, HOUR))

    @classmethod
    def by_day(cls, timestamp_col: str) -> Partitioning:
        return cls("epoch_day", window_index(timestamp_col, DAY))

    @classmethod
    def by_range(cls, id_col: str, width: int) -> Partitioning:
        """Partition by ID ranges of size `width`. Null IDs go to partition -1."""
        ids = F.col(id_col)
        return cls(
            f"range_of_{width}",
            F.coalesce(floor_div(ids, width), F.lit(-1)),
            floor_div(ids, _IDS_PER_BLOCK),
        )


class KeyedTable:
    """A keyed table whose merges read and rewrite only the affected partitions.

    Without a `partitioning`, rows are hash-partitioned into shards by key. When shards exceed
    `shard_rows`, the shard count is at least doubled, so a changed key rewrites at most that many
    rows regardless of table size. With n shards, shard IDs run from n to 2n - 1.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        shard_rows: int = SHARD_ROWS,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._partitioning = partitioning
        self._shard_rows = shard_rows
        self._column = partitioning.column if partitioning else "shard"
        self._file_schema = StructType(list(self.schema)).add(
            _MERGE_BATCH_COLUMN, "long"
        )
        warehouse.recover(name)
        self._shards = 1
        for partition_dir in warehouse.location(name).entries()[:1]:
            column, _, value = partition_dir.partition("=")
            if column != self._column:
                raise ValueError(
                    f"{warehouse.path(name)} is not partitioned by {self._column}"
                )
            self._shards = 1 << max(int(value), 1).bit_length() - 1

    def exists(self) -> bool:
        return self.warehouse.location(self.name).exists()

    def read(self) -> DataFrame:
        return self._whole().select(*self.schema.names)

    def create(self, df: DataFrame, count: int | None = None) -> None:
        """Atomically create the table from `df`. `count` is the estimated row count.

        `count` is optional for tables partitioned `by_range`. If it is omitted, `df` is evaluated only once
        and is rebalanced across write tasks based on its runtime size.
        """
        if self.exists():
            raise FileExistsError(self.warehouse.path(self.name))
        if count is None and (
            not self._partitioning or self._partitioning.block is None
        ):
            raise ValueError(
                f"{self.name} is not partitioned by range, so it needs the count of its rows"
            )
        self._shards = self._shards_for(count)
        self._write(df, count, self._shards, whole=True)

    def update(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, Snapshot], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with the result of applying `merge_fn` to their rows and the changes."""
        with Snapshot(
            self._typed(changes_df), "changes", touched=F.collect_set(self._partition())
        ) as snapshot:
            if not snapshot.count:
                return
            affected_partitions = list(snapshot.figures["touched"])
            existing_df = self.warehouse.partitions(
                self.name, self._column, affected_partitions, self._file_schema
            )
            count, last_batch_id = (
                existing_df.agg(F.count("*"), F.max(_MERGE_BATCH_COLUMN)).first()
                if self.exists()
                else (0, None)
            )
            if None not in (batch_id, last_batch_id) and batch_id <= last_batch_id:
                return
            needs_reshard = False
            # Estimate the table size from the affected shards to avoid an unnecessary full count.
            if (
                self._shards_for(
                    count * self._shards // len(affected_partitions) + snapshot.count
                )
                > self._shards
            ):
                total_count = self._whole().count()
                if (
                    needs_reshard := self._shards_for(total_count + snapshot.count)
                    > self._shards
                ):
                    self._shards = self._shards_for(total_count + snapshot.count)
                    existing_df, count, affected_partitions = (
                        self._whole(),
                        total_count,
                        range(self._shards),
                    )
            merged_df = merge_fn(existing_df.select(*self.schema.names), snapshot)
            self._write(
                merged_df,
                count + snapshot.count,
                len(affected_partitions),
                needs_reshard,
                batch_id,
            )

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Replace all rows with a matching key and insert rows with new keys. Compatible with `foreachBatch`."""

        def apply_upsert(existing_df: DataFrame, snapshot: Snapshot) -> DataFrame:
            return skew_aware_join(
                existing_df, snapshot, self.keys, "left_anti", match_nulls=True
            ).unionByName(snapshot.rows)

        self.update(changes_df, apply_upsert)

    def merge(
        self,
        changes_df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply `reduce_fn` to the union of existing rows and changes. With a `batch_id`, replays are skipped."""
        self.update(
            changes_df,
            lambda existing_df, snapshot: reduce_fn(
                existing_df.unionByName(snapshot.rows)
            ),
            batch_id,
        )

    def add_once(
        self,
        increments_df: DataFrame,
        batch_id: int,
        postprocess_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Add each non-key column to its stored value, then apply `postprocess_fn`. Idempotent per `batch_id`."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            value_columns = (
                name for name in self.schema.names if name not in self.keys
            )
            return df.groupBy(*self.keys).agg(
                *[F.sum(name).alias(name) for name in value_columns]
            )

        self.merge(
            sum_by_key(increments_df),
            lambda df: postprocess_fn(sum_by_key(df)),
            batch_id,
        )

    def _partition(self) -> Column:
        if self._partitioning:
            return self._partitioning.value.cast("long")
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._shards)) + self._shards

    def _whole(self) -> DataFrame:
        if not self.exists():
            return empty_dataframe(self.warehouse.spark, self._file_schema)
        return self.warehouse.spark.read.schema(self._file_schema).parquet(
            self.warehouse.path(self.name)
        )

    def _shards_for(self, count: int | None) -> int:
        return (
            1 if self._partitioning else 1 << (count // self._shard_rows).bit_length()
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(
        self,
        df: DataFrame,
        count: int | None,
        num_partitions: int,
        whole: bool,
        batch_id: int | None = None,
    ) -> None:
        df = self._typed(df).withColumns(
            {
                _MERGE_BATCH_COLUMN: F.lit(batch_id).cast("long"),
                self._column: self._partition(),
            }
        )
        repartitioned_df = (
            self._dealt_by_size(df)
            if count is None
            else self._dealt_in_ranges(df, count, num_partitions)
        )
        self.warehouse.rewrite(
            self.name, repartitioned_df, self._column, keep_others=not whole
        )

    def _dealt_by_size(self, df: DataFrame) -> DataFrame:
        # AQE splits a skewed partition across write tasks, but never a single map task's shuffle block. Salting
        # keeps those blocks small and spreads out hot keys, which compress too well to be detected as skewed.
        salt_hash = F.xxhash64(self._partitioning.block, F.spark_partition_id())
        salted_df = df.withColumn(
            "_slice", F.pmod(salt_hash, F.lit(_SLICES_PER_PARTITION))
        )
        return salted_df.hint("rebalance", self._column, "_slice").drop("_slice")

    def _dealt_in_ranges(
        self, df: DataFrame, count: int, num_partitions: int
    ) -> DataFrame:
        parallelism = self.warehouse.spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_partitions + count // _ROWS_WORTH_A_TASK, parallelism),
            1 + count // _MOST_ROWS_PER_TASK,
        )
        # Range partitioning balances row counts, so a skewed hour or a hot key is spread across write tasks.
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        return salted_df.repartitionByRange(
            num_tasks, self._column, *self.keys, "_origin"
        ).drop("_origin")
