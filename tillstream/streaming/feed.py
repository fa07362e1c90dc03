"""Start, monitor and resume the streaming queries that consume a topic."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.dates import BASE_YEAR
from tillstream.operators import messages
from tillstream.sources.bank import BankDataset
from tillstream.sources.filesystem import StoragePath
from tillstream.sources.topics import Topic
from tillstream.sources.update_log import UpdateLog
from tillstream.sources.warehouse import Target, Warehouse, open_target

Sink = Callable[[DataFrame, int], None]

COMPACT_EVERY = 1_000

_POLL_SECONDS = 0.2
_STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"

# Defaults for configs that are not set on the session. State may grow with the data, so it is
# stored off-heap.
_STREAMING_DEFAULTS = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The local filesystem already has atomic renames and Hadoop checksums. Spark's default safeguards
# would spawn a dozen shell commands there for every checkpoint file.
_LOCAL_DISK_DEFAULTS = {
    f"{_STREAMING}.checkpointFileManagerClass": f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager",
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
}
_NO_ROW_TRACKING_DEFAULTS = {
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A group of related streaming queries, with a `read` callable that returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Block until all currently available messages are processed, leaving the job running."""
        for query in self.queries:
            # The first call may return based on a poll of the topic that started before the call.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its output table."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class Feed:
    """The source topic, target warehouse and trigger settings for streaming jobs.

    Checkpoints are stored in the warehouse, so a restarted job resumes where it stopped.

    Attributes:
        drain: process the available messages and then stop, instead of running indefinitely.
        refresh_seconds: overrides each job's trigger interval; 0 triggers as soon as possible.
        base_year: the start of the 100-year range used to interpret two-digit years.
        show_batches: print the first rows that each batch adds to a report.
        compact_every: compact a report's log to one row per group and hour after this many batches; 0 disables it.
        state_partitions: number of state store partitions, fixed when a query first starts; defaults
            to the session's shuffle partitions.
        landed_in: read the decoded messages from this table instead of the topic; see `land`.
    """

    topic: Topic
    warehouse: Warehouse
    drain: bool = False
    refresh_seconds: float | None = None
    base_year: int = BASE_YEAR
    show_batches: bool = False
    compact_every: int = COMPACT_EVERY
    state_partitions: int | None = None
    landed_in: str | None = None

    @classmethod
    def retained(
        cls,
        spark: SparkSession,
        data_dir: str,
        target: Target = None,
        base_year: int = BASE_YEAR,
    ) -> Feed:
        """Create a feed that drains the topic stored alongside the bank's tables."""
        return cls(
            BankDataset(spark, data_dir).topic,
            open_target(spark, target),
            drain=True,
            base_year=base_year,
        )

    @property
    def _checkpoints(self) -> StoragePath:
        return self.warehouse.checkpoints / "-".join(
            filter(None, [self.topic.name, self.landed_in])
        )

    def messages(self) -> DataFrame:
        """Return the stream of raw messages."""
        return self.topic.stream(self._checkpoints)

    def decoded(self) -> DataFrame:
        """Return the stream of decoded messages, including rejected ones with their rejection reason."""
        if self.landed_in:
            return self.warehouse.stream(self.landed_in)
        return messages.decode(self.messages(), self.base_year)

    def transactions(self) -> DataFrame:
        """Return the stream of decoded messages, excluding rejected ones."""
        return messages.filter_accepted(self.decoded())

    def land(self, table: str, columns: Sequence[str]) -> tuple[RunningJob, Feed]:
        """Decode the topic once into a landing table that several queries can share.

        Returns the landing job and a feed that reads the table. Only rejected messages keep their raw bytes.
        """
        raw_value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        job = self.append_to(
            table,
            self.decoded().select(
                "msg_offset", "timestamp", "reason", raw_value, *columns
            ),
        )
        if self.drain:
            job.wait()
        return job, replace(self, landed_in=table)

    def thin_out(self, table: str, df: DataFrame) -> tuple[StreamingQuery, DataFrame]:
        """Deduplicate each micro-batch into a staging table. A replayed batch is appended again.

        Streaming `dropDuplicates` shuffles every row, so a heavily duplicated row would overload one task.
        Within a batch, each task deduplicates before the shuffle. Returns the query and the staged stream.
        """
        self.warehouse.declare(table, df.schema)
        query = self.for_each_batch(
            table,
            df,
            lambda batch_df, _: self.warehouse.append(table, batch_df.distinct()),
        )
        if self.drain:
            query.awaitTermination()
        return query, self.warehouse.stream(table)

    def open_log(
        self, name: str, keys: Sequence[str], report_schema: StructType
    ) -> UpdateLog:
        """The update log of a running report, created if absent."""
        log = UpdateLog(
            self.warehouse, name, keys, self.show_batches, self.compact_every
        )
        log.declare(report_schema)
        return log

    def append_to(self, table: str, df: DataFrame) -> RunningJob:
        """Append a stateless stream to a table with exactly-once semantics."""
        self.warehouse.declare(table, df.schema)
        writer = df.writeStream.format("parquet").option(
            "path", self.warehouse.path(table)
        )
        return RunningJob(
            [self._start(table, writer, 0)], lambda: self.warehouse.table(table)
        )

    def for_each_batch(
        self, table: str, df: DataFrame, sink: Sink, refresh_seconds: float = 0
    ) -> StreamingQuery:
        """Write each micro-batch of a stateless stream to a sink, which must tolerate replayed batches."""
        return self._start(table, df.writeStream.foreachBatch(sink), refresh_seconds)

    def for_each_update(
        self,
        table: str,
        aggregated_df: DataFrame,
        sink: Sink,
        refresh_seconds: float = 0,
        few_groups: bool = False,
        count_state: bool = True,
    ) -> StreamingQuery:
        """Write a streaming aggregation in update mode to a sink, which must tolerate replayed batches.

        Set `few_groups` for low-cardinality keys, such as the month of the year, to keep the state in
        a single partition. After partial aggregation, that partition receives one row per task and
        group, and a batch commits one state file instead of one per shuffle partition.

        Tracking the total number of state rows costs an extra lookup before each key is written.
        `count_state=False` skips the lookup and the metric, unless the session explicitly enables it.
        """
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(sink)
        return self._start(
            table,
            writer,
            refresh_seconds,
            1 if few_groups else self.state_partitions,
            count_state,
        )

    def _start(
        self,
        table: str,
        writer: DataStreamWriter,
        refresh_seconds: float,
        state_partitions: int | None = None,
        count_state: bool = True,
    ) -> StreamingQuery:
        spark = self.warehouse.spark
        checkpoint = self.claim(table)
        trigger_seconds = (
            refresh_seconds if self.refresh_seconds is None else self.refresh_seconds
        )
        if self.drain:
            writer = writer.trigger(availableNow=True)
        elif trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        writer = writer.queryName(self.warehouse.path(table)).option(
            "checkpointLocation", str(checkpoint)
        )
        defaults = _STREAMING_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if checkpoint.is_local() else {}
        )
        defaults |= {} if count_state else _NO_ROW_TRACKING_DEFAULTS
        overrides = (
            {_STATE_PARTITIONS_SETTING: str(state_partitions)}
            if state_partitions
            else {}
        )
        with _temporary_query_settings(spark, defaults, overrides):
            return writer.start()

    def claim(self, table: str) -> StoragePath:
        """Register a table as an output of this feed and return its checkpoint directory.

        Batch IDs restart at 0 with a new checkpoint, which would mix two runs in a non-empty table.
        """
        checkpoint = self._checkpoints / table
        if not checkpoint.exists() and self.warehouse.has(table):
            raise FileExistsError(
                f"{self.warehouse.path(table)} has rows, but there is no saved progress at {checkpoint}"
            )
        checkpoint.make_folder()
        return checkpoint

    def has_claimed(self, table: str) -> bool:
        """Return whether this feed has a checkpoint directory for the table, from this or an earlier run."""
        return (self._checkpoints / table).exists()


@contextmanager
def _temporary_query_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session configs. A query copies them at startup, so they can be restored afterwards."""
    with _query_start_lock:
        settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        settings |= overrides
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
