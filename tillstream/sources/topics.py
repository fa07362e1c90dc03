"""Message topics backed by Kafka or by a directory of Parquet files that emulates it.

Both return rows of (msg_offset, value, timestamp) and accept rows with a binary `value`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import MESSAGES
from tillstream.sources.filesystem import StoragePath

DEFAULT_TOPIC = "trans"
EARLIEST, LATEST = "earliest", "latest"
MIN_PARTITIONS_SETTING = "spark.tillstream.topic.minPartitions"
FILES_PER_BATCH_SETTING = "spark.tillstream.topic.maxFilesPerBatch"

_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as the Parquet table `name` in `folder`.

    Attributes:
        starting_offset: `earliest`, `latest` or the first offset that a new stream reads.
        max_files_per_batch: maximum number of files per micro-batch.
        min_partitions: repartition the messages into this many partitions before decoding.
    """

    spark: SparkSession
    folder: str
    name: str = DEFAULT_TOPIC
    starting_offset: int | str = EARLIEST
    max_files_per_batch: int | None = None
    min_partitions: int | None = None

    @classmethod
    def from_settings(
        cls, spark: SparkSession, folder: str, name: str = DEFAULT_TOPIC
    ) -> FolderTopic:
        """Create a topic from the session's `spark.tillstream.topic.*` settings."""
        return cls(
            spark,
            folder,
            name,
            max_files_per_batch=int(spark.conf.get(FILES_PER_BATCH_SETTING, "1000")),
            min_partitions=int(spark.conf.get(MIN_PARTITIONS_SETTING, "0")),
        )

    @property
    def _location(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{self.name}.parquet")

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return self._spread(
            self.spark.read.schema(MESSAGES.ddl).parquet(str(self._location))
        )

    def stream(self, checkpoint_dir: StoragePath) -> DataFrame:
        """Stream messages from the starting offset, for queries checkpointed under `checkpoint_dir`."""
        reader = self.spark.readStream.schema(MESSAGES.ddl)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        location = self._location
        if location.is_file():
            # The file source accepts a single file only as a glob pattern.
            messages = reader.parquet(f"{self.folder}/{{{self.name}.parquet}}")
        else:
            location.make_folder()
            messages = reader.parquet(str(location))
        if self.starting_offset != EARLIEST:
            messages = messages.filter(
                F.col("msg_offset") >= self._first_offset(checkpoint_dir)
            )
        return self._spread(messages)

    def publish(self, messages: DataFrame) -> None:
        """Append one message per row. Offsets increase across calls but are not contiguous."""
        self.append(
            messages.select(
                (F.monotonically_increasing_id() + self.next_offset()).alias(
                    "msg_offset"
                ),
                "value",
                F.current_timestamp().alias("timestamp"),
            )
        )

    def append(self, records: DataFrame) -> None:
        """Append records that already have an offset and a timestamp, e.g. when mirroring a topic."""
        records.select(*MESSAGES.columns).write.mode("append").parquet(
            str(self._location)
        )

    def _spread(self, messages: DataFrame) -> DataFrame:
        if not self.min_partitions:
            return messages
        return messages.repartition(self.min_partitions, "msg_offset")

    def next_offset(self) -> int:
        """Return the maximum offset plus one, or 0 if the topic is empty."""
        if not self._location.entries():
            return 0
        return self.read().agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()[0]

    def _first_offset(self, checkpoint_dir: StoragePath) -> int:
        if self.starting_offset != LATEST:
            return int(self.starting_offset)
        # Resolve `latest` only once, so a restart does not skip messages that arrived while the job was down.
        offset_dir = checkpoint_dir / "first_offset"
        if not offset_dir.entries():
            (offset_dir / str(self.next_offset())).touch()
        return int(offset_dir.entries()[0])


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath.

    Attributes:
        starting_offset: `earliest`, `latest`, an offset in a single-partition topic, or the
            connector's JSON with an offset per partition.
        options: additional connector options, such as authentication settings.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    starting_offset: int | str = EARLIEST
    max_messages_per_batch: int | None = None
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        offset = self.starting_offset
        reader_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: {"0": offset}})
                if isinstance(offset, int)
                else offset
            ),
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "minPartitions": self.min_partitions
            or self.spark.sparkContext.defaultParallelism,
            **self.options,
        }
        return {
            name: str(value)
            for name, value in reader_options.items()
            if value is not None
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        options = replace(self, starting_offset=EARLIEST).source_options()
        return to_message_envelope(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self, checkpoint_dir: StoragePath) -> DataFrame:
        """Stream messages from the starting offset. The connector itself checkpoints the `latest` offsets."""
        reader = self.spark.readStream.format("kafka").options(**self.source_options())
        return to_message_envelope(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Send one unkeyed message per row. Delivery is at-least-once: task retries may send duplicates."""
        messages.select("value").write.format("kafka").options(
            **self.sink_options()
        ).save()


Topic = FolderTopic | KafkaTopic


def to_message_envelope(records: DataFrame) -> DataFrame:
    """Select the payload and timestamp of Kafka records, with an offset that is unique across partitions.

    The partition is encoded in the offset's high bits, so the offsets of partition 0 are unchanged.
    """
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("msg_offset"), "value", "timestamp"
    )
