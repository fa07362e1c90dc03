"""The table behind a running report: a log of each batch's changed groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.dates import HOUR, window_start
from tillstream.sources.catalog_tables import preview
from tillstream.sources.warehouse import Warehouse

_METADATA_COLUMNS = {"batch_id": "long", "logged_at": "timestamp", "log_rows": "long"}
_SEGMENT_COLUMN = "segment"
_BULK_SEGMENT = -1


@dataclass(frozen=True)
class UpdateLog:
    """A log of report updates. Values are cumulative and must never be summed: use `current`.

    In addition to the report columns, each row has a `batch_id`, a `logged_at` timestamp, and
    `log_rows`, the number of original rows it represents. Each batch has its own partition, which
    is overwritten on replay. Compaction merges all partitions into one.

    Attributes:
        show_batches: print the first rows of each batch after it is written.
        compact_every: compaction interval, in batches.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    show_batches: bool = False
    compact_every: int | None = None

    def exists(self) -> bool:
        self.warehouse.recover(self.name)
        return self.warehouse.is_partitioned(self.name)

    def declare(self, report_schema: StructType) -> None:
        schema = StructType(list(report_schema))
        for column, data_type in {**_METADATA_COLUMNS, _SEGMENT_COLUMN: "long"}.items():
            schema.add(column, data_type)
        self.warehouse.recover(self.name)
        self.warehouse.declare(self.name, schema, _SEGMENT_COLUMN)

    def append(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a batch's updated groups. Can be used as a `foreachBatch` callback."""
        if self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self.replace(self._hourly(self.read().filter(f"batch_id < {batch_id:d}")))
        metadata = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "logged_at": F.current_timestamp(),
            "log_rows": F.lit(1).cast("bigint"),
        }
        self.warehouse.replace_partition(
            self.name, _SEGMENT_COLUMN, batch_id, updates_df.withColumns(metadata)
        )
        if self.show_batches:
            preview(
                self.warehouse.partition(self.name, _SEGMENT_COLUMN, batch_id)
            ).show()

    def replace(self, log_df: DataFrame) -> None:
        """Overwrite the entire log with `log_df`, which must include the metadata columns."""
        segment = F.lit(_BULK_SEGMENT).cast("bigint")
        self.warehouse.recover(self.name)
        self.warehouse.rewrite(
            self.name, log_df.withColumn(_SEGMENT_COLUMN, segment), _SEGMENT_COLUMN
        )

    def read(self) -> DataFrame:
        return self.warehouse.table(self.name).drop(_SEGMENT_COLUMN)

    def current(self) -> DataFrame:
        """Return the current report: the latest row for each group."""
        log_df = self.read()
        value_columns = [
            name
            for name in log_df.columns
            if name not in (*self.keys, *_METADATA_COLUMNS)
        ]
        return log_df.groupBy(*self.keys).agg(*_latest_row_aggregates(value_columns))

    def create_current_view(self) -> str:
        """Expose `current` to SQL as the temporary view `NAME_current` and return the view name.

        The view references the log directory, whose files are listed again for each query, so it
        reflects later appends and compactions.
        """
        if not self.exists():
            # The view infers its schema from the files, so even an empty log needs one file.
            self.warehouse.replace_partition(
                self.name, _SEGMENT_COLUMN, _BULK_SEGMENT, self.read().limit(0)
            )
        view_name = f"{self.name}_current"
        path = self.warehouse.path(self.name).replace("`", "``")
        keys_sql = ", ".join(f"`{key}`" for key in self.keys)
        value_columns = self.current().columns[len(self.keys) :]
        latest_sql = ", ".join(
            f"max_by(`{name}`, batch_id) AS `{name}`" for name in value_columns
        )
        query = (
            f"SELECT {keys_sql}, {latest_sql} FROM parquet.`{path}` GROUP BY {keys_sql}"
        )
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{view_name}` AS {query}"
        )
        return view_name

    def compact(self) -> DataFrame:
        """Keep only the latest row per group and UTC hour. Current values are unaffected.

        Run this only while the report is stopped. Returns the compacted log with added `hour_start`
        and `is_current` columns.
        """
        self.warehouse.recover(self.name)
        self.replace(self._hourly(self.read()))
        latest_batch = F.max("batch_id").over(Window.partitionBy(*self.keys))
        extra_columns = {
            "hour_start": window_start("logged_at", HOUR),
            "is_current": F.col("batch_id") == latest_batch,
        }
        return self.read().withColumns(extra_columns)

    def _hourly(self, log_df: DataFrame) -> DataFrame:
        columns = [
            name for name in log_df.columns if name not in (*self.keys, "log_rows")
        ]
        hourly_groups = log_df.groupBy(
            *self.keys, window_start("logged_at", HOUR).alias("hour")
        )
        return hourly_groups.agg(
            *_latest_row_aggregates(columns), F.sum("log_rows").alias("log_rows")
        ).drop("hour")


def _latest_row_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that select a group's latest row. A batch has one row per group, so there are no ties."""
    return [F.max_by(name, "batch_id").alias(name) for name in columns]
