"""A directory of Parquet tables, optionally registered in a database of the session catalog."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.frames import empty_dataframe
from tillstream.schemas import TableSpec
from tillstream.sources import scratch
from tillstream.sources.filesystem import StoragePath, ManagedFolder

# Empty marker files next to staged data. The first two indicate that staging is complete, and are
# named after the partitionOverwriteMode to use when publishing.
_WHOLE_TABLE = "static"
_TOUCHED_PARTITIONS = "dynamic"
_PUBLISHED = "published"
_STAGED = "_staged"
_log = logging.getLogger(__name__)


class Warehouse:
    """Stores table NAME at `ROOT/NAME.parquet`, so one job's target can be the next job's input.

    If `database` is set, every table written is also registered there for SQL access through the
    catalog or Hive metastore. A table must have only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path for a new model version. Earlier versions are retained."""
        return f"{self.root}/models/{name}/{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S.%f}"

    def latest_model_path(self, name: str) -> str:
        versions_dir = StoragePath(self.spark, f"{self.root}/models/{name}")
        if not versions_dir.entries():
            raise FileNotFoundError(f"no model has been saved in {versions_dir}")
        return str(versions_dir / versions_dir.entries()[-1])

    def location(self, name: str) -> StoragePath:
        return StoragePath(self.spark, self.path(name))

    @property
    def checkpoints(self) -> StoragePath:
        """The root directory for streaming checkpoints, organized by source and then by table."""
        return StoragePath(self.spark, f"{self.root}/_checkpoints")

    def progress(self, job_name: str) -> StoragePath:
        """Return the directory where a batch job records completed steps as empty marker files."""
        return StoragePath(self.spark, f"{self.root}/_progress/{job_name}")

    def is_streamed(self, name: str) -> bool:
        """Return whether a streaming job maintains the table."""
        return any(
            (self.checkpoints / source / name).exists()
            for source in self.checkpoints.entries()
        )

    def has(self, name: str) -> bool:
        """Return whether anything has been committed to the table."""
        return bool(self.location(name).entries())

    def is_partitioned(self, name: str) -> bool:
        return any("=" in entry for entry in self.location(name).entries())

    def read(self, spec: TableSpec, files: Iterable[str] | None = None) -> DataFrame:
        """Read a bank table, or a subset of its files, using its declared schema."""
        table_path = self.path(spec.name)
        paths = (
            [table_path]
            if files is None
            else [f"{table_path}/{file}" for file in files]
        )
        return (
            self.spark.read.schema(spec.ddl).parquet(*paths).selectExpr(*spec.columns)
        )

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table by name."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def partition(self, name: str, column: str, value: int) -> DataFrame:
        """Read one partition of a declared table without listing the others."""
        schema = StructType(
            [field for field in self._schemas[name] if field.name != column]
        )
        return self.spark.read.schema(schema).parquet(
            f"{self.path(name)}/{column}={value:d}"
        )

    def partitions(
        self, name: str, column: str, values: Iterable[int], schema: StructType
    ) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are skipped."""
        partition_dirs = (
            self.location(name) / f"{column}={value:d}" for value in values
        )
        paths = [
            str(partition_dir)
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def stream(self, name: str) -> DataFrame:
        """Read an append-only table as a stream."""
        return self.spark.readStream.schema(self.table(name).schema).parquet(
            self.path(name)
        )

    def declare(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create the table if it does not exist, so that it can be read while still empty."""
        self.location(name).make_folder()
        self._record(name, schema, partition_by)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        df.write.mode("append").parquet(self.path(name), partitionBy=partition_by)
        self._record(name, df.schema, partition_by)

    def append_once(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch to a declared table, so streaming readers see each row exactly once.

        A streaming reader would treat a rewritten file as new data. The batch is therefore fully staged
        before its files are moved into the table, and a retry moves only the remaining files.
        """
        table_dir = self.location(name)
        attempts_dir = self.progress(name) / f"{batch_id:d}"
        previous_attempts = (attempts_dir / entry for entry in attempts_dir.entries())
        staging_dir = next(
            (attempt for attempt in previous_attempts if (attempt / _STAGED).exists()),
            None,
        )
        if staging_dir is None:
            staging_dir = ManagedFolder(attempts_dir, "attempt")
            df.write.parquet(str(staging_dir))
            (staging_dir / _STAGED).touch()
        for file in staging_dir.entries():
            if not (table_dir / file).exists():
                (staging_dir / file).move_to(table_dir / file)
        self._record(name, df.schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the table. `df` must not be derived from it."""
        df.write.mode("overwrite").parquet(self.path(name))
        self._record(name, df.schema)
        return self.table(name)

    def replace_partition(
        self, name: str, column: str, value: int, df: DataFrame
    ) -> None:
        """Overwrite one partition of a declared table with `df`. This operation is idempotent."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value:d}")
        if self.database:
            qualified_name = self._catalog_name(name)
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS PARTITION ({column}={value:d})"
            )
            self.spark.catalog.refreshTable(qualified_name)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        keep_others: bool = False,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from it.

        The data is fully staged before the table is modified, so that `recover` can complete an
        interrupted rewrite. With `keep_others`, only the partitions present in `df` are overwritten.
        """
        staging_dir = ManagedFolder(self._staging(name), "rewrite")
        df.write.parquet(str(staging_dir / "rows"), partitionBy=partition_by)
        if self.location(name).exists():
            mode = _TOUCHED_PARTITIONS if keep_others else _WHOLE_TABLE
            (staging_dir / mode).touch()
            self._publish(name, staging_dir, mode, df.schema)
            staging_dir.remove_entry(mode)
        else:
            (staging_dir / "rows").move_to(self.location(name))
        staging_dir.remove()
        self._record(name, df.schema, partition_by)

    def recover(self, name: str) -> None:
        """Finish a rewrite of the table that an earlier run staged but did not complete."""
        staging_root = self._staging(name)
        for staging_dir in (staging_root / entry for entry in staging_root.entries()):
            markers = set(staging_dir.entries())
            if _PUBLISHED not in markers:
                for mode in markers & {_WHOLE_TABLE, _TOUCHED_PARTITIONS}:
                    _log.warning(
                        "finishing an interrupted rewrite of %s from %s",
                        self.path(name),
                        staging_dir,
                    )
                    self._publish(name, staging_dir, mode)
                    (staging_dir / _PUBLISHED).touch()

    def _staging(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_staging/{name}")

    def _publish(
        self,
        name: str,
        staging_dir: StoragePath,
        mode: str,
        schema: StructType | None = None,
    ) -> None:
        entries = (staging_dir / "rows").entries()
        if not entries:
            return
        partition_by = entries[0].split("=")[0] if "=" in entries[0] else None
        staged_df = self.spark.read.load(str(staging_dir / "rows"), "parquet", schema)
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", mode
        )
        writer.parquet(self.path(name), partitionBy=partition_by)

    def _catalog_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _record(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        self._schemas[name] = schema
        if not self.database:
            return
        qualified_name = self._catalog_name(name)
        partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {self.location(name).as_sql()}"
        )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(qualified_name)


class ScratchWarehouse(Warehouse):
    """A temporary warehouse whose tables last until the session ends."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, str(scratch.new_scratch_folder(spark, "warehouse")))


Target = Warehouse | str | None


def open_target(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve a job's target to a warehouse, defaulting to a temporary, session-scoped one."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, target) if target else ScratchWarehouse(spark)
