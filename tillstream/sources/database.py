"""JDBC source and sink for relational databases."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.frames import empty_dataframe
from tillstream.schemas import DIMENSIONS, TableSpec

URL_SETTING = "spark.tillstream.database.url"
USER_SETTING = "spark.tillstream.database.user"
PASSWORD_SETTING = "spark.tillstream.database.password"
TABLE_NAME_SETTING = "spark.tillstream.database.table.{}"

_ROWS_PER_CONNECTION = 100_000


@dataclass(frozen=True)
class Database:
    """A JDBC database that can replace a `Warehouse` as the source or target of dimension tables.

    Attributes:
        properties: connection properties, such as `user` and `password`.
        table_names: library table name to database table name, where the two differ.
        max_connections: maximum number of tasks connected to the database concurrently.
        batch_size: rows per round trip, for both reads and writes.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by `spark.tillstream.database.*`, or None if no URL is set."""

        def read_settings(conf_keys: Mapping[str, str]) -> dict[str, str]:
            values = {
                name: spark.conf.get(conf_key, None)
                for name, conf_key in conf_keys.items()
            }
            return {name: value for name, value in values.items() if value}

        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        table_names = read_settings(
            {spec.name: TABLE_NAME_SETTING.format(spec.name) for spec in DIMENSIONS}
        )
        return cls(
            spark,
            url,
            read_settings({"user": USER_SETTING, "password": PASSWORD_SETTING}),
            table_names,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It is visible only to this process, so it requires local mode."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING} to a shared one"
            )
        # Derby would otherwise leave its log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create an empty table if it does not exist, using Spark's type mapping for this JDBC dialect."""
        self._write(
            spec.name,
            empty_dataframe(self.spark, StructType.fromDDL(spec.ddl)),
            "ignore",
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Insert the rows in batches. Each task commits independently."""
        self._write(name, df, "append")

    def query(self, sql: str) -> DataFrame:
        """Push a SELECT down to the database and read the result over a single connection."""
        return self._reader().option("query", sql).load()

    def select_statement(self, spec: TableSpec, columns: Sequence[str]) -> str:
        """Build a SELECT statement for `query`, using this database's identifier quoting and table name."""
        return f"SELECT {', '.join(map(self._quoted, columns))} FROM {self._name(spec.name)}"

    def read(self, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table, partitioned by key range. Only the columns that are used are fetched."""
        table = self._name(spec.name)
        key = self._quoted(spec.key)
        bounds_query = (
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}"
        )
        lower_bound, upper_bound, count = self.query(bounds_query).first()
        reader = self._reader().option("dbtable", table)
        num_partitions = min(
            self.max_connections, 1 + int(count) // _ROWS_PER_CONNECTION
        )
        if num_partitions > 1:
            reader = reader.options(
                partitionColumn=spec.key,
                lowerBound=int(lower_bound),
                upperBound=int(upper_bound),
                numPartitions=num_partitions,
            )
        selected_columns = columns or spec.columns
        return reader.load().select(
            *[F.col(name).cast(spec.columns[name]) for name in selected_columns]
        )

    def _name(self, name: str) -> str:
        return self.table_names.get(name, name)

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{quote}{column}{quote}"

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown for Derby: it stores strings as CLOBs, which it cannot compare.
        return self.spark.read.format("jdbc").options(
            url=self.url,
            fetchsize=self.batch_size,
            pushDownPredicate=not self.url.startswith("jdbc:derby:"),
            **self.properties,
        )

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, self._name(name), mode, dict(self.properties))
