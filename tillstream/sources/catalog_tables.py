"""Helpers for session catalog and Hive metastore tables, including pipe-delimited text tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources import scratch
from tillstream.sources.filesystem import StoragePath, ManagedFolder

PREVIEW_ROWS = 20

# Multiline CSV files are not splittable, so each file is read by a single task.
_ROWS_PER_CSV_FILE = 250_000

# Text tables encode null as \N. Strings that resemble this marker are escaped with an extra backslash.
_LIKE_NULL = r"\A(\\+N)\z"
_ESCAPED_LIKE_NULL = r"\A\\(\\+N)\z"
_CSV_FORMAT = r"""USING csv OPTIONS (sep '|', nullValue '\\N', escape '"', multiLine true, lineSep '\n',
    ignoreLeadingWhiteSpace false, ignoreTrailingWhiteSpace false)"""
_HIVE_PROPERTIES = "TBLPROPERTIES ('serialization.escape.crlf' = 'true')"
_HIVE_FORMAT = rf"ROW FORMAT DELIMITED FIELDS TERMINATED BY '|' ESCAPED BY '\\' STORED AS TEXTFILE {_HIVE_PROPERTIES}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named temporary database whose files are kept until the session ends."""
    name = f"tillstream_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {scratch.new_scratch_folder(spark, 'database').as_sql()}"
    )
    return name


def list_tables(spark: SparkSession, database: str) -> set[str]:
    tables = spark.sql(f"SHOW TABLES IN `{database}`").collect()
    return {table.tableName for table in tables if not table.isTemporary}


def append_to_table(
    df: DataFrame,
    table: str,
    file_format: str = "parquet",
    rows_per_file: int | None = None,
) -> None:
    """Append by column name, creating the table in `file_format` (such as `hive`) if it does not exist.

    For native Spark formats, `rows_per_file` overrides the session's `maxRecordsPerFile`; 0 means no limit.
    """
    spark = df.sparkSession
    options = {} if rows_per_file is None else {"maxRecordsPerFile": rows_per_file}
    if spark.catalog.tableExists(table):
        # Use SQL because `DataFrameWriter.insertInto` would ignore the option.
        options_clause = (
            f"WITH (maxRecordsPerFile = {rows_per_file:d})" if options else ""
        )
        spark.sql(
            f"INSERT INTO {table} {options_clause} SELECT * FROM {{rows}}",
            rows=df.select(*spark.table(table).columns),
        )
    else:
        df.write.format(file_format).options(**options).saveAsTable(table)


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `num_rows` rows, sorted by all columns so that the result is deterministic."""
    return df.orderBy(*df.columns).limit(num_rows)


def cast_with_overflow_flag(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast to the declared types, truncating fractions toward zero.

    Values that overflow become null, and their rows are flagged in an added `overflowed` column.
    """
    cast_columns = {
        name: F.col(name).try_cast(dtype) for name, dtype in columns.items()
    }
    overflow_flags = [
        F.col(name).isNotNull() & value.isNull() for name, value in cast_columns.items()
    ]
    return df.select(
        *[value.alias(name) for name, value in cast_columns.items()],
        F.array_contains(F.array(*overflow_flags), True).alias("overflowed"),
    )


@dataclass(frozen=True)
class DelimitedTable:
    """A pipe-delimited text table with a declared schema, plus an `overflowed` column if `flagged` is set.

    If `hive` is set, it is a Hive text table and requires a session with Hive support. Otherwise it is a
    CSV table, which works with any catalog. String values round-trip unchanged in both formats.
    """

    spark: SparkSession
    name: str
    columns: Mapping[str, str]
    hive: bool = False
    flagged: bool = True

    def declare(self) -> None:
        """Create the table if it does not exist."""
        column_defs = [f"`{name}` {dtype}" for name, dtype in self.columns.items()] + [
            "overflowed boolean"
        ] * self.flagged
        format_clause = _HIVE_FORMAT if self.hive else _CSV_FORMAT
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(column_defs)}) {format_clause}"
        )

    def append(self, df: DataFrame, rows_per_file: int = _ROWS_PER_CSV_FILE) -> None:
        """Append by column name, casting to the types declared in the catalog.

        CSV table files are capped at `rows_per_file` rows so that the table can be read in parallel.
        """
        column_types = {
            name: dtype
            for name, dtype in self.spark.table(self.name).dtypes
            if name != "overflowed"
        }
        escaped_df = self._relabel(
            cast_with_overflow_flag(df, column_types), _LIKE_NULL, r"\\$1"
        )
        append_to_table(escaped_df, self.name, rows_per_file=rows_per_file)

    def append_once(self, small_df: DataFrame, file_name: str) -> None:
        """Append the rows as a single file named `file_name`, unless that file already exists in the table.

        The file is written through a hidden staging table, then committed with a single rename.
        """
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).first()[0]
        table_dir = StoragePath(
            self.spark, unquote(json.loads(metadata_json)["location"])
        )
        if not (table_dir / file_name).exists():
            staging_dir = ManagedFolder(table_dir, "_staging")
            staging_table = f"{self.name}_{uuid.uuid4().hex}"
            self.spark.sql(
                f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {staging_dir.as_sql()} {_HIVE_PROPERTIES}"
            )
            try:
                replace(self, name=staging_table).append(
                    small_df.coalesce(1), rows_per_file=0
                )
                for staged_file in staging_dir.entries():
                    (staging_dir / staged_file).move_to(table_dir / file_name)
            finally:
                self.spark.sql(f"DROP TABLE {staging_table}")
                staging_dir.remove()
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self._relabel(self.spark.table(self.name), _ESCAPED_LIKE_NULL, "$1")

    def _relabel(self, df: DataFrame, pattern: str, replacement: str) -> DataFrame:
        string_columns = [
            name for name, dtype in self.columns.items() if dtype == "string"
        ]
        return df.withColumns(
            {
                name: F.regexp_replace(name, pattern, replacement)
                for name in string_columns
            }
        )
