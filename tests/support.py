"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import datetime
import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import (
    DIMENSIONS,
    HISTORY,
    MESSAGES,
    MONEY,
    STAGED_LINES,
    TOPIC_BATCHES,
    TableSpec,
)
from tillstream.session import run_in_parallel

TABLES = (*DIMENSIONS, HISTORY, MESSAGES, STAGED_LINES, TOPIC_BATCHES)
NEW_YEAR = datetime.datetime(2002, 1, 1, tzinfo=datetime.UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
}


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp `seconds` after 2002-01-01 00:00:00 UTC."""
    return NEW_YEAR + datetime.timedelta(seconds=seconds)


def make_message(
    offset: int, payload: Mapping | str | bytes | None, seconds: float = 0
) -> tuple:
    if isinstance(payload, Mapping):
        payload = json.dumps(payload)
    return (
        offset,
        payload.encode() if isinstance(payload, str) else payload,
        at(seconds),
    )


def make_delivery(
    delivery_id: int, files: Mapping[str, Iterable[str]], seconds: float = 0
) -> list[tuple]:
    """Build a delivery's `staged_lines` rows from a mapping of file names to lines."""
    return [
        (delivery_id, file_name, line_number, line, at(seconds))
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def write_rows(path: Path, spec: TableSpec, rows: Iterable[Mapping | tuple]) -> None:
    """Write tuples or mappings to a Parquet file, filling missing columns with null."""
    records = [
        dict(row if isinstance(row, Mapping) else zip(spec.columns, row))
        for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if spec.columns[name] == MONEY and value is not None:
                record[name] = Decimal(str(value))
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.replace(path)


def write_bank_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all bank tables, creating empty tables for any not provided."""
    assert set(tables) <= {spec.name for spec in TABLES}
    for spec in TABLES:
        write_rows(data_dir / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the bank tables registered as views."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in TABLES:
            path = Path(data_dir) / f"{spec.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(spec.name)
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return [
        tuple(record[name] for name in columns or record)
        for record in collect_records(result)
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result's columns, types and rows match the DuckDB query output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    actual_schema, expected_schema = (
        {column.name: column.type for column in table.schema}
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(
        collect_rows(actual), collect_rows(expected, *actual.schema.names)
    )


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, query: str, data_dirs: Iterable[str]
) -> None:
    """Assert that a job matches a SQL query, checking the data directories in parallel."""

    def check(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), data_dir, query)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_in_parallel(spark, check, data_dirs)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set Spark config options. On exit they revert to their defaults, not their previous values."""
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def rows_moved(spark):
    """Yield a Counter, populated on exit, of rows `read`, rows `written` and `shuffled_bytes` for jobs in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def reference_parse_date(
    text: str | None, base_year: int = 1950
) -> datetime.date | None:
    """Parse a compact YYMMDD date in pure Python, returning None if it is invalid."""
    if text is None or not re.fullmatch("[0-9]{1,6}", text):
        return None
    digits = text.zfill(6)
    year = next(
        year
        for year in range(base_year, base_year + 100)
        if year % 100 == int(digits[:2])
    )
    try:
        return datetime.date(year, int(digits[2:4]), int(digits[4:]))
    except ValueError:
        return None


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
