"""Turning the text lines of delivered CSV files into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.csv_cells import is_blank, clean_line, split_cells
from tillstream.functions.numbers import parse_as_type
from tillstream.operators.frames import with_columns_no_pushdown
from tillstream.operators.joins import lookup_join
from tillstream.schemas import STAGED_LINES, TableSpec
from tillstream.sources.scratch import Snapshot

LINE_KEY_COLUMNS = ("delivery_id", "file_name", "line_no")
ARRIVAL_ORDER = ("delivered_at", "delivery_id", "line_no")
VERSION_COLUMN_DDL = (
    "version struct<delivered_at: timestamp, delivery_id: bigint, line_no: bigint>"
)
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
MISSING_KEY = "missing_key"

_FILE_KEY_COLUMNS = ("delivery_id", "file_name")


def merge_column_types(specs: Sequence[TableSpec]) -> dict[str, str]:
    """The columns of all the tables together. Equal names have equal types."""
    return {name: kind for spec in specs for name, kind in spec.columns.items()}


def case_by_file_name(
    specs: Sequence[TableSpec], value: Callable[[TableSpec], str]
) -> str:
    """SQL that picks, by the row's `file_name`, the SQL that `value` gives for that file's table."""
    branches = " ".join(f"WHEN '{spec.file_name}' THEN {value(spec)}" for spec in specs)
    return f"CASE file_name {branches} END"


def parse_lines(staged: DataFrame, specs: Sequence[TableSpec]) -> Snapshot:
    """One row per data line of the tables' files, all files being parsed in the same pass.

    A row has the staged columns, the line's key as `row_id`, the columns of all the tables (null
    unless they are its own table's), and a `reason` if the line is unusable: `malformed`,
    `bad_number` or `missing_key`. Every file is read by its own header.
    """
    columns = merge_column_types(specs)
    wanted = F.col("file_name").isin([spec.file_name for spec in specs]) & ~is_blank(
        "line"
    )
    lines = staged.filter(wanted).withColumn("content", clean_line("line"))
    cells = _split_fields(specs)
    headers = with_columns_no_pushdown(
        lines.filter("line_no = 1"), cells=cells
    ).selectExpr(
        *_FILE_KEY_COLUMNS,
        "array_size(cells) AS width",
        f"{_header_positions_sql(specs, list(columns))} AS positions",
    )
    # Written out, the headers have a known size, which spares the lines a shuffle.
    headers = Snapshot(headers, "headers")
    data = lookup_join(
        with_columns_no_pushdown(lines.filter("line_no > 1"), cells=cells),
        headers.rows,
        _FILE_KEY_COLUMNS,
        "left",
    )
    in_column_order = "if(array_size(cells) = width, transform(positions, at -> get(cells, at)), NULL)"
    data = with_columns_no_pushdown(data, texts=F.expr(in_column_order))

    texts = {name: f"texts[{index}]" for index, name in enumerate(columns)}
    numbers = {
        name: parse_as_type(texts[name], kind)
        for name, kind in columns.items()
        if kind != "string"
    }
    unreadable = " OR ".join(
        f"{texts[name]} IS NOT NULL AND {name} IS NULL" for name in numbers
    )
    row_id = case_by_file_name(specs, lambda spec: spec.key)
    parsed = with_columns_no_pushdown(data, **numbers).selectExpr(
        *STAGED_LINES.columns,
        f"""CASE WHEN texts IS NULL THEN '{MALFORMED}'
                 WHEN {unreadable} THEN '{BAD_NUMBER}'
                 WHEN {row_id} IS NULL THEN '{MISSING_KEY}' END AS reason""",
        f"{row_id} AS row_id",
        *[name if name in numbers else f"{texts[name]} AS {name}" for name in columns],
    )
    with headers:
        return Snapshot(parsed, "parsed")


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines that have a reason, as rows of a quarantine table."""
    return parsed.filter("reason IS NOT NULL").select(
        *LINE_KEY_COLUMNS, "reason", "row_id", "line"
    )


def get_latest_delivered_rows(
    parsed: DataFrame, spec: TableSpec, *also_by: str
) -> DataFrame:
    """The table's columns from the last usable line of each key (and of each `also_by` value)."""
    winner = F.max_by(F.struct(*spec.columns), F.struct(*ARRIVAL_ORDER)).alias("winner")
    return (
        usable(parsed)
        .groupBy("row_id", *also_by)
        .agg(winner)
        .select("winner.*", *also_by)
    )


def get_versioned_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns from each usable line, and as its `version` the line's place in the order of arrival."""
    return usable(parsed).select(
        *spec.columns, F.struct(*ARRIVAL_ORDER).alias("version")
    )


def get_latest_versions(
    rows: DataFrame, spec: TableSpec, *aggregates: Column
) -> DataFrame:
    """The row with the greatest `version` for each key, null being the least, and any further aggregates."""
    newest = F.max(F.struct("version", *list(spec.columns)[1:])).alias("newest")
    return (
        rows.groupBy(spec.key)
        .agg(newest, *aggregates)
        .select("*", "newest.*")
        .drop("newest")
    )


def _split_fields(specs: Sequence[TableSpec]) -> Column:
    splits = []
    for separator in sorted({spec.separator for spec in specs}):
        files = [spec.file_name for spec in specs if spec.separator == separator]
        splits.append(
            F.when(F.col("file_name").isin(files), split_cells("content", separator))
        )
    return F.coalesce(*splits)


def _header_positions_sql(specs: Sequence[TableSpec], columns: Sequence[str]) -> str:
    """SQL for the index of each column's cell in a header; -1 or null where there is none."""

    def headers(spec: TableSpec) -> str:
        names = (
            f"'{spec.header_of(name)}'" if name in spec.columns else "NULL"
            for name in columns
        )
        return f"array({', '.join(names)})"

    return f"transform({case_by_file_name(specs, headers)}, name -> int(array_position(cells, name)) - 1)"
