"""Quarantine tables for input lines that failed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.operators.staged_files import get_rejected_lines
from tillstream.sources.warehouse import Warehouse


def write_quarantine(
    warehouse: Warehouse,
    table: str,
    lines: DataFrame,
    rejected: DataFrame | None = None,
) -> None:
    """Write `rejected` to the quarantine table, defaulting to the rows of `lines` with a rejection reason.

    Existing entries for the files in `lines` are replaced. Entries for all other files are preserved.
    """
    rows = get_rejected_lines(lines) if rejected is None else rejected
    warehouse.recover(table)
    if warehouse.has(table):
        files = lines.select("delivery_id", "file_name").distinct()
        rows = rows.unionByName(
            warehouse.table(table).join(files, files.columns, "left_anti")
        )
    warehouse.rewrite(table, rows)
