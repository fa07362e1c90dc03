"""CSV line parsing with strict quoting rules.

`from_csv` silently repairs stray and unclosed quotes, but a load needs to report them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOM = "\N{BYTE ORDER MARK}"


def clean_line(line: str) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from the line."""
    return F.expr(rf"""if(startswith({line}, '{_BOM}') OR endswith({line}, '\r'),
                regexp_replace({line}, r'\A{_BOM}|\r\z', ''), {line})""")


def is_blank(line: str) -> Column:
    """Return whether the line is empty, ignoring a byte-order mark and a trailing carriage return."""
    return F.col(line).isin("", "\r", _BOM, f"{_BOM}\r")


def split_cells(line: str, separator: str) -> Column:
    """Split a line into unquoted cell values, with empty cells as null. Return null if the quoting is malformed."""
    separator_pattern = re.escape(separator)
    cell_pattern = rf'("(?:[^"]++|"")*+"|[^"{separator_pattern}]*+){separator_pattern}'
    terminated_line = f"({line} || '{separator}')"
    raw_cells_sql = rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, r'{separator_pattern}')
             WHEN {terminated_line} RLIKE r'\A(?:{cell_pattern})++\z' THEN regexp_extract_all({terminated_line}, r'{cell_pattern}')
        END"""
    unquote_sql = """
        CASE WHEN cell IN ('', '""') THEN NULL
             WHEN startswith(cell, '"') THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
             ELSE cell
        END"""
    return F.expr(f"transform({raw_cells_sql}, cell -> {unquote_sql})")
