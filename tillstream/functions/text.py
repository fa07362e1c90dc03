"""Label cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: str) -> Column:
    """Convert empty strings and `NaN`, which producers use for missing values, to null."""
    return F.expr(f"CASE WHEN {text} NOT IN ('', 'NaN') THEN {text} END")


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
