"""Strict, precision-preserving parsing and lossless serialization of JSON message payloads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_SPACE = r"[ \t\r\n]*"
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
# The regex engine sees invalid UTF-8 bytes as U+FFFD.
_PLAIN_STRING = r'"([^"\\\x00-\x1f\x{FFFD}]*)"'
_PUNCTUATION = r'[^"N0123456789-]*'
_NUMBER = r"NaN|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_UP_TO_NEXT_NUMBER = rf"\G((?>{_PUNCTUATION}(?:{_STRING}{_PUNCTUATION})*+))({_NUMBER})(?={_SPACE}[,}}\]])"


def decode_utf8(value: str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.expr(f"try_validate_utf8(string({value}))")


def extract_values_fast_path(payload: str, fields: Sequence[str]) -> Column:
    """Return an array of `{` followed by the field values as strings, if the payload has the standard layout.

    The standard layout is exactly these fields in this order, holding numbers, nulls or strings without
    escapes. Producers write nearly every message this way, and a single regex can both validate and
    parse it. For any other payload, all elements are empty strings.
    """
    value_pattern = f"(?:({_NUMBER})|{_PLAIN_STRING}|null)"
    object_pattern = (
        r"(\{)" + ", ?".join(f'"{name}": ?{value_pattern}' for name in fields) + r"\}"
    )
    group_refs = [
        "$1",
        *(
            f"${2 * position}${2 * position + 1}"
            for position in range(1, len(fields) + 1)
        ),
    ]
    text = F.expr(f"string({payload})")
    pattern_with_fallback = rf"(?s)\A(?:{_SPACE}{object_pattern}{_SPACE}\z|.*)"
    return F.split(
        F.regexp_replace(text, pattern_with_fallback, "\n".join(group_refs)), "\n"
    )


def quote_numbers(text: Column) -> Column:
    """Quote every unquoted number and `NaN`, leaving strings unchanged.

    `from_json` converts unquoted decimals via double, which loses precision beyond 15 digits, and
    it cannot allow `NaN` without also allowing `Infinity`. Quoting preserves numbers and `NaN` verbatim.
    Otherwise invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')


def parse_fields(quoted_json: Column | str, fields: Iterable[str]) -> Column:
    """Parse the output of `quote_numbers` into a struct of the given top-level fields as strings."""
    schema = ", ".join(f"`{name}` string" for name in (*fields, _CORRUPT_RECORD_COLUMN))
    return F.from_json(quoted_json, schema, _STRICT_JSON_OPTIONS)


def is_single_json_object(quoted_json: str, parsed: str) -> Column:
    """Return whether `quoted_json`, whose parse result is `parsed`, is exactly one JSON object.

    `from_json` ignores anything after the first value. In the common case, only whitespace follows
    the first closing brace. Otherwise, the last brace closes the first object if and only if
    removing it makes parsing fail.
    """
    is_parsed = F.expr(
        f"{parsed} IS NOT NULL AND {parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    after_first_brace = f"substr(binary({quoted_json}), octet_length(substring_index({quoted_json}, '}}', 1)) + 2)"
    is_flat = F.expr(rf"btrim(string({after_first_brace}), ' \t\r\n') = ''")
    parsed_truncated = parse_fields(
        F.regexp_replace(quoted_json, rf"\}}{_SPACE}\z", ""), ["any"]
    )
    return is_parsed & (is_flat | parsed_truncated[_CORRUPT_RECORD_COLUMN].isNotNull())


def to_payload(fields: Iterable[str]) -> Column:
    """Serialize the columns as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
