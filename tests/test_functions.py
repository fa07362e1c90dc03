"""Test date, number and CSV parsing against pure Python reference results."""

from __future__ import annotations

import csv
import io
import itertools
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, reference_parse_date, collect_rows
from tillstream.functions.arrays import count_below
from tillstream.functions.csv_cells import clean_line, split_cells
from tillstream.functions.dates import (
    HOUR,
    parse_compact_date,
    window_index,
    window_start,
    utc_date,
)
from tillstream.functions.numbers import parse_integer, parse_money


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("base_year", [1950, 2000, 1901])
def test_parse_compact_date_matches_reference(spark, base_year):
    date_parts = itertools.product(
        [0, 1, 4, 49, 50, 99], range(14), [0, 1, 28, 29, 30, 31, 32]
    )
    texts = [f"{year:02}{month:02}{day:02}" for year, month, day in date_parts]
    texts += [text.lstrip("0") for text in texts] + [
        None,
        "+229",
        "229 ",
        "229\n",
        "0000229",
        "٢٢٩",
        "2.2",
    ]
    expected = {text: reference_parse_date(text, base_year) for text in texts}
    assert evaluate(spark, parse_compact_date("text", base_year), texts) == expected


def test_parse_integer_accepts_only_digits_with_optional_sign(spark):
    valid_cases = {
        " +7 ": 7,
        "-0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected = valid_cases | dict.fromkeys(
        [None, "", " ", "1.0", "1e3", "7L", "\t7", "7\n", "- 7", "٧", str(2**63)]
    )
    assert evaluate(spark, parse_integer("text"), expected) == expected
    assert evaluate(spark, parse_integer("text", "int"), [str(2**31)]) == {
        str(2**31): None
    }


def test_parse_money_rounds_to_cents_half_away_from_zero(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00499999999999999999": "0.00",
        " .5 ": "0.50",
        "+5.": "5.00",
        "12e-1": "1.20",
        "5e-3": "0.01",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "9999999999999999.99": "9999999999999999.99",
        "9.99999999999999999E15": "9999999999999999.99",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1,5",
        "1e",
        "NaN",
        "Infinity",
        "1d",
        "1e16",
        "1e999999999",
        "9999999999999999.995",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_money("text"), expected) == expected


def test_time_windows_align_to_utc_including_before_epoch(spark):
    end_of_hour = F.lit(at(3599.999999))
    before_epoch = F.timestamp_micros(F.lit(-1))
    windows_df = spark.range(1).select(
        window_start(end_of_hour, HOUR),
        utc_date(before_epoch),
        window_index(before_epoch, 10),
    )
    assert collect_rows(windows_df) == [(at(0), reference_parse_date("691231"), -1)]


def test_count_below_matches_linear_scan(spark):
    rows = [
        ([(2 * n,) for n in range(size)], threshold)
        for size in range(18)
        for threshold in range(-1, 2 * size + 1)
    ]
    df = spark.createDataFrame(
        [*rows, (None, 1)], "steps array<struct<paid: int>>, due int"
    )
    for steps, threshold, count in df.withColumn(
        "below", count_below("steps", "due", field="paid")
    ).collect():
        assert count == (
            None if steps is None else sum(step.paid < threshold for step in steps)
        )


def test_split_cells_returns_null_for_malformed_quoting(spark):
    expected = {
        'a;"b;c";;" ";""': ["a", "b;c", None, " ", None],
        '"""";"a""b";': ['"', 'a"b', None],
        " a ;b,c": [" a ", "b,c"],
        '"' + 'ab""' * 20_000 + '"': ['ab"' * 20_000],
    } | dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a" ;b', '"a""', 'a;"'])
    assert evaluate(spark, split_cells("text", ";"), expected) == expected


@given(
    st.lists(
        st.lists(st.text('a,;" é\\'), min_size=2, max_size=5), min_size=50, max_size=200
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    expected = {}
    for cells in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(cells)
        expected[buffer.getvalue()] = [cell or None for cell in cells]
    assert evaluate(spark, split_cells("text", ","), expected) == expected


def test_clean_line_strips_only_leading_bom_and_trailing_carriage_return(spark):
    bom = "\N{BYTE ORDER MARK}"
    expected = {f"{bom}a\r": "a", f"a{bom}\rb": f"a{bom}\rb", "a\r\r": "a\r"}
    assert evaluate(spark, clean_line("text"), expected) == expected
