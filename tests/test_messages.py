"""Tests for message decoding against Python's JSON parser and for lossless encode/decode round trips.

All payloads, including malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows_equal, make_message, collect_rows
from tillstream.operators import messages
from tillstream.plans.quality import inspection
from tillstream.schemas import HISTORY, MESSAGES, MONEY
from tillstream.sources.bank import BankDataset

PAYLOADS = [
    '{"trans_id": 7, "account_id": "8", "date": 10229, "type": "a, b", "operation": NaN, '
    '"amount": 1234567890123456.785, "balance":-1e2,"k_symbol": "é $1 }", "bank": null, "account": ""}',
    '{"trans_id": 1, "amount": 1234567890123456.78, "balance": -0.005, "date": 229, "account": 123456789012345678901}',
    '{"amount": 1, "amount": 2, "bank": "x", "bank": null, "Amount": 3, "_unparsed": "y"}',
    '{"meta": {"amount": 9, "tries": [1, NaN, {"a": -2.5e3}]}, "type": "a}b", "amount": "1e2"}',
    r'{"k_symbol": "say \": 12, \\", "bank": ": NaN}", "operation": "\"NaN\"", "account": "é😀"}',
    ' \t{ "trans_id" : " 7 " , "operation" : NaN , "bank" : "NaN" , "type" : "" , "account_id" : 1.0 }\r\n',
    "{}",
]
INVALID_JSON_OBJECTS = [
    "{} {}",
    "{}]",
    '{"a": 1}, "b": {"c": 2}',
    "{'a': 1}",
    '{"a": Infinity}',
    '{"a": 01}',
    '{"a": 1,}',
]
INVALID_JSON_OBJECTS += [
    "{1: 2}",
    '{"a": -NaN}',
    '{"a": "\n"}',
    "[{}]",
    "[]",
    "null",
    '"{}"',
    '""',
    " ",
]
INVALID_JSON_OBJECTS += ["\N{BYTE ORDER MARK}{}", '{"a": 1} /* note */', '{"a": [1}']


def only_nan(constant: str) -> str:
    if constant != "NaN":
        raise ValueError(constant)
    return constant


def cast_value(value: object, data_type: str) -> object:
    if not isinstance(value, str) or value in ("", "NaN"):
        return None
    if data_type == MONEY:
        is_valid = (
            re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value)
            and abs(float(value)) < 1e16
        )
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_valid
            else None
        )
    if data_type == "bigint":
        return (
            int(value)
            if re.fullmatch(r" *[+-]?\d+ *", value) and abs(int(value)) < 2**63
            else None
        )
    return value


def decode_in_python(payload: bytes | None) -> tuple:
    reason, fields = None, {}
    try:
        fields = json.loads(
            (payload or b"").decode(),
            parse_int=str,
            parse_float=str,
            parse_constant=only_nan,
        )
    except UnicodeDecodeError:
        reason = "bad_encoding"
    except ValueError:
        reason = "not_json_object" if payload else "empty"
    if not isinstance(fields, dict):
        reason, fields = "not_json_object", {}
    return reason, *(
        cast_value(fields.get(name), data_type)
        for name, data_type in HISTORY.columns.items()
    )


def assert_decoding_matches_reference(spark, payloads):
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    decoded_df = messages.decode(spark.createDataFrame(rows, MESSAGES.ddl))
    expected = [(value, *decode_in_python(value)) for _, value, _ in rows]
    assert_rows_equal(
        collect_rows(decoded_df, "value", "reason", *messages.FIELDS), expected
    )


def test_decode_matches_reference_on_edge_cases(spark):
    assert all(decode_in_python(text.encode())[0] is None for text in PAYLOADS)
    assert all(
        decode_in_python(text.encode())[0] == "not_json_object"
        for text in INVALID_JSON_OBJECTS
    )
    large_payload = json.dumps({"k_symbol": '1, \\"é😀' * 50_000, "amount": 2.5})
    assert_decoding_matches_reference(
        spark,
        [
            *PAYLOADS,
            *INVALID_JSON_OBJECTS,
            large_payload,
            None,
            b"",
            b"{}\xff",
            b'{"a":"\xc0\x80"}',
        ],
    )


def test_decode_matches_reference_on_sample_topic(spark, sample_dir):
    decoded_rows = collect_rows(
        messages.decode(BankDataset(spark, sample_dir).messages),
        "value",
        "reason",
        *messages.FIELDS,
    )
    assert decoded_rows == [(row[0], *decode_in_python(row[0])) for row in decoded_rows]


def test_decode_matches_reference_on_corrupted_payloads(spark):
    corrupted_payloads = []
    for payload in (text.encode() for text in PAYLOADS):
        for position in range(len(payload) + 1):
            prefix, suffix = payload[:position], payload[position:]
            corrupted_payloads += [prefix, suffix, prefix + suffix[1:]]
            corrupted_payloads += [
                prefix + bytes([extra_byte]) + suffix
                for extra_byte in b'"{}[],:\\01-. \nN\xff'
            ]
    assert_decoding_matches_reference(spark, corrupted_payloads)


ids = st.none() | st.integers(-(2**63), 2**63 - 1)
money_strategy = st.none() | st.decimals(
    "-9999999999999999.99", "9999999999999999.99", places=2
)
labels = st.none() | st.text(min_size=1).filter(lambda text: text != "NaN")
bookings = st.tuples(
    ids,
    ids,
    labels,
    labels,
    labels,
    money_strategy,
    money_strategy,
    labels,
    labels,
    labels,
)


@given(st.lists(bookings, min_size=20, max_size=60))
def test_encode_decode_round_trip(spark, rows):
    decoded_df = messages.decode(
        messages.encode(spark.createDataFrame(rows, HISTORY.ddl))
    )
    assert_rows_equal(
        collect_rows(messages.filter_accepted(decoded_df), *messages.FIELDS), rows
    )


def test_message_fields_preserves_raw_number_format(spark, make_bank):
    data_dir = make_bank(
        trans_messages=[
            make_message(1, '{"amount": 1.50e1, "date": 229, "bank": NaN}'),
            make_message(2, "x"),
        ]
    )
    fields_df = inspection.message_fields(spark, data_dir)
    assert collect_rows(fields_df, "msg_offset", "amount", "date", "bank") == [
        (1, "1.50e1", "229", None)
    ]
