"""Tests for PII detection and masking. All addresses, card numbers and phone numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from tests.llm.corpora import make_dataframe
from tests.support import assert_rows_equal, collect_rows, read_table_rows
from tillstream.llm import jobs, personal_data


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_regex_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(text: str) -> list[personal_data.Span]:
    return next(personal_data._find_spans_in_block([text.encode()]))


def test_unobfuscated_spans_match_reference_regexes():
    rng = random.Random(3)
    fragments = [
        *"ab@@..-+ (_é😀",
        "1",
        "0255",
        "256",
        "1.2.3",
        "x.org",
        "4111111111111111",
        "+1 555",
        "123456",
        " at ",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=14))
        assert [
            span[:3] for span in detect_spans(text) if not span.disguised
        ] == reference_regex_spans(text), text


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo.doe [at] mail (dot) example {DOT} org"),
        ("email", "jo(at)example.org"),
        ("email", "jo dot doe AT example dot com"),
        ("email", "jo.doe7 at mail.example.com"),
        ("email", "jo at mail.example dot com"),
        ("email", "jo @ example.com"),
        ("email", "jo@example dot com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jоhn@exаmple.org"),
        ("email", "jo​@​example［dot］org"),
        ("ip", "10[.]0[.]0[.]1"),
        ("ip", "192 dot 0 dot two dot one five"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 1111 one one one One"),
        ("card", "𝟒111\xa01111\xa01111‑1111"),
        ("card", "vier-eins-eins-eins 1111 1111 1111"),
        ("phone", "plus one five five five five five five zero one zero zero"),
        ("phone", "+1 (five five five) 555-01 zero zero"),
        ("phone", "+one (five five five) 555-0100"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, written):
    text = f"😀 ﬁne​, so: {written}; the end"
    assert [
        (span.kind, text[span.start : span.end])
        for span in detect_spans(text)
        if span.disguised
    ] == [(kind, written)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Visit us at example.com today.",
        "Meet at noon at the dot of one or two.",
        "Привет, мир: 1.2.3",
        "at a point in time",
        "One. Two. Three. Four.",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert detect_spans(text) == []


def test_spans_exclude_adjacent_number_words():
    assert [span[1:] for span in detect_spans("one 10.0.0.1, +1 555 555 0100 two")] == [
        (4, 12, False),
        (14, 29, False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "one ", "a dot ", "a at ", "а", "a.", "[at]"]
)
def test_scans_long_adversarial_text_in_linear_time(unit):
    start_time = time.process_time()
    detect_spans(unit * 50_000 + " x@y.org [at] 1")
    assert time.process_time() - start_time < 5


def test_masks_pii_with_placeholders(spark):
    docs = make_dataframe(
        spark,
        [
            (1, "To jo [at] example.org, from 10.0.0.1."),
            (2, None),
            (3, "1.2.3.4@example.org!"),
        ],
    )
    assert_rows_equal(
        docs.select(personal_data.masked_text()),
        [("To [EMAIL], from [IP].",), ("",), ("[EMAIL]!",)],
    )


def test_pii_report_matches_reference(spark, corpus):
    expected = []
    for row in read_table_rows(corpus, "documents"):
        spans = reference_regex_spans(row["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_rows_equal(collect_rows(jobs.find_personal_data(spark, corpus)), expected)
