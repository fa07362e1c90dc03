"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

The detectors run on the original text, and again after a chain of transducers has deobfuscated it.
Each transducer records its edits, so a span in the normalized text can be mapped back to the original
characters. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillstream.llm.corpus import sanitized_text
from tillstream.llm.text_blocks import make_text_udf

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, dashes and dots, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip(
            "аеіјорсѕухһԁԛԝАВЕІЈКМНОРСЅТУХ",
            "aeijopcsyxhdqwABEIJKMHOPCSTYX",
            strict=True,
        )
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。｡", "-----..", strict=True)),
}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# "name at host dot tld" is treated as an address only for these TLDs, to avoid matching ordinary prose.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|biz|io|co|eu|uk|us|de|fr|es|it|nl|ch|ca|au|ru|example|invalid|test"

_DIGIT_NAME = "|".join(_DIGIT_BY_NAME)
_AT = "at|arroba|arobase"
_DOT = "dot|punkt|point|punto"
_BRACKETED_AT = rf"[\[({{<] ?(?:{_AT}|@) ?[\])}}>]|_at_"
_BRACKETED_DOT = rf"[\[({{<] ?(?:{_DOT}|\.) ?[\])}}>]|_dot_"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from each @, since a left-to-right search is quadratic on long words."""
    lower_bound = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            lower_bound = domain.end()


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per PII type. Substrings of an invalid match are not retried."""
    return [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ip(match[0])
        ),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


class RewrittenText:
    """A transducer's output text, with an offset mapping back to its source text."""

    def __init__(self, source: str, edits: Iterator[tuple[int, int, str]]):
        # Each edit's range in the rewritten text and in the source, starting with an empty sentinel edit at offset 0.
        self._starts = [0]
        self._ends = [0]
        self._sources = [(0, 0)]
        parts, cursor = [], 0
        for start, end, replacement in edits:
            parts += (source[cursor:start], replacement)
            self._starts.append(self._ends[-1] + start - cursor)
            self._ends.append(self._starts[-1] + len(replacement))
            self._sources.append((start, end))
            cursor = end
        self.text = "".join(parts) + source[cursor:]

    def traced_back(self, span: Span) -> Span:
        """Map a span back to source offsets, expanding it to cover any replacement it partially overlaps."""
        first = bisect_right(self._starts, span.start) - 1
        last = bisect_left(self._starts, span.end) - 1
        gap = span.start - self._ends[first]
        start = self._sources[first][1] + gap if gap >= 0 else self._sources[first][0]
        return span._replace(
            start=start,
            end=self._sources[last][1] + max(span.end - self._ends[last], 0),
        )


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that replaces each `symbol` match inside the `region` matches that pass `accepts`.

    `cue` is a fast RE2 prefilter that must match every text containing such a region.
    """

    cue: str
    region: re.Pattern
    symbol: re.Pattern
    replacement: Callable[[str], str]
    accepts: Callable[[re.Match], bool] = bool

    def edits(self, text: str) -> Iterator[tuple[int, int, str]]:
        for region in filter(self.accepts, self.region.finditer(text)):
            for symbol in self.symbol.finditer(text, *region.span()):
                if (normalized := self.replacement(symbol[0])) != symbol[0]:
                    yield *symbol.span(), normalized


def _normalize_character(character: str) -> str:
    if character in _HOMOGLYPHS:
        return _HOMOGLYPHS[character]
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Cf":
        return ""
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _normalize_number_part(part: str) -> str:
    word = part.strip().casefold()
    return _DIGIT_BY_NAME.get(word) or {"": "", "plus": "+", "dash": "-"}.get(word, ".")


def _is_spelled_out(region: re.Match) -> bool:
    """Check for a spelled-out number. A single leading or trailing digit name, as in "one 10.0.0.1", is prose."""
    words = re.findall(r"\w+", region[0].casefold())
    non_numeric = [word for word in words if not word.isdigit()]
    return len(non_numeric) > 1 or not _DIGIT_BY_NAME.keys() & {words[0], words[-1]}


def _normalize_separator(written: str) -> str:
    return "@" if re.search(f"{_AT}|@", written, re.I) else "."


_NUMBER_WORD = rf"(?:{_DIGIT_NAME}|[0-9]+)\b"
_NUMBER_SEPARATOR = rf"(?: (?:{_DOT}|dash) |[ ().-]{{1,3}})"
_SPELLED_TOKEN = rf"(?:{_DIGIT_NAME}|{_DOT}|dash|plus)"
_DOMAIN_LABEL = r"[a-z0-9-]++"

TRANSDUCERS = (
    # Homoglyphs, full-width and styled forms, non-ASCII digits, and invisible characters.
    Transducer(
        r"[^\x00-\x7F\xC0-\xFF]",
        re.compile(r"[^\x00-\x7F\xC0-\xFF]+"),
        re.compile(".", re.S),
        _normalize_character,
    ),
    # "name [at] host (dot) org"
    Transducer(
        f"{_BRACKETED_AT}|{_BRACKETED_DOT}",
        re.compile(f" ?(?:{_BRACKETED_AT}|{_BRACKETED_DOT}) ?", re.I),
        re.compile(".+"),
        _normalize_separator,
    ),
    # "plus one five five five ...", "10 dot 0 dot 0 dot one"
    Transducer(
        rf"\b(?:{_SPELLED_TOKEN}{_NUMBER_SEPARATOR}{_NUMBER_WORD}|{_NUMBER_WORD}{_NUMBER_SEPARATOR}{_SPELLED_TOKEN}\b)",
        re.compile(
            rf"\b(?:plus |{_NUMBER_WORD}{_NUMBER_SEPARATOR}){_NUMBER_WORD}(?:{_NUMBER_SEPARATOR}{_NUMBER_WORD})*+",
            re.I,
        ),
        re.compile(
            rf" (?:{_DOT}|dash) |[^\W0-9]+|(?<=[^\W0-9]) |(?<!\.) (?=[^\W0-9])", re.I
        ),
        _normalize_number_part,
        _is_spelled_out,
    ),
    # "first dot last at host dot org", "name @ host.org", and "first.last at host.org"; but not "us at host.org"
    Transducer(
        rf" (?:{_DOT}) | @|@ | (?:{_AT}) [a-z0-9-]+\.[a-z0-9]",
        re.compile(
            rf"(?<![\w.%+-])(?![a-z]++ (?:{_AT}) {_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++(?! (?:{_DOT}) ))"
            rf"(?:[\w.%+-]++ (?:{_DOT}) ){{0,3}}[\w.%+-]++(?: (?:{_AT}) | ?@ ?)"
            rf"(?:{_DOMAIN_LABEL}(?: (?:{_DOT}|\.) |\.)){{1,6}}(?:{_TOP_LEVEL_DOMAINS})(?![\w@-])",
            re.I,
        ),
        re.compile(rf" (?:{_AT}|{_DOT}|\.) | ?@ ?", re.I),
        _normalize_separator,
    ),
)


def find_obfuscated_spans(text: str, plain_spans: list[Span]) -> list[Span]:
    """Return spans found after deobfuscation that are not contained in a plain span of the same PII type."""
    stages = []
    for transducer in TRANSDUCERS:
        stages.append(RewrittenText(text, transducer.edits(text)))
        text = stages[-1].text
    spans = find_plain_spans(text)
    for stage in reversed(stages):
        spans = [stage.traced_back(span) for span in spans]
    known_spans = sorted(plain_spans)

    def is_covered(span: Span) -> bool:
        idx = bisect_left(known_spans, (span.kind, span.start + 1))
        return (
            idx > 0
            and known_spans[idx - 1].kind == span.kind
            and known_spans[idx - 1].end >= span.end
        )

    return [span._replace(disguised=True) for span in spans if not is_covered(span)]


def _find_spans_in_block(texts: list[bytes]) -> Iterator[list[Span]]:
    text_array = pa.array(texts, pa.large_string())
    prefilter = "|".join(transducer.cue for transducer in TRANSDUCERS)
    plain_mask = pc.match_substring_regex(text_array, "[0-9@]").to_pylist()
    obfuscated_mask = pc.match_substring_regex(
        text_array, prefilter, ignore_case=True
    ).to_pylist()
    for text, check_plain, check_obfuscated in zip(texts, plain_mask, obfuscated_mask):
        spans = find_plain_spans(text.decode()) if check_plain else []
        if check_obfuscated:
            spans += find_obfuscated_spans(text.decode(), spans)
        yield sorted(
            spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
        )


def personal_data_spans() -> Column:
    """Return the PII spans (`kind`, `start`, `end`, `disguised`) in each full `text`, sorted by start, then kind.

    Spans may overlap. Null or empty texts have no spans. Runtime is linear in the text length.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )

    def detect(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                [span._asdict() for span in spans]
                for spans in _find_spans_in_block(texts)
            ],
            pa.list_(span_type),
        )

    return make_text_udf(
        detect,
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )(sanitized_text())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def masked_text() -> Column:
    """Return `text` (empty if null) with PII replaced by placeholders like `[EMAIL]`. Overlapping spans are merged."""

    def mask(texts: list[bytes]) -> pa.Array:
        return pa.array(
            map(_mask_spans, map(bytes.decode, texts), _find_spans_in_block(texts)),
            pa.string(),
        )

    return make_text_udf(mask, "string")(sanitized_text())
