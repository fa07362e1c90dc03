"""Byte-level BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning
that encoding the pair on its own yields the same two tokens. So exactly one of a prefix's candidate final
tokens is compatible with the last token of the shorter prefix before it, and the token count is that
shorter prefix's count plus one.
"""

from __future__ import annotations

import json
import math
import re
import sys
from base64 import b64decode
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillstream.llm.text_blocks import BLOCK_BYTES, sizes_to_offsets, slices_by_size

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Contraction suffixes that byte-level tokenizers split off together with the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to themselves in a vocabulary file; the others map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MOST_REMEMBERED = 400_000
# No pre-token spans the end of a word, so the text on either side can be pre-tokenized independently.
_WORD_END = re.compile(rb"(?<=[!-~])[ \n]")


def _character_classes() -> np.ndarray:
    """Return the character class of each code point, using the tokenizer library's own Unicode tables."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITE, r"\S+"),
    ):
        members = Replace(Regex(negated_pattern), "").normalize_str(characters)
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not any(unsupported)
    )


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from a `tokenizers` file or a `.tiktoken` ranks file.

    A ranks file defines neither special tokens nor a pre-tokenizer, so it is loaded with no special tokens
    and the `tokenizers` byte-level pre-tokenization rules. Token IDs are assigned in merge order.
    """

    def __init__(self, path: str | Path):
        self.tokens = {bytes([byte]): byte for byte in range(256)}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._specials: list[bytes] = []
        if Path(path).suffix == ".tiktoken":
            self._read_ranks(Path(path))
        else:
            self._read_merges(Path(path))
        self.special = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self.kinds = _character_classes()

    def _read_merges(self, path: Path) -> None:
        config = json.loads(path.read_bytes()) if path.suffix == ".json" else None
        if not config or not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
        )
        for merge in config["model"]["merges"]:
            encoded_pair = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(
                *(
                    encoded.translate(byte_decoder).encode("latin-1")
                    for encoded in encoded_pair
                )
            )
        self._specials = [token["content"].encode() for token in config["added_tokens"]]

    def _read_ranks(self, path: Path) -> None:
        """Recover the merges from a ranks file by finding each token's unique split into compatible earlier tokens."""
        lines = sorted(
            map(bytes.split, path.read_bytes().splitlines()),
            key=lambda line: int(line[1]),
        )
        for token in (b64decode(encoded) for encoded, _ in lines):
            if len(token) > 1 and not any(
                self._add_merge(token[:i], token[i:]) for i in range(1, len(token))
            ):
                raise ValueError(
                    f"{path} is not a plain byte-level BPE tokenizer: no merge gives {token!r}"
                )

    def _add_merge(self, left: bytes, right: bytes) -> bool:
        """Add the merge unless a token is unknown or an earlier merge preempts it. Return whether it was added."""
        pair = self.tokens.get(left), self.tokens.get(right)
        if None in pair or not self.stay_apart(*pair):
            return False
        token = self.tokens[left + right] = self._merged[pair] = len(self.tokens)
        self._halves[token] = pair
        return True

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: no merge crosses their boundary during encoding.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not
        take priority over the merge just undone. For equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixCounter:
    """Per-task prefix token counter, with bounded caches of pre-token deltas and pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._steps: dict[bytes, bytes] = {}
        self._apart: dict[int, bool] = {}

    def tables(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return, for each UTF-8 text, the token counts of its first 0, 1, 2, ... code points."""
        segments, special_lengths = [], []
        for text in texts:
            start = 0
            for special_match in self._vocabulary.special.finditer(text):
                segments.append(text[start : special_match.end()])
                special_lengths.append(len(special_match[0].decode()))
                start = special_match.end()
            segments.append(text[start:])
            special_lengths.append(0)
        chunks = [chunk for segment in segments for chunk in _split_long_text(segment)]
        batches = slices_by_size(np.array([*map(len, chunks)]), 2 * BLOCK_BYTES)
        deltas = np.concatenate(
            [self._ordinary_steps(chunks[batch]) for batch in batches]
        )
        offsets = sizes_to_offsets([len(segment.decode()) for segment in segments])
        # A special token counts as ordinary text until its last character, where it collapses to one token.
        for segment in np.flatnonzero(special_lengths):
            end = offsets[segment + 1]
            deltas[end - 1] = 1 - deltas[end - special_lengths[segment] : end - 1].sum()
        text_ends = offsets[1:][np.equal(special_lengths, 0)]
        return [
            np.cumulative_sum(text_deltas, dtype=np.int32, include_initial=True)
            for text_deltas in np.split(deltas, text_ends[:-1])
        ]

    def _ordinary_steps(self, texts: list[bytes]) -> np.ndarray:
        """Return the change in prefix token count at each code point, treating special tokens as ordinary text."""
        joined = b"".join([*texts, b"..."])
        data = np.frombuffer(joined, np.uint8)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_offsets = np.searchsorted(
            byte_offsets, sizes_to_offsets([len(text) for text in texts])
        )
        char_classes = self._vocabulary.kinds[
            np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        ]
        boundaries, run_ends, contraction_middles = _pretoken_boundaries(
            char_classes, data[byte_offsets], text_offsets
        )
        deltas = self._steps_of_pieces(
            joined, byte_offsets[boundaries], np.diff(boundaries)
        )

        def compute_correction(
            start: int, last: int, inner_boundaries: list[int]
        ) -> int:
            pretokens = [
                joined[low:high]
                for low, high in pairwise(
                    byte_offsets[[start, *inner_boundaries, last + 1]]
                )
            ]
            self._work_out(pretokens)
            return (
                np.frombuffer(b"".join(map(self._steps.get, pretokens)), np.int16).sum()
                - deltas[start : last + 1].sum()
            )

        # A prefix ending at one of these positions is pre-tokenized differently from the full text.
        run_starts = boundaries[np.searchsorted(boundaries, run_ends) - 1]
        corrections = [
            (last, compute_correction(start, last, []))
            for start, last in zip(run_starts, run_ends)
        ]
        corrections += [
            (last, compute_correction(last - 1, last, [last]))
            for last in contraction_middles
        ]
        for last, adjustment in corrections:
            deltas[last : last + 2] += (adjustment, -adjustment)
        return deltas

    def _steps_of_pieces(
        self, joined: bytes, byte_boundaries: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        buffers = [None, pa.py_buffer(byte_boundaries), pa.py_buffer(joined)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).dictionary_encode()
        distinct_pretokens = pretokens.dictionary.to_pylist()
        self._work_out(distinct_pretokens)
        cached_deltas = [self._steps[pretoken] for pretoken in distinct_pretokens]
        delta_offsets = sizes_to_offsets(
            [len(deltas) // 2 for deltas in cached_deltas]
        )[pretokens.indices.to_numpy()]
        shift = np.repeat(delta_offsets - sizes_to_offsets(lengths)[:-1], lengths)
        return np.frombuffer(b"".join(cached_deltas), np.int16)[
            np.arange(len(shift)) + shift
        ]

    def _work_out(self, pretokens: list[bytes]) -> None:
        """Compute and cache token count deltas for uncached pre-tokens, in byte order to reuse common prefixes."""
        for cache in (self._steps, self._apart):
            if len(cache) > _MOST_REMEMBERED:
                cache.clear()
        get_token = self._vocabulary.tokens.get
        is_compatible = self._apart
        previous, last_tokens, counts = b"", [0], [0]
        for pretoken in sorted(
            pretoken for pretoken in pretokens if pretoken not in self._steps
        ):
            common_prefix_len = 0
            while (
                common_prefix_len < len(previous)
                and pretoken[common_prefix_len] == previous[common_prefix_len]
            ):
                common_prefix_len += 1
            del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
            for end in range(common_prefix_len + 1, len(pretoken) + 1):
                for start in range(end - 1, -1, -1):
                    token = get_token(pretoken[start:end])
                    if token is None or start == 0:
                        continue
                    pair_key = last_tokens[start] << 32 | token
                    if pair_key not in is_compatible:
                        is_compatible[pair_key] = self._vocabulary.stay_apart(
                            last_tokens[start], token
                        )
                    if is_compatible[pair_key]:
                        break
                last_tokens.append(token)
                counts.append(counts[start] + 1)
            counts_by_char = [
                count
                for count, next_byte in zip(counts, pretoken + b".")
                if next_byte & 0xC0 != 0x80
            ]
            self._steps[pretoken] = np.array(
                [b - a for a, b in zip(counts_by_char, counts_by_char[1:])], np.int16
            ).tobytes()
            previous = pretoken


def _split_long_text(text: bytes) -> Iterator[bytes]:
    """Split a long text into chunks that can be tokenized independently."""
    start = 0
    while word_end := _WORD_END.search(text, start + BLOCK_BYTES):
        yield text[start : word_end.start()]
        start = word_end.start()
    yield text[start:]


def _pretoken_boundaries(
    char_classes: np.ndarray, lead_bytes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the boundaries of the pre-tokens, which the tokenizer encodes separately.

    A pre-token is a run of one character class with an optional leading space, an English contraction, or a
    whitespace run without its last character. `lead_bytes` holds the first byte of each code point, plus
    three padding bytes after the last text.

    Returns:
        The positions of the boundaries, of the final whitespace characters split off longer runs, and of
        the middle characters of three-character contractions.
    """
    is_text_start = np.zeros(len(char_classes), bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE) & is_boundary[1:] & ~is_text_start[1:]
    )
    run_ends = last_whitespace[~is_boundary[last_whitespace]]
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace + 1] = lead_bytes[last_whitespace] != ord(" ")
    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_boundary)
    contraction_middles = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (lead_bytes[matches + offset] == letter)
                & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
        if len(suffix) == 2:
            contraction_middles.append(matches + 1)
    return np.flatnonzero(is_boundary), run_ends, np.concatenate(contraction_middles)
