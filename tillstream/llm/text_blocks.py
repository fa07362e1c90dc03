"""Working on many texts at once with numpy, inside a task.

An Arrow batch is cut into blocks of about a megabyte. So a task's working memory follows its longest
text and not the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separates: Callable[[bytes], bool]) -> bytes:
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        b" " if separates(character) else character.lower() for character in characters
    )


# Tables for `bytes.translate` that lower-case A-Z and turn whatever separates words into spaces.
SPLIT_ON_WHITESPACE = _build_translation_table(bytes.isspace)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    lambda character: character.isascii() and not character.isalnum()
)


def slices_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Runs of consecutive items; all of a run but its last item add up to less than `total`."""
    cuts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // total, prepend=-1)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def make_text_udf(
    compute: Callable[..., pa.Array | np.ndarray],
    returns: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """A function of a text column without nulls, from one that gives a value for each text of a block.

    `compute` gets the texts as a list of bytes, and any further columns as Arrow arrays.
    """

    def per_batch(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        blocks = block_slices(texts, block_bytes)
        values = (
            compute(as_bytes(texts[rows]), *(column[rows] for column in others))
            for rows in blocks
        )
        return pa.concat_arrays([pa.array(block) for block in values])

    return F.arrow_udf(per_batch, returns)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs: the number of its run, and its place in it."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run along the last axis; 0 for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1))
    sums[..., filled] = np.add.reduceat(
        values, offsets[filled], axis=-1, dtype=np.float64
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that mixes all bits: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedBlock:
    """The words of a block's texts, one text after another.

    Attributes:
        starts, ends: where each word lies in the folded block.
        offsets: the number of words before each text, and their total.
        counts: the number of words of each text.
        owner: the text of each word.
    """

    def __init__(self, texts: list[bytes], folding: bytes):
        self._folded = b" ".join([b"", *texts, b" " * 8]).translate(folding)
        inside = np.frombuffer(self._folded, np.uint8) != _SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        eights = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=(1,))
        return eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, summed up from pieces of eight bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._bytes_at(self.starts, lengths)
            + lengths.astype(np.uint64) * ODD_MULTIPLIER
        )
        long = np.flatnonzero(lengths > 8)
        run, step = spread((lengths[long] - 1) // 8)
        word, skipped = long[run], 8 * (step + 1)
        pieces = self._bytes_at(self.starts[word] + skipped, lengths[word] - skipped)
        np.add.at(hashes, word, mix64(mix64(pieces) + skipped.astype(np.uint64)))
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """A hash of each word's first bytes, eight at most."""
        stems = self._bytes_at(self.starts, np.minimum(self.ends - self.starts, length))
        return mix64(stems * ODD_MULTIPLIER + np.uint64(length))

    def shingles(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and a hash of each run of `width` words that lies within one text."""
        count = max(len(hashes) - width + 1, 0)
        combined = hashes[:count]
        for step in range(1, width):
            combined = mix64(combined) + hashes[step : step + count]
        first = np.flatnonzero(self.owner[:count] == self.owner[width - 1 :])
        return first, combined[first]

    def phrase(self, first: int, count: int) -> list[bytes]:
        """The folded words from number `first` on."""
        return self._folded[self.starts[first] : self.ends[first + count - 1]].split()
