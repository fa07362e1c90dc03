"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles. A document span that contains enough of them must contain
one of the window's rarest few, its *prefix*; full containment requires the rarest one. The steps are:

1. count the benchmark's shingles across the corpus, and order each window's shingles by frequency;
2. join occurrences of prefix shingles to their windows;
3. filter by length and position: the window must fit in the document when aligned on the shingle;
4. verify each candidate by comparing the window with the span word by word.

Neither side has to fit on one machine. Tasks receive only a Bloom filter of bounded size, which prunes
non-matching shingles before the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import doc_key, filter_kept_documents, sanitized_text
from tillstream.llm.text_blocks import (
    SPLIT_ON_PUNCTUATION,
    TokenizedBlock,
    as_bytes,
    block_slices,
)
from tillstream.operators.frames import union_by_name
from tillstream.operators.joins import skew_aware_join, lookup_join
from tillstream.sources.scratch import Snapshot, materialize

# Cap the Bloom filter at 2^21 64-bit words (16 MB). A fuller filter passes more false positives to the exact join.
_MOST_FILTER_WORDS = 1 << 21
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter (all bits of a key share one 64-bit word), with the widths of its shingles."""

    words: np.ndarray
    widths: list[int]

    @classmethod
    def of(
        cls, shingles: DataFrame, count: int, widths: list[int]
    ) -> _ShingleBloomFilter:
        words = np.zeros(min(4 << count.bit_length(), _MOST_FILTER_WORDS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
        masks = (
            shingles.groupBy(F.expr(f"shingle & {len(words) - 1}"))
            .agg(F.expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        words[masks[0].to_numpy()] = masks[1].to_numpy()
        return cls(words, widths)


def _iter_candidate_shingles(
    block: TokenizedBlock, bits: np.ndarray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start word indices and hashes of the shingles that pass the Bloom filter."""
    hashes = block.hashes()
    for width in widths:
        starts, shingles = block.shingles(hashes, width)
        shingles = shingles.view(np.int64)
        for shift in _BLOOM_HASH_SHIFTS:
            hit_idx = np.flatnonzero(
                bits[shingles & len(bits) - 1] >> (shingles >> shift & 63) & 1
            )
            starts = starts[hit_idx]
            shingles = shingles[hit_idx]
        yield width, starts, shingles


def _iter_tokenized_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedBlock]]:
    for batch in batches:
        for row_slice in block_slices(batch["text"]):
            yield batch[row_slice], TokenizedBlock(
                as_bytes(batch["text"][row_slice]), SPLIT_ON_PUNCTUATION
            )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's sliding windows with their `size` in words, `shingles` and shingle `width`."""
    schema = pa.schema(
        {
            "item_id": pa.string(),
            "window": pa.string(),
            "size": pa.int32(),
            "shingles": pa.list_(pa.int64()),
        }
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(
                batch["item_id"].to_pylist(), as_bytes(batch["text"])
            ):
                block = TokenizedBlock([text], SPLIT_ON_PUNCTUATION)
                if size := min(window_words, int(block.counts[0])):
                    width, starts = min(shingle_words, size), range(
                        block.counts[0] - size + 1
                    )
                    hashes = block.shingles(block.hashes(), width)[1].view(np.int64)
                    windows = [b" ".join(block.phrase(start, size)) for start in starts]
                    shingles = [
                        hashes[start : start + size - width + 1] for start in starts
                    ]
                    yield pa.record_batch(
                        [
                            [item_id] * len(starts),
                            windows,
                            [size] * len(starts),
                            shingles,
                        ],
                        schema,
                    )

    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    )
    windows = items.mapInArrow(
        extract_windows, "item_id string, window string, size int, shingles array<long>"
    )
    return windows.selectExpr("*", "size - size(shingles) + 1 AS width")


def _corpus_frequencies(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter
) -> DataFrame:
    bits = bloom_filter.words
    widths = bloom_filter.widths

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _iter_tokenized_blocks(batches):
            for _, _, shingles in _iter_candidate_shingles(block, bits, widths):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    ["shingle", "frequency"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_probes(
    texts: DataFrame,
    bloom_filter: _ShingleBloomFilter,
    window_words: int,
    shingle_words: int,
) -> DataFrame:
    """Return one row per document with `n_words`, plus one row per candidate occurrence of a prefix shingle.

    Candidate rows include the `shingle`, its `position`, and its `context`: all words, beginning at
    `context_start`, that a window containing the shingle could cover.
    """
    bits = bloom_filter.words
    widths = bloom_filter.widths

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [
            "doc_key",
            "n_words",
            "shingle",
            "position",
            "context_start",
            "context",
        ]
        for batch, block in _iter_tokenized_blocks(batches):
            null_cols = [
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch([batch["doc_key"], block.counts, *null_cols], names)
            for width, starts, shingles in _iter_candidate_shingles(
                block, bits, widths
            ):
                doc_idx = block.owner[starts]
                # A narrower shingle covers an entire short item, so it needs no surrounding context.
                margin = window_words - width if width == shingle_words else 0
                doc_starts = block.offsets[doc_idx]
                low = np.maximum(starts - margin, doc_starts)
                high = np.minimum(starts + width + margin, block.offsets[doc_idx + 1])
                contexts = pa.array(
                    map(b" ".join, map(block.phrase, low, high - low)), pa.string()
                )
                probe_cols = [shingles, starts - doc_starts, low - doc_starts, contexts]
                yield pa.record_batch(
                    [
                        batch["doc_key"].take(doc_idx),
                        block.counts[doc_idx],
                        *probe_cols,
                    ],
                    names,
                )

    key_type = texts.schema["doc_key"].dataType.simpleString()
    schema = f"doc_key {key_type}, n_words long, shingle long, position long, context_start long, context string"
    return texts.mapInArrow(generate_probes, schema)


def _window_row_weight() -> Column:
    """Estimate the total size of the window texts as an equivalent number of narrow rows."""
    return F.sum(F.ceil(F.octet_length("window") / 32))


@dataclass(frozen=True)
class Overlap:
    """The overlap between a corpus and a benchmark.

    Attributes:
        documents: `doc_key` and `n_words` for every row of the corpus.
        matches: `doc_key`, `window`, and its `start` and `size` in words, for each occurrence.
        items: `item_id` and `window` for every window of the benchmark.
    """

    documents: DataFrame
    matches: DataFrame
    items: DataFrame


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> Overlap:
    """Find every occurrence of `window_words` consecutive words of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A shorter
    item forms a single window, and a null or wordless text has none. With `containment` below 1, a span of
    the window's size also matches if at least that fraction of the window's shingles match at the same offsets.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must be over 0 and at most 1")
    shingle_words = min(shingle_words, window_words)
    texts = docs.select(doc_key(), sanitized_text().alias("text"))
    items = Snapshot(
        _build_benchmark_windows(benchmark, window_words, shingle_words),
        "windows",
        widths=F.collect_set("width"),
    )
    widths = list(items.figures["widths"])
    min_overlap_sql = f"ceil(size(shingles) * {containment!r} - 1e-9) AS needed"
    shingles = (
        items.rows.drop("item_id")
        .distinct()
        .selectExpr("*", min_overlap_sql, "posexplode(shingles) AS (offset, shingle)")
    )
    frequencies = _corpus_frequencies(
        texts, _ShingleBloomFilter.of(shingles, items.count, widths)
    )
    rarest_first = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    prefixes = Snapshot(
        lookup_join(shingles, frequencies, ["shingle"], "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .filter("rarity <= size(shingles) - needed + 1 AND frequency > 0")
        .select("shingle", "offset", "window", "size", "width", "needed"),
        "prefixes",
        weight=_window_row_weight(),
    )
    bloom_filter = _ShingleBloomFilter.of(prefixes.rows, prefixes.count, widths)
    probes = materialize(
        _build_probes(texts, bloom_filter, window_words, shingle_words), "probes"
    )
    overlap_sql = "size(filter(sequence(1, size - width + 1), at -> slice(stretch, at, width) = slice(words, at, width)))"
    matches = (
        skew_aware_join(
            probes.filter("shingle IS NOT NULL"),
            prefixes,
            ["shingle"],
            weight=prefixes.figures["weight"],
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("size <= n_words AND start BETWEEN 0 AND n_words - size")
        .withColumn(
            "stretch",
            F.expr(
                "slice(split(context, ' '), greatest(start - context_start, 0) + 1, size)"
            ),
        )
        .withColumn("words", F.split("window", " "))
        .filter(
            f"stretch = words OR needed <= size - width AND {overlap_sql} >= needed"
        )
        .select("doc_key", "window", "start", "size")
    )
    return Overlap(
        documents=probes.filter("shingle IS NULL").select("doc_key", "n_words"),
        matches=materialize(matches.distinct(), "matches"),
        items=items.rows.select("item_id", "window").distinct(),
    )


def contamination_report(overlap: Overlap) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each row of the corpus.

    `n_hit` counts the words covered by any match. `item_ids` lists the matched items as sorted strings;
    an item with a null ID contributes hits but is not listed. Duplicate items count once.
    """
    hit_words = overlap.matches.selectExpr(
        "doc_key", "explode(sequence(start, start + size - 1)) AS word"
    ).distinct()
    items = Snapshot(overlap.items, "items", weight=_window_row_weight())
    matched_windows = overlap.matches.select("doc_key", "window").distinct()
    matched_items = skew_aware_join(
        matched_windows, items, ["window"], weight=items.figures["weight"]
    )
    per_document = (
        union_by_name([hit_words, matched_items.select("doc_key", "item_id")])
        .groupBy("doc_key")
        .agg(
            F.count("word").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return lookup_join(overlap.documents, per_document, ["doc_key"], "left").selectExpr(
        "doc_key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all columns and any uncontaminated duplicates."""
    matches = find_overlap(docs, benchmark, window_words).matches
    return filter_kept_documents(
        docs, matches.select("doc_key", F.lit(False).alias("kept"))
    )
