"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it was observed,
with an escape cost for each longer context (method C, with exclusion). Counts are fixed after training. The
predicted language is the one with the shortest code length for the full text.

Counts are never pruned. Small models are sent to every task in full. For larger models, tasks receive precomputed
code lengths for the most frequent n-grams and the rest are scored with joins. Both paths give the same result.

A byte n-gram (`gram`) is packed into an integer: a sentinel 1 bit followed by the bytes. Its context is `gram >> 8`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import doc_id, sanitized_text
from tillstream.llm.gram_prices import (
    context_totals,
    compute_code_lengths,
    explode_suffixes,
)
from tillstream.llm.text_blocks import (
    as_bytes,
    block_slices,
    sizes_to_offsets,
    segment_sums,
    make_text_udf,
)
from tillstream.operators.joins import skew_aware_join
from tillstream.sources.scratch import Snapshot, materialize

UNDETERMINED = "und"
NGRAMS_PER_TASK = 2_000_000

_BLOCK_BYTES, _GRAMS_AT_ONCE = 2 << 20, 3 << 20
_MAX_ORDER = 6


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return ngrams & sentinel - 1 | sentinel


def _iter_ngram_chunks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (n-grams, text offsets). Each n-gram is a byte plus up to `order` preceding bytes of its text."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    windows = np.ndarray(offsets[-1], ">i8", b"".join([bytes(7), *texts]), strides=(1,))
    for start in range(0, len(windows), _GRAMS_AT_ONCE):
        ngrams = _ngram_suffixes(
            windows[start : start + _GRAMS_AT_ONCE].astype(np.int64), order + 1
        )
        for position in range(order):
            prefix_idx = offsets[:-1][np.diff(offsets) > position] + position - start
            prefix_idx = prefix_idx[(prefix_idx >= 0) & (prefix_idx < len(ngrams))]
            ngrams[prefix_idx] = _ngram_suffixes(ngrams[prefix_idx], position + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted `keys`, and the index of each match in `keys`."""
    indices = np.searchsorted(keys, queries)
    found = (
        keys[np.minimum(indices, len(keys) - 1)] == queries
        if len(keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def _unique_with_inverse(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams and the inverse indices that reconstruct the input."""
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


class _ContextLevel:
    """Next-byte counts for all contexts of a given length."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, suffix_counts: np.ndarray
    ):
        self.grams, self.counts = ngrams, counts
        self.contexts, context_idx, self.distinct = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        self.totals = np.bincount(context_idx, counts) + self.distinct
        # An escape rules out the bytes seen in this context, so the next shorter context excludes their counts.
        self.excluded = np.bincount(context_idx, suffix_counts)


class ContextTree:
    """N-gram counts for one language. The input must also contain each n-gram's suffix (all but its first byte)."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        ngrams = ngrams[sort_idx]
        counts = counts[sort_idx]
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            in_level = ngrams >> 8 * (length + 1) == 1
            if self._levels:
                parent = self._levels[-1]
                suffix_counts = parent.counts[
                    np.searchsorted(
                        parent.grams, _ngram_suffixes(ngrams[in_level], length)
                    )
                ]
            else:
                suffix_counts = np.ones(in_level.sum())
            self._levels.append(
                _ContextLevel(ngrams[in_level], counts[in_level], suffix_counts)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(pending & (ngrams >> 8 * (length + 1) > 0))
            suffixes = _ngram_suffixes(ngrams[rows], length + 1)
            context_found, context_idx = _lookup_sorted(level.contexts, suffixes >> 8)
            rows = rows[context_found]
            ngram_found, ngram_idx = _lookup_sorted(
                level.grams, suffixes[context_found]
            )
            weight = level.distinct[context_idx]
            weight[ngram_found] = level.counts[ngram_idx]
            probability[rows] *= weight / (level.totals[context_idx] - excluded[rows])
            excluded[rows] = level.excluded[context_idx]
            pending[rows[ngram_found]] = False
        probability[pending] /= 256 - excluded[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class ContextForest:
    """Context trees for all languages, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's exact code length, one row per language. N-grams are deduplicated before lookup."""
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in _iter_ngram_chunks(texts, self.order):
            distinct, inverse = _unique_with_inverse(ngrams)
            bits += [
                segment_sums(tree.code_lengths(distinct)[inverse], offsets)
                for tree in self.trees.values()
            ]
        return bits

    def code(self, texts: list[bytes]) -> dict[str, pa.Array]:
        return {"bits": pa.array(list(self.code_lengths(texts).T))}


@dataclass(frozen=True)
class _CodeLengthTable:
    """Precomputed code lengths for a sorted subset of n-grams. `bits` has one row per language."""

    order: int
    grams: np.ndarray
    bits: np.ndarray

    def code(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Return, per text, the total `bits` of matched n-grams and each unmatched `gram` with its count, `repeats`."""
        bits = np.zeros((len(self.bits), len(texts)))
        unmatched = [[self.grams[:0]] for _ in texts]
        for ngrams, offsets in _iter_ngram_chunks(texts, self.order):
            distinct, inverse = _unique_with_inverse(ngrams)
            found, table_idx = _lookup_sorted(self.grams, distinct)
            code_lengths = np.zeros(len(distinct))
            for total, lang_bits in zip(bits, self.bits):
                code_lengths[found] = lang_bits[table_idx]
                total += segment_sums(code_lengths[inverse], offsets)
            missing = np.flatnonzero(~found[inverse])
            for parts, positions in zip(
                unmatched, np.split(missing, np.searchsorted(missing, offsets[1:-1]))
            ):
                parts.append(ngrams[positions])
        rare_ngrams, counts = zip(
            *(
                np.unique(np.concatenate(parts), return_counts=True)
                for parts in unmatched
            )
        )
        return {
            "bits": pa.array(list(bits.T)),
            "gram": pa.array(rare_ngrams),
            "repeats": pa.array(counts),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model of any size, stored as a table with the `count` of each `gram` per `lang`."""

    order: int
    counts: Snapshot

    @classmethod
    def of(cls, counts: DataFrame, order: int) -> LanguageModel:
        return cls(order, Snapshot(counts, "grams", languages=F.collect_set("lang")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        stored = spark.read.parquet(path)
        return cls.of(stored.drop("order"), stored.agg(F.max("order")).first()[0] or 0)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.rows.withColumn("order", F.lit(self.order)).write.parquet(path)

    @property
    def languages(self) -> list[str]:
        return sorted(self.counts.figures["languages"])

    def whole_trees(self) -> ContextForest:
        """Collect all counts to the driver and build the trees. Check `counts.count` first to ensure they fit."""
        counts, trees = self.counts.rows.toArrow(), {}
        for lang in self.languages:
            lang_counts = counts.filter(pc.equal(counts["lang"], lang))
            trees[lang] = ContextTree(
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
                self.order,
            )
        return ContextForest(self.order, trees)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count each n-gram of up to `order` + 1 bytes per `lang`, over the full text of every document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                blocks = (
                    as_bytes(texts[rows]) for rows in block_slices(texts, _BLOCK_BYTES)
                )
                for chunk, _ in chain.from_iterable(
                    _iter_ngram_chunks(block, order) for block in blocks
                ):
                    ngrams, counts = pc.value_counts(chunk).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    texts = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    suffixes = explode_suffixes(
        texts.mapInArrow(count_partition, "lang string, gram long, count long"), order
    )
    return suffixes.groupBy("lang", F.col("ending").alias("gram")).agg(
        F.sum("count").alias("count")
    )


def fit_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Fit on rows with a non-null `lang`, using contexts of up to `order` bytes. Rows are not deduplicated."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    return LanguageModel.of(count_ngrams(docs, order), order)


def _score_documents(
    docs: DataFrame, scorer: Callable[[list[bytes]], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Return `doc_id`, `lettered` (whether the text has a letter) and the `scorer` columns declared in `schema`."""

    def score_block(texts: list[bytes]) -> pa.StructArray:
        has_letters = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), r"\p{L}"
        )
        return pa.record_batch(
            {"lettered": has_letters, **scorer(texts)}
        ).to_struct_array()

    scores = make_text_udf(score_block, f"lettered boolean, {schema}", _BLOCK_BYTES)(
        sanitized_text()
    )
    return docs.select(doc_id(), scores.alias("coded")).select("doc_id", "coded.*")


def _score_documents_with_joins(
    docs: DataFrame, model: LanguageModel, max_ngrams: int
) -> DataFrame:
    n_langs = len(model.languages)
    longest_ngrams = model.counts.rows.filter(
        F.col("gram") >= 1 << 8 * (model.order + 1)
    )
    totals = longest_ngrams.groupBy("gram").agg(F.sum("count").alias("count"))
    with Snapshot(context_totals(model.counts.rows), "contexts") as contexts:
        with Snapshot(
            totals.orderBy(F.desc("count"), "gram").limit(max_ngrams // n_langs),
            "common",
        ) as top:
            top_bits = (
                compute_code_lengths(top.rows, model.counts, contexts, model.order)
                .toArrow()
                .sort_by("gram")
            )
        bits = pc.list_flatten(top_bits["bits"]).to_numpy().reshape(-1, n_langs).T
        lookup = _CodeLengthTable(model.order, top_bits["gram"].to_numpy(), bits)
        scored = _score_documents(
            docs,
            lookup.code,
            "bits array<double>, gram array<long>, repeats array<long>",
        )
        partial_scores = materialize(
            scored.withColumn("entry", F.monotonically_increasing_id()), "coded"
        )
        rare = partial_scores.select("entry", F.inline(F.arrays_zip("gram", "repeats")))
        with Snapshot(rare.select("gram").distinct(), "rare") as distinct_rare:
            costs = Snapshot(
                compute_code_lengths(
                    distinct_rare.rows, model.counts, contexts, model.order
                ),
                "prices",
            )
    sums = F.array(
        *[F.sum(F.col("bits")[i] * F.col("repeats")) for i in range(n_langs)]
    )
    rare_bits = (
        skew_aware_join(rare, costs, ["gram"], weight=costs.count * n_langs)
        .groupBy("entry")
        .agg(sums.alias("rest"))
    )
    total_bits_expr = "coalesce(zip_with(bits, rest, (listed, others) -> listed + others), bits) AS bits"
    return partial_scores.join(rare_bits, "entry", "left").selectExpr(
        "doc_id", "lettered", total_bits_expr
    )


def predict_languages(
    docs: DataFrame, model: LanguageModel, max_ngrams: int = NGRAMS_PER_TASK
) -> DataFrame:
    """Return each row's `doc_id`, the predicted `lang` of its full `text`, the posterior `score` and the `bits` used.

    The prior over languages is uniform, and ties go to the first language by name. The prediction is
    `und` with score 0 if the text is null or has no letters, or if the model has no languages.

    `max_ngrams` caps the counts or code lengths sent to each task. It affects performance, not the result.
    """
    if not model.languages:
        return docs.select(doc_id()).selectExpr(
            "*", f"'{UNDETERMINED}' AS lang", "0D AS score", "0D AS bits"
        )
    if model.counts.count <= max_ngrams:
        scored = _score_documents(docs, model.whole_trees().code, "bits array<double>")
    else:
        scored = _score_documents_with_joins(docs, model, max_ngrams)
    best_lang = F.element_at(
        F.lit(model.languages), F.expr("int(array_position(bits, fewest))")
    )
    normalizer = F.expr(
        "aggregate(bits, 0D, (total, own) -> total + pow(2, fewest - own))"
    )
    return scored.withColumn("fewest", F.array_min("bits")).select(
        "doc_id",
        F.when(F.col("lettered"), best_lang).otherwise(UNDETERMINED).alias("lang"),
        (F.col("lettered").cast("double") / normalizer).alias("score"),
        F.col("fewest").alias("bits"),
    )
