"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products
of those vectors. The sum over all pairs is half of (square of the sum - sum of the squares), so scoring
is linear in the number of features in a document (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillstream.llm.corpus import sanitized_text
from tillstream.llm.text_blocks import (
    SPLIT_ON_WHITESPACE,
    TokenizedBlock,
    sizes_to_offsets,
    segment_sums,
    spread,
    make_text_udf,
)
from tillstream.llm.training import (
    Adagrad,
    LabelledSample,
    SampleLimit,
    hash_metadata,
    draw_labelled_sample,
    load_arrays,
    save_arrays,
    sigmoid,
)

WORD_BITS = 18
# Default metadata feature, available in any corpus: the log2 bucket of the document size in bytes.
SIZE_CLASS = "floor(log2(octet_length(string(text))))"

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, spaces and tabs,
# newlines, sentence punctuation, exclamation and question marks, and all other ASCII symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(code) in chars for chars in _BYTE_CLASSES] for code in range(256)], np.float64
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_METADATA_BUCKETS = 1 << 14
_FIRST_WORD_COLUMN = _NUM_STATISTICS + _METADATA_BUCKETS


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence[SparseRows]) -> SparseRows:
        return cls(
            sizes_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
            np.concatenate([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        row_idx, position = spread(sizes)
        indices = self.offsets[rows][row_idx] + position
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[indices], self.values[indices]
        )


def _count_hash_buckets(
    doc_idx: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document index, hash bucket, count) arrays for all non-empty buckets, sorted by document."""
    keys, counts = np.unique(
        doc_idx << bits | (hashes >> 64 - bits).astype(np.int64), return_counts=True
    )
    return keys >> bits, keys & (1 << bits) - 1, counts


class _RawFeatures:
    """Unscaled features for a block of texts."""

    def __init__(self, texts: list[bytes], metadata: pa.ListArray):
        words = TokenizedBlock(texts, SPLIT_ON_WHITESPACE)
        hashes = words.hashes()
        self.has_words = words.counts > 0
        word_count = np.maximum(words.counts, 1)
        self._owner, self._buckets, bucket_counts = _count_hash_buckets(
            words.owner, hashes, WORD_BITS
        )
        self._shares = bucket_counts / word_count[self._owner]

        def sum_by_doc(
            doc_idx: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(doc_idx, weights, len(texts))

        histogram = np.stack(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )
        byte_count = np.maximum(histogram.sum(axis=1), 1)
        byte_freqs = histogram / byte_count[:, None]
        starts, trigrams = words.shingles(hashes, 3)
        repeated_trigrams = sum_by_doc(words.owner[starts]) - sum_by_doc(
            _count_hash_buckets(words.owner[starts], trigrams, 36)[0]
        )
        is_adjacent_duplicate = (hashes[1:] == hashes[:-1]) & (
            words.owner[1:] == words.owner[:-1]
        )
        self.statistics = np.column_stack(
            [
                np.sqrt(histogram @ _BYTE_CLASS_MATRIX / byte_count[:, None]),
                -(byte_freqs * np.log2(byte_freqs + 1e-12)).sum(axis=1) / 8,
                np.log(byte_count / word_count),
                sum_by_doc(self._owner) / word_count,
                np.sqrt(sum_by_doc(self._owner, self._shares**2)),
                repeated_trigrams / word_count,
                sum_by_doc(words.owner[1:][is_adjacent_duplicate]) / word_count,
            ]
        )
        self._metadata = (
            metadata.flatten().to_numpy().reshape(len(texts), -1) % _METADATA_BUCKETS
        )

    def features(self, centre: np.ndarray, scale: np.ndarray) -> SparseRows:
        """Build one sparse row per text: standardised statistics, metadata categories and a unit-norm word vector."""
        n_docs = len(self.statistics)
        n_fixed = _NUM_STATISTICS + self._metadata.shape[1]
        offsets = sizes_to_offsets(n_fixed + np.bincount(self._owner, minlength=n_docs))
        columns = np.empty(offsets[-1], np.int32)
        values = np.ones(offsets[-1], np.float32)
        statistics_idx, metadata_idx = np.split(
            offsets[:-1, None] + np.arange(n_fixed), [_NUM_STATISTICS], axis=1
        )
        columns[statistics_idx] = np.arange(_NUM_STATISTICS)
        values[statistics_idx] = np.clip((self.statistics - centre) / scale, -3, 3)
        columns[metadata_idx] = _NUM_STATISTICS + self._metadata
        word_idx = np.arange(len(self._owner)) + n_fixed * (self._owner + 1)
        columns[word_idx] = _FIRST_WORD_COLUMN + self._buckets
        values[word_idx] = np.sqrt(self._shares)
        return SparseRows(offsets, columns, values)


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine. Row 0 of `weights` holds linear weights; the rest hold latent factors."""

    bias: np.ndarray
    weights: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.columns, axis=1) * rows.values
        sums = segment_sums(terms, rows.offsets)
        interactions = 0.5 * (
            (sums[1:] ** 2).sum(axis=0)
            - segment_sums((terms[1:] ** 2).sum(axis=0), rows.offsets)
        )
        return self.bias + sums[0] + interactions, terms, sums

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed logistic loss for the bias and the weights of each entry in `rows.columns`."""
        log_odds, terms, sums = self._forward(rows)
        errors = sigmoid(log_odds) - labels
        sizes = np.diff(rows.offsets)
        partials = np.repeat(sums, sizes, axis=1) - terms
        partials[0] = 1
        return errors.sum(keepdims=True), partials * (
            np.repeat(errors, sizes) * rows.values
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is determined by `WORD_BITS` and the rank (5 MB by default)."""

    machine: FactorisationMachine
    centre: np.ndarray
    scale: np.ndarray
    metadata: Sequence[str] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        arrays = load_arrays(spark, path)
        machine = FactorisationMachine(arrays["bias"], arrays["weights"])
        return cls(
            machine, arrays["centre"], arrays["scale"], arrays["metadata"].tolist()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        metadata = np.array(self.metadata, str)
        save_arrays(
            spark,
            path,
            **vars(self.machine),
            centre=self.centre,
            scale=self.scale,
            metadata=metadata,
        )

    def scores(self, texts: list[bytes], metadata: pa.ListArray) -> np.ndarray:
        raw_features = _RawFeatures(texts, metadata)
        return (
            sigmoid(
                self.machine.log_odds(raw_features.features(self.centre, self.scale))
            )
            * raw_features.has_words
        )


def _extract_features(sample: LabelledSample) -> Iterator[_RawFeatures]:
    return (
        _RawFeatures(sample.texts[rows], sample.metadata[rows])
        for rows in sample.blocks()
    )


def fit_on_sample(
    sample: LabelledSample, rank: int = 4, steps: int = 300, seed: int = 0
) -> QualityModel:
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 + rank, _FIRST_WORD_COLUMN + (1 << WORD_BITS)), np.float32)
    machine = FactorisationMachine(np.zeros(1), weights)
    centre, scale = np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS)
    if sample.has_both_labels:
        statistics = np.concatenate(
            [block.statistics for block in _extract_features(sample)]
        )
        centre, scale = statistics.mean(axis=0), statistics.std(axis=0) + 0.05
        features = SparseRows.stacked(
            [block.features(centre, scale) for block in _extract_features(sample)]
        )
        weights[1:] = rng.normal(0, 0.01, weights[1:].shape)
        bias_optimizer = Adagrad(machine.bias, 0.2)
        weight_optimizer = Adagrad(weights, 0.2)
        for rows in sample.balanced_batches(steps, 32, rng):
            batch = features.take(rows)
            bias_grad, weight_grads = machine.gradients(batch, sample.labels[rows])
            bias_optimizer.step(bias_grad)
            weight_optimizer.sparse_step(weight_grads, batch.columns)
    # Training batches are class-balanced, so correct the bias for the true class prior.
    machine.bias[0] += sample.prior_log_odds
    return QualityModel(machine, centre, scale)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    metadata: Sequence[str] = (SIZE_CLASS,),
    bound: SampleLimit = SampleLimit(),
    rank: int = 4,
) -> QualityModel:
    """Fit on a sample of the documents in `labels` (`doc_id` and a 0/1 `column`), limited in size by `bound`.

    `metadata` lists SQL expressions over `docs` that produce categorical features, such as host or media type.
    Null and conflicting labels are ignored. If either class is missing, the model predicts the smoothed
    positive rate for every text, which is 0.5 when there are no labels.
    """
    return replace(
        fit_on_sample(
            draw_labelled_sample(docs, labels, column, bound, metadata), rank
        ),
        metadata=metadata,
    )


def quality_score(model: QualityModel) -> Column:
    """Return the probability of label 1 for each row's untruncated `text`, or 0 if it is null or has no words."""
    return make_text_udf(model.scores, "double")(
        sanitized_text(), hash_metadata(model.metadata)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows scoring at least `threshold`, preserving duplicates and all columns. Does not shuffle."""
    return docs.filter(quality_score(model) >= threshold)
