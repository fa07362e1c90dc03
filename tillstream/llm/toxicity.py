"""Toxicity classification with a NumPy convolutional network over hashed word embeddings.

Filters of several widths are convolved over the words, max-pooled and passed to a logistic output layer
(Kim, "Convolutional Neural Networks for Sentence Classification", 2014). Max pooling detects a toxic
phrase regardless of document length. Scores depend only on the text; the decision threshold is
calibrated per language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import doc_id, sanitized_text
from tillstream.llm.text_blocks import (
    SPLIT_ON_PUNCTUATION,
    TokenizedBlock,
    sizes_to_offsets,
    make_text_udf,
)
from tillstream.llm.training import (
    Adagrad,
    LabelledSample,
    SampleLimit,
    draw_labelled_sample,
    load_arrays,
    save_arrays,
    sigmoid,
    clean_labels,
)
from tillstream.operators.joins import skew_aware_join
from tillstream.sources.scratch import Snapshot, materialize

EMBEDDING_BITS = 20
DEFAULT_THRESHOLD = 0.5

# A word vector is the sum of the embeddings of the full word and of its prefixes of these byte lengths,
# which lets the model generalize to unseen word forms.
_STEM_LENGTHS = (4, 6)
_PADDING_ID = 1 << EMBEDDING_BITS
_POSITION_BATCH_SIZE = 1 << 14
_THRESHOLD_STEPS = 100


def _embedding_ids(texts: list[bytes]) -> list[np.ndarray]:
    """Return a matrix per text in which each column holds the embedding ids to sum for one word."""
    words = TokenizedBlock(texts, SPLIT_ON_PUNCTUATION)
    hashes = np.stack([words.hashes(), *map(words.stem_hashes, _STEM_LENGTHS)])
    return np.split(
        (hashes >> 64 - EMBEDDING_BITS).astype(np.int32), words.offsets[1:-1], axis=1
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Its size is determined by `EMBEDDING_BITS` and the dimensions (17 MB by default).

    Attributes:
        embeddings: one row per hash bucket, plus a final row of zeros for padding.
        filters: one row per filter, with weights for the concatenated embeddings of the widest window.
        reach: a mask that is 1 within each filter's width and 0 beyond it.
        filter_bias, output, bias: the filter biases, and the weights and bias of the logistic layer.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    reach: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _lined_up(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the texts with padding so that no window spans two of them.

        Returns the embedding ids and the offset of each text's first window.
        """
        padding = np.full((1 + len(_STEM_LENGTHS), self._width), _PADDING_ID, np.int32)
        ids = np.concatenate(
            [part for text in texts for part in (padding, text)] + [padding], axis=1
        )
        return ids, sizes_to_offsets([text.shape[1] + self._width for text in texts])

    def _responses(self, ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Compute each filter's response to the windows that begin in [`start`, `stop`)."""
        vectors = (
            self.embeddings.take(ids[:, start : stop + self._width - 1], axis=0)
            .sum(axis=0)
            .T
        )
        return self.filters @ np.concatenate(
            [vectors[:, i : i + stop - start] for i in range(self._width)]
        )

    def log_odds(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        ids, offsets = self._lined_up(texts)
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _POSITION_BATCH_SIZE):
            stop = min(start + _POSITION_BATCH_SIZE, offsets[-1])
            batch_rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            batch_offsets = np.maximum(offsets[batch_rows] - start, 0)
            batch_max = np.maximum.reduceat(
                self._responses(ids, start, stop), batch_offsets, axis=1
            )
            pooled[batch_rows] = np.maximum(pooled[batch_rows], batch_max.T)
        return (np.maximum(pooled + self.filter_bias, 0) * self.output).sum(
            axis=1
        ) + self.bias

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the summed logistic loss's gradients by parameter, and the id for each embedding gradient row."""
        ids, offsets = self._lined_up(texts)
        responses = self._responses(ids, 0, offsets[-1])
        argmax = np.stack(
            [
                start + responses[:, start:stop].argmax(axis=1)
                for start, stop in zip(offsets, offsets[1:])
            ]
        )
        pooled = np.maximum(
            responses[np.arange(len(self.filters)), argmax] + self.filter_bias, 0
        )
        errors = sigmoid(pooled @ self.output + self.bias) - labels
        response_grads = errors[:, None] * self.output * (pooled > 0)
        # With max pooling, only the window with each filter's highest response contributes to the loss.
        window_ids = ids[:, argmax[..., None] + np.arange(self._width)]
        windows = self.embeddings[window_ids].sum(axis=0).reshape(*argmax.shape, -1)
        vector_grads = (response_grads[..., None] * self.filters).reshape(
            -1, self.embeddings.shape[1]
        )
        non_padding = window_ids.ravel() != _PADDING_ID
        return {
            "embeddings": np.tile(vector_grads, (len(ids), 1))[non_padding],
            "filters": (response_grads[..., None] * windows).sum(axis=0) * self.reach,
            "filter_bias": response_grads.sum(axis=0),
            "output": errors @ pooled,
            "bias": errors.sum(keepdims=True),
        }, window_ids.ravel()[non_padding]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        ids = _embedding_ids(texts)
        return sigmoid(self.log_odds(ids)) * [text.size > 0 for text in ids]


def _toxicity_evidence(texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Score each embedding's association with toxic texts, from 0 (rare or neutral) to about 1."""
    doc_freq = np.zeros((2, _PADDING_ID + 1), np.float32)
    for ids, label in zip(texts, labels):
        doc_freq[label, np.unique(ids)] += 1
    prior_odds = (doc_freq[1].sum() + 1) / (doc_freq[0].sum() + 1)
    # Use a lower confidence bound so that a word shared by two toxic texts by chance stays neutral.
    toxic_lower_bound = np.maximum(
        doc_freq[1] - np.sqrt(doc_freq[1] * (1 + 3 * min(prior_odds, 1))), 0
    )
    return np.tanh(
        np.log(np.maximum(toxic_lower_bound / ((doc_freq[0] + 2) * prior_odds) / 2, 1))
    )


def _init_model(
    widths: Sequence[int], filters_per_width: int, dimensions: int
) -> ToxicityModel:
    filter_widths = np.repeat(widths, filters_per_width)
    mask = (
        np.arange(max(widths) * dimensions) < dimensions * filter_widths[:, None]
    ).astype(np.float32)
    embeddings = np.zeros((_PADDING_ID + 1, dimensions), np.float32)
    return ToxicityModel(
        embeddings, np.zeros_like(mask), mask, *np.zeros((2, len(mask))), np.zeros(1)
    )


def fit_on_sample(
    sample: LabelledSample,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 4,
    dimensions: int = 4,
    steps: int = 600,
    seed: int = 0,
) -> ToxicityModel:
    """Train all layers by gradient descent.

    Max pooling backpropagates to only one window per filter, so a randomly initialized model is slow to
    learn predictive words. The first embedding dimension is therefore initialized from per-label word
    counts, and the filters start with extra weight on that dimension.
    """
    model = _init_model(widths, filters_per_width, dimensions)
    if not sample.has_both_labels:
        model.bias[0] = sample.prior_log_odds - 1
        return model
    rng = np.random.default_rng(seed)
    texts = [
        ids for rows in sample.blocks() for ids in _embedding_ids(sample.texts[rows])
    ]
    model.embeddings[:_PADDING_ID] = 0.01 * rng.standard_normal(
        (_PADDING_ID, dimensions), np.float32
    )
    model.embeddings[:, 0] = _toxicity_evidence(texts, sample.labels)
    model.filters[:] = rng.normal(0, 0.1, model.filters.shape)
    model.filters[:, ::dimensions] += 0.5
    model.filters[:] *= model.reach
    model.output[:] = 0.5
    model.bias[0] = -3
    optimizers = {
        name: Adagrad(getattr(model, name), 0.1)
        for name in ("filters", "filter_bias", "output", "bias")
    }
    embedding_optimizer = Adagrad(model.embeddings.T, 0.05)
    for rows in sample.balanced_batches(steps, 32, rng):
        gradients, used_ids = model.gradients(
            [texts[row] for row in rows], sample.labels[rows]
        )
        embedding_optimizer.sparse_step(gradients["embeddings"].T, used_ids)
        for name, optimizer in optimizers.items():
            optimizer.step(gradients[name])
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    bound: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Fit a model on a sample of the labelled documents, limited by `bound`.

    `labels` must contain `doc_id` and a 0/1 `column`. Classes are weighted equally regardless of
    imbalance. Null and conflicting labels are ignored. If either class is missing, the model predicts a
    constant score, which is below 0.5 unless all examples are toxic.
    """
    return fit_on_sample(draw_labelled_sample(docs, labels, column, bound))


def toxicity_score(model: ToxicityModel) -> Column:
    """Score each row's `text` from 0 to 1, without truncation. Null texts and texts with no words score 0."""
    return make_text_udf(model.scores, "double")(sanitized_text())


def language_thresholds(
    scored: DataFrame, labels: DataFrame, column: str = "toxic"
) -> DataFrame:
    """Find the `threshold` per `lang` that minimizes misclassifications over all its labelled documents.

    Candidates range from 0.01 to 0.99 in steps of 0.01. Ties are broken by distance from 0.5, then by
    the lower value. Only per-language histograms are sorted.
    """
    binned = scored.groupBy(
        "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    ).count()
    # Raising the threshold past a document adds a false negative if it is toxic, or removes a false positive.
    histogram = (
        binned.join(clean_labels(labels, column), "doc_id")
        .filter("lang IS NOT NULL")
        .groupBy("lang", "step")
        .agg(F.sum(2 * F.col("label") - 1).alias("change"))
    )
    candidate = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    distance_from_default = F.abs(
        F.col("candidate") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS
    )
    rank_window = Window.partitionBy("lang").orderBy(
        "errors", distance_from_default, "candidate"
    )
    return (
        histogram.withColumn("candidate", candidate)
        .groupBy("lang", "candidate")
        .agg(F.expr("sum(if(step < candidate, change, 0))").alias("errors"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .select("lang", (F.col("candidate") / _THRESHOLD_STEPS).alias("threshold"))
    )


def flag_toxic(
    docs: DataFrame, model: ToxicityModel, labels: DataFrame, column: str = "toxic"
) -> DataFrame:
    """Score `docs` and flag toxic rows using per-language thresholds calibrated on `labels`.

    Returns `doc_id`, `lang`, `score`, `threshold` and `flagged` for each input row, including duplicates.
    The threshold defaults to 0.5 when the language is null or has no labels.
    """
    columns = (
        doc_id(),
        F.col("lang").cast("string"),
        toxicity_score(model).alias("score"),
    )
    scored = materialize(docs.select(*columns), "toxicity")
    thresholds = Snapshot(language_thresholds(scored, labels, column), "thresholds")
    return (
        skew_aware_join(scored, thresholds, ["lang"], "left")
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
