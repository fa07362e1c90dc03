"""Shared training utilities for text classifiers: bounded sampling, gradient descent and model persistence."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import doc_id, sanitized_text
from tillstream.llm.text_blocks import BLOCK_BYTES, as_bytes, slices_by_size
from tillstream.operators.frames import union_by_name
from tillstream.sources.scratch import Snapshot


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for the training sample collected to the driver.

    Texts are never truncated, and each label gets at most half of `rows`.
    """

    rows: int = 10_000
    text_bytes: int = 40 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts with their 0/1 labels and the per-label document counts before sampling.

    `metadata` holds a list of hashed values for each text.
    """

    texts: list[bytes]
    labels: np.ndarray
    population: tuple[int, int]
    metadata: pa.ListArray | None = None

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_log_odds(self) -> float:
        return math.log((self.population[1] + 0.1) / (self.population[0] + 0.1))

    def blocks(self) -> Iterator[slice]:
        return slices_by_size(np.array([*map(len, self.texts)]), BLOCK_BYTES)

    def balanced_batches(
        self, steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of a class-balanced mini-batch for each training step."""
        indices_by_label = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        for _ in range(steps):
            yield np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in indices_by_label]
            )


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping values other than 0 and 1 and ids with conflicting labels."""
    return (
        labels.select(doc_id(), F.col(column).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def hash_metadata(fields: Sequence[str]) -> Column:
    """Hash the value of each SQL expression, treating null as a distinct value."""
    return F.array(*[F.xxhash64(F.lit(field), F.expr(field)) for field in fields]).cast(
        "array<long>"
    )


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    column: str,
    bound: SampleLimit,
    metadata: Sequence[str] = (),
) -> LabelledSample:
    """Sample labelled documents by id hash, so the result is deterministic across runs and partitionings.

    Ids are selected first so that only their texts are shuffled. Duplicate ids resolve to the maximum
    text. Empty texts carry no training signal and are dropped, as are texts over a tenth of the byte limit.
    """
    matched_labels = clean_labels(labels, column).join(
        docs.select(doc_id()).distinct(), "doc_id"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    with Snapshot(
        matched_labels, "labels", positive=F.count_if(F.col("label") == 1)
    ) as labelled:
        sampled_ids = union_by_name(
            labelled.rows.filter(F.col("label") == label)
            .orderBy(*sort_keys)
            .limit(bound.rows // 2)
            for label in (0, 1)
        )
        rank = F.row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
        texts = (
            docs.select(doc_id(), "text", hash_metadata(metadata).alias("metadata"))
            .join(F.broadcast(sampled_ids.withColumn("rank", rank)), "doc_id")
            .groupBy("rank", "label")
            .agg(
                F.max(F.struct(sanitized_text().alias("text"), "metadata")).alias(
                    "document"
                )
            )
            .select("rank", "label", "document.*")
            .withColumn("size", F.octet_length("text"))
            .filter(F.col("size").between(1, bound.text_bytes // 10))
        )
        with Snapshot(texts, "sample") as sampled:
            rank_order = [("rank", "ascending"), ("label", "ascending")]
            sizes = (
                sampled.rows.select("rank", "label", "size")
                .toArrow()
                .sort_by(rank_order)
            )
            excess_ranks = sizes["rank"].to_numpy()[
                np.cumsum(sizes["size"].to_numpy()) > bound.text_bytes
            ]
            capped = (
                sampled.rows.filter(F.col("rank") < int(excess_ranks[0]))
                if len(excess_ranks)
                else sampled.rows
            )
            sample = capped.toArrow().sort_by(rank_order)
        population = (
            labelled.count - labelled.figures["positive"],
            labelled.figures["positive"],
        )
    sample_texts = as_bytes(sample["text"])
    sample = sample.drop_columns("text")
    # Otherwise Arrow's pool retains the memory from its two copies of the texts until the application exits.
    pa.default_memory_pool().release_unused()
    return LabelledSample(
        sample_texts,
        sample["label"].to_numpy(),
        population,
        sample["metadata"].combine_chunks(),
    )


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write a model's arrays to a new directory on any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first()["arrays"])))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


class Adagrad:
    """In-place optimizer whose per-weight learning rates decay as squared gradients accumulate.

    `damping` is the initial accumulator value. It keeps early updates proportional to the gradient, so
    a word seen once is not updated as much as a consistently predictive one.
    """

    def __init__(self, weights: np.ndarray, learning_rate: float, damping: float = 1.0):
        self._weights = weights
        self._rate = learning_rate
        self._squares = np.full_like(weights, damping)

    def step(
        self, gradient: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[..., columns] += gradient**2
        self._weights[..., columns] -= (
            self._rate * gradient / np.sqrt(self._squares[..., columns])
        )

    def sparse_step(self, gradient: np.ndarray, columns: np.ndarray) -> None:
        """Update only the given matrix columns, summing the gradients of duplicate indices."""
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        self.step(
            np.stack(
                [np.bincount(inverse, row, len(unique_columns)) for row in gradient]
            ),
            unique_columns,
        )
