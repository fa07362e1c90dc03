"""Tests for the quality and toxicity classifiers. All texts built here, including insults, are synthetic."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_dataframe, random_text
from tests.support import (
    assert_rows_equal,
    collect_records,
    collect_rows,
    read_table_rows,
)
from tillstream.llm import jobs, quality, toxicity
from tillstream.llm.training import LabelledSample, SampleLimit, draw_labelled_sample

JOBS = [(jobs.score_quality, "quality", 0.3), (jobs.score_toxicity, "toxic", 0.5)]


def log_loss(log_odds, labels):
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum()


def numeric_gradient(weights, index, loss_fn, step=1e-3):
    losses = []
    for delta in (step, -2 * step, step):
        weights[index] += delta
        losses.append(loss_fn())
    return (losses[0] - losses[1]) / (2 * step)


@pytest.fixture(scope="module")
def insult_model():
    texts = [
        f"{random_text(seed, 30)} {'blockhead' * (seed % 2)} {random_text(-seed, 9)}".encode()
        for seed in range(200)
    ]
    return toxicity.fit_on_sample(
        LabelledSample(texts, np.arange(200) % 2, (100, 100)), steps=100
    )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_meets_per_class_recall_on_held_out_documents(
    spark, large_dir, job, label, threshold
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(large_dir, "labels")
    }
    rows = collect_records(job(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= threshold) for row in rows)
    for class_id in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == class_id
        ]
        assert predictions.count(class_id) >= 0.92 * len(predictions)


@pytest.mark.parametrize("job", [jobs.score_quality, jobs.score_toxicity])
def test_scores_every_row(spark, corpus, job):
    documents = read_table_rows(corpus, "documents")
    rows = collect_records(job(spark, corpus))
    assert_rows_equal(
        [(row["doc_id"],) for row in rows], [(row["doc_id"],) for row in documents]
    )
    assert all(0 <= row["score"] <= 1 and row["held_out"] is not None for row in rows)
    blank_doc_ids = {
        row["doc_id"] for row in documents if not (row["text"] or "").strip()
    } - {None}
    assert all(row["score"] == 0 for row in rows if row["doc_id"] in blank_doc_ids)


def test_sample_is_bounded_partition_independent_and_excludes_invalid_labels(spark):
    docs = make_dataframe(
        spark, [(doc_id, f"text {doc_id:03}") for doc_id in range(200)]
    )
    labels = make_dataframe(
        spark,
        [
            *((n, int(n < 20)) for n in range(150)),
            (0, 0),
            (150, None),
            (151, 2),
            (900, 1),
        ],
        "labels",
    )
    sample = draw_labelled_sample(docs, labels, "quality", SampleLimit(rows=60))
    assert (sample.population, sample.labels.sum(), len(sample.texts)) == (
        (130, 19),
        19,
        49,
    )
    assert all(
        (int(text[5:]) < 20) == label
        for text, label in zip(sample.texts, sample.labels)
    )
    byte_limited_sample = draw_labelled_sample(
        docs.repartition(5), labels, "quality", SampleLimit(rows=60, text_bytes=100)
    )
    assert byte_limited_sample.texts == sample.texts[:12]


def test_models_trained_without_labels_do_not_reject_or_flag_nonempty_text():
    empty_sample = LabelledSample([], np.zeros(0), (0, 0))
    assert quality.fit_on_sample(empty_sample).scores(
        [b"some words", b""], pa.array([[1], [2]])
    ).tolist() == [0.5, 0]
    assert toxicity.fit_on_sample(empty_sample).scores([b"some words"])[0] < 0.5


def test_quality_model_learns_word_metadata_interaction(spark):
    # Neither word nor source is predictive on its own, so the classes are not linearly separable.
    rows = [
        (doc_id, ("kalo", "minu")[doc_id % 2], None, ("web", None)[doc_id // 2 % 2])
        for doc_id in range(40)
    ]
    positive_ids = [doc_id for doc_id in range(40) if doc_id % 4 in (0, 3)]
    docs = make_dataframe(spark, rows)
    labels = make_dataframe(
        spark, [(n, int(n in positive_ids)) for n in range(40)], "labels"
    )
    model = quality.fit_quality_model(docs, labels, metadata=["source"])
    assert sorted(
        collect_rows(quality.filter_by_quality(docs, model, 0.5), "doc_id")
    ) == [(doc_id,) for doc_id in positive_ids]


def test_factorisation_machine_matches_pairwise_sum_and_numeric_gradients():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(np.array([0.3]), rng.normal(size=(4, 20)))
    rows = quality.SparseRows(
        np.array([0, 5, 6, 6, 13]), rng.permutation(20)[:13], rng.normal(size=13)
    )
    expected = []
    for start, end in itertools.pairwise(rows.offsets):
        terms = [
            model.weights[:, rows.columns[i]] * rows.values[i]
            for i in range(start, end)
        ]
        expected.append(
            0.3
            + sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2))
        )
    assert model.log_odds(rows) == pytest.approx(expected)
    labels = np.array([1, 0, 1, 0])
    gradient = model.gradients(rows, labels)[1]
    for factor, i in itertools.product(range(4), range(13)):
        expected_gradient = numeric_gradient(
            model.weights,
            (factor, rows.columns[i]),
            lambda: log_loss(model.log_odds(rows), labels),
        )
        assert gradient[factor, i] == pytest.approx(expected_gradient, abs=1e-3)


def test_cnn_matches_reference_convolution(insult_model):
    model = insult_model
    encoded_texts = toxicity._embedding_ids(
        [b"one", b"", b"a blockhead, truly", random_text(1, 25).encode()]
    )
    expected = []
    for ids in encoded_texts:
        vectors = np.pad(model.embeddings[ids].sum(axis=0), [(3, 3), (0, 0)])
        activations = [
            model.filters @ vectors[i : i + 3].ravel() for i in range(len(vectors) - 2)
        ]
        expected.append(
            np.maximum(np.max(activations, axis=0) + model.filter_bias, 0)
            @ model.output
            + model.bias[0]
        )
    assert model.log_odds(encoded_texts) == pytest.approx(expected, abs=1e-4)
    assert sorted({int(np.count_nonzero(weights)) for weights in model.filters}) == [
        4,
        8,
        12,
    ]


def test_cnn_gradients_match_numeric_gradients(insult_model):
    encoded_texts = toxicity._embedding_ids([b"blockhead"])
    labels = np.array([0])
    gradients, embedding_ids = insult_model.gradients(encoded_texts, labels)
    word_id = encoded_texts[0][0, 0]
    analytic_gradients = {
        ("embeddings", (word_id, 0)): gradients["embeddings"][
            embedding_ids == word_id, 0
        ].sum(),
        **{
            (name, index): gradients[name][index]
            for name, index in [("filters", (0, 0)), ("output", 5), ("filter_bias", 9)]
        },
    }
    for (name, index), gradient in analytic_gradients.items():
        expected_gradient = numeric_gradient(
            getattr(insult_model, name),
            index,
            lambda: log_loss(insult_model.log_odds(encoded_texts), labels),
        )
        assert gradient == pytest.approx(expected_gradient, rel=0.02)


def test_detects_insult_at_end_of_long_text_regardless_of_batching(insult_model):
    long_text = random_text(500, 60_000).encode()
    texts = [b"", long_text + b" BLOCKHEAD!", b"kalominu", long_text]
    scores = insult_model.scores(texts)
    assert (scores >= 0.5).tolist() == [False, True, False, False]
    assert scores == pytest.approx(
        [insult_model.scores([text])[0] for text in texts], abs=1e-6
    )


def test_per_language_thresholds_minimize_errors(spark):
    rows = [
        ("low", 0.1, 0),
        ("low", 0.255, 1),
        ("high", 0.705, 0),
        ("high", 1.0, 1),
        ("wide", 0.0, 0),
        ("wide", 0.9, 1),
    ]
    rows += [
        ("noisy", 0.3, 1),
        ("noisy", 0.605, 0),
        ("noisy", 0.615, 0),
        (None, 0.9, 0),
        ("unlabelled", 0.9, None),
    ]
    scored_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(rows)],
        "doc_id long, lang string, score double",
    )
    labels = make_dataframe(
        spark, [(n, None, row[2]) for n, row in enumerate(rows)], "labels"
    )
    thresholds = dict(collect_rows(toxicity.language_thresholds(scored_df, labels)))
    assert thresholds == {"low": 0.25, "high": 0.71, "wide": 0.5, "noisy": 0.62}
