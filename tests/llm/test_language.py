from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import make_dataframe, random_text
from tests.support import (
    assert_rows_equal,
    collect_records,
    collect_rows,
    session_settings,
    read_table_rows,
)
from tillstream.llm import jobs
from tillstream.llm.language import (
    NGRAMS_PER_TASK,
    LanguageModel,
    fit_language_model,
    predict_languages,
)
from tillstream.operators.joins import BROADCAST_ROWS_SETTING

TRAINING_ROWS = [
    (1, "abracadabra", "xx"),
    (2, "ab", "xx"),
    (2, "ab", "xx"),
    (3, random_text(1, 50), "yy"),
    (4, "zz", None),
    (5, None, "zz"),
]


def reference_code_length(training_texts: list[str], text: bytes, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for training_bytes in map(str.encode, training_texts):
        for pos, byte in enumerate(training_bytes):
            for length in range(min(order, pos) + 1):
                counts_by_context[training_bytes[pos - length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in reversed(range(min(order, pos) + 1)):
            if byte_counts := counts_by_context.get(text[pos - length : pos]):
                total = len(byte_counts) + sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                )
                bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
                if byte in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm_coder(spark, order, monkeypatch):
    monkeypatch.setattr("tillstream.llm.language._GRAMS_AT_ONCE", 5)
    model = fit_language_model(
        make_dataframe(spark, TRAINING_ROWS), order
    ).whole_trees()
    texts = [
        b"",
        b"a",
        b"abrax cadabra",
        "\x00😀é".encode(),
        random_text(2, 20).encode(),
        b"",
    ]
    assert list(model.trees) == ["xx", "yy"]
    for lang, bits in zip(model.trees, model.code_lengths(texts)):
        training_texts = [
            text for _, text, row_lang in TRAINING_ROWS if row_lang == lang
        ]
        assert bits == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in texts]
        )


@pytest.mark.parametrize(
    ("order", "task_grams", "broadcast_rows"),
    [(0, 4, 10**6), (3, 25, 0), (6, 0, 10**6)],
)
def test_model_exceeding_task_ngram_limit_matches_reference(
    spark, order, task_grams, broadcast_rows, monkeypatch
):
    monkeypatch.setattr("tillstream.llm.language._GRAMS_AT_ONCE", 50)
    texts = ["", "a", "abrax cadabra", "\x00😀é", random_text(2, 60), "abra" * 40, ""]
    texts_by_lang = {
        lang: [text for _, text, row_lang in TRAINING_ROWS if row_lang == lang]
        for lang in ("xx", "yy")
    }
    docs = make_dataframe(spark, [*enumerate(texts), (2, texts[2])])
    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        rows = collect_records(
            predict_languages(
                docs,
                fit_language_model(make_dataframe(spark, TRAINING_ROWS), order),
                task_grams,
            )
        )
    assert sorted(row["doc_id"] for row in rows) == [0, 1, 2, 2, 3, 4, 5, 6]
    for row in rows:
        text = texts[row["doc_id"]].encode()
        bits = {
            lang: reference_code_length(training_texts, text, order)
            for lang, training_texts in texts_by_lang.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert row["lang"] == (best_lang if text else "und")
        assert (row["bits"], row["score"]) == pytest.approx(
            (bits[best_lang], score if text else 0)
        )


def test_next_byte_probabilities_sum_to_one(spark):
    model = fit_language_model(make_dataframe(spark, TRAINING_ROWS)).whole_trees()
    for context in (b"", b"abr", b"kal", b"qqa"):
        bits = model.code_lengths(
            [context + bytes([byte]) for byte in range(256)]
        ) - model.code_lengths([context])
        assert np.exp2(-bits).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("task_grams", [2, NGRAMS_PER_TASK])
def test_handles_ties_and_texts_without_letters(spark, task_grams):
    model = fit_language_model(
        make_dataframe(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    docs = make_dataframe(
        spark,
        [(1, "same"), (2, None), (3, ""), (4, "12 ?!"), (5, "中"), (None, "same")],
    )
    predictions_df = predict_languages(docs, model, task_grams).drop("bits")
    undetermined = [(doc_id, "und", 0.0) for doc_id in (2, 3, 4)]
    assert_rows_equal(
        predictions_df, [(1, "a", 0.5), *undetermined, (5, "a", 0.5), (None, "a", 0.5)]
    )
    empty_model = fit_language_model(make_dataframe(spark, []))
    assert {
        row["lang"]
        for row in collect_records(predict_languages(docs, empty_model, task_grams))
    } == {"und"}
    assert not collect_rows(
        predict_languages(make_dataframe(spark, []), model, task_grams)
    )


def test_save_and_load_preserves_predictions(spark, tmp_path):
    docs = make_dataframe(spark, TRAINING_ROWS)
    model = fit_language_model(docs, order=2)
    model.save(str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        predict_languages(docs, loaded_model),
        collect_rows(predict_languages(docs, model)),
    )


def test_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out = [
        row
        for row in collect_records(jobs.identify_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_langs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out
    ) >= 0.95 * len(held_out)


def test_predicts_language_for_every_row(spark, corpus):
    rows = collect_records(jobs.identify_languages(spark, corpus))
    assert len(rows) == len(read_table_rows(corpus, "documents"))
    assert all(row["lang_pred"] and 0 <= row["score"] <= 1 for row in rows)
