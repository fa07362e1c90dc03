from __future__ import annotations

import random

from tests.llm.corpora import assert_matches_reference, make_dataframe, write_corpus
from tests.support import assert_rows_equal, session_settings
from tillstream.llm import decontamination, jobs
from tillstream.llm.decontamination import contamination_report, find_overlap
from tillstream.operators.joins import BROADCAST_ROWS_SETTING

BENCHMARK_ITEM = "a b c d e f g h i j k"


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_reference(
        jobs.find_benchmark_passages(spark, corpus), corpus, "benchmark_passages"
    )


def test_ngram_window_boundary_cases(spark):
    texts = [
        "A, b; C d e f g h i J",
        "a b c d e f g h i",
        "x b c d e f g h i j k x " + BENCHMARK_ITEM,
        "c d e f g h i j k",
        "é É ok Ok",
    ]
    benchmark = make_dataframe(
        spark,
        [(10, BENCHMARK_ITEM), (9, "b c d e f g h i j k"), (2, "É OK")],
        "benchmark",
    )
    assert_rows_equal(
        contamination_report(
            find_overlap(make_dataframe(spark, enumerate(texts)), benchmark)
        ),
        [
            (0, 10, 10, ["10"], True),
            (1, 9, 0, [], False),
            (2, 23, 21, ["10", "9"], True),
            (3, 9, 0, [], False),
            (4, 4, 2, ["2"], True),
        ],
    )


def test_lower_containment_threshold_matches_altered_passages(spark):
    docs = make_dataframe(
        spark, [(1, "a b c d X f g h i j"), (2, "a X c d X f g h i j")]
    )
    report_df = contamination_report(
        find_overlap(
            docs,
            make_dataframe(spark, [(1, BENCHMARK_ITEM)], "benchmark"),
            containment=0.6,
        )
    )
    assert_rows_equal(report_df.select("doc_id", "n_hit"), [(1, 10), (2, 0)])


def test_repetitive_texts_match_reference_with_saturated_filter_and_no_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_WORDS", 1)
    rng = random.Random(4)

    def make_rows(count: int, word_counts: list[int]) -> list[tuple]:
        return [
            (row_id, " ".join(rng.choices("aaab", k=rng.choice(word_counts))))
            for row_id in range(count)
        ]

    corpus = write_corpus(
        tmp_path,
        documents=make_rows(200, range(30)),
        benchmark=make_rows(25, [2, 3, 4, 9, 10, 11, 20]),
    )
    with session_settings(
        spark, {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_matches_reference(
            jobs.find_benchmark_passages(spark, corpus), corpus, "benchmark_passages"
        )
