from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import random_text, write_corpus
from tests.support import assert_rows_equal, collect_rows
from tests.test_lost_executors import losing_executor_data
from tillstream.llm import jobs
from tillstream.llm.__main__ import main
from tillstream.llm.corpus import read_table
from tillstream.sources.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("exact_dedup", [1, 2, None, 4, 4, None, 20]),
        ("simhash_near_dedup", [2, 3, None, 4, 4, None, 20, *range(51, 60)]),
        ("decontamination", [None, 7, -9, 2**62]),
    ],
)
def test_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, odd_corpus, stage, dropped
):
    docs = read_table(spark, odd_corpus, "documents")
    filtered_df = STAGES[stage](spark, docs, odd_corpus)
    before = Counter(collect_rows(docs))
    after = Counter(collect_rows(filtered_df))
    assert filtered_df.dtypes == docs.dtypes and not after - before
    assert Counter(row[0] for row in (before - after).elements()) == Counter(dropped)


def test_quality_stage_drops_low_quality_and_empty_documents(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    filtered_df = STAGES["quality"](spark, docs, odd_corpus)
    id_counts = Counter(doc_id for (doc_id,) in collect_rows(filtered_df, "doc_id"))
    assert filtered_df.dtypes == docs.dtypes and id_counts[4] == 4
    assert set(range(20, 50)) <= set(id_counts) and not set(id_counts) & {
        1,
        2,
        3,
        *range(50, 60),
    }


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


def test_pipeline_outputs_only_clean_documents(spark, tmp_path):
    clean_docs = [
        (doc_id, random_text(doc_id, 3000), "aa", "web") for doc_id in range(20)
    ]
    spam_docs = [
        (doc_id, "BUY!! NOW!! " * doc_id, "aa", "web") for doc_id in range(20, 30)
    ]
    duplicate_or_contaminated_docs = [
        (30, clean_docs[0][1].replace(" ", "\n", 3), "aa", "web"),
        (31, clean_docs[1][1] + " kalo", "aa", "web"),
        (
            32,
            f"{random_text(32, 900)} {random_text(77, 10)} {random_text(33, 900)}",
            "aa",
            "web",
        ),
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(30)]
    corpus = write_corpus(
        tmp_path,
        documents=clean_docs + spam_docs + duplicate_or_contaminated_docs,
        labels=labels,
        benchmark=[(1, random_text(77, 30))],
    )
    blocks = collect_rows(corpus_pipeline.run(spark, corpus), "doc_ids", "n_words")
    assert {doc_id for doc_ids, _ in blocks for doc_id in doc_ids} == set(range(20))
    assert sum(n_words for _, n_words in blocks) == 1.5 * 20 * 3000


@pytest.mark.parametrize(
    "job", [jobs.plan_source_mix, jobs.find_exact_duplicates, jobs.find_near_duplicates]
)
def test_results_are_unchanged_after_executor_data_loss(spark, odd_corpus, job):
    expected = collect_rows(job(spark, odd_corpus))
    with losing_executor_data(spark):
        assert_rows_equal(job(spark, odd_corpus), expected)


def test_cli_runs_job(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("tillstream.llm.__main__.build_session", lambda: spark)
    main(
        [
            "find_personal_data",
            "--data-dir",
            odd_corpus,
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "found")).count()
        == read_table(spark, odd_corpus, "documents").count()
    )


@pytest.fixture
def small_stages(monkeypatch):
    """Patch in three stages that each materialize a scratch table and drop one doc_id.

    Return the list of executed stage IDs and a mutable set of stage IDs that should fail.
    """
    executed_stages, failing_stages = [], set()

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            executed_stages.append(doc_id)
            filtered_df = materialize(docs, "intermediate").filter(
                f"doc_id != {doc_id}"
            )
            return (
                filtered_df.filter("isnull(raise_error(concat('cut off at ', doc_id)))")
                if doc_id in failing_stages
                else filtered_df
            )

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"without_{doc_id}", make_drop_stage(doc_id)) for doc_id in range(3)],
    )
    return executed_stages, failing_stages


def write_numbered_corpus(corpus_dir, num_docs):
    corpus_dir.mkdir()
    return write_corpus(
        corpus_dir,
        documents=[
            (doc_id, random_text(doc_id, 5), "aa", "web") for doc_id in range(num_docs)
        ],
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, small_stages):
    executed_stages, failing_stages = small_stages
    corpus = write_numbered_corpus(tmp_path / "corpus", 5)
    work_dir = str(tmp_path / "work")
    failing_stages.add(1)
    with pytest.raises(Exception, match="cut off"):
        corpus_pipeline.run(spark, corpus, work_dir)
    failing_stages.clear()
    for _ in range(2):
        assert_rows_equal(
            corpus_pipeline.run(spark, corpus, work_dir).select("doc_id"), [(3,), (4,)]
        )
    assert executed_stages == [0, 1, 1, 2]
    other_corpus = write_numbered_corpus(tmp_path / "other", 4)
    assert_rows_equal(
        corpus_pipeline.run(spark, other_corpus, work_dir).select("doc_id"), [(3,)]
    )


def test_run_cleans_up_intermediate_scratch_tables(
    spark, tmp_path, small_stages, monkeypatch
):
    monkeypatch.setattr(
        "tillstream.sources.scratch._shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    assert (
        corpus_pipeline.run(
            spark, write_numbered_corpus(tmp_path / "corpus", 5)
        ).count()
        == 2
    )
    assert [table.name.split("-")[0] for table in tmp_path.glob("shared/*/*")] == [
        "without_2"
    ]


def test_cli_writes_one_sorted_file_per_shard(spark, tmp_path, monkeypatch):
    def assign_shards(spark, docs, data_dir):
        return docs.selectExpr(
            "doc_id % 2 AS shard", "2 - doc_id div 2 AS slot", "text"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("blocks", assign_shards)])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(
        [
            "--data-dir",
            write_numbered_corpus(tmp_path / "corpus", 6),
            "--output",
            str(tmp_path / "mix"),
        ]
    )
    files = sorted(tmp_path.glob("mix/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        [0, 1, 2]
    ] * 2
