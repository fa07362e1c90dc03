from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_dataframe
from tests.support import (
    assert_rows_equal,
    collect_records,
    collect_rows,
    read_table_rows,
)
from tillstream.llm import jobs
from tillstream.llm.mixing import mix_sources
from tillstream.llm.mixing_plan import MixingPlan, capped_targets, permute_indices


def test_redistributes_excess_from_capped_sources():
    sizes = np.array([10, 100, 890, 0])
    weights = np.array([5.0, 2, 1, 5])
    assert capped_targets(sizes, weights, 1500, 2).tolist() == [20, 200, 1280, 0]
    assert capped_targets(sizes, weights, 260, 2).tolist() == [20, 160, 80, 0]
    assert capped_targets(sizes, weights, 9000, 2).tolist() == [20, 200, 1780, 0]


def test_assigns_source_weights_in_code_point_order(spark):
    docs = make_dataframe(
        spark,
        [
            (n, "w " * 100, None, source)
            for n, source in enumerate(["Z", "a", "é", None])
        ],
    )
    usage_df = (
        jobs.production_mix(docs, with_text=False)
        .usage()
        .select("doc_id", "target", "taken")
    )
    assert_rows_equal(
        usage_df,
        [(0, 200.0, 200), (1, 400 / 3, 133), (2, 200 / 3, 67), (3, 200.0, 200)],
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutations_contain_each_index_once(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2**63)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or (first == second).mean() < 0.1


def test_shards_are_full_and_respect_weights_and_quotas():
    plan = MixingPlan(
        np.array([100_003, 30_000, 0, 7]),
        np.array([60_001, 40_000, 0, 14]),
        10,
        1000,
        seed=1,
    )
    shards = [plan.slots(shard) for shard in range(plan.shard_count)]
    assert [sorted(shard["slot"]) for shard in shards] == [
        list(range(size)) for size in [1000] * 10 + [3]
    ]
    first_source_counts = [
        int((shard["source_no"] == 0).sum()) for shard in shards[:-1]
    ]
    assert len(set(first_source_counts)) > 1 and all(
        520 < count < 680 for count in first_source_counts
    )
    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert (
        np.bincount(slots["source_no"], slots["n_words"]).tolist()
        == plan.quotas.tolist()
    )
    assert len(set(zip(slots["source_no"], slots["epoch"], slots["block"]))) == 10_003


def test_each_source_meets_target_word_count(spark, corpus):
    rows = collect_records(jobs.plan_source_mix(spark, corpus))
    documents = read_table_rows(corpus, "documents")
    expected_sizes = [
        (row["doc_id"], row["source"], len((row["text"] or "").encode().split()))
        for row in documents
    ]
    assert_rows_equal(
        [(row["doc_id"], row["source"], row["size"]) for row in rows], expected_sizes
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    sources = {(row["source"], row["source_size"], row["target"]) for row in rows}
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, size, target in sources:
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            sum(row["size"] for row in source_rows),
            sum(row["taken"] for row in source_rows),
        ) == (size, round(target))


def test_blocks_match_reported_usage_and_are_deterministic(spark, tmp_path):
    rows = [
        (
            doc_id,
            "\t".join(f"{doc_id}:{n}" for n in range(doc_id * 3)),
            None,
            "ab"[doc_id % 2],
        )
        for doc_id in range(30)
    ]
    docs = make_dataframe(spark, [*rows, (99, "left out", None, "c")])
    settings = {"block_words": 16, "shard_blocks": 20}
    mix = mix_sources(docs, {"a": 3, "b": 1}, **settings)
    blocks = collect_records(mix.texts())
    assert all(len(block["text"].split()) == block["n_words"] for block in blocks)
    assert sum(block["n_words"] < 16 for block in blocks) <= 3
    word_counts = Counter(word for block in blocks for word in block["text"].split())
    assert max(word_counts.values()) == 2
    sampled_words_per_doc = Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )
    assert sampled_words_per_doc == Counter(
        dict(collect_rows(mix.usage(), "doc_id", "taken"))
    )
    mix_sources(docs.repartition(7), {"a": 3, "b": 1}, **settings).write_shards(
        str(tmp_path / "mix")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "mix")).select(*blocks[0]),
        [tuple(block.values()) for block in blocks],
    )


def test_slots_use_sort_merge_join_instead_of_broadcast(spark):
    plan = (
        mix_sources(make_dataframe(spark, [(1, "a b", None, "web")]), {"web": 1})
        .blocks._jdf.queryExecution()
        .executedPlan()
    )
    assert re.search(r"SortMergeJoin \[source_no\S*, block", plan.toString())
