from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import assert_matches_reference, make_dataframe
from tests.support import assert_rows_equal, session_settings
from tillstream.llm import jobs
from tillstream.llm.corpus import read_table
from tillstream.llm.cuckoo import CuckooFilter, DigestShard
from tillstream.llm.digest_index import DigestIndex
from tillstream.llm.exact_dedup import (
    find_stored_duplicates,
    compute_digests,
    exact_duplicates,
    store_content,
)
from tillstream.operators.joins import BROADCAST_ROWS_SETTING


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_reference(
        jobs.find_exact_duplicates(spark, corpus), corpus, "exact_duplicates"
    )


def test_hash_collisions_cause_no_false_duplicates_with_broadcast_disabled(
    spark, odd_corpus
):
    with session_settings(
        spark, {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result_df = exact_duplicates(
            read_table(spark, odd_corpus, "documents"),
            lambda content: F.xxhash64(content) % 3,
        )
        assert_matches_reference(
            result_df.drop("doc_key"), odd_corpus, "exact_duplicates"
        )


def test_cuckoo_filter_supports_high_load_factor_and_reports_overflow():
    cuckoo_filter = CuckooFilter.empty(1024)
    digests = np.arange(-2000, 1700)
    assert cuckoo_filter.insert(digests) and cuckoo_filter.contains(digests).all()
    assert cuckoo_filter.contains(np.arange(10**6, 2 * 10**6)).mean() < 1 / 6000
    assert not cuckoo_filter.insert(np.arange(5000, 5500))


def test_shard_matches_multiset_after_inserts_deletes_and_resizes():
    rng = np.random.default_rng(0)
    shard = DigestShard.empty()
    expected = Counter()
    digest_pool = rng.integers(-(2**63), 2**63, 150_000)
    for sign in (1, 1, -1, 1, -1, -1, 1):
        digests = rng.choice(digest_pool, 60_000)
        (shard.insert if sign > 0 else shard.delete)(
            digests, np.ones(len(digests), np.int64)
        )
        expected = (
            expected + Counter(digests.tolist())
            if sign > 0
            else expected - Counter(digests.tolist())
        )
        assert dict(zip(shard.digests.tolist(), shard.counts.tolist())) == expected
        assert shard.filter.contains(shard.digests).all()
        assert np.count_nonzero(shard.filter.slots) == len(expected)


def test_index_supports_resharding_deletion_and_persistence(spark, tmp_path):
    stored_df = make_dataframe(
        spark, [*((doc_id, f"text {doc_id}") for doc_id in range(300)), (300, "text1")]
    )
    index = DigestIndex.empty(spark, shard_count=2).insert(
        compute_digests(stored_df.filter("doc_id < 50")), shard_digests=100
    )
    index = index.insert(
        compute_digests(stored_df.filter("doc_id BETWEEN 50 AND 99")), shard_digests=100
    )
    assert (index.shard_count, index.size) == (2, 100)
    index = index.insert(
        compute_digests(stored_df.filter("doc_id >= 100")), shard_digests=100
    )
    assert (index.shard_count, index.size) == (8, 300)
    deletes_df = make_dataframe(
        spark, [(300, "text1"), (2, "text 2"), (0, "never stored")]
    )
    index.delete(compute_digests(deletes_df)).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert (index.shard_count, index.size) == (8, 299)
    incoming_df = make_dataframe(
        spark,
        [
            (901, "te xt 1"),
            (902, "text 2"),
            (903, "text\n299"),
            (904, "new"),
            (905, None),
        ],
    )
    store_content(
        stored_df.filter("doc_id < 5 OR doc_id > 295"), str(tmp_path / "content")
    )
    assert_rows_equal(
        find_stored_duplicates(incoming_df, index, str(tmp_path / "content")),
        [(901,), (903,)],
    )
