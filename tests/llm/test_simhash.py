from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.support import (
    assert_rows_equal,
    collect_records,
    collect_rows,
    read_table_rows,
)
from tillstream.llm import jobs
from tillstream.llm.simhash import build_hamming_edges


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            smaller, larger = sorted(
                (component_by_node[left], component_by_node[right]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, component_by_node.values()))


def brute_force_components(fingerprints: set[int], max_distance: int) -> set[frozenset]:
    return components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def test_near_duplicates_match_brute_force(spark, corpus):
    fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_table_rows(corpus, "documents")
    ]
    groups = brute_force_components({fingerprint for _, fingerprint in fingerprints}, 3)
    expected = []
    for group in groups:
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in fingerprints
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id, len(members))
            for doc_id, fingerprint in members
        ]
    actual = jobs.find_near_duplicates(spark, corpus).toArrow()
    assert_rows_equal(
        collect_rows(actual, "doc_id", "fingerprint", "component_id", "group_size"),
        expected,
    )
    retained_rows = [row for row in collect_records(actual) if row["kept"]]
    assert len(retained_rows) == len(groups) and all(
        row["doc_id"] == row["component_id"] for row in retained_rows
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 2048), (3, 6), (1, 2048), (4, 40), (0, 2048)]
)
def test_bucket_splitting_preserves_connected_components(spark, distance, bucket_limit):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size, bits in [
        (150, range(64)),
        (150, range(12)),
        (60, range(54, 64)),
        *[(3, range(64))] * 100,
    ]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            for _ in range(cluster_size)
        }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    edges = collect_rows(
        build_hamming_edges(
            spark.createDataFrame(pa.table({"fingerprint": signed})),
            distance,
            bucket_limit,
        )
    )
    assert components(signed.tolist(), edges) == brute_force_components(
        set(signed.tolist()), distance
    )
