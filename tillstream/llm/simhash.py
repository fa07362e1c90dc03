"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most d bits and are split into d // 2 + 1 segments, some segment differs
in at most one bit. They therefore share either that segment or a *variant* of it in which one bit is a
wildcard. Using a few long segments keeps random collisions rare, even among billions of fingerprints.

Fingerprints are deduplicated first, and variants are generated from distinct segment values, so each
variant matches at most two values. Matching fingerprints form a candidate bucket, within which Hamming
distances are verified. Oversized buckets are split recursively on the bits in which their members can
still differ. No matches are missed, and tasks write only spanning forests of the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    doc_id_order,
    doc_key,
    filter_kept_documents,
    sanitized_text,
)
from tillstream.llm.text_blocks import slices_by_size, spread, make_text_udf
from tillstream.operators.frames import union_by_name
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import skew_aware_join
from tillstream.sources.scratch import Snapshot, materialize

HASH_SEED = 42
MAX_BUCKET_SIZE = 2048

_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 15
_MEMBER_BATCH_SIZE = 1 << 14


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk) // 8
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of each row's full `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Text
    is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words is
    treated as one shingle; a text with no words has fingerprint 0.
    """

    def hash_block(texts: list[bytes]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_compute_fingerprint(text, shingle_words) for text in texts), ">i8"
        ).astype(np.int64)

    return make_text_udf(hash_block, "long")(sanitized_text())


def _segments(mask: int, count: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into `count` masks of roughly equal size."""
    bits = [
        -(1 << 63) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1
    ]
    return [
        sum(bits[part * len(bits) // count : (part + 1) * len(bits) // count])
        for part in range(count)
    ]


def _build_forest(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a two-row edge array linking each non-root node to the smallest node in its component.

    `left` and `right` give the endpoints of the input edges as indices into `nodes`.
    """
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]


def _merge_forests(forests: list[np.ndarray]) -> np.ndarray:
    nodes, endpoints = np.unique(np.hstack(forests).ravel(), return_inverse=True)
    return _build_forest(nodes, *endpoints.reshape(2, -1))


def _build_verified_forest(buckets: pa.ListArray, max_distance: int) -> np.ndarray:
    """Compare all pairs in each bucket and return a spanning forest of those within `max_distance`."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    bucket_indices, positions = spread(sizes)
    remaining = sizes[bucket_indices] - positions
    bits = members.view(np.uint64)
    active = np.arange(len(members))
    edges = [np.zeros((2, 0), np.intp)]
    for offset in range(1, sizes.max()):
        active = active[remaining[active] > offset]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        edges.append(node_indices[np.stack([matches, matches + offset])])
    return _build_forest(nodes, *np.hstack(edges))


def _assign_cell_buckets(cells: DataFrame) -> DataFrame:
    """Assign each `cell` with candidate matches to at most 64 buckets, returning their `id` and `size`.

    A cell is a segment value within a scope. `size` is the number of fingerprints.
    """
    variants = (
        cells.withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(cell.segment, position) = 1")
        .selectExpr(
            *(
                "cell.scope",
                "cell.segment",
                "position",
                "cell.value & ~shiftleft(1L, position) AS variant",
            ),
            *("bit_get(cell.value, position) AS bit", "size"),
        )
    )
    signature = ["scope", "segment", "position", "variant"]
    zeros, ones = (
        variants.filter(f"bit = {bit}").selectExpr(*signature, f"size AS size_{bit}")
        for bit in (0, 1)
    )
    one_bit_matches = (
        zeros.join(ones.hint("shuffle_hash"), signature)
        .withColumn(
            "value",
            F.expr("explode(array(variant, variant | shiftleft(1L, position)))"),
        )
        .select(
            F.struct("scope", "segment", "value").alias("cell"),
            F.xxhash64(*signature).alias("id"),
            (F.col("size_0") + F.col("size_1")).alias("size"),
        )
    )
    exact_matches = cells.filter("size > 1").select(
        "cell", F.xxhash64("cell").alias("id"), "size"
    )
    # Any bucket compares a cell's members with each other, so a cell needs its own only if it shares none.
    bucket = F.struct("id", "size")
    shared_buckets, own_buckets = (
        F.collect_list(F.when(F.col("alone") == alone, bucket))
        for alone in (False, True)
    )
    return (
        union_by_name(
            [
                one_bit_matches.withColumn("alone", F.lit(False)),
                exact_matches.withColumn("alone", F.lit(True)),
            ]
        )
        .groupBy("cell")
        .agg(
            F.when(F.size(shared_buckets) > 0, shared_buckets)
            .otherwise(own_buckets)
            .alias("buckets")
        )
        .select("cell", F.inline("buckets"))
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges (`src`, `dst`) that connect near-duplicate `fingerprint` values.

    The connected components are the same as if every pair within `max_distance` had an edge.
    `max_bucket_size` limits how many fingerprints are compared pairwise. It affects performance only.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = slices_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            )
            forest = _merge_forests(
                [
                    _build_verified_forest(batch["members"][chunk], max_distance)
                    for chunk in chunks
                ]
            )
            yield pa.record_batch(list(forest), ["src", "dst"])

    segment_count = max_distance // 2 + 1
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", "0L AS scope", f"{_ALL_BITS}L AS free")
    )
    masks, finalized = {_ALL_BITS}, []
    while masks:
        splits = {mask: _segments(mask, segment_count) for mask in masks}
        segments_sql = ", ".join(
            f"{mask}L, array({'L, '.join(map(str, parts))}L)"
            for mask, parts in splits.items()
        )
        segmented = members.withColumn(
            "segment", F.expr(f"explode(map({segments_sql})[free])")
        ).selectExpr(
            "fingerprint",
            "free & ~segment AS free",
            "struct(scope, segment, fingerprint & segment AS value) AS cell",
        )
        cells = Snapshot(
            segmented.groupBy("cell").agg(F.count("*").alias("size")), "cells"
        )
        # A bucket with too few free bits to split is already small, as it can hold few distinct values.
        too_large = f"size > {max_bucket_size:d} AND bit_count(free) > {2 * segment_count} AS too_large"
        with cells, Snapshot(_assign_cell_buckets(cells.rows), "buckets") as buckets:
            joined = skew_aware_join(segmented, buckets, ["cell"])
            assigned = joined.selectExpr(
                "fingerprint", "id AS scope", "free", too_large
            )
            bucketed = Snapshot(assigned, "members", unsettled=F.count_if("too_large"))
        finalized.append(bucketed.rows.filter("NOT too_large"))
        members = bucketed.rows.filter("too_large")
        masks = {
            mask & ~part
            for mask, parts in splits.items()
            for part in parts
            if bucketed.figures["unsettled"]
        }
    grouped = (
        union_by_name(finalized)
        .groupBy("scope")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return grouped.select("members").mapInArrow(verify_candidates, "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns `doc_id`, `fingerprint`, `component_id`, `group_size`, `kept` and `doc_key` for each input row.

    A group is a connected component of fingerprints at most `max_distance` bits apart. It is identified
    by its smallest `doc_id` (null only if all ids are null), and that row is kept. If the row has
    duplicates, exactly one is kept. Null texts and texts with no words have fingerprint 0 and are
    matched like any other.
    """
    hashed = docs.select(doc_key(), fingerprint(shingle_words).alias("fingerprint"))
    entries = materialize(
        hashed.withColumn("entry", F.monotonically_increasing_id()), "fingerprints"
    )
    distinct = materialize(
        entries.groupBy("fingerprint").agg(
            F.count("*").alias("size"),
            F.min(F.struct(doc_id_order().alias("id"), "entry")).alias("best"),
        ),
        "distinct",
    )
    labels = Snapshot(
        connected_components(build_hamming_edges(distinct, max_distance)).toDF(
            "fingerprint", "label"
        ),
        "labels",
    )
    labelled = skew_aware_join(distinct, labels, ["fingerprint"], "left")
    totals = (
        labelled.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.sum("size"), F.min("best"))
    )
    groups = skew_aware_join(
        labelled.filter("label IS NOT NULL OR size > 1"),
        Snapshot(totals.toDF("label", "total", "best_of_all"), "components"),
        ["label"],
        "left",
    ).selectExpr(
        "fingerprint",
        "coalesce(total, size) AS size",
        "coalesce(best_of_all, best) AS best",
    )
    return skew_aware_join(
        entries, Snapshot(groups, "groups"), ["fingerprint"], "left"
    ).selectExpr(
        "doc_key.doc_id",
        "fingerprint",
        "coalesce(best.id.doc_key.doc_id, doc_key.doc_id) AS component_id",
        "coalesce(size, 1) AS group_size",
        "size IS NULL OR entry = best.entry AS kept",
        "doc_key",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicates` group, preserving all columns."""
    return filter_kept_documents(
        docs,
        near_duplicates(docs, shingle_words, max_distance).filter("group_size > 1"),
    )
