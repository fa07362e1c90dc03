"""Exact deduplication using a cuckoo filter index.

Texts are duplicates if they are identical after removing ASCII whitespace. The index only identifies
candidates. Only their texts are then grouped by digest and compared, so neither a false positive nor a
hash collision can mark a document as a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    WHITE_SPACE,
    doc_id_order,
    doc_id,
    doc_key,
    filter_kept_documents,
    sanitized_text,
)
from tillstream.llm.digest_index import DigestIndex
from tillstream.operators.frames import with_columns_no_pushdown
from tillstream.operators.joins import skew_aware_join, lookup_join
from tillstream.sources.scratch import Snapshot, materialize

DigestFunction = Callable[[str], Column]

CONTENT_BUCKETS = 1024


def _normalized_content() -> Column:
    return F.regexp_replace(sanitized_text(), WHITE_SPACE, "")


def compute_digests(
    docs: DataFrame, digest_fn: DigestFunction = F.xxhash64
) -> DataFrame:
    """Return `doc_id`, the normalized `content` and its `digest`, ready to insert into or delete from an index."""
    contents = with_columns_no_pushdown(
        docs.select(doc_id(), "text"), content=_normalized_content()
    )
    return contents.select("doc_id", "content", digest_fn("content").alias("digest"))


def exact_duplicates(
    docs: DataFrame, digest_fn: DigestFunction = F.xxhash64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `doc_key` for each input row.

    Each duplicate group keeps the row with the most code points, breaking ties by lowest ID, nulls last.
    Identical rows are reduced to exactly one kept row. Null, empty and blank texts are all equal. The checksum
    excludes whitespace. Map-side aggregation reduces a group of any size to one row per task before the shuffle.
    """
    texts = docs.select(doc_key(), "text")
    entries = materialize(
        with_columns_no_pushdown(texts, content=_normalized_content()).select(
            "doc_key",
            digest_fn("content").alias("digest"),
            F.unhex(F.sha2("content", 256)).alias("checksum"),
            F.monotonically_increasing_id().alias("entry"),
        ),
        "entries",
    )
    index = DigestIndex.empty(docs.sparkSession).insert(entries)
    duplicate_digests = Snapshot(
        index.live().filter("count > 1").select("digest"), "hits"
    )
    candidates = skew_aware_join(entries, duplicate_digests, ["digest"])
    candidates = candidates.groupBy("doc_key", "digest").agg(
        F.min("entry").alias("entry")
    )
    sort_key = F.struct(
        (-F.length(sanitized_text())).alias("shortness"),
        doc_id_order().alias("id"),
        "entry",
    )
    duplicate_groups = (
        skew_aware_join(texts, Snapshot(candidates, "suspects"), ["doc_key"])
        .groupBy("digest", _normalized_content().alias("content"))
        .agg(F.count("*").alias("size"), F.min(sort_key).alias("best"))
        .filter("size > 1")
        .selectExpr(
            "unhex(sha2(content, 256)) AS checksum",
            "size",
            "best.id.doc_key.doc_id",
            "best.entry AS keeper",
        )
    )
    return skew_aware_join(
        entries, Snapshot(duplicate_groups, "copies"), ["checksum"], "left"
    ).selectExpr(
        "doc_key.doc_id",
        "if(size IS NULL, doc_key.doc_id, doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "size IS NULL OR entry = keeper AS kept",
        "lower(hex(checksum)) AS text_sha256",
        "doc_key",
    )


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, preserving all columns."""
    return filter_kept_documents(docs, exact_duplicates(docs).filter("group_size > 1"))


def _bucket() -> Column:
    return F.pmod("digest", F.lit(CONTENT_BUCKETS))


def store_content(
    docs: DataFrame, path: str, digest_fn: DigestFunction = F.xxhash64
) -> None:
    """Append the documents' normalized content to `path`, partitioned by digest bucket and sorted by digest."""
    contents = (
        compute_digests(docs, digest_fn)
        .select(_bucket().alias("bucket"), "digest", "content")
        .distinct()
    )
    sorted_contents = contents.repartitionByRange(
        "bucket", "digest"
    ).sortWithinPartitions("bucket", "digest")
    sorted_contents.write.mode("append").partitionBy("bucket").parquet(path)


def find_stored_duplicates(
    new_docs: DataFrame,
    index: DigestIndex,
    path: str,
    digest_fn: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Return the `doc_id` of each row in `new_docs` that duplicates a live document.

    Hits in `index` are verified against the content stored at `path`, reading only the matching buckets.
    A text whose documents have all been deleted from the index counts as new again.
    """
    new_digests = compute_digests(new_docs, digest_fn)
    hits = Snapshot(index.hits(new_digests), "hits")
    confirmed_hits = skew_aware_join(index.live(), hits, ["digest"]).select("digest")
    live_hits = Snapshot(confirmed_hits, "hits", buckets=F.collect_set(_bucket()))
    stored = new_docs.sparkSession.read.schema(
        "digest long, content string, bucket long"
    ).parquet(path)
    originals = skew_aware_join(
        stored.filter(F.col("bucket").isin(*live_hits.figures["buckets"])),
        live_hits,
        ["digest"],
    )
    candidates = skew_aware_join(new_digests, live_hits, ["digest"])
    return lookup_join(
        candidates, originals, ["digest", "content"], "left_semi"
    ).select("doc_id")
