"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are ordered by a seeded hash and packed contiguously into blocks. A plan assigns a
block index to each output shard slot, and the blocks are joined to it on that index. Per-source offsets use
hierarchical prefix sums and shuffles work at block granularity, so a large source does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import WORD, doc_key, sanitized_text
from tillstream.llm.mixing_plan import MixingPlan, capped_targets
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import with_preceding_aggregates
from tillstream.sources.scratch import materialize

# Planning collects a few values per source to the driver, so inputs with more sources than this are rejected.
MAX_SOURCES = 200_000

# Weights by source name, or a function that returns weights for the names (sorted by code point, nulls last).
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mix:
    """A mixed dataset and its lineage.

    Attributes:
        blocks: one row per `shard` and `slot`, with the `source`, `epoch`, `block` index, `n_words` and
            `pieces` (the `doc_id`, `first_word`, `n_words` and `text` of each document in the block).
            Only the last block of an epoch or of a source's quota can be partial.
        sources: one row per `source`, with its `source_size` and `target` in words.
        documents: one row per input row, with its `source`, `size` and the `entry` ID that pieces reference.
    """

    blocks: DataFrame
    sources: DataFrame
    documents: DataFrame

    def texts(self) -> DataFrame:
        """Replace each block's `pieces` with `doc_ids` and `text` (words joined by spaces, documents by newlines)."""
        columns = {
            "doc_ids": F.col("pieces.doc_id"),
            "text": F.array_join("pieces.text", "\n"),
        }
        return self.blocks.withColumns(columns).drop("pieces")

    def write_shards(self, path: str) -> None:
        """Write `texts()` to a new directory, one file per shard, sorted by slot."""
        write_shards(self.texts(), path)

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` per input row."""
        words_used = (
            self.blocks.selectExpr("inline(pieces)")
            .groupBy("entry")
            .agg(F.sum("n_words").alias("taken"))
        )
        documents = lookup_join(
            self.documents, F.broadcast(self.sources), ["source"], match_nulls=True
        )
        return documents.join(words_used, "entry", "left").selectExpr(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def write_shards(blocks: DataFrame, path: str) -> None:
    """Write blocks to a new directory, one file per `shard`, sorted by `slot`."""
    blocks.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source into rows of `source_no`, `block` and `pieces`. A piece's `at` is its offset in the block."""
    with_offsets = with_preceding_aggregates(
        documents.filter("size > 0").withColumn(
            "place", F.xxhash64(F.lit(seed), "doc_key")
        ),
        ["source_no"],
        ["entry"],
        # Rows that tie on the sort key are duplicates, so their relative order does not affect the output.
        [
            F.shiftright("place", 57),
            F.shiftright("place", 43),
            F.struct("place", "doc_key", F.shiftright("entry", 14)),
        ],
        {"offset": (F.sum, F.col("size"))},
    ).fillna(0, ["offset"])
    block_start = F.col("block") * block_words
    first_word = F.greatest(block_start - F.col("offset"), F.lit(0))
    n_words = F.least(block_start + block_words - F.col("offset"), "size") - first_word
    piece = F.struct(
        (F.col("offset") + first_word - block_start).alias("at"),
        "entry",
        "doc_key.doc_id",
        first_word.alias("first_word"),
        n_words.alias("n_words"),
        F.array_join(F.slice("words", first_word + 1, n_words), " ").alias("text"),
    )
    return (
        with_offsets.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
        .selectExpr(
            "*",
            f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words})) AS block",
        )
        .select("source_no", "block", piece.alias("piece"))
        .groupBy("source_no", "block")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )


def _build_slot_assignments(spark: SparkSession, plan: MixingPlan) -> DataFrame:
    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(plan.slots(shard))
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    schema = (
        "shard long, slot long, source_no long, epoch long, block long, n_words long"
    )
    return spark.range(plan.shard_count).mapInArrow(assign_slots, schema)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    with_text: bool = True,
) -> Mix:
    """Mix documents (`doc_id`, `text`, `source`) so each source meets its target, rounded to the nearest word.

    Words are split on ASCII whitespace. Null or blank texts have no words and are never sampled. Null is
    treated as a separate source, and duplicate rows count as separate documents. The output is deterministic
    for the same rows and seed, regardless of partitioning.

    Args:
        weights: the relative weight of each source. Sources missing from a mapping are excluded.
        volume: the output size, as a multiple of the total input word count.
        max_epochs: the maximum number of passes over a source. Any shortfall is redistributed to the others.
        block_words, shard_blocks: the number of words per block and of slots per shard.
        with_text: if False, piece texts are null and no text is shuffled, which is useful for planning.
    """
    text = sanitized_text() if with_text else F.lit(None).cast("string")
    documents = materialize(
        docs.select(
            doc_key(),
            F.col("source").cast("string"),
            F.regexp_count(sanitized_text(), F.lit(WORD)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("entry"),
            text.alias("text"),
        ),
        "documents",
    )
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = (
        source_sizes.orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    names = totals["source"].to_pylist()
    sizes = totals["source_size"].to_numpy()
    shares = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        np.float64,
    )
    targets = capped_targets(sizes, shares, volume * sizes.sum(), max_epochs)
    sources = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "source": totals["source"],
                "source_no": np.arange(len(names)),
                "source_size": sizes,
                "target": targets,
            }
        )
    )
    indexed = lookup_join(
        documents,
        F.broadcast(sources.select("source", "source_no")),
        ["source"],
        match_nulls=True,
    )
    plan = MixingPlan(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )

    def truncate_piece(piece: Column) -> Column:
        n_words = F.least(piece["n_words"], F.col("n_words") - piece["at"])
        truncated = F.call_function(
            "substring_index", piece["text"], F.lit(" "), n_words.cast("int")
        )
        text = F.when(n_words < piece["n_words"], truncated).otherwise(piece["text"])
        return (
            piece.withField("text", text).withField("n_words", n_words).dropFields("at")
        )

    pieces = F.transform(
        F.filter("pieces", lambda piece: piece["at"] < F.col("n_words")), truncate_piece
    )
    # Force a sort-merge join: Spark would estimate the slots' size from the small shard ID range and broadcast them.
    slots = _build_slot_assignments(docs.sparkSession, plan).hint("merge")
    blocks = (
        _pack_blocks(indexed.drop("source"), block_words, seed)
        .join(slots, ["source_no", "block"])
        .join(F.broadcast(sources), "source_no")
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "n_words",
            pieces.alias("pieces"),
        )
    )
    return Mix(blocks, sources.drop("source_no"), documents.drop("text"))
