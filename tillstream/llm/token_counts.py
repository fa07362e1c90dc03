"""Token counts for every prefix of a text, and column expressions for applying token budgets.

The counts are computed once and can be persisted. Queries over them are native column expressions, so
no text is tokenized again. Counts are not monotonic: a longer prefix can have fewer tokens if it
completes a long token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.byte_pairs import PrefixCounter, Vocabulary
from tillstream.llm.corpus import doc_id, sanitized_text
from tillstream.llm.text_blocks import as_bytes, block_slices, sizes_to_offsets


def load_vocabulary(file_name: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file on the driver. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary(Path(directory or os.environ["TOKENIZER_DIR"], file_name))


def prefix_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `text` and `prefix_tokens` for every row, including duplicates, without a shuffle.

    `prefix_tokens[n]` is the token count of the first n code points encoded on their own. No tokens are
    added, and each special token counts as one. Null text is treated as empty and yields `[0]`.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)
        for batch in batches:
            for rows in block_slices(batch["text"]):
                prefix_counts = counter.tables(as_bytes(batch["text"][rows]))
                offsets = sizes_to_offsets(
                    [len(counts) for counts in prefix_counts]
                ).astype(np.int32)
                column = pa.ListArray.from_arrays(
                    offsets, np.concatenate(prefix_counts)
                )
                yield batch[rows].append_column("prefix_tokens", column)

    texts = docs.select(doc_id(), sanitized_text().alias("text"))
    return texts.mapInArrow(
        count_tokens, "doc_id long, text string, prefix_tokens array<int>"
    )


def token_count() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def tokens_of_prefix(code_points: Column | int) -> Column:
    """Return the token count of the text truncated to the given number of code points."""
    return F.get(
        "prefix_tokens", F.least(F.lit(code_points), F.size("prefix_tokens") - 1)
    ).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens."""
    reversed_mask = F.reverse(
        F.transform(
            "prefix_tokens", lambda count: count <= F.greatest(F.lit(budget), F.lit(0))
        )
    )
    return (F.size("prefix_tokens") - F.array_position(reversed_mask, True)).cast("int")


def truncate_to_tokens(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return F.left("text", longest_prefix_within(budget))
