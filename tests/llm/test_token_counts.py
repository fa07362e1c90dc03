from __future__ import annotations

import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import make_dataframe
from tests.support import assert_rows_equal, read_table_rows
from tillstream.llm import byte_pairs, jobs, token_counts

FRAGMENTS = [
    *(
        "the",
        "The",
        "ing",
        "a",
        "aaaa",
        "é",
        "中文",
        "😀",
        "7",
        "2024",
        "½",
        "!",
        "...",
        "====",
        "\x00",
        "\x1c",
        "́",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\xa0",
        " ",
        "\x85",
        "​",
        "\U00011db0",
        "\U00010d40",
    ),
    *("'", "'s", "'re", "'ll", "'ve", "'S", "r", "l", "e", "<|endoftext|>", "<|", "|>"),
]
# Pre-tokenization regex: byte-level tokenizers encode each match independently.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.load_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("block_bytes", [5, 1 << 20])
def test_prefix_token_counts_match_reference_tokenizer(
    vocabulary, library_count, monkeypatch, block_bytes
):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(byte_pairs, "_MOST_REMEMBERED", 300)
    rng = random.Random(1)
    counter = byte_pairs.PrefixCounter(vocabulary)
    for _ in range(30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(40)
        ]
        for text, prefix_counts in zip(
            texts, counter.tables([text.encode() for text in texts]), strict=True
        ):
            assert prefix_counts.tolist() == [
                library_count(text[:end]) for end in range(len(text) + 1)
            ], repr(text)
    assert [prefix_counts.tolist() for prefix_counts in counter.tables([b"", b""])] == [
        [0],
        [0],
    ]


def test_document_token_counts_match_reference_tokenizer(spark, corpus, library_count):
    docs = [
        (row["doc_id"], row["text"] or "")
        for row in read_table_rows(corpus, "documents")
    ]
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in docs
    ]
    assert_rows_equal(
        jobs.count_tokens(spark, corpus),
        [(*row, row[2] > 1024) for row in expected_counts],
    )


def test_truncation_and_prefix_lookup_match_reference_tokenizer(
    spark, vocabulary, library_count
):
    docs = [
        (1, "international 😀 relations"),
        (2, None),
        (3, "one two three four five"),
        (0, "x"),
    ]
    actual_df = token_counts.prefix_token_counts(
        make_dataframe(spark, docs), vocabulary
    ).select(
        "doc_id",
        token_counts.truncate_to_tokens(F.col("doc_id")),
        token_counts.tokens_of_prefix(9),
    )
    expected = []
    for budget, text in ((budget, text or "") for budget, text in docs):
        prefixes_within_budget = [
            text[:end]
            for end in range(len(text) + 1)
            if library_count(text[:end]) <= budget
        ]
        expected.append((budget, prefixes_within_budget[-1], library_count(text[:9])))
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_prefix_counts_match_tiktoken(name):
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encode = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    rng = random.Random(3)
    counter = byte_pairs.PrefixCounter(token_counts.load_vocabulary(name))
    fragments = [*FRAGMENTS, "привет", "größer", "안녕하세요", "ありがとう", "مرحبا"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1000)]
    for text, prefix_counts in zip(
        texts, counter.tables([text.encode() for text in texts]), strict=True
    ):
        assert prefix_counts.tolist() == [
            len(encode(text[:end])) for end in range(len(text) + 1)
        ], repr(text)


def test_rejects_rank_file_with_missing_merges(tmp_path):
    (tmp_path / "gapped.tiktoken").write_bytes(b64encode(b"abc") + b" 256\n")
    with pytest.raises(ValueError, match="no merge gives"):
        token_counts.load_vocabulary("gapped.tiktoken", str(tmp_path))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_tokenizers(name):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.load_vocabulary(name)
