"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, collect_rows
from tillstream.sql_definitions import SqlDefinitions

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key",
    "row",
    "entry",
    "size",
    "score",
    "kept",
    "content",
    "digest",
    "fingerprint",
    "label",
    "count",
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "nu", "pe", "ri", "so", "tá"], k=4))
        for _ in range(num_words)
    )


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name in SCHEMAS:
        table = to_arrow_table(table_name, tables.get(table_name, []))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat(f"my {column}", len(table)))
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    passage = random_text(99, 14)
    documents = [
        *[
            (doc_id, random_text(doc_id, 40), "aa", f"s{doc_id % 3}")
            for doc_id in range(20, 50)
        ],
        *[(doc_id, "$$$ !!! " * doc_id, "bb", "s0") for doc_id in range(50, 60)],
        (1, None, None, None),
        (2, "", "aa", "empty"),
        (3, " \t\r\n\x0b\x0c", "aa", "empty"),
        *[(4, random_text(4, 30), "aa", "s1")] * 3,
        (4, random_text(5, 30), "aa", "s1"),
        (None, random_text(4, 30), "aa", None),
        (None, random_text(6, 30), None, "É"),
        (None, None, None, None),
        (5, random_text(20, 40).replace(" ", "  "), "aa", "s2"),
        (6, random_text(21, 40).upper(), "aa", "Z"),
        (7, f"{random_text(7, 150_000)} {passage}", "aa", "s0"),
        (8, "a" * 200_000, "aa", "s0"),
        (-9, f"😀\x00 {passage.replace(' ', ', ')} 12 <|endoftext|>", "aa", "s0"),
        (2**62, "12 345", "bb", "s2"),
    ]
    labels = [
        *[(doc_id, 1, 0) for doc_id in range(20, 50)],
        *[(doc_id, 0, 1) for doc_id in range(50, 60)],
        *[
            (20, 1, 0),
            (21, 0, 1),
            (22, None, None),
            (None, 1, 1),
            (1, 0, 0),
            (4, 1, 0),
            (999, 7, 7),
        ],
    ]
    benchmark = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, random_text(6, 10)),
        (1, None),
        (2, ""),
        (3, "345"),
        (4, "?!"),
    ]
    return {"documents": documents, "labels": labels, "benchmark": benchmark}


def assert_matches_reference(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(
            SqlDefinitions().statement(query_name)
        ).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
