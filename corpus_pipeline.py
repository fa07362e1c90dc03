"""From raw documents to a training mix: filter by quality, de-duplicate, decontaminate and mix.

Each stage consumes the previous stage's output. The first four only filter rows and preserve the input
schema, including any extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import decontamination, exact_dedup, jobs, mixing, quality, simhash
from tillstream.llm.corpus import read_table
from tillstream.session import build_session
from tillstream.sources.filesystem import StoragePath, ManagedFolder
from tillstream.sources.scratch import new_scratch_folder, scratch_scope

_FINISHED = "_FINISHED"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or rejected by a classifier trained on `labels`. Duplicates get the same result."""
    return quality.filter_by_quality(
        docs, jobs.production_quality_model(spark, docs, sf_dir), jobs.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest ID (nulls last)."""
    return exact_dedup.remove_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per connected component of similar SimHash fingerprints: the lowest ID (nulls last)."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item, or contain a shorter item in full."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training blocks keyed by `shard` and `slot`, with their `source`, `doc_ids` and `text`."""
    return jobs.production_mix(docs, with_text=True).texts()


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def _resolve_stage_location(
    spark: SparkSession, work_dir: str, name: str, source: str
) -> StoragePath:
    """Return the stage's completed output directory for input `source`, or a new attempt directory if none exists."""
    input_path_hash = sha256(
        StoragePath(spark, source).absolute().encode()
    ).hexdigest()[:12]
    attempts = StoragePath(spark, work_dir) / name / input_path_hash
    finished = (
        attempts / entry
        for entry in attempts.entries()
        if (attempts / entry / _FINISHED).exists()
    )
    return next(finished, ManagedFolder(attempts, "attempt"))


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next to read.

    A stage's intermediate tables are deleted when it ends. Without `work_dir`, so is the previous stage's output.
    With `work_dir`, all outputs are retained and a rerun resumes after the last completed stage. Changes to the
    tables in `sf_dir` are not detected, so use a new `work_dir` when they change.
    """
    source = f"{sf_dir}/documents.parquet"
    previous_dir = None
    for name, stage in STAGES:
        output_dir = (
            _resolve_stage_location(spark, work_dir, name, source)
            if work_dir
            else new_scratch_folder(spark, name)
        )
        if not (output_dir / _FINISHED).exists():
            with scratch_scope():
                stage(spark, spark.read.parquet(source), sf_dir).write.parquet(
                    str(output_dir)
                )
            (output_dir / _FINISHED).touch()
        if previous_dir and not work_dir:
            previous_dir.remove()
        source, previous_dir = str(output_dir), output_dir
    return spark.read.parquet(source)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the mix: one Parquet file per shard",
    )
    parser.add_argument(
        "--work-dir",
        help="folder that keeps each stage's result; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    mixing.write_shards(run(build_session(), args.data_dir, args.work_dir), args.output)


if __name__ == "__main__":
    main()
