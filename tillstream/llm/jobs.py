"""Jobs that run each operator with its production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text), each as `NAME.parquet`. Every job returns one row per document. Rows marked
`held_out` are excluded from training, so they can be used to evaluate the models.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from tillstream.llm.corpus import doc_id, in_fold, read_table
from tillstream.llm.token_counts import (
    load_vocabulary,
    prefix_token_counts,
    token_count,
)

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def production_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    return quality.fit_quality_model(docs, _read_training_labels(spark, data_dir))


def production_mix(docs: DataFrame, with_text: bool) -> mixing.Mix:
    """Build a training mix 1.5 times the size of the corpus, with at most two epochs per source."""

    def assign_weights(source_names: list[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(source_names)))

    return mixing.mix_sources(
        docs, assign_weights, volume=1.5, max_epochs=2, with_text=with_text
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.quality_score(production_quality_model(spark, docs, data_dir))
    scored = docs.select(
        doc_id(), _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language, its probability, and the text's code length in bits."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = language.predict_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "bits",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return production_mix(
        read_table(spark, data_dir, "documents"), with_text=False
    ).usage()


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    vocabulary = load_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return prefix_token_counts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > TOKEN_LIMIT).alias("over_limit"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the one to keep in each group."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark matches, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(
        decontamination.find_overlap(docs, benchmark)
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using a maximum Hamming distance of 3."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The per-type counts and the checksum exclude obfuscated spans."""

    def format_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    pii_spans = docs.select(
        doc_id(), personal_data.personal_data_spans().alias("found")
    )
    return pii_spans.withColumn(
        "plain", F.expr("filter(found, span -> NOT span.disguised)")
    ).select(
        "doc_id",
        *map(count_spans, personal_data.PII_TYPES),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (F.size("found") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses the global threshold and `flagged` the per-language one."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    return toxicity.flag_toxic(
        docs, toxicity.fit_toxicity_model(docs, labels), labels
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )
