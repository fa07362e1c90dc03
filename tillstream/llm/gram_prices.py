"""Compute per-byte code lengths with joins, for context trees too large to fit in a single task.

Uses the same coding as `language`: PPM method C with exclusion. An n-gram is encoded as a 1 bit followed by its bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import skew_aware_join
from tillstream.sources.scratch import Snapshot

# Escape from the longest context to the shortest until the byte is found, then fall back to a uniform
# distribution over the non-excluded bytes if no context has it.
_CODE_LENGTH_SQL = """
    aggregate(
        levels,
        named_struct('chance', 1D, 'excluded', 0L, 'coded', false),
        (so_far, level) -> if(so_far.coded, so_far, named_struct(
            'chance', so_far.chance * coalesce(level.count, level.followers) / (level.total - so_far.excluded),
            'excluded', level.excluded,
            'coded', level.count IS NOT NULL)),
        last -> -log2(if(last.coded, last.chance, last.chance / (256 - last.excluded))))
"""


def explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Return one row per suffix (`ending`) of each `gram`, from its last byte to the full n-gram."""
    markers = F.array(
        *[F.lit(1 << 8 * length).cast("long") for length in range(1, order + 2)]
    )
    with_markers = ngrams.withColumn("marker", F.explode(markers)).filter(
        "gram >= marker"
    )
    return with_markers.withColumn(
        "ending", F.expr("gram & (marker - 1) | marker")
    ).drop("marker")


def _drop_first_byte() -> Column:
    marker_sql = "shiftleft(1L, length(bin(gram)) - 9)"
    return F.expr(f"gram & ({marker_sql} - 1) | {marker_sql}")


def context_totals(counts: DataFrame) -> DataFrame:
    """Aggregate the successor count (`followers`), `total` weight and `excluded` weight per `lang` and `context`.

    `excluded` is the weight of the context's successors in the next shorter context. The join has no hot
    keys, since an n-gram is the immediate suffix of at most 256 longer ones.
    """
    suffix_counts = counts.selectExpr(
        "lang", "gram AS shorter", "count AS shorter_count"
    )
    return (
        counts.withColumn("shorter", _drop_first_byte())
        .join(suffix_counts, ["lang", "shorter"], "left")
        .groupBy("lang", F.shiftright("gram", 8).alias("context"))
        .agg(
            F.count("*").alias("followers"),
            (F.sum("count") + F.count("*")).alias("total"),
            F.sum(F.coalesce("shorter_count", F.lit(1))).alias("excluded"),
        )
    )


def compute_code_lengths(
    ngrams: DataFrame, counts: Snapshot, contexts: Snapshot, order: int
) -> DataFrame:
    """Return the code length (`bits`) of each n-gram's last byte in every language, ordered by language name.

    `ngrams` must be distinct. Short contexts are hot keys shared by most n-grams, so the joins are skew-aware.
    """
    suffixes = explode_suffixes(ngrams.select("gram"), order).withColumn(
        "context", F.shiftright("ending", 8)
    )
    with_totals = skew_aware_join(suffixes, contexts, ["context"]).withColumnsRenamed(
        {"gram": "whole", "ending": "gram"}
    )
    level = F.struct("context", "count", "followers", "total", "excluded")
    return (
        skew_aware_join(with_totals, counts, ["lang", "gram"], "left")
        .groupBy("whole", "lang")
        .agg(F.sort_array(F.collect_list(level), asc=False).alias("levels"))
        .select(
            "whole",
            F.struct("lang", F.expr(_CODE_LENGTH_SQL).alias("bits")).alias("price"),
        )
        .groupBy(F.col("whole").alias("gram"))
        .agg(F.sort_array(F.collect_list("price"))["bits"].alias("bits"))
    )
