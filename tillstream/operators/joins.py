"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import filter_not_null
from tillstream.sources.scratch import Snapshot

HOT_KEY_MIN_ROWS = 20_000
# Maximum row count for broadcasting a narrow DataFrame whose count is known.
BROADCAST_ROWS_SETTING = "spark.tillstream.broadcastRows"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key.

    No broadcast hint is applied: Spark broadcasts the table if its measured size is below the
    session threshold. Otherwise, adaptive query execution (AQE) splits skewed partitions across
    tasks. AQE only does this when both sides are shuffled solely for the join, which is not the case
    for a plain equi-join if the lookup table or the next step is grouped by the same keys. A
    null-safe join is partitioned differently from any grouping, so the split is always possible.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Null keys match only with `match_nulls`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        lookup_df = filter_not_null(lookup_df, *keys)
        if how in ("inner", "left_semi"):
            rows = filter_not_null(rows, *keys)
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


class HotKeys:
    """The set of keys with at least `min_rows` rows. Null is treated as a regular key.

    Attributes:
        count: the number of hot keys, at most one per `min_rows` input rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
    ):
        hot_keys = Snapshot(
            rows.groupBy(*keys)
            .count()
            .filter(F.col("count") >= min_rows)
            .drop("count"),
            "crowded",
        )
        self.count = hot_keys.count
        self._keys = keys
        self._table = broadcast_if_small(hot_keys.rows, hot_keys.count)

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows,
            self._table.withColumn("crowded", F.lit(True)),
            self._keys,
            how,
            match_nulls=True,
        )

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add a boolean `crowded` column that flags rows with a hot key."""
        if not self.count:
            return rows.withColumn("crowded", F.lit(False))
        return self._match(rows, "left").withColumn("crowded", F.isnotnull("crowded"))

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Run a `lookup_join` against a narrow table, avoiding a shuffle of the hot-key rows.

        The lookup rows for the hot keys are counted and broadcast if they are within the row limit.
        """
        if not self.count:
            return lookup_join(rows, lookup_df, self._keys, how, match_nulls)
        hot_lookup = Snapshot(self._match(lookup_df, "left_semi"), "crowded")
        hot_lookup_df = broadcast_if_small(hot_lookup.rows, hot_lookup.count)
        hot_joined = lookup_join(
            self._match(rows, "left_semi"), hot_lookup_df, self._keys, how, match_nulls
        )
        non_hot_joined = lookup_join(
            self._match(rows, "left_anti"), lookup_df, self._keys, how, match_nulls
        )
        return hot_joined.unionByName(non_hot_joined)


def skew_aware_join(
    rows: DataFrame,
    lookup: Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    weight: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table with few rows per key, without sending a whole hot key to one task.

    A small table is broadcast. For a larger one, hot keys are detected and joined separately.
    For a wide table, pass its size as the equivalent number of narrow rows in `weight`.
    """
    if (weight or lookup.count) <= _broadcast_row_limit(rows):
        return lookup_join(rows, F.broadcast(lookup.rows), keys, how, match_nulls)
    return HotKeys(rows, keys).join(rows, lookup.rows, how, match_nulls)


def _broadcast_row_limit(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few numeric columns if `row_count` is within the limit.

    Intended for a small subset of a large table, which Spark would estimate at the full table's size.
    """
    return (
        F.broadcast(narrow_df)
        if row_count <= _broadcast_row_limit(narrow_df)
        else narrow_df
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Filter a large table with a broadcast semi-join on `keys_df` before it is shuffled for a join.

    Return `rows` unchanged if `key_count` exceeds the broadcast row limit.
    """
    if key_count > _broadcast_row_limit(rows):
        return rows
    return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
