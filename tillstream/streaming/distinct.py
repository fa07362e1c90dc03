"""Running totals over transactions deduplicated by trans_id.

The message with the lowest offset is kept, regardless of arrival order. Duplicates can arrive at any
time, so ids never expire. They are held in Spark's keyed state, and a batch accesses only its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sketches import distinct_estimate, distinct_sketch
from tillstream.functions.text import blank_to_null
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import prefilter_by_keys
from tillstream.schemas import MONEY_TOTAL
from tillstream.sources.bank import BankDataset
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Target
from tillstream.streaming.feed import Feed, RunningJob, Sink
from tillstream.streaming.memory import AppendOnlyBatchStore

_PERIOD_COLUMNS = ("transaction_year", "transaction_month")
_TREND_SCHEMA = (
    "transaction_year int, transaction_month int, transaction_count bigint, "
    f"transaction_amount {MONEY_TOTAL}, repeats_dropped bigint, amount_count bigint"
)
_TOTALS_SCHEMA = f"operation string, history_count bigint, new_count bigint, total {MONEY_TOTAL}, amount_count bigint"


def _start_deduplicated_changelog(
    feed: Feed,
    table_name: str,
    columns: Sequence[str],
    sink: Sink,
    excluded_ids: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that sends each batch's changelog of deduplicated messages to `sink`.

    Each row has the message's `columns`, a `sign`, and a `messages` count for its id. The sign is 1 for
    an insert, -1 for a retraction, and 0 if only duplicates arrived. Inserted values are logged, and the
    log is read only when a late message has a lower offset and different values.
    """
    df = filter_not_null(feed.transactions(), "trans_id").select(
        "trans_id", "msg_offset", F.struct(*columns).alias("values")
    )
    insert_log = AppendOnlyBatchStore(
        feed, f"{table_name}_winners", df.schema, "trans_id"
    )
    candidates_df = df if excluded_ids is None else union_by_name([df, excluded_ids])
    state_df = candidates_df.groupBy("trans_id").agg(
        F.count("*").alias("total"),
        F.min(F.struct("msg_offset", "values")).alias("winner"),
        (F.min("values") != F.max("values")).alias("varies"),
    )
    # The state holds only post-batch values, so union in the batch's own rows to identify what changed.
    # An excluded id has a null offset, which sorts first, so no message can ever supersede it.
    updates_df = union_by_name(
        [
            filter_not_null(state_df.select("*", "winner.*"), "msg_offset").drop(
                "winner"
            ),
            df.selectExpr("trans_id", "msg_offset AS seen"),
        ]
    )
    state_aggregates = [
        F.max(name).alias(name) for name in ("msg_offset", "values", "total", "varies")
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_id_df = (
            batch_df.groupBy("trans_id")
            .agg(
                *state_aggregates,
                F.count("seen").alias("arrived"),
                F.min("seen").alias("least"),
            )
            .withColumn(
                "replaces", F.expr("arrived < total AND least = msg_offset AND varies")
            )
            .withColumn("starts", F.expr("arrived = total OR replaces"))
        )
        replaced = F.when(F.col("replaces"), F.col("trans_id"))
        with Snapshot(
            per_id_df,
            "ids",
            replaced=F.count(replaced),
            low=F.min(replaced),
            high=F.max(replaced),
        ) as ids:
            insert_log.add(ids.rows.filter("starts").select(*df.columns), batch_id)
            changes = ids.rows.selectExpr(
                "values.*",
                "int(starts) AS sign",
                "if(starts, total, arrived) AS messages",
            )
            if ids.figures["replaced"]:
                replaced_df = ids.rows.filter("replaces").selectExpr(
                    "trans_id", "arrived - total AS messages"
                )
                in_range_df = insert_log.before(batch_id).filter(
                    F.col("trans_id").between(ids.figures["low"], ids.figures["high"])
                )
                prior_df = (
                    prefilter_by_keys(
                        in_range_df,
                        replaced_df.select("trans_id"),
                        ids.figures["replaced"],
                    )
                    .groupBy("trans_id")
                    .agg(F.min_by("values", "msg_offset").alias("values"))
                )
                changes = changes.union(
                    prior_df.join(replaced_df, "trans_id").selectExpr(
                        "values.*", "-1", "messages"
                    )
                )
            sink(changes, batch_id)

    return feed.for_each_update(table_name, updates_df, process_batch)


def _clear_retracted_groups(df: DataFrame, count_sql: str, sum_col: str) -> DataFrame:
    """Drop fully retracted groups, and set `sum_col` to null rather than zero when no amounts remain."""
    return df.filter(f"{count_sql} > 0").withColumn(
        sum_col, F.when(F.col("amount_count") > 0, F.col(sum_col))
    )


def start_distinct_trend(feed: Feed) -> RunningJob:
    """Maintain a trend by year and month, counting only the lowest-offset message for each trans_id.

    Duplicates increment `repeats_dropped` in that message's group, even if their date differs.
    """
    trend = KeyedTable(
        feed.warehouse,
        "distinct_trend",
        _TREND_SCHEMA,
        _PERIOD_COLUMNS,
        Partitioning.single(),
    )

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        increments = changes.selectExpr(
            *_PERIOD_COLUMNS,
            "sign AS transaction_count",
            "sign * amount AS transaction_amount",
            "messages - sign AS repeats_dropped",
            "nvl2(amount, sign, 0) AS amount_count",
        )
        trend.add_once(
            increments,
            batch_id,
            lambda df: _clear_retracted_groups(
                df, "transaction_count", "transaction_amount"
            ),
        )

    query = _start_deduplicated_changelog(
        feed, trend.name, [*_PERIOD_COLUMNS, "amount"], apply_changes
    )
    return RunningJob([query], lambda: trend.read().drop("amount_count"))


def start_catch_up(feed: Feed, history_df: DataFrame) -> RunningJob:
    """Backfill totals by operation from `history_df` once, then add streamed transactions that are not in it.

    Historical ids are loaded into the state in the first batch. Later batches do not read the history.
    """
    warehouse = feed.warehouse
    ids_table = "caught_up_history_ids"
    totals = KeyedTable(
        warehouse,
        "caught_up_totals",
        _TOTALS_SCHEMA,
        ["operation"],
        Partitioning.single(),
    )
    feed.claim(totals.name)
    if not totals.exists():
        warehouse.replace(
            ids_table, filter_not_null(history_df, "trans_id").select("trans_id")
        )
        backfill_df = history_df.groupBy(
            blank_to_null("operation").alias("operation")
        ).agg(
            F.count("*").alias("history_count"),
            F.sum("amount").alias("total"),
            F.count("amount").alias("amount_count"),
        )
        totals.create(backfill_df.withColumn("new_count", F.lit(0)), count=1)

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        increments = changes.filter("sign != 0").selectExpr(
            *("operation", "0 AS history_count", "sign AS new_count"),
            *("sign * amount AS total", "nvl2(amount, sign, 0) AS amount_count"),
        )
        totals.add_once(
            increments,
            batch_id,
            lambda df: _clear_retracted_groups(
                df, "history_count + new_count", "total"
            ),
        )

    query = _start_deduplicated_changelog(
        feed,
        totals.name,
        ["operation", "amount"],
        apply_changes,
        warehouse.stream(ids_table),
    )
    return RunningJob([query], lambda: totals.read().drop("amount_count"))


def start_approx_distinct(feed: Feed) -> RunningJob:
    """Estimate distinct transactions and accounts by year, using two small sketches per year."""
    estimates_df = (
        feed.transactions()
        .groupBy("transaction_year")
        .agg(
            F.count("*").alias("message_count"),
            distinct_estimate(distinct_sketch("trans_id")).alias(
                "distinct_transactions"
            ),
            distinct_estimate(distinct_sketch("account_id")).alias("distinct_accounts"),
        )
    )
    log = feed.open_log("yearly_distinct", ["transaction_year"], estimates_df.schema)
    return RunningJob(
        [feed.for_each_update(log.name, estimates_df, log.append, few_groups=True)],
        log.current,
    )


def stream_distinct_trend(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Return the monthly trend of deduplicated transactions."""
    return start_distinct_trend(Feed.retained(spark, data_dir, target)).result()


def stream_catch_up_after_backfill(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Backfill operation totals from the history and update them from the stream without double counting."""
    return start_catch_up(
        Feed.retained(spark, data_dir, target), BankDataset(spark, data_dir).history
    ).result()


def stream_approx_distinct(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Return approximate distinct transaction and account counts by year, without storing ids in state."""
    return start_approx_distinct(Feed.retained(spark, data_dir, target)).result()
