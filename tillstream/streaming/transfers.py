"""Match the debit and credit legs of internal transfers in a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import HOUR, MICROS_PER_SECOND, floor_div
from tillstream.operators.joins import lookup_join
from tillstream.operators.transfers import TRANSFER_KEY_COLUMNS, transfer_legs
from tillstream.schemas import DEBIT, MONEY
from tillstream.sources.keyed_table import KeyedTable, Partitioning
from tillstream.sources.scratch import Snapshot
from tillstream.sources.warehouse import Target
from tillstream.streaming.feed import Feed, RunningJob

TOLERANCE_SECONDS = 600

_CONFIRMATIONS_SCHEMA = (
    "debit_offset bigint, sent_at timestamp, payer_id bigint, payee_id bigint, "
    f"amount {MONEY}, credit_offset bigint"
)


def confirm_debits(
    legs_df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return each debit with the minimum offset of any credit with the same transfer key within the tolerance.

    To avoid a range join of debits to credits, time is split into buckets as wide as a debit's tolerance
    range, so each range spans a suffix of one bucket and a prefix of the next. Two running minima over
    those buckets then resolve all debits at once (the van Herk/Gil-Werman sliding minimum algorithm).
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    bucket_width = 2 * tolerance_micros + 1
    is_debit = F.col("type") == DEBIT
    position_micros = F.unix_micros("timestamp") - F.when(
        is_debit, tolerance_micros
    ).otherwise(0)
    min_offsets_df = legs_df.groupBy(*TRANSFER_KEY_COLUMNS, "timestamp", "type").agg(
        F.min("msg_offset").alias("offset")
    )
    # A credit can match ranges that start in its own bucket (0) or in the previous bucket (1).
    exploded_df = min_offsets_df.withColumn(
        "ahead", F.explode(F.when(is_debit, F.lit([0])).otherwise(F.lit([0, 1])))
    )
    window = Window.partitionBy(
        *TRANSFER_KEY_COLUMNS, floor_div(position_micros, bucket_width) - F.col("ahead")
    )
    position_in_bucket = F.pmod(position_micros, F.lit(bucket_width))

    def min_credit_offset(buckets_ahead: int) -> Column:
        return F.min(
            F.when(~is_debit & (F.col("ahead") == buckets_ahead), F.col("offset"))
        )

    suffix_min = min_credit_offset(0).over(window.orderBy(position_in_bucket.desc()))
    prefix_min = min_credit_offset(1).over(
        window.orderBy(position_in_bucket).rangeBetween(Window.unboundedPreceding, -1)
    )
    matches_df = exploded_df.withColumn(
        "credit_offset", F.least(suffix_min, prefix_min)
    ).filter(is_debit)
    join_keys = [*TRANSFER_KEY_COLUMNS, "timestamp"]
    return lookup_join(
        legs_df.filter(is_debit),
        matches_df.select(*join_keys, "credit_offset"),
        join_keys,
    ).select(
        F.col("msg_offset").alias("debit_offset"),
        F.col("timestamp").alias("sent_at"),
        *TRANSFER_KEY_COLUMNS,
        "credit_offset",
    )


def start_transfer_confirmation(
    feed: Feed, tolerance_seconds: int = TOLERANCE_SECONDS
) -> RunningJob:
    """Upsert one row per debit with the credit that confirms it, regardless of arrival order.

    All legs are stored in a table partitioned by hour. Each batch reads only the partitions around its
    messages' tolerance ranges, and recomputes only the debits in affected hours that share its transfer keys.
    """
    warehouse = feed.warehouse
    legs_table = "transfer_legs"
    by_hour = Partitioning.by_hour("timestamp")
    legs_df = transfer_legs(feed.transactions()).select(
        "msg_offset", "timestamp", "type", *TRANSFER_KEY_COLUMNS
    )
    by_sent_hour = Partitioning.by_hour("sent_at")
    table = KeyedTable(
        warehouse,
        "transfer_confirmations",
        _CONFIRMATIONS_SCHEMA,
        ["debit_offset"],
        by_sent_hour,
    )
    feed.claim(legs_table)
    sent_seconds = F.unix_seconds("timestamp")
    tolerance_hours = -(-tolerance_seconds // HOUR)
    hour_range = F.sequence(
        floor_div(sent_seconds - tolerance_seconds, HOUR),
        floor_div(sent_seconds + tolerance_seconds, HOUR),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Snapshot(
            batch_df,
            "legs",
            affected=F.array_distinct(F.flatten(F.collect_set(hour_range))),
        ) as snapshot:
            if not snapshot.count:
                return
            new_legs_df = snapshot.rows.withColumn(by_hour.column, by_hour.value)
            warehouse.append(
                legs_table,
                new_legs_df.repartitionByRange(by_hour.column, "msg_offset"),
                by_hour.column,
            )
            affected_hours = list(snapshot.figures["affected"])
            hours_to_read = {
                hour + delta
                for hour in affected_hours
                for delta in range(-tolerance_hours, tolerance_hours + 1)
            }
            stored_legs_df = warehouse.partitions(
                legs_table, by_hour.column, hours_to_read, legs_df.schema
            )
            # Deduplicate, because a replayed batch appends its legs again.
            candidates_df = lookup_join(
                stored_legs_df,
                snapshot.rows.select(*TRANSFER_KEY_COLUMNS).distinct(),
                TRANSFER_KEY_COLUMNS,
                "left_semi",
            ).distinct()
            table.upsert(
                confirm_debits(candidates_df, tolerance_seconds).filter(
                    by_sent_hour.value.isin(affected_hours)
                )
            )

    return RunningJob(
        [feed.for_each_batch(table.name, legs_df, process_batch)], table.read
    )


def stream_transfer_confirmation(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report whether each streamed internal debit has a matching credit within ten minutes."""
    return start_transfer_confirmation(Feed.retained(spark, data_dir, target)).result()
