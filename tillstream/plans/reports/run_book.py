"""End-to-end pipeline from delivered files to reports."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import messages
from tillstream.plans.loading.dimensions import load_dimension_files
from tillstream.plans.loading.publishing import read_history
from tillstream.plans.reports.batch import report_row_counts
from tillstream.plans.reports.definitions import BY_AGE_GENDER
from tillstream.sources.filesystem import StoragePath
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.sources.warehouse import Target, open_target
from tillstream.streaming.feed import Feed
from tillstream.streaming.reports import start_all_reports


def _publish_once(
    history_df: DataFrame, source_path: str, topic: Topic, warehouse: Warehouse
) -> None:
    """Publish the history unless the warehouse has already marked `source_path` as published.

    Publishing to a folder topic is atomic, so after a failure its end offset shows whether the write committed.
    """
    marker_dir = (
        warehouse.progress("published")
        / hashlib.sha256(f"{topic.name} {source_path}".encode()).hexdigest()
    )
    offset_markers = (
        [f"began_at_{topic.next_offset()}"] if isinstance(topic, FolderTopic) else []
    )
    if marker_dir.entries() in ([], offset_markers):
        for name in offset_markers:
            (marker_dir / name).touch()
        topic.publish(messages.encode(history_df))
        (marker_dir / "finished").touch()


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    source: str | None = None,
    history_files: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Load the dimension files, publish the history, and stream it into the four reports.

    Each report's row count is written to the `report_row_counts` table. The job fails if messages were
    published but a report that covers every message is empty. It is safe to rerun: each step resumes
    where it stopped, and a history is published only once per target.
    """
    warehouse = open_target(spark, target)
    load_dimension_files(spark, data_dir, warehouse, source)

    history_df = read_history(spark, data_dir, history_files)
    topic = topic or FolderTopic.from_settings(spark, warehouse.root)
    _publish_once(
        history_df,
        StoragePath(spark, history_files or data_dir).absolute(),
        topic,
        warehouse,
    )
    reports_df = start_all_reports(
        Feed(topic, warehouse, drain=True), dimensions=warehouse
    ).result()

    row_counts = dict(
        warehouse.replace(
            "report_row_counts", report_row_counts(spark, warehouse)
        ).collect()
    )
    empty_reports = [
        name
        for name, count in row_counts.items()
        if not count and name != BY_AGE_GENDER.name
    ]
    if empty_reports and not history_df.isEmpty():
        raise RuntimeError(f"no rows were delivered to {empty_reports}")
    return reports_df
