"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives Spark
accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.filesystem import StoragePath, ManagedFolder

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique scratch path, deleted when the active `scratch_scope` exits, or otherwise on application exit."""
    shared_dir = _shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = ManagedFolder(
                StoragePath(spark, shared_dir), "tillstream"
            )
            _run_folders[run_key].remove_at_exit()
    scratch_dir = ManagedFolder(_run_folders[run_key], label)
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block.

    To keep a result, write it before the block exits to a directory allocated outside the scope.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


class Snapshot:
    """A DataFrame materialized to scratch storage, with aggregate metrics observed in the same pass.

    When used as a context manager, it deletes the data on exit.

    Attributes:
        rows: a DataFrame that reads the materialized table.
        count: the row count.
        figures: the observed metrics, keyed by each aggregate's keyword argument name.
    """

    def __init__(self, rows: DataFrame, label: str, **aggregates: Column):
        self._folder = new_scratch_folder(rows.sparkSession, label)
        observation = Observation()
        metric_exprs = [column.alias(name) for name, column in aggregates.items()]
        self.rows = _write(
            rows.observe(observation, F.count("*").alias("count"), *metric_exprs),
            self._folder,
        )
        self.figures = observation.get
        self.count: int = self.figures["count"]

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Evaluate `rows` once into a scratch table and return a DataFrame that reads it."""
    return _write(rows, new_scratch_folder(rows.sparkSession, label))


def _write(rows: DataFrame, path: StoragePath) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
