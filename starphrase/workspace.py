"""The shared folder for intermediate results, named by ``spark.checkpoint.dir``.

Everything that a job sets aside for later goes here and never to an executor's own disk, so losing an
executor costs only the tasks that it was running.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starphrase.settings import (
    SHUFFLE_CLEANUP_ENABLED,
    scoped_settings,
    filter_unset_settings,
)
from starphrase.sources.filesystem import ManagedFolder, escape_glob, remove_checkpoint

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR, None) or active_checkpoint_dir
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starphrase-")
    if active_checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root for the outputs of one job run."""
    return f"{shared_root(spark)}/starphrase/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    shared_root(rows.sparkSession)
    with _enable_shuffle_cleanup(rows.sparkSession):
        checkpointed = rows.checkpoint()
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(remove_checkpoint, checkpointed)
    return checkpointed


def materialize_with_totals(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregates over all its rows in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed), observation.get


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back.

    Prefer this to a checkpoint for large results, because Parquet is compressed and columnar.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Store a large intermediate result in a new directory. Unlike a checkpoint, it has accurate size statistics."""
    path = new_folder(rows.sparkSession, label)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(ManagedFolder(rows.sparkSession, path).remove)
    return store(rows, f"{path}/rows")


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete everything that ``materialize`` and ``keep`` wrote inside the ``with`` block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


class Scratch(AbstractContextManager):
    """Context manager that stores temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._path = new_folder(spark, label)
        self._folder = ManagedFolder(spark, self._path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to scratch storage and read it back. The result is valid until the context exits."""
        return store(rows, f"{self._path}/{uuid.uuid4().hex}")

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete shuffle files immediately, as they are never read again once a result is saved."""
    return scoped_settings(
        spark, filter_unset_settings(spark, {SHUFFLE_CLEANUP_ENABLED: True})
    )
