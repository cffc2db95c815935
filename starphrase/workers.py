"""Helpers for running this library's Python code on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starphrase.sources import filesystem
from starphrase.workspace import new_folder

Batches = Iterable[pa.RecordBatch]

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library so it need not be installed on the executors."""

    def process_batches(batches: Batches) -> Batches:
        # Spark reuses Python workers across tasks, and Arrow's default allocator would retain their peak memory.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("starphrase", resources.files("starphrase"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_folder(spark, 'library')}/starphrase-workers.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile("{}://{}{}".format(*filesystem.qualify(spark, path)))
    _shipped_app_ids.add(sc.applicationId)
