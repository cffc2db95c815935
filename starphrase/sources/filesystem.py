"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starphrase.settings import scoped_settings, filter_unset_settings

SUCCESS_MARKER = "_SUCCESS"
# Entries left by an incomplete write: part files, partition folders and staging folders.
OUTPUT_ENTRY_PATTERN = r"part-.*|\w+=.*|_temporary|__magic.*|\.spark-staging-.*"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to a few tasks per core instead of one task per path."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism
    }
    return scoped_settings(spark, filter_unset_settings(spark, conf))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path of a path's fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create a folder if the path does not exist, and return whether it was created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the success marker's modification time in epoch milliseconds, or ``None`` if there is no marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Add a success marker to a newly written folder, in case Spark's own marker is disabled on the cluster."""
    if not is_write_complete(spark, folder):
        write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Check that overwriting a path would delete only previous Spark output, whether complete or partial.

    Raises:
        FileExistsError: if the path contains anything else, e.g. because the output folder was mistyped.
    """
    if is_write_complete(spark, path):
        return
    unexpected = [
        name
        for name in list_child_names(spark, path)
        if not re.fullmatch(OUTPUT_ENTRY_PATTERN, name)
    ]
    if unexpected:
        raise FileExistsError(
            f"Refusing to replace {path}: {unexpected[0]} is not part of an earlier output"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove_checkpoint(saved: DataFrame) -> None:
    """Delete the checkpoint files of a DataFrame returned by ``checkpoint`` in this run."""
    fs, hadoop_path = _get_fs_and_path(
        saved.sparkSession, saved._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    fs.delete(hadoop_path, True)


class ManagedFolder:
    """A folder created by this run. The library deletes only these folders and its own checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._location = _get_fs_and_path(spark, path)
        self._was_created = make_folder(spark, path)

    def remove(self) -> None:
        """Delete the folder only if this instance created it."""
        if self._was_created:
            self._system.delete(self._location, True)
