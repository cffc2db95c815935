"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.sources import filesystem
from starphrase.sources.exports import load_exports
from starphrase.sources.tables import REVIEW_FIELDS, replace_table
from starphrase.streaming.job import StreamJob

SCHEMA = f"file_path string, {REVIEW_FIELDS}"


class ExportIngestion(StreamJob):
    """Appends the records of each export under ``landing_dir`` to a Parquet dataset, exactly once.

    The dataset is partitioned by micro-batch, so a replayed batch overwrites its own output.
    Files with an unexpected header, with or without records, are listed in ``rejected_path`` and do not fail the query.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, landing_dir: str):
        super().__init__(spark, folder)
        self.dataset_path = f"{folder}/reviews"
        self.rejected_path = f"{folder}/rejected_files"
        self._inbox = landing_dir

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.dataset_path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.dataset_path).drop("batch")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the source's maxFilesPerTrigger bounds the number of paths.
        if paths := [row.path for row in batch_df.collect()]:
            load_result = load_exports(self.spark, self._inbox, only=paths)
            replace_table(
                load_result.rejected, f"{self.rejected_path}/batch={batch_id}"
            )
            replace_table(load_result.records, f"{self.dataset_path}/batch={batch_id}")
