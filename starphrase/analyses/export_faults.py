"""Pre-ingestion data quality checks for raw exports.

Ingestion pads or truncates ragged records and converts invalid values to null. These checks run on the same
records before that step, after header validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.fields import compatible_type_mask, narrowest_type
from starphrase.functions.ratings import is_valid_rating, parse_rating
from starphrase.sources.exports import EXPORT_COLUMNS, RawExports, export_field


def find_ragged_records(exports: RawExports) -> DataFrame:
    """Return the raw records that have too few or too many fields, with their file paths."""
    records = exports.accepted_records("file_path").select(
        "file_path", "record", F.size("fields").alias("n_fields")
    )
    return records.filter(F.col("n_fields") != len(EXPORT_COLUMNS))


def validate_export_files(exports: RawExports) -> DataFrame:
    """Return each file's ``status`` and, for loadable files, record counts by error type."""
    conditions = {
        "n_records": F.lit(True),
        "n_ragged": F.size("fields") != len(EXPORT_COLUMNS),
        "n_no_text": export_field("content").isNull(),
        "n_bad_score": ~is_valid_rating(parse_rating(export_field("score"))),
    }
    file_metrics = (
        exports.accepted_records()
        .groupBy("source_uri")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    status = (
        F.when(F.col("n_records").isNull(), "no_records")
        .when(F.col("n_ragged") > 0, "ragged")
        .otherwise("ok")
    )
    return exports.files.join(file_metrics, "source_uri", "left").select(
        "file_path",
        F.coalesce("reason", status).alias("status"),
        *[
            F.when(F.col("reason").isNull(), F.coalesce(name, F.lit(0))).alias(name)
            for name in conditions
        ],
    )


def infer_column_types(exports: RawExports) -> DataFrame:
    """Infer each column's narrowest type per loadable file and across all files (null ``file_path``)."""
    # Add a placeholder row per file so that header-only files still appear in the result.
    loadable_files = exports.files.filter(F.col("reason").isNull()).select("file_path")
    records = (
        exports.accepted_records("file_path")
        .select("file_path", "fields")
        .unionByName(loadable_files, allowMissingColumns=True)
    )
    cells = [
        F.struct(F.lit(name).alias("column_name"), export_field(name).alias("value"))
        for name in EXPORT_COLUMNS
    ]
    per_file = (
        records.select("file_path", F.inline(F.array(*cells)))
        .groupBy("file_path", "column_name")
        .agg(
            F.bit_and(compatible_type_mask(F.col("value"))).alias("fits"),
            F.count("value").alias("n_values"),
        )
    )
    grouped = per_file.groupingSets(
        [["file_path", "column_name"], ["column_name"]], "file_path", "column_name"
    )
    return grouped.agg(
        narrowest_type(F.bit_and("fits")).alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
    )
