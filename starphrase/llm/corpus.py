"""Document conventions and helpers for document DataFrames.

Every operator reads its input through ``get_document_texts`` or ``deduplicate_by_key``, so these rules always apply:

- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the row with the greatest text.
- Null text is treated as an empty string, and texts are processed in full regardless of length.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.operators.distribution import repartition_small_scan
from starphrase.operators.joins import materialize_with_size


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to parallelize text processing across all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), by=["doc_id"]
    )


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str | Column) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, ordered by ``order_by``.

    Only the key column and rows with duplicate keys are shuffled, unless there are too many such keys to broadcast.
    """
    df = df.filter(F.col(key).isNotNull())
    n_rows, n_keys = df.agg(F.count("*"), F.count_distinct(key)).first()
    if n_rows == n_keys:
        return df
    columns = list(map(_quoted_column, df.columns))

    def select_max_per_key(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy(key)
            .agg(F.max_by(F.struct(*columns), F.struct(*order_by)).alias("kept"))
            .select("kept.*")
        )

    duplicate_keys = materialize_with_size(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if not duplicate_keys.is_small:
        return select_max_per_key(df)
    unique_rows, duplicate_rows = (
        df.join(duplicate_keys.join_side(), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.select(*columns).union(select_max_per_key(duplicate_rows))


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and non-null ``text``."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns. Ties on ``text`` are broken by the remaining columns."""
    return deduplicate_by_key(
        docs,
        "doc_id",
        "text",
        F.struct(*map(_quoted_column, docs.columns)).cast("string"),
    )


def with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Inner join ``docs`` with ``texts``, replacing ``text`` and recomputing ``n_chars`` if present."""
    text = F.when(F.col("was_null"), None).otherwise(F.col("text"))
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    passthrough = F.struct(
        *[_quoted_column(name) for name in docs.columns if name not in updates]
    ).alias("others")
    metadata = docs.select("doc_id", passthrough, F.isnull("text").alias("was_null"))
    joined = join_on_doc_id(texts.select("doc_id", "text"), metadata)
    return joined.select(
        *[updates.get(name, F.col("others")[name]).alias(name) for name in docs.columns]
    )


def join_on_doc_id(
    texts: DataFrame, doc_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``texts`` to a DataFrame with at most one row per ``doc_id``.

    ``doc_attributes`` grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    return texts.join(doc_attributes.hint("shuffle_hash"), "doc_id", how)


def compute_once(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator so that they are evaluated once per row.

    Spark would otherwise inline them into the filters and lambdas that use them, or defer them until after an
    explode. It does neither with generator output.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
