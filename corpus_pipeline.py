"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet in the shared
directory, so losing an executor only requires recomputing part of one stage.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row whose text sorts last.
Extra columns pass through unchanged until the last stage, regardless of their names or null values. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.llm import bpe, language_id
from starphrase.llm.corpus import (
    read_documents,
    read_table,
    deduplicate_documents,
    with_texts,
)
from starphrase.llm.decontamination import find_contamination
from starphrase.llm.line_dedup import dedup_lines
from starphrase.llm.simhash_dedup import find_near_duplicates
from starphrase.llm.tokenizer_files import TokenizerFile, tokenizer_path
from starphrase.workspace import Scratch, keep, new_folder, store, temporary_results

MIN_LANGUAGE_SCORE = 0.5
TOKENIZER = "byte_bpe_50k.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null texts and texts without letters are always dropped. If no document has a language label, there is no
    training data, so all other documents are kept.
    """
    docs = deduplicate_documents(docs)
    model = language_id.train(docs)
    if not model.n_languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rejected = language_id.predict(docs, model).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_rejected(docs, rejected)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and update ``n_chars``. Drop documents that become blank as a result."""
    docs = deduplicate_documents(docs)
    cleaned = dedup_lines(docs).filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return with_texts(docs, cleaned)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    docs = deduplicate_documents(docs)
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return _exclude_rejected(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    docs = deduplicate_documents(docs)
    return _exclude_rejected(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the BPE ``packed_ids`` (little-endian 32-bit), ``n_tokens`` and the decoded ``text``.

    A null text produces no token IDs and decodes to an empty string.
    """
    return bpe.round_trip(docs, TokenizerFile.read(spark, tokenizer_path(TOKENIZER)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, then write and return the final result.

    Args:
        output: new output directory. Defaults to one under the shared directory.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            with temporary_results():
                docs = scratch.store(stage(spark, docs, sf_dir))
        with temporary_results():
            return store(
                last_stage(spark, docs, sf_dir), output or new_folder(spark, last_name)
            )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove rejected documents with an anti join on ``doc_id``.

    The IDs are materialized first so Spark knows whether it can broadcast them and avoid shuffling the texts.
    """
    rejected_ids = keep(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data,
        output=arguments.output,
    )
