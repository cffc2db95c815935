"""Token counting with a digest-keyed cache, so that no text is tokenized twice within or across runs.

The cache is a directory of Parquet batches holding the ``digest`` of the normalized text and its ``n_tokens``,
partitioned by tokenizer version. It is append-only, with each run writing its own batch. Entries never go stale, so
runs can safely execute concurrently or be interrupted at any time.
"""

from __future__ import annotations

import uuid
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starphrase.llm.batches import compute_offsets, slice_text_batches
from starphrase.llm.corpus import get_document_texts
from starphrase.llm.tokenizer_files import TokenizerFile
from starphrase.operators.joins import join_salted
from starphrase.sources import filesystem
from starphrase.workers import Batches, map_batches
from starphrase.workspace import Scratch, materialize, store

CACHE_SCHEMA = "digest binary, n_tokens bigint"
WORD_SLICE_BYTES = 2**24
WORDS_PER_CALL = 2000

# Pre-tokenizer patterns whose tokens neither contain nor depend on whitespace.
WHITESPACE_INSENSITIVE_PATTERNS = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
# Normalizers that process each word independently.
WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Count the tokens in each full text, without adding special tokens, and cache any new counts.

    Normalization never changes a count: null texts are treated as empty and have no tokens, and whitespace is
    collapsed only if the tokenizer ignores it. Rows with a null id are dropped, duplicate ids resolve to the row
    with the greatest text, other columns are ignored, and empty input produces an empty result.

    Args:
        cache_dir: a directory accessible to all executors. Created if it does not exist.

    Returns:
        ``doc_id``, ``n_bytes`` (UTF-8 size of the original text), ``n_tokens``, and ``was_cached``: whether an
        earlier run had stored the count.
    """
    spark = docs.sparkSession
    texts = get_document_texts(docs)
    by_words = _is_whitespace_insensitive(tokenizer.settings())
    normalized_text = (
        F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
        if by_words
        else F.col("text")
    )
    partition_dir = f"{cache_dir}/tokenizer={tokenizer.version}"

    with Scratch(spark, "token-counts") as scratch:
        n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
        digests = scratch.store(
            texts.select(
                "doc_id", n_bytes, F.unhex(F.sha2(normalized_text, 256)).alias("digest")
            )
        )
        unique_digests = digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        cache_lookup = scratch.store(
            unique_digests.join(
                _read_cached_counts(spark, partition_dir), "digest", "left"
            )
        )

        counts = cache_lookup.withColumn("was_cached", F.col("n_tokens").isNotNull())
        misses = counts.filter(~F.col("was_cached")).drop("n_tokens")
        if not misses.isEmpty():
            # Materialize the misses separately: a warm cache leaves few enough to broadcast, avoiding a text shuffle.
            uncached = texts.join(
                scratch.store(misses.select("doc_id", "digest")), "doc_id"
            ).select("digest", "text")
            new_counts = map_batches(
                uncached, partial(_count_batches, tokenizer, by_words), CACHE_SCHEMA
            )
            stored_counts = store(
                new_counts, f"{partition_dir}/batch-{uuid.uuid4().hex}"
            )
            counts = scratch.store(
                counts.filter("was_cached").unionByName(
                    misses.join(stored_counts, "digest")
                )
            )

        joined = join_salted(digests, counts.drop("doc_id"), ["digest"], "copies")
        return materialize(joined.select("doc_id", "n_bytes", "n_tokens", "was_cached"))


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the cache, deduplicating by digest because concurrent runs may have written the same count twice."""
    filesystem.make_folder(spark, path)
    cached = spark.read.schema(CACHE_SCHEMA).parquet(
        filesystem.escape_glob(path), recursiveFileLookup=True
    )
    return cached.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _is_whitespace_insensitive(settings: dict[str, Any]) -> bool:
    """Return whether the tokenizer is known to encode words independently of each other and of the whitespace."""

    def get_steps(component: str, sequence_key: str) -> list[dict[str, Any]]:
        return (
            settings[component].get(sequence_key, [settings[component]])
            if settings.get(component)
            else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    drops_whitespace = first_step.get("type") in ("Whitespace", "WhitespaceSplit") or (
        first_step.get("pattern", {}).get("Regex") in WHITESPACE_INSENSITIVE_PATTERNS
        and first_step["invert"]
        and first_step["behavior"] == "Removed"
    )
    return (
        drops_whitespace
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in WORD_LEVEL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            char.isspace()
            for token in settings["added_tokens"]
            for char in token["content"]
        )
    )


def _count_batches(
    tokenizer: TokenizerFile, by_words: bool, batches: Batches
) -> Batches:
    for batch in (
        slice_text_batches(batches, WORD_SLICE_BYTES)
        if by_words
        else slice_text_batches(batches)
    ):
        model, texts = tokenizer.load(), batch["text"]
        if by_words:
            counts = _count_by_words(model, texts)
        elif tokenizer.library == "tokenizers":
            counts = _count_by_full_text(model, texts)
        else:
            counts = [
                len(ids) for ids in model.encode(texts.to_pylist(), num_threads=1)
            ]
        yield pa.record_batch(
            {"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())}
        )


def _count_by_full_text(model: Tokenizer, texts: pa.Array) -> list[int]:
    return [
        len(encoding)
        for encoding in model.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]


def _count_by_words(model: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Tokenize each distinct word once and sum the token counts per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    starts = range(0, len(words.dictionary), WORDS_PER_CALL)
    token_counts = [
        n
        for i in starts
        for n in _count_by_full_text(model, words.dictionary[i : i + WORDS_PER_CALL])
    ]
    cumulative_counts = compute_offsets(
        np.array(token_counts, np.int32)[words.indices.to_numpy()]
    )
    return np.diff(cumulative_counts[word_lists.offsets.to_numpy()])
