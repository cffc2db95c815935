"""Queries that run each operator on a directory of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.llm import bpe, language_id
from starphrase.llm.corpus import read_documents, read_table
from starphrase.llm.decontamination import find_contamination
from starphrase.llm.line_dedup import dedup_lines
from starphrase.llm.paragraph_dedup import dedup_paragraphs
from starphrase.llm.quality import score_documents
from starphrase.llm.simhash_dedup import find_near_duplicates
from starphrase.llm.suffix_dedup import remove_duplicate_substrings
from starphrase.llm.token_counts import count_tokens
from starphrase.llm.tokenizer_files import TokenizerFile, tokenizer_path
from starphrase.llm.top_k_search import quantize, top_k_search
from starphrase.workspace import new_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
LANGUAGE_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5

# DuckDB SQL equivalent of nearest_vectors. Assumes all embeddings have the same dimension.
NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= {N_NEIGHBOURS}
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and highest match similarity."""
    docs = read_documents(spark, data_dir)
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_list("item_id").alias("item_ids"), F.max("similarity").alias("best")
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
        )
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return per-document removal counts and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context length. The cache starts empty."""
    tokenizer = TokenizerFile.read(spark, tokenizer_path(COUNTING_TOKENIZER))
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer, new_folder(spark, "token-cache")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and the resulting ``keep`` flag."""
    labels = read_table(spark, data_dir, "labels")
    scores = score_documents(
        read_documents(spark, data_dir), labels, targets=["quality", "toxic"]
    )
    is_quality = F.col("quality_score") >= 0.5
    is_toxic = F.col("toxic_score") > 0.5
    return scores.withColumns(
        {"keep": is_quality & ~is_toxic, "is_quality": is_quality, "is_toxic": is_toxic}
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of the token ids and the decoded text."""
    tokenizer = TokenizerFile.read(spark, tokenizer_path(ENCODING_TOKENIZER))
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions = language_id.predict(
        docs, language_id.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier paragraphs and long passages; return every document with its removed spans."""
    return dedup_paragraphs(read_documents(spark, data_dir))
