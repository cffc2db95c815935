"""Test the output schemas and document coverage of the corpus queries on a directory of tables."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from starphrase.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.samples import collect_by_id


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Return a helper that runs a query, checks its leading columns, and pairs each document with its result row."""
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()

    def run_query(query, expected_columns):
        result = query(spark, data_dir)
        assert ", ".join(map(" ".join, result.dtypes)).startswith(
            f"doc_id bigint, {expected_columns}"
        )
        rows = collect_by_id(result)
        assert len(rows) == len(documents)
        return [(document, rows[document["doc_id"]]) for document in documents]

    return run_query


def sha256(document):
    return hashlib.sha256(document["text"].encode()).hexdigest()


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    result = queries.nearest_vectors(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result.collect(), conn.sql(queries.NEAREST_VECTORS_SQL).fetchall())


def test_contamination_flags_documents_containing_benchmark_items(run, data_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    for document, row in run(
        queries.benchmark_contamination, "contaminated boolean, item_ids array<bigint>"
    ):
        expected_ids = [
            item["item_id"]
            for item in items
            if normalize(item["text"]) in normalize(document["text"])
        ]
        assert (row.contaminated, row.item_ids) == (bool(expected_ids), expected_ids)


def test_unmodified_documents_keep_their_digest(run):
    pairs = run(
        queries.suffix_array_dedup,
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    assert all(
        (row.kept_sha256 == sha256(document)) == (row.n_spans == 0)
        for document, row in pairs
    )


def test_fingerprints_are_sixteen_hexadecimal_digits(run):
    pairs = run(queries.simhash_groups, "fingerprint string, component_id bigint")
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for _, row in pairs)


def test_flags_documents_exceeding_context_length(run):
    pairs = run(
        queries.token_counts, "n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    assert {(row.n_tokens > 2048, row.over_limit) for _, row in pairs} == {
        (False, False),
        (True, True),
    }


def test_bpe_round_trip_is_lossless(run):
    pairs = run(
        queries.bpe_round_trip,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    assert all(row.decoded_sha256 == sha256(document) for document, row in pairs)


def test_predicts_language_of_held_out_documents(run):
    pairs = run(
        queries.predicted_languages, "held_out boolean, lang_pred string, score double"
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for _, row in pairs
    )
    correct = [
        row.lang_pred == document["lang"] for document, row in pairs if row.held_out
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0
