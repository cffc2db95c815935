"""Tests for deduplicating documents by ID."""

import pytest

from starphrase.llm.corpus import deduplicate_documents
from starphrase.settings import BROADCAST_BYTES, scoped_settings
from tests.llm.samples import with_clashing_columns
from tests.sample_data import table


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplication_keeps_max_row_per_id_and_preserves_schema(
    spark, broadcast_bytes
):
    rows = [
        ("b", 1, "less"),
        ("a", 1, "more"),
        ("a", 2, None),
        ("a", None, "lost"),
        ("a", 3, "tie"),
        ("b", 3, "tie"),
    ]
    docs = with_clashing_columns(
        table(spark, "source string, doc_id bigint, text string", rows)
    )
    with scoped_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        result = deduplicate_documents(docs)
    assert result.dtypes == docs.dtypes
    assert [row[:3] for row in result.orderBy("doc_id").collect()] == [
        rows[1],
        rows[2],
        rows[5],
    ]
