"""Test token counts and BPE encoding/decoding against reference tokenizers run on whole texts."""

import random
import shutil
import struct
import sys

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starphrase.llm import bpe
from starphrase.llm.token_counts import count_tokens
from starphrase.llm.tokenizer_files import TokenizerFile, tokenizer_path
from starphrase.settings import BROADCAST_BYTES, scoped_settings
from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_empty_documents,
    make_text,
)
from tests.sample_data import table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0᠎ 　\0aZ7.'<|İΣ中🙂́\U00011f04",
    *["  ", "'s", "'ll", "word", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"],
]


@pytest.fixture(scope="module")
def texts():
    """Return fuzzed texts, a very long text, a very long word, and code points from across the Unicode range."""
    rng = random.Random(1)
    fuzzed = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(600)]
    chars = [
        chr(code)
        for code in [*range(0x3100), *range(0x3100, sys.maxunicode, 211)]
        if not 0xD800 <= code < 0xE000
    ]
    return [
        *fuzzed,
        make_text(1, 250_000, "es"),
        "ab" * 5000,
        "".join(f"a{code}. {code} " for code in chars),
        *["copy"] * 20,
    ]


def read(spark, name):
    return TokenizerFile.read(spark, tokenizer_path(name))


def test_encode_and_decode_match_reference_with_frequent_and_rare_words(spark, texts):
    docs, texts_by_id = make_edge_case_documents(spark, texts)
    reference = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer = read(spark, BYTE_BPE)
    with scoped_settings(
        spark, {BROADCAST_BYTES: 50_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result = collect_by_id(
            bpe.decode(
                bpe.encode(docs, tokenizer).withColumn("part", F.col("ids")), tokenizer
            )
        )
    assert {doc_id: row.text for doc_id, row in result.items()} == texts_by_id
    for doc_id, text in texts_by_id.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert (result[doc_id].part, result[doc_id].packed_ids) == (
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
        )


def test_round_trip_matches_encode_then_decode(spark, texts):
    docs, texts_by_id = make_edge_case_documents(spark, texts[:100])
    reference = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    result = collect_by_id(bpe.round_trip(docs, read(spark, BYTE_BPE)))
    for doc_id, text in texts_by_id.items():
        ids = reference.encode(text).ids
        assert result[doc_id][1:] == (
            struct.pack(f"<{len(ids)}I", *ids),
            text,
            len(ids),
        )


def test_decoding_edge_case_ids_matches_reference(spark):
    reference = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    sequences = [
        list(range(50_257)),
        reference.encode("中").ids[:1],
        [50_256, 99_999, None, 64],
        [],
        None,
        [64],
        [64],
    ]
    decoded = bpe.decode(
        table(spark, "ids array<int>, text int", [(ids, 0) for ids in sequences]),
        read(spark, BYTE_BPE),
    )
    non_null_ids = [
        [token_id for token_id in ids or [] if token_id is not None]
        for ids in sequences
    ]
    assert [row.text for row in decoded.collect()] == reference.decode_batch(
        non_null_ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_empty_documents(spark), read(spark, WORD_BPE))
    with pytest.raises(ValueError, match="not a .json"):
        read(spark, "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
def test_token_counts_match_reference(spark, texts, tmp_path, name):
    docs, texts_by_id = make_edge_case_documents(
        spark, [text[:200_000] for text in texts]
    )
    if name == PIECE_BPE:
        encode = SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    else:
        encode = Tokenizer.from_file(tokenizer_path(name)).encode
    expected = {
        doc_id: (doc_id, len(text.encode()), len(encode(text)), False)
        for doc_id, text in texts_by_id.items()
    }
    assert (
        collect_by_id(count_tokens(docs, read(spark, name), str(tmp_path))) == expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def collect_counts(texts, name=WORD_BPE):
        docs = table(spark, "doc_id bigint, text string", list(enumerate(texts)))
        return [
            row[2:]
            for row in sorted(
                count_tokens(docs, read(spark, name), str(tmp_path)).collect()
            )
        ]

    assert collect_counts(["a cat", " a \n cat", "dog"]) == [
        (2, False),
        (2, False),
        (1, False),
    ]
    [batch] = tmp_path.glob("*/batch-*")
    assert spark.read.parquet(str(batch)).count() == 2
    # Concurrent runs may write duplicate cache entries.
    shutil.copytree(batch, batch.with_name("batch-twin"))
    assert collect_counts(["a\tcat", "a new cat"]) == [(2, True), (3, False)]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 5
    assert collect_counts(["dog"], BYTE_BPE) == [(1, False)]


def test_empty_table(spark, tmp_path):
    tokenizer = read(spark, BYTE_BPE)
    assert (
        bpe.decode(
            bpe.encode(make_empty_documents(spark), tokenizer), tokenizer
        ).collect()
        == []
    )
    assert (
        count_tokens(make_empty_documents(spark), tokenizer, str(tmp_path)).collect()
        == []
    )
