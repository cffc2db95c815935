"""Byte-level BPE encoding via a lookup table of distinct words, and decoding via a table of vocabulary pieces.

A corpus has far fewer distinct words than total words, so each is tokenized once and joined back to the documents.
Frequent words and vocabulary pieces are broadcast for a vectorized map-side join. Only occurrences of rare words
are shuffled to the word table and back to their positions, so that join has no skewed keys.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import (
    LOOKUP_BYTES,
    bounded_slices,
    list_array,
    compute_offsets,
    slice_text_batches,
)
from starphrase.llm.corpus import join_on_doc_id, get_document_texts
from starphrase.llm.hashing import to_strings, to_utf8
from starphrase.llm.tokenizer_files import TokenizerFile
from starphrase.operators.joins import broadcast_hot_rows
from starphrase.workers import Batches, map_batches
from starphrase.workspace import Scratch, keep

ID_TYPE = np.dtype("<u4")
IDS_PER_STEP = 2**18

# A word ends before a space or line feed that follows non-whitespace, or before one of these punctuation marks
# that follows a letter. The tokenizer always splits at these boundaries too, and handles any finer splits itself.
WORD_ENDS = b" \n"
MARKS = b".,;:!?"
ASCII_SPACES = b"\t\n\x0b\x0c\r "
# All other whitespace is two or three bytes long in UTF-8 and starts with one of these lead bytes.
TWO_BYTE_SPACE_LEADS = b"\xc2"
THREE_BYTE_SPACE_LEADS = b"\xe1\xe2\xe3"

# In a vocabulary file these bytes map to their own code points; the rest are mapped sequentially from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode each document to the same token ids as tokenizing its full text, without adding special tokens.

    Null or empty text produces no ids. Rows with a null ``doc_id`` are dropped, and duplicates are resolved by
    keeping the greatest text. Other columns are ignored, and empty input produces an empty result.

    Returns:
        ``doc_id``, ``ids``, and ``packed_ids``: the same ids as little-endian unsigned 32-bit integers.

    Raises:
        ValueError: if the tokenizer is not a byte-level BPE that can encode each word independently.
    """
    joined, frequent = _join_word_table(docs, tokenizer)
    return map_batches(
        joined,
        partial(_assemble_ids, frequent),
        "doc_id bigint, ids array<int>, packed_ids binary",
    )


def decode(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, including special tokens.

    Null or empty ``ids`` decode to an empty string. Null and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes become U+FFFD. Rows are decoded independently, without deduplication. Other columns are preserved,
    except that an existing ``text`` column is overwritten.
    """
    _validate_tokenizer(tokenizer)
    df = encoded.drop("text")
    pieces = encoded.sparkSession.sparkContext.broadcast(_build_piece_table(tokenizer))
    schema = df.drop("ids").withColumn("text", F.lit("")).schema.toNullable().toDDL()
    return map_batches(df, partial(_assemble_texts, pieces), schema)


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Apply ``encode`` then ``decode`` with the same edge-case handling, keeping the ids in the worker in between.

    Returns:
        ``doc_id``, ``packed_ids``, the decoded ``text`` and ``n_tokens``.
    """
    joined, frequent = _join_word_table(docs, tokenizer)
    pieces = docs.sparkSession.sparkContext.broadcast(_build_piece_table(tokenizer))
    schema = "doc_id bigint, packed_ids binary, text string"
    decoded = map_batches(
        joined,
        lambda batches: _assemble_texts(pieces, _assemble_ids(frequent, batches)),
        schema,
    )
    return decoded.withColumn(
        "n_tokens", F.expr(f"octet_length(packed_ids) div {ID_TYPE.itemsize}")
    )


def _join_word_table(
    docs: DataFrame, tokenizer: TokenizerFile
) -> tuple[DataFrame, Broadcast]:
    """Encode each distinct word once. Return the documents with ``rare_parts`` and a broadcast of frequent words."""
    _validate_tokenizer(tokenizer)
    spark = docs.sparkSession
    texts = get_document_texts(docs)
    with Scratch(spark, "word-table") as scratch:
        counts = (
            map_batches(texts, _count_words, "word binary, n bigint")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        word_table = scratch.store(
            map_batches(
                counts,
                partial(_encode_words, tokenizer),
                "word binary, n bigint, part binary",
            )
        )
        frequent = spark.sparkContext.broadcast(
            broadcast_hot_rows(word_table, "n").toArrow().combine_chunks()
        )
        rare_words = map_batches(
            texts,
            partial(_extract_rare_words, frequent),
            "doc_id bigint, position bigint, word binary",
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("position", "part")))[
            "part"
        ]
        rare_parts = (
            rare_words.join(word_table.hint("shuffle_hash"), "word")
            .groupBy("doc_id")
            .agg(sorted_parts.alias("rare_parts"))
        )
        rare_parts = keep(rare_parts, "rare-words")
    compressed_texts = map_batches(
        texts, _compress_texts, "doc_id bigint, n_bytes bigint, compressed binary"
    )
    return join_on_doc_id(compressed_texts, rare_parts, "left"), frequent


def _validate_tokenizer(tokenizer: TokenizerFile) -> None:
    settings = tokenizer.settings()
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or settings["normalizer"]
            or settings["model"].get("dropout")
        )
        and not any(
            set(token["content"].encode()) & set(WORD_ENDS + MARKS)
            or token["rstrip"]
            or token["single_word"]
            for token in settings["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Expected a byte-level BPE without normalizer, prefix space or added tokens that span words"
        )


def _build_piece_table(tokenizer: TokenizerFile) -> pa.Table:
    """Build a lookup table from ``id`` to ``piece`` bytes. It is smaller than the size-limited tokenizer file."""
    unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }
    vocab = tokenizer.load().get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, piece))
            if char_to_byte.keys() >= set(piece)
            else piece.encode()
        )
        for piece in vocab
    ]
    return pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, keeping leading whitespace so that concatenating them restores the text."""
    data, text_offsets = _flatten_bytes(texts)

    def is_in(values: np.ndarray, candidates: bytes) -> np.ndarray:
        return reduce(np.logical_or, (values == byte for byte in candidates))

    may_be_space = is_in(data, ASCII_SPACES)
    may_be_space[1:] |= is_in(data[:-1], TWO_BYTE_SPACE_LEADS)
    may_be_space[2:] |= is_in(data[:-2], THREE_BYTE_SPACE_LEADS)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_in(data[1:], WORD_ENDS) & ~may_be_space[:-1]
        | is_in(data[1:], MARKS) & is_letter[:-1]
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return list_array(np.searchsorted(offsets, text_offsets.astype(np.int32)), words)


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, 2 * LOOKUP_BYTES):
        yield pa.record_batch(
            _split_words(batch["text"]).values.value_counts().flatten(), ["word", "n"]
        )


def _encode_words(tokenizer: TokenizerFile, batches: Batches) -> Batches:
    for batch in batches:
        encodings = tokenizer.load().encode_batch_fast(
            to_strings(batch["word"]), add_special_tokens=False
        )
        parts = [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        yield batch.append_column("part", pa.array(parts, pa.binary()))


def _extract_rare_words(frequent: Broadcast, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, LOOKUP_BYTES):
        words = _split_words(batch["text"])
        doc_offsets = words.offsets.to_numpy().astype(np.int64)
        rare_idx = np.flatnonzero(
            pc.invert(pc.is_in(words.values, frequent.value["word"]))
        )
        doc_idx = np.searchsorted(doc_offsets, rare_idx, "right") - 1
        columns = [
            batch["doc_id"].take(doc_idx),
            rare_idx - doc_offsets[doc_idx],
            words.values.take(rare_idx),
        ]
        yield pa.record_batch(columns, ["doc_id", "position", "word"])


def _compress_texts(batches: Batches) -> Batches:
    """Compress texts with zstd. They dominate the shuffle, and Spark's default codec leaves them about 50% larger."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_text_batches(batches):
        texts = to_utf8(batch["text"])
        columns = [batch["doc_id"], list(map(len, texts)), list(map(compress, texts))]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "compressed"])


def _assemble_ids(frequent: Broadcast, batches: Batches) -> Batches:
    """Build each document's token ids from the frequent-word lookup, filling misses from ``rare_parts`` in order."""
    decompress = zstandard.ZstdDecompressor().decompress

    def build_packed_ids(docs: pa.RecordBatch) -> pa.Array:
        words = _split_words(
            pa.array(map(decompress, docs["compressed"].to_pylist()), pa.binary())
        )
        rare_parts = docs["rare_parts"].flatten()
        part_idx = (
            pc.index_in(words.values, frequent.value["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        part_idx[part_idx < 0] = len(frequent.value) + np.arange(len(rare_parts))
        parts = pa.concat_arrays([*frequent.value["part"].chunks, rare_parts]).take(
            part_idx
        )
        return pc.binary_join(
            list_array(words.offsets, parts), pa.scalar(b"", parts.type)
        )

    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["n_bytes"].to_numpy(), LOOKUP_BYTES)
    ):
        packed_ids = build_packed_ids(docs)
        data, offsets = _flatten_bytes(packed_ids)
        ids = list_array(
            offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
        )
        encoded = pa.record_batch(
            {"doc_id": docs["doc_id"], "ids": ids, "packed_ids": packed_ids}
        )
        yield from (
            encoded[row_slice]
            for row_slice in bounded_slices(
                ids.value_lengths().to_numpy(), IDS_PER_STEP
            )
        )


def _assemble_texts(pieces: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in bounded_slices(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), IDS_PER_STEP
        ):
            ids = batch["ids"][row_slice]
            token_bytes = (
                pieces.value["piece"]
                .chunk(0)
                .take(pc.index_in(ids.flatten(), pieces.value["id"]))
            )
            offsets = compute_offsets(ids.value_lengths().fill_null(0).to_numpy())
            texts = to_strings(
                pc.binary_join(list_array(offsets, token_bytes.fill_null(b"")), b"")
            )
            yield batch[row_slice].append_column("text", pa.array(texts)).drop_columns(
                "ids"
            )
