"""Fuzzy line deduplication using only DataFrame operations.

Each line is normalised to its lower-cased words. Similar lines must share one of their rarest word n-grams, so an
equi-join finds all candidate pairs. Candidates are then verified by edit similarity.

Alternatively, the search can be limited to a Hamming radius around the SimHash of a line's distinct words.
Fingerprints that differ in few bits match on whole blocks of bits (Manku, Jain and Das Sarma, 2007), so this search
is also an equi-join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.llm.corpus import join_on_doc_id, compute_once, get_document_texts
from starphrase.llm.edit_candidates import (
    ROUNDING_TOLERANCE,
    edit_candidates,
    may_reach_similarity,
)
from starphrase.llm.linking import find_first_occurrences
from starphrase.operators.distribution import choose_task_count
from starphrase.operators.joins import prefilter_by_changes
from starphrase.settings import PARQUET_DICTIONARY_ENABLED, scoped_settings
from starphrase.workspace import Scratch, keep

LETTER = r"[\p{L}\p{N}\p{M}]"
# Explicitly listed Latin-1 letters use a table lookup, which is much faster than testing Unicode categories.
LISTED_LETTER = f"[{''.join(filter(str.isalnum, map(chr, range(256))))}]"
# Words separated by single spaces. Per-match overhead dominates, so each match consumes many words.
WORD_RUN = f"{LETTER}{LISTED_LETTER}*(?: {LISTED_LETTER}+| ?{LETTER}+)*+"
TEXT_BYTES_PER_TASK = 2**24
BITS = 64
# Lines below this size have fewer than 2**14 words, so 16-bit counters are wide enough.
LONG_LINE_BYTES = 2**15 - 1
# Comparing this many unrelated fingerprints in a bucket costs about as much as shuffling one row.
CHANCE_BUCKET_SIZE = 128
MAX_KEY_BLOCKS = 4
FIRST_SYMBOL_CODE_POINT = 0xE000
OUTLINE_SYMBOLS = 128
# Above this word count, a positional comparison is much cheaper than the edit distance between outlines.
SHORT_LINE_WORDS = 100


def dedup_lines(
    docs: DataFrame, max_distance: int | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Keep only the first line, by ``doc_id`` and position, in each connected component of similar lines.

    Text is split on line feeds. Two lines match if their edit similarity (1 - word-level edit distance / longer
    length) is at least ``min_similarity``. Lines that differ only in case, spacing or punctuation always match.
    Duplicates within a document are also removed.

    Lines without a letter or digit are always kept, and null text becomes an empty string. Rows with a null id are
    dropped, and duplicate ids resolve to the row with the greatest text. Other columns are ignored. Empty input
    produces an empty result.

    Args:
        max_distance: if set, matching lines must also have fingerprints within this Hamming distance.
            A small radius is cheaper than the full search, but misses most lines with a changed word.

    Returns:
        One row per document: ``doc_id``, the remaining ``text``, ``n_lines`` (before deduplication) and ``n_removed``.
    """
    if max_distance is None and min_similarity <= 0:
        raise ValueError(
            "min_similarity must be above 0, or every line would repeat the first"
        )
    spark = docs.sparkSession
    texts = get_document_texts(docs)
    # Scratch tables hold hashes and ids, which do not benefit from dictionary encoding.
    with Scratch(spark, "lines") as scratch, scoped_settings(
        spark, {PARQUET_DICTIONARY_ENABLED: False}
    ):
        if max_distance is None:
            lines, matcher = _hash_lines(texts), _EditMatcher(
                texts, BITS, min_similarity
            )
            generate_candidates = partial(
                edit_candidates, min_similarity=min_similarity
            )
            first_occurrences = find_first_occurrences(
                lines,
                matcher,
                scratch,
                generate_candidates,
                _estimate_partition_count(texts),
            )
        else:
            lines, matcher = scratch.store(fingerprint_lines(texts)), _LineMatcher(
                texts, max_distance, min_similarity
            )
            first_occurrences = find_first_occurrences(lines, matcher, scratch)
        # A document's lines are spread across partitions, so map-side aggregation would not shrink the shuffle.
        positions_by_doc = (
            first_occurrences.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("place").alias("firsts"))
        )
        positions_by_doc = keep(positions_by_doc, "first-lines")

    first_positions = F.coalesce("firsts", F.array().cast("array<int>"))
    doc_lines = join_on_doc_id(texts, positions_by_doc, "left").select(
        "doc_id", compute_once(lines=_split_lines(), firsts=first_positions)
    )
    other_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "firsts"
    )
    wordless_positions = F.filter(
        other_positions, lambda pos: ~F.col("lines")[pos].rlike(LETTER)
    )
    return doc_lines.withColumn(
        "kept", F.sort_array(F.concat("firsts", wordless_positions))
    ).select(
        "doc_id",
        F.concat_ws("\n", F.transform("kept", lambda pos: F.col("lines")[pos])).alias(
            "text"
        ),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_removed"),
    )


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``place``, a 128-bit word ``digest`` and a SimHash ``sketch`` for each line with a word."""

    def explode_lines(df: DataFrame) -> DataFrame:
        return df.select("doc_id", F.posexplode(_split_lines()).alias("place", "text"))

    is_long = F.octet_length("text") >= LONG_LINE_BYTES
    short_line_hashes = _compute_simhashes(
        explode_lines(texts).filter(~is_long), counter_bits=16
    )
    return short_line_hashes.unionByName(
        _compute_simhashes(
            explode_lines(texts.filter(is_long)).filter(is_long), counter_bits=32
        )
    )


def _compute_simhashes(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Compute each line's SimHash from its word hashes, packing several bit counters into each 64-bit sum."""
    tokenised = lines.select(
        "doc_id", "place", compute_once(words=_words(F.col("text")))
    )
    with_digest = tokenised.select(
        "*", compute_once(low=F.xxhash64("words"), high=F.xxhash64(F.lit(1), "words"))
    )
    line_keys = ["doc_id", "place", "low", "high"]
    features = with_digest.select(
        *line_keys, F.explode(F.array_distinct("words")).alias("word")
    )
    hashed = features.select(*line_keys, F.xxhash64("word").alias("hash"))

    lane_mask = sum(1 << bit for bit in range(0, BITS, counter_bits))
    flag_bit = counter_bits - 2
    lane_sums = [
        F.expr(f"sum(shiftrightunsigned(hash, {lane}) & {lane_mask}) AS lane_{lane}")
        for lane in range(counter_bits)
    ]
    # Bias each counter so that its flag bit is set if and only if it counted more than half the words.
    bias = F.expr(
        f"({2**flag_bit - 1} - shiftright(count(*), 1)) * {lane_mask} AS head_start"
    )
    bit_exprs = [
        f"shiftleft(shiftright(lane_{lane} + head_start, {flag_bit}) & {lane_mask}, {lane})"
        for lane in range(counter_bits)
    ]
    bit_counts = hashed.groupBy(*line_keys).agg(bias, *lane_sums)
    return bit_counts.selectExpr(
        "doc_id",
        "place",
        "struct(low, high) AS digest",
        f"{' | '.join(bit_exprs)} AS sketch",
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each line with a word into ``doc_id``, ``place``, a 128-bit ``digest``, word ``hashes`` and ``length``."""
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines()).alias("place", "text")
    ).filter(F.col("text").rlike(LETTER))
    hashed = lines.withColumn("text", _normalise_line(F.col("text"))).select(
        "doc_id",
        "place",
        F.struct(
            F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high")
        ).alias("digest"),
        F.transform(F.split("text", " "), lambda word: F.hash(word)).alias("hashes"),
    )
    return hashed.withColumn("length", F.size("hashes"))


def _estimate_partition_count(texts: DataFrame) -> int:
    """Estimate the number of partitions needed for each task's words to fit in memory."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        choose_task_count(texts.sparkSession, n_bytes // 2**10, 2**8),
        math.ceil(n_bytes / TEXT_BYTES_PER_TASK),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _normalise_line(line: Column) -> Column:
    """Return the line's lower-cased words joined by single spaces."""
    return F.concat_ws(" ", F.regexp_extract_all(F.lower(line), F.lit(WORD_RUN), 0))


def _words(line: Column) -> Column:
    return F.array_remove(F.split(_normalise_line(line), " "), "")


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to an expensive expression, evaluating the expression once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


@dataclass(frozen=True)
class _LineMatcher:
    texts: DataFrame
    max_distance: int
    min_similarity: float

    def buckets(self, n_units: int) -> Column:
        """Return a bucket key for each combination of ``k`` out of ``max_distance + k`` fingerprint blocks.

        Fingerprints within ``max_distance`` match on at least ``k`` blocks, so any ``k`` finds the same lines.
        Larger corpora use a larger ``k`` because longer keys keep buckets small.
        """
        for k in range(1, MAX_KEY_BLOCKS + 1):
            n_blocks = self.max_distance + k
            if n_units <= CHANCE_BUCKET_SIZE * 2 ** (BITS * k // n_blocks):
                break
        blocks = [
            sum(1 << bit for bit in range(offset, BITS, n_blocks))
            for offset in range(n_blocks)
        ]
        masks = map(sum, combinations(blocks, k))
        signed_masks = [
            F.lit(mask - (mask >> (BITS - 1) << BITS)).cast("bigint") for mask in masks
        ]
        return F.array(
            *[
                F.xxhash64(mask, F.col("sketch").bitwiseAND(mask))
                for mask in signed_masks
            ]
        )

    def is_near(self, sketch: Column, other: Column) -> Column:
        return F.bit_count(sketch.bitwiseXOR(other)) <= self.max_distance

    def with_content(self, required_units: DataFrame) -> DataFrame:
        texts, required_units = prefilter_by_changes(
            self.texts, required_units, ["doc_id"]
        )
        doc_lines = join_on_doc_id(texts, required_units).select(
            "doc_id", "units", compute_once(lines=_split_lines())
        )
        units = doc_lines.select("doc_id", "lines", F.inline("units"))
        return units.withColumn("content", _words(F.col("lines")[F.col("place")])).drop(
            "lines"
        )

    def tokens(self, content: Column) -> Column:
        return content

    def is_similar(self, content: Column, other: Column) -> Column:
        """Check edit similarity, using linear-time bounds to skip the edit distance for most pairs."""
        max_length = F.greatest(F.size(content), F.size(other))

        def encode_word(word: Column, vocabulary: Column) -> Column:
            return F.lpad(
                F.hex(FIRST_SYMBOL_CODE_POINT + F.array_position(vocabulary, word)),
                8,
                "0",
            )

        def encode_line(words: Column, vocabulary: Column) -> Column:
            # Encode each word as one character so that the built-in edit distance counts word edits.
            symbols = F.transform(words, lambda word: encode_word(word, vocabulary))
            return F.decode(F.unhex(F.array_join(symbols, "")), "UTF-32")

        def compute_distance(vocabulary: Column) -> Column:
            return self._distance(
                encode_line(content, vocabulary),
                encode_line(other, vocabulary),
                max_length,
            )

        def meets_threshold(n_edits: Column) -> Column:
            return (n_edits >= 0) & (
                (max_length - n_edits) / max_length >= self.min_similarity
            )

        max_overlap = F.least(
            *[
                F.size(a) - F.size(F.array_except(a, b))
                for a, b in ((content, other), (other, content))
            ]
        )
        is_dissimilar = max_overlap / max_length < self.min_similarity
        fast_path = F.when(self._is_plainly_similar(content, other), True).when(
            is_dissimilar, False
        )
        return fast_path.otherwise(
            _bind_once(
                _bind_once(F.array_distinct(content), compute_distance), meets_threshold
            )
        )

    def _is_plainly_similar(self, words: Column, other: Column) -> Column:
        """Check whether positional matches, or the common prefix and suffix, already meet the similarity threshold."""
        max_length = F.greatest(F.size(words), F.size(other))
        min_length = F.least(F.size(words), F.size(other))
        reverse_matches = F.zip_with(
            F.reverse(words), F.reverse(other), lambda a, b: a.eqNullSafe(b)
        )

        def meets_threshold(matches: Column) -> Column:
            n_matches = F.size(F.array_remove(matches, False))
            affix_length = F.least(
                F.array_position(matches, False)
                + F.array_position(reverse_matches, False)
                - 2,
                min_length,
            )
            return (n_matches / max_length >= self.min_similarity) | (
                affix_length / max_length >= self.min_similarity
            )

        return _bind_once(
            F.zip_with(words, other, lambda a, b: a.eqNullSafe(b)), meets_threshold
        )

    def _distance(self, symbols: Column, other: Column, max_length: Column) -> Column:
        """Return the edit distance between two strings, or -1 if it exceeds the limit set by ``min_similarity``."""
        max_edits = F.floor(
            max_length * max(0.0, 1 - self.min_similarity) + ROUNDING_TOLERANCE
        ).cast("int")
        return F.call_function("levenshtein", symbols, other, max_edits)

    def may_be_similar(
        self, length: Column, n_unmatched: Column, n_other_unmatched: Column
    ) -> Column:
        max_overlap = length - n_unmatched
        return (
            max_overlap / F.greatest(length, max_overlap + n_other_unmatched)
            >= self.min_similarity
        )


class _EditMatcher(_LineMatcher):
    """Line matcher using buckets and sketches from ``edit_candidates``, which produce no false negatives."""

    def buckets(self, n_units: int) -> Column:
        return F.col("buckets")

    def is_near(self, sketch: Column, other: Column) -> Column:
        return may_reach_similarity(sketch, other, self.min_similarity)

    def with_content(self, required_units: DataFrame) -> DataFrame:
        """Load ``words`` as 64-bit hashes, which compare faster than strings, and a one-byte-per-word ``outline``."""
        word_hashes = F.transform("content", lambda word: F.xxhash64(word))
        units = (
            super()
            .with_content(required_units)
            .select("*", compute_once(words=word_hashes))
        )
        symbols = F.lit([chr(code) for code in range(OUTLINE_SYMBOLS)])
        outline = F.array_join(
            F.transform(
                "words", lambda word: symbols[F.pmod(word, F.lit(OUTLINE_SYMBOLS))]
            ),
            "",
        )
        return units.withColumn(
            "content", F.struct("words", outline.alias("outline"))
        ).drop("words")

    def tokens(self, content: Column) -> Column:
        return content["words"]

    def is_similar(self, content: Column, other: Column) -> Column:
        """Check edit similarity, pruning pairs by outline distance, a lower bound on the word-level distance."""
        word_arrays = content["words"], other["words"]
        max_length = F.greatest(*map(F.size, word_arrays))
        is_fast_match = F.when(
            max_length > SHORT_LINE_WORDS, self._is_plainly_similar(*word_arrays)
        )
        is_candidate = (
            self._distance(content["outline"], other["outline"], max_length) >= 0
        )
        return (
            F.when(is_fast_match, True)
            .when(is_candidate, super().is_similar(*word_arrays))
            .otherwise(False)
        )
