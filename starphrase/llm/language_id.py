"""Language identification by word frequency, with backoff to progressively shorter character n-grams for unseen words.

This follows the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). The model consists of two tables with every
word and n-gram in the training texts. A feature's ``gain`` for a language is its log frequency in that language minus
the smoothed log frequency of an unseen feature, so languages that lack a feature need no entry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import LOOKUP_BYTES, list_array, slice_text_batches
from starphrase.llm.corpus import deduplicate_by_key, get_document_texts
from starphrase.operators.joins import (
    SizedTable,
    broadcast_hot_rows,
    join_lookup,
    join_salted,
    materialize_with_size,
)
from starphrase.workers import Batches, map_batches
from starphrase.workspace import Scratch, keep, materialize

UNDETERMINED = "und"
# A word is a letter followed by letters and combining marks.
WORD_SEPARATOR_PATTERN = r"[^\pL\pM]\PL*"
TALLY_SCHEMA = "doc_id bigint, feature string, lang string, gain bigint, n bigint"
MAX_ORDER = 4
# Smoothing pseudocount for unseen features, relative to the language with the most training data.
UNSEEN_COUNT = 0.1
# Gains are fixed-point integers scaled by GAIN_UNITS, so their sums do not depend on row order.
GAIN_UNITS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. ``words`` and ``grams`` have ``feature``, ``count`` and ``gains`` (``lang``, ``gain`` structs)."""

    words: DataFrame
    grams: SizedTable
    max_order: int
    n_languages: int
    commonest: str


def train(docs: DataFrame, max_order: int = MAX_ORDER) -> LanguageModel:
    """Train a model by counting words and n-grams of up to ``max_order`` characters in documents with a ``lang``.

    Rows with no id, no language or no letters are ignored, and rows are deduplicated by id.
    """
    spark = docs.sparkSession
    labelled = deduplicate_by_key(
        docs.select("doc_id", "text", "lang"), "doc_id", "text", "lang"
    ).dropna(subset="lang")
    with Scratch(spark, "language-counts") as scratch:
        texts = labelled.dropna(subset="text").select(
            "lang", F.make_valid_utf8("text").alias("text")
        )
        words = map_batches(
            texts, _count_words, "lang string, feature string, n bigint"
        ).groupBy("lang", "feature")
        words = scratch.store(words.agg(F.sum("n").alias("count")))
        # Every n-gram is a prefix of the longest one at its position, so only those are counted per position.
        longest_grams = words.select(
            "lang",
            "count",
            F.explode(_extract_longest_grams("feature", max_order)).alias("gram"),
        )
        longest_grams = longest_grams.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        grams = _extract_prefixes(longest_grams, range(1, max_order + 1)).groupBy(
            "lang", "order", "feature"
        )
        grams = scratch.store(grams.agg(F.sum("count").alias("count")))

        lang_ranks = words.groupBy("lang").agg((-F.sum("count")).alias("rank"))
        n_languages, most_common_lang = lang_ranks.agg(
            F.count("*"), F.min(F.struct("rank", "lang"))["lang"]
        ).first()
        word_gains = keep(
            _compute_gains(words.withColumn("order", F.lit(0))), "language-words"
        )
        return LanguageModel(
            word_gains,
            materialize_with_size(_compute_gains(grams)),
            max_order,
            n_languages,
            most_common_lang or UNDETERMINED,
        )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language using only its full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Texts with only unseen letters get the most common language with score 0. Ties go to the language that sorts
    first. Rows without an id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored, and empty input gives an empty result.

    Returns:
        ``doc_id``, ``lang_pred``, and a ``score`` from 0 to 1: the language's normalized likelihood multiplied by the
        fraction of words that could be scored.
    """
    texts = get_document_texts(docs)
    with Scratch(docs.sparkSession, "language-scores") as scratch:
        # Score frequent words map-side so that only occurrences of the remaining words are shuffled.
        frequent = docs.sparkSession.sparkContext.broadcast(
            broadcast_hot_rows(model.words, "count").toArrow().combine_chunks()
        )
        sanitized_texts = texts.withColumn("text", F.make_valid_utf8("text"))
        partial_scores = scratch.store(
            map_batches(
                sanitized_texts, partial(_tally_frequent, frequent), TALLY_SCHEMA
            )
        )
        frequent.destroy()
        rare_words = partial_scores.filter(F.col("feature").isNotNull()).select(
            "doc_id", "feature", "n"
        )

        rare_word_counts = rare_words.groupBy("feature").count()
        word_gains = scratch.store(
            rare_word_counts.join(
                model.words.drop("count").hint("shuffle_hash"), "feature", "left"
            )
        )
        for orders in ([model.max_order], range(1, model.max_order)):
            unseen_words = word_gains.filter(F.col("gains").isNull()).drop("gains")
            backoff_gains = scratch.store(
                unseen_words.join(
                    _compute_backoff_gains(unseen_words, model, orders),
                    "feature",
                    "left",
                )
            )
            word_gains = word_gains.filter(F.col("gains").isNotNull()).unionByName(
                backoff_gains
            )

        rare_scores = _tally(join_salted(rare_words, word_gains, ["feature"], "count"))
        scores = partial_scores.filter(F.col("feature").isNull()).unionByName(
            rare_scores
        )
        predictions = texts.select("doc_id").join(
            _select_predictions(scores, model), "doc_id", "left"
        )
        return materialize(
            predictions.fillna({"lang_pred": UNDETERMINED, "score": 0.0})
        )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Return each text's token ids and the vocabulary, which may include an empty string that is not a word."""
    split = pc.ascii_split_whitespace(texts)
    chunks = split.values.dictionary_encode()
    # Run the regex on distinct chunks only. Prepending a space strips any leading combining marks.
    padded = pc.binary_replace_slice(pc.utf8_lower(chunks.dictionary), 0, 0, " ")
    chunk_words = pc.split_pattern_regex(padded, WORD_SEPARATOR_PATTERN)
    words = chunk_words.values.dictionary_encode()
    token_ids = list_array(chunk_words.offsets, words.indices).take(chunks.indices)
    return (
        list_array(token_ids.offsets.take(split.offsets), token_ids.values),
        words.dictionary,
    )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, LOOKUP_BYTES):
        texts, vocabulary = _tokenize_texts(batch["text"])
        for lang in batch["lang"].unique():
            counts = np.bincount(
                texts.filter(pc.equal(batch["lang"], lang)).flatten(),
                minlength=len(vocabulary),
            )
            seen_ids = np.flatnonzero(
                (counts > 0) & (pc.binary_length(vocabulary).to_numpy() > 0)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen_ids)),
                    "feature": vocabulary.take(seen_ids),
                    "n": counts[seen_ids],
                }
            )


def _tally_frequent(frequent: Broadcast, batches: Batches) -> Batches:
    """Compute the equivalent of joining to the frequent words and calling ``_tally``, without a row per word."""
    for batch in slice_text_batches(batches, LOOKUP_BYTES):
        texts, vocabulary = _tokenize_texts(batch["text"])
        token_ids, offsets = texts.values.to_numpy(), texts.offsets.to_numpy()
        nonempty_docs = np.flatnonzero(np.diff(offsets))
        gains = (
            frequent.value["gains"]
            .take(pc.index_in(vocabulary, frequent.value["feature"]))
            .combine_chunks()
        )
        entries = gains.flatten()
        n_entries = gains.value_lengths().fill_null(0).to_numpy()
        entry_token_ids = np.repeat(np.arange(len(vocabulary)), n_entries)
        is_first_entry = np.diff(entry_token_ids, prepend=-1) > 0

        def build_batch(
            doc_indices: np.ndarray, **columns: pa.Array | np.ndarray
        ) -> pa.RecordBatch:
            types = {"feature": pa.string(), "lang": pa.string(), "gain": pa.int64()}
            nulls = {
                name: pa.nulls(len(doc_indices), dtype) for name, dtype in types.items()
            }
            return pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_indices)} | nulls | columns
            )

        def sum_per_doc(entry_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            token_values = np.zeros(len(vocabulary), np.int32)
            token_values[entry_token_ids[entry_indices]] = values[entry_indices]
            return np.add.reduceat(
                token_values[token_ids], offsets[nonempty_docs], dtype=np.int64
            )

        for lang in entries.field("lang").unique():
            lang_entries = np.flatnonzero(pc.equal(entries.field("lang"), lang))
            gain = sum_per_doc(lang_entries, entries.field("gain").to_numpy())
            n = sum_per_doc(lang_entries, is_first_entry)
            scored = np.flatnonzero(gain)
            yield build_batch(
                nonempty_docs[scored],
                lang=pa.repeat(lang, len(scored)),
                gain=gain[scored],
                n=n[scored],
            )

        rare_positions = np.flatnonzero(
            ((n_entries == 0) & (pc.binary_length(vocabulary).to_numpy() > 0))[
                token_ids
            ]
        )
        doc_token_pairs, n = np.unique(
            (np.searchsorted(offsets, rare_positions, "right") - 1) << 32
            | token_ids[rare_positions],
            return_counts=True,
        )
        yield build_batch(
            doc_token_pairs >> 32,
            feature=vocabulary.take(doc_token_pairs & 0xFFFFFFFF),
            n=n,
        )


def _extract_longest_grams(word_col: str, max_order: int) -> Column:
    """Extract the longest n-gram, up to ``max_order`` characters, at each position of the space-padded word."""
    return F.regexp_extract_all(
        F.concat(F.lit(" "), word_col, F.lit(" ")),
        F.lit(f"(?=(.{{1,{max_order}}}))."),
        1,
    )


def _extract_prefixes(grams: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Extract each ``gram``'s prefix of length ``order`` as ``feature``, dropping uninformative single spaces."""
    exploded = grams.withColumn(
        "order", F.explode(F.array(*map(F.lit, orders)).cast("array<int>"))
    )
    prefixes = exploded.filter(F.length("gram") >= F.col("order")).withColumn(
        "feature", F.left("gram", "order")
    )
    return prefixes.filter(F.col("feature") != " ")


def _compute_gains(counts: DataFrame) -> DataFrame:
    """Compute one row of ``gains`` per feature from its ``count`` per ``lang``, normalizing within each ``order``."""
    totals = materialize_with_size(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    unseen_log_freq = math.log(
        UNSEEN_COUNT / (totals.rows.agg(F.max("total")).first()[0] or 1)
    )
    gain = (
        GAIN_UNITS * (F.log(F.col("count") / F.col("total")) - unseen_log_freq)
    ).cast("int")
    by_feature = join_lookup(counts, totals, ["lang", "order"], "total").groupBy(
        "feature"
    )
    return by_feature.agg(
        F.sum("count").alias("count"),
        F.collect_list(F.struct("lang", gain.alias("gain"))).alias("gains"),
    )


def _compute_backoff_gains(
    unseen_words: DataFrame, model: LanguageModel, orders: Sequence[int]
) -> DataFrame:
    """Estimate ``gains`` for unseen words by averaging their n-gram gains at the highest of ``orders`` with a match."""
    longest_grams = unseen_words.select(
        F.xxhash64("feature").alias("word"),
        F.length("feature").alias("length"),
        F.explode(_extract_longest_grams("feature", model.max_order)).alias("gram"),
    )
    matched_grams = join_lookup(
        _extract_prefixes(longest_grams, orders), model.grams, ["feature"], "count"
    )
    grouped = matched_grams.select(
        "word", "length", "order", F.inline("gains")
    ).groupBy("word", "length", "order", "lang")
    n_grams = F.when(F.col("order") == 1, F.col("length")).otherwise(
        F.col("length") + 3 - F.col("order")
    )
    mean_gains = grouped.agg((F.sum("gain") / n_grams).cast("int").alias("gain"))
    entries = F.collect_list(F.struct("order", F.struct("lang", "gain").alias("entry")))
    highest_order_gains = F.filter(
        "entries", lambda entry: entry["order"] == F.col("longest")
    )["entry"]
    by_word = mean_gains.groupBy("word").agg(
        F.max("order").alias("longest"), entries.alias("entries")
    )
    gains = by_word.select("word", highest_order_gains.alias("gains"))
    return unseen_words.join(gains, F.xxhash64("feature") == F.col("word")).select(
        "feature", "gains"
    )


def _tally(occurrences: DataFrame) -> DataFrame:
    """Sum ``gain`` and word count ``n`` by document and ``lang``. Words without ``gains`` are kept in ``feature``."""
    entries = occurrences.select(
        "doc_id", "feature", "n", F.posexplode_outer("gains").alias("number", "entry")
    )
    unscored_feature = F.when(F.col("entry").isNull(), F.col("feature")).alias(
        "feature"
    )
    return entries.groupBy(
        "doc_id", unscored_feature, F.col("entry.lang").alias("lang")
    ).agg(
        F.sum(F.col("n") * F.col("entry.gain")).alias("gain"),
        F.sum(F.when(F.col("number") > 0, 0).otherwise(F.col("n"))).alias("n"),
    )


def _select_predictions(scores: DataFrame, model: LanguageModel) -> DataFrame:
    lang_scores = scores.groupBy("doc_id", "lang").agg(
        F.sum("gain").alias("gain"), F.sum("n").alias("n")
    )
    is_scored = F.col("lang").isNotNull()
    doc_scores = lang_scores.groupBy("doc_id").agg(
        F.min(F.when(is_scored, F.struct(-F.col("gain"), "lang")))["lang"].alias(
            "lang"
        ),
        F.max("gain").alias("best"),
        F.sort_array(F.collect_list("gain")).alias("gains"),
        F.sum("n").alias("n_words"),
        F.sum(F.when(is_scored, F.col("n"))).alias("n_scored"),
    )

    def compute_odds(gain: Column) -> Column:
        # Words in a text are far from independent, so scale the log-likelihood by the square root of the word count.
        return F.exp((gain - F.col("best")) / (GAIN_UNITS * F.sqrt("n_words")))

    unscored_lang_odds = (model.n_languages - F.size("gains")) * compute_odds(F.lit(0))
    total_odds = F.aggregate(
        "gains", unscored_lang_odds, lambda acc, gain: acc + compute_odds(gain)
    )
    score = F.col("n_scored") / F.col("n_words") / total_odds
    return doc_scores.select(
        "doc_id",
        F.coalesce("lang", F.lit(model.commonest)).alias("lang_pred"),
        score.alias("score"),
    )
