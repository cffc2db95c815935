"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference implementation."""

import random
import time
from contextlib import suppress
from itertools import combinations
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starphrase.llm import line_dedup
from starphrase.llm.edit_candidates import edit_candidates
from starphrase.llm.line_dedup import dedup_lines, fingerprint_lines
from starphrase.workspace import Scratch
from tests.llm.samples import (
    replace_words,
    make_edge_case_documents,
    collect_by_id,
    brute_force_components,
    make_empty_documents,
    make_text,
    words,
)
from tests.sample_data import table


def split_words(line):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower())


def fingerprint(line):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in set(split_words(line))]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_similarity(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    max_length = max(len(first), len(second))
    return (max_length - row[-1]) / max_length


def brute_force(texts, max_distance=64, min_similarity=0.8):
    lines = {
        (doc_id, pos): line
        for doc_id, text in texts.items()
        for pos, line in enumerate(text.split("\n"))
    }
    simhashes = {
        key: fingerprint(line) for key, line in lines.items() if split_words(line)
    }
    pairs = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    ]
    tokens = {key: split_words(line) for key, line in lines.items()}

    def is_similar(*pair):
        return (
            min(map(len, pair)) / max(map(len, pair)) >= min_similarity
            and edit_similarity(*pair) >= min_similarity
        )

    roots = brute_force_components(
        lines, [(a, b) for a, b in pairs if is_similar(tokens[a], tokens[b])]
    )
    return {
        doc_id: "\n".join(
            line
            for key, line in lines.items()
            if key[0] == doc_id and roots[key] == key
        )
        for doc_id in texts
    }


def test_matches_brute_force_when_skewed_buckets_are_split(
    spark, nothing_is_small, monkeypatch
):
    for name, value in {
        "SAMPLE_STEP": 1,
        "CROWDED_IN_SAMPLE": 12,
        "CHAIN_NODES": 7,
        "TILE_NODES": 5,
    }.items():
        monkeypatch.setattr(f"starphrase.llm.linking.{name}", value)
    base = make_text(1, 70)
    # Reversing the words preserves the fingerprint. This line is the most frequent, so it ranks first in every
    # bucket without matching the other lines.
    reversed_line = " ".join(reversed(base.split()))
    texts = [
        f"{make_text(100 + n, 9)}\n{replace_words(base, n, 2 * n)}\n---\n\n{reversed_line}"
        for n in range(30)
    ]
    texts += [
        "Hello, World!\nhello   world\r\nÉté 2024\néTÉ; 2024\nété 2025",
        make_text(2, 20_000),
    ]
    docs_df, texts_by_id = make_edge_case_documents(spark, texts)

    result = collect_by_id(dedup_lines(docs_df))
    expected = brute_force(texts_by_id)
    assert {doc_id: row.text for doc_id, row in result.items()} == expected
    assert result[30][1:] == ("Hello, World!\nÉté 2024\nété 2025", 5, 2)
    assert 10 < sum(result[n].n_removed == 2 for n in range(30))


@pytest.mark.parametrize("min_similarity", [0.8, 0.6])
def test_finds_all_near_duplicates_regardless_of_edit_position(
    spark, monkeypatch, min_similarity
):
    monkeypatch.setattr("starphrase.llm.edit_candidates.GRAMS_PER_PASS", 5000)
    rng, texts = random.Random(1), []
    for length in range(1, 42):
        # Evenly spaced edits break the most n-grams: one substitution, deletion or insertion per five words.
        for edit_type, (step, edit) in enumerate([(5, "new"), (5, ""), (4, "{} new")]):
            line = [f"w{length}k{edit_type}p{pos}" for pos in range(length)]
            texts += [
                " ".join(line),
                " ".join(
                    edit.format(w) if n % step == 2 else w for n, w in enumerate(line)
                ),
            ]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(3, 11))) for _ in range(200)]

    result = collect_by_id(
        dedup_lines(
            table(spark, "doc_id bigint, text string", [*enumerate(texts)]),
            None,
            min_similarity,
        )
    )
    expected = brute_force(dict(enumerate(texts)), min_similarity=min_similarity)
    assert {doc_id: row.text for doc_id, row in result.items()} == expected


def test_removes_all_single_word_edits_unless_max_distance_is_set(spark):
    lines = [make_text(length, length) for length in range(5, 60)]
    texts = {
        0: "\n".join(lines),
        1: "\n".join(replace_words(line, 2) for line in lines),
    }
    docs_df = table(spark, "doc_id bigint, text string", list(texts.items()))
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(dedup_lines(docs_df)).items()
    } == {0: texts[0], 1: ""}
    assert (
        collect_by_id(dedup_lines(docs_df, max_distance=3))[1].text
        == brute_force(texts, max_distance=3)[1]
        != ""
    )


def collect_candidates(spark, lines):
    docs_df = table(
        spark, "doc_id bigint, text string", [*enumerate(map(" ".join, lines))]
    )
    nodes_df = line_dedup._hash_lines(docs_df).selectExpr(
        "doc_id AS node", "1 AS copies", "length", "hashes"
    )
    with Scratch(spark, "test") as scratch:
        return {
            row.node
            for row in edit_candidates(scratch.store(nodes_df), scratch, 0.8).collect()
        }


def test_lines_sharing_only_short_ngrams_are_not_candidates(spark):
    line, other = ([f"{letter}{pos}" for pos in range(60)] for letter in "ab")
    trigram_lines = [
        [f"x{start}", *line[start : start + 3], f"y{start}"] for start in range(58)
    ]
    assert collect_candidates(spark, [other, other[3:], line, *trigram_lines]) == {0, 1}


def test_outline_prefilter_skips_full_comparison_only_for_non_matches(
    spark, monkeypatch
):
    base = [f"w{pos}" for pos in range(400)]

    def hash_to_symbol(word):
        return xxh64_intdigest(word.encode(), 42) % line_dedup.OUTLINE_SYMBOLS

    collisions = {hash_to_symbol(f"t{i}"): f"t{i}" for i in range(5000)}
    lines = [
        base,
        base[80:],
        [collisions[hash_to_symbol(word)] for word in base],
        base[81:],
        base[100:] + base[:100],
    ]
    docs_df = table(
        spark, "doc_id bigint, text string", [*enumerate(map(" ".join, lines))]
    )
    matcher = line_dedup._EditMatcher(docs_df, 64, 0.8)
    contents_df = matcher.with_content(
        docs_df.selectExpr("doc_id", "array(struct(0 AS place)) AS units")
    )
    pairs_df = contents_df.crossJoin(
        contents_df.filter("doc_id = 0").select(F.col("content").alias("other"))
    )

    def collect_matches(df):
        return dict(
            df.select(
                "doc_id", matcher.is_similar(F.col("content"), F.col("other"))
            ).collect()
        )

    assert collect_matches(pairs_df) == {0: True, 1: True, 2: False, 3: False, 4: False}
    monkeypatch.setattr(
        line_dedup._LineMatcher,
        "is_similar",
        lambda *_: F.raise_error("compared word by word"),
    )
    assert collect_matches(pairs_df.filter("doc_id > 2")) == {3: False, 4: False}


def test_candidate_search_shuffles_far_fewer_records_than_input_words(spark):
    lines = [[f"w{i}p{pos}" for pos in range(500)] for i in range(100)]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "candidates")
    try:
        assert collect_candidates(spark, [*lines, lines[7][20:]]) == {7, 100}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("candidates")
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
    assert (
        0
        < sum(attempt.shuffleWriteRecords() for attempt in attempts)
        < sum(map(len, lines)) / 10
    )


def test_frequent_and_rare_ngrams_both_count_toward_overlap(spark, monkeypatch):
    # NOTE: The frequency key must match the name of edit_candidates.FREQUENT_IN_SAMPLE for the patch to work.
    for name, value in {
        "SAMPLE_STEP": 2,
        "FREQUENT_IN_SAMPLE": 8,
        "ROW_BITS": 3,
    }.items():
        monkeypatch.setattr(f"starphrase.llm.edit_candidates.{name}", value)
    common_prefix = [f"c{pos}" for pos in range(9)]
    lines = [[*common_prefix, *[f"w{i}p{pos}" for pos in range(41)]] for i in range(60)]
    # Replacing every fifth word leaves barely enough shared n-grams, and the first of those are frequent.
    near_duplicate = [
        "new" if pos % 5 == 4 else word for pos, word in enumerate(lines[37])
    ]
    assert collect_candidates(spark, [*lines, near_duplicate]) == {37, 60}


def test_substring_is_candidate_only_when_lengths_are_similar(spark):
    lines = [
        [f"w{length}p{pos}" for pos in range(length)]
        for length in [*range(5, 330), 70_000]
    ]
    assert len(
        collect_candidates(spark, [*lines, *[line[len(line) // 5 :] for line in lines]])
    ) == 2 * len(lines)
    assert (
        collect_candidates(spark, [*lines, *[line[: len(line) // 2] for line in lines]])
        == set()
    )


def test_sketches_distinguish_repetitive_lines(spark):
    lines = ["ha " * count + "ho " * (1000 - count) for count in (600, 400, 398, 100)]
    docs_df = table(spark, "doc_id bigint, text string", [*enumerate(lines)])
    nodes_df = line_dedup._hash_lines(docs_df).selectExpr(
        "doc_id AS node", "1 AS copies", "length", "hashes"
    )
    is_near = line_dedup._EditMatcher(docs_df, 64, 0.8).is_near(
        F.col("sketch"), F.col("other")
    )
    with Scratch(spark, "test") as scratch:
        candidates_df = edit_candidates(scratch.store(nodes_df), scratch, 0.8)
        pairs_df = candidates_df.crossJoin(
            candidates_df.filter("node = 0").select(F.col("sketch").alias("other"))
        )
        assert dict(pairs_df.select("node", is_near).collect()) == {
            0: True,
            1: True,
            2: False,
            3: False,
        }


def test_matches_brute_force_on_repetitive_lines_with_frequent_ngrams(
    spark, monkeypatch
):
    # NOTE: The frequency key must match the name of edit_candidates.FREQUENT_IN_SAMPLE for the patch to work.
    for name, value in {
        "SAMPLE_STEP": 2,
        "FREQUENT_IN_SAMPLE": 30,
        "GRAMS_PER_PASS": 1000,
    }.items():
        monkeypatch.setattr(f"starphrase.llm.edit_candidates.{name}", value)
    rng = random.Random(2)
    repeat_limits = [12] * 90 + [60] * 40
    lines = [
        [f"{word} " * rng.randint(1, limit) for word in rng.sample("abcde", 3)]
        for limit in repeat_limits
    ]
    texts = dict(enumerate(map("".join, lines)))
    result = collect_by_id(
        dedup_lines(table(spark, "doc_id bigint, text string", [*texts.items()]))
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == brute_force(texts)
    assert 10 < sum(row.n_removed for row in result.values()) < 100


def test_line_shuffle_files_are_cleaned_up_before_candidate_search(spark, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in [
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ]:
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def get_new_shuffle_bytes():
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in existing_files
        )

    def spy_edit_candidates(*args, **kwargs):
        deadline = time.monotonic() + 10
        while get_new_shuffle_bytes() >= n_words and time.monotonic() < deadline:
            time.sleep(0.1)
        remaining_bytes.append(get_new_shuffle_bytes())
        return edit_candidates(*args, **kwargs)

    lines = [" ".join(f"w{i}p{pos}" for pos in range(500)) for i in range(100)]
    existing_files = get_shuffle_file_sizes()
    remaining_bytes = []
    n_words = 500 * len(lines)
    monkeypatch.setattr(line_dedup, "edit_candidates", spy_edit_candidates)
    dedup_lines(table(spark, "doc_id bigint, text string", [*enumerate(lines)]))
    assert remaining_bytes[0] < n_words


def test_tokenization_matches_reference_across_unicode_scripts(spark):
    lines = [
        " a  b ,c. ",
        "½ µm²ª_x×y÷z",
        "abcЖук жукabc 𝒜b e\u0301 \u0301",
        "a\tb\xa0c\xadd",
        "...",
        "",
    ]
    lines += [separator.join(map(chr, range(0x180))) for separator in ("", " ")]
    df = table(spark, "text string", [(line,) for line in lines])
    assert dict(df.select("text", line_dedup._words(F.col("text"))).collect()) == {
        n: split_words(n) for n in lines
    }


def test_fingerprints_match_reference_for_short_and_very_long_lines(spark):
    lines = [
        "One",
        "two words",
        make_text(3, 500),
        " ".join(f"w{i}" for i in range(40_000)),
    ]
    result_df = fingerprint_lines(
        table(
            spark, "doc_id bigint, text string", [(0, "\n".join([*lines, "...", ""]))]
        )
    )
    assert {row.place: row.sketch % 2**64 for row in result_df.collect()} == dict(
        enumerate(map(fingerprint, lines))
    )


def test_optimized_word_level_edit_similarity_matches_reference(spark):
    base, long_line = words(4, 20), words(5, 100_000)
    variants = [
        base,
        base[4:],
        base[5:],
        ["x", *base[:9], *base[10:], "y"],
        [*base[3:], *base[:3]],
        base[::-1],
        ["x"],
    ]
    pairs = [(base, variant) for variant in variants] + [
        (variant, base) for variant in variants
    ]
    df = table(
        spark,
        "a array<string>, b array<string>",
        [*pairs, (long_line, [*long_line[:500], *long_line[501:]])],
    )
    result_df = df.select(
        line_dedup._LineMatcher(df, 3, 0.8).is_similar(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in result_df.collect()] == [
        *[edit_similarity(*pair) >= 0.8 for pair in pairs],
        True,
    ]


def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(spark):
    flipped = [
        (sum(1 << bit for bit in bits),) for bits in combinations(range(0, 63, 4), 3)
    ]
    df = table(spark, "sketch bigint", [(0,), *flipped, (-(2**63),)])
    bucket_rows = df.select(
        *[line_dedup._LineMatcher(df, 3, 0.8).buckets(n) for n in (10, 10**9, 10**13)]
    ).collect()
    assert [len(buckets) for buckets in bucket_rows[0]] == [4, 10, 35]
    assert all(
        set(keys) & set(base_keys)
        for row in bucket_rows
        for keys, base_keys in zip(row, bucket_rows[0])
    )


def test_handles_empty_input_without_python_workers(spark, monkeypatch):
    docs_df = make_empty_documents(spark)
    monkeypatch.delattr(type(docs_df), "mapInArrow")
    assert dedup_lines(docs_df).collect() == []
