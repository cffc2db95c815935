"""Compare column expressions with plain Python equivalents and MLlib's text transformers."""

import re
from urllib.parse import unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from starphrase.functions.fields import parse_version
from starphrase.functions.names import decode_app_name
from starphrase.functions.numbers import exact_product
from starphrase.functions.ratings import parse_rating
from starphrase.functions.text import ngrams, normalize_text, tokenize
from starphrase.operators.phrases import with_tokens
from starphrase.operators.reviews import drop_short_text
from starphrase.operators.stop_words import (
    default_stop_lists,
    global_stop_words,
    per_app_stop_words,
)
from starphrase.sources.tables import Tables
from tests.sample_data import table

TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from("abAZ é1'\n.İ🙂") | st.characters(codec="utf-8")),
    min_size=60,
    max_size=60,
)
ENCODED_NAME_FRAGMENTS = (
    "a + % é z %20 %25 %2b %C3 %a9 %E2 %82 %ED %A0 %F0 %9F %FF".split()
)
ENCODED_NAMES_STRATEGY = st.lists(
    st.lists(st.sampled_from(ENCODED_NAME_FRAGMENTS), max_size=6).map("".join),
    min_size=150,
    max_size=150,
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression("value")).collect()]


@given(TEXTS_STRATEGY)
def test_tokenize_and_normalize_extract_lowercase_letter_sequences(spark, texts):
    expected = [re.findall("[a-z]+", text.lower()) for text in texts]
    assert evaluate_expression(spark, tokenize, texts) == expected
    assert evaluate_expression(spark, normalize_text, texts) == [
        " ".join(tokens) for tokens in expected
    ]
    assert (
        evaluate_expression(spark, lambda text: tokenize(normalize_text(text)), texts)
        == expected
    )


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_ngrams_returns_all_windows_of_n_tokens(spark, n):
    arrays = [list("abcabc"[:length]) for length in range(7)]
    expected = [
        [" ".join(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        for tokens in arrays
    ]
    assert (
        evaluate_expression(
            spark, lambda tokens: ngrams(tokens, n), arrays, "array<string>"
        )
        == expected
    )


@pytest.mark.parametrize(("min_chars", "kept"), [(2, ["ok", "x 1 y"]), (3, ["x 1 y"])])
def test_drop_short_text_checks_length_after_normalization(spark, min_chars, kept):
    df = table(
        spark,
        "content string",
        [(text,) for text in (None, "", "!!! 5", "k!!", "ok", "x 1 y")],
    )
    assert [
        row.content for row in drop_short_text(df, min_chars=min_chars).collect()
    ] == kept


def test_text_pipeline_matches_mllib(spark, odd_dir):
    stop_lists = default_stop_lists(spark, extra=["Zorvane"])
    df = drop_short_text(Tables(spark, odd_dir).read("reviews")).withColumn(
        "clean", normalize_text("content")
    )
    for stage in (
        Tokenizer(inputCol="clean", outputCol="split"),
        StopWordsRemover(
            inputCol="split",
            outputCol="kept",
            stopWords=[row.word for row in stop_lists.collect()],
        ),
        NGram(n=2, inputCol="kept", outputCol="expected"),
    ):
        df = stage.transform(df)
    assert (
        with_tokens(df, global_stop_words(stop_lists))
        .filter(ngrams("tokens") != F.col("expected"))
        .isEmpty()
    )


def test_per_app_stop_words_exclude_global_only_words(spark):
    df = table(spark, "content string", [("The subway app rocks",)])
    stop_lists = default_stop_lists(spark)
    assert with_tokens(df, global_stop_words(stop_lists)).first().tokens == ["rocks"]
    assert with_tokens(df, per_app_stop_words(stop_lists)).first().tokens == [
        "subway",
        "rocks",
    ]


def test_parse_rating_truncates_decimals_and_returns_null_for_invalid_input(spark):
    ratings = {
        "5": 5,
        "5.0": 5,
        "5.": 5,
        "4.7": 4,
        "+4": 4,
        " 3 ": 3,
        "-1": -1,
        "17": 17,
        "007": 7,
        "0" * 30: 0,
    }
    invalid = [
        "",
        "abc",
        "NaN",
        "1e0",
        "5d",
        "4.7x",
        "2147483648",
        ".5",
        ".",
        "\N{NO-BREAK SPACE}5",
        "٥",
        None,
    ]
    assert evaluate_expression(spark, parse_rating, [*ratings, *invalid]) == [
        *ratings.values(),
        *[None] * len(invalid),
    ]


def test_parse_rating_accepts_numeric_scores(spark):
    assert evaluate_expression(
        spark, parse_rating, [5.0, 4.7, float("nan"), None], "double"
    ) == [5, 4, None, None]


@given(ENCODED_NAMES_STRATEGY)
def test_decode_app_name_matches_urllib(spark, names):
    assert evaluate_expression(spark, decode_app_name, names) == [
        unquote(name) for name in names
    ]


def test_parse_version_requires_three_numeric_components(spark):
    versions = ["3.10.1", "03.9.0", "2.4.0-beta", "1.2", "1.2.3\n", "", None]
    assert evaluate_expression(spark, parse_version, versions) == [
        [3, 10, 1],
        [3, 9, 0],
        *[None] * 5,
    ]


def test_products_of_large_counts_are_exact(spark):
    large = 10**17 + 1
    assert evaluate_expression(
        spark, lambda value: exact_product(value, value), [large], "bigint"
    ) == [large * large]
