"""Tests for language identification, using synthetic languages."""

import pytest

from starphrase.llm.language_id import predict, train
from starphrase.settings import BROADCAST_BYTES, scoped_settings
from tests.llm.samples import (
    SYLLABLES,
    make_edge_case_documents,
    collect_by_id,
    make_empty_documents,
    make_text,
    with_clashing_columns,
)
from tests.sample_data import table

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(30)
    ]
    # Add a loanword that has German spelling but appears only in the English training data.
    rows += [
        (30, "schungkeitschungkeitschung", "en"),
        (31, None, "fr"),
        (32, "123", "fr"),
        (33, "zzz", None),
    ]
    rows += [(None, "zzz", "it"), rows[0]]
    return train(
        with_clashing_columns(
            table(spark, "doc_id bigint, text string, lang string", rows)
        )
    )


def test_predicts_held_out_backoff_and_edge_cases_with_and_without_broadcast(
    spark, model
):
    cases = {
        make_text(100 + n, 6, LANGUAGES[n % 3]): LANGUAGES[n % 3] for n in range(60)
    }
    cases |= {make_text(1, 50_000, "de"): "de", make_text(2, 9, "es").upper(): "es"}
    cases |= {
        "schungkeitschungkeitschung": "en",
        "keitschungkeitschungkeit": "de",
        "xxñxx": "es",
        "日本語": "en",
        "1 + 2!": "und",
    }
    docs, expected_texts = make_edge_case_documents(spark, list(cases))
    result = collect_by_id(predict(docs, model))
    with scoped_settings(
        spark, {BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert collect_by_id(predict(docs, model)) == result

    assert (model.n_languages, result.keys()) == (3, expected_texts.keys())
    assert [result[n].lang_pred for n in range(len(cases))] == list(cases.values())
    assert all(0.9 < result[n].score <= 1 for n in range(62))
    assert [result[n][1:] for n in (-1, -2, 65, 66)] == [
        ("und", 0.0),
        ("und", 0.0),
        ("en", 0.0),
        ("und", 0.0),
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    docs = table(
        spark,
        "doc_id bigint, text string, lang string",
        [(0, "same", "nn"), (1, "same", "nb")],
    )
    assert sorted(predict(docs, train(docs)).collect()) == [
        (0, "nb", 0.5),
        (1, "nb", 0.5),
    ]


def test_empty_tables(spark, model):
    assert predict(make_empty_documents(spark), model).collect() == []
    docs = table(spark, "doc_id bigint, text string", [(0, "words")])
    assert predict(docs, train(make_empty_documents(spark))).collect() == [
        (0, "und", 0.0)
    ]
