"""Test co-training on synthetic pages, evaluated against held-out labels."""

from starphrase.llm.quality import score_documents
from tests.llm.samples import (
    collect_by_id,
    make_empty_documents,
    make_text,
    with_clashing_columns,
)
from tests.sample_data import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_row(doc_id, text, source):
    return doc_id, text, "en", source, text and len(text)


def test_separates_low_quality_text_from_prose_with_edge_case_rows_and_labels(spark):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: "buy " * 60,
    ]
    texts = [make_text(n, 40 + n % 50) for n in range(600)]
    rows = [
        make_document_row(
            n, text if n % 4 else corruptions[n % 3](text), f"site{n % 7}"
        )
        for n, text in enumerate(texts)
    ]
    rows += [
        (600, None, None, None, None),
        make_document_row(601, "x", ""),
        make_document_row(602, make_text(1, 60_000), "site1"),
        make_document_row(None, "lost", "x"),
        rows[1],
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, 0),
        (None, 1),
        (600, None),
        (601, 7),
        (999, 0),
    ]

    docs = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    result = collect_by_id(
        score_documents(
            docs,
            with_clashing_columns(table(spark, LABELS_SCHEMA, labels)),
            max_labelled=200,
            exchanges=1,
        )
    )
    assert sorted(result) == list(range(603))
    assert all(0 <= score <= 1 for row in result.values() for score in row[1:])
    assert (
        sum((result[n].quality_score >= 0.5) == (n % 4 > 0) for n in range(300, 600))
        >= 297
    )
    assert (
        sum((result[n].quality_score - (n % 4 > 0)) ** 2 for n in range(300, 600)) / 300
        < 0.01
    )


def test_content_view_learns_unseen_spam_from_page_view_pseudo_labels(spark):
    def get_spam_word(n):
        return "casino" if n < 400 else "pillsy"

    rows = [
        make_document_row(
            n,
            f"{make_text(n, 30)} {'garden' if n % 2 else get_spam_word(n)}",
            "library" if n % 2 else "farm",
        )
        for n in range(900)
    ]
    rows = [
        make_document_row(n, text.replace("garden", make_text(-n, 1)), source)
        for n, text, _, source, _ in rows
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(400)])

    def count_flagged_by_content(exchanges):
        result = collect_by_id(
            score_documents(docs, labels, exchanges=exchanges, per_exchange=100)
        )
        return sum(result[n].quality_content_score < 0.5 for n in range(400, 900, 2))

    assert count_flagged_by_content(0) < 50 and count_flagged_by_content(1) > 225


def test_empty_tables(spark):
    assert (
        score_documents(
            make_empty_documents(spark), table(spark, LABELS_SCHEMA, [(0, 1)])
        ).collect()
        == []
    )
    unlabelled = score_documents(
        table(spark, DOCUMENTS_SCHEMA, [make_document_row(0, "text", "site")]),
        table(spark, LABELS_SCHEMA, []),
    )
    assert unlabelled.collect() == [(0, 0.5, 0.5, 0.5)]
