"""Test each corpus pipeline stage on synthetic documents with one injected defect each."""

import struct
import textwrap

from tokenizers import Tokenizer

import corpus_pipeline
from starphrase.llm.tokenizer_files import tokenizer_path
from starphrase.workspace import store
from tests.llm.samples import (
    replace_words,
    collect_by_id,
    make_empty_documents,
    make_text,
    with_clashing_columns,
)
from tests.sample_data import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = make_text(50, 8)
    benchmark_item = make_text(51, 30)
    texts = {n: f"{make_text(n, 60)}\n{footer}" for n in range(6)} | {
        6: make_text(6, 30_000)
    }
    texts |= {
        10: None,
        11: "",
        12: "12 345",
        13: "日本語",
        20: texts[1],
        30: textwrap.fill(make_text(2, 60)),
    }
    texts |= {40: f"{make_text(40, 20)} {benchmark_item} {make_text(41, 20)}"}
    rows = [
        (n, text, None if n in (5, 13) else "en", None, None)
        for n, text in texts.items()
    ]
    docs = with_clashing_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, rows[0], (None, make_text(60, 9), "en", "site", 1)],
        )
    )
    table(spark, ITEMS_SCHEMA, [(0, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected_ids = set(texts)
    input_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12, 13}, {20}, {30}, {40}, set()], strict=True
    ):
        assert docs.dtypes == input_dtypes
        stage_input, docs = collect_by_id(docs.dropDuplicates(["doc_id"])), store(
            stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}"
        )
        expected_ids -= dropped_ids
        assert collect_by_id(docs).keys() == expected_ids, name

    assert [stage_input[n].text for n in range(7)] == [
        texts[0],
        *[make_text(n, 60) for n in range(1, 6)],
        texts[6],
    ]
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == "extra"
        for row in stage_input.values()
    )
    reference = Tokenizer.from_file(tokenizer_path(corpus_pipeline.TOKENIZER))
    for doc_id, row in collect_by_id(docs).items():
        ids = reference.encode(stage_input[doc_id].text).ids
        assert (row.packed_ids, row.n_tokens, row.text) == (
            struct.pack(f"<{len(ids)}I", *ids),
            len(ids),
            stage_input[doc_id].text,
        )


def test_fully_removes_near_duplicate_with_one_edit_per_line(spark, tmp_path):
    lines = [make_text(n, 10 + 5 * n) for n in range(12)]
    texts = [
        "\n".join(lines),
        "\n".join(replace_words(line, n) for n, line in enumerate(lines)),
        make_text(20, 60),
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "site", len(text)) for n, text in enumerate(texts)],
    )
    for name in ("line_dedup", "simhash_near_dedup"):
        docs = store(
            dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)),
            f"{tmp_path}/{name}",
        )
    assert {doc_id: row.text for doc_id, row in collect_by_id(docs).items()} == {
        0: texts[0],
        2: texts[2],
    }


def test_downstream_stages_handle_nulls_and_duplicates_independently(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (1, None, None, None, None),
        (2, "", "en", "site", 0),
        (None, "x", "en", "site", 1),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    table(spark, ITEMS_SCHEMA, [(0, make_text(1, 9))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[1:], [rows[1:3], rows[:1], rows[1:3]]
    ):
        assert stage(spark, docs, str(tmp_path)).orderBy("doc_id").collect() == expected


def test_empty_tables_pass_through_the_whole_pipeline(spark, tmp_path):
    make_empty_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, ITEMS_SCHEMA, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
