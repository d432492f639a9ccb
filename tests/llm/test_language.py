"""Test language identification on held-out documents and ambiguous texts."""

from __future__ import annotations

import zlib

from loanloom.llm import jobs
from loanloom.llm.language import identify_languages, train_dictionaries
from loanloom.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import read_rows, rows

DICTIONARIES = {
    "aa": generate_text(1, 300).encode(),
    "bb": generate_text(2, 300).encode(),
}
PREDICTION_EXPR = "struct(lang_pred, rejected)"


def test_identifies_languages_of_held_out_documents(spark, given):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(given, "documents")}
    result = jobs.predict_languages(spark, given).toArrow().to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in result
    )
    assert len(result) == len(labels) and all(0 <= row["score"] <= 1 for row in result)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in result if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
    assert sum(row["rejected"] for row in result) / len(result) <= 0.01


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    dictionaries = train_dictionaries(docs, snippets=8)
    assert sorted(dictionaries) == ["de", "en", "es", "fr"]
    assert max(map(len, dictionaries.values())) < 3_000
    assert train_dictionaries(docs.repartition(7), snippets=8) == dictionaries


def test_rejects_low_margin_predictions_and_texts_without_letters(spark):
    mixed_language_text = (
        f"{generate_text(1, 20)}{' 12' * 50_000} {generate_text(2, 200)}"
    )
    docs = documents(
        spark,
        [
            generate_text(1, 30).upper(),
            mixed_language_text,
            "漢字",
            "12 + 3!",
            "",
            None,
        ],
    )
    expected = [("aa", False), ("bb", False), ("aa", True), *[("und", True)] * 3]
    assert collect_by_id(
        identify_languages(docs, DICTIONARIES), PREDICTION_EXPR
    ) == dict(enumerate(expected))


def test_handles_one_or_zero_languages(spark):
    docs = documents(spark, [generate_text(1, 30)])
    single_language_df = identify_languages(docs, {"aa": DICTIONARIES["aa"]})
    assert collect_by_id(single_language_df, PREDICTION_EXPR) == {0: ("aa", False)}
    assert train_dictionaries(docs.selectExpr("*", "NULL AS lang")) == {}
    assert collect_by_id(identify_languages(docs, {}), PREDICTION_EXPR) == {
        0: ("und", True)
    }


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(
        spark, generate_text(2, 30), ["lang", "score", "rejected", "lang_pred", "draw"]
    )
    result = identify_languages(docs, train_dictionaries(docs))
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "lang_pred") == [
        (None, "x"),
        (1, "und"),
        (1, "x"),
        (1, "x"),
    ]
    assert identify_languages(
        docs.limit(0), train_dictionaries(docs.limit(0))
    ).isEmpty()
