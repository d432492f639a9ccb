"""Test each stage of the corpus pipeline. The credential in the test data is fake."""

from __future__ import annotations

import json

import pytest

import corpus_pipeline
from loanloom.sizing import create_local_df
from loanloom.storage import materialize
from tests.llm.support import collect_by_id
from tests.support import read_rows, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def docs(spark, tiny):
    english_texts = [
        doc["text"] for doc in read_rows(tiny, "documents") if doc["lang"] == "en"
    ]
    words = " ".join(english_texts).split()
    clean_text, contaminated_text, credential_text, null_id_text = (
        " ".join(words[start::40]) for start in range(4)
    )
    texts = [
        *[(1, clean_text)] * 2,
        (2, "12345 ?"),
        (3, None),
        (4, ""),
        (5, f"{clean_text} and more"),
        (6, f"{contaminated_text} {read_rows(tiny, 'benchmark')[0]['text']}"),
        (7, f"password=made-up {credential_text}"),
        (None, null_id_text),
    ]
    df = create_local_df(
        spark, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA
    )
    conflicting_columns = (
        "row",
        "score",
        "rejected",
        "kept",
        "leaks",
        "secrets",
        "input_ids",
    )
    return df.selectExpr("*", *(f"'own' AS {name}" for name in conflicting_columns))


def test_each_stage_filters_or_redacts_expected_documents(spark, tiny, docs):
    expected_ids_by_stage = [[1, 1, 5, 6, 7], [1, 6, 7], [1, 7], [1, 7]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result = materialize(stage(spark, docs, tiny))
        assert result.dtypes == docs.dtypes
        assert rows(result, "doc_id", "secrets") == [
            (doc_id, "own") for doc_id in (None, *expected_ids)
        ]
        docs = result
    assert collect_by_id(docs, "left(text, 11)")[7] == "[REDACTED] "
    assert collect_by_id(docs, "n_chars = length(text)")[7]
    encoded_df = corpus_pipeline.encode(spark, docs, tiny)
    assert rows(encoded_df, "doc_id", "n_tokens > 100") == [
        (None, True),
        (1, True),
        (7, True),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_tables_and_texts(spark, tiny, docs, stage):
    assert stage(spark, docs.limit(0), tiny).isEmpty()
    retained_ids = rows(stage(spark, docs.filter("doc_id IN (3, 4)"), tiny), "doc_id")
    assert retained_ids == (
        [] if stage is corpus_pipeline.keep_identified else [(3,), (4,)]
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tiny, given, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], set()

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            started_stages.append(divisor)
            if divisor in failing_stages:
                raise InterruptedError
            return docs.filter(f"doc_id % {divisor} = 0")

        return f"multiples_of_{divisor}", stage

    def run_pipeline(data_dir=tiny, **options):
        started_stages.clear()
        return rows(
            corpus_pipeline.run(spark, data_dir, str(tmp_path), **options), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, (2, 3, 5)))
    )
    expected = run_pipeline(resume=True)
    assert expected and started_stages == [2, 3, 5]

    # Stale downstream outputs from the first run still exist and must not be reused on resume.
    failing_stages.add(3)
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline(resume=True) == expected and started_stages == [3, 5]
    assert run_pipeline(resume=True) == expected and started_stages == []

    with pytest.raises(ValueError, match="another input"):
        run_pipeline(given, resume=True)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, (2, 7, 3, 5)))
    )
    with pytest.raises(ValueError, match="other stages"):
        run_pipeline(resume=True)
