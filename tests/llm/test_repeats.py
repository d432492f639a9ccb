"""Test line and passage deduplication against a sequential scan of the corpus."""

from __future__ import annotations

import random
import re

import pytest

from loanloom.llm import jobs, repeats
from loanloom.llm.repeats import (
    LINE_DELIMITER,
    PARAGRAPH_DELIMITER,
    SENTENCE_OR_LINE_DELIMITER,
    remove_repeats,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import read_rows, rows


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("hot_rows", [3, 100, 100_000])
def test_keeps_only_first_occurrence_of_duplicate_lines(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(repeats, "HOT_KEY_ROWS", hot_rows)
    rng = random.Random(0)
    pool = [f"{generate_text(n, 3)} é😀" for n in range(400)] + ["the hot line"] * 200
    formatters = (str, str.upper, lambda line: line.replace(" ", " \t"))
    corpus = [
        [rng.choice(formatters)(rng.choice(pool)) + "\n" for _ in range(12)]
        for _ in range(60)
    ]
    seen, expected = set(), {}
    for doc_id, lines in enumerate(corpus):
        expected[doc_id] = ""
        for line in lines:
            if (normalized := tuple(line.lower().split())) not in seen:
                seen.add(normalized)
                expected[doc_id] += line
    result = remove_repeats(
        documents(spark, map("".join, corpus)).repartition(5), LINE_DELIMITER
    )
    assert collect_by_id(result, "text") == expected


def test_removed_spans_record_offsets_and_retained_occurrence(spark):
    docs = documents(
        spark, ["é one\n\ntwo\nlines\n\nthree", "😀\n\nTwo lines\n\nthree\n\nfour"]
    )
    removed_spans = collect_by_id(remove_repeats(docs, PARAGRAPH_DELIMITER), "removed")
    assert removed_spans == {0: [], 1: [(3, 21, 0, 7, "passage")]}
    ranked_df = remove_repeats(
        docs.selectExpr("*", "-doc_id AS age"), PARAGRAPH_DELIMITER, rank="age"
    )
    assert collect_by_id(ranked_df, "removed") == {0: [(7, 23, 1, 3, "passage")], 1: []}


def test_removes_inline_passage_and_keeps_short_phrases(spark):
    sentences = [f"{generate_text(n, 9)}. " for n in range(7)]
    passage = "".join(sentences)
    long_text = generate_text(50, 40_000)
    texts = [
        f"Yes. {passage}",
        f"Yes. {long_text} {passage}own end",
        "Yes. Nothing else.",
    ]
    cleaned = collect_by_id(
        remove_repeats(documents(spark, texts), min_chars=120), "text"
    )
    assert cleaned == {
        0: texts[0],
        1: f"Yes. {long_text} {sentences[0]}own end",
        2: texts[2],
    }


@pytest.mark.parametrize(
    "unit_end", [SENTENCE_OR_LINE_DELIMITER, LINE_DELIMITER, PARAGRAPH_DELIMITER]
)
def test_removes_short_duplicate_lines_with_any_delimiter(spark, unit_end):
    docs = documents(spark, ["Hi. Bye.\n\nMenu\n\none", "two\n\nHI.  bye.\n\nmenu"])
    removed_spans = collect_by_id(
        remove_repeats(docs, unit_end, min_chars=120, passage_words=50), "removed"
    )
    assert removed_spans == {0: [], 1: [(5, 20, 0, 0, "line")]}


def test_distinguishes_short_lines_from_phrases_and_passages(spark):
    passage = f"Menu\n{generate_text(1, 40)}\n"
    cases = [
        (f"Yes. No. Well.\n{passage}", f"Yes. No. Well.\n{passage}", []),
        ("First. Yes.\nMenu\nNo. Last.", "First. Yes.\nNo. Last.", ["line"]),
        ("No. Yes.\nWell.\nown\nWell.", "No. Yes.\nWell.\nown\n", ["line"]),
        (f"{passage}mine\nMenu", "mine\n", ["passage", "line"]),
        ("So... what\nSo… what", "So... what\n", ["line"]),
    ]
    docs = documents(spark, [text for text, *_ in cases])
    result = remove_repeats(docs, min_chars=120, passage_words=50)
    expected = {
        doc_id: (cleaned, ",".join(kinds))
        for doc_id, (_, cleaned, kinds) in enumerate(cases)
    }
    assert (
        collect_by_id(result, "struct(text, array_join(removed.kind, ','))") == expected
    )


@pytest.mark.parametrize("sentence_words", [7, 30, 1_000])
def test_detects_duplicate_passages_regardless_of_sentence_boundaries(
    spark, sentence_words
):
    rng = random.Random(sentence_words)

    def generate_sentences(num_words):
        words = generate_text(rng.getrandbits(60), num_words).split()
        return "".join(
            f"{w[:3]}{'.' * (rng.random() < 1 / sentence_words)} " for w in words
        )

    passages = [generate_sentences(51) for _ in range(150)]
    doc_parts = [
        (generate_sentences(40), passage, generate_sentences(40))
        for passage in passages * 2
    ]
    docs = documents(spark, map("".join, doc_parts))
    removed_spans = collect_by_id(
        remove_repeats(docs, min_chars=1_000, passage_words=50), "removed"
    )
    for doc_id, passage in enumerate(passages):
        ((start, end, kept_doc_id, _, kind),) = removed_spans[doc_id + len(passages)]
        assert (removed_spans[doc_id], kept_doc_id, kind) == ([], doc_id, "passage")
        removed_text = "".join(doc_parts[doc_id + len(passages)])[start:end]
        assert " ".join(passage.split()[15:-15]) in removed_text


def test_line_wrapping_preserves_offsets_in_edge_case_texts(spark):
    long_line = f"{generate_text(1, 20)} ¨ﬁ´ {' '.join(EDGE_CASE_TEXTS[3:])} {generate_text(2, 20)}"
    texts = [
        long_line,
        long_line.replace(" ", "\u2003 "),
        "la " * 70,
        "own " + "la " * 51,
        None,
    ]
    cleaned = collect_by_id(
        remove_repeats(documents(spark, texts), min_chars=40, passage_words=50), "text"
    )
    assert (cleaned[0], cleaned[1], cleaned[4]) == (long_line, "", None)
    assert cleaned[3].startswith("own") and len(cleaned[3].split()) <= 30
    with pytest.raises(ValueError, match="at least 10"):
        remove_repeats(documents(spark, texts), passage_words=3)


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(
        spark, "same\nsame\n", ["removed", "source", "units", "first"]
    )
    result = remove_repeats(docs)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text") == [
        (None, ""),
        (1, None),
        (1, "same\n"),
        (1, "same\n"),
    ]
    blank_docs = documents(spark, ["", " ", " "])
    assert collect_by_id(remove_repeats(blank_docs), "text") == collect_by_id(
        blank_docs, "text"
    )
    assert remove_repeats(docs.limit(0)).isEmpty()


def test_job_removes_exactly_the_reported_spans(spark, given):
    originals = {doc["doc_id"]: doc["text"] for doc in read_rows(given, "documents")}
    result = jobs.repeated_passages(spark, given).toArrow().to_pylist()
    assert len(result) == len(originals)
    assert 0.05 < sum(row["n_passages"] > 0 for row in result) / len(result) < 0.3
    for row in result:
        text = originals[row["doc_id"]]
        for span in reversed(row["removed"]):
            assert (span["kept_doc_id"], span["kept_start"]) < (
                row["doc_id"],
                span["end"],
            )
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text


def test_job_removes_all_duplicate_lines_after_first_occurrence(spark, given):
    removed_spans = collect_by_id(jobs.repeated_passages(spark, given), "removed")
    seen = set()
    for doc in sorted(read_rows(given, "documents"), key=lambda doc: doc["doc_id"]):
        duplicate_offsets = set()
        removed_offsets = {"line": set(), "passage": set()}
        for line in re.finditer(r"[^\n]+\s*", doc["text"]):
            if (normalized := tuple(line[0].casefold().split())) and normalized in seen:
                duplicate_offsets.update(range(*line.span()))
            seen.add(normalized)
        for start, end, _, _, kind in removed_spans[doc["doc_id"]]:
            removed_offsets[kind].update(range(start, end))
        assert removed_offsets["line"] == duplicate_offsets - removed_offsets["passage"]
