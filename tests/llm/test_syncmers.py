"""Tests for closed syncmer selection, anchor alignment and similarity."""

from __future__ import annotations

import pytest

from loanloom.llm import jobs
from loanloom.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    add_anchors,
    align_anchors,
    digest,
    jaccard_similarity,
)
from loanloom.sizing import create_local_df
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import get_physical_plan, rows


def build_anchored_pairs(spark, pairs):
    df = create_local_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id int, text string, other string",
    )
    return add_anchors(add_anchors(df, name="mine"), text="other", name="theirs")


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(12, 4, CHARACTER_PATTERN)]
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, syncmers):
    text = generate_text(1, 300) + " la" * 20
    k = syncmers.k
    s = syncmers.s
    tokens = list(text) if syncmers.tokens == CHARACTER_PATTERN else text.split()
    smers = [(pos, tokens[pos : pos + s]) for pos in range(len(tokens) - s + 1)]
    hashes = collect_by_id(
        create_local_df(spark, smers, "doc_id int, part array<string>"),
        "xxhash64(part)",
    )
    windows = (
        [hashes[pos + i] for i in range(k - s + 1)]
        for pos in range(len(tokens) - k + 1)
    )
    expected = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    anchors = collect_by_id(add_anchors(documents(spark, [text]), syncmers), "anchors")[
        0
    ]
    assert [pos for pos, _ in anchors] == expected
    kmers = {tuple(tokens[pos : pos + k]) for pos in expected}
    assert len({kmer_hash for _, kmer_hash in anchors}) == len(kmers)


def test_seven_shared_words_produce_shared_anchor_in_any_context(spark):
    pairs = [
        (
            f"{generate_text(i, 3)} {generate_text(-1_000 - i, 7)}",
            f"{generate_text(500 + i, 9)} {generate_text(-1_000 - i, 7)} end",
        )
        for i in range(200)
    ]
    for alignment in collect_by_id(
        build_anchored_pairs(spark, pairs), align_anchors("mine", "theirs")
    ).values():
        assert {right_pos - left_pos for left_pos, right_pos in alignment} == {6}


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 30_000)
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, f"{generate_text(1, 20_000)} {generate_text(2, 10_000)}"),
        (text, generate_text(3, 100)),
        ("two words", "two words"),
        ("two words", "two others"),
        (None, " "),
        ("", "word"),
    ]
    pairs_df = build_anchored_pairs(spark, pairs)
    similarities = collect_by_id(pairs_df, jaccard_similarity("mine", "theirs"))
    assert [similarities[i] for i in range(7)] == pytest.approx(
        [1, 0.5, 0, 1, 0, 1, 0], abs=0.01
    )
    digests_match = collect_by_id(pairs_df, f"{digest('mine')} = {digest('theirs')}")
    assert digests_match == {
        doc_id: score == 1 for doc_id, score in similarities.items()
    }


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(
        spark, "few words", ["anchors", "tokens", "runs", "found", "p"]
    )
    assert rows(add_anchors(docs), "doc_id", "size(anchors)") == [
        (None, 1),
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert add_anchors(docs).columns == docs.columns
    assert add_anchors(docs.limit(0)).isEmpty()


def test_fingerprint_job_uses_no_python_udfs(spark, tiny):
    result_df = jobs.fingerprint_documents(spark, tiny)
    assert "Python" not in get_physical_plan(result_df)
    assert result_df.count() == 200
