"""Tests for SQL span offsets, prefix sums and span replacement, and for sampling."""

from __future__ import annotations

import itertools
import re

from loanloom.llm.documents import sample_texts, compute_range_boundaries
from loanloom.llm.spans import find_match_spans, replace_spans, prefix_scan
from loanloom.sizing import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import rows


def test_prefix_scan_handles_any_array_length(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 7, 8, 9, 100)]
    df = create_local_df(
        spark, list(enumerate(arrays)), "doc_id int, numbers array<int>"
    )
    prefix_sums = collect_by_id(df, prefix_scan("numbers"))
    assert prefix_sums == {
        i: list(itertools.accumulate(values)) for i, values in enumerate(arrays)
    }


def test_match_spans_use_code_point_offsets(spark):
    texts = EDGE_CASE_TEXTS[1:]
    spans_by_id = collect_by_id(
        documents(spark, texts), find_match_spans("text", "[a-z]+")
    )
    for doc_id, text in enumerate(texts):
        assert spans_by_id[doc_id] == [
            (*m.span(), m[0]) for m in re.finditer("[a-z]+", text)
        ]


def test_overlapping_spans_are_replaced_once(spark):
    cases = {
        "a#f": ("abcdef", [(1, 5), (2, 3), (3, 4)]),
        "##": ("abcd", [(0, 2), (2, 4)]),
        "\ufeff😀#\ufeffé": ("\ufeff😀xy\ufeffé", [(2, 3), (2, 4)]),
        "same": ("same", []),
        None: (None, []),
    }
    schema = "doc_id int, text string, spans array<struct<start: int, end: int>>"
    df = create_local_df(
        spark, [(i, *case) for i, case in enumerate(cases.values())], schema
    )
    assert collect_by_id(df, replace_spans("text", "spans", "#")) == dict(
        enumerate(cases)
    )


def test_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("id < 3 AS rare", "string(id) AS text")
    sample_df = sample_texts(df, "rare", 20)
    assert rows(sample_df.groupBy("rare").count()) == [(False, 20), (True, 3)]
    assert rows(sample_texts(df.repartition(3), "rare", 20)) == rows(sample_df)


def test_range_boundaries_split_sparse_keys_evenly(spark):
    boundaries = compute_range_boundaries(
        spark.range(20_000).selectExpr("id * id * id AS key"), ["key"], 4
    )
    assert [round(boundary.key ** (1 / 3) / 5_000) for boundary in boundaries] == [
        1,
        2,
        3,
    ]
    assert compute_range_boundaries(spark.range(0), ["id"], 4) == []


def test_duplicates_do_not_reduce_sample_size(spark):
    text_expr = "IF(id < 205, concat('text ', id), 'one text with many copies') AS text"
    df = spark.range(20_000).selectExpr("id < 5 OR id >= 10000 AS rare", text_expr)
    sample_df = sample_texts(df, "rare", 20)
    assert rows(sample_df.groupBy("rare").count()) == [(False, 20), (True, 6)]
    assert rows(sample_df) == rows(sample_texts(df.distinct(), "rare", 20))
