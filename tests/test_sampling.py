"""Test that samples, splits and folds are exactly sized, unbiased and partition-independent."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from loanloom.operators.sampling import assign_folds, sample_rows, split_rows
from loanloom.plans import sampling
from tests.support import get_physical_plan, read_rows, rows


def make_population(spark, size: int, num_partitions: int = 4):
    return spark.range(0, size, 1, num_partitions).selectExpr(
        "id", "int(id % 11 = 0) AS label"
    )


def test_sample_is_exactly_sized_unbiased_and_deterministic(spark):
    sample = rows(
        sample_rows(make_population(spark, 9000), "id", 2000), "draw_no", "id"
    )
    ids = {key for _, key in sample}
    assert [draw_no for draw_no, _ in sample] == list(range(1, 2001)) and len(
        ids
    ) == 2000
    assert abs(sum(key < 4500 for key in ids) - 1000) < 5 * math.sqrt(500)
    assert (
        rows(sample_rows(make_population(spark, 9000, 7), "id", 2000), "draw_no", "id")
        == sample
    )
    assert (
        rows(
            sample_rows(make_population(spark, 9000), "id", 2000, seed=1),
            "draw_no",
            "id",
        )
        != sample
    )


def test_stratified_sample_keeps_all_rows_of_small_class(spark):
    sample_df = sample_rows(make_population(spark, 20), "id", 3, per=["label"])
    assert rows(sample_df, "label", "draw_no") == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
        (1, 2),
    ]


@pytest.mark.parametrize(
    ("size", "share", "tested"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (15, 0.2, 3),
        (100, 0.07, 7),
        (5001, 0.2, 1001),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_split_sizes_match_requested_fraction(spark, size, share, tested):
    counts = Counter(
        split
        for (split,) in rows(
            split_rows(make_population(spark, size), "id", share), "split"
        )
    )
    assert (counts["test"], counts["train"]) == (tested, size - tested)


def test_split_is_unbiased_deterministic_and_shuffle_free(spark):
    split_df = split_rows(make_population(spark, 5000), "id")
    assert "Exchange" not in get_physical_plan(split_df)
    assert rows(split_df) == rows(split_rows(make_population(spark, 5000, 7), "id"))
    counts_by_remainder = Counter(
        key % 5 for key, _, name in rows(split_df) if name == "test"
    )
    assert all(
        abs(counts_by_remainder[r] - 200) < 2 * math.sqrt(1000) for r in range(5)
    )


@pytest.mark.parametrize("size", [4, 34, 35, 3001])
def test_folds_are_balanced_per_class_and_overall(spark, size):
    assignments = rows(
        assign_folds(make_population(spark, size), "id", "label"), "id", "label", "fold"
    )
    assert assignments == rows(
        assign_folds(make_population(spark, size, 7), "id", "label"),
        "id",
        "label",
        "fold",
    )
    for labels in ({0}, {1}, {0, 1}):
        counts = Counter(fold for _, label, fold in assignments if label in labels)
        fold_sizes = [counts[fold] for fold in range(3)]
        assert (
            max(fold_sizes) - min(fold_sizes) <= 1 and sum(fold_sizes) == counts.total()
        )


def test_invalid_arguments_raise(spark):
    df = make_population(spark, 3)
    with pytest.raises(ValueError, match="negative"):
        sample_rows(df, "id", -1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_rows(df, "id", 1.5)
    with pytest.raises(ValueError, match="two folds"):
        assign_folds(df, "id", "label", 1)


def test_sampling_jobs_preserve_application_values(spark, hostile, tmp_path):
    applications = {
        r["SK_ID_CURR"]: (r["TARGET"], r["CODE_GENDER"])
        for r in read_rows(hostile, "application_train")
    }
    sample = rows(sampling.sample_applications(spark, hostile, str(tmp_path)))
    assert {key: (label, gender) for _, key, label, gender in sample} == applications
    assert len(read_rows(tmp_path, "sample")[0]) == 123
    stratified_sample = rows(sampling.sample_per_class(spark, hostile, size=20))
    assert Counter(applications[key][0] for *_, key in stratified_sample) == {
        0: 20,
        1: 11,
    }
    split = rows(sampling.train_test_split(spark, hostile, str(tmp_path)))
    report = json.loads((tmp_path / "class_counts.json").read_text())
    counts = {
        (record["TARGET"], record["split"]): record["row_count"] for record in report
    }
    assert counts == Counter(row[1:] for row in split)
    assert {key for key, *_ in split} == {
        key for key in applications if applications[key][1] != "XNA"
    }
    assert [row[:2] for row in rows(sampling.stratified_folds(spark, hostile))] == [
        (key, applications[key][0]) for key in sorted(applications)
    ]
