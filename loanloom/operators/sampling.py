"""Exact-size samples, train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their unique key, so results are reproducible across file
layouts and clusters. The hash's leading bits partition the rows into evenly sized, ordered buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from loanloom.functions.draws import random_bits
from loanloom.functions.sql import literal, quote
from loanloom.operators.columns import with_columns
from loanloom.operators.ranking import BUCKET, add_bucketed_row_number
from loanloom.session import get_shuffle_partitions
from loanloom.sizing import collect_bounded

_RANDOM_KEY = "_draw"


def _with_random_key(df: DataFrame, key_col: str, salt: str, seed: int) -> DataFrame:
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    hash_expr = random_bits(salt, seed, quote(key_col))
    return with_columns(
        df,
        {
            _RANDOM_KEY: hash_expr,
            BUCKET: f"shiftright({hash_expr}, {64 - bucket_bits})",
        },
    )


def sample_rows(
    df: DataFrame,
    key_col: str,
    size: int | None,
    seed: int = 0,
    per: Sequence[str] = (),
) -> DataFrame:
    """Sample ``size`` rows without replacement, numbered from 1 in ``draw_no``.

    If ``per`` is set, stratify by those columns and sample ``size`` rows per class. All rows of a
    table or class are returned if it has fewer than ``size``, or if ``size`` is ``None``.
    """
    if size is not None and size < 0:
        raise ValueError(f"the sample size must not be negative, got {size}")
    hashed_df = _with_random_key(df, key_col, "sample", seed)
    numbered_df = add_bucketed_row_number(
        hashed_df, per, [BUCKET], [_RANDOM_KEY, key_col], "draw_no", first=size
    )
    return numbered_df.drop(_RANDOM_KEY, BUCKET)


def split_rows(
    df: DataFrame, key_col: str, test_fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(n * test_fraction) random rows, 'train' for the rest.

    Only the cutoff row is looked up; the split itself is a comparison and needs no shuffle.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, got {test_fraction}"
        )
    hashed_df = _with_random_key(df, key_col, "split", seed)
    bucket_sizes = sorted(collect_bounded(hashed_df.groupBy(BUCKET).count(), "buckets"))
    remaining = math.ceil(
        sum(row_count for _, row_count in bucket_sizes) * Fraction(str(test_fraction))
    )
    is_test = "FALSE"
    for bucket, row_count in bucket_sizes:
        if 0 < remaining <= row_count:
            is_test = _cutoff_predicate(
                hashed_df.filter(f"{BUCKET} = {bucket}"), quote(key_col), remaining
            )
        remaining -= row_count
    return with_columns(hashed_df, {"split": f"IF({is_test}, 'test', 'train')"}).drop(
        _RANDOM_KEY, BUCKET
    )


def _cutoff_predicate(bucket_df: DataFrame, key_expr: str, cutoff_rank: int) -> str:
    """Build a predicate matching rows that sort at or before row ``cutoff_rank`` of the bucket."""
    rank_expr = f"row_number() OVER (PARTITION BY {BUCKET} ORDER BY {_RANDOM_KEY}, {key_expr}) AS _place"
    [(cutoff_hash, cutoff_key, _)] = (
        bucket_df.selectExpr(_RANDOM_KEY, key_expr, rank_expr)
        .filter(f"_place = {cutoff_rank}")
        .collect()
    )
    return f"{_RANDOM_KEY} < {cutoff_hash} OR {_RANDOM_KEY} = {cutoff_hash} AND {key_expr} <= {literal(cutoff_key)}"


def assign_folds(
    df: DataFrame, key_col: str, label_col: str, num_folds: int = 3, seed: int = 0
) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin so that fold sizes differ by at most 1."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    hashed_df = _with_random_key(df, key_col, "fold", seed)
    numbered_df = add_bucketed_row_number(
        hashed_df, [], [label_col, BUCKET], [_RANDOM_KEY, key_col], "_place"
    )
    folds_df = with_columns(numbered_df, {"fold": f"int((_place - 1) % {num_folds})"})
    return folds_df.drop(_RANDOM_KEY, BUCKET, "_place")
