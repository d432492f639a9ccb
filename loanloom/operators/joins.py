"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from loanloom.functions.sql import is_in, number_array, quote
from loanloom.operators.columns import require_columns
from loanloom.session import get_shuffle_partitions
from loanloom.sizing import is_small
from loanloom.storage import materialize

HOT_KEY_ROWS = 100_000
# No key outside the 1,000 most frequent can account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without concentrating a hot key in one task.

    A side known to be small is broadcast. Otherwise both sides are shuffled, with hot keys
    salted across tasks and their matching rows replicated for each salt.
    """
    if is_small(right):
        return _equi_join(left, broadcast(right), keys, how, match_nulls)
    if how == "inner" and is_small(left):
        return _equi_join(broadcast(left), right, keys, how, match_nulls)
    return salted_join(left, right, keys, how, match_nulls)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run ``skew_aware_join`` against a large table's summary, which may be broadcastable."""
    return skew_aware_join(
        fact_df, materialize_unless_small(lookup_df), keys, how, match_nulls
    )


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get its actual size, unless it is already known to be small."""
    return df if is_small(df) else materialize(df)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform a shuffle join, salting keys with roughly ``hot_rows`` rows or more.

    Hot keys are detected on the left side, or on both sides for an inner join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    # Cast to string so that keys of different widths (e.g. int and bigint) hash the same.
    key_hash_expr = f"xxhash64({', '.join(f'string({quote(key)})' for key in keys)})"
    left_hot_keys = find_hot_keys(left, key_hash_expr, hot_rows)
    right_hot_keys = (
        find_hot_keys(right, key_hash_expr, hot_rows) if how == "inner" else {}
    )
    if not left_hot_keys and not right_hot_keys:
        return _equi_join(left, right.hint("merge"), keys, how, match_nulls)
    left_split_keys = {
        key: num_salts
        for key, num_salts in left_hot_keys.items()
        if num_salts >= right_hot_keys.get(key, 0)
    }
    right_split_keys = {
        key: num_salts
        for key, num_salts in right_hot_keys.items()
        if key not in left_split_keys
    }
    return _equi_join(
        _with_salt(left, key_hash_expr, left_split_keys, right_split_keys),
        _with_salt(right, key_hash_expr, right_split_keys, left_split_keys).hint(
            "merge"
        ),
        [*keys, "_salt"],
        how,
        match_nulls,
    ).drop("_salt")


def find_hot_keys(df: DataFrame, key_expr: str, hot_rows: int) -> dict[int, int]:
    """Return the frequent values of a bigint expression, mapped to their number of salt buckets.

    Returns at most ``MAX_HOT_KEYS``. Results are sampled, so use them only for load balancing.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    key_counts_df = (
        df.sample(sample_fraction, seed=0)
        .selectExpr(f"{key_expr} AS key")
        .groupBy("key")
        .count()
    )
    hot_keys_df = key_counts_df.selectExpr(
        "key", f"count / {hot_rows * sample_fraction}D AS heat"
    ).filter("heat >= 1")
    # Salts are hash-partitioned, so an even load requires several salts per partition.
    max_salts = 4 * get_shuffle_partitions(df.sparkSession)
    top_keys = hot_keys_df.orderBy(desc("heat")).take(MAX_HOT_KEYS)
    return {
        key: min(math.ceil(4 * skew_ratio), max_salts) for key, skew_ratio in top_keys
    }


def _with_salt(
    df: DataFrame,
    key_hash_expr: str,
    split_keys: dict[int, int],
    replicated_keys: dict[int, int],
) -> DataFrame:
    # Salting by input partition ID spreads duplicate rows and is deterministic on task retry.
    num_salts_by_key = split_keys | replicated_keys
    keys_expr = number_array(num_salts_by_key, "bigint")
    counts_expr = number_array(num_salts_by_key.values(), "int")
    num_salts_expr = f"map_from_arrays({keys_expr}, {counts_expr})[{key_hash_expr}]"
    salts_expr = f"""CASE
        WHEN {is_in(key_hash_expr, split_keys)} THEN array(_origin % {num_salts_expr})
        WHEN {is_in(key_hash_expr, replicated_keys)} THEN sequence(0, {num_salts_expr} - 1)
        ELSE array(0)
    END"""
    with_partition_id_df = df.selectExpr("*", "spark_partition_id() AS _origin")
    return with_partition_id_df.selectExpr(
        "*", f"explode_outer({salts_expr}) AS _salt"
    ).drop("_origin")


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality hashes faster and is equivalent to null-safe equality for non-nullable keys.
    join_condition = " AND ".join(
        f"{quote(key)} {'<=>' if left.schema[key].nullable else '='} {quote(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on ``key`` (null-safe), suffixing other shared columns with ``_x`` and ``_y``."""
    require_columns(left, [key], "the left table")
    require_columns(right, [key], "the right table")
    shared_columns = (set(left.columns) & set(right.columns)) - {key}
    left = left.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in shared_columns})
    if is_small(left) and is_small(right):
        return _equi_join(left, right, [key], "inner", match_nulls=True)
    return skew_aware_join(left, right, [key], match_nulls=True)


def semi_join_parents(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows that have a matching parent, preserving duplicates and column order."""
    matched_df = skew_aware_join(
        child_df, parent_df.select(*map(quote, keys)), keys, "left_semi"
    )
    return matched_df.selectExpr(*map(quote, child_df.columns))


def left_join_summary(
    parent_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a one-row-per-key summary; unmatched parents get nulls, even for counts.

    The summary grows with the parent table, so it is never broadcast. Its ``groupBy`` already
    partitions it by the join keys, and a chain of these joins shuffles the parent table only once.
    """
    return parent_df.join(summary_df.hint("merge"), list(keys), "left")
