"""Tests for projections, aggregations, joins and ranking on small handcrafted DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from loanloom.operators import aggregates, columns, joins
from loanloom.operators.ranking import add_row_number
from loanloom.sizing import collect_bounded, is_small, create_local_df
from loanloom.storage import checkpoint, materialize
from tests.support import INF, NAN, assert_rows_close, get_physical_plan, rows, settings


def test_move_column_preserves_order_of_other_columns(spark):
    df = create_local_df(spark, [(1, 2, 3)], "a int, `b.x` int, c int")
    assert columns.move_column(df, "a", 2).columns == ["b.x", "c", "a"]
    with pytest.raises(IndexError):
        columns.move_column(df, "a", 3)
    with pytest.raises(ValueError, match="lacks the columns z"):
        columns.move_column(df, "z", 0)


def test_value_filters_treat_null_as_non_matching(spark):
    df = create_local_df(
        spark, [("M", 1), ("XNA", 1), (None, 2)], "gender string, n int"
    )
    assert rows(columns.exclude_value(df, "gender", "XNA")) == [(None, 2), ("M", 1)]
    assert rows(columns.filter_allowed_values(df, {"gender": None, "n": [2, 3]})) == [
        (None, 2)
    ]
    assert rows(columns.filter_allowed_values(df, {"gender": ["M", "m"]})) == [("M", 1)]
    assert rows(columns.filter_allowed_values(df, {"gender": []})) == []


def test_disambiguate_names_resolves_case_insensitive_collisions():
    names = ["a", "A", "a ", "A~2", "a"]
    assert columns.disambiguate_names(names) == ["a", "A~3", "a ", "A~2", "a~4"]


def test_feature_array_round_trip_replaces_non_finite_values_with_null(spark):
    df = create_local_df(
        spark, [(1, NAN, 2), (2, -INF, None)], "id int, x double, `y z` int"
    )
    expanded_df = columns.expand_features(
        columns.assemble_features(df, ["x", "y z"], keep=["id"]), ["x", "y z"]
    )
    assert expanded_df.columns == df.columns
    assert rows(expanded_df) == [(1, None, 2.0), (2, None, None)]


def test_empty_segment_is_null_and_all_null_segment_sums_to_zero(spark):
    df = create_local_df(
        spark, [(1, "open", None), (None, "open", 5.0)], "k int, state string, x double"
    )
    spec = {"x": ["sum", "mean", "size", "nunique"]}
    aggs = aggregates.build_aggregates(spec, "OPEN_", "state = 'open'")
    aggs |= aggregates.build_aggregates(spec, "SHUT_", "state = 'shut'")
    assert list(aggs)[:2] == ["OPEN_x_SUM", "OPEN_x_MEAN"]
    assert rows(aggregates.aggregate_features(df, ["k"], aggs)) == [
        (1, [0, None, 1, 0, None, None, None, None])
    ]


def test_indicator_aggregates_match_numeric_aggregates(spark):
    groups = {1: [1.0, 0.0, 0.0, None], 2: [1.0], 3: [0.0, 0.0], 4: [None]}
    data = [(key, x, "text") for key, values in groups.items() for x in values]
    df = create_local_df(spark, data, "k int, x double, note string")
    functions = ["min", "max", "mean", "sum", "var"]
    numeric_aggs = aggregates.build_numeric_aggregates(df, ["k"], functions)
    indicator_aggs = aggregates.build_indicator_aggregates({"x": "x"}, functions)
    assert list(numeric_aggs) == list(indicator_aggs)
    assert_rows_close(
        *(
            rows(aggregates.aggregate(df, ["k"], aggs))
            for aggs in (indicator_aggs, numeric_aggs)
        )
    )


def test_unknown_statistic_raises():
    with pytest.raises(ValueError, match="unknown statistic"):
        aggregates.build_aggregates({"x": ["kurtosis"]})


@pytest.fixture
def skewed(spark):
    """Return join inputs skewed on key 0 (left) and key 1 (right), both with null keys."""
    left = spark.range(0, 900, 1, 8).selectExpr(
        "id AS a", "nullif(IF(id % 3 = 0, 0, id % 50), 7) AS k"
    )
    right = spark.range(0, 240, 1, 8).selectExpr(
        "id AS b", "int(nullif(IF(id < 40, id, 1), 9)) AS k"
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(skewed, how, match_nulls):
    left, right = skewed
    join_condition = left.k.eqNullSafe(right.k) if match_nulls else left.k == right.k
    value_cols = ["a", "b"] if how in ("inner", "left") else ["a"]
    salted_df = joins.salted_join(left, right, ["k"], how, match_nulls, hot_rows=10)
    assert rows(salted_df, *value_cols) == rows(
        left.join(right, join_condition, how), *value_cols
    )
    assert sorted(salted_df.columns) == [*value_cols, "k"]


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr("1 AS k")
    lookup_df = spark.range(3).selectExpr("int(id) AS k")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = joins.salted_join(duplicates_df, lookup_df, ["k"], hot_rows=100)
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000


def test_broadcast_requires_known_table_size(spark, skewed):
    left, right = skewed
    assert is_small(materialize(right)) and not is_small(checkpoint(right))
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(left, right, ["k"])
    )
    assert "Broadcast" not in get_physical_plan(
        joins.skew_aware_join(left, checkpoint(right), ["k"])
    )


def test_merge_suffixes_overlapping_columns_and_matches_null_keys(spark):
    left = create_local_df(spark, [(1, "a"), (None, "b"), (2, "c")], "k int, v string")
    right = create_local_df(spark, [("x", 1), ("y", None)], "v string, k int")
    merged_df = joins.merge(left, right, "k")
    assert merged_df.columns == ["k", "v_x", "v_y"]
    assert rows(merged_df) == [(None, "b", "y"), (1, "a", "x")]


def test_semi_join_preserves_duplicates_and_column_order(spark):
    child_df = create_local_df(spark, [("a", 1), ("a", 1), ("b", 2)], "v string, k int")
    parent_df = create_local_df(spark, [(1,), (1,)], "k int")
    assert rows(joins.semi_join_parents(child_df, parent_df, ["k"])) == [
        ("a", 1),
        ("a", 1),
    ]


def test_add_row_number_handles_groups_spanning_partitions(spark):
    df = spark.range(5000).selectExpr(
        "nullif(least(id % 9, 2), 1) AS g", "xxhash64(id) AS v"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_number(df, ["g"], [desc("v")], "n")
    expected = rows(df, "g", "v", "row_number() OVER (PARTITION BY g ORDER BY v DESC)")
    assert rows(numbered_df, "g", "v", "n") == expected


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_bounded(spark.range(6), "things", 5)
