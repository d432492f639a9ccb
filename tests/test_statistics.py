"""Test quantiles, profiles, correlations and metrics against NumPy and hand-computed values."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from loanloom.operators import profile
from loanloom.operators.correlation import compute_correlations
from loanloom.operators.maps import build_value_map
from loanloom.operators.quantiles import exact_summary
from loanloom.plans import profiling, profiling_sql
from loanloom.sizing import create_local_df
from tests.support import INF, NAN, assert_rows_close, rows, run_duckdb_query


@pytest.mark.parametrize("sortable_rows", [3, 100_000])
def test_quantiles_are_exact_across_distributions(spark, sortable_rows):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=3001) * 10.0 ** rng.integers(-30, 30, size=3001),
        "narrow": 1e9 + rng.random(4000) * 1e-3,
        "adjacent": 1 + np.arange(50) * 2.0**-52,
        "mostly zero": np.concatenate(
            [np.zeros(900), -np.zeros(900), -rng.random(700)]
        ),
        "tiny": np.arange(-5, 9) * 5e-324,
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }
    data = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    data += [("single", NAN), ("single", INF), ("empty", None)]
    df = create_local_df(spark, data, "g string, x double")
    probabilities = {"low": 0.0, "q1": 0.25, "q2": 0.5, "p99": 0.99, "high": 1.0}
    actual = {
        row.g: row
        for row in exact_summary(df, ["g"], "x", probabilities, sortable_rows).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=3e-16, abs=1e-323
        )
        assert [actual[name][quantile] for quantile in probabilities] == expected
        assert actual[name].value_count == len(values)
        assert actual[name].mean_value == pytest.approx(values.mean())
        assert actual[name].squared_deviations == pytest.approx(
            values.var() * len(values), rel=1e-3
        )


def test_column_profile_counts_are_exact_across_data_types(spark):
    data = [
        (2**62, 0.0, "a", True, Decimal(1)),
        (2**62 + 1, -0.0, "A", None, Decimal(1)),
    ]
    data += [(None, NAN, "", False, None), (None, INF, None, False, None)]
    df = create_local_df(
        spark, data, "n long, x double, t string, b boolean, d decimal(5, 2)"
    )
    profile_df = profile.column_profile({"full": df, "empty": df.select("t").limit(0)})
    assert rows(
        profile_df, "table_name", "column_name", "missing_count", "distinct_count"
    ) == [
        ("empty", "t", 0, 0),
        ("full", "b", 1, 2),
        ("full", "d", 2, 1),
        ("full", "n", 2, 2),
        ("full", "t", 1, 3),
        ("full", "x", 1, 2),
    ]


@pytest.mark.parametrize("dataset", ["given", "hostile"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, dataset):
    input_dir = request.getfixturevalue(dataset)
    exact_pdf = run_duckdb_query(profiling_sql.COLUMN_PROFILES, input_dir).to_pandas()
    approx_pdf = profiling.column_profile_approx(spark, input_dir).toArrow().to_pandas()
    merged_pdf = exact_pdf.merge(
        approx_pdf, on=["table_name", "column_name", "missing_count"]
    )
    assert len(merged_pdf) == len(exact_pdf) == 218
    error = (merged_pdf.distinct_estimate - merged_pdf.distinct_count).abs()
    assert (error <= np.maximum(1, 0.05 * merged_pdf.distinct_count)).all()


def test_approx_quartiles_are_within_rank_error(spark, given):
    approx_df = profiling.numeric_summary_approx(spark, given)
    exact = run_duckdb_query(
        f"SELECT * EXCLUDE (q1, q2, q3) FROM ({profiling_sql.ALL_SUMMARIES})", given
    )
    assert_rows_close(
        rows(approx_df, *exact.column_names),
        (tuple(r.values()) for r in exact.to_pylist()),
    )
    for row in approx_df.where("value_count > 0").collect():
        column = pd.read_parquet(
            f"{given}/{row.table_name}.parquet", columns=[row.column_name]
        )
        values = column.to_numpy(float)[np.isfinite(column.to_numpy(float))]
        for probability, estimate in {0.25: row.q1, 0.5: row.q2, 0.75: row.q3}.items():
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_box_plot_whiskers_never_end_inside_interquartile_range(spark):
    df = create_local_df(
        spark, [("a", x) for x in (1.0, 1.0, 1.0, 1001.0)], "g string, x double"
    )
    assert rows(profile.box_plot_stats(df, "g", "x")) == [
        ("a", 4, 251, 1, 1, 1, 251, 251)
    ]


def test_value_map_supports_min_max_limits_without_bounding_box(spark):
    data = [(1.0, 1.0, 5.0), (2.0, 2.0, NAN), (NAN, 3.0, 9.0), (4.0, 4.0, -1.0)]
    map_df = build_value_map(
        create_local_df(spark, data, "x double, y double, v double"),
        "v",
        "x",
        "y",
        None,
        False,
    )
    actual = rows(map_df, "int(x)", "clipped_v", "low_limit", "high_limit")
    assert actual == [(1, 5, -1, 9), (2, None, -1, 9), (4, -1, -1, 9)]


def compute_pearson_correlation(
    a: np.ndarray, b: np.ndarray
) -> tuple[int, float | None]:
    finite_mask = np.isfinite(a) & np.isfinite(b)
    a, b = a[finite_mask], b[finite_mask]
    is_defined = len(set(a)) > 1 and len(set(b)) > 1
    return len(a), float(np.corrcoef(a - a[0], b - b[0])[0, 1]) if is_defined else None


@pytest.mark.parametrize("tasks", [1, 7])
def test_correlation_is_numerically_stable_on_edge_case_columns(spark, tasks):
    rng, size = np.random.default_rng(1), 25_000
    base = rng.normal(size=size)
    sparse_mask = rng.random(size) < 0.1
    columns = {
        "plain": base,
        "far from zero": 1e6 + base + rng.normal(size=size),
        "rarely known": np.where(sparse_mask, base + rng.normal(size=size), NAN),
        "constant where that is known": np.where(
            sparse_mask, 0.1, 1e6 * rng.random(size)
        ),
        "remote where that is known": np.where(
            sparse_mask, 1e6 + base, rng.random(size)
        ),
        "constant": np.full(size, 0.3),
        "never known": np.full(size, NAN),
    }
    data = [(vector,) for vector in np.column_stack(list(columns.values())).tolist()]
    df = create_local_df(spark, data, "features array<double>").repartition(tasks)
    expected = [
        (a, b, *compute_pearson_correlation(columns[a], columns[b]))
        for a in columns
        for b in columns
    ]
    assert_rows_close(rows(compute_correlations(df, list(columns))), expected)


def test_correlations_are_null_for_empty_input(spark):
    result_df = compute_correlations(
        create_local_df(spark, [], "features array<double>"), ["a", "b"], critical=0.5
    )
    assert rows(result_df) == [(a, b, 0, None, False) for a in "ab" for b in "ab"]
