"""Tests for fitting transformers, applying them to new data, and saving and loading them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from loanloom.ml.encoding import CategoryCodes, CategoryEncoder, build_vocabulary
from loanloom.ml.preparation import (
    Imputer,
    LogScale,
    Scales,
    SparseColumnFinder,
    Standardizer,
    VectorPreparer,
)
from loanloom.operators.columns import get_exact_names
from loanloom.plans import preparation
from loanloom.sizing import create_local_df
from tests.support import (
    INF,
    NAN,
    assert_rows_close,
    read_rows,
    rows,
    impute_and_standardize,
    write_credit_tables,
)


def column(spark, values: list, data_type: str = "string"):
    return create_local_df(spark, list(enumerate(values)), f"n int, c {data_type}")


def test_one_hot_encoding_replaces_source_column_and_preserves_others(spark):
    df = create_local_df(spark, [("b", 20), ("a", 10), ("c", 30)], "cat string, x int")
    encoded_df = CategoryEncoder().fit(df).transform(df)
    assert encoded_df.columns == ["cat_a", "cat_b", "cat_c", "x"]
    assert rows(encoded_df) == [(1, 0, 0, 10), (0, 1, 0, 20), (0, 0, 1, 30)]


def test_binary_columns_are_encoded_in_place_with_unseen_values_as_zero(spark):
    model = CategoryEncoder().fit(column(spark, ["Y", "N", None]))
    assert model.binary_columns == ["c"]
    assert rows(model.transform(column(spark, ["Y", "Z", None]))) == [
        (0, 1),
        (1, 0),
        (2, None),
    ]
    boolean_df = column(spark, [True, False], "boolean")
    assert rows(CategoryEncoder().fit(boolean_df).transform(boolean_df)) == [
        (0, 1),
        (1, 0),
    ]


def test_nulls_can_be_encoded_as_a_category(spark):
    encoder = CategoryEncoder(missing_is_class=True)
    test_df = column(spark, ["z", None])
    assert rows(encoder.fit(column(spark, ["a", None])).transform(test_df)) == [
        (0, 0),
        (1, 1),
    ]
    encoded_df = encoder.fit(column(spark, ["a", "b", None])).transform(test_df)
    assert encoded_df.columns == ["n", "c_a", "c_b", "c_na"]
    assert rows(encoded_df) == [(0, 0, 0, 0), (1, 0, 0, 1)]


def test_one_hot_encoding_avoids_column_name_collisions(spark):
    df = create_local_df(spark, [("x", 7), ("X", 8), ("a.b", 9)], "c string, c_x int")
    encoded_df = CategoryEncoder().fit(df).transform(df)
    assert encoded_df.columns == ["c_X~2", "c_a.b", "c_x~3", "c_x"]
    assert rows(encoded_df, "c_x", "`c_x~3`") == [(7, 1), (8, 0), (9, 0)]
    assert get_exact_names(encoded_df) == ["c_X", "c_a.b", "c_x", "c_x"]


def test_vocabulary_has_no_cardinality_limit_and_restores_category_codes(spark):
    small_df = column(spark, ["b", None, "a"])
    large_df = spark.range(30_000).selectExpr("string(id) AS c")
    vocabulary_df = build_vocabulary(
        {"few": small_df, "many": large_df}, missing_is_class_in=["few"]
    )
    assert rows(
        vocabulary_df.filter("table_name = 'many'"), "class_no", "category"
    ) == list(enumerate(sorted(map(str, range(30_000)))))
    assert CategoryCodes.from_vocabulary(vocabulary_df, "few") == CategoryEncoder(
        True
    ).fit(small_df)
    with pytest.raises(ValueError, match="at most 20,000 classes"):
        CategoryEncoder().fit(large_df)


def test_long_format_encoding_has_no_cardinality_limit(spark, tmp_path):
    applications = [
        {
            "SK_ID_CURR": 5 * n + 1,
            "ORGANIZATION_TYPE": f"firm {n}",
            "FLAG_OWN_CAR": "NY"[n % 2],
        }
        for n in range(25_000)
    ]
    input_dir = write_credit_tables(tmp_path, application_train=applications)
    binary_df = preparation.binary_encode(spark, input_dir, str(tmp_path / "out"))
    assert rows(binary_df.groupBy("column_name").sum("code")) == [
        ("FLAG_OWN_CAR", 12_500)
    ]
    one_hot_df = preparation.one_hot_encode(spark, input_dir).filter("SK_ID_CURR = 6")
    assert one_hot_df.count() == 25_000
    assert rows(one_hot_df.filter("feature_value = 1")) == [
        (6, "ORGANIZATION_TYPE_firm 1", 1)
    ]


def test_imputes_missing_values_with_exact_median_or_smallest_mode(spark):
    data = [
        (1, "b", True),
        (2, "a", True),
        (3, "b", False),
        (10, "a", None),
        (None, None, None),
    ]
    df = create_local_df(spark, data, "x int, t string, b boolean")
    df = df.selectExpr("*", "double('nan') AS no_numbers", "string(NULL) AS no_text")
    imputed_df = Imputer().fit(df).transform(df.filter("x IS NULL"))
    assert rows(imputed_df) == [(2.5, "a", True, 0.0, None)]


def test_standardizer_uses_population_stddev(spark):
    schema = "x double, constant double, unseen double"
    train_df = create_local_df(
        spark, [(1.0, 0.1, None), (3.0, 0.1, NAN), (INF, 0.1, None)], schema
    )
    scaled_df = (
        Standardizer()
        .fit(train_df)
        .transform(create_local_df(spark, [(4.0, 1.1, 5.0)], schema))
    )
    assert rows(scaled_df) == [(2.0, 1.0, None)]


def test_drops_only_columns_strictly_above_missing_rate_limit(spark):
    df = spark.range(5).selectExpr(
        "IF(id < 2, 1, NULL) AS three", "IF(id < 1, 'a', NULL) AS four"
    )
    assert SparseColumnFinder(0.6).fit(df).transform(df).columns == ["three"]
    assert SparseColumnFinder(0.6).fit(df.limit(0)).missing_rates == {
        "three": None,
        "four": None,
    }


@pytest.mark.parametrize("limit", [-0.1, 1.1, NAN, "0.5", None, True])
def test_rejects_invalid_missing_rate_limit(limit):
    with pytest.raises((TypeError, ValueError), match="missing-rate limit"):
        SparseColumnFinder(limit)


def test_pipeline_stages_round_trip_through_save_and_load(spark, tmp_path):
    data = [("a", 1.0, None), ("b", None, None), (None, 9.0, None), ("c", 4.0, 1.0)]
    df = create_local_df(spark, data, "t string, x double, sparse double")
    stages = [
        SparseColumnFinder(),
        Imputer(),
        LogScale(["x"]),
        CategoryEncoder(),
        Standardizer(),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "pipeline"))
    loaded_model = PipelineModel.load(str(tmp_path / "pipeline"))
    assert loaded_model.stages == model.stages
    assert loaded_model.transform(df).columns == ["t_a", "t_b", "t_c", "x"]
    assert rows(loaded_model.transform(df)) == rows(model.transform(df))


def test_save_overwrites_existing_state(spark, tmp_path):
    CategoryCodes({"c": ["a", "b", None]}).save(str(tmp_path))
    CategoryCodes({"c": ["é"]}).save(str(tmp_path))
    assert CategoryCodes.load(str(tmp_path)).classes == {"c": ["é"]}
    with pytest.raises(TypeError, match="not a Scales"):
        Scales.load(str(tmp_path))


def test_vectors_are_imputed_before_scaling(spark):
    values = [[1.0, 0.1, None], [None, 0.1, None], [2.0, None, None], [9.0, 0.1, None]]
    df = create_local_df(
        spark, list(enumerate(values)), "n int, features array<double>"
    )
    prepared_df = VectorPreparer(["a", "b", "c"], min_deviation=0).fit(df).transform(df)
    assert_rows_close(
        rows(prepared_df),
        enumerate(impute_and_standardize(np.array(values, float)).tolist()),
    )


def compute_principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return singular_values**2 / (singular_values**2).sum(), axes * signs[:, None]


@pytest.mark.parametrize(
    ("job", "table", "column", "gaps", "gone"),
    [
        (preparation.one_hot_encode, "encoded", "CODE_GENDER", 1, "OCCUPATION_TYPE"),
        (preparation.impute_missing, "filled", "OWN_CAR_AGE", 0, None),
        (preparation.standardize, "scaled", "DAYS_BIRTH", 0, None),
        (
            preparation.drop_sparse_columns,
            "dense",
            "AMT_INCOME_TOTAL",
            0,
            "COMMONAREA_AVG",
        ),
    ],
)
def test_writes_full_table_when_output_path_is_given(
    spark, tiny, tmp_path, job, table, column, gaps, gone
):
    job(spark, tiny, str(tmp_path))
    output_rows = read_rows(tmp_path, table)
    assert len(output_rows) == 120 and gone not in output_rows[0]
    assert sum(isinstance(row[column], float) for row in output_rows) == 120 - gaps
