"""Tests for row-level expressions on hand-picked values."""

from __future__ import annotations

import csv
import itertools
import math
import re

import numpy as np
import pytest

from loanloom.functions import geo, numeric, sql, text, vectors
from loanloom.plans.enrichment import flag_digits
from loanloom.plans.vectors import random_directions
from loanloom.sizing import create_local_df
from tests.hostile import EDGE_CASE_TEXTS
from tests.plain_bundles import number
from tests.support import INF, NAN, read_rows, rows


def evaluate_expression(
    spark, expression: str, values: list, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression with each value as column ``x``, preserving input order."""
    df = create_local_df(spark, list(enumerate(values)), f"n int, x {data_type}")
    return [result for _, result in sorted(df.selectExpr("n", expression).collect())]


def test_string_literals_round_trip(spark):
    values = [*EDGE_CASE_TEXTS, "\\", "\\u0041", "'", "\0", "$"]
    assert evaluate_expression(spark, sql.literal_array(values), [None]) == [values]


def test_numeric_literals_round_trip(spark):
    values = [0.1, -2.5e-300, 1e308, INF, -INF]
    assert evaluate_expression(spark, sql.literal_array(values, "double"), [None]) == [
        values
    ]
    assert evaluate_expression(spark, sql.number_array(values), [None]) == [values]


def test_division_by_zero_returns_signed_infinity_or_null(spark):
    values = [3.0, -3.0, 0.0, None]
    assert evaluate_expression(
        spark, numeric.divide_or_infinity("x", "0D"), values, "double"
    ) == [INF, -INF, None, None]
    assert (
        evaluate_expression(spark, numeric.safe_divide("x", "0D"), values, "double")
        == [None] * 4
    )
    assert evaluate_expression(
        spark, numeric.safe_divide("x", "1e-300D"), [1e300], "double"
    ) == [None]


def test_percentage_rounds_half_up(spark):
    assert evaluate_expression(
        spark, numeric.percentage("107", "x"), [4000, 321, 0], "long"
    ) == [2.68, 33.33, None]


def test_floored_log_floors_only_non_positive_values(spark):
    result = evaluate_expression(
        spark, numeric.floored_log("x"), [-1.0, 0.0, 0.001, None, NAN, -INF], "double"
    )
    assert result == pytest.approx(
        [math.log(0.01)] * 2 + [math.log(0.001)] + [None] * 3
    )


def test_weighted_sum_rejects_length_mismatch():
    with pytest.raises(ValueError, match="2 columns but 1 weights"):
        numeric.weighted_sum(["a", "b"], [1.0])


def test_integer_parsing_supports_decimal_and_scientific_notation(spark):
    cases = {
        "3": 3,
        "+003": 3,
        "-3.000": -3,
        "3.": 3,
        ".3e1": 3,
        "1200e-2": 12,
        "0e999999999": 0,
        "-0.0": 0,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "3.5",
        "1e-30",
        "1e-999999999",
        "1e999999999",
        f"1.{'0' * 40}1",
        str(2**63),
        "9.3e18",
    ]
    invalid += [" 3", "3\n", "3d", "0x3", "", ".", "e3", "٣", "NaN", "Infinity"]
    expected = [*cases.values(), *[None] * len(invalid)]
    assert (
        evaluate_expression(spark, text.parse_whole("x"), [*cases, *invalid])
        == expected
    )


def test_integer_parsing_matches_exact_arithmetic(spark):
    texts = [
        "".join(parts)
        for parts in itertools.product(["", *"015.e-+", "9" * 18], repeat=5)
    ]
    texts = sorted({item for item in texts if not re.search(r"e[+-]?\d{4}", item)})
    values = map(number, texts)
    expected = [
        v if v is not None and -(2**63) <= v == int(v) < 2**63 else None for v in values
    ]
    assert evaluate_expression(spark, text.parse_whole("x"), texts) == expected


def test_parse_finite_is_stricter_than_cast(spark):
    values = ["1.5", "-.5E+1", "1e999", "inf", "1f", " 1", "1,5"]
    assert (
        evaluate_expression(spark, text.parse_finite("x"), values)
        == [1.5, -5.0] + [None] * 5
    )


def test_split_csv_line_matches_python_csv_reader(spark):
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '""',
        ' a ,"b "',
        'a"b,c',
        '"",""""',
        "a\\,b",
    ]
    lines.append('"' + 'long ""quoted"" text, ' * 20_000 + '",end')
    csv.field_size_limit(10**6)
    assert evaluate_expression(spark, text.split_csv_line("x"), lines) == list(
        csv.reader(lines)
    )


def test_has_digit_matches_unicode_digits_but_not_other_numerals(spark):
    values = [
        "a7",
        "٣",
        "７",
        "m²",
        "②",
        "𝟘",
        "x" * 50_000 + "1",
        "½",
        "Ⅳ",
        "三",
        "⑩",
        "",
        None,
    ]
    assert evaluate_expression(spark, text.has_digit("x"), values) == [True] * 7 + [
        False
    ] * 5 + [None]


def test_flag_digits_matches_python_isdigit(spark, given):
    names = {
        row["goods_id"]: row["product_name"]
        for row in read_rows(given, "financed_goods")
    }
    expected = {
        key: None if n is None else any(map(str.isdigit, n)) for key, n in names.items()
    }
    assert dict(rows(flag_digits(spark, given))) == expected


def test_haversine_distance_wraps_at_antimeridian(spark):
    distance = geo.haversine_distance(("0", "179.5"), ("0", "x"))
    km_per_degree = math.radians(1) * 6371
    result = evaluate_expression(
        spark, distance, [179.5, -179.5, -0.5, NAN, None], "double"
    )
    assert result == pytest.approx([0, km_per_degree, 180 * km_per_degree, None, None])


def test_vector_length_mismatch_raises(spark):
    with pytest.raises(Exception, match="differ in length"):
        evaluate_expression(
            spark, vectors.add("x", "array(1D)"), [[1.0, 2.0]], "array<double>"
        )


def test_angle_is_accurate_near_zero_and_pi(spark):
    angle = vectors.angle(vectors.l2_normalize("x"), "array(1D, 0D)")
    values = [[3.0, 3e-12], [0.0, 2.0], [-1.0, 0.0], [0.0, 0.0]]
    *angles, zero_vector_angle = evaluate_expression(
        spark, angle, values, "array<double>"
    )
    assert angles == pytest.approx([1e-12, math.pi / 2, math.pi], rel=1e-9, abs=0)
    assert zero_vector_angle is None


def test_select_elements_preserves_requested_order(spark):
    values = [[0.0, 1.0, None, 3.0, 4.0]]
    assert evaluate_expression(
        spark, vectors.select_elements("x", [3, 4, 0, 2]), values, "array<double>"
    ) == [[3, 4, 0, None]]
    assert evaluate_expression(
        spark, vectors.select_elements("x", []), values, "array<double>"
    ) == [[]]


def test_random_directions_are_uniform_on_unit_sphere(spark, given):
    directions = np.array(
        [direction for *_, direction in rows(random_directions(spark, given))]
    )
    count, dimension = directions.shape
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-12)
    assert len(np.unique(directions, axis=0)) == count
    assert np.abs(directions.mean(axis=0)).max() < 5 / math.sqrt(count * dimension)
    assert (directions**4).mean() == pytest.approx(
        3 / (dimension * (dimension + 2)), rel=0.05
    )


def test_random_directions_depend_only_on_seed_key_and_dimension(spark, tiny, hostile):
    baseline = {
        key: direction for key, _, direction in rows(random_directions(spark, tiny))
    }
    for key, dimension, direction in rows(random_directions(spark, hostile)):
        assert len(direction or []) == dimension and (direction is None) == (
            dimension == 0
        )
        assert dimension != 64 or direction == baseline[key]
    assert all(
        baseline[key] != reseeded
        for key, _, reseeded in rows(random_directions(spark, tiny, seed=1))
    )
