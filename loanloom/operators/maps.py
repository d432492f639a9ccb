"""Datasets for geographic point maps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.geo import BoundingBox
from loanloom.functions.numeric import clip, finite
from loanloom.functions.sql import literal, quote
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import with_columns
from loanloom.operators.quantiles import exact_summary


def build_value_map(
    df: DataFrame,
    value_col: str,
    longitude_col: str,
    latitude_col: str,
    bbox: BoundingBox | None = None,
    interquartile: bool = True,
) -> DataFrame:
    """Filter rows by location and add clipped_<value_col>, low_limit and high_limit.

    The limits are the quartiles, or the min and max if ``interquartile`` is false. They are computed
    before the bounding box filter so that neighbouring map sections share a colour scale.
    """
    quantiles = (
        {"low": 0.25, "high": 0.75} if interquartile else {"low": 0.0, "high": 1.0}
    )
    values_df = df.selectExpr("TRUE AS _all", quote(value_col))
    limits = exact_summary(values_df, ["_all"], value_col, quantiles).select(
        *quantiles
    ).first() or (None, None)
    low, high = (f"double({literal(limit)})" for limit in limits)
    clipped_expr = clip(finite(quote(value_col)), low, high)
    return with_columns(
        _filter_by_location(df, longitude_col, latitude_col, bbox),
        {f"clipped_{value_col}": clipped_expr, "low_limit": low, "high_limit": high},
    )


def build_category_map(
    df: DataFrame,
    category_col: str,
    longitude_col: str,
    latitude_col: str,
    bbox: BoundingBox | None = None,
    cells_per_degree: float = 4,
) -> DataFrame:
    """Return the point_count per non-null category and grid cell (cell_x, cell_y)."""
    scale = literal(float(cells_per_degree))
    points_df = _filter_by_location(df, longitude_col, latitude_col, bbox).filter(
        f"{quote(category_col)} IS NOT NULL"
    )
    grid_df = points_df.selectExpr(
        quote(category_col),
        f"try_cast(floor({scale} * {quote(longitude_col)}) AS int) AS cell_x",
        f"try_cast(floor({scale} * {quote(latitude_col)}) AS int) AS cell_y",
    )
    return aggregate(grid_df, grid_df.columns, {"point_count": "count(1)"})


def _filter_by_location(
    df: DataFrame, longitude_col: str, latitude_col: str, bbox: BoundingBox | None
) -> DataFrame:
    x, y = quote(longitude_col), quote(latitude_col)
    has_finite_coordinates = f"{finite(x)} IS NOT NULL AND {finite(y)} IS NOT NULL"
    return df.filter(bbox.contains(x, y) if bbox else has_finite_coordinates)
