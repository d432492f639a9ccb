"""Jobs that enrich rows with distances, map data, unit conversions, flags and image dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.geo import BoundingBox, haversine_distance
from loanloom.functions.numeric import kj_to_kcal, weighted_sum
from loanloom.functions.sql import quote
from loanloom.functions.text import has_digit
from loanloom.operators.maps import build_category_map, build_value_map
from loanloom.plans.folders import read_applications
from loanloom.schemas import CLIENT_KEY
from loanloom.sources import images
from loanloom.sources.tables import read_table
from loanloom.storage import tidy

HOME_MARKET_BBOX = BoundingBox(west=0, east=25, south=42, north=54)


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from the shop to the buyer's home for each product."""
    distance_expr = haversine_distance(
        ("shop_lat", "shop_long"), ("home_lat", "home_long")
    )
    return _read_financed_goods(spark, data_dir).selectExpr(
        "goods_id", f"{distance_expr} AS distance_km"
    )


@tidy
def geo_value_map(
    spark: SparkSession,
    data_dir: str,
    box: BoundingBox | None = HOME_MARKET_BBOX,
    interquartile: bool = True,
) -> DataFrame:
    """Build a price map of shops in a bounding box, clipping prices to the colour scale limits."""
    goods = _read_financed_goods(spark, data_dir).selectExpr(
        "goods_id", "shop_long", "shop_lat", "price"
    )
    return build_value_map(
        goods, "price", "shop_long", "shop_lat", box, interquartile
    ).drop("price")


def geo_category_map(
    spark: SparkSession, data_dir: str, box: BoundingBox | None = HOME_MARKET_BBOX
) -> DataFrame:
    """Count products by category and quarter-degree grid cell within a bounding box."""
    return build_category_map(
        _read_financed_goods(spark, data_dir),
        "goods_category",
        "shop_long",
        "shop_lat",
        box,
    )


def convert_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's energy use from kilojoules to kilocalories."""
    energy_expr = f"{kj_to_kcal('energy_kj')} AS energy_kcal"
    return _read_financed_goods(spark, data_dir).selectExpr("goods_id", energy_expr)


def flag_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag product names that contain a Unicode digit."""
    return _read_financed_goods(spark, data_dir).selectExpr(
        "goods_id", f"{has_digit('product_name')} AS has_digit"
    )


@tidy
def image_catalog(
    spark: SparkSession,
    data_dir: str,
    images_dir: str | None = None,
    any_format: bool = False,
) -> DataFrame:
    """Join products to image dimensions from the ``image_files`` table or from ``images_dir``.

    Only PNGs are parsed by default. Set ``any_format`` to decode every file in ``images_dir``.
    """
    if images_dir is None:
        sizes = images.parse_png_sizes(read_table(spark, data_dir, "image_files"))
    elif any_format:
        sizes = images.decode_image_sizes(spark, images_dir)
    else:
        sizes = images.parse_png_sizes(images.read_image_headers(spark, images_dir))
    catalog = _read_financed_goods(spark, data_dir).selectExpr(
        "goods_id", "product_name", "image"
    )
    return images.join_image_sizes(catalog, sizes)


def weighted_score(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"),
    weights: Sequence[float] = (0.2, 0.5, 0.3),
) -> DataFrame:
    """Compute the unweighted and weighted sums of ``columns`` for each application."""
    quoted_columns = [quote(column) for column in columns]
    return read_applications(spark, data_dir).selectExpr(
        CLIENT_KEY,
        f"{weighted_sum(quoted_columns)} AS plain_sum",
        f"{weighted_sum(quoted_columns, weights)} AS weighted_sum",
    )


def _read_financed_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "financed_goods")
