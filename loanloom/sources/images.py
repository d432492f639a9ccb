"""Read image files and extract their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import quote
from loanloom.operators.joins import lookup_join
from loanloom.sources.files import list_files, read_files, relative_path_expr

# The PNG signature, then the length (13) and the type (IHDR) of the header chunk.
_PNG_HEADER_PREFIX = "X'89504E470D0A1A0A0000000D49484452'"
_PNG_HEADER_BYTES = 33


def read_image_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name (``image``) and header bytes (``content``) of each file in ``folder``."""
    files_df = list_files(spark, folder, recursive=False)
    return read_files(files_df, folder, _PNG_HEADER_BYTES).toDF("image", "content")


def parse_png_sizes(files_df: DataFrame) -> DataFrame:
    """Return each image's status ('ok' or 'unreadable'), height and width from its PNG header."""
    is_png = f"length(content) >= {_PNG_HEADER_BYTES} AND startswith(content, {_PNG_HEADER_PREFIX})"
    read_int_template = "try_cast(conv(hex(substring(content, {}, 4)), 16, 10) AS int)"
    return _select_size_columns(
        files_df,
        "image",
        is_png,
        read_int_template.format(21),
        read_int_template.format(17),
    )


def decode_image_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return sizes like ``parse_png_sizes``, decoding each file to support JPEG, GIF and BMP."""
    images_df = spark.read.format("image").load(folder)
    path_expr = relative_path_expr(images_df, folder, "image.origin")
    sizes_df = images_df.selectExpr(
        f"{path_expr} AS path", "image.height", "image.width"
    )
    files_df = list_files(spark, folder, recursive=False).join(sizes_df, "path", "left")
    return _select_size_columns(files_df, "path", "height >= 0", "height", "width")


def join_image_sizes(
    catalog_df: DataFrame, sizes_df: DataFrame, join_key: str = "image"
) -> DataFrame:
    """Add each row's image status ('no_file' if unmatched) and size. No image data is shuffled."""
    joined_df = lookup_join(
        catalog_df, sizes_df.withColumnRenamed("image", join_key), [join_key], "left"
    )
    return joined_df.selectExpr(
        *map(quote, catalog_df.columns),
        "coalesce(status, 'no_file') AS status",
        "height",
        "width",
    )


def _select_size_columns(
    files_df: DataFrame, name: str, is_readable: str, height: str, width: str
) -> DataFrame:
    return files_df.selectExpr(
        f"{name} AS image",
        f"IF({is_readable}, 'ok', 'unreadable') AS status",
        f"IF({is_readable}, {height}, NULL) AS height",
        f"IF({is_readable}, {width}, NULL) AS width",
    )
