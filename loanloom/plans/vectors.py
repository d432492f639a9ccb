"""Vector algebra jobs for the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import vectors
from loanloom.functions.sql import alias_expressions
from loanloom.operators.columns import with_columns
from loanloom.operators.vector_pairs import add_similarity, pair_with_group_reference
from loanloom.sources.tables import read_table


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute element-wise sums, differences and products.

    Each vector is combined with its label's reference vector and, separately, with a scalar.
    """
    exprs = {
        "vec_sum": vectors.add("u", "v"),
        "vec_difference": vectors.subtract("u", "v"),
        "vec_product": vectors.multiply("u", "v"),
        "plus_one": vectors.add("u", 1),
        "minus_one": vectors.subtract("u", 1),
        "doubled": vectors.multiply("u", 2),
    }
    return with_columns(_load_embedding_pairs(spark, data_dir), exprs).drop("u", "v")


def vector_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product, norms and angle of each vector and its label's reference vector."""
    return add_similarity(_load_embedding_pairs(spark, data_dir)).drop("u", "v")


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each vector's dimension and third and last elements, and zero its second-to-last."""
    vectors_df = _read_embeddings(spark, data_dir).selectExpr(
        "vec_id", "CAST(embedding AS array<double>) AS u"
    )
    exprs = {
        "dimension": "array_size(u)",
        "third_value": vectors.get_element("u", 2),
        "last_value": vectors.get_element("u", -1),
        "edited": vectors.replace_element("u", -2, 0),
    }
    return vectors_df.selectExpr("vec_id", *alias_expressions(exprs))


def random_directions(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample a vector of each embedding's dimension uniformly from the unit sphere."""
    dimensions_df = _read_embeddings(spark, data_dir).selectExpr(
        "vec_id", "coalesce(array_size(embedding), 0) AS dimension"
    )
    gaussian_df = with_columns(
        dimensions_df,
        {"direction": vectors.gaussian_vector("dimension", seed, "vec_id")},
    )
    return with_columns(gaussian_df, {"direction": vectors.l2_normalize("direction")})


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def _load_embedding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_with_group_reference(
        _read_embeddings(spark, data_dir), "vec_id", "embedding", "label"
    )
