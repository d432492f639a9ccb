"""Compare each vector in a table with its group's reference vector."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions import vectors
from loanloom.functions.sql import quote
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import with_columns
from loanloom.operators.joins import lookup_join


def pair_with_group_reference(
    df: DataFrame, key_col: str, vector_col: str, group_col: str
) -> DataFrame:
    """Pair each row's vector ``u`` with ``v``, the valid vector with the lowest key in its group.

    Returns the key, partner_id, status ('unusable', 'length_mismatch' or 'ok'), u (null if
    'unusable') and v (null unless 'ok'). Rows with a null group key form one group.
    """
    vector_expr = f"CAST({quote(vector_col)} AS array<double>)"
    vectors_df = df.selectExpr(
        quote(key_col),
        quote(group_col),
        f"IF({vectors.is_finite_vector(vector_expr)}, {vector_expr}, NULL) AS u",
    )
    reference_df = aggregate(
        vectors_df.filter("u IS NOT NULL"),
        [group_col],
        {"partner_id": f"min({quote(key_col)})", "v": f"min_by(u, {quote(key_col)})"},
    )
    return lookup_join(
        vectors_df, reference_df, [group_col], "left", match_nulls=True
    ).selectExpr(
        quote(key_col),
        "IF(u IS NULL, NULL, partner_id) AS partner_id",
        """CASE
            WHEN u IS NULL THEN 'unusable'
            WHEN size(u) != size(v) THEN 'length_mismatch'
            ELSE 'ok'
        END AS status""",
        "u",
        "IF(array_size(u) = array_size(v), v, NULL) AS v",
    )


def add_similarity(
    pairs_df: DataFrame, left_col: str = "u", right_col: str = "v"
) -> DataFrame:
    """Add dot_product, both norms and the angle; all are null if either vector is null."""
    u, v = quote(left_col), quote(right_col)
    metric_exprs = {
        "dot_product": vectors.dot(u, v),
        f"norm_{left_col}": vectors.norm(u),
        f"norm_{right_col}": vectors.norm(v),
        "angle": vectors.angle(vectors.l2_normalize(u), vectors.l2_normalize(v)),
    }
    both_not_null = f"{u} IS NOT NULL AND {v} IS NOT NULL"
    return with_columns(
        pairs_df,
        {
            name: f"IF({both_not_null}, {expr}, NULL)"
            for name, expr in metric_exprs.items()
        },
    )
