"""DuckDB SQL equivalents of the vector jobs."""

from __future__ import annotations

_PAIRS = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS u FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
paired AS (
    SELECT vec_id, u, first_value(vec_id) OVER alike AS partner_id, first_value(u) OVER alike AS v
    FROM usable WINDOW alike AS (PARTITION BY label ORDER BY vec_id))
SELECT vec_id, partner_id, u,
    CASE WHEN u IS NULL THEN 'unusable' WHEN len(u) != len(v) THEN 'length_mismatch' ELSE 'ok' END
        AS status,
    if(status = 'ok', list_zip(u, v), NULL) AS pairs
FROM embeddings LEFT JOIN paired USING (vec_id)"""

ELEMENTWISE_RESULTS = f"""
SELECT vec_id, partner_id, status, [p[1] + p[2] FOR p IN pairs] AS vec_sum,
    [p[1] - p[2] FOR p IN pairs] AS vec_difference, [p[1] * p[2] FOR p IN pairs] AS vec_product,
    [x + 1 FOR x IN u] AS plus_one, [x - 1 FOR x IN u] AS minus_one, [x * 2 FOR x IN u] AS doubled
FROM ({_PAIRS})"""

PRODUCTS_AND_ANGLES = f"""
SELECT *, CASE WHEN norm_u > 0 AND norm_v > 0
    THEN acos(least(greatest(dot_product / norm_u / norm_v, -1), 1)) END AS angle
FROM (
    SELECT vec_id, partner_id, status, list_sum([p[1] * p[2] FOR p IN pairs]) AS dot_product,
        sqrt(list_sum([p[1] * p[1] FOR p IN pairs])) AS norm_u,
        sqrt(list_sum([p[2] * p[2] FOR p IN pairs])) AS norm_v
    FROM ({_PAIRS}))"""

SELECTED_COMPONENTS = """
SELECT vec_id, len(u)::INT AS dimension, u[3] AS third_value, u[-1] AS last_value,
    if(len(u) >= 2, [if(i = len(u) - 1, 0, x) FOR x, i IN u], NULL) AS edited
FROM (SELECT vec_id, embedding::DOUBLE[] AS u FROM embeddings)"""
