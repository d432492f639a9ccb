"""DuckDB SQL for the row enrichment jobs."""

from __future__ import annotations

from loanloom.plans.common_sql import finite

_IN_BBOX = "shop_long BETWEEN 0 AND 25 AND shop_lat BETWEEN 42 AND 54"

SHOP_DISTANCES = f"""
SELECT goods_id, CASE WHEN h IS NOT NULL THEN 12742 * asin(sqrt(least(greatest(h, 0), 1))) END
    AS distance_km
FROM (
    SELECT goods_id, radians({finite("shop_lat")}) AS y1, radians({finite("home_lat")}) AS y2,
        radians({finite("shop_long")}) AS x1, radians({finite("home_long")}) AS x2,
        sin((y2 - y1) / 2) ** 2 + cos(y1) * cos(y2) * sin((x2 - x1) / 2) ** 2 AS h
    FROM financed_goods)"""

CLIPPED_PRICES = f"""
SELECT goods_id, shop_long, shop_lat,
    if(isfinite(price), least(greatest(price, low_limit), high_limit), NULL) AS clipped_price,
    low_limit, high_limit
FROM (
    SELECT *, quantile_cont({finite("price")}, 0.25) OVER () AS low_limit,
        quantile_cont({finite("price")}, 0.75) OVER () AS high_limit
    FROM financed_goods)
WHERE {_IN_BBOX}"""

CATEGORY_CELLS = f"""
SELECT goods_category, floor(4 * shop_long)::INT AS cell_x, floor(4 * shop_lat)::INT AS cell_y,
    count(*) AS point_count
FROM financed_goods WHERE goods_category IS NOT NULL AND {_IN_BBOX} GROUP BY ALL"""

KILOCALORIES = (
    f"SELECT goods_id, {finite('energy_kj')} / 4.184 AS energy_kcal FROM financed_goods"
)

IMAGE_SIZES = """
SELECT goods_id, product_name, image,
    CASE WHEN bytes IS NULL THEN 'no_file'
        WHEN regexp_matches(bytes, '^89504E470D0A1A0A0000000D49484452.{34}') THEN 'ok'
        ELSE 'unreadable' END AS status,
    if(status = 'ok', try_cast('0x' || bytes[41:48] AS INT), NULL) AS height,
    if(status = 'ok', try_cast('0x' || bytes[33:40] AS INT), NULL) AS width
FROM financed_goods
LEFT JOIN (SELECT image, hex(content) AS bytes FROM image_files) USING (image)"""

AGENCY_SCORE_SUMS = f"""
SELECT SK_ID_CURR, a + b + c AS plain_sum, 0.2 * a + 0.5 * b + 0.3 * c AS weighted_sum FROM (
    SELECT SK_ID_CURR, {finite("EXT_SOURCE_1")} AS a, {finite("EXT_SOURCE_2")} AS b,
        {finite("EXT_SOURCE_3")} AS c
    FROM application_train)"""
