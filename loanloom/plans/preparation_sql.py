"""DuckDB SQL for the encoding, imputation and scaling jobs."""

from __future__ import annotations

from loanloom.plans.common_sql import (
    IS_TRAIN_ROW,
    KNOWN_GENDER,
    finite,
    unpivot_measures,
    unpivot_text_columns,
    union_all,
)
from loanloom.schemas import APPLICATIONS, BUREAU, CREDIT_TABLES

ALL_TEXT_VALUES = union_all(
    unpivot_text_columns(table, f"'{table.name}' AS table_name")
    for table in CREDIT_TABLES
    if table.text_columns
)

VOCABULARY = f"""
SELECT table_name, column_name,
    (row_number() OVER (each_column ORDER BY value NULLS LAST) - 1)::INT AS class_no,
    value AS category, if(count(*) OVER each_column = 2, 'binary', 'one_hot') AS kind,
    if(kind = 'binary', column_name, column_name || '_' || coalesce(value, 'na')) AS encoded_name
FROM (SELECT DISTINCT * FROM ({ALL_TEXT_VALUES}))
WHERE value IS NOT NULL OR table_name != 'application_train'
WINDOW each_column AS (PARTITION BY table_name, column_name)"""

_TEXT_VALUES = unpivot_text_columns(APPLICATIONS, "SK_ID_CURR")
_NUMERIC_VALUES = unpivot_measures("SK_ID_CURR")
_TEXT_VALUES_WITH_CATEGORIES = f"""
({_TEXT_VALUES}) JOIN (
    SELECT column_name, list(DISTINCT value ORDER BY value) AS classes
    FROM ({unpivot_text_columns(APPLICATIONS, "SK_ID_CURR, CODE_GENDER")})
    WHERE {IS_TRAIN_ROW} AND {KNOWN_GENDER} AND value IS NOT NULL GROUP BY 1
) USING (column_name)"""

BINARY_CODES = f"""
SELECT SK_ID_CURR, column_name, (value = classes[2])::DOUBLE AS code,
    coalesce(NOT list_contains(classes, value), FALSE) AS unseen
FROM {_TEXT_VALUES_WITH_CATEGORIES} WHERE len(classes) = 2"""

ONE_HOT_INDICATORS = f"""
SELECT SK_ID_CURR, column_name || '_' || class AS feature,
    (value IS NOT DISTINCT FROM class)::DOUBLE AS feature_value
FROM (SELECT *, unnest(classes) AS class FROM {_TEXT_VALUES_WITH_CATEGORIES} WHERE len(classes) != 2)"""

_IMPUTED_TEXT_EXPRS = ", ".join(
    f"""coalesce(a.{name}, (
        SELECT {name} FROM application_train WHERE {IS_TRAIN_ROW} AND {name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""
    for name in APPLICATIONS.text_columns
)
IMPUTED_APPLICATIONS = f"""
SELECT SK_ID_CURR, TARGET, {_IMPUTED_TEXT_EXPRS}, numeric_values
FROM application_train a JOIN (
    SELECT SK_ID_CURR, list(coalesce(value, fill, 0) ORDER BY place) AS numeric_values
    FROM ({_NUMERIC_VALUES}) LEFT JOIN (
        SELECT place, median(value) AS fill FROM ({_NUMERIC_VALUES}) WHERE {IS_TRAIN_ROW} GROUP BY 1
    ) USING (place) GROUP BY 1
) USING (SK_ID_CURR)"""

STANDARDIZED_APPLICATIONS = f"""
SELECT SK_ID_CURR, list((value - mean) / scale ORDER BY place) AS features
FROM ({_NUMERIC_VALUES}) LEFT JOIN (
    SELECT place, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM ({_NUMERIC_VALUES}) WHERE {IS_TRAIN_ROW} GROUP BY 1
) USING (place) GROUP BY 1"""

MISSING_RATES = union_all(
    f"""SELECT column_name, avg((value IS NULL)::INT) FILTER ({IS_TRAIN_ROW}) AS missing_rate,
        coalesce(missing_rate > 0.6, FALSE) AS dropped FROM ({source}) GROUP BY 1"""
    for source in (_TEXT_VALUES, _NUMERIC_VALUES)
)

_LOG_AMOUNT_EXPRS = ", ".join(
    f"ln(if({finite(name)} <= 0, 0.01, {finite(name)})) AS {name}"
    for name in BUREAU.columns
    if name.startswith("AMT_")
)
LOG_AMOUNTS = f"SELECT SK_ID_BUREAU, {_LOG_AMOUNT_EXPRS} FROM bureau"
