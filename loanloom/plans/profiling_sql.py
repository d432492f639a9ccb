"""DuckDB SQL equivalents of the profiling jobs."""

from __future__ import annotations

from collections.abc import Sequence

from loanloom.plans.common_sql import cells, finite, unpivot_text_columns, union_all
from loanloom.plans.preparation_sql import ALL_TEXT_VALUES
from loanloom.schemas import APPLICATIONS, CREDIT_TABLES, PAYMENTS, TableSpec


def _normalized_text_exprs(table: TableSpec) -> dict[str, str]:
    """Build a VARCHAR cast for each column, normalising NaN to null and -0.0 to 0.0."""
    return {
        name: (
            f"if(isnan({name}), NULL, if({name} = 0, 0, {name}))::VARCHAR"
            if dtype == "double"
            else f"{name}::VARCHAR"
        )
        for name, dtype in table.types.items()
    }


def _unpivot_numeric_sql(table: TableSpec, id_columns: str = "") -> str:
    return cells(
        table.name, {name: finite(name) for name in table.numeric_columns}, id_columns
    )


def _quartile_exprs(column: str) -> str:
    return ", ".join(f"quantile_cont({column}, {q / 4}) AS q{q}" for q in (1, 2, 3))


def _numeric_summary_sql(tables: Sequence[TableSpec]) -> str:
    return union_all(
        f"""SELECT '{table.name}' AS table_name, column_name, count(value) AS value_count,
            avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
            {_quartile_exprs("value")}, max(value) AS max_value
        FROM ({_unpivot_numeric_sql(table)}) GROUP BY 2"""
        for table in tables
    )


COLUMN_PROFILES = union_all(
    f"""SELECT '{table.name}' AS table_name, column_name, data_type,
        count(*) - count(value) AS missing_count, missing_count / count(*) AS missing_rate,
        count(DISTINCT value) + least(missing_count, 1) AS distinct_count
    FROM ({cells(table.name, _normalized_text_exprs(table), f"unnest({list(table.types.values())}) AS data_type")})
    GROUP BY 2, 3""" for table in CREDIT_TABLES
)

MISSING_SHARES = union_all(
    f"""SELECT '{table.name}' AS table_name, count(*) AS cell_count,
        count(*) - count(value) AS missing_cells,
        missing_cells / nullif(count(*), 0) AS missing_share
    FROM ({cells(table.name, _normalized_text_exprs(table))})"""
    for table in CREDIT_TABLES
)

_MISSING_FLAG_EXPRS = ", ".join(
    f"if({expr} IS NULL, '1', '0')"
    for expr in _normalized_text_exprs(APPLICATIONS).values()
)
MISSING_MASKS = f"""
SELECT *, length(replace(missing_mask, '0', ''))::INT AS missing_count
FROM (SELECT SK_ID_CURR, concat({_MISSING_FLAG_EXPRS}) AS missing_mask FROM application_train)"""

_BANDED_APPLICATIONS = """(
SELECT *, ((SK_ID_CURR::HUGEINT - min(SK_ID_CURR) OVER ()) * 100
    // (max(SK_ID_CURR) OVER () - min(SK_ID_CURR) OVER () + 1))::INT AS band
FROM application_train)"""
MISSING_RATES_BY_BAND = f"""
SELECT band, column_name, min(SK_ID_CURR) AS first_key, max(SK_ID_CURR) AS last_key,
    count(*) AS row_count, avg((value IS NULL)::INT) AS missing_rate
FROM ({cells(_BANDED_APPLICATIONS, _normalized_text_exprs(APPLICATIONS), "band, SK_ID_CURR")}) GROUP BY ALL"""

RANKED_CATEGORY_COUNTS = f"""
SELECT table_name, column_name, value AS category, count(*) AS row_count,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value)
        AS rank_no
FROM ({ALL_TEXT_VALUES}
    UNION ALL SELECT 'application_train', 'TARGET', TARGET::VARCHAR FROM application_train)
WHERE value IS NOT NULL GROUP BY 1, 2, 3"""

SORTED_VALUES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) AS value_no,
    value AS category
FROM (SELECT DISTINCT * FROM ({unpivot_text_columns(APPLICATIONS)}))"""

APPLICATION_AND_PAYMENT_SUMMARIES = _numeric_summary_sql([APPLICATIONS, PAYMENTS])
ALL_SUMMARIES = _numeric_summary_sql(CREDIT_TABLES)

CREDIT_BOX_PLOTS_BY_OCCUPATION = f"""
SELECT OCCUPATION_TYPE, len(amounts) AS value_count, list_avg(amounts) AS mean_value,
    least(q1, list_min([x FOR x IN amounts IF x >= q1 - 1.5 * (q3 - q1)])) AS whisker_low,
    q1, q2, q3,
    greatest(q3, list_max([x FOR x IN amounts IF x <= q3 + 1.5 * (q3 - q1)])) AS whisker_high
FROM (
    SELECT OCCUPATION_TYPE, list(AMT_CREDIT) AS amounts, {_quartile_exprs("AMT_CREDIT")}
    FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL AND isfinite(AMT_CREDIT) GROUP BY 1)"""

PAIRWISE_CORRELATIONS = f"""
WITH numbers AS ({_unpivot_numeric_sql(APPLICATIONS, "SK_ID_CURR")})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    CASE WHEN regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0
        THEN corr(a.value, b.value) END AS r
FROM numbers a JOIN numbers b USING (SK_ID_CURR) GROUP BY 1, 2"""
