"""DuckDB SQL for the feature jobs, using straightforward filter, group and join steps."""

from __future__ import annotations

from loanloom.credit import recipe
from loanloom.operators.aggregates import AggregationSpec
from loanloom.plans.common_sql import (
    IS_TRAIN_ROW,
    KNOWN_GENDER,
    finite,
    unpivot_measures,
    safe_divide,
    select_client_rows,
    unpivot_text_columns,
    union_all,
)
from loanloom.schemas import (
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATIONS,
    TableSpec,
)


def _aggregate_expr(function: str, expr: str) -> str:
    return {
        "size": "count(*)",
        "nunique": f"count(DISTINCT {expr})",
        "sum": finite(f"coalesce(sum({expr}), 0)"),
        "var": f"CASE WHEN bool_and(isfinite({expr})) THEN var_samp({finite(expr)}) END",
    }.get(function, finite(f"{function}({expr})"))


def _aggregate_exprs(spec: AggregationSpec, prefix: str = "") -> str:
    return ", ".join(
        _aggregate_expr(
            function, column if column.endswith("_PERC") else finite(column)
        )
        + f" AS {prefix}{column}_{function.upper()}"
        for column, functions in spec.items()
        for function in functions
    )


def _divide_with_signed_inf(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {finite(denominator)} != 0 THEN {finite(numerator)} / {denominator}
        WHEN {denominator} = 0 AND {finite(numerator)} != 0 THEN sign({numerator}) * 'inf'::DOUBLE END"""


def _segment_aggregates_sql(
    history_sql: str, spec: AggregationSpec, segments: dict[str, str]
) -> str:
    return f"WITH history AS ({history_sql}) " + union_all(
        f"""SELECT * FROM (SELECT DISTINCT SK_ID_CURR, '{prefix}' AS prefix FROM history)
        LEFT JOIN (SELECT SK_ID_CURR, {_aggregate_exprs(spec)} FROM history WHERE {predicate} GROUP BY 1)
        USING (SK_ID_CURR)"""
        for prefix, predicate in segments.items()
    )


def _unpivot_features_sql(wide_sql: str, prefixed: bool = False) -> str:
    return f"""SELECT SK_ID_CURR, {"prefix || '_' ||" if prefixed else ""} name AS feature,
        value::DOUBLE AS feature_value FROM ({wide_sql}) UNPIVOT INCLUDE NULLS
        (value FOR name IN (COLUMNS(* EXCLUDE (SK_ID_CURR {", prefix" if prefixed else ""}))))"""


def _category_indicators_sql(table: TableSpec, key: str, fit_filter: str | None) -> str:
    """Build SQL that one-hot encodes string columns in long format.

    Each row includes the column's category count and the category's 1-based index.
    """
    source = select_client_rows(table, fit_filter) if fit_filter else table.name
    category_filter = "value IS NOT NULL" if table is APPLICATIONS else "TRUE"
    return f"""SELECT *, (value IS NOT DISTINCT FROM class)::DOUBLE AS hit,
            column_name || '_' || coalesce(class, 'na') AS indicator
        FROM ({unpivot_text_columns(table, key)}) JOIN (
            SELECT column_name, value AS class, count(*) OVER (PARTITION BY column_name) AS classes,
                row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) AS class_no
            FROM ({unpivot_text_columns(table, source=source)}) WHERE {category_filter} GROUP BY column_name, value
        ) USING (column_name)"""


def _category_shares_sql(
    table: TableSpec, prefix: str, fit_filter: str | None, key: str = "SK_ID_CURR"
) -> str:
    return f"""SELECT {key}, '{prefix}' || indicator || '_MEAN' AS feature,
            avg(hit) AS feature_value
        FROM ({_category_indicators_sql(table, key, fit_filter)}) WHERE classes != 2 GROUP BY ALL"""


def _history_shares_sql(fit_filter: str | None = None) -> str:
    prefixes = {
        BUREAU: "BURO_",
        PREVIOUS_APPLICATIONS: "PREV_",
        POS_CASH_BALANCE: "POS_",
    }
    return union_all(
        _category_shares_sql(table, prefix, fit_filter)
        for table, prefix in prefixes.items()
    )


def _bureau_status_shares_sql(fit_filter: str | None = None) -> str:
    return f"""WITH monthly AS ({_category_shares_sql(BUREAU_BALANCE, "BURO_", fit_filter, "SK_ID_BUREAU")})
        SELECT SK_ID_CURR, feature || '_MEAN' AS feature, avg(feature_value) AS feature_value
        FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM monthly)) AS feature FROM bureau)
        LEFT JOIN monthly USING (SK_ID_BUREAU, feature) GROUP BY 1, 2"""


def _card_status_statistics_sql(fit_filter: str | None = None) -> str:
    statistics = ", ".join(
        f"{_aggregate_expr(f, 'hit')} AS {f.upper()}" for f in recipe.CARD_FUNCTIONS
    )
    return _unpivot_features_sql(
        f"""SELECT SK_ID_CURR, 'CC_' || if(classes = 2, column_name, indicator) AS prefix,
            {statistics}
        FROM ({_category_indicators_sql(CREDIT_CARD_BALANCE, "SK_ID_CURR", fit_filter)})
        WHERE classes != 2 OR class_no = 2 GROUP BY 1, 2""",
        prefixed=True,
    )


APPLICATION_RATIOS = f"""
SELECT SK_ID_CURR, nullif(DAYS_EMPLOYED, 365243)::DOUBLE AS DAYS_EMPLOYED,
    {safe_divide("nullif(DAYS_EMPLOYED, 365243)", "DAYS_BIRTH")} AS DAYS_EMPLOYED_PERC,
    {safe_divide("AMT_INCOME_TOTAL", "AMT_CREDIT")} AS INCOME_CREDIT_PERC,
    {safe_divide("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS")} AS INCOME_PER_PERSON,
    {safe_divide("AMT_ANNUITY", "AMT_INCOME_TOTAL")} AS ANNUITY_INCOME_PERC,
    {safe_divide("AMT_ANNUITY", "AMT_CREDIT")} AS PAYMENT_RATE
FROM application_train"""

_CLEANED_DOUBLES = ", ".join(
    f"{finite(f'nullif({name}, 365243)' if name in recipe.PREVIOUS_DATES else name)} AS {name}"
    for name, dtype in PREVIOUS_APPLICATIONS.types.items()
    if dtype == "double"
)
CLEANED_PREVIOUS_APPLICATIONS = f"""
SELECT * REPLACE ({_CLEANED_DOUBLES}),
    {safe_divide("AMT_APPLICATION", "AMT_CREDIT")} AS APP_CREDIT_PERC
FROM previous_application"""

_DAYS_LATE = f"({finite('DAYS_ENTRY_PAYMENT')} - {finite('DAYS_INSTALMENT')})"
_ENRICHED_PAYMENTS = f"""
SELECT *, {_divide_with_signed_inf("AMT_PAYMENT", "AMT_INSTALMENT")} AS PAYMENT_PERC,
    {finite("AMT_INSTALMENT")} - {finite("AMT_PAYMENT")} AS PAYMENT_DIFF,
    if({_DAYS_LATE} > 0, {_DAYS_LATE}, 0) AS DPD, if({_DAYS_LATE} < 0, -{_DAYS_LATE}, 0) AS DBD
FROM installments_payments"""

PAYMENT_LATENESS = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, {finite("PAYMENT_PERC")} AS PAYMENT_PERC,
    {finite("PAYMENT_DIFF")} AS PAYMENT_DIFF, {finite("DPD")} AS DPD, {finite("DBD")} AS DBD
FROM ({_ENRICHED_PAYMENTS})"""

PAYMENT_STATISTICS = f"""
SELECT SK_ID_CURR, {_aggregate_exprs(recipe.PAYMENT_STATISTICS, "INSTAL_")}, count(*) AS INSTAL_COUNT
FROM ({_ENRICHED_PAYMENTS}) GROUP BY 1"""

POS_CASH_STATISTICS = f"""
SELECT SK_ID_CURR, {_aggregate_exprs(recipe.LOAN_MONTH_STATISTICS, "POS_")}, count(*) AS POS_COUNT
FROM pos_cash_balance GROUP BY 1"""

CARD_STATISTICS = _unpivot_features_sql(f"""
SELECT SK_ID_CURR, {_aggregate_exprs(recipe.CREDIT_CARD_FEATURES.spec, "CC_")}, count(*) AS CC_COUNT
FROM credit_card_balance GROUP BY 1""")

_BUREAU_BALANCE_AGGREGATES = f"""
SELECT SK_ID_BUREAU, {_aggregate_exprs(recipe.BUREAU_MONTH_STATISTICS)} FROM bureau_balance GROUP BY 1"""

BUREAU_BALANCE_STATISTICS = f"""
SELECT * FROM ({_BUREAU_BALANCE_AGGREGATES})
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_BUREAU))))
UNION ALL {_category_shares_sql(BUREAU_BALANCE, "", None, "SK_ID_BUREAU")}"""

BUREAU_STATISTICS = _segment_aggregates_sql(
    f"SELECT * FROM bureau LEFT JOIN ({_BUREAU_BALANCE_AGGREGATES}) USING (SK_ID_BUREAU)",
    recipe.BUREAU_STATISTICS,
    {
        "BURO": "TRUE",
        "ACTIVE": "CREDIT_ACTIVE = 'Active'",
        "CLOSED": "CREDIT_ACTIVE = 'Closed'",
    },
)

PREVIOUS_APPLICATION_STATISTICS = _segment_aggregates_sql(
    f"""SELECT *, {_divide_with_signed_inf("AMT_APPLICATION", "AMT_CREDIT")} AS APP_CREDIT_PERC
    FROM previous_application""",
    recipe.PREVIOUS_STATISTICS,
    {
        "PREV": "TRUE",
        "APPROVED": "NAME_CONTRACT_STATUS = 'Approved'",
        "REFUSED": "NAME_CONTRACT_STATUS = 'Refused'",
    },
)

HISTORY_CATEGORY_SHARES = _history_shares_sql()
BUREAU_STATUS_SHARES = _bureau_status_shares_sql()
CARD_STATUS_STATISTICS = _card_status_statistics_sql()

_ENGINEERED_FEATURE_QUERIES = [
    _unpivot_features_sql(APPLICATION_RATIOS),
    _unpivot_features_sql(BUREAU_STATISTICS, prefixed=True),
    _unpivot_features_sql(PREVIOUS_APPLICATION_STATISTICS, prefixed=True),
    _unpivot_features_sql(POS_CASH_STATISTICS),
    _unpivot_features_sql(PAYMENT_STATISTICS),
    CARD_STATISTICS,
]


def _application_features_sql(
    feature_queries: list[str], predicate: str = "TRUE"
) -> str:
    return f"""WITH found AS ({union_all(feature_queries)})
        SELECT * FROM (
            SELECT SK_ID_CURR, TARGET, if({IS_TRAIN_ROW}, 'train', 'test') AS split,
                unnest((SELECT list(DISTINCT feature) FROM found)) AS feature
            FROM application_train WHERE {predicate}
        ) LEFT JOIN found USING (SK_ID_CURR, feature)"""


ENGINEERED_FEATURE_ROWS = f"""
SELECT SK_ID_CURR, TARGET, list(feature_value ORDER BY feature) AS features
FROM ({_application_features_sql(_ENGINEERED_FEATURE_QUERIES)}) GROUP BY ALL"""

_TRAIN_FILTER = f"{KNOWN_GENDER} AND {IS_TRAIN_ROW}"
_TRAIN_FITTED_FEATURE_QUERIES = [
    f"""SELECT SK_ID_CURR, column_name, value FROM ({unpivot_measures("SK_ID_CURR")})
    WHERE column_name != 'DAYS_EMPLOYED'""",
    f"""SELECT SK_ID_CURR, if(classes = 2, column_name, indicator),
        if(classes = 2 AND value IS NULL, NULL, hit)
    FROM ({_category_indicators_sql(APPLICATIONS, "SK_ID_CURR", _TRAIN_FILTER)})
    WHERE classes != 2 OR class_no = 2""",
    _history_shares_sql(_TRAIN_FILTER),
    _bureau_status_shares_sql(_TRAIN_FILTER),
    _card_status_statistics_sql(_TRAIN_FILTER),
]
_SELECTED_FEATURE_VALUES = f"""
SELECT * FROM ({_application_features_sql([*_ENGINEERED_FEATURE_QUERIES, *_TRAIN_FITTED_FEATURE_QUERIES], KNOWN_GENDER)})
QUALIFY 5 * count(*) FILTER (split = 'train' AND feature_value IS NULL) OVER (PARTITION BY feature)
    <= 3 * count(*) FILTER (split = 'train') OVER (PARTITION BY feature)"""

SELECTED_FEATURES_BY_SPLIT = f"""
SELECT split, feature, count(*) AS row_count, count(*) - count(feature_value) AS missing_count,
    avg(feature_value) AS mean_value
FROM ({_SELECTED_FEATURE_VALUES}) GROUP BY ALL"""

STANDARDIZED_FEATURE_ROWS = f"""
WITH kept AS ({_SELECTED_FEATURE_VALUES}),
medians AS (
    SELECT feature, median(feature_value) AS fill FROM kept WHERE split = 'train' GROUP BY 1),
filled AS (SELECT *, coalesce(feature_value, fill) AS value FROM kept JOIN medians USING (feature)),
scales AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM filled WHERE split = 'train' GROUP BY 1)
SELECT SK_ID_CURR, TARGET, split,
    list((value - mean) / if(deviation < 1e-9, 1, deviation) ORDER BY feature) AS features
FROM filled JOIN scales USING (feature) GROUP BY ALL"""
