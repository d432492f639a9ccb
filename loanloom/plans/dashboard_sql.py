"""DuckDB SQL for the dashboard jobs, evaluating every cohort filter against every application."""

from __future__ import annotations

from loanloom.credit.cohorts import MEASURES
from loanloom.plans.common_sql import (
    KNOWN_GENDER,
    cells,
    finite,
    select_client_rows,
    union_all,
)
from loanloom.plans.evaluation_sql import OUTCOME_COUNTS, SCORE
from loanloom.plans.features_sql import APPLICATION_RATIOS
from loanloom.schemas import APPLICATIONS, CREDIT_TABLES, TableSpec

_FILTER_COLUMNS = "gender_option, target_option, car_option, realty_option"
_COHORTS = """(
SELECT ['Tout', 'M', 'F'][1 + n % 3] AS gender_option,
    ['Tout', 'Accepté', 'Refusé'][1 + n // 3 % 3] AS target_option,
    ['Tout', 'Oui', 'Non'][1 + n // 9 % 3] AS car_option,
    ['Tout', 'Oui', 'Non'][1 + n // 27] AS realty_option
FROM range(81) numbers(n))"""
_COHORT_PREDICATE = """
(gender_option = 'Tout' OR gender_option = CODE_GENDER)
AND (target_option != 'Accepté' OR TARGET = 0) AND (target_option != 'Refusé' OR TARGET = 1)
AND (car_option != 'Oui' OR FLAG_OWN_CAR = 'Y') AND (car_option != 'Non' OR FLAG_OWN_CAR = 'N')
AND (realty_option != 'Oui' OR FLAG_OWN_REALTY = 'Y')
AND (realty_option != 'Non' OR FLAG_OWN_REALTY = 'N')"""
_TOTAL_COUNT = "(SELECT count(*) FROM application_train) AS total_count"
_REFUSED_PCT = """
((100000 * sum(TARGET) // nullif(count(TARGET), 0) + 5) // 10 / 100)::DOUBLE AS refused_pct"""
_DASHBOARD_REQUESTS = r"""(
SELECT *, regexp_replace(client_id, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS typed,
    if(regexp_full_match(typed, '[+-]?[0-9]+'), try_cast(typed AS BIGINT), NULL) AS client
FROM dashboard_requests)"""
_MEASURES = cells(
    f"application_train JOIN ({APPLICATION_RATIOS}) USING (SK_ID_CURR)",
    {name: finite(name) for name in MEASURES},
    "SK_ID_CURR, TARGET, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY",
)


def _cohort_means_sql(cohorts: str) -> str:
    return f"""SELECT {_FILTER_COLUMNS}, measure_name, avg(value) FILTER (TARGET = 0) AS accepted_mean,
            avg(value) FILTER (TARGET = 1) AS refused_mean
        FROM (SELECT DISTINCT {_FILTER_COLUMNS}, unnest({list(MEASURES)}) AS measure_name FROM {cohorts})
        LEFT JOIN ({_MEASURES}) ON measure_name = column_name AND {_COHORT_PREDICATE} GROUP BY ALL"""


def _export_profile_sql(table: TableSpec) -> str:
    value_exprs = {
        name: (
            f"nullif({name}, '')"
            if dtype == "string"
            else f"({finite(name)} + 0)::VARCHAR"
        )
        for name, dtype in table.types.items()
    }
    if table is APPLICATIONS:
        value_exprs["SCORE"] = value_exprs["EXT_SOURCE_2"]
    numeric_expr = (
        f"if(list_contains({table.text_columns}, column_name), NULL, value)::DOUBLE"
    )
    return f"""SELECT '{table.export_name}' AS export_name, column_name,
            count(present) AS row_count,
            count(present) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count,
            min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM (SELECT unnest({list(value_exprs)}) AS column_name)
        LEFT JOIN ({cells(select_client_rows(table, KNOWN_GENDER), value_exprs, "1 AS present")})
        USING (column_name) GROUP BY 2"""


EXPORTED_COLUMN_PROFILES = union_all(map(_export_profile_sql, CREDIT_TABLES))

DECISIONS = f"""
SELECT SK_ID_CURR, {SCORE} AS SCORE, if(SCORE * 100 < 50, 1, 0) AS PRED,
    if(PRED = 1, 'Refusé', 'Accepté') AS decision
FROM application_train"""

REFUSED_WOMEN_WITH_PROPERTY = """
SELECT SK_ID_CURR, TARGET, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY
FROM application_train WHERE CODE_GENDER = 'F' AND TARGET = 1 AND FLAG_OWN_REALTY = 'Y'"""

COHORT_SIZES = f"""
SELECT {_FILTER_COLUMNS}, {_TOTAL_COUNT}, count(TARGET) AS cohort_count,
    count(*) FILTER (TARGET = 1) AS refused_count, {_REFUSED_PCT}
FROM {_COHORTS} LEFT JOIN application_train ON {_COHORT_PREDICATE} GROUP BY {_FILTER_COLUMNS}"""

COHORT_OUTCOMES = f"""
SELECT {_FILTER_COLUMNS}, threshold::INT AS threshold, {OUTCOME_COUNTS} FROM (
    SELECT *, coalesce({SCORE} * 100 < threshold, FALSE) AS refused
    FROM (SELECT *, unnest(range(101)) AS threshold FROM {_COHORTS})
    LEFT JOIN application_train ON {_COHORT_PREDICATE}
) GROUP BY ALL"""

COHORT_MEANS = _cohort_means_sql(_COHORTS)

COHORT_STATUS_DISTRIBUTION = f"""
SELECT {_FILTER_COLUMNS}, NAME_CONTRACT_STATUS, count(*) AS status_count,
    count(*) / sum(count(*)) OVER (PARTITION BY {_FILTER_COLUMNS}) AS status_share
FROM {_COHORTS} JOIN application_train ON {_COHORT_PREDICATE} JOIN previous_application USING (SK_ID_CURR)
WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY {_FILTER_COLUMNS}, NAME_CONTRACT_STATUS"""

VIEW_OVERVIEWS = f"""
SELECT view_id, {_TOTAL_COUNT}, count(TARGET) AS cohort_count, {_REFUSED_PCT}, {OUTCOME_COUNTS},
    if(client IN (SELECT SK_ID_CURR FROM application_train), client, NULL) AS SK_ID_CURR
FROM (
    SELECT view_id, client, TARGET, coalesce({SCORE} * 100 < threshold, FALSE) AS refused
    FROM {_DASHBOARD_REQUESTS} LEFT JOIN application_train ON {_COHORT_PREDICATE}
) GROUP BY view_id, client"""

CLIENT_CARDS = f"""
SELECT view_id,
    CASE WHEN SK_ID_CURR IS NOT NULL THEN 'found' WHEN coalesce(typed, '') = '' THEN 'blank'
        ELSE 'unknown' END AS status,
    SK_ID_CURR, {SCORE} AS SCORE, ['Accepté', 'Refusé'][TARGET + 1] AS actual_decision,
    CASE WHEN SCORE * 100 < threshold THEN 'Refusé' WHEN status = 'found' THEN 'Accepté' END
        AS predicted_decision,
    CASE CODE_GENDER WHEN 'M' THEN 'Homme' WHEN 'F' THEN 'Femme' END AS gender,
    CASE FLAG_OWN_CAR WHEN 'Y' THEN 'Oui' WHEN 'N' THEN 'Non' END AS owns_car,
    CASE FLAG_OWN_REALTY WHEN 'Y' THEN 'Oui' WHEN 'N' THEN 'Non' END AS owns_realty
FROM {_DASHBOARD_REQUESTS} LEFT JOIN application_train ON client = SK_ID_CURR"""

CLIENT_COHORT_COMPARISON = f"""
SELECT view_id, measure_name, SK_ID_CURR, value AS client_value, accepted_mean, refused_mean
FROM {_DASHBOARD_REQUESTS} JOIN ({_cohort_means_sql("dashboard_requests")}) USING ({_FILTER_COLUMNS})
JOIN ({_MEASURES}) ON client = SK_ID_CURR AND measure_name = column_name"""

CLIENT_STATUS_COUNTS = f"""
SELECT view_id,
    row_number() OVER (PARTITION BY view_id ORDER BY n DESC, NAME_CONTRACT_STATUS)::INT AS rank_no,
    SK_ID_CURR, NAME_CONTRACT_STATUS, coalesce(n, 0) AS status_count
FROM {_DASHBOARD_REQUESTS} JOIN application_train ON client = SK_ID_CURR LEFT JOIN (
    SELECT SK_ID_CURR, NAME_CONTRACT_STATUS, count(*) AS n
    FROM previous_application WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY ALL
) USING (SK_ID_CURR)"""
