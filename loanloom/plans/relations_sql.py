"""DuckDB SQL equivalents of the join, filter, padding and column reordering jobs."""

from __future__ import annotations

from loanloom.plans.common_sql import finite, union_all
from loanloom.schemas import BUREAU_BALANCE, HISTORY_TABLES

DENORMALIZED_PAYMENTS = f"""
SELECT a.SK_ID_CURR AS SK_ID_CURR_x, a.TARGET, a.NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE_x,
    {finite("a.AMT_CREDIT")} AS AMT_CREDIT_x, p.SK_ID_PREV,
    p.NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE_y, {finite("p.AMT_CREDIT")} AS AMT_CREDIT_y,
    p.NAME_CONTRACT_STATUS, i.SK_ID_CURR AS SK_ID_CURR_y, i.NUM_INSTALMENT_NUMBER,
    {finite("i.DAYS_ENTRY_PAYMENT")} AS DAYS_ENTRY_PAYMENT, {finite("i.AMT_PAYMENT")} AS AMT_PAYMENT
FROM application_train a
JOIN previous_application p ON a.SK_ID_CURR = p.SK_ID_CURR
JOIN installments_payments i ON p.SK_ID_PREV = i.SK_ID_PREV"""

REFUSED_CLIENT_HISTORY_COUNTS = union_all(
    f"""SELECT '{table.name}' AS table_name, SK_ID_CURR, count(*) AS row_count
    FROM {table.name} {"JOIN bureau USING (SK_ID_BUREAU)" if table is BUREAU_BALANCE else ""}
    WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE TARGET = 1) GROUP BY 2"""
    for table in HISTORY_TABLES
)

PADDED_HISTORIES = union_all(
    f"""SELECT '{table}' AS table_name, SK_ID_CURR, {child_key} AS child_id, {status_column} AS status,
        FALSE AS is_placeholder FROM {table}
    UNION ALL SELECT '{table}', SK_ID_CURR, 0, NULL, TRUE
    FROM application_train ANTI JOIN {table} USING (SK_ID_CURR)"""
    for table, child_key, status_column in [
        ("bureau", "SK_ID_BUREAU", "CREDIT_ACTIVE"),
        ("previous_application", "SK_ID_PREV", "NAME_CONTRACT_STATUS"),
    ]
)

BUREAU_WITH_ID_FIRST = "SELECT SK_ID_BUREAU, * EXCLUDE (SK_ID_BUREAU) FROM bureau"
