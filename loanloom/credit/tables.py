"""The seven credit tables as one dataset, with filters that preserve referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.operators.columns import exclude_value, with_columns
from loanloom.operators.joins import (
    lookup_join,
    materialize_unless_small,
    semi_join_parents,
)
from loanloom.schemas import (
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_KEY,
    BUREAU_KEY,
    HISTORY_TABLES,
    TableSpec,
)
from loanloom.session import parallel_map

# The seven tables, keyed by ``TableSpec.name``.
CreditTables = Mapping[str, DataFrame]

SPLIT = "split"
IS_TRAIN = f"{SPLIT} = 'train'"
# Hold out every fifth client id, so the split stays stable as data is added.
IS_HOLDOUT = f"{CLIENT_KEY} % 5 = 0"


def drop_unknown_gender(applications: DataFrame) -> DataFrame:
    """Drop applications whose gender is 'XNA' (unknown). Nulls are kept."""
    return exclude_value(applications, "CODE_GENDER", "XNA")


def with_holdout_split(applications: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'test' for the fixed holdout set, otherwise 'train'."""
    return with_columns(applications, {SPLIT: f"IF({IS_HOLDOUT}, 'test', 'train')"})


def filter_training_rows(applications: DataFrame) -> DataFrame:
    """Return the applications outside the fixed holdout set, for fitting transforms."""
    return applications.filter(f"NOT {IS_HOLDOUT}")


def replace_applications(tables: CreditTables, applications: DataFrame) -> CreditTables:
    """Return a copy of ``tables`` with the applications table replaced."""
    return {**tables, APPLICATIONS.name: applications}


def filter_to_applications(
    tables: CreditTables, applications: DataFrame
) -> CreditTables:
    """Restrict the dataset to the given applications and their history rows.

    Monthly bureau reports are filtered through their parent credits.
    """
    # Knowing the size of the id set lets a small selection filter large tables without a shuffle.
    client_ids = materialize_unless_small(applications.select(CLIENT_KEY))
    bureau = semi_join_parents(tables[BUREAU.name], client_ids, [CLIENT_KEY])

    def filter_history(table: TableSpec) -> DataFrame:
        if table is BUREAU:
            return bureau
        parent_keys = (
            materialize_unless_small(bureau.select(BUREAU_KEY))
            if table is BUREAU_BALANCE
            else client_ids
        )
        return semi_join_parents(tables[table.name], parent_keys, parent_keys.columns)

    history_specs = [table for table in HISTORY_TABLES if table.name in tables]
    filtered_dfs = parallel_map(
        applications.sparkSession, filter_history, history_specs
    )
    return replace_applications(
        {table.name: df for table, df in zip(history_specs, filtered_dfs)}, applications
    )


def add_client_key(tables: CreditTables) -> CreditTables:
    """Add the client key to the monthly bureau reports, dropping rows with no matching credit."""
    client_credits = tables[BUREAU.name].select(BUREAU_KEY, CLIENT_KEY).distinct()
    bureau_balance = lookup_join(
        tables[BUREAU_BALANCE.name], client_credits, [BUREAU_KEY]
    )
    return {**tables, BUREAU_BALANCE.name: bureau_balance}


def pad_history(
    history: DataFrame, applications: DataFrame, id_column: str
) -> DataFrame:
    """Add a row with id 0, flagged ``is_placeholder``, for each applicant with no history."""
    if "is_placeholder" not in history.columns:
        history = with_columns(history, {"is_placeholder": "FALSE"})
    clients_with_history = history.select(CLIENT_KEY).distinct()
    placeholders = applications.join(
        clients_with_history, CLIENT_KEY, "left_anti"
    ).selectExpr(CLIENT_KEY, f"0L AS {id_column}", "TRUE AS is_placeholder")
    return history.unionByName(placeholders, allowMissingColumns=True)
