"""Shared DuckDB SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable

from loanloom.schemas import APPLICATIONS, BUREAU_BALANCE, TableSpec

KNOWN_GENDER = "CODE_GENDER IS DISTINCT FROM 'XNA'"
IS_TRAIN_ROW = "SK_ID_CURR % 5 != 0"


def finite(expr: str) -> str:
    """Cast the expression to double, replacing non-finite values with null."""
    return f"(CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, giving null for a zero divisor or a non-finite operand or result."""
    return finite(f"{finite(numerator)} / nullif({finite(denominator)}, 0)")


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def cells(source: str, value_exprs: dict[str, str], id_cols: str = "") -> str:
    """Unpivot ``source`` into (column_name, value) rows using a ``{name: expression}`` mapping."""
    return f"""SELECT {id_cols + "," if id_cols else ""} unnest({list(value_exprs)}) AS column_name,
        unnest([{", ".join(value_exprs.values())}]) AS value FROM {source}"""


def unpivot_text_columns(
    table: TableSpec, id_cols: str = "", source: str | None = None
) -> str:
    """Unpivot a table's text columns."""
    return cells(
        source or table.name, {name: name for name in table.text_columns}, id_cols
    )


def unpivot_measures(id_cols: str) -> str:
    """Unpivot the application measures (null if non-finite), with their index in ``place``."""
    value_exprs = {name: finite(name) for name in APPLICATIONS.measures}
    return cells(
        APPLICATIONS.name,
        value_exprs,
        f"{id_cols}, unnest(range({len(value_exprs)})) AS place",
    )


def select_client_rows(table: TableSpec, condition: str) -> str:
    """Select a table's rows for the applications that match ``condition``."""
    predicate = (
        f"SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train WHERE {condition})"
    )
    if table is BUREAU_BALANCE:
        predicate = (
            f"SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau WHERE {predicate})"
        )
    return f"(SELECT * FROM {table.name} WHERE {predicate})"
