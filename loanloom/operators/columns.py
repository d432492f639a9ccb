"""Projections and filters. None of these trigger a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from loanloom.functions.numeric import finite, safe_divide, null_if_sentinel
from loanloom.functions.sql import (
    array,
    literal_array,
    is_in,
    literal,
    alias_expressions,
    quote,
)

FEATURES = "features"

# Metadata key holding the original name of a column that was renamed to avoid a collision.
_EXACT_NAME_KEY = "exact_name"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return _columns_of_type(df, NumericType)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return _columns_of_type(df, DoubleType, FloatType)


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string and boolean columns."""
    return _columns_of_type(df, StringType, BooleanType)


def _columns_of_type(df: DataFrame, *data_types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise ValueError(f"{table} lacks the columns {', '.join(missing_columns)}")


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, in a single projection."""
    columns = df.columns
    if not expressions.keys() & set(columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    select_exprs = {column: quote(column) for column in columns}
    select_exprs.update(zip(expressions, alias_expressions(expressions)))
    return df.selectExpr(*select_exprs.values())


def move_column(df: DataFrame, column: str, position: int) -> DataFrame:
    """Move a column to the given zero-based position."""
    require_columns(df, [column])
    other_columns = [name for name in df.columns if name != column]
    if not 0 <= position <= len(other_columns):
        raise IndexError(f"position {position} is outside 0..{len(other_columns)}")
    return df.selectExpr(
        *map(quote, [*other_columns[:position], column, *other_columns[position:]])
    )


def nullify_non_finite(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with null in the given floating-point columns (default: all)."""
    selected_columns = [
        name for name in floating_columns(df) if columns is None or name in columns
    ]
    return with_columns(df, {name: finite(quote(name)) for name in selected_columns})


def nullify_sentinel(
    df: DataFrame, columns: Iterable[str], sentinel: object
) -> DataFrame:
    """Replace a sentinel value with null in the given columns."""
    return with_columns(
        df, {name: null_if_sentinel(quote(name), sentinel) for name in columns}
    )


def add_ratios(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add ``{name: (numerator, denominator)}`` ratio columns; non-finite results become null."""
    return with_columns(
        df,
        {
            name: safe_divide(finite(quote(numerator)), finite(quote(denominator)))
            for name, (numerator, denominator) in ratios.items()
        },
    )


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, using null-safe equality to retain nulls."""
    return df.filter(f"NOT {quote(column)} <=> {literal(value)}")


def filter_allowed_values(
    df: DataFrame, allowed: Mapping[str, Iterable[object] | None]
) -> DataFrame:
    """Keep rows with an allowed value in every column; ``None`` disables a column's filter."""
    conditions = [
        is_in(quote(name), values)
        for name, values in allowed.items()
        if values is not None
    ]
    return df.filter(" AND ".join(conditions) or "TRUE")


def finite_vector(expressions: Iterable[str]) -> str:
    """Build SQL for an array of doubles, replacing non-finite values with null."""
    return f"transform({array(f'double({expr})' for expr in expressions)}, x -> {finite('x')})"


def assemble_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble numeric columns into a ``features`` array, passing ``keep`` columns through."""
    return df.selectExpr(
        *map(quote, keep), f"{finite_vector(map(quote, columns))} AS {FEATURES}"
    )


def expand_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand ``features`` into one column per name, accessible through ``get_exact_column``."""
    passthrough_columns = [column for column in df.columns if column != FEATURES]
    element_exprs = [f"{FEATURES}[{index}]" for index in range(len(names))]
    return with_exact_names(
        df.selectExpr(*map(quote, passthrough_columns), *element_exprs),
        [*passthrough_columns, *names],
    )


def explode_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``features`` into (position, value) rows, preceded by the ``keep`` columns."""
    # A non-outer explode makes the optimizer add a size filter, which evaluates the array again.
    exploded_df = df.selectExpr(
        *map(quote, keep), f"posexplode_outer({FEATURES}) AS (position, value)"
    )
    # Joins hash the position column three times faster when the schema marks it non-nullable.
    return with_columns(
        exploded_df.filter("position IS NOT NULL"),
        {"position": "coalesce(position, 0)"},
    )


def unpivot_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the ``features`` array into one (feature, feature_value) row per name."""
    passthrough_columns = [column for column in df.columns if column != FEATURES]
    return explode_features(df, passthrough_columns).selectExpr(
        *map(quote, passthrough_columns),
        f"{literal_array(names)}[position] AS feature",
        "value AS feature_value",
    )


def with_exact_names(
    df: DataFrame, names: Sequence[str], unique_names: Sequence[str] = ()
) -> DataFrame:
    """Rename all columns, storing the exact name in metadata where the unique name differs."""
    unique_names = unique_names or disambiguate_names(names)
    renamed_df = df.toDF(*unique_names)
    for name, unique_name in zip(names, unique_names):
        if unique_name != name:
            annotated_column = renamed_df[quote(unique_name)].alias(
                unique_name, metadata={_EXACT_NAME_KEY: name}
            )
            renamed_df = renamed_df.withColumn(unique_name, annotated_column)
    return renamed_df


def get_exact_names(df: DataFrame) -> list[str]:
    """Return the names passed to ``with_exact_names``, even after a Parquet round trip."""
    return [field.metadata.get(_EXACT_NAME_KEY, field.name) for field in df.schema]


def get_exact_column(df: DataFrame, name: str) -> Column:
    """Look up a column by its exact, case-sensitive name."""
    names = get_exact_names(df)
    if name not in names:
        raise KeyError(f"no column is named {name!r}")
    return df[quote(df.columns[names.index(name)])]


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names with ``~2``, ``~3``, etc., ignoring case as Spark does."""
    reserved_names = {name.lower() for name in names}
    seen: set[str] = set()
    result = []
    for name in names:
        unique_name, suffix = name, 1
        while name.lower() in seen and unique_name.lower() in reserved_names:
            suffix += 1
            unique_name = f"{name}~{suffix}"
        seen.add(name.lower())
        reserved_names.add(unique_name.lower())
        result.append(unique_name)
    return result
