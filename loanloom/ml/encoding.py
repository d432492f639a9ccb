"""Numeric encoding of string and boolean columns.

A column with exactly two categories is encoded in place as 0 and 1. All others are one-hot
encoded. Categories are sorted by code point, with the null category last, so the encoding does
not depend on row order.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.sql import is_in, literal, quote
from loanloom.ml.base import Fitted, Learner
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import (
    categorical_columns,
    disambiguate_names,
    require_columns,
    with_exact_names,
)
from loanloom.operators.joins import (
    skew_aware_join,
    lookup_join,
    materialize_unless_small,
)
from loanloom.operators.profile import Tables, category_counts, distinct_values
from loanloom.sizing import collect_bounded

MISSING_CATEGORY = "na"
# Applies only to wide format, where each category is a column. Long format has no such limit.
MAX_CATEGORIES = 20_000

CategoriesByColumn = dict[str, list[str | None]]

_COLUMN_KEYS = ["table_name", "column_name"]


def fit_categories(
    tables: Tables, missing_is_class_in: Collection[str] = (), binary_only: bool = False
) -> dict[str, CategoriesByColumn]:
    """Collect the sorted categories of every string and boolean column in ``tables`` in one job.

    With ``binary_only``, skip all non-binary columns, regardless of their cardinality.
    """
    categorical_tables = _select_categorical_columns(tables)
    categories: dict[str, CategoriesByColumn] = {
        name: {c: [] for c in df.columns} for name, df in categorical_tables.items()
    }
    if any(categories.values()):
        categories_df = _filter_valid_categories(
            category_counts(categorical_tables), missing_is_class_in
        ).drop("row_count")
        if binary_only:
            categories_df = _filter_binary_columns(
                materialize_unless_small(categories_df)
            )
            categories = {name: {} for name in categorical_tables}
        rows = collect_bounded(categories_df, "classes", MAX_CATEGORIES)
        for table, column, value in sorted(
            rows, key=lambda row: (row[2] is None, row[2] or "")
        ):
            categories[table].setdefault(column, []).append(value)
    return categories


@dataclass
class CategoryEncoder(Learner):
    """Learns the categories of string and boolean columns, optionally only the binary ones."""

    missing_is_class: bool = False
    binary_only: bool = False

    def _fit(self, dataset: DataFrame) -> CategoryCodes:
        tables = {"table": dataset}
        null_category_tables = tables if self.missing_is_class else ()
        return CategoryCodes(
            fit_categories(tables, null_category_tables, self.binary_only)["table"]
        )


@dataclass
class CategoryCodes(Fitted):
    """Encodes columns using their fitted categories; ``None`` is the null category."""

    classes: CategoriesByColumn

    @classmethod
    def from_vocabulary(cls, vocabulary_df: DataFrame, table: str) -> CategoryCodes:
        """Create the model for one table from the stored output of ``build_vocabulary``."""
        table_vocabulary_df = vocabulary_df.filter(f"table_name = {literal(table)}")
        categories: CategoriesByColumn = {}
        for row in sorted(
            collect_bounded(table_vocabulary_df, "classes", MAX_CATEGORIES),
            key=lambda r: r.class_no,
        ):
            categories.setdefault(row.column_name, []).append(row.category)
        return cls(categories)

    @property
    def binary_columns(self) -> list[str]:
        return [
            column
            for column, categories in self.classes.items()
            if len(categories) == 2
        ]

    @property
    def one_hot_columns(self) -> list[str]:
        return [
            column
            for column, categories in self.classes.items()
            if len(categories) != 2
        ]

    def binary_code(self, column: str) -> str:
        """Return SQL that encodes the second category as 1 and other values as 0.

        Nulls are preserved unless null is the second category.
        """
        positive_category = self.classes[column][1]
        return f"double({_cast_to_string(column)} {'<=>' if positive_category is None else '='} {literal(positive_category)})"

    def is_unseen(self, column: str) -> str:
        """Return a SQL predicate matching non-null values that were not seen during fitting."""
        seen = [value for value in self.classes[column] if value is not None]
        return f"({quote(column)} IS NOT NULL AND NOT {is_in(_cast_to_string(column), seen)})"

    def coded(self, column: str) -> dict[str, str]:
        """Return ``{name: expression}`` for a column's binary or one-hot encoding."""
        if len(self.classes[column]) == 2:
            return {column: self.binary_code(column)}
        # A category equal to MISSING_CATEGORY shares an indicator with the null category.
        conditions_by_name: dict[str, list[str]] = {}
        for value in self.classes[column]:
            condition = f"{_cast_to_string(column)} <=> {literal(value)}"
            conditions_by_name.setdefault(indicator_name(column, value), []).append(
                condition
            )
        return {
            name: f"double({' OR '.join(conditions)})"
            for name, conditions in conditions_by_name.items()
        }

    def indicators(self) -> dict[str, str]:
        """Return ``{name: expression}`` for the indicators of all one-hot columns."""
        return {
            name: sql
            for c in self.one_hot_columns
            for name, sql in self.coded(c).items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.classes)
        one_hot_columns = set(self.one_hot_columns)
        retained_columns = [
            column for column in dataset.columns if column not in one_hot_columns
        ]
        indicator_names = [
            name
            for c in dataset.columns
            if c in one_hot_columns
            for name in self.coded(c)
        ]
        # Existing columns keep their names; only indicators are renamed to avoid collisions.
        unique_indicator_names = iter(
            disambiguate_names([*retained_columns, *indicator_names])[
                len(retained_columns) :
            ]
        )
        names, unique_names, expressions = [], [], []
        for column in dataset.columns:
            column_exprs = (
                self.coded(column)
                if column in self.classes
                else {column: quote(column)}
            )
            names.extend(column_exprs)
            unique_names.extend(
                next(unique_indicator_names) if column in one_hot_columns else name
                for name in column_exprs
            )
            expressions.extend(column_exprs.values())
        return with_exact_names(dataset.selectExpr(*expressions), names, unique_names)


def indicator_name(column: str, value: str | None) -> str:
    """Return the one-hot column name for a category."""
    return f"{column}_{MISSING_CATEGORY if value is None else value}"


def unpivot_categories(df: DataFrame, columns: Collection[str], key: str) -> DataFrame:
    """Unpivot ``columns`` into (key, column_name, category) rows."""
    pairs = ", ".join(
        f"{literal(column)}, {_cast_to_string(column)}" for column in columns
    )
    return df.selectExpr(
        quote(key), f"stack({len(columns)}, {pairs}) AS (column_name, category)"
    )


def one_hot_encode_long(df: DataFrame, train_df: DataFrame, key: str) -> DataFrame:
    """One-hot encode into long format (key, feature, feature_value), with no cardinality limit.

    Categories are the non-null values of the non-binary categorical columns in ``train_df``.
    """
    columns = categorical_columns(df)
    categories_df = materialize_unless_small(
        unpivot_categories(train_df, columns, key).drop(key).dropna().distinct()
    )
    binary_columns_df = categories_df.groupBy("column_name").count().filter("count = 2")
    one_hot_categories_df = lookup_join(
        categories_df, binary_columns_df, ["column_name"], "left_anti"
    )
    unpivoted_df = unpivot_categories(df, columns, key).withColumnRenamed(
        "category", "value"
    )
    return lookup_join(unpivoted_df, one_hot_categories_df, ["column_name"]).selectExpr(
        quote(key),
        "concat(column_name, '_', category) AS feature",
        "double(value <=> category) AS feature_value",
    )


def build_vocabulary(
    tables: Tables, missing_is_class_in: Collection[str] = ()
) -> DataFrame:
    """Build a DataFrame of categories with class_no, kind and encoded_name, with no size limit."""
    categories_df = materialize_unless_small(
        _filter_valid_categories(
            distinct_values(_select_categorical_columns(tables)), missing_is_class_in
        )
    )
    encoding_types_df = aggregate(
        categories_df, _COLUMN_KEYS, {"kind": "IF(count(1) = 2, 'binary', 'one_hot')"}
    )
    indicator_name_expr = (
        f"concat(column_name, '_', coalesce(category, {literal(MISSING_CATEGORY)}))"
    )
    return lookup_join(categories_df, encoding_types_df, _COLUMN_KEYS).selectExpr(
        *_COLUMN_KEYS,
        "int(value_no - 1) AS class_no",
        "category",
        "kind",
        f"IF(kind = 'binary', column_name, {indicator_name_expr}) AS encoded_name",
    )


def find_unseen_categories(
    unpivoted_df: DataFrame, vocabulary_df: DataFrame, source: str
) -> DataFrame:
    """Return the (table_name, column_name, category) values that are not in the vocabulary.

    Each row includes the column's encoding type (kind), the number of occurrences (cell_count)
    and the number of distinct ``source`` values it occurs with (source_count).
    """
    category_keys = [*_COLUMN_KEYS, "category"]
    unseen_df = skew_aware_join(
        unpivoted_df.filter("category IS NOT NULL"),
        vocabulary_df,
        category_keys,
        "left_anti",
    )
    count_exprs = {
        "cell_count": "count(1)",
        "source_count": f"count(DISTINCT {quote(source)})",
    }
    encoding_types_df = vocabulary_df.filter("class_no = 0").select(
        *_COLUMN_KEYS, "kind"
    )
    summary_df = lookup_join(
        aggregate(unseen_df, category_keys, count_exprs),
        encoding_types_df,
        _COLUMN_KEYS,
        "left",
    )
    return summary_df.selectExpr(
        *category_keys, "coalesce(kind, 'one_hot') AS kind", *count_exprs
    )


def _select_categorical_columns(tables: Tables) -> Tables:
    return {
        name: df.selectExpr(*map(quote, categorical_columns(df)))
        for name, df in tables.items()
    }


def _filter_valid_categories(
    categories_df: DataFrame, missing_is_class_in: Collection[str]
) -> DataFrame:
    return categories_df.filter(
        f"category IS NOT NULL OR {is_in('table_name', missing_is_class_in)}"
    )


def _filter_binary_columns(categories_df: DataFrame) -> DataFrame:
    binary_columns_df = categories_df.groupBy(*_COLUMN_KEYS).count().filter("count = 2")
    return lookup_join(categories_df, binary_columns_df, _COLUMN_KEYS, "left_semi")


def _cast_to_string(column: str) -> str:
    return f"string({quote(column)})"
