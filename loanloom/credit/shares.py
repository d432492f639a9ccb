"""Categorical features in long format: (key, feature, feature_value).

Categories are kept in a DataFrame and joined to the keys, so cardinality is not limited. For the
wide feature matrix, where each category is a column, ``recipe`` computes the same values in a
single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.credit.recipe import (
    CARD_FUNCTIONS,
    CREDIT_CARD_FEATURES,
    BUREAU_FEATURES,
    FeatureGroup,
)
from loanloom.functions.sql import literal
from loanloom.ml.encoding import MISSING_CATEGORY, unpivot_categories
from loanloom.operators.aggregates import aggregate, statistic_from_counts
from loanloom.operators.columns import with_columns
from loanloom.operators.joins import (
    left_join_summary,
    lookup_join,
    materialize_unless_small,
)
from loanloom.schemas import BUREAU_BALANCE, CLIENT_KEY, BUREAU_KEY, TableSpec
from loanloom.storage import materialize

_MISSING_LITERAL = literal(MISSING_CATEGORY)


def compute_category_shares(
    feature_group: FeatureGroup, history: DataFrame, key: str = CLIENT_KEY
) -> DataFrame:
    """Compute the share of each key's rows in each category, excluding binary columns."""
    counts = _count_categories(history, feature_group.table, key)
    return _to_share_features(
        _densify_category_weights(counts, counts, key),
        key,
        feature_group.prefix,
        "_MEAN",
    )


def compute_bureau_status_shares(
    bureau: DataFrame, bureau_balance: DataFrame
) -> DataFrame:
    """Average each status share per client, over the credits that have monthly reports."""
    counts = _count_categories(bureau_balance, BUREAU_BALANCE, BUREAU_KEY)
    share_expr = f"weight / sum(weight) OVER (PARTITION BY {BUREAU_KEY}) AS share"
    credit_shares = counts.selectExpr(BUREAU_KEY, "category", share_expr)
    client_credits = bureau.selectExpr(
        CLIENT_KEY, BUREAU_KEY, "'STATUS' AS column_name"
    )
    joined_df = left_join_summary(client_credits, credit_shares, [BUREAU_KEY])
    share_sums = aggregate(
        joined_df, [CLIENT_KEY, "column_name", "category"], {"weight": "sum(share)"}
    )
    dense_weights = _densify_category_weights(
        materialize(share_sums), counts, CLIENT_KEY
    )
    return _to_share_features(
        dense_weights, CLIENT_KEY, BUREAU_FEATURES.prefix, "_MEAN_MEAN"
    )


def compute_card_status_statistics(card_balance: DataFrame) -> DataFrame:
    """Compute all card statistics for each status indicator.

    A binary status has a single indicator, for its second category.
    """
    counts = _count_categories(card_balance, CREDIT_CARD_FEATURES.table, CLIENT_KEY)
    indicators = _densify_category_weights(counts, counts, CLIENT_KEY).filter(
        "classes != 2 OR category = last"
    )
    map_entries = ", ".join(
        f"'{function.upper()}', double({statistic_from_counts(function, 'weight', 'total')})"
        for function in CARD_FUNCTIONS
    )
    name_expr = f"'{CREDIT_CARD_FEATURES.prefix}' || concat_ws('_', column_name, IF(classes = 2, NULL, category), key)"
    return indicators.selectExpr("*", f"explode(map({map_entries}))").selectExpr(
        CLIENT_KEY, f"{name_expr} AS feature", "value AS feature_value"
    )


def _count_categories(history: DataFrame, table: TableSpec, key: str) -> DataFrame:
    """Count rows by key, column_name and category, as ``weight``.

    Null values are counted under the missing category.
    """
    unpivoted_df = unpivot_categories(
        history.filter(f"{key} IS NOT NULL"), table.text_columns, key
    )
    filled_df = with_columns(
        unpivoted_df, {"category": f"coalesce(category, {_MISSING_LITERAL})"}
    )
    return materialize_unless_small(
        aggregate(filled_df, [key, "column_name", "category"], {"weight": "count(1)"})
    )


def _densify_category_weights(
    weights: DataFrame, observed_categories: DataFrame, key: str
) -> DataFrame:
    """Return each key's ``weight`` for every observed category, filling gaps with 0.

    Each row also has the key's ``total`` for the column, the column's cardinality (``classes``)
    and its ``last`` category in encoding order.
    """
    categories = materialize_unless_small(
        observed_categories.select("column_name", "category").distinct()
    )
    last_category_expr = (
        f"max(struct(category = {_MISSING_LITERAL}, category)).category"
    )
    column_stats = aggregate(
        categories, ["column_name"], {"classes": "count(1)", "last": last_category_expr}
    )
    categories_with_stats = lookup_join(categories, column_stats, ["column_name"])
    totals = aggregate(weights, [key, "column_name"], {"total": "sum(weight)"})
    key_category_pairs = lookup_join(totals, categories_with_stats, ["column_name"])
    return left_join_summary(
        key_category_pairs, weights, [key, "column_name", "category"]
    ).fillna(0, "weight")


def _to_share_features(
    dense_weights: DataFrame, key: str, prefix: str, suffix: str
) -> DataFrame:
    return dense_weights.filter("classes != 2").selectExpr(
        key,
        f"concat({literal(prefix)}, column_name, '_', category, {literal(suffix)}) AS feature",
        "weight / total AS feature_value",
    )
