"""Column profiling: missing values, distinct values, frequencies and distributions.

Wide tables are unpivoted to one row per cell and grouped by column. This needs a single scan and
keeps the query plan narrow, regardless of the number of columns and tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, desc
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructField

from loanloom.functions.numeric import finite
from loanloom.functions.sql import (
    array,
    literal_array,
    literal,
    alias_expressions,
    quote,
)
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import with_columns
from loanloom.operators.joins import skew_aware_join, union_all
from loanloom.operators.quantiles import QUARTILES, exact_summary
from loanloom.operators.ranking import add_row_number
from loanloom.sizing import create_local_df
from loanloom.storage import materialize

Tables = Mapping[str, DataFrame]
FieldExprBuilder = Callable[[StructField], str]

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def column_profile(tables: Tables) -> DataFrame:
    """Return one profile row per table and column, with its data_type and row_count.

    missing_count counts nulls and NaNs; distinct_count is exact and excludes them. Integer and
    floating-point columns also get a min_value and a max_value.
    """
    value_counts_df = (
        _unpivot_by_type(tables).groupBy("column_id", "whole", "real", "text").count()
    )
    is_missing = "whole IS NULL AND real IS NULL AND text IS NULL"
    count_exprs = {
        "row_count": "sum(count)",
        "missing_count": f"sum(count) FILTER (WHERE {is_missing})",
        "distinct_count": f"count_if(NOT ({is_missing}))",
    }
    min_max_exprs = {
        f"{agg}_value": f"{agg}(coalesce(double(whole), real))"
        for agg in ("min", "max")
    }
    stats_df = aggregate(
        value_counts_df, ["column_id"], {**count_exprs, **min_max_exprs}
    )
    return _join_column_metadata(tables, stats_df, counts=list(count_exprs))


def approximate_profile(tables: Tables) -> DataFrame:
    """Like ``column_profile``, with a HyperLogLog distinct_estimate to avoid shuffling values."""
    count_exprs = {
        "row_count": "count(1)",
        "missing_count": "count(1) - count(value)",
        "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg(value, {SKETCH_BITS}))",
    }
    stats_df = aggregate(
        _unpivot_tables(tables, "bigint", _hash_expr), ["column_id"], count_exprs
    )
    return _join_column_metadata(tables, stats_df, counts=list(count_exprs))


def numeric_summary(tables: Tables) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of the finite values."""
    summary_df = exact_summary(
        _unpivot_tables(tables, "double"), ["column_id"], "value"
    )
    stddev_expr = "sqrt(try_divide(squared_deviations, value_count - 1))"
    return _format_summary(tables, with_columns(summary_df, {"std_value": stddev_expr}))


def approximate_summary(tables: Tables, rank_error: float = 0.0005) -> DataFrame:
    """Like ``numeric_summary`` in one scan, with quartile ranks accurate to ``rank_error``."""
    quantiles_expr = array(map(literal, QUARTILES.values()))
    summary_df = aggregate(
        with_columns(_unpivot_tables(tables, "double"), {"value": finite("value")}),
        ["column_id"],
        {
            "value_count": "count(value)",
            "mean_value": "avg(value)",
            "std_value": "stddev_samp(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
            "quartiles": f"percentile_approx(value, {quantiles_expr}, {int(1 / rank_error)})",
        },
    )
    quartile_exprs = {
        name: f"quartiles[{index}]" for index, name in enumerate(QUARTILES)
    }
    return _format_summary(tables, with_columns(summary_df, quartile_exprs))


def missing_share(tables: Tables) -> DataFrame:
    """Return the cell_count, missing_cells (null or NaN) and missing_share of each table."""

    def count_cells(name: str, df: DataFrame) -> DataFrame:
        cell_count_expr = f"count(1) * {len(df.columns)}"
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{cell_count_expr} AS cell_count",
            f"aggregate({_non_missing_counts_expr(df)}, {cell_count_expr}, (rest, n) -> rest - n) AS missing_cells",
        )

    totals_df = union_all(count_cells(name, df) for name, df in tables.items())
    return with_columns(
        totals_df, {"missing_share": "try_divide(missing_cells, cell_count)"}
    )


def compute_missing_mask(df: DataFrame, key_col: str) -> DataFrame:
    """Return each row's missing_mask ('1' for each null or NaN column) and missing_count."""
    missing_flags = ", ".join(
        f"IF({_nan_to_null(field)} IS NULL, '1', '0')" for field in df.schema
    )
    masks_df = df.selectExpr(quote(key_col), f"concat({missing_flags}) AS missing_mask")
    return with_columns(
        masks_df, {"missing_count": "length(replace(missing_mask, '0', ''))"}
    )


def count_missing_by_band(
    df: DataFrame, key_col: str, num_bands: int = 100
) -> DataFrame:
    """Aggregate missing values over equal-width ranges of an integer key, for plotting.

    Returns first_key, last_key, row_count and missing_rate per non-empty band and column_name.
    """
    if num_bands < 1:
        raise ValueError(f"there must be at least one band, got {num_bands}")
    min_key, max_key = df.selectExpr(
        f"min({quote(key_col)})", f"max({quote(key_col)})"
    ).first()
    offset_expr = f"(CAST({quote(key_col)} AS decimal(20)) - {min_key or 0})"
    band_expr = (
        f"int({offset_expr} * {num_bands} DIV {(max_key or 0) - (min_key or 0) + 1})"
    )
    key_range_exprs = {
        "first_key": f"min({quote(key_col)})",
        "last_key": f"max({quote(key_col)})",
    }
    count_exprs = {"row_count": "count(1)", "known": _non_missing_counts_expr(df)}
    bands_df = aggregate(
        with_columns(df, {"band": band_expr}),
        ["band"],
        {**key_range_exprs, **count_exprs},
    )
    return bands_df.selectExpr("*", "posexplode_outer(known)").selectExpr(
        "band",
        f"{literal_array(df.columns)}[pos] AS column_name",
        *key_range_exprs,
        "row_count",
        "(row_count - col) / row_count AS missing_rate",
    )


def category_counts(tables: Tables) -> DataFrame:
    """Count rows by table_name, column_name and category (the value as a string, or null)."""
    counts_df = aggregate(
        _unpivot_tables(tables, "string"),
        ["column_id", "value"],
        {"row_count": "count(1)"},
    )
    table_names, column_names = zip(
        *((name, c) for name, df in tables.items() for c in df.columns)
    )
    return counts_df.selectExpr(
        f"{literal_array(table_names)}[column_id] AS table_name",
        f"{literal_array(column_names)}[column_id] AS column_name",
        "value AS category",
        "row_count",
    )


def value_counts(tables: Tables) -> DataFrame:
    """Count rows per non-null category, with rank_no ordered by descending count, then category."""
    counts_df = category_counts(tables).filter("category IS NOT NULL")
    order_by = [desc("row_count"), asc("category")]
    return add_row_number(counts_df, ["table_name", "column_name"], order_by, "rank_no")


def distinct_values(tables: Tables) -> DataFrame:
    """List each column's distinct values, with value_no from 1 in code-point order, nulls last."""
    values_df = category_counts(tables).drop("row_count")
    order_by = [asc_nulls_last("category")]
    return add_row_number(
        values_df, ["table_name", "column_name"], order_by, "value_no"
    )


def box_plot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute box plot statistics per group. Whiskers end at the furthest value within 1.5 IQR."""
    values_df = df.selectExpr(
        quote(group_col), f"{finite(quote(value_col))} AS _amount"
    ).dropna()
    stat_cols = ["value_count", "mean_value", *QUARTILES]
    stats_df = materialize(
        exact_summary(values_df, [group_col], "_amount").select(
            quote(group_col), *stat_cols
        )
    )
    max_whisker_length = "1.5D * (q3 - q1)"
    whisker_exprs = {
        "whisker_low": f"least(q1, min(_amount) FILTER (WHERE _amount >= q1 - {max_whisker_length}))",
        "whisker_high": f"greatest(q3, max(_amount) FILTER (WHERE _amount <= q3 + {max_whisker_length}))",
    }
    return aggregate(
        skew_aware_join(values_df, stats_df, [group_col]),
        [group_col, *stat_cols],
        whisker_exprs,
    ).select(
        quote(group_col),
        "value_count",
        "mean_value",
        "whisker_low",
        *QUARTILES,
        "whisker_high",
    )


def _column_id_offsets(tables: Tables) -> list[tuple[int, DataFrame]]:
    """Pair each table with the id of its first column; ids are consecutive across tables."""
    column_counts = [len(df.columns) for df in tables.values()]
    return [
        (sum(column_counts[:index]), df) for index, df in enumerate(tables.values())
    ]


def _unpivot_tables(
    tables: Tables,
    sql_type: str,
    build_expr: FieldExprBuilder = lambda field: quote(field.name),
) -> DataFrame:
    """Unpivot to one (column_id, value) row per cell, casting all values to ``sql_type``."""
    return union_all(
        df.selectExpr(
            f"posexplode({array(f'{sql_type}({build_expr(field)})' for field in df.schema)})"
        ).selectExpr(f"{offset} + pos AS column_id", "col AS value")
        for offset, df in _column_id_offsets(tables)
        if df.columns
    )


def _nan_to_null(field: StructField) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    name = quote(field.name)
    return (
        f"nanvl({name}, NULL)"
        if _value_column_for_type(field.dataType) == "real"
        else name
    )


def _non_missing_counts_expr(df: DataFrame) -> str:
    return array(f"count({_nan_to_null(field)})" for field in df.schema)


def _hash_expr(field: StructField) -> str:
    return f"IF({_nan_to_null(field)} IS NULL, NULL, xxhash64({quote(field.name)}))"


def _value_column_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, (DoubleType, FloatType)) else "text"


def _unpivot_by_type(tables: Tables) -> DataFrame:
    """Unpivot to one row per cell, with a separate value column per type to preserve precision."""
    cast_templates = {
        "whole": "bigint({})",
        "real": "nanvl(double({}), NULL)",
        "text": "string({})",
    }
    unpivoted_dfs = []
    for offset, df in _column_id_offsets(tables):
        array_exprs, value_exprs = {}, {}
        for value_col, template in cast_templates.items():
            names = [
                field.name
                for field in df.schema
                if _value_column_for_type(field.dataType) == value_col
            ]
            # Element 0 is a null placeholder for columns of the other types.
            indices = [
                names.index(name) + 1 if name in names else 0 for name in df.columns
            ]
            array_exprs[value_col] = array(
                template.format(expr) for expr in ["NULL", *map(quote, names)]
            )
            value_exprs[value_col] = (
                f"{value_col}[{literal_array(indices, 'int')}[position]]"
            )
        unpivoted_dfs.append(
            df.selectExpr(*alias_expressions(array_exprs))
            .selectExpr("*", f"explode(sequence(0, {len(df.columns) - 1})) AS position")
            .selectExpr(
                f"{offset} + position AS column_id", *alias_expressions(value_exprs)
            )
        )
    return union_all(unpivoted_dfs)


def _join_column_metadata(
    tables: Tables, stats_df: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Join names and data types to the statistics, filling ``counts`` with 0 for empty columns."""
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    metadata_df = create_local_df(
        stats_df.sparkSession,
        [
            (i, name, f.name, f.dataType.simpleString())
            for i, (name, f) in enumerate(fields)
        ],
        "column_id int, table_name string, column_name string, data_type string",
    )
    # Safe to broadcast: the statistics have at most one row per column.
    joined_df = metadata_df.join(broadcast(stats_df), "column_id", "left")
    return joined_df.fillna(0, subset=counts).drop("column_id")


def _format_summary(tables: Tables, summary_df: DataFrame) -> DataFrame:
    stat_cols = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    joined_df = _join_column_metadata(tables, summary_df, counts=["value_count"])
    return joined_df.selectExpr("table_name", "column_name", *stat_cols)
