"""Dashboard metrics for application cohorts and client-to-cohort comparisons.

A cohort is defined by four filter options, each of which may be 'Tout' (all). Applications are
aggregated once by their four values, and those few groups are then rolled up into the sixteen
cohorts that each belongs to. Any number of views therefore needs only one scan and a join with a
small summary table.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.recipe import (
    APPLICATION_RATIOS,
    application_feature_expressions,
    application_measure_expressions,
)
from loanloom.functions.numeric import finite, percentage
from loanloom.functions.scores import predicted_at_percent
from loanloom.functions.sql import (
    literal_array,
    decode,
    is_in,
    literal,
    alias_expressions,
    quote,
)
from loanloom.functions.text import parse_integer, trim_whitespace
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import filter_allowed_values, with_columns
from loanloom.operators.joins import skew_aware_join, lookup_join
from loanloom.schemas import CLIENT_KEY, LABEL, SCORE
from loanloom.session import run_concurrently
from loanloom.sizing import create_local_df
from loanloom.storage import materialize

# The dashboard's display labels.
ALL = "Tout"
DECISIONS = {0: "Accepté", 1: "Refusé"}
GENDERS = {"M": "Homme", "F": "Femme"}
YES_NO = {"Y": "Oui", "N": "Non"}

GENDER_OPTION = "gender_option"
# Options selected by display label, with the column each filters. Gender is selected by code.
LABELLED_OPTIONS = {
    "target_option": (LABEL, DECISIONS),
    "car_option": ("FLAG_OWN_CAR", YES_NO),
    "realty_option": ("FLAG_OWN_REALTY", YES_NO),
}
OPTIONS = (GENDER_OPTION, *LABELLED_OPTIONS)

# Amounts and ratios used to compare clients with cohorts.
MEASURES = (
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "DAYS_EMPLOYED_PERC",
    "INCOME_CREDIT_PERC",
    "ANNUITY_INCOME_PERC",
    "PAYMENT_RATE",
)
VIEW_ID = "view_id"
STATUS = "NAME_CONTRACT_STATUS"
COHORT_METRICS_FROM_CONFUSION = {
    "cohort_count": "tn + fp + fn + tp",
    "refused_pct": percentage("(fn + tp)", "(tn + fp + fn + tp)"),
}

_CLASS_COUNTS = {
    "accepted": f"count_if({LABEL} = 0)",
    "refused": f"count_if({LABEL} = 1)",
}


def build_all_cohorts(spark: SparkSession) -> DataFrame:
    """Return every combination of the dashboard's filter values."""
    option_values = [
        GENDERS.keys(),
        *(labels.values() for _, labels in LABELLED_OPTIONS.values()),
    ]
    combinations = list(
        itertools.product(*([ALL, *values] for values in option_values))
    )
    return create_local_df(
        spark, combinations, ", ".join(f"{option} string" for option in OPTIONS)
    )


def filter_by_cohort(
    applications: DataFrame,
    gender: str = ALL,
    outcome: str = ALL,
    car: str = ALL,
    realty: str = ALL,
) -> DataFrame:
    """Filter applications to one cohort, using predicates that can be pushed down to the scan."""
    allowed_values = {"CODE_GENDER": None if gender == ALL else [gender]}
    for (column, labels), selected in zip(
        LABELLED_OPTIONS.values(), (outcome, car, realty)
    ):
        allowed_values[column] = [
            code for code, label in labels.items() if label == selected
        ] or None
    return filter_allowed_values(applications, allowed_values)


def predict_decisions(
    applications: DataFrame, score_column: str = SCORE, threshold_pct: float = 50
) -> DataFrame:
    """Return each client's SCORE, PRED (1 when below the threshold) and decision label."""
    prediction = predicted_at_percent(quote(score_column), literal(threshold_pct))
    columns = {
        SCORE: finite(quote(score_column)),
        "PRED": prediction,
        "decision": decode(prediction, DECISIONS),
    }
    return applications.selectExpr(CLIENT_KEY, *alias_expressions(columns))


def add_cohort_counts(applications: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add total_count, cohort_count, refused_count and refused_pct to each cohort row."""
    counts = _aggregate_by_cohort(applications, [], _CLASS_COUNTS)
    joined_df = lookup_join(
        _normalise_options(cohorts), counts, OPTIONS, "left"
    ).fillna(0, list(_CLASS_COUNTS))
    return _with_total_count(joined_df, applications).selectExpr(
        *cohorts.columns,
        "total_count",
        "accepted + refused AS cohort_count",
        "refused AS refused_count",
        f"{percentage('refused', '(accepted + refused)')} AS refused_pct",
    )


def compute_confusion_counts(
    applications: DataFrame, cohort_thresholds: DataFrame, score_column: str = SCORE
) -> DataFrame:
    """Compute tn, fp, fn and tp for each requested cohort and integer-percent ``threshold``.

    Flooring a score to an integer percent does not change whether it is below such a threshold.
    Each cohort's score histogram and thresholds can therefore be sorted together, and one
    cumulative sum gives the counts at every threshold.
    """
    binned_df = with_columns(
        applications, {"threshold": f"floor({finite(quote(score_column))} * 100)"}
    )
    histogram = _aggregate_by_cohort(binned_df, ["threshold"], _CLASS_COUNTS)
    threshold_rows = cohort_thresholds.selectExpr(
        *OPTIONS, "threshold", "0", "0", "TRUE"
    )
    cohort_window = f"PARTITION BY {', '.join(OPTIONS)}"
    cumulative_window = (
        f"{cohort_window} ORDER BY threshold NULLS LAST, is_question DESC"
    )
    return (
        histogram.selectExpr("*", "FALSE AS is_question")
        .union(threshold_rows)
        .selectExpr(
            *OPTIONS,
            "threshold",
            "is_question",
            f"sum(accepted) OVER ({cohort_window}) - sum(accepted) OVER ({cumulative_window}) AS tn",
            f"sum(accepted) OVER ({cumulative_window}) AS fp",
            f"sum(refused) OVER ({cohort_window}) - sum(refused) OVER ({cumulative_window}) AS fn",
            f"sum(refused) OVER ({cumulative_window}) AS tp",
        )
        .filter("is_question")
        .drop("is_question")
    )


def compute_measure_means(applications: DataFrame) -> DataFrame:
    """Compute accepted_mean and refused_mean for each measure_name in each non-empty cohort."""
    class_labels = {"accepted": 0, "refused": 1}
    aggregates = {
        f"{name}_{function}": f"{function}(value) FILTER (WHERE {LABEL} = {label})"
        for name, label in class_labels.items()
        for function in ("sum", "count")
    }
    unpivoted_df = applications.selectExpr(
        "*", _unpivot_measures(_measure_expressions())
    )
    return _aggregate_by_cohort(unpivoted_df, ["measure_name"], aggregates).selectExpr(
        *OPTIONS,
        "measure_name",
        *(
            f"try_divide({name}_sum, {name}_count) AS {name}_mean"
            for name in class_labels
        ),
    )


def get_cohort_class_means(means: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Expand each cohort row by measure_name and join the ``compute_measure_means`` output."""
    measure_name_expr = f"explode({literal_array(MEASURES)}) AS measure_name"
    return _join_means(means, cohorts.selectExpr("*", measure_name_expr))


def count_previous_statuses(previous_applications: DataFrame) -> DataFrame:
    """Count previous applications by client and contract status, as status_count."""
    non_null_df = previous_applications.filter(f"{STATUS} IS NOT NULL")
    return aggregate(non_null_df, [CLIENT_KEY, STATUS], {"status_count": "count(1)"})


def compute_status_distribution(
    applications: DataFrame, status_counts: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Roll up ``count_previous_statuses`` output to a count and share per cohort row and status."""
    client_counts = applications.join(status_counts, CLIENT_KEY)
    counts = _aggregate_by_cohort(
        client_counts, [STATUS], {"status_count": "sum(status_count)"}
    )
    share_expr = (
        f"status_count / sum(status_count) OVER (PARTITION BY {', '.join(OPTIONS)})"
    )
    return lookup_join(
        _normalise_options(cohorts),
        with_columns(counts, {"status_share": share_expr}),
        OPTIONS,
    )


def select_cohort_columns(
    applications: DataFrame, score_column: str = SCORE
) -> DataFrame:
    """Select only the application columns used by this module."""
    filter_columns = [column for column, _ in LABELLED_OPTIONS.values()]
    ratio_columns = [column for pair in APPLICATION_RATIOS.values() for column in pair]
    required_columns = {
        CLIENT_KEY,
        "CODE_GENDER",
        score_column,
        *filter_columns,
        *ratio_columns,
        *MEASURES,
    }
    return applications.select(
        *(quote(name) for name in applications.columns if name in required_columns)
    )


def lookup_view_clients(
    applications: DataFrame, views: DataFrame, score_column: str = SCORE
) -> DataFrame:
    """Left join views to applications on the entered ``client_id``; ``found`` flags matches."""
    parsed_views = with_columns(
        views, {CLIENT_KEY: parse_integer(trim_whitespace("client_id"))}
    )
    clients = select_cohort_columns(applications, score_column).selectExpr(
        "*", "TRUE AS found"
    )
    joined_df = skew_aware_join(parsed_views, clients, [CLIENT_KEY], "left")
    return with_columns(joined_df, {CLIENT_KEY: f"IF(found, {CLIENT_KEY}, NULL)"})


def build_view_overview(
    applications: DataFrame, view_clients: DataFrame, score_column: str = SCORE
) -> DataFrame:
    """Add total_count, cohort_count, refused_pct and confusion counts at each view's threshold."""
    join_keys = [*OPTIONS, "threshold"]
    normalised_views = _normalise_options(view_clients)
    confusion_counts = compute_confusion_counts(
        applications, normalised_views.select(*join_keys).distinct(), score_column
    )
    joined_df = _with_total_count(
        lookup_join(normalised_views, confusion_counts, join_keys), applications
    )
    return with_columns(joined_df, COHORT_METRICS_FROM_CONFUSION)


def client_cards(view_clients: DataFrame, score_column: str = SCORE) -> DataFrame:
    """Return each view's lookup status ('found', 'blank' or 'unknown'), client score and labels."""
    prediction = decode(
        predicted_at_percent(quote(score_column), "threshold"), DECISIONS
    )
    card_columns = {
        SCORE: finite(quote(score_column)),
        "actual_decision": decode(LABEL, DECISIONS),
        "predicted_decision": f"IF(found, {prediction}, NULL)",
        "gender": decode("CODE_GENDER", GENDERS),
        "owns_car": decode("FLAG_OWN_CAR", YES_NO),
        "owns_realty": decode("FLAG_OWN_REALTY", YES_NO),
    }
    status_expr = f"""CASE
        WHEN found THEN 'found'
        WHEN {trim_whitespace("client_id")} != '' THEN 'unknown'
        ELSE 'blank'
    END AS status"""
    return view_clients.selectExpr(
        VIEW_ID, status_expr, CLIENT_KEY, *alias_expressions(card_columns)
    )


def client_measures(means: DataFrame, view_clients: DataFrame) -> DataFrame:
    """Return the client's value and cohort ``means`` per measure for each matched view."""
    unpivot_expr = _unpivot_measures(_measure_expressions())
    client_values = view_clients.filter("found").selectExpr(
        VIEW_ID, *OPTIONS, CLIENT_KEY, unpivot_expr
    )
    return _join_means(means, client_values).selectExpr(
        VIEW_ID,
        "measure_name",
        CLIENT_KEY,
        "value AS client_value",
        "accepted_mean",
        "refused_mean",
    )


def client_history(status_counts: DataFrame, view_clients: DataFrame) -> DataFrame:
    """Return the client's status counts for each matched view, ranked by descending frequency."""
    rank_expr = f"row_number() OVER (PARTITION BY {CLIENT_KEY} ORDER BY status_count DESC, {STATUS})"
    ranked_df = with_columns(status_counts, {"rank_no": rank_expr})
    clients = view_clients.filter("found").select(VIEW_ID, CLIENT_KEY)
    return skew_aware_join(clients, ranked_df, [CLIENT_KEY], "left").selectExpr(
        VIEW_ID,
        "coalesce(rank_no, 1) AS rank_no",
        CLIENT_KEY,
        STATUS,
        "coalesce(status_count, 0) AS status_count",
    )


def build_view_tables(
    applications: DataFrame,
    previous_applications: DataFrame,
    views: DataFrame,
    score_column: str = SCORE,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the ``build_view_overview`` output and its five detail tables, keyed by name.

    Shared inputs are materialized first: the client lookup, the means and the status counts.
    """
    view_clients, means, status_counts = run_concurrently(
        views.sparkSession,
        lambda: materialize(lookup_view_clients(applications, views, score_column)),
        lambda: materialize(compute_measure_means(applications)),
        lambda: materialize(count_previous_statuses(previous_applications)),
    )
    view_cohorts = views.select(VIEW_ID, *OPTIONS)
    return build_view_overview(applications, view_clients, score_column), {
        "view_means": get_cohort_class_means(means, view_cohorts),
        "view_history": compute_status_distribution(
            applications, status_counts, view_cohorts
        ),
        "client_cards": client_cards(view_clients, score_column),
        "client_measures": client_measures(means, view_clients),
        "client_history": client_history(status_counts, view_clients),
    }


def _aggregate_by_cohort(
    applications: DataFrame, group_columns: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute additive aggregates for each non-empty cohort, also grouped by ``group_columns``."""
    option_exprs = {
        option: decode(*source, ALL) for option, source in LABELLED_OPTIONS.items()
    }
    option_exprs[GENDER_OPTION] = f"coalesce(CODE_GENDER, {literal(ALL)})"
    partial_aggregates = aggregate(
        with_columns(applications, option_exprs), [*OPTIONS, *group_columns], aggregates
    )
    for option in OPTIONS:
        explode_expr = f"explode(array_distinct(array({option}, {literal(ALL)})))"
        partial_aggregates = with_columns(partial_aggregates, {option: explode_expr})
    return aggregate(
        partial_aggregates,
        [*OPTIONS, *group_columns],
        {name: f"sum({name})" for name in aggregates},
    )


def _normalise_options(cohorts: DataFrame) -> DataFrame:
    """Replace unrecognised values of the labelled options with 'Tout'."""
    option_exprs = {
        option: f"IF({is_in(option, labels.values())}, {option}, {literal(ALL)})"
        for option, (_, labels) in LABELLED_OPTIONS.items()
    }
    return with_columns(cohorts, option_exprs)


def _with_total_count(df: DataFrame, applications: DataFrame) -> DataFrame:
    return df.withColumn("total_count", applications.selectExpr("count(1)").scalar())


def _measure_expressions() -> dict[str, str]:
    exprs = application_measure_expressions() | application_feature_expressions()
    return {name: exprs[name] for name in MEASURES}


def _unpivot_measures(exprs: Mapping[str, str]) -> str:
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in exprs.items())
    return f"stack({len(exprs)}, {pairs}) AS (measure_name, value)"


def _join_means(means: DataFrame, df: DataFrame) -> DataFrame:
    return lookup_join(
        _normalise_options(df), means, [*OPTIONS, "measure_name"], "left"
    )
