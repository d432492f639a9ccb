"""Feature definitions: the derived columns and aggregations for each table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from loanloom.functions.numeric import (
    finite,
    positive_part,
    safe_divide,
    divide_or_infinity,
    null_if_sentinel,
)
from loanloom.functions.sql import literal, alias_expressions
from loanloom.ml.encoding import MISSING_CATEGORY, CategoryCodes, indicator_name
from loanloom.operators.aggregates import (
    AggregationSpec,
    build_indicator_aggregates,
    aggregate_features,
    build_aggregate,
    build_aggregates,
)
from loanloom.operators.columns import (
    FEATURES,
    add_ratios,
    nullify_non_finite,
    nullify_sentinel,
    with_columns,
)
from loanloom.operators.joins import left_join_summary
from loanloom.schemas import (
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    BUREAU_KEY,
    POS_CASH_BALANCE,
    MISSING_DATE_SENTINEL,
    PAYMENTS,
    PREVIOUS_APPLICATIONS,
    TableSpec,
)

# Fitted category codes by table name. Tables without an entry get no categorical features.
CodesByTable = Mapping[str, CategoryCodes]

# Affordability ratios of an application, as (numerator, denominator).
APPLICATION_RATIOS = {
    "DAYS_EMPLOYED_PERC": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "INCOME_CREDIT_PERC": ("AMT_INCOME_TOTAL", "AMT_CREDIT"),
    "INCOME_PER_PERSON": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    "ANNUITY_INCOME_PERC": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "PAYMENT_RATE": ("AMT_ANNUITY", "AMT_CREDIT"),
}

# Date columns of previous applications that may contain the missing-date sentinel.
PREVIOUS_DATES = (
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
)

# Aggregations per column of each history table. These determine the feature names in saved models.
BUREAU_MONTH_STATISTICS = {"MONTHS_BALANCE": ("min", "max", "size")}
BUREAU_STATISTICS = {
    "DAYS_CREDIT": ("min", "max", "mean", "var"),
    "DAYS_CREDIT_ENDDATE": ("min", "max", "mean"),
    "DAYS_CREDIT_UPDATE": ("mean",),
    "CREDIT_DAY_OVERDUE": ("max", "mean"),
    "AMT_CREDIT_MAX_OVERDUE": ("mean",),
    "AMT_CREDIT_SUM": ("max", "mean", "sum"),
    "AMT_CREDIT_SUM_DEBT": ("max", "mean", "sum"),
    "AMT_CREDIT_SUM_OVERDUE": ("mean",),
    "AMT_CREDIT_SUM_LIMIT": ("mean", "sum"),
    "AMT_ANNUITY": ("max", "mean"),
    "CNT_CREDIT_PROLONG": ("sum",),
    "MONTHS_BALANCE_MIN": ("min",),
    "MONTHS_BALANCE_MAX": ("max",),
    "MONTHS_BALANCE_SIZE": ("mean", "sum"),
}
PREVIOUS_STATISTICS = {
    "AMT_ANNUITY": ("min", "max", "mean"),
    "AMT_APPLICATION": ("min", "max", "mean"),
    "AMT_CREDIT": ("min", "max", "mean"),
    "APP_CREDIT_PERC": ("min", "max", "mean", "var"),
    "AMT_DOWN_PAYMENT": ("min", "max", "mean"),
    "AMT_GOODS_PRICE": ("min", "max", "mean"),
    "HOUR_APPR_PROCESS_START": ("min", "max", "mean"),
    "RATE_DOWN_PAYMENT": ("min", "max", "mean"),
    "DAYS_DECISION": ("min", "max", "mean"),
    "CNT_PAYMENT": ("mean", "sum"),
}
LOAN_MONTH_STATISTICS = {
    "MONTHS_BALANCE": ("max", "mean", "size"),
    "SK_DPD": ("max", "mean"),
    "SK_DPD_DEF": ("max", "mean"),
}
PAYMENT_STATISTICS = {
    "NUM_INSTALMENT_VERSION": ("nunique",),
    "DPD": ("max", "mean", "sum"),
    "DBD": ("max", "mean", "sum"),
    "PAYMENT_PERC": ("max", "mean", "sum", "var"),
    "PAYMENT_DIFF": ("max", "mean", "sum", "var"),
    "AMT_INSTALMENT": ("max", "mean", "sum"),
    "AMT_PAYMENT": ("min", "max", "mean", "sum"),
    "DAYS_ENTRY_PAYMENT": ("max", "mean", "sum"),
}
CARD_FUNCTIONS = ("min", "max", "mean", "sum", "var")


def application_measure_expressions() -> dict[str, str]:
    """Return expressions for application measures as finite doubles, nulling the date sentinel."""
    exprs = {column: finite(column) for column in APPLICATIONS.measures}
    return {
        **exprs,
        "DAYS_EMPLOYED": null_if_sentinel(
            exprs["DAYS_EMPLOYED"], MISSING_DATE_SENTINEL
        ),
    }


def application_feature_expressions() -> dict[str, str]:
    """Return expressions for the cleaned employment length and the five affordability ratios."""
    exprs = application_measure_expressions()
    ratios = {
        name: safe_divide(exprs[a], exprs[b])
        for name, (a, b) in APPLICATION_RATIOS.items()
    }
    return {"DAYS_EMPLOYED": exprs["DAYS_EMPLOYED"], **ratios}


def clean_previous(previous_applications: DataFrame) -> DataFrame:
    """Null out sentinels and non-finite values, and add the requested-to-granted credit ratio."""
    cleaned_df = nullify_sentinel(
        nullify_non_finite(previous_applications), PREVIOUS_DATES, MISSING_DATE_SENTINEL
    )
    return add_ratios(
        cleaned_df, {"APP_CREDIT_PERC": ("AMT_APPLICATION", "AMT_CREDIT")}
    )


def payment_measure_expressions() -> dict[str, str]:
    """Return expressions for payment ratio, shortfall, days past due and days before due.

    The ratio is infinite for a payment made when nothing was due.
    """
    amount_paid = finite("AMT_PAYMENT")
    amount_due = finite("AMT_INSTALMENT")
    payment_day = finite("DAYS_ENTRY_PAYMENT")
    due_day = finite("DAYS_INSTALMENT")
    return {
        "PAYMENT_PERC": divide_or_infinity(amount_paid, amount_due),
        "PAYMENT_DIFF": f"({amount_due} - {amount_paid})",
        "DPD": positive_part(f"{payment_day} - {due_day}"),
        "DBD": positive_part(f"{due_day} - {payment_day}"),
    }


def category_expressions(table: TableSpec) -> dict[str, str]:
    """Return expressions for the text columns that map the missing-category label to null."""
    return {
        column: null_if_sentinel(column, MISSING_CATEGORY)
        for column in table.text_columns
    }


def _indicator_expressions(codes: CodesByTable, table: TableSpec) -> dict[str, str]:
    return codes[table.name].indicators() if table.name in codes else {}


@dataclass(frozen=True, eq=False)
class FeatureGroup:
    """The features aggregated from one history table.

    ``spec`` is aggregated over all rows under ``prefix``, and again for each of the ``segments``,
    given as ``{prefix: condition}``. ``of_classes`` builds additional aggregates from the fitted
    category codes.
    """

    table: TableSpec
    prefix: str
    spec: AggregationSpec
    segments: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    counted: bool = False
    of_classes: Callable[[FeatureGroup, CodesByTable], dict[str, str]] | None = None

    def numeric_aggregates(self) -> dict[str, str]:
        """Return the aggregates that do not depend on fitted category codes."""
        aggregates = build_aggregates(self.spec, self.prefix)
        for prefix, condition in self.segments.items():
            aggregates.update(build_aggregates(self.spec, prefix, condition))
        if self.counted:
            aggregates[f"{self.prefix}COUNT"] = build_aggregate("size", "1")
        return aggregates

    def class_aggregates(self, codes: CodesByTable) -> dict[str, str]:
        """Return the categorical aggregates, by default the share of rows in each category."""
        return (self.of_classes or _category_share_aggregates)(self, codes)

    def aggregates(self, codes: CodesByTable) -> dict[str, str]:
        """Return the numeric aggregates followed by the categorical aggregates."""
        return {**self.numeric_aggregates(), **self.class_aggregates(codes)}

    def prepare(self, history: DataFrame) -> DataFrame:
        """Convert numeric columns to finite doubles, clean categories and add derived columns."""
        numeric_exprs = {
            name: finite(name) for name in self.spec if name in self.table.types
        }
        return with_columns(
            history,
            {**numeric_exprs, **category_expressions(self.table), **self.derived},
        )


def _category_share_aggregates(
    block: FeatureGroup, codes: CodesByTable
) -> dict[str, str]:
    return build_indicator_aggregates(
        _indicator_expressions(codes, block.table), prefix=block.prefix
    )


def _bureau_share_aggregates(
    block: FeatureGroup, codes: CodesByTable
) -> dict[str, str]:
    """Return bureau category shares and the unweighted mean of each monthly share over credits."""
    start_index = len(BUREAU_MONTH_FEATURES.numeric_aggregates())
    monthly_features = enumerate(
        BUREAU_MONTH_FEATURES.class_aggregates(codes), start_index
    )
    means = {
        f"{block.prefix}{name}_MEAN": f"avg({FEATURES}[{index}])"
        for index, name in monthly_features
    }
    return {**_category_share_aggregates(block, codes), **means}


def _card_status_aggregates(block: FeatureGroup, codes: CodesByTable) -> dict[str, str]:
    """Return all card aggregates of the encoded contract status, even when it is binary."""
    if block.table.name not in codes:
        return {}
    encoded_exprs = codes[block.table.name].coded("NAME_CONTRACT_STATUS")
    status_indicators = {
        name: f"coalesce({expr}, 0)" for name, expr in encoded_exprs.items()
    }
    return build_indicator_aggregates(status_indicators, CARD_FUNCTIONS, block.prefix)


def _segment_filters(column: str, *values: str) -> dict[str, str]:
    return {f"{value.upper()}_": f"{column} = {literal(value)}" for value in values}


BUREAU_MONTH_FEATURES = FeatureGroup(BUREAU_BALANCE, "", BUREAU_MONTH_STATISTICS)
BUREAU_FEATURES = FeatureGroup(
    BUREAU,
    "BURO_",
    BUREAU_STATISTICS,
    segments=_segment_filters("CREDIT_ACTIVE", "Active", "Closed"),
    of_classes=_bureau_share_aggregates,
)
PREVIOUS_APPLICATION_FEATURES = FeatureGroup(
    PREVIOUS_APPLICATIONS,
    "PREV_",
    PREVIOUS_STATISTICS,
    segments=_segment_filters("NAME_CONTRACT_STATUS", "Approved", "Refused"),
    derived={
        "APP_CREDIT_PERC": divide_or_infinity(
            finite("AMT_APPLICATION"), finite("AMT_CREDIT")
        )
    },
)
POS_CASH_FEATURES = FeatureGroup(
    POS_CASH_BALANCE, "POS_", LOAN_MONTH_STATISTICS, counted=True
)
INSTALMENT_FEATURES = FeatureGroup(
    PAYMENTS,
    "INSTAL_",
    PAYMENT_STATISTICS,
    derived=payment_measure_expressions(),
    counted=True,
)
CREDIT_CARD_FEATURES = FeatureGroup(
    CREDIT_CARD_BALANCE,
    "CC_",
    dict.fromkeys(CREDIT_CARD_BALANCE.measures, CARD_FUNCTIONS),
    counted=True,
    of_classes=_card_status_aggregates,
)

# Feature groups aggregated per client. Monthly reports are included via ``with_monthly_reports``.
CLIENT_FEATURE_GROUPS = (
    BUREAU_FEATURES,
    PREVIOUS_APPLICATION_FEATURES,
    POS_CASH_FEATURES,
    INSTALMENT_FEATURES,
    CREDIT_CARD_FEATURES,
)


def share_feature_name(table_name: str, column: str, category: str | None) -> str:
    """Return the name of the feature that is positive iff a client's history has the category."""
    share_name = f"{indicator_name(column, category)}_MEAN"
    if table_name == BUREAU_BALANCE.name:
        return f"{BUREAU_FEATURES.prefix}{share_name}_MEAN"
    return (
        next(
            group.prefix
            for group in CLIENT_FEATURE_GROUPS
            if group.table.name == table_name
        )
        + share_name
    )


def get_feature_aliases(codes: CodesByTable) -> dict[str, str]:
    """Map each feature of a binary card status to the equivalent feature of its second category."""
    card_codes = codes[CREDIT_CARD_BALANCE.name]
    return {
        f"{CREDIT_CARD_FEATURES.prefix}{column}_{function}": (
            f"{CREDIT_CARD_FEATURES.prefix}{indicator_name(column, card_codes.classes[column][1])}_{function}"
        )
        for column in card_codes.binary_columns
        for function in map(str.upper, CARD_FUNCTIONS)
    }


def with_monthly_reports(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    codes: CodesByTable,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each bureau credit to its monthly report aggregates, as ``BUREAU_FEATURES`` requires."""
    join_keys = [*scope, BUREAU_KEY]
    summary = aggregate_features(
        BUREAU_MONTH_FEATURES.prepare(bureau_balance),
        join_keys,
        BUREAU_MONTH_FEATURES.aggregates(codes),
    )
    monthly_exprs = {
        name: f"{FEATURES}[{i}]"
        for i, name in enumerate(BUREAU_MONTH_FEATURES.numeric_aggregates())
    }
    return left_join_summary(bureau, summary, join_keys).selectExpr(
        "*", *alias_expressions(monthly_exprs)
    )
