"""Names and schemas of the seven credit tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

CLIENT_KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
LOAN_KEY = "SK_ID_PREV"
LABEL = "TARGET"
SCORE = "SCORE"
AGENCY_SCORE = "EXT_SOURCE_2"
REQUEST_KEY = "request_id"
# Table of applications to be scored. It has no label column.
NEW_APPLICATIONS = "application_test"

# Sentinel value for a missing date in day-count columns.
MISSING_DATE_SENTINEL = 365243


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Specification of a credit table: its name, export name, bundle key and column types."""

    name: str
    export_name: str
    bundle_key: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_columns(self) -> list[str]:
        return [
            column
            for column in self.types
            if column in (CLIENT_KEY, BUREAU_KEY, LOAN_KEY)
        ]

    @property
    def text_columns(self) -> list[str]:
        return [column for column, dtype in self.types.items() if dtype == "string"]

    @property
    def numeric_columns(self) -> list[str]:
        """Numeric columns, excluding IDs."""
        id_columns = self.id_columns
        return [
            name
            for name, dtype in self.types.items()
            if dtype != "string" and name not in id_columns
        ]

    @property
    def measures(self) -> list[str]:
        """Numeric columns, excluding IDs and the label."""
        return [column for column in self.numeric_columns if column != LABEL]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def stored_as(self, name: str) -> TableSpec:
        """Return a spec with the same schema under the given table name."""
        return self if name == self.name else replace(self, name=name, export_name=name)


def _bigint_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "bigint")


def _double_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "double")


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# Attributes of the applicant's building; each has an average, a mode and a median column.
_BUILDING_ATTRIBUTES = """
    APARTMENTS BASEMENTAREA YEARS_BEGINEXPLUATATION YEARS_BUILD COMMONAREA ELEVATORS ENTRANCES
    FLOORSMAX FLOORSMIN LANDAREA LIVINGAPARTMENTS LIVINGAREA NONLIVINGAPARTMENTS NONLIVINGAREA
""".split()
_BUILDING_COLUMNS = [
    f"{attribute}_{stat}"
    for stat in ("AVG", "MODE", "MEDI")
    for attribute in _BUILDING_ATTRIBUTES
]
_DOCUMENT_FLAG_COLUMNS = [f"FLAG_DOCUMENT_{number}" for number in range(2, 22)]
_BUREAU_ENQUIRY_COLUMNS = [
    f"AMT_REQ_CREDIT_BUREAU_{period}" for period in "HOUR DAY WEEK MON QRT YEAR".split()
]

APPLICATIONS = TableSpec(
    name="application_train",
    export_name="application",
    bundle_key="application.csv",
    types={
        **_bigint_columns("SK_ID_CURR TARGET"),
        **_string_columns(
            "NAME_CONTRACT_TYPE CODE_GENDER FLAG_OWN_CAR FLAG_OWN_REALTY"
        ),
        **_bigint_columns("CNT_CHILDREN"),
        **_double_columns("AMT_INCOME_TOTAL AMT_CREDIT AMT_ANNUITY AMT_GOODS_PRICE"),
        **_string_columns(
            "NAME_TYPE_SUITE NAME_INCOME_TYPE NAME_EDUCATION_TYPE NAME_FAMILY_STATUS"
        ),
        **_string_columns("NAME_HOUSING_TYPE"),
        **_double_columns("REGION_POPULATION_RELATIVE"),
        **_bigint_columns("DAYS_BIRTH DAYS_EMPLOYED"),
        **_double_columns("DAYS_REGISTRATION"),
        **_bigint_columns("DAYS_ID_PUBLISH"),
        **_double_columns("OWN_CAR_AGE"),
        **_bigint_columns(
            "FLAG_MOBIL FLAG_EMP_PHONE FLAG_WORK_PHONE FLAG_CONT_MOBILE FLAG_PHONE"
        ),
        **_bigint_columns("FLAG_EMAIL"),
        **_string_columns("OCCUPATION_TYPE"),
        **_double_columns("CNT_FAM_MEMBERS"),
        **_bigint_columns("REGION_RATING_CLIENT REGION_RATING_CLIENT_W_CITY"),
        **_string_columns("WEEKDAY_APPR_PROCESS_START"),
        **_bigint_columns(
            "HOUR_APPR_PROCESS_START REG_REGION_NOT_LIVE_REGION REG_REGION_NOT_WORK_REGION"
        ),
        **_bigint_columns(
            "LIVE_REGION_NOT_WORK_REGION REG_CITY_NOT_LIVE_CITY REG_CITY_NOT_WORK_CITY"
        ),
        **_bigint_columns("LIVE_CITY_NOT_WORK_CITY"),
        **_string_columns("ORGANIZATION_TYPE"),
        **_double_columns("EXT_SOURCE_1 EXT_SOURCE_2 EXT_SOURCE_3"),
        **dict.fromkeys(_BUILDING_COLUMNS, "double"),
        **_string_columns("FONDKAPREMONT_MODE HOUSETYPE_MODE"),
        **_double_columns("TOTALAREA_MODE"),
        **_string_columns("WALLSMATERIAL_MODE EMERGENCYSTATE_MODE"),
        **_double_columns(
            "OBS_30_CNT_SOCIAL_CIRCLE DEF_30_CNT_SOCIAL_CIRCLE OBS_60_CNT_SOCIAL_CIRCLE"
        ),
        **_double_columns("DEF_60_CNT_SOCIAL_CIRCLE DAYS_LAST_PHONE_CHANGE"),
        **dict.fromkeys(_DOCUMENT_FLAG_COLUMNS, "bigint"),
        **dict.fromkeys(_BUREAU_ENQUIRY_COLUMNS, "double"),
    },
)

BUREAU = TableSpec(
    name="bureau",
    export_name="bureau",
    bundle_key="bureau.csv",
    types={
        **_bigint_columns("SK_ID_CURR SK_ID_BUREAU"),
        **_string_columns("CREDIT_ACTIVE CREDIT_CURRENCY"),
        **_bigint_columns("DAYS_CREDIT CREDIT_DAY_OVERDUE"),
        **_double_columns(
            "DAYS_CREDIT_ENDDATE DAYS_ENDDATE_FACT AMT_CREDIT_MAX_OVERDUE"
        ),
        **_bigint_columns("CNT_CREDIT_PROLONG"),
        **_double_columns(
            "AMT_CREDIT_SUM AMT_CREDIT_SUM_DEBT AMT_CREDIT_SUM_LIMIT AMT_CREDIT_SUM_OVERDUE"
        ),
        **_string_columns("CREDIT_TYPE"),
        **_bigint_columns("DAYS_CREDIT_UPDATE"),
        **_double_columns("AMT_ANNUITY"),
    },
)

BUREAU_BALANCE = TableSpec(
    name="bureau_balance",
    export_name="bureau_balance",
    bundle_key="bureau_balance.csv",
    types={
        **_bigint_columns("SK_ID_BUREAU MONTHS_BALANCE"),
        **_string_columns("STATUS"),
    },
)

PREVIOUS_APPLICATIONS = TableSpec(
    name="previous_application",
    export_name="previous_application",
    bundle_key="previous_application.csv",
    types={
        **_bigint_columns("SK_ID_PREV SK_ID_CURR"),
        **_string_columns("NAME_CONTRACT_TYPE"),
        **_double_columns(
            "AMT_ANNUITY AMT_APPLICATION AMT_CREDIT AMT_DOWN_PAYMENT AMT_GOODS_PRICE"
        ),
        **_string_columns("WEEKDAY_APPR_PROCESS_START"),
        **_bigint_columns("HOUR_APPR_PROCESS_START"),
        **_string_columns("FLAG_LAST_APPL_PER_CONTRACT"),
        **_bigint_columns("NFLAG_LAST_APPL_IN_DAY"),
        **_double_columns(
            "RATE_DOWN_PAYMENT RATE_INTEREST_PRIMARY RATE_INTEREST_PRIVILEGED"
        ),
        **_string_columns("NAME_CASH_LOAN_PURPOSE NAME_CONTRACT_STATUS"),
        **_bigint_columns("DAYS_DECISION"),
        **_string_columns(
            "NAME_PAYMENT_TYPE CODE_REJECT_REASON NAME_TYPE_SUITE NAME_CLIENT_TYPE"
        ),
        **_string_columns(
            "NAME_GOODS_CATEGORY NAME_PORTFOLIO NAME_PRODUCT_TYPE CHANNEL_TYPE"
        ),
        **_bigint_columns("SELLERPLACE_AREA"),
        **_string_columns("NAME_SELLER_INDUSTRY"),
        **_double_columns("CNT_PAYMENT"),
        **_string_columns("NAME_YIELD_GROUP PRODUCT_COMBINATION"),
        **_double_columns(
            "DAYS_FIRST_DRAWING DAYS_FIRST_DUE DAYS_LAST_DUE_1ST_VERSION DAYS_LAST_DUE"
        ),
        **_double_columns("DAYS_TERMINATION NFLAG_INSURED_ON_APPROVAL"),
    },
)

POS_CASH_BALANCE = TableSpec(
    name="pos_cash_balance",
    export_name="POS_CASH_balance",
    bundle_key="POS_CASH_balance.csv",
    types={
        **_bigint_columns("SK_ID_PREV SK_ID_CURR MONTHS_BALANCE"),
        **_double_columns("CNT_INSTALMENT CNT_INSTALMENT_FUTURE"),
        **_string_columns("NAME_CONTRACT_STATUS"),
        **_bigint_columns("SK_DPD SK_DPD_DEF"),
    },
)

PAYMENTS = TableSpec(
    name="installments_payments",
    export_name="installments_payments",
    # Requests spell this key with a single "l".
    bundle_key="instalment_payments.csv",
    types={
        **_bigint_columns("SK_ID_PREV SK_ID_CURR"),
        **_double_columns("NUM_INSTALMENT_VERSION"),
        **_bigint_columns("NUM_INSTALMENT_NUMBER"),
        **_double_columns(
            "DAYS_INSTALMENT DAYS_ENTRY_PAYMENT AMT_INSTALMENT AMT_PAYMENT"
        ),
    },
)

CREDIT_CARD_BALANCE = TableSpec(
    name="credit_card_balance",
    export_name="credit_card_balance",
    bundle_key="credit_card_balance.csv",
    types={
        **_bigint_columns("SK_ID_PREV SK_ID_CURR MONTHS_BALANCE"),
        **_double_columns("AMT_BALANCE"),
        **_bigint_columns("AMT_CREDIT_LIMIT_ACTUAL"),
        **_double_columns(
            "AMT_DRAWINGS_ATM_CURRENT AMT_DRAWINGS_CURRENT AMT_DRAWINGS_OTHER_CURRENT"
        ),
        **_double_columns(
            "AMT_DRAWINGS_POS_CURRENT AMT_INST_MIN_REGULARITY AMT_PAYMENT_CURRENT"
        ),
        **_double_columns(
            "AMT_PAYMENT_TOTAL_CURRENT AMT_RECEIVABLE_PRINCIPAL AMT_RECIVABLE"
        ),
        **_double_columns("AMT_TOTAL_RECEIVABLE CNT_DRAWINGS_ATM_CURRENT"),
        **_bigint_columns("CNT_DRAWINGS_CURRENT"),
        **_double_columns(
            "CNT_DRAWINGS_OTHER_CURRENT CNT_DRAWINGS_POS_CURRENT CNT_INSTALMENT_MATURE_CUM"
        ),
        **_string_columns("NAME_CONTRACT_STATUS"),
        **_bigint_columns("SK_DPD SK_DPD_DEF"),
    },
)

HISTORY_TABLES = (
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATIONS,
    POS_CASH_BALANCE,
    PAYMENTS,
    CREDIT_CARD_BALANCE,
)
CREDIT_TABLES = (APPLICATIONS, *HISTORY_TABLES)

REQUESTS_DDL = f"{REQUEST_KEY} bigint, sent_at timestamp_ntz, body string"
