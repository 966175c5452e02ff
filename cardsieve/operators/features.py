"""Feature engineering shared by training, evaluation and live scoring.

All features are row-wise expressions, so batch and streaming inputs produce the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from cardsieve.errors import UnusableInputError
from cardsieve.functions import risk
from cardsieve.functions.numbers import (
    decimal_or_zero,
    finite,
    finite_or_zero,
    truncated_or_zero,
)
from cardsieve.functions.times import calendar_day, card_time, to_utc_ntz, iso_time
from cardsieve.operators.categories import (
    DEFAULT_GROUP,
    apply_category_replacements,
    with_category_group,
)
from cardsieve.operators.frames import alias_columns

# Card model features. IDs, names and the label are deliberately excluded.
CARD_NUMERIC = (
    "transaction_amount",
    "log_transaction_amount",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_day_of_week",
    "is_night_transaction",
    "is_weekend",
    "cardholder_latitude",
    "cardholder_longitude",
    "merchant_latitude",
    "merchant_longitude",
    "home_to_merchant_distance",
    "customer_age",
    "log_city_pop",
)
CARD_CATEGORICAL = ("category", "gender", "state")
CARD_FEATURES = CARD_NUMERIC + CARD_CATEGORICAL

# Payment model features.
PAYMENT_NUMERIC = (
    "amount",
    "hour_of_day",
    "is_night_int",
    "geo_risk_score",
    "lat",
    "lon",
)
PAYMENT_CATEGORICAL = ("merchant_category", "amount_bucket")
PAYMENT_FEATURES = PAYMENT_NUMERIC + PAYMENT_CATEGORICAL

# Defaults used to impute missing values.
CARD_DEFAULTS = {"category": "misc_net", "gender": "M", "state": "XX"}
DEFAULT_AGE = 35.0
DEFAULT_HOUR = 12

DAYS_PER_YEAR = 365.25

# Accepted column names for each input in external datasets, most specific first.
COLUMN_ALIASES = {
    "amount": ("amt", "amount", "transaction_amount"),
    "time": ("trans_date_trans_time", "timestamp", "time", "date"),
    "lat": ("lat", "merch_lat", "latitude"),
    "lon": ("long", "lon", "merch_long", "longitude"),
    "category": ("category", "merchant_category"),
    "label": ("is_fraud", "isfraud", "class", "label", "fraud"),
}


def with_card_defaults(cards_df: DataFrame) -> DataFrame:
    """Fill null category, gender and state values with defaults. Empty strings are preserved."""
    return cards_df.fillna(CARD_DEFAULTS)


def with_card_features(cards_df: DataFrame) -> DataFrame:
    """Add ``CARD_FEATURES`` to card rows or card messages.

    A numeric feature is null if its input is missing, unparseable or non-finite, except that
    the two flags default to 0 and the age to ``DEFAULT_AGE``.
    """
    time = F.col("_time")
    amount = F.col("transaction_amount")
    coordinates = {
        "cardholder_latitude": finite(F.col("lat")),
        "cardholder_longitude": finite(F.col("long")),
        "merchant_latitude": finite(F.col("merch_lat")),
        "merchant_longitude": finite(F.col("merch_long")),
    }
    input_cols = coordinates | {
        "transaction_amount": finite(F.col("amt")),
        "_time": card_time(F.col("trans_date_trans_time")),
    }
    age = F.datediff(time, calendar_day(F.col("dob"))) / DAYS_PER_YEAR
    derived_cols = {
        "log_transaction_amount": F.log1p(amount),
        "transaction_hour": F.hour(time),
        "transaction_day": F.dayofmonth(time),
        "transaction_month": F.month(time),
        "transaction_day_of_week": F.dayofweek(time),
        "is_night_transaction": risk.is_night(F.hour(time)).eqNullSafe(True),
        "is_weekend": risk.is_weekend(time).eqNullSafe(True),
        "home_to_merchant_distance": risk.distance_km(*map(F.col, coordinates)),
        "customer_age": F.coalesce(age, F.lit(DEFAULT_AGE)),
        "log_city_pop": F.log1p("city_pop"),
    }
    return (
        with_card_defaults(cards_df)
        .withColumns(input_cols)
        .withColumns(
            {name: value.cast("double") for name, value in derived_cols.items()}
        )
        .drop("_time")
    )


def _with_payment_features(
    df: DataFrame,
    amount: Column,
    time: Column,
    lat: Column,
    lon: Column,
    category: Column,
) -> DataFrame:
    """Add non-null ``PAYMENT_FEATURES`` derived from the given input columns."""
    input_cols = {
        "amount": finite_or_zero(amount),
        "hour_of_day": F.coalesce(F.hour(time), F.lit(DEFAULT_HOUR)),
        "lat": finite_or_zero(lat),
        "lon": finite_or_zero(lon),
        "merchant_category": F.coalesce(category, F.lit(DEFAULT_GROUP)),
    }
    derived_cols = {
        "is_night_int": risk.is_night(F.col("hour_of_day")).cast("int"),
        "geo_risk_score": risk.geo_risk(F.col("lat")),
        "amount_bucket": risk.amount_bucket(F.col("amount")),
    }
    return df.withColumns(input_cols).withColumns(derived_cols)


def with_payment_features(payments_df: DataFrame) -> DataFrame:
    """Add ``PAYMENT_FEATURES`` and a 0/1 ``label`` to nested payments."""
    return _with_payment_features(
        payments_df.withColumn("label", F.col("is_fraud").cast("int")),
        amount=F.col("amount"),
        time=iso_time(F.col("timestamp")),
        lat=F.col("location.lat"),
        lon=F.col("location.lon"),
        category=F.col("merchant_category"),
    )


def filter_complete_payments(payments_df: DataFrame) -> DataFrame:
    """Keep payments whose timestamp, amount and coordinates need no imputation."""
    for numeric_col in ("amount", "location.lat", "location.lon"):
        payments_df = payments_df.filter(finite(F.col(numeric_col)).isNotNull())
    return payments_df.filter(iso_time(F.col("timestamp")).isNotNull())


def map_cards_to_payment_features(
    cards_df: DataFrame, category_map_df: DataFrame
) -> DataFrame:
    """Map card rows to ``PAYMENT_FEATURES`` and ``label``. Unlabelled rows count as legitimate."""
    categorised_df = with_category_group(cards_df, category_map_df)
    return _with_payment_features(
        categorised_df.withColumn("label", F.coalesce("is_fraud", F.lit(0))),
        amount=F.col("amt"),
        time=card_time(F.col("trans_date_trans_time")),
        lat=F.col("lat"),
        lon=F.col("long"),
        category=F.col("merchant_category"),
    ).select("row_id", *PAYMENT_FEATURES, "label")


def resolve_column_aliases(columns: Sequence[str]) -> dict[str, str]:
    """Which of a foreign table's columns supplies each input of ``COLUMN_ALIASES``."""
    by_lower_name = {name.lower(): name for name in reversed(columns)}
    source_cols = {
        field: by_lower_name[alias]
        for field, aliases in COLUMN_ALIASES.items()
        for alias in reversed(aliases)
        if alias in by_lower_name
    }
    if "amount" not in source_cols:
        expected_names = ", ".join(COLUMN_ALIASES["amount"])
        raise UnusableInputError(
            f"No amount column ({expected_names}) among: {', '.join(columns)}"
        )
    return source_cols


def map_external_to_payment_features(external_df: DataFrame) -> DataFrame:
    """Map an external dataset to ``PAYMENT_FEATURES`` and ``target_label`` by column name.

    Only an amount column is required. The label is null if there is no label column. If there
    is no row_id column, IDs are generated in read order.
    """
    source_cols = resolve_column_aliases(external_df.columns)

    def get_string_column(field: str) -> Column:
        if field not in source_cols:
            return F.lit(None).cast("string")
        column = F.col(source_cols[field])
        data_type = external_df.schema[source_cols[field]].dataType
        if isinstance(data_type, TimestampType):
            column = to_utc_ntz(column)
        elif isinstance(data_type, BooleanType):
            column = column.cast("int")
        return column.cast("string")

    has_row_id = "row_id" in map(str.lower, external_df.columns)
    row_id = (
        F.col("row_id").try_cast("bigint")
        if has_row_id
        else F.monotonically_increasing_id()
    )
    label = (
        truncated_or_zero(F.col("label"), "int")
        if "label" in source_cols
        else F.lit(None)
    )
    raw_df = external_df.select(
        row_id.alias("row_id"),
        *alias_columns({field: get_string_column(field) for field in COLUMN_ALIASES}),
    )
    numeric_cols = {
        name: decimal_or_zero(F.col(name)) for name in ("amount", "lat", "lon")
    }
    return _with_payment_features(
        raw_df.withColumns(numeric_cols | {"target_label": label.cast("int")}),
        amount=F.col("amount"),
        time=iso_time(F.col("time")),
        lat=F.col("lat"),
        lon=F.col("lon"),
        category=apply_category_replacements(F.col("category")),
    ).select("row_id", *PAYMENT_FEATURES, "target_label")


def enrich_payments(payments_df: DataFrame) -> DataFrame:
    """Add the six enrichment fields for payment topic consumers, including the alert rule flag.

    These fields are descriptive and are not model inputs, so missing values stay null.
    """
    hour = F.hour("event_time")
    return payments_df.withColumn(
        "event_time", iso_time(F.col("timestamp"))
    ).withColumns(
        {
            "hour_of_day": hour,
            "is_night_transaction": risk.is_night(hour),
            "amount_bucket": risk.amount_bucket(F.col("amount")),
            "geo_risk_score": risk.geo_risk(F.col("location.lat")),
            "flagged_fraud": risk.triggers_alert_rule(
                F.col("amount"), F.col("merchant_category")
            ),
        }
    )
