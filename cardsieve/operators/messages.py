"""Build, parse and validate the JSON messages of the card and payment topics.

Every function supports both streaming and batch DataFrames.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from cardsieve.functions import payloads
from cardsieve.functions.numbers import decimal_or_zero, truncated_or_zero
from cardsieve.functions.text import first_non_empty, says_true, stripped_or_empty
from cardsieve.functions.times import iso_time
from cardsieve.operators.categories import CATEGORY_GROUPS, with_category_group
from cardsieve.operators.frames import computed_once, alias_columns
from cardsieve.schemas import (
    CARD,
    CARD_MESSAGE,
    LONG,
    NUMBER,
    PAYMENT,
    TEXT,
    build_schema,
)

# Card exports have no currency or country column.
CURRENCY, COUNTRY = "USD", "US"

# Payments allow one extra category that no card category maps to.
PAYMENT_CATEGORIES = (*CATEGORY_GROUPS, "electronics")


def _strip_columns(raw_df: DataFrame, *exclude: str) -> DataFrame:
    names = [name for name in CARD.names if name not in exclude]
    return raw_df.withColumns({name: stripped_or_empty(F.col(name)) for name in names})


def _prefixed_line_id(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.col("line_id").cast("string"))


def card_messages(raw_df: DataFrame, run_time: str) -> DataFrame:
    """Convert raw CSV rows to flat, non-null message fields. Timestamps default to ``run_time``."""
    parsers = {NUMBER: decimal_or_zero, LONG: truncated_or_zero}
    numeric_fields = {
        field.name: parsers[field.dataType](F.col(field.name))
        for field in CARD_MESSAGE
        if field.dataType in parsers
    }
    fields = {
        "transaction_id": first_non_empty(
            F.col("trans_num"), F.col("row_id"), _prefixed_line_id("line-")
        ),
        "trans_date_trans_time": first_non_empty(
            F.col("trans_date_trans_time"), F.lit(run_time)
        ),
        "category": F.lower("category"),
        "gender": F.upper("gender"),
        "state": F.upper("state"),
        "actual_is_fraud": says_true(F.col("is_fraud")).cast("int"),
    }
    return (
        _strip_columns(raw_df)
        .withColumns(numeric_fields | fields)
        .select("line_id", *CARD_MESSAGE.names)
    )


def payment_messages(
    raw_df: DataFrame,
    category_map: DataFrame,
    run_time: str,
    override_timestamp: bool = False,
) -> DataFrame:
    """Convert raw CSV rows to nested payment records.

    ``run_time`` replaces missing timestamps, or all of them if ``override_timestamp`` is set.
    """
    purchased_at = F.replace("trans_date_trans_time", F.lit(" "), F.lit("T"))
    card_user_id = F.when(F.col("cc_num") != "", F.concat(F.lit("user_"), "cc_num"))
    location = {
        "city": F.col("city"),
        "country": F.lit(COUNTRY),
        "lat": decimal_or_zero(F.col("lat")),
        "lon": decimal_or_zero(F.col("long")),
    }
    fields = {
        "transaction_id": first_non_empty(F.col("trans_num"), _prefixed_line_id("tx_")),
        "timestamp": (
            F.lit(run_time)
            if override_timestamp
            else first_non_empty(purchased_at, F.lit(run_time))
        ),
        "user_id": F.coalesce(card_user_id, F.concat_ws("_", "first", "last")),
        "card_number": F.col("cc_num"),
        "amount": F.round(decimal_or_zero(F.col("amt")), 2),
        "currency": F.lit(CURRENCY),
        "location": F.struct(*alias_columns(location)),
        "is_fraud": says_true(F.col("is_fraud")),
    }
    categorized = with_category_group(_strip_columns(raw_df, "trans_num"), category_map)
    return categorized.withColumns(fields).select("line_id", *PAYMENT.names)


def to_envelopes(df: DataFrame, schema: StructType, message_id_col: str) -> DataFrame:
    """Serialize each row to a JSON message containing the fields of ``schema``."""
    payload = payloads.encode(*schema.names)
    return df.select(
        F.col(message_id_col).alias("message_id"), payload.alias("payload")
    )


def _with_parsed_payload(envelopes: DataFrame, data_type: DataType) -> DataFrame:
    """Add ``_object``: the parsed payload, or null if the payload is not a JSON object.

    Valid messages are parsed once. Only those that fail strict parsing are parsed again, to
    distinguish a field with the wrong type, which becomes null, from malformed JSON.
    """
    payload = F.col("payload")
    parsed = envelopes.withColumn(
        "_reading", payloads.parse_json_strict(payload, data_type)
    )
    fallback = F.when(
        payloads.is_json_object(payload), payloads.decode(payload, data_type)
    )
    fields = F.coalesce(
        payloads.valid_object_or_null(F.col("_reading"), data_type), fallback
    )
    return computed_once(parsed, "_object", fields).drop("_reading")


def from_envelopes(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Parse payloads into typed columns, dropping messages that are not JSON objects."""
    parsed = _with_parsed_payload(envelopes, schema).filter(
        F.col("_object").isNotNull()
    )
    return parsed.select("message_id", "received_at", "_object.*")


def read_card_messages(
    envelopes: DataFrame, fields: Collection[str] = tuple(CARD_MESSAGE.names)
) -> DataFrame:
    """Parse ``transaction_id`` and ``fields`` from card messages, dropping those without an id."""
    pruned_schema = StructType(
        [f for f in CARD_MESSAGE if f.name in {"transaction_id", *fields}]
    )
    return from_envelopes(envelopes, pruned_schema).filter(
        F.col("transaction_id").isNotNull()
    )


def read_payment_messages(envelopes: DataFrame) -> DataFrame:
    """Parse payment messages, including those without a transaction id."""
    return from_envelopes(envelopes, PAYMENT)


def _strings_to_variants(data_type: DataType) -> DataType:
    """Replace string fields with variants, since a string field accepts any JSON type."""
    if isinstance(data_type, StructType):
        return build_schema(
            **{field.name: _strings_to_variants(field.dataType) for field in data_type}
        )
    return VariantType() if data_type == TEXT else data_type


def validate_payments(envelopes: DataFrame) -> DataFrame:
    """Add ``problems``, listing the fields that violate the payment schema, and ``is_valid``."""
    payment = F.col("_object")

    def string_or_null(field: Column) -> Column:
        return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))

    location = payment["location"]
    location_rules = {
        "location.city": string_or_null(location["city"]).isNotNull(),
        "location.country": string_or_null(location["country"]).rlike(r"\A[A-Z]{2}\z"),
        "location.lat": location["lat"].between(-90, 90),
        "location.lon": location["lon"].between(-180, 180),
    }
    rules = {
        "transaction_id": string_or_null(payment["transaction_id"]).isNotNull(),
        "timestamp": iso_time(F.col("_timestamp")).isNotNull(),
        "user_id": string_or_null(payment["user_id"]).isNotNull(),
        "card_number": string_or_null(payment["card_number"]).isNotNull(),
        "merchant": string_or_null(payment["merchant"]).isNotNull(),
        "merchant_category": string_or_null(payment["merchant_category"]).isin(
            *PAYMENT_CATEGORIES
        ),
        "amount": payment["amount"].isNotNull(),
        "currency": string_or_null(payment["currency"]) == CURRENCY,
        "location": location.isNotNull(),
        "is_fraud": payment["is_fraud"].isNotNull(),
    } | {name: location.isNull() | rule for name, rule in location_rules.items()}
    failures = (F.when(~rules[name].eqNullSafe(True), name) for name in sorted(rules))
    problems = F.when(payment.isNull(), "payload").otherwise(
        F.concat_ws(",", *failures)
    )
    return (
        _with_parsed_payload(envelopes, _strings_to_variants(PAYMENT))
        .withColumn("_timestamp", string_or_null(payment["timestamp"]))
        .transform(computed_once, "problems", problems)
        .withColumn("is_valid", F.col("problems") == "")
        .drop("_object", "_timestamp")
    )


def field_drift(envelopes: DataFrame, schema: StructType = CARD_MESSAGE) -> DataFrame:
    """Count messages per day, top-level field and JSON type, including absent fields.

    Nearly all messages have the same fields, so they are aggregated by structure first and only
    the few distinct structures are exploded.
    """
    tagged = envelopes.withColumn(
        "payload", payloads.tag_json_strings(F.col("payload"))
    )
    structures = (
        _with_parsed_payload(tagged, MapType(TEXT, TEXT))
        .filter(F.col("_object").isNotNull())
        .groupBy(
            F.col("received_at").cast("date").alias("received_date"),
            F.map_keys("_object").alias("names"),
            F.transform(
                F.map_values("_object"), lambda value: value.substr(1, 1)
            ).alias("starts"),
        )
        .agg(F.count("*").alias("messages"))
    )
    # The last occurrence of a duplicate key takes precedence, so search the arrays in reverse.
    names = F.reverse(F.transform("names", payloads.unmarked))
    first_chars = F.reverse("starts")
    position = F.array_position(names, F.col("field_name")).cast("int")
    actual_type = F.when(
        position > 0, payloads.json_type(F.get(first_chars, position - 1))
    ).otherwise("absent")
    counts = (
        structures.withColumn(
            "field_name", F.explode(F.array_union(names, F.lit(schema.names)))
        )
        .withColumn("json_type", actual_type)
        .groupBy("received_date", "field_name", "json_type")
        .agg(F.sum("messages").alias("message_count"))
    )
    name = F.col("field_name")
    json_type = F.col("json_type")
    expects_string = name.isin(
        [field.name for field in schema if field.dataType == TEXT]
    )
    status = (
        F.when(~name.isin(schema.names), "unknown")
        .when(json_type.isin("absent", "null"), "missing")
        .when(
            json_type == F.when(expects_string, "string").otherwise("number"),
            "expected",
        )
        .otherwise("wrong_type")
    )
    return counts.select(
        "received_date", name, json_type, status.alias("status"), "message_count"
    )
