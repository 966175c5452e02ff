"""Schemas for the tables and messages shared between jobs.

Monetary amounts are doubles. Purchase times arrive as strings and are parsed only when a feature
needs them. Timestamp columns have no time zone and are interpreted as UTC.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A card purchase, in the column order of the CSV export.
CARD = build_schema(
    row_id=LONG,
    trans_date_trans_time=TEXT,
    cc_num=TEXT,
    merchant=TEXT,
    category=TEXT,
    amt=NUMBER,
    first=TEXT,
    last=TEXT,
    gender=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    lat=NUMBER,
    long=NUMBER,
    city_pop=LONG,
    dob=TEXT,
    trans_num=TEXT,
    unix_time=LONG,
    merch_lat=NUMBER,
    merch_long=NUMBER,
    is_fraud=INT,
)

# One line of a raw card file. line_id is the arrival order; line_no 1 is the header.
CARD_LINE = build_schema(
    line_id=LONG, dataset=TEXT, file_name=TEXT, line_no=LONG, line=TEXT
)

# A card purchase after ingestion, with its source line ID and dataset.
CLEAN_CARD = StructType(CARD_LINE.fields[:2] + CARD.fields)

# A flat message on the card topic. The label is included for evaluation and is not a feature.
CARD_MESSAGE = build_schema(
    transaction_id=TEXT,
    cc_num=TEXT,
    trans_num=TEXT,
    trans_date_trans_time=TEXT,
    unix_time=LONG,
    merchant=TEXT,
    category=TEXT,
    amt=NUMBER,
    first=TEXT,
    last=TEXT,
    gender=TEXT,
    dob=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    city_pop=LONG,
    lat=NUMBER,
    long=NUMBER,
    merch_lat=NUMBER,
    merch_long=NUMBER,
    actual_is_fraud=INT,
)

LOCATION = build_schema(city=TEXT, country=TEXT, lat=NUMBER, lon=NUMBER)

# A payment. Used for both nested messages on the payment topic and stored rows.
PAYMENT = build_schema(
    transaction_id=TEXT,
    timestamp=TEXT,
    user_id=TEXT,
    card_number=TEXT,
    merchant=TEXT,
    merchant_category=TEXT,
    amount=NUMBER,
    currency=TEXT,
    location=LOCATION,
    is_fraud=FLAG,
)

ENRICHED_PAYMENT = StructType(
    PAYMENT.fields
    + build_schema(
        event_time=TIME,
        hour_of_day=INT,
        is_night_transaction=FLAG,
        amount_bucket=TEXT,
        geo_risk_score=NUMBER,
        flagged_fraud=FLAG,
    ).fields
)

# A topic message envelope: the JSON payload with its unique ID and arrival time.
ENVELOPE = build_schema(message_id=LONG, received_at=TIME, payload=TEXT)

LEDGER = build_schema(
    row_id=LONG,
    step=INT,
    type=TEXT,
    amount=NUMBER,
    oldbalanceorg=NUMBER,
    newbalanceorig=NUMBER,
    oldbalancedest=NUMBER,
    newbalancedest=NUMBER,
    isfraud=INT,
    isflaggedfraud=INT,
)

# The subset of the live scoring output columns used by monitoring and evaluation.
SCORED = build_schema(
    transaction_id=TEXT,
    batch_id=LONG,
    trans_date_trans_time=TEXT,
    amt=NUMBER,
    merchant=TEXT,
    category=TEXT,
    city=TEXT,
    state=TEXT,
    actual_is_fraud=INT,
    lr_score=NUMBER,
    rf_score=NUMBER,
    xgb_score=NUMBER,
    prediction_timestamp=TIME,
)

LOG_LINE = build_schema(line_id=LONG, service=TEXT, line=TEXT)

CATEGORY_MAP = build_schema(category=TEXT, merchant_category=TEXT)
