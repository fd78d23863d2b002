"""Declared schemas of the input tables. Inputs are matched to them by column name."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CARD_KEY = "card_id"
CARD_SET = "card_set"
LABEL = "target"

TRANSACTIONS = StructType(
    [
        StructField(CARD_KEY, StringType()),
        StructField("authorized_flag", StringType()),
        StructField("category_1", StringType()),
        StructField("category_2", DoubleType()),
        StructField("category_3", StringType()),
        StructField("merchant_id", StringType()),
        StructField("merchant_category_id", LongType()),
        StructField("subsector_id", LongType()),
        StructField("city_id", LongType()),
        StructField("state_id", LongType()),
        StructField("installments", LongType()),
        StructField("purchase_amount", DoubleType()),
        StructField("purchase_date", TimestampNTZType()),
        StructField("month_lag", LongType()),
    ]
)

LATE_TRANSACTIONS = StructType(
    [*TRANSACTIONS, StructField("received_at", TimestampNTZType())]
)

TEST_CARDS = StructType(
    [
        StructField(CARD_KEY, StringType()),
        StructField("first_active_month", StringType()),
        StructField("feature_1", LongType()),
        StructField("feature_2", LongType()),
        StructField("feature_3", LongType()),
    ]
)

TRAIN_CARDS = StructType([*TEST_CARDS, StructField(LABEL, DoubleType())])

PREDICTIONS = StructType([TRAIN_CARDS[CARD_KEY], TRAIN_CARDS[LABEL]])
