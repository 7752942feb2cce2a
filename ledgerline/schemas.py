"""Declared schemas of the warehouse: raw feeds, staging, fact and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KEYS = ["user_id", "month_year"]


@dataclass(frozen=True)
class Feed:
    """One raw usage feed: its record id, usage date and measured value."""

    name: str
    record_id: str
    date_col: str
    value_col: str | None


CALLS = Feed("calls", "call_id", "call_date", "duration")
MESSAGES = Feed("messages", "message_id", "message_date", None)
INTERNET = Feed("internet", "session_id", "session_date", "mb_used")
FEEDS = {feed.name: feed for feed in (CALLS, MESSAGES, INTERNET)}

CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("message_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
INTERNET_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("mb_used", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
FEED_SCHEMAS = {"calls": CALLS_SCHEMA, "messages": MESSAGES_SCHEMA, "internet": INTERNET_SCHEMA}

USERS_COLUMNS = [
    "user_id",
    "first_name",
    "last_name",
    "age",
    "city",
    "reg_date",
    "plan",
    "churn_date",
    "updated_at",
]

# Tariff columns of a plan, in table order.
TARIFF_COLUMNS = [
    "monthly_fee",
    "minutes_included",
    "messages_included",
    "mb_included",
    "price_per_minute",
    "price_per_message",
    "price_per_mb",
]
PLAN_COLUMNS = ["plan_name", *TARIFF_COLUMNS]

MEASURES = ["total_calls", "total_call_minutes", "total_messages", "total_mb_used"]
ALIGNED_COLUMNS = [*KEYS, *MEASURES]

# The monthly usage fact: 17 columns with the warehouse's declared types.
FACT_TYPES: list[tuple[str, str]] = [
    ("fact_id", "bigint"),
    ("user_id", "int"),
    ("plan_name", "string"),
    ("date_key", "int"),
    ("month_year", "date"),
    ("total_calls", "int"),
    ("total_call_minutes", "decimal(12,2)"),
    ("total_messages", "int"),
    ("total_mb_used", "decimal(14,2)"),
    ("excess_minutes", "decimal(12,2)"),
    ("excess_messages", "int"),
    ("excess_mb", "decimal(14,2)"),
    ("base_revenue", "decimal(10,2)"),
    ("excess_call_revenue", "decimal(10,2)"),
    ("excess_message_revenue", "decimal(10,2)"),
    ("excess_internet_revenue", "decimal(10,2)"),
    ("total_revenue", "decimal(12,2)"),
]
FACT_COLUMNS = [name for name, _ in FACT_TYPES]
FACT_DDL = ", ".join(f"{name} {kind}" for name, kind in FACT_TYPES)


def spark_type(kind: str) -> T.DataType:
    """The Spark type of a SQL type name used in this module."""
    simple = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
        "double": T.DoubleType(),
        "boolean": T.BooleanType(),
    }
    if kind in simple:
        return simple[kind]
    if kind.startswith("decimal("):
        precision, scale = kind[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    raise ValueError(f"unknown type {kind}")


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, spark_type(kind)) for name, kind in columns])


FACT_SCHEMA = struct_of(FACT_TYPES)

# The twelve fact measures that default to 0 when an insert omits them.
FACT_MEASURES = FACT_COLUMNS[5:]

# The fact's required (NOT NULL) columns.
FACT_REQUIRED = ["user_id", "plan_name", "date_key", "month_year"]

# Longest plan name the warehouse's plan_name column can store.
PLAN_NAME_MAX_LENGTH = 50

