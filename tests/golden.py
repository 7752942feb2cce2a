"""A small hand-checkable set of input tables (made up for the tests) that
covers every combination of feeds and every way a user-month is dropped."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerline.schemas import CALLS_SCHEMA, INTERNET_SCHEMA, MESSAGES_SCHEMA

LOADED = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text if len(text) > 5 else f"2025-{text}")


PLANS = [
    ("basic", Decimal("10.00"), 10, 1, 100, Decimal("0.5000"), Decimal("0.1000"), Decimal("0.0100")),
    ("plus", Decimal("30.00"), 100, 10, 1000, Decimal("0.2500"), Decimal("0.0500"), Decimal("0.0050")),
    ("unused", Decimal("99.00"), 0, 0, 0, Decimal("1.0000"), Decimal("1.0000"), Decimal("1.0000")),
]
PLANS_DDL = (
    "plan_name string, monthly_fee decimal(10,2), minutes_included int, messages_included int, "
    "mb_included int, price_per_minute decimal(10,4), price_per_message decimal(10,4), "
    "price_per_mb decimal(10,4)"
)
USERS_DDL = (
    "user_id bigint, first_name string, last_name string, age int, city string, reg_date date, "
    "plan string, churn_date date, updated_at timestamp"
)
USERS = [
    (uid, "Ann", "Doe", 30, "Town", dt.date(2020, 1, 1), plan, None, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    for uid, plan in [(1, "basic"), (2, "basic"), (3, "plus"), (4, "plus"), (5, "ghost"), (6, None), (7, "basic")]
]
CALLS = [(1, "01-01", 8.0), (1, "01-31", 4.5), (1, "02-01", 10.0), (3, "01-10", 0.0), (4, "02-28", 101.0), (5, "01-05", 1.0), (99, "01-05", 1.0)]
MESSAGES = [(1, "01-02"), (1, "01-03"), (2, "2024-12-31"), (2, "01-04"), (3, "01-11"), (6, "01-05")]
INTERNET = [(1, "01-15", 200.5), (2, "01-20", 50.0), (3, "03-01", 1200.0), (4, "02-10", 1000.0)]

# (user, month, plan, calls, minutes, msgs, MB, excess min, excess msgs,
#  excess MB, base, call rev, msg rev, data rev, total)
EXPECTED_FACT = [
    (2, "2024-12-01", "basic", 0, "0.00", 1, "0.00", "0.00", 0, "0.00", "10.00", "0.00", "0.00", "0.00", "10.00"),
    (1, "2025-01-01", "basic", 2, "12.50", 2, "200.50", "2.50", 1, "100.50", "10.00", "1.25", "0.10", "1.01", "12.36"),
    (2, "2025-01-01", "basic", 0, "0.00", 1, "50.00", "0.00", 0, "0.00", "10.00", "0.00", "0.00", "0.00", "10.00"),
    (3, "2025-01-01", "plus", 1, "0.00", 1, "0.00", "0.00", 0, "0.00", "30.00", "0.00", "0.00", "0.00", "30.00"),
    (1, "2025-02-01", "basic", 1, "10.00", 0, "0.00", "0.00", 0, "0.00", "10.00", "0.00", "0.00", "0.00", "10.00"),
    (4, "2025-02-01", "plus", 1, "101.00", 0, "1000.00", "1.00", 0, "0.00", "30.00", "0.25", "0.00", "0.00", "30.25"),
    (3, "2025-03-01", "plus", 0, "0.00", 0, "1200.00", "0.00", 0, "200.00", "30.00", "0.00", "0.00", "1.00", "31.00"),
]

EXPECTED_REPORT_2025 = [
    ("plus", Decimal("30.416667"), Decimal("91.25"), 3),
    ("basic", Decimal("10.786667"), Decimal("32.36"), 3),
]


def write_golden_tables(spark: SparkSession, folder: str) -> str:
    """Write the five input tables as ``<name>.parquet`` under ``folder``."""
    tables = {
        "plans": spark.createDataFrame(PLANS, PLANS_DDL),
        "users": spark.createDataFrame(USERS, USERS_DDL),
        "calls": spark.createDataFrame(
            [(f"{u}_{i}", u, d(day), dur, LOADED) for i, (u, day, dur) in enumerate(CALLS)], CALLS_SCHEMA
        ),
        "messages": spark.createDataFrame(
            [(f"{u}_{i}", u, d(day), LOADED) for i, (u, day) in enumerate(MESSAGES)], MESSAGES_SCHEMA
        ),
        "internet": spark.createDataFrame(
            [(f"{u}_{i}", u, d(day), mb, LOADED) for i, (u, day, mb) in enumerate(INTERNET)], INTERNET_SCHEMA
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
