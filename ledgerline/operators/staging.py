"""Staging: raw usage feeds rolled up to one row per user and month.

Each roll-up is one hash aggregation. Spark combines rows map-side before the
shuffle, so a fleet line holding a large share of a feed sends one partial
row per month per input split, not its raw rows: the skew never reaches a
single reducer. Nothing is deduplicated here: every raw row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import from_cents, month_start, strict_cast, to_cents
from ledgerline.schemas import CALLS, INTERNET, MESSAGES, Feed


def _month_of(feed: Feed) -> Column:
    return month_start(feed.date_col).alias("month_year")


def stage_calls(calls: DataFrame) -> DataFrame:
    """Calls per user and month: number of calls and minutes talked.

    Zero-length, negative and NULL durations are calls; minutes sum each
    duration taken as decimal(12,2), skipping NULLs (all NULL gives NULL).
    """
    return calls.groupBy("user_id", _month_of(CALLS)).agg(
        strict_cast(F.count(F.lit(1)), "int", "total_calls").alias("total_calls"),
        from_cents(F.sum(to_cents("duration", 12)), 12, "total_call_minutes").alias(
            "total_call_minutes"
        ),
    )


def stage_messages(messages: DataFrame) -> DataFrame:
    """Messages per user and month."""
    return messages.groupBy("user_id", _month_of(MESSAGES)).agg(
        strict_cast(F.count(F.lit(1)), "int", "total_messages").alias("total_messages")
    )


def stage_internet(internet: DataFrame) -> DataFrame:
    """Megabytes per user and month, each value taken as decimal(14,2)."""
    return internet.groupBy("user_id", _month_of(INTERNET)).agg(
        from_cents(F.sum(to_cents("mb_used", 14)), 14, "total_mb_used").alias("total_mb_used")
    )


def latest_versions(df: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Used for re-sent usage records (key = record id, version = arrival time)
    and customer exports (key = user id, version = export time). Rows equal in
    key and version are equal in every column, so the pick is unique. The
    shuffle is on the key, which is unique per record, so it is never skewed.
    """
    window = Window.partitionBy(*key).orderBy(F.col(version_col).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(window))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def dedupe_usage_records(feed_rows: DataFrame, feed: Feed) -> DataFrame:
    """Current version of each usage record of a feed: exact repeats collapse
    and a later re-send replaces the earlier one. Odd values stay as they are."""
    return latest_versions(feed_rows, [feed.record_id], "loaded_at")


# DuckDB statements of the same roll-ups over tables named calls, messages
# and internet, used by the tests as an independent statement of the result.
STAGED_FEEDS_SQL_CTE = """
stg_calls AS (
  SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS month_year,
         CAST(count(*) AS INTEGER) AS total_calls,
         CAST(sum(CAST(duration AS DECIMAL(12,2))) AS DECIMAL(12,2)) AS total_call_minutes
  FROM calls GROUP BY 1, 2
),
stg_messages AS (
  SELECT user_id, CAST(date_trunc('month', message_date) AS DATE) AS month_year,
         CAST(count(*) AS INTEGER) AS total_messages
  FROM messages GROUP BY 1, 2
),
stg_internet AS (
  SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) AS month_year,
         CAST(sum(CAST(mb_used AS DECIMAL(14,2))) AS DECIMAL(14,2)) AS total_mb_used
  FROM internet GROUP BY 1, 2
)"""

STAGE_CALLS_SQL = f"WITH {STAGED_FEEDS_SQL_CTE} SELECT * FROM stg_calls"
STAGE_MESSAGES_SQL = f"WITH {STAGED_FEEDS_SQL_CTE} SELECT * FROM stg_messages"
STAGE_INTERNET_SQL = f"WITH {STAGED_FEEDS_SQL_CTE} SELECT * FROM stg_internet"

LATEST_CALL_VERSIONS_SQL = """
SELECT DISTINCT c.* FROM calls c
JOIN (SELECT call_id, max(loaded_at) AS loaded_at FROM calls GROUP BY call_id) v
  ON c.call_id = v.call_id AND c.loaded_at = v.loaded_at
"""
