"""Aligning the three usage feeds on (user_id, month_year).

The warehouse model aligns staged calls, messages and data with two full
outer joins on plain equality: rows match when both keys are equal and not
NULL, the data feed matches the coalesced keys of the first two, and any row
with a NULL key stays a row of its own.

``align_usage_feeds`` computes the same rows with one aggregation over the
union of the raw feeds. Staged keys are unique (each feed was grouped by
them), so grouping the union by the key merges exactly the rows the joins
would match. Rows whose key holds a NULL carry their feed's name as an extra
grouping value, which keeps them apart as the joins do. The result needs a
single shuffle of map-side combined rows instead of three aggregations and
two sort-merge joins that reshuffle on the coalesced keys.

``join_calls_messages`` and ``join_internet`` are the literal joins, kept for
callers that start from already staged tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import coalesce_keys, from_cents, month_start, strict_cast, to_cents
from ledgerline.operators.staging import STAGED_FEEDS_SQL_CTE
from ledgerline.schemas import ALIGNED_COLUMNS, CALLS, INTERNET, KEYS, MESSAGES, Feed

def _feed_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """One feed projected onto the shared union layout."""
    one = F.lit(1)
    none_int = F.lit(None).cast("int")
    values: dict[str, Column] = {
        "_calls": one if feed is CALLS else none_int,
        "_minutes": to_cents("duration", 12) if feed is CALLS else F.lit(None).cast("bigint"),
        "_messages": one if feed is MESSAGES else none_int,
        "_sessions": one if feed is INTERNET else none_int,
        "_mb": to_cents("mb_used", 14) if feed is INTERNET else F.lit(None).cast("bigint"),
    }
    month = month_start(feed.date_col)
    user = F.col("user_id")
    null_key_feed = F.when(user.isNull() | month.isNull(), F.lit(feed.name))
    return df.select(
        user.alias("user_id"),
        month.alias("month_year"),
        null_key_feed.alias("_null_key_feed"),
        *[v.alias(k) for k, v in values.items()],
    )


def align_usage_feeds_with_origin(
    calls: DataFrame, messages: DataFrame, internet: DataFrame, exact: bool = False
) -> DataFrame:
    """Aligned user-months plus ``has_calls``/``has_messages``/``has_internet``:
    which staged feeds the row came from.

    With ``exact`` the totals keep wide types (bigint counts, decimal sums
    with room to spare) instead of the staged types, so that a value too
    large for the warehouse can be reported rather than failing here.
    """
    union = (
        _feed_rows(calls, CALLS)
        .unionByName(_feed_rows(messages, MESSAGES))
        .unionByName(_feed_rows(internet, INTERNET))
    )
    grouped = union.groupBy("user_id", "month_year", "_null_key_feed").agg(
        F.count("_calls").alias("_n_calls"),
        F.sum("_minutes").alias("_sum_minutes"),
        F.count("_messages").alias("_n_messages"),
        F.count("_sessions").alias("_n_sessions"),
        F.sum("_mb").alias("_sum_mb"),
    )
    has_calls = F.col("_n_calls") > 0
    has_messages = F.col("_n_messages") > 0
    has_internet = F.col("_n_sessions") > 0
    if exact:
        measures = [
            F.when(has_calls, F.col("_n_calls")).alias("total_calls"),
            from_cents("_sum_minutes", 22, "total_call_minutes").alias("total_call_minutes"),
            F.when(has_messages, F.col("_n_messages")).alias("total_messages"),
            from_cents("_sum_mb", 24, "total_mb_used").alias("total_mb_used"),
        ]
    else:
        measures = [
            F.when(has_calls, strict_cast("_n_calls", "int", "total_calls")).alias("total_calls"),
            from_cents("_sum_minutes", 12, "total_call_minutes").alias("total_call_minutes"),
            F.when(has_messages, strict_cast("_n_messages", "int", "total_messages")).alias(
                "total_messages"
            ),
            from_cents("_sum_mb", 14, "total_mb_used").alias("total_mb_used"),
        ]
    return grouped.select(
        "user_id",
        "month_year",
        *measures,
        has_calls.alias("has_calls"),
        has_messages.alias("has_messages"),
        has_internet.alias("has_internet"),
    )


def align_usage_feeds(
    calls: DataFrame, messages: DataFrame, internet: DataFrame, exact: bool = False
) -> DataFrame:
    """Every user-month with any usage as one row: its user, month and the
    four staged measures (NULL where a feed has no row), from the raw feeds."""
    aligned = align_usage_feeds_with_origin(calls, messages, internet, exact)
    return aligned.select(*ALIGNED_COLUMNS)


def align_staged_union(
    stg_calls: DataFrame, stg_messages: DataFrame, stg_internet: DataFrame
) -> DataFrame:
    """The full-join alignment of already staged feeds, as one aggregation.

    Each staged table has one row per key, so grouping their union by the key
    (with the feed's name added for keys holding a NULL) yields the rows the
    two full joins yield, after a single shuffle.
    """

    measures = {
        "total_calls": "int",
        "total_call_minutes": "decimal(12,2)",
        "total_messages": "int",
        "total_mb_used": "decimal(14,2)",
    }

    def tagged(df: DataFrame, feed: str) -> DataFrame:
        null_key_feed = F.when(
            F.col("user_id").isNull() | F.col("month_year").isNull(), F.lit(feed)
        )
        return df.select(
            "user_id",
            "month_year",
            null_key_feed.alias("_null_key_feed"),
            *[
                (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
                for name, kind in measures.items()
            ],
        )

    union = (
        tagged(stg_calls, "calls")
        .unionByName(tagged(stg_messages, "messages"))
        .unionByName(tagged(stg_internet, "internet"))
    )
    # A key has at most one staged row per feed, so each measure has at most
    # one value per group and max() simply picks it.
    grouped = union.groupBy("user_id", "month_year", "_null_key_feed").agg(
        *[F.max(name).alias(name) for name in measures]
    )
    return grouped.select(*ALIGNED_COLUMNS)


def join_calls_messages(stg_calls: DataFrame, stg_messages: DataFrame) -> DataFrame:
    """Full outer join of staged calls and messages on plain key equality."""
    c, m = stg_calls.alias("c"), stg_messages.alias("m")
    cond = (F.col("c.user_id") == F.col("m.user_id")) & (
        F.col("c.month_year") == F.col("m.month_year")
    )
    return c.join(m, cond, "full").select(
        coalesce_keys("c.user_id", "m.user_id").alias("user_id"),
        coalesce_keys("c.month_year", "m.month_year").alias("month_year"),
        "c.total_calls",
        "c.total_call_minutes",
        "m.total_messages",
    )


def join_internet(usage: DataFrame, stg_internet: DataFrame) -> DataFrame:
    """Full outer join of the calls-and-messages alignment with staged data,
    on the coalesced keys of the first join."""
    u, i = usage.alias("u"), stg_internet.alias("i")
    cond = (F.col("u.user_id") == F.col("i.user_id")) & (
        F.col("u.month_year") == F.col("i.month_year")
    )
    return u.join(i, cond, "full").select(
        coalesce_keys("u.user_id", "i.user_id").alias("user_id"),
        coalesce_keys("u.month_year", "i.month_year").alias("month_year"),
        "u.total_calls",
        "u.total_call_minutes",
        "u.total_messages",
        "i.total_mb_used",
    )


def align_staged_feeds(
    stg_calls: DataFrame, stg_messages: DataFrame, stg_internet: DataFrame
) -> DataFrame:
    """The warehouse model's two full joins over already staged feeds."""
    return join_internet(join_calls_messages(stg_calls, stg_messages), stg_internet).select(
        *KEYS, "total_calls", "total_call_minutes", "total_messages", "total_mb_used"
    )


# The warehouse model's alignment as literal full outer joins (DuckDB), over
# the staged feeds of ``STAGED_FEEDS_SQL_CTE``.
ALIGNED_SQL_CTE = """
aligned AS (
  SELECT COALESCE(c.user_id, m.user_id, i.user_id) AS user_id,
         COALESCE(c.month_year, m.month_year, i.month_year) AS month_year,
         c.total_calls, c.total_call_minutes, m.total_messages, i.total_mb_used,
         c.total_calls IS NOT NULL AS has_calls,
         m.total_messages IS NOT NULL AS has_messages,
         i.present IS NOT NULL AS has_internet
  FROM stg_calls c
  FULL OUTER JOIN stg_messages m
    ON c.user_id = m.user_id AND c.month_year = m.month_year
  FULL OUTER JOIN (SELECT *, true AS present FROM stg_internet) i
    ON COALESCE(c.user_id, m.user_id) = i.user_id
   AND COALESCE(c.month_year, m.month_year) = i.month_year
)"""

ALIGN_USAGE_FEEDS_SQL = f"""
WITH {STAGED_FEEDS_SQL_CTE}, {ALIGNED_SQL_CTE}
SELECT user_id, month_year, total_calls, total_call_minutes, total_messages, total_mb_used
FROM aligned"""

FEED_COMBINATION_COUNTS_SQL = f"""
WITH {STAGED_FEEDS_SQL_CTE}, {ALIGNED_SQL_CTE}
SELECT has_calls, has_messages, has_internet, count(*) AS user_months
FROM aligned GROUP BY 1, 2, 3"""

JOIN_CALLS_MESSAGES_SQL = f"""
WITH {STAGED_FEEDS_SQL_CTE}
SELECT COALESCE(c.user_id, m.user_id) AS user_id, COALESCE(c.month_year, m.month_year) AS month_year,
       c.total_calls, c.total_call_minutes, m.total_messages
FROM stg_calls c FULL OUTER JOIN stg_messages m
  ON c.user_id = m.user_id AND c.month_year = m.month_year"""
