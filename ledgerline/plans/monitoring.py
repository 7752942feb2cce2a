"""Data-quality and completeness monitoring of the feeds and the model.

These jobs profile the raw feeds, measure late arrivals, find usage after a
line was closed, and account for every aligned user-month: billed by the
monthly model or listed as unbilled with a reason. Feeds are pre-aggregated
before any join with customers, so a fleet line holding a large share of a
feed never sends its raw rows to one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, next_month_start_utc, utc_date
from ledgerline.operators.enrich import customer_plan_status
from ledgerline.operators.spreading import partitions_for
from ledgerline.schemas import ALIGNED_COLUMNS, FEEDS, Feed


def _feed_profile(rows: DataFrame, feed: Feed, known_users: DataFrame) -> DataFrame:
    """One profile row for a feed.

    The feed is shuffled once, by record id. Every later grouping (by whole
    row, then by record) contains the record id, so Spark reuses that
    partitioning instead of shuffling the feed again. The partitions are so
    many that a task's share of a large feed fits in memory. Unknown-user rows are
    counted per user id (combined map-side) before the join with customer ids.
    """
    cols = rows.columns
    keyed = rows.repartition(partitions_for(rows), feed.record_id)
    by_value = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("_copies")).otherwise(0))

    value_null = copies_where(F.col(feed.value_col).isNull()) if feed.value_col else F.lit(None)
    per_record = by_value.groupBy(feed.record_id).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        copies_where(F.col("user_id").isNull()).alias("_null_user"),
        copies_where(F.col(feed.date_col).isNull()).alias("_null_date"),
        value_null.cast("bigint").alias("_null_value"),
    )
    counts = ["rows", "distinct_records", "exact_repeat_rows", "null_user_id", "null_date"]
    profile = per_record.agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("_rows") - F.sum("_versions")).alias("exact_repeat_rows"),
        F.sum("_null_user").alias("null_user_id"),
        F.sum("_null_date").alias("null_date"),
        F.sum("_null_value").alias("null_value"),
    )
    per_user = (
        rows.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    unknown = per_user.join(known_users, "user_id", "left_anti").agg(
        F.sum("_rows").alias("unknown_user_rows")
    )
    # Both sides are single rows; stacking them and summing each column
    # combines them without a join.
    stacked = profile.select(
        *[F.col(c).cast("bigint") for c in counts],
        F.col("null_value").cast("bigint"),
        F.lit(None).cast("bigint").alias("unknown_user_rows"),
    ).unionByName(
        unknown.select(
            *[F.lit(None).cast("bigint").alias(c) for c in counts],
            F.lit(None).cast("bigint").alias("null_value"),
            F.col("unknown_user_rows").cast("bigint"),
        )
    )
    null_value = F.coalesce(F.sum("null_value"), F.lit(0)) if feed.value_col else F.lit(None)
    return stacked.agg(
        F.lit(feed.name).alias("feed"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        null_value.cast("bigint").alias("null_value"),
        F.coalesce(F.sum("unknown_user_rows"), F.lit(0)).cast("bigint").alias("unknown_user_rows"),
    )


def raw_feed_quality(
    calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame
) -> DataFrame:
    """Volume, repeats, versions, missing keys and unknown users per feed."""
    known = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    parts = [
        _feed_profile(df, FEEDS[name], known)
        for name, df in (("calls", calls), ("messages", messages), ("internet", internet))
    ]
    return reduce(DataFrame.unionByName, parts)


def late_usage_by_month(calls: DataFrame, messages: DataFrame, internet: DataFrame) -> DataFrame:
    """Per feed and usage month: rows, rows that arrived at or after the first
    instant (UTC) of the following month, and their share."""
    parts = []
    for name, df in (("calls", calls), ("messages", messages), ("internet", internet)):
        feed = FEEDS[name]
        month = month_start(feed.date_col)
        parts.append(
            df.filter(F.col(feed.date_col).isNotNull()).select(
                F.lit(name).alias("feed"),
                month.alias("month_year"),
                (F.col("loaded_at") >= next_month_start_utc(month)).alias("_late"),
            )
        )
    counted = reduce(DataFrame.unionByName, parts).groupBy("feed", "month_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
    )
    return counted.withColumn("late_share", (F.col("late_rows") / F.col("rows")).cast("double"))


def feed_arrival_gaps(calls: DataFrame, messages: DataFrame, internet: DataFrame) -> DataFrame:
    """Runs of days (UTC) between a feed's first and last arrival on which it
    delivered nothing. Days are made distinct first, so the window runs over a
    calendar and not over the feed."""
    arrivals = [
        df.select(F.lit(name).alias("feed"), utc_date("loaded_at").alias("_day"))
        for name, df in (("calls", calls), ("messages", messages), ("internet", internet))
    ]
    days = reduce(DataFrame.unionByName, arrivals).filter(F.col("_day").isNotNull()).distinct()
    following = F.lead("_day").over(Window.partitionBy("feed").orderBy("_day"))
    return (
        days.withColumn("_next", following)
        .select(
            "feed",
            F.date_add("_day", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.date_diff("_next", "_day") - 1).alias("days"),
        )
        .filter(F.col("days") > 0)
    )


def usage_after_churn(
    calls: DataFrame, messages: DataFrame, internet: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Subscribers with usage dated after their current churn date.

    Each feed is first counted per (user, day), which absorbs heavy users
    map-side; only then is it joined with the churned customers.
    """
    churned = dim_users.filter(F.col("churn_date").isNotNull()).select("user_id", "churn_date")
    daily = []
    for name, df in (("calls", calls), ("messages", messages), ("internet", internet)):
        feed = FEEDS[name]
        daily.append(
            df.filter(F.col("user_id").isNotNull() & F.col(feed.date_col).isNotNull())
            .groupBy("user_id", F.col(feed.date_col).alias("usage_date"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("feed", F.lit(name))
        )
    per_day = reduce(DataFrame.unionByName, daily)
    after = per_day.join(churned, "user_id").filter(F.col("usage_date") > F.col("churn_date"))
    counts = {
        name: F.coalesce(F.sum(F.when(F.col("feed") == name, F.col("_rows"))), F.lit(0)).cast("bigint")
        for name in ("calls", "messages", "internet")
    }
    return after.groupBy("user_id", "churn_date").agg(
        counts["calls"].alias("calls_after"),
        counts["messages"].alias("messages_after"),
        counts["internet"].alias("sessions_after"),
        F.max("usage_date").alias("last_usage_date"),
    )


def unbilled_usage(aligned: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Aligned user-months the monthly model drops, with the reason:
    ``unknown_user`` (NULL or absent user id) or ``no_matching_plan`` (no
    customer row of the user names a known plan exactly)."""
    status = customer_plan_status(users, plans)
    joined = aligned.join(status, "user_id", "left")
    reason = (
        F.when(F.col("has_known_plan").isNull(), F.lit("unknown_user"))
        .when(~F.col("has_known_plan"), F.lit("no_matching_plan"))
    )
    return joined.select(*ALIGNED_COLUMNS, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def bills_per_month(users: DataFrame, plans: DataFrame) -> DataFrame:
    """How many bills a month of usage gives each user: one for every customer
    row and tariff whose plan names are equal."""
    return (
        users.select("user_id", F.col("plan").alias("plan_name"))
        .join(plans.select("plan_name"), "plan_name")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("bills"))
    )


def usage_reconciliation(aligned: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month: usage staged from the feeds, billed in the fact and left
    unbilled. Usage counts once for each bill it appears in, so all three
    follow from one pass over the aligned usage."""
    counted = aligned.join(bills_per_month(users, plans), "user_id", "left").withColumn(
        "bills", F.coalesce("bills", F.lit(0))
    )
    sums = []
    for measure, column, kind in (
        ("calls", "total_calls", "bigint"),
        ("minutes", "total_call_minutes", "decimal(22,2)"),
        ("messages", "total_messages", "bigint"),
        ("mb", "total_mb_used", "decimal(24,2)"),
    ):
        usage = F.col(column)
        parts = {"staged": usage, "billed": usage * F.col("bills"), "unbilled": F.when(F.col("bills") == 0, usage)}
        for prefix, part in parts.items():
            sums.append(F.coalesce(F.sum(part), F.lit(0)).cast(kind).alias(f"{prefix}_{measure}"))
    return counted.groupBy("month_year").agg(*sums)


def feed_combination_counts(aligned_with_origin: DataFrame) -> DataFrame:
    """Aligned user-months counted by which feeds they came from."""
    return aligned_with_origin.groupBy("has_calls", "has_messages", "has_internet").agg(
        F.count(F.lit(1)).alias("user_months")
    )


def _profile_sql(feed: str, record_id: str, date_col: str, value_col: str | None) -> str:
    null_value = f"count(*) FILTER (WHERE {value_col} IS NULL)" if value_col else "NULL"
    return f"""SELECT '{feed}' AS feed, count(*) AS rows,
       count(DISTINCT {record_id}) AS distinct_records,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}) d) AS exact_repeat_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE {date_col} IS NULL) AS null_date,
       CAST({null_value} AS BIGINT) AS null_value,
       count(*) FILTER (WHERE user_id IS NOT NULL
                        AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
         AS unknown_user_rows
FROM {feed}"""


# DuckDB statements of the monitoring jobs.
RAW_FEED_QUALITY_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("calls", "call_id", "call_date", "duration"),
        _profile_sql("messages", "message_id", "message_date", None),
        _profile_sql("internet", "session_id", "session_date", "mb_used"),
    ]
)


FEED_ARRIVAL_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT feed, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT 'calls' AS feed, loaded_at FROM calls
        UNION ALL SELECT 'messages', loaded_at FROM messages
        UNION ALL SELECT 'internet', loaded_at FROM internet) f
)
SELECT feed, CAST(day + 1 AS DATE) AS gap_start, CAST(following - 1 AS DATE) AS gap_end,
       CAST(following - day - 1 AS INTEGER) AS days
FROM (SELECT feed, day, lead(day) OVER (PARTITION BY feed ORDER BY day) AS following FROM days) g
WHERE following - day > 1"""


def _late_sql(feed: str, date_col: str) -> str:
    return f"""SELECT '{feed}' AS feed, m AS month_year, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= (CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'))
         AS late_rows
FROM (SELECT CAST(date_trunc('month', {date_col}) AS DATE) AS m, loaded_at FROM {feed}
      WHERE {date_col} IS NOT NULL) x GROUP BY m"""


LATE_USAGE_BY_MONTH_SQL = (
    "SELECT *, CAST(late_rows AS DOUBLE) / rows AS late_share FROM ("
    + "\nUNION ALL\n".join(
        [
            _late_sql("calls", "call_date"),
            _late_sql("messages", "message_date"),
            _late_sql("internet", "session_date"),
        ]
    )
    + ") t"
)

USAGE_AFTER_CHURN_SQL = """
WITH d AS (
  SELECT DISTINCT u.user_id, u.churn_date FROM users u
  JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
    ON u.user_id = v.user_id AND u.updated_at = v.updated_at
  WHERE u.churn_date IS NOT NULL
), usage AS (
  SELECT 'calls' AS feed, user_id, call_date AS day FROM calls
  UNION ALL SELECT 'messages', user_id, message_date FROM messages
  UNION ALL SELECT 'internet', user_id, session_date FROM internet
)
SELECT d.user_id, d.churn_date,
       count(*) FILTER (WHERE feed = 'calls') AS calls_after,
       count(*) FILTER (WHERE feed = 'messages') AS messages_after,
       count(*) FILTER (WHERE feed = 'internet') AS sessions_after,
       max(day) AS last_usage_date
FROM d JOIN usage x ON x.user_id = d.user_id AND x.day > d.churn_date
GROUP BY d.user_id, d.churn_date"""


def _aligned_sql(select: str, extra_ctes: str = "") -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(select, extra_ctes)


UNBILLED_SQL_CTE = """
unbilled AS (
  SELECT a.user_id, a.month_year, a.total_calls, a.total_call_minutes, a.total_messages,
         a.total_mb_used,
         CASE WHEN a.user_id IS NULL OR a.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
              THEN 'unknown_user' ELSE 'no_matching_plan' END AS reason
  FROM aligned a
  WHERE a.user_id IS NULL
     OR a.user_id NOT IN (SELECT u.user_id FROM users u JOIN plans p ON u.plan = p.plan_name)
)"""

UNBILLED_USAGE_SQL = _aligned_sql("SELECT * FROM unbilled", UNBILLED_SQL_CTE)


def _measures_sql(source: str, prefix: str) -> str:
    return f"""SELECT month_year,
       CAST(COALESCE(sum(total_calls), 0) AS BIGINT) AS {prefix}_calls,
       CAST(COALESCE(sum(total_call_minutes), 0) AS DECIMAL(22,2)) AS {prefix}_minutes,
       CAST(COALESCE(sum(total_messages), 0) AS BIGINT) AS {prefix}_messages,
       CAST(COALESCE(sum(total_mb_used), 0) AS DECIMAL(24,2)) AS {prefix}_mb
FROM {source} GROUP BY month_year"""


USAGE_RECONCILIATION_SQL = _aligned_sql(
    f"""SELECT s.month_year, staged_calls, COALESCE(billed_calls, 0) AS billed_calls,
       COALESCE(unbilled_calls, 0) AS unbilled_calls,
       staged_minutes, COALESCE(billed_minutes, 0) AS billed_minutes,
       COALESCE(unbilled_minutes, 0) AS unbilled_minutes,
       staged_messages, COALESCE(billed_messages, 0) AS billed_messages,
       COALESCE(unbilled_messages, 0) AS unbilled_messages,
       staged_mb, COALESCE(billed_mb, 0) AS billed_mb, COALESCE(unbilled_mb, 0) AS unbilled_mb
FROM ({_measures_sql('aligned', 'staged')}) s
LEFT JOIN ({_measures_sql('fact', 'billed')}) b ON s.month_year IS NOT DISTINCT FROM b.month_year
LEFT JOIN ({_measures_sql('unbilled', 'unbilled')}) u ON s.month_year IS NOT DISTINCT FROM u.month_year""",
    UNBILLED_SQL_CTE,
)
