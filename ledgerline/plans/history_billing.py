"""Bills on the plan that a subscriber had at the time, and what follows from
them: bill runs at month ends, corrections, suspect bills and plan changes.

Usage is rolled up per user and month before it meets a customer's versions,
and every window here runs over the months of one subscriber, so a fleet line
with much usage is no larger than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import from_cents, month_start, next_month_start_utc, to_cents, utc_date
from ledgerline.plans.dimensions import dim_plans, user_plan_history
from ledgerline.plans.fact import rate_revenue
from ledgerline.schemas import CALLS, INTERNET, KEYS, MESSAGES

# A bill this many times a subscriber's usual one is held back for review.
SUSPECT_FACTOR = 5


def with_plan_of_month(usage: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """User-months with the tariff of the plan valid at the month's first
    instant (UTC). Months before a user's first version take that version's
    plan. User-months without a known user or plan are left out."""
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    versions = user_plan_history(users).select(
        "user_id",
        F.col("plan").alias("plan_name"),
        "valid_from",
        "valid_to",
        (F.row_number().over(by_user) == 1).alias("is_first"),
    )
    first_instant = next_month_start_utc(F.add_months("month_year", -1))
    return (
        usage.filter(F.col("month_year").isNotNull())
        .join(versions, "user_id")
        .filter(F.col("is_first") | (F.col("valid_from") <= first_instant))
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") > first_instant))
        .join(dim_plans(plans), "plan_name")
    )


def rate_usage_by_plan_history(
    aligned: DataFrame, users: DataFrame, plans: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One bill per user-month, on the plan of ``with_plan_of_month``. Columns
    of ``aligned`` named in ``keep`` are passed through."""
    return rate_revenue(with_plan_of_month(aligned, users, plans), keep)


def usage_on_plan_of_day(calls: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Calls and minutes per plan and month, each call under the plan its
    subscriber had at the first instant (UTC) of that day.

    Days before a user's first version take that version's plan. Calls without a
    known user, day or plan are counted under a NULL plan. Calls are added up per
    user and day before they meet the versions, so a fleet line is a row a day.
    """
    days = calls.groupBy("user_id", "call_date").agg(
        F.count("*").alias("calls"), F.sum(F.coalesce(to_cents("duration", 12), F.lit(0))).alias("cents")
    )
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    versions = user_plan_history(users).select(
        F.col("user_id").alias("owner"), "plan", "valid_from", "valid_to", (F.row_number().over(by_user) == 1).alias("is_first")
    )
    day = F.make_timestamp(F.year("call_date"), F.month("call_date"), F.dayofmonth("call_date"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    valid = (
        (F.col("user_id") == F.col("owner"))
        & (F.col("is_first") | (F.col("valid_from") <= F.col("day")))
        & F.col("day").isNotNull()
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("day")))
    )
    known = dim_plans(plans).select("plan_name")
    return (
        days.withColumn("day", day)
        .join(versions, valid, "left")
        .groupBy("plan", month_start("call_date").alias("month_year"))
        .agg(F.sum("calls").alias("calls"), F.sum("cents").alias("cents"))
        .join(known, F.col("plan") == F.col("plan_name"), "left")
        .groupBy("plan_name", "month_year")
        .agg(F.sum("calls").alias("calls"), from_cents(F.sum("cents"), 22).alias("minutes"))
    )


USAGE_ON_PLAN_OF_DAY_SQL = """
WITH versions AS (
  SELECT user_id, plan, updated_at AS valid_from, row_number() OVER w = 1 AS is_first, lead(updated_at) OVER w AS valid_to
  FROM (SELECT DISTINCT user_id, plan, updated_at FROM users) WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
)
SELECT p.plan_name, CAST(date_trunc('month', call_date) AS DATE) AS month_year, count(*) AS calls,
       CAST(sum(coalesce(CAST(duration AS DECIMAL(12,2)), 0)) AS DECIMAL(22,2)) AS minutes
FROM calls c
LEFT JOIN versions v ON c.user_id = v.user_id AND call_date IS NOT NULL
  AND (is_first OR valid_from <= CAST(call_date AS TIMESTAMPTZ)) AND (valid_to IS NULL OR valid_to > CAST(call_date AS TIMESTAMPTZ))
LEFT JOIN plans p ON v.plan = p.plan_name
GROUP BY ALL"""


def plan_change_revenue_effect(changes: DataFrame, bills: DataFrame) -> DataFrame:
    """Each plan change with the number and mean of its subscriber's bills in
    the months before and after the month (UTC) of the change."""
    month = F.trunc(utc_date("changed_at"), "month")
    before = F.when(F.col("month_year") < month, F.col("total_revenue"))
    after = F.when(F.col("month_year") > month, F.col("total_revenue"))
    return (
        changes.join(bills.select("user_id", "month_year", "total_revenue"), "user_id", "left")
        .groupBy(*changes.columns)
        .agg(
            F.count(before).alias("months_before"),
            F.avg(before).cast("decimal(16,6)").alias("avg_bill_before"),
            F.count(after).alias("months_after"),
            F.avg(after).cast("decimal(16,6)").alias("avg_bill_after"),
        )
        .withColumn("bill_change", (F.col("avg_bill_after") - F.col("avg_bill_before")).cast("decimal(17,6)"))
    )


def suspect_bills(bills: DataFrame, factor: int = SUSPECT_FACTOR) -> DataFrame:
    """Bills more than ``factor`` times the median of the same user's earlier
    bills. A first bill is never suspect; any bill above 0 is, where the
    earlier ones have a median of 0."""
    earlier = Window.partitionBy("user_id").orderBy("month_year").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.percentile("total_revenue", F.lit(0.5)).over(earlier).cast("decimal(13,3)")
    return (
        bills.select(*KEYS, "total_revenue", usual.alias("usual_revenue"))
        .filter(F.col("total_revenue") > F.col("usual_revenue") * factor)
    )


def bill_corrections(billed: DataFrame, correct: DataFrame) -> DataFrame:
    """User-months whose bills add up to another amount than they should.

    ``billed`` holds the bills sent, any number for a user-month, and
    ``correct`` at most one. A negative correction is a refund.
    """
    sent = (
        billed.filter(F.col("month_year").isNotNull())
        .groupBy(*KEYS)
        .agg(F.sum("total_revenue").cast("decimal(22,2)").alias("billed_revenue"))
    )
    due = correct.select(*KEYS, F.col("total_revenue").alias("correct_revenue"))
    zero = F.lit(0)
    return (
        sent.join(due, KEYS, "full")
        .select(
            *KEYS,
            F.coalesce("billed_revenue", zero).cast("decimal(22,2)").alias("billed_revenue"),
            F.coalesce("correct_revenue", zero).cast("decimal(12,2)").alias("correct_revenue"),
        )
        .withColumn("correction", (F.col("correct_revenue") - F.col("billed_revenue")).cast("decimal(22,2)"))
        .filter(F.col("correction") != 0)
    )


def usage_known_at_runs(calls: DataFrame, messages: DataFrame, internet: DataFrame) -> DataFrame:
    """Each user-month's usage as known at every bill run that brought more.

    A run takes place when a month ends (UTC), here named by that month. A
    usage row is first billed by the run of its arrival month or of its usage
    month, whichever is later. Usage is summed per run first and then added up
    over the runs, so all runs follow from one pass over the feeds.
    """
    measures = {
        CALLS: {"_calls": F.lit(1), "_minutes": to_cents("duration", 12)},
        MESSAGES: {"_messages": F.lit(1)},
        INTERNET: {"_mb": to_cents("mb_used", 14)},
    }
    names = ["_calls", "_minutes", "_messages", "_mb"]
    parts = []
    for (feed, values), rows in zip(measures.items(), (calls, messages, internet)):
        month = month_start(feed.date_col)
        parts.append(
            rows.filter(F.col("user_id").isNotNull() & F.col(feed.date_col).isNotNull()).select(
                "user_id",
                month.alias("month_year"),
                F.greatest(month, month_start(utc_date("loaded_at"))).alias("run_month"),
                *[values.get(name, F.lit(None)).cast("bigint").alias(name) for name in names],
            )
        )
    per_run = reduce(DataFrame.unionByName, parts).groupBy(*KEYS, "run_month")
    so_far = Window.partitionBy(*KEYS).orderBy("run_month").rowsBetween(Window.unboundedPreceding, 0)
    known = {name: F.sum(name).over(so_far) for name in names}
    return per_run.agg(*[F.sum(name).alias(name) for name in names]).select(
        *KEYS,
        "run_month",
        known["_calls"].alias("total_calls"),
        from_cents(known["_minutes"], 12, "total_call_minutes").alias("total_call_minutes"),
        known["_messages"].alias("total_messages"),
        from_cents(known["_mb"], 14, "total_mb_used").alias("total_mb_used"),
    )


def monthly_bill_runs(
    calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame, plans: DataFrame
) -> DataFrame:
    """What each bill run charges: the whole bill of the month just ended, and
    for earlier months what late usage adds to the bills already sent. A
    user-month's amounts add up to its bill over all usage."""
    known = usage_known_at_runs(calls, messages, internet)
    bills = rate_usage_by_plan_history(known, users, plans, keep=("run_month",))
    last_bill = F.lag("total_revenue", 1).over(Window.partitionBy(*KEYS).orderBy("run_month"))
    amount = F.col("total_revenue") - F.coalesce(last_bill, F.lit(0))
    kind = F.when(F.col("run_month") == F.col("month_year"), "regular").otherwise("supplement")
    return bills.select(
        "run_month", *KEYS, kind.alias("bill_kind"), amount.cast("decimal(12,2)").alias("amount")
    ).filter(F.col("amount") != 0)


def revenue_change_reasons(bills: DataFrame) -> DataFrame:
    """Each month's change in revenue against the calendar month before, by reason.

    ``bills`` has one row per user and month. Users are billed for the first time or
    again ('started'), no longer ('stopped'), on another plan ('changed_plan') or for
    other use ('usage'). A month's rows add up to its whole change, also in the month
    after the last bill. Each bill counts once for its month and once, taken away,
    for the next, so the months meet in one aggregation instead of a join.
    """
    bill = F.struct("plan_name", "total_revenue")
    none = F.lit(None).cast("struct<plan_name:string,total_revenue:decimal(12,2)>")
    now = bills.select("user_id", "month_year", bill.alias("now"), none.alias("before"))
    later = bills.select("user_id", F.add_months("month_year", 1).alias("month_year"), none.alias("now"), bill.alias("before"))
    reason = (
        F.when(F.col("before").isNull(), "started")
        .when(F.col("now").isNull(), "stopped")
        .when(F.col("now.plan_name") != F.col("before.plan_name"), "changed_plan")
        .otherwise("usage")
    )
    change = F.coalesce("now.total_revenue", F.lit(0)) - F.coalesce("before.total_revenue", F.lit(0))
    return (
        now.union(later)
        .groupBy(*KEYS)
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("month_year", reason.alias("reason"))
        .agg(F.count("*").alias("subscribers"), F.sum(change).cast("decimal(22,2)").alias("revenue_change"))
    )


def _bills_sql(select: str, extra_ctes: str = "") -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(select, HISTORY_BILLS_SQL_CTE + extra_ctes)


# DuckDB statements of the bills on the plan of the time, over ``aligned``.
HISTORY_BILLS_SQL_CTE = """
versions AS (
  SELECT user_id, plan, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
         row_number() OVER (PARTITION BY user_id ORDER BY updated_at) = 1 AS is_first
  FROM (SELECT DISTINCT * FROM users) v
),
history_bills AS (
  SELECT a.user_id, a.month_year, p.plan_name,
         CAST(p.monthly_fee
              + ROUND(GREATEST(COALESCE(a.total_call_minutes, 0) - p.minutes_included, 0) * p.price_per_minute, 2)
              + ROUND(GREATEST(COALESCE(a.total_messages, 0) - p.messages_included, 0) * p.price_per_message, 2)
              + ROUND(GREATEST(COALESCE(a.total_mb_used, 0) - p.mb_included, 0) * p.price_per_mb, 2)
              AS DECIMAL(12,2)) AS total_revenue
  FROM aligned a
  JOIN versions v ON a.user_id = v.user_id
  JOIN (SELECT DISTINCT * FROM plans) p ON v.plan = p.plan_name
  WHERE (v.is_first OR v.valid_from <= CAST(a.month_year AS TIMESTAMP) AT TIME ZONE 'UTC')
    AND (v.valid_to IS NULL OR v.valid_to > CAST(a.month_year AS TIMESTAMP) AT TIME ZONE 'UTC')
    AND a.month_year IS NOT NULL
)"""

SUSPECT_BILLS_SQL = _bills_sql(
    """SELECT b.user_id, b.month_year, b.total_revenue, CAST(median(e.total_revenue) AS DECIMAL(13,3)) AS usual_revenue
FROM history_bills b JOIN history_bills e ON b.user_id = e.user_id AND e.month_year < b.month_year
GROUP BY b.user_id, b.month_year, b.total_revenue
HAVING b.total_revenue > 5 * CAST(median(e.total_revenue) AS DECIMAL(13,3))"""
)

# Every user-month's bill over all usage, to which the runs' amounts add up.
TOTAL_BILLS_SQL = _bills_sql("SELECT user_id, month_year, total_revenue FROM history_bills WHERE total_revenue <> 0")

REVENUE_CHANGE_REASONS_SQL = _bills_sql(
    """SELECT month_year, reason, count(*) AS subscribers, CAST(sum(change) AS DECIMAL(22,2)) AS revenue_change
FROM (SELECT coalesce(n.month_year, CAST(b.month_year + INTERVAL 1 MONTH AS DATE)) AS month_year,
             CASE WHEN b.user_id IS NULL THEN 'started' WHEN n.user_id IS NULL THEN 'stopped'
                  WHEN n.plan_name <> b.plan_name THEN 'changed_plan' ELSE 'usage' END AS reason,
             coalesce(n.total_revenue, 0) - coalesce(b.total_revenue, 0) AS change
      FROM history_bills n FULL JOIN history_bills b
        ON n.user_id = b.user_id AND n.month_year = CAST(b.month_year + INTERVAL 1 MONTH AS DATE)) x
GROUP BY 1, 2"""
)
