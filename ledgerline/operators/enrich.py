"""Enriching aligned usage with the subscriber's plan and that plan's tariff.

The warehouse model left-joins the customer export on the user and then
inner-joins the tariffs on ``plan = plan_name``. The inner join cancels the
left one, so usage of unknown users, NULL plans and unknown plan names is
dropped; plan names must match exactly (no trimming or case folding). A user
with several customer rows (repeats, versions) pairs with each of them.

The tariff table is tiny and does not grow, which Spark measures and then
broadcasts it. Customers are joined to their tariff first (a map-side broadcast
join), which drops customers without a valid plan before the one shuffle on
``user_id`` that pairs them with usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import ALIGNED_COLUMNS, PLAN_COLUMNS


def subscriber_tariffs(users: DataFrame, plans: DataFrame) -> DataFrame:
    """``user_id`` with each of its customer rows' plan and tariff, for rows
    whose plan names a known tariff exactly."""
    tariffs = plans.select(*PLAN_COLUMNS)
    customers = users.select("user_id", "plan")
    return customers.join(tariffs, customers["plan"] == tariffs["plan_name"], "inner").select(
        "user_id", *PLAN_COLUMNS
    )


def join_users(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Left join of usage to every customer row of its user; unknown users
    survive this step with a NULL plan."""
    return usage.join(users.select("user_id", "plan"), "user_id", "left")


def join_plans(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Inner join of ``plan`` to the tariff's ``plan_name``; rows with no
    known plan are dropped."""
    tariffs = plans.select(*PLAN_COLUMNS)
    return usage.join(tariffs, usage["plan"] == tariffs["plan_name"], "inner").drop("plan")


def project_usage(joined: DataFrame) -> DataFrame:
    """The model's columns with one copy of each key: aligned usage, the plan
    name and its seven tariff columns."""
    return joined.select(*ALIGNED_COLUMNS, *PLAN_COLUMNS)


def monthly_usage(aligned: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Each aligned user-month paired with its subscriber's plan and tariff.

    Equivalent to ``join_plans(join_users(aligned, users), plans)``, planned
    as one broadcast join (customers to tariffs) and one shuffle join.
    """
    return project_usage(aligned.join(subscriber_tariffs(users, plans), "user_id", "inner"))


def customer_plan_status(users: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per known user id: whether any of its customer rows names a
    known plan exactly."""
    names = plans.select("plan_name").distinct()
    flagged = users.select("user_id", "plan").join(
        names, users["plan"] == names["plan_name"], "left"
    )
    return flagged.groupBy("user_id").agg(
        F.max(F.col("plan_name").isNotNull()).alias("has_known_plan")
    )


# The monthly model in DuckDB, over ``aligned`` (see ALIGNED_SQL_CTE).
USAGE_SQL_CTE = """
usage AS (
  SELECT a.user_id, a.month_year, a.total_calls, a.total_call_minutes,
         a.total_messages, a.total_mb_used,
         p.plan_name, p.monthly_fee, p.minutes_included, p.messages_included,
         p.mb_included, p.price_per_minute, p.price_per_message, p.price_per_mb
  FROM aligned a
  LEFT JOIN users u ON a.user_id = u.user_id
  JOIN plans p ON u.plan = p.plan_name
)"""
