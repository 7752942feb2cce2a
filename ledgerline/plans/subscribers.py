"""Reports on subscribers: how long they stay, which of them use the service
alike, and what goes unbilled because a plan name is typed differently."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, months_between_firsts
from ledgerline.plans.dimensions import dim_plans
from ledgerline.plans.fact import rate_revenue
from ledgerline.schemas import PLAN_COLUMNS

LAST_OBSERVED_DAY = dt.date(2025, 4, 30)


def cohort_retention(aligned: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per sign-up month and number of months since: how many of the cohort's
    subscribers used the service in that month. Idle subscribers and closed
    lines stay in the cohort's size."""
    cohorts = dim_users.select("user_id", month_start("reg_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    since = months_between_firsts("month_year", "cohort_month")
    active = (
        aligned.select("user_id", "month_year")
        .join(cohorts, "user_id")
        .withColumn("months_since", since)
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention"),
    )


def line_survival_by_plan(
    dim_users: DataFrame, plans: DataFrame, last_day: dt.date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Share of lines still open after each number of whole months, per plan.

    A line still open on ``last_day`` counts as at risk only for the months it
    has been seen (Kaplan-Meier), so young lines do not pass for loyal ones.
    Lines that start later are left out. Lines on an unknown plan form a group
    with a NULL name. Lines are counted by plan and month before any window, so
    a window holds one row per month of a plan, however many lines there are.
    """
    observed = F.lit(last_day)
    closed = F.coalesce(F.col("churn_date") <= observed, F.lit(False))
    end = F.when(closed, F.col("churn_date")).otherwise(observed)
    calendar_months = months_between_firsts(end, "reg_date")
    is_whole = F.add_months("reg_date", calendar_months) <= end
    months = F.greatest(F.when(is_whole, calendar_months).otherwise(calendar_months - 1), F.lit(0))
    known = dim_plans(plans).select("plan_name")
    counts = (
        dim_users.filter(F.col("reg_date") <= observed)
        .groupBy("plan", months.alias("after_months"))
        .agg(F.count("*").alias("lines"), F.count_if(closed).alias("closed"))
        .join(known, F.col("plan") == F.col("plan_name"), "left")
        .select("plan_name", "after_months", "lines", "closed")
    )
    every_month = (
        counts.groupBy("plan_name")
        .agg(F.max("after_months").alias("last"))
        .select("plan_name", F.explode(F.sequence(F.lit(0), "last")).alias("after_months"), F.lit(0).alias("lines"), F.lit(0).alias("closed"))
    )
    by_month = (
        counts.unionByName(every_month)
        .groupBy("plan_name", "after_months")
        .agg(F.sum("lines").alias("lines"), F.sum("closed").alias("closed"))
    )
    plan = Window.partitionBy("plan_name")
    later = plan.orderBy(F.desc("after_months"))
    return by_month.withColumn("at_risk", F.sum("lines").over(later)).select(
        "plan_name",
        "after_months",
        "at_risk",
        "closed",
        F.product(1 - F.col("closed") / F.col("at_risk")).over(plan.orderBy("after_months")).alias("survival"),
    )


def plain_plan_name(name: str) -> Column:
    """A plan name without case and without white space at its ends (tabs,
    line breaks and no-break spaces included)."""
    return F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def recoverable_revenue(unbilled: DataFrame, dim_users: DataFrame, plans: DataFrame) -> DataFrame:
    """Bills of the user-months that are unbilled only because the customer's
    plan name differs from a tariff's in case or outer white space. A typed
    name that fits several tariffs fits none."""
    tariffs = (
        dim_plans(plans)
        .groupBy(plain_plan_name("plan_name").alias("_plain"))
        .agg(F.count(F.lit(1)).alias("_tariffs"), F.first(F.struct(*PLAN_COLUMNS)).alias("_tariff"))
        .filter(F.col("_tariffs") == 1)
        .select("_plain", "_tariff.*")
    )
    typed = dim_users.select(
        "user_id", F.col("plan").alias("typed_plan"), plain_plan_name("plan").alias("_plain")
    ).join(tariffs, "_plain")
    missed = unbilled.filter((F.col("reason") == "no_matching_plan") & F.col("month_year").isNotNull())
    bills = rate_revenue(missed.join(typed, "user_id"), keep=("typed_plan",))
    return bills.select("user_id", "month_year", "typed_plan", "plan_name", "total_revenue")


SEGMENTS = 5
USAGE_MEANS = {"avg_minutes": "total_call_minutes", "avg_messages": "total_messages", "avg_mb": "total_mb_used"}


def usage_segments(aligned: DataFrame, segments: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Subscribers with their mean monthly calls, messages and data, grouped
    by k-means into ``segments`` groups (fewer if fewer distinct users exist).

    Means are compared on a log scale, so that a fleet line does not form a
    group of its own, and scaled to equal spread.
    """
    used = aligned.filter(F.col("user_id").isNotNull() & F.col("month_year").isNotNull())
    means = used.groupBy("user_id").agg(
        *[F.avg(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(name) for name, c in USAGE_MEANS.items()]
    )
    logs = {name: F.log1p(F.greatest(F.col(name), F.lit(0.0))) for name in USAGE_MEANS}
    spread = means.agg(
        *[F.avg(log).alias(f"{name}_mean") for name, log in logs.items()],
        *[F.stddev_pop(log).alias(f"{name}_spread") for name, log in logs.items()],
    ).first()
    scaled = [
        (log - F.lit(spread[f"{name}_mean"])) / F.lit(spread[f"{name}_spread"]) if spread[f"{name}_spread"] else F.lit(0.0)
        for name, log in logs.items()
    ]
    points = means.withColumn("_point", F.array(*scaled))
    distinct = points.select("_point").distinct().limit(segments).count()
    if distinct < 2:
        return points.drop("_point").withColumn("segment", F.lit(1))
    points = points.withColumn("_features", array_to_vector("_point"))
    kmeans = KMeans(
        k=distinct, seed=seed, maxIter=300, tol=1e-6, featuresCol="_features", predictionCol="_centre"
    )
    grouped = kmeans.fit(points).transform(points)
    # Numbers run from 1 without gaps, also where a centre has lost its users.
    numbers = grouped.select("_centre").distinct().select(
        "_centre", F.row_number().over(Window.orderBy("_centre")).alias("segment")
    )
    return grouped.join(numbers, "_centre").select("user_id", *USAGE_MEANS, "segment")


def _fact_sql(select: str, extra_ctes: str = "") -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(select, extra_ctes)


# DuckDB statements of the reports with exact results.
_CURRENT_USERS_SQL_CTE = """
current_users AS (
  SELECT DISTINCT u.* FROM users u
  JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
    ON u.user_id = v.user_id AND u.updated_at = v.updated_at
)"""

COHORT_RETENTION_SQL = _fact_sql(
    """SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_users, active_users,
       CAST(active_users AS DOUBLE) / cohort_users AS retention
FROM (SELECT CAST(date_trunc('month', u.reg_date) AS DATE) AS cohort_month,
             date_diff('month', date_trunc('month', u.reg_date), a.month_year) AS months_since,
             count(DISTINCT u.user_id) AS active_users
      FROM current_users u JOIN aligned a ON a.user_id = u.user_id
      WHERE a.month_year IS NOT NULL GROUP BY 1, 2) x
JOIN (SELECT CAST(date_trunc('month', reg_date) AS DATE) AS cohort_month, count(*) AS cohort_users
      FROM current_users GROUP BY 1) y USING (cohort_month)
WHERE months_since >= 0""",
    _CURRENT_USERS_SQL_CTE,
)

RECOVERABLE_REVENUE_SQL = _fact_sql(
    r"""SELECT a.user_id, a.month_year, u.plan AS typed_plan, p.plan_name,
       CAST(p.monthly_fee
            + ROUND(GREATEST(COALESCE(a.total_call_minutes, 0) - p.minutes_included, 0) * p.price_per_minute, 2)
            + ROUND(GREATEST(COALESCE(a.total_messages, 0) - p.messages_included, 0) * p.price_per_message, 2)
            + ROUND(GREATEST(COALESCE(a.total_mb_used, 0) - p.mb_included, 0) * p.price_per_mb, 2)
            AS DECIMAL(12,2)) AS total_revenue
FROM aligned a
JOIN current_users u ON a.user_id = u.user_id
JOIN (SELECT DISTINCT * FROM plans) p
  ON lower(p.plan_name) = lower(regexp_replace(u.plan, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g'))
WHERE a.month_year IS NOT NULL
  AND a.user_id NOT IN (SELECT x.user_id FROM users x JOIN plans q ON x.plan = q.plan_name)""",
    _CURRENT_USERS_SQL_CTE,
)

LINE_SURVIVAL_BY_PLAN_SQL = f"""
WITH {_CURRENT_USERS_SQL_CTE},
lines AS (
  SELECT p.plan_name, coalesce(churn_date <= DATE '{LAST_OBSERVED_DAY}', false) AS is_closed,
         (SELECT coalesce(max(n), 0) FROM range(0, 1200) r(n)
          WHERE reg_date + to_months(CAST(n AS INTEGER)) <= least(churn_date, DATE '{LAST_OBSERVED_DAY}')) AS months
  FROM current_users u LEFT JOIN (SELECT DISTINCT plan_name FROM plans) p ON u.plan = p.plan_name
  WHERE reg_date <= DATE '{LAST_OBSERVED_DAY}'
),
steps AS (
  SELECT l.plan_name, n AS after_months, count(*) FILTER (months >= n) AS at_risk,
         count(*) FILTER (is_closed AND months = n) AS closed
  FROM lines l JOIN (SELECT plan_name, max(months) AS last FROM lines GROUP BY 1) g
    ON l.plan_name IS NOT DISTINCT FROM g.plan_name
  JOIN range(0, 1200) r(n) ON n <= last GROUP BY 1, 2
)
SELECT a.plan_name, CAST(a.after_months AS INTEGER) AS after_months, any_value(a.at_risk) AS at_risk, any_value(a.closed) AS closed,
       product(1 - b.closed / b.at_risk) AS survival
FROM steps a JOIN steps b ON a.plan_name IS NOT DISTINCT FROM b.plan_name AND b.after_months <= a.after_months
GROUP BY 1, 2"""
