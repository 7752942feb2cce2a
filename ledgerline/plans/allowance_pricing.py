"""What a plan would earn from extra minutes under any minute allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.billing import charge
from ledgerline.functions.columns import from_cents, strict_cast, to_cents
from ledgerline.plans.dimensions import dim_plans
from ledgerline.plans.history_billing import with_plan_of_month

_BLOCK_CENTS = 100_000


def overage_revenue_curve(staged_calls: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan and minute allowance: the user-months above it, their extra
    minutes, and what those cost at the plan's price per minute.

    Allowances are 0 and every total that a user-month of the plan reached;
    between two of them the extra minutes change linearly, so the rows answer
    every allowance. A plan without usage has one row of zeros.

    User-months are first counted by plan and total. The running sums are taken
    within blocks of 1,000 minutes, then over the blocks. Totals are whole
    hundredths, so a block has at most 100,000 rows however many users there are.
    """
    tariffs = dim_plans(plans).select("plan_name", "price_per_minute")
    totals = with_plan_of_month(staged_calls, users, plans).select(
        "plan_name",
        F.greatest(F.coalesce(to_cents("total_call_minutes", 12), F.lit(0)), F.lit(0)).alias("cents"),
        F.lit(1).alias("user_months"),
    )
    points = (
        totals.unionByName(tariffs.select("plan_name", F.lit(0).cast("long").alias("cents"), F.lit(0).alias("user_months")))
        .groupBy("plan_name", "cents")
        .agg(F.sum("user_months").alias("user_months"))
        .withColumn("used", F.col("user_months") * F.col("cents"))
        .withColumn("block", F.floor(F.col("cents") / _BLOCK_CENTS))
    )
    sums = ["user_months", "used"]
    blocks = points.groupBy("plan_name", "block").agg(*[F.sum(c).alias(c) for c in sums])

    def above(group: list[str], order: str, name: str):
        rows = Window.partitionBy(*group).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(rows), F.lit(0))

    later_blocks = blocks.select("plan_name", "block", *[above(["plan_name"], "block", c).alias(f"later_{c}") for c in sums])
    curve = (
        points.select("plan_name", "block", "cents", *[above(["plan_name", "block"], "cents", c).alias(c) for c in sums])
        .join(later_blocks, ["plan_name", "block"])
        .join(tariffs, "plan_name")
        .withColumn("user_months_over", F.col("user_months") + F.col("later_user_months"))
        .withColumn("over", F.col("used") + F.col("later_used") - F.col("user_months_over") * F.col("cents"))
        .withColumn("overage_minutes", from_cents("over", 22, "overage_minutes"))
    )
    return curve.select(
        "plan_name",
        from_cents("cents", 12).alias("allowance"),
        "user_months_over",
        "overage_minutes",
        strict_cast(charge("overage_minutes", "price_per_minute"), "decimal(22,2)", "overage_revenue").alias("overage_revenue"),
    )


# Every user-month repriced at every allowance.
OVERAGE_REVENUE_CURVE_SQL = """
WITH versions AS (
  SELECT user_id, plan, updated_at AS valid_from, row_number() OVER w = 1 AS is_first, lead(updated_at) OVER w AS valid_to
  FROM (SELECT DISTINCT user_id, plan, updated_at FROM users) v WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
),
months AS (
  SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS month_year,
         coalesce(sum(CAST(duration AS DECIMAL(12,2))), 0) AS m
  FROM calls WHERE call_date IS NOT NULL GROUP BY 1, 2
),
used AS (
  SELECT p.plan_name, m FROM months u JOIN versions v ON u.user_id = v.user_id
    AND (is_first OR valid_from <= CAST(month_year AS TIMESTAMPTZ))
    AND (valid_to IS NULL OR valid_to > CAST(month_year AS TIMESTAMPTZ))
  JOIN (SELECT DISTINCT plan_name FROM plans) p ON v.plan = p.plan_name
),
allowances AS (SELECT plan_name, 0 AS a FROM plans UNION SELECT plan_name, m FROM used WHERE m > 0)
SELECT x.plan_name, CAST(a AS DECIMAL(12,2)) AS allowance, count(m) AS user_months_over,
       CAST(coalesce(sum(m - a), 0) AS DECIMAL(22,2)) AS overage_minutes,
       CAST(round(coalesce(sum(m - a), 0) * any_value(price_per_minute), 2) AS DECIMAL(22,2)) AS overage_revenue
FROM allowances x JOIN (SELECT DISTINCT * FROM plans) p ON x.plan_name = p.plan_name
LEFT JOIN used u ON u.plan_name = x.plan_name AND m > a
GROUP BY x.plan_name, a"""
