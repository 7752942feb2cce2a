"""When a subscriber's usage of a month passed an allowance of the plan.

Usage is counted in the order in which it arrived. Running totals can be split:
the arrivals of one day have a sum and a highest running sum, and those of all
days together tell on which day the allowance was first passed. Only that day's
arrivals are looked at one by one, so a fleet line's month, however long, is never
put in order as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import from_cents, month_start, to_cents, utc_date
from ledgerline.operators.spreading import partitions_for
from ledgerline.plans.dimensions import dim_plans, dim_users
from ledgerline.schemas import FEEDS

# Resource of each feed: its allowance in the tariff, and a row's amount in hundredths.
RESOURCES: dict[str, tuple[str, str, str | None]] = {
    "calls": ("minutes", "minutes_included", "duration"),
    "messages": ("messages", "messages_included", None),
    "internet": ("megabytes", "mb_included", "mb_used"),
}
ARRIVAL_KEYS = ["user_id", "month_year", "resource"]
DAY_KEYS = [*ARRIVAL_KEYS, "day"]
ARRIVALS_DDL = "user_id bigint, resource string, loaded_at timestamp, amount bigint"
ALERTS_DDL = "user_id bigint, resource string, allowance int, used decimal(14,2), exceeded_at timestamp"


def usage_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every usage row of the feeds (batches or streams) as ``user_id``,
    ``month_year``, ``resource``, ``loaded_at`` and ``amount`` in hundredths.
    Rows without a user or a date are left out."""

    def of(name: str) -> DataFrame:
        resource, _, measure = RESOURCES[name]
        amount = F.coalesce(to_cents(measure, 14), F.lit(0)) if measure else F.lit(100)
        date = FEEDS[name].date_col
        return feeds[name].where(F.col("user_id").isNotNull() & F.col(date).isNotNull()).select(
            "user_id", month_start(date).alias("month_year"), F.lit(resource).alias("resource"), "loaded_at",
            amount.cast("bigint").alias("amount"),
        )

    return reduce(DataFrame.unionByName, map(of, feeds))


def by_arrival(arrivals: DataFrame, partitions: int) -> DataFrame:
    """Amounts that arrived at the same time, added up, with the ``day`` of arrival.
    All that arrived on a day for a user's month and resource is in one partition."""
    return (
        arrivals.withColumn("day", utc_date("loaded_at"))
        .repartition(partitions, *DAY_KEYS)
        .groupBy(*DAY_KEYS, "loaded_at")
        .agg(F.sum("amount").alias("amount"))
    )


def user_allowances(users: DataFrame, plans: DataFrame) -> DataFrame:
    """``user_id``, ``resource`` and ``allowance`` of every user on a known plan."""
    allowances = F.inline(F.array(*[
        F.struct(F.lit(resource).alias("resource"), F.col(allowance).alias("allowance"))
        for resource, allowance, _ in RESOURCES.values()
    ]))
    on_plan = dim_users(users).select("user_id", F.col("plan").alias("plan_name")).join(dim_plans(plans), "plan_name")
    return on_plan.select("user_id", allowances)


def allowance_alerts(arrivals: DataFrame, allowances: DataFrame) -> DataFrame:
    """The first time that each total was above its allowance, and the total then.

    The result depends on the rows alone, not on how they are divided or ordered.
    """
    partitions = partitions_for(arrivals)
    running = F.sum("amount").over(Window.partitionBy(*DAY_KEYS).orderBy("loaded_at"))
    moments = by_arrival(arrivals, partitions).withColumn("running", running)
    days = moments.groupBy(*DAY_KEYS).agg(F.sum("amount").alias("total"), F.max("running").alias("highest"))
    earlier = Window.partitionBy(*ARRIVAL_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    passed = (
        days.repartition(partitions, "user_id", "resource")
        .join(allowances, ["user_id", "resource"])
        .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        .where("before + highest > 100L * allowance")
        .groupBy(*ARRIVAL_KEYS, "allowance")
        .agg(F.min(F.struct("day", "before")).alias("first"))
        .select(*ARRIVAL_KEYS, "allowance", "first.day", "first.before")
    )
    return (
        moments.join(passed, DAY_KEYS)
        .where("before + running > 100L * allowance")
        .groupBy(*DAY_KEYS, "allowance")
        .agg(F.min(F.struct("loaded_at", (F.col("before") + F.col("running")).alias("used"))).alias("first"))
        .select(*ARRIVAL_KEYS, "allowance", from_cents("first.used", 14).alias("used"), F.col("first.loaded_at").alias("exceeded_at"))
    )


def _alerts_sql() -> str:
    """DuckDB statement of the same result: one running total over all rows of a user-month."""
    feeds = " UNION ALL ".join(
        f"""SELECT user_id, CAST(date_trunc('month', {FEEDS[name].date_col}) AS DATE) AS month_year, '{resource}' AS resource,
       loaded_at, {f"coalesce(CAST({measure} AS DECIMAL(14,2)), 0)" if measure else "CAST(1 AS DECIMAL(14,2))"} AS amount
FROM {name} WHERE user_id IS NOT NULL AND {FEEDS[name].date_col} IS NOT NULL"""
        for name, (resource, _, measure) in RESOURCES.items()
    )
    allowance = " ".join(f"WHEN '{resource}' THEN {column}" for resource, column, _ in RESOURCES.values())
    return f"""
WITH arrivals AS ({feeds}),
latest AS (SELECT DISTINCT user_id, plan FROM users u
           WHERE updated_at = (SELECT max(updated_at) FROM users v WHERE v.user_id = u.user_id)),
totals AS (SELECT a.*, CASE resource {allowance} END AS allowance,
                  sum(amount) OVER (PARTITION BY a.user_id, month_year, resource ORDER BY loaded_at) AS used
           FROM arrivals a JOIN latest l ON a.user_id = l.user_id JOIN plans p ON l.plan = p.plan_name)
SELECT user_id, month_year, resource, allowance, CAST(arg_min(used, loaded_at) AS DECIMAL(14,2)) AS used,
       min(loaded_at) AS exceeded_at
FROM totals WHERE used > allowance GROUP BY ALL"""


ALLOWANCE_ALERTS_SQL = _alerts_sql()
