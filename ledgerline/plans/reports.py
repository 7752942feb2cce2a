"""Revenue and usage reports over the monthly usage fact.

Every report groups a handful of plans or months, so Spark's partial
aggregation collapses each input split to a few rows before the shuffle;
a plan holding most of the rows costs no more than any other. Year filters
are written as date ranges so they reach the scan and prune month
partitions of a published fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import in_year

DEFAULT_YEAR = 2025
TOP_PLANS = 20


def _revenue_aggregates() -> list[Column]:
    """Mean, sum and count of the monthly bill, named as the report prints
    them: ingreso_promedio (mean bill, rounded half up to 6 places),
    ingreso_total (sum) and total_registros (rows, NULL bills included)."""
    return [
        F.avg("total_revenue").cast("decimal(16,6)").alias("ingreso_promedio"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("ingreso_total"),
        F.count(F.lit(1)).alias("total_registros"),
    ]


def join_fact_plans(fact: DataFrame, dim_plans: DataFrame) -> DataFrame:
    """Fact rows whose plan name has a plan dimension row (exact match)."""
    names = dim_plans.select("plan_name").distinct()
    return fact.join(names, "plan_name", "inner").select(*fact.columns)


def filter_year(df: DataFrame, year: int, col: str = "month_year") -> DataFrame:
    """Rows whose month lies in one calendar year."""
    return df.filter(in_year(col, year))


def aggregate_revenue(df: DataFrame, by: list[str] | str = "plan_name") -> DataFrame:
    keys = [by] if isinstance(by, str) else by
    return df.groupBy(*keys).agg(*_revenue_aggregates())


def sort_by_avg_revenue(report: DataFrame) -> DataFrame:
    """Highest average first, NULL last, ties by plan name."""
    return report.orderBy(F.col("ingreso_promedio").desc_nulls_last(), F.col("plan_name").asc())


def revenue_by_plan(fact: DataFrame, dim_plans: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Average bill, total revenue and billed user-months per plan in a year,
    highest average first. The average is per fact row, not per user."""
    rows = filter_year(fact.select("plan_name", "month_year", "total_revenue"), year)
    return sort_by_avg_revenue(aggregate_revenue(join_fact_plans(rows, dim_plans)))


def top_plans(report: DataFrame, n: int = TOP_PLANS) -> DataFrame:
    """The first ``n`` rows of the ranking (a top-k: each task keeps its own
    best ``n`` before they are merged)."""
    return sort_by_avg_revenue(report).limit(n)


def print_report(report: DataFrame, n: int = TOP_PLANS) -> None:
    """Print the ranking to the console with full-width values."""
    report.show(n, truncate=False)


def revenue_by_plan_month(fact: DataFrame, dim_plans: DataFrame) -> DataFrame:
    """Mean, total and count of monthly bills per plan and month."""
    rows = fact.select("plan_name", "month_year", "total_revenue")
    return aggregate_revenue(join_fact_plans(rows, dim_plans), ["plan_name", "month_year"])


def revenue_by_plan_year(fact: DataFrame, dim_plans: DataFrame) -> DataFrame:
    """Mean, total and count of monthly bills per plan and calendar year."""
    rows = fact.select("plan_name", F.year("month_year").alias("year"), "total_revenue")
    return aggregate_revenue(join_fact_plans(rows, dim_plans), ["plan_name", "year"])


REVENUE_PARTS = [
    "base_revenue",
    "excess_call_revenue",
    "excess_message_revenue",
    "excess_internet_revenue",
]


def revenue_components_by_plan(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each plan's yearly revenue split into fees and the three overage charges."""
    rows = filter_year(fact, year)
    return rows.groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.sum(c).cast("decimal(20,2)").alias(c) for c in REVENUE_PARTS],
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
    )


def usage_by_plan_month(fact: DataFrame) -> DataFrame:
    """Billed user-months, distinct users and usage volumes per plan and month.

    The distinct-user count is exact: Spark deduplicates (plan, month, user)
    map-side before counting, which is bounded by the user-month count.
    """
    return fact.groupBy("plan_name", "month_year").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("total_calls").cast("bigint").alias("total_calls"),
        F.sum("total_call_minutes").cast("decimal(22,2)").alias("total_call_minutes"),
        F.sum("total_messages").cast("bigint").alias("total_messages"),
        F.sum("total_mb_used").cast("decimal(24,2)").alias("total_mb_used"),
    )


def overage_rates_by_plan(fact: DataFrame) -> DataFrame:
    """How often user-months of each plan exceed each allowance."""
    counted = fact.groupBy("plan_name", "month_year").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.count(F.when(F.col("excess_minutes") > 0, 1)).alias("over_minutes"),
        F.count(F.when(F.col("excess_messages") > 0, 1)).alias("over_messages"),
        F.count(F.when(F.col("excess_mb") > 0, 1)).alias("over_mb"),
    )
    def share(c: str) -> Column:
        return (F.col(c) / F.col("user_months")).cast("double")

    return counted.select(
        "*",
        share("over_minutes").alias("share_minutes"),
        share("over_messages").alias("share_messages"),
        share("over_mb").alias("share_mb"),
    )


def top_users_by_revenue(fact: DataFrame, year: int = DEFAULT_YEAR, n: int = 100) -> DataFrame:
    """The ``n`` subscribers with the most revenue in a year, ranked."""
    per_user = (
        filter_year(fact, year)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
    )
    top = per_user.orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id").asc()).limit(n)
    # At most n rows remain, so a window without PARTITION BY is bounded.
    rank = F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id").asc())
    )
    return top.select(rank.cast("int").alias("rank"), "user_id", "revenue", "fact_rows")


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Revenue per month with the previous calendar month's total and the change.

    The window runs over the monthly totals, one row per calendar month.
    """
    monthly = (
        fact.filter(F.col("month_year").isNotNull())
        .groupBy("month_year")
        .agg(
            F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
    )
    by_month = Window.orderBy("month_year")
    follows = F.lag("month_year").over(by_month) == F.add_months("month_year", -1)
    prior = F.when(follows, F.lag("total_revenue").over(by_month))
    return monthly.withColumn("prior_month_revenue", prior).withColumn(
        "revenue_change", (F.col("total_revenue") - F.col("prior_month_revenue")).cast("decimal(23,2)")
    )


def idle_users(
    dim_users: DataFrame, plans: DataFrame, aligned: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Subscribers on a known plan with no usage in the year; under the
    warehouse's rules they get no monthly bill."""
    names = plans.select(F.col("plan_name").alias("plan")).distinct()
    known = dim_users.select("user_id", "plan").join(names, "plan", "left_semi")
    active = (
        filter_year(aligned, year)
        .select("user_id")
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )
    return known.join(active, "user_id", "left_anti").select("user_id", "plan")


def _avg6_sql(total: str, count: str) -> str:
    """Exact mean of cent amounts rounded half up to 6 places (DuckDB)."""
    return (
        f"CAST(CASE WHEN {count} > 0 THEN ((CAST({total} * 100 AS HUGEINT) * 20000 + {count})"
        f" // (2 * {count})) / 1000000.0 END AS DECIMAL(16,6))"
    )


def _revenue_sql(keys: str, where: str = "", source: str = "fact", extra_ctes: str = "") -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(
        f"""SELECT {keys}, {_avg6_sql('s', 'n')} AS ingreso_promedio,
       CAST(s AS DECIMAL(22,2)) AS ingreso_total, total_registros
FROM (SELECT {keys}, sum(total_revenue) AS s, count(total_revenue) AS n,
             count(*) AS total_registros
      FROM (SELECT f.*, year(f.month_year) AS year FROM {source} f
            JOIN (SELECT DISTINCT plan_name FROM plans) d ON f.plan_name = d.plan_name) x
      {where}
      GROUP BY {keys}) g""",
        extra_ctes,
    )


_IN_2025 = "WHERE month_year >= DATE '2025-01-01' AND month_year < DATE '2026-01-01'"

REVENUE_BY_PLAN_SQL = _revenue_sql("plan_name", _IN_2025)
TOP_PLANS_SQL = (
    f"SELECT * FROM ({REVENUE_BY_PLAN_SQL}) r "
    "ORDER BY ingreso_promedio DESC NULLS LAST, plan_name LIMIT 20"
)
REVENUE_BY_PLAN_MONTH_SQL = _revenue_sql("plan_name, month_year")
REVENUE_BY_PLAN_YEAR_SQL = _revenue_sql("plan_name, year")


def _fact_sql(select: str) -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(select)


REVENUE_COMPONENTS_BY_PLAN_SQL = _fact_sql(
    f"""SELECT plan_name, count(*) AS fact_rows,
       CAST(sum(base_revenue) AS DECIMAL(20,2)) AS base_revenue,
       CAST(sum(excess_call_revenue) AS DECIMAL(20,2)) AS excess_call_revenue,
       CAST(sum(excess_message_revenue) AS DECIMAL(20,2)) AS excess_message_revenue,
       CAST(sum(excess_internet_revenue) AS DECIMAL(20,2)) AS excess_internet_revenue,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
FROM fact {_IN_2025} GROUP BY plan_name"""
)

USAGE_BY_PLAN_MONTH_SQL = _fact_sql(
    """SELECT plan_name, month_year, count(*) AS user_months,
       count(DISTINCT user_id) AS distinct_users,
       CAST(sum(total_calls) AS BIGINT) AS total_calls,
       CAST(sum(total_call_minutes) AS DECIMAL(22,2)) AS total_call_minutes,
       CAST(sum(total_messages) AS BIGINT) AS total_messages,
       CAST(sum(total_mb_used) AS DECIMAL(24,2)) AS total_mb_used
FROM fact GROUP BY plan_name, month_year"""
)

OVERAGE_RATES_BY_PLAN_SQL = _fact_sql(
    """SELECT plan_name, month_year, user_months, over_minutes, over_messages, over_mb,
       over_minutes / user_months AS share_minutes,
       over_messages / user_months AS share_messages,
       over_mb / user_months AS share_mb
FROM (SELECT plan_name, month_year, count(*) AS user_months,
             count(*) FILTER (WHERE excess_minutes > 0) AS over_minutes,
             count(*) FILTER (WHERE excess_messages > 0) AS over_messages,
             count(*) FILTER (WHERE excess_mb > 0) AS over_mb
      FROM fact GROUP BY plan_name, month_year) c"""
)

TOP_USERS_BY_REVENUE_SQL = _fact_sql(
    f"""SELECT CAST(rank AS INTEGER) AS rank, user_id, revenue, fact_rows FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, user_id) AS rank, *
  FROM (SELECT user_id, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue,
               count(*) AS fact_rows
        FROM fact {_IN_2025} AND user_id IS NOT NULL GROUP BY user_id) u) r
WHERE rank <= 100"""
)

MONTHLY_REVENUE_TREND_SQL = _fact_sql(
    """SELECT m.month_year, m.total_revenue, m.fact_rows,
       p.total_revenue AS prior_month_revenue,
       CAST(m.total_revenue - p.total_revenue AS DECIMAL(23,2)) AS revenue_change
FROM (SELECT month_year, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue,
             count(*) AS fact_rows
      FROM fact WHERE month_year IS NOT NULL GROUP BY month_year) m
LEFT JOIN (SELECT month_year, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
           FROM fact WHERE month_year IS NOT NULL GROUP BY month_year) p
  ON p.month_year = CAST(m.month_year - INTERVAL 1 MONTH AS DATE)"""
)

IDLE_USERS_SQL = _fact_sql(
    """SELECT DISTINCT d.user_id, d.plan
FROM users d
JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
  ON d.user_id = v.user_id AND d.updated_at = v.updated_at
WHERE d.plan IN (SELECT plan_name FROM plans)
  AND d.user_id NOT IN (
    SELECT user_id FROM aligned
    WHERE user_id IS NOT NULL
      AND month_year >= DATE '2025-01-01' AND month_year < DATE '2026-01-01')"""
)

REVENUE_BY_PLAN_ALL_YEARS_SQL = _revenue_sql("plan_name")

FACT_IN_2025_SQL = _fact_sql(f"SELECT * FROM fact {_IN_2025}")

FACT_WITH_KNOWN_PLAN_SQL = _fact_sql(
    "SELECT f.* FROM fact f JOIN (SELECT DISTINCT plan_name FROM plans) d ON f.plan_name = d.plan_name"
)

USAGE_WITH_CUSTOMER_PLAN_SQL = _fact_sql(
    """SELECT a.user_id, a.month_year, a.total_calls, a.total_call_minutes, a.total_messages,
       a.total_mb_used, u.plan
FROM aligned a LEFT JOIN users u ON a.user_id = u.user_id"""
)
