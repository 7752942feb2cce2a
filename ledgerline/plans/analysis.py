"""Analytical jobs: top callers, approximate sketches and tariff repricing.

Approximate distinct counts use HyperLogLog++ and quantiles use Spark's
mergeable quantile summaries; both aggregate map-side, so their cost per
group does not depend on how the rows are spread across keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.billing import bill_total, charge, excess
from ledgerline.functions.columns import month_start, strict_cast
from ledgerline.plans.reports import DEFAULT_YEAR, filter_year
from ledgerline.schemas import PLAN_COLUMNS

# Relative standard error of the distinct-user sketch (2%).
DISTINCT_RSD = 0.02
# Rank accuracy of quantile sketches: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def top_callers_by_month(stg_calls: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most call minutes in each month, ranked.

    ``row_number() <= n`` lets Spark keep only each task's best ``n`` per
    month before the shuffle, so a month ships at most ``n`` rows per task.
    """
    window = Window.partitionBy("month_year").orderBy(
        F.col("total_call_minutes").desc_nulls_last(), F.col("user_id").asc()
    )
    ranked = stg_calls.filter(F.col("user_id").isNotNull() & F.col("month_year").isNotNull())
    ranked = ranked.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= n)
    return ranked.select(
        "month_year", F.col("rank").cast("int"), "user_id", "total_calls", "total_call_minutes"
    )


def approx_distinct_users_by_plan(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct billed users per plan and month, and exact rows."""
    return fact.groupBy("plan_name", "month_year").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def approx_revenue_quantiles_by_plan(
    fact: DataFrame, year: int = DEFAULT_YEAR, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the monthly bill per plan."""
    rows = filter_year(fact, year).filter(F.col("total_revenue").isNotNull())
    q = F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("plan_name").agg(F.count(F.lit(1)).alias("fact_rows"), q.alias("_q")).select(
        "plan_name",
        "fact_rows",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_call_duration_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile of call length per month,
    over the raw feed (repeats, zero and negative lengths included)."""
    rows = calls.filter(F.col("call_date").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return (
        rows.groupBy(month_start("call_date").alias("month_year"))
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(
            "month_year",
            "calls",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))],
        )
    )


def _with_tariffs(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Each usage row with all tariffs in the array ``_tariffs``.

    The tariffs are gathered into one value by a subquery, so usage rows meet
    them without a join. An empty tariff table gives an empty array.
    """
    tariffs = plans.select(*PLAN_COLUMNS).distinct().agg(F.collect_list(F.struct(*PLAN_COLUMNS)).alias("_tariffs"))
    return usage.select("*", tariffs.scalar().alias("_tariffs"))


def _price_under(p: Column) -> dict[str, Column]:
    ex_min = excess(F.col("total_call_minutes"), p["minutes_included"])
    ex_msg = excess(F.col("total_messages").cast("bigint"), p["messages_included"].cast("bigint"))
    ex_mb = excess(F.col("total_mb_used"), p["mb_included"])
    total = bill_total(
        p["monthly_fee"],
        charge(ex_min, p["price_per_minute"]),
        charge(ex_msg, p["price_per_message"]),
        charge(ex_mb, p["price_per_mb"]),
    )
    return {
        "plan_name": p["plan_name"],
        "excess_minutes": strict_cast(ex_min, "decimal(12,2)", "excess_minutes"),
        "excess_messages": strict_cast(ex_msg, "int", "excess_messages"),
        "excess_mb": strict_cast(ex_mb, "decimal(14,2)", "excess_mb"),
        "total_revenue": strict_cast(total, "decimal(12,2)", "total_revenue"),
    }


def reprice_usage_all_plans(aligned: DataFrame, plans: DataFrame) -> DataFrame:
    """Every user-month's usage priced under every tariff.

    The tariffs come to each row as one array, which is expanded in place.
    """
    keyed = aligned.filter(F.col("user_id").isNotNull() & F.col("month_year").isNotNull())
    keyed = _with_tariffs(keyed, plans)
    priced = keyed.select(
        "user_id",
        "month_year",
        F.explode(
            F.transform(
                "_tariffs",
                lambda p: F.struct(*[v.alias(k) for k, v in _price_under(p).items()]),
            )
        ).alias("q"),
    )
    return priced.select(
        "user_id",
        "month_year",
        "q.plan_name",
        "q.excess_minutes",
        "q.excess_messages",
        "q.excess_mb",
        "q.total_revenue",
    )


def cheapest_plan_by_user_month(aligned: DataFrame, plans: DataFrame) -> DataFrame:
    """For each user-month with usage, the tariff that would cost least
    (ties to the first name in byte order) and that cost.

    Computed per row as the minimum over the tariffs of (cost, plan name).
    """
    keyed = aligned.filter(F.col("user_id").isNotNull() & F.col("month_year").isNotNull())
    keyed = _with_tariffs(keyed, plans)
    costs = F.transform(
        "_tariffs",
        lambda p: F.struct(
            _price_under(p)["total_revenue"].alias("cost"), p["plan_name"].alias("plan_name")
        ),
    )
    best = F.array_min(costs)
    return keyed.select(
        "user_id",
        "month_year",
        best["plan_name"].alias("cheapest_plan"),
        best["cost"].alias("cheapest_revenue"),
    )


def plan_switch_savings(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan and month: billed user-months, how many would have cost less
    on another tariff, and the total the subscribers could have saved.

    Each monthly usage row is priced under its own tariff and, from the
    tariff array, under the cheapest one, in the same pass; only
    the per (plan, month) totals are shuffled.
    """
    from ledgerline.plans.fact import price_usage

    keyed = usage.filter(F.col("user_id").isNotNull() & F.col("month_year").isNotNull())
    costs = F.transform("_tariffs", lambda p: _price_under(p)["total_revenue"])
    priced = _with_tariffs(price_usage(keyed), plans).withColumn("_cheapest", F.array_min(costs))
    saving = F.col("total_revenue") - F.col("_cheapest")
    return priced.groupBy("plan_name", "month_year").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.count(F.when(saving > 0, 1)).alias("cheaper_elsewhere"),
        F.coalesce(F.sum(F.when(saving > 0, saving)), F.lit(0))
        .cast("decimal(22,2)")
        .alias("potential_saving"),
    )


def churn_revenue_at_risk(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per plan and month: subscribers whose line closes during the following
    month, and the revenue they were billed in this month."""
    churned = dim_users.filter(F.col("churn_date").isNotNull()).select(
        F.col("user_id").alias("_uid"), "churn_date"
    )
    rows = fact.filter(F.col("month_year").isNotNull()).join(
        churned, fact["user_id"] == churned["_uid"], "inner"
    )
    closing = rows.filter(
        (F.col("churn_date") >= F.add_months("month_year", 1))
        & (F.col("churn_date") < F.add_months("month_year", 2))
    )
    return closing.groupBy("plan_name", "month_year").agg(
        F.count_distinct("user_id").alias("closing_users"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("revenue_at_risk"),
    )


def completed_years(later: Column, earlier: Column) -> Column:
    """Whole years from ``earlier`` to ``later`` (birthday rule on month and day)."""
    not_yet = (F.month(later) * 100 + F.dayofmonth(later)) < (F.month(earlier) * 100 + F.dayofmonth(earlier))
    return (F.year(later) - F.year(earlier) - F.when(not_yet, 1).otherwise(0)).cast("int")


def arpu_by_tenure(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Average monthly bill per plan by completed years since sign-up at the
    billed month: do long-standing subscribers pay more or less?

    Bills of the sign-up month or dated before it count as year 0.
    """
    signed = dim_users.select(F.col("user_id").cast("bigint").alias("_uid"), "reg_date")
    rows = fact.filter(F.col("month_year").isNotNull()).withColumn("_uid", F.col("user_id").cast("bigint"))
    joined = rows.join(signed, "_uid", "inner")
    years = F.greatest(completed_years(F.col("month_year"), F.col("reg_date")), F.when(F.col("reg_date").isNotNull(), 0))
    tenure = F.when(F.col("reg_date").isNotNull(), years).alias("tenure_years")
    return joined.groupBy("plan_name", tenure).agg(
        F.count(F.lit(1)).alias("user_months"),
        F.avg("total_revenue").cast("decimal(16,6)").alias("avg_bill"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
    )


def _aligned_sql(select: str, extra_ctes: str = "") -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(select, extra_ctes)


# DuckDB statements of the analyses with exact results.
TOP_CALLERS_BY_MONTH_SQL = _aligned_sql(
    """SELECT month_year, CAST(rank AS INTEGER) AS rank, user_id, total_calls, total_call_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY month_year
                                   ORDER BY total_call_minutes DESC NULLS LAST, user_id) AS rank
      FROM stg_calls WHERE user_id IS NOT NULL AND month_year IS NOT NULL) r
WHERE rank <= 10"""
)

_REPRICE_SQL_CTE = """
repriced AS (
  SELECT a.user_id, a.month_year, p.plan_name,
         GREATEST(COALESCE(a.total_call_minutes, 0) - p.minutes_included, 0) AS ex_min,
         GREATEST(CAST(COALESCE(a.total_messages, 0) AS BIGINT) - p.messages_included, 0) AS ex_msg,
         GREATEST(COALESCE(a.total_mb_used, 0) - p.mb_included, 0) AS ex_mb,
         p.monthly_fee, p.price_per_minute, p.price_per_message, p.price_per_mb
  FROM aligned a, (SELECT DISTINCT * FROM plans) p
  WHERE a.user_id IS NOT NULL AND a.month_year IS NOT NULL
),
repriced_total AS (
  SELECT user_id, month_year, plan_name,
         CAST(ex_min AS DECIMAL(12,2)) AS excess_minutes,
         CAST(ex_msg AS INTEGER) AS excess_messages,
         CAST(ex_mb AS DECIMAL(14,2)) AS excess_mb,
         CAST(monthly_fee + ROUND(ex_min * price_per_minute, 2) + ROUND(ex_msg * price_per_message, 2)
              + ROUND(ex_mb * price_per_mb, 2) AS DECIMAL(12,2)) AS total_revenue
  FROM repriced
)"""

REPRICE_USAGE_ALL_PLANS_SQL = _aligned_sql("SELECT * FROM repriced_total", _REPRICE_SQL_CTE)

CHEAPEST_PLAN_BY_USER_MONTH_SQL = _aligned_sql(
    """SELECT user_id, month_year, plan_name AS cheapest_plan, total_revenue AS cheapest_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, month_year
                                   ORDER BY total_revenue, plan_name) AS r
      FROM repriced_total) x
WHERE r = 1""",
    _REPRICE_SQL_CTE,
)

PLAN_SWITCH_SAVINGS_SQL = _aligned_sql(
    """SELECT b.plan_name, b.month_year, count(*) AS user_months,
       count(*) FILTER (WHERE b.total_revenue > c.cheapest) AS cheaper_elsewhere,
       CAST(COALESCE(sum(b.total_revenue - c.cheapest) FILTER (WHERE b.total_revenue > c.cheapest), 0)
            AS DECIMAL(22,2)) AS potential_saving
FROM fact_exact b
JOIN (SELECT user_id, month_year, min(total_revenue) AS cheapest FROM repriced_total
      GROUP BY user_id, month_year) c
  ON b.user_id = c.user_id AND b.month_year = c.month_year
GROUP BY b.plan_name, b.month_year""",
    _REPRICE_SQL_CTE,
)

CHURN_REVENUE_AT_RISK_SQL = _aligned_sql(
    """SELECT f.plan_name, f.month_year, count(DISTINCT f.user_id) AS closing_users,
       count(*) AS fact_rows, CAST(sum(f.total_revenue) AS DECIMAL(22,2)) AS revenue_at_risk
FROM fact f
JOIN (SELECT DISTINCT u.user_id, u.churn_date FROM users u
      JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
        ON u.user_id = v.user_id AND u.updated_at = v.updated_at
      WHERE u.churn_date IS NOT NULL) d ON f.user_id = d.user_id
WHERE f.month_year IS NOT NULL
  AND d.churn_date >= f.month_year + INTERVAL 1 MONTH
  AND d.churn_date < f.month_year + INTERVAL 2 MONTH
GROUP BY f.plan_name, f.month_year"""
)

ARPU_BY_TENURE_SQL = _aligned_sql(
    """SELECT plan_name, tenure_years, count(*) AS user_months,
       CAST(CASE WHEN count(total_revenue) > 0 THEN
         ((CAST(sum(total_revenue) * 100 AS HUGEINT) * 20000 + count(total_revenue))
          // (2 * count(total_revenue))) / 1000000.0 END AS DECIMAL(16,6)) AS avg_bill,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
FROM (SELECT f.plan_name, f.total_revenue,
             CAST(greatest(0, year(f.month_year) - year(d.reg_date)
                  - CASE WHEN month(f.month_year) * 100 + day(f.month_year)
                              < month(d.reg_date) * 100 + day(d.reg_date) THEN 1 ELSE 0 END)
                  AS INTEGER) AS tenure_years
      FROM fact f
      JOIN (SELECT DISTINCT u.user_id, u.reg_date FROM users u
            JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
              ON u.user_id = v.user_id AND u.updated_at = v.updated_at) d
        ON f.user_id = d.user_id
      WHERE f.month_year IS NOT NULL) t
GROUP BY plan_name, tenure_years"""
)
