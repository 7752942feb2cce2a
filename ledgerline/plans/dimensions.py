"""Dimensions of the star schema and the customer record history.

``dim_users`` keeps the newest version of each customer, ``dim_plans`` the
tariffs keyed by name, and ``dim_date`` one row per calendar day over the
months the fact uses. ``user_plan_history`` keeps every version with its
validity interval (a type-2 slowly changing dimension) and ``plan_changes``
lists the plan switches between consecutive versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_key
from ledgerline.operators.staging import latest_versions
from ledgerline.schemas import PLAN_COLUMNS, USERS_COLUMNS


class DimensionKeyError(ValueError):
    """A dimension's key is NULL, repeated or names conflicting rows."""


def dim_users(users: DataFrame) -> DataFrame:
    """One current row per user id: the version with the greatest
    ``updated_at``; the plan is kept exactly as typed."""
    return latest_versions(users.select(*USERS_COLUMNS), ["user_id"], "updated_at")


def dim_plans(plans: DataFrame) -> DataFrame:
    """One row per plan name with its tariff; exact repeats collapse."""
    return plans.select(*PLAN_COLUMNS).distinct()


def conflicting_plan_names(dim: DataFrame) -> DataFrame:
    """Plan names that came with more than one distinct tariff row."""
    return dim.groupBy("plan_name").count().filter(F.col("count") > 1).select("plan_name")


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | any_null)
    )


def require_unique_key(df: DataFrame, key: list[str], table: str) -> None:
    """Raise when a dimension key is NULL or repeated."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        raise DimensionKeyError(f"{table}: key {key} is NULL or repeated, e.g. {bad}")


def require_consistent_plans(dim: DataFrame) -> None:
    """Raise when a plan name came with two different tariff rows."""
    bad = [r.plan_name for r in conflicting_plan_names(dim).limit(5).collect()]
    if bad:
        raise DimensionKeyError(f"dim_plans: conflicting rows for plan names {bad}")


def dim_date(months: DataFrame, month_col: str = "month_year") -> DataFrame:
    """One row per day from the first day of the earliest month to the last
    day of the latest month in ``months`` (NULLs ignored), gaps included.

    The months of the span are generated first, spread over tasks, and each
    expands to its days, so a wide span does not land in one task.
    """
    bounds = months.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    month_list = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month")
            )
        ).alias("first_day")
    )
    spread = month_list.repartition("first_day")
    days = spread.select(
        F.explode(
            F.sequence("first_day", F.last_day("first_day"), F.expr("interval 1 day"))
        ).alias("calendar_date")
    )
    return days.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
    )


def _versions(users: DataFrame) -> DataFrame:
    """Distinct customer versions: rows equal in (user_id, updated_at) are
    copies, so one of each is kept."""
    return users.select(*USERS_COLUMNS).dropDuplicates(["user_id", "updated_at"])


def user_plan_history(users: DataFrame) -> DataFrame:
    """Every customer version with ``valid_from``/``valid_to`` and
    ``is_current``; a version closes when the next one arrives."""
    by_user = Window.partitionBy("user_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(by_user)
    return _versions(users).select(
        *USERS_COLUMNS,
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def plan_changes(users: DataFrame) -> DataFrame:
    """Consecutive customer versions whose plan differs (NULL compared as a
    value; case and spaces count)."""
    by_user = Window.partitionBy("user_id").orderBy("updated_at")
    versions = _versions(users).select(
        "user_id",
        "updated_at",
        "plan",
        F.lag("plan").over(by_user).alias("old_plan"),
        F.lag("updated_at").over(by_user).alias("prev_at"),
    )
    return versions.filter(
        F.col("prev_at").isNotNull() & ~F.col("old_plan").eqNullSafe(F.col("plan"))
    ).select(
        "user_id",
        "old_plan",
        F.col("plan").alias("new_plan"),
        F.col("updated_at").alias("changed_at"),
    )


def upsert_dim_users(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of customer rows into the subscriber dimension.

    New users are inserted; a stored user is replaced only by a strictly newer
    version; stored users the batch does not mention are passed through
    untouched, without being shuffled against the batch.
    """
    batch_rows = batch.select(*USERS_COLUMNS)
    batch_keys = batch_rows.select("user_id").distinct()
    untouched = current.join(batch_keys, "user_id", "left_anti")
    touched = current.join(batch_keys, "user_id", "left_semi").select(*USERS_COLUMNS)
    merged = latest_versions(touched.unionByName(batch_rows), ["user_id"], "updated_at")
    return untouched.select(*USERS_COLUMNS).unionByName(merged)


# DuckDB statements of the dimensions and customer history.
DIM_USERS_SQL = """
SELECT DISTINCT u.* FROM users u
JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
  ON u.user_id = v.user_id AND u.updated_at = v.updated_at"""

DIM_PLANS_SQL = "SELECT DISTINCT * FROM plans"


def _dim_date_sql() -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(
        """SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(d AS DATE) AS calendar_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month
FROM (SELECT min(month_year) AS lo, max(month_year) AS hi FROM fact) b,
     generate_series(CAST(b.lo AS TIMESTAMP), CAST(last_day(b.hi) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE b.lo IS NOT NULL"""
    )


DIM_DATE_SQL = _dim_date_sql()

USER_PLAN_HISTORY_SQL = """
SELECT *, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM users) v"""

PLAN_CHANGES_SQL = """
SELECT user_id, old_plan, plan AS new_plan, updated_at AS changed_at
FROM (SELECT user_id, plan, updated_at,
             lag(plan) OVER (PARTITION BY user_id ORDER BY updated_at) AS old_plan,
             lag(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS prev_at
      FROM (SELECT DISTINCT * FROM users) v) w
WHERE prev_at IS NOT NULL AND old_plan IS DISTINCT FROM plan"""
