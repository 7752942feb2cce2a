"""Active subscribers in any period, answered from stored daily summaries.

A day's summary holds, for each plan and city, a sketch of the users who called,
wrote or went online that day. Sketches merge without counting anybody twice, so
any period, long or short, is answered from them and never from the feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import FEEDS
from ledgerline.sources.warehouse import Warehouse

DAILY_ACTIVITY = "gold.daily_activity"

# Sketches of 2^12 registers: a standard error of 1.6 %, at most 4 KB each.
SKETCH_LOG_SIZE = 12


def daily_activity(feeds: dict[str, DataFrame], dim_users: DataFrame) -> DataFrame:
    """One row per usage day, plan and city with a sketch of its active users.

    Users that ``dim_users`` lacks have neither plan nor city. Rows without a user
    or day count nowhere. Usage is reduced to distinct users per day before it
    meets the customers, so a fleet line is one row a day.
    """
    active = reduce(
        DataFrame.union,
        [feeds[name].select("user_id", F.col(feed.date_col).alias("usage_date")) for name, feed in FEEDS.items()],
    )
    return (
        active.dropna()
        .distinct()
        .join(dim_users.select("user_id", "plan", "city"), "user_id", "left")
        .groupBy("usage_date", "plan", "city")
        .agg(F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users"))
    )


def store_daily_activity(
    warehouse: Warehouse, feeds: dict[str, DataFrame], dim_users: DataFrame, replace: bool = True
) -> None:
    """Write the summaries of all usage, or with ``replace=False`` add those of newly
    arrived usage. Adding the same usage again changes no answer."""
    (
        daily_activity(feeds, dim_users)
        .withColumn("month_year", F.trunc("usage_date", "month"))
        .hint("rebalance", "month_year")
        .write.mode("overwrite" if replace else "append")
        .partitionBy("month_year")
        .parquet(warehouse.path(DAILY_ACTIVITY))
    )


def active_users(spark: SparkSession, warehouse: Warehouse, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Number of users active from ``first_day`` to ``last_day``, both included: per
    plan and city, per plan, per city and in all, as ``level`` says."""
    in_period = warehouse.read(spark, DAILY_ACTIVITY).where(
        F.col("month_year").between(first_day.replace(day=1), last_day) & F.col("usage_date").between(first_day, last_day)
    )
    plan, city, none = F.col("plan"), F.col("city"), F.lit(None).cast("string")
    levels = [("plan_city", plan, city), ("plan", plan, none), ("city", none, city), ("all", none, none)]
    level_rows = F.array(*[F.struct(F.lit(n).alias("level"), p.alias("plan"), c.alias("city")) for n, p, c in levels])
    counted = (
        in_period.groupBy("plan", "city")
        .agg(F.hll_union_agg("users").alias("users"))
        .select(F.explode(level_rows).alias("of"), "users")
        .groupBy("of.level", "of.plan", "of.city")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
    )
    # The total has a row also when nobody was active.
    nobody = spark.range(1).select(F.lit("all").alias("level"), none.alias("plan"), none.alias("city"), F.lit(0).cast("bigint").alias("active_users"))
    return counted.union(nobody).groupBy("level", "plan", "city").agg(F.max("active_users").alias("active_users"))
