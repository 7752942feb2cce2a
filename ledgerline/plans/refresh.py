"""The warehouse's batch jobs, end to end.

``warehouse_refresh`` lands the five input tables in the raw layer, stages
the three feeds, writes the dimensions, builds and checks the fact,
publishes the accepted rows by month (quarantining the rest) and returns
the yearly revenue report read back from the published tables.

``daily_refresh`` takes only usage that arrived since the last run: it lands
it under its own load id, merges it into the staged tables, rebuilds and
republishes just the months whose staged rows changed, and returns the same
report. Both are safe to rerun: landing replaces a load id's rows, merges are
recorded in a ledger, and publishing replaces whole months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import instant_from_micros
from ledgerline.operators.align import align_staged_union
from ledgerline.operators.enrich import monthly_usage
from ledgerline.plans import dimensions, publish, reports
from ledgerline.plans.fact import number_fact, price_usage
from ledgerline.plans.incremental import (
    FIRST_LOAD,
    STAGE_FUNCTIONS,
    STAGED_TABLES,
    _materialise,
    forget_increments,
    ingest_since_watermark,
    latest_arrival,
    merge_staged_feed,
    read_staged,
    record_increment,
    store_watermark,
    stored_watermark,
    unrecorded_loads,
)
from ledgerline.sources.raw import read_raw, replace_loads
from ledgerline.sources.warehouse import Warehouse

FEEDS = ("calls", "messages", "internet")
DIM_USERS = "gold.dim_users"
DIM_PLANS = "gold.dim_plans"
DIM_DATE = "gold.dim_date"
REFRESH_RUNS = "state.refresh_runs"
BEFORE_ALL = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def land_inputs(
    spark: SparkSession, warehouse: Warehouse, inputs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace the raw tables by the inputs, and return them. Each feed's
    high-water mark is set, so later loads by arrival time go on from there."""
    raw = {}
    for name, df in inputs.items():
        replace_loads(df, warehouse, name, FIRST_LOAD)
        raw[name] = read_raw(spark, warehouse, name, df.schema)
        latest = latest_arrival(raw[name]) if name in FEEDS else None
        if latest is not None:
            store_watermark(spark, warehouse, name, latest)
    return raw


def stage_feeds(spark: SparkSession, warehouse: Warehouse, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rebuild the three staged tables from the raw feeds."""
    for feed in FEEDS:
        staged = STAGE_FUNCTIONS[feed](raw[feed])
        (
            staged.hint("rebalance", "month_year")
            .write.mode("overwrite")
            .partitionBy("month_year")
            .parquet(warehouse.path(STAGED_TABLES[feed]))
        )
    return {feed: read_staged(spark, warehouse, feed) for feed in FEEDS}


def fact_from_staged(
    staged: dict[str, DataFrame], users: DataFrame, plans: DataFrame, start_id: int = 1
) -> DataFrame:
    """Numbered fact rows (exact values) from the staged feeds."""
    aligned = align_staged_union(staged["calls"], staged["messages"], staged["internet"])
    return number_fact(price_usage(monthly_usage(aligned, users, plans)), start=start_id)


def write_dimensions(
    spark: SparkSession, warehouse: Warehouse, users: DataFrame, plans: DataFrame, months: DataFrame
) -> dict[str, DataFrame]:
    """Build, check and write the three dimensions; returns them read back."""
    dim_users = dimensions.dim_users(users)
    dimensions.require_unique_key(dim_users, ["user_id"], DIM_USERS)
    dim_plans = dimensions.dim_plans(plans)
    dimensions.require_consistent_plans(dim_plans)
    tables = {
        DIM_USERS: dim_users,
        DIM_PLANS: dim_plans,
        DIM_DATE: _materialise(dimensions.dim_date(months)),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(warehouse.path(name))
    return {
        "dim_users": warehouse.read(spark, DIM_USERS),
        "dim_plans": warehouse.read(spark, DIM_PLANS),
        "dim_date": warehouse.read(spark, DIM_DATE),
    }


def report(spark: SparkSession, warehouse: Warehouse, year: int) -> DataFrame:
    """The yearly revenue report over the published fact and plan dimension."""
    return reports.revenue_by_plan(
        publish.read_fact(spark, warehouse), warehouse.read(spark, DIM_PLANS), year
    )


def _write_runs(spark: SparkSession, warehouse: Warehouse, runs: list[tuple], mode: str) -> None:
    rows = spark.createDataFrame(runs, "until timestamp, finished boolean")
    rows.write.mode(mode).parquet(warehouse.path(REFRESH_RUNS))


def refresh_marks(
    spark: SparkSession, warehouse: Warehouse
) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Arrival times up to which the warehouse is refreshed, and up to which a
    run was begun. Both are None before the first full refresh has finished."""
    runs = warehouse.read_or_none(spark, REFRESH_RUNS)
    if runs is None:
        return None, None
    until = F.unix_micros("until")
    finished, begun = runs.agg(F.max(F.when(F.col("finished"), until)), F.max(until)).collect()[0]
    return instant_from_micros(finished), instant_from_micros(begun)


def warehouse_refresh(
    spark: SparkSession,
    warehouse: Warehouse,
    inputs: dict[str, DataFrame],
    year: int = reports.DEFAULT_YEAR,
) -> DataFrame:
    """The whole batch job from input tables to the yearly revenue report.

    It replaces the raw, staged and published tables whole, whatever loads and
    daily runs came before, so a rerun on the same inputs gives the same tables
    and the same report.
    """
    _write_runs(spark, warehouse, [], "overwrite")
    raw = land_inputs(spark, warehouse, inputs)
    forget_increments(spark, warehouse)
    staged = stage_feeds(spark, warehouse, raw)
    fact_exact = fact_from_staged(staged, raw["users"], raw["plans"])
    dims = write_dimensions(spark, warehouse, raw["users"], raw["plans"], fact_exact)
    publish.publish_valid_fact(spark, fact_exact, dims, warehouse, replace_all=True)
    marks = [stored_watermark(spark, warehouse, feed) for feed in FEEDS]
    _write_runs(spark, warehouse, [(max([m for m in marks if m], default=BEFORE_ALL), True)], "append")
    return report(spark, warehouse, year)


def _in_months(df: DataFrame, months: list) -> DataFrame:
    """Rows whose month is one of ``months`` (a NULL month included if listed)."""
    cond = F.lit(False)
    values = [m for m in months if m is not None]
    if values:
        cond = cond | F.col("month_year").isin(values)
    if any(m is None for m in months):
        cond = cond | F.col("month_year").isNull()
    return df.filter(cond)


def daily_refresh(
    spark: SparkSession,
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    users: DataFrame,
    plans: DataFrame,
    year: int = reports.DEFAULT_YEAR,
) -> DataFrame:
    """Take in usage that arrived since the last run and republish only the
    affected months of a warehouse that was refreshed in full before.

    ``feeds`` may hold older rows too; they are not taken again. The end of a
    run's arrival window is stored before the run begins. A run that failed is
    finished over its own window first, then newer arrivals follow.
    """
    since, begun = refresh_marks(spark, warehouse)
    if since is None:
        raise ValueError("a daily run needs a warehouse whose full refresh has finished")
    latest = [latest_arrival(feeds[feed]) for feed in FEEDS]
    for until in sorted({begun, max([m for m in latest if m], default=since)}):
        if until > since:
            _write_runs(spark, warehouse, [(until, False)], "append")
            _take_in(spark, warehouse, feeds, users, plans, until)
            _write_runs(spark, warehouse, [(until, True)], "append")
            since = until
    return report(spark, warehouse, year)


def _take_in(
    spark: SparkSession,
    warehouse: Warehouse,
    feeds: dict[str, DataFrame],
    users: DataFrame,
    plans: DataFrame,
    until: dt.datetime,
) -> None:
    """Land, stage and republish the usage that arrived up to ``until``.

    Each feed has its own mark, so one that lags behind the others is taken in
    from where it stopped. Loads are recorded once their months are published;
    a run that failed before that finds them again.
    """
    touched: set = set()
    taken = []
    for feed in FEEDS:
        ingest_since_watermark(spark, warehouse, feeds[feed], feed, until)
        for load_id in unrecorded_loads(spark, warehouse, feed, _published(feed)):
            new_rows = read_raw(spark, warehouse, feed, feeds[feed].schema, load_id)
            touched.update(merge_staged_feed(spark, warehouse, feed, new_rows, load_id))
            taken.append((_published(feed), load_id))
    months = sorted(touched, key=lambda m: (m is not None, m))
    if months:
        staged = {feed: _in_months(read_staged(spark, warehouse, feed), months) for feed in FEEDS}
        first_id = publish.max_fact_id(spark, warehouse) + 1
        fact_exact = fact_from_staged(staged, users, plans, start_id=first_id)
        dims = _refreshed_dimensions(spark, warehouse, users, plans, fact_exact)
        publish.publish_valid_fact(spark, fact_exact, dims, warehouse, emptied_months=months)
    for target, load_id in taken:
        record_increment(spark, warehouse, target, load_id)


def _published(feed: str) -> str:
    """Name under which a feed's loads are recorded once the fact has them."""
    return f"{publish.FACT_TABLE}/{feed}"


def _refreshed_dimensions(
    spark: SparkSession, warehouse: Warehouse, users: DataFrame, plans: DataFrame, fact_exact: DataFrame
) -> dict[str, DataFrame]:
    """Dimensions for a partial rebuild: the calendar is widened to cover any
    new month; users and plans are rebuilt from the current inputs."""
    stored_days = warehouse.read(spark, DIM_DATE).select(F.col("calendar_date").alias("month_year"))
    months = stored_days.unionByName(fact_exact.select("month_year"))
    return write_dimensions(spark, warehouse, users, plans, bounded_months(months))


def bounded_months(months: DataFrame) -> DataFrame:
    """Distinct first days of the months present (a calendar-bounded table)."""
    firsts = months.select(F.trunc("month_year", "month").alias("month_year")).distinct()
    return firsts


def _report_over_accepted_sql() -> str:
    from ledgerline.plans.quality import VIOLATIONS_SQL_CTE
    from ledgerline.plans.reports import _IN_2025, _revenue_sql

    accepted = "accepted AS (SELECT * FROM fact WHERE fact_id NOT IN (SELECT fact_id FROM violations))"
    return _revenue_sql("plan_name", _IN_2025, source="accepted", extra_ctes=f"{VIOLATIONS_SQL_CTE},\n{accepted}")


# DuckDB statement of the refreshed report: yearly revenue per plan over the
# fact rows that pass every check.
REFRESHED_REPORT_SQL = _report_over_accepted_sql()
