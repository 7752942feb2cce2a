"""Runnable jobs: each takes a session and the folder holding the input
tables (``plans``, ``users``, ``calls``, ``messages``, ``internet`` as
``<name>.parquet``) and returns its result as a DataFrame.

Jobs that write warehouse tables use a new warehouse under the session's
shared checkpoint folder unless one is passed in. Run one from the command
line with ``python -m ledgerline <job> <tables_dir>``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import align as align_ops
from ledgerline.operators import enrich, staging
from ledgerline.plans import (
    activity,
    allowance_pricing,
    analysis,
    dimensions,
    fact,
    history_billing,
    incremental,
    ingest,
    level_shifts,
    monitoring,
    publish,
    quality,
    refresh,
    reports,
    subscribers,
)
from ledgerline.schemas import CALLS, CALLS_SCHEMA, FEEDS
from ledgerline.sources import catalog
from ledgerline.sources.parquet import load_table, load_tables, table_path
from ledgerline.sources.parquet import scan_parquet as scan_parquet_path
from ledgerline.sources.raw import read_raw
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import alerts as stream_alerts
from ledgerline.streaming import ingest as stream_ingest
from ledgerline.streaming import staging as stream_staging

LOG = logging.getLogger(__name__)

DIM_USERS = "gold.dim_users"
DIM_PLANS = "gold.dim_plans"
DIM_DATE = "gold.dim_date"
BILL_RUNS = "gold.bill_runs"

# Days covered by the usage feeds, and the period that active users are counted for.
USAGE_DAYS = (dt.date(2024, 9, 1), dt.date(2025, 4, 30))
ACTIVITY_PERIOD = (dt.date(2025, 1, 15), dt.date(2025, 3, 10))


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir)


def _aligned(t: dict[str, DataFrame]) -> DataFrame:
    return align_ops.align_usage_feeds(t["calls"], t["messages"], t["internet"])


def _usage(t: dict[str, DataFrame]) -> DataFrame:
    return enrich.monthly_usage(_aligned(t), t["users"], t["plans"])


def _fact_exact(t: dict[str, DataFrame]) -> DataFrame:
    return fact.build_fact_exact(t["calls"], t["messages"], t["internet"], t["users"], t["plans"])


def _dims(t: dict[str, DataFrame], fact_rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_users": dimensions.dim_users(t["users"]),
        "dim_plans": dimensions.dim_plans(t["plans"]),
        "dim_date": dimensions.dim_date(fact_rows),
    }


# --- staging and the monthly model ---------------------------------------


def stage_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per user and month: number of calls and minutes talked."""
    return staging.stage_calls(load_table(spark, tables_dir, "calls"))


def stage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text messages per user and month."""
    return staging.stage_messages(load_table(spark, tables_dir, "messages"))


def stage_internet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Megabytes used per user and month."""
    return staging.stage_internet(load_table(spark, tables_dir, "internet"))


def dedupe_usage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each call record: repeats collapse, re-sends replace."""
    return staging.dedupe_usage_records(load_table(spark, tables_dir, "calls"), CALLS)


def align_usage_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user-month with any usage as one row, with the three feeds' measures."""
    return _aligned(_tables(spark, tables_dir))


def monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user-month with usage paired with its subscriber's plan and tariff."""
    return _usage(_tables(spark, tables_dir))


def feed_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned user-months counted by which feeds they came from."""
    t = _tables(spark, tables_dir)
    origin = align_ops.align_usage_feeds_with_origin(t["calls"], t["messages"], t["internet"])
    return monitoring.feed_combination_counts(origin)


# --- billing and the fact --------------------------------------------------


def excess_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes, messages and megabytes beyond each user-month's allowances."""
    return fact.excess_usage(_usage(_tables(spark, tables_dir)))


def rate_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user-month's bill: fee, three overage charges and the total."""
    return fact.rate_revenue(_usage(_tables(spark, tables_dir)))


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17-column monthly usage fact with gap-free ids."""
    return fact.conform_types(_fact_exact(_tables(spark, tables_dir)))


# --- dimensions --------------------------------------------------------------


def _write_dimension(spark: SparkSession, df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(warehouse.path(name))
    return warehouse.read(spark, name)


def dim_users(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build, check (unique, non-NULL user id) and write ``gold.dim_users``."""
    wh = warehouse or Warehouse.scratch(spark)
    dim = dimensions.dim_users(load_table(spark, tables_dir, "users"))
    dimensions.require_unique_key(dim, ["user_id"], DIM_USERS)
    return _write_dimension(spark, dim, wh, DIM_USERS)


def dim_plans(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build, check (one tariff per name) and write ``gold.dim_plans``."""
    wh = warehouse or Warehouse.scratch(spark)
    dim = dimensions.dim_plans(load_table(spark, tables_dir, "plans"))
    dimensions.require_consistent_plans(dim)
    return _write_dimension(spark, dim, wh, DIM_PLANS)


def dim_date(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write ``gold.dim_date`` over the months of the fact."""
    wh = warehouse or Warehouse.scratch(spark)
    dim = dimensions.dim_date(_billed(spark, tables_dir))
    return _write_dimension(spark, dim, wh, DIM_DATE)


def user_plan_history(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write the type-2 customer history ``gold.dim_users_history``."""
    wh = warehouse or Warehouse.scratch(spark)
    history = dimensions.user_plan_history(load_table(spark, tables_dir, "users"))
    return _write_dimension(spark, history, wh, "gold.dim_users_history")


def plan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan changes between consecutive versions of each customer record."""
    return dimensions.plan_changes(load_table(spark, tables_dir, "users"))


UPSERT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def upsert_dim_users(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: dt.datetime = UPSERT_CUTOFF,
) -> DataFrame:
    """Replay the customer export as two loads: the dimension is built from
    versions exported before ``cutoff``, then the later versions are merged
    into it. The stored dimension equals a full rebuild."""
    wh = warehouse or Warehouse.scratch(spark)
    users = load_table(spark, tables_dir, "users")
    mark = F.lit(cutoff)
    _write_dimension(spark, dimensions.dim_users(users.filter(F.col("updated_at") < mark)), wh, DIM_USERS)
    return incremental.upsert_dimension_table(spark, wh, DIM_USERS, users.filter(F.col("updated_at") >= mark))


# --- reports -------------------------------------------------------------------


def _published_fact_and_plans(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None):
    """The published fact and plan dimension, as they are. In a warehouse
    without a fact, both are built and published first."""
    wh = warehouse or Warehouse.scratch(spark)
    if wh.exists(spark, publish.FACT_TABLE) and wh.exists(spark, DIM_PLANS):
        return publish.read_fact(spark, wh), wh.read(spark, DIM_PLANS)
    t = _tables(spark, tables_dir)
    path = publish.create_fact_table(spark, wh)
    publish.write_month_partitioned(fact.conform_types(_fact_exact(t)), path)
    dim_plans(spark, tables_dir, wh)
    return publish.read_fact(spark, wh), wh.read(spark, DIM_PLANS)


def revenue_by_plan(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Yearly revenue per plan, read from the published fact and plan dimension."""
    fct, plans = _published_fact_and_plans(spark, tables_dir, warehouse)
    return reports.revenue_by_plan(fct, plans, year)


def top_plans(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """The printed report: the first 20 plans of the ranking, shown in full."""
    report = reports.top_plans(revenue_by_plan(spark, tables_dir, warehouse, year))
    reports.print_report(report)
    return report


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.conform_types(_fact_exact(_tables(spark, tables_dir)))


def _tables_in_year(spark: SparkSession, tables_dir: str, year: int) -> dict[str, DataFrame]:
    """The input tables, with the feeds' scans limited to one year of usage."""
    t = _tables(spark, tables_dir)
    dates = {"calls": "call_date", "messages": "message_date", "internet": "session_date"}
    return t | {feed: reports.filter_year(t[feed], year, date) for feed, date in dates.items()}


def _billed(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Fact rows, of one year if given, without their ids, for reports that
    only aggregate them."""
    t = _tables(spark, tables_dir) if year is None else _tables_in_year(spark, tables_dir, year)
    return fact.billed_rows(t["calls"], t["messages"], t["internet"], t["users"], t["plans"])


def revenue_by_plan_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, total and count of monthly bills per plan and month."""
    plans = dimensions.dim_plans(load_table(spark, tables_dir, "plans"))
    return reports.revenue_by_plan_month(_billed(spark, tables_dir), plans)


def revenue_by_plan_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, total and count of monthly bills per plan and calendar year."""
    plans = dimensions.dim_plans(load_table(spark, tables_dir, "plans"))
    return reports.revenue_by_plan_year(_billed(spark, tables_dir), plans)


def revenue_components_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan's 2025 revenue split into fees and overage charges."""
    return reports.revenue_components_by_plan(_billed(spark, tables_dir, reports.DEFAULT_YEAR))


def usage_by_plan_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed user-months, distinct users and usage volumes per plan and month."""
    return reports.usage_by_plan_month(_billed(spark, tables_dir))


def overage_rates_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often user-months of each plan exceed each allowance."""
    return reports.overage_rates_by_plan(_billed(spark, tables_dir))


def top_users_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 subscribers with the most revenue in 2025."""
    return reports.top_users_by_revenue(_billed(spark, tables_dir, reports.DEFAULT_YEAR))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month with the previous month's total and the change."""
    return reports.monthly_revenue_trend(_billed(spark, tables_dir))


def idle_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers on a known plan with no usage in 2025."""
    t = _tables_in_year(spark, tables_dir, reports.DEFAULT_YEAR)
    return reports.idle_users(dimensions.dim_users(t["users"]), t["plans"], _aligned(t))


# --- analysis ------------------------------------------------------------------


def top_callers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most call minutes in each month."""
    return analysis.top_callers_by_month(stage_calls(spark, tables_dir))


def approx_distinct_users_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct billed users per plan and month (2% error)."""
    return analysis.approx_distinct_users_by_plan(_billed(spark, tables_dir))


def approx_revenue_quantiles_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile bill per plan in 2025."""
    return analysis.approx_revenue_quantiles_by_plan(_billed(spark, tables_dir, reports.DEFAULT_YEAR))


def approx_call_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile call length per month."""
    return analysis.approx_call_duration_quantiles(load_table(spark, tables_dir, "calls"))


def reprice_usage_all_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user-month's usage priced under every tariff."""
    t = _tables(spark, tables_dir)
    return analysis.reprice_usage_all_plans(_aligned(t), t["plans"])


def cheapest_plan_by_user_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest tariff for each user-month's usage and its cost."""
    t = _tables(spark, tables_dir)
    return analysis.cheapest_plan_by_user_month(_aligned(t), t["plans"])


# --- monitoring ------------------------------------------------------------------


def raw_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, repeats, versions, missing keys and unknown users per raw feed."""
    t = _tables(spark, tables_dir)
    return monitoring.raw_feed_quality(t["calls"], t["messages"], t["internet"], t["users"])


def late_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per feed and month that arrived after the month closed."""
    t = _tables(spark, tables_dir)
    return monitoring.late_usage_by_month(t["calls"], t["messages"], t["internet"])


def usage_after_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers with usage dated after their line was closed."""
    t = _tables(spark, tables_dir)
    return monitoring.usage_after_churn(
        t["calls"], t["messages"], t["internet"], dimensions.dim_users(t["users"])
    )


def unbilled_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-months with usage that the monthly model drops, with the reason."""
    t = _tables(spark, tables_dir)
    return monitoring.unbilled_usage(_aligned(t), t["users"], t["plans"])


def usage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: usage staged, billed and left unbilled."""
    t = _tables(spark, tables_dir)
    return monitoring.usage_reconciliation(_aligned(t), t["users"], t["plans"])


# --- constraint checks -------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows missing a user, plan name, date key or month."""
    return quality.check_not_null(_fact(spark, tables_dir))


def check_type_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact values that do not fit the declared column types."""
    return quality.check_type_bounds(_fact_exact(_tables(spark, tables_dir)))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact (fact_id, month_year) groups that repeat or hold a NULL."""
    return quality.check_primary_key(_fact(spark, tables_dir))


def check_usage_key_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-months billed more than once."""
    return quality.check_usage_key_unique(_billed(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose user, plan or date has no dimension row."""
    t = _tables(spark, tables_dir)
    fct = fact.conform_types(_fact_exact(t))
    d = _dims(t, fct)
    return quality.check_foreign_keys(fct, d["dim_users"], d["dim_plans"], d["dim_date"])


def check_partition_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows outside the storable months (January and February 2025)."""
    return quality.check_partition_coverage(_fact(spark, tables_dir))


def fact_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constraint the fact breaks, one row per row, rule and column."""
    t = _tables(spark, tables_dir)
    exact = _fact_exact(t)
    d = _dims(t, exact)
    return quality.fact_violations(exact, d["dim_users"], d["dim_plans"], d["dim_date"])


# --- publishing ----------------------------------------------------------------------


def publish_fact(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish all fact rows, or raise ``PublishRefused`` and change nothing."""
    wh = warehouse or Warehouse.scratch(spark)
    t = _tables(spark, tables_dir)
    exact = _fact_exact(t)
    return publish.publish_fact(spark, exact, _dims(t, exact), wh)


def fact_after_publishing(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The fact table after two publishes: the rows that pass every check, then
    all rows. The second is refused if any row breaks a rule; the reason is
    logged and the table keeps the accepted rows."""
    wh = warehouse or Warehouse.scratch(spark)
    t = _tables(spark, tables_dir)
    exact = _fact_exact(t)
    dims = _dims(t, exact)
    publish.publish_valid_fact(spark, exact, dims, wh)
    try:
        publish.publish_fact(spark, exact, dims, wh)
    except publish.PublishRefused as refusal:
        LOG.warning("the fact table keeps its rows: %s", refusal)
    return publish.read_fact(spark, wh)


def publish_valid_fact(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the fact rows that pass every check; quarantine the rest."""
    wh = warehouse or Warehouse.scratch(spark)
    t = _tables(spark, tables_dir)
    exact = _fact_exact(t)
    return publish.publish_valid_fact(spark, exact, _dims(t, exact), wh)


RANGE_START, RANGE_END = dt.date(2025, 1, 1), dt.date(2025, 3, 1)


def fact_month_range(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    start: dt.date = RANGE_START,
    end: dt.date = RANGE_END,
) -> DataFrame:
    """One range of months of the published fact, which is built only if there is none."""
    wh = warehouse or Warehouse.scratch(spark)
    if not wh.exists(spark, publish.FACT_TABLE):
        path = publish.create_fact_table(spark, wh)
        publish.write_month_partitioned(_fact(spark, tables_dir), path)
    return publish.fact_month_range(spark, wh, start, end)


def reload_fact_months(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    start: dt.date = RANGE_START,
    end: dt.date = RANGE_END,
) -> DataFrame:
    """Rebuild a range of months of an existing published fact from the
    current inputs. A fresh warehouse is first published in full."""
    wh = warehouse or Warehouse.scratch(spark)
    if not wh.exists(spark, publish.FACT_TABLE):
        path = publish.create_fact_table(spark, wh)
        publish.write_month_partitioned(_fact(spark, tables_dir), path)
    return publish.reload_fact_months(spark, _tables(spark, tables_dir), wh, start, end)


# --- landing and incremental loads ----------------------------------------------------


def ingest_raw_parquet(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land the calls file in ``raw.calls`` and return its 10,000-row batch audit."""
    wh = warehouse or Warehouse.scratch(spark)
    return ingest.ingest_parquet(spark, table_path(tables_dir, "calls"), "calls", wh)


def ingest_raw_repeatable(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, load_id: str = "internet"
) -> DataFrame:
    """Load the data-session file into ``raw.internet`` under a load id; a
    rerun with the same id replaces that load instead of adding to it."""
    wh = warehouse or Warehouse.scratch(spark)
    return ingest.load_repeatable(spark, load_table(spark, tables_dir, "internet"), wh, "internet", load_id)


WATERMARK_CUTOFFS = (
    dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
)


def ingest_since_watermark(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the message feed in runs by arrival time: two fixed cutoffs, then
    one at the latest arrival, each run taking only rows past the stored mark."""
    wh = warehouse or Warehouse.scratch(spark)
    source = load_table(spark, tables_dir, "messages")
    latest = incremental.latest_arrival(source)
    out = source.limit(0)
    cutoffs = list(WATERMARK_CUTOFFS)
    if latest is not None:
        cutoffs.append(latest)
    for cutoff in sorted(cutoffs):
        out = incremental.ingest_since_watermark(spark, wh, source, "messages", cutoff)
    return out


MERGE_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def merge_staged_usage(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: dt.datetime = MERGE_CUTOFF,
) -> DataFrame:
    """Stage the calls that arrived before ``cutoff``, then merge the later
    arrivals into the staged table as one increment."""
    wh = warehouse or Warehouse.scratch(spark)
    calls = load_table(spark, tables_dir, "calls")
    mark = F.lit(cutoff)
    before = calls.filter(F.col("loaded_at") < mark)
    incremental.merge_staged_calls(spark, wh, before, f"calls<{cutoff.isoformat()}")
    return incremental.merge_staged_calls(
        spark, wh, calls.filter(F.col("loaded_at") >= mark), f"calls>={cutoff.isoformat()}"
    )


# --- end-to-end refreshes ----------------------------------------------------------------


def warehouse_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land, stage, build dimensions and fact, check, publish by month and
    report, from the five input tables."""
    wh = warehouse or Warehouse.scratch(spark)
    return refresh.warehouse_refresh(spark, wh, _tables(spark, tables_dir))


DAILY_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: dt.datetime = DAILY_CUTOFF,
) -> DataFrame:
    """Take in the usage that arrived since the warehouse's last run. One that
    was never refreshed first gets a full refresh over the rows that arrived
    before ``cutoff``. The report equals a full refresh's over all rows."""
    wh = warehouse or Warehouse.scratch(spark)
    t = _tables(spark, tables_dir)
    if refresh.refresh_marks(spark, wh)[0] is None:
        before = {f: t[f].filter(F.col("loaded_at") < F.lit(cutoff)) for f in refresh.FEEDS}
        refresh.warehouse_refresh(spark, wh, {**t, **before})
    return refresh.daily_refresh(spark, wh, t, t["users"], t["plans"])


# --- streaming -----------------------------------------------------------------------------


def _stream_source(tables_dir: str, name: str) -> str:
    """A table's path for a stream. Written as a pattern with one match, it may
    be a single file or a folder in which new files land."""
    return table_path(tables_dir, f"{{{name}}}")


def stream_ingest_usage(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the call files of the tables folder into ``raw.calls``."""
    wh = warehouse or Warehouse.scratch(spark)
    return stream_ingest.stream_feed_to_raw(
        spark,
        _stream_source(tables_dir, "calls"),
        CALLS_SCHEMA,
        wh,
        "calls",
        wh.path("state.stream_ingest_calls"),
    )


def stream_stage_usage(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the call files into running per user-month totals in
    ``staging.stg_calls``."""
    wh = warehouse or Warehouse.scratch(spark)
    return stream_staging.stream_stage_calls(
        spark,
        _stream_source(tables_dir, "calls"),
        wh.path("staging.stg_calls"),
        wh.path("state.stream_stage_calls"),
    )


def stream_allowance_alerts(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream all usage files and alert each subscriber whose minutes, messages
    or megabytes of a month pass the plan's allowance."""
    feeds = {
        name: stream_ingest.read_feed_stream(spark, _stream_source(tables_dir, name), load_table(spark, tables_dir, name).schema)
        for name in FEEDS
    }
    users, plans = load_table(spark, tables_dir, "users"), load_table(spark, tables_dir, "plans")
    return stream_alerts.stream_allowance_alerts(spark, warehouse or Warehouse.scratch(spark), feeds, users, plans)


# --- building blocks, each run over the input tables ---------------------------------------


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the calls file, with its own schema."""
    return scan_parquet_path(spark, table_path(tables_dir, "calls"))


def scan_named_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged calls registered under the model name ``staging.stg_calls`` and
    read back by that name."""
    catalog.register_named_table(stage_calls(spark, tables_dir), "staging", "stg_calls")
    return catalog.scan_named_table(spark, "staging", "stg_calls")


def append_raw(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the calls file to ``raw.calls`` and return the raw table."""
    wh = warehouse or Warehouse.scratch(spark)
    calls = load_table(spark, tables_dir, "calls")
    ingest.append_raw(calls, wh, "calls")
    return read_raw(spark, wh, "calls", calls.schema)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per 10,000-row batch of the calls file, in file order."""
    return ingest.load_audit(load_table(spark, tables_dir, "calls"), "calls")


def write_month_partitioned(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every fact row in its month's partition and read the table back."""
    wh = warehouse or Warehouse.scratch(spark)
    path = publish.create_fact_table(spark, wh)
    publish.write_month_partitioned(_fact(spark, tables_dir), path)
    return publish.read_fact(spark, wh)


def filter_year(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Fact rows of 2025."""
    return reports.filter_year(_fact(spark, tables_dir), year)


def filter_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of January and February 2025."""
    return publish.filter_month_range(_fact(spark, tables_dir), RANGE_START, RANGE_END)


def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        stage_calls(spark, tables_dir),
        stage_messages(spark, tables_dir),
        stage_internet(spark, tables_dir),
    )


def join_calls_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged calls and messages aligned by a full outer join."""
    calls, messages, _ = _staged(spark, tables_dir)
    return align_ops.join_calls_messages(calls, messages)


def join_internet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged calls, messages and data aligned by two full outer joins."""
    return align_ops.align_staged_feeds(*_staged(spark, tables_dir))


def join_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned usage with the plan of every customer row of its user (left join)."""
    t = _tables(spark, tables_dir)
    return enrich.join_users(_aligned(t), t["users"])


def join_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned usage with its customer's tariff; rows without a known plan drop out."""
    t = _tables(spark, tables_dir)
    return enrich.join_plans(enrich.join_users(_aligned(t), t["users"]), t["plans"])


def project_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly model's columns, one copy of each key."""
    return enrich.project_usage(join_plans(spark, tables_dir))


def join_fact_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose plan has a plan dimension row."""
    plans = dimensions.dim_plans(load_table(spark, tables_dir, "plans"))
    return reports.join_fact_plans(_fact(spark, tables_dir), plans)


def aggregate_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, total and count of monthly bills per plan over all months."""
    plans = dimensions.dim_plans(load_table(spark, tables_dir, "plans"))
    return reports.aggregate_revenue(reports.join_fact_plans(_billed(spark, tables_dir), plans))


def sort_by_avg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per plan over all months, highest average first."""
    return reports.sort_by_avg_revenue(aggregate_revenue(spark, tables_dir))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with every value coerced to its declared type."""
    return fact.conform_types(_fact_exact(_tables(spark, tables_dir)))


# --- further analyses --------------------------------------------------------------------


def plan_switch_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan and month, bills that another tariff would have made cheaper, and the saving."""
    t = _tables(spark, tables_dir)
    return analysis.plan_switch_savings(_usage(t), t["plans"])


def churn_revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan and month, revenue of subscribers whose line closes the next month."""
    t = _tables(spark, tables_dir)
    billed = fact.billed_rows(t["calls"], t["messages"], t["internet"], t["users"], t["plans"])
    return analysis.churn_revenue_at_risk(billed, dimensions.dim_users(t["users"]))


def load_with_retry(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the data-session file under a load id, retrying failed writes
    (3 attempts, 2 s apart); rows of the load are replaced, never doubled."""
    return ingest_raw_repeatable(spark, tables_dir, warehouse)


def ingest_parquet(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land the calls file in the raw layer and return its batch audit."""
    return ingest_raw_parquet(spark, tables_dir, warehouse)


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage rows as fact measures: usage a feed lacked becomes 0 and
    the measures not computed yet are filled with their default 0."""
    usage = _usage(_tables(spark, tables_dir)).select(
        "user_id",
        "month_year",
        "plan_name",
        "total_calls",
        "total_call_minutes",
        "total_messages",
        "total_mb_used",
    )
    return fact.apply_defaults(usage, fill_nulls=True)


def arpu_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average bill per plan by completed years since sign-up."""
    t = _tables(spark, tables_dir)
    billed = fact.billed_rows(t["calls"], t["messages"], t["internet"], t["users"], t["plans"])
    return analysis.arpu_by_tenure(billed, dimensions.dim_users(t["users"]))


def usage_on_plan_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and minutes per month and plan, by the plan valid on the day of each call."""
    t = _tables(spark, tables_dir)
    return history_billing.usage_on_plan_of_day(t["calls"], t["users"], t["plans"])


def rate_usage_by_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user-month billed once, on the plan the subscriber had at the time."""
    t = _tables(spark, tables_dir)
    return history_billing.rate_usage_by_plan_history(_aligned(t), t["users"], t["plans"])


def plan_change_revenue_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan change with the subscriber's average bill before and after it."""
    bills = rate_usage_by_plan_history(spark, tables_dir)
    return history_billing.plan_change_revenue_effect(plan_changes(spark, tables_dir), bills)


def revenue_change_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in revenue by reason: users who started or stopped being
    billed, changed plan, or used more or less."""
    return history_billing.revenue_change_reasons(rate_usage_by_plan_history(spark, tables_dir))


def suspect_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills more than five times a subscriber's usual bill, to review before sending."""
    return history_billing.suspect_bills(rate_usage_by_plan_history(spark, tables_dir))


def bill_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds and charges for bills that counted a usage record or a customer
    row more than once."""
    t = _tables(spark, tables_dir)
    current = t | {name: staging.dedupe_usage_records(t[name], feed) for name, feed in FEEDS.items()}
    correct = history_billing.rate_usage_by_plan_history(_aligned(current), t["users"], t["plans"])
    return history_billing.bill_corrections(fact.rate_revenue(_usage(t)), correct)


def run_monthly_bills(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every month-end bill run, with supplements for late usage, stored in
    ``gold.bill_runs`` by run. Repeating the job replaces the runs."""
    wh = warehouse or Warehouse.scratch(spark)
    t = _tables(spark, tables_dir)
    runs = history_billing.monthly_bill_runs(t["calls"], t["messages"], t["internet"], t["users"], t["plans"])
    (
        runs.hint("rebalance", "run_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("run_month")
        .parquet(wh.path(BILL_RUNS))
    )
    return wh.read(spark, BILL_RUNS, runs.schema).select(*runs.columns)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sign-up month's subscribers still active after each number of months."""
    t = _tables(spark, tables_dir)
    return subscribers.cohort_retention(_aligned(t), dimensions.dim_users(t["users"]))


def line_survival_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each plan's lines still open after each number of months."""
    t = _tables(spark, tables_dir)
    return subscribers.line_survival_by_plan(dimensions.dim_users(t["users"]), t["plans"])


def overage_revenue_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan's revenue from extra minutes under every possible minute allowance."""
    t = _tables(spark, tables_dir)
    return allowance_pricing.overage_revenue_curve(staging.stage_calls(t["calls"]), t["users"], t["plans"])


def active_users_any_period(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = ACTIVITY_PERIOD[0],
    last_day: dt.date = ACTIVITY_PERIOD[1],
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Active subscribers by plan and city in a period, from daily summaries that the
    job stores first. ``activity.active_users`` answers other periods from them."""
    t, wh = _tables(spark, tables_dir), warehouse or Warehouse.scratch(spark)
    activity.store_daily_activity(wh, t, dimensions.dim_users(t["users"]))
    return activity.active_users(spark, wh, first_day, last_day)


def usage_level_shifts(
    spark: SparkSession, tables_dir: str, first_day: dt.date = USAGE_DAYS[0], last_day: dt.date = USAGE_DAYS[1]
) -> DataFrame:
    """Days on which a subscriber's daily call minutes moved to a lasting new level."""
    return level_shifts.usage_level_shifts(load_table(spark, tables_dir, "calls"), first_day, last_day)


def usage_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers in five groups of similar calling, messaging and data use."""
    return subscribers.usage_segments(_aligned(_tables(spark, tables_dir)))


def recoverable_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue lost to plan names typed with other case or outer white space."""
    t = _tables(spark, tables_dir)
    return subscribers.recoverable_revenue(
        unbilled_usage(spark, tables_dir), dimensions.dim_users(t["users"]), t["plans"]
    )


def feed_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a usage feed delivered nothing."""
    t = _tables(spark, tables_dir)
    return monitoring.feed_arrival_gaps(t["calls"], t["messages"], t["internet"])
