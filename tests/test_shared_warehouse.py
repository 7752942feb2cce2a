"""Loads of every kind in one warehouse, and runs repeated after a failure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import tables_dir
from ledgerline import jobs
from ledgerline.plans import incremental, ingest, publish, refresh
from ledgerline.schemas import FACT_COLUMNS
from ledgerline.sources.parquet import load_table, load_tables
from ledgerline.sources.raw import read_raw, write_load
from ledgerline.sources.warehouse import Warehouse

FOLDER = tables_dir("odd")
NO_ID = [c for c in FACT_COLUMNS if c != "fact_id"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _day(year, month, day):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("order", ["append load stream", "stream append load", "load stream append"])
def test_loads_of_every_kind_add_up_in_any_order(spark, tmp_path, order):
    wh = Warehouse(str(tmp_path / "wh"))
    calls = load_table(spark, FOLDER, "calls")
    five = calls.limit(5)
    steps = {
        "append": lambda: jobs.append_raw(spark, FOLDER, wh),
        "load": lambda: ingest.load_repeatable(spark, five, wh, "calls", "five"),
        "stream": lambda: jobs.stream_ingest_usage(spark, FOLDER, wh),
    }
    for step in order.split():
        steps[step]()
    steps["load"]()
    steps["stream"]()
    assert _same(read_raw(spark, wh, "calls", calls.schema), calls.unionAll(calls).unionAll(five))


def test_full_and_daily_refreshes_replace_and_extend_the_raw_tables(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    calls = load_table(spark, FOLDER, "calls")
    jobs.append_raw(spark, FOLDER, wh)
    first = jobs.daily_refresh(spark, FOLDER, wh).collect()
    assert _same(read_raw(spark, wh, "calls", calls.schema), calls)
    assert jobs.warehouse_refresh(spark, FOLDER, wh).collect() == first
    assert _same(read_raw(spark, wh, "calls", calls.schema), calls)
    assert jobs.daily_refresh(spark, FOLDER, wh).collect() == first
    jobs.ingest_since_watermark(spark, FOLDER, wh)
    messages = load_table(spark, FOLDER, "messages")
    assert _same(read_raw(spark, wh, "messages", messages.schema), messages)


def test_a_load_repeated_without_rows_is_emptied(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    calls = load_table(spark, FOLDER, "calls")
    ingest.load_repeatable(spark, calls, wh, "calls", "a")
    ingest.load_repeatable(spark, calls.limit(3), wh, "calls", "b")
    assert ingest.load_repeatable(spark, calls.limit(0), wh, "calls", "a").count() == 0
    assert read_raw(spark, wh, "calls", calls.schema).count() == 3


def test_load_ids_that_would_need_escaping_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="load ids"):
        write_load(spark.range(1), Warehouse(str(tmp_path)), "calls", "a/b")


def _fail(*args, **kwargs):
    raise RuntimeError("lost before the record")  # made-up failure for the test


def test_a_watermark_run_repeated_with_a_later_cutoff_loads_each_row_once(spark, tmp_path, monkeypatch):
    wh = Warehouse(str(tmp_path / "wh"))
    messages = load_table(spark, FOLDER, "messages")
    incremental.ingest_since_watermark(spark, wh, messages, "messages", _day(2024, 12, 1))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "store_watermark", _fail)
        with pytest.raises(RuntimeError):
            incremental.ingest_since_watermark(spark, wh, messages, "messages", _day(2025, 1, 1))
    loaded = incremental.ingest_since_watermark(spark, wh, messages, "messages", _day(2025, 2, 1))
    assert _same(loaded, messages.filter(F.col("loaded_at") <= F.lit(_day(2025, 2, 1))))


def test_a_daily_run_lost_before_publishing_is_finished_with_later_arrivals(spark, tmp_path, monkeypatch):
    t = load_tables(spark, FOLDER)

    def until(day):
        return t | {f: t[f].filter(F.col("loaded_at") < F.lit(day)) for f in refresh.FEEDS}

    wh, full = Warehouse(str(tmp_path / "wh")), Warehouse(str(tmp_path / "full"))
    refresh.warehouse_refresh(spark, wh, until(_day(2025, 1, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(publish, "publish_valid_fact", _fail)
        with pytest.raises(RuntimeError):
            refresh.daily_refresh(spark, wh, until(_day(2025, 2, 1)), t["users"], t["plans"])
    report = refresh.daily_refresh(spark, wh, t, t["users"], t["plans"]).collect()
    assert report == refresh.warehouse_refresh(spark, full, t).collect()
    assert _same(publish.read_fact(spark, wh).select(*NO_ID), publish.read_fact(spark, full).select(*NO_ID))
    for feed in refresh.FEEDS:
        assert _same(read_raw(spark, wh, feed, t[feed].schema), t[feed])


@pytest.mark.parametrize(
    "job",
    [
        jobs.revenue_components_by_plan,
        jobs.top_users_by_revenue,
        jobs.approx_revenue_quantiles_by_plan,
        jobs.idle_users,
    ],
)
def test_yearly_reports_push_the_year_to_every_feed(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = job(spark, FOLDER)._jdf.queryExecution().executedPlan().toString()
    for column in ("call_date", "message_date", "session_date"):
        assert f"GreaterThanOrEqual({column},2025-01-01)" in plan
        assert f"LessThan({column},2026-01-01)" in plan


@pytest.mark.parametrize("job", [jobs.usage_reconciliation, jobs.monthly_revenue_trend])
def test_monthly_totals_read_each_feed_once(spark, job):
    plan = job(spark, FOLDER)._jdf.queryExecution().executedPlan().toString()
    for feed in refresh.FEEDS:
        assert plan.count(f"{feed}.parquet") == 1


def test_rows_spread_over_many_tasks_are_written_as_one_file_a_month(spark, tmp_path):
    rows = jobs.build_fact(spark, FOLDER).repartition(24, "user_id")
    publish.write_month_partitioned(rows, str(tmp_path / "fact"))
    months = list((tmp_path / "fact").glob("month_year=*"))
    assert months and all(len(list(month.glob("*.parquet"))) == 1 for month in months)
    assert _same(spark.read.schema(rows.schema).parquet(str(tmp_path / "fact")).select(*rows.columns), rows)
