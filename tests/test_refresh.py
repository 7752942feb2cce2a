"""End-to-end refreshes and publishing: reruns, increments and refusals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import tables_dir
from ledgerline import jobs
from ledgerline.plans import publish, refresh
from ledgerline.plans.incremental import read_staged
from ledgerline.schemas import FACT_COLUMNS
from ledgerline.sources.parquet import load_tables
from ledgerline.sources.warehouse import Warehouse

NO_ID = [c for c in FACT_COLUMNS if c != "fact_id"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerunning_the_full_refresh_changes_nothing(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    folder = tables_dir("odd")
    first = [tuple(r) for r in jobs.warehouse_refresh(spark, folder, wh).collect()]
    rows_before = sorted(tuple(r) for r in publish.read_fact(spark, wh).collect())
    second = [tuple(r) for r in jobs.warehouse_refresh(spark, folder, wh).collect()]
    rows_after = sorted(tuple(r) for r in publish.read_fact(spark, wh).collect())
    assert first == second and rows_before == rows_after


def test_daily_run_ends_equal_to_a_full_refresh(spark, tmp_path):
    folder = tables_dir("odd")
    full_wh, daily_wh = Warehouse(str(tmp_path / "full")), Warehouse(str(tmp_path / "daily"))
    full_report = jobs.warehouse_refresh(spark, folder, full_wh).collect()
    daily_report = jobs.daily_refresh(spark, folder, daily_wh).collect()
    assert [tuple(r) for r in daily_report] == [tuple(r) for r in full_report]
    full_fact = publish.read_fact(spark, full_wh)
    daily_fact = publish.read_fact(spark, daily_wh)
    assert _same(full_fact.select(*NO_ID), daily_fact.select(*NO_ID))
    assert daily_fact.select("fact_id").distinct().count() == daily_fact.count()
    jobs.daily_refresh(spark, folder, daily_wh)
    assert _same(publish.read_fact(spark, daily_wh), daily_fact)


def test_publish_refuses_and_keeps_previous_rows(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    accepted = jobs.publish_valid_fact(spark, tables_dir("sf0.001"), wh)
    before = sorted(tuple(r) for r in publish.read_fact(spark, wh).collect())
    assert len(before) == accepted.count() > 0
    t = load_tables(spark, tables_dir("sf0.001"))
    exact = jobs._fact_exact(t)
    with pytest.raises(publish.PublishRefused) as refused:
        publish.publish_fact(spark, exact, jobs._dims(t, exact), wh)
    assert "type_bounds" in refused.value.rules
    assert sorted(tuple(r) for r in publish.read_fact(spark, wh).collect()) == before


def test_publish_valid_fact_splits_every_row_once(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    folder = tables_dir("odd")
    accepted = jobs.publish_valid_fact(spark, folder, wh).count()
    rejects = wh.read(spark, publish.REJECT_TABLE)
    total = jobs.build_fact(spark, folder).count()
    assert accepted + rejects.count() == total
    rules = rejects.select(F.explode("rules").alias("r")).distinct().collect()
    assert {r.r for r in rules} <= {"not_null", "type_bounds", "foreign_key", "primary_key", "usage_key"}


def test_reload_replaces_only_months_in_range(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    folder = tables_dir("sf0.001")
    published = jobs.fact_month_range(spark, folder, wh, dt.date(1900, 1, 1), dt.date(2100, 1, 1))
    before_max = published.agg(F.max("fact_id")).collect()[0][0]
    outside = published.filter(~F.col("month_year").between(dt.date(2025, 1, 1), dt.date(2025, 2, 28)))
    outside_rows = sorted(tuple(r) for r in outside.collect())
    after = jobs.reload_fact_months(spark, folder, wh)
    in_range = after.filter(F.col("month_year").between(dt.date(2025, 1, 1), dt.date(2025, 2, 28)))
    assert in_range.agg(F.min("fact_id")).collect()[0][0] > before_max
    rebuilt = jobs.build_fact(spark, folder).filter(
        F.col("month_year").between(dt.date(2025, 1, 1), dt.date(2025, 2, 28))
    )
    assert _same(in_range.select(*NO_ID), rebuilt.select(*NO_ID))
    still = after.filter(~F.col("month_year").between(dt.date(2025, 1, 1), dt.date(2025, 2, 28)))
    assert sorted(tuple(r) for r in still.collect()) == outside_rows
    assert after.select("fact_id").distinct().count() == after.count()


def test_reload_empties_months_without_rows(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    t = load_tables(spark, tables_dir("sf0.001"))
    path = publish.create_fact_table(spark, wh)
    publish.write_month_partitioned(jobs._fact(spark, tables_dir("sf0.001")), path)
    no_usage = {**t, **{f: t[f].limit(0) for f in ("calls", "messages", "internet")}}
    after = publish.reload_fact_months(spark, no_usage, wh, "2025-01-01", "2025-02-01")
    assert after.filter(F.col("month_year") == dt.date(2025, 1, 1)).count() == 0
    assert after.filter(F.col("month_year") == dt.date(2025, 2, 1)).count() > 0


def test_writing_the_same_months_again_changes_nothing(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    rows = jobs.build_fact(spark, tables_dir("sf0.001")).filter(F.col("month_year").isNotNull())
    path = publish.create_fact_table(spark, wh)
    publish.write_month_partitioned(rows, path)
    first = sorted(tuple(r) for r in publish.read_fact(spark, wh).collect())
    publish.write_month_partitioned(rows, path)
    assert sorted(tuple(r) for r in publish.read_fact(spark, wh).collect()) == first
    one_month = rows.filter(F.col("month_year") == dt.date(2025, 1, 1))
    publish.write_month_partitioned(one_month, path)
    assert sorted(tuple(r) for r in publish.read_fact(spark, wh).collect()) == first


def test_publishing_all_rows_keeps_the_accepted_ones(spark, tmp_path):
    folder = tables_dir("sf0.001")
    accepted = jobs.publish_valid_fact(spark, folder, Warehouse(str(tmp_path / "valid")))
    kept = jobs.fact_after_publishing(spark, folder, Warehouse(str(tmp_path / "both")))
    assert kept.count() > 0 and _same(kept, accepted)


def test_a_feed_that_lags_behind_is_taken_in_whole(spark, tmp_path):
    t = load_tables(spark, tables_dir("sf0.001"))
    early, late = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    upto = lambda name, end: t[name].filter(F.col("loaded_at") < F.lit(end))
    wh, full_wh = Warehouse(str(tmp_path / "daily")), Warehouse(str(tmp_path / "full"))
    first = {"calls": upto("calls", late), "messages": upto("messages", early), "internet": upto("internet", late)}
    refresh.warehouse_refresh(spark, wh, {**t, **first})
    report = refresh.daily_refresh(spark, wh, {name: t[name] for name in refresh.FEEDS}, t["users"], t["plans"]).collect()
    assert [tuple(r) for r in report] == [tuple(r) for r in refresh.warehouse_refresh(spark, full_wh, t).collect()]
    for feed in refresh.FEEDS:
        assert _same(read_staged(spark, wh, feed), read_staged(spark, full_wh, feed))
    assert _same(publish.read_fact(spark, wh).select(*NO_ID), publish.read_fact(spark, full_wh).select(*NO_ID))
