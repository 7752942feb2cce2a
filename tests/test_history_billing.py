"""Bills on the plan of the time, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from support import as_multiset, assert_same_rows, duck, tables_dir
from ledgerline import jobs
from ledgerline.plans import history_billing
from ledgerline.plans.dimensions import plan_changes
from ledgerline.sources.parquet import load_tables
from ledgerline.sources.warehouse import Warehouse


def test_bills_follow_the_plan_valid_when_the_month_began(spark):
    t = load_tables(spark, tables_dir("sf0.001"))
    fees = {r.plan_name: r.monthly_fee for r in t["plans"].collect()}
    old, new = sorted(name for name in fees if fees[name] > 0)[:2]
    jan_10 = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
    feb_15 = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)

    def version(plan, at):
        return (7, "A", "B", 30, "X", dt.date(2020, 1, 1), plan, None, at)

    # Made-up customer: one repeated version, then another plan in mid-February.
    rows = [version(old, jan_10), version(old, jan_10), version(new, feb_15)]
    users = spark.createDataFrame(rows, t["users"].schema)
    months = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1), None]
    aligned = spark.createDataFrame(
        [(7, m, 0, Decimal(0), 0, Decimal(0)) for m in months] + [(8, months[0], 0, Decimal(0), 0, Decimal(0))],
        jobs.align_usage_feeds(spark, tables_dir("sf0.001")).schema,
    )
    bills = history_billing.rate_usage_by_plan_history(aligned, users, t["plans"])
    got = sorted((r.month_year, r.plan_name, r.total_revenue) for r in bills.collect())
    assert got == [(m, p, fees[p]) for m, p in zip(months, [old, old, old, new])]
    (effect,) = history_billing.plan_change_revenue_effect(plan_changes(users), bills).collect()
    assert (effect.old_plan, effect.new_plan) == (old, new)
    assert (effect.months_before, effect.months_after) == (2, 1)
    assert effect.bill_change == fees[new] - fees[old]


def test_every_user_month_is_billed_at_most_once_and_every_change_is_kept(spark):
    folder = tables_dir("odd")
    bills = jobs.rate_usage_by_plan_history(spark, folder)
    assert 0 < bills.count() == bills.select("user_id", "month_year").distinct().count()
    effects = jobs.plan_change_revenue_effect(spark, folder)
    assert effects.count() == jobs.plan_changes(spark, folder).count()


def test_bill_runs_add_up_to_the_bills_over_all_usage(spark, tmp_path):
    for name in ("sf0.001", "odd"):
        folder, wh = tables_dir(name), Warehouse(str(tmp_path / name))
        first = jobs.run_monthly_bills(spark, folder, wh).collect()
        again = jobs.run_monthly_bills(spark, folder, wh)
        assert as_multiset(first) == as_multiset(again.collect())
        totals = again.groupBy("user_id", "month_year").agg(F.sum("amount"))
        assert_same_rows(totals.collect(), duck(history_billing.TOTAL_BILLS_SQL, folder), name)
        assert {r.bill_kind for r in first} == {"regular", "supplement"}
        assert all((r.run_month == r.month_year) == (r.bill_kind == "regular") for r in first)


def test_loading_a_feed_twice_changes_only_what_was_billed(spark):
    t = load_tables(spark, tables_dir("sf0.001"))
    aligned = jobs.align_usage_feeds(spark, tables_dir("sf0.001"))
    correct = history_billing.rate_usage_by_plan_history(aligned, t["users"], t["plans"])
    assert history_billing.bill_corrections(correct, correct).count() == 0
    twice = history_billing.bill_corrections(correct.unionByName(correct), correct)
    assert twice.count() == correct.filter("total_revenue <> 0").count()
    assert twice.filter("correction <> -correct_revenue").count() == 0
    assert jobs.bill_corrections(spark, tables_dir("odd")).filter("correction < 0").count() > 0


def test_usage_segments_are_numbered_and_nearest_to_their_centre(spark):
    rows = jobs.usage_segments(spark, tables_dir("sf0.01")).toPandas()
    assert rows["user_id"].is_unique and sorted(rows["segment"].unique()) == [1, 2, 3, 4, 5]
    points = np.log1p(rows[["avg_minutes", "avg_messages", "avg_mb"]].clip(lower=0).to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = rows["segment"].to_numpy()
    centres = np.array([points[own == k].mean(axis=0) for k in range(1, 6)])
    distance = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (distance.argmin(axis=1) + 1 != own).mean() <= 0.01
