"""Line survival and repriced allowances, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from support import tables_dir
from ledgerline.plans.allowance_pricing import overage_revenue_curve
from ledgerline.plans.subscribers import line_survival_by_plan
from ledgerline.sources.parquet import load_tables


def test_open_lines_leave_the_count_without_closing(spark):
    t = load_tables(spark, tables_dir("sf0.001"))
    plan = t["plans"].first().plan_name
    day = dt.date
    # Made-up lines: (start, end). Months open: 0 (ended before it began), 1, 1 (month's last day), 3 and 3 (still open).
    lines = [
        (day(2025, 1, 10), day(2025, 1, 1)), (day(2025, 1, 10), day(2025, 3, 9)), (day(2025, 1, 31), day(2025, 2, 28)),
        (day(2025, 1, 30), None), (day(2025, 1, 15), day(2025, 5, 1)), (day(2025, 5, 1), None),
    ]
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "A", "B", 30, "X", start, plan, end, at) for i, (start, end) in enumerate(lines)]
    found = line_survival_by_plan(spark.createDataFrame(rows, t["users"].schema), t["plans"]).collect()
    got = {r.after_months: (r.plan_name, r.at_risk, r.closed, round(r.survival, 9)) for r in found}
    assert got == {
        0: (plan, 5, 1, 0.8), 1: (plan, 4, 2, 0.4), 2: (plan, 2, 0, 0.4), 3: (plan, 2, 0, 0.4),
    }


def test_totals_in_distant_blocks_add_up(spark):
    t = load_tables(spark, tables_dir("sf0.001"))
    plan, *others = t["plans"].collect()
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    totals = ["0.01", "999.99", "1000.00", "1000.00", "250000.50", "-3.00", None]
    users = [(i, "A", "B", 30, "X", at.date(), plan.plan_name, None, at) for i in range(len(totals))]
    calls = [(i, dt.date(2025, 2, 1), 1, m and Decimal(m)) for i, m in enumerate(totals)]
    staged = spark.createDataFrame(calls, "user_id long, month_year date, total_calls int, total_call_minutes decimal(12,2)")
    rows = overage_revenue_curve(staged, spark.createDataFrame(users, t["users"].schema), t["plans"]).collect()
    used = [Decimal(m or 0) for m in totals]
    want = {
        a: (sum(m > a for m in used), sum(m - a for m in used if m > a)) for a in {max(m, Decimal(0)) for m in used}
    }
    assert {r.allowance: (r.user_months_over, r.overage_minutes) for r in rows if r.plan_name == plan.plan_name} == want
    idle = [(r.allowance, r.user_months_over, r.overage_minutes, r.overage_revenue) for r in rows if r.plan_name != plan.plan_name]
    assert idle == [(0, 0, 0, 0)] * len(others)
