"""The whole monthly pipeline on the hand-checked golden tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import EXPECTED_FACT, EXPECTED_REPORT_2025, write_golden_tables
from ledgerline import jobs
from ledgerline.schemas import FACT_COLUMNS


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_staging_and_alignment_counts(spark, golden_dir):
    assert jobs.stage_calls(spark, golden_dir).count() == 6
    assert jobs.stage_messages(spark, golden_dir).count() == 5
    assert jobs.stage_internet(spark, golden_dir).count() == 4
    assert jobs.align_usage_feeds(spark, golden_dir).count() == 10


def test_fact_rows_match_hand_computed_values(spark, golden_dir):
    fact = jobs.build_fact(spark, golden_dir).orderBy("fact_id").collect()
    assert [r.fact_id for r in fact] == list(range(1, 8))
    got = [tuple(r[c] for c in FACT_COLUMNS if c not in ("fact_id", "date_key")) for r in fact]
    want = [
        (user, plan, dt.date.fromisoformat(month), *[Decimal(v) if isinstance(v, str) else v for v in values])
        for user, month, plan, *values in EXPECTED_FACT
    ]
    assert got == want
    assert [r.date_key for r in fact] == [20241201, 20250101, 20250101, 20250101, 20250201, 20250201, 20250301]


def test_report_for_2025_in_order(spark, golden_dir):
    rows = [tuple(r) for r in jobs.revenue_by_plan(spark, golden_dir).collect()]
    assert rows == EXPECTED_REPORT_2025


def test_dropped_user_months_are_listed_with_reasons(spark, golden_dir):
    rows = {(r.user_id, r.reason) for r in jobs.unbilled_usage(spark, golden_dir).collect()}
    assert rows == {(5, "no_matching_plan"), (6, "no_matching_plan"), (99, "unknown_user")}


def test_idle_users(spark, golden_dir):
    assert {r.user_id for r in jobs.idle_users(spark, golden_dir).collect()} == {7}


def test_feed_combinations(spark, golden_dir):
    rows = {tuple(r[:3]): r.user_months for r in jobs.feed_combination_counts(spark, golden_dir).collect()}
    assert sum(rows.values()) == 10
    assert rows[(True, True, True)] == 1  # user 1 in January
    assert rows[(False, False, True)] == 1  # user 3 in March


def test_cheapest_plan(spark, golden_dir):
    rows = {(r.user_id, r.month_year): (r.cheapest_plan, r.cheapest_revenue) for r in jobs.cheapest_plan_by_user_month(spark, golden_dir).collect()}
    assert rows[(1, dt.date(2025, 1, 1))] == ("basic", Decimal("12.36"))
    assert rows[(3, dt.date(2025, 3, 1))] == ("basic", Decimal("21.00"))
