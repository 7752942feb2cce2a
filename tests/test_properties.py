"""Properties: numbering, feed alignment against the literal joins, sketches
within their error bounds, and laws that tie the jobs together."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import tables_dir
from ledgerline import jobs
from ledgerline.operators.align import align_staged_feeds, align_staged_union, align_usage_feeds
from ledgerline.operators.numbering import assign_sequential_ids
from ledgerline.operators.staging import stage_calls, stage_internet, stage_messages
from ledgerline.sources.parquet import load_tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=5, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=60),
    partitions=st.integers(1, 7),
)
def test_sequential_ids_follow_the_order_for_any_partitioning(spark, keys, partitions):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, v int").repartition(partitions)
    out = assign_sequential_ids(df, [F.col("k").asc_nulls_first()], "id", start=10, tiebreak=[F.col("v")], partitions=partitions)
    rows = out.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(10, 10 + len(keys)))
    expected = sorted(((k is not None, k if k is not None else 0, i) for i, k in enumerate(keys)))
    assert [(r.k, r.v) for r in rows] == [(None if not has else k, i) for has, k, i in expected]


def test_one_shuffle_alignment_equals_the_full_joins(spark):
    t = load_tables(spark, tables_dir("odd"))
    staged = stage_calls(t["calls"]), stage_messages(t["messages"]), stage_internet(t["internet"])
    literal = align_staged_feeds(*staged)
    assert _same(align_usage_feeds(t["calls"], t["messages"], t["internet"]), literal)
    assert _same(align_staged_union(*staged), literal)


def test_fact_conserves_billed_usage_and_revenue_parts_add_up(spark):
    fact = jobs.build_fact(spark, tables_dir("odd"))
    bad = fact.filter(
        F.col("total_revenue")
        != F.col("base_revenue") + F.col("excess_call_revenue") + F.col("excess_message_revenue") + F.col("excess_internet_revenue")
    )
    assert bad.count() == 0
    recon = jobs.usage_reconciliation(spark, tables_dir("odd")).collect()
    for r in recon:
        assert r.billed_calls + r.unbilled_calls >= r.staged_calls


def test_approximate_distinct_users_within_ten_percent(spark):
    fact = jobs.build_fact(spark, tables_dir("sf0.01"))
    exact = fact.groupBy("plan_name", "month_year").agg(F.count_distinct("user_id").alias("n"))
    approx = jobs.approx_distinct_users_by_plan(spark, tables_dir("sf0.01"))
    joined = approx.join(exact, ["plan_name", "month_year"]).collect()
    assert joined
    for r in joined:
        assert abs(r.approx_users - r.n) <= 0.1 * r.n


def test_call_duration_quantiles_lie_within_rank_tolerance(spark):
    calls = load_tables(spark, tables_dir("sf0.01"))["calls"].filter(
        F.col("call_date").isNotNull() & F.col("duration").isNotNull()
    )
    by_month = {}
    for r in calls.select(F.trunc("call_date", "month").alias("m"), "duration").collect():
        by_month.setdefault(r.m, []).append(r.duration)
    for r in jobs.approx_call_duration_quantiles(spark, tables_dir("sf0.01")).collect():
        values = sorted(by_month[r.month_year])
        n = len(values)
        assert r.calls == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)


def test_revenue_by_plan_year_agrees_with_the_yearly_report(spark):
    yearly = {r.plan_name: tuple(r)[2:] for r in jobs.revenue_by_plan_year(spark, tables_dir("sf0.001")).collect() if r.year == 2025}
    report = {r.plan_name: tuple(r)[1:] for r in jobs.revenue_by_plan(spark, tables_dir("sf0.001")).collect()}
    assert yearly == report


def test_report_order_is_average_descending_then_name(spark):
    rows = jobs.revenue_by_plan(spark, tables_dir("sf0.01")).collect()
    keys = [(-r.ingreso_promedio, r.plan_name) for r in rows]
    assert keys == sorted(keys)


def test_history_current_rows_equal_the_dimension(spark):
    history = jobs.user_plan_history(spark, tables_dir("odd"))
    current = history.filter("is_current").select(*[c for c in history.columns if c not in ("valid_from", "valid_to", "is_current")])
    assert _same(current, jobs.dim_users(spark, tables_dir("odd")))


_keys = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.sampled_from(["2025-01-10", "2025-02-10"])))


@settings(max_examples=8, deadline=None)
@given(
    calls=st.lists(st.tuples(_keys, st.one_of(st.none(), st.sampled_from([0.0, 1.25, -2.0]))), max_size=8),
    messages=st.lists(_keys, max_size=8),
    sessions=st.lists(st.tuples(_keys, st.one_of(st.none(), st.sampled_from([0.0, 10.5]))), max_size=8),
)
def test_alignment_equals_the_joins_on_generated_feeds(spark, calls, messages, sessions):
    import datetime as dt

    def day(v):
        return None if v is None else dt.date.fromisoformat(v)

    c = spark.createDataFrame([(u, day(d), x) for (u, d), x in calls], "user_id bigint, call_date date, duration double")
    m = spark.createDataFrame([(u, day(d)) for u, d in messages], "user_id bigint, message_date date")
    i = spark.createDataFrame([(u, day(d), x) for (u, d), x in sessions], "user_id bigint, session_date date, mb_used double")
    literal = align_staged_feeds(stage_calls(c), stage_messages(m), stage_internet(i))
    assert _same(align_usage_feeds(c, m, i), literal)


def test_revenue_quantiles_lie_within_rank_tolerance(spark):
    fact = jobs.build_fact(spark, tables_dir("sf0.01")).filter(
        (F.year("month_year") == 2025) & F.col("total_revenue").isNotNull()
    )
    by_plan = {}
    for r in fact.select("plan_name", "total_revenue").collect():
        by_plan.setdefault(r.plan_name, []).append(r.total_revenue)
    rows = jobs.approx_revenue_quantiles_by_plan(spark, tables_dir("sf0.01")).collect()
    assert {r.plan_name for r in rows} == set(by_plan)
    for r in rows:
        values = sorted(by_plan[r.plan_name])
        n = len(values)
        assert r.fact_rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)
