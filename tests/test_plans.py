"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from support import tables_dir
from ledgerline import jobs
from ledgerline.operators import spreading
from ledgerline.plans import monitoring
from ledgerline.schemas import CALLS
from ledgerline.sources.parquet import load_tables
from ledgerline.sources.warehouse import Warehouse


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_alignment_shuffles_once_and_reads_only_needed_columns(spark):
    t = load_tables(spark, tables_dir("sf0.01"))
    text = plan_text(jobs._aligned(t), "simple")
    assert text.count("Exchange") == 1
    assert "ReadSchema: struct<user_id:bigint,call_date:date,duration:double>" in text
    assert "partial_count" in text


def test_report_prunes_months_and_reads_two_columns(spark, tmp_path):
    text = plan_text(jobs.revenue_by_plan(spark, tables_dir("sf0.001"), Warehouse(str(tmp_path / "wh"))))
    assert "PartitionFilters: [isnotnull(month_year" in text
    assert "(month_year#" in text and ">= 2025-01-01" in text and "< 2026-01-01" in text
    assert "ReadSchema: struct<plan_name:string,total_revenue:decimal(12,2)>" in text
    assert "BroadcastHashJoin" in text


def test_month_range_read_touches_only_its_partitions(spark, tmp_path):
    df = jobs.fact_month_range(spark, tables_dir("sf0.001"), Warehouse(str(tmp_path / "wh")))
    text = plan_text(df)
    assert ">= 2025-01-01" in text and "< 2025-03-01" in text and "PartitionFilters" in text


def test_tariffs_are_broadcast_to_customers(spark):
    text = plan_text(jobs.monthly_usage(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "plan_name" in text


def test_top_callers_limit_each_task_before_the_shuffle(spark):
    text = plan_text(jobs.top_callers_by_month(spark, tables_dir("sf0.01")), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_repricing_needs_no_join(spark):
    text = plan_text(jobs.cheapest_plan_by_user_month(spark, tables_dir("sf0.01")), "simple")
    assert "Join" not in text and "CartesianProduct" not in text


def test_profile_of_a_larger_feed_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_PARTITION", 10)
    rows = spark.range(370).selectExpr(
        "string(id % 350) AS call_id", "id % 5 AS user_id", "DATE'2025-01-01' AS call_date", "1.5D AS duration",
        "TIMESTAMP'2025-01-02 00:00:00' AS loaded_at",
    )
    known = spark.range(4).withColumnRenamed("id", "user_id")
    profile = monitoring._feed_profile(rows, CALLS, known)
    assert "37), REPARTITION_BY_NUM" in plan_text(profile, "simple")
    (row,) = profile.collect()
    # The last 20 rows repeat the ids, users and values of the first 20.
    assert (row.rows, row.distinct_records, row.exact_repeat_rows, row.unknown_user_rows) == (370, 350, 20, 74)
