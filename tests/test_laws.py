"""Laws that tie the jobs together, checked on the copy with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import tables_dir
from ledgerline import jobs
from ledgerline.schemas import ALIGNED_COLUMNS

ODD = tables_dir("odd")


def test_history_versions_tile_time_without_overlap(spark):
    history = jobs.user_plan_history(spark, ODD)
    nxt = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    gaps = history.withColumn("_next", nxt).filter(~F.col("valid_to").eqNullSafe(F.col("_next")))
    assert gaps.count() == 0
    current = history.filter("is_current").groupBy("user_id").count()
    assert current.filter(F.col("count") != 1).count() == 0
    assert current.count() == history.select("user_id").distinct().count()


def test_calendar_covers_every_fact_date_key(spark):
    calendar = jobs.dim_date(spark, ODD)
    assert calendar.select("date_key").distinct().count() == calendar.count()
    fact = jobs.build_fact(spark, ODD).filter(F.col("date_key").isNotNull())
    missing = fact.join(calendar, "date_key", "left_anti")
    assert missing.count() == 0


def test_unbilled_and_billed_user_months_make_up_the_aligned_rows(spark):
    aligned = jobs.align_usage_feeds(spark, ODD)
    unbilled = jobs.unbilled_usage(spark, ODD).select(*ALIGNED_COLUMNS)
    billed = jobs.monthly_usage(spark, ODD).select(*ALIGNED_COLUMNS).distinct()
    union = unbilled.unionByName(billed)
    assert aligned.exceptAll(union).count() == 0 and union.exceptAll(aligned).count() == 0


def test_idle_users_have_no_bill_in_the_year(spark):
    idle = jobs.idle_users(spark, ODD)
    billed_2025 = jobs.build_fact(spark, ODD).filter(F.year("month_year") == 2025)
    overlap = idle.join(billed_2025, idle["user_id"] == billed_2025["user_id"], "left_semi")
    assert idle.count() > 0 and overlap.count() == 0


def test_dimension_keys_are_unique(spark):
    users = jobs.dim_users(spark, ODD)
    assert users.select("user_id").distinct().count() == users.count()
    plans = jobs.dim_plans(spark, ODD)
    assert plans.select("plan_name").distinct().count() == plans.count()


def test_feed_combinations_sum_to_the_aligned_rows(spark):
    combos = jobs.feed_combination_counts(spark, ODD)
    total = combos.agg(F.sum("user_months")).collect()[0][0]
    assert total == jobs.align_usage_feeds(spark, ODD).count()
    assert combos.filter(~(F.col("has_calls") | F.col("has_messages") | F.col("has_internet"))).count() == 0


def test_billed_plus_unbilled_equals_staged_with_one_customer_row_each(spark, tmp_path):
    from golden import write_golden_tables

    folder = write_golden_tables(spark, str(tmp_path / "golden"))
    for r in jobs.usage_reconciliation(spark, folder).collect():
        for measure in ("calls", "minutes", "messages", "mb"):
            staged, billed, lost = r[f"staged_{measure}"], r[f"billed_{measure}"], r[f"unbilled_{measure}"]
            assert billed + lost == staged, (r.month_year, measure)
