"""Report semantics on made-up fact rows: NULL bills, ties, the top-20 cut,
and dimension upserts for several cutoffs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import tables_dir
from ledgerline.plans import dimensions, reports
from ledgerline.plans.incremental import upsert_dimension_table
from ledgerline.sources.parquet import load_table
from ledgerline.sources.warehouse import Warehouse

JAN = dt.date(2025, 1, 1)


def facts(spark, rows):
    return spark.createDataFrame(
        [(p, JAN if m is None else m, None if r is None else Decimal(r)) for p, r, m in rows],
        "plan_name string, month_year date, total_revenue decimal(12,2)",
    )


def plans(spark, names):
    return spark.createDataFrame([(n,) for n in names], "plan_name string")


def test_null_bills_are_skipped_by_mean_and_sum_but_counted(spark):
    fact = facts(spark, [("a", "1", None), ("a", "1", None), ("a", "0", None), ("a", None, None)])
    row = reports.revenue_by_plan(fact, plans(spark, ["a"]), 2025).collect()[0]
    assert (row.ingreso_promedio, row.ingreso_total, row.total_registros) == (
        Decimal("0.666667"),
        Decimal("2.00"),
        4,
    )


def test_ties_go_by_name_and_null_averages_last(spark):
    fact = facts(spark, [("b", "5", None), ("a", "5", None), ("c", None, None), ("d", "9", None)])
    names = [r.plan_name for r in reports.revenue_by_plan(fact, plans(spark, ["a", "b", "c", "d"]), 2025).collect()]
    assert names == ["d", "a", "b", "c"]


def test_other_years_and_unknown_plans_are_left_out(spark):
    fact = facts(spark, [("a", "5", dt.date(2024, 12, 1)), ("a", "7", None), ("ghost", "9", None)])
    rows = reports.revenue_by_plan(fact, plans(spark, ["a"]), 2025).collect()
    assert [(r.plan_name, r.total_registros) for r in rows] == [("a", 1)]


def test_top_plans_keeps_the_first_twenty(spark):
    names = [f"p{i:02d}" for i in range(25)]
    fact = facts(spark, [(n, str(i), None) for i, n in enumerate(names)])
    report = reports.revenue_by_plan(fact, plans(spark, names), 2025)
    top = [r.plan_name for r in reports.top_plans(report).collect()]
    assert top == [f"p{i:02d}" for i in range(24, 4, -1)]


@pytest.mark.parametrize("cutoff", ["2019-01-01", "2024-06-01", "2025-01-01", "2030-01-01"])
def test_upserting_later_versions_equals_a_full_rebuild(spark, tmp_path, cutoff):
    users = load_table(spark, tables_dir("odd"), "users")
    mark = F.lit(dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc))
    wh = Warehouse(str(tmp_path / "wh"))
    dimensions.dim_users(users.filter(F.col("updated_at") < mark)).write.parquet(wh.path("gold.dim_users"))
    batch = users.filter(F.col("updated_at") >= mark)
    full = dimensions.dim_users(users)
    for _ in range(2):
        result = upsert_dimension_table(spark, wh, "gold.dim_users", batch)
        assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0
