"""Constraint checks on planted violations (made-up fact rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.plans import quality
from ledgerline.schemas import FACT_COLUMNS, FACT_SCHEMA

JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def fact_row(fact_id, user_id=1, plan="basic", month=JAN, total=Decimal("10.00"), **over):
    key = None if month is None else month.year * 10000 + month.month * 100 + 1
    values = {
        "fact_id": fact_id, "user_id": user_id, "plan_name": plan, "date_key": key, "month_year": month,
        "total_calls": 0, "total_call_minutes": Decimal("0.00"), "total_messages": 0,
        "total_mb_used": Decimal("0.00"), "excess_minutes": Decimal("0.00"), "excess_messages": 0,
        "excess_mb": Decimal("0.00"), "base_revenue": total, "excess_call_revenue": Decimal("0.00"),
        "excess_message_revenue": Decimal("0.00"), "excess_internet_revenue": Decimal("0.00"),
        "total_revenue": total,
    }
    values.update(over)
    return tuple(values[c] for c in FACT_COLUMNS)


def dims(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    plans = spark.createDataFrame([("basic",), ("x" * 51,), ("y" * 50,)], "plan_name string")
    dates = spark.createDataFrame([(20250101,), (20250201,), (20250301,)], "date_key int")
    return users, plans, dates


def test_not_null_reports_each_missing_column(spark):
    rows = [
        fact_row(1, user_id=None),
        fact_row(2, plan=None),
        fact_row(3, date_key=None),
        fact_row(4, month=None),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = sorted((r.fact_id, r.column_name) for r in quality.check_not_null(fact).collect())
    assert got == [(1, "user_id"), (2, "plan_name"), (3, "date_key"), (4, "date_key"), (4, "month_year")]


def test_type_bounds_edges(spark):
    exact_schema = "fact_id bigint, user_id bigint, plan_name string, date_key bigint, month_year date, total_calls bigint, total_call_minutes decimal(20,2), total_messages bigint, total_mb_used decimal(20,2), excess_minutes decimal(20,2), excess_messages bigint, excess_mb decimal(20,2), base_revenue decimal(20,2), excess_call_revenue decimal(20,2), excess_message_revenue decimal(20,2), excess_internet_revenue decimal(20,2), total_revenue decimal(20,2)"
    rows = [
        fact_row(1, plan="y" * 50, base_revenue=Decimal("99999999.99")),
        fact_row(2, plan="x" * 51, base_revenue=Decimal("100000000.00")),
        fact_row(3, user_id=2**31),
    ]
    fact = spark.createDataFrame(rows, exact_schema)
    got = sorted((r.fact_id, r.column_name, r.value) for r in quality.check_type_bounds(fact).collect())
    assert got == [
        (2, "base_revenue", "100000000.00"),
        (2, "plan_name", "x" * 51),
        (3, "user_id", str(2**31)),
    ]


def test_primary_key_allows_same_id_in_other_months(spark):
    rows = [fact_row(1), fact_row(1), fact_row(2, month=JAN), fact_row(2, month=FEB, user_id=2)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    assert [(r.fact_id, r.month_year, r.rows) for r in quality.check_primary_key(fact).collect()] == [(1, JAN, 2)]


def test_usage_key_finds_repeated_user_months(spark):
    rows = [fact_row(1), fact_row(2), fact_row(3, user_id=2)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    assert [(r.user_id, r.rows) for r in quality.check_usage_key_unique(fact).collect()] == [(1, 2)]


def test_foreign_keys_report_unknown_and_null_values(spark):
    rows = [fact_row(1, user_id=9), fact_row(2, plan="ghost"), fact_row(3, date_key=20990101), fact_row(4, user_id=None)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = sorted((r.fact_id, r.column_name, r.value) for r in quality.check_foreign_keys(fact, *dims(spark)).collect())
    assert got == [(1, "user_id", "9"), (2, "plan_name", "ghost"), (3, "date_key", "20990101"), (4, "user_id", None)]


def test_partition_coverage_with_default_ranges(spark):
    rows = [fact_row(1, month=dt.date(2024, 12, 1)), fact_row(2, month=JAN), fact_row(3, month=FEB), fact_row(4, month=MAR), fact_row(5, month=None)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    assert sorted(r.fact_id for r in quality.check_partition_coverage(fact).collect()) == [1, 4, 5]


def test_violations_report_names_every_rule(spark):
    rows = [fact_row(1), fact_row(1), fact_row(2, user_id=2, month=None), fact_row(3, user_id=2, plan="x" * 51, month=MAR)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    found = quality.fact_violations(fact, *dims(spark), ranges=quality.DEFAULT_MONTH_RANGES).collect()
    rules = sorted({(r.rule, r.fact_id) for r in found})
    assert ("primary_key", 1) in rules and ("usage_key", 1) in rules
    assert ("not_null", 2) in rules and ("partition", 2) in rules and ("primary_key", 2) in rules
    assert ("type_bounds", 3) in rules and ("partition", 3) in rules
    assert not any(f == 3 and rule == "foreign_key" for rule, f in rules)


def test_overflowing_totals_are_reported_and_stop_the_fact(spark, tmp_path):
    import os

    import pytest

    from golden import LOADED, write_golden_tables
    from ledgerline import jobs
    from ledgerline.schemas import CALLS_SCHEMA

    folder = write_golden_tables(spark, str(tmp_path / "tables"))
    # Two made-up calls of six billion minutes: each fits decimal(12,2), their sum does not.
    huge = spark.createDataFrame(
        [("1_big_a", 1, JAN, 6e9, LOADED), ("1_big_b", 1, JAN, 6e9, LOADED)], CALLS_SCHEMA
    )
    calls = spark.read.parquet(os.path.join(folder, "calls.parquet")).unionByName(huge)
    calls.coalesce(1).write.parquet(str(tmp_path / "calls_big.parquet"))
    for name in ("plans", "users", "messages", "internet"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).write.parquet(
            str(tmp_path / "big" / f"{name}.parquet")
        )
    spark.read.parquet(str(tmp_path / "calls_big.parquet")).write.parquet(str(tmp_path / "big" / "calls.parquet"))
    big = str(tmp_path / "big")
    found = {(r.column_name, r.value) for r in jobs.check_type_bounds(spark, big).collect()}
    assert ("total_call_minutes", "12000000012.50") in found
    assert any(column == "excess_call_revenue" for column, _ in found)
    with pytest.raises(Exception, match="does not fit"):
        jobs.build_fact(spark, big).collect()
