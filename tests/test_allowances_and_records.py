"""Allowance alerts from streams, usage on the plan of the day and records of subscribers."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F
from support import as_multiset, assert_same_rows, duck, tables_dir

from ledgerline import jobs
from ledgerline.operators import spreading
from ledgerline.plans import allowances, erasure, history_billing, subscriber_records
from ledgerline.sources.parquet import load_tables
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import alerts
from ledgerline.streaming.ingest import read_feed_stream


def test_alerts_do_not_depend_on_batches_order_or_restarts(spark, tmp_path):
    folder = tables_dir("odd")
    want = duck(allowances.ALLOWANCE_ALERTS_SQL, folder)
    assert want
    assert_same_rows(jobs.stream_allowance_alerts(spark, folder).collect(), want, "one batch")

    tables = load_tables(spark, folder)
    wh = Warehouse(str(tmp_path / "wh"))
    # Files arrive in no order of time, over two runs and several batches each.
    for part in (0, 1):
        for name in allowances.RESOURCES:
            rows = tables[name].where(F.abs(F.hash("loaded_at")) % 2 == part)
            rows.repartition(2).write.mode("append").parquet(str(tmp_path / name))
        feeds = {
            name: read_feed_stream(spark, str(tmp_path / name), tables[name].schema, max_files_per_trigger=1)
            for name in allowances.RESOURCES
        }
        found = alerts.stream_allowance_alerts(spark, wh, feeds, tables["users"], tables["plans"])
    assert_same_rows(found.collect(), want, "many batches")


def test_a_total_that_falls_keeps_its_alert(spark):
    # Made-up arrivals: 150 minutes on the first day, 100 of them taken back on the next.
    rows = [("2025-01-02 10:00:00", 9_000), ("2025-01-02 12:00:00", 6_000), ("2025-01-03 09:00:00", -10_000), ("2025-01-04 09:00:00", 9_900)]
    arrivals = spark.createDataFrame([(1, "2025-01-01", "minutes", *r) for r in rows], "user_id bigint, month_year string, resource string, at string, amount bigint")
    arrivals = arrivals.select("user_id", F.to_date("month_year").alias("month_year"), "resource", F.to_timestamp("at").alias("loaded_at"), "amount")
    for allowance, at, used in ((100, "2025-01-02 12:00:00", 150), (149, "2025-01-02 12:00:00", 150), (0, "2025-01-02 10:00:00", 90)):
        limits = spark.createDataFrame([(1, "minutes", allowance)], "user_id bigint, resource string, allowance int")
        (row,) = allowances.allowance_alerts(arrivals, limits).collect()
        assert (str(row.exceeded_at), row.used) == (at, used)
    limits = spark.createDataFrame([(1, "minutes", 150)], "user_id bigint, resource string, allowance int")
    assert allowances.allowance_alerts(arrivals, limits).count() == 0


def test_alerts_of_more_arrivals_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_PARTITION", 10)
    arrivals = spark.range(370).selectExpr(
        "id % 7 AS user_id", "DATE'2025-01-01' AS month_year", "'minutes' AS resource",
        "timestamp_seconds(1735700000 + 9000 * id) AS loaded_at", "100L AS amount",
    )
    limits = spark.createDataFrame([(user, "minutes", 20) for user in range(7)], "user_id bigint, resource string, allowance int")
    alerts_found = allowances.allowance_alerts(arrivals, limits)
    assert "37), REPARTITION_BY_NUM" in alerts_found._jdf.queryExecution().executedPlan().toString()
    assert {(row.user_id, row.used) for row in alerts_found.collect()} == {(user, 21) for user in range(7)}


def test_usage_on_the_plan_of_the_day_equals_a_lookup_per_call(spark):
    for name in ("odd", "sf0.001"):
        folder = tables_dir(name)
        got = jobs.usage_on_plan_of_day(spark, folder).collect()
        assert_same_rows(got, duck(history_billing.USAGE_ON_PLAN_OF_DAY_SQL, folder), name)


def test_records_of_subscribers_are_those_that_erasure_removes(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    folder = tables_dir("sf0.001")
    jobs.warehouse_refresh(spark, folder, wh)
    other = load_tables(spark, folder)["calls"].where("user_id > 1000").agg(F.min("user_id")).first()[0]
    ids = spark.createDataFrame([(1000,), (other,), (other,), (-5,), (None,)], "user_id bigint")
    records = subscriber_records.subscriber_records(spark, wh, ids).collect()
    assert {r.user_id for r in records} == {1000, other}
    calls = [json.loads(r.record) for r in records if r.table_name == "raw.calls"]
    assert all(set(c) == {"call_id", "user_id", "call_date", "duration", "loaded_at"} for c in calls)
    stored = load_tables(spark, folder)["calls"].where(f"coalesce(cast(user_id AS string), substring_index(call_id, '_', 1)) IN ('1000', '{other}')")
    assert Counter(c["call_id"] for c in calls) == Counter(r.call_id for r in stored.collect())
    counts = Counter(r.table_name for r in records)
    erased = {r.table_name: r.rows_erased for r in erasure.erase_subscribers(spark, wh, ids).collect()}
    assert erased == {name: counts[name] for name in erased} and as_multiset([(counts["stage_calls"] > 0,)]) == as_multiset([(True,)])
