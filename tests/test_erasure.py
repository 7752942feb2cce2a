"""Erasing subscribers from a warehouse."""

from __future__ import annotations

from pyspark.sql import functions as F

from support import as_multiset, tables_dir
from ledgerline import jobs
from ledgerline.operators.staging import stage_calls
from ledgerline.plans import erasure, publish, refresh
from ledgerline.plans.incremental import read_staged
from ledgerline.sources.parquet import load_tables
from ledgerline.sources.warehouse import Warehouse


def test_erased_subscribers_leave_no_row_and_others_stay(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    folder = tables_dir("sf0.001")
    t = load_tables(spark, folder)
    jobs.warehouse_refresh(spark, folder, wh)
    ids = [1000, *[r.user_id for r in t["users"].select("user_id").distinct().orderBy("user_id").limit(5).collect()]]
    listed = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    fact_before = as_multiset(publish.read_fact(spark, wh).filter(~F.col("user_id").isin(ids)).collect())

    report = {r.table_name: r for r in erasure.erase_subscribers(spark, wh, listed).collect()}
    assert len(report) == 7
    assert all(r.rows_before == r.rows_erased + r.rows_after for r in report.values())
    theirs = F.coalesce(F.col("user_id").cast("string"), F.substring_index("call_id", "_", 1)).isin([str(i) for i in ids])
    kept = t["calls"].filter(~theirs)
    assert report["raw.calls"].rows_after == kept.count() < report["raw.calls"].rows_before
    columns = t["calls"].columns
    assert as_multiset(wh.read(spark, "raw.calls").select(*columns).collect()) == as_multiset(kept.collect())
    assert as_multiset(read_staged(spark, wh, "calls").collect()) == as_multiset(stage_calls(kept).collect())
    assert as_multiset(publish.read_fact(spark, wh).collect()) == fact_before
    assert wh.read(spark, refresh.DIM_USERS).filter(F.col("user_id").isin(ids)).count() == 0

    again = erasure.erase_subscribers(spark, wh, listed).collect()
    assert all(r.rows_erased == 0 and r.rows_before == report[r.table_name].rows_after for r in again)
    # Everyone else goes too: emptied partitions must not keep their old files.
    rest = erasure.erase_subscribers(spark, wh, t["users"]).collect()
    assert {r.table_name: r.rows_after for r in rest}[publish.FACT_TABLE] == 0
    assert {r.table_name: r.rows_after for r in rest}["raw.users"] == wh.read(spark, "raw.users").count() == 0
