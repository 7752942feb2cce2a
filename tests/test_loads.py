"""Raw landing: batch audit, appends, retries and repeatable loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import as_multiset, tables_dir
from ledgerline.functions.columns import instant_from_micros
from ledgerline.plans import incremental, ingest
from ledgerline.sources import raw
from ledgerline.sources.parquet import load_table, table_path
from ledgerline.sources.warehouse import Warehouse


def test_load_audit_cuts_file_order_batches(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    path = table_path(tables_dir("sf0.01"), "calls")
    rows = spark.read.parquet(path).count()
    audit = sorted(tuple(r) for r in ingest.ingest_parquet(spark, path, "calls", wh).collect())
    full, rest = divmod(rows, 10_000)
    expected = [("calls", k, 10_000) for k in range(1, full + 1)]
    if rest:
        expected.append(("calls", full + 1, rest))
    assert sorted(audit, key=lambda r: r[1]) == expected
    assert wh.read(spark, "raw.calls").count() == rows
    ingest.ingest_parquet(spark, path, "calls", wh)
    assert wh.read(spark, "raw.calls").count() == 2 * rows


def test_load_audit_positions_follow_the_file(spark, tmp_path):
    # Made-up rows: 25 ids written in one file, in order.
    path = str(tmp_path / "ids.parquet")
    spark.range(25).coalesce(1).write.parquet(path)
    audit = ingest.load_audit(spark.read.parquet(path), "ids", batch_size=10)
    assert sorted(tuple(r) for r in audit.collect()) == [("ids", 1, 10), ("ids", 2, 10), ("ids", 3, 5)]


def test_empty_file_lands_nothing(spark, tmp_path):
    path = str(tmp_path / "empty.parquet")
    spark.createDataFrame([], "a int").write.parquet(path)
    wh = Warehouse(str(tmp_path / "wh"))
    assert ingest.ingest_parquet(spark, path, "empty", wh).count() == 0
    assert not wh.exists(spark, "raw.empty")


def test_retries_wait_then_succeed():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("connection reset")
        return "done"

    assert ingest.with_retries(flaky, sleep=waits.append) == "done"
    assert len(calls) == 3 and waits == [2.0, 2.0]
    assert [ingest.wait_after(n) for n in range(1, 8)] == [2, 2, 4, 8, 16, 30, 30]


def test_retries_raise_the_last_error():
    errors = iter([ValueError("first"), ValueError("second"), ValueError("third")])

    def always_fails():
        raise next(errors)

    with pytest.raises(ValueError, match="third"):
        ingest.with_retries(always_fails, sleep=lambda _: None)


def test_repeatable_load_never_duplicates(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    internet = load_table(spark, tables_dir("sf0.001"), "internet")
    n = internet.count()
    first = ingest.load_repeatable(spark, internet, wh, "internet", "load-a", sleep=lambda _: None)
    assert first.count() == n
    ingest.load_repeatable(spark, internet.limit(5), wh, "internet", "load-b", sleep=lambda _: None)
    again = ingest.load_repeatable(spark, internet, wh, "internet", "load-a", sleep=lambda _: None)
    assert again.count() == n
    assert again.drop("load_id").exceptAll(internet).count() == 0
    assert spark.read.parquet(wh.path("raw.internet")).count() == n + 5


def test_watermark_runs_load_each_row_once(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    messages = load_table(spark, tables_dir("odd"), "messages")
    latest = instant_from_micros(messages.agg(F.unix_micros(F.max("loaded_at"))).collect()[0][0])
    cut = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
    incremental.ingest_since_watermark(spark, wh, messages, "messages", cut)
    incremental.ingest_since_watermark(spark, wh, messages, "messages", cut)
    out = incremental.ingest_since_watermark(spark, wh, messages, "messages", latest)
    assert out.count() == messages.count()
    assert out.exceptAll(messages).count() == 0 and messages.exceptAll(out).count() == 0


def test_merging_staged_calls_equals_full_rebuild_and_repeats_are_noops(spark, tmp_path):
    from ledgerline.operators.staging import stage_calls

    wh = Warehouse(str(tmp_path / "wh"))
    calls = load_table(spark, tables_dir("odd"), "calls")
    cut = F.lit(dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    incremental.merge_staged_calls(spark, wh, calls.filter(F.col("loaded_at") < cut), "before")
    later = calls.filter(F.col("loaded_at") >= cut)
    incremental.merge_staged_calls(spark, wh, later, "after")
    merged = incremental.merge_staged_calls(spark, wh, later, "after")
    full = stage_calls(calls)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_merge_interrupted_before_its_ledger_entry_is_not_applied_twice(spark, tmp_path, monkeypatch):
    from ledgerline.operators.staging import stage_calls

    wh = Warehouse(str(tmp_path / "wh"))
    calls = load_table(spark, tables_dir("sf0.001"), "calls")
    cut = F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    incremental.merge_staged_calls(spark, wh, calls.filter(F.col("loaded_at") < cut), "first")
    later = calls.filter(F.col("loaded_at") >= cut)
    real_record = incremental.record_increment

    def crash(*args, **kwargs):
        raise RuntimeError("lost before the ledger entry")  # made-up failure for the test

    monkeypatch.setattr(incremental, "record_increment", crash)
    with pytest.raises(RuntimeError):
        incremental.merge_staged_calls(spark, wh, later, "second")
    monkeypatch.setattr(incremental, "record_increment", real_record)
    merged = incremental.merge_staged_calls(spark, wh, later, "second")
    full = stage_calls(calls)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_repeatable_load_survives_two_failed_writes(spark, tmp_path):
    from pyspark.sql.functions import udf

    counter = tmp_path / "failures"
    counter.write_text("0")
    counter_path = str(counter)

    @udf("bigint")
    def fail_twice(user_id):
        # A made-up fault for the test: the first two write jobs die mid-way.
        done = int(open(counter_path).read())
        if done < 2:
            with open(counter_path, "w") as f:
                f.write(str(done + 1))
            raise OSError("executor lost")
        return user_id

    wh = Warehouse(str(tmp_path / "wh"))
    internet = load_table(spark, tables_dir("sf0.001"), "internet")
    flaky = internet.withColumn("user_id", fail_twice("user_id"))
    waits = []
    out = ingest.load_repeatable(spark, flaky, wh, "internet", "load-a", sleep=waits.append)
    assert waits == [2.0, 2.0]
    assert out.count() == internet.count()
    assert out.drop("load_id").exceptAll(internet).count() == 0


def test_a_bad_file_does_not_stop_its_delivery(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    folder = tables_dir("odd")
    good = {name: table_path(folder, name) for name in ("users", "calls")}
    rows = {name: spark.read.parquet(path).count() for name, path in good.items()}
    missing = str(tmp_path / "missing.parquet")
    waits = []
    for _ in range(2):
        log = ingest.load_delivery(spark, wh, "d1", {"gone": missing} | good, sleep=waits.append)
        assert [tuple(r) for r in log.collect()] == [
            ("gone", 1, False, 0, 2),
            ("gone", 2, False, 0, 2),
            ("gone", 3, False, 0, None),
            ("users", 1, True, rows["users"], None),
            ("calls", 1, True, rows["calls"], None),
        ]
        assert wh.read(spark, "raw.calls").count() == rows["calls"]
    assert waits == [2, 2, 2, 2]
    ingest.load_delivery(spark, wh, "d2", {"calls": good["calls"]})
    # The same delivery, now without its calls file, takes only its own rows back.
    ingest.load_delivery(spark, wh, "d1", {"calls": missing}, sleep=waits.append)
    assert wh.read(spark, "raw.calls").count() == rows["calls"]


def test_columns_are_matched_by_name_and_changed_types_refused(spark, tmp_path):
    # Made-up deliveries with a missing, a new and reordered columns.
    first = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, name string")
    second = spark.createDataFrame([("x", 2.5, 2)], "home string, cost double, id bigint")
    want = {(1, "a", None, None): 2, (2, None, 2.5, "x"): 1}
    for order in ((first, second), (second, first)):
        wh = Warehouse(str(tmp_path / f"wh-{order[0].columns[0]}"))
        for number, rows in enumerate(order):
            raw.append_by_name(rows, wh, "things", f"load-{number}")
        stored = raw.read_raw(spark, wh, "things", raw.stored_columns(spark, wh, "things"))
        assert as_multiset(stored.select("id", "name", "cost", "home").collect()) == want
        with pytest.raises(raw.ColumnTypeChanged, match="cost"):
            raw.append_by_name(second.withColumn("cost", F.lit("2")), wh, "things", "load-2")
        assert wh.read(spark, "raw.things").count() == 3
