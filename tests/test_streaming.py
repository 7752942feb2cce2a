"""Streaming jobs stopped and restarted as files keep arriving."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from support import tables_dir
from ledgerline import jobs
from ledgerline.operators.staging import stage_calls
from ledgerline.schemas import CALLS_SCHEMA
from ledgerline.sources.parquet import load_table
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.ingest import stream_feed_to_raw
from ledgerline.streaming.staging import stream_stage_calls


def _arrivals(spark, calls, folder, cuts):
    """Split the feed by arrival time into files written in arrival order."""
    bounds = [None, *cuts, None]
    parts = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi))
        path = os.path.join(folder, f"part{i}")
        calls.filter(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _move_in(spark, part, source_dir, name):
    df = spark.read.schema(CALLS_SCHEMA).parquet(part)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(str(source_dir), "tmp_" + name))
    produced = [f for f in os.listdir(os.path.join(str(source_dir), "tmp_" + name)) if f.endswith(".parquet")]
    os.replace(
        os.path.join(str(source_dir), "tmp_" + name, produced[0]),
        os.path.join(str(source_dir), f"{name}.parquet"),
    )


def test_stream_ingest_and_staging_survive_restarts(spark, tmp_path):
    calls = load_table(spark, tables_dir("odd"), "calls")
    parts = _arrivals(spark, calls, str(tmp_path / "parts"), ["2024-12-01", "2025-03-01"])
    source = tmp_path / "incoming"
    source.mkdir()
    wh, raw_ckpt = Warehouse(str(tmp_path / "wh")), str(tmp_path / "raw_ckpt")
    stg, stg_ckpt = str(tmp_path / "stg_calls"), str(tmp_path / "stg_ckpt")
    for i, part in enumerate(parts):
        _move_in(spark, part, source, f"calls_{i}")
        landed = stream_feed_to_raw(
            spark, str(source), CALLS_SCHEMA, wh, "calls", raw_ckpt, "calls_*.parquet", max_files_per_trigger=1
        )
        staged = stream_stage_calls(spark, str(source), stg, stg_ckpt, "calls_*.parquet", max_files_per_trigger=1)
    assert landed.exceptAll(calls).count() == 0 and calls.exceptAll(landed).count() == 0
    full = stage_calls(calls)
    assert staged.exceptAll(full).count() == 0 and full.exceptAll(staged).count() == 0
    again = stream_feed_to_raw(spark, str(source), CALLS_SCHEMA, wh, "calls", raw_ckpt, "calls_*.parquet")
    assert again.count() == calls.count()


def test_a_table_streams_from_one_file_or_from_a_folder(spark, tmp_path):
    calls = load_table(spark, tables_dir("sf0.001"), "calls")
    calls.repartition(3).write.parquet(str(tmp_path / "tables" / "calls.parquet"))
    from_folder = jobs.stream_ingest_usage(spark, str(tmp_path / "tables"))
    from_file = jobs.stream_ingest_usage(spark, tables_dir("sf0.001"))
    assert from_folder.exceptAll(from_file).count() == 0 and from_folder.count() == from_file.count() == calls.count()
