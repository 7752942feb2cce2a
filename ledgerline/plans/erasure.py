"""Erasing subscribers from every layer of a warehouse.

Each table is joined with the ids once, and only the partitions that hold rows
to erase are written again, from a checkpoint that has the kept rows alone. A
repeated run, also after a failure, finishes what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import publish
from ledgerline.plans.incremental import _materialise, _month_in
from ledgerline.plans.refresh import DIM_USERS, stage_feeds
from ledgerline.schemas import FEEDS, Feed
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.raw import LOAD_ID, clear_load, read_raw, stored_columns
from ledgerline.sources.warehouse import Warehouse


def owner(feed: Feed | None = None) -> Column:
    """The subscriber a row belongs to, as text. A feed's row without a user
    belongs to the one its record id starts with, up to the last ``_``."""
    user = F.col("user_id").cast("string")
    return F.coalesce(user, F.regexp_extract(feed.record_id, "^(.*)_[^_]*$", 1)) if feed else user


def _erase(
    warehouse: Warehouse, name: str, rows: DataFrame, whose: Column, ids: DataFrame, partition: str | None
) -> tuple[tuple, list]:
    """Erase from one table. Returns its line of the report and the partitions
    that are left without rows but still hold their old files."""
    flagged = rows.withColumn("_owner", whose).join(ids, "_owner", "left")
    part = F.col(partition) if partition else F.lit(None)
    counts = (
        flagged.groupBy(part.alias("part"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("_listed").alias("erased"))
        .collect()
    )
    before, erased = sum(c.rows for c in counts), sum(c.erased for c in counts)
    if erased:
        kept = flagged.filter(F.col("_listed").isNull())
        if partition:
            kept = kept.filter(_month_in(F.col(partition), {c.part for c in counts if c.erased}))
        kept = _materialise(kept.select(*rows.columns))
        writer = kept.write.mode("overwrite")
        if partition:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition)
        writer.parquet(warehouse.path(name))
    emptied = [c.part for c in counts if partition and c.rows == c.erased]
    return (name, before, erased, before - erased), emptied


def erase_subscribers(spark: SparkSession, warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Remove all rows of the users in ``user_ids`` (column ``user_id``) from
    the raw, staged and published tables, and count them per table. The
    staged feeds are rolled up again from the raw rows that remain."""
    ensure_checkpoint_dir(spark)
    ids = _materialise(
        user_ids.select(F.col("user_id").cast("string").alias("_owner"), F.lit(True).alias("_listed"))
        .filter(F.col("_owner").isNotNull())
        .distinct()
    )
    report = []
    for table in (*FEEDS, "users"):
        columns = stored_columns(spark, warehouse, table)
        rows = warehouse.read(spark, f"raw.{table}", columns.add(LOAD_ID, "string"))
        line, emptied = _erase(warehouse, f"raw.{table}", rows, owner(FEEDS.get(table)), ids, LOAD_ID)
        for load_id in emptied:
            clear_load(spark, warehouse, table, load_id)
        report.append(line)
    stage_feeds(
        spark,
        warehouse,
        {feed: read_raw(spark, warehouse, feed, stored_columns(spark, warehouse, feed)) for feed in FEEDS},
    )
    report.append(_erase(warehouse, DIM_USERS, warehouse.read(spark, DIM_USERS), owner(), ids, None)[0])
    for name in (publish.FACT_TABLE, publish.REJECT_TABLE):
        if not warehouse.exists(spark, name):
            report.append((name, 0, 0, 0))
            continue
        rows = warehouse.read(spark, name)
        line, emptied = _erase(warehouse, name, rows, owner(), ids, "month_year")
        publish.empty_months(spark, warehouse.path(name), emptied, rows.schema)
        report.append(line)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
    )
