"""Everything a warehouse stores about given subscribers, to answer access requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import publish
from ledgerline.plans.erasure import owner
from ledgerline.plans.incremental import STAGED_TABLES, read_staged
from ledgerline.plans.refresh import DIM_USERS
from ledgerline.schemas import FEEDS
from ledgerline.sources.raw import read_raw, stored_columns
from ledgerline.sources.warehouse import Warehouse


def subscriber_records(spark: SparkSession, warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """One row per stored row of the users in ``user_ids`` (column ``user_id``):
    ``user_id``, ``table_name``, ``record_id`` and the whole row as JSON.

    Raw, staged and published tables are searched, and none is changed. A raw usage
    row without a user belongs to the one its record id names, as for erasure, so
    each table has as many rows here as an erasure would remove.
    """
    ids = user_ids.where("user_id IS NOT NULL").select(
        F.col("user_id").cast("bigint").alias("_id"), F.col("user_id").cast("string").alias("_owner")
    ).distinct()

    def of(name: str, rows: DataFrame, feed: str | None = None) -> DataFrame:
        record_id = F.col(FEEDS[feed].record_id) if feed else F.lit(None).cast("string")
        record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        found = rows.select(owner(FEEDS.get(feed)).alias("_owner"), record_id.alias("record_id"), record.alias("record"))
        return found.join(ids, "_owner").select(F.col("_id").alias("user_id"), F.lit(name).alias("table_name"), "record_id", "record")

    parts = []
    for table in (*FEEDS, "users"):
        rows = read_raw(spark, warehouse, table, stored_columns(spark, warehouse, table))
        parts.append(of(f"raw.{table}", rows, table if table in FEEDS else None))
    parts += [of(f"stage_{feed}", read_staged(spark, warehouse, feed)) for feed in STAGED_TABLES]
    for name in (DIM_USERS, publish.FACT_TABLE, publish.REJECT_TABLE):
        if warehouse.exists(spark, name):
            parts.append(of(name, warehouse.read(spark, name)))
    return reduce(DataFrame.unionByName, parts)
