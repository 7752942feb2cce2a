"""Streaming staging: per user-month call totals kept current as calls arrive.

A streaming aggregation keeps the running count and minutes of every
(user_id, month_year) in the state store; no watermark is set, because a
call is counted however long after its day it arrives. Each micro-batch
emits the keys it changed with their new totals, and ``foreachBatch``
upserts them into the month-partitioned staging table by rewriting only the
touched months. Totals are absolute, not increments, so replaying a batch
after a failure writes the same rows again: restarts neither miss nor
recount calls.

The state holds one entry per user-month, the size of the staged table; on
a cluster, a RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import from_cents, month_start, strict_cast, to_cents
from ledgerline.schemas import CALLS_SCHEMA, KEYS
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.warehouse import holds_parquet
from ledgerline.streaming.ingest import read_feed_stream

STAGED_CALLS_DDL = "user_id bigint, month_year date, total_calls int, total_call_minutes decimal(12,2)"


def running_call_totals(calls: DataFrame) -> DataFrame:
    """Per (user_id, month_year): number of calls and minutes, as in batch
    staging (NULL keys form their own groups)."""
    return calls.groupBy("user_id", month_start("call_date").alias("month_year")).agg(
        F.count(F.lit(1)).alias("_calls"),
        F.sum(to_cents("duration", 12)).alias("_minutes"),
    ).select(
        *KEYS,
        strict_cast("_calls", "int", "total_calls").alias("total_calls"),
        from_cents("_minutes", 12, "total_call_minutes").alias("total_call_minutes"),
    )


def upsert_totals(spark: SparkSession, staging_path: str, changed: DataFrame) -> None:
    """Replace the rows of the changed keys in the staging table, rewriting
    only the months those keys fall in."""
    ensure_checkpoint_dir(spark)
    changed = changed.checkpoint(eager=True)
    if holds_parquet(spark, staging_path):
        stored = read_staged_totals(spark, staging_path)
        months = changed.select("month_year").distinct()
        in_months = stored.join(months, stored["month_year"].eqNullSafe(months["month_year"]), "left_semi")
        same_key = in_months["user_id"].eqNullSafe(changed["user_id"]) & in_months["month_year"].eqNullSafe(
            changed["month_year"]
        )
        kept = in_months.join(changed, same_key, "left_anti")
        changed = kept.unionByName(changed).checkpoint(eager=True)
    (
        changed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_year")
        .parquet(staging_path)
    )


def stream_stage_calls(
    spark: SparkSession,
    source_dir: str,
    staging_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the call files that have arrived so far, keep the staging
    table's totals current, then stop. Returns the staging table."""
    calls = read_feed_stream(spark, source_dir, CALLS_SCHEMA, file_glob, max_files_per_trigger)
    query = (
        running_call_totals(calls)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _batch_id: upsert_totals(spark, staging_path, batch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_staged_totals(spark, staging_path)


def read_staged_totals(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staging table (empty before the first call has arrived)."""
    if not holds_parquet(spark, staging_path):
        return spark.createDataFrame([], STAGED_CALLS_DDL)
    staged = spark.read.schema(STAGED_CALLS_DDL).parquet(staging_path)
    return staged.select(*KEYS, "total_calls", "total_call_minutes")
