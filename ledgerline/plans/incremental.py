"""Incremental maintenance of stored tables instead of full rebuilds.

Parquet files are immutable, so an upsert computes the new contents of the
affected part of a table, materialises them on the shared checkpoint folder
(which cuts their lineage from the files about to be replaced) and then lets
Spark overwrite that part: the whole table for a dimension, only the touched
month partitions for staged usage.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import instant_from_micros
from ledgerline.operators.staging import stage_calls, stage_internet, stage_messages
from ledgerline.plans.dimensions import upsert_dim_users
from ledgerline.schemas import KEYS, spark_type
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.raw import LOAD_ID, read_raw, write_load
from ledgerline.sources.warehouse import Warehouse

APPLIED_INCREMENTS = "state.applied_increments"

# Staged table of each feed, its roll-up and how its measures combine: counts
# add up; sums add up too, but NULL (no non-NULL value yet) is kept apart
# from 0.
STAGED_TABLES = {
    "calls": "staging.stg_calls",
    "messages": "staging.stg_messages",
    "internet": "staging.stg_internet",
}
STAGE_FUNCTIONS = {"calls": stage_calls, "messages": stage_messages, "internet": stage_internet}
STAGED_MEASURES = {
    "calls": {"total_calls": ("count", "int"), "total_call_minutes": ("sum", "decimal(12,2)")},
    "messages": {"total_messages": ("count", "int")},
    "internet": {"total_mb_used": ("sum", "decimal(14,2)")},
}


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def upsert_dimension_table(
    spark: SparkSession, warehouse: Warehouse, name: str, batch: DataFrame
) -> DataFrame:
    """Merge customer rows into a stored subscriber dimension by user id,
    newest version winning. Applying the same batch again changes nothing.
    Returns the dimension after the merge."""
    current = warehouse.read(spark, name)
    merged = _materialise(upsert_dim_users(current, batch))
    merged.write.mode("overwrite").parquet(warehouse.path(name))
    return warehouse.read(spark, name)


def write_staged_months(df: DataFrame, path: str) -> None:
    """Replace the month partitions present in ``df`` (NULL month included)."""
    (
        df.hint("rebalance", "month_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_year")
        .parquet(path)
    )


def staged_schema(feed: str) -> T.StructType:
    fields = [T.StructField("user_id", T.LongType())]
    for name, (_, kind) in STAGED_MEASURES[feed].items():
        fields.append(T.StructField(name, spark_type(kind)))
    fields.append(T.StructField("increment_id", T.StringType()))
    fields.append(T.StructField("month_year", T.DateType()))
    return T.StructType(fields)


def read_staged(
    spark: SparkSession, warehouse: Warehouse, feed: str, with_increment: bool = False
) -> DataFrame:
    """A staged feed table, columns in staging order (plus the id of the
    increment that last rewrote each month, when asked)."""
    extra = ["increment_id"] if with_increment else []
    return warehouse.read(spark, STAGED_TABLES[feed], staged_schema(feed)).select(
        *KEYS, *STAGED_MEASURES[feed], *extra
    )


def read_staged_calls(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_staged(spark, warehouse, "calls")


def increment_id(new_rows_label: str) -> str:
    """A stable id for an increment, from a label such as its arrival window."""
    return hashlib.sha256(new_rows_label.encode()).hexdigest()[:32]


def increment_applied(spark: SparkSession, warehouse: Warehouse, target: str, label: str) -> bool:
    ledger = warehouse.read_or_none(spark, APPLIED_INCREMENTS)
    if ledger is None:
        return False
    found = ledger.filter(
        (F.col("target") == target) & (F.col("increment_id") == increment_id(label))
    )
    return found.limit(1).count() > 0


def record_increment(spark: SparkSession, warehouse: Warehouse, target: str, label: str) -> None:
    row = spark.createDataFrame(
        [(target, increment_id(label), label, dt.datetime.now(dt.timezone.utc))],
        "target string, increment_id string, label string, applied_at timestamp",
    )
    row.write.mode("append").parquet(warehouse.path(APPLIED_INCREMENTS))


def unrecorded_loads(spark: SparkSession, warehouse: Warehouse, table: str, target: str) -> list[str]:
    """Loads of ``raw.<table>`` since its full refresh that ``target`` has no record of."""
    if not warehouse.exists(spark, f"raw.{table}"):
        return []
    loads = warehouse.read(spark, f"raw.{table}").select(LOAD_ID).where(F.col(LOAD_ID) != FIRST_LOAD).distinct()
    ledger = warehouse.read_or_none(spark, APPLIED_INCREMENTS)
    if ledger is not None:
        loads = loads.join(ledger.where(F.col("target") == target), loads[LOAD_ID] == ledger["label"], "left_anti")
    return sorted(row[LOAD_ID] for row in loads.collect())


def forget_increments(spark: SparkSession, warehouse: Warehouse) -> None:
    """Empty the ledger, for staged tables that are rebuilt from all rows."""
    if warehouse.exists(spark, APPLIED_INCREMENTS):
        schema = warehouse.read(spark, APPLIED_INCREMENTS).schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(warehouse.path(APPLIED_INCREMENTS))


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    """Key equality where NULL matches NULL (staged keys treat NULL as a value)."""
    cond = F.lit(True)
    for k in KEYS:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def merge_staged_feed(
    spark: SparkSession,
    warehouse: Warehouse,
    feed: str,
    new_rows: DataFrame,
    label: str,
) -> list:
    """Upsert newly arrived rows of a feed into its staged table.

    The increment is rolled up per user and month and combined with the
    stored totals of the same keys (NULL keys match as values); new keys are
    inserted, and only the months the increment touches are rewritten.
    Returns the months the increment touches, also when it was applied
    before.

    Applying an increment twice changes nothing: a rewritten month stores
    the id of the increment that produced it, so a month already carrying
    this id is skipped (this covers a failure between the write and the
    ledger entry), and a completed increment is found in the ledger.
    """
    target = STAGED_TABLES[feed]
    inc_id = increment_id(label)
    delta = _materialise(STAGE_FUNCTIONS[feed](new_rows))
    months = [r.month_year for r in delta.select("month_year").distinct().collect()]
    if increment_applied(spark, warehouse, target, label):
        return months
    path = warehouse.path(target)
    if not warehouse.exists(spark, target):
        write_staged_months(delta.withColumn("increment_id", F.lit(inc_id)), path)
    else:
        stored = read_staged(spark, warehouse, feed, with_increment=True)
        done = {
            r.month_year
            for r in stored.filter(F.col("increment_id") == inc_id).select("month_year").distinct().collect()
        }
        todo = delta.filter(~_month_in(F.col("month_year"), done)) if done else delta
        touched = todo.select("month_year").distinct()
        in_months = stored.join(
            touched, stored["month_year"].eqNullSafe(touched["month_year"]), "left_semi"
        )
        d, s = todo.alias("d"), in_months.alias("s")
        combined = s.join(d, _same_key(s, d), "full").select(
            *[F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in KEYS],
            *[
                (_add if how == "count" else _add_nullable)(f"s.{name}", f"d.{name}")
                .cast(kind)
                .alias(name)
                for name, (how, kind) in STAGED_MEASURES[feed].items()
            ],
            F.lit(inc_id).alias("increment_id"),
        )
        write_staged_months(_materialise(combined), path)
    record_increment(spark, warehouse, target, label)
    return months


def _month_in(month, months: set):
    """``month`` is one of ``months`` (NULL matching a listed None)."""
    cond = F.lit(False)
    values = [m for m in months if m is not None]
    if values:
        cond = cond | month.isin(values)
    if None in months:
        cond = cond | month.isNull()
    return F.coalesce(cond, F.lit(False))


def merge_staged_calls(
    spark: SparkSession, warehouse: Warehouse, new_calls: DataFrame, label: str
) -> DataFrame:
    """Upsert newly arrived calls into the staged calls table; returns it."""
    merge_staged_feed(spark, warehouse, "calls", new_calls, label)
    return read_staged_calls(spark, warehouse)


def _add(a: str, b: str) -> Column:
    return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))


def _add_nullable(a: str, b: str) -> Column:
    """Sum of two partial sums where NULL means "no non-NULL value seen"."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(
        F.col(a) + F.col(b)
    )


def _watermark_path(warehouse: Warehouse, table: str) -> str:
    """The mark is kept inside the table's folder; Spark skips paths that
    start with ``_`` when it reads the table, so readers never see it."""
    return f"{warehouse.path(f'raw.{table}')}/_watermark"


def stored_watermark(spark: SparkSession, warehouse: Warehouse, table: str) -> dt.datetime | None:
    """The high-water mark of ``loaded_at`` stored with a raw table (or None)."""
    try:
        marks = spark.read.parquet(_watermark_path(warehouse, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return instant_from_micros(marks.agg(F.unix_micros(F.max("mark"))).collect()[0][0])


def store_watermark(spark: SparkSession, warehouse: Warehouse, table: str, mark: dt.datetime) -> None:
    spark.createDataFrame([(table, mark)], "target string, mark timestamp").write.mode("append").parquet(
        _watermark_path(warehouse, table)
    )


def latest_arrival(feed: DataFrame) -> dt.datetime | None:
    return instant_from_micros(feed.agg(F.unix_micros(F.max("loaded_at"))).collect()[0][0])


def arrivals(feed: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Rows with ``since < loaded_at <= until`` (all up to ``until`` without a ``since``)."""
    rows = feed.filter(F.col("loaded_at") <= F.lit(until))
    return rows if since is None else rows.filter(F.col("loaded_at") > F.lit(since))


# Load that holds a raw table's rows up to its first mark.
FIRST_LOAD = "since-start"


def ingest_since_watermark(
    spark: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    table: str,
    cutoff: dt.datetime,
) -> DataFrame:
    """Append source rows with ``mark < loaded_at <= cutoff`` to ``raw.<table>``,
    then move the mark to the cutoff.

    A run's load is named by the mark it starts from, so repeating a failed
    run (the mark has not moved) replaces its rows, whatever the new cutoff.
    Returns the table's rows.
    """
    mark = stored_watermark(spark, warehouse, table)
    cutoff_utc = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
    if mark is None or mark < cutoff_utc:
        load_id = f"since-{mark:%Y%m%dT%H%M%S.%f}" if mark else FIRST_LOAD
        write_load(arrivals(source, mark, cutoff_utc), warehouse, table, load_id)
        store_watermark(spark, warehouse, table, cutoff_utc)
    return read_raw(spark, warehouse, table, source.schema)
