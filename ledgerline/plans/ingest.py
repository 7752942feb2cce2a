"""Landing files in the raw layer.

A file is read once by the executors and written by them in parallel; no
rows pass through the driver. The load audit cuts the file, in file order,
into batches of 10,000 rows and reports each batch's size: it is computed
from each row's position in its file, so it needs only a small per-file
offset table, never an ordered pass over all rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.raw import clear_load, read_raw, write_load
from ledgerline.sources.warehouse import Warehouse

BATCH_SIZE = 10_000
ATTEMPTS = 3
RETRY_WAIT_SECONDS = 2.0
LONGEST_WAIT_SECONDS = 30.0

R = TypeVar("R")


def append_raw(df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Append every row and column unchanged to ``raw.<table>`` (created if
    missing). Nothing is deduplicated: loading twice doubles the rows."""
    write_load(df, warehouse, table, f"append-{uuid.uuid4().hex}")


def load_audit(df: DataFrame, table_name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rows per ``batch_size``-row batch of a file-backed DataFrame, in file
    order; batch k (1-based) holds rows (k-1)*batch_size+1 .. k*batch_size.

    Files are taken in path order; each file's row offset comes from a
    per-file count, a table bounded by the number of files.
    """
    located = df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    positioned = located.join(offsets, "_file")
    batch = (F.floor((F.col("_offset") + F.col("_row")) / batch_size) + 1).cast("int")
    return (
        positioned.groupBy(batch.alias("batch_number"))
        .agg(F.count(F.lit(1)).alias("batch_rows"))
        .select(F.lit(table_name).alias("table_name"), "batch_number", "batch_rows")
    )


def ingest_parquet(
    spark: SparkSession,
    path: str,
    table: str,
    warehouse: Warehouse,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Land one Parquet file in ``raw.<table>`` by appending, and return its
    load audit. An empty file writes nothing and returns no batches."""
    df = spark.read.parquet(path)
    audit = load_audit(df, table, batch_size)
    if df.limit(1).count() == 0:
        return audit
    append_raw(df, warehouse, table)
    return audit


def wait_after(attempt: int, shortest: float = RETRY_WAIT_SECONDS) -> float:
    """Seconds to wait after a failed attempt (1, 2, ...): 1, 2, 4 and so on,
    but at least ``shortest`` and at most ``LONGEST_WAIT_SECONDS``."""
    return min(max(2.0 ** (attempt - 1), shortest), LONGEST_WAIT_SECONDS)


def with_retries(
    action: Callable[[], R],
    attempts: int = ATTEMPTS,
    wait_seconds: float = RETRY_WAIT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> R:
    """Run ``action`` up to ``attempts`` times, with a growing wait before each
    retry; when every attempt fails, the last error is raised."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception:
            if attempt == attempts:
                raise
            sleep(wait_after(attempt, wait_seconds))
    raise AssertionError("unreachable")


def load_repeatable(
    spark: SparkSession,
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    load_id: str,
    attempts: int = ATTEMPTS,
    wait_seconds: float = RETRY_WAIT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Load rows into ``raw.<table>`` under ``load_id`` so that retries and
    reruns never duplicate or lose rows.

    Each successful attempt replaces exactly that load, also by no rows, and a
    failed attempt leaves at most a state the next attempt replaces. Other
    loads are untouched. Returns the table's rows for this load.
    """
    with_retries(lambda: write_load(df, warehouse, table, load_id), attempts, wait_seconds, sleep)
    return read_raw(spark, warehouse, table, df.schema, load_id).withColumn("load_id", F.lit(load_id))


def load_delivery(
    spark: SparkSession,
    warehouse: Warehouse,
    delivery_id: str,
    files: dict[str, str],
    attempts: int = ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Load each table's file of a delivery into ``raw.<table>`` under the
    delivery's id, and report every attempt.

    A file that keeps failing does not stop the others and leaves no rows of
    this delivery, not even those of an earlier run. Repeating a delivery
    replaces its rows.
    """
    log = []
    for table, path in files.items():
        for attempt in range(1, attempts + 1):
            try:
                rows = spark.read.parquet(path)
                write_load(rows, warehouse, table, delivery_id)
                loaded = read_raw(spark, warehouse, table, rows.schema, delivery_id).count()
            except Exception:
                wait = int(wait_after(attempt)) if attempt < attempts else None
                log.append((table, attempt, False, 0, wait))
                if wait is None:
                    clear_load(spark, warehouse, table, delivery_id)
                else:
                    sleep(wait)
            else:
                log.append((table, attempt, True, loaded, None))
                break
    return spark.createDataFrame(
        log, "table_name string, attempt int, succeeded boolean, loaded_rows bigint, wait_seconds int"
    )


# DuckDB statement of the calls file's batch audit: full batches of 10,000
# rows and a shorter last one.
CALLS_LOAD_AUDIT_SQL = """
SELECT 'calls' AS table_name, CAST(b AS INTEGER) AS batch_number,
       CAST(LEAST(10000, n - (b - 1) * 10000) AS BIGINT) AS batch_rows
FROM (SELECT count(*) AS n FROM calls) c, range(1, CAST(ceil(n / 10000.0) AS BIGINT) + 1) t(b)"""

INTERNET_LOAD_SQL = "SELECT *, 'internet' AS load_id FROM internet"
