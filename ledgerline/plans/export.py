"""Copying the published fact and raw files to a relational database.

The database keeps the fact the way the warehouse's DDL lays it out: one
table per month (``<table>_<yyyy>_<mm>``) attached to a parent partitioned
by month. Replacing a month is then a truncate-and-insert of that month's
table, which Spark's JDBC writer does in parallel insert batches; months
not in the input are never touched, and a rerun gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import FACT_COLUMNS
from ledgerline.sources.jdbc import BATCH_SIZE, JdbcConnection, RangeSplit, scan_jdbc, write_jdbc_batched


def month_table(table: str, month: dt.date) -> str:
    """Name of the table holding one month of ``table``."""
    return f"{table}_{month.year:04d}_{month.month:02d}"


def export_fact_jdbc(
    fact: DataFrame,
    conn: JdbcConnection,
    table: str = "gold.fct_monthly_usage",
    batch_size: int = BATCH_SIZE,
    max_connections: int | None = None,
) -> list[str]:
    """Replace, month by month, the database copy of the months in ``fact``.

    Each month's rows are written to that month's table with overwrite and
    ``truncate``, so the table (and its grants and attachment to the parent)
    survives and only its rows are replaced. Returns the tables written.
    """
    months = sorted(
        r.month_year for r in fact.select("month_year").distinct().collect() if r.month_year is not None
    )
    written = []
    for month in months:
        rows = fact.filter(F.col("month_year") == F.lit(month)).select(*FACT_COLUMNS)
        name = month_table(table, month)
        (
            rows.write.format("jdbc")
            .options(**conn.options())
            .option("dbtable", name)
            .option("batchsize", str(batch_size))
            .option("truncate", "true")
            .option("numPartitions", str(max_connections or 8))
            .mode("overwrite")
            .save()
        )
        written.append(name)
    return written


def ingest_raw_jdbc(
    spark: SparkSession,
    path: str,
    conn: JdbcConnection,
    table: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Append a Parquet file to ``raw.<table>`` in the database in insert
    batches of at most ``batch_size`` rows (a missing table is created), and
    read the table back."""
    write_jdbc_batched(spark.read.parquet(path), conn, f"raw.{table}", batch_size=batch_size)
    return scan_jdbc(spark, conn, f"raw.{table}")


def scan_table_in_ranges(
    spark: SparkSession, conn: JdbcConnection, table: str, column: str, lower: int, upper: int, ranges: int
) -> DataFrame:
    """Read a whole table in ``ranges`` parallel strides of ``column``; rows
    outside the bounds or with NULL in the column are still read."""
    return scan_jdbc(spark, conn, table, RangeSplit(column, lower, upper, ranges))
