"""The raw layer's tables, stored as one ``load_id`` partition per load.

Every writer (appends, repeatable loads, arrival windows, streams, full
refreshes) goes through this module, so no load hides or doubles another:
writing a load again replaces exactly its own rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.warehouse import Warehouse

LOAD_ID = "load_id"


def _checked(load_id: str) -> str:
    """Ids name folders, so they are held to characters that need no escaping."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(f"load ids use letters, digits, '_', '.' and '-', got {load_id!r}")
    return load_id


def write_load(df: DataFrame, warehouse: Warehouse, table: str, load_id: str) -> None:
    """Make the rows of ``load_id`` in ``raw.<table>`` exactly those of ``df``;
    an empty ``df`` leaves the load without rows. Other loads are untouched."""
    path = warehouse.path(f"raw.{table}")
    if df.isEmpty():
        # A dynamic overwrite replaces only partitions that it has rows for.
        empty = df.sparkSession.createDataFrame([], df.schema)
        empty.write.mode("overwrite").parquet(f"{path}/{LOAD_ID}={_checked(load_id)}")
        return
    (
        df.withColumn(LOAD_ID, F.lit(_checked(load_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_ID)
        .parquet(path)
    )


def stored_columns(spark: SparkSession, warehouse: Warehouse, table: str) -> T.StructType:
    """All columns that any load of ``raw.<table>`` has (none without loads)."""
    if not warehouse.exists(spark, f"raw.{table}"):
        return T.StructType([])
    merged = spark.read.option("mergeSchema", "true").parquet(warehouse.path(f"raw.{table}"))
    return T.StructType([field for field in merged.schema if field.name != LOAD_ID])


def clear_load(spark: SparkSession, warehouse: Warehouse, table: str, load_id: str) -> None:
    """Leave ``load_id`` without rows, if the table exists."""
    columns = stored_columns(spark, warehouse, table)
    if columns.fields:
        write_load(spark.createDataFrame([], columns), warehouse, table, load_id)


class ColumnTypeChanged(ValueError):
    """A load has a column in another type than the table."""


def append_by_name(df: DataFrame, warehouse: Warehouse, table: str, load_id: str) -> None:
    """Store a load whose columns may be more, fewer or in another order than
    the table's. Read with ``stored_columns``, every column a load lacks is
    NULL in its rows. A changed type is refused before anything is written."""
    known = {f.name.lower(): f.dataType for f in stored_columns(df.sparkSession, warehouse, table)}
    changed = [f.name for f in df.schema if known.get(f.name.lower(), f.dataType) != f.dataType]
    if changed:
        raise ColumnTypeChanged(f"raw.{table}: other type than stored in {', '.join(changed)}")
    write_load(df, warehouse, table, load_id)


def replace_loads(df: DataFrame, warehouse: Warehouse, table: str, load_id: str) -> None:
    """Replace the whole of ``raw.<table>``, all loads included, by one load."""
    (
        df.withColumn(LOAD_ID, F.lit(_checked(load_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(LOAD_ID)
        .parquet(warehouse.path(f"raw.{table}"))
    )


def read_raw(
    spark: SparkSession, warehouse: Warehouse, table: str, schema: T.StructType, load_id: str | None = None
) -> DataFrame:
    """Rows of ``raw.<table>`` in the columns of ``schema``: those of one load,
    or of all. A table without any load reads as empty."""
    name = f"raw.{table}"
    stored = T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType())])
    if not warehouse.exists(spark, name):
        return spark.createDataFrame([], schema)
    rows = warehouse.read(spark, name, stored)
    if load_id is not None:
        rows = rows.filter(F.col(LOAD_ID) == load_id)
    return rows.select(*schema.names)
