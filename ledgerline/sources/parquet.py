"""Parquet scans of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("plans", "users", "calls", "messages", "internet")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """All rows and columns of a Parquet file or folder, with its own schema.

    Filters and projections applied later are pushed into the scan.
    """
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return scan_parquet(spark, table_path(tables_dir, name))


def load_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """The named input tables of a folder, as lazily scanned DataFrames."""
    return {name: load_table(spark, tables_dir, name) for name in names}
