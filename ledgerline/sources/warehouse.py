"""A warehouse of Parquet tables laid out by layer under one root folder.

``raw.calls`` lives in ``<root>/raw/calls``, ``gold.fct_monthly_usage`` in
``<root>/gold/fct_monthly_usage``. The root should be on shared storage
(HDFS, object store) so that every executor reads and writes the same files.
Writes go through Spark's file commit protocol: a failed task or lost
executor leaves no partial files in the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.session import scratch_folder


def holds_parquet(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds Parquet data. Other errors are raised:
    a damaged table must not pass for an absent one."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


@dataclass(frozen=True)
class Warehouse:
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
        """A new, empty warehouse under the session's shared checkpoint folder."""
        return cls(scratch_folder(spark, purpose))

    def path(self, name: str) -> str:
        """Folder of a ``layer.table`` name."""
        layer, _, table = name.partition(".")
        if not table:
            raise ValueError(f"table names are layer.table, got {name!r}")
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether the table has been written (its folder holds Parquet data)."""
        return holds_parquet(spark, self.path(name))

    def read_or_none(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame | None:
        return self.read(spark, name, schema) if self.exists(spark, name) else None
