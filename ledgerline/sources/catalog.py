"""Name lookup for staging models and declared sources.

A model refers to its inputs by logical name (``stg_calls``, a source's
``users``). Names resolve against the session catalog: a catalog table
``layer.name`` when one exists, else a temporary view ``layer_name``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def register_named_table(df: DataFrame, layer: str, name: str) -> str:
    """Expose a DataFrame under a logical name as a temporary view."""
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view


def scan_named_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """The relation a model means by ``layer`` and ``name``."""
    try:
        return spark.table(f"{layer}.{name}")
    except AnalysisException:
        return spark.table(f"{layer}_{name}")
