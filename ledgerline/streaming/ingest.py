"""Streaming ingestion of a usage feed into its raw table.

The feed is read as a stream of appended Parquet files with the declared
schema. The query keeps its progress in a checkpoint folder, and each
micro-batch is a load of the raw table named by that folder and the batch's
number. A batch repeated after a failure replaces its own rows: every input
row lands exactly as many times as it occurs, however late it is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.raw import read_raw, write_load
from ledgerline.sources.warehouse import Warehouse


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``source_dir``
    whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def stream_feed_to_raw(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    warehouse: Warehouse,
    table: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every file that has arrived so far to ``raw.<table>``, then stop.

    Runs with an ``availableNow`` trigger: all files present when it starts
    are consumed in micro-batches and the query ends, leaving its progress in
    ``checkpoint_path`` for the next run. Returns the raw table's rows.
    """
    stream = read_feed_stream(spark, source_dir, schema, file_glob, max_files_per_trigger)
    stream_id = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:16]
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, number: write_load(batch, warehouse, table, f"stream-{stream_id}-{number}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_raw(spark, warehouse, table, schema)
