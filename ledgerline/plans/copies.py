"""Rows in which a copy of a table differs from its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 65_536
_LOW_BITS = 0xFFFFFFFF


def copy_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Each distinct row that the two tables hold a different number of times, with
    ``source_rows`` and ``copy_rows``, its times in either.

    Rows are dealt by hash into 65,536 buckets. Both tables are first reduced to a
    digest per bucket (number of rows and sums of a second 64-bit hash), which
    shuffles next to nothing. Only rows of buckets whose digests differ are then
    shuffled and counted, so proving a faithful copy costs one scan of each table.
    NULL equals NULL, NaN equals NaN and 0.0 equals -0.0; the order of rows and
    columns plays no part. Column names have to be the same.
    """
    columns = source.columns
    if sorted(columns) != sorted(copy.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(columns) ^ set(copy.columns))}")
    values = [F.col(f"row.`{c}`") for c in columns]
    rows = source.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.lit(1).alias("side")).union(
        copy.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.lit(-1).alias("side"))
    )
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*values), F.lit(BUCKETS)))
    digest = F.xxhash64(F.lit("digest"), *values)
    halves = [digest.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(digest, 32)]
    differing = (
        dealt.groupBy("bucket")
        .agg(F.sum("side").alias("rows"), *[F.sum(F.col("side") * half).alias(f"half_{i}") for i, half in enumerate(halves)])
        .where("rows != 0 OR half_0 != 0 OR half_1 != 0")
        .select("bucket")
    )
    # The list of buckets is bounded by their number.
    return (
        dealt.join(F.broadcast(differing), "bucket", "left_semi")
        .groupBy(*[value.alias(c) for value, c in zip(values, columns)])
        .agg(F.count_if(F.col("side") == 1).alias("source_rows"), F.count_if(F.col("side") == -1).alias("copy_rows"))
        .where("source_rows != copy_rows")
    )
