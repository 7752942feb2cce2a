"""Gap-free sequential ids assigned in a global order, without a single task.

A global ``row_number()`` window sorts everything in one task. Instead the
rows are range-partitioned on the order keys and sorted within each
partition, then materialised with ``checkpoint`` on the shared checkpoint
folder, so the partition contents and order are fixed even if executors are
lost and tasks rerun. Each row's id is the number of rows in earlier
partitions plus its position in its own partition. The per-partition counts
form a table with one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_sequential_ids(
    df: DataFrame,
    order_by: list[Column],
    id_col: str,
    start: int | Column = 1,
    tiebreak: list[Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start``, ``start + 1``, ... following ``order_by``.

    ``tiebreak`` orders rows equal in ``order_by`` so that the ids are
    reproducible. The new column comes first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, AQE sizes the range partitions from the data
    # (merging neighbours keeps the key order); the checkpoint then fixes them.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ordered = (
        ranged
        .sortWithinPartitions(*order_by, *(tiebreak or []))
        .checkpoint(eager=True)
    )
    row_id = F.monotonically_increasing_id()
    tagged = ordered.select(
        F.spark_partition_id().alias("_part"),
        (row_id - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)).alias("_pos"),
        *df.columns,
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it without PARTITION BY is bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (start_col.cast("long") + F.col("_offset") + F.col("_pos")).alias(id_col), *df.columns
    )
