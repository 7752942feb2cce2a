"""How many partitions a table needs for its tasks to fit in memory.

Adaptive execution merges partitions until there is about one for each core, so
that a task's memory grows with the table. A number given to ``repartition`` is
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 500_000


def partitions_for(rows: DataFrame) -> int:
    """Partitions of about ``ROWS_PER_PARTITION`` rows, at least one for each core.
    Counts the rows, which takes no more than the files' footers for a stored table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_PARTITION))
