"""Relational databases over JDBC: parallel range reads and batched writes.

The warehouse's raw schema and its reporting copy of the fact may live in a
database. Reads split a numeric column into ranges so that each task pulls
one range; writes send insert batches from every partition in parallel, with
``numPartitions`` capping the number of open connections.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

BATCH_SIZE = 10_000


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to reach a database. Credentials come from the caller."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts


@dataclass(frozen=True)
class RangeSplit:
    """Split a read into ``partitions`` strides of ``column`` between the bounds.

    The bounds only set the stride: rows below the lower bound, above the
    upper bound or with a NULL value are read by the first and last ranges.
    """

    column: str
    lower: int
    upper: int
    partitions: int


def scan_jdbc(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    split: RangeSplit | None = None,
    fetch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Read a database table, in parallel ranges when ``split`` is given."""
    reader = spark.read.format("jdbc").options(**conn.options())
    reader = reader.option("dbtable", table).option("fetchsize", str(fetch_size))
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", str(split.lower))
            .option("upperBound", str(split.upper))
            .option("numPartitions", str(split.partitions))
        )
    return reader.load()


def write_jdbc_batched(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    batch_size: int = BATCH_SIZE,
    mode: str = "append",
    max_connections: int | None = None,
    isolation_level: str | None = None,
    create_column_types: str | None = None,
) -> None:
    """Write to a database in insert batches of at most ``batch_size`` rows.

    A missing table is created; with ``append`` existing rows stay, so a
    rerun appends again. Each partition commits on its own, so a retried
    append can duplicate rows: use a table per load (or delete the load's
    rows first) when the write must be repeatable.
    """
    writer = (
        df.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode(mode)
    )
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    if isolation_level:
        writer = writer.option("isolationLevel", isolation_level)
    if create_column_types:
        writer = writer.option("createTableColumnTypes", create_column_types)
    writer.save()
