"""Publishing the fact to the warehouse's month-partitioned table.

The table ``gold.fct_monthly_usage`` is a Parquet folder partitioned by
``month_year``. Writes use dynamic partition overwrite, so a write replaces
exactly the months present in its input and leaves every other month as it
was; a reader filtering on ``month_year`` touches only the matching
partition folders. Rows are checked before anything is written: either the
whole input is refused (``publish_fact``) or the failing rows go to a reject
table with the rules they break (``publish_valid_fact``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import in_month_range
from ledgerline.plans.fact import build_fact_exact, conform_types
from ledgerline.plans.quality import annotate_violations, broken_rules
from ledgerline.schemas import FACT_COLUMNS, FACT_DDL, FACT_SCHEMA
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.warehouse import Warehouse

FACT_TABLE = "gold.fct_monthly_usage"
REJECT_TABLE = "gold.fct_monthly_usage_rejects"


class PublishRefused(RuntimeError):
    """The fact breaks constraints; nothing was written."""

    def __init__(self, rules: list[str]):
        super().__init__(f"fact not published: rows break {', '.join(rules)}")
        self.rules = rules


def create_fact_table(spark: SparkSession, warehouse: Warehouse, name: str = FACT_TABLE) -> str:
    """Create the empty 17-column fact table if it is absent (repeatable)."""
    path = warehouse.path(name)
    if not warehouse.exists(spark, name):
        spark.createDataFrame([], FACT_SCHEMA).write.mode("append").partitionBy(
            "month_year"
        ).parquet(path)
    return path


def register_fact_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare the fact as a catalog table over ``location`` (repeatable)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({FACT_DDL}) USING parquet "
        f"PARTITIONED BY (month_year) LOCATION '{location}'"
    )


def read_fact(spark: SparkSession, warehouse: Warehouse, name: str = FACT_TABLE) -> DataFrame:
    return warehouse.read(spark, name, FACT_SCHEMA).select(*FACT_COLUMNS)


def write_month_partitioned(df: DataFrame, path: str, replace_all: bool = False) -> None:
    """Replace the months present in ``df`` and keep all others, or with
    ``replace_all`` replace the whole table.

    Dynamic overwrite is set on the writer, which applies to a path-based
    write. Rows are first rebalanced by month: each month goes to few tasks,
    and adaptive execution splits a large month over several, so the number of
    files follows the size of the data.
    """
    (
        df.hint("rebalance", "month_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("month_year")
        .parquet(path)
    )


# Folder name Spark gives the partition of a NULL month.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_months(
    spark: SparkSession, path: str, months: list, schema: T.StructType = FACT_SCHEMA
) -> None:
    """Leave the given month partitions with no rows.

    Each month is overwritten with an empty result, which Spark's overwrite
    replaces the month's files with; other months are not touched.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != "month_year"])
    empty = spark.createDataFrame([], data_schema)
    for month in months:
        value = NULL_PARTITION if month is None else month.isoformat()
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/month_year={value}")


def filter_month_range(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows with ``start <= month_year < end`` (a pruned read on the table)."""
    return df.filter(in_month_range("month_year", start, end))


def fact_month_range(
    spark: SparkSession, warehouse: Warehouse, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """The published fact for a half-open range of months; only those
    months' partition folders are listed and read."""
    return filter_month_range(read_fact(spark, warehouse), start, end)


def _annotated(
    fact_exact: DataFrame, dims: dict[str, DataFrame], ranges=None
) -> DataFrame:
    ensure_checkpoint_dir(fact_exact.sparkSession)
    annotated = annotate_violations(
        fact_exact, dims["dim_users"], dims["dim_plans"], dims["dim_date"], ranges
    )
    # Both the accepted and the rejected rows are written from this result,
    # so it is materialised once on the shared checkpoint folder.
    return annotated.withColumn("rules", broken_rules(annotated)).checkpoint(eager=True)


def publish_fact(
    spark: SparkSession,
    fact_exact: DataFrame,
    dims: dict[str, DataFrame],
    warehouse: Warehouse,
    name: str = FACT_TABLE,
) -> DataFrame:
    """Publish the fact only if every row meets every constraint.

    On any violation, raise ``PublishRefused`` naming the rules and leave the
    table exactly as it was. Otherwise replace the months present in the
    input. Returns the table after the job.
    """
    annotated = _annotated(fact_exact, dims)
    rules = [
        r.rule
        for r in annotated.select(F.explode("rules").alias("rule")).distinct().orderBy("rule").collect()
    ]
    if rules:
        raise PublishRefused(rules)
    path = create_fact_table(spark, warehouse, name)
    write_month_partitioned(annotated.select(*FACT_COLUMNS), path)
    return read_fact(spark, warehouse, name)


def publish_valid_fact(
    spark: SparkSession,
    fact_exact: DataFrame,
    dims: dict[str, DataFrame],
    warehouse: Warehouse,
    name: str = FACT_TABLE,
    rejects: str = REJECT_TABLE,
    replace_all: bool = False,
    emptied_months: list | None = None,
) -> DataFrame:
    """Publish rows that meet every constraint; quarantine the others with
    the sorted names of the rules they break. Every input row lands in
    exactly one of the two tables. Returns the accepted rows read back.

    Only the months present are replaced, unless ``replace_all`` replaces
    both tables whole. Months listed in ``emptied_months`` that end up with
    no rows in a table are emptied there.
    """
    annotated = _annotated(fact_exact, dims)
    accepted = annotated.filter(F.size("rules") == 0).select(*FACT_COLUMNS)
    rejected = annotated.filter(F.size("rules") > 0).select(*FACT_COLUMNS, "rules")
    path = create_fact_table(spark, warehouse, name)
    write_month_partitioned(accepted, path, replace_all)
    write_month_partitioned(rejected, warehouse.path(rejects), replace_all)
    months = [r.month_year for r in accepted.select("month_year").distinct().collect()]
    if not replace_all:
        # A month whose rows all moved to the other table must not keep its old ones.
        rejected_months = {r.month_year for r in rejected.select("month_year").distinct().collect()}
        emptied_months = {*(emptied_months or ()), *months, *rejected_months}
        empty_months(spark, path, [m for m in emptied_months if m not in set(months)])
        empty_months(
            spark,
            warehouse.path(rejects),
            [m for m in emptied_months if m not in rejected_months],
            rejected.schema,
        )
    published = read_fact(spark, warehouse, name)
    return published.filter(F.col("month_year").isin(months)) if months else published.limit(0)


def max_fact_id(spark: SparkSession, warehouse: Warehouse, name: str = FACT_TABLE) -> int:
    """Largest stored ``fact_id`` (0 for a missing or empty table)."""
    if not warehouse.exists(spark, name):
        return 0
    top = read_fact(spark, warehouse, name).agg(F.max("fact_id")).collect()[0][0]
    return int(top or 0)


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months in ``[start, end)``."""
    months, current = [], dt.date(start.year, start.month, 1)
    while current < end:
        if current >= start:
            months.append(current)
        current = dt.date(current.year + current.month // 12, current.month % 12 + 1, 1)
    return months


def reload_fact_months(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse,
    start: dt.date | str,
    end: dt.date | str,
    name: str = FACT_TABLE,
) -> DataFrame:
    """Rebuild the fact for ``start <= month_year < end`` from the current
    inputs and replace just those months in the published table.

    New ids continue above the stored maximum; a month in range with no rows
    left is emptied; months outside the range are untouched. Returns the
    table after the job.
    """
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    path = create_fact_table(spark, warehouse, name)
    first_id = max_fact_id(spark, warehouse, name) + 1
    exact = build_fact_exact(
        _in_range_feed(tables["calls"], "call_date", start_d, end_d),
        _in_range_feed(tables["messages"], "message_date", start_d, end_d),
        _in_range_feed(tables["internet"], "session_date", start_d, end_d),
        tables["users"],
        tables["plans"],
        start_id=first_id,
    )
    rebuilt = conform_types(exact)
    write_month_partitioned(rebuilt, path)
    present = {r.month_year for r in rebuilt.select("month_year").distinct().collect()}
    empty_months(spark, path, [m for m in month_starts(start_d, end_d) if m not in present])
    return read_fact(spark, warehouse, name)


def _first_month_at_or_after(day: dt.date) -> dt.date:
    if day.day == 1:
        return day
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def _in_range_feed(df: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Feed rows whose usage month's first day lies in ``[start, end)``.

    That is the same as the usage date lying between the first month start
    at or after ``start`` and the first at or after ``end``, a plain date
    range that Parquet scans receive as pushed filters.
    """
    return df.filter(
        in_month_range(date_col, _first_month_at_or_after(start), _first_month_at_or_after(end))
    )


def _violations_sql(select: str) -> str:
    from ledgerline.plans.fact import _with_fact
    from ledgerline.plans.quality import VIOLATIONS_SQL_CTE

    return _with_fact(select, VIOLATIONS_SQL_CTE)


# DuckDB statements of what publishing stores: the fact rows no rule names.
ACCEPTED_FACT_SQL = _violations_sql(
    "SELECT * FROM fact WHERE fact_id NOT IN (SELECT fact_id FROM violations)"
)

FACT_MONTH_RANGE_SQL = _violations_sql(
    "SELECT * FROM fact WHERE month_year >= DATE '2025-01-01' AND month_year < DATE '2025-03-01'"
)
