"""The monthly usage fact: one priced row per user-month with usage.

Steps: align the three feeds (one shuffle), pair each user-month with its
subscriber's tariff (one broadcast join, one shuffle join), default missing
measures to 0, compute excess and revenue exactly on decimals, number the
rows ``fact_id`` 1..N in (month_year, user_id) order, and conform every
value to the warehouse's declared types, failing on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.billing import bill_total, charge, excess
from ledgerline.functions.columns import date_key, strict_cast
from ledgerline.operators.align import align_usage_feeds
from ledgerline.operators.enrich import monthly_usage
from ledgerline.operators.numbering import assign_sequential_ids
from ledgerline.schemas import FACT_COLUMNS, FACT_MEASURES, FACT_TYPES

_USAGE_MEASURES = {
    "total_calls": "bigint",
    "total_call_minutes": "decimal(12,2)",
    "total_messages": "bigint",
    "total_mb_used": "decimal(14,2)",
}
# Exact widths used before the fact is conformed to its declared types.
_EXACT_MEASURES = {
    "total_calls": "bigint",
    "total_call_minutes": "decimal(22,2)",
    "total_messages": "bigint",
    "total_mb_used": "decimal(24,2)",
}


def apply_defaults(df: DataFrame, fill_nulls: bool = False) -> DataFrame:
    """Give 0 to any of the twelve fact measures the rows lack.

    A column that is absent becomes 0; an explicit NULL stays NULL unless
    ``fill_nulls`` is set, as a column default only fills omitted values.
    """
    out = df
    for name in FACT_MEASURES:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(0))
        elif fill_nulls:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out


def _excess_columns(usage_measures: dict[str, Column]) -> dict[str, Column]:
    return {
        "excess_minutes": excess(usage_measures["total_call_minutes"], F.col("minutes_included")),
        "excess_messages": excess(
            usage_measures["total_messages"], F.col("messages_included").cast("bigint")
        ),
        "excess_mb": excess(usage_measures["total_mb_used"], F.col("mb_included")),
    }


def excess_usage(usage: DataFrame) -> DataFrame:
    """Usage beyond each allowance for every monthly usage row."""
    ex = _excess_columns({name: F.col(name) for name in _USAGE_MEASURES})
    return usage.select(
        "user_id",
        "month_year",
        "plan_name",
        strict_cast(ex["excess_minutes"], "decimal(12,2)", "excess_minutes").alias("excess_minutes"),
        strict_cast(ex["excess_messages"], "int", "excess_messages").alias("excess_messages"),
        strict_cast(ex["excess_mb"], "decimal(14,2)", "excess_mb").alias("excess_mb"),
    )


def _revenue_columns(ex: dict[str, Column]) -> dict[str, Column]:
    parts = {
        "base_revenue": F.col("monthly_fee"),
        "excess_call_revenue": charge(ex["excess_minutes"], F.col("price_per_minute")),
        "excess_message_revenue": charge(ex["excess_messages"], F.col("price_per_message")),
        "excess_internet_revenue": charge(ex["excess_mb"], F.col("price_per_mb")),
    }
    parts["total_revenue"] = bill_total(*parts.values())
    return parts


def rate_revenue(usage: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The monthly bill of every monthly usage row: fee, three excess
    charges rounded half up to cents, and their total. Columns named in
    ``keep`` are passed through."""
    rev = _revenue_columns(_excess_columns({name: F.col(name) for name in _USAGE_MEASURES}))
    kinds = dict(FACT_TYPES)
    return usage.select(
        "user_id",
        "month_year",
        "plan_name",
        *keep,
        *[strict_cast(value, kinds[name], name).alias(name) for name, value in rev.items()],
    )


def price_usage(usage: DataFrame) -> DataFrame:
    """Fact rows with exact values, before numbering and type conformance.

    Missing measures are 0; counts are widened to bigint so that nothing
    overflows before the bounds can be checked.
    """
    measures = {
        name: F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind))
        for name, kind in _EXACT_MEASURES.items()
    }
    ex = _excess_columns(measures)
    rev = _revenue_columns(ex)
    return usage.select(
        F.col("user_id"),
        F.col("plan_name"),
        date_key(F.trunc("month_year", "month")).cast("bigint").alias("date_key"),
        F.col("month_year"),
        *[value.alias(name) for name, value in measures.items()],
        *[value.alias(name) for name, value in ex.items()],
        *[value.alias(name) for name, value in rev.items()],
    )


def number_fact(priced: DataFrame, start: int | Column = 1) -> DataFrame:
    """Add ``fact_id`` = start, start+1, ... ascending in (month_year, user_id)
    with NULLs first. Rows equal in both are ordered by plan name and their
    values, so the numbering is reproducible."""
    order = [F.col("month_year").asc_nulls_first(), F.col("user_id").asc_nulls_first()]
    tiebreak = [F.col(c).asc_nulls_first() for c in priced.columns if c not in ("month_year", "user_id")]
    return assign_sequential_ids(priced, order, "fact_id", start=start, tiebreak=tiebreak)


def conform_types(df: DataFrame, strict: bool = True, with_id: bool = True) -> DataFrame:
    """Coerce the fact columns to their declared types.

    Decimals round half up; a value that does not fit fails the job when
    ``strict``, or becomes NULL otherwise (for reporting violations). Rows
    not numbered yet are conformed ``with_id=False``.
    """
    kinds = dict(FACT_TYPES)
    cols = []
    for name in FACT_COLUMNS if with_id else FACT_COLUMNS[1:]:
        kind = kinds[name]
        if strict:
            cols.append(strict_cast(name, kind).alias(name))
        else:
            cols.append(F.col(name).try_cast(kind).alias(name))
    return df.select(*cols)


def build_fact_exact(
    calls: DataFrame,
    messages: DataFrame,
    internet: DataFrame,
    users: DataFrame,
    plans: DataFrame,
    start_id: int | Column = 1,
) -> DataFrame:
    """Numbered fact rows with exact (not yet conformed) values."""
    usage = monthly_usage(align_usage_feeds(calls, messages, internet, exact=True), users, plans)
    return number_fact(price_usage(usage), start=start_id)


def billed_rows(
    calls: DataFrame,
    messages: DataFrame,
    internet: DataFrame,
    users: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """The fact's rows in its declared types but without ``fact_id``.

    Reports that only aggregate the fact use these: numbering needs a range
    shuffle and a checkpoint that such reports have no use for.
    """
    usage = monthly_usage(align_usage_feeds(calls, messages, internet, exact=True), users, plans)
    return conform_types(price_usage(usage), with_id=False)


def build_fact(
    calls: DataFrame,
    messages: DataFrame,
    internet: DataFrame,
    users: DataFrame,
    plans: DataFrame,
    start_id: int | Column = 1,
) -> DataFrame:
    """The filled 17-column monthly usage fact."""
    return conform_types(build_fact_exact(calls, messages, internet, users, plans, start_id))


# DuckDB statement of the fact (over ``usage`` of USAGE_SQL_CTE): exact values
# with their ids first, then the conformed 17 columns.
FACT_SQL_CTE = """
priced AS (
  SELECT user_id, plan_name, month_year,
         CAST(COALESCE(total_calls, 0) AS BIGINT) AS total_calls,
         COALESCE(total_call_minutes, 0) AS total_call_minutes,
         CAST(COALESCE(total_messages, 0) AS BIGINT) AS total_messages,
         COALESCE(total_mb_used, 0) AS total_mb_used,
         GREATEST(COALESCE(total_call_minutes, 0) - minutes_included, 0) AS excess_minutes,
         GREATEST(CAST(COALESCE(total_messages, 0) AS BIGINT) - messages_included, 0) AS excess_messages,
         GREATEST(COALESCE(total_mb_used, 0) - mb_included, 0) AS excess_mb,
         monthly_fee, price_per_minute, price_per_message, price_per_mb
  FROM usage
),
billed AS (
  SELECT *, monthly_fee AS base_revenue,
         ROUND(excess_minutes * price_per_minute, 2) AS excess_call_revenue,
         ROUND(excess_messages * price_per_message, 2) AS excess_message_revenue,
         ROUND(excess_mb * price_per_mb, 2) AS excess_internet_revenue
  FROM priced
),
fact_exact AS (
  SELECT CAST(row_number() OVER (
           ORDER BY month_year NULLS FIRST, user_id NULLS FIRST, plan_name NULLS FIRST,
                    total_calls, total_call_minutes, total_messages, total_mb_used,
                    excess_minutes, excess_messages, excess_mb, base_revenue,
                    excess_call_revenue, excess_message_revenue, excess_internet_revenue
         ) AS BIGINT) AS fact_id,
         user_id, plan_name,
         year(month_year) * 10000 + month(month_year) * 100 + 1 AS date_key,
         month_year, total_calls, total_call_minutes, total_messages, total_mb_used,
         excess_minutes, excess_messages, excess_mb, base_revenue,
         excess_call_revenue, excess_message_revenue, excess_internet_revenue,
         base_revenue + excess_call_revenue + excess_message_revenue
           + excess_internet_revenue AS total_revenue
  FROM billed
),
fact AS (
  SELECT fact_id, CAST(user_id AS INTEGER) AS user_id, plan_name,
         CAST(date_key AS INTEGER) AS date_key, month_year,
         CAST(total_calls AS INTEGER) AS total_calls,
         CAST(total_call_minutes AS DECIMAL(12,2)) AS total_call_minutes,
         CAST(total_messages AS INTEGER) AS total_messages,
         CAST(total_mb_used AS DECIMAL(14,2)) AS total_mb_used,
         CAST(excess_minutes AS DECIMAL(12,2)) AS excess_minutes,
         CAST(excess_messages AS INTEGER) AS excess_messages,
         CAST(excess_mb AS DECIMAL(14,2)) AS excess_mb,
         CAST(base_revenue AS DECIMAL(10,2)) AS base_revenue,
         CAST(excess_call_revenue AS DECIMAL(10,2)) AS excess_call_revenue,
         CAST(excess_message_revenue AS DECIMAL(10,2)) AS excess_message_revenue,
         CAST(excess_internet_revenue AS DECIMAL(10,2)) AS excess_internet_revenue,
         CAST(total_revenue AS DECIMAL(12,2)) AS total_revenue
  FROM fact_exact
)"""


def _with_fact(select: str, extra_ctes: str = "") -> str:
    """A DuckDB statement over the fact's common table expressions."""
    from ledgerline.operators.align import ALIGNED_SQL_CTE
    from ledgerline.operators.enrich import USAGE_SQL_CTE
    from ledgerline.operators.staging import STAGED_FEEDS_SQL_CTE

    ctes = [STAGED_FEEDS_SQL_CTE, ALIGNED_SQL_CTE, USAGE_SQL_CTE, FACT_SQL_CTE]
    if extra_ctes:
        ctes.append(extra_ctes)
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select


MONTHLY_USAGE_SQL = _with_fact("SELECT * FROM usage")

EXCESS_USAGE_SQL = _with_fact(
    """SELECT user_id, month_year, plan_name,
       CAST(excess_minutes AS DECIMAL(12,2)) AS excess_minutes,
       CAST(excess_messages AS INTEGER) AS excess_messages,
       CAST(excess_mb AS DECIMAL(14,2)) AS excess_mb
FROM priced"""
)

RATE_REVENUE_SQL = _with_fact(
    """SELECT user_id, month_year, plan_name,
       CAST(base_revenue AS DECIMAL(10,2)) AS base_revenue,
       CAST(excess_call_revenue AS DECIMAL(10,2)) AS excess_call_revenue,
       CAST(excess_message_revenue AS DECIMAL(10,2)) AS excess_message_revenue,
       CAST(excess_internet_revenue AS DECIMAL(10,2)) AS excess_internet_revenue,
       CAST(base_revenue + excess_call_revenue + excess_message_revenue
            + excess_internet_revenue AS DECIMAL(12,2)) AS total_revenue
FROM billed"""
)

BUILD_FACT_SQL = _with_fact("SELECT * FROM fact")

USAGE_WITH_DEFAULTS_SQL = _with_fact(
    """SELECT user_id, month_year, plan_name,
       COALESCE(total_calls, 0) AS total_calls, COALESCE(total_call_minutes, 0) AS total_call_minutes,
       COALESCE(total_messages, 0) AS total_messages, COALESCE(total_mb_used, 0) AS total_mb_used,
       0 AS excess_minutes, 0 AS excess_messages, 0 AS excess_mb, 0 AS base_revenue,
       0 AS excess_call_revenue, 0 AS excess_message_revenue, 0 AS excess_internet_revenue,
       0 AS total_revenue
FROM usage"""
)
