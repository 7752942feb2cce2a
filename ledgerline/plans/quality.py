"""Constraint checks of the monthly usage fact.

Parquet tables do not enforce NOT NULL, primary or foreign keys, so each
constraint is a query that returns the offending rows; publishing refuses or
quarantines rows those queries name. ``annotate_violations`` evaluates every
rule in one pass over the fact (plus one shuffle join for the user dimension,
whose partitioning the user-month window reuses) and attaches the broken rules
to each row. Repeated primary keys are looked for in the two key columns alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import in_month_range
from ledgerline.schemas import FACT_COLUMNS, FACT_REQUIRED, FACT_TYPES, PLAN_NAME_MAX_LENGTH

# Month ranges the warehouse table was first created with: January and
# February 2025, as half-open [lo, hi) intervals.
DEFAULT_MONTH_RANGES = [
    (dt.date(2025, 1, 1), dt.date(2025, 2, 1)),
    (dt.date(2025, 2, 1), dt.date(2025, 3, 1)),
]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_VIOLATION = "struct<rule:string,column_name:string>"


def _violation(rule: str, column: str | None, when: Column) -> Column:
    return F.when(
        when,
        F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name")),
    )


def not_null_flags(fact: DataFrame, cols: list[str] = FACT_REQUIRED) -> list[Column]:
    return [_violation("not_null", c, F.col(c).isNull()) for c in cols]


def check_not_null(fact: DataFrame, cols: list[str] = FACT_REQUIRED) -> DataFrame:
    """One row per (fact row, required column) that is NULL, in one pass."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    return fact.select("fact_id", "month_year", F.explode(missing).alias("column_name"))


def _type_bound_checks() -> list[tuple[str, Column]]:
    """(column, out-of-bounds condition) for each bounded fact column."""
    checks: list[tuple[str, Column]] = [
        ("plan_name", F.char_length("plan_name") > PLAN_NAME_MAX_LENGTH)
    ]
    for name, kind in FACT_TYPES:
        c = F.col(name)
        if kind == "int":
            checks.append((name, (c < INT_MIN) | (c > INT_MAX)))
        elif kind.startswith("decimal("):
            precision, scale = (int(x) for x in kind[len("decimal(") : -1].split(","))
            limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision - scale + 1},0)")
            checks.append((name, F.abs(F.round(c.cast("decimal(38,6)"), scale)) >= limit))
    return checks


def type_bound_flags() -> list[Column]:
    return [
        F.when(
            cond,
            F.struct(
                F.lit("type_bounds").alias("rule"),
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
            ),
        )
        for name, cond in _type_bound_checks()
    ]


def check_type_bounds(fact_exact: DataFrame) -> DataFrame:
    """Fact values, computed exactly, that do not fit their declared type:
    plan names over 50 characters, integers outside 32 bits, decimals with
    too many integer digits after rounding half up to 2 places."""
    found = F.filter(F.array(*type_bound_flags()), lambda x: x.isNotNull())
    return fact_exact.select("fact_id", "month_year", F.explode(found).alias("v")).select(
        "fact_id", "month_year", "v.column_name", "v.value"
    )


def check_primary_key(fact: DataFrame, cols: tuple[str, ...] = ("fact_id", "month_year")) -> DataFrame:
    """Key groups used more than once or holding a NULL, with their size."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return (
        fact.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | any_null)
    )


def check_usage_key_unique(fact: DataFrame) -> DataFrame:
    """User-months billed more than once."""
    return (
        fact.groupBy("user_id", "month_year")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def _with_dimension_flags(
    fact: DataFrame, dim_users: DataFrame, dim_plans: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """The fact with ``_user_ok``, ``_plan_ok`` and ``_date_ok`` flags.

    Users grow with the data; plans and dates stay small, which Spark measures
    and then broadcasts. Dimension keys are deduplicated first so a join never
    multiplies fact rows.
    """
    users = dim_users.select(F.col("user_id").cast("bigint").alias("_dim_user")).distinct()
    plans = dim_plans.select(F.col("plan_name").alias("_dim_plan")).distinct()
    dates = dim_date.select(F.col("date_key").alias("_dim_date")).distinct()
    # The join key is a plain column, so the fact leaves this join hash
    # partitioned by it and a later window on (user, month) needs no shuffle.
    keyed = fact.withColumn("_user_key", F.col("user_id").cast("bigint"))
    out = keyed.join(users, keyed["_user_key"] == users["_dim_user"], "left")
    out = out.join(plans, out["plan_name"] == plans["_dim_plan"], "left")
    out = out.join(dates, out["date_key"] == dates["_dim_date"], "left")
    return (
        out.withColumn("_user_ok", F.col("_dim_user").isNotNull())
        .withColumn("_plan_ok", F.col("_dim_plan").isNotNull())
        .withColumn("_date_ok", F.col("_dim_date").isNotNull())
        .drop("_dim_user", "_dim_plan", "_dim_date")
    )


def _fk_flags() -> list[Column]:
    return [
        F.when(
            ~F.col(flag),
            F.struct(
                F.lit("foreign_key").alias("rule"),
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
            ),
        )
        for name, flag in (("user_id", "_user_ok"), ("plan_name", "_plan_ok"), ("date_key", "_date_ok"))
    ]


def check_foreign_keys(
    fact: DataFrame, dim_users: DataFrame, dim_plans: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Fact rows whose user, plan or date key has no dimension row; a NULL
    key always counts as missing."""
    flagged = _with_dimension_flags(fact, dim_users, dim_plans, dim_date)
    found = F.filter(F.array(*_fk_flags()), lambda x: x.isNotNull())
    return flagged.select("fact_id", "month_year", F.explode(found).alias("v")).select(
        "fact_id", "month_year", "v.column_name", "v.value"
    )


def outside_ranges(month: Column, ranges: list[tuple[dt.date, dt.date]]) -> Column:
    inside = F.lit(False)
    for lo, hi in ranges:
        inside = inside | in_month_range(month, lo, hi)
    return month.isNull() | ~inside


def check_partition_coverage(
    fact: DataFrame, ranges: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Fact rows whose month falls in no storable range (NULL always fails)."""
    ranges = DEFAULT_MONTH_RANGES if ranges is None else ranges
    return fact.filter(outside_ranges(F.col("month_year"), ranges)).select(
        "fact_id", "user_id", "month_year"
    )


def _with_repeated_keys(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """``rows`` with ``_key_repeats``: whether the fact has the primary key
    more than once.

    The whole rows are shuffled by key only if any key repeats, which numbered
    facts never have. Keys holding a NULL are not looked up.
    """
    key = ["fact_id", "month_year"]
    repeated = check_primary_key(fact.select(*key).dropna()).select(*key, F.lit(True).alias("_repeats"))
    if repeated.isEmpty():
        return rows.withColumn("_key_repeats", F.lit(False))
    return rows.join(repeated, key, "left").withColumn("_key_repeats", F.coalesce("_repeats", F.lit(False)))


def annotate_violations(
    fact_exact: DataFrame,
    dim_users: DataFrame,
    dim_plans: DataFrame,
    dim_date: DataFrame,
    ranges: list[tuple[dt.date, dt.date]] | None = None,
) -> DataFrame:
    """The conformed fact with ``violations``: an array of
    ``struct<rule, column_name>`` for every rule the row breaks.

    Values that overflow their type become NULL here (and are reported by
    ``type_bounds``) instead of failing the job.
    """
    exact_bounds = F.filter(F.array(*type_bound_flags()), lambda x: x.isNotNull())
    conformed = fact_exact.select(
        *[F.col(c).try_cast(kind).alias(c) for c, kind in FACT_TYPES],
        F.transform(
            exact_bounds,
            lambda v: F.struct(v["rule"].alias("rule"), v["column_name"].alias("column_name")),
        ).alias("_bounds"),
    )
    flagged = _with_dimension_flags(conformed, dim_users, dim_plans, dim_date)
    usage_rows = F.count(F.lit(1)).over(Window.partitionBy("_user_key", "month_year"))
    flagged = _with_repeated_keys(flagged.withColumn("_usage_rows", usage_rows), conformed)
    flags = [
        *not_null_flags(flagged),
        *[
            F.when(f.isNotNull(), F.struct(f["rule"].alias("rule"), f["column_name"].alias("column_name")))
            for f in _fk_flags()
        ],
        _violation(
            "primary_key",
            None,
            F.col("_key_repeats") | F.col("fact_id").isNull() | F.col("month_year").isNull(),
        ),
        _violation("usage_key", None, F.col("_usage_rows") > 1),
    ]
    if ranges is not None:
        flags.append(_violation("partition", None, outside_ranges(F.col("month_year"), ranges)))
    found = F.concat(F.col("_bounds"), F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return flagged.select(*FACT_COLUMNS, found.cast(f"array<{_VIOLATION}>").alias("violations"))


def fact_violations(
    fact_exact: DataFrame,
    dim_users: DataFrame,
    dim_plans: DataFrame,
    dim_date: DataFrame,
    ranges: list[tuple[dt.date, dt.date]] | None = None,
) -> DataFrame:
    """Every constraint the fact breaks, one row per (fact row, rule, column)."""
    annotated = annotate_violations(fact_exact, dim_users, dim_plans, dim_date, ranges)
    return annotated.select(
        "fact_id", "user_id", "month_year", F.explode("violations").alias("v")
    ).select("v.rule", "v.column_name", "fact_id", "user_id", "month_year")


def broken_rules(annotated: DataFrame) -> Column:
    """Distinct rule names of a row's violations, ascending."""
    return F.array_sort(F.array_distinct(F.transform("violations", lambda v: v["rule"])))


def _fact_sql(select: str, extra_ctes: str = "") -> str:
    from ledgerline.plans.fact import _with_fact

    return _with_fact(select, extra_ctes)


# DuckDB statements of the checks, over ``fact``/``fact_exact`` of FACT_SQL_CTE.
CHECK_NOT_NULL_SQL = _fact_sql(
    """SELECT fact_id, month_year, 'user_id' AS column_name FROM fact WHERE user_id IS NULL
UNION ALL SELECT fact_id, month_year, 'plan_name' FROM fact WHERE plan_name IS NULL
UNION ALL SELECT fact_id, month_year, 'date_key' FROM fact WHERE date_key IS NULL
UNION ALL SELECT fact_id, month_year, 'month_year' FROM fact WHERE month_year IS NULL"""
)

_BOUNDS_SQL_CTE = """
bounds AS (
  SELECT fact_id, month_year, 'plan_name' AS column_name, plan_name AS value
  FROM fact_exact WHERE length(plan_name) > 50
  UNION ALL SELECT fact_id, month_year, 'user_id', CAST(user_id AS VARCHAR)
  FROM fact_exact WHERE user_id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT fact_id, month_year, 'date_key', CAST(date_key AS VARCHAR)
  FROM fact_exact WHERE date_key NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT fact_id, month_year, 'total_calls', CAST(total_calls AS VARCHAR)
  FROM fact_exact WHERE total_calls NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT fact_id, month_year, 'total_messages', CAST(total_messages AS VARCHAR)
  FROM fact_exact WHERE total_messages NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT fact_id, month_year, 'excess_messages', CAST(excess_messages AS VARCHAR)
  FROM fact_exact WHERE excess_messages NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT fact_id, month_year, 'total_call_minutes', CAST(total_call_minutes AS VARCHAR)
  FROM fact_exact WHERE abs(round(total_call_minutes, 2)) >= 1e10
  UNION ALL SELECT fact_id, month_year, 'total_mb_used', CAST(total_mb_used AS VARCHAR)
  FROM fact_exact WHERE abs(round(total_mb_used, 2)) >= 1e12
  UNION ALL SELECT fact_id, month_year, 'excess_minutes', CAST(excess_minutes AS VARCHAR)
  FROM fact_exact WHERE abs(round(excess_minutes, 2)) >= 1e10
  UNION ALL SELECT fact_id, month_year, 'excess_mb', CAST(excess_mb AS VARCHAR)
  FROM fact_exact WHERE abs(round(excess_mb, 2)) >= 1e12
  UNION ALL SELECT fact_id, month_year, 'base_revenue', CAST(base_revenue AS VARCHAR)
  FROM fact_exact WHERE abs(round(base_revenue, 2)) >= 1e8
  UNION ALL SELECT fact_id, month_year, 'excess_call_revenue', CAST(excess_call_revenue AS VARCHAR)
  FROM fact_exact WHERE abs(round(excess_call_revenue, 2)) >= 1e8
  UNION ALL SELECT fact_id, month_year, 'excess_message_revenue', CAST(excess_message_revenue AS VARCHAR)
  FROM fact_exact WHERE abs(round(excess_message_revenue, 2)) >= 1e8
  UNION ALL SELECT fact_id, month_year, 'excess_internet_revenue', CAST(excess_internet_revenue AS VARCHAR)
  FROM fact_exact WHERE abs(round(excess_internet_revenue, 2)) >= 1e8
  UNION ALL SELECT fact_id, month_year, 'total_revenue', CAST(total_revenue AS VARCHAR)
  FROM fact_exact WHERE abs(round(total_revenue, 2)) >= 1e10
)"""

CHECK_TYPE_BOUNDS_SQL = _fact_sql("SELECT * FROM bounds", _BOUNDS_SQL_CTE)

CHECK_PRIMARY_KEY_SQL = _fact_sql(
    """SELECT fact_id, month_year, count(*) AS rows FROM fact GROUP BY fact_id, month_year
HAVING count(*) > 1 OR fact_id IS NULL OR month_year IS NULL"""
)

CHECK_USAGE_KEY_UNIQUE_SQL = _fact_sql(
    """SELECT user_id, month_year, count(*) AS rows FROM fact GROUP BY user_id, month_year
HAVING count(*) > 1"""
)

_DIMS_SQL_CTE = """
dim_users AS (
  SELECT DISTINCT u.user_id FROM users u
  JOIN (SELECT user_id, max(updated_at) AS updated_at FROM users GROUP BY user_id) v
    ON u.user_id = v.user_id AND u.updated_at = v.updated_at
),
dim_plans AS (SELECT DISTINCT plan_name FROM plans),
dim_date AS (
  SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key
  FROM (SELECT min(month_year) AS lo, max(month_year) AS hi FROM fact) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(last_day(b.hi) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL
),
fk AS (
  SELECT fact_id, month_year, user_id, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value
  FROM fact WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT fact_id, month_year, user_id, 'plan_name', plan_name
  FROM fact WHERE plan_name IS NULL OR plan_name NOT IN (SELECT plan_name FROM dim_plans WHERE plan_name IS NOT NULL)
  UNION ALL
  SELECT fact_id, month_year, user_id, 'date_key', CAST(date_key AS VARCHAR)
  FROM fact WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date)
)"""

CHECK_FOREIGN_KEYS_SQL = _fact_sql(
    "SELECT fact_id, month_year, column_name, value FROM fk", _DIMS_SQL_CTE
)

CHECK_PARTITION_COVERAGE_SQL = _fact_sql(
    """SELECT fact_id, user_id, month_year FROM fact
WHERE month_year IS NULL
   OR NOT (month_year >= DATE '2025-01-01' AND month_year < DATE '2025-03-01')"""
)

VIOLATIONS_SQL_CTE = f"""{_BOUNDS_SQL_CTE.strip()},
{_DIMS_SQL_CTE.strip()},
violations AS (
  SELECT 'not_null' AS rule, 'user_id' AS column_name, fact_id, user_id, month_year FROM fact WHERE user_id IS NULL
  UNION ALL SELECT 'not_null', 'plan_name', fact_id, user_id, month_year FROM fact WHERE plan_name IS NULL
  UNION ALL SELECT 'not_null', 'date_key', fact_id, user_id, month_year FROM fact WHERE date_key IS NULL
  UNION ALL SELECT 'not_null', 'month_year', fact_id, user_id, month_year FROM fact WHERE month_year IS NULL
  UNION ALL SELECT 'type_bounds', b.column_name, b.fact_id, f.user_id, b.month_year
  FROM bounds b JOIN fact f ON b.fact_id = f.fact_id
  UNION ALL SELECT 'foreign_key', column_name, fact_id, user_id, month_year FROM fk
  UNION ALL SELECT 'primary_key', NULL, fact_id, user_id, month_year FROM (
    SELECT *, count(*) OVER (PARTITION BY fact_id, month_year) AS n FROM fact) p
  WHERE n > 1 OR fact_id IS NULL OR month_year IS NULL
  UNION ALL SELECT 'usage_key', NULL, fact_id, user_id, month_year FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, month_year) AS n FROM fact) u
  WHERE n > 1
)"""

FACT_VIOLATIONS_SQL = _fact_sql(
    "SELECT rule, column_name, fact_id, user_id, month_year FROM violations", VIOLATIONS_SQL_CTE
)
