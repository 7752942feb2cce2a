"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date: str | Column) -> Column:
    """First day of the date's calendar month (NULL stays NULL)."""
    return F.trunc(col(date), "month")


def date_key(date: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date: year*10000 + month*100 + day."""
    d = col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def coalesce_keys(*copies: str | Column) -> Column:
    """First non-NULL of several copies of a key."""
    return F.coalesce(*[col(c) for c in copies])


def as_decimal(value: str | Column, precision: int, scale: int) -> Column:
    """A number taken as ``decimal(precision, scale)``, rounded half up.

    A value that does not fit raises instead of turning into NULL, whatever
    the session's ANSI setting.
    """
    return strict_cast(value, f"decimal({precision},{scale})")


def to_cents(value: str | Column, precision: int) -> Column:
    """A number taken as ``decimal(precision, 2)`` (rounded half up, failing
    on overflow) and expressed in whole hundredths as a bigint.

    Sums of these stay exact and run on plain 64-bit arithmetic, which is
    much cheaper than summing wide decimals.
    """
    return (as_decimal(value, precision, 2) * 100).cast("bigint")


def from_cents(cents: str | Column, precision: int, label: str | None = None) -> Column:
    """Whole hundredths back to ``decimal(precision, 2)``, failing on overflow."""
    return strict_cast(col(cents).cast("decimal(38,0)") / 100, f"decimal({precision},2)", label)


def strict_cast(value: str | Column, kind: str, label: str | None = None) -> Column:
    """Cast that fails the job on overflow rather than yielding NULL.

    Decimal casts round half up; integral casts of decimals truncate, so
    callers round first where they mean to round.
    """
    v = col(value)
    name = label or (value if isinstance(value, str) else "value")
    return F.when(v.isNull(), F.lit(None).cast(kind)).otherwise(
        F.coalesce(
            v.try_cast(kind),
            F.raise_error(F.concat(F.lit(f"{name} does not fit {kind}: "), v.cast("string"))),
        )
    )


def round_money(value: str | Column, scale: int = 2) -> Column:
    """Round an exact decimal half up (away from zero on ties) to ``scale`` places."""
    return F.round(col(value), scale)


def utc_date(instant: str | Column) -> Column:
    """Calendar day (UTC) of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(instant)) / 86_400).cast("int"))


def months_between_firsts(later: str | Column, earlier: str | Column) -> Column:
    """Number of calendar months from ``earlier``'s month to ``later``'s."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def next_month_start_utc(month: str | Column) -> Column:
    """First instant (UTC) of the month after ``month``."""
    nxt = F.add_months(col(month), 1)
    return F.make_timestamp(
        F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def in_year(date: str | Column, year: int) -> Column:
    """``year(date) == year`` written as a date range, so Parquet and JDBC
    scans receive the whole predicate and month partitions are pruned."""
    d = col(date)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def in_month_range(date: str | Column, start: dt.date | str, end: dt.date | str) -> Column:
    """Half-open range ``start <= date < end`` on literal dates."""
    d = col(date)
    return (d >= F.lit(_as_date(start))) & (d < F.lit(_as_date(end)))


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def instant_from_micros(micros: int | None) -> dt.datetime | None:
    """A UTC datetime from microseconds since the epoch (``F.unix_micros``),
    which, unlike a collected timestamp, does not depend on any time zone."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
