"""Marked places in texts: how they are stored, written out and counted.

A span is ``struct<kind string, start int, end int>`` in code points, the end
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def written(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """``kind:start:end`` of every span, comma-joined.

    Sorted by kind (in the order of ``kinds``) and then start, or with
    ``by_kind`` false by start and then kind.
    """
    rank = F.array(*[F.lit(k) for k in kinds])

    def keyed(span: Column) -> Column:
        place = F.array_position(rank, span["kind"])
        first, second = (place, span["start"]) if by_kind else (span["start"], place)
        return F.struct(
            first.cast("long").alias("first"), second.cast("long").alias("second"), span["end"].alias("end"),
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("text"),
        )

    return F.array_join(F.transform(F.array_sort(F.transform(spans, keyed)), lambda s: s["text"]), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(kinds))


def number_of(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")
