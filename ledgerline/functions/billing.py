"""Billing rules as column expressions.

A month with usage pays the plan's fee. Usage above each allowance is excess:
``max(total - included, 0)``, with no rounding up to whole units and no
carry-over between months; a NULL total counts as 0. Each excess charge is
``excess * unit price`` computed exactly on decimals and rounded half up to
cents; the bill adds the fee and the three rounded charges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.columns import col, round_money


def excess(total: str | Column, included: str | Column) -> Column:
    """Usage beyond an allowance; NULL usage counts as 0, negatives give 0."""
    return F.greatest(F.coalesce(col(total), F.lit(0)) - col(included), F.lit(0))


def charge(excess_amount: str | Column, unit_price: str | Column) -> Column:
    """Excess times unit price, exact, then rounded half up to cents."""
    return round_money(col(excess_amount) * col(unit_price), 2)


def bill_total(*parts: str | Column) -> Column:
    """Sum of the bill's parts (the fee and the rounded charges)."""
    total = col(parts[0])
    for part in parts[1:]:
        total = total + col(part)
    return total
