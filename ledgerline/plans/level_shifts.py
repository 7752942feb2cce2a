"""Days on which a subscriber's daily call minutes moved to a lasting new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.staging import dedupe_usage_records
from ledgerline.schemas import CALLS

SHORTEST_STRETCH = 14
CUT_PRICE = 3.0
_USERS_AT_ONCE = 1_000


def usage_level_shifts(calls: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per user and lasting change: ``changed_on``, the first day at the new
    level, and the mean daily minutes of the stretches before and after it.

    A user's series runs from their first call in the period to its last day; days
    without calls are 0. It is divided into stretches of at least 14 days so that
    the squared distances from each stretch's mean, plus 3 * ln(days) times the
    series' variance per cut, are least. Calls are summed per user and day first,
    so no user has more values than the period has days.
    """
    minutes = F.sum(F.nanvl(F.coalesce("duration", F.lit(0.0)), F.lit(0.0)))
    days = (
        dedupe_usage_records(calls, CALLS)
        .where(F.col("user_id").isNotNull() & F.col("call_date").between(first_day, last_day))
        .groupBy("user_id", "call_date")
        .agg(minutes.alias("minutes"))
        .select("user_id", F.datediff(F.lit(last_day), "call_date").alias("days_ago"), "minutes")
    )
    series = (
        days.groupBy("user_id")
        .agg(F.max("days_ago").alias("oldest"), F.collect_list("days_ago").alias("days_ago"), F.collect_list("minutes").alias("minutes"))
        .where(F.col("oldest") + 1 >= 2 * SHORTEST_STRETCH)
    )

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _USERS_AT_ONCE):
                users = batch.iloc[start : start + _USERS_AT_ONCE]
                lengths = users["oldest"].to_numpy() + 1
                values = np.zeros((len(users), lengths.max()))
                for row, (ago, used) in enumerate(zip(users["days_ago"], users["minutes"])):
                    values[row, ago] = used
                found = [
                    (users["user_id"].iat[row], last_day - dt.timedelta(days=cut - 1), values[row, cut:older].mean(), values[row, newer:cut].mean())
                    for row, cuts in enumerate(cheapest_cuts(values, lengths))
                    for newer, cut, older in zip([0, *cuts], cuts, [*cuts[1:], lengths[row]])
                ]
                yield pd.DataFrame(found, columns=["user_id", "changed_on", "minutes_before", "minutes_after"])

    return series.mapInPandas(shifts, "user_id bigint, changed_on date, minutes_before double, minutes_after double")


def cheapest_cuts(values: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    """Ascending cut positions of the cheapest division of each row's first ``lengths`` values.

    All rows are worked on together: the best division of the first ``end`` values
    follows from the best divisions of every shorter beginning.
    """
    users, longest = values.shape
    inside = np.arange(longest) < lengths[:, None]
    means = (values * inside).sum(axis=1) / lengths
    centred = np.where(inside, values - means[:, None], 0.0)
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (centred, centred**2))
    price = CUT_PRICE * np.log(lengths) * squares[:, -1] / lengths
    best = np.full((users, longest + 1), np.inf)
    last_cut = np.zeros((users, longest + 1), dtype=int)
    best[:, 0] = -price  # The first stretch needs no cut.
    for end in range(SHORTEST_STRETCH, longest + 1):
        starts = np.r_[0, SHORTEST_STRETCH : max(end - SHORTEST_STRETCH + 1, SHORTEST_STRETCH)]
        spread = squares[:, [end]] - squares[:, starts] - (sums[:, [end]] - sums[:, starts]) ** 2 / (end - starts)
        costs = best[:, starts] + spread + price[:, None]
        choice = costs.argmin(axis=1)
        best[:, end] = costs[np.arange(users), choice]
        last_cut[:, end] = starts[choice]
    level = np.where(inside, values, values[:, [0]])
    divisions = []
    for row in range(users):
        cuts, end = [], lengths[row]
        while np.ptp(level[row]) > 0 and last_cut[row, end] > 0:
            end = last_cut[row, end]
            cuts.append(int(end))
        divisions.append(cuts[::-1])
    return divisions
