"""Active users, level shifts, mistyped customers, faithful copies and revenue changes."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck, tables_dir

from ledgerline import jobs
from ledgerline.plans import activity, dimensions, history_billing
from ledgerline.plans.copies import copy_differences
from ledgerline.plans.customer_matches import customers_recorded_twice
from ledgerline.plans.level_shifts import CUT_PRICE, SHORTEST_STRETCH, usage_level_shifts
from ledgerline.sources.parquet import load_tables
from ledgerline.sources.warehouse import Warehouse

DAY = dt.date


def test_any_period_is_answered_from_the_stored_summaries(spark, tmp_path):
    t = load_tables(spark, tables_dir("odd"))
    wh = Warehouse(str(tmp_path / "wh"))
    users = dimensions.dim_users(t["users"])
    activity.store_daily_activity(wh, t, users)
    activity.store_daily_activity(wh, {name: t[name].limit(50) for name in ("calls", "messages", "internet")}, users, replace=False)
    place = {u.user_id: (u.plan, u.city) for u in users.collect()}
    used = [
        tuple(r)
        for name, day in (("calls", "call_date"), ("messages", "message_date"), ("internet", "session_date"))
        for r in t[name].select("user_id", day).dropna().distinct().collect()
    ]
    for first, last in ((DAY(2025, 1, 15), DAY(2025, 3, 10)), (DAY(2024, 11, 30), DAY(2024, 11, 30)), (DAY(1960, 1, 1), DAY(2040, 1, 1)), (DAY(1950, 1, 1), DAY(1950, 1, 2))):
        active = {user for user, day in used if first <= day <= last}
        want = Counter({("all", None, None): len(active)})
        for plan, city in (place.get(user, (None, None)) for user in active):
            want.update([("plan_city", plan, city), ("plan", plan, None), ("city", None, city)])
        got = {tuple(r)[:3]: r.active_users for r in activity.active_users(spark, wh, first, last).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= max(2, n / 10) for k, n in want.items())


def division_cost(series: list[float], cuts: tuple[int, ...]) -> float:
    stretches = [series[a:b] for a, b in itertools.pairwise((0, *cuts, len(series)))]
    return sum(np.var(s) * len(s) for s in stretches) + len(cuts) * CUT_PRICE * math.log(len(series)) * np.var(series)


def test_level_shifts_are_the_cheapest_of_all_divisions(spark):
    source, last = random.Random(5), DAY(2025, 2, 28)
    series = {1: [5.0] * 40, 2: [1.0] * 13 + [90.0] * 14, 3: [2.0] * 14 + [60.0] * 14, 4: [0.1] + [0.0] * 44}
    for user in range(5, 25):
        levels = [source.choice([0, 5, 20, 60]) for _ in range(3)]
        series[user] = [1.0 + round(max(0.0, source.gauss(levels[i * 3 // 52], 4)), 2) for i in range(source.randint(30, 52))]
    rows = [(f"{u}_{i}", u, last - dt.timedelta(days=len(s) - 1 - i), v) for u, s in series.items() for i, v in enumerate(s)]
    rows += [("99_1", None, last, 3.0), ("98_1", 98, None, 3.0), ("97_1", 97, DAY(1970, 1, 1), 3.0), ("3_x", 3, last, None)]
    calls = spark.createDataFrame(rows, "call_id string, user_id bigint, call_date date, duration double").withColumn("loaded_at", F.lit(dt.datetime(2025, 3, 1)))
    found = defaultdict(list)
    for r in usage_level_shifts(calls.union(calls), DAY(2024, 9, 1), last).orderBy("user_id", "changed_on").collect():
        found[r.user_id].append(r)
    assert {1, 2}.isdisjoint(found) and found[3] and sum(map(len, found.values())) > 8
    for user, values in series.items():
        first = last - dt.timedelta(days=len(values) - 1)
        cuts = tuple((r.changed_on - first).days for r in found[user])
        possible = [
            c for n in range(3) for c in itertools.combinations(range(len(values)), n)
            if all(b - a >= SHORTEST_STRETCH for a, b in itertools.pairwise((0, *c, len(values)))) or not c
        ]
        assert division_cost(values, cuts) <= min(division_cost(values, c) for c in possible) * (1 + 1e-6) + 1e-9
        for r, (a, b, c) in zip(found[user], zip((0, *cuts), cuts, (*cuts[1:], len(values)))):
            assert (r.minutes_before, r.minutes_after) == pytest.approx((np.mean(values[a:b]), np.mean(values[b:c])))


def one_slip_apart(a: str, b: str) -> bool:
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) == 1:
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    places = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    swapped = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
    return len(a) == len(b) and (len(places) == 1 or swapped)


def test_mistyped_customers_are_grouped_as_by_comparing_all_pairs(spark):
    # Made-up customers over few letters, so that many names are close.
    source = random.Random(3)
    people = [
        (i, "".join(source.choices("abé", k=source.randint(1, 4))), "".join(source.choices("ab", k=source.randint(1, 5))), source.choice([30, 31]), "Town")
        for i in range(160)
    ]
    people += [
        (200, "Zoë", "O  Neil", 50, "Rome"), (201, "Zoë ", "o neil", 50, " ROME"), (202, "Zoë", "O Niel", 50, "Rome"), (203, "Zoë", "O Neil", 50, None),
        (204, "Zoë", " ", 50, "Rome"), (205, None, "O Neil", 50, "Rome"), (206, "Zoë", "O Neil", None, "Rome"), (207, "Zoë", "O Neil", 51, "Rome"),
    ]
    tidy = lambda text: unicodedata.normalize("NFC", " ".join((text or "").lower().split()))
    group = {p[0]: p[0] for p in people if tidy(p[1]) and tidy(p[2]) and tidy(p[4]) and p[3]}
    pairs = [
        (a[0], b[0]) for a, b in itertools.combinations([p for p in people if p[0] in group], 2)
        if a[3] == b[3] and tidy(a[4]) == tidy(b[4]) and one_slip_apart(tidy(f"{a[1]} {a[2]}"), tidy(f"{b[1]} {b[2]}"))
    ]
    for _ in people:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    sizes = Counter(group.values())
    customers = spark.createDataFrame(people, "user_id bigint, first_name string, last_name string, age int, city string")
    want = [(group[p[0]], sizes[group[p[0]]], *p) for p in people if sizes[group.get(p[0])] > 1]
    assert len({w[0] for w in want}) > 3
    assert_same_rows(customers_recorded_twice(customers).collect(), want)
    assert customers_recorded_twice(customers.limit(0)).count() == 0


def test_copies_differ_only_where_rows_are_held_another_number_of_times(spark):
    nan = float("nan")
    rows = [("a", 1.0), ("a", 1.0), ("b", None), (None, nan), ("c", 0.0), ("A", 2.0), (None, None)]
    same = [(0.0 if v is None else v, k) for k, v in rows]
    source = spark.createDataFrame(rows, "k string, `odd.name` double")
    shuffled = spark.createDataFrame([(-0.0 if v == 0 and k == "c" else (None if k in ("b", None) and v == 0 else v), k) for v, k in reversed(same)], "`odd.name` double, k string")
    assert copy_differences(source, shuffled).count() == 0
    other = spark.createDataFrame([("a", 1.0), ("b", None), ("b", None), (None, nan), ("c", 0.0), ("a", 2.0), (None, None)], source.schema)
    want = [("a", 1.0, 2, 1), ("b", None, 1, 2), ("A", 2.0, 1, 0), ("a", 2.0, 0, 1)]
    assert_same_rows(copy_differences(source, other).collect(), want)
    assert_same_rows(copy_differences(other, source).collect(), [(*w[:2], w[3], w[2]) for w in want])
    assert copy_differences(source.limit(0), source.limit(0)).count() == 0
    with pytest.raises(ValueError, match="different columns"):
        copy_differences(source, source.drop("k"))


def test_reasons_explain_each_month_s_change(spark):
    for name in ("odd", "sf0.001"):
        folder = tables_dir(name)
        assert_same_rows(jobs.revenue_change_reasons(spark, folder).collect(), duck(history_billing.REVENUE_CHANGE_REASONS_SQL, folder), name)
