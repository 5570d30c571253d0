"""Joins by time and counts over spans against plain loops; all rows are made up."""

import random
from datetime import date, datetime, timedelta

from panelspark.operators.spans import period_summaries, span_counts
from panelspark.operators.time_joins import as_of_join, overlap_join

START = datetime(2019, 12, 30)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_equals_a_nested_loop(spark):
    rng = random.Random(1)
    times = [START + timedelta(days=rng.randrange(90), hours=rng.choice([0, 12])) for _ in range(40)]
    known = [(rng.choice("abc"), rng.choice(times), rng.randrange(6), i) for i in range(150)]
    known += [(None, times[0], 9, 999), ("a", None, 9, 998)]
    asked = [(i, rng.choice("abcd"), rng.choice(times)) for i in range(80)] + [(80, None, times[1])]
    right = spark.createDataFrame(known, "key string, arrived timestamp_ntz, week int, price int")
    left = spark.createDataFrame(asked, "n int, key string, at timestamp_ntz")
    joined = as_of_join(left, right.filter("key IS NOT NULL AND arrived IS NOT NULL"), ["key"], "at",
                        "arrived", ["week", "price"], unit="week")
    got = {r.n: tuple(r.match) for r in joined.collect()}
    expected = {}
    for n, key, at in asked:
        seen = [(week, price) for k, t, week, price in known if k and t and k == key and t <= at]
        if seen:
            expected[n] = max(seen)
    assert got == expected and 0 < len(got) < len(asked)
    assert "NestedLoop" not in plan_of(joined) and "Cartesian" not in plan_of(joined)


def test_overlap_join_equals_a_nested_loop(spark):
    rng = random.Random(2)

    def periods(n, longest):
        first = [date(2020, 1, 1) + timedelta(days=rng.randrange(200)) for _ in range(n)]
        return [(i, d, d + timedelta(days=rng.randint(-1, longest))) for i, d in enumerate(first)]

    a, b = periods(60, 40), periods(40, 90)
    joined = overlap_join(spark.createDataFrame(a, "a int, a1 date, a2 date"),
                          spark.createDataFrame(b, "b int, b1 date, b2 date"),
                          ("a1", "a2"), ("b1", "b2"), 14)
    got = sorted((r.a, r.b, r.days) for r in joined.collect())
    assert got == sorted(
        (i, j, (min(a2, b2) - max(a1, b1)).days + 1) for i, a1, a2 in a for j, b1, b2 in b
        if a1 <= a2 and b1 <= b2 and min(a2, b2) >= max(a1, b1))
    assert "NestedLoop" not in plan_of(joined) and "Cartesian" not in plan_of(joined)


def test_span_counts_stay_within_three_percent(spark):
    """Values that return in later periods count once per span; some periods hold none."""
    rng = random.Random(3)
    rows = [(p, rng.randrange(4000 * (p // 3 + 1)) if p != 5 else None)
            for p in range(1, 12) for _ in range(3000)]
    df = spark.createDataFrame(rows, "period int, value long")
    summaries = period_summaries(df, "period", {"values": "value"})
    got = {(r["first"], r["last"]): r for r in span_counts(summaries, "period", ["values"]).collect()}
    assert set(got) == {(a, b) for a in range(1, 12) for b in range(a, 12)}
    for (a, b), r in got.items():
        exact = len({v for p, v in rows if a <= p <= b and v is not None})
        assert r["arrivals"] == 3000 * (b - a + 1)
        assert abs(r["values"] - exact) <= 0.03 * exact
