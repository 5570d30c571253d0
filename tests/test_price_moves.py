"""Level shifts against all ways of cutting, price jumps and totals; all rows are made up."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
from panel_fixture import make_inputs, rows

from panelspark.operators.segments import level_segments
from panelspark.plans import marts, price_moves, price_totals


def cost_of(values, starts, penalty):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)


def test_segments_equal_the_best_of_all_cuts():
    rng = random.Random(4)
    for _ in range(150):
        values = np.array([rng.choice([0.0, 0.1, 1.0, 3.0]) + rng.random() / 20
                           for _ in range(rng.randint(1, 9))])
        best = min(cost_of(values, [0, *cuts], 0.02) for k in range(len(values))
                   for cuts in itertools.combinations(range(1, len(values)), k))
        starts = level_segments(values, 0.02)
        assert starts[0] == 0 and math.isclose(cost_of(values, starts, 0.02), best, abs_tol=1e-9)


def test_level_shifts_of_a_food(spark):
    """A lasting rise by half with a gap in the months; a scaled price moves levels only."""
    months = [(year, m) for year in (2018, 2019) for m in range(1, 13) if (year, m) != (2018, 5)]
    prices = [(scale * (10.0 if i < 9 else 15.0) * (1 + i % 2 / 100), date(year, m, 5), code, "R1")
              for i, (year, m) in enumerate(months) for code, scale in ((1, 1), (2, 7))]
    i = make_inputs(spark, prices=prices + [(-5.0, date(2018, 1, 1), 1, "R1")])
    got = {r.category_code: [] for r in i.price_categories.selectExpr("code AS category_code").collect()}
    for r in price_moves.price_level_shifts(i.food_prices, i.price_categories).orderBy(
            "first_month").collect():
        got[r.category_code].append(r)
    assert [(r.first_month, r.last_month, r.months) for r in got[1]] == [
        (date(2018, 1, 1), date(2018, 10, 1), 9), (date(2018, 11, 1), date(2019, 12, 1), 14)]
    assert got[1][0].change_pct is None and abs(got[1][1].change_pct - 50) < 0.2
    assert [r.first_month for r in got[2]] == [r.first_month for r in got[1]] and got[3] == []
    assert abs(got[2][1].level / got[1][1].level - 7) < 1e-9


def test_equal_jumps_share_a_rank_and_few_rows_travel(spark):
    week = date(2020, 1, 6)
    prices = [(price, week + timedelta(weeks=w), 1, region)
              for region, series in (("R1", [10, 20, 10, 20]), ("R2", [10, 15, 15, 0]), ("R3", [0, 9]))
              for w, price in enumerate(map(float, series))]
    i = make_inputs(spark, prices=prices)
    top = price_moves.largest_price_jumps(i.food_prices, i.price_categories, k=2)
    assert sorted((r.rank, r.region_code, r.rise_pct) for r in top.collect()) == [
        (1, "R1", 100.0), (1, "R1", 100.0)]
    top = price_moves.largest_price_jumps(i.food_prices, i.price_categories, k=3)
    assert sorted(r.rank for r in top.collect()) == [1, 1, 3]
    plan = top._jdf.queryExecution().executedPlan().toString()
    final, partial = (plan.index(f", {mode}") for mode in ("Final", "Partial"))
    assert "WindowGroupLimit" in plan and "Exchange" in plan[final:partial]


def test_totals_add_up_and_agree_with_annual_prices(spark):
    i = make_inputs(spark)
    totals = price_totals.food_price_totals(i.food_prices, i.price_categories).collect()
    by_key = {(r.item, r.year, r.scope, r.region_code): r for r in totals}
    assert len(by_key) == len(totals)
    everything = by_key[None, None, "all regions", None]
    assert everything.observations == sum(
        r.observations for r in totals if r.scope == "region" and r.item and r.year)
    assert by_key["Bread", 2006, "national", None].avg_price == 999.0
    assert by_key["Bread", 2006, "all regions", None].observations == 2
    annual = {(r[1], r[0]): r[2] for r in rows(marts.annual_prices(i.food_prices, i.price_categories))}
    assert annual == {(r.item, r.year): r.avg_price for r in totals
                      if r.scope == "all regions" and r.item and r.year}
