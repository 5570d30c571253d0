"""Trend and revision jobs on small panels made up for the tests."""

from datetime import date, datetime

import pytest
from panel_fixture import PARAMS, make_inputs, rows

from panelspark import schemas
from panelspark.plans import marts, revisions, trends, wages


def test_inflation_compares_cells_with_themselves(spark):
    prices = [
        (10.0, date(2019, 1, 7), 1, "R1"), (10.0, date(2019, 2, 4), 1, "R1"),
        # A dear food that appears later is no inflation; an unknown code, a null
        # region and prices that are not above zero or no numbers do not count.
        (500.0, date(2019, 2, 4), 3, "R2"), (9.0, date(2019, 2, 4), 99, "R1"),
        (9.0, date(2019, 3, 4), 1, None), (0.0, date(2019, 3, 4), 1, "R1"),
        (float("nan"), date(2019, 3, 4), 1, "R1"),
        (20.0, date(2019, 4, 1), 1, "R1"), (1000.0, date(2019, 4, 1), 3, "R2"),
        (7.0, date(2019, 5, 6), 2, "R1"),
        (14.0, date(2020, 2, 3), 2, "R1"),
    ]
    i = make_inputs(spark, prices=prices)
    assert rows(trends.monthly_food_inflation(i.food_prices, i.price_categories)) == [
        (date(2019, 1, 1), 0, 100.0, None, None),
        (date(2019, 2, 1), 1, 100.0, 0.0, None),
        (date(2019, 4, 1), 2, 200.0, 100.0, None),
        (date(2019, 5, 1), 0, 200.0, None, None),
        (date(2020, 2, 1), 1, 400.0, 100.0, 300.0),
    ]


def test_seasons_need_full_years(spark):
    prices = [(24.0 if m == 7 else 12.0, date(2018, m, 5), 1, "R1") for m in range(1, 13)]
    prices += [(1.0, date(2019, m, 5), 1, "R1") for m in range(1, 12)]
    i = make_inputs(spark, prices=prices)
    got = rows(trends.seasonal_food_prices(i.food_prices, i.price_categories))
    assert {r[2]: r[4] for r in got} == {m: 84.6 if m == 7 else -7.7 for m in range(1, 13)}
    assert {(r[0], r[1], r[3]) for r in got} == {(1, "Bread", 1)}


def test_regional_purchasing_power(spark):
    def report(value, region, year, calc=1):
        return (1, value, 1, 610, calc, region, year, 1, datetime(2010, 1, 1))

    pay = spark.createDataFrame(
        [report(900.0, "R1", 2006), report(1100.0, "R1", 2006), report(5.0, "R1", 2006, 2),
         report(None, "R2", 2006), report(700.0, "R9", 2006), report(700.0, None, 2006)],
        schemas.REGIONAL_PAYROLL)
    got = rows(trends.regional_purchasing_power(pay, make_inputs(spark), PARAMS))
    assert got == [("R1", "North", 2006, "Bread", 1000.0, 19.0, 53.0),
                   ("R1", "North", 2006, "Milk", 1000.0, 10.0, 100.0),
                   ("R2", "South", 2006, "Bread", None, 21.0, None)]


def test_wage_change_splits_into_pay_and_moves(spark):
    payroll = [(100.0, 2006, "A", 1, 1), (200.0, 2006, "B", 1, 1), (1.0, 2006, "A", 1, 2),
               (1.0, 2006, "B", 1, 2), (110.0, 2008, "A", 1, 1), (200.0, 2008, "B", 1, 1),
               (1.0, 2008, "A", 1, 2), (3.0, 2008, "B", 1, 2),
               (300.0, 2009, "A", 1, 1), (0.0, 2009, "A", 1, 2)]
    i = make_inputs(spark, payroll=payroll)
    got = rows(trends.wage_growth_decomposition(
        i.payroll, i.industry_branches, i.payroll_value_types, i.payroll_calculations, PARAMS))
    assert got == [(2008, 2006, 2, 177.5, 150.0, 3.75, 23.75)]


def test_bases_side_by_side_need_rows_of_both(spark):
    i = make_inputs(spark)
    got = rows(wages.fte_vs_physical_wages(
        i.payroll, i.industry_branches, i.payroll_value_types, i.payroll_calculations, PARAMS))
    assert got == [("A", 2006, 10000.0, 99999.0, 9.9999)]


@pytest.mark.parametrize("seed", [3])
def test_revisions_match_releases_built_one_by_one(spark, seed):
    import random

    rnd = random.Random(seed)
    pay, food = [], []
    for k in range(60):
        year = rnd.choice([2006, 2007])
        for _ in range(rnd.choice([1, 1, 2, 3])):  # versions, sometimes of another year
            at = datetime(rnd.choice([2007, 2008, 2009]), rnd.choice([1, 6, 9]), 30)
            pay.append((k, rnd.choice([None, 10.0, 25.0, 31.0]), 1, 610, rnd.choice([1, 1, 2]),
                        rnd.choice(["A", "B", None, "Z"]), year, 1, at))
            day = datetime(year, 5, 1)
            food.append((k, rnd.choice([None, 1.25, 3.1]), rnd.choice([1, 2, 9]), day, day,
                         rnd.choice(["R1", None]), at))
    # Rows that share id and moment are copies.
    pay = [*{(r[0], r[-1]): r for r in pay}.values()]
    food = [*{(r[0], r[-1]): r for r in food}.values()]

    def latest(table, moment):
        known = sorted((r for r in table if r[-1] <= moment), key=lambda r: r[-1])
        return [*{r[0]: r for r in known}.values()]

    i = make_inputs(spark)
    last = max(r[-1] for r in pay + food)
    expected, before, release = [], {}, 2007
    while True:
        moment, now = datetime(release, 6, 30), {}
        known = i.with_reports(spark.createDataFrame(latest(pay, moment), schemas.PAYROLL),
                               spark.createDataFrame(latest(food, moment), schemas.FOOD_PRICES))
        for r in marts.annual_wages(known.payroll, known.industry_branches,
                                    known.payroll_value_types, known.payroll_calculations,
                                    PARAMS.value_type, PARAMS.calculation).collect():
            now["wage", r.industry_code, r.year] = r.avg_wage
        for r in marts.annual_prices(known.food_prices, known.price_categories).collect():
            now["price", r.item, r.year] = r.avg_price
        now = {k: v for k, v in now.items() if k[2] < release}
        expected += [(*k, release, before.get(k), now.get(k)) for k in before.keys() | now.keys()
                     if before.get(k) != now.get(k)]
        before = now
        if moment >= last:
            break
        release += 1
    reports = i.with_reports(spark.createDataFrame(pay + pay[:5], schemas.PAYROLL),
                             spark.createDataFrame(food + food[:5], schemas.FOOD_PRICES))
    got = revisions.figure_revision_history(reports, PARAMS).drop("change_pct").collect()
    assert len(expected) > 8
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
