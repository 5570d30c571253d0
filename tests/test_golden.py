"""The five questions on a hand-sized panel with known answers."""

import pytest

from panel_fixture import PARAMS, make_inputs, rows
from panelspark.plans import macro, marts, questions


@pytest.fixture(scope="module")
def panel(spark):
    inputs = make_inputs(spark)
    mart = marts.mart_from_inputs(inputs, PARAMS).cache()
    mac = marts.macro_from_inputs(inputs, PARAMS).cache()
    return inputs, mart, mac


def test_mart_and_macro_sizes(panel):
    _, mart, mac = panel
    assert mart.count() == 16
    assert mac.count() == 6


def test_wage_growth(panel):
    _, mart, _ = panel
    assert rows(questions.wage_growth(mart)) == [
        ("Farming", 2007, 11000.0, 2006, 10000.0, 10.0),
        ("Farming", 2008, 10450.0, 2007, 11000.0, -5.0),
        ("Farming", 2009, 10450.0, 2008, 10450.0, 0.0),
        ("Mining", 2007, 29990.0, 2006, 30000.0, 0.0),
        ("Mining", 2009, 32989.0, 2007, 29990.0, 10.0),
    ]


def test_wage_declines_skip_changes_rounding_to_zero(panel):
    _, mart, _ = panel
    assert rows(questions.wage_declines(mart)) == [
        ("Farming", 2008, 10450.0, 2007, 11000.0, -5.0)]


def test_purchasing_power(panel):
    _, mart, _ = panel
    assert rows(questions.purchasing_power(mart, PARAMS.items)) == [
        (2006, 20000.0, "Bread", 20.0, 1000.0),
        (2006, 20000.0, "Milk", 10.0, 2000.0),
        (2009, 21720.0, "Bread", 27.0, 804.0),
        (2009, 21720.0, "Milk", 12.1, 1795.0),
    ]


def test_price_growth(panel):
    _, mart, _ = panel
    assert rows(questions.price_growth(mart)) == [
        ("Bread", 2007, 25.0, 2006, 20.0, 25.0),
        ("Bread", 2008, 30.0, 2007, 25.0, 20.0),
        ("Bread", 2009, 27.0, 2008, 30.0, -10.0),
        ("Milk", 2007, 11.0, 2006, 10.0, 10.0),
        ("Milk", 2008, 11.0, 2007, 11.0, 0.0),
        ("Milk", 2009, 12.1, 2008, 11.0, 10.0),
    ]


def test_price_growth_summary_orders_slowest_first(panel):
    _, mart, _ = panel
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
           for r in questions.price_growth_summary(mart).collect()]
    assert got == [("Milk", 6.666667, 10.0, 0.0), ("Bread", 11.666667, 25.0, -10.0)]


def test_mean_growth_and_gap(panel):
    _, mart, _ = panel
    assert rows(questions.mean_price_growth(mart)) == [(2007, 17.5), (2008, 10.0), (2009, 0.0)]
    assert rows(questions.mean_wage_growth(mart)) == [(2007, 5.0), (2008, -5.0), (2009, 5.0)]
    assert rows(questions.wage_price_gap(mart)) == [
        (2007, 17.5, 5.0, -12.5), (2008, 10.0, -5.0, -15.0), (2009, 0.0, 5.0, 5.0)]
    assert rows(questions.gap_threshold_years(mart)) == [
        (2007, 17.5, 5.0, -12.5), (2008, 10.0, -5.0, -15.0)]


def test_gdp_growth_limited_to_mart_years(panel):
    _, mart, mac = panel
    assert rows(questions.gdp_growth(mac, mart, PARAMS.country)) == [
        (2007, 1100.0, 2006, 1000.0, 10.0),
        (2008, 1045.0, 2007, 1100.0, -5.0),
        (2009, 1254.0, 2008, 1045.0, 20.0),
    ]
    assert rows(questions.growth_comparison(mart, mac, PARAMS.country)) == [
        (2007, 17.5, 5.0, 10.0), (2008, 10.0, -5.0, -5.0), (2009, 0.0, 5.0, 20.0)]


def test_gdp_over_all_years(panel):
    _, _, mac = panel
    alpha = [r for r in rows(macro.gdp_growth_all_countries(mac)) if r[0] == "Alpha"]
    assert [r[1] for r in alpha] == [2006, 2007, 2008, 2009]
    assert alpha[0][-1] == 11.11


def test_industry_never_fell_and_ranking(panel):
    _, mart, _ = panel
    assert rows(questions.industry_never_fell(mart)) == [
        ("Farming", 3, 1, False), ("Mining", 2, 0, True)]
    ranked = {r.industry: r["rank"] for r in questions.wage_growth_ranking(mart).collect()}
    assert ranked == {"Mining": 1, "Farming": 2}


def test_boundary_and_ranks(panel):
    _, mart, _ = panel
    assert rows(questions.boundary_years(mart)) == [(2006, 2009)]
    ranks = rows(questions.industry_year_ranks(mart))
    assert [(r[0], r[1], r[3]) for r in ranks if r[0] == "Mining"] == [
        ("Mining", 2006, 1), ("Mining", 2007, 2), ("Mining", 2009, 3)]


def test_slowest_rising_items_is_top_k(panel):
    _, mart, _ = panel
    got = rows(questions.slowest_rising_items(mart, k=1))
    assert got == [(1, "Milk", 6.666667)]


def test_panel_gaps_find_missing_inside_years(panel):
    inputs, _, _ = panel
    wages = marts.annual_wages(inputs.payroll, inputs.industry_branches,
                               inputs.payroll_value_types, inputs.payroll_calculations,
                               PARAMS.value_type, PARAMS.calculation)
    prices = marts.annual_prices(inputs.food_prices, inputs.price_categories)
    assert rows(questions.panel_gaps(wages, prices)) == [("industry", "B", 2008)]
