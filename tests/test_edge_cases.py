"""Edge cases of the panel rules: shared names, exact ties, gaps, nulls, zeros."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from panel_fixture import CATEGORIES, PARAMS, make_inputs, rows
from panelspark import schemas
from panelspark.functions import exact_mean, exact_sum, percent_change, round_half_even
from panelspark.plans import marts, questions
from panelspark.sources import storage


def test_half_even_on_scaled_values(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (1.005,), (1.015,), (-0.04,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert got[:3] == [2.0, 4.0, -2.0]
    got2 = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got2[3:5] == [1.0, 1.01]
    one = [r[0] for r in df.select(round_half_even(F.col("x"), 1)).collect()]
    assert str(one[5]) == "0.0" or one[5] == 0.0


def test_exact_mean_ties_go_to_even(spark):
    df = spark.createDataFrame([("a", 100.0), ("a", 101.0), ("b", 101.0), ("b", 102.0),
                                ("c", -101.0), ("c", -102.0), ("d", None)], "k string, v double")
    got = dict(df.groupBy("k").agg(exact_mean("v", 0).alias("m")).collect())
    assert got == {"a": 100.0, "b": 102.0, "c": -102.0, "d": None}


def test_exact_mean_of_prices_is_partition_independent(spark):
    values = [(0.01 * i,) for i in range(1, 2001)]
    df = spark.createDataFrame(values, "v double")
    a = df.agg(exact_mean("v", 2)).first()[0]
    b = df.repartition(37).agg(exact_mean("v", 2)).first()[0]
    assert a == b == 10.0


def test_percent_change_guards_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (6.0, 5.0)], "c double, p double")
    got = [r[0] for r in df.select(percent_change(F.col("c"), F.col("p"))).collect()]
    assert got[0] is None and got[1] is None and abs(got[2] - 20.0) < 1e-12


def test_codes_sharing_a_name_merge_with_smallest_pack(spark):
    cats = CATEGORIES + [(4, "Milk", 0.5, "l")]
    prices = [(10.0, date(2006, 6, 1), 2, "R1"), (6.0, date(2006, 6, 1), 4, "R1"),
              (11.0, date(2007, 6, 1), 2, "R1")]
    inputs = make_inputs(spark, prices=prices, categories=cats)
    got = rows(marts.annual_prices(inputs.food_prices, inputs.price_categories))
    assert got == [(2006, "Milk", 8.0, 0.5, "l"), (2007, "Milk", 11.0, 1.0, "l")]


def test_two_industry_codes_with_one_name(spark):
    industries = [("A", "Farming"), ("B", "Farming")]
    inputs = make_inputs(spark, industries=industries)
    mart = marts.mart_from_inputs(inputs, PARAMS)
    growth = rows(questions.wage_growth(mart))
    again = rows(questions.wage_growth(mart.repartition(5)))
    assert growth == again
    # Both codes form one series under the shared name: n entries give n - 1 pairs.
    assert len(growth) == len(rows(questions.wage_series(mart))) - 1


def test_null_middle_value_gives_null_growth(spark):
    payroll = [(10.0, 2006, "A", 1, 1), (None, 2007, "A", 1, 1), (12.0, 2008, "A", 1, 1)]
    prices = [(1.0, date(y, 6, 1), 1, "R1") for y in (2006, 2007, 2008)]
    inputs = make_inputs(spark, payroll=payroll, prices=prices)
    mart = marts.mart_from_inputs(inputs, PARAMS)
    assert rows(questions.wage_growth(mart)) == [
        ("Farming", 2007, None, 2006, 10.0, None), ("Farming", 2008, 12.0, 2007, None, None)]


def test_zero_previous_value_gives_null(spark):
    payroll = [(0.0, 2006, "A", 1, 1), (5.0, 2007, "A", 1, 1)]
    prices = [(1.0, date(y, 6, 1), 1, "R1") for y in (2006, 2007)]
    mart = marts.mart_from_inputs(make_inputs(spark, payroll=payroll, prices=prices), PARAMS)
    assert rows(questions.wage_growth(mart)) == [("Farming", 2007, 5.0, 2006, 0.0, None)]


def test_purchasing_power_rounds_instead_of_flooring(spark):
    payroll = [(100.0, 2006, "A", 1, 1)]
    prices = [(6.0, date(2006, 6, 1), 1, "R1")]
    mart = marts.mart_from_inputs(make_inputs(spark, payroll=payroll, prices=prices), PARAMS)
    assert rows(questions.purchasing_power(mart, ("Bread",))) == [
        (2006, 100.0, "Bread", 6.0, 17.0)]


def test_missing_item_in_first_year(spark):
    payroll = [(100.0, 2006, "A", 1, 1), (110.0, 2007, "A", 1, 1)]
    prices = [(6.0, date(2006, 6, 1), 1, "R1"), (7.0, date(2007, 6, 1), 1, "R1"),
              (3.0, date(2007, 6, 1), 2, "R1")]
    mart = marts.mart_from_inputs(make_inputs(spark, payroll=payroll, prices=prices), PARAMS)
    got = rows(questions.purchasing_power(mart, ("Milk",)))
    assert got == [(2007, 110.0, "Milk", 3.0, 37.0)]


def test_no_shared_years_gives_empty_results_with_schemas(spark):
    payroll = [(100.0, 2001, "A", 1, 1)]
    prices = [(6.0, date(2006, 6, 1), 1, "R1")]
    mart = marts.mart_from_inputs(make_inputs(spark, payroll=payroll, prices=prices), PARAMS)
    assert mart.count() == 0
    assert questions.wage_growth(mart).columns == [
        "industry", "year", "avg_wage", "prev_year", "prev_avg_wage", "growth_pct"]
    assert questions.wage_price_gap(mart).count() == 0
    assert rows(questions.boundary_years(mart)) == [(None, None)]


def test_items_compare_exactly(spark):
    cats = [(1, "Mléko", 1.0, "l"), (2, "mleko", 1.0, "l")]
    prices = [(1.0, date(2006, 6, 1), 1, "R1"), (2.0, date(2006, 6, 1), 2, "R1")]
    inputs = make_inputs(spark, prices=prices, categories=cats)
    got = rows(marts.annual_prices(inputs.food_prices, inputs.price_categories))
    assert [r[1] for r in got] == ["Mléko", "mleko"]


def test_overwrite_replaces_and_append_doubles(spark, workdir):
    mart = marts.mart_from_inputs(make_inputs(spark), PARAMS)
    path = f"{workdir}/mart"
    marts.store_mart(spark, mart, path)
    assert marts.store_mart(spark, mart, path).count() == 16
    storage.append_rows(mart, path, schemas.MART)
    stored = storage.read_back(spark, path, schemas.MART)
    assert stored.count() == 32
    assert rows(questions.wage_growth(stored)) == rows(questions.wage_growth(mart))


def _latest_by_brute_force(data):
    """Per id, the rows with the greatest reported_at, by plain Python."""
    best = {}
    for r in data:
        i, t = r[0], r[2]
        if i not in best or (t is not None and (best[i][2] is None or t > best[i][2])):
            best[i] = r
    return sorted(best.values(), key=lambda r: (r[0] is not None, r[0] or 0))


def test_latest_revision_matches_brute_force(spark):
    from datetime import datetime

    from panelspark.operators import quality

    t1, t2, t3 = datetime(2010, 1, 1), datetime(2011, 1, 1), datetime(2012, 5, 1)
    data = ([(1, 5.0, t1), (1, 6.0, t2), (1, 6.0, t2), (2, None, t1), (3, 7.0, t3),
             (3, 7.0, t3), (3, 1.0, t1), (None, 9.0, t2), (4, 2.0, None), (4, 3.0, t1)]
            # One id whose copies are a large share of all rows.
            + [(5, 8.0, t3)] * 300 + [(5, 7.5, t2)] * 100)
    df = spark.createDataFrame(data, "id bigint, value double, reported_at timestamp_ntz")
    expected = _latest_by_brute_force(data)
    for frame in (df, df.repartition(7), df.coalesce(1)):
        got = sorted((tuple(r) for r in quality.latest_revision(frame).collect()),
                     key=lambda r: (r[0] is not None, r[0] or 0))
        assert got == expected


def _rint1(x):
    return None if x is None else round(x * 10) / 10 + 0.0


def test_real_wage_index_matches_brute_force(spark):
    from panel_fixture import INDUSTRIES, PAYROLL, PRICES

    # A made-up industry without a base-year wage and a food whose base-year price is zero.
    industries = INDUSTRIES + [("C", "Fishing")]
    payroll = PAYROLL + [(5000.0, 2007, "C", 1, 1), (5500.0, 2008, "C", 1, 1)]
    cats = CATEGORIES + [(4, "Salt", 1.0, "kg")]
    prices = PRICES + [(0.0, date(2006, 6, 1), 4, "R1"), (5.0, date(2007, 6, 1), 4, "R1")]
    inputs = make_inputs(spark, payroll=payroll, prices=prices, categories=cats,
                         industries=industries)
    mart = marts.mart_from_inputs(inputs, PARAMS)
    got = rows(questions.real_wage_index(mart))

    m = mart.collect()
    base = min(r.wage_year for r in m)
    price = {(r.item, r.price_year): r.avg_price for r in m}
    base_price = {i: p for (i, y), p in price.items() if y == base and p}
    level = {}
    for year in {y for _, y in price}:
        rel = [p / base_price[i] * 100 for (i, y), p in price.items()
               if y == year and i in base_price and p is not None]
        if rel:
            level[year] = sum(rel) / len(rel)
    wages = {}
    for r in {(r.industry, r.wage_year, r.avg_wage) for r in m}:
        wages.setdefault((r[0], r[1]), []).append(r[2])
    wage = {k: sum(v) / len(v) for k, v in wages.items()}
    expected = []
    for (ind, year), w in wage.items():
        bw = wage.get((ind, base))
        wi = w / bw * 100 if bw else None
        pi = level.get(year)
        real = wi / pi * 100 if wi is not None and pi else None
        expected.append((ind, year, w, _rint1(wi), _rint1(pi), _rint1(real)))
    assert got == rows(spark.createDataFrame(
        expected, "industry string, year int, avg_wage double, wage_index double, "
                  "price_index double, real_wage_index double"))
    assert any(r[0] == "Fishing" and r[3] is None for r in got)
    assert "Salt" in {r.item for r in m}


def test_exact_means_keep_every_decimal_and_skip_nan(spark):
    """Hand-worked: four prices average 1.0065; NaN is no number and is left out."""
    df = spark.createDataFrame([(v,) for v in (1.004, 1.004, 1.004, 1.014, float("nan"))],
                               "v DOUBLE").repartition(3)
    assert df.agg(exact_mean("v", 2)).first()[0] == 1.01
    small = spark.createDataFrame([(0.004,), (0.004,)], "v DOUBLE")
    assert small.agg(exact_sum("v").cast("double")).first()[0] == 0.008


def test_macro_table_holds_the_readings_of_one_continent(spark):
    """Hand-worked: a repeated country counts once, a country without continent not at all."""
    countries = spark.createDataFrame(
        [("A", "Europe"), ("A", "Europe"), ("B", "Asia"), ("C", None)],
        "country STRING, continent STRING")
    economies = spark.createDataFrame(
        [(c, 2000, 1.0, 2.0, None, None) for c in "ABCD"],
        "country STRING, year INT, population DOUBLE, gdp DOUBLE, gini DOUBLE, taxes DOUBLE")
    got = marts.macro_indicators(economies, countries).collect()
    assert [tuple(r) for r in got] == [("A", 2000, 1.0, 2.0, None, None)]


def test_means_never_leave_out_large_values(spark):
    """Values up to 15 digits count exactly; larger ones raise an error, as does a stream."""
    def mean(values):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return df.agg(exact_mean("v", 2)).first()[0]

    assert mean([999_999_999_999_999.0, 1.0, float("nan"), float("inf"), None]) == 5e14
    with pytest.raises(Exception, match="Too large for an exact mean"):
        mean([1e15, 1.0])
