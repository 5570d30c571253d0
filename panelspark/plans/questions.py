"""The five questions asked of the mart, and the series they are built from.

All of them read the mart, never the annual tables directly, so a year
missing from wages or prices is missing from both series. The mart repeats
each wage for every item and each price for every industry; ``distinct``
recovers the series, which also makes every answer immune to the mart
having been appended twice.

Windows are partitioned by industry, item or country, so a window task holds
one entity's years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import round_half_even, safe_ratio
from panelspark.operators import panel
from panelspark import schemas
from panelspark.plans import marts
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs


def _round1(c):
    return round_half_even(c, 1)


# ---------------------------------------------------------------------------
# Series recovered from the mart

def wage_series(mart: DataFrame) -> DataFrame:
    """Distinct (industry, year, avg_wage) rows of the mart."""
    return panel.distinct_series(mart, {"industry": "industry", "wage_year": "year",
                                        "avg_wage": "avg_wage"})


def price_series(mart: DataFrame) -> DataFrame:
    """Distinct (item, year, avg_price) rows of the mart."""
    return panel.distinct_series(mart, {"item": "item", "price_year": "year",
                                        "avg_price": "avg_price"})


def wage_changes(mart: DataFrame) -> DataFrame:
    """Each industry year paired with its previous available year, change unrounded."""
    return panel.period_change(wage_series(mart), ["industry"], "year", "avg_wage",
                               "prev_year", "prev_avg_wage")


def price_changes(mart: DataFrame) -> DataFrame:
    """Each item year paired with its previous available year, change unrounded."""
    return panel.period_change(price_series(mart), ["item"], "year", "avg_price",
                               "prev_year", "prev_avg_price")


def industry_year_ranks(mart: DataFrame) -> DataFrame:
    """Positions 1, 2, ... of each industry's years (ties by wage, nulls first)."""
    return panel.period_ranks(wage_series(mart), ["industry"], "year", "avg_wage").select(
        "industry", "year", "avg_wage", F.col("rn").cast("int").alias("rn"))


def boundary_years(mart: DataFrame) -> DataFrame:
    """First and last wage year of the mart, one row."""
    return panel.boundary_periods(mart, "wage_year")


# ---------------------------------------------------------------------------
# Q1: wages

def wage_growth(mart: DataFrame) -> DataFrame:
    """Wage change against the previous available year, rounded to 1 decimal."""
    return wage_changes(mart).select(
        "industry", "year", "avg_wage", "prev_year", "prev_avg_wage",
        _round1(F.col("change")).alias("growth_pct"))


def wage_declines(mart: DataFrame) -> DataFrame:
    """Industry years whose rounded wage growth is below zero, by year."""
    return wage_growth(mart).filter(F.col("growth_pct") < 0).orderBy("year", "industry")


# ---------------------------------------------------------------------------
# Q2: purchasing power

def _purchasing_power(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy(F.col("wage_year").alias("year"), "item").agg(
        round_half_even(F.avg("avg_wage"), 0).alias("avg_wage"),
        F.min("avg_price").alias("avg_price"),
    )
    return grouped.select(
        "year", "avg_wage", "item", "avg_price",
        round_half_even(safe_ratio(F.col("avg_wage"), F.col("avg_price")), 0)
        .alias("units_per_wage"),
    )


def purchasing_power(mart: DataFrame, items: Sequence[str] = DEFAULT.items) -> DataFrame:
    """Packs of the chosen foods that the mean wage buys in the first and last year.

    The boundary years come from the whole mart, before the item filter.
    """
    bounds = panel.boundary_period_keys(mart, "wage_year")
    rows = mart.join(bounds, "wage_year", "inner").filter(F.col("item").isin(list(items)))
    return _purchasing_power(rows)


def purchasing_power_all_years(mart: DataFrame) -> DataFrame:
    """Packs of every food that the mean wage buys, every year of the mart."""
    return _purchasing_power(mart)


# ---------------------------------------------------------------------------
# Q3: prices

def price_growth(mart: DataFrame) -> DataFrame:
    """Price change per item against its previous available year, 1 decimal."""
    return price_changes(mart).select(
        "item", "year", "avg_price", "prev_year", "prev_avg_price",
        _round1(F.col("change")).alias("growth_pct")).orderBy("item", "year")


def price_growth_summary(mart: DataFrame) -> DataFrame:
    """Mean, largest and smallest unrounded yearly price change per item, slowest first."""
    return (panel.change_summary(price_changes(mart), ["item"], "change")
            .orderBy("avg_growth_pct", "item"))


def slowest_rising_items(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the lowest mean yearly price change (a top-k report)."""
    top = (panel.change_summary(price_changes(mart), ["item"], "change")
           .filter(F.col("avg_growth_pct").isNotNull())
           .orderBy("avg_growth_pct", "item").limit(k))
    # The window runs over at most k rows, the limit's output.
    w = Window.orderBy("avg_growth_pct", "item")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item",
                      "avg_growth_pct")


# ---------------------------------------------------------------------------
# Q4: price growth against wage growth

def mean_price_growth(mart: DataFrame) -> DataFrame:
    """Per year, the mean over items of their unrounded price change, 1 decimal."""
    return panel.cross_sectional_mean(price_changes(mart), "year", "change",
                                      "price_growth_pct", _round1)


def mean_wage_growth(mart: DataFrame) -> DataFrame:
    """Per year, the mean over industries of their unrounded wage change, 1 decimal."""
    return panel.cross_sectional_mean(wage_changes(mart), "year", "change",
                                      "wage_growth_pct", _round1)


def wage_price_gap(mart: DataFrame) -> DataFrame:
    """Mean price growth beside mean wage growth, gap = wage - price in points."""
    aligned = panel.align_series([mean_price_growth(mart), mean_wage_growth(mart)], "year")
    return aligned.select(
        "year", "price_growth_pct", "wage_growth_pct",
        _round1(F.col("wage_growth_pct") - F.col("price_growth_pct")).alias("gap_pp"))


def gap_threshold_years(mart: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Years in which prices outgrew wages by more than ``threshold`` points."""
    return wage_price_gap(mart).filter(F.col("gap_pp") < -F.lit(float(threshold)))


def real_wage_growth(mart: DataFrame) -> DataFrame:
    """Wage growth net of food price growth, from the published rounded rates."""
    gap = wage_price_gap(mart)
    ratio = safe_ratio(F.lit(1.0) + F.col("wage_growth_pct") / 100,
                       F.lit(1.0) + F.col("price_growth_pct") / 100)
    return gap.select("year", _round1((ratio - 1) * 100).alias("real_growth_pct"))



def real_wage_index(mart: DataFrame) -> DataFrame:
    """Each industry's wage deflated by food prices, as an index of the mart's first year.

    ``wage_index`` = wage / base-year wage x 100, where an industry's wage in
    a year is the mean of its distinct mart wages (codes sharing a name pool).
    ``price_index`` is the unweighted mean of item price relatives against the
    base year, over the items priced (non-zero) in that year, so every year is
    measured on the same basket. ``real_wage_index`` = wage_index /
    price_index x 100. All three are rounded to 1 decimal; null where a base
    is missing or zero. The base year is one row, joined by equality.
    """
    base = panel.boundary_periods(mart, "wage_year", "_base", "_last").select("_base")
    prices = price_series(mart)
    base_prices = (prices.join(base, prices["year"] == base["_base"], "inner")
                   .filter(F.col("avg_price").isNotNull() & (F.col("avg_price") != 0))
                   .select("item", F.col("avg_price").alias("_base_price")))
    level = (prices.join(base_prices, "item", "inner")
             .groupBy("year")
             .agg(F.avg(F.col("avg_price") / F.col("_base_price") * 100).alias("_price_index")))
    wages = wage_series(mart).groupBy("industry", "year").agg(
        F.avg("avg_wage").alias("avg_wage"))
    base_wages = wages.join(base, wages["year"] == base["_base"], "inner").select(
        "industry", F.col("avg_wage").alias("_base_wage"))
    out = (wages.join(base_wages, "industry", "left").join(level, "year", "left"))
    wage_index = safe_ratio(F.col("avg_wage"), F.col("_base_wage")) * 100
    real = safe_ratio(wage_index, F.col("_price_index")) * 100
    return out.select("industry", "year", "avg_wage",
                      _round1(wage_index).alias("wage_index"),
                      _round1(F.col("_price_index")).alias("price_index"),
                      _round1(real).alias("real_wage_index"))


def real_wage_ranking(mart: DataFrame) -> DataFrame:
    """Industries ranked by their real wage index in the mart's last year.

    The index is 100 in the first year, so ``real_change_pct`` (index - 100)
    is how far the industry's wage gained (or lost) against food prices over
    the whole period. Industries without an index in the last year are left
    out; equal indexes share a rank. The ranking window runs over one row per
    industry.
    """
    last = panel.boundary_periods(mart, "wage_year", "_first", "_last").select("_last")
    idx = real_wage_index(mart)
    at_last = (idx.join(last, idx["year"] == last["_last"], "inner")
               .filter(F.col("real_wage_index").isNotNull()))
    order = Window.orderBy(F.col("real_wage_index").desc())
    return at_last.select(
        F.rank().over(order).cast("int").alias("rank"), "industry", "year", "real_wage_index",
        _round1(F.col("real_wage_index") - 100).alias("real_change_pct"))

# ---------------------------------------------------------------------------
# Q5: GDP

def gdp_growth(macro: DataFrame, mart: DataFrame, country: str = DEFAULT.country) -> DataFrame:
    """One country's GDP change, limited to the mart's years before pairing."""
    years = mart.select(F.col("wage_year").alias("year")).distinct()
    series = (macro.filter(F.col("country") == F.lit(country))
              .select("country", "year", "gdp").distinct()
              .join(years, "year", "left_semi"))
    changes = panel.period_change(series, ["country"], "year", "gdp", "prev_year", "prev_gdp")
    return changes.select("year", "gdp", "prev_year", "prev_gdp",
                          round_half_even(F.col("change"), 2).alias("gdp_growth_pct"))


def growth_comparison(mart: DataFrame, macro: DataFrame,
                      country: str = DEFAULT.country) -> DataFrame:
    """Mean price, mean wage and GDP growth of the same year side by side."""
    gdp = gdp_growth(macro, mart, country).select("year", "gdp_growth_pct")
    return panel.align_series([mean_price_growth(mart), mean_wage_growth(mart), gdp], "year")


def common_years(mart: DataFrame, macro: DataFrame, country: str = DEFAULT.country) -> DataFrame:
    """Years present in mean price, mean wage and GDP growth alike."""
    return growth_comparison(mart, macro, country).select("year")


def gdp_next_year_response(mart: DataFrame, macro: DataFrame,
                           country: str = DEFAULT.country) -> DataFrame:
    """Pearson correlation of GDP growth in year t with wage or price growth in t + lag.

    Four rows, series in (wage, price) and lag in (0, 1). Null when fewer
    than two years pair up or either side is constant.
    """
    gdp = gdp_growth(macro, mart, country).select(F.col("year").alias("gdp_year"),
                                                  F.col("gdp_growth_pct").alias("x"))
    sides = (
        mean_wage_growth(mart).select("year", F.lit("wage").alias("series"),
                                      F.col("wage_growth_pct").alias("y"))
        .unionByName(mean_price_growth(mart).select("year", F.lit("price").alias("series"),
                                                    F.col("price_growth_pct").alias("y")))
    )
    # Each (series, year) row is offered to the GDP years t = year - lag.
    shifted = sides.select("series", "y", F.explode(F.array(
        F.struct(F.lit(0).alias("lag"), F.col("year").alias("gdp_year")),
        F.struct(F.lit(1).alias("lag"), (F.col("year") - 1).alias("gdp_year")),
    )).alias("p")).select("series", "y", "p.lag", "p.gdp_year")
    pairs = shifted.join(gdp, "gdp_year", "inner").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("series", "lag").agg(
        F.count("*").alias("n_years"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"), F.max("y").alias("y_hi"),
    )
    # Centred sums from the group means, joined back: exact in the usual way
    # and free of the catastrophic cancellation of raw power sums.
    centred = (pairs.join(stats.select("series", "lag", "n_years", "sx", "sy"),
                          ["series", "lag"])
               .withColumn("dx", F.col("x") - F.col("sx") / F.col("n_years"))
               .withColumn("dy", F.col("y") - F.col("sy") / F.col("n_years"))
               .groupBy("series", "lag")
               .agg(F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
                    F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
                    F.sum(F.col("dy") * F.col("dy")).alias("syy")))
    grid = sides.sparkSession.createDataFrame(
        [("wage", 0), ("wage", 1), ("price", 0), ("price", 1)], "series string, lag int")
    out = grid.join(stats, ["series", "lag"], "left").join(centred, ["series", "lag"], "left")
    varying = ((F.col("n_years") >= 2) & (F.col("x_lo") < F.col("x_hi"))
               & (F.col("y_lo") < F.col("y_hi")))
    corr = F.when(varying, safe_ratio(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    return out.select("series", F.col("lag").cast("int").alias("lag"),
                      F.coalesce(F.col("n_years"), F.lit(0)).cast("long").alias("n_years"),
                      corr.alias("correlation"))


# ---------------------------------------------------------------------------
# Further readings of the same series

def industry_never_fell(mart: DataFrame) -> DataFrame:
    """Per industry: pairs, declines (rounded growth below 0) and whether it never fell."""
    counts = wage_growth(mart).groupBy("industry").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("growth_pct") < 0).alias("declines"))
    industries = mart.select("industry").distinct()
    out = industries.join(counts, "industry", "left")
    pairs = F.coalesce(F.col("pairs"), F.lit(0)).cast("long")
    declines = F.coalesce(F.col("declines"), F.lit(0)).cast("long")
    return out.select("industry", pairs.alias("pairs"), declines.alias("declines"),
                      (declines == 0).alias("never_fell"))


def wage_growth_ranking(mart: DataFrame) -> DataFrame:
    """Industries by mean unrounded wage growth; rank 1 is fastest, ties share a rank."""
    means = (wage_changes(mart).groupBy("industry")
             .agg(F.avg("change").alias("avg_growth_pct"))
             .filter(F.col("avg_growth_pct").isNotNull()))
    # One row per industry: the global ranking runs over that bounded set.
    w = Window.orderBy(F.col("avg_growth_pct").desc())
    return means.select("industry", "avg_growth_pct",
                        F.rank().over(w).cast("int").alias("rank"))


def wage_dispersion_by_year(mart: DataFrame) -> DataFrame:
    """Lowest and highest industry wage per year and their ratio (3 decimals)."""
    by_year = (wage_series(mart).filter(F.col("avg_wage").isNotNull())
               .groupBy("year").agg(F.min("avg_wage").alias("min_wage"),
                                    F.max("avg_wage").alias("max_wage")))
    return by_year.select("year", "min_wage", "max_wage",
                          round_half_even(safe_ratio(F.col("max_wage"), F.col("min_wage")), 3)
                          .alias("ratio"))


def price_cagr(mart: DataFrame) -> DataFrame:
    """Compound yearly price growth between each item's first and last priced year."""
    s = price_series(mart)
    priced = F.col("avg_price").isNotNull()
    per_item = s.groupBy("item").agg(
        F.min(F.when(priced, F.col("year"))).alias("first_year"),
        F.max(F.when(priced, F.col("year"))).alias("last_year"),
        F.min_by(F.col("avg_price"), F.when(priced, F.col("year"))).alias("p0"),
        F.max_by(F.col("avg_price"), F.when(priced, F.col("year"))).alias("p1"),
    )
    span = F.col("last_year") - F.col("first_year")
    cagr = F.when((span > 0) & (F.col("p0") > 0),
                  (F.pow(F.col("p1") / F.col("p0"), F.lit(1.0) / span) - 1) * 100)
    return per_item.select("item", F.col("first_year").cast("int").alias("first_year"),
                           F.col("last_year").cast("int").alias("last_year"),
                           cagr.alias("cagr_pct"))


def price_volatility(mart: DataFrame) -> DataFrame:
    """Sample standard deviation of each item's unrounded yearly price changes."""
    return price_changes(mart).groupBy("item").agg(
        F.count("change").alias("n_changes"),
        F.stddev_samp("change").alias("stddev_growth_pct"))


def price_index(mart: DataFrame) -> DataFrame:
    """Each item's price as an index (2 decimals) of its first priced, non-zero year."""
    s = price_series(mart)
    usable = F.col("avg_price").isNotNull() & (F.col("avg_price") != 0)
    base = s.groupBy("item").agg(
        F.min(F.when(usable, F.col("year"))).alias("base_year"),
        F.min_by(F.col("avg_price"), F.when(usable, F.col("year"))).alias("base_price"))
    out = s.join(base, "item", "left")
    index = F.when(F.col("base_year").isNotNull(),
                   round_half_even(F.col("avg_price") / F.col("base_price") * 100, 2))
    return out.select("item", "year", F.col("base_year").cast("int").alias("base_year"),
                      index.alias("index"))


def price_trend_slope(mart: DataFrame) -> DataFrame:
    """Least-squares yearly slope of each item's price, and as % of its mean price."""
    s = price_series(mart).filter(F.col("avg_price").isNotNull())
    per_item = s.groupBy("item").agg(
        F.count("*").alias("n"),
        F.countDistinct("year").alias("years"),
        F.regr_slope(F.col("avg_price"), F.col("year").cast("double")).alias("slope"),
        F.avg("avg_price").alias("mean_price"))
    return per_item.filter(F.col("years") >= 2).select(
        "item", "n", "slope",
        (safe_ratio(F.col("slope"), F.col("mean_price")) * 100).alias("slope_pct"))


def panel_gaps(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Years missing inside each industry code's wage series and each item's price series."""
    ind = panel.missing_periods(wages.select(F.col("industry_code").alias("name"), "year"),
                                ["name"], "year")
    itm = panel.missing_periods(prices.select(F.col("item").alias("name"), "year"),
                                ["name"], "year")
    return (ind.select(F.lit("industry").alias("kind"), "name", "missing_year")
            .unionByName(itm.select(F.lit("item").alias("kind"), "name", "missing_year")))


def basket_cost(mart: DataFrame) -> DataFrame:
    """Cost of one pack of every food priced that year, against the mean wage.

    ``basket_cost`` sums the year's item prices (2 decimals), ``avg_wage`` is
    the mean over the year's industry wages (0 decimals) and ``share_pct`` the
    part of that wage the basket takes (2 decimals). ``items`` says how many
    foods the year's basket holds, since the set can change between years.
    """
    basket = (price_series(mart).groupBy("year")
              .agg(F.count("*").alias("items"), F.sum("avg_price").alias("_cost")))
    wage = wage_series(mart).groupBy("year").agg(F.avg("avg_wage").alias("_wage"))
    out = basket.join(wage, "year", "inner")
    cost = round_half_even(F.col("_cost"), 2)
    wage_r = round_half_even(F.col("_wage"), 0)
    return out.select("year", "items", cost.alias("basket_cost"), wage_r.alias("avg_wage"),
                      round_half_even(safe_ratio(cost, wage_r) * 100, 2).alias("share_pct"))


# ---------------------------------------------------------------------------
# Jobs over a data folder

def stored_mart(spark: SparkSession, inputs: PanelInputs,
                params: PanelParams = DEFAULT) -> DataFrame:
    """The mart computed once, stored in a fresh run folder and read back.

    Questions read the mart several times (series, boundary years, years of
    the GDP filter); reading the small stored table keeps each branch from
    rescanning and re-aggregating the raw reports, and cuts the lineage.
    """
    path = storage.new_run_dir(spark, "question-mart") + "/mart"
    marts.mart_from_inputs(inputs, params).write.parquet(path)
    return storage.read_back(spark, path, schemas.MART)


def _mart(spark: SparkSession, data_dir: str, params: PanelParams = DEFAULT) -> DataFrame:
    return stored_mart(spark, PanelInputs.load(spark, data_dir), params)


def _mart_and_macro(spark: SparkSession, data_dir: str, params: PanelParams = DEFAULT):
    inputs = PanelInputs.load(spark, data_dir)
    return stored_mart(spark, inputs, params), marts.macro_from_inputs(inputs, params)


def distinct_wage_series_job(spark, data_dir):
    return wage_series(_mart(spark, data_dir))


def industry_year_ranks_job(spark, data_dir):
    return industry_year_ranks(_mart(spark, data_dir))


def boundary_years_job(spark, data_dir):
    return boundary_years(_mart(spark, data_dir))


def wage_growth_job(spark, data_dir):
    return wage_growth(_mart(spark, data_dir))


def wage_declines_job(spark, data_dir):
    return wage_declines(_mart(spark, data_dir))


def purchasing_power_job(spark, data_dir):
    return purchasing_power(_mart(spark, data_dir))


def purchasing_power_all_years_job(spark, data_dir):
    return purchasing_power_all_years(_mart(spark, data_dir))


def price_growth_job(spark, data_dir):
    return price_growth(_mart(spark, data_dir))


def price_growth_summary_job(spark, data_dir):
    return price_growth_summary(_mart(spark, data_dir))


def slowest_rising_items_job(spark, data_dir):
    return slowest_rising_items(_mart(spark, data_dir))


def mean_price_growth_job(spark, data_dir):
    return mean_price_growth(_mart(spark, data_dir))


def mean_wage_growth_job(spark, data_dir):
    return mean_wage_growth(_mart(spark, data_dir))


def wage_price_gap_job(spark, data_dir):
    return wage_price_gap(_mart(spark, data_dir))


def gap_threshold_years_job(spark, data_dir):
    return gap_threshold_years(_mart(spark, data_dir))


def real_wage_growth_job(spark, data_dir):
    return real_wage_growth(_mart(spark, data_dir))


def real_wage_index_job(spark, data_dir):
    return real_wage_index(_mart(spark, data_dir))


def real_wage_ranking_job(spark, data_dir):
    return real_wage_ranking(_mart(spark, data_dir))


def gdp_growth_job(spark, data_dir):
    mart, macro = _mart_and_macro(spark, data_dir)
    return gdp_growth(macro, mart)


def growth_comparison_job(spark, data_dir):
    mart, macro = _mart_and_macro(spark, data_dir)
    return growth_comparison(mart, macro)


def common_years_job(spark, data_dir):
    mart, macro = _mart_and_macro(spark, data_dir)
    return common_years(mart, macro)


def gdp_next_year_response_job(spark, data_dir):
    mart, macro = _mart_and_macro(spark, data_dir)
    return gdp_next_year_response(mart, macro)


def industry_never_fell_job(spark, data_dir):
    return industry_never_fell(_mart(spark, data_dir))


def wage_growth_ranking_job(spark, data_dir):
    return wage_growth_ranking(_mart(spark, data_dir))


def wage_dispersion_by_year_job(spark, data_dir):
    return wage_dispersion_by_year(_mart(spark, data_dir))


def price_cagr_job(spark, data_dir):
    return price_cagr(_mart(spark, data_dir))


def price_volatility_job(spark, data_dir):
    return price_volatility(_mart(spark, data_dir))


def price_index_job(spark, data_dir):
    return price_index(_mart(spark, data_dir))


def price_trend_slope_job(spark, data_dir):
    return price_trend_slope(_mart(spark, data_dir))


def panel_gaps_job(spark, data_dir):
    i = PanelInputs.load(spark, data_dir)
    wages = marts.annual_wages(i.payroll, i.industry_branches, i.payroll_value_types,
                               i.payroll_calculations)
    prices = marts.annual_prices(i.food_prices, i.price_categories)
    return panel_gaps(wages, prices)


def basket_cost_job(spark, data_dir):
    return basket_cost(_mart(spark, data_dir))
