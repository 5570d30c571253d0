"""Trends behind the annual tables: food inflation, seasons, regional purchasing
power and the sources of wage growth.

Each job reduces the report tables to exact sums per code and period in one pass;
the windows that follow run over cells of the calendar, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import (
    exact_sum,
    mean_from_sums,
    number_count,
    percent_change,
    round_half_even,
    safe_ratio,
)
from panelspark.plans import marts, prices, wages
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources.tables import PanelInputs, table_path


def mean_price(rows: DataFrame, *keys) -> DataFrame:
    """Exact, unrounded mean ``price`` per ``keys``; groups without numbers drop out."""
    per = rows.groupBy(*keys).agg(exact_sum("value").alias("total"),
                                  number_count("value").alias("n")).filter("n > 0")
    return per.withColumn("price", F.col("total").cast("double") / F.col("n")).drop("total", "n")


def monthly_food_inflation(food_prices: DataFrame, price_categories: DataFrame) -> DataFrame:
    """A chained monthly price index that compares each food and region with itself.

    Only cells (category, region) priced both in a month and in the latest earlier
    month with prices count; their price ratios are averaged geometrically.
    """
    cell = ["category_code", "region_code"]
    known = price_categories.select(F.col("code").alias("category_code"))
    usable = food_prices.filter(F.col("region_code").isNotNull() & F.col("date_from").isNotNull()
                                & (F.col("value") > 0) & (F.col("value") < float("inf")))
    month = (F.year("date_from") * 12 + F.month("date_from") - 1).alias("m")
    cells = mean_price(usable, month, *cell).filter("price > 0").join(
        known, "category_code", "left_semi")
    history = Window.partitionBy(*cell).orderBy("m")
    steps = cells.select("m", F.lag("m").over(history).alias("before"),
                         F.log(F.col("price") / F.lag("price").over(history)).alias("change"))
    steps = steps.groupBy("m", "before").agg(F.count("*").alias("cells"), F.sum("change").alias("change"))

    calendar = Window.orderBy("m")
    earlier = calendar.rangeBetween(Window.unboundedPreceding, -1)
    matched = F.col("before") == F.col("previous")
    months = steps.withColumn("previous", F.max("m").over(earlier)).groupBy("m").agg(
        F.coalesce(F.sum(F.when(matched, F.col("cells"))), F.lit(0)).alias("matched_cells"),
        F.sum(F.when(matched, F.col("change"))).alias("change"))
    link = F.col("change") / F.col("matched_cells")
    months = months.withColumn("link", F.when(F.col("matched_cells") > 0, link))
    months = months.withColumn("index", 100 * F.exp(F.sum(F.coalesce("link", F.lit(0.0))).over(
        calendar.rangeBetween(Window.unboundedPreceding, 0))))
    year_before = F.max("index").over(calendar.rangeBetween(-12, -12))
    return months.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"),
                    F.lit(1)).alias("month"),
        "matched_cells", round_half_even(F.col("index"), 2).alias("index"),
        round_half_even((F.exp("link") - 1) * 100, 2).alias("monthly_pct"),
        round_half_even(percent_change(F.col("index"), year_before), 2).alias("yearly_pct"))


def seasonal_food_prices(food_prices: DataFrame, price_categories: DataFrame) -> DataFrame:
    """How far each calendar month lies above or below a food's price of the whole year.

    Only years with a price in all twelve months count, so that no season is
    over-represented in the yearly price.
    """
    monthly = mean_price(marts.regional_price_rows(food_prices), "category_code",
                         F.year("date_from").alias("year"), F.month("date_from").alias("month"))
    years = monthly.groupBy("category_code", "year").agg(
        F.sort_array(F.collect_list(F.struct("month", "price"))).alias("months"))
    total = F.aggregate("months", F.lit(0.0), lambda s, m: s + m["price"])
    full = years.withColumn("year_price", total / 12).filter(
        (F.size("months") == 12) & (F.col("year_price") > 0))
    each = full.select("category_code", "year_price", F.inline("months"))
    season = each.groupBy("category_code", "month").agg(
        F.count("*").alias("years"),
        round_half_even(F.avg(F.col("price") / F.col("year_price") - 1) * 100, 1)
        .alias("seasonal_pct"))
    return marts.label_categories(season, price_categories).select(
        "category_code", "item", "month", "years", "seasonal_pct")


def regional_purchasing_power(regional_payroll: DataFrame, inputs: PanelInputs,
                              params: PanelParams = DEFAULT) -> DataFrame:
    """Packs of every food that a region's mean wage buys at the region's own prices."""
    pay = marts.wage_rows(regional_payroll, inputs.payroll_value_types,
                          inputs.payroll_calculations, params.value_type, params.calculation)
    pay = pay.groupBy("region_code", F.col("payroll_year").alias("year")).agg(
        exact_sum("value").alias("total"), number_count("value").alias("n")).select(
        "region_code", "year", mean_from_sums("total", "n", 0).alias("avg_wage"))
    regions = inputs.price_regions.select(F.col("code").alias("region_code"),
                                          F.col("name").alias("region"))
    food = prices.regional_annual_prices(inputs.food_prices, inputs.price_categories)
    return pay.join(regions, "region_code").join(food, ["region_code", "year"]).select(
        "region_code", "region", "year", "item", "avg_wage", "avg_price",
        round_half_even(safe_ratio(F.col("avg_wage"), F.col("avg_price")), 0)
        .alias("units_per_wage"))


def wage_growth_decomposition(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                              calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Yearly change of the employee-weighted mean wage: pay rises and moves between industries.

    Compares the industries present both in a year and in the latest earlier year
    with figures. Averages of the two years weight both effects, so they add up.
    """
    sums = wages.labelled_sums(payroll, industries, value_types, calculations)
    basis = F.col("calculation") == params.calculation
    pairs = wages.side_by_side(sums, (F.col("value_type") == params.value_type) & basis,
                               (F.col("value_type") == params.headcount_type) & basis)
    pairs = pairs.select("industry_code", "year", mean_from_sums("total_a", "n_a", 0).alias("w"),
                         mean_from_sums("total_b", "n_b", 3).alias("h")).filter(
        "w IS NOT NULL AND h > 0")
    history = Window.partitionBy("industry_code").orderBy("year")
    earlier = Window.orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    both = pairs.select("year", "w", "h", F.max("year").over(earlier).alias("prev_year"),
                        *(F.lag(c).over(history).alias(f"prev_{c}") for c in "wh"),
                        F.lag("year").over(history).alias("seen")).filter("seen = prev_year")

    def weighted(value: str, heads: str):
        return F.sum(F.expr(f"({value}) * {heads}")) / F.sum(heads)

    figures = {
        "mean_wage": weighted("w", "h"),
        "prev_mean_wage": weighted("prev_w", "prev_h"),
        "pay_effect": (weighted("w - prev_w", "h") + weighted("w - prev_w", "prev_h")) / 2,
        "shift_effect": (weighted("w + prev_w", "h") - weighted("w + prev_w", "prev_h")) / 2,
    }
    return both.groupBy("year", "prev_year").agg(
        F.count("*").alias("industries"),
        *(round_half_even(figure, 2).alias(name) for name, figure in figures.items()))


def monthly_food_inflation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return monthly_food_inflation(i.food_prices, i.price_categories)


def seasonal_food_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return seasonal_food_prices(i.food_prices, i.price_categories)


def regional_purchasing_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    regional = spark.read.schema(schemas.REGIONAL_PAYROLL).parquet(
        table_path(data_dir, "regional_payroll"))
    return regional_purchasing_power(regional, PanelInputs.load(spark, data_dir))


def wage_growth_decomposition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return wage_growth_decomposition(i.payroll, i.industry_branches, i.payroll_value_types,
                                     i.payroll_calculations)
