"""Wages and prices set beside each other in time.

``regional_wage_at_known_prices`` answers with what was known when a wage was
reported; ``quarterly_food_prices`` splits price weeks over quarters by their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import (
    exact_sum,
    mean_from_sums,
    number_count,
    round_half_even,
    safe_ratio,
)
from panelspark.operators.time_joins import as_of_join, overlap_join
from panelspark.plans import marts
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources.tables import PanelInputs, table_path

#: Days of the longest quarter: no quarter touches more than two such stretches.
QUARTER_DAYS = 92


def regional_wage_at_known_prices(regional_payroll: DataFrame, inputs: PanelInputs,
                                  params: PanelParams = DEFAULT) -> DataFrame:
    """Packs of each food that a reported regional wage buys at the latest price known then.

    Known are prices of the same region that had arrived by the time of the wage report;
    the latest is that of the latest week, in its latest version. Prices that arrive
    later change nothing. Every revision of a wage report is a report of its own.
    """
    pay = marts.wage_rows(regional_payroll, inputs.payroll_value_types,
                          inputs.payroll_calculations, params.value_type, params.calculation)
    pay = pay.filter("value IS NOT NULL AND region_code IS NOT NULL").dropDuplicates(
        ["id", "reported_at"]).select("id", "reported_at", "region_code",
                                      F.col("value").alias("wage"))
    foods = inputs.price_categories.select(F.col("code").alias("category_code"),
                                           F.col("name").alias("item"))
    prices = inputs.food_prices.filter(
        "value IS NOT NULL AND region_code IS NOT NULL AND date_from IS NOT NULL").join(
        foods.select("category_code"), "category_code", "left_semi").select(
        "region_code", "category_code", "reported_at", "date_from",
        F.col("reported_at").alias("arrived"), F.col("id").alias("price_id"), "value")
    # One row per region and food: the wage reports that follow its first price.
    first = prices.groupBy("region_code", "category_code").agg(F.min("arrived").alias("first"))
    asked = pay.join(first, "region_code").filter("reported_at >= first").drop("first")
    known = as_of_join(asked, prices, ["region_code", "category_code"], "reported_at",
                       "reported_at", ["date_from", "arrived", "price_id", "value"])
    return known.join(foods, "category_code").select(
        "id", "reported_at", "region_code", "wage", "category_code", "item",
        F.col("match.date_from").alias("week_start"), F.col("match.value").alias("price"),
        round_half_even(safe_ratio(F.col("wage"), F.col("match.value")), 0)
        .alias("units_per_wage"))


def quarters(first: str, last: str, rows: DataFrame) -> DataFrame:
    """Every quarter from the earliest ``first`` to the latest ``last`` day of ``rows``."""
    bounds = rows.agg(F.min(first).alias("a"), F.max(last).alias("b"))
    starts = bounds.select(F.explode(F.expr(
        "sequence(trunc(a, 'QUARTER'), trunc(b, 'QUARTER'), INTERVAL 3 MONTHS)"))
        .alias("quarter_start"))
    return starts.withColumn("quarter_end", F.date_sub(F.add_months("quarter_start", 3), 1))


def quarterly_food_prices(food_prices: DataFrame, price_categories: DataFrame) -> DataFrame:
    """Exact mean price per food and quarter, each report weighted by its days in the quarter.

    ``days`` counts the covered days of all reports, so the quarters add up to the days
    of the weeks. Reports are summed per food and week before they meet the calendar.
    """
    used = food_prices.filter(
        "value IS NOT NULL AND region_code IS NOT NULL AND date_to >= date_from")
    weeks = used.groupBy("category_code", F.to_date("date_from").alias("first_day"),
                         F.to_date("date_to").alias("last_day")).agg(
        F.count("*").alias("reports"), exact_sum("value").alias("total"),
        number_count("value").alias("n"))
    weeks = marts.label_categories(weeks, price_categories)
    parts = overlap_join(weeks, quarters("first_day", "last_day", weeks),
                         ("first_day", "last_day"), ("quarter_start", "quarter_end"), QUARTER_DAYS)
    return parts.groupBy("item", F.year("quarter_start").alias("year"),
                         F.quarter("quarter_start").alias("quarter")).agg(
        F.sum(F.col("reports") * F.col("days")).alias("days"),
        mean_from_sums("sum(CAST(total AS DECIMAL(27,12)) * days)", "sum(n * days)", 2)
        .alias("avg_price"))


def regional_wage_at_known_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    regional = spark.read.schema(schemas.REGIONAL_PAYROLL).parquet(
        table_path(data_dir, "regional_payroll"))
    return regional_wage_at_known_prices(regional, PanelInputs.load(spark, data_dir))


def quarterly_food_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return quarterly_food_prices(i.food_prices, i.price_categories)
