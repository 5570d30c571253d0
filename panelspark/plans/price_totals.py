"""Reports over all price observations: means with every subtotal, and coverage by span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import exact_sum, mean_from_sums, number_count
from panelspark.operators.spans import period_summaries, span_counts
from panelspark.plans import marts
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs

COVERAGE = {"distinct_reports": "id",
            "distinct_prices": "CASE WHEN value IS NOT NULL AND region_code IS NOT NULL AND"
                               " date_from IS NOT NULL THEN"
                               " xxhash64(category_code, region_code, date_from) END"}


def food_price_totals(food_prices: DataFrame, price_categories: DataFrame) -> DataFrame:
    """Exact mean prices by food, year and region with all subtotals, in one aggregation.

    ``item`` and ``year`` are null in totals over all of them. ``scope`` tells a single
    region, all regions together and the national average rows apart; the last have no
    region and count in no regional total. Means are taken over all rows of a total,
    from exact sums per code, year and region.
    """
    parts = food_prices.filter("value IS NOT NULL AND date_from IS NOT NULL").groupBy(
        "category_code", F.year("date_from").alias("year"), "region_code").agg(
        F.count("*").alias("reports"), exact_sum("value").alias("units"),
        number_count("value").alias("n"))
    parts = marts.label_categories(parts, price_categories).select(
        "item", "year", "region_code", F.col("region_code").isNull().alias("national"),
        "reports", "units", "n")
    item, year, region, national = (F.col(c) for c in ("item", "year", "region_code", "national"))
    sets = [[national, *i, *y, *r] for i in ([item], []) for y in ([year], []) for r in ([region], [])]
    totals = parts.groupingSets(sets, item, year, region, national).agg(
        F.sum("reports").alias("observations"),
        mean_from_sums("sum(units)", "sum(n)", 2).alias("avg_price"),
        F.grouping("region_code").alias("all_regions"))
    scope = (F.when(national, "national").when(F.col("all_regions") == 1, "all regions")
             .otherwise("region"))
    return totals.filter(~national | (F.col("all_regions") == 1)).select(
        "item", "year", scope.alias("scope"), "region_code", "observations", "avg_price")


def price_coverage_by_span(summaries: DataFrame) -> DataFrame:
    """How much arrived from one month to another, for every pair of months.

    ``summaries`` are the stored monthly summaries (``store_coverage``). Distinct counts
    have a standard error of 0.6 %.
    """
    return span_counts(summaries, "month", list(COVERAGE)).withColumnsRenamed(
        {"first": "first_month", "last": "last_month"})


def store_coverage(food_prices: DataFrame, path: str) -> DataFrame:
    """Write one summary per month of arrival to ``path`` and read them back."""
    months = food_prices.withColumn("month", F.to_date(F.trunc("reported_at", "month")))
    summaries = period_summaries(months, "month", COVERAGE)
    summaries.coalesce(1).write.parquet(path)
    return food_prices.sparkSession.read.schema(summaries.schema).parquet(path)


def food_price_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return food_price_totals(i.food_prices, i.price_categories)


def price_coverage_by_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.new_run_dir(spark, "price-coverage")
    return price_coverage_by_span(store_coverage(PanelInputs.load(spark, data_dir).food_prices, path))
