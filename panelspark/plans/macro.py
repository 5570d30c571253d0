"""Readings of the macro table: GDP per person, GDP growth, inequality, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import round_half_even, safe_ratio
from panelspark.operators import panel
from panelspark.plans import marts
from panelspark.sources.tables import PanelInputs


def gdp_per_capita(macro: DataFrame) -> DataFrame:
    """GDP divided by population for every country year (null on a zero population)."""
    return macro.select("country", "year",
                        safe_ratio(F.col("gdp"), F.col("population")).alias("gdp_per_capita"))


def gdp_growth_all_countries(macro: DataFrame) -> DataFrame:
    """Every country's GDP change against its previous available year, 2 decimals."""
    series = macro.select("country", "year", "gdp")
    changes = panel.period_change(series, ["country"], "year", "gdp", "prev_year", "prev_gdp")
    return changes.select("country", "year", "gdp", "prev_year", "prev_gdp",
                          round_half_even(F.col("change"), 2).alias("gdp_growth_pct"))


def latest_gini(macro: DataFrame) -> DataFrame:
    """Each country's most recent non-null inequality index and its year."""
    known = macro.filter(F.col("gini").isNotNull())
    return known.groupBy("country").agg(
        F.max("year").cast("int").alias("gini_year"),
        F.max_by("gini", "year").alias("gini"))


def macro_coverage(macro: DataFrame) -> DataFrame:
    """First and last year per country, years with GDP and the years lacking it."""
    per = macro.groupBy("country").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count("gdp").alias("gdp_years"))
    span = (F.col("last_year") - F.col("first_year") + 1).cast("long")
    return per.select("country", "first_year", "last_year", "gdp_years",
                      (span - F.col("gdp_years")).alias("missing_gdp_years"))


def _macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.macro_from_inputs(PanelInputs.load(spark, data_dir))


def gdp_per_capita_europe_job(spark, data_dir):
    return gdp_per_capita(_macro(spark, data_dir))


def gdp_growth_all_countries_job(spark, data_dir):
    return gdp_growth_all_countries(_macro(spark, data_dir))


def latest_gini_job(spark, data_dir):
    return latest_gini(_macro(spark, data_dir))


def macro_coverage_job(spark, data_dir):
    return macro_coverage(_macro(spark, data_dir))
