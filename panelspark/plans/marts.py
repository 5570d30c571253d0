"""The two stored tables: the wage-by-price mart and the macro table.

Plan shape for the mart, chosen for scale: both fact tables are reduced to
small aggregates *before* they meet. Prices are summed per (year, category
code) with map-side partial aggregation, so a category holding a large share
of the rows costs no more than any other; the category lookup is joined to
that aggregate, and codes sharing a name are merged afterwards. Wages are
summed per (industry code, year). The mart is then the join of two
aggregates on year, bounded by years x industries x items whatever the
input size, and Spark broadcasts the smaller side by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import exact_sum, mean_from_sums, number_count
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs


# ---------------------------------------------------------------------------
# Prices

def regional_price_rows(food_prices: DataFrame) -> DataFrame:
    """Price rows the annual tables may use: regional rows with a valid week date."""
    return food_prices.filter(
        F.col("region_code").isNotNull()
        & F.col("date_from").isNotNull()
        & (F.year("date_from") != 0)
    )


def price_partials(rows: DataFrame, *keys) -> DataFrame:
    """Per (year, category code, keys): exact unit sum, value count and row count."""
    return rows.groupBy(F.year("date_from").alias("year"), "category_code", *keys).agg(
        exact_sum("value").alias("units"),
        number_count("value").alias("n"),
    )


def label_categories(partials: DataFrame, price_categories: DataFrame) -> DataFrame:
    """Attach food name and pack to per-code partials; unknown codes drop out."""
    cats = price_categories.select(
        F.col("code").alias("category_code"),
        F.col("name").alias("item"),
        "price_value",
        "price_unit",
    )
    return partials.join(cats, "category_code", "inner")


def annual_prices_from_partials(labelled: DataFrame) -> DataFrame:
    """Merge codes sharing a name: exact mean over all their rows, smallest pack."""
    merged = labelled.groupBy("year", "item").agg(
        mean_from_sums("sum(units)", "sum(n)", 2).alias("avg_price"),
        F.min(F.struct("price_value", "price_unit")).alias("pack"),
    )
    return merged.select(
        F.col("year").cast("int").alias("year"),
        "item",
        "avg_price",
        F.col("pack.price_value").alias("quantity"),
        F.col("pack.price_unit").alias("unit"),
    )


def annual_prices(food_prices: DataFrame, price_categories: DataFrame) -> DataFrame:
    """Mean price per calendar year and food name, 2 decimals, with its pack size.

    Keeps regional rows with a date and a known category; codes that share a
    name merge into one item whose pack is the smallest (size, unit) pair
    among the codes observed that year.
    """
    partials = price_partials(regional_price_rows(food_prices))
    return annual_prices_from_partials(label_categories(partials, price_categories))


# ---------------------------------------------------------------------------
# Wages

def codes_named(lookup: DataFrame, name: str) -> DataFrame:
    """Codes of a lookup whose name equals ``name`` exactly."""
    return lookup.filter(F.col("name") == F.lit(name)).select("code")


def wage_rows(payroll: DataFrame, value_types: DataFrame, calculations: DataFrame,
              value_type: str, calculation: str) -> DataFrame:
    """Payroll rows of one measure and one counting basis, chosen by label."""
    vt = codes_named(value_types, value_type).withColumnRenamed("code", "value_type_code")
    calc = codes_named(calculations, calculation).withColumnRenamed("code", "calculation_code")
    return (payroll.join(vt, "value_type_code", "left_semi")
            .join(calc, "calculation_code", "left_semi"))


def industry_rows(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                  calculations: DataFrame, value_type: str, calculation: str) -> DataFrame:
    """Kept rows of the annual wage table: known industry, chosen measure and basis."""
    rows = wage_rows(payroll, value_types, calculations, value_type, calculation)
    ind = industries.select(F.col("code").alias("industry_code"), F.col("name").alias("industry"))
    return (rows.filter(F.col("industry_branch_code").isNotNull())
            .withColumnRenamed("industry_branch_code", "industry_code")
            .join(ind, "industry_code", "inner"))


def wage_partials(payroll: DataFrame, value_types: DataFrame, calculations: DataFrame,
                  value_type: str, calculation: str, *keys) -> DataFrame:
    """Per (industry code, year, keys): exact unit sum and value count."""
    rows = wage_rows(payroll, value_types, calculations, value_type, calculation)
    return (rows.filter(F.col("industry_branch_code").isNotNull())
            .groupBy(F.col("industry_branch_code").alias("industry_code"),
                     F.col("payroll_year").alias("year"), *keys)
            .agg(exact_sum("value").alias("units"),
                 number_count("value").alias("n")))


def label_industries(partials: DataFrame, industries: DataFrame) -> DataFrame:
    """Attach the industry name; codes missing from the lookup drop out."""
    ind = industries.select(F.col("code").alias("industry_code"), F.col("name").alias("industry"))
    return partials.join(ind, "industry_code", "inner")


def annual_wages(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                 calculations: DataFrame, value_type: str = DEFAULT.value_type,
                 calculation: str = DEFAULT.calculation, digits: int = 0,
                 name: str = "avg_wage") -> DataFrame:
    """Mean of one payroll measure per industry code and year (all quarters pooled).

    The aggregate runs on codes before the industry names are attached, so
    the shuffle carries only (code, year, sum, count) partials.
    """
    partials = wage_partials(payroll, value_types, calculations, value_type, calculation)
    labelled = label_industries(partials, industries)
    return labelled.select(
        "industry_code",
        "industry",
        F.col("year").cast("int").alias("year"),
        mean_from_sums("units", "n", digits).alias(name),
    )


# ---------------------------------------------------------------------------
# The mart and the macro table

def wage_price_mart(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Every industry paired with every food item in each year both have."""
    joined = wages.join(prices, "year", "inner")
    return joined.select(
        F.col("year").alias("wage_year"),
        "industry",
        "avg_wage",
        F.col("year").alias("price_year"),
        "item",
        "avg_price",
        "quantity",
        "unit",
    )


def mart_from_inputs(inputs: PanelInputs, params: PanelParams = DEFAULT) -> DataFrame:
    """The mart computed from the raw inputs (not stored)."""
    wages = annual_wages(inputs.payroll, inputs.industry_branches, inputs.payroll_value_types,
                         inputs.payroll_calculations, params.value_type, params.calculation)
    prices = annual_prices(inputs.food_prices, inputs.price_categories)
    return wage_price_mart(wages, prices)


def macro_indicators(economies: DataFrame, countries: DataFrame,
                     continent: str = DEFAULT.continent) -> DataFrame:
    """All yearly indicators of the countries listed on one continent.

    A semi-join, so a country listed twice still yields each row once and
    aggregates absent from the country list drop out.
    """
    members = countries.filter(F.col("continent") == F.lit(continent)).select("country")
    return economies.join(members, "country", "left_semi").select(*schemas.MACRO.names)


def macro_from_inputs(inputs: PanelInputs, params: PanelParams = DEFAULT) -> DataFrame:
    return macro_indicators(inputs.economies, inputs.countries, params.continent)


def store_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Write the mart as a typed table, replacing earlier contents; read it back."""
    storage.overwrite_table(storage.conform(mart, schemas.MART), path,
                            order_by=["industry", "wage_year"])
    return storage.read_back(spark, path, schemas.MART)


def store_macro(spark: SparkSession, macro: DataFrame, path: str) -> DataFrame:
    """Write the macro table, replacing earlier contents; read it back."""
    storage.overwrite_table(storage.conform(macro, schemas.MACRO), path,
                            order_by=["country", "year"])
    return storage.read_back(spark, path, schemas.MACRO)


# ---------------------------------------------------------------------------
# Jobs over a data folder

def annual_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = PanelInputs.load(spark, data_dir)
    return annual_prices(inputs.food_prices, inputs.price_categories)


def annual_wages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return annual_wages(i.payroll, i.industry_branches, i.payroll_value_types,
                        i.payroll_calculations)


def build_wage_price_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = mart_from_inputs(PanelInputs.load(spark, data_dir))
    return store_mart(spark, mart, storage.new_run_dir(spark, "mart") + "/mart")


def build_macro_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    macro = macro_from_inputs(PanelInputs.load(spark, data_dir))
    return store_macro(spark, macro, storage.new_run_dir(spark, "macro") + "/macro")
