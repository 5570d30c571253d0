"""Explicit schemas of the input tables and of the stored tables.

Reading with a fixed schema keeps every job independent of what a file
footer happens to say and lets Spark prune to the columns a plan uses.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAYROLL = _struct(
    ("id", LongType()),
    ("value", DoubleType()),
    ("value_type_code", IntegerType()),
    ("unit_code", IntegerType()),
    ("calculation_code", IntegerType()),
    ("industry_branch_code", StringType()),
    ("payroll_year", IntegerType()),
    ("payroll_quarter", IntegerType()),
    ("reported_at", TimestampNTZType()),
)

# Wage reports per region, all industries together.
REGIONAL_PAYROLL = _struct(
    ("id", LongType()),
    ("value", DoubleType()),
    ("value_type_code", IntegerType()),
    ("unit_code", IntegerType()),
    ("calculation_code", IntegerType()),
    ("region_code", StringType()),
    ("payroll_year", IntegerType()),
    ("payroll_quarter", IntegerType()),
    ("reported_at", TimestampNTZType()),
)

FOOD_PRICES = _struct(
    ("id", LongType()),
    ("value", DoubleType()),
    ("category_code", IntegerType()),
    ("date_from", TimestampNTZType()),
    ("date_to", TimestampNTZType()),
    ("region_code", StringType()),
    ("reported_at", TimestampNTZType()),
)

INDUSTRY_BRANCHES = _struct(("code", StringType()), ("name", StringType()))
PAYROLL_VALUE_TYPES = _struct(("code", IntegerType()), ("name", StringType()))
PAYROLL_CALCULATIONS = _struct(("code", IntegerType()), ("name", StringType()))
PRICE_REGIONS = _struct(("code", StringType()), ("name", StringType()))

PRICE_CATEGORIES = _struct(
    ("code", IntegerType()),
    ("name", StringType()),
    ("price_value", DoubleType()),
    ("price_unit", StringType()),
)

COUNTRIES = _struct(
    ("country", StringType()),
    ("continent", StringType()),
    ("iso3", StringType()),
    ("capital_city", StringType()),
    ("surface_area", DoubleType()),
)

ECONOMIES = _struct(
    ("country", StringType()),
    ("year", IntegerType()),
    ("population", DoubleType()),
    ("gdp", DoubleType()),
    ("gini", DoubleType()),
    ("taxes", DoubleType()),
)

INPUTS = {
    "payroll": PAYROLL,
    "food_prices": FOOD_PRICES,
    "industry_branches": INDUSTRY_BRANCHES,
    "payroll_value_types": PAYROLL_VALUE_TYPES,
    "payroll_calculations": PAYROLL_CALCULATIONS,
    "price_categories": PRICE_CATEGORIES,
    "price_regions": PRICE_REGIONS,
    "countries": COUNTRIES,
    "economies": ECONOMIES,
}

# The wage-by-price mart: one row per industry, year and food item.
MART = _struct(
    ("wage_year", IntegerType()),
    ("industry", StringType()),
    ("avg_wage", DoubleType()),
    ("price_year", IntegerType()),
    ("item", StringType()),
    ("avg_price", DoubleType()),
    ("quantity", DoubleType()),
    ("unit", StringType()),
)

# Yearly macro indicators of one continent's countries.
MACRO = _struct(
    ("country", StringType()),
    ("year", IntegerType()),
    ("population", DoubleType()),
    ("gdp", DoubleType()),
    ("gini", DoubleType()),
    ("taxes", DoubleType()),
)

REJECTS = _struct(
    ("id", LongType()),
    ("reported_at", TimestampNTZType()),
    ("reason", StringType()),
)
