"""Finer readings of the payroll reports: quarters, bases, headcounts, medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import exact_mean, exact_sum, mean_from_sums, number_count
from panelspark.functions import round_half_even, safe_ratio
from panelspark.operators import panel
from panelspark.operators.median import exact_median, value_quantiles
from panelspark.plans import marts
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources.tables import PanelInputs


def payroll_labelled(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                     calculations: DataFrame) -> DataFrame:
    """Reports whose three codes all resolve, with the names attached."""
    ind = industries.select(F.col("code").alias("industry_branch_code"),
                            F.col("name").alias("industry"))
    vt = value_types.select(F.col("code").alias("value_type_code"),
                            F.col("name").alias("value_type"))
    calc = calculations.select(F.col("code").alias("calculation_code"),
                               F.col("name").alias("calculation"))
    rows = (payroll.join(ind, "industry_branch_code", "inner")
            .join(vt, "value_type_code", "inner").join(calc, "calculation_code", "inner"))
    return rows.select("id", "value", "payroll_year", "payroll_quarter",
                       F.col("industry_branch_code").alias("industry_code"), "industry",
                       "value_type", "calculation", "reported_at")


def quarterly_wages(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                    calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Exact mean wage per industry code, year and quarter (0 decimals)."""
    partials = marts.wage_partials(payroll, value_types, calculations, params.value_type,
                                   params.calculation,
                                   F.col("payroll_quarter").alias("quarter"))
    out = marts.label_industries(partials, industries)
    return out.select("industry_code", "industry", F.col("year").cast("int").alias("year"),
                      F.col("quarter").cast("int").alias("quarter"),
                      mean_from_sums("units", "n", 0)
                      .alias("avg_wage"))


def quarterly_wage_growth(quarterly: DataFrame) -> DataFrame:
    """Each industry code's quarterly wage against its previous available quarter.

    Quarters are ordered on one running index (year * 4 + quarter), so a
    missing quarter is skipped, not filled; growth has 1 decimal.
    """
    series = quarterly.select("industry_code", "year", "quarter", "avg_wage",
                              (F.col("year") * 4 + F.col("quarter") - 1).alias("_period"))
    changes = panel.period_change(series, ["industry_code"], "_period", "avg_wage",
                                  "_prev_period", "prev_avg_wage")
    prev = F.col("_prev_period")
    return changes.select(
        "industry_code", "year", "quarter", "avg_wage",
        F.floor(prev / 4).cast("int").alias("prev_year"),
        (F.pmod(prev, F.lit(4)) + 1).cast("int").alias("prev_quarter"),
        "prev_avg_wage", round_half_even(F.col("change"), 1).alias("growth_pct"))


def labelled_sums(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                  calculations: DataFrame) -> DataFrame:
    """Exact sums per industry code, year, measure and basis, from one read of the reports."""
    sums = payroll.filter(F.col("industry_branch_code").isNotNull()).groupBy(
        F.col("industry_branch_code").alias("industry_code"), F.col("payroll_year").alias("year"),
        "value_type_code", "calculation_code").agg(
        exact_sum("value").alias("total"), number_count("value").alias("n"))
    types = value_types.select(F.col("code").alias("value_type_code"),
                               F.col("name").alias("value_type"))
    bases = calculations.select(F.col("code").alias("calculation_code"),
                                F.col("name").alias("calculation"))
    return marts.label_industries(sums, industries).join(types, "value_type_code").join(
        bases, "calculation_code")


def side_by_side(sums: DataFrame, a: Column, b: Column) -> DataFrame:
    """Sums of two selections of ``labelled_sums`` per industry code and year that has both."""
    sides = {"a": a, "b": b}
    per = sums.groupBy("industry_code", "year").agg(
        *(F.count_if(rows).alias(f"rows_{s}") for s, rows in sides.items()),
        *(F.sum(F.when(rows, F.col(c))).alias(f"{c}_{s}")
          for s, rows in sides.items() for c in ("total", "n")))
    return per.filter("rows_a > 0 AND rows_b > 0")


def fte_vs_physical_wages(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                          calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Head-count wage beside full-time-equivalent wage, and their ratio (4 decimals)."""
    sums = labelled_sums(payroll, industries, value_types, calculations).filter(
        F.col("value_type") == params.value_type)
    both = side_by_side(sums, F.col("calculation") == params.calculation,
                        F.col("calculation") == params.fte_calculation).select(
        "industry_code", "year", mean_from_sums("total_a", "n_a", 0).alias("physical_wage"),
        mean_from_sums("total_b", "n_b", 0).alias("fte_wage"))
    return both.withColumn(
        "ratio", round_half_even(safe_ratio(F.col("fte_wage"), F.col("physical_wage")), 4))


def headcount_by_industry(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                          calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Exact mean headcount (thousands, 3 decimals) per industry code and year."""
    return marts.annual_wages(payroll, industries, value_types, calculations,
                              params.headcount_type, params.calculation, digits=3,
                              name="avg_thousands")


def _kept_values(payroll, industries, value_types, calculations, params):
    rows = marts.industry_rows(payroll, industries, value_types, calculations,
                               params.value_type, params.calculation)
    return rows.filter(F.col("value").isNotNull())


def median_wage_exact(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                      calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Exact median reported wage per industry code and year.

    The median is found in two distributed passes (value buckets, then exact
    ranks inside the middle bucket), so an industry-year holding a large share
    of the reports never has its values gathered in one task.
    """
    rows = _kept_values(payroll, industries, value_types, calculations, params).withColumn(
        "year", F.col("payroll_year"))
    return exact_median(rows, ["industry_code", "year"], "value", "median_wage", count="n")


def approx_median_wage(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                       calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """The reported wage in the middle of each industry code and year: one of the values."""
    rows = _kept_values(payroll, industries, value_types, calculations, params)
    middle = value_quantiles(rows.withColumnRenamed("payroll_year", "year"),
                             ["industry_code", "year"], "value", [0.5])
    return middle.select("industry_code", "year", "n", F.col("quantile").alias("approx_median"))


def quarter_completeness(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                         calculations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Distinct quarters and report rows behind each industry-year wage."""
    rows = _kept_values(payroll, industries, value_types, calculations, params)
    return rows.groupBy("industry_code", F.col("payroll_year").alias("year")).agg(
        F.countDistinct("payroll_quarter").cast("int").alias("quarters"),
        F.count("*").alias("rows"))


def national_wage_totals(payroll: DataFrame, value_types: DataFrame, calculations: DataFrame,
                         params: PanelParams = DEFAULT) -> DataFrame:
    """Exact mean of the all-industry wage reports per year, and their number."""
    rows = marts.wage_rows(payroll, value_types, calculations, params.value_type,
                           params.calculation).filter(F.col("industry_branch_code").isNull())
    return rows.groupBy(F.col("payroll_year").alias("year")).agg(
        exact_mean("value", 0).alias("avg_wage"),
        F.count("*").alias("reports"))


def _lookups(spark: SparkSession, data_dir: str):
    i = PanelInputs.load(spark, data_dir)
    return i.payroll, i.industry_branches, i.payroll_value_types, i.payroll_calculations


def payroll_labelled_job(spark, data_dir):
    return payroll_labelled(*_lookups(spark, data_dir))


def quarterly_wages_job(spark, data_dir):
    return quarterly_wages(*_lookups(spark, data_dir))


def fte_vs_physical_wages_job(spark, data_dir):
    return fte_vs_physical_wages(*_lookups(spark, data_dir))


def headcount_by_industry_job(spark, data_dir):
    return headcount_by_industry(*_lookups(spark, data_dir))


def median_wage_exact_job(spark, data_dir):
    return median_wage_exact(*_lookups(spark, data_dir))


def approx_median_wage_job(spark, data_dir):
    return approx_median_wage(*_lookups(spark, data_dir))


def quarter_completeness_job(spark, data_dir):
    return quarter_completeness(*_lookups(spark, data_dir))


def national_wage_totals_job(spark, data_dir):
    payroll, _, value_types, calculations = _lookups(spark, data_dir)
    return national_wage_totals(payroll, value_types, calculations)


def quarterly_wage_growth_job(spark, data_dir):
    return quarterly_wage_growth(quarterly_wages(*_lookups(spark, data_dir)))
