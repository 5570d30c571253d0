"""How published annual figures change from one yearly release to the next.

A release is made on 30 June and covers the years before it, from the versions
reported by then. Instead of building every release from all reports, each
version of a report adds its value at the first release that knows it and takes
it away at the first one that knows its successor. Running sums over these few
events per figure give every release from one pass over the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import exact_sum, mean_from_sums, percent_change
from panelspark.functions.numeric import number
from panelspark.plans import marts
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources.tables import PanelInputs


def release_year(moment: str) -> Column:
    """Year of the first release at or after a timestamp column."""
    midyear = f"make_timestamp_ntz(year({moment}), 6, 30, 0, 0, 0)"
    return F.expr(f"year({moment}) + IF({moment} <= {midyear}, 0, 1)")


def version_events(reports: DataFrame) -> DataFrame:
    """Each version twice: ``sign`` 1 at its first release, -1 at its successor's."""
    rest = [c for c in reports.columns if c not in ("id", "reported_at")]
    versions = reports.groupBy("id", "reported_at").agg(F.max(F.struct(*rest)).alias("v"))
    successor = F.lead("reported_at").over(Window.partitionBy("id").orderBy("reported_at"))
    known = versions.withColumn("successor", successor).select(
        "v.*", release_year("reported_at").alias("enters"), release_year("successor").alias("leaves"))
    known = known.filter("leaves IS NULL OR leaves > enters")
    events = F.array(F.struct(F.lit(1).alias("sign"), F.col("enters").alias("release_year")),
                     F.struct(F.lit(-1).alias("sign"), F.col("leaves").alias("release_year")))
    return known.select(*rest, F.inline(events)).filter("release_year IS NOT NULL")


def event_sums(events: DataFrame, *keys) -> DataFrame:
    """Change of the exact sum and of the number of values per key and release."""
    counted = F.expr(f"IF({number('value')} IS NULL, 0, sign)")
    return events.groupBy(*keys, "release_year").agg(
        exact_sum("value * sign").alias("total"), F.sum(counted).alias("n"))


def figure_revision_history(inputs: PanelInputs, params: PanelParams = DEFAULT) -> DataFrame:
    """Annual wages and prices that differ from the release a year earlier."""
    pay, food = inputs.payroll, inputs.food_prices
    last = pay.select("reported_at").union(food.select("reported_at")).agg(
        F.max("reported_at").alias("t")).select(release_year("t")).first()[0]

    wage_events = marts.wage_rows(
        version_events(pay.select("id", "reported_at", "value", "value_type_code",
                                  "calculation_code", "industry_branch_code", "payroll_year")),
        inputs.payroll_value_types, inputs.payroll_calculations, params.value_type,
        params.calculation).filter(F.col("industry_branch_code").isNotNull())
    wages = marts.label_industries(
        event_sums(wage_events, F.col("industry_branch_code").alias("industry_code"),
                   F.col("payroll_year").alias("year")), inputs.industry_branches)
    price_events = marts.regional_price_rows(version_events(food.select(
        "id", "reported_at", "value", "category_code", "region_code", "date_from")))
    prices = marts.label_categories(
        event_sums(price_events, "category_code", F.year("date_from").alias("year")),
        inputs.price_categories)

    columns = ["series", "entity", "year", "release_year", "total", "n"]
    changes = wages.withColumns({"series": F.lit("wage"), "entity": F.col("industry_code")}).select(
        *columns).union(prices.withColumns({"series": F.lit("price"), "entity": F.col("item")})
                        .select(*columns))
    # A year is first covered by the release after it, whatever was known before.
    changes = changes.withColumn("release_year", F.greatest("release_year", F.col("year") + 1)).filter(
        F.col("release_year") <= F.lit(last))
    figure = ["series", "entity", "year"]
    changes = changes.groupBy(*figure, "release_year").agg(F.sum("total").alias("total"),
                                                           F.sum("n").alias("n"))
    releases = Window.partitionBy(*figure).orderBy("release_year")
    known = changes.select(*figure, "release_year", F.sum("total").over(releases).alias("total"),
                           F.sum("n").over(releases).alias("n"))
    value = F.when(F.col("series") == "wage", mean_from_sums("total", "n", 0)).otherwise(
        mean_from_sums("total", "n", 2))
    known = known.select(*figure, "release_year", value.alias("new_value"))
    known = known.withColumn("old_value", F.lag("new_value").over(releases))
    return known.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        *figure, "release_year", "old_value", "new_value",
        percent_change(F.col("new_value"), F.col("old_value")).alias("change_pct"))


def figure_revision_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return figure_revision_history(PanelInputs.load(spark, data_dir))
