"""Where food prices moved: lasting level shifts and the sharpest weekly jumps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import percent_change, round_half_even
from panelspark.operators.segments import level_segments
from panelspark.plans import marts
from panelspark.plans.trends import mean_price
from panelspark.sources.tables import PanelInputs

#: Squared change of the logarithm that a further level must explain.
SHIFT_PENALTY = 0.02
LARGEST_JUMPS = 10


def price_level_shifts(food_prices: DataFrame, price_categories: DataFrame,
                       penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Stretches of months on one price level per food, and the step from one to the next.

    Each food's monthly mean prices are cut where that explains more than ``penalty``, on
    a logarithmic scale, so that a rise of a tenth weighs the same for dear and cheap
    foods. Months without prices are passed over. One task holds one food's months.
    """
    usable = food_prices.filter(F.col("region_code").isNotNull() & F.col("date_from").isNotNull()
                                & (F.col("value") > 0) & (F.col("value") < float("inf")))
    month = F.to_date(F.trunc("date_from", "month")).alias("month")
    months = mean_price(usable, "category_code", month).filter("price > 0")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        logs = np.log(series["price"].to_numpy())
        starts = level_segments(logs, penalty)
        ends = [*starts[1:], len(logs)]
        dates = series["month"].to_list()
        level = [float(np.exp(logs[a:b].mean())) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "category_code": series["category_code"].iloc[0],
            "first_month": [dates[a] for a in starts], "last_month": [dates[b - 1] for b in ends],
            "months": [b - a for a, b in zip(starts, ends)], "level": level})

    segments = months.groupBy("category_code").applyInPandas(
        cut, "category_code int, first_month date, last_month date, months long, level double")
    before = F.lag("level").over(Window.partitionBy("category_code").orderBy("first_month"))
    shifts = segments.withColumn("change_pct", percent_change(F.col("level"), before))
    return marts.label_categories(shifts, price_categories).select(
        "category_code", "item", "first_month", "last_month", "months", "level", "change_pct")


def largest_price_jumps(food_prices: DataFrame, price_categories: DataFrame,
                        k: int = LARGEST_JUMPS) -> DataFrame:
    """The ``k`` sharpest rises of each food from one priced week to the next, ties included.

    Spark drops all but each task's own first ranks before it gathers a food's rises.
    """
    weeks = mean_price(food_prices.filter("region_code IS NOT NULL AND date_from IS NOT NULL"),
                       "category_code", "region_code", F.col("date_from").alias("week_start"))
    history = Window.partitionBy("category_code", "region_code").orderBy("week_start")
    prev_week, prev_price = (F.lag(c).over(history) for c in ("week_start", "price"))
    changes = weeks.withColumns({"prev_week": prev_week, "prev_price": prev_price}).withColumn(
        "rise_pct", round_half_even(percent_change(F.col("price"), F.col("prev_price")), 6))
    rank = F.rank().over(Window.partitionBy("category_code").orderBy(F.desc("rise_pct")))
    top = changes.filter("rise_pct > 0 AND prev_price > 0").withColumn("rank", rank).filter(
        F.col("rank") <= k)
    return marts.label_categories(top, price_categories).select(
        "category_code", "item", "rank", "region_code", "week_start", "prev_week", "prev_price",
        "price", "rise_pct")


def price_level_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return price_level_shifts(i.food_prices, i.price_categories)


def largest_price_jumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = PanelInputs.load(spark, data_dir)
    return largest_price_jumps(i.food_prices, i.price_categories)
