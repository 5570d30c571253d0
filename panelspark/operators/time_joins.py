"""Joins by time: the latest known row, and overlapping periods.

Neither compares every pair of rows. The as-of join merges both tables in time order
and carries the best row seen so far; the overlap join meets periods in the stretches
of the calendar that they share. Both shuffle on equal keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
               right_time: str, latest: Sequence[str], unit: str = "month") -> DataFrame:
    """Rows of ``left`` with the ``match`` that was known at their time.

    A row of ``right`` is known from its ``right_time`` on to left rows with equal
    ``keys`` (none of them null). The match is the known row with the greatest
    ``latest`` columns, as a struct of them; what else is needed from it stands at
    their end. Left rows without a known row drop out.

    A window task holds the rows of one key and one ``unit`` of time: what was known
    before it comes from a running maximum over units, which are few. So a key that
    holds much of the data is still spread over the calendar.
    """
    found = F.struct(*latest)
    known = right.select(*keys, F.col(right_time).alias("_time"), found.alias("_match"),
                         F.lit(None).cast(left.schema).alias("_left"))
    asking = left.select(*keys, F.col(left_time).alias("_time"),
                         F.lit(None).cast(known.schema["_match"].dataType).alias("_match"),
                         F.struct(*left.columns).alias("_left"))
    events = known.union(asking).withColumn("_unit", F.date_trunc(unit, "_time"))

    units = events.groupBy(*keys, "_unit").agg(F.max("_match").alias("_match"))
    earlier = Window.partitionBy(*keys).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    carried = units.withColumn("_match", F.max("_match").over(earlier)).filter("_match IS NOT NULL")
    events = events.unionByName(carried, allowMissingColumns=True)

    so_far = (Window.partitionBy(*keys, "_unit")
              .orderBy(F.col("_time").asc_nulls_first(), F.col("_left").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("match", F.max("_match").over(so_far))
            .filter("_left IS NOT NULL AND match IS NOT NULL").select("_left.*", "match"))


def overlap_join(left: DataFrame, right: DataFrame, left_days: tuple[str, str],
                 right_days: tuple[str, str], stretch_days: int) -> DataFrame:
    """Pairs of rows whose periods share a day, with the number of shared ``days``.

    Periods are pairs of date columns, both ends included; a period that ends before it
    starts shares nothing. Each row stands in every stretch of ``stretch_days`` days that
    its period touches, and a pair meets in the first stretch that both touch.
    Column names of the two sides must differ.
    """
    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / stretch_days)

    def placed(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
        ordered = df.filter(F.col(first) <= F.col(last)).withColumn(name, stretch(F.col(first)))
        return ordered.withColumn("_stretch", F.explode(
            F.sequence(F.col(name), stretch(F.col(last)))))

    pairs = placed(left, *left_days, "_left").join(placed(right, *right_days, "_right"), "_stretch")
    days = F.datediff(F.least(left_days[1], right_days[1]),
                      F.greatest(left_days[0], right_days[0])) + 1
    return (pairs.filter(F.col("_stretch") == F.greatest("_left", "_right"))
            .withColumn("days", days).filter("days > 0").drop("_stretch", "_left", "_right"))
