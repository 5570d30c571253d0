"""Operators over long-format panels: one row per entity, period and value.

A series here is a DataFrame with entity key columns, an integer period
(the year) and one measure. Windows are always partitioned by the entity, so
each window task holds one entity's periods, never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import percent_change


def _entity_window(keys: Sequence[str], period: str, value: str):
    # Ordering by the value after the period makes ties between two entries of
    # one period (two codes sharing a name) repeatable under any partitioning.
    return Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first(),
                                              F.col(value).asc_nulls_first())


def distinct_series(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct rows of the given columns, renamed ``{source: target}``.

    Recovers a series from a table that repeats it (such as a fan-out join).
    """
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()]).distinct()


def period_ranks(series: DataFrame, keys: Sequence[str], period: str, value: str,
                 name: str = "rn") -> DataFrame:
    """Number each entity's entries 1, 2, ... by ascending period, then value."""
    return series.withColumn(name, F.row_number().over(_entity_window(keys, period, value)))


def previous_observation(series: DataFrame, keys: Sequence[str], period: str, value: str,
                         prev_period: str, prev_value: str) -> DataFrame:
    """Pair each entry with the entity's entry just before it.

    "Previous" is the previous available entry, not ``period - 1``: gaps are
    neither filled nor annualised. Each entity's first entry has no pair and
    is dropped; a null previous value still gives a row.
    """
    w = _entity_window(keys, period, value)
    paired = series.select(
        "*",
        F.lag(period).over(w).alias(prev_period),
        F.lag(value).over(w).alias(prev_value),
    )
    return paired.filter(F.col(prev_period).isNotNull())


def period_change(series: DataFrame, keys: Sequence[str], period: str, value: str,
                  prev_period: str, prev_value: str, change: str = "change") -> DataFrame:
    """``previous_observation`` plus the unrounded percent change of the value."""
    paired = previous_observation(series, keys, period, value, prev_period, prev_value)
    return paired.withColumn(change, percent_change(F.col(value), F.col(prev_value)))


def cross_sectional_mean(changes: DataFrame, period: str, change: str, name: str,
                         rounding=None) -> DataFrame:
    """Unweighted mean over entities of the non-null changes per period."""
    mean: Column = F.avg(change)
    if rounding is not None:
        mean = rounding(mean)
    return changes.groupBy(period).agg(mean.alias(name))


def change_summary(changes: DataFrame, keys: Sequence[str], change: str) -> DataFrame:
    """Arithmetic mean, maximum and minimum of each entity's changes."""
    return changes.groupBy(*keys).agg(
        F.avg(change).alias("avg_growth_pct"),
        F.max(change).alias("max_growth_pct"),
        F.min(change).alias("min_growth_pct"),
    )


def boundary_periods(df: DataFrame, period: str, first: str = "first_year",
                     last: str = "last_year") -> DataFrame:
    """One row with the smallest and largest period (both null on empty input)."""
    return df.agg(F.min(period).cast("int").alias(first), F.max(period).cast("int").alias(last))


def boundary_period_keys(df: DataFrame, period: str) -> DataFrame:
    """The first and last period as rows of one column, for an equi-join.

    At most two rows, whatever the input size, so joining on it is a
    broadcast of a bounded side.
    """
    bounds = boundary_periods(df, period, "_first", "_last")
    return (bounds.select(F.explode(F.array("_first", "_last")).alias(period))
            .filter(F.col(period).isNotNull()).distinct())


def align_series(frames: Sequence[DataFrame], on: str) -> DataFrame:
    """Inner-join yearly series on their common periods."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, on, "inner")
    return out


def missing_periods(series: DataFrame, keys: Sequence[str], period: str,
                    missing: str = "missing_year") -> DataFrame:
    """Periods strictly between an entity's first and last entry that it lacks.

    Built per entity from the pairs of consecutive distinct periods, so the
    work grows with the number of gaps, not with a calendar cross product.
    """
    periods = series.select(*keys, period).filter(F.col(period).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(period)
    with_next = periods.withColumn("_next", F.lead(period).over(w))
    gaps = with_next.filter(F.col("_next") > F.col(period) + 1)
    return gaps.select(
        *keys,
        F.explode(F.sequence(F.col(period) + 1, F.col("_next") - 1)).alias(missing),
    )
