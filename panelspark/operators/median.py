"""Exact medians per group that never gather a group's values in one place.

Spark's exact ``median`` keeps, per group, a map of every distinct value and
merges it in one task, so a group holding a large share of the rows (with many
distinct values) must fit in one reducer's memory. This operator finds the
same median in two distributed passes over the rows:

1. Every value is mapped to an order-preserving bucket (a fine logarithmic
   grid: 4096 buckets per doubling, so one bucket spans about 0.017 % of its
   values). Rows are counted per (group, bucket) with map-side combining; a
   running count over each group's buckets then locates the one or two
   buckets holding the middle ranks. A group has at most a few thousand
   buckets per doubling of its value range, whatever its row count.
2. Only the distinct values in those middle buckets are kept (a join with
   at most two rows per group) and ranked by a running count that starts at
   the number of rows below the bucket.

Both passes read one aggregate of rows per (group, bucket, value), combined
map-side, so even a single value repeated in a third of all rows is shuffled
as one row per map task.

The result equals Spark's ``median``: the middle value, or for an even count
``0.5 * lower + 0.5 * upper`` of the two middle values. Nulls are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the absolute value.
BUCKETS_PER_DOUBLING = 4096
# Offsets that keep negative buckets below zero's bucket and positive ones above it.
_SIDE = 1 << 30
_EDGE = 1 << 40


def value_bucket(value: Column) -> Column:
    """Order-preserving bucket of a double: a < b implies bucket(a) <= bucket(b).

    ``log2`` is monotonic, so flooring ``log2(|v|) * 4096`` never reverses an
    order. Zero, infinities and NaN (largest in Spark's ordering) get buckets
    of their own at the matching ends.
    """
    grid = F.floor(F.log2(F.abs(value)) * F.lit(float(BUCKETS_PER_DOUBLING)))
    return (F.when(F.isnan(value), F.lit(_EDGE))
            .when(value == F.lit(float("inf")), F.lit(_EDGE - 1))
            .when(value == F.lit(float("-inf")), F.lit(-_EDGE))
            .when(value > 0, grid + F.lit(_SIDE))
            .when(value < 0, -grid - F.lit(_SIDE))
            .otherwise(F.lit(0))).cast("long")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 count: str | None = None) -> DataFrame:
    """One row per group of ``keys`` with a non-null ``value``: keys and the exact median.

    With ``count``, the group's number of non-null values is returned in a
    column of that name, before the median.
    """
    keys = list(keys)
    rows = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v"),
        value_bucket(F.col(value).cast("double")).alias("_b"))

    # Rows per distinct value, combined map-side: copies of a value, however
    # many, leave each map task as one row. Both passes read this aggregate.
    values = rows.groupBy(*keys, "_b", "_v").agg(F.count("*").alias("_c"))

    # Pass 1: rows per bucket, then the buckets holding the two middle ranks.
    per_bucket = values.groupBy(*keys, "_b").agg(F.sum("_c").alias("_c"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    located = per_bucket.select(
        *keys, "_b", "_c",
        F.sum("_c").over(running).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    below = F.col("_upto") - F.col("_c")

    def holds(rank: Column) -> Column:
        return (below < rank) & (rank <= F.col("_upto"))

    middle = located.filter(holds(lo_rank) | holds(hi_rank)).select(
        *keys, "_b", "_n", below.alias("_below"), lo_rank.alias("_lo"),
        hi_rank.alias("_hi"))

    # Pass 2: exact ranks of the distinct values inside the middle buckets.
    # Null-safe equality keeps groups whose key is null, and adds no filter
    # to the value counts, so Spark computes them once for both passes.
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*keys, "_b"]]
    band = values.alias("v").join(middle.alias("m"), same, "inner").select(
        *[F.col(f"v.{c}").alias(c) for c in [*keys, "_b", "_v", "_c"]],
        "m._n", "m._below", "m._lo", "m._hi")
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = band.select(*keys, "_n", "_v", "_lo", "_hi", "_c",
                         (F.col("_below") + F.sum("_c").over(in_bucket)).alias("_upto"))
    first = F.col("_upto") - F.col("_c")
    picked = ranked.groupBy(*keys, "_n").agg(
        F.min(F.when((first < F.col("_lo")) & (F.col("_lo") <= F.col("_upto")), F.col("_v")))
        .alias("_low"),
        F.min(F.when((first < F.col("_hi")) & (F.col("_hi") <= F.col("_upto")), F.col("_v")))
        .alias("_high"))
    median = (F.when(F.col("_low") == F.col("_high"), F.col("_low"))
              .otherwise(F.lit(0.5) * F.col("_low") + F.lit(0.5) * F.col("_high")))
    counted = [F.col("_n").alias(count)] if count else []
    return picked.select(*keys, *counted, median.alias(name))


def value_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    fractions: Sequence[float]) -> DataFrame:
    """Keys, ``fraction``, ``n`` and ``quantile``: the value at rank fraction * n, rounded up.

    Rows are counted per distinct value first, combined map-side, so what is sorted
    grows with the distinct values of a group (such as prices in whole cents), not with
    its rows. Nulls are ignored.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("quantile")).agg(
        F.count("*").alias("_c"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_c").over(group.orderBy("quantile").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("*", F.sum("_c").over(group).alias("n"), upto.alias("_upto"))
    wanted = ranked.withColumn("fraction", F.explode(F.array(*map(F.lit, fractions))))
    rank = F.greatest(F.ceil(F.round(F.col("fraction") * F.col("n"), 6)), F.lit(1))
    return wanted.filter((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank)).select(
        *keys, "fraction", "n", "quantile")
