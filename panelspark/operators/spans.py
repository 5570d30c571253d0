"""Distinct counts over any span of periods from one stored summary per period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2**15 registers: a standard error of 0.6 %, at 32 KB for each period and count.
SKETCH_SIZE = 15
#: Sketches are broadcast up to this many bytes, and joined by a shuffle beyond.
MAX_BROADCAST = 256 << 20


def period_summaries(df: DataFrame, period: str, distinct: dict[str, str]) -> DataFrame:
    """Per period: ``arrivals`` (rows) and a sketch for each name of its distinct values.

    ``distinct`` maps a name to an SQL expression; rows where it is null don't count.
    """
    return df.groupBy(period).agg(F.count("*").alias("arrivals"), *(
        F.hll_sketch_agg(F.expr(value), SKETCH_SIZE).alias(name)
        for name, value in distinct.items()))


def span_counts(summaries: DataFrame, period: str, names: Sequence[str]) -> DataFrame:
    """(first, last, arrivals, names): counts for every pair of periods first <= last.

    A value that occurs in several periods counts once. Sketches are merged over 1, 2,
    4, ... consecutive periods, and since a union may overlap, two of those make up any
    span. The windows run over one row per period.
    """
    calendar = Window.orderBy("n")
    level = summaries.select(period, "arrivals", *names,
                             F.row_number().over(Window.orderBy(period)).alias("n"))
    level = level.withColumn("until", F.sum("arrivals").over(calendar))
    periods = level.select("n", period, "until", "arrivals")
    blocks, k, size = level.select("n", F.lit(0).alias("k"), *names), 0, periods.count()
    while 2 << k <= size:
        half = 1 << k
        level = level.select("n", *(F.hll_union(c, F.lead(c, half).over(calendar)).alias(c)
                                    for c in names)).filter(F.col(names[0]).isNotNull())
        k += 1
        blocks = blocks.union(level.select("n", F.lit(k).alias("k"), *names))

    first = periods.select(F.col("n").alias("a"), F.col(period).alias("first"),
                           (F.col("until") - F.col("arrivals")).alias("before"))
    last = periods.select(F.col("n").alias("b"), F.col(period).alias("last"), "until")
    spans = first.withColumn("b", F.explode(F.sequence("a", F.lit(size))))
    spans = spans.join(last, "b").withColumn(
        "k", F.floor(F.log2(F.col("b") - F.col("a") + 1) + 1e-9).cast("int"))
    spans = spans.withColumn("b", F.col("b") - F.pow(F.lit(2), F.col("k")).cast("int") + 1)
    # Merging sketches is much work for few bytes, which the explicit number keeps apart.
    spans = spans.repartition(int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if (k + 1) * size * len(names) << SKETCH_SIZE <= MAX_BROADCAST:
        blocks = F.broadcast(blocks)
    head = blocks.select(F.col("n").alias("a"), "k", *(F.col(c).alias(f"{c}_a") for c in names))
    tail = blocks.select(F.col("n").alias("b"), "k", *(F.col(c).alias(f"{c}_b") for c in names))
    return spans.join(head, ["a", "k"]).join(tail, ["b", "k"]).select(
        "first", "last", (F.col("until") - F.col("before")).alias("arrivals"),
        *(F.hll_sketch_estimate(F.hll_union(f"{c}_a", f"{c}_b")).alias(c) for c in names))
