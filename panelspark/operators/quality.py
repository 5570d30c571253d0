"""Data-quality operators: first-failing-check reasons, latest revisions,
repeat counts, null profiles and codes missing from their lookups.

Each is a single declarative plan. Lookups are joined by equality so Spark
broadcasts them when their measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_known(df: DataFrame, column: str, lookup: DataFrame, code: str = "code",
               flag: str | None = None) -> DataFrame:
    """Add a boolean column: does ``column`` occur in ``lookup.code``?

    A left join against a lookup whose codes are unique (the lookups promise
    it), so the row count never changes and the small side is broadcast.
    """
    flag = flag or f"_{column}_known"
    # Lookup codes are unique, so the left join keeps every row exactly once.
    codes = lookup.select(F.col(code).alias(column), F.lit(True).alias(flag))
    joined = df.join(codes, column, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition holds, else null."""
    reason = None
    for name, failed in checks:
        reason = (F.when(failed, F.lit(name)) if reason is None
                  else reason.when(failed, F.lit(name)))
    return reason


def latest_revision(df: DataFrame, key: str = "id", order: str = "reported_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    A single aggregation by the key keeps the largest (``order``, remaining
    columns) struct of each key. It is combined map-side, so exact repeats and
    older revisions collapse inside each map task before the one shuffle by
    key: even a key whose copies hold a large share of the rows reaches the
    reducer as at most one row per map task. A null ``order`` never beats a
    present one, and the remaining columns break ties (largest wins), so the
    choice never depends on row order or partitioning.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, "_latest.*").select(*df.columns)


def duplicate_counts(df: DataFrame, name: str, key: str = "id") -> DataFrame:
    """Rows, distinct rows, extra copies, distinct keys and keys with several versions.

    Copies are counted by an aggregation over all columns that is combined
    map-side, so a row repeated in a large share of the table leaves each map
    task once; only the distinct rows are then shuffled by the key to count
    each key's versions.
    """
    cols = df.columns
    versions = (df.groupBy(*cols).agg(F.count("*").alias("copies"))
                .groupBy(key).agg(F.count("*").alias("versions"),
                                  F.sum("copies").alias("rows")))
    totals = versions.agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.count("*").alias("distinct_ids"),
        F.count_if(F.col("versions") > 1).alias("revised_ids"))
    return totals.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        (F.coalesce(F.col("row_count"), F.lit(0))
         - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("long").alias("extra_copies"),
        F.col("distinct_ids").cast("long").alias("distinct_ids"),
        F.col("revised_ids").cast("long").alias("revised_ids"))


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Row count and null count of every column, one scan of the table."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return counts.select(F.col("_rows"), F.explode(pairs).alias("p")).select(
        F.lit(name).alias("table_name"), F.col("p.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("row_count"),
        F.col("p.nulls").cast("long").alias("null_count"))


def orphan_codes(df: DataFrame, column: str, lookup: DataFrame, source: str,
                 code: str = "code") -> DataFrame:
    """Non-null values of ``column`` missing from ``lookup.code``, with row counts.

    Counted per value first (map-side combined), then anti-joined, so only
    the distinct values meet the lookup.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count("*").alias("row_count"))
    codes = lookup.select(F.col(code).alias(column))
    missing = counts.join(codes, column, "left_anti")
    return missing.select(F.lit(source).alias("source_column"),
                          F.col(column).cast("string").alias("code"),
                          F.col("row_count").cast("long").alias("row_count"))
