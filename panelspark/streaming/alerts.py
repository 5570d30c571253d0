"""Alerts about sudden price rises, each given once while reports stream in.

A week of a food and region is judged when no report on time can change it or the four
weeks before it any more. The clock for this is the latest arrival seen, not the latest
week: a single report with a wrong date then closes nothing early.

Between batches only the exact sums of weeks that a later alert can still need are
kept, about seven weeks for each food and region, however long the stream runs. Sums,
clock, alerts and late reports are published under the batch's number and build on the
version before it, so a repeated batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import (
    exact_sum,
    mean_from_sums,
    number_count,
    percent_change,
    safe_ratio,
)
from panelspark.sources import storage
from panelspark.streaming.annual import run_stream, stream_source, table_stream_path
from panelspark.streaming.weekly import MAX_LATENESS_DAYS, classify

BASE_DAYS = 28
MIN_RISE_PCT = 10
CELL = ["category_code", "region_code", "week_start"]
CELLS = ("category_code INT, region_code STRING, week_start TIMESTAMP_NTZ, units DECIMAL(38,12),"
         " n BIGINT, bound TIMESTAMP_NTZ, judged BOOLEAN")
CLOCK = "clock TIMESTAMP_NTZ"
ALERTS = ("category_code INT, region_code STRING, week_start TIMESTAMP_NTZ, price DOUBLE,"
          " base_price DOUBLE, rise_pct DOUBLE")


def week_sums(rows: DataFrame) -> DataFrame:
    """``CELLS`` of classified reports: one row per food, region and week."""
    return rows.groupBy("category_code", "region_code", F.col("date_from").alias("week_start")).agg(
        exact_sum("value").alias("units"), number_count("value").alias("n"),
        F.max("bound").alias("bound"), F.lit(False).alias("judged"))


def with_base(cells: DataFrame) -> DataFrame:
    """Each week with the sums of the weeks before it and the time when both are final."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', week_start)")
    before = (Window.partitionBy("category_code", "region_code").orderBy(micros)
              .rangeBetween(-BASE_DAYS * 86_400_000_000, -1))
    return cells.select("*", F.sum("units").over(before).alias("base_units"),
                        F.sum("n").over(before).alias("base_n"),
                        F.greatest("bound", F.max("bound").over(before)).alias("final_at"))


def rises(weeks: DataFrame) -> DataFrame:
    """``ALERTS`` among weeks with their base; whole cents compare exactly.

    Exact means cost far more than plain ones. Rounding to cents moves a mean by half a
    cent at most, so weeks that are clearly below the rise by plain means are left out first.
    """
    mean, base = (safe_ratio(F.col(total).cast("double"), F.col(count))
                  for total, count in (("units", "n"), ("base_units", "base_n")))
    near = mean > base * (1 + (MIN_RISE_PCT - 1) / 100) - 0.02
    priced = weeks.filter(near).select(
        *CELL, mean_from_sums("units", "n", 2).alias("price"),
        mean_from_sums("base_units", "base_n", 2).alias("base_price"))
    cents, base_cents = (F.rint(F.col(c) * 100).cast("long") for c in ("price", "base_price"))
    rise = percent_change(F.col("price"), F.col("base_price"))
    return priced.filter((base_cents > 0) & (cents * 100 > base_cents * (100 + MIN_RISE_PCT))
                         ).withColumn("rise_pct", rise)


def stream_price_alerts(spark: SparkSession, source: DataFrame, out_dir: str,
                        max_lateness_days: int = MAX_LATENESS_DAYS, once: bool = True):
    """Add alerts to ``out_dir``/alerts and late reports to ``out_dir``/late.

    The source must deliver reports roughly in order of arrival: one that comes after its
    week was judged is treated as late.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        def earlier(name, schema):
            return storage.read_published(spark, f"{out_dir}/{name}", schema, before=batch_id)

        rows = classify(batch, max_lateness_days).persist()
        clock = earlier("clock", CLOCK).first()
        before = F.lit(clock[0] if clock else None).cast("timestamp_ntz")
        in_time = F.col("on_time") & F.coalesce(F.col("bound") >= before, F.lit(True))
        storage.publish(rows.filter(~in_time).select(*batch.columns), f"{out_dir}/late", batch_id)
        now = rows.agg(F.greatest(F.max("reported_at"), before)).first()[0]

        cells = earlier("cells", CELLS).union(week_sums(rows.filter(in_time))).groupBy(*CELL).agg(
            F.sum("units").cast("decimal(38,12)").alias("units"), F.sum("n").alias("n"),
            F.max("bound").alias("bound"), F.max("judged").alias("judged"))
        weeks = with_base(cells).persist()
        final = F.col("final_at") < F.lit(now).cast("timestamp_ntz")
        storage.publish(rises(weeks.filter(~F.col("judged") & final)), f"{out_dir}/alerts", batch_id)
        needed = F.col("final_at") + F.make_dt_interval(F.lit(BASE_DAYS)) >= F.lit(now).cast(
            "timestamp_ntz")
        storage.publish(weeks.filter(needed).select(
            *CELL, "units", "n", "bound", (F.col("judged") | final).alias("judged")),
            f"{out_dir}/cells", batch_id)
        storage.publish(spark.createDataFrame([(now,)], CLOCK), f"{out_dir}/clock", batch_id)
        weeks.unpersist()
        rows.unpersist()

    return run_stream(source.writeStream, f"{out_dir}/checkpoint", publish, once)


def alerts_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts given, and those that the weeks still open would give as they stand."""
    cells = storage.read_published(spark, f"{out_dir}/cells", CELLS)
    given = storage.read_all_published(spark, f"{out_dir}/alerts", ALERTS)
    return given.union(rises(with_base(cells).filter("NOT judged")))


def live_price_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "price-alerts")
    stream_price_alerts(spark, stream_source(spark, table_stream_path(data_dir, "food_prices"),
                                             schemas.FOOD_PRICES), run)
    return alerts_so_far(spark, run)
