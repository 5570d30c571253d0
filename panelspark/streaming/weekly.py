"""Weekly category prices from on-time observations, with late rows set aside.

An observation is on time when it arrives no later than ``max_lateness``
after the end of its week (``date_to``). Two queries share the source:

- late rows go to an append-only side table through the file sink, whose
  checkpointed log makes the output exactly-once across restarts;
- on-time rows feed a streaming aggregation per (category, week) of exact
  unit sums. Each micro-batch publishes the current table and, once the
  arrival clock (the latest ``reported_at`` seen) has passed a week's bound,
  appends that week to the ``emitted`` table. Files may be read out of
  arrival order; on-time rows that turn up after their week was emitted
  append a corrected row for it, so the row with the most observations is
  always the current one (``current_weeks``).

The state holds one small row per category and week, so it grows with the
calendar, not with the number of observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import exact_sum, number_count, safe_ratio
from panelspark.sources import storage
from panelspark.streaming.annual import stream_source, table_stream_path

# Observations arriving later than this after their week ends are late.
MAX_LATENESS_DAYS = 14

WEEKLY = ("category_code INT, week_start TIMESTAMP_NTZ, observations BIGINT, "
          "mean_price DOUBLE")


def classify(source: DataFrame, max_lateness_days: int = MAX_LATENESS_DAYS) -> DataFrame:
    """Considered observations with their week's bound and an on-time flag."""
    considered = source.filter(F.col("value").isNotNull() & F.col("date_from").isNotNull()
                               & F.col("date_to").isNotNull()
                               & F.col("region_code").isNotNull())
    bound = F.col("date_to") + F.make_dt_interval(F.lit(max_lateness_days))
    return (considered.withColumn("bound", bound)
            .withColumn("on_time", F.col("reported_at") <= F.col("bound")))


def _weekly_table(groups: DataFrame) -> DataFrame:
    mean = safe_ratio(F.col("units").cast("double"), F.col("numbers"))
    return groups.select("category_code", "week_start", "observations",
                         mean.alias("mean_price"))


def stream_on_time_weekly(spark: SparkSession, source: DataFrame, out_dir: str,
                          max_lateness_days: int = MAX_LATENESS_DAYS, once: bool = True):
    """Run both queries; tables ``weekly``, ``emitted`` and ``late`` under ``out_dir``."""
    rows = classify(source, max_lateness_days)
    late = rows.filter(~F.col("on_time")).drop("on_time")
    late_query = (late.writeStream.format("parquet").option("path", f"{out_dir}/late")
                  .option("checkpointLocation", f"{out_dir}/checkpoint-late"))
    groups = (rows.filter(F.col("on_time"))
              .groupBy("category_code", F.col("date_from").alias("week_start"))
              .agg(F.count("*").alias("observations"),
                   exact_sum("value").alias("units"),
                   number_count("value").alias("numbers"),
                   F.max("bound").alias("bound"),
                   F.max("reported_at").alias("last_arrival")))
    emitted_path = f"{out_dir}/emitted"

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        storage.publish(_weekly_table(snapshot), f"{out_dir}/weekly", batch_id)
        # The clock is one timestamp: the latest arrival seen so far.
        clock = snapshot.agg(F.max("last_arrival")).first()[0]
        if clock is None:
            return
        closed = _weekly_table(snapshot.filter(F.col("bound") < F.lit(clock)))
        if storage.exists(spark, emitted_path):
            closed = closed.subtract(spark.read.schema(WEEKLY).parquet(emitted_path))
        closed.write.mode("append").parquet(emitted_path)

    agg_query = (groups.writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{out_dir}/checkpoint-weekly")
                 .foreachBatch(publish))
    queries = []
    for q in (late_query, agg_query):
        q = q.trigger(availableNow=True) if once else q.trigger(processingTime="1 minute")
        queries.append(q.start())
    if once:
        for q in queries:
            q.awaitTermination()
    return queries


def current_weeks(emitted: DataFrame) -> DataFrame:
    """The latest row of every emitted week."""
    latest = F.max_by("mean_price", "observations").alias("mean_price")
    return emitted.groupBy("category_code", "week_start").agg(
        F.max("observations").alias("observations"), latest)


def on_time_weekly_prices_job(spark, data_dir):
    run = storage.new_run_dir(spark, "weekly-on-time")
    source = stream_source(spark, table_stream_path(data_dir, "food_prices"),
                           schemas.FOOD_PRICES)
    stream_on_time_weekly(spark, source, run)
    return storage.read_published(spark, f"{run}/weekly", WEEKLY)
