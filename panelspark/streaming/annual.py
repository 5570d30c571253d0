"""Annual price and wage tables maintained by Structured Streaming.

The stateful part of each query is a plain streaming aggregation of exact
partial sums keyed by small codes: (year, category code) for prices and
(industry code, year, measure, basis) for wages. Its state therefore grows
with the number of groups, not with the number of reports, and Spark keeps
it in the checkpoint, so a restarted query neither loses nor recounts rows.
Late reports simply update their year's group.

Each micro-batch receives the complete set of groups and turns it into the
published table (lookups attached, codes sharing a name merged, exact means
rounded), which it publishes as a new version. Readers (``read_published``)
keep the previous version until the new one is complete, and replaying a batch
after a failure is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark import schemas
from panelspark.functions import exact_sum, mean_from_sums, number_count
from panelspark.plans import marts
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs, table_path


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder or glob, read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(data_dir: str, name: str) -> str:
    """A glob naming an input table, whether stored as one file or as a folder."""
    return table_path(data_dir, name) + "*"


def run_stream(query_writer, checkpoint: str, batch_fn, once: bool = True):
    writer = (query_writer.option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_annual_prices(spark: SparkSession, source: DataFrame, price_categories: DataFrame,
                         result_path: str, checkpoint: str, once: bool = True):
    """Keep ``result_path`` equal to the annual price table of all rows streamed so far.

    ``once=True`` drains what is available and stops (a restartable batch
    run); ``once=False`` keeps the query running and returns it.
    """
    partials = marts.price_partials(marts.regional_price_rows(source))

    def publish(groups: DataFrame, batch_id: int) -> None:
        table = marts.annual_prices_from_partials(
            marts.label_categories(groups, price_categories))
        storage.publish(table, result_path, batch_id)

    return run_stream(partials.writeStream.outputMode("complete"), checkpoint, publish, once)


def stream_annual_wages(spark: SparkSession, source: DataFrame, industries: DataFrame,
                        value_types: DataFrame, calculations: DataFrame, result_path: str,
                        checkpoint: str, params: PanelParams = DEFAULT, once: bool = True):
    """Keep ``result_path`` equal to the annual wage table of all reports streamed so far.

    The stream aggregates every measure and basis; the chosen ones are
    selected by label when publishing, so the state needs no join.
    """
    partials = (source.filter(F.col("industry_branch_code").isNotNull())
                .groupBy(F.col("industry_branch_code").alias("industry_code"),
                         F.col("payroll_year").alias("year"),
                         "value_type_code", "calculation_code")
                .agg(exact_sum("value").alias("units"),
                     number_count("value").alias("n")))

    def publish(groups: DataFrame, batch_id: int) -> None:
        kept = marts.wage_rows(groups, value_types, calculations, params.value_type,
                               params.calculation)
        sums = kept.groupBy("industry_code", "year").agg(F.sum("units").alias("units"),
                                                         F.sum("n").alias("n"))
        table = marts.label_industries(sums, industries).select(
            "industry_code", "industry", F.col("year").cast("int").alias("year"),
            mean_from_sums("units", "n", 0).alias("avg_wage"))
        storage.publish(table, result_path, batch_id)

    return run_stream(partials.writeStream.outputMode("complete"), checkpoint, publish, once)


ANNUAL_PRICES = "year INT, item STRING, avg_price DOUBLE, quantity DOUBLE, unit STRING"
ANNUAL_WAGES = "industry_code STRING, industry STRING, year INT, avg_wage DOUBLE"


def streaming_annual_prices_job(spark, data_dir):
    inputs = PanelInputs.load(spark, data_dir)
    run = storage.new_run_dir(spark, "stream-prices")
    source = stream_source(spark, table_stream_path(data_dir, "food_prices"),
                           schemas.FOOD_PRICES)
    stream_annual_prices(spark, source, inputs.price_categories, f"{run}/annual_prices",
                         f"{run}/checkpoint")
    return storage.read_published(spark, f"{run}/annual_prices", ANNUAL_PRICES)


def streaming_annual_wages_job(spark, data_dir):
    inputs = PanelInputs.load(spark, data_dir)
    run = storage.new_run_dir(spark, "stream-wages")
    source = stream_source(spark, table_stream_path(data_dir, "payroll"), schemas.PAYROLL)
    stream_annual_wages(spark, source, inputs.industry_branches, inputs.payroll_value_types,
                        inputs.payroll_calculations, f"{run}/annual_wages",
                        f"{run}/checkpoint")
    return storage.read_published(spark, f"{run}/annual_wages", ANNUAL_WAGES)
