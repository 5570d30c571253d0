"""Annual wages that follow corrections: replaced figures no longer count.

Spark keeps a state per report id: the versions seen so far, each with the time of its
batch. A batch returns the ids it touched. If one of their versions is newer than all of
earlier batches, the old version is withdrawn and the new one counted, whatever group
either belongs to; older versions and copies change nothing, so reports may arrive in
any order. These signed rows are summed per group and added to the totals of the batch
before, which are published under the batch's number. A repeated batch has the same
time and finds the same totals before it, and so neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import exact_sum, mean_from_sums, number_count
from panelspark.plans import marts
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs
from panelspark.streaming.annual import ANNUAL_WAGES, run_stream, stream_source, table_stream_path

GROUP = ["industry_code", "year", "value_type_code", "calculation_code"]
TOTALS = ("industry_code STRING, year INT, value_type_code INT, calculation_code INT,"
          " units DECIMAL(38,12), n BIGINT, reports BIGINT")


def report_versions(reports: DataFrame) -> DataFrame:
    """Stream of (id, versions) for the ids that each batch touches."""
    version = F.struct("reported_at", F.col("industry_branch_code").alias("industry_code"),
                       F.col("payroll_year").alias("year"), "value_type_code", "calculation_code",
                       "value", F.current_timestamp().alias("batch"))
    return reports.select("id", version.alias("version")).groupBy("id").agg(
        F.collect_set("version").alias("versions"))


def version_changes(touched: DataFrame) -> DataFrame:
    """Signed versions of the touched ids: -1 for one that goes, 1 for one that comes."""
    pairs = touched.select(
        F.array_max("versions").alias("new"), F.expr(
            "array_max(filter(versions, v -> v.batch < array_max(versions.batch)))").alias("old"))
    changed = pairs.filter("old IS NULL OR new.reported_at > old.reported_at")
    signed = F.array(F.struct("new.*", F.lit(1).alias("sign")),
                     F.when(F.col("old").isNotNull(), F.struct("old.*", F.lit(-1).alias("sign"))))
    return changed.select(F.explode(signed).alias("change")).filter(
        "change IS NOT NULL").select("change.*")


def add_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Totals per group after signed versions; groups without any report left drop out."""
    signed = changes.groupBy(*GROUP, "sign").agg(
        exact_sum("value").alias("units"), number_count("value").alias("n"),
        F.count("*").alias("reports"))
    parts = signed.select(*GROUP, *((F.col(c) * F.col("sign")).cast(t).alias(c) for c, t in (
        ("units", "decimal(38,12)"), ("n", "long"), ("reports", "long"))))
    return totals.union(parts).groupBy(*GROUP).agg(
        *(F.sum(c).cast(t).alias(c) for c, t in (
            ("units", "decimal(38,12)"), ("n", "long"), ("reports", "long")))).filter("reports > 0")


def stream_revised_wages(spark: SparkSession, source: DataFrame, inputs: PanelInputs, out_dir: str,
                         params: PanelParams = DEFAULT, once: bool = True):
    """Keep ``out_dir``/wages equal to the annual wages of the latest report versions."""

    def publish(touched: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/totals"
        before = storage.read_published(spark, path, TOTALS, before=batch_id)
        storage.publish(add_changes(before, version_changes(touched)), path, batch_id)
        totals = storage.read_published(spark, path, TOTALS, before=batch_id + 1)
        kept = marts.wage_rows(totals, inputs.payroll_value_types, inputs.payroll_calculations,
                               params.value_type, params.calculation)
        sums = kept.groupBy("industry_code", "year").agg(F.sum("units").alias("units"),
                                                         F.sum("n").alias("n"))
        storage.publish(marts.label_industries(sums, inputs.industry_branches).select(
            "industry_code", "industry", "year", mean_from_sums("units", "n", 0).alias("avg_wage")),
            f"{out_dir}/wages", batch_id)

    return run_stream(report_versions(source).writeStream.outputMode("update"),
                      f"{out_dir}/checkpoint", publish, once)


def streaming_revised_wages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "revised-wages")
    source = stream_source(spark, table_stream_path(data_dir, "payroll"), schemas.PAYROLL)
    stream_revised_wages(spark, source, PanelInputs.load(spark, data_dir), run)
    return storage.read_published(spark, f"{run}/wages", ANNUAL_WAGES)
