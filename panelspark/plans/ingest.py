"""Ingest and data-quality jobs for the two report tables.

Raw reports arrive repeated, revised, late and sometimes with codes their
lookups lack. These jobs split valid rows from rejected ones with a reason,
keep one current row per report id, and profile what is wrong with the raw
tables, so the mart can be built from clean reports as well as raw ones.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from panelspark import schemas
from panelspark.operators import quality
from panelspark.plans import marts
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs

# Reports arriving more than this many days after their period count as late.
MAX_DELAY_DAYS = 365
# Report ids are spread over buckets of about this many rows in the current-state
# table; an upsert rewrites only the buckets its batch touches.
ROWS_PER_BUCKET = 1_000_000
# Arrival time that splits the reports into the two batches of a refresh.
SPLIT_AT = datetime(2015, 1, 1)


# ---------------------------------------------------------------------------
# Validation

def validate_payroll(payroll: DataFrame, industries: DataFrame, value_types: DataFrame,
                     calculations: DataFrame) -> DataFrame:
    """Payroll rows with ``reason`` = first failing check, null when valid.

    A null industry code is valid: it marks the all-industry total.
    """
    df = quality.flag_known(payroll, "value_type_code", value_types, flag="_vt_ok")
    df = quality.flag_known(df, "calculation_code", calculations, flag="_calc_ok")
    df = quality.flag_known(df, "industry_branch_code", industries, flag="_ind_ok")
    value, quarter = F.col("value"), F.col("payroll_quarter")
    reason = quality.first_failure([
        ("missing_value", value.isNull()),
        ("unknown_value_type", ~F.col("_vt_ok")),
        ("unknown_calculation", ~F.col("_calc_ok")),
        ("unknown_industry", F.col("industry_branch_code").isNotNull() & ~F.col("_ind_ok")),
        ("bad_quarter", quarter.isNull() | (quarter < 1) | (quarter > 4)),
        ("negative_value", value < 0),
    ])
    return df.select(*payroll.columns, reason.alias("reason"))


def validate_food_prices(food_prices: DataFrame, price_categories: DataFrame,
                         price_regions: DataFrame) -> DataFrame:
    """Price rows with ``reason`` = first failing check, null when valid.

    A null region is valid: it marks the national-average row.
    """
    df = quality.flag_known(food_prices, "category_code", price_categories, flag="_cat_ok")
    df = quality.flag_known(df, "region_code", price_regions, flag="_reg_ok")
    value = F.col("value")
    reason = quality.first_failure([
        ("missing_value", value.isNull()),
        ("missing_date", F.col("date_from").isNull()),
        ("unknown_category", ~F.col("_cat_ok")),
        ("unknown_region", F.col("region_code").isNotNull() & ~F.col("_reg_ok")),
        ("non_positive_value", value <= 0),
        ("bad_period", F.col("date_to").isNull() | (F.col("date_to") < F.col("date_from"))),
    ])
    return df.select(*food_prices.columns, reason.alias("reason"))


def split_validated(tagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store all rows once, split by validity; returns the clean rows and the rejects."""
    (tagged.withColumn("valid", F.col("reason").isNull()).write.mode("overwrite")
     .partitionBy("valid").parquet(path))
    stored = tagged.sparkSession.read.schema(
        StructType([*tagged.schema.fields, StructField("valid", BooleanType())])).parquet(path)
    return (stored.filter("valid").drop("valid", "reason"),
            stored.filter("NOT valid").select("id", "reported_at", "reason"))


def clean_reports(inputs: PanelInputs) -> PanelInputs:
    """The inputs with payroll and prices reduced to valid latest revisions."""
    payroll = validate_payroll(quality.latest_revision(inputs.payroll),
                               inputs.industry_branches, inputs.payroll_value_types,
                               inputs.payroll_calculations)
    prices = validate_food_prices(quality.latest_revision(inputs.food_prices),
                                  inputs.price_categories, inputs.price_regions)
    return inputs.with_reports(
        payroll.filter(F.col("reason").isNull()).drop("reason"),
        prices.filter(F.col("reason").isNull()).drop("reason"))


# ---------------------------------------------------------------------------
# Current state keyed by report id

def bucket_number(rows: int, rows_per_bucket: int) -> int:
    """The smallest power of two that keeps buckets within ``rows_per_bucket`` on average."""
    return 1 << max(0, -(-rows // rows_per_bucket) - 1).bit_length()


def bucketed_merge(spark: SparkSession, batch: DataFrame, path: str, key: str = "id",
                   order: str = "reported_at",
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, bool]:
    """The latest row per key of the batch and of the stored buckets it touches.

    The stored table is partitioned by its number of buckets and by ``_bucket``, a hash
    bucket of the key. The number follows the size of the table: when the buckets have
    outgrown twice their size, the whole table is merged into more of them. Otherwise
    the numbers of the buckets that the batch touches filter the stored table by its
    partition column, so other buckets are never read. Also returns whether the result
    replaces the whole table.
    """
    def placed(df: DataFrame, buckets: int) -> DataFrame:
        return df.select(*batch.columns, F.lit(buckets).alias("_buckets"),
                         F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("_bucket"))

    current, buckets, stored = None, None, 0
    if storage.exists(spark, path):
        current = spark.read.schema(f"{ddl(batch)}, _buckets INT, _bucket INT").parquet(path)
        buckets, stored = current.agg(F.max("_buckets"), F.count("*")).first()
    # One pass over the batch tells both its size and the buckets that it touches.
    touched = dict(map(tuple, placed(batch, buckets or 1).groupBy("_bucket").count().collect()))
    needed = bucket_number(stored + sum(touched.values()), rows_per_bucket)
    whole = buckets is None or needed > 2 * buckets

    combined = batch
    if buckets:
        kept = current if whole else current.filter(F.col("_bucket").isin(list(touched)))
        combined = batch.union(kept.select(*batch.columns))
    return placed(quality.latest_revision(combined, key, order), needed if whole else buckets), whole


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, key: str = "id",
                  order: str = "reported_at", rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Merge ``batch`` into the current-state table at ``path``: latest row per key wins.

    Only buckets that the batch touches are read, merged and rewritten. A dynamic
    partition overwrite replaces their files when all of its tasks are done, so the
    merged rows can be read from them while they are written. Replacing the whole
    table removes its files first; the merged rows are then checkpointed before that.
    The rows are gathered by bucket and large buckets are split, so each write task
    writes few files, instead of one file per bucket from every task.
    """
    merged, whole = bucketed_merge(spark, batch, path, key, order, rows_per_bucket)
    merged = merged.hint("rebalance", "_bucket")
    if whole and storage.exists(spark, path):
        merged = merged.checkpoint()
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("_buckets", "_bucket").parquet(path))


def read_state(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def refresh_state(spark: SparkSession, reports: DataFrame, path: str,
                  split_at: datetime = SPLIT_AT) -> DataFrame:
    """Build the current state from reports before ``split_at``, then upsert the rest."""
    upsert_latest(spark, reports.filter(F.col("reported_at") < F.lit(split_at)), path)
    upsert_latest(spark, reports.filter(F.col("reported_at") >= F.lit(split_at)), path)
    return read_state(spark, path, reports.schema)


# ---------------------------------------------------------------------------
# Profiles of the raw tables

def duplicate_report(payroll: DataFrame, food_prices: DataFrame) -> DataFrame:
    return quality.duplicate_counts(payroll, "payroll").unionByName(
        quality.duplicate_counts(food_prices, "food_prices"))


def null_profile(inputs: PanelInputs) -> DataFrame:
    frames = [quality.null_profile(getattr(inputs, name), name) for name in schemas.INPUTS]
    return functools.reduce(DataFrame.unionByName, frames)


def orphan_codes(inputs: PanelInputs) -> DataFrame:
    checks = [
        ("payroll", "industry_branch_code", inputs.industry_branches),
        ("payroll", "value_type_code", inputs.payroll_value_types),
        ("payroll", "calculation_code", inputs.payroll_calculations),
        ("food_prices", "category_code", inputs.price_categories),
        ("food_prices", "region_code", inputs.price_regions),
    ]
    frames = [quality.orphan_codes(getattr(inputs, table), col, lookup, f"{table}.{col}")
              for table, col, lookup in checks]
    return functools.reduce(DataFrame.unionByName, frames)


def late_arrivals(payroll: DataFrame, food_prices: DataFrame,
                  max_delay_days: int = MAX_DELAY_DAYS) -> DataFrame:
    """Rows and late rows per table and period year.

    A payroll quarter ends at midnight starting the first day after it; a
    price week ends at ``date_to``. Late means arriving more than
    ``max_delay_days`` after that.
    """
    delay = F.make_dt_interval(F.lit(max_delay_days))
    quarter_end = F.add_months(F.make_date(F.col("payroll_year"), F.lit(1), F.lit(1)),
                               F.col("payroll_quarter") * 3).cast("timestamp_ntz")
    pay = payroll.select(F.lit("payroll").alias("table_name"),
                         F.col("payroll_year").alias("period_year"),
                         (F.col("reported_at") > quarter_end + delay).alias("late"))
    food = food_prices.filter(F.col("date_to").isNotNull()).select(
        F.lit("food_prices").alias("table_name"),
        F.year("date_from").alias("period_year"),
        (F.col("reported_at") > F.col("date_to") + delay).alias("late"))
    return pay.unionByName(food).groupBy("table_name", "period_year").agg(
        F.count("*").alias("row_count"), F.count_if("late").alias("late_rows"))


def category_name_conflicts(price_categories: DataFrame) -> DataFrame:
    """Food names held by several category codes, and the pack the annual table reports."""
    per = price_categories.groupBy(F.col("name").alias("item")).agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.min(F.struct("price_value", "price_unit")).alias("pack"))
    return per.filter(F.size("codes") >= 2).select(
        "item", "codes", F.col("pack.price_value").alias("chosen_quantity"),
        F.col("pack.price_unit").alias("chosen_unit"))


# ---------------------------------------------------------------------------
# Jobs over a data folder

def payroll_ingest_validated_job(spark, data_dir):
    i = PanelInputs.load(spark, data_dir)
    run = storage.new_run_dir(spark, "payroll-ingest")
    tagged = validate_payroll(i.payroll, i.industry_branches, i.payroll_value_types,
                              i.payroll_calculations)
    return split_validated(tagged, f"{run}/validated")[1]


def food_prices_ingest_validated_job(spark, data_dir):
    i = PanelInputs.load(spark, data_dir)
    run = storage.new_run_dir(spark, "prices-ingest")
    tagged = validate_food_prices(i.food_prices, i.price_categories, i.price_regions)
    return split_validated(tagged, f"{run}/validated")[1]


def payroll_latest_revision_job(spark, data_dir):
    return quality.latest_revision(PanelInputs.load(spark, data_dir).payroll)


def food_prices_latest_revision_job(spark, data_dir):
    run = storage.new_run_dir(spark, "prices-current")
    prices = PanelInputs.load(spark, data_dir).food_prices
    refresh_state(spark, prices, f"{run}/current")
    return read_state(spark, f"{run}/current", schemas.FOOD_PRICES)


def clean_wage_price_mart_job(spark, data_dir):
    inputs = clean_reports(PanelInputs.load(spark, data_dir))
    run = storage.new_run_dir(spark, "clean-mart")
    return marts.store_mart(spark, marts.mart_from_inputs(inputs), f"{run}/clean_mart")


def duplicate_report_job(spark, data_dir):
    i = PanelInputs.load(spark, data_dir)
    return duplicate_report(i.payroll, i.food_prices)


def null_profile_job(spark, data_dir):
    return null_profile(PanelInputs.load(spark, data_dir))


def orphan_codes_job(spark, data_dir):
    return orphan_codes(PanelInputs.load(spark, data_dir))


def late_arrivals_report_job(spark, data_dir):
    i = PanelInputs.load(spark, data_dir)
    return late_arrivals(i.payroll, i.food_prices)


def category_name_conflicts_job(spark, data_dir):
    return category_name_conflicts(PanelInputs.load(spark, data_dir).price_categories)
