"""Keeping the stored mart current: reruns, resumable backfills, incremental
refreshes, point-in-time rebuilds and the whole report as one run.

Stored tables are plain Parquet datasets. Rewrites use dynamic partition
overwrite on ``wage_year``, so only the year partitions a run touches are
replaced and every other year's files stay as they were.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import mean_from_sums
from panelspark.plans import marts, questions
from panelspark.plans.params import DEFAULT, PanelParams
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs

# Arrival time splitting reports into the first build and the later refresh.
REFRESH_CUTOFF = datetime(2015, 1, 1)
# Stored annual tables of a backfill.
ANNUAL_WAGES = "industry_code STRING, industry STRING, avg_wage DOUBLE, year INT"
ANNUAL_PRICES = "item STRING, avg_price DOUBLE, quantity DOUBLE, unit STRING, year INT"
# Sums and counts that one batch of reports adds, per measure, group code and year.
SUMS = "measure STRING, code STRING, year INT, units DECIMAL(38,12), n BIGINT"
# Moment at which the point-in-time mart is reconstructed.
AS_OF = datetime(2012, 6, 30)


def _overwrite_years(mart: DataFrame, path: str, years: list[int]) -> None:
    """Replace the given years of a stored mart; a year without rows becomes empty.

    ``years`` holds one small integer per calendar year.
    """
    mart = storage.stored(mart, "mart-years")
    (mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("wage_year").parquet(path))
    filled = {r.wage_year for r in mart.select("wage_year").distinct().collect()}
    for year in set(years) - filled:
        mart.limit(0).drop("wage_year").write.mode("overwrite").parquet(f"{path}/wage_year={year}")


def read_partitioned_mart(spark: SparkSession, path: str) -> DataFrame:
    """A year-partitioned mart read back in the mart's column order and types."""
    return spark.read.schema(schemas.MART).parquet(path).select(*schemas.MART.names)


# ---------------------------------------------------------------------------
# Appending the mart again

def append_mart_twice(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Create the empty typed mart table, append the rows twice, read it back.

    The mart is computed once, stored, and appended from there.
    """
    mart = storage.stored(mart, "mart")
    storage.create_table(spark, path, schemas.MART)
    storage.append_rows(mart, path, schemas.MART)
    storage.append_rows(mart, path, schemas.MART)
    return storage.read_back(spark, path, schemas.MART)


# ---------------------------------------------------------------------------
# Resumable year-by-year backfill

def completed_steps(spark: SparkSession, progress_path: str) -> set[str]:
    """Steps recorded as finished by earlier runs of the backfill."""
    if not storage.exists(spark, progress_path):
        return set()
    rows = spark.read.schema("step STRING").parquet(progress_path).distinct().collect()
    return {r.step for r in rows}


def _record(spark: SparkSession, progress_path: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step STRING").write.mode("append").parquet(progress_path)


def backfill_mart(spark: SparkSession, inputs: PanelInputs, table_path: str, work_dir: str,
                  params: PanelParams = DEFAULT, max_years: int | None = None) -> list[int]:
    """Write the mart one year partition at a time, recording each finished year.

    The raw reports are read once: the first recorded step stores the exact
    annual wage and price tables (built from per-group unit sums) under
    ``work_dir``, partitioned by year. Each year's mart partition is then
    the join of that year's two small partitions, read with partition
    pruning. A restarted run reuses the stored tables and skips recorded
    years. A year's partition is replaced as a whole, so rewriting a year
    after a stop between its write and its record never doubles rows.
    ``max_years`` bounds one run's work. Returns the years written by this run.
    """
    progress = f"{work_dir}/progress"
    wages_path, prices_path = f"{work_dir}/annual_wages", f"{work_dir}/annual_prices"
    done = completed_steps(spark, progress)
    if "annual" not in done:
        wages, prices = annual_from_state(wage_state(inputs, params), price_state(inputs), inputs)
        wages.write.mode("overwrite").partitionBy("year").parquet(wages_path)
        prices.write.mode("overwrite").partitionBy("year").parquet(prices_path)
        _record(spark, progress, "annual")
    wages = spark.read.schema(ANNUAL_WAGES).parquet(wages_path)
    prices = spark.read.schema(ANNUAL_PRICES).parquet(prices_path)
    if "annual" not in done:  # an empty mart is a table too
        _overwrite_years(storage.conform(marts.wage_price_mart(wages, prices).limit(0),
                                         schemas.MART), table_path, [])
    # One small integer per calendar year that has wages.
    candidates = sorted(r.year for r in wages.select("year").distinct().collect())
    written: list[int] = []
    for year in candidates:
        if f"year={year}" in done:
            continue
        if max_years is not None and len(written) >= max_years:
            break
        write_mart_year(wages, prices, table_path, year)
        _record(spark, progress, f"year={year}")
        written.append(year)
    return written


def write_mart_year(wages: DataFrame, prices: DataFrame, table_path: str, year: int) -> None:
    """Replace one ``wage_year`` partition of the mart with the join of that year's
    annual wages and prices. Writing the same year twice leaves it as written once."""
    mart = marts.wage_price_mart(wages.filter(F.col("year") == year),
                                 prices.filter(F.col("year") == year))
    _overwrite_years(storage.conform(mart, schemas.MART), table_path, [year])


# ---------------------------------------------------------------------------
# Incremental refresh from per-group sums

def wage_state(inputs: PanelInputs, params: PanelParams = DEFAULT) -> DataFrame:
    """Per (industry code, year): exact unit sum and value count of the kept rows."""
    return marts.wage_partials(inputs.payroll, inputs.payroll_value_types,
                               inputs.payroll_calculations, params.value_type,
                               params.calculation)


def price_state(inputs: PanelInputs) -> DataFrame:
    """Per (year, category code): exact unit sum and value count of the kept rows."""
    return marts.price_partials(marts.regional_price_rows(inputs.food_prices))


def annual_from_state(wages: DataFrame, prices: DataFrame,
                      inputs: PanelInputs) -> tuple[DataFrame, DataFrame]:
    """Annual wages and prices from stored group sums: the same means as from raw rows."""
    w = marts.label_industries(wages, inputs.industry_branches).select(
        "industry_code", "industry", F.col("year").cast("int").alias("year"),
        mean_from_sums("units", "n", 0).alias("avg_wage"))
    p = marts.annual_prices_from_partials(marts.label_categories(prices,
                                                                 inputs.price_categories))
    return w, p


def mart_from_state(wages: DataFrame, prices: DataFrame, inputs: PanelInputs) -> DataFrame:
    """The mart from stored group sums: the same means as from the raw rows."""
    return storage.conform(marts.wage_price_mart(*annual_from_state(wages, prices, inputs)),
                           schemas.MART)


def _years(spark: SparkSession, sums: str) -> list[int]:
    rows = spark.read.schema(SUMS).parquet(sums).select("year").distinct().collect()
    return [r.year for r in rows if r.year is not None]


def refresh_mart(spark: SparkSession, inputs: PanelInputs, batch: PanelInputs, batch_id: str,
                 state_dir: str, mart_path: str, params: PanelParams = DEFAULT) -> None:
    """Add one batch of new reports to the stored mart.

    The exact sums and counts of each batch are stored as one table in a folder
    named by ``batch_id``, and the groups' totals are the sums over all batches.
    Running a batch again, after a stop at any point or by mistake, replaces its
    own folder and so never counts it twice. Only the years that the batch touches, or
    touched before it was corrected, are recomputed. The batch is read once; its sums
    hold one row per group.
    """
    w = wage_state(batch, params).select(F.lit("wage").alias("measure"),
                                         F.col("industry_code").alias("code"), "year", "units", "n")
    p = price_state(batch).select(F.lit("price").alias("measure"),
                                  F.col("category_code").cast("string").alias("code"),
                                  "year", "units", "n")
    own = f"{state_dir}/batch={batch_id}"
    # Years of the replaced version stay noted, so that a stopped run still mends them.
    before = _years(spark, own) if storage.exists(spark, own) else []
    noted = spark.createDataFrame([("year", None, y, None, None) for y in before], SUMS)
    w.unionByName(p).unionByName(noted).write.mode("overwrite").parquet(own)
    years = _years(spark, own)
    totals = (spark.read.schema(f"{SUMS}, batch STRING").parquet(state_dir)
              .filter(F.col("year").isin(years)).groupBy("measure", "code", "year")
              .agg(F.sum("units").cast("decimal(38,12)").alias("units"), F.sum("n").alias("n")))
    wages = totals.filter("measure = 'wage'").withColumnRenamed("code", "industry_code")
    prices = totals.filter("measure = 'price'").withColumn("category_code", F.col("code").cast("int"))
    _overwrite_years(mart_from_state(wages, prices, inputs), mart_path, years)


def _arrived(inputs: PanelInputs, before: datetime | None = None,
             since: datetime | None = None, inclusive: bool = False) -> PanelInputs:
    def cut(df):
        t = F.col("reported_at")
        if before is not None:
            df = df.filter(t <= F.lit(before) if inclusive else t < F.lit(before))
        if since is not None:
            df = df.filter(t >= F.lit(since))
        return df
    return inputs.with_reports(cut(inputs.payroll), cut(inputs.food_prices))


def mart_as_of(inputs: PanelInputs, as_of: datetime = AS_OF,
               params: PanelParams = DEFAULT) -> DataFrame:
    """The mart from the reports that had arrived by ``as_of`` (inclusive)."""
    return marts.mart_from_inputs(_arrived(inputs, before=as_of, inclusive=True), params)


# ---------------------------------------------------------------------------
# The whole report as one run

REPORT_RESULTS = ("wage_declines", "purchasing_power", "price_growth",
                  "price_growth_summary", "wage_price_gap", "growth_comparison")


def panel_report(spark: SparkSession, inputs: PanelInputs, out_dir: str,
                 params: PanelParams = DEFAULT) -> DataFrame:
    """Build both stored tables, answer the five questions from them and store each answer.

    The questions read the stored tables, so the raw reports are scanned
    once. Returns one row per stored result: its name, row count and path.
    """
    mart = marts.store_mart(spark, marts.mart_from_inputs(inputs, params), f"{out_dir}/mart")
    macro = marts.store_macro(spark, marts.macro_from_inputs(inputs, params),
                              f"{out_dir}/macro")
    results = {
        "wage_declines": questions.wage_declines(mart),
        "purchasing_power": questions.purchasing_power(mart, params.items),
        "price_growth": questions.price_growth(mart),
        "price_growth_summary": questions.price_growth_summary(mart),
        "wage_price_gap": questions.wage_price_gap(mart),
        "growth_comparison": questions.growth_comparison(mart, macro, params.country),
    }
    summary = None
    for name in ("mart", "macro", *REPORT_RESULTS):
        path = f"{out_dir}/{name}"
        if name in results:
            storage.overwrite_table(results[name], path)
        stored = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("result"), "rows", F.lit(path).alias("path"))
        summary = stored if summary is None else summary.unionByName(stored)
    return summary


# ---------------------------------------------------------------------------
# Jobs over a data folder

def mart_append_rerun_job(spark, data_dir):
    mart = marts.mart_from_inputs(PanelInputs.load(spark, data_dir))
    return append_mart_twice(spark, mart, storage.new_run_dir(spark, "mart-append") + "/mart")


def partitioned_mart_backfill_job(spark, data_dir):
    inputs = PanelInputs.load(spark, data_dir)
    run = storage.new_run_dir(spark, "mart-backfill")
    backfill_mart(spark, inputs, f"{run}/mart", f"{run}/work")
    return read_partitioned_mart(spark, f"{run}/mart")


def incremental_mart_refresh_job(spark, data_dir):
    inputs = PanelInputs.load(spark, data_dir)
    run = storage.new_run_dir(spark, "mart-refresh")
    refresh_mart(spark, inputs, _arrived(inputs, before=REFRESH_CUTOFF), "first",
                 f"{run}/state", f"{run}/mart")
    refresh_mart(spark, inputs, _arrived(inputs, since=REFRESH_CUTOFF), "second",
                 f"{run}/state", f"{run}/mart")
    return read_partitioned_mart(spark, f"{run}/mart")


def mart_as_of_job(spark, data_dir):
    return mart_as_of(PanelInputs.load(spark, data_dir))


def panel_report_run_job(spark, data_dir):
    inputs = PanelInputs.load(spark, data_dir)
    return panel_report(spark, inputs, storage.new_run_dir(spark, "panel-report"))
