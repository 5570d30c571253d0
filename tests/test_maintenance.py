"""Stored-mart maintenance: resumable backfill, incremental refresh, upserts."""

import os
import re

from pyspark.sql import functions as F

from panel_fixture import PARAMS, make_inputs, rows
from panelspark import schemas
from panelspark.operators import quality
from panelspark.plans import ingest, maintenance, marts
from panelspark.sources.tables import PanelInputs


def test_backfill_resumes_without_losing_or_doubling_years(spark, data_root, workdir):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    table, work = f"{workdir}/mart", f"{workdir}/work"
    first = maintenance.backfill_mart(spark, inputs, table, work, max_years=3)
    assert len(first) == 3
    rest = maintenance.backfill_mart(spark, inputs, table, work)
    assert not set(first) & set(rest)
    assert maintenance.backfill_mart(spark, inputs, table, work) == []
    stored = maintenance.read_partitioned_mart(spark, table)
    assert rows(stored) == rows(marts.mart_from_inputs(inputs))


def test_backfill_stopped_after_a_write_before_its_record_does_not_double(spark, data_root,
                                                                          workdir):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    table, work = f"{workdir}/mart", f"{workdir}/work"
    first = maintenance.backfill_mart(spark, inputs, table, work, max_years=2)
    wages = spark.read.parquet(f"{work}/annual_wages")
    prices = spark.read.parquet(f"{work}/annual_prices")
    years = sorted(r.year for r in wages.select("year").distinct().collect())
    pending = [y for y in years if y not in first][0]
    # The run stopped right after writing this year's partition, before recording it.
    maintenance.write_mart_year(wages, prices, table, pending)
    rest = maintenance.backfill_mart(spark, inputs, table, work)
    assert pending in rest
    stored = maintenance.read_partitioned_mart(spark, table)
    assert rows(stored) == rows(marts.mart_from_inputs(inputs))


def test_incremental_refresh_equals_rebuild(spark, data_root, workdir):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    cutoff = maintenance.REFRESH_CUTOFF
    batch1 = inputs.with_reports(inputs.payroll.filter(F.col("reported_at") < cutoff),
                                 inputs.food_prices.filter(F.col("reported_at") < cutoff))
    batch2 = inputs.with_reports(inputs.payroll.filter(F.col("reported_at") >= cutoff),
                                 inputs.food_prices.filter(F.col("reported_at") >= cutoff))
    state, mart_path = f"{workdir}/state", f"{workdir}/mart"
    maintenance.refresh_mart(spark, inputs, batch1, "first", state, mart_path)
    assert rows(maintenance.read_partitioned_mart(spark, mart_path)) == rows(
        marts.mart_from_inputs(batch1))
    for _ in range(2):  # a batch run again does not count twice
        maintenance.refresh_mart(spark, inputs, batch2, "second", state, mart_path)
    assert rows(maintenance.read_partitioned_mart(spark, mart_path)) == rows(
        marts.mart_from_inputs(inputs))


def test_upsert_keeps_latest_revision(spark, data_root, workdir):
    prices = PanelInputs.load(spark, os.path.join(data_root, "sf0.001")).food_prices
    current = ingest.refresh_state(spark, prices, f"{workdir}/current")
    assert rows(current.select(*prices.columns)) == rows(quality.latest_revision(prices))


def test_upsert_writes_one_slice_per_task_not_one_file_per_bucket_per_task(spark, data_root,
                                                                           workdir):
    prices = PanelInputs.load(spark, os.path.join(data_root, "sf0.01")).food_prices
    path = f"{workdir}/current"
    ingest.upsert_latest(spark, prices, path, rows_per_bucket=1000)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= tasks + ingest.bucket_number(prices.count(), 1000)


def test_upsert_reads_only_the_buckets_its_batch_touches(spark, data_root, workdir):
    prices = PanelInputs.load(spark, os.path.join(data_root, "sf0.001")).food_prices
    path = f"{workdir}/current"
    ingest.upsert_latest(spark, prices, path, rows_per_bucket=100)
    merged, whole = ingest.bucketed_merge(spark, prices.filter("id < 2"), path, rows_per_bucket=100)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert not whole and re.search(r"PartitionFilters: \[[^]]*_bucket#\d+L? (=|IN)", plan)


def test_upsert_computes_its_batch_once_to_size_it_and_once_to_merge_it(spark, data_root, workdir):
    """The batch repeats rows of the stored table and has reports without an id."""
    prices = PanelInputs.load(spark, os.path.join(data_root, "sf0.001")).food_prices
    odd = prices.withColumns({"id": F.when(F.col("id") % 7 > 0, F.col("id")), "value": F.lit(1.5)})
    path, computed = f"{workdir}/current", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    ingest.upsert_latest(spark, prices, path, rows_per_bucket=1000)
    ingest.upsert_latest(spark, prices.union(odd).mapInArrow(counted, prices.schema), path,
                         rows_per_bucket=1000)
    assert computed.value == 2 * 2 * prices.count()
    assert rows(ingest.read_state(spark, path, schemas.FOOD_PRICES)) == rows(
        quality.latest_revision(prices.union(odd)))


def test_buckets_follow_the_size_of_the_table(spark, data_root, workdir):
    prices = PanelInputs.load(spark, os.path.join(data_root, "sf0.001")).food_prices
    path, numbers = f"{workdir}/current", []
    for part in (prices.filter("id % 20 = 0"), prices.filter("id % 20 = 1"), prices, prices):
        ingest.upsert_latest(spark, part, path, rows_per_bucket=100)
        numbers.append([r[0] for r in spark.read.parquet(path).select("_buckets").distinct().collect()])
    assert numbers[0] == numbers[1] and numbers[2] == numbers[3] and len(numbers[2]) == 1
    assert numbers[2][0] >= 16 * numbers[0][0]
    assert rows(ingest.read_state(spark, path, schemas.FOOD_PRICES)) == rows(
        quality.latest_revision(prices))


def test_corrected_batch_mends_the_years_it_leaves(spark, workdir):
    """A batch is run again without the rows of one year: that year goes from the mart."""
    inputs = make_inputs(spark)
    state, mart = f"{workdir}/state", f"{workdir}/mart"
    maintenance.refresh_mart(spark, inputs, inputs, "a", state, mart, PARAMS)
    kept = inputs.with_reports(inputs.payroll.filter("payroll_year <> 2007"),
                               inputs.food_prices.filter("year(date_from) <> 2007"))
    for _ in range(2):
        maintenance.refresh_mart(spark, inputs, kept, "a", state, mart, PARAMS)
        got = maintenance.read_partitioned_mart(spark, mart)
        assert rows(got) == rows(marts.mart_from_inputs(kept, PARAMS).select(got.columns))


def test_empty_inputs_give_empty_stored_tables(spark, data_root, workdir):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    none = inputs.with_reports(inputs.payroll.limit(0), inputs.food_prices.limit(0))
    maintenance.backfill_mart(spark, none, f"{workdir}/mart", f"{workdir}/work")
    assert maintenance.read_partitioned_mart(spark, f"{workdir}/mart").count() == 0
    maintenance.refresh_mart(spark, none, none, "only", f"{workdir}/state", f"{workdir}/refreshed")
    assert maintenance.read_partitioned_mart(spark, f"{workdir}/refreshed").count() == 0
    assert ingest.refresh_state(spark, none.food_prices, f"{workdir}/current").count() == 0


def test_year_rewritten_to_nothing_loses_its_rows(spark, data_root, workdir):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    table, work = f"{workdir}/mart", f"{workdir}/work"
    years = maintenance.backfill_mart(spark, inputs, table, work)
    wages = spark.read.schema(maintenance.ANNUAL_WAGES).parquet(f"{work}/annual_wages")
    prices = spark.read.schema(maintenance.ANNUAL_PRICES).parquet(f"{work}/annual_prices")
    year = maintenance.read_partitioned_mart(spark, table).agg(F.min("wage_year")).first()[0]
    assert year in years
    maintenance.write_mart_year(wages.limit(0), prices, table, year)
    assert maintenance.read_partitioned_mart(spark, table).filter(
        F.col("wage_year") == year).count() == 0


def test_validated_rows_and_rejects_add_up(spark, data_root, workdir):
    i = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    tagged = ingest.validate_payroll(i.payroll, i.industry_branches, i.payroll_value_types,
                                     i.payroll_calculations)
    clean, rejects = ingest.split_validated(tagged, f"{workdir}/validated")
    assert clean.columns == i.payroll.columns and clean.filter("value IS NULL").count() == 0
    assert clean.count() + rejects.count() == i.payroll.count()


def test_mart_as_of_ignores_later_reports(spark, data_root):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    early = maintenance.mart_as_of(inputs, maintenance.AS_OF)
    known = inputs.with_reports(*(df.filter(F.col("reported_at") <= F.lit(maintenance.AS_OF))
                                  for df in (inputs.payroll, inputs.food_prices)))
    assert rows(early) == rows(marts.mart_from_inputs(known))
    assert 0 < early.count() < marts.mart_from_inputs(inputs).count()


def test_report_run_stores_every_result(spark, data_root, workdir):
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    summary = {r.result: r.rows for r in maintenance.panel_report(spark, inputs,
                                                                  workdir).collect()}
    assert set(summary) == {"mart", "macro", *maintenance.REPORT_RESULTS}
    assert summary["mart"] == marts.mart_from_inputs(inputs).count()
