"""Streaming jobs: restart without loss or double counting, late-row side output."""

import os

from pyspark.sql import functions as F

from panel_fixture import rows
from panelspark import schemas
from panelspark.plans import marts
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs
from panelspark.streaming import annual, weekly


def _split_source(spark, data_dir, name, workdir):
    """Copy a table into a stream folder as two arrivals, split by report time."""
    df = spark.read.schema(schemas.INPUTS[name]).parquet(f"{data_dir}/{name}.parquet")
    cut = df.agg(F.percentile_approx("reported_at", 0.5)).first()[0]
    src = f"{workdir}/{name}_arrivals"
    first = df.filter(F.col("reported_at") < F.lit(cut))
    second = df.filter(F.col("reported_at") >= F.lit(cut))
    return df, src, first, second


def test_annual_prices_stream_survives_restart(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    inputs = PanelInputs.load(spark, data_dir)
    full, src, first, second = _split_source(spark, data_dir, "food_prices", workdir)
    result, ckpt = f"{workdir}/annual_prices", f"{workdir}/ckpt"
    first.coalesce(1).write.parquet(f"{src}/part=1")
    source = annual.stream_source(spark, f"{src}/*", schemas.FOOD_PRICES)
    annual.stream_annual_prices(spark, source, inputs.price_categories, result, ckpt)
    after_first = storage.read_published(spark, result, annual.ANNUAL_PRICES)
    assert rows(after_first) == rows(marts.annual_prices(first, inputs.price_categories))

    second.coalesce(1).write.parquet(f"{src}/part=2")
    source = annual.stream_source(spark, f"{src}/*", schemas.FOOD_PRICES)
    annual.stream_annual_prices(spark, source, inputs.price_categories, result, ckpt)
    expected = rows(marts.annual_prices(full, inputs.price_categories))
    assert rows(storage.read_published(spark, result, annual.ANNUAL_PRICES)) == expected

    # A restart with nothing new changes nothing.
    source = annual.stream_source(spark, f"{src}/*", schemas.FOOD_PRICES)
    annual.stream_annual_prices(spark, source, inputs.price_categories, result, ckpt)
    assert rows(storage.read_published(spark, result, annual.ANNUAL_PRICES)) == expected


def test_annual_wages_stream_matches_batch(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    i = PanelInputs.load(spark, data_dir)
    full, src, first, second = _split_source(spark, data_dir, "payroll", workdir)
    result, ckpt = f"{workdir}/annual_wages", f"{workdir}/ckpt"
    for k, part in enumerate((first, second), 1):
        part.coalesce(1).write.parquet(f"{src}/part={k}")
        source = annual.stream_source(spark, f"{src}/*", schemas.PAYROLL)
        annual.stream_annual_wages(spark, source, i.industry_branches, i.payroll_value_types,
                                   i.payroll_calculations, result, ckpt)
    expected = marts.annual_wages(full, i.industry_branches, i.payroll_value_types,
                                  i.payroll_calculations)
    assert rows(storage.read_published(spark, result, annual.ANNUAL_WAGES)) == rows(expected)


def test_on_time_weekly_prices_split_late_rows(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    full, src, first, second = _split_source(spark, data_dir, "food_prices", workdir)
    for k, part in enumerate((first, second), 1):
        part.coalesce(1).write.parquet(f"{src}/part={k}")
        source = annual.stream_source(spark, f"{src}/*", schemas.FOOD_PRICES)
        weekly.stream_on_time_weekly(spark, source, f"{workdir}/out")
    classified = weekly.classify(full)
    late = spark.read.parquet(f"{workdir}/out/late")
    assert late.count() == classified.filter(~F.col("on_time")).count()
    emitted = spark.read.parquet(f"{workdir}/out/emitted")
    assert emitted.count() == emitted.select("category_code", "week_start").distinct().count()
    table = storage.read_published(spark, f"{workdir}/out/weekly", weekly.WEEKLY)
    on_time = classified.filter(F.col("on_time"))
    assert table.count() == on_time.select("category_code", "date_from").distinct().count()
    assert table.agg(F.sum("observations")).first()[0] == on_time.count()


def test_weeks_emitted_early_are_corrected(spark, data_root, workdir):
    """Both files span all years, so the first one closes weeks that the second adds to."""
    data_dir = os.path.join(data_root, "sf0.001")
    full = spark.read.schema(schemas.FOOD_PRICES).parquet(f"{data_dir}/food_prices.parquet")
    for k in (0, 1):
        full.filter(F.col("id") % 2 == k).coalesce(1).write.parquet(f"{workdir}/mixed/part={k}")
        source = annual.stream_source(spark, f"{workdir}/mixed/*", schemas.FOOD_PRICES)
        weekly.stream_on_time_weekly(spark, source, f"{workdir}/out")
    emitted = spark.read.schema(weekly.WEEKLY).parquet(f"{workdir}/out/emitted")
    current = weekly.current_weeks(emitted)
    final = storage.read_published(spark, f"{workdir}/out/weekly", weekly.WEEKLY)
    assert emitted.count() > current.count() > 0
    assert current.select(final.columns).subtract(final).count() == 0


def test_published_table_without_versions_is_empty(spark, workdir):
    none = storage.read_published(spark, f"{workdir}/nothing", weekly.WEEKLY)
    assert none.count() == 0 and none.columns[0] == "category_code"
