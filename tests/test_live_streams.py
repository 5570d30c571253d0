"""Streams that correct and expire, batch by batch and across restarts."""

import os
import random
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

from panel_fixture import rows
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators.quality import latest_revision
from panelspark.plans import marts
from panelspark.sources import storage
from panelspark.sources.tables import PanelInputs
from panelspark.streaming import alerts, annual, revised, weekly


def arrivals(df, parts, by_time):
    """``df`` split into arrivals, in order of report time or at random."""
    if not by_time:
        return [df.filter(F.abs(F.xxhash64(*df.columns)) % parts == i) for i in range(parts)]
    cuts = df.select(F.percentile_approx("reported_at", [i / parts for i in range(1, parts)])).first()[0]
    at = F.col("reported_at")
    bounds = [None, *cuts, None]
    return [df.filter((F.lit(True) if a is None else at > F.lit(a))
                      & (F.lit(True) if b is None else at <= F.lit(b)))
            for a, b in zip(bounds, bounds[1:])]


def test_replaced_reports_no_longer_count(spark, data_root, workdir):
    """Any order of arrival: after every batch and restart only latest versions count."""
    inputs = PanelInputs.load(spark, os.path.join(data_root, "sf0.001"))
    reports = inputs.payroll.filter("payroll_year < 2004")
    # A newer version moves one report to another industry and year and takes its value.
    moved = reports.filter("id % 50 = 0").withColumns({
        "industry_branch_code": F.lit("IB02"), "payroll_year": F.lit(1999),
        "value": F.lit(None).cast("double"),
        "reported_at": F.col("reported_at") + F.make_dt_interval(F.lit(9000))})
    seen = None
    for n, part in enumerate(arrivals(reports.union(moved), 3, by_time=False)):
        part.coalesce(1).write.parquet(f"{workdir}/in/part={n}")
        source = annual.stream_source(spark, f"{workdir}/in/*", schemas.PAYROLL)
        revised.stream_revised_wages(spark, source, inputs, f"{workdir}/out")
        seen = part if seen is None else seen.union(part)
        expected = marts.annual_wages(latest_revision(seen), inputs.industry_branches,
                                      inputs.payroll_value_types, inputs.payroll_calculations)
        got = storage.read_published(spark, f"{workdir}/out/wages", annual.ANNUAL_WAGES)
        assert rows(got) == rows(expected)
    assert got.filter("year = 1999 AND avg_wage IS NULL").count() == 1


def test_each_alert_is_given_once_and_old_weeks_are_forgotten(spark, data_root, workdir):
    full = spark.read.schema(schemas.FOOD_PRICES).parquet(
        os.path.join(data_root, "sf0.001", "food_prices.parquet")).filter(
        "category_code < 112000 OR category_code = 470101")
    given = 0
    for n, part in enumerate(arrivals(full, 3, by_time=True)):
        part.coalesce(1).write.parquet(f"{workdir}/in/part={n}")
        source = annual.stream_source(spark, f"{workdir}/in/*", schemas.FOOD_PRICES)
        alerts.stream_price_alerts(spark, source, f"{workdir}/out")
        total = storage.read_all_published(spark, f"{workdir}/out/alerts", alerts.ALERTS)
        assert total.count() >= given
        given = total.count()
    assert total.distinct().count() == given > 0

    classified = weekly.classify(full)
    everything = alerts.rises(alerts.with_base(alerts.week_sums(classified.filter("on_time"))))
    assert rows(alerts.alerts_so_far(spark, f"{workdir}/out")) == rows(everything)
    late = spark.read.parquet(f"{workdir}/out/late/version-*")
    assert late.count() == classified.filter("NOT on_time").count()
    kept = storage.read_published(spark, f"{workdir}/out/cells", alerts.CELLS)
    assert kept.groupBy("category_code", "region_code").count().agg(F.max("count")).first()[0] <= 8


def test_rises_compare_rounded_means_exactly_and_skip_weeks_clearly_below(spark):
    """Made-up sums around the limit, beside empty, negative and very large ones."""
    rng, week = random.Random(5), datetime(2020, 1, 6)
    sums = [(None, 0, Decimal(5), 1), (Decimal(5), 1, None, None), (Decimal(5), 1, None, 0),
            (Decimal(5), 1, Decimal(0), 3), (Decimal(-4), 1, Decimal(-5), 1), (Decimal(11), 1, Decimal(10), 1),
            (Decimal("9999999999999.99"), 1, Decimal("9090909090909.08"), 1)]
    for _ in range(3000):
        n, base_n, base = rng.randint(1, 7), rng.randint(1, 7), rng.randint(0, rng.choice([60, 90000]))
        sums.append((Decimal(base * 11 + rng.randint(-25, 25)) * n / 10000, n, Decimal(base) * base_n / 1000, base_n))
    expected = []
    for i, (units, n, base_units, base_n) in enumerate(sums):
        if units is not None and base_units is not None:
            price, base = (Decimal(t / c).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
                           for t, c in ((units, n), (base_units, base_n)))
            if base > 0 and price * 100 > base * 110:
                expected.append((i, float(price), float(base)))
    # No exact mean can be taken of this sum: it is only passed over as no rise.
    sums.append((Decimal(10) ** 24, 1, Decimal(10) ** 25, 1))
    weeks = spark.createDataFrame(
        [(i, "R1", week, *s) for i, s in enumerate(sums)],
        "category_code INT, region_code STRING, week_start TIMESTAMP_NTZ, units DECIMAL(38,12), n BIGINT,"
        " base_units DECIMAL(38,12), base_n BIGINT")
    got = alerts.rises(weeks)
    assert 300 < len(expected) < 2700
    assert rows(got.select("category_code", "price", "base_price")) == rows(spark.createDataFrame(expected))
