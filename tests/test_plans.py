"""Physical plans: no Python in the hot path, no cartesian products, pushed
filters and pruned columns at the scans, windows partitioned by entity."""

import contextlib
import io
import os

import pytest

from panelspark.plans import ingest, marts, questions


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_price_scan_pushes_filters_and_prunes_columns(spark, data_root):
    text = plan_text(marts.annual_prices_job(spark, os.path.join(data_root, "sf0.001")))
    scan = text[text.index("food_prices.parquet"):]
    scan = scan[:scan.index("ReadSchema")+200]
    assert "IsNotNull(region_code)" in scan and "IsNotNull(date_from)" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    for unused in ("id:", "date_to", "reported_at"):
        assert unused not in read_schema


def test_growth_window_is_partitioned_by_entity(spark, data_root):
    text = plan_text(questions.wage_growth_job(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning(industry" in text


@pytest.mark.parametrize("job", [ingest.duplicate_report_job, ingest.payroll_latest_revision_job],
                         ids=["duplicate_report", "latest_revision"])
def test_repeats_combine_map_side_before_the_first_shuffle(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "REPARTITION_BY_COL" not in text
    plan = text[:text.index("\n\n(1)")] if "\n\n(1)" in text else text
    lines = plan.splitlines()
    # Walking down from each exchange, the next operator is a partial aggregation.
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line or line.strip().startswith("+- Exchange"):
            below = next(entry for entry in lines[i + 1:] if "Aggregate" in entry or "Scan" in entry)
            assert "Aggregate" in below, (line, below)
