"""Properties of the panel operators on generated series."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.operators import panel

series = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(2000, 2012),
              st.one_of(st.none(), st.integers(0, 50).map(float))),
    min_size=1, max_size=30,
).map(lambda rs: list({(e, y): (e, y, v) for e, y, v in rs}.values()))


@settings(max_examples=8, deadline=None)
@given(series)
def test_period_change_pairs_consecutive_entries(spark, data):
    df = spark.createDataFrame(data, "entity string, year int, value double")
    got = panel.period_change(df.repartition(3), ["entity"], "year", "value", "py", "pv")
    got = sorted((r.entity, r.year, r.py) for r in got.collect())
    expected = []
    for e in sorted({d[0] for d in data}):
        years = sorted(d[1] for d in data if d[0] == e)
        expected += [(e, cur, prev) for prev, cur in zip(years, years[1:])]
    assert got == sorted(expected)


@settings(max_examples=5, deadline=None)
@given(series)
def test_missing_periods_are_the_inner_gaps(spark, data):
    df = spark.createDataFrame(data, "entity string, year int, value double")
    got = sorted(tuple(r) for r in panel.missing_periods(df, ["entity"], "year").collect())
    expected = []
    for e in sorted({d[0] for d in data}):
        years = {d[1] for d in data if d[0] == e}
        expected += [(e, y) for y in range(min(years) + 1, max(years)) if y not in years]
    assert got == sorted(expected)


def test_row_order_and_partitions_do_not_change_means(spark):
    data = [("x", 2000 + i % 5, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(data, "entity string, year int, value double")
    a = panel.cross_sectional_mean(df, "year", "value", "m").orderBy("year").collect()
    b = panel.cross_sectional_mean(df.repartition(11).orderBy(F.rand(1)), "year", "value",
                                   "m").orderBy("year").collect()
    assert [(r.year, round(r.m, 9)) for r in a] == [(r.year, round(r.m, 9)) for r in b]


samples = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
              st.one_of(st.none(),
                        st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
                        st.sampled_from([0.0, 1.5, 1.5000001, 1e-300]))),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(samples)
def test_exact_median_equals_sorted_middle(spark, data):
    from panelspark.operators.median import exact_median

    df = spark.createDataFrame(data, "g string, v double")
    got = {r[0]: r[1] for r in exact_median(df.repartition(4), ["g"], "v").collect()}
    expected = {}
    for g in {d[0] for d in data}:
        vals = sorted(d[1] for d in data if d[0] == g and d[1] is not None)
        if vals:
            m = len(vals) // 2
            expected[g] = vals[m] if len(vals) % 2 else 0.5 * vals[m - 1] + 0.5 * vals[m]
    assert got == expected


reports = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 3), st.integers(0, 4)),
    min_size=1, max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(reports)
def test_latest_revision_keeps_each_ids_newest_row(spark, data):
    from datetime import datetime

    from panelspark.operators import quality

    # Rows sharing (id, time) are copies, as report tables promise: the value follows from both.
    rows = [(i, float(i * 10 + t), datetime(2010 + t, 1, 1)) for i, t, _ in data]
    rows += [rows[k % len(rows)] for _, _, k in data]
    df = spark.createDataFrame(rows, "id bigint, value double, reported_at timestamp_ntz")
    got = sorted(tuple(r) for r in quality.latest_revision(df.repartition(3)).collect())
    newest = {}
    for r in rows:
        if r[0] not in newest or r[2] > newest[r[0]][2]:
            newest[r[0]] = r
    assert got == sorted(newest.values())
