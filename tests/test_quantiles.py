"""Approximate quantiles checked against exact ranks computed by brute force."""

import os

from pyspark.sql import functions as F

from panelspark.plans import marts, wages
from panelspark.sources.tables import PanelInputs


def _rank_violations(values, approx, keys, target_col, value_col):
    """Rows whose reported value has no rank within 1 % of n of the target rank."""
    joined = approx.join(values, keys)
    ranks = joined.groupBy(*keys, target_col, "n", "q").agg(
        F.count_if(F.col(value_col) < F.col("q")).alias("below"),
        F.count_if(F.col(value_col) <= F.col("q")).alias("upto"))
    slack = F.col("n") * 0.01
    lo_ok = F.col("upto") >= F.floor(F.col(target_col) - slack)
    hi_ok = F.col("below") + 1 <= F.ceil(F.col(target_col) + slack)
    return ranks.filter(~(lo_ok & hi_ok) | (F.col("upto") == 0))


def test_approx_median_within_rank_error(spark, data_root):
    i = PanelInputs.load(spark, os.path.join(data_root, "sf0.01"))
    approx = wages.approx_median_wage(i.payroll, i.industry_branches, i.payroll_value_types,
                                      i.payroll_calculations)
    rows = marts.industry_rows(i.payroll, i.industry_branches, i.payroll_value_types,
                               i.payroll_calculations, "Average gross wage per employee",
                               "physical").filter(F.col("value").isNotNull())
    values = rows.select("industry_code", F.col("payroll_year").alias("year"), "value")
    approx = approx.select("industry_code", "year", "n", F.col("approx_median").alias("q"),
                           (F.col("n") / 2).alias("target"))
    assert _rank_violations(values, approx, ["industry_code", "year"], "target",
                            "value").count() == 0


def _python_median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    mid = len(vals) // 2
    if len(vals) % 2:
        return vals[mid]
    return 0.5 * vals[mid - 1] + 0.5 * vals[mid]


def test_exact_median_matches_brute_force(spark):
    import random

    from panelspark.operators.median import exact_median

    rnd = random.Random(7)
    data = []
    # One group holding most rows, with many distinct and many repeated values.
    data += [("hot", round(rnd.uniform(1000, 90000), 3)) for _ in range(3000)]
    data += [("hot", 42000.0)] * 500
    # Even and odd counts, negatives, zeros, nulls, a single value, tiny and huge values.
    data += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    data += [("odd", v) for v in (-5.0, 0.0, 0.0, 7.5, -0.25)]
    data += [("nulls", None), ("nulls", 3.25), ("nulls", None)]
    data += [("one", 12.34)]
    data += [("spread", v) for v in (1e-9, 2e-9, 1e12, 1e12 + 1, 5.0, 5.0000001)]
    data += [("close", v) for v in (100.0, 100.00000001, 100.00000002, 100.00000003)]
    data += [("none", None)]
    # A group whose key is null is a group like any other.
    data += [(None, 4.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(data, "g string, v double")
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(v)
    expected = {g: _python_median(vs) for g, vs in groups.items() if _python_median(vs) is not None}
    for frame in (df, df.repartition(9)):
        got = dict(tuple(r) for r in exact_median(frame, ["g"], "v").collect())
        assert got == expected
    spark_median = dict(tuple(r) for r in df.groupBy("g").agg(F.median("v")).collect()
                        if r[1] is not None)
    assert spark_median == expected


def test_quantiles_are_the_values_at_their_ranks(spark):
    from panelspark.operators.median import value_quantiles

    values = {"a": [3.0, 1.0, 2.0, 2.0, 9.0, 5.0, 5.0], None: [4.0], "b": []}
    rows = [(g, v) for g, vs in values.items() for v in (*vs, None)]
    got = value_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.1, 0.5, 0.9])
    assert {(r.g, r.fraction): (r.n, r["quantile"]) for r in got.collect()} == {
        ("a", 0.1): (7, 1.0), ("a", 0.5): (7, 3.0), ("a", 0.9): (7, 9.0),
        (None, 0.1): (1, 4.0), (None, 0.5): (1, 4.0), (None, 0.9): (1, 4.0)}
