"""Profiling operators: describe, quartiles, box plots, duplicates, null counts, positions."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np

from cantonal.operators.positions import assign_ids
from cantonal.operators.profile import box_stats, describe, duplicate_rows, null_profile
from cantonal.operators.quantiles import exact_quantiles, stack_columns
from cantonal.plans.profiling import DECLARATION_DESCRIBE_SQL, declaration_describe_job


def test_describe_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = describe(df, ["x"]).collect()[0]
    assert (r["count"], r["mean"], round(r["std"], 6)) == (4, 4.0, 4.082483)
    assert (r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (1.75, 2.5, 4.75, 1.0, 10.0)


def test_box_stats_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = box_stats(df, ["x"]).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (1.75, 2.5, 4.75, 1.0, 4.75, [10.0])


def test_exact_quantiles_against_numpy(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.gauss(0, 10), 3.0]) for _ in range(3000)]  # a third share one value
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    long = stack_columns(df, ["x"])
    got = {r.p: r.value for r in exact_quantiles(long, probs).collect()}
    for p in probs:
        assert abs(got[p] - float(np.quantile(values, p))) < 1e-9


def test_quantiles_of_odd_values(spark):
    nan = float("nan")
    columns = {"same": [7.0] * 40, "one": [5.0], "two": [-1.0, 1.0], "no": [None, None], "nan": [nan, nan, 1.0, 2.0, 3.0]}
    rows = [(name, v) for name, values in columns.items() for v in values if v is not None]
    long = spark.createDataFrame(rows, "column string, value double")
    got = {(r.column, r.p): r.value for r in exact_quantiles(long, [0.25, 0.5]).collect()}
    assert got == {
        ("same", 0.25): 7.0, ("same", 0.5): 7.0, ("one", 0.25): 5.0, ("one", 0.5): 5.0,
        ("two", 0.25): -0.5, ("two", 0.5): 0.0, ("nan", 0.25): 2.0, ("nan", 0.5): 3.0,
    }
    assert exact_quantiles(long.limit(0), [0.5]).collect() == []


def test_describe_matches_result_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW declarations AS SELECT * FROM '{os.path.join(odd, 'declarations.parquet')}'")
    want = {r[0]: r for r in con.execute(DECLARATION_DESCRIBE_SQL).fetchall()}
    for r in declaration_describe_job(spark, odd).collect():
        w = want[r["column"]]
        assert r["count"] == w[1]
        for got, exp in zip(list(r)[2:], w[2:]):
            assert abs(got - exp) <= 1e-6 * max(1.0, abs(exp))


def test_duplicates_keep_every_member(spark):
    rows = [("x", None)] * 2 + [("y", 1)] + [("z", 2)] * 25
    df = spark.createDataFrame(rows, "a string, b int")
    out = sorted((tuple(r) for r in duplicate_rows(df, ["a", "b"], chunk=4).collect()), key=str)
    assert out == sorted([("x", None, 2)] * 2 + [("z", 2, 25)] * 25, key=str)


def test_null_profile_counts(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (3, "b")], "i int, s string")
    got = {r.column: (r.data_type, r.non_null, r.nulls) for r in null_profile(df).collect()}
    assert got == {"i": ("int", 2, 1), "s": ("string", 2, 1)}


def test_ids_follow_the_order(spark):
    ids = random.Random(3).sample(range(10**12), 2000)
    df = spark.createDataFrame([(i,) for i in ids], "source_id long")
    got = {r.source_id: r.new_id for r in assign_ids(df, "source_id", 100).collect()}
    assert got == {s: 100 + i for i, s in enumerate(sorted(ids))}


def test_approximate_box_stats_stay_within_rank_bounds(spark, odd):
    import math

    from cantonal.plans.profiling import declaration_box_stats_approx_job
    from cantonal.schema import MEASURES

    con = duckdb.connect()
    path = os.path.join(odd, "declarations.parquet")
    for r in declaration_box_stats_approx_job(spark, odd).collect():
        assert r.measure in MEASURES
        values = sorted(float(v[0]) for v in con.execute(f"SELECT {r.measure} FROM '{path}' WHERE {r.measure} IS NOT NULL").fetchall())
        m = len(values)
        assert r["values"] == m
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = min(max(math.floor((p - 0.001) * m), 0), m - 1)
            hi = min(max(math.ceil((p + 0.001) * m) - 1, 0), m - 1)
            assert values[lo] <= q <= values[hi]
        iqr = r.q3 - r.q1
        low, high = r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr
        inside_low = [v for v in values if low <= v <= r.q1]
        inside_high = [v for v in values if r.q3 <= v <= high]
        assert r.whisker_low == (min(inside_low) if inside_low else r.q1)
        assert r.whisker_high == (max(inside_high) if inside_high else r.q3)
        assert r.outliers == sum(1 for v in values if v < low or v > high)
