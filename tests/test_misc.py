"""Expressions and small operators: periods, rates, derived totals, shapes, sampling, capture."""

from __future__ import annotations

import decimal
import json
import os

from pyspark.sql import functions as F

from cantonal.functions.periods import month_number, period
from cantonal.functions.rates import per_capita
from cantonal.operators.filters import exclude_value
from cantonal.operators.sampling import random_pick
from cantonal.plans.declarations import derived_totals

D = decimal.Decimal


def test_period_fields(spark):
    df = spark.createDataFrame([("2022", "3"), ("2022", "11"), ("2022", " 7 "), (None, "4"), ("2022", "x")], "y string, m string")
    got = [(r.n, r.p) for r in df.select(month_number(F.col("m")).alias("n"), period(F.col("y"), F.col("m")).alias("p")).collect()]
    assert got == [(3, "202203"), (11, "202211"), (7, "202207"), (4, None), (None, "20220x")]


def test_per_capita(spark):
    df = spark.createDataFrame([(D(500), 20000), (D(500), 0), (D(500), None)], "a decimal(18,2), p long")
    assert [r.r for r in df.select(per_capita(F.col("a"), F.col("p")).alias("r")).collect()] == [250.0, None, None]


def test_derived_totals(spark):
    df = spark.createDataFrame(
        [(1, D(10000), D(11000), D(20000), D(22000), D(1000), D(1), D(2)), (2, None, D(1), D(1), D(1), D(1), D(3), D(4))],
        "id long, sales_12 decimal(18,2), sales_0 decimal(18,2), purchases_12 decimal(18,2), purchases_0 decimal(18,2), "
        "purchases_rise decimal(18,2), total_purchases decimal(18,2), total_sales decimal(18,2)",
    )
    got = {r.id: (r.derived_total_purchases, r.derived_total_sales, r.total_sales) for r in derived_totals(df).collect()}
    assert got == {1: (D(43000), D(21000), D(2)), 2: (D(3), None, D(4))}


def test_exclude_value_keeps_nulls(spark):
    df = spark.createDataFrame([("2020",), ("scsc",), (None,)], "y string")
    assert sorted(exclude_value(df, "y", "scsc").collect(), key=str) == sorted([("2020",), (None,)], key=str)


def test_random_pick_counts_and_repeatability(spark, odd):
    decl = spark.read.parquet(os.path.join(odd, "declarations.parquet")).select("id", "province")
    sizes = {r.province: r["count"] for r in decl.groupBy("province").count().collect()}
    first = random_pick(decl, 5, "id", by=["province"], seed=4)
    picked = {}
    for r in first.collect():
        picked.setdefault(r.province, set()).add(r.id)
    assert {p: len(v) for p, v in picked.items()} == {p: min(5, n) for p, n in sizes.items()}
    again = {r.id for r in random_pick(decl.repartition(3), 5, "id", by=["province"], seed=4).collect()}
    assert again == set().union(*picked.values())


def test_float_amounts_round_half_up_to_cents(spark):
    import numpy as np

    from cantonal.functions.money import cents

    values = [0.015, 1.005, 2.675, 0.125, 131072.13, 9999999.99, -2.675, 1e7 + 0.005]
    df = spark.createDataFrame([(float(v),) for v in values], "x float")
    got = [r.c for r in df.select(cents(F.col("x")).alias("c")).collect()]
    want = [D(float(np.float32(v))).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP) for v in values]
    assert got == want


def test_work_dir_falls_back_to_the_warehouse():
    from cantonal.session import work_dir

    class Session:
        conf = {"spark.sql.warehouse.dir": "hdfs://shared/warehouse/"}
        sparkContext = None

    assert work_dir(Session()) == "hdfs://shared/warehouse/_work"
    Session.conf = {**Session.conf, "spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    assert work_dir(Session()) == "hdfs://shared/checkpoints"
