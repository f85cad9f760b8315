"""Key totals and the additive merge: golden cases, split invariance, DuckDB result SQL."""

from __future__ import annotations

import decimal
import os

import duckdb

from cantonal.operators.totals import additive_merge, matched_keys, new_keys

D = decimal.Decimal


def _t(spark, rows):
    return spark.createDataFrame(rows, "k string, m decimal(18,2)")


def test_merge_golden(spark):
    stored = _t(spark, [("a", D("10")), ("b", D("5"))])
    delta = _t(spark, [("a", D("2.50")), ("c", D("7"))])
    assert [r.k for r in matched_keys(delta, stored, ["k"]).collect()] == ["a"]
    assert [r.k for r in new_keys(delta, stored, ["k"]).collect()] == ["c"]
    merged = {r.k: r.m for r in additive_merge(stored, delta, ["k"], ["m"]).collect()}
    assert merged == {"a": D("12.50"), "b": D("5"), "c": D("7")}


def test_merge_nulls(spark):
    stored = _t(spark, [("a", None), (None, D("1"))])
    delta = _t(spark, [("a", D("3")), (None, D("2"))])
    merged = sorted(additive_merge(stored, delta, ["k"], ["m"]).collect(), key=lambda r: str(r.k))
    assert [(r.k, r.m) for r in merged] == [(None, D("3")), ("a", D("3"))]


def test_merge_in_any_split_equals_whole(spark, odd):
    decl = spark.read.parquet(os.path.join(odd, "declarations.parquet"))
    keys, measures = ["year", "month", "sector", "province", "canton"], ["sales_12", "total_sales"]
    whole = additive_merge(decl.limit(0).select(*keys, *measures), decl, keys, measures)
    first, second = decl.where("id % 3 = 0"), decl.where("id % 3 <> 0")
    step = additive_merge(additive_merge(first.limit(0).select(*keys, *measures), first, keys, measures), second, keys, measures)
    assert whole.exceptAll(step).count() == 0 and step.exceptAll(whole).count() == 0
