"""Dashboard panels, history totals and rates against sums made in plain Python."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

from cantonal.plans import history as h
from cantonal.plans.places import province_per_capita_rates_job
from cantonal.plans.profiling import history_describe_job
from cantonal.schema import KEYS, MEASURES


def add(a, b):
    return b if a is None else a if b is None else a + b


def sums(rows, keys, measures):
    """Key -> [row count, sum of the non-null values of each measure or None]."""
    out = {}
    for r in rows:
        slot = out.setdefault(tuple(r[k] for k in keys), [0] + [None] * len(measures))
        slot[0] += 1
        slot[1:] = [add(s, r[m]) for s, m in zip(slot[1:], measures)]
    return out


def top(groups, n, by):
    """The n greatest groups by value ``by`` (nulls last, then by key) and all others together."""
    found = {k: v for k, v in groups.items() if None not in k}
    ranked = sorted(found, key=lambda k: (found[k][by] is None, -(found[k][by] or 0), k))
    rest = None
    for k in ranked[n:]:
        rest = found[k] if rest is None else [add(a, b) for a, b in zip(rest, found[k])]
    return {**{k[0]: found[k] for k in ranked[:n]}, **({} if rest is None else {None: rest})}


def listed(df, key, *values):
    rows = df.collect()
    assert all(r.is_other == (r[key] is None) for r in rows)
    return {r[key]: [r[v] for v in values] for r in rows}


@pytest.fixture(scope="module")
def history(spark, odd):
    rows = h.history_from_lines(spark, odd).persist()
    yield rows
    rows.unpersist()


TRADE = ["total_purchases", "total_sales"]


def test_history_panels(history):
    rows = history.collect()
    years = sums(rows, ["year"], TRADE)
    assert listed(h.history_summary(history), "year", "records", *TRADE) == top(years, 5, 0)
    shown = {k: v for k, v in years.items() if k[0] in (2020, 2021)}
    want = {k: v[1:] for k, v in top(shown, 2, 1).items()}
    assert listed(h.amounts_by_year(history), "year", *TRADE) == want
    provinces = top(sums(rows, ["province"], []), 5, 0)
    got = listed(h.record_share_by_province(history), "province", "records", "share")
    everything = sum(v[0] for v in provinces.values())
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in provinces.items()}
    assert all(abs(share - 100 * n / everything) < 1e-9 for n, share in got.values())


def test_totals_and_rates_of_complete_rows(spark, odd, history):
    rows = [r for r in history.collect() if all(r[c] is not None for c in [*KEYS, *MEASURES])]
    jobs = {("province", "canton"): h.canton_totals_job, ("province",): h.province_totals_job, ("year",): h.year_totals_job}
    for keys, job in jobs.items():
        want = {k: v[1:] for k, v in sums(rows, keys, MEASURES).items()}
        assert {tuple(r[k] for k in keys): [r[m] for m in MEASURES] for r in job(spark, odd).collect()} == want

    people = collections.defaultdict(lambda: None)
    for r in spark.read.parquet(os.path.join(odd, "population.parquet")).collect():
        people[r.province] = add(people[r.province], r.population)
    provinces = {k: v[1:] for (k,), v in sums(rows, ["province"], MEASURES).items() if k in people}
    rates = {r.province: r for r in province_per_capita_rates_job(spark, odd).collect()}
    assert rates.keys() == provinces.keys()
    for name, r in rates.items():
        assert r.population == people[name]
        want = [float(v) * 10000 / r.population if r.population else None for v in provinces[name]]
        assert r.rates == pytest.approx(want)

    for r in history_describe_job(spark, odd).collect():
        values = np.array([float(row[r.column]) for row in rows])
        want = [len(values), values.mean(), values.std(ddof=1), values.min(), *np.percentile(values, [25, 50, 75]), values.max()]
        assert list(r)[1:] == pytest.approx(want)
