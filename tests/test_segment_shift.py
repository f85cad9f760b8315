"""Segments of two years against NumPy, from the rows of the history and the stored model."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from cantonal.plans.history import cleaned_history
from cantonal.plans.segment_shift import MODEL_SCHEMA, segment_shift
from cantonal.schema import MEASURES
from cantonal.session import table


def test_later_year_is_placed_by_the_stored_model(spark, odd, tmp_path):
    history, path = cleaned_history(spark, odd).cache(), str(tmp_path / "model")
    got = {(r.province, r.canton): r for r in segment_shift(history, table(spark, odd, "population"), path).collect()}

    people = defaultdict(int)
    for r in table(spark, odd, "population").collect():
        people[r.province, r.canton] = max(people[r.province, r.canton], r.population or 0)
    sums = {2020: defaultdict(lambda: np.zeros(9)), 2021: defaultdict(lambda: np.zeros(9))}
    for r in history.collect():
        if r.year in sums and people.get((r.province, r.canton), 0) > 0:
            sums[r.year][r.province, r.canton] += [float(r[m]) for m in MEASURES]
    rates = {y: {p: v * 10000 / people[p] for p, v in by.items()} for y, by in sums.items()}
    assert set(got) == set(rates[2020]) | set(rates[2021])

    x = np.array(list(rates[2020].values()))
    mean, sd = x.mean(axis=0), x.std(axis=0)
    values, vectors = np.linalg.eigh(np.cov(((x - mean) / sd).T))
    axes = vectors[:, np.argsort(values)[::-1][:2]]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    scores = {y: {p: (v - mean) / sd @ axes for p, v in by.items()} for y, by in rates.items()}
    centers = [np.mean([scores[2020][p] for p in got if got[p].cluster_2020 == c], axis=0) for c in range(3)]
    for place, r in got.items():
        for year in (2020, 2021):
            if place not in scores[year]:
                assert r[f"pc1_{year}"] is None and r[f"cluster_{year}"] is None and r.moved is None
                continue
            assert np.allclose([r[f"pc1_{year}"], r[f"pc2_{year}"]], scores[year][place], atol=1e-6)
            gaps = [np.linalg.norm(scores[year][place] - c) for c in centers]
            assert r[f"cluster_{year}"] == int(np.argmin(gaps))
        if r.moved is not None:
            assert r.moved == (r.cluster_2020 != r.cluster_2021)
    model = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    assert len(model) == 1 and np.allclose([c.scores for c in model[0].clusters], centers)
