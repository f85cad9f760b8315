"""History profiling and place matching against plain Python over the same typed rows."""

from __future__ import annotations

import collections
import os

from cantonal.plans.history import history_from_lines
from cantonal.plans.places import unmatched_places
from cantonal.plans.profiling import history_null_profile
from cantonal.sources.history import FIELDS


def test_null_profile_before_and_after(spark, odd):
    history = history_from_lines(spark, odd)
    rows = [tuple(r) for r in history.select(*FIELDS).collect()]
    complete = [r for r in rows if all(v is not None for v in r)]
    got = {(r.stage, r.column): (r.data_type, r.non_null, r.nulls) for r in history_null_profile(history).collect()}
    types = dict(history.select(*FIELDS).dtypes)
    for i, c in enumerate(FIELDS):
        before = sum(1 for r in rows if r[i] is not None)
        assert got[("before", c)] == (types[c], before, len(rows) - before)
        assert got[("after", c)] == (types[c], len(complete), 0)


def test_unmatched_places(spark, odd):
    history = history_from_lines(spark, odd)
    population = spark.read.parquet(os.path.join(odd, "population.parquet"))
    shapes = spark.read.parquet(os.path.join(odd, "canton_shapes.parquet"))
    counts = collections.Counter(
        (r.province, r.canton) for r in history.select("province", "canton").collect()
        if r.province is not None and r.canton is not None
    )
    pop = {(r.province, r.canton) for r in population.collect()}
    shp = {(r.province, r.canton) for r in shapes.collect()}
    want = {(p, c, "population", n) for (p, c), n in counts.items() if (p, c) not in pop}
    want |= {(p, c, "shapes", n) for (p, c), n in counts.items() if (p, c) not in shp}
    got = {tuple(r) for r in unmatched_places(history, population, shapes).collect()}
    assert got == want and len(want) > 0


def test_history_duplicates_against_counter(spark, odd):
    from cantonal.operators.profile import duplicate_rows

    history = history_from_lines(spark, odd)
    rows = [tuple(r) for r in history.select(*FIELDS).collect()]
    counts = collections.Counter(rows)
    want = sorted((r + (n,) for r, n in counts.items() if n > 1 for _ in range(n)), key=str)
    got = sorted((tuple(r) for r in duplicate_rows(history, FIELDS).collect()), key=str)
    assert got == want and len(want) > 0


def test_province_box_stats_against_numpy(spark, odd):
    import numpy as np

    from cantonal.plans.profiling import province_box_stats
    from cantonal.sources.history import drop_incomplete

    history = history_from_lines(spark, odd)
    sums = collections.defaultdict(lambda: [0.0, 0.0])
    for r in drop_incomplete(history).select("province", "total_purchases", "total_sales").collect():
        sums[r.province][0] += float(r.total_purchases)
        sums[r.province][1] += float(r.total_sales)
    got = {r.measure: r for r in province_box_stats(history).collect()}
    for i, measure in enumerate(["total_purchases", "total_sales"]):
        v = np.array(sorted(s[i] for s in sums.values()))
        q1, med, q3 = (float(np.quantile(v, p)) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[measure]
        assert abs(r.q1 - q1) < 1e-3 and abs(r.median - med) < 1e-3 and abs(r.q3 - q3) < 1e-3
        inner_low = [x for x in v if lo <= x <= q1]
        inner_high = [x for x in v if q3 <= x <= hi]
        assert abs(r.whisker_low - (min(inner_low) if inner_low else q1)) < 1e-3
        assert abs(r.whisker_high - (max(inner_high) if inner_high else q3)) < 1e-3
        assert np.allclose(r.outliers, [x for x in v if x < lo or x > hi])
