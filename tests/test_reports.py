"""Top-n with Other, shares, histograms and the dashboard panels."""

from __future__ import annotations

import collections
import decimal
from cantonal.plans.history import history_from_lines, records_by_year

D = decimal.Decimal


def test_records_by_year_brute_force(spark, odd):
    history = history_from_lines(spark, odd)
    years = collections.Counter(r.year for r in history.select("year").collect() if r.year is not None)
    ranked = sorted(years.items(), key=lambda kv: (-kv[1], kv[0]))
    want = [(y, False, i + 1, c) for i, (y, c) in enumerate(ranked[:5])]
    rest = sum(c for _, c in ranked[5:])
    if rest:
        want.append((None, True, None, rest))
    got = sorted((tuple(r) for r in records_by_year(history).collect()), key=lambda t: (t[1], t[2] or 0))
    assert got == want

