"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from cantonal.plans import declarations, places, profiling

CASES = [
    (declarations.DERIVED_TOTALS_SQL, declarations.derived_totals_job),
    (declarations.PERIOD_FIELDS_SQL, declarations.period_fields_job),
    (places.PLACE_DIMENSION_SQL, places.place_dimension_job),
    (places.PROVINCE_POPULATION_SQL, places.province_population_job),
    (profiling.DECLARATION_NULL_PROFILE_SQL, profiling.declaration_null_profile_job),
]


def _norm(row):
    return tuple(float(x) if isinstance(x, decimal.Decimal) else x for x in row)


@pytest.mark.parametrize("sql,job", CASES, ids=[c[1].__name__ for c in CASES])
def test_matches_duckdb(spark, odd, sql, job):
    con = duckdb.connect()
    for name in ("declarations", "opening_totals", "canton_lookup", "population"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(odd, name + '.parquet')}'")
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=str)
    got = sorted((_norm(tuple(r)) for r in job(spark, odd).collect()), key=str)
    assert got == want
