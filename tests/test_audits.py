"""The capture audit, place name repair and yearly comparison against plain Python readings."""

from __future__ import annotations

import decimal
import json
import os

import duckdb
import pytest

from cantonal.plans.capture_audit import capture_audit, capture_audit_job, unreadable_messages
from cantonal.plans.history import year_on_year_trade
from cantonal.plans.places import place_name_repair
from cantonal.schema import DECLARATION_SCHEMA, MESSAGE_SCHEMA, WIRE_FIELDS
from cantonal.sources.messages import published_values


def _message(value):
    try:
        found = json.loads(value.decode("utf-8"), parse_float=decimal.Decimal)
    except (AttributeError, ValueError):
        return None
    return found if isinstance(found, dict) and type(found.get("CODIGO")) is int else None


def _states(declarations, messages):
    said = {}
    for partition, offset, value in messages:
        found = _message(value)
        if found:
            said.setdefault(found["CODIGO"], []).append(((partition, offset), found))
    oldest = min(said, default=0)
    states = {}
    for key in said.keys() | {k for k in declarations if k >= oldest}:
        row, several = declarations.get(key), sorted(said.get(key, []), key=lambda m: m[0])
        if not several:
            state = "missing"
        elif row is None:
            state = "unknown"
        elif any(m.get(wire) != v for _, m in several for (wire, _), v in zip(WIRE_FIELDS[1:], row)):
            state = "altered"
        elif len(several) > 1:
            state = "repeated"
        else:
            continue
        states[key] = (state, [place for place, _ in several])
    return states


def _found(audit):
    rows = audit.collect()
    states = {r.id: (r.state, [tuple(p) for p in r.positions]) for r in rows}
    assert len(states) == len(rows)
    return states


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_audit_equals_a_plain_reading(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    columns = ", ".join(c for _, c in WIRE_FIELDS)
    declared = duckdb.sql(f"SELECT {columns} FROM '{root}/declarations.parquet'").fetchall()
    messages = duckdb.sql(f"SELECT partition, \"offset\", value FROM '{root}/capture_messages.parquet'").fetchall()
    expected = _states({r[0]: r[1:] for r in declared}, set(messages))
    assert _found(capture_audit_job(spark, root)) == expected


def test_audit_compares_numbers_by_value(spark):
    # Made-up messages: the same values written otherwise, another type, a third decimal place.
    texts = ['{"CODIGO":1,"ANIO":2022.0,"EXPORTACIONES":1.5e1}', '{"CODIGO":2,"ANIO":"2022"}',
             '{"CODIGO":3,"ANIO":2022,"EXPORTACIONES":15.001}', '{"CODIGO":"4"}', "[]", None]
    rows = [(None, t and t.encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    amounts = [None, None, decimal.Decimal(15), *[None] * 6]
    declared = [(i, 2022, None, None, None, None, *amounts) for i in (1, 2, 3, 5)]
    declarations = spark.createDataFrame(declared, DECLARATION_SCHEMA)
    states = {k: v[0] for k, v in _found(capture_audit(declarations, published_values(messages))).items()}
    assert states == {2: "altered", 3: "altered", 5: "missing"}
    assert sorted(r.offset for r in unreadable_messages(messages).collect()) == [3, 4, 5]
    nothing = _found(capture_audit(declarations, published_values(messages.limit(0))))
    assert {k: v[0] for k, v in nothing.items()} == dict.fromkeys((1, 2, 3, 5), "missing")


def test_place_names_find_their_entry(spark):
    places = "province string, canton string"
    lookup = [("CAÑAR", "BIBLIÁN"), ("CAÃ\x91AR", "SUSCAL"), ("P", "SAN JOSÉ"), ("P", "SAN JOSE"), ("P", None)]
    spelled = {
        ("CAÑAR", "BIBLIÁN"): ("exact", "CAÑAR", "BIBLIÁN"),
        (" cañar", "Biblian "): ("repaired", "CAÑAR", "BIBLIÁN"),
        ("CANAR", "SUSCAL"): ("repaired", "CAÃ\x91AR", "SUSCAL"),
        ("P", "SAN JOSE"): ("exact", "P", "SAN JOSE"),
        ("P", "SAN  JOSE"): ("ambiguous", None, None),
        ("P", None): ("none", None, None),
        ("P", "東"): ("none", None, None),
    }
    named = spark.createDataFrame(list(spelled), places)
    found = place_name_repair(spark.createDataFrame(lookup + lookup, places), named, named).collect()
    assert len(found) == len(spelled)
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == spelled


def test_changes_reach_back_exactly_one_year(spark):
    rows = [(2019, 1, "P", 10, None), (2020, 1, "P", -20, 0), (2021, 1, "P", 5, 7), (2021, 1, "P", 5, None),
            (2023, 1, "P", 1, 1), (2021, 2, "P", 1, 1), (None, 1, "P", 1, 1), (2020, 1, None, 1, 1)]
    schema = "year int, month int, province string, total_purchases decimal(28,2), total_sales decimal(28,2)"
    rows = [(*r[:3], *[None if v is None else decimal.Decimal(v) for v in r[3:]]) for r in rows]
    found = {tuple(r[:2]): tuple(r[3:]) for r in year_on_year_trade(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        (2019, 1): (10, None, None, None),
        (2020, 1): (-20, 0, -300.0, None),
        (2021, 1): (10, 7, 150.0, None),
        (2021, 2): (1, 1, None, None),
        (2023, 1): (1, 1, None, None),
    }
