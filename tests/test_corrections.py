"""Rows that the given tables lack: corrected files, odd line ends, damaged state. All made up here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cantonal.functions.money import decimal_comma
from cantonal.operators.profile import box_stats, describe
from cantonal.plans.history import load_extract_folder, read_history_table, valid_loads
from cantonal.schema import HISTORY_HEADER
from cantonal.sources.history import header_rows, read_with_header
from cantonal.sources.messages import classify_messages


def test_an_amount_ends_with_the_text(spark):
    rows = spark.createDataFrame([("9",), ("9\r",), ("9\n",)], "t string").select(decimal_comma(F.col("t"))).collect()
    assert [r[0] for r in rows] == [Decimal("9.00"), None, None]


def test_one_json_object_whatever_surrounds_it(spark):
    good = ['{"ANIO":2022}', '{"ANIO":2022}\n', ' \t{"ANIO":2022} ']
    bad = ['{"ANIO":2022}] junk }', '{"ANIO":2022}}', '{"ANIO":2022},"w":{}', '{"ANIO":2022},{}', "[{}]", "7", ""]
    rows = [(0, i, bytearray(v.encode())) for i, v in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    classified = classify_messages(frame, keep=["partition", "offset", "value"]).orderBy("offset").collect()
    assert [r.reason is None for r in classified] == [True] * len(good) + [False] * len(bad)


def test_a_corrected_file_replaces_all_of_its_rows(spark, tmp_path):
    folder, target = tmp_path / "in", str(tmp_path / "history")
    folder.mkdir()
    row = lambda year, amount="1": f"{year};1;A;P;C;{amount}" + ";0" * 8
    (folder / "a.csv").write_text("\n".join([";".join(HISTORY_HEADER), row(2020), row(2019), "junk"]))
    (folder / "b.csv").write_text(row(2020, "5"))
    load_extract_folder(spark, str(folder), target)
    (folder / "b.csv").unlink()  # made by this test
    (folder / "a.csv").write_text(row(2020, "2"))
    load_extract_folder(spark, str(folder), target)
    stored = read_history_table(spark, target).select("file_name", "year", "sales_12").collect()
    assert sorted(map(tuple, stored)) == [("a.csv", 2020, Decimal(2)), ("b.csv", 2020, Decimal(5))]
    assert valid_loads(spark.read.parquet(f"{target}/_rejects"), target).count() == 0


def test_header_names_say_where_fields_stand(spark):
    turned = [HISTORY_HEADER[1], HISTORY_HEADER[0], *HISTORY_HEADER[2:]]
    lines = [";".join(turned), "3;2020;A;P;C" + ";1" * 9, "no separator", ""]
    for encoding in ("latin-1", "utf-8"):
        rows = [("f", i + 1, bytearray(line.encode(encoding))) for i, line in enumerate(lines)]
        read = read_with_header(spark.createDataFrame(rows, "file_name string, line_no int, raw binary"))
        assert [(r.year, r.month) for r in header_rows(read).collect()] == [("2020", "3")]
        assert read.where("status = 'reject'").count() == 2


def test_measures_without_values_keep_their_row(spark):
    frame = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    assert [(r["column"], r["count"], r["mean"]) for r in describe(frame, ["a", "b"]).collect()] == [("a", 2, 2.0), ("b", 0, None)]
    assert [(r.measure, r.median, r.outliers) for r in box_stats(frame, ["a", "b"]).collect()] == [("a", 2.0, []), ("b", None, [])]
