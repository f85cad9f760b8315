"""Costly steps: parsers that the JVM compiles, topics and extracts that are parsed once, rows that aren't sorted by file."""

from __future__ import annotations

import re

import pytest

from cantonal.operators.quantiles import exact_quantiles
from cantonal.plans.history import read_history_table, write_history
from cantonal.plans.profiling import history_describe_job
from cantonal.schema import HISTORY_LINE_SCHEMA, MESSAGE_SCHEMA
from cantonal.sources.history import classify_history_lines
from cantonal.sources.messages import classify_messages
from cantonal.streaming import history_follow

#: Bytes from which on the JVM leaves a method to its interpreter.
HUGE_METHOD = 8000


def explained(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def fixed_plans(spark):
    """Plans as they will run, without the steps that Spark decides on later."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def stored(spark, path, schema):
    spark.createDataFrame([], schema).write.parquet(str(path))
    return spark.read.schema(schema).parquet(str(path))


def longest_method(df, capsys):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explained(df, capsys, "codegen"))))


def test_message_parser_is_compiled(spark, tmp_path, capsys, fixed_plans):
    messages = stored(spark, tmp_path / "messages", MESSAGE_SCHEMA)
    assert longest_method(classify_messages(messages), capsys) < HUGE_METHOD


def test_line_parser_is_compiled(spark, tmp_path, capsys, fixed_plans):
    lines = stored(spark, tmp_path / "lines", HISTORY_LINE_SCHEMA)
    assert longest_method(classify_history_lines(lines), capsys) < HUGE_METHOD


def test_describe_reads_parsed_measures(spark, tmp_path, capsys):
    # Made-up extract lines.
    raw = [bytearray(f"2020;1;A;AZUAY;CUENCA;{n};0;0;0;0;0;0;0;{n},5".encode()) for n in (1, 2, 3, 10)]
    lines = spark.createDataFrame([("a.csv", i, r) for i, r in enumerate(raw, 1)], HISTORY_LINE_SCHEMA)
    lines.write.parquet(str(tmp_path / "history_lines.parquet"))
    found = history_describe_job(spark, str(tmp_path))
    assert "history_lines" not in explained(found, capsys)
    first = found.first()
    assert (first["count"], first["mean"], first.q25, first.q50, first.q75) == (4, 4.0, 1.75, 2.5, 4.75)


def most_shuffled(node):
    """Rows of the largest shuffle in a plan that has run."""
    own = [node.metrics().apply("shuffleRecordsWritten").value()] if node.nodeName() == "Exchange" else []
    children = node.children()
    return max(own + [most_shuffled(children.apply(i)) for i in range(children.size())], default=0)


@pytest.mark.parametrize(("most", "median"), [(20_000, 9999.5), (9000, 9000.0)])
def test_quantiles_shuffle_few_values(spark, fixed_plans, most, median):
    # Distinct values, and the greater half of them the same.
    values = spark.range(0, 20_000, 1, 2).selectExpr("'x' AS column", f"CAST(least(id, {most}) AS double) AS value")
    found = exact_quantiles(values, [0.25, 0.5])
    assert {r.p: r.value for r in found.collect()} == {0.25: 4999.75, 0.5: median}
    assert 0 < most_shuffled(found._jdf.queryExecution().executedPlan()) < 1000


def test_lines_get_numbers_without_sorting_files(spark, tmp_path, capsys, fixed_plans):
    pieces = [("a.csv", 0, 0, b"x"), ("a.csv", 0, 1, b"y"), ("a.csv", 9, 0, b"z"), ("b.csv", 0, 0, b"x")]
    pieces = spark.createDataFrame(pieces, "file_name string, piece bigint, place int, raw binary")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = history_follow.number_lines(pieces, str(tmp_path / "counts"), 0)
        assert "SortMergeJoin" not in explained(lines, capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1)]


def test_numbered_lines_are_read_twice(spark, tmp_path):
    """Once to count them and once for themselves; files without new lines keep their count."""
    read = spark.sparkContext.accumulator(0)
    schema = "file_name string, piece bigint, place int, raw binary"

    def batch(rows):
        def counted(row):
            read.add(1)
            return row

        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)

    def numbers(rows, batch_id):
        lines = history_follow.number_lines(batch(rows), str(tmp_path / "counts"), batch_id)
        return sorted((r.file_name, r.line_no) for r in lines.collect())

    first = [("a", 0, 0, b"x"), ("a", 0, 1, b"y"), ("a", 9, 0, b"z"), ("b", 0, 0, b"x")]
    assert numbers(first, 0) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert read.value == 2 * len(first)
    # The same batch again, then one without the first file, then one with both.
    assert numbers(first, 0) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert numbers([("b", 5, 0, b"y"), ("b", 7, 0, b"z")], 1) == [("b", 2), ("b", 3)]
    assert numbers([("a", 20, 0, b"x"), ("b", 9, 0, b"x")], 2) == [("a", 4), ("b", 4)]


def test_lines_are_parsed_once_for_all_files_of_a_load(spark, tmp_path):
    target, parsed = str(tmp_path / "history"), spark.sparkContext.accumulator(0)

    def counted(row):
        parsed.add(1)
        return row

    for turn, known_files in enumerate(["replace", "grow", "keep"], 1):
        # Made-up extract lines.
        rows = [(f"{turn}.csv", i, bytearray(f"2020;1;A;AZUAY;CUENCA;{i};0;0;0;0;0;0;0;{i}".encode())) for i in (1, 2, 3)]
        lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), HISTORY_LINE_SCHEMA)
        write_history(classify_history_lines(lines), target, known_files=known_files)
        assert parsed.value == 3 * turn
    assert read_history_table(spark, target).count() == 9
