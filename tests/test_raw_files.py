"""Raw CSV files: line numbers over several splits, reloading, and the analysis' own column orders."""

from __future__ import annotations

import decimal
import random

from cantonal.plans.history import load_extract_folder, read_history_table
from cantonal.plans.segmentation import canton_rates_from_files
from cantonal.schema import HISTORY_HEADER
from cantonal.sources.analysis import read_extracts
from cantonal.sources.history import read_extract_lines

HEADER = ";".join(HISTORY_HEADER).encode("latin-1")


def test_lines_keep_bytes_and_numbers_over_splits(spark, tmp_path):
    # Made-up bytes: Latin-1 and UTF-8 letters, lone carriage returns, empty lines.
    draw = random.Random(1)
    expected = {}
    for name in ["a - copia.csv", "ñ+b%20.csv", "no end.csv", "empty line.csv"]:
        lines = [bytes(draw.choices(b"ab;\r\xf1\xc3\x91", k=draw.randrange(50))) for _ in range(500)] + [b"x"]
        lines = [b""] if name == "empty line.csv" else lines
        (tmp_path / name).write_bytes(b"\n".join(lines) + (b"" if name == "no end.csv" else b"\n"))
        expected |= {(name, i): line for i, line in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = read_extract_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == len(expected)
    assert {(r.file_name, r.line_no): bytes(r.raw) for r in found} == expected


def test_a_file_with_only_its_header_replaces_the_earlier_one(spark, tmp_path):
    row = b"2020;3;G;P;C;1;2;3;4;5;6;7;8;9"
    target = str(tmp_path / "history")
    for load, files in enumerate([{"a.csv": [HEADER, row], "b.csv": [HEADER, row, b"junk"]}, {"b.csv": [HEADER]}]):
        folder = tmp_path / str(load)
        folder.mkdir()
        for name, lines in files.items():
            (folder / name).write_bytes(b"\n".join(lines))
        load_extract_folder(spark, str(folder), target)
    assert [(r.file_name, r.line_no) for r in read_history_table(spark, target).collect()] == [("a.csv", 2)]


def test_canton_rates_with_columns_in_any_order(spark, tmp_path):
    extracts, census = tmp_path / "extracts", tmp_path / "census"
    extracts.mkdir(), census.mkdir()
    values = dict(zip(HISTORY_HEADER, ["2020", "1", "G", "CAÑAR", "BIBLIÁN", *["10,50"] * 9]))

    def line(order, **changed):
        return ";".join((values | {"NOTA": ""} | changed)[h] for h in order)

    turned = ["NOTA", *reversed(HISTORY_HEADER)]
    bad = [line(turned, EXPORTACIONES="1.234,50"), line(turned, MES=""), line(turned) + ";", "", ";".join(turned)]
    texts = {
        "a.csv": [";".join(HISTORY_HEADER), line(HISTORY_HEADER), line(HISTORY_HEADER, CANTON="OTHER")],
        "b.csv": [";".join(turned), line(turned, EXPORTACIONES="-3.5"), *bad],
    }
    for name, lines in texts.items():
        (extracts / name).write_bytes("\r\n".join(lines).encode("latin-1"))
    places = ["CANTON;X;POBLACION;PROVINCIA", "BIBLIÁN;;2000;CAÑAR", "BIBLIÁN;;1000;CAÑAR", "OTHER;;0;CAÑAR", "C;;;P"]
    (census / "c.csv").write_bytes("\n".join(places).encode("latin-1"))

    (rates,) = canton_rates_from_files(spark, str(extracts), str(census)).collect()
    assert (rates.province, rates.canton, rates.population) == ("CAÑAR", "BIBLIÁN", 2000)
    assert (rates.sales_12_rate, rates.exports_rate) == (105.0, 35.0)
    counted, rejects = read_extracts(spark, str(extracts))
    assert sorted((r.file_name, r.line_no) for r in rejects.collect()) == [("b.csv", n) for n in range(3, 8)]
    assert sum(r.exports for r in counted.collect()) == decimal.Decimal("17.50")
