"""Extract-line parsing: golden lines and a brute-force parse of the dirty extracts."""

from __future__ import annotations

import decimal
import os
import re

import duckdb

from cantonal.plans.history import history_load_job
from cantonal.schema import HISTORY_HEADER, HISTORY_LINE_SCHEMA
from cantonal.sources.history import classify_history_lines, header_rows, read_with_header

D = decimal.Decimal
AMOUNT = re.compile(r"^-?[0-9]+(,[0-9]{1,2})?$")
INTEGER = re.compile(r"^-?[0-9]+$")


def _lines(spark, raws):
    return spark.createDataFrame([("f.csv", i + 1, r) for i, r in enumerate(raws)], HISTORY_LINE_SCHEMA)


def test_latin1_line_with_decimal_comma(spark):
    line = "2020;3;G;CAÑAR;AZOGUES;12,50;0;1;2;3;4;5;6;7".encode("latin-1")
    header = ";".join(["AÑO"] + ["x"] * 13).encode("latin-1")
    out = {r.line_no: r for r in classify_history_lines(_lines(spark, [header, line, b"", b"1.234,5"])).collect()}
    assert out[1].status == "skip" and out[3].status == "skip"
    assert out[2].status == "row" and out[2].province == "CAÑAR" and out[2].sales_12 == D("12.50")
    assert out[4].status == "reject"


def test_thousands_dot_rejected(spark):
    line = b"2020;3;G;P;C;1.234,50;0;1;2;3;4;5;6;7\r"
    out = classify_history_lines(_lines(spark, [line])).collect()[0]
    assert out.status == "reject" and "sales_12" in out.reason


def test_header_reading_keeps_text_and_reads_point_decimals(spark):
    header = ";".join(HISTORY_HEADER).encode("latin-1")
    rows = [header, b"2020;03;G;P;C;12,5;0;1;2;3;4;5;6;7", header, b"2020;3;G;P;C;1.234,50;0;1;2;3;4;5;6;7", b""]
    out = {r.line_no: r for r in read_with_header(_lines(spark, rows)).collect()}
    assert out[1].status == "skip"
    assert out[2].status == "row" and out[2].month == "03" and out[2].sales_12 == D("12.5")
    assert out[3].status == "reject" and out[4].status == "reject" and out[5].status == "reject"
    assert header_rows(read_with_header(_lines(spark, rows))).count() == 1


def _brute(path):
    rows = duckdb.connect().execute(f"SELECT file_name, line_no, raw FROM '{path}'").fetchall()
    out = {}
    for f, n, raw in rows:
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        if text == "" or text.split(";")[0] == "AÑO":
            continue
        parts = text.split(";")
        if len(parts) != 14:
            continue
        vals, ok = [], True
        for i, p in enumerate(parts):
            if p == "":
                vals.append(None)
            elif i < 2:
                ok &= bool(INTEGER.match(p)) and -(2**31) <= int(p) < 2**31
                vals.append(int(p) if ok else None)
            elif i < 5:
                vals.append(p)
            else:
                ok &= bool(AMOUNT.match(p))
                vals.append(D(p.replace(",", ".")).quantize(D("0.01")) if ok else None)
        if ok:
            out[(f, n)] = tuple(vals)
    return out


def test_dirty_extracts_match_brute_force(spark, odd):
    want = _brute(os.path.join(odd, "history_lines.parquet"))
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in history_load_job(spark, odd).collect()}
    assert got == want


def test_extract_folder_load_and_reload_replaces(spark, tmp_path):
    from cantonal.plans.history import load_extract_folder, read_history_table

    folder = tmp_path / "extracts"
    folder.mkdir()
    header = ";".join(["AÑO", "MES", "CODIGO_SECTOR_N1", "PROVINCIA", "CANTON"] + ["m"] * 9)
    # Made-up extract lines for the test: one Latin-1 file with a CRLF ending, one UTF-8 file.
    one = header + "\r\n2020;1;A;CAÑAR;X;1,5;0;0;0;0;0;0;0;1,5\r\nscsc\r\n"
    two = header + "\n2021;2;B;P;Y;2;0;0;0;0;0;0;0;2\n"
    (folder / "ventas_2020_00001.csv").write_bytes(one.encode("latin-1"))
    (folder / "ventas_2021_00002.csv").write_bytes(two.encode("utf-8"))
    target = str(tmp_path / "history")
    load_extract_folder(spark, str(folder), target)
    rows = {(r.file_name, r.line_no): r for r in read_history_table(spark, target).collect()}
    assert set(rows) == {("ventas_2020_00001.csv", 2), ("ventas_2021_00002.csv", 2)}
    assert rows[("ventas_2020_00001.csv", 2)].province == "CAÑAR"
    assert rows[("ventas_2020_00001.csv", 2)].sales_12 == D("1.50")
    rejects = spark.read.parquet(target + "/_rejects").collect()
    assert [(r.file_name, r.line_no) for r in rejects] == [("ventas_2020_00001.csv", 3)]
    load_extract_folder(spark, str(folder), target)
    assert read_history_table(spark, target).count() == 2


def test_header_reading_matches_brute_force(spark, odd):
    from decimal import InvalidOperation

    from cantonal.plans.history import history_header_read_job

    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, raw FROM '{os.path.join(odd, 'history_lines.parquet')}'"
    ).fetchall()
    want = {}
    for f, n, raw in rows:
        text = raw.decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        parts = text.split(";")
        if n == 1 or text == "" or (len(parts) > 2 and parts[1] == "MES" and parts[2] == "CODIGO_SECTOR_N1"):
            continue
        if len(parts) != 14:
            continue
        vals, ok = [], True
        for i, p in enumerate(parts):
            if p == "":
                vals.append(None)
            elif i < 5:
                vals.append(p)
            else:
                try:
                    vals.append(D(p.replace(",", ".")).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP))
                except InvalidOperation:
                    ok = False
        if ok:
            want[(f, n)] = tuple(vals)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in history_header_read_job(spark, odd).collect()}
    assert got == want
