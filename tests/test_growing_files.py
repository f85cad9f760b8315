"""Following extract files into a history table that other loads write to as well."""

from __future__ import annotations

import random

import pytest

from cantonal.plans.history import load_extract_folder, merge_loads, read_history_table, valid_loads, write_history
from cantonal.sources.history import classify_history_lines
from cantonal.sources.growing_files import GrowingFilesReader
from cantonal.streaming.history_follow import start_growing_follow, start_history_follow


def line(year, canton):
    """A made-up extract line."""
    return f"{year};1;A;CAÑAR;{canton};1,5;0;0;0;0;0;0;0;1,5"


def rows(spark, target):
    return sorted((r.file_name, r.line_no, r.year, r.canton) for r in read_history_table(spark, target).collect())


def follow(spark, folder, target, checkpoint):
    start_growing_follow(spark, str(folder), str(target), str(checkpoint), available_now=True).awaitTermination()


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_pieces_hold_every_finished_line_once(tmp_path, monkeypatch, split_bytes):
    monkeypatch.setattr("cantonal.sources.growing_files.LOOK_BACK", 3)
    text = "é;1\n\nlong line ñ\r\n\nlast\nunfinished".encode()
    reader, path = GrowingFilesReader({"path": str(tmp_path), "splitbytes": str(split_bytes)}), tmp_path / "sub" / "a.csv"
    path.parent.mkdir()
    found, offset = [], reader.initialOffset()
    for end in (0, 1, 2, 5, 5, 20, len(text)):
        path.write_bytes(text[:end])
        now = reader.latestOffset()
        for piece in reader.partitions(offset, now):
            found += [raw for _, _, _, raw in reader.read(piece)]
        offset = now
    assert found == text.split(b"\n")[:-1]


def test_growing_files_join_bulk_loads(spark, tmp_path):
    bulk, folder, target = tmp_path / "bulk", tmp_path / "landing", tmp_path / "history"
    bulk.mkdir()
    (bulk / "a.csv").write_text("\n".join([line(2020, "OLD1"), line(2020, "OLD2")]))
    load_extract_folder(spark, str(bulk), str(target))
    old = rows(spark, str(target))
    assert len(old) == 2
    files = {
        "1/a.csv": "\n".join(["AÑO;x", line(2020, "ÑA"), "", line(2021, "B"), "too;short", line(2021, "C"), ""]).encode(),
        "2/a.csv": "\n".join([*[line(2021, f"D{i}") for i in range(9)], line(2021, "unfinished")]).encode("latin-1"),
    }
    expected = sorted(old + [("1/a.csv", n, y, c) for n, y, c in [(2, 2020, "ÑA"), (4, 2021, "B"), (6, 2021, "C")]]
                      + [("2/a.csv", i + 1, 2021, f"D{i}") for i in range(9)])
    rng, written = random.Random(3), dict.fromkeys(files, 0)
    for step in range(4):
        if step in (2, 3):
            # Merging loads in between changes no row.
            before = rows(spark, str(target))
            assert merge_loads(spark, str(target))
            assert merge_loads(spark, str(target)) is None
            assert rows(spark, str(target)) == before
        for name, content in files.items():
            written[name] = len(content) if step == 3 else rng.randrange(written[name], len(content))
            path = folder / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content[: written[name]])
        # From the third step on, a new checkpoint reads everything again.
        follow(spark, folder, target, tmp_path / ("first" if step < 2 else "second"))
    assert rows(spark, str(target)) == expected
    rejects = valid_loads(spark.read.parquet(f"{target}/_rejects"), str(target)).collect()
    assert [(r.file_name, r.line_no, r.text) for r in rejects] == [("1/a.csv", 5, "too;short")]


def landed(spark, folder, name, cantons):
    lines = [(name, i + 1, bytearray(line(2021, c).encode())) for i, c in enumerate(cantons)]
    spark.createDataFrame(lines, "file_name string, line_no int, raw binary").write.mode("append").parquet(str(folder))


def test_loads_of_different_writers_stay(spark, tmp_path):
    bulk, landing, target = tmp_path / "bulk", tmp_path / "landing", str(tmp_path / "history")
    bulk.mkdir()
    (bulk / "a.csv").write_text(line(2020, "A"))
    load_extract_folder(spark, str(bulk), target)
    for turn, name in enumerate(["b.csv", "c.csv"]):
        landed(spark, landing, name, [name])
        # The second run has a new checkpoint, which numbers its batches from the start.
        start_history_follow(
            spark, str(landing), target, str(tmp_path / f"ck{turn}"), echo=True, available_now=True
        ).awaitTermination()
    assert [r[3] for r in rows(spark, target)] == ["A", "b.csv", "c.csv"]
    (bulk / "a.csv").write_text(line(2021, "A2"))
    load_extract_folder(spark, str(bulk), target)
    assert [r[3] for r in rows(spark, target)] == ["A2", "b.csv", "c.csv"]


def test_a_writer_replaces_its_own_load_only(spark, tmp_path):
    target, schema = str(tmp_path / "history"), "file_name string, line_no int, raw binary"
    for writer, name, canton in [("w.0", "a", "A"), ("v.0", "b", "B"), ("w.0", "a", "A again")]:
        lines = spark.createDataFrame([(name, 1, bytearray(line(2020, canton).encode()))], schema)
        write_history(classify_history_lines(lines), target, writer=writer, known_files="grow")
    assert [r[3] for r in rows(spark, target)] == ["A again", "B"]
