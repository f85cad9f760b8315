"""A streaming source of the finished lines of files that are still being written.

The stream's offset is the length of every file, kept in the query's checkpoint. A batch holds the
lines whose line feed was written since the last one, wherever the writer was interrupted: a line's
beginning is looked up before the old length, and a last line without line feed waits. Long pieces
are cut into splits that are read in parallel.

Files are opened with ``pyarrow.fs``, so a folder is a mounted path or a URI that Arrow can open
(``hdfs://``, ``s3://``, ``gs://``). They may only grow: bytes that were read are not read again, and a
file that becomes shorter gives nothing until it is longer than it was.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes that one task reads, and bytes read at once in search of a line's beginning.
SPLIT_BYTES, LOOK_BACK = 64 << 20, 1 << 16


@dataclass
class Piece(InputPartition):
    """Bytes ``begin`` to ``end - 1`` of a file."""

    name: str
    begin: int
    end: int


def line_start(file: pa.NativeFile, place: int) -> int:
    """Where the line begins that holds the byte at ``place``."""
    while place:
        begin = max(place - LOOK_BACK, 0)
        file.seek(begin)
        found = file.read(place - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        place = begin
    return 0


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.pattern = options.get("pattern", "*")
        self.split_bytes = int(options.get("splitbytes", SPLIT_BYTES))

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        system, root = fs.FileSystem.from_uri(self.folder)
        found = system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        files = [f for f in found if f.is_file and fnmatch.fnmatch(f.base_name, self.pattern)]
        return {f.path[len(root) :].strip("/"): f.size for f in files}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Piece]:
        return [
            Piece(name, begin, min(begin + self.split_bytes, size))
            for name, size in sorted(end.items())
            for begin in range(start.get(name, 0), size, self.split_bytes)
        ]

    def read(self, partition: Piece) -> Iterator[tuple[str, int, int, bytes]]:
        system, root = fs.FileSystem.from_uri(self.folder)
        with system.open_input_file(f"{root.rstrip('/')}/{partition.name}") as file:
            begin = line_start(file, partition.begin)
            file.seek(begin)
            # What follows the last line feed belongs to a later piece, or isn't finished.
            lines = file.read(partition.end - begin).split(b"\n")[:-1]
        for place, raw in enumerate(lines):
            yield partition.name, partition.begin, place, raw


class GrowingFiles(DataSource):
    """``growing_files``: options ``path``, ``pattern`` (of file names) and ``splitBytes``.

    ``file_name`` is the path below the folder; ``piece`` and ``place`` put a file's lines in order.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "file_name string, piece bigint, place int, raw binary"

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options)
