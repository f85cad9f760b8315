"""Write pages as WARC files and find them again through a two-level capture index.

``write_archive`` gives every page one record. Of pages with equal payloads, the one with the
largest ``page_id`` is a ``response`` with the payload; the others are ``revisit`` records that
refer to it. Files are written by Spark's text writer, whose line separator is the blank line that
ends a record, so they are plain WARC files on any file system Spark reaches.

``write_index`` reads the archives, sorts the captures by reversed host and path (so the pages of a
site lie together), packs them into compressed blocks and keeps a sparse directory with the first
and last key of each block. ``look_up`` searches the directory, then one block by bisection, and
gives the file and byte range of each capture; ``read_record`` reads only that range.

Rows: null payloads are empty ones. Pages without an id are left out. A null URL gives a record without a target. Repeated rows each
give a record; copies of the response's own row are responses too. Other columns are ignored.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

RECORD_END = "\r\n\r\n"
#: Bounds the size of a file, which is read as a whole when it is indexed.
PAGES_PER_FILE = 2000
CAPTURES_PER_BLOCK = 3000
#: Rows of one payload are spread over so many tasks when they are told their response.
SPREAD = 32
CAPTURED = "2000-01-01T00:00:00Z"
_HEX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CAPTURE = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, file string, begin bigint, size bigint"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: every five hex digits are four base32 digits."""
    hexed = F.sha1(data)
    part = lambda i: F.lpad(F.conv(F.substring(hexed, i * 5 + 1, F.lit(5)), 16, 32), 4, "0")
    joined = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), part), "")
    return F.translate(joined, _HEX_32, _BASE_32)


def write_archive(pages: DataFrame, folder: str, captured: str = CAPTURED) -> None:
    """Write ``pages (page_id, url, html)`` as WARC files into ``folder``."""
    rows = pages.where("page_id IS NOT NULL").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    owners = rows.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written first, its size is known: where few payloads recur, Spark needn't shuffle the pages.
    owners = materialize(owners.drop("n"), run_dir(pages.sparkSession, "payload-owners"))
    owners = owners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
    rows = rows.join(owners, ["digest", "part"], "left")
    revisit = F.coalesce(F.col("owner") != F.col("page_id"), F.lit(False))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    target = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        "page_id",
        F.lit(f">\r\nWARC-Date: {captured}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), target, F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"),
        "digest",
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                "owner",
                F.lit(">"),
            ),
        ).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("_block"),
        F.lit("\r\n\r\n"),
    )
    records = rows.withColumn("_block", block).select(F.concat(head, "_block").alias("value"))
    records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, int, bytes]]:
    """Headers, begin, size and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        lines = data[at:split].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = split + 4 + int(headers["Content-Length"])
        yield headers, at, end - at, data[split + 4 : end]
        at = end + len(RECORD_END)


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            found = []
            for headers, begin, size, block in parse_records(batch.column("content")[i].as_py()):
                length = block[: block.index(b"\r\n\r\n")].rsplit(b"Content-Length: ", 1)[1]
                url = headers.get("WARC-Target-URI")
                found.append(
                    (
                        url_key(url),
                        _page(headers["WARC-Record-ID"]),
                        url,
                        int(length),
                        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        headers["WARC-Type"],
                        _page(headers.get("WARC-Refers-To")),
                        path,
                        begin,
                        size,
                    )
                )
            if found:
                types = [pa.string(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 2, pa.int64(), pa.string()]
                types += [pa.int64()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["url_key", *(f.split()[0] for f in _CAPTURE.split(", "))])


def url_key(url: str | None) -> str:
    """Host in reverse and path, in lower case where case doesn't matter: ``org,example,www)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # a malformed address is its own key
        return str(url)
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted captures as compressed blocks, each with its first and last key."""
    held: list[dict] = []

    def block(rows: list[dict]) -> pa.RecordBatch:
        packed = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode())
        columns = [[rows[0]["url_key"]], [rows[-1]["url_key"]], [packed]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first_key", "last_key", "block"])

    for batch in batches:
        held += batch.to_pylist()
        while len(held) >= CAPTURES_PER_BLOCK:
            yield block(held[:CAPTURES_PER_BLOCK])
            held = held[CAPTURES_PER_BLOCK:]
    if held:
        yield block(held)


def write_index(spark: SparkSession, archive: str, folder: str) -> None:
    """Index the WARC files in ``archive``: compressed blocks and their directory, under ``folder``."""
    files = spark.read.format("binaryFile").load(archive).where("length > 0").select("path", "content")
    captures = files.mapInArrow(_captures, f"url_key string, {_CAPTURE}")
    # Ranges of key and page, so that one much captured address can take many tasks.
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    blocks = ordered.mapInArrow(_pack, "first_key string, last_key string, block binary")
    blocks.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/blocks")
    written = spark.read.parquet(f"{folder}/blocks")
    written.select("first_key", "last_key", "number").write.parquet(f"{folder}/directory")


def _unpack(wanted: Sequence[str] | None):
    names = ["url_key", *(f.split()[0] for f in _CAPTURE.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                rows = [json.loads(line) for line in zlib.decompress(block.as_py()).decode().split("\n")]
                if wanted is not None:
                    found = []
                    for key in wanted:
                        at = bisect_left(rows, key, key=lambda r: r[0])
                        while at < len(rows) and rows[at][0] == key:
                            found.append(rows[at])
                            at += 1
                    rows = found
                yield from pa.Table.from_pylist(
                    [dict(zip(names[1:], r[1:], strict=True)) for r in rows], schema=_CAPTURE_ARROW
                ).to_batches()

    return run


_CAPTURE_ARROW = pa.schema(
    [(n, pa.int64() if t == "bigint" else pa.string()) for n, t in (f.split() for f in _CAPTURE.split(", "))]
)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of an index."""
    return spark.read.parquet(f"{folder}/blocks").select("block").mapInArrow(_unpack(None), _CAPTURE)


def look_up(spark: SparkSession, folder: str, urls: Sequence[str]) -> DataFrame:
    """The captures of some addresses. Only blocks whose range of keys holds one of them are read."""
    keys = sorted({url_key(u) for u in urls})
    inside = F.lit(False)
    for key in keys:
        inside = inside | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    numbers = [r[0] for r in spark.read.parquet(f"{folder}/directory").where(inside).select("number").collect()]
    blocks = spark.read.parquet(f"{folder}/blocks").where(F.col("number").isin(numbers)).select("block")
    return blocks.mapInArrow(_unpack(keys), _CAPTURE)


def read_record(spark: SparkSession, file: str, begin: int, size: int) -> bytes:
    """One record, read from its byte range alone."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(begin)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size))
    finally:
        stream.close()


def web_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the archive, and list what the index holds."""
    folder = run_dir(spark, "web-archive")
    write_archive(table(spark, root, "pages"), f"{folder}/warc")
    write_index(spark, f"{folder}/warc", f"{folder}/index")
    captures = read_index(spark, f"{folder}/index")
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "begin", "size")
