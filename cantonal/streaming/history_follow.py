"""Follow new extract files as they arrive and add their rows to the history table.

Two kinds of arrival:

* ``start_history_follow``: finished extracts. The landing folder receives tables of lines
  ``(file_name, line_no, raw)``, each holding all lines of one or more extracts. A file name that the
  history table already knows adds nothing.
* ``start_growing_follow``: raw extract files that are still being written. Each finished line is
  added once, also after a restart and when all progress was forgotten, since the history table
  knows how many lines of a file it holds.

Every micro-batch parses its lines with the batch loader's expressions and is one load of the
history table, named after the checkpoint, so a repeated micro-batch replaces itself and the loads of
others stay. Rejected lines go to their own table the same way.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cantonal.plans.history import write_history
from cantonal.schema import HISTORY_LINE_SCHEMA
from cantonal.session import stored
from cantonal.sources.growing_files import GrowingFiles
from cantonal.sources.history import FIELDS, classify_history_lines
from cantonal.sources.versions import latest_version, read_latest, write_version

#: A task sorts its lines to find repeated ones, so their number bounds its memory.
LINES_A_TASK = 50_000
LINE_COUNTS = "file_name string, before bigint, lines bigint, piece bigint, earlier bigint"


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """A name kept in the checkpoint: a new checkpoint has a new one, also at the same place."""
    path = os.path.join(checkpoint, "writer")
    known = stored(spark, path, "id string")
    found = known.agg(F.min("id")).first()[0] if known is not None else None
    if found is None:
        found = uuid.uuid4().hex
        spark.range(1).select(F.lit(found).alias("id")).coalesce(1).write.mode("append").parquet(path)
    return found


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        # One write per row, as tasks may share an output.
        sys.stdout.write(";".join(map(str, row)) + "\n")


def _echo(spark: SparkSession, target: str, load: str) -> None:
    """Print the rows of a load where they are, in the logs of the tasks."""
    added = spark.read.parquet(target).where(F.col("load") == load)
    added.select("file_name", "line_no", *FIELDS).foreachPartition(_print_rows)


def _start(stream: DataFrame, write_batch, checkpoint: str, trigger: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def distinct_lines(batch: DataFrame) -> DataFrame:
    """Each line of a batch once, in tasks of about ``LINES_A_TASK`` lines, however large its files are."""
    tasks = 1 + batch.count() // LINES_A_TASK
    return batch.repartition(tasks, "file_name", "line_no").dropDuplicates(["file_name", "line_no"])


def start_history_follow(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    rejects: str | None = None,
    echo: bool = True,
    max_files_per_trigger: int | None = None,
    trigger: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start following ``landing``; rows go to ``target``, rejects to ``rejects`` (by default inside it).

    With ``echo``, the tasks print the rows that they add.
    """
    reader = spark.readStream.schema(HISTORY_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = checkpoint_id(spark, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_history_lines(distinct_lines(batch))
        load = write_history(classified, target, rejects, f"{name}.{batch_id}", "keep")
        if echo:
            _echo(spark, target, load)

    return _start(reader.parquet(landing), write_batch, checkpoint, trigger, available_now)


def number_lines(pieces: DataFrame, counts: str, batch_id: int) -> DataFrame:
    """Give the lines of a batch of ``growing_files`` their numbers in the whole file, from 1.

    The table at ``counts`` keeps the lines of every file before and after the latest batch, so a
    repeated batch gets the same numbers. For each piece of the batch it also says how many lines of
    the file come ``earlier``, so the pieces are read once to count their lines and once for the lines.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("file_name", "piece").agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy("file_name")
    earlier = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "file_name",
        "piece",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_size").over(whole).alias("_new"),
    )
    version = latest_version(spark, counts)
    if version is None:
        known = spark.createDataFrame([], "file_name string, before bigint")
    else:
        latest = "before" if version == batch_id else "lines"
        known = read_latest(spark, counts, LINE_COUNTS).select("file_name", F.col(latest).alias("before")).distinct()
    before = F.coalesce("before", F.lit(0))
    both = known.join(sizes, "file_name", "full").select(
        "file_name",
        before.cast("bigint").alias("before"),
        (before + F.coalesce("_new", F.lit(0))).cast("bigint").alias("lines"),
        "piece",
        (before + F.col("_earlier")).cast("bigint").alias("earlier"),
    )
    write_version(both, counts, batch_id)
    places = read_latest(spark, counts, LINE_COUNTS).select("file_name", "piece", "earlier")
    # One row per piece and file: sent to the lines, as joins that sort would bring all lines of a file into one task.
    lines = pieces.join(F.broadcast(places), ["file_name", "piece"])
    line_no = (F.col("earlier") + F.col("place") + 1).cast("int")
    return lines.select("file_name", line_no.alias("line_no"), "raw")


def start_growing_follow(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    rejects: str | None = None,
    pattern: str = "*.csv",
    echo: bool = False,
    trigger: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start following the extract files of ``folder`` and its subfolders while they are written.

    Lines without a line feed wait for it. ``file_name`` in the history table is the path below
    ``folder``, so files of the same name in different subfolders are different files.
    """
    spark.dataSource.register(GrowingFiles)
    pieces = spark.readStream.format("growing_files").option("pattern", pattern).load(folder)
    name = checkpoint_id(spark, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, os.path.join(checkpoint, "line_counts"), batch_id)
        load = write_history(classify_history_lines(lines), target, rejects, f"{name}.{batch_id}", "grow")
        if echo:
            _echo(spark, target, load)

    return _start(pieces, write_batch, checkpoint, trigger, available_now)
