"""Yearly CSV extracts of pre-aggregated declarations.

Lines arrive as ``(file_name, line_no, raw)`` rows: raw bytes without the newline. They come
either from a table of lines or from the extract files themselves (``read_extract_lines``).
Files are ISO-8859-1 or UTF-8 without saying which, some lines end in a carriage return,
amounts use a decimal comma, and there is dirt: short and long lines, repeated headers, junk.

``parse_history_lines`` is the strict loader: a line is decoded as UTF-8 when valid, else as
ISO-8859-1; empty lines and header lines are skipped; every other line must have 14 fields
with integer year and month and strict decimal-comma amounts, or it becomes a reject with a
reason. ``read_with_header`` is the lenient reading of an analysis notebook: every line decoded
as ISO-8859-1, year and month kept as text, and any text that reads as a decimal once its comma
becomes a point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.functions.money import DECIMAL_COMMA_PATTERN, comma_to_point, decimal_comma
from cantonal.functions.text import (
    INTEGER_PATTERN,
    decode_latin1,
    decode_utf8_or_latin1,
    drop_final_cr,
    empty_as_null,
)
from cantonal.operators.fence import projection_fence
from cantonal.schema import AMOUNT, HISTORY_HEADER, KEYS, MEASURES

FIELDS = KEYS + MEASURES
TEXT_KEYS = ["sector", "province", "canton"]
#: A place past the end of any line, for fields that a header does not name.
NOWHERE = 1 << 30


def read_extract_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The lines of every extract file in ``folder`` as ``(file_name, line_no, raw)``.

    Lines end with ``\\n``, the last one perhaps without, and keep their exact bytes (but for a byte
    order mark at the start). A large file is read in several splits. One row per split, with the
    number of lines before it, turns a line's place in its split into its number. Spark skips files
    without any bytes, so an emptied extract must keep its header or a line end to replace an earlier one.
    """
    files = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    lines = files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_from"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").cast("binary").alias("raw"),
    )
    splits = lines.groupBy("file_name", "_from").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    # The name comes as part of a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    line_no = F.col("_at") - F.col("_first") + F.col("_before") + 1
    return lines.join(splits, ["file_name", "_from"]).select(
        name.alias("file_name"), line_no.cast("int").alias("line_no"), "raw"
    )


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _amount_texts(fields: Column) -> Column:
    return F.slice(fields, len(KEYS) + 1, len(MEASURES))


def _amount_problem(texts: Column, amounts: Column) -> Column:
    """What is wrong with the first text that gave no amount though it isn't empty; null if there is none."""
    unread = F.array_position(F.zip_with(texts, amounts, lambda text, amount: amount.isNull() & (text != "")), True)
    place = F.when(unread > 0, unread.cast("int"))
    fault = F.when(F.try_element_at(texts, place).rlike(DECIMAL_COMMA_PATTERN), "amount out of range: ")
    names = F.array(*[F.lit(m) for m in MEASURES])
    return F.concat(fault.otherwise("bad amount: "), F.try_element_at(names, place))


def classify_history_lines(lines: DataFrame) -> DataFrame:
    """Parse each line: ``status`` is 'row', 'skip' or 'reject'; ``reason`` explains a reject."""
    decoded = lines.select(
        "file_name",
        "line_no",
        drop_final_cr(decode_utf8_or_latin1(F.col("raw"))).alias("text"),
    )
    split = decoded.select("*", F.split(F.col("text"), ";", -1).alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    skip = (F.col("text") == "") | (_field(f, 0) == HISTORY_HEADER[0])
    # Amounts are read with one expression for all: written out for each, they would make a method too
    # long for the JVM to compile, and every line would be interpreted.
    split = split.withColumn("_a", F.transform(_amount_texts(f), lambda text: decimal_comma(empty_as_null(text))))
    values = {}
    problems = [F.when(n != len(FIELDS), F.concat(F.lit("expected 14 fields, found "), n.cast("string")))]
    for i, name in enumerate(KEYS):
        raw = empty_as_null(_field(f, i))
        if name in TEXT_KEYS:
            values[name] = raw
        else:
            values[name] = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))
            problems.append(F.when(raw.isNotNull() & values[name].isNull(), F.lit(f"bad integer: {name}")))
    for i, name in enumerate(MEASURES):
        values[name] = _field(F.col("_a"), i)
    problems.append(_amount_problem(_amount_texts(f), F.col("_a")))
    parsed = projection_fence(
        split.select(
            "file_name",
            "line_no",
            "text",
            skip.alias("_skip"),
            F.when(n == len(FIELDS), F.coalesce(*problems[1:])).otherwise(problems[0]).alias("reason"),
            *[F.when(n == len(FIELDS), values[c]).alias(c) for c in FIELDS],
        )
    )
    status = F.when(F.col("_skip"), "skip").when(F.col("reason").isNotNull(), "reject").otherwise("row")
    return parsed.select(
        "file_name",
        "line_no",
        "text",
        status.alias("status"),
        F.when(~F.col("_skip"), F.col("reason")).alias("reason"),
        *FIELDS,
    )


def history_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "row").select("file_name", "line_no", *FIELDS)


def history_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "reject").select("file_name", "line_no", "text", "reason")


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """One typed history row per accepted line, with its file name and line number."""
    return history_rows(classify_history_lines(lines))


def drop_incomplete(history: DataFrame) -> DataFrame:
    """Rows with no null in any of the 14 data columns (the cleaned history)."""
    return history.dropna(how="any", subset=FIELDS)


def read_with_header(lines: DataFrame) -> DataFrame:
    """The notebook reading: Latin-1 text, a header line, year and month as text.

    Line 1 of a file is its header, which says where each field stands, and is skipped. Empty lines, repeated header lines and lines
    without 14 fields are rejects, as are lines with an amount that does not read as a decimal
    after its comma becomes a point (``1.234,50``). Returns rows and rejects in one frame with
    ``status`` and ``reason``.
    """
    decoded = lines.select(
        "file_name", "line_no", drop_final_cr(decode_latin1(F.col("raw"))).alias("text")
    )
    split = decoded.select("*", F.split(F.col("text"), ";", -1).alias("_f"))
    headers = split.where("line_no = 1").groupBy("file_name").agg(F.min("_f").alias("_h"))
    places = []
    for heading in HISTORY_HEADER:
        # In a UTF-8 file, the heading is as mis-decoded as the rest.
        misread = heading.encode("utf-8").decode("latin-1")
        place = F.greatest(F.array_position("_h", heading), F.array_position("_h", misread)).cast("int")
        places.append(F.when(place > 0, place).otherwise(F.lit(NOWHERE)))
    headers = headers.select("file_name", F.array(*places).alias("_at"))
    split = split.join(headers, "file_name", "left")
    f = F.col("_f")
    n = F.size(f)
    header_like = F.array_contains(f, HISTORY_HEADER[1]) & F.array_contains(f, HISTORY_HEADER[2])
    values = {}
    bad_amounts = []
    for i, name in enumerate(FIELDS):
        raw = empty_as_null(F.try_element_at(f, F.col("_at")[i]))
        if name in MEASURES:
            values[name] = comma_to_point(raw)
            bad_amounts.append(F.when(raw.isNotNull() & values[name].isNull(), F.lit(f"bad amount: {name}")))
        else:
            values[name] = raw
    reason = (
        F.when(F.col("text") == "", F.lit("empty line"))
        .when(header_like, F.lit("repeated header"))
        .when(n != len(FIELDS), F.concat(F.lit("expected 14 fields, found "), n.cast("string")))
        .otherwise(F.coalesce(*bad_amounts))
    )
    parsed = projection_fence(
        split.select(
            "file_name",
            "line_no",
            "text",
            (F.col("line_no") == 1).alias("_header"),
            reason.alias("reason"),
            *[F.when(n == len(FIELDS), values[c]).alias(c) for c in FIELDS],
        )
    )
    status = F.when(F.col("_header"), "skip").when(F.col("reason").isNotNull(), "reject").otherwise("row")
    return parsed.select(
        "file_name",
        "line_no",
        "text",
        status.alias("status"),
        F.when(~F.col("_header"), F.col("reason")).alias("reason"),
        *[F.col(c) for c in FIELDS],
    )


def header_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "row").select(
        "file_name", "line_no", *[F.col(c) for c in KEYS], *[F.col(m).cast(AMOUNT).alias(m) for m in MEASURES]
    )
