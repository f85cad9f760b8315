"""The raw CSV files of the canton analysis: yearly extracts and the census.

Files are ISO-8859-1, their fields are separated by ``;``, and the first line of each names its
columns, in an order of its own. Columns that nobody asks for are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.functions.text import decode_latin1, drop_final_cr, empty_as_null
from cantonal.schema import AMOUNT, HISTORY_HEADER, KEYS, MEASURES
from cantonal.sources.history import read_extract_lines

# Headings of the census file.
CENSUS_HEADER = {"PROVINCIA": "province", "CANTON": "canton", "POBLACION": "population"}
#: A decimal number without an exponent or thousands separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def named_columns(lines: DataFrame, headings: dict[str, str]) -> DataFrame:
    """The fields under some headings as text columns, empty ones null, for all lines but the headers.

    ``headings`` maps headings to column names. ``text`` is the whole line; ``complete`` says whether it
    has as many fields as its file's header. A heading that a file lacks gives nulls.
    """
    text = drop_final_cr(decode_latin1(F.col("raw")))
    split = lines.select("file_name", "line_no", text.alias("text"), F.split(text, ";", -1).alias("_f"))
    headers = split.where("line_no = 1").groupBy("file_name").agg(F.min("_f").alias("_h"))
    headers = headers.select(
        "file_name",
        F.size("_h").alias("_n"),
        *[F.nullif(F.array_position("_h", h), F.lit(0)).cast("int").alias(f"_{c}") for h, c in headings.items()],
    )
    rows = split.where("line_no > 1").join(headers, "file_name")
    fields = [empty_as_null(F.try_element_at("_f", F.col(f"_{c}"))).alias(c) for c in headings.values()]
    return rows.select("file_name", "line_no", "text", (F.size("_f") == F.col("_n")).alias("complete"), *fields)


def classify_extracts(lines: DataFrame) -> DataFrame:
    """Extract lines with typed amounts and ``reason``, which says why a line doesn't count, else null."""
    named = named_columns(lines, dict(zip(HISTORY_HEADER, KEYS + MEASURES)))
    pointed = {m: F.translate(F.col(m), ",", ".") for m in MEASURES}
    amounts = {m: F.when(p.rlike(PLAIN_DECIMAL), p.try_cast(AMOUNT)) for m, p in pointed.items()}
    reasons = [F.when(~F.col("complete"), F.lit("other number of fields than the header"))]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"empty: {c}")) for c in KEYS + MEASURES]
    reasons += [F.when(a.isNull(), F.lit(f"bad amount: {m}")) for m, a in amounts.items()]
    return named.select(
        "file_name", "line_no", "text", F.coalesce(*reasons).alias("reason"), *KEYS,
        *[a.alias(m) for m, a in amounts.items()],
    )


def read_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The lines of the extracts in ``folder`` that count, and those that don't with place and reason."""
    classified = classify_extracts(read_extract_lines(spark, folder))
    rejects = classified.where("reason IS NOT NULL").select("file_name", "line_no", "text", "reason")
    return classified.where("reason IS NULL").select("file_name", "line_no", *KEYS, *MEASURES), rejects


def read_census(spark: SparkSession, folder: str) -> DataFrame:
    """Inhabitants of each place in the census files of ``folder``; the largest number if several."""
    named = named_columns(read_extract_lines(spark, folder), CENSUS_HEADER).where("complete")
    places = named.where("province IS NOT NULL AND canton IS NOT NULL").groupBy("province", "canton")
    return places.agg(F.max(F.expr("try_cast(population AS bigint)")).alias("population"))
