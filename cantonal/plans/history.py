"""Jobs over the historical extracts: loading, the historical dashboard panels, totals.

The history table is the typed form of the extract lines (``cantonal.sources.history``); the
cleaned history drops rows with a null in any of the 14 data columns, the way the analysis
does before profiling and clustering.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import spread
from cantonal.operators.filters import exclude_value, keep_values
from cantonal.operators.topn import count_rows, sum_of, top_terms, with_share
from cantonal.operators.totals import key_totals
from cantonal.plans.live import live_totals_job
from cantonal.schema import AMOUNT, AMOUNT_SUM, KEYS, MEASURES
from cantonal.session import stored, table
from cantonal.sources.history import (
    FIELDS,
    classify_history_lines,
    drop_incomplete,
    header_rows,
    history_rejects,
    history_rows,
    parse_history_lines,
    read_extract_lines,
    read_with_header,
)

JUNK_YEAR = "scsc"
#: Which load brought which file up to which line, beside the history table. A load that ``grows`` a
#: file adds to its earlier loads, any other replaces them.
LOADS, LOAD_SCHEMA = "_loads", "file_name string, lines int, grows boolean, writer string, load string"
REJECT_SCHEMA = "file_name string, line_no int, text string, reason string, load string"
#: The writer of merged loads.
MERGE = "merge"
TABLE_SCHEMA = (
    "file_name string, line_no int, year int, month int, sector string, province string, canton string, "
    + ", ".join(f"{m} {AMOUNT.simpleString()}" for m in MEASURES)
    + ", load string"
)


def history_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """The typed history rows of the extract-line table."""
    return parse_history_lines(spread(table(spark, root, "history_lines")))


def cleaned_history(spark: SparkSession, root: str) -> DataFrame:
    return drop_incomplete(history_from_lines(spark, root))


def history_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The typed history table: one row per accepted extract line."""
    return history_from_lines(spark, root)


def history_header_read_job(spark: SparkSession, root: str) -> DataFrame:
    """The extracts read as the analysis notebook reads them (Latin-1, header, text periods)."""
    return header_rows(read_with_header(spread(table(spark, root, "history_lines"))))


def load_name(known: DataFrame | None, writer: str) -> str:
    """The name of ``writer``'s load: the one it has, or a new one that sorts after all others.

    Names hold the writer, so loads that start at the same time don't share one.
    """
    own = last = None
    if known is not None:
        own, last = known.agg(F.max(F.when(F.col("writer") == writer, F.col("load"))), F.max("load")).first()
    return own or f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{writer}"


def valid_files(known: DataFrame) -> DataFrame:
    """``(file_name, load, lines)`` of the loads whose rows count: the last whole one and what grew since."""
    whole = known.groupBy("file_name").agg(F.max(F.when(~F.col("grows"), F.col("load"))).alias("_whole"))
    rows = known.join(whole, "file_name").where(F.col("_whole").isNull() | (F.col("load") >= F.col("_whole")))
    return rows.select("file_name", "load", "lines")


def write_history(
    classified: DataFrame,
    target: str,
    rejects_target: str | None = None,
    writer: str | None = None,
    known_files: str = "replace",
) -> str:
    """Add classified extract lines to the history table at ``target``, laid out by year and load.

    Every load writes folders of its own and then, in one small file, names the files it brought;
    rows without that entry don't count, so a load that stops midway leaves nothing behind. A
    ``writer`` that loads again (a repeated micro-batch) replaces its own load and no other. Files
    that other loads brought are treated as ``known_files`` says:

    * ``replace``: the new version replaces all their rows and rejects, also in years it no longer mentions;
    * ``keep``: they stay as they are;
    * ``grow``: lines after those already loaded are added.

    Returns the name of the load.
    """
    spark = classified.sparkSession
    known = stored(spark, os.path.join(target, LOADS), LOAD_SCHEMA)
    writer = writer or uuid.uuid4().hex
    load = load_name(known, writer)
    # Cached before it is compared with the table's loads: writing to a table drops what was cached from its files.
    cached = classified = classified.persist()
    if known is not None and known_files != "replace":
        others = valid_files(known.where(F.col("load") != load)).groupBy("file_name").agg(F.max("lines").alias("_lines"))
        # One row per file: a join that sorts would bring all lines of a file into one task.
        others = F.broadcast(others)
        if known_files == "keep":
            classified = classified.join(others, "file_name", "left_anti")
        else:
            rows = classified.join(others, "file_name", "left")
            classified = rows.where(F.col("line_no") > F.coalesce("_lines", F.lit(0))).drop("_lines")
    try:
        files = classified.groupBy("file_name").agg(F.max("line_no").alias("lines"))
        files = files.withColumns({"grows": F.lit(known_files == "grow"), "writer": F.lit(writer)})
        _write_load(load, history_rows(classified), history_rejects(classified), files, target, rejects_target)
    finally:
        cached.unpersist()
    return load


def _write_load(
    load: str, rows: DataFrame, rejects: DataFrame, files: DataFrame, target: str, rejects_target: str | None
) -> None:
    """Write the folders of a load; it counts once its files are named, which comes last."""
    parts = [
        (rejects, rejects_target or f"{target}/_rejects", []),
        (rows, target, ["year"]),
        (files.coalesce(1), os.path.join(target, LOADS), []),
    ]
    for part, path, by in parts:
        output = part.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        output.partitionBy(*by, "load").parquet(path)


def merge_loads(spark: SparkSession, target: str, rejects_target: str | None = None) -> str | None:
    """Bring the rows of all loads since the last merge together in one load, and return its name.

    A stream writes small folders in every batch; merged from time to time, a reader opens few. Files
    that got lines since the last merge are written whole, the others stay where they are. Replaced
    folders are left in place for readers that still use them. Run it while no load is running.
    """
    known = stored(spark, os.path.join(target, LOADS), LOAD_SCHEMA)
    if known is None:
        return None
    merged, last = known.agg(F.max(F.when(F.col("writer") == MERGE, F.col("load"))), F.max("load")).first()
    if merged == last:
        return None
    valid = valid_files(known)
    changed = valid.where(F.col("load") > F.lit(merged or "")).select("file_name").distinct()
    files = valid.join(changed, "file_name").groupBy("file_name").agg(F.max("lines").alias("lines"))
    files = files.withColumns({"grows": F.lit(False), "writer": F.lit(MERGE)})
    rows = valid_loads(spark.read.schema(TABLE_SCHEMA).parquet(target), target)
    rejects = valid_loads(spark.read.schema(REJECT_SCHEMA).parquet(rejects_target or f"{target}/_rejects"), target)
    # The name sorts after the merged loads and before all later ones.
    load = f"{last}~"
    parts = [part.join(changed, "file_name").drop("load") for part in (rows, rejects)]
    _write_load(load, *parts, files, target, rejects_target)
    return load


def load_extract_folder(spark: SparkSession, folder: str, target: str, rejects_target: str | None = None) -> None:
    """Entry point: load every extract file of ``folder`` into the history table at ``target``."""
    write_history(classify_history_lines(read_extract_lines(spark, folder)), target, rejects_target)


def valid_loads(rows: DataFrame, target: str) -> DataFrame:
    """The rows (or rejects) of the loads that count for each file; all rows of a table without loads."""
    known = stored(rows.sparkSession, os.path.join(target, LOADS), LOAD_SCHEMA)
    if known is None:
        # Rows with a load that isn't named are from a first load that stopped midway.
        return rows.where("load IS NULL")
    return rows.join(F.broadcast(valid_files(known).drop("lines")), ["file_name", "load"])


def read_history_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored history table in its column order."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(target)
    return valid_loads(rows, target).select("file_name", "line_no", *FIELDS)


# ----- historical dashboard panels ---------------------------------------------------------


def records_by_year(history: DataFrame) -> DataFrame:
    """Records per year without the junk year value; top 5 years plus Other."""
    rows = exclude_value(history, "year", JUNK_YEAR)
    out = top_terms(rows, ["year"], 5, [count_rows("records")], "records", rank_column="rank")
    return out.select("year", "is_other", "rank", "records")


def amounts_by_year(history: DataFrame, years: list[int] = (2020, 2021)) -> DataFrame:
    """Total purchases and sales of the given years; top 2 by purchases plus Other."""
    rows = keep_values(history, "year", list(years))
    metrics = [sum_of("total_purchases"), sum_of("total_sales")]
    out = top_terms(rows, ["year"], 2, metrics, "total_purchases")
    return out.select("year", "is_other", "total_purchases", "total_sales")


def record_share_by_province(history: DataFrame) -> DataFrame:
    """Share of records per province, top 5 provinces plus Other, in percent."""
    out = top_terms(history, ["province"], 5, [count_rows("records")], "records")
    return with_share(out, "records").select("province", "is_other", "records", "share")


def history_summary(history: DataFrame) -> DataFrame:
    """Records, total purchases and total sales per year; top 5 years by records plus Other."""
    rows = exclude_value(history, "year", JUNK_YEAR)
    metrics = [count_rows("records"), sum_of("total_purchases"), sum_of("total_sales")]
    out = top_terms(rows, ["year"], 5, metrics, "records")
    return out.select("year", "is_other", "records", "total_purchases", "total_sales")


def records_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return records_by_year(history_from_lines(spark, root))


def amounts_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return amounts_by_year(history_from_lines(spark, root))


def record_share_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    return record_share_by_province(history_from_lines(spark, root))


def history_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return history_summary(history_from_lines(spark, root))


# ----- totals over the cleaned history ------------------------------------------------------


def sums_by(history: DataFrame, keys: list[str]) -> DataFrame:
    out = key_totals(history, keys, MEASURES)
    return out.select(*keys, *[F.col(m).cast(AMOUNT_SUM).alias(m) for m in MEASURES])


def canton_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Nine sums per exact (province, canton) over the cleaned history: the clustering input."""
    return sums_by(cleaned_history(spark, root), ["province", "canton"])


def province_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Nine sums per exact province over the cleaned history."""
    return sums_by(cleaned_history(spark, root), ["province"])


def year_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Nine sums per year over the cleaned history."""
    return sums_by(cleaned_history(spark, root), ["year"])


def all_years_totals(history: DataFrame, live: DataFrame) -> DataFrame:
    """Sums per key over the history rows and the live totals stacked together."""
    stacked = history.select(*KEYS, *MEASURES).unionByName(live.select(*KEYS, *MEASURES))
    return sums_by(stacked, KEYS)


def all_years_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Sums per key over the historical extracts and the live totals together."""
    return all_years_totals(history_from_lines(spark, root), live_totals_job(spark, root))


def year_on_year_trade(totals: DataFrame) -> DataFrame:
    """Purchases and sales per month and province, and their change in percent against a year earlier.

    Rows without year, month or province are left out. A change is null if the year just before has
    no such row, if either value is null, or if the earlier one is zero.
    """
    trade = ["total_purchases", "total_sales"]
    rows = totals.dropna(subset=["year", "month", "province"])
    sums = rows.groupBy("year", "month", "province").agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in trade])
    year_before = Window.partitionBy("month", "province").orderBy("year").rangeBetween(-1, -1)
    changes = []
    for c in trade:
        now, earlier = F.col(c).cast("double"), F.max(c).over(year_before).cast("double")
        changes.append(F.try_divide((now - earlier) * 100, F.abs(earlier)).alias(c.replace("total_", "") + "_change"))
    return sums.select("year", "month", "province", *trade, *changes)


def year_on_year_trade_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trade of each province against the year before, over the history and the live totals."""
    return year_on_year_trade(all_years_totals_job(spark, root))
