"""Profiling jobs over the history and the declaration table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize
from cantonal.operators.profile import box_stats, describe, duplicate_rows, null_profile
from cantonal.plans.history import cleaned_history, history_from_lines
from cantonal.schema import DECLARATION_SCHEMA, MEASURES
from cantonal.session import run_dir, table
from cantonal.sources.history import FIELDS, drop_incomplete


def history_null_profile(history: DataFrame) -> DataFrame:
    """Type and null counts of the 14 data columns before and after dropping incomplete rows."""
    data = history.select(*FIELDS)
    before = null_profile(data).select(F.lit("before").alias("stage"), "*")
    after = null_profile(drop_incomplete(data)).select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)


def history_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return history_null_profile(history_from_lines(spark, root))


def history_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every member of each group of identical history rows (file and line ignored)."""
    return duplicate_rows(history_from_lines(spark, root), FIELDS)


def history_describe_job(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of each measure over the cleaned history.

    The statistics read the measures several times, so these are written first and the lines parsed once.
    """
    measures = cleaned_history(spark, root).select(*MEASURES)
    return describe(materialize(measures, run_dir(spark, "describe")), MEASURES)


def declaration_describe_job(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of each measure over the whole declaration table."""
    return describe(table(spark, root, "declarations"), MEASURES)


def declaration_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Type and null counts per column of the declaration table."""
    return null_profile(table(spark, root, "declarations"), [f.name for f in DECLARATION_SCHEMA.fields])


def province_box_stats(history: DataFrame) -> DataFrame:
    """Box-plot figures of province total purchases and total sales over the cleaned history."""
    sums = drop_incomplete(history).groupBy("province").agg(
        F.sum("total_purchases").alias("total_purchases"), F.sum("total_sales").alias("total_sales")
    )
    return box_stats(sums, ["total_purchases", "total_sales"])


def province_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return province_box_stats(history_from_lines(spark, root))


def declaration_box_stats_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles with exact whiskers and outlier counts of each declaration measure."""
    return box_stats(table(spark, root, "declarations"), MEASURES, approximate=True, list_outliers=False)



def _null_profile_sql() -> str:
    parts = []
    for f in DECLARATION_SCHEMA.fields:
        parts.append(
            f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS data_type, "
            f"count({f.name}) AS non_null, count(*) - count({f.name}) AS nulls FROM declarations"
        )
    return "\nUNION ALL\n".join(parts)


def _describe_sql() -> str:
    parts = []
    for m in MEASURES:
        v = f"CAST({m} AS DOUBLE)"
        parts.append(
            f"SELECT '{m}' AS \"column\", count({m}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM declarations"
        )
    return "\nUNION ALL\n".join(parts)


# Result SQL (DuckDB dialect) over a view named after the table, for tests.
DECLARATION_NULL_PROFILE_SQL = _null_profile_sql()
DECLARATION_DESCRIBE_SQL = _describe_sql()
