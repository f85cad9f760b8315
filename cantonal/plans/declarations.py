"""Jobs over the declaration table: capture, derived totals, ids, sampling, period fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.functions.periods import month_number, period
from cantonal.operators.positions import assign_ids
from cantonal.operators.sampling import random_pick
from cantonal.session import table
from cantonal.sources.declarations import poll_since

DEFAULT_ID_START = 1_000_000_000_000_000


def declaration_capture(declarations: DataFrame, cursor: int = 0) -> DataFrame:
    """The messages a poll above ``cursor`` publishes: ``(id, value)``."""
    return poll_since(declarations, cursor)


def declaration_capture_job(spark: SparkSession, root: str, cursor: int = 0) -> DataFrame:
    return declaration_capture(table(spark, root, "declarations"), cursor)


def derived_totals(declarations: DataFrame) -> DataFrame:
    """Each declaration's totals recomputed from their parts, beside the totals it arrived with.

    Purchases are 12% + 0% + simplified-regime purchases, sales are 12% + 0% sales; imports and
    exports are in neither. Exact decimal sums, null when any part is null.
    """
    return declarations.select(
        "id",
        "total_purchases",
        "total_sales",
        (F.col("purchases_12") + F.col("purchases_0") + F.col("purchases_rise")).alias("derived_total_purchases"),
        (F.col("sales_12") + F.col("sales_0")).alias("derived_total_sales"),
    )


def derived_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return derived_totals(table(spark, root, "declarations"))


def number_rows(batch: DataFrame, order: str = "source_id", start: int = DEFAULT_ID_START) -> DataFrame:
    """``(source_id, new_id)``: consecutive ids from ``start`` in ``order``."""
    return assign_ids(batch.select(order), order, start, name="new_id").select(order, "new_id")


def random_declarations(declarations: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``n`` declarations per exact province text, uniformly at random for a given seed."""
    return random_pick(declarations.select("id", "province"), n, "id", by=["province"], seed=seed)


def random_declaration_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return random_declarations(table(spark, root, "declarations"))


def period_fields(stored_totals: DataFrame) -> DataFrame:
    """Month number and year-month period from the stored totals' text keys."""
    return stored_totals.select(
        "doc_id",
        month_number(F.col("month")).alias("month_number"),
        period(F.col("year"), F.col("month")).alias("period"),
    )


def period_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return period_fields(table(spark, root, "opening_totals"))


# Result SQL (DuckDB dialect) over views named after the tables, for tests.
DERIVED_TOTALS_SQL = """
SELECT id, total_purchases, total_sales,
       purchases_12 + purchases_0 + purchases_rise AS derived_total_purchases,
       sales_12 + sales_0 AS derived_total_sales
FROM declarations
"""

PERIOD_FIELDS_SQL = """
SELECT doc_id,
       CASE WHEN regexp_matches(month, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(month) AS INTEGER) END AS month_number,
       trim(year) || CASE WHEN length(trim(month)) < 2 THEN '0' || trim(month) ELSE trim(month) END AS period
FROM opening_totals
"""
