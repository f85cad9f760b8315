"""Row filters with explicit null handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows whose value, as text, equals ``value``; rows with a null there are kept.

    A plain ``!=`` would also drop the nulls.
    """
    return df.where(~F.col(column).cast("string").eqNullSafe(F.lit(value)))


def keep_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Keep rows whose value is one of ``values``."""
    return df.where(F.col(column).isin(values))
