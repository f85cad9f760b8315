"""Stored live totals: documents with a store-assigned id, text keys and 32-bit float amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantonal.functions.money import cents
from cantonal.functions.text import padded_int
from cantonal.schema import MEASURES


def conform_totals(stored: DataFrame, id_column: str | None = "doc_id") -> DataFrame:
    """Typed keys and cent amounts: year and month as integers (blanks allowed, else null),
    text keys copied exactly, each float amount rounded half-up to cents."""
    cols = [F.col(id_column)] if id_column else []
    return stored.select(
        *cols,
        padded_int(F.col("year")).alias("year"),
        padded_int(F.col("month")).alias("month"),
        F.col("sector"),
        F.col("province"),
        F.col("canton"),
        *[cents(F.col(m)).alias(m) for m in MEASURES],
    )
