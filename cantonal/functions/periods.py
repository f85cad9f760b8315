"""Period expressions over text keys, as the dashboard's scripted field derives them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cantonal.functions.text import padded_int


def month_number(month_text: Column) -> Column:
    """The integer written in the month text (blanks allowed), null when null or not an integer."""
    return padded_int(month_text)


def period(year_text: Column, month_text: Column) -> Column:
    """``year`` followed by the month zero-padded to two digits when it has one: (2022, 3) -> 202203.

    Built from the trimmed texts; pads only when shorter (``lpad`` would truncate longer text).
    """
    y = F.trim(year_text)
    m = F.trim(month_text)
    padded = F.when(F.length(m) < 2, F.concat(F.lit("0"), m)).otherwise(m)
    return F.concat(y, padded)
