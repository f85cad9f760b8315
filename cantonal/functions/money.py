"""Money expressions: exact decimals with cents, never binary floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cantonal.schema import AMOUNT

# An amount written with a decimal comma: optional minus, digits, optional comma and one or two digits,
# to the very end of the text ($ would also match before a final line break).
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+(,[0-9]{1,2})?\z"


def decimal_comma(text: Column) -> Column:
    """Strict decimal-comma amount to decimal(18,2); null when the text is not of that form.

    Thousands separators (``1.234,50``) do not match and give null.
    """
    return F.when(
        text.rlike(DECIMAL_COMMA_PATTERN),
        F.translate(text, ",", ".").try_cast(AMOUNT),
    )


def comma_to_point(text: Column) -> Column:
    """Lenient form: replace the comma with a point and read an exact decimal, null if that fails."""
    return F.translate(text, ",", ".").try_cast(AMOUNT)


def cents(value: Column) -> Column:
    """A binary floating-point amount rounded half-up to cents; null stays null."""
    return value.try_cast(AMOUNT)


def exact_sum(column: str) -> Column:
    """Exact decimal sum of the non-null values; null if there are none."""
    return F.sum(column).alias(column)
