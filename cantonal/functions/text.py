"""Text expressions: byte decoding, line endings and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
PADDED_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def decode_utf8_or_latin1(raw: Column) -> Column:
    """Bytes decoded as UTF-8 when they are valid UTF-8, else as ISO-8859-1."""
    return F.when(F.is_valid_utf8(raw.cast("string")), F.decode(raw, "UTF-8")).otherwise(
        F.decode(raw, "ISO-8859-1")
    )


def decode_latin1(raw: Column) -> Column:
    return F.decode(raw, "ISO-8859-1")


def drop_final_cr(text: Column) -> Column:
    """Remove one carriage return at the very end of the text."""
    # \z anchors at the absolute end; $ would also match before a final line terminator.
    return F.regexp_replace(text, r"\r\z", "")


def empty_as_null(text: Column) -> Column:
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def strict_int(text: Column) -> Column:
    """Integer written as an optional minus and digits; null when empty, malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def padded_int(text: Column) -> Column:
    """Integer text with surrounding blanks allowed; null when null or not an integer."""
    return F.when(text.rlike(PADDED_INTEGER_PATTERN), F.trim(text).try_cast("int"))


def plain_name(name: Column) -> Column:
    """A place name without the differences that spellings of it have.

    Text that is UTF-8 misread as ISO-8859-1 is mended, then case, Spanish accents and extra spaces go.
    """
    narrow = F.when(~name.rlike(r"[^\x00-\xFF]"), name)
    spelled = F.encode(narrow, "ISO-8859-1").cast("string")
    mended = F.when(F.is_valid_utf8(spelled), spelled).otherwise(name)
    unaccented = F.translate(F.upper(mended), "ÁÉÍÓÚÜÑ", "AEIOUUN")
    return F.trim(F.regexp_replace(unaccented, " +", " "))
