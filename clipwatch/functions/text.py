"""Text cleanup expressions for identifiers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number, with an exponent or without; a cast alone also takes names and type suffixes.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?$"


def clean_id(c: str | Column) -> Column:
    """Strip leading and trailing white space; empty text becomes null.  Inner text is kept as is."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.btrim(col, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def numeric_id_text(c: str | Column) -> Column:
    """A numeric employee ID as plain decimal digits (no fraction, sign padding or exponent)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(38,0)").cast("string")


def to_number(c: str | Column) -> Column:
    """Decimal text to double; anything else (``n/a``, ``NaN``, ``inf``, ``12d``, blank) gives null."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))
