"""Column expressions for raw text lines: delimited fields, quotes, blanks and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field after a comma or the start: quoted as a whole, or up to the next comma. A quote
# that doesn't open and close a field is an ordinary character.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'

# Optional sign, digits with an optional fraction, or a bare fraction: 12, -3.5, +.25, 7.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def csv_fields(line: Column) -> Column:
    """Split a comma-separated line into its fields, honouring double-quoted fields.

    Lines without quotes take the plain split, which avoids the look-ahead regex.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(line, F.lit(_FIELD), F.lit(1))
    )


def unquote(value: Column) -> Column:
    """Remove one pair of double quotes that wraps the whole value."""
    return F.regexp_replace(value, r'^"(.*)"$', "$1")


def field(fields: Column, index: int) -> Column:
    """The field at a 0-based position, unquoted; null when the line is too short."""
    return unquote(F.get(fields, index))


def strip_blanks(value: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, carriage returns)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def drop_trailing_cr(value: Column) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(value, r"\r\z", "")


def drop_bom(value: Column) -> Column:
    """Remove a byte-order mark at the start of a line."""
    return F.regexp_replace(value, "^\ufeff", "")


def empty_to_null(value: Column) -> Column:
    return F.when(value != "", value)


def decimal_or_null(value: Column) -> Column:
    """Read trimmed text as a decimal number; null when empty or not a plain decimal.

    Spark's cast alone would also accept NaN, Infinity and Java suffixes such as 1d, so
    the text is validated first.
    """
    text = strip_blanks(value)
    return F.when(text.rlike(_DECIMAL), text.cast("double"))
