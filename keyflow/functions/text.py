"""Text rules shared by the line and word jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def words(value: Column) -> Column:
    """Split a line at runs of ASCII white space.

    A leading run gives one empty first token, trailing runs give none, an
    empty line gives one empty token and a blank-only or null line gives no
    tokens: ``' a  b '`` -> ``['', 'a', 'b']``.
    """
    trimmed = F.regexp_replace(value, WHITESPACE + r"+\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(value.isNull(), empty)
            .when(value == "", F.array(F.lit("")))
            .when(trimmed == "", empty)
            .otherwise(F.split(trimmed, WHITESPACE + "+")))


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP (emoji) count 2."""
    return (F.octet_length(F.encode(value, "UTF-16LE")) / 2).cast("int")


def upper_text(value: Column) -> Column:
    """Full Unicode, locale-independent upper case ('ß' becomes 'SS')."""
    return F.upper(value)


def text_or_null(value: Column) -> Column:
    """The value as text, with a missing value written as 'null'."""
    return F.coalesce(value, F.lit("null"))


def first_field(value: Column) -> Column:
    """Text before the first comma: the whole value without one, '' when it starts with one."""
    return F.substring_index(value, ",", 1)
