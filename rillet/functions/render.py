"""Rendering values and records as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: str | Column) -> Column:
    """A double as the shortest decimal that reads back to it, always with a point.

    Spark writes very small and very large values with an exponent; their
    digits stay and the point moves.  NaN and the infinities keep their JVM
    names; null stays null.
    """
    x = F.col(c) if isinstance(c, str) else c
    text = x.cast("string")
    parts = r"^-?(\d)\.(\d+)E(-?\d+)$"
    fraction = F.regexp_extract(text, parts, 2)
    digits = F.concat(F.regexp_extract(text, parts, 1), F.when(fraction == "0", "").otherwise(fraction))
    exponent = F.regexp_extract(text, parts, 3).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(exponent.isNull(), text).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))


def or_null(c: Column) -> Column:
    """Text of a value, or 'null'."""
    return F.coalesce(c, F.lit("null"))


def record_text(type_name: str, *values: Column, suffix: str | Column = "") -> Column:
    """``Type(v1,v2,...)`` followed by a suffix; null values written as 'null'."""
    suffix = F.lit(suffix) if isinstance(suffix, str) else suffix
    return F.concat(F.lit(type_name + "("), F.concat_ws(",", *[or_null(v) for v in values]), F.lit(")"), suffix)


def labelled(label: str, text: Column) -> Column:
    """A text line behind a label, as ``label> text``."""
    return F.concat(F.lit(label + "> "), text)
