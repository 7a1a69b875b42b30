"""String and number column expressions used by the parsers and counters.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which the line parsers trim from each field.
CONTROL_AND_SPACE = "".join(map(chr, range(0x21)))

# The six whitespace characters that separate words: space, tab, line feed,
# vertical tab, form feed and carriage return.
WORD_SEPARATORS = r"[ \t\n\x0B\f\r]"

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# The two special values a double field may hold, spelled as the JVM writes them.
SPECIAL_DOUBLE = r"[+-]?(NaN|Infinity)"

# A whole number: optional sign and digits.
WHOLE = r"[+-]?\d+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: str | Column) -> Column:
    """Trim characters up to U+0020 from both ends (the JVM ``String.trim``)."""
    return F.btrim(col_(c), F.lit(CONTROL_AND_SPACE))


def trim_spaces(c: str | Column) -> Column:
    """Trim U+0020 only from both ends."""
    return F.trim(col_(c))


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``; null input gives null."""
    return col_(c).rlike(rf"\A(?:{pattern})\z")


def is_decimal(c: str | Column) -> Column:
    return full_match(c, DECIMAL)


def is_double_text(c: str | Column) -> Column:
    """A decimal number, or NaN or Infinity as the JVM spells them."""
    return full_match(c, f"{DECIMAL}|{SPECIAL_DOUBLE}")


def to_double(c: str | Column) -> Column:
    """Cast validated text to double (null when it is not a double)."""
    c = col_(c)
    return F.when(is_double_text(c), c.try_cast("double"))


def to_whole(c: str | Column, kind: str = "int") -> Column:
    """Cast a whole number to ``int`` or ``bigint``; null if not whole or out of range."""
    c = col_(c)
    return F.when(full_match(c, WHOLE), c.try_cast(kind))


def words(line: str | Column) -> Column:
    """The line's words: runs of non-separator characters, in order.

    Leading separators are removed first so that only a trailing empty string
    can remain, which is filtered out; an empty or blank line gives no words.
    """
    stripped = F.regexp_replace(col_(line), f"^{WORD_SEPARATORS}+", "")
    parts = F.split(stripped, f"{WORD_SEPARATORS}+", -1)
    return F.filter(parts, lambda w: F.length(w) > 0)


def fields(line: str | Column, sep: str = ",") -> Column:
    """Split on a literal one-character separator, keeping empty fields."""
    return F.split(col_(line), "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep, -1)


def field(parts: Column, i: int) -> Column:
    """0-based field of a split line, null when the line is shorter."""
    return F.get(parts, i)


def first_code_point(c: str | Column) -> Column:
    """The first Unicode code point of a string."""
    return F.substring(col_(c), 1, 1)
