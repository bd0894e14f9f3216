"""String cleaning expressions that stay inside Spark's code generation.

Python's ``str.strip`` removes Unicode white space plus the four ASCII
information separators; Java's ``(?U)\\s`` is the Unicode White_Space property,
so the pattern adds ``\\x1c-\\x1f`` to match it exactly. ``trim`` alone would only
remove spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[\s\x1c-\x1f]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col, _OUTER_WS, "")


def none_to_null(col: Column) -> Column:
    """The exact text ``None`` (as scraped from an absent field) becomes NULL."""
    return F.when(col == F.lit("None"), F.lit(None).cast("string")).otherwise(col)


def strip_scraped(col: Column) -> Column:
    """Strip outer white space, then turn the text ``None`` into NULL."""
    return none_to_null(strip_ws(col))


def blank_to_null(col: Column) -> Column:
    """An exactly empty string becomes NULL; nothing is trimmed."""
    return F.nullif(col, F.lit(""))


def char_length(col: Column) -> Column:
    """Length in Unicode code points (not bytes, not UTF-16 units)."""
    return F.length(col)
