"""String helpers shared by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters Python's ``str.strip()`` removes: ASCII white space, the
#: information separators, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, linear time)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def lower_strip(c: str | Column) -> Column:
    return strip(F.lower(col(c)))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes null; everything else is kept."""
    return F.nullif(col(c), F.lit(""))
